"""Token ids stored as fixed-size lists in Arrow stream files that a trainer can memory-map.

Documents are tokenized, terminated with an end token, and concatenated in ascending `doc_id` order.
The token stream is then split into fixed-length sequences, one per row:

| Column | Content |
| --- | --- |
| `input_ids` | Token ids: 16-bit if the vocabulary fits, otherwise 32-bit |
| `attention_mask` | False for padding, which only occurs in a file's last sequence |
| `document_end` | True at each document's last token, since the end token may also occur in a text |
| `doc_ids` | The documents that end in this sequence |

Each task attempt writes one uniquely named file. `manifest.json` is written last and lists the
files in order, so orphaned files from a lost executor are never read.
"""

import bisect
import itertools
import json
import uuid
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from pathlib import Path
from typing import Any, NamedTuple

import numpy as np
import pyarrow as pa
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedwarden.llm.frames import iter_chunks
from feedwarden.llm.ragged import Ragged
from feedwarden.llm.text_encoder import TextEncoder, is_word_end_tokenizer
from feedwarden.storage import files

MANIFEST = "manifest.json"

# Bytes of input text per batch of sequences.
_BATCH_TEXT_BYTES = 4 << 20


@dataclass(frozen=True)
class TokenFormat:
    """Settings for tokenization and sequence packing."""

    tokenizer_file: str
    """Path to a `tokenizers` JSON file, which is read once and broadcast to the executors."""
    end_id: int
    sequence_length: int = 2048
    padding_id: int = 0


def _build_sequence_batch(
    ids: np.ndarray,
    end_offsets: np.ndarray,
    doc_ids: pa.Array,
    token_format: TokenFormat,
) -> pa.RecordBatch:
    """Split `ids` into sequences, padding the last. `doc_ids` end at `end_offsets` (exclusive)."""
    seq_len = token_format.sequence_length
    padded = np.pad(
        ids, (0, -len(ids) % seq_len), constant_values=token_format.padding_id
    )
    attention_mask, is_end = np.zeros((2, len(padded)), bool)
    attention_mask[: len(ids)] = True
    is_end[end_offsets - 1] = True
    token_columns = {
        "input_ids": padded,
        "attention_mask": attention_mask,
        "document_end": is_end,
    }
    columns = {
        name: pa.FixedSizeListArray.from_arrays(pa.array(values), seq_len)
        for name, values in token_columns.items()
    }
    doc_offsets = np.searchsorted(
        end_offsets, np.arange(0, len(padded) + 1, seq_len), side="right"
    )
    return pa.record_batch(
        {**columns, "doc_ids": pa.ListArray.from_arrays(doc_offsets, doc_ids)}
    )


def _pack_sequences(
    chunks: Iterable[pa.RecordBatch], encoder: TextEncoder, token_format: TokenFormat
) -> Iterator[pa.RecordBatch]:
    """Yield batches of fixed-length sequences, carrying leftover tokens into the next chunk."""
    ids = np.zeros(0, encoder.dtype)
    end_offsets = np.zeros(0, np.int64)
    doc_ids = pa.array([], pa.int64())
    for chunk in chunks:
        encoded = encoder.encode(chunk["text"])
        end_offsets = np.concatenate(
            [end_offsets, np.cumsum(encoded.lengths + 1) + len(ids)]
        )
        ids = np.concatenate(
            [ids, np.insert(encoded.values, encoded.offsets[1:], token_format.end_id)]
        )
        doc_ids = pa.concat_arrays([doc_ids, chunk["doc_id"]])
        if n_tokens := len(ids) - len(ids) % token_format.sequence_length:
            n_docs = np.searchsorted(end_offsets, n_tokens, side="right")
            yield _build_sequence_batch(
                ids[:n_tokens], end_offsets[:n_docs], doc_ids[:n_docs], token_format
            )
            ids = ids[n_tokens:]
            end_offsets = end_offsets[n_docs:] - n_tokens
            doc_ids = doc_ids[n_docs:]
    if len(ids):
        yield _build_sequence_batch(ids, end_offsets, doc_ids, token_format)


def _resolve_path(base_uri: str, file_name: str) -> tuple[fs.FileSystem, str]:
    file_system, path = fs.FileSystem.from_uri(base_uri.replace("s3a://", "s3://", 1))
    return file_system, f"{path}/{file_name}"


def _write_file(sequences: Iterator[pa.RecordBatch], base_uri: str) -> dict[str, Any]:
    file_name = (
        f"tokens-{TaskContext.get().partitionId():06d}-{uuid.uuid4().hex}.arrows"
    )
    file_system, path = _resolve_path(base_uri, file_name)
    first_batch = next(sequences)
    n_sequences = 0
    n_tokens = 0
    with file_system.open_output_stream(path) as sink, pa.ipc.new_stream(
        sink, first_batch.schema
    ) as writer:
        for batch in itertools.chain([first_batch], sequences):
            writer.write_batch(batch)
            n_sequences += len(batch)
            n_tokens += batch["attention_mask"].values.true_count
    return {"name": file_name, "n_sequences": n_sequences, "n_tokens": n_tokens}


def write_token_files(
    docs: DataFrame, output_dir: str, token_format: TokenFormat
) -> None:
    """Tokenize each `text` in full and write the ids to `output_dir` in ascending `doc_id` order.

    `output_dir` must be accessible to Spark and Arrow on every executor, and must not contain a
    manifest. Null or empty text yields only the end token, and long text spans sequences. Duplicate
    rows are preserved. Ties on `doc_id` are broken by text, and null ids sort first. Other columns
    are ignored, and an empty table produces a manifest with no files.
    """
    spark = docs.sparkSession
    if files.exists(spark, f"{output_dir}/{MANIFEST}"):
        raise FileExistsError(f"{output_dir} already holds token files")
    files.make_folder(spark, output_dir)
    base_uri = files.qualify_path(spark, output_dir)
    tokenizer_broadcast = spark.sparkContext.broadcast(
        Path(token_format.tokenizer_file).read_text("utf-8")
    )
    by_word = is_word_end_tokenizer(tokenizer_broadcast.value)

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        chunks = iter_chunks(batches, chunk_bytes=_BATCH_TEXT_BYTES)
        if (first_chunk := next(chunks, None)) is not None:
            encoder = TextEncoder(
                tokenizer_broadcast.value,
                by_word,
                max(token_format.end_id, token_format.padding_id),
            )
            sequences = _pack_sequences(
                itertools.chain([first_chunk], chunks), encoder, token_format
            )
            yield pa.RecordBatch.from_pylist([_write_file(sequences, base_uri)])

    file_entries = (
        docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
        .repartitionByRange("doc_id")
        .sortWithinPartitions("doc_id", "text")
        .mapInArrow(write_partition, "name STRING, n_sequences BIGINT, n_tokens BIGINT")
        .collect()
    )
    manifest = {
        "sequence_length": token_format.sequence_length,
        "end_id": token_format.end_id,
        "files": [entry.asDict() for entry in file_entries],
    }
    files.create_text(spark, f"{output_dir}/{MANIFEST}", json.dumps(manifest))


def _unpack_documents(
    sequences: Iterable[pa.RecordBatch], start: int
) -> Iterator[pa.RecordBatch]:
    """Reassemble documents from one file's `sequences`, given its global token offset `start`."""
    remainder = np.zeros(0, "<u4")
    for batch in sequences:
        is_end = batch["document_end"].flatten().to_numpy(zero_copy_only=False)
        offsets = np.concatenate([[0], np.flatnonzero(is_end) + len(remainder) + 1])
        ids = np.concatenate(
            [remainder, batch["input_ids"].flatten().to_numpy()], dtype="<u4"
        )
        doc_tokens, remainder = np.split(ids, [offsets[-1]])
        columns = [batch["doc_ids"].flatten(), start + offsets[:-1], np.diff(offsets)]
        names = ["doc_id", "start", "n_tokens", "ids"]
        yield pa.record_batch(
            [*columns, Ragged(doc_tokens, offsets).to_binary()], names
        )
        start += len(doc_tokens)


def read_token_files(spark: SparkSession, input_dir: str) -> DataFrame:
    """Read the documents in `input_dir` as `doc_id`, `start`, `n_tokens` and `ids`.

    `start` is the document's global token offset, excluding padding. `ids` holds little-endian
    unsigned 32-bit token ids, including the end token.
    """
    file_entries = json.loads(files.read_text(spark, f"{input_dir}/{MANIFEST}"))[
        "files"
    ]
    starts = itertools.accumulate(
        (entry["n_tokens"] for entry in file_entries), initial=0
    )
    files_broadcast = spark.sparkContext.broadcast(
        list(zip((entry["name"] for entry in file_entries), starts))
    )
    base_uri = files.qualify_path(spark, input_dir)

    def read_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for file_idx in itertools.chain.from_iterable(
            batch["id"].to_pylist() for batch in batches
        ):
            file_name, start = files_broadcast.value[file_idx]
            file_system, path = _resolve_path(base_uri, file_name)
            with file_system.open_input_stream(path) as source:
                yield from _unpack_documents(pa.ipc.open_stream(source), start)

    file_indices = spark.range(
        len(file_entries), numPartitions=max(len(file_entries), 1)
    )
    return file_indices.mapInArrow(
        read_partition, "doc_id BIGINT, start BIGINT, n_tokens BIGINT, ids BINARY"
    )


class TokenSequence(NamedTuple):
    """A single sequence. All fields are zero-copy views into the memory-mapped file."""

    input_ids: np.ndarray
    attention_mask: pa.BooleanArray
    document_end: pa.BooleanArray


class TokenSequences:
    """Zero-copy random access to the sequences in a local directory on a training host."""

    def __init__(self, input_dir: str | Path) -> None:
        file_entries = json.loads(Path(input_dir, MANIFEST).read_text("utf-8"))["files"]
        self._paths = [str(Path(input_dir, entry["name"])) for entry in file_entries]
        self._firsts = [
            0,
            *itertools.accumulate(entry["n_sequences"] for entry in file_entries),
        ]
        self._mapped: dict[int, pa.Table] = {}

    def __len__(self) -> int:
        return self._firsts[-1]

    def __getitem__(self, number: int) -> TokenSequence:
        number = range(len(self))[number]
        file_idx = bisect.bisect(self._firsts, number) - 1
        if file_idx not in self._mapped:
            self._mapped[file_idx] = pa.ipc.open_stream(
                pa.memory_map(self._paths[file_idx])
            ).read_all()
        table = self._mapped[file_idx]
        row_idx = number - self._firsts[file_idx]
        ids, *masks = (table[name][row_idx].values for name in TokenSequence._fields)
        return TokenSequence(ids.to_numpy(zero_copy_only=True), *masks)
