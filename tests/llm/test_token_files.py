import os
import random
import zlib
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from feedwarden.llm.corpus import read_table
from feedwarden.llm.queries import token_file_index
from feedwarden.llm.text_encoder import TextEncoder, is_word_end_tokenizer
from feedwarden.llm.token_files import (
    TokenFormat,
    TokenSequences,
    read_token_files,
    write_token_files,
)
from tests.comparison import assert_rows
from tests.llm.texts import documents, generate_text, with_clashing_columns


def tokenizer_file(name="word_bpe_49k.json"):
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def encode_sequentially(tokenizer_path, rows):
    tokenizer = Tokenizer.from_file(tokenizer_path)
    offset = 0
    for doc_id, text in rows:
        ids = [*tokenizer.encode(text or "", add_special_tokens=False).ids, 1]
        yield doc_id, offset, len(ids), np.array(ids, "<u4").tobytes()
        offset += len(ids)


@pytest.mark.parametrize("name", ["word_bpe_49k.json", "byte_bpe_50k.json"])
def test_documents_and_sequences_round_trip(strained, tmp_path, name):
    rng = random.Random(1)
    fragments = [
        *" \t\n\x0b\x1c\x85\xa0\u0301\u2028\x00\"'ΣİßsA7🔆",
        "'ll",
        "<|endoftext|>",
        "e\u0301",
    ]
    random_texts = [
        "".join(rng.choices(fragments, k=rng.randrange(30))) for _ in range(200)
    ]
    texts = [None, "", " ", generate_text(rng, 20_000), *random_texts]
    rows = [(None, "first"), (-1, "a"), (-1, "b"), (-1, "b"), *enumerate(texts)]
    token_format = TokenFormat(tokenizer_file(name), end_id=1, sequence_length=16)
    output_dir = tmp_path / "token files"
    docs_df = with_clashing_columns(
        documents(strained, rng.sample(rows, len(rows))), "start"
    )
    write_token_files(docs_df, str(output_dir), token_format)
    (output_dir / "tokens-000000-lost.arrows").write_text(
        "a failed attempt, made up for the test"
    )

    expected = list(encode_sequentially(token_format.tokenizer_file, rows))
    assert_rows(read_token_files(strained, str(output_dir)), expected)

    sequences = TokenSequences(output_dir)
    unpadded_ids = [
        ids[mask.to_numpy(zero_copy_only=False)] for ids, mask, _ in sequences
    ]
    assert np.concatenate(unpadded_ids, dtype="<u4").tobytes() == b"".join(
        row[3] for row in expected
    )
    assert sum(sequence.document_end.true_count for sequence in sequences) == len(rows)
    last_ids = sequences[-1].input_ids
    assert (
        last_ids.shape == (16,)
        and last_ids.dtype == np.uint16
        and not last_ids.flags.owndata
    )


def test_per_word_encoding_matches_tokenizer_across_unicode_characters():
    tokenizer_json = Path(tokenizer_file()).read_text("utf-8")
    assert is_word_end_tokenizer(tokenizer_json)
    characters = map(
        chr, [*range(0x500), *range(0x1FF0, 0x2130), 0x3000, 0xAC00, 0xFEFF]
    )
    texts = pa.array(
        [f"{c} Ab{c} {c}Éß ab{c}s it'{c} да.{c} {c}{c}!" for c in characters]
    )
    by_word, by_text = (
        TextEncoder(tokenizer_json, per_word, 0).encode(texts)
        for per_word in (True, False)
    )
    assert by_word.to_binary() == by_text.to_binary()


def test_empty_table_produces_committed_output(spark, tmp_path):
    token_format = TokenFormat(tokenizer_file(), end_id=1)
    write_token_files(documents(spark, []), str(tmp_path), token_format)
    assert read_token_files(spark, str(tmp_path)).isEmpty() and not len(
        TokenSequences(tmp_path)
    )
    with pytest.raises(FileExistsError):
        write_token_files(documents(spark, []), str(tmp_path), token_format)


def test_token_file_index_matches_reference_tokenizer(spark, sample_dir):
    rows = sorted(
        read_table(spark, sample_dir, "documents").select("doc_id", "text").collect()
    )
    expected = [
        (*row, zlib.crc32(ids))
        for *row, ids in encode_sequentially(tokenizer_file(), rows)
    ]
    assert_rows(token_file_index(spark, sample_dir), expected)
