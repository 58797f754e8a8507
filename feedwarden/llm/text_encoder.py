"""Encoding chunks of texts with a tokenizer of the `tokenizers` library, inside a task.

Most of that library's time goes into normalising and splitting. For the word-end tokenizers
described below, both are known in advance for an ordinary word, so the model is asked just once
per distinct word. The ids are the same. Any other tokenizer gets every text as it is.
"""

import itertools
import json
import re
import string

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

from feedwarden.llm.ragged import Ragged
from feedwarden.llm.words import Words

# How a word-end tokenizer prepares text: lower case, cut into letters, digits and other marks.
_NORMALIZERS = [
    {"type": "NFC"},
    {"type": "Replace", "pattern": {"Regex": r"\s+"}, "content": " "},
    {"type": "Lowercase"},
]
_PRE_TOKEN_PATTERN = r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"
_PRE_TOKENIZERS = [
    {
        "type": "Split",
        "pattern": {"Regex": _PRE_TOKEN_PATTERN},
        "behavior": "Removed",
        "invert": True,
    },
    {
        "type": "ByteLevel",
        "add_prefix_space": False,
        "trim_offsets": True,
        "use_regex": False,
    },
]

# The Latin-1 and basic Cyrillic letters, which such a tokenizer merely puts in lower case.
_PLAIN_LETTERS = "".join(
    filter(str.isalpha, map(chr, [*range(0x100), *range(0x400, 0x460)]))
)

# Its model sees each unprintable byte as the next free character from 256 on.
_UNPRINTABLE_BYTES = [*range(0x21), *range(0x7F, 0xA1), 0xAD]
_BYTE_TO_CODE_POINT = dict(zip(_UNPRINTABLE_BYTES, itertools.count(0x100)))

_MAX_CACHED_PIECES = 1_000_000


def is_word_end_tokenizer(definition: str) -> bool:
    """Whether the tokenizer with that JSON encodes each word, and its closing marks, on its own."""
    parts = json.loads(definition)
    return (
        parts["normalizer"] == {"type": "Sequence", "normalizers": _NORMALIZERS}
        and parts["pre_tokenizer"]
        == {"type": "Sequence", "pretokenizers": _PRE_TOKENIZERS}
        and all(
            re.fullmatch(r"<\S*[a-z]\S*", added["content"])
            for added in parts["added_tokens"]
        )
    )


def _split_trailing_punctuation(words: pa.Array) -> Words:
    """Two pieces per word: plain letters and the marks behind them, or the word and nothing."""
    marks = pc.utf8_ltrim(words, _PLAIN_LETTERS)
    is_plain = pc.equal(pc.ascii_ltrim(marks, string.punctuation), "")
    stems = pc.if_else(
        is_plain, pc.utf8_lower(pc.ascii_rtrim(words, string.punctuation)), words
    )
    pieces = pa.concat_arrays(
        [stems, pc.if_else(is_plain, marks, "")]
    ).dictionary_encode()
    in_pairs = pieces.indices.to_numpy().reshape(2, -1).T.ravel()
    return Words(pieces.dictionary, Ragged.of_lengths(in_pairs, np.full(len(words), 2)))


def _gather_and_concat(parts: Ragged, codes: Ragged) -> Ragged:
    """For each row of `codes`, the rows of `parts` that it names, end to end."""
    taken = parts.take(codes.values)
    return Ragged(taken.values, taken.offsets[codes.offsets])


class TextEncoder:
    """One task's tokenizer. Its `dtype` is the narrowest that holds its ids and `extra_id`."""

    def __init__(self, definition: str, by_word: bool, extra_id: int) -> None:
        self._tokenizer = Tokenizer.from_str(definition)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._model = self._tokenizer.model
        self._by_word = by_word
        self._piece_ids: dict[str, bytes] = {}
        greatest = max(self._tokenizer.get_vocab_size() - 1, extra_id)
        self.dtype = np.dtype("<u2" if greatest < 2**16 else "<u4")

    def encode(self, texts: pa.Array) -> Ragged:
        """The ids of each text, without special tokens added. A null text has none."""
        if not self._by_word:
            return self._rows(
                [self._text_ids(text or "") for text in texts.to_pylist()]
            )
        words = Words.split(texts)
        pieces = _split_trailing_punctuation(words.vocabulary)
        per_word = _gather_and_concat(self._cached_ids(pieces.vocabulary), pieces.codes)
        return _gather_and_concat(per_word, words.codes)

    def _rows(self, lists: list[list[int]]) -> Ragged:
        ids = np.fromiter(itertools.chain.from_iterable(lists), self.dtype)
        return Ragged.of_lengths(ids, np.fromiter(map(len, lists), np.int64))

    def _text_ids(self, text: str) -> list[int]:
        return self._tokenizer.encode(text, add_special_tokens=False).ids

    def _ids_of(self, piece: str) -> list[int]:
        if piece.strip(_PLAIN_LETTERS):
            return self._text_ids(piece)
        seen = piece.encode().decode("latin-1").translate(_BYTE_TO_CODE_POINT)
        return [token.id for token in self._model.tokenize(seen)]

    def _cached_ids(self, pieces: pa.Array) -> Ragged:
        if len(self._piece_ids) > _MAX_CACHED_PIECES:
            self._piece_ids.clear()
        wanted = pieces.to_numpy(zero_copy_only=False).tolist()
        unseen = list(itertools.filterfalse(self._piece_ids.__contains__, wanted))
        learned = self._rows(list(map(self._ids_of, unseen))).to_binary()
        self._piece_ids.update(zip(unseen, learned.to_numpy(zero_copy_only=False)))
        known = pa.array(
            list(map(self._piece_ids.__getitem__, wanted)), pa.large_binary()
        )
        return Ragged.from_binary(known, self.dtype)
