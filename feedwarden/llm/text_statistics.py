"""Text quality statistics that measure how closely a text resembles prose."""

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from feedwarden.llm.frames import with_text_analysis
from feedwarden.llm.ragged import Ragged
from feedwarden.llm.words import (
    SHINGLE_WIDTH,
    Words,
    classify_code_points,
    code_points,
    mix64,
    window_hashes,
)

# The characters that count as symbols.
SYMBOLS = "#*$%&|<>"

COUNT_COLUMNS = (
    *("n_words", "word_chars", "n_symbols", "n_capitals", "n_letters"),
    *("n_lines", "n_dup_lines", "n_repeat_words"),
)


def _character_flags(character: str) -> int:
    return (character in SYMBOLS) | character.isupper() << 1 | character.isalpha() << 2


def _count_repeated_words(word_hashes: Ragged) -> np.ndarray:
    """Count the words in each text covered by a shingle that repeats within that text."""
    shingles = window_hashes(word_hashes, SHINGLE_WIDTH)
    counts = np.zeros(len(shingles), np.int64)
    rows_with_repeats = np.flatnonzero(shingles.distinct().lengths < shingles.lengths)
    shingles = shingles.take(rows_with_repeats)
    keys = pd.Index(shingles.values ^ shingles.spread(mix64(rows_with_repeats)))
    starts = shingles.with_values(shingles.places()).where(keys.duplicated(keep=False))
    # Count overlaps once: a repeated shingle counts only up to the next; a text's last counts fully.
    words_covered = np.minimum(np.diff(starts.values, append=0), SHINGLE_WIDTH)
    words_covered[starts.offsets[1:] - 1] = SHINGLE_WIDTH
    counts[rows_with_repeats] = starts.with_values(words_covered).sums()
    return counts


def _compute_text_counts(texts: pa.Array) -> dict[str, np.ndarray]:
    words = Words.split(texts)
    lines = Words.from_lists(pc.split_pattern(texts, "\n")).without_blanks().codes
    characters = code_points(words.vocabulary)
    char_flags = classify_code_points(characters.values, _character_flags, np.uint8)
    char_class_counts = {
        name: words.look_up(characters.with_values(char_flags >> bit & 1).sums()).sums()
        for bit, name in enumerate(["n_symbols", "n_capitals", "n_letters"])
    }
    return {
        "n_words": words.codes.lengths,
        "word_chars": words.look_up(characters.lengths).sums(),
        **char_class_counts,
        "n_lines": lines.lengths,
        "n_dup_lines": lines.lengths - lines.distinct().lengths,
        "n_repeat_words": _count_repeated_words(words.hashes()),
    }


def with_text_statistics(docs: DataFrame) -> DataFrame:
    """Add or replace the `COUNT_COLUMNS`, computed over each row's full `text`.

    Words are separated by ASCII whitespace, and `word_chars` counts their code points. `n_lines`
    counts non-blank lines, and `n_dup_lines` those that duplicate an earlier line. `n_repeat_words`
    counts the words in repeated five-word shingles, including the first occurrence.
    All counts are zero for null or empty text.
    """
    return with_text_analysis(
        docs,
        "text",
        _compute_text_counts,
        ", ".join(f"{name} BIGINT" for name in COUNT_COLUMNS),
    )
