"""Span-level language identification.

A word is a run of letters in a single script. Its candidate languages are those that used the
script in training, and each is scored by naive Bayes over character unigrams and trigrams. Viterbi
decoding then finds the best label sequence, applying a penalty for each language switch.
"""

import bisect
import unicodedata
from collections import defaultdict
from collections.abc import Iterator
from dataclasses import dataclass
from typing import Any, NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feedwarden.llm.frames import (
    with_text_analysis,
    iter_chunks,
    broadcast_model,
    deterministic_uniform,
)
from feedwarden.llm.ragged import Ragged
from feedwarden.llm.words import classify_code_points, code_points

UNDETERMINED = "und"

# The model takes about 0.5 MB per language and is broadcast to every executor.
MAX_LANGUAGES = 500

# The first code point of each Unicode range and its script. A range ends where the next begins.
SCRIPT_RANGES = {
    0x0000: "Latin",
    0x0370: "Greek",
    0x0400: "Cyrillic",
    0x0530: "Armenian",
    0x0590: "Hebrew",
    0x0600: "Arabic",
    0x0700: "Other",
    0x0750: "Arabic",
    0x0780: "Other",
    0x0900: "Devanagari",
    0x0980: "Bengali",
    0x0A00: "Gurmukhi",
    0x0A80: "Gujarati",
    0x0B00: "Oriya",
    0x0B80: "Tamil",
    0x0C00: "Telugu",
    0x0C80: "Kannada",
    0x0D00: "Malayalam",
    0x0D80: "Sinhala",
    0x0E00: "Thai",
    0x0E80: "Lao",
    0x0F00: "Tibetan",
    0x1000: "Myanmar",
    0x10A0: "Georgian",
    0x1100: "Hangul",
    0x1200: "Ethiopic",
    0x13A0: "Other",
    0x1780: "Khmer",
    0x1800: "Other",
    0x1E00: "Latin",
    0x1F00: "Greek",
    0x2000: "Other",
    0x3040: "Kana",
    0x3100: "Other",
    0x3400: "Han",
    0xA000: "Other",
    0xAC00: "Hangul",
    0xD800: "Other",
    0xF900: "Han",
    0xFB00: "Other",
    0x20000: "Han",
    0x40000: "Other",
}
_RANGE_STARTS = list(SCRIPT_RANGES)
_SCRIPTS = [None, *dict.fromkeys(SCRIPT_RANGES.values())]

# Minimum fraction of a language's letters in a script for the language to count as using it.
_MIN_SCRIPT_SHARE = 0.02
_EXCLUDED_SCORE = np.float32(-1e30)

_BUCKET_BITS = 17
_BUCKETS = 1 << _BUCKET_BITS
_SMOOTHING = 0.01
_HASH_MULTIPLIER = np.uint32(0x9E3779B1)

# Each character is bit-packed into one integer: lowercase code point, letter flag and script id.
_LETTER_FLAG = 1 << 23
_SCRIPT_SHIFT = 24

# Budget for chunk bytes times the number of languages, which bounds the word score matrix.
_SCORING_CHUNK_BYTES = 16 << 20

_PREDICTION_SCHEMA = "lang_pred STRING, score DOUBLE, spans ARRAY<STRUCT<start: INT, stop: INT, lang: STRING>>"


def _encode_character(character: str) -> int:
    """Return the bit-packed encoding of `character`, or 0 if it is not a letter or combining mark."""
    category = unicodedata.category(character)[0]
    if category not in "LM":
        return 0
    script = SCRIPT_RANGES[
        _RANGE_STARTS[bisect.bisect(_RANGE_STARTS, ord(character)) - 1]
    ]
    flag = _LETTER_FLAG if category == "L" else 0
    return _SCRIPTS.index(script) << _SCRIPT_SHIFT | flag | ord(character.lower()[0])


class _ScriptWords(NamedTuple):
    """Word offsets, scripts and hashed n-gram features for a chunk of texts."""

    starts: Ragged
    """Start offset of each word in code points, grouped by text."""
    scripts: np.ndarray
    letters: Ragged
    """Hash bucket of each letter, grouped by word."""
    trigrams: np.ndarray
    """Hash bucket of the trigram centered on each letter."""


def _split_words_by_script(texts: pa.Array) -> _ScriptWords:
    chars = code_points(texts.fill_null(""))
    # Insert a separator before each text and after the last so words cannot cross text boundaries.
    encoded = np.insert(
        classify_code_points(chars.values, _encode_character, np.uint32),
        chars.offsets,
        0,
    )
    text_starts = chars.offsets + np.arange(1, len(chars) + 2)
    padded = Ragged(encoded[1:], text_starts - 1)
    has_letter = (
        np.bitwise_or.reduceat(padded.values, padded.offsets[:-1]) & _LETTER_FLAG
    )
    padded.values[padded.spread(has_letter == 0)] = 0

    script_ids = (encoded >> _SCRIPT_SHIFT).astype(np.uint8)
    boundaries = np.flatnonzero(script_ids[1:] != script_ids[:-1]) + 1
    is_word_start = script_ids[boundaries[:-1]] > 0
    starts = boundaries[:-1][is_word_start]
    lengths = np.diff(boundaries)[is_word_start]
    starts_by_text = Ragged(starts, np.searchsorted(starts, text_starts))

    in_word = script_ids[1:-1] > 0
    unigram_hashes = encoded * _HASH_MULTIPLIER
    trigram_hashes = (unigram_hashes[:-2] + encoded[1:-1]) * _HASH_MULTIPLIER + encoded[
        2:
    ]
    trigram_hashes *= _HASH_MULTIPLIER
    letters, trigrams = (
        h[in_word] >> (32 - _BUCKET_BITS)
        for h in (unigram_hashes[1:-1], trigram_hashes)
    )
    return _ScriptWords(
        starts_by_text.with_values(starts - starts_by_text.spread(text_starts[:-1])),
        script_ids[starts],
        Ragged.of_lengths(letters.astype(np.intp), lengths),
        trigrams.astype(np.intp),
    )


def viterbi(scores: np.ndarray, offsets: np.ndarray, penalty: float) -> np.ndarray:
    """Return the labels that maximise each sequence's total score minus `penalty` per label switch.

    `scores` has one row per word and one column per label, and `offsets` splits its rows into
    sequences. Decoding is vectorized across sequences, sorted longest first. Ties are broken by
    keeping the current label, then by the lowest label index.
    """
    lengths = np.diff(offsets)
    longest_first = np.argsort(-lengths)
    sequence_starts = offsets[longest_first]
    n_active = np.searchsorted(
        -lengths[longest_first], -np.arange(lengths.max(initial=0))
    )
    steps = list(enumerate(n_active.tolist()))

    path_scores = np.zeros((len(lengths), scores.shape[1]), scores.dtype)
    sequence_indices = np.arange(len(lengths))
    backpointers = np.zeros(len(scores), np.intp)
    is_switch = np.zeros(scores.shape, bool)
    for step, n in steps:
        word_indices = sequence_starts[:n] + step
        active = path_scores[:n]
        backpointers[word_indices] = best_labels = active.argmax(axis=1)
        active -= active[sequence_indices[:n], best_labels][:, None]
        is_switch[word_indices] = active < -penalty
        np.maximum(active, -penalty, out=active)
        active += scores.take(word_indices, axis=0)

    labels = np.zeros(len(scores), np.intp)
    current_labels = path_scores.argmax(axis=1)
    for step, n in reversed(steps):
        word_indices = sequence_starts[:n] + step
        active = current_labels[:n]
        labels[word_indices] = active
        np.copyto(
            active, backpointers[word_indices], where=is_switch[word_indices, active]
        )
    return labels


@dataclass(frozen=True, eq=False)
class LanguageModel:
    """Naive Bayes model with n-gram bucket log probabilities and a script mask per language."""

    languages: list[str]
    log_probabilities: np.ndarray
    uses_script: np.ndarray

    def _word_scores(self, words: _ScriptWords) -> np.ndarray:
        scores = np.empty((len(words.letters), len(self.languages)), np.float32)
        is_known_script = self.uses_script.any(axis=0)
        for language_index, log_probs in enumerate(self.log_probabilities):
            is_candidate = self.uses_script[language_index][words.scripts]
            scores[:, language_index] = np.where(is_known_script, _EXCLUDED_SCORE, 0)[
                words.scripts
            ]
            if is_candidate.any():
                letter_scores = (
                    log_probs[words.letters.values] + log_probs[words.trigrams]
                )
                word_scores = np.add.reduceat(letter_scores, words.letters.offsets[:-1])
                np.copyto(scores[:, language_index], word_scores, where=is_candidate)
        return scores

    def predict(self, texts: pa.Array, switch_penalty: float) -> dict[str, Any]:
        """Compute the output columns of `identify_languages` for a chunk of texts."""
        words = _split_words_by_script(texts)
        n_languages = len(self.languages)
        scores = self._word_scores(words)
        starts = words.starts
        lengths = words.letters.lengths
        labels = viterbi(scores, starts.offsets, switch_penalty)

        text_label_keys = starts.owners() * n_languages + labels
        first_words = np.flatnonzero(np.diff(text_label_keys, prepend=-1))
        last_words = np.flatnonzero(np.diff(text_label_keys, append=-1))
        span_scores = np.add.reduceat(scores, first_words, dtype=np.float64)
        likelihoods = np.exp(span_scores - span_scores.max(axis=1, keepdims=True))
        confidence = likelihoods[
            np.arange(len(first_words)), labels[first_words]
        ] / likelihoods.sum(axis=1)
        weights = np.add.reduceat(lengths, first_words) * confidence
        weighted_counts = np.bincount(
            text_label_keys[first_words], weights, len(texts) * n_languages
        )
        weighted_counts = weighted_counts.reshape(len(texts), n_languages)

        n_letters = starts.with_values(lengths).sums()
        language_codes = pa.array([*self.languages, UNDETERMINED])
        bounds = (
            starts.values[first_words],
            starts.values[last_words] + lengths[last_words],
        )
        spans = pa.StructArray.from_arrays(
            [
                *(pa.array(bound, pa.int32()) for bound in bounds),
                language_codes.take(labels[first_words]),
            ],
            ["start", "stop", "lang"],
        )
        return {
            "lang_pred": language_codes.take(
                np.where(n_letters > 0, weighted_counts.argmax(axis=1), n_languages)
            ),
            "score": np.minimum(
                weighted_counts.max(axis=1) / np.maximum(n_letters, 1), 1.0
            ),
            "spans": pa.ListArray.from_arrays(
                np.searchsorted(first_words, starts.offsets), spans
            ),
        }


def _count_features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Count a partition's features per language: n-gram buckets, then letters per script."""
    counts = defaultdict(lambda: np.zeros(_BUCKETS + len(_SCRIPTS)))
    for chunk in iter_chunks(batches):
        languages = chunk["language"].to_numpy()
        for language in np.unique(languages):
            words = _split_words_by_script(chunk["text"].filter(languages == language))
            ngram_counts, script_counts = np.split(counts[language], [_BUCKETS])
            ngram_counts += np.bincount(words.letters.values, minlength=_BUCKETS)
            ngram_counts += np.bincount(words.trigrams, minlength=_BUCKETS)
            script_counts += np.bincount(
                words.scripts, words.letters.lengths, len(_SCRIPTS)
            )
    for language, feature_counts in counts.items():
        features = np.flatnonzero(feature_counts)
        columns = {
            "language": np.full(len(features), language),
            "feature": features,
            "n": feature_counts[features],
        }
        yield pa.record_batch(columns)


def train_language_model(
    labelled_docs: DataFrame, documents_per_language: int = 5000
) -> LanguageModel:
    """Train a model on the `text` of rows with a non-null `lang`.

    Languages with more than `documents_per_language` rows are downsampled to about that many by
    hashing `doc_id`. Texts are not truncated, and duplicate rows are counted each time. If the
    training data contains no letters, the model's only language is `und`.
    """
    training_docs = labelled_docs.where(F.col("lang").isNotNull()).select(
        "doc_id", "lang", "text"
    )
    doc_counts = dict(
        training_docs.groupBy("lang").count().limit(MAX_LANGUAGES + 1).collect()
    )
    if len(doc_counts) > MAX_LANGUAGES:
        raise ValueError(f"a model can hold at most {MAX_LANGUAGES} languages")
    languages = sorted(doc_counts) or [UNDETERMINED]
    language_index = (F.array_position(F.lit(languages), F.col("lang")) - 1).cast("int")
    doc_count = F.get(
        F.lit([doc_counts.get(language, 0) for language in languages]), language_index
    )
    totals = (
        training_docs.where(
            deterministic_uniform("doc_id") * doc_count < documents_per_language
        )
        .select(language_index.alias("language"), "text")
        .mapInArrow(_count_features, "language INT, feature BIGINT, n DOUBLE")
        .groupBy("language", "feature")
        .agg(F.sum("n").alias("n"))
        .toArrow()
    )
    counts = np.zeros((len(languages), _BUCKETS + len(_SCRIPTS)))
    counts[totals["language"].to_numpy(), totals["feature"].to_numpy()] = totals[
        "n"
    ].to_numpy()
    if not counts.any():
        languages, counts = [UNDETERMINED], counts[:1]
    ngram_freqs, script_freqs = (
        part / np.maximum(part.sum(axis=1, keepdims=True), 1)
        for part in np.split(counts, [_BUCKETS], axis=1)
    )
    log_probs = np.log(
        (1 - _SMOOTHING) * ngram_freqs + _SMOOTHING / _BUCKETS, dtype=np.float32
    )
    return LanguageModel(languages, log_probs, script_freqs >= _MIN_SCRIPT_SHARE)


def identify_languages(
    docs: DataFrame, model: LanguageModel, switch_penalty: float = 25.0
) -> DataFrame:
    """Add `lang_pred`, `score` and `spans` columns, using only each row's full `text`.

    `spans` lists the single-language spans as code point ranges [`start`, `stop`). Each language
    switch costs `switch_penalty` in log probability. `lang_pred` is the language with the highest
    letter count weighted by span confidence, and `score` is that count divided by the total number
    of letters. Ties are broken alphabetically by language.

    A text that is null or has no letters gets `und`, score 0 and no spans. Words in a script that
    no language uses are merged into the surrounding span. Duplicate rows get identical results,
    existing columns with the output names are replaced, and empty input produces empty output.
    """
    model_broadcast = broadcast_model(docs.sparkSession, model)
    return with_text_analysis(
        docs,
        "text",
        lambda texts: model_broadcast.value.predict(texts, switch_penalty),
        _PREDICTION_SCHEMA,
        chunk_bytes=_SCORING_CHUNK_BYTES // max(len(model.languages), 4),
    )
