"""Sample a corpus to match target token distributions over several columns at once.

Tokens are summed per cell, a combination of column values such as source, language and topic.
Iterative proportional fitting (raking) then scales the cells towards each column's target marginals
in turn until convergence. A cell's scale factor is the sampling probability of its documents. It is
capped at 1, so documents are never upsampled.
"""

import warnings
from collections.abc import Hashable, Mapping, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feedwarden.llm.frames import (
    with_text_analysis,
    pack_columns,
    deterministic_uniform,
    unpack_columns,
)
from feedwarden.llm.words import hash_strings

# Cells are fitted on the driver and broadcast to every executor, so larger grids are rejected.
MAX_CELLS = 1_000_000

_MAX_ITERATIONS = 2000
_TOLERANCE = 1e-7
_MARGIN_GAP_THRESHOLD = 0.01
_WEIGHT_LIMIT = 1e100
_MIN_KEYWORD_CHARS = 6


@dataclass(frozen=True)
class TemperedTarget:
    """Shares proportional to `token count ** exponent`: 1 preserves the mix, 0 makes it uniform."""

    exponent: float


# Either a tempering rule or explicit per-value weights. Values missing from a mapping are excluded.
Target = TemperedTarget | Mapping[Hashable, float]


@dataclass(frozen=True)
class Mixture:
    """Fitted sampling `probabilities` for `cells`, a table of the raked columns' values."""

    cells: pa.Table
    probabilities: np.ndarray
    gap: float
    """Maximum absolute difference between any value's expected and target token share."""


def with_tokens_and_topic(docs: DataFrame, n_topics: int = 8) -> DataFrame:
    """Add proxy token counts and topic labels to a corpus that lacks them.

    `n_tokens` is the word count of the full `text`. Words are hashed into `n_topics` buckets, and
    `topic` is the most common bucket among the text's long words, with ties going to the lowest.
    It is null if the text has no long words. Existing output columns are overwritten.
    """

    def compute_tokens_and_topic(texts: pa.Array) -> dict[str, np.ndarray | pa.Array]:
        word_lists = pc.ascii_split_whitespace(pc.ascii_lower(texts))
        words = word_lists.flatten()
        row_indices = pc.list_parent_indices(word_lists).to_numpy()
        lengths = pc.utf8_length(words).to_numpy()
        is_keyword = lengths >= _MIN_KEYWORD_CHARS
        keywords = words.filter(is_keyword).dictionary_encode()
        keyword_topics = (hash_strings(keywords.dictionary) % n_topics).astype(np.intp)
        bin_indices = (
            row_indices[is_keyword] * n_topics
            + keyword_topics[keywords.indices.to_numpy()]
        )
        topic_counts = np.bincount(
            bin_indices, minlength=len(texts) * n_topics
        ).reshape(-1, n_topics)
        return {
            "n_tokens": np.bincount(row_indices[lengths > 0], minlength=len(texts)),
            "topic": pa.array(
                topic_counts.argmax(axis=1), pa.int32(), mask=~topic_counts.any(axis=1)
            ),
        }

    return with_text_analysis(
        docs, "text", compute_tokens_and_topic, "n_tokens BIGINT, topic INT"
    )


def _allocate_budget(
    budget: float, weights: np.ndarray, available: np.ndarray
) -> np.ndarray:
    """Allocate `budget` by `weights`, capping at `available` and redistributing any shortfall."""
    allocations = np.zeros(len(weights))
    nonzero = np.flatnonzero(weights)
    allocation_order = nonzero[
        np.argsort(available[nonzero] / weights[nonzero], kind="stable")
    ]
    remaining_weights = np.cumsum(weights[allocation_order][::-1])[::-1]
    for i, remaining_weight in zip(allocation_order, remaining_weights):
        allocations[i] = min(available[i], budget * weights[i] / remaining_weight)
        budget -= allocations[i]
    return allocations


def _target_weights(
    target: Target, values: list[Hashable], available: np.ndarray
) -> np.ndarray:
    if isinstance(target, TemperedTarget):
        return np.power(
            available, target.exponent, np.zeros(len(values)), where=available > 0
        )
    if any(weight < 0 for weight in target.values()):
        raise ValueError("a target weight cannot be negative")
    return np.array([target.get(value, 0.0) for value in values], float)


def rake(
    cell_tokens: np.ndarray, margins: Sequence[tuple[np.ndarray, np.ndarray]]
) -> tuple[np.ndarray, float]:
    """Return per-cell sampling probabilities and the largest remaining margin error, in tokens.

    Each margin pairs the category code of every cell with the target token count per category.
    """

    def compute_marginal(codes: np.ndarray, target: np.ndarray) -> np.ndarray:
        return np.bincount(codes, cell_tokens * np.minimum(weights, 1), len(target))

    weights, tolerance = np.ones(len(cell_tokens)), _TOLERANCE * cell_tokens.sum()
    for _ in range(_MAX_ITERATIONS):
        for codes, target in margins:
            current = compute_marginal(codes, target)
            factors = np.divide(
                target, current, np.zeros(len(target)), where=current > 0
            )
            weights = np.minimum(weights * factors[codes], _WEIGHT_LIMIT)
        max_error = max(
            abs(compute_marginal(*margin) - margin[1]).max(initial=0)
            for margin in margins
        )
        if max_error <= tolerance:
            break
    return np.minimum(weights, 1), max_error


def fit_mixture(
    docs: DataFrame,
    targets: Mapping[str, Target],
    keep_share: float,
    tokens_col: str = "n_tokens",
) -> Mixture:
    """Fit sampling probabilities that retain `keep_share` of all tokens and match `targets`.

    Null is its own category, null token counts are treated as 0, and duplicate rows all count.
    A category with too few tokens for its share is retained in full, and the others cover the
    shortfall. If targets conflict, the last one is matched most closely and a warning reports the
    remaining error. Empty input yields a mixture with no cells.
    """
    if not (targets and 0 < keep_share <= 1):
        raise ValueError("a mixture needs a target, and a share above 0 and at most 1")
    cell_key = F.struct(*targets).alias("cell")
    token_sum = F.coalesce(F.sum(tokens_col), F.lit(0)).alias("size")
    cell_totals = (
        docs.groupBy(cell_key)
        .agg(token_sum)
        .orderBy("cell")
        .limit(MAX_CELLS + 1)
        .toArrow()
    )
    if len(cell_totals) > MAX_CELLS:
        raise ValueError(
            f"the columns to rake may have at most {MAX_CELLS} combinations"
        )
    cells = cell_totals.select(["cell"]).flatten().rename_columns(list(targets))
    cell_tokens = cell_totals["size"].to_numpy().astype(float)

    dimensions = []
    for col_name, target in targets.items():
        encoded = (
            cells[col_name].combine_chunks().dictionary_encode(null_encoding="encode")
        )
        codes = encoded.indices.to_numpy()
        weights = _target_weights(
            target, encoded.dictionary.to_pylist(), np.bincount(codes, cell_tokens)
        )
        dimensions.append((codes, weights))
    eligible_tokens = cell_tokens * np.all(
        [weights[codes] > 0 for codes, weights in dimensions], axis=0
    )
    budget = min(keep_share * cell_tokens.sum(), eligible_tokens.sum())
    margins = [
        (codes, _allocate_budget(budget, weights, np.bincount(codes, eligible_tokens)))
        for codes, weights in dimensions
    ]
    probabilities, max_error = rake(eligible_tokens, margins)
    gap = max_error / budget if budget else 0.0
    if gap > _MARGIN_GAP_THRESHOLD:
        warnings.warn(
            f"the targets cannot all be met: one is off by {gap:.1%}", stacklevel=2
        )
    return Mixture(cells, probabilities, gap)


def with_selection(docs: DataFrame, mixture: Mixture, seed: int = 0) -> DataFrame:
    """Add each row's sampling `probability` and a deterministic `selected` flag.

    The random draw depends only on `seed` and `doc_id`, so rows with equal or null IDs share a
    draw. Cells missing from the mixture get probability 0. Existing output columns are overwritten.
    """
    packed_df = pack_columns(
        docs, "doc_id", F.struct(*mixture.cells.column_names).alias("cell")
    )
    cells = pa.StructArray.from_arrays(
        [column.combine_chunks() for column in mixture.cells.columns],
        mixture.cells.column_names,
    )
    probabilities_df = docs.sparkSession.createDataFrame(
        pa.table({"cell": cells, "probability": mixture.probabilities})
    )
    joined_df = packed_df.join(F.broadcast(probabilities_df), "cell", "left").fillna(
        0.0, ["probability"]
    )
    is_selected = deterministic_uniform(F.lit(f"mixture {seed}"), "doc_id") < F.col(
        "probability"
    )
    return unpack_columns(
        joined_df.withColumn("selected", is_selected), "probability", "selected"
    )
