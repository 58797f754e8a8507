"""Apply a user-defined pandas function to the ordered rows of each series."""

import itertools
from collections.abc import Callable, Iterable, Iterator, Sequence
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from feedwarden.operators.blocks import BlockPartitioning

# Takes one series as consecutive, non-empty chunks and yields any number of result DataFrames.
SeriesFunction = Callable[[Iterator[pd.DataFrame]], Iterable[pd.DataFrame]]

# Takes a window over a block of a series and tests each row against earlier rows in that block.
RowPredicate = Callable[[WindowSpec], Column]

_FRAMES_PER_BATCH = 256


class SeriesJob(NamedTuple):
    """A series function with its output schema and optional predicates for `map_series`."""

    function: SeriesFunction
    schema: StructType | str
    restarts: RowPredicate | None = None
    follows: RowPredicate | None = None


def wrap_whole_series(func: Callable[[pd.DataFrame], pd.DataFrame]) -> SeriesFunction:
    """Wrap a DataFrame-to-DataFrame function as a `SeriesFunction`; series must fit in memory."""
    return lambda chunks: [func(pd.concat(chunks, ignore_index=True))]


def _align_blocks_to_restarts(
    df: DataFrame, blocks: BlockPartitioning, is_restart: RowPredicate | None
) -> BlockPartitioning:
    """Move each block boundary forward to the first restart row, where splitting is safe."""
    if not (is_restart and blocks.is_split):
        return BlockPartitioning(blocks.keys, blocks.order)
    restart_rows = (
        blocks.assign(df)
        .withColumn("_restart", is_restart(blocks.within))
        .where("_restart")
    )
    boundaries = blocks.summarize(
        restart_rows, F.min(F.struct(*blocks.order)).alias("first")
    )
    return BlockPartitioning.starting_at(
        boundaries.select(*blocks.keys, "first.*"), blocks.keys, blocks.order
    )


def collapse_consecutive_rows(
    df: DataFrame, blocks: BlockPartitioning, is_continuation: RowPredicate
) -> DataFrame:
    """Merge rows matching `is_continuation` into the preceding row, in hot series only.

    Blocks are collapsed independently, in parallel. Every output row gets `num_rows`, the number
    of input rows it represents, and `through`, the timestamp of the last of them.
    """
    time_col = blocks.order[0]
    uncollapsed = df.withColumns(
        {"num_rows": F.lit(1).cast("long"), "through": F.col(time_col)}
    )
    if not blocks.is_split:
        return uncollapsed
    first_row = F.min_by(F.struct(*df.columns), F.struct(*blocks.order)).alias("leader")
    collapsed = (
        blocks.assign(df.where(blocks.is_hot))
        .withColumn("_leads", ~F.coalesce(is_continuation(blocks.within), F.lit(False)))
        .withColumn("_fold", F.count_if("_leads").over(blocks.within))
        .groupBy(*blocks.partitioning, "_fold")
        .agg(
            first_row, F.count("*").alias("num_rows"), F.max(time_col).alias("through")
        )
    )
    return uncollapsed.where(~blocks.is_hot).unionByName(
        collapsed.select("leader.*", "num_rows", "through")
    )


def map_series(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    func: SeriesFunction,
    schema: StructType | str,
    is_restart: RowPredicate | None = None,
    is_continuation: RowPredicate | None = None,
) -> DataFrame:
    """Apply `func` to each series in `df` and return the results with the given `schema`.

    Spark sorts each series and streams it through in Arrow batches, so unlike with
    `applyInPandas` no series has to fit in memory. Key and order columns must not be null. Result
    columns are matched by name, or by position if they have no names.

    A function that may depend on all preceding rows needs the whole series in one task. If its
    state resets at rows matching `is_restart`, a hot series is split at such rows and the blocks
    run in parallel as separate calls. If it only needs a count of the rows matching
    `is_continuation`, it receives the output of `collapse_consecutive_rows`, which shrinks a hot
    series that is idle and therefore never restarts.
    """
    even_blocks = (
        BlockPartitioning.plan(df, keys, order)
        if is_restart or is_continuation
        else BlockPartitioning(keys, order)
    )
    blocks = _align_blocks_to_restarts(df, even_blocks, is_restart)
    if is_continuation:
        df = collapse_consecutive_rows(df, even_blocks, is_continuation)
    partition_cols = blocks.partitioning
    columns = df.columns
    frames_per_batch = _FRAMES_PER_BATCH
    arrow_schema = to_arrow_schema(
        StructType.fromDDL(schema) if isinstance(schema, str) else schema
    )

    # These run in the Python workers. Closures are serialized with the task, so the workers do not
    # need this package installed. They convert from and to Arrow themselves because `mapInPandas`
    # uses nanoseconds, which overflow for timestamps that are centuries off.
    def iter_chunks(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[tuple[tuple, pd.DataFrame]]:
        for batch in filter(len, batches):
            pdf = batch.to_pandas()
            key_values = pdf[partition_cols].to_numpy(dtype=object)
            data = pdf[columns]
            boundaries = (
                np.flatnonzero((key_values[1:] != key_values[:-1]).any(axis=1)) + 1
            )
            for start, stop in itertools.pairwise([0, *boundaries, len(pdf)]):
                yield tuple(key_values[start]), data.iloc[start:stop]

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        results = (
            pdf
            for _, group in itertools.groupby(
                iter_chunks(batches), key=lambda item: item[0]
            )
            for pdf in func(chunk for _, chunk in group)
        )
        for pdfs in itertools.batched(filter(len, results), frames_per_batch):
            result = pd.concat(pdfs, ignore_index=True)
            if not isinstance(result.columns[0], str):
                result.columns = arrow_schema.names
            yield pa.RecordBatch.from_pandas(result, arrow_schema, preserve_index=False)

    return (
        blocks.assign(df)
        .repartition(*partition_cols)
        .sortWithinPartitions(*partition_cols, *order)
        .mapInArrow(process_partition, schema)
    )
