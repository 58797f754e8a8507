"""Corpus-level line deduplication backed by an incrementally updated, LSM-style store.

The store consists of sorted runs of line hashes with their document frequencies. Each new batch is
filtered by a sort-merge anti-join against the hashes that are already frequent in some run, and the
remaining rows are written as a level-0 run. Once a level has `fan_in` runs, they are compacted into
one run at the next level, which keeps the run count low and write amplification logarithmic.

All runs use the same bucketing, so neither the anti-join nor compaction shuffles them. A run only
becomes visible when the version that lists it is committed, so an interrupted job is safe to retry.
"""

import functools
import uuid
from collections.abc import Iterator, Sequence
from contextlib import contextmanager

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedwarden.llm.frames import with_text_analysis, pack_columns, unpack_columns
from feedwarden.llm.words import hash_strings
from feedwarden.operators.joins import join_large
from feedwarden.operators.sizes import get_shuffle_partitions
from feedwarden.storage.parquet import create_empty_df
from feedwarden.storage.snapshots import (
    begin_version,
    commit_version,
    get_current_version,
)
from feedwarden.storage.workspace import (
    materialize,
    materialize_result,
    temporary_stages,
)

_RUN_SCHEMA = "line_hash BIGINT, n_documents BIGINT"


def _hash_lines(docs: DataFrame) -> DataFrame:
    """Return each row's `identity` and the `hashes` of its trimmed, ASCII-lowercased lines."""

    def compute_line_hashes(texts: pa.Array) -> dict[str, pa.Array]:
        lines = pc.split_pattern(pc.ascii_lower(texts), "\n")
        hashes = hash_strings(pc.ascii_trim_whitespace(lines.flatten()))
        return {
            "hashes": pa.ListArray.from_arrays(lines.offsets, hashes.view(np.int64))
        }

    texts_df = _with_row_identity(docs).select("identity", "text")
    return with_text_analysis(
        texts_df, "text", compute_line_hashes, "hashes ARRAY<BIGINT>"
    ).drop("text")


def _with_row_identity(docs: DataFrame) -> DataFrame:
    identity = F.struct("doc_id", F.xxhash64("text").alias("text_hash"))
    return pack_columns(docs, identity.alias("identity")).withColumn(
        "text", F.col("row.text")
    )


@contextmanager
def _temporary_table_name(spark: SparkSession) -> Iterator[str]:
    """Yield a temporary external table name, since Spark stores bucketing only in its catalog."""
    table_name = f"line_run_{uuid.uuid4().hex}"
    try:
        yield table_name
    finally:
        spark.sql(f"DROP TABLE IF EXISTS {table_name}")


class LineStore:
    """Single-writer store of per-line document frequencies, persisted under `path`.

    A line is frequent once it has appeared in `min_documents` rows. Lines are compared by 64-bit
    hash after trimming ASCII whitespace and lowercasing A-Z. Blank lines are never counted.
    Runs replaced by compaction remain on disk because existing DataFrames may still read them.
    """

    def __init__(
        self, spark: SparkSession, path: str, min_documents: int = 10, fan_in: int = 4
    ) -> None:
        if min_documents < 1 or fan_in < 2:
            raise ValueError("min_documents must be at least 1, and fan_in at least 2")
        self._spark, self._path = spark, path
        self._is_frequent = F.col("n_documents") >= min_documents
        self._fan_in = fan_in
        version = get_current_version(spark, path)
        initial_metadata = {
            "min_documents": min_documents,
            "buckets": get_shuffle_partitions(spark),
        }
        self._notes = (
            version.notes
            if version
            else {**initial_metadata, "levels": [], "batches": []}
        )
        if self._notes["min_documents"] != min_documents:
            raise ValueError(
                f"{path} counts lines up to {self._notes['min_documents']} documents"
            )

    @property
    def levels(self) -> list[list[str]]:
        """Directory names of the active runs, grouped by level."""
        return [list(runs) for runs in self._notes["levels"]]

    def _read(self, run: str) -> DataFrame:
        location = f"{self._path}/{run}".replace("\\", "\\\\").replace("'", "\\'")
        with _temporary_table_name(self._spark) as table_name:
            self._spark.sql(
                f"CREATE TABLE {table_name} ({_RUN_SCHEMA}) USING parquet CLUSTERED BY (line_hash) "
                f"SORTED BY (line_hash) INTO {self._notes['buckets']} BUCKETS LOCATION '{location}'"
            )
            return self._spark.table(table_name)

    def _merged(self, runs: Sequence[str]) -> DataFrame:
        run_dfs = [self._read(run) for run in runs] or [
            create_empty_df(self._spark, _RUN_SCHEMA)
        ]
        # Spark 4.1 concatenates the buckets of bare columnar scans but plans as if co-partitioned.
        # The filter forces a row-based union, which does co-locate matching buckets.
        filtered_dfs = (run_df.where(F.col("n_documents") > 0) for run_df in run_dfs)
        union_df = functools.reduce(DataFrame.union, filtered_dfs)
        return union_df.groupBy("line_hash").agg(
            F.sum("n_documents").alias("n_documents")
        )

    def _add_run(
        self, counts_df: DataFrame, level: int, batch_ids: Sequence[str] = ()
    ) -> None:
        """Write `counts_df` as a new run at `level`, replacing all runs in the level below."""
        version = begin_version(self._spark, self._path)
        writer = counts_df.write.bucketBy(self._notes["buckets"], "line_hash").sortBy(
            "line_hash"
        )
        with _temporary_table_name(self._spark) as table_name:
            writer.format("parquet").option("path", version.path).saveAsTable(
                table_name
            )
        levels = self.levels + [[]] * (level == len(self.levels))
        levels[level].append(version.path.rpartition("/")[2])
        if level:
            levels[level - 1] = []
        metadata = {
            **self._notes,
            "levels": levels,
            "batches": [*self._notes["batches"], *batch_ids],
        }
        commit_version(self._spark, version, metadata)
        self._notes = metadata

    def unsettled(self, counts_df: DataFrame) -> DataFrame:
        """Return rows whose `line_hash` is not frequent in any run, using bucketed anti-joins."""
        counts_df = counts_df.repartition(self._notes["buckets"], "line_hash")
        for runs in self.levels:
            for run in runs:
                frequent_df = self._read(run).where(self._is_frequent).hint("merge")
                counts_df = counts_df.join(frequent_df, "line_hash", "left_anti")
        return counts_df

    def add(self, batch_df: DataFrame) -> None:
        """Add the line counts of `batch_df` to the store, then compact any full levels.

        Every row counts as a document, including duplicates and rows with a null `doc_id`, so
        batches should not overlap. A batch with exactly the same rows as an earlier one is treated
        as a retry and skipped, as is an empty batch.
        """
        with temporary_stages():
            hashed_df = materialize(_hash_lines(batch_df))
            checksum_expr = F.sum(F.xxhash64("identity").cast("decimal(38, 0)"))
            n_rows, checksum = hashed_df.agg(F.count("*"), checksum_expr).first()
            if (
                n_rows
                and (batch_id := f"{n_rows}:{checksum}") not in self._notes["batches"]
            ):
                blank_hash = hash_strings(pa.array([""])).view(np.int64).item()
                lines_df = hashed_df.select(
                    F.explode(F.array_distinct("hashes")).alias("line_hash")
                )
                counts_df = (
                    lines_df.where(F.col("line_hash") != blank_hash)
                    .groupBy("line_hash")
                    .count()
                )
                self._add_run(
                    self.unsettled(counts_df.toDF("line_hash", "n_documents")),
                    0,
                    [batch_id],
                )
        while full_levels := [
            level for level, runs in enumerate(self.levels) if len(runs) >= self._fan_in
        ]:
            self._add_run(self._merged(self.levels[full_levels[0]]), full_levels[0] + 1)

    def frequent(self) -> DataFrame:
        """Return the `line_hash` of every line that is frequent across the batches added so far."""
        runs = [run for runs in self.levels for run in runs]
        return self._merged(runs).where(self._is_frequent).select("line_hash")

    def _kept_lines(self, docs: DataFrame) -> DataFrame:
        hashed_df = materialize(_hash_lines(docs))
        lines_df = hashed_df.select(
            "identity", F.posexplode("hashes").alias("number", "line_hash")
        )
        # Materialize to drop the runs' bucketing, which would stop AQE from splitting the join.
        frequent_df = materialize(self.frequent()).hint("merge")
        retained_df = join_large(
            lines_df, frequent_df, ["line_hash"], "left_anti", spread_by="identity"
        )
        return retained_df.groupBy("identity").agg(
            F.sort_array(F.collect_set("number")).alias("kept")
        )

    def drop_frequent(self, docs: DataFrame) -> DataFrame:
        """Remove frequent lines from each row's full `text`, and add `n_lines` and `n_dropped`.

        Call this on each batch after adding it, or on the whole corpus at the end to also remove a
        line's earliest occurrences. Null or empty text counts as one blank line and yields an empty
        string, as does text whose lines are all removed. All rows are preserved, including
        duplicates and rows with a null `doc_id`. Existing output columns are overwritten.
        """
        retained_df = materialize_result(lambda: self._kept_lines(docs))
        retained_indices = F.coalesce("kept", F.array().cast("ARRAY<INT>"))
        lines = F.split(F.coalesce("row.text", F.lit("")), "\n")
        cleaned_df = (
            _with_row_identity(docs)
            .join(retained_df, "identity", "left")
            .select("row", retained_indices.alias("kept"), lines.alias("lines"))
            .select(
                "row",
                F.array_join(
                    F.transform("kept", lambda i: F.get("lines", i)), "\n"
                ).alias("text"),
                F.size("lines").cast("long").alias("n_lines"),
                (F.size("lines") - F.size("kept")).cast("long").alias("n_dropped"),
            )
        )
        return unpack_columns(cleaned_df, "text", "n_lines", "n_dropped")
