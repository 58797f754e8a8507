"""Idempotent writes to plain Parquet tables. Assumes a single writer per table."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from feedwarden.functions.clock import instant
from feedwarden.periods import HourlyRuns
from feedwarden.storage import files
from feedwarden.storage.workspace import materialize


def create_empty_df(spark: SparkSession, schema: StructType | str) -> DataFrame:
    """Create an empty DataFrame that the optimizer can prune from any plan."""
    return spark.createDataFrame([], schema).limit(0)


def read_or_empty(
    spark: SparkSession, path: str, schema: StructType | str
) -> DataFrame:
    """Read the table at `path`, or return an empty DataFrame if it does not exist yet."""
    if files.exists(spark, path):
        return spark.read.schema(schema).parquet(path)
    return create_empty_df(spark, schema)


def append_missing(df: DataFrame, path: str, key_columns: Sequence[str]) -> None:
    """Append the rows whose key is not already in the table, using a null-safe anti join.

    Existing rows are never rewritten, and retrying a partial append adds only the rows that
    are still missing.
    """
    existing_df = read_or_empty(df.sparkSession, path, df.schema)
    join_condition = [
        df[column].eqNullSafe(existing_df[column]) for column in key_columns
    ]
    df.join(existing_df, join_condition, "left_anti").write.mode("append").parquet(path)


def overwrite_hours(alerts: DataFrame, path: str, runs: HourlyRuns) -> DataFrame:
    """Overwrite the hours covered by `runs` with `alerts`, partitioned by the date of `as_of`.

    Other hours in the same partitions are preserved, and hours that no longer have alerts are
    cleared. Returns the stored alerts for `runs`.
    """
    spark = alerts.sparkSession
    output_df = alerts.withColumn("as_of_date", F.col("as_of").cast("date"))
    in_date_range = F.col("as_of_date").between(runs.first.date(), runs.last.date())
    in_hour_range = F.col("as_of").between(instant(runs.first), instant(runs.last))

    existing_dates = {
        date
        for date in files.list_partition_values(spark, path, "as_of_date")
        if str(runs.first.date()) <= date <= str(runs.last.date())
    }
    if existing_dates:
        stored_df = spark.read.schema(output_df.schema).parquet(path)
        output_df = materialize(
            output_df.unionByName(stored_df.where(in_date_range & ~in_hour_range))
        )
        output_dates = {
            str(row.as_of_date)
            for row in output_df.select("as_of_date").distinct().collect()
        }
        for date in existing_dates - output_dates:
            alerts.limit(0).write.mode("overwrite").parquet(f"{path}/as_of_date={date}")

    (
        output_df.hint("rebalance", "as_of_date")
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy("as_of_date")
        .parquet(path)
    )
    stored_df = read_or_empty(spark, path, output_df.schema)
    return stored_df.where(in_date_range & in_hour_range).select(alerts.columns)
