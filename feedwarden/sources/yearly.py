"""Read and write readings partitioned by calendar year."""

from datetime import datetime, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedwarden.operators.readings import filter_scan_window
from feedwarden.periods import SCAN_HOURS
from feedwarden.schemas import READINGS_SCHEMA
from feedwarden.storage import files
from feedwarden.storage.parquet import create_empty_df

_YEARLY_SCHEMA = f"{READINGS_SCHEMA}, table_year INT"


def write_yearly(readings: DataFrame, base_path: str) -> None:
    """Append readings with a non-null `ts` to their partition, `<base_path>/table_year=<year>`."""
    yearly_df = readings.where(F.col("ts").isNotNull()).withColumn(
        "table_year", F.year("ts")
    )
    yearly_df.write.mode("append").partitionBy("table_year").parquet(base_path)


def read_yearly(
    spark: SparkSession,
    base_path: str,
    as_of: datetime,
    until: datetime | None = None,
    scan_hours: int = SCAN_HOURS,
) -> DataFrame:
    """Read the scan window for `as_of` from only the year partitions that it overlaps.

    In the first hours of a year, this includes the previous year. Missing partitions are skipped.
    """
    first_year = (as_of - timedelta(hours=scan_hours)).year
    paths = [
        f"{base_path}/table_year={year}"
        for year in map(
            int, files.list_partition_values(spark, base_path, "table_year")
        )
        if year >= first_year and (until is None or year <= until.year)
    ]
    if not paths:
        return create_empty_df(spark, _YEARLY_SCHEMA)
    yearly_df = (
        spark.read.schema(_YEARLY_SCHEMA).option("basePath", base_path).parquet(*paths)
    )
    return filter_scan_window(yearly_df, as_of, until, scan_hours)
