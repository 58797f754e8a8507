"""Read the summary and charts referenced by an outbox message, as a mailer would."""

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from feedwarden.operators.ranking import with_position
from feedwarden.plans.notifications.reports import REPEAT_CHECK
from feedwarden.schemas import DIFF_RULES_SCHEMA, SERIES_KEY, STATION
from feedwarden.sources.csv_files import read_csv

ATTACHMENTS_SCHEMA = """
    check_name STRING, subject STRING, record_number BIGINT, substation_id STRING,
    source_tag STRING, chart_number BIGINT, title STRING, num_points BIGINT,
    first_ts TIMESTAMP_NTZ, last_ts TIMESTAMP_NTZ
"""

_SUMMARY_BASE_SCHEMA = "position BIGINT, substation_id STRING, substation_name STRING"
_SOURCE_SUMMARY_SCHEMA = f"{_SUMMARY_BASE_SCHEMA}, diff_pct DOUBLE, {DIFF_RULES_SCHEMA}"
_REPEAT_SUMMARY_SCHEMA = (
    f"{_SUMMARY_BASE_SCHEMA}, source_tag STRING, num_repeats BIGINT"
)


def read_summary(spark: SparkSession, message: Row) -> DataFrame:
    """Read the summary CSV referenced by an outbox message."""
    schema = (
        _REPEAT_SUMMARY_SCHEMA
        if message.check == REPEAT_CHECK
        else _SOURCE_SUMMARY_SCHEMA
    )
    return read_csv(spark, message.summary_path, schema)


def read_attachments(spark: SparkSession, message: Row) -> DataFrame:
    """Return a message's summary records, numbered in file order and joined to their charts.

    Charts are numbered in the order of their first records and aggregated across pages.
    """
    join_key = list(SERIES_KEY) if message.check == REPEAT_CHECK else [STATION]
    # Multiline CSV files are not splittable, so IDs increase within each file.
    order_cols = F.col("_metadata.file_name"), F.monotonically_increasing_id().alias(
        "index"
    )
    records = read_summary(spark, message).select(*join_key, *order_cols)
    records = with_position(records, ["file_name", "index"]).toDF(
        "record_number", *records.columns
    )
    first_records = records.groupBy(*join_key).agg(
        F.min("record_number").alias("first_record")
    )
    chart_numbers = with_position(first_records, ["first_record"]).withColumnRenamed(
        "position", "chart_number"
    )
    charts = (
        spark.read.parquet(message.chart_path)
        .groupBy(*join_key, "title")
        .agg(
            F.sum(F.size("points")).alias("num_points"),
            F.min(F.array_min("points.ts")).alias("first_ts"),
            F.max(F.array_max("points.ts")).alias("last_ts"),
        )
    )
    message_cols = {
        "check_name": F.lit(message.check_name),
        "subject": F.lit(message.subject),
    }
    attachments = (
        records.join(chart_numbers, join_key)
        .join(charts, join_key, "left")
        .withColumns(message_cols)
    )
    return attachments.drop("file_name", "index", "first_record")
