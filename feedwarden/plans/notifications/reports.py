"""Publish check results. Email is sent by a separate mailer that reads the outbox table.

Each check run writes these directories under the output path::

    <check>/run=<as_of>/summary/span=<time span>/   summary CSV
    <check>/run=<as_of>/charts/                     chart data
    outbox/check=<check>/run=<as_of>/               one message, or none if there are no findings

A rerun for the same `as_of` overwrites only these directories.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from feedwarden.concurrency import run_concurrently
from feedwarden.functions.clock import instant
from feedwarden.functions.text import format_span_filename, format_span_subject
from feedwarden.operators.blocks import BLOCK, BlockPartitioning
from feedwarden.periods import format_run_folder
from feedwarden.sources.csv_files import write_csv
from feedwarden.storage.parquet import create_empty_df, read_or_empty

MESSAGE_SCHEMA = """
    check_name STRING, span_start TIMESTAMP_NTZ, span_end TIMESTAMP_NTZ, subject STRING,
    recipients ARRAY<STRING>, num_findings BIGINT, findings ARRAY<STRING>, summary_path STRING,
    chart_path STRING
"""

# Output directory names for the two hourly checks.
SOURCE_CHECK = "source_check"
REPEAT_CHECK = "repeat_check"


@dataclass(frozen=True)
class Report:
    """The results of one check run, ready to publish."""

    check: str
    """The check's output directory name."""
    check_name: str
    """The check's display name, used in message subjects."""
    as_of: datetime
    summary: DataFrame
    charts: DataFrame
    titles: DataFrame
    """One `title` per finding."""
    spanned: DataFrame
    """The rows whose `ts` values define the report's time span."""

    def folder(self, output: str) -> str:
        """Return the output directory for this run."""
        return f"{output}/{self.check}/{format_run_folder(self.as_of)}"


def compute_time_span(df: DataFrame) -> DataFrame:
    """Return one row with the minimum and maximum `ts`, or nulls if `df` is empty."""
    return df.agg(F.min("ts").alias("span_start"), F.max("ts").alias("span_end"))


def paginate_chart_points(
    df: DataFrame, partitioning: BlockPartitioning, point: Column
) -> DataFrame:
    """Collect `point` structs into one sorted array per key and `page`.

    Each page corresponds to a block, which bounds row size. Only hot keys have pages beyond 0.
    """
    page = F.col(BLOCK) if partitioning.is_split else F.lit(0)
    grouped = partitioning.assign(df).groupBy(*partitioning.keys, page.alias("page"))
    return grouped.agg(F.sort_array(F.collect_list(point)).alias("points"))


def _write_summary(report: Report, path: str) -> Row:
    """Write the sorted summary as CSV, partitioned by the report's span, and return the span."""
    span_name = format_span_filename(F.col("span_start"), F.col("span_end"))
    span = compute_time_span(report.spanned).withColumn("name", span_name).first()
    summary = report.summary.withColumn("span", F.lit(span.name).cast("string"))
    write_csv(
        summary.orderBy("span", "position"),
        path,
        mode="overwrite",
        partition_by=["span"],
    )
    return span


def _aggregate_findings(titles: DataFrame, list_findings: bool) -> DataFrame:
    """Return one row with the distinct title count, or no rows if there are no titles.

    The row also includes the titles if `list_findings` is set.
    """
    findings = F.sort_array(F.collect_list("title")) if list_findings else F.lit(None)
    return (
        titles.select("title")
        .distinct()
        .agg(
            F.count("*").alias("num_findings"),
            findings.cast("array<string>").alias("findings"),
        )
        .where(F.col("num_findings") > 0)
    )


def _header_columns(
    report: Report, span: Row, recipients: Sequence[str]
) -> list[Column]:
    """Build the message header columns: check name, time span, subject and recipients."""
    check_name = F.lit(report.check_name)
    start = instant(span.span_start)
    end = instant(span.span_end)
    return [
        check_name.alias("check_name"),
        start.alias("span_start"),
        end.alias("span_end"),
        format_span_subject(check_name, start, end).alias("subject"),
        F.lit(list(recipients)).cast("array<string>").alias("recipients"),
    ]


def _message_folder(output: str, check: str, as_of: datetime) -> str:
    return f"{output}/outbox/check={check}/{format_run_folder(as_of)}"


def publish(
    report: Report,
    output: str,
    recipients: Sequence[str] = (),
    list_findings: bool = False,
) -> str | None:
    """Write a report's summary, charts and message.

    The message holds the finding count and the summary and chart paths. It is written last so
    that it only references complete files. With `list_findings` it also includes every title, so
    its size grows with the number of stations.

    Returns the summary path, or None if the report has no time span.
    """
    spark = report.summary.sparkSession
    run_dir = report.folder(output)
    span, _ = run_concurrently(
        spark,
        lambda: _write_summary(report, f"{run_dir}/summary"),
        lambda: report.charts.write.mode("overwrite").parquet(f"{run_dir}/charts"),
    )
    if span.name:
        summary_path = f"{run_dir}/summary/span={span.name}"
        message = _aggregate_findings(report.titles, list_findings).select(
            *_header_columns(report, span, recipients),
            "*",
            F.lit(summary_path).alias("summary_path"),
            F.lit(f"{run_dir}/charts").alias("chart_path"),
        )
    else:
        summary_path = None
        message = create_empty_df(spark, MESSAGE_SCHEMA)
    message.write.mode("overwrite").parquet(
        _message_folder(output, report.check, report.as_of)
    )
    return summary_path


def read_outbox(spark: SparkSession, output: str) -> DataFrame:
    """Read the messages for all checks and runs published under `output`."""
    return read_or_empty(
        spark, f"{output}/outbox", f"{MESSAGE_SCHEMA}, check STRING, run STRING"
    )


def read_run_messages(spark: SparkSession, output: str, as_of: datetime) -> DataFrame:
    """Read both hourly checks' messages for `as_of` without listing other runs' partitions."""
    source_messages, repeat_messages = (
        read_or_empty(
            spark, _message_folder(output, check, as_of), MESSAGE_SCHEMA
        ).withColumn("check", F.lit(check))
        for check in (SOURCE_CHECK, REPEAT_CHECK)
    )
    return source_messages.unionByName(repeat_messages)
