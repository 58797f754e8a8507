"""Queries that combine the source check and the repeated-value check."""

from collections.abc import Sequence
from datetime import datetime
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedwarden.concurrency import run_concurrently
from feedwarden.functions.text import (
    format_axis_label,
    format_span_filename,
    format_span_subject,
)
from feedwarden.operators.ranking import with_page
from feedwarden.periods import DEFAULT_AS_OF, resolve_run_time
from feedwarden.plans.discrepancy import job as source_job
from feedwarden.plans.discrepancy.check import build_alert_titles, filter_alerted_pairs
from feedwarden.plans.notifications.attachments import (
    ATTACHMENTS_SCHEMA,
    read_attachments,
)
from feedwarden.plans.notifications.reports import (
    read_run_messages,
    publish,
    compute_time_span,
)
from feedwarden.plans.repeats import job as repeat_job
from feedwarden.sources.tables import load_telemetry
from feedwarden.storage.parquet import create_empty_df
from feedwarden.storage.workspace import new_scratch_path


def _run_both_checks(
    spark: SparkSession, data_dir: str, as_of: datetime
) -> tuple[source_job.SourceFindings, repeat_job.RepeatCheckResult]:
    inputs = (*load_telemetry(spark, data_dir), as_of)
    checks = (source_job.compare_sources, repeat_job.find_repeats)
    return run_concurrently(spark, *(partial(check, *inputs) for check in checks))


def _union_check_results(
    source_check_df: DataFrame, repeat_check_df: DataFrame
) -> DataFrame:
    tagged_source_df = source_check_df.select(
        F.lit(source_job.CHECK_NAME).alias("check_name"), "*"
    )
    tagged_repeat_df = repeat_check_df.select(
        F.lit(repeat_job.CHECK_NAME).alias("check_name"), "*"
    )
    return tagged_source_df.unionByName(tagged_repeat_df)


def notification_outbox(
    spark: SparkSession,
    data_dir: str,
    as_of: datetime | None = None,
    recipients: Sequence[str] = (),
    output: str | None = None,
) -> DataFrame:
    """Run both checks for one hour and return the published messages with their findings."""
    as_of = resolve_run_time(as_of, DEFAULT_AS_OF, output)
    output = output or new_scratch_path(spark, "reports")

    def publish_result(
        result: source_job.SourceFindings | repeat_job.RepeatCheckResult,
    ) -> None:
        publish(result.report(), output, recipients, list_findings=True)

    results = _run_both_checks(spark, data_dir, as_of)
    run_concurrently(spark, *(partial(publish_result, result) for result in results))
    return read_run_messages(spark, output, as_of).select(
        "check_name", "span_start", "span_end", "subject", "num_findings", "findings"
    )


def message_attachments(
    spark: SparkSession,
    data_dir: str,
    as_of: datetime | None = None,
    output: str | None = None,
) -> DataFrame:
    """Run both checks for one hour and return the attachments referenced by their messages."""
    as_of = resolve_run_time(as_of, DEFAULT_AS_OF, output)
    output = output or new_scratch_path(spark, "reports")
    inputs = (*load_telemetry(spark, data_dir), as_of, output)
    checks = (source_job.run_source_check, repeat_job.run_repeat_check)
    run_concurrently(spark, *(partial(check, *inputs) for check in checks))

    attachments = create_empty_df(spark, ATTACHMENTS_SCHEMA)
    for message in read_run_messages(spark, output, as_of).collect():
        attachments = attachments.unionByName(
            read_attachments(spark, message), allowMissingColumns=True
        )
    return attachments


def notification_pages(
    spark: SparkSession,
    data_dir: str,
    as_of: datetime = DEFAULT_AS_OF,
    page_size: int = 100,
) -> DataFrame:
    """Paginate each check's findings to limit message size."""
    titles = (
        finding_title(spark, data_dir, as_of).select("check_name", "title").distinct()
    )
    findings = F.sort_array(F.collect_list("title")).alias("findings")
    return (
        with_page(titles, ["check_name"], ["title"], page_size)
        .groupBy("check_name", "page")
        .agg(F.count("*").alias("num_findings"), findings)
    )


def report_span(
    spark: SparkSession, data_dir: str, as_of: datetime = DEFAULT_AS_OF
) -> DataFrame:
    """Return the earliest and latest timestamps covered by each check's report."""
    source_result, repeat_result = _run_both_checks(spark, data_dir, as_of)
    evidence = filter_alerted_pairs(source_result.pairs, source_result.summary)
    return _union_check_results(
        compute_time_span(evidence), compute_time_span(repeat_result.run_rows)
    ).dropna()


def format_span(
    spark: SparkSession, data_dir: str, as_of: datetime = DEFAULT_AS_OF
) -> DataFrame:
    """Format each report's time span as a subject, file name and axis label."""
    start = F.col("span_start")
    end = F.col("span_end")
    return report_span(spark, data_dir, as_of).select(
        "check_name",
        format_span_subject(F.col("check_name"), start, end).alias("subject"),
        format_span_filename(start, end).alias("file_name"),
        format_axis_label(start).alias("x_label"),
    )


def finding_title(
    spark: SparkSession, data_dir: str, as_of: datetime = DEFAULT_AS_OF
) -> DataFrame:
    """Return the finding titles from both checks, one per row."""
    source_result, repeat_result = _run_both_checks(spark, data_dir, as_of)
    columns = ("substation_id", "title")
    return _union_check_results(
        build_alert_titles(source_result.summary),
        repeat_result.reported.select(*columns),
    )
