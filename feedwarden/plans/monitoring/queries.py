"""Entry points for jobs that span all checks, over a directory of input tables."""

from collections.abc import Sequence
from datetime import datetime, timedelta
from functools import reduce

from pyspark.sql import DataFrame, SparkSession

from feedwarden.periods import DEFAULT_AS_OF, DEFAULT_RUNS, HourlyRuns, resolve_run_time
from feedwarden.plans.discrepancy import rules as source_rules
from feedwarden.plans.monitoring.backtest import score_repeat_rules, score_source_rules
from feedwarden.plans.monitoring.cycle import MonitoringCycle
from feedwarden.plans.repeats import rules as repeat_rules
from feedwarden.sources.readings import ParquetReadings
from feedwarden.sources.tables import Tables, get_history_session
from feedwarden.storage.workspace import new_scratch_path

LAST_THREE_HOURS = tuple(DEFAULT_AS_OF - timedelta(hours=hours) for hours in (2, 1, 0))


def hourly_monitoring_cycle(
    spark: SparkSession,
    data_dir: str,
    run_times: Sequence[datetime] | None = None,
    output: str | None = None,
) -> DataFrame:
    """Run the production job sequentially for each of `run_times` and return all findings."""
    source = ParquetReadings(spark, f"{data_dir}/readings.parquet")
    run_times = resolve_run_time(run_times, LAST_THREE_HOURS, output)
    job = MonitoringCycle(
        Tables(spark, data_dir), source, output or new_scratch_path(spark, "cycle")
    )
    for as_of in run_times:
        job.run(as_of)
    return reduce(DataFrame.unionByName, map(job.findings, run_times))


def rule_backtest(
    spark: SparkSession, data_dir: str, runs: HourlyRuns = DEFAULT_RUNS
) -> DataFrame:
    """Return hits, false alarms, misses, precision and recall for each candidate rule."""
    spark = get_history_session(spark, data_dir)
    tables = Tables(spark, data_dir)
    inputs = tables.readings(), tables.stations(), tables.feed_inspections()
    source_metrics = score_source_rules(
        *inputs, source_rules.load_rules(tables.diff_rules()), runs
    )
    repeat_metrics = score_repeat_rules(
        *inputs, repeat_rules.load_rules(tables.repeat_rules()), runs
    )
    metrics = source_metrics.selectExpr("'discrepancy' AS check_name", "*").unionByName(
        repeat_metrics.selectExpr("'repeat' AS check_name", "*"),
        allowMissingColumns=True,
    )
    return metrics.select(
        *("check_name", *source_rules.RULE_COLUMNS, *repeat_rules.RULE_COLUMNS),
        *("hits", "false_alarms", "misses", "precision", "recall"),
    )
