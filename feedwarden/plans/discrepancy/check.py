"""Build discrepancy alerts, evidence and charts from paired readings."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from feedwarden.functions.power import round2
from feedwarden.functions.text import format_discrepancy_title
from feedwarden.operators.aggregates import aggregate_by_name, aggregate_counts
from feedwarden.operators.blocks import BlockPartitioning
from feedwarden.operators.joins import join_lookup
from feedwarden.operators.ranking import with_position
from feedwarden.operators.readings import (
    semi_join_stations,
    latest_timestamp,
    filter_lookback_window,
    with_station_columns,
    with_station_name,
)
from feedwarden.plans.discrepancy.rules import RULE_COLUMNS, DiscrepancyRule
from feedwarden.plans.notifications.reports import paginate_chart_points
from feedwarden.schemas import DIFF_RULES_SCHEMA, STATION, STATION_DETAIL_COLUMNS
from feedwarden.sources.tables import create_settings_df

PAIR_COLUMNS = ("ts", "scada", "meter", "abs_diff", "pct")
EVIDENCE_COLUMNS = (
    STATION,
    *STATION_DETAIL_COLUMNS,
    *PAIR_COLUMNS,
    "diff_pct",
    *RULE_COLUMNS,
)


def _report_order() -> list[Column]:
    descending_keys = [F.desc("diff_func"), F.desc("diff_pct"), F.desc(STATION)]
    return [*descending_keys, F.asc("threshold_pct"), F.asc("last_n_hours")]


def explode_lookbacks(rules: Sequence[DiscrepancyRule]) -> Column:
    """Explode each row into one row per distinct lookback in `rules`."""
    return F.explode(
        F.lit(sorted({rule.last_n_hours for rule in rules})).cast("array<int>")
    )


def aggregate_by_rule(
    recent_pairs: DataFrame, keys: Sequence[str], rules: Sequence[DiscrepancyRule]
) -> DataFrame:
    """Aggregate the pairs within each `last_n_hours` to an unrounded `statistic` per rule and `keys`."""
    agg_names = sorted({rule.diff_func for rule in rules}) or ["count"]
    group_keys = [*keys, "last_n_hours"]
    statistics = aggregate_by_name(recent_pairs, group_keys, "pct", agg_names).unpivot(
        group_keys,
        [F.col(name).cast("double") for name in agg_names],
        "diff_func",
        "statistic",
    )
    thresholds = create_settings_df(recent_pairs.sparkSession, rules, DIFF_RULES_SCHEMA)
    rule_stats = join_lookup(
        statistics, thresholds, ["last_n_hours", "diff_func"], "inner", STATION
    )
    return rule_stats.select(*RULE_COLUMNS, *keys, "statistic")


def compute_rule_statistics(
    pairs: DataFrame, rules: Sequence[DiscrepancyRule]
) -> DataFrame:
    """Compute each rule's unrounded `statistic` for every station with pairs in its lookback window.

    Lookback windows end at the latest pair across all stations. Regardless of the number of rules,
    pairs are replicated only per distinct lookback and aggregated once, then joined to thresholds.
    """
    exploded_pairs = pairs.withColumn("last_n_hours", explode_lookbacks(rules))
    recent_pairs = filter_lookback_window(
        exploded_pairs, latest_timestamp(pairs), F.col("last_n_hours")
    )
    return aggregate_by_rule(recent_pairs, [STATION], rules)


def find_alerts(pairs: DataFrame, rules: Sequence[DiscrepancyRule]) -> DataFrame:
    """Return one row per rule and station at or above the threshold, rounding `diff_pct` afterwards."""
    return (
        compute_rule_statistics(pairs, rules)
        .where(F.col("statistic") >= F.col("threshold_pct"))
        .select(*RULE_COLUMNS, STATION, round2(F.col("statistic")).alias("diff_pct"))
    )


def find_alerts_from_counts(
    counts: DataFrame, blocks: BlockPartitioning, rule: DiscrepancyRule
) -> DataFrame:
    """Return the keys that trigger `rule`, with `diff_pct` and `num_pairs`, from counts per `pct`."""
    statistic = F.col(rule.diff_func)
    num_pairs = F.col("count").alias("num_pairs")
    return (
        aggregate_counts(counts, blocks, sorted({rule.diff_func, "count"}))
        .where(statistic >= rule.threshold_pct)
        .select(*blocks.keys, round2(statistic).alias("diff_pct"), num_pairs)
    )


def summarize_alerts(alerts: DataFrame, stations: DataFrame) -> DataFrame:
    """Add station names and rank the alerts by aggregate function, then by descending difference."""
    enriched_alerts = with_station_name(alerts, stations)
    return with_position(
        enriched_alerts.select(STATION, "substation_name", "diff_pct", *RULE_COLUMNS),
        _report_order(),
    )


def build_alert_evidence(
    pairs: DataFrame, alerts: DataFrame, stations: DataFrame, numbered: bool = False
) -> DataFrame:
    """Join each alert to all of its station's pairs, including those before the lookback window.

    If `numbered` is true, prepend a `position` column following the summary order, then timestamp.
    """
    alert_details = alerts.select(STATION, "diff_pct", *RULE_COLUMNS)
    evidence = join_lookup(pairs, alert_details, [STATION], "inner", spread_by="ts")
    if not numbered:
        return with_station_columns(evidence, stations, spread_by="ts").select(
            *EVIDENCE_COLUMNS
        )
    evidence = with_position(evidence, [*_report_order(), F.asc("ts")])
    return with_station_columns(evidence, stations, spread_by="ts").select(
        "position", *EVIDENCE_COLUMNS
    )


def get_top_alert_per_station(summary: DataFrame) -> DataFrame:
    """Return each station's top-ranked alert, with all aggregates that triggered one in `funcs`."""
    top_alert = F.min(
        F.struct("position", "substation_name", "diff_pct", *RULE_COLUMNS)
    )
    funcs = F.sort_array(F.collect_set("diff_func"), asc=False)
    return (
        summary.groupBy(STATION)
        .agg(top_alert.alias("first"), funcs.alias("funcs"))
        .select(STATION, "first.*", "funcs")
    )


def build_alert_titles(summary: DataFrame) -> DataFrame:
    """Build one `title` per alerted station."""
    title = format_discrepancy_title(
        *map(F.col, (STATION, "substation_name", "diff_pct", "funcs"))
    )
    return get_top_alert_per_station(summary).select(STATION, title.alias("title"))


def filter_alerted_pairs(pairs: DataFrame, summary: DataFrame) -> DataFrame:
    """Filter pairs to alerted stations without duplicating them per alert."""
    return semi_join_stations(pairs, summary, spread_by="ts")


def build_alert_charts(
    pairs: DataFrame, summary: DataFrame, paged: bool = True
) -> DataFrame:
    """Build the chart title and the SCADA and meter power series for each alerted station.

    If `paged` is true, a high-volume station's series are paginated across multiple rows.
    """
    chart_pairs = filter_alerted_pairs(pairs, summary)
    blocks = (
        BlockPartitioning.plan(chart_pairs, [STATION], ["ts"])
        if paged
        else BlockPartitioning([STATION], ["ts"])
    )
    chart_pages = paginate_chart_points(
        chart_pairs, blocks, F.struct("ts", "meter", "scada")
    )
    return chart_pages.join(build_alert_titles(summary), STATION).select(
        STATION,
        "page",
        "title",
        F.size("points").cast("long").alias("num_points"),
        "points",
    )
