"""DuckDB SQL equivalents of the source check's queries and steps."""

from feedwarden.plans.duckdb_sql import (
    AS_OF,
    HOURS,
    IS_DAYLIGHT,
    PCT,
    SCANNED_READINGS,
    SLOT,
    VALID_READINGS,
    median,
    round2,
    pivot_sources_sql,
    solar_pairs_sql,
)

_RULE = "threshold_pct, last_n_hours, diff_func"
_REPORT_ORDER = (
    "diff_func DESC, diff_pct DESC, substation_id DESC, threshold_pct, last_n_hours"
)
_AGGREGATES = {
    "median": median("pct"),
    "max": "max(pct)",
    "mean": "avg(pct)",
    "min": "min(pct)",
    "sum": "sum(pct)",
    "count": "count(pct)::DOUBLE",
    "std": "stddev_samp(pct)",
    "var": "var_samp(pct)",
}
_AGGREGATE_CASES = " ".join(
    f"WHEN '{name}' THEN {aggregate}" for name, aggregate in _AGGREGATES.items()
)
STATISTIC = f"CASE diff_func {_AGGREGATE_CASES} END"

TABLE_RULES = (
    f"(SELECT DISTINCT {_RULE} FROM diff_rules WHERE diff_func IN {tuple(_AGGREGATES)})"
)
_AD_HOC_RULES = """(
    SELECT 15::DOUBLE AS threshold_pct, 3 AS last_n_hours, unnest(['median', 'max']) AS diff_func
)"""
_HOURLY_RULE = f"(SELECT * FROM {_AD_HOC_RULES} WHERE diff_func = 'median')"


def _statistics_sql(rules: str) -> str:
    return f"""(
        WITH pairs AS {solar_pairs_sql(SCANNED_READINGS)}
        SELECT {_RULE}, substation_id, substation_name, {STATISTIC} AS statistic
        FROM pairs JOIN {rules} ON ts >= (SELECT max(ts) FROM pairs) - to_hours(last_n_hours)
        WHERE pct IS NOT NULL
        GROUP BY {_RULE}, substation_id, substation_name
    )"""


def _alerts_sql(rules: str) -> str:
    return f"""(
        SELECT substation_id, substation_name, {round2("statistic")} AS diff_pct, {_RULE}
        FROM {_statistics_sql(rules)} WHERE statistic >= threshold_pct
    )"""


def _summary_sql(rules: str) -> str:
    return f"""
        SELECT row_number() OVER (ORDER BY {_REPORT_ORDER}) AS position, * FROM {_alerts_sql(rules)}
    """


def _evidence_sql(rules: str) -> str:
    return f"""
        SELECT row_number() OVER (ORDER BY {_REPORT_ORDER}, ts) AS position,
               substation_id, substation_name, energy_type, capacity,
               ts, scada, meter, abs_diff, pct, diff_pct, {_RULE}
        FROM {solar_pairs_sql(SCANNED_READINGS)} JOIN {_alerts_sql(rules)} USING (substation_id, substation_name)
    """


def _hourly_medians_sql(arrival_filter: str = "true") -> str:
    scans = f"""(
        SELECT * FROM {HOURS} JOIN readings ON ts BETWEEN as_of - INTERVAL 4 HOUR AND as_of
        WHERE {arrival_filter}
    )"""
    return f"""(
        SELECT as_of, substation_id, {median("pct")} AS median_pct, count(pct) AS num_pairs
        FROM (
            SELECT * FROM {solar_pairs_sql(scans, by="as_of,")}
            QUALIFY ts >= max(ts) OVER (PARTITION BY as_of) - INTERVAL 3 HOUR
        )
        GROUP BY ALL
    )"""


DISCREPANCY_ALERTS = _summary_sql(_HOURLY_RULE)

DISCREPANCY_ADHOC_REPORT = _evidence_sql(_AD_HOC_RULES)

DISCREPANCY_SWEEP = f"""
    SELECT {_RULE}, substation_id, substation_name, diff_pct FROM {_alerts_sql(TABLE_RULES)}
"""

STATIONS_PER_RULE = (
    f"SELECT {_RULE}, count(*) AS num_pss FROM {_alerts_sql(TABLE_RULES)} GROUP BY ALL"
)

DISCREPANCY_CHART_DATA = f"""
    WITH titles AS (
        SELECT substation_id,
               printf('%s %s %.1f%% [%s]', substation_id, substation_name,
                      arg_max(diff_pct, diff_func),
                      string_agg(diff_func, ',' ORDER BY diff_func DESC)) AS title
        FROM {_alerts_sql(_AD_HOC_RULES)}
        GROUP BY substation_id, substation_name
    )
    SELECT substation_id, title, count(*) AS num_points,
           list({{'ts': ts, 'meter': meter, 'scada': scada}} ORDER BY ts) AS points
    FROM titles JOIN {solar_pairs_sql(SCANNED_READINGS)} USING (substation_id)
    GROUP BY ALL
"""

DISCREPANCY_HOURLY_REPLAY = f"""
    SELECT as_of, substation_id, {round2("median_pct")} AS diff_pct, num_pairs
    FROM {_hourly_medians_sql()} WHERE median_pct >= 15
"""

DISCREPANCY_EPISODES = f"""
    WITH starts AS (
        SELECT *, as_of - INTERVAL 1 HOUR IS DISTINCT FROM
                  lag(as_of) OVER (PARTITION BY substation_id ORDER BY as_of) AS is_start
        FROM ({DISCREPANCY_HOURLY_REPLAY})
    ), numbered AS (
        SELECT *, count_if(is_start) OVER (PARTITION BY substation_id ORDER BY as_of) AS episode
        FROM starts
    )
    SELECT substation_id, min(as_of) AS first_as_of, max(as_of) AS last_as_of,
           count(*) AS num_alerts, max(diff_pct) AS peak_pct, max(as_of) = {AS_OF} AS is_open
    FROM numbered GROUP BY substation_id, episode
"""

LATE_DATA_ALERT_CHANGES = f"""
    SELECT as_of, substation_id,
           CASE WHEN live.median_pct >= 15 THEN 'withdrawn' ELSE 'missed' END AS change,
           {round2("live.median_pct")} AS live_pct, {round2("settled.median_pct")} AS final_pct
    FROM {_hourly_medians_sql("received_at <= as_of + INTERVAL 5 MINUTE")} AS live
    FULL JOIN {_hourly_medians_sql()} AS settled USING (as_of, substation_id)
    WHERE coalesce(live.median_pct >= 15, false) <> coalesce(settled.median_pct >= 15, false)
"""

PIVOT_SOURCES = f"""
    SELECT substation_id, ts, substation_name, energy_type, capacity,
           max(power) FILTER (source_tag = 'PSS_SCADA_CLT') AS scada,
           max(power) FILTER (source_tag = 'PSS_METER_RES') AS meter,
           coalesce(
               list({{'source_tag': source_tag, 'power': power}} ORDER BY source_tag)
                   FILTER (source_tag NOT IN ('PSS_SCADA_CLT', 'PSS_METER_RES')),
               []
           ) AS other_sources
    FROM (
        SELECT substation_id, ts, source_tag, avg(attribute_1) AS power FROM {VALID_READINGS} GROUP BY ALL
    )
    JOIN stations USING (substation_id)
    WHERE substation_name IS NOT NULL AND energy_type IS NOT NULL AND isfinite(capacity)
    GROUP BY ALL
"""

PAIRED_DIFFERENCES = f"""
    SELECT substation_id, ts, row_number() OVER (PARTITION BY substation_id ORDER BY ts) AS seq,
           scada, meter, abs_diff, pct
    FROM {solar_pairs_sql()}
"""

DISCREPANCY_STATS = f"""
    SELECT substation_id, ts::DATE AS reading_date, count(*) AS num_pairs,
           {median("pct")} AS median_pct, max(pct) AS max_pct, avg(pct) AS mean_pct,
           min(pct) AS min_pct, sum(pct) AS sum_pct, stddev_samp(pct) AS std_pct,
           var_samp(pct) AS var_pct
    FROM {solar_pairs_sql()} WHERE pct IS NOT NULL GROUP BY ALL
"""

WORST_STATIONS_DAILY = f"""
    SELECT reading_date,
           row_number() OVER (PARTITION BY reading_date ORDER BY diff_pct DESC, substation_id DESC)
               AS position,
           substation_id, diff_pct, num_pairs
    FROM (
        SELECT substation_id, ts::DATE AS reading_date, {round2(median("pct"))} AS diff_pct,
               count(pct) AS num_pairs
        FROM {solar_pairs_sql()} WHERE {IS_DAYLIGHT} GROUP BY ALL HAVING {median("pct")} >= 15
    )
    QUALIFY position <= 10
"""

SORTED_DAILY_PERCENTAGES = f"""
    SELECT ts::DATE, list(pct ORDER BY pct) FROM {solar_pairs_sql()} WHERE pct IS NOT NULL GROUP BY ALL
"""

ENERGY_RECONCILIATION_DAILY = f"""
    SELECT substation_id, ts::DATE AS reading_date, count(*) AS paired_slots,
           sum(scada) / 4 AS scada_mwh, sum(meter) / 4 AS meter_mwh,
           sum(abs(scada - meter)) / 4 AS mismatch_mwh
    FROM {pivot_sources_sql(instant=SLOT)} WHERE scada IS NOT NULL AND meter IS NOT NULL GROUP BY ALL
"""

FILTER_ENERGY_TYPE = """
    SELECT auto_index, substation_id, source_tag, ts, attribute_1
    FROM readings JOIN stations USING (substation_id) WHERE energy_type = 'SOLAR'
"""

SORT_SERIES = f"""
    SELECT row_number() OVER (ORDER BY substation_id, ts) AS position, * FROM {pivot_sources_sql()}
"""

FILTER_PAIRED = (
    f"SELECT * FROM {pivot_sources_sql()} WHERE scada IS NOT NULL AND meter IS NOT NULL"
)

ABS_DIFF = f"SELECT *, abs(scada - meter) AS abs_diff FROM ({FILTER_PAIRED})"

PCT_DIFF = f"SELECT *, {PCT} AS pct FROM ({FILTER_PAIRED})"

CUSTOM_AGGREGATE = f"""
    SELECT substation_id, diff_func, {STATISTIC} AS statistic
    FROM (SELECT *, unnest({list(_AGGREGATES)}) AS diff_func FROM {solar_pairs_sql()})
    WHERE pct IS NOT NULL
    GROUP BY substation_id, diff_func
"""

RULE_GRID = (
    f"SELECT {_RULE}, substation_id, statistic FROM {_statistics_sql(TABLE_RULES)}"
)

FILTER_THRESHOLD = (
    f"SELECT {_RULE}, substation_id, diff_pct FROM {_alerts_sql(_HOURLY_RULE)}"
)

UNION_RULE_RESULTS = (
    f"SELECT {_RULE}, substation_id, diff_pct FROM {_alerts_sql(_AD_HOC_RULES)}"
)

RANK_DISCREPANCIES = _summary_sql(TABLE_RULES)

HEADLINE_FINDING = f"""
    SELECT substation_id, * EXCLUDE (substation_id) FROM ({RANK_DISCREPANCIES})
    QUALIFY position = min(position) OVER (PARTITION BY substation_id)
"""

SINK_SUMMARY_CSV = _summary_sql(_AD_HOC_RULES)

SINK_EVIDENCE_CSV = _evidence_sql(_HOURLY_RULE)

DISCREPANCY_EVIDENCE = f"SELECT * EXCLUDE (position) FROM ({SINK_EVIDENCE_CSV})"
