"""DuckDB reference queries for the monitoring cycle and the rule backtest."""

from feedwarden.plans.discrepancy.duckdb_sql import STATISTIC, TABLE_RULES
from feedwarden.plans.duckdb_sql import (
    AS_OF,
    HOURS,
    median,
    round2,
    runs,
    solar_pairs_sql,
    successive_notifications_sql,
)
from feedwarden.plans.repeats.duckdb_sql import HOURLY_SCANS, SWEPT_RULES

_RUNS = f"(SELECT {AS_OF} - to_hours(range) AS as_of FROM range(3))"
_RECEIVED_READINGS = (
    f"(SELECT * FROM {_RUNS} JOIN readings ON received_at <= as_of + INTERVAL 5 MINUTE)"
)
_SCANS = f"(SELECT * FROM {_RECEIVED_READINGS} WHERE ts >= as_of - INTERVAL 4 HOUR)"
_LAST_SEEN = f"""(
    SELECT as_of, substation_id, max(ts) FILTER (isfinite(attribute_1)) AS last_data_ts
    FROM (SELECT as_of, substation_id FROM {_RUNS}, stations)
    LEFT JOIN {_RECEIVED_READINGS} USING (as_of, substation_id) GROUP BY ALL
)"""
_EARLIER_LOG = (
    f"(SELECT * FROM status_log WHERE notified_at < {AS_OF} - INTERVAL 2 HOUR)"
)
_CONTACTS = f"""(
    SELECT as_of, substation_id, gap_level, nullif(lower(trim(email, ' ')), '') AS email
    FROM {_RUNS}, contacts
)"""


def _lookback_sql(relation: str, hours: int) -> str:
    return f"(FROM {relation} QUALIFY ts >= max(ts) OVER (PARTITION BY as_of) - to_hours({hours}))"


HOURLY_MONITORING_CYCLE = f"""
    SELECT as_of, check_name, substation_id, source_tag, diff_pct, num_repeats, last_data_ts,
           gap_level, recipients
    FROM (
        SELECT as_of, 'discrepancy' AS check_name, substation_id,
               {round2(median("pct"))} AS diff_pct
        FROM {_lookback_sql(solar_pairs_sql(_SCANS, by="as_of,"), 3)}
        GROUP BY as_of, substation_id HAVING {median("pct")} >= 15
        UNION ALL BY NAME
        SELECT as_of, 'repeat' AS check_name, substation_id, source_tag,
               max(num_repeats) AS num_repeats
        FROM {runs(_lookback_sql(_SCANS, 4), by="as_of,")} WHERE num_repeats >= 4
        GROUP BY as_of, substation_id, source_tag HAVING arg_min(power, repeat_group) <> 0
        UNION ALL BY NAME
        SELECT 'silence' AS check_name, *
        FROM ({successive_notifications_sql(_LAST_SEEN, _EARLIER_LOG, _CONTACTS)})
    )
"""

_SOURCE_RULE = "threshold_pct, last_n_hours, diff_func"
_REPEAT_RULE = "last_hours, min_repeating_ts"

_SOURCE_ALERTS = f"""(
    SELECT {_SOURCE_RULE}, as_of, substation_id
    FROM (
        SELECT as_of, substation_id, ts, pct, max(ts) OVER (PARTITION BY as_of) AS anchor
        FROM {solar_pairs_sql(HOURLY_SCANS, by="as_of,")}
    ) JOIN {TABLE_RULES} ON ts >= anchor - to_hours(last_n_hours)
    WHERE pct IS NOT NULL GROUP BY ALL HAVING {STATISTIC} >= threshold_pct
)"""

_RULE_SCANS = f"""(
    SELECT * FROM (FROM {SWEPT_RULES}, {HOURS})
    JOIN readings ON ts BETWEEN as_of - to_hours(last_hours) AND as_of
    WHERE (substation_id, source_tag, as_of::DATE)
        IN (SELECT (substation_id, source_tag, reading_date) FROM feed_inspections)
)"""
_REPEAT_ALERTS = f"""(
    SELECT {_REPEAT_RULE}, as_of, substation_id, source_tag
    FROM {runs(_RULE_SCANS, by=f"{_REPEAT_RULE}, as_of,")} WHERE num_repeats >= min_repeating_ts
    GROUP BY ALL HAVING first(power ORDER BY repeat_group) <> 0
)"""


def _confusion_counts_sql(
    check_name: str,
    rules: str,
    rule_cols: str,
    alerts: str,
    entity_key: str,
    fault: str,
) -> str:
    return f"""
        SELECT '{check_name}' AS check_name, {rule_cols}, count(*) FILTER (is_faulty AND flagged) AS hits,
               count(*) FILTER (NOT is_faulty AND flagged) AS false_alarms,
               count(*) FILTER (is_faulty AND flagged IS NULL) AS misses
        FROM {rules}
        LEFT JOIN (
            SELECT {entity_key}, reading_date, bool_or(verdict = '{fault}') AS is_faulty
            FROM feed_inspections WHERE verdict IS NOT NULL GROUP BY ALL
        ) ON true
        LEFT JOIN (
            SELECT DISTINCT {rule_cols}, {entity_key}, as_of::DATE AS reading_date, true AS flagged
            FROM {alerts}
        ) USING ({rule_cols}, {entity_key}, reading_date)
        GROUP BY {rule_cols}
    """


_FEED_KEY = "substation_id, source_tag"

RULE_BACKTEST = f"""
    SELECT check_name, {_SOURCE_RULE}, {_REPEAT_RULE}, hits, false_alarms, misses,
           hits / nullif(hits + false_alarms, 0) AS precision,
           hits / nullif(hits + misses, 0) AS recall
    FROM (
        {_confusion_counts_sql("discrepancy", TABLE_RULES, _SOURCE_RULE, _SOURCE_ALERTS, "substation_id",
                 "miscalibrated")}
        UNION ALL BY NAME
        {_confusion_counts_sql("repeat", SWEPT_RULES, _REPEAT_RULE, _REPEAT_ALERTS, _FEED_KEY, "frozen")}
    )
"""
