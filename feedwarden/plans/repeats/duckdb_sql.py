"""DuckDB SQL equivalents of the repeated-value check's queries and steps."""

from feedwarden.plans.duckdb_sql import (
    HOURS,
    IS_DAYLIGHT,
    HAS_REQUIRED_KEYS,
    POWER,
    SCAN_START,
    SCANNED_READINGS,
    VALID_READINGS,
    labelled_runs_sql,
    runs,
)

_SERIES_KEY = "substation_id, source_tag"
_READING_COLUMNS = f"auto_index, {_SERIES_KEY}, ts"
_MAX_SCANNED_TS = f"(SELECT max(ts) FROM {SCANNED_READINGS})"
_LOOKBACK_READINGS = f"(SELECT * FROM {SCANNED_READINGS} WHERE ts >= {_MAX_SCANNED_TS} - INTERVAL 4 HOUR)"
SWEPT_RULES = (
    "(SELECT DISTINCT * FROM repeat_rules WHERE min_repeating_ts <= last_hours)"
)

QUALIFYING_RUNS = f"(SELECT * FROM {runs(_LOOKBACK_READINGS)} WHERE num_repeats >= 4)"

REPORTED_SERIES = f"""(
    SELECT {_SERIES_KEY}, substation_name, count(*) AS num_runs, max(num_repeats) AS longest_run,
           first(start_ts ORDER BY num_repeats DESC, repeat_group) AS longest_start_ts,
           printf('%s_%s: %s (%d repeats)', substation_id, coalesce(substation_name, ''),
                  source_tag, max(num_repeats)) AS title
    FROM {QUALIFYING_RUNS}
    GROUP BY {_SERIES_KEY}, substation_name HAVING arg_min(power, repeat_group) <> 0
)"""

ORDERED_VALUES = f"SELECT {_SERIES_KEY}, ts, auto_index, attribute_1 FROM {VALID_READINGS} ORDER BY ALL"

PROJECT_POWER = f"SELECT {_READING_COLUMNS}, {POWER} AS power FROM readings"

ROUND_POWER = f"SELECT auto_index, attribute_1, {POWER} AS power FROM readings"

TIME_PARTS = f"""
    SELECT auto_index, ts, epoch_us(ts) - epoch_us(date_trunc('day', ts)) AS micros_since_midnight,
           {IS_DAYLIGHT} AS is_daylight, ts - INTERVAL 4 HOUR AS look_back_start
    FROM readings
"""

FILTER_RECENT = f"{PROJECT_POWER} WHERE ts >= {SCAN_START}"

FILTER_TRAILING = (
    f"{PROJECT_POWER} WHERE ts >= (SELECT max(ts) FROM readings) - INTERVAL 4 HOUR"
)

FILTER_SOLAR_NIGHT = f"""
    {PROJECT_POWER} LEFT JOIN stations USING (substation_id)
    WHERE ts IS NULL OR {IS_DAYLIGHT} OR energy_type IS DISTINCT FROM 'SOLAR'
"""

VALUE_CHANGED = (
    f"SELECT {_READING_COLUMNS}, power, value_changed FROM {labelled_runs_sql()}"
)

RUN_ID = f"SELECT {_READING_COLUMNS}, power, repeat_group FROM {labelled_runs_sql()}"

RUN_LENGTH = f"SELECT {_READING_COLUMNS}, power, num_repeats FROM {labelled_runs_sql()}"

RUN_LABELS = f"""
    SELECT {_READING_COLUMNS}, power, value_changed, repeat_group, num_repeats FROM {labelled_runs_sql()}
"""

FILTER_MIN_RUN = (
    f"SELECT * EXCLUDE (value_changed) FROM ({RUN_LABELS}) WHERE num_repeats >= 4"
)

VALIDATE_RUNS = f"""
    SELECT {_SERIES_KEY}, repeat_group, min(power) = max(power) AS has_one_value,
           count(DISTINCT num_repeats) = 1 AS has_one_length,
           count(*) = max(num_repeats) AS is_complete, count(*) >= 4 AS is_long_enough
    FROM ({FILTER_MIN_RUN}) GROUP BY ALL
"""

REPEAT_CONTEXT = f"""
    SELECT {_READING_COLUMNS}, power, repeat_group, num_repeats
    FROM ({FILTER_RECENT})
    LEFT JOIN (
        SELECT DISTINCT {_SERIES_KEY}, ts, repeat_group, num_repeats
        FROM {labelled_runs_sql(_LOOKBACK_READINGS)} WHERE num_repeats >= 4
    ) USING ({_SERIES_KEY}, ts)
    WHERE {HAS_REQUIRED_KEYS}
"""

SERIES_WITH_RUNS = f"""
    SELECT * FROM ({REPEAT_CONTEXT}) QUALIFY count(num_repeats) OVER (PARTITION BY {_SERIES_KEY}) > 0
"""

SUPPRESS_ZERO_SERIES = (
    f"SELECT {_SERIES_KEY}, num_runs, longest_run FROM {REPORTED_SERIES}"
)

REPEAT_EVIDENCE = f"""
    SELECT auto_index, substation_id, substation_name, source_tag, ts, power, repeat_group,
           num_repeats
    FROM ({REPEAT_CONTEXT}) JOIN {REPORTED_SERIES} USING ({_SERIES_KEY})
"""

_REPORT_ORDER = "num_repeats DESC NULLS LAST, substation_id DESC, source_tag DESC"

RANK_REPEATS = f"""
    SELECT row_number() OVER (ORDER BY {_REPORT_ORDER}, ts, auto_index, repeat_group) AS position,
           * EXCLUDE (substation_name)
    FROM ({REPEAT_EVIDENCE})
"""

REPEAT_SUMMARY = f"""
    SELECT DISTINCT substation_id, substation_name, source_tag, num_repeats FROM ({REPEAT_EVIDENCE})
"""

REPEAT_ALERTS = f"""
    SELECT row_number() OVER (ORDER BY {_REPORT_ORDER}) AS position, * FROM ({REPEAT_SUMMARY})
"""

REPEAT_CHART_DATA = f"""
    SELECT {_SERIES_KEY}, title, 'Timestamp on ' || strftime(longest_start_ts, '%B %d') AS x_label,
           list({{'ts': ts, 'power': power, 'tick': strftime(ts, '%H:%M')}} ORDER BY ts, auto_index)
               AS points
    FROM ({FILTER_RECENT}) JOIN {REPORTED_SERIES} USING ({_SERIES_KEY})
    GROUP BY ALL
"""

_RULE_WINDOWS = f"""(
    SELECT * FROM {SWEPT_RULES} JOIN {SCANNED_READINGS} ON ts >= {_MAX_SCANNED_TS} - to_hours(last_hours)
)"""

REPEAT_SWEEP = f"""
    SELECT last_hours, min_repeating_ts, {_READING_COLUMNS}, power, repeat_group, num_repeats
    FROM {labelled_runs_sql(_RULE_WINDOWS, by="last_hours, min_repeating_ts,")}
    WHERE num_repeats >= min_repeating_ts
"""

RUNS_PER_RULE = f"""
    SELECT last_hours, min_repeating_ts,
           count(DISTINCT ({_SERIES_KEY}, repeat_group)) FILTER (ts IS NOT NULL) AS num_alerts,
           count(DISTINCT ({_SERIES_KEY})) FILTER (ts IS NOT NULL) AS num_series
    FROM {SWEPT_RULES} LEFT JOIN ({REPEAT_SWEEP}) USING (last_hours, min_repeating_ts)
    GROUP BY ALL
"""

ZERO_SUPPRESSION_AUDIT = f"""
    SELECT {_SERIES_KEY}, count(*) FILTER (power = 0) AS zero_runs,
           count(*) FILTER (power <> 0) AS hidden_runs,
           max(num_repeats) FILTER (power <> 0) AS longest_hidden
    FROM {QUALIFYING_RUNS} GROUP BY ALL HAVING arg_min(power, repeat_group) = 0
"""

STUCK_RUNS = f"""
    SELECT {_SERIES_KEY}, first_index, start_ts, end_ts, power, num_repeats,
           lead(start_ts) OVER (PARTITION BY {_SERIES_KEY} ORDER BY repeat_group) AS next_ts
    FROM {runs()} QUALIFY num_repeats >= 4
"""

STUCK_RUNS_UNBROKEN = f"""
    WITH instants AS (
        SELECT * FROM ({FILTER_SOLAR_NIGHT}) WHERE {HAS_REQUIRED_KEYS}
        QUALIFY auto_index = max(auto_index) OVER (PARTITION BY {_SERIES_KEY}, ts)
    ), flagged AS (
        SELECT *, coalesce(
            power <> lag(power) OVER series OR ts > lag(ts) OVER series + INTERVAL 15 MINUTE, true
        ) AS is_start
        FROM instants WINDOW series AS (PARTITION BY {_SERIES_KEY} ORDER BY ts)
    ), numbered AS (
        SELECT *, count_if(is_start) OVER (PARTITION BY {_SERIES_KEY} ORDER BY ts) AS run FROM flagged
    )
    SELECT {_SERIES_KEY}, min(ts) AS start_ts, max(ts) AS end_ts, max(power) + 0 AS power,
           count(*) AS num_repeats
    FROM numbered GROUP BY {_SERIES_KEY}, run HAVING count(*) >= 4
"""

HOURLY_SCANS = f"""(
    SELECT * FROM {HOURS} JOIN readings ON ts BETWEEN as_of - INTERVAL 4 HOUR AND as_of
)"""

REPEAT_HOURLY_REPLAY = f"""
    SELECT as_of, {_SERIES_KEY}, count(*) AS num_runs, max(num_repeats) AS longest_run
    FROM {runs(HOURLY_SCANS, by="as_of,")} WHERE num_repeats >= 4
    GROUP BY ALL HAVING arg_min(power, repeat_group) <> 0
"""
