"""DuckDB reference queries for each stream's expected output after a full replay."""

from feedwarden.plans.duckdb_sql import (
    VALID_READINGS,
    hourly_notifications_sql,
    median,
    round2,
    runs,
    pivot_sources_sql,
    solar_pairs_sql,
)

_IS_TIMELY = "received_at BETWEEN ts - INTERVAL 4 HOUR AND ts + INTERVAL 4 HOUR"
_TIMELY = f"(SELECT * FROM readings WHERE {_IS_TIMELY})"

STREAM_DISCREPANCY = f"""
    SELECT window_start, window_start + INTERVAL 3 HOUR AS window_end, substation_id,
           {round2(median("pct"))} AS diff_pct, count(pct) AS num_pairs
    FROM (
        SELECT *, date_trunc('hour', ts) - to_hours(unnest([0, 1, 2])) AS window_start
        FROM {solar_pairs_sql(_TIMELY)}
    )
    GROUP BY ALL HAVING {median("pct")} >= 15
"""

STREAM_UNPAIRED_READINGS = f"""
    SELECT substation_id, ts,
           CASE WHEN scada IS NULL THEN 'PSS_SCADA_CLT' ELSE 'PSS_METER_RES' END AS missing_source
    FROM {pivot_sources_sql(_TIMELY)} WHERE scada IS NULL OR meter IS NULL
"""

STREAM_REPEATS = f"""
    SELECT substation_id, source_tag, first_index, start_ts, end_ts, power, num_repeats
    FROM {runs(_TIMELY)} WHERE num_repeats >= 4
"""

STREAM_GAPS = hourly_notifications_sql(known_from="received_at")

STREAM_READINGS_DEDUP = f"""
    SELECT DISTINCT substation_id, source_tag, ts, attribute_1 + 0 AS attribute_1
    FROM {VALID_READINGS} WHERE {_IS_TIMELY}
"""

STREAM_REPORTING_SESSIONS = f"""
    WITH flagged AS (
        SELECT *, ts > lag(ts) OVER (PARTITION BY substation_id, source_tag ORDER BY ts)
                       + INTERVAL 60 MINUTE AS follows_pause
        FROM {VALID_READINGS} WHERE {_IS_TIMELY}
    ), numbered AS (
        SELECT *, count(*) FILTER (follows_pause)
                      OVER (PARTITION BY substation_id, source_tag ORDER BY ts) AS pauses
        FROM flagged
    )
    SELECT substation_id, source_tag, min(ts) AS start_ts, max(ts) AS end_ts,
           count(*) AS num_readings
    FROM numbered GROUP BY substation_id, source_tag, pauses
"""
