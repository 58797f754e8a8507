"""DuckDB reference queries for the models' expected output rows and evaluation data."""

from feedwarden.plans.duckdb_sql import SLOT, VALID_READINGS, pivot_sources_sql

REPORTING_STATIONS = f"SELECT DISTINCT substation_id FROM {VALID_READINGS}"

SOLAR_LABELS = (
    "SELECT substation_id, upper(trim(energy_type, ' ')) = 'SOLAR' FROM stations"
)

LATER_INSPECTIONS = (
    "SELECT inspection_id FROM feed_inspections WHERE reading_date >= '2025-01-01'"
)

DAILY_PROFILES = f"""
    SELECT substation_id, ts::DATE, list(least(greatest(scada / capacity, 0), 1) ORDER BY ts)
    FROM {pivot_sources_sql(instant="date_trunc('hour', ts)")} JOIN stations USING (substation_id)
    WHERE scada IS NOT NULL AND isfinite(capacity) AND capacity > 0
    GROUP BY ALL HAVING count(*) = 24
"""

SLOTS_TO_ESTIMATE = f"""
    WITH slots AS (
        SELECT substation_id, ts, scada, hour(ts) % 3 = 0 AND minute(ts) = 30 AS is_hidden
        FROM {pivot_sources_sql(instant=SLOT)} WHERE scada IS NOT NULL
    ), grid AS (
        SELECT substation_id, unnest(range(min(ts), max(ts), INTERVAL 15 MINUTE)) AS ts
        FROM slots WHERE NOT is_hidden GROUP BY substation_id
    )
    SELECT substation_id, ts AS slot_start, capacity, scada,
           CASE WHEN scada IS NULL THEN 'missing' WHEN is_hidden THEN 'held_out' END AS kind,
           last_value(CASE WHEN NOT is_hidden THEN scada END IGNORE NULLS)
               OVER (PARTITION BY substation_id ORDER BY ts) AS previous
    FROM grid LEFT JOIN slots USING (substation_id, ts) JOIN stations USING (substation_id)
    WHERE isfinite(capacity) AND capacity > 0 QUALIFY kind IS NOT NULL
"""
