"""DuckDB reference SQL for the ingestion queries."""

from feedwarden.plans.duckdb_sql import IS_DAYLIGHT, POWER, VALID_READINGS

ENRICH_READINGS = f"""
    SELECT auto_index, substation_id, ts, source_tag, {POWER} AS power,
           substation_name, energy_type, capacity,
           coalesce(energy_type = 'SOLAR' AND NOT {IS_DAYLIGHT}, false) AS is_solar_night
    FROM readings LEFT JOIN stations USING (substation_id)
"""

READINGS_VALIDATED_LOAD = """
    SELECT CASE WHEN substation_id IS NULL THEN 'no_station' WHEN ts IS NULL THEN 'no_time'
                WHEN source_tag IS NULL THEN 'no_source' ELSE 'accepted' END AS outcome,
           ts::DATE AS reading_date, count(*) AS num_rows,
           count(*) FILTER (isfinite(attribute_1)) AS num_valued,
           min(auto_index) AS min_index, max(auto_index) AS max_index
    FROM readings GROUP BY ALL
"""

READINGS_INCREMENTAL_MERGE = f"""
    SELECT substation_id, source_tag, ts, count(DISTINCT auto_index) AS num_readings,
           avg(attribute_1) AS mean_power,
           last(attribute_1 ORDER BY received_at, auto_index) AS latest_power,
           max(received_at) AS last_received_at
    FROM {VALID_READINGS} GROUP BY ALL
"""

SCAN_YEARLY = """
    SELECT auto_index, year(ts)::INT AS table_year, substation_id, ts, source_tag, attribute_1
    FROM readings WHERE ts BETWEEN TIMESTAMP '2024-12-31 22:00' AND TIMESTAMP '2025-01-01 02:00'
"""
