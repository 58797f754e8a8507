"""DuckDB reference queries for the expected audit results."""

from feedwarden.plans.duckdb_sql import (
    AS_OF,
    IS_DAYLIGHT,
    HAS_REQUIRED_KEYS,
    POWER,
    SLOT,
    VALID_READINGS,
    labelled_runs_sql,
    median,
    pivot_sources_sql,
    solar_pairs_sql,
)

FEED_COMPLETENESS_DAILY = f"""
    WITH filled AS (
        SELECT DISTINCT substation_id, source_tag, {SLOT} AS slot, true AS is_filled FROM {VALID_READINGS}
    ), expected AS (
        SELECT substation_id, source_tag,
               unnest(generate_series(min(slot), max(slot), INTERVAL 15 MINUTE)) AS slot
        FROM filled GROUP BY substation_id, source_tag
    ), counted AS (
        SELECT *, count(is_filled) OVER (PARTITION BY substation_id, source_tag ORDER BY slot)
                      AS filled_so_far
        FROM expected LEFT JOIN filled USING (substation_id, source_tag, slot)
    ), stretches AS (
        SELECT substation_id, source_tag, slot::DATE AS reading_date, filled_so_far,
               count(*) AS num_slots, count(is_filled) AS num_filled
        FROM counted GROUP BY ALL
    )
    SELECT substation_id, source_tag, reading_date, sum(num_slots)::BIGINT AS expected_slots,
           sum(num_filled)::BIGINT AS filled_slots, max(num_slots - num_filled) AS longest_hole
    FROM stretches GROUP BY ALL
"""

FLEET_AVAILABILITY_ROLLUP = f"""
    WITH expected AS (
        SELECT *, unnest(generate_series(TIMESTAMP '2024-12-28', {AS_OF}, INTERVAL 15 MINUTE))
                      AS slot
        FROM stations
    ), marked AS (
        SELECT *, slot::DATE AS reading_date FROM expected LEFT JOIN (
            SELECT DISTINCT substation_id, {SLOT} AS slot, true AS is_filled
            FROM readings WHERE isfinite(attribute_1)
        ) USING (substation_id, slot)
    )
    SELECT ['type_date', 'type', 'date', 'all'][grouping(energy_type, reading_date) + 1] AS grain,
           energy_type, reading_date, count(DISTINCT substation_id) AS num_stations,
           count(*) AS expected_slots, count(is_filled) AS filled_slots,
           count(is_filled) / count(*) AS availability
    FROM marked GROUP BY CUBE (energy_type, reading_date) HAVING count(*) > 0
"""

UNCHECKED_STATIONS_AUDIT = f"""
    WITH counts AS (
        SELECT substation_id, count(scada) AS scada_instants, count(meter) AS meter_instants,
               count(scada + meter) AS paired_instants
        FROM (SELECT substation_id FROM readings UNION SELECT substation_id FROM stations)
        LEFT JOIN {pivot_sources_sql()} USING (substation_id)
        WHERE substation_id IS NOT NULL GROUP BY ALL
    )
    SELECT counts.*, CASE
        WHEN stations.substation_id IS NULL THEN 'no_master'
        WHEN substation_name IS NULL OR energy_type IS NULL OR capacity IS NULL
            OR NOT isfinite(capacity) THEN 'incomplete_master'
        WHEN energy_type <> 'SOLAR' AND upper(trim(energy_type, ' ')) = 'SOLAR'
            THEN 'misspelt_solar'
        WHEN energy_type <> 'SOLAR' THEN 'not_solar'
        WHEN scada_instants = 0 THEN 'no_scada'
        WHEN meter_instants = 0 THEN 'no_meter'
        WHEN paired_instants = 0 THEN 'never_paired'
        ELSE 'checked'
    END AS outcome
    FROM counts LEFT JOIN stations ON counts.substation_id = stations.substation_id
"""

DUPLICATE_READINGS_AUDIT = f"""
    SELECT substation_id, source_tag, ts, count(*) AS num_rows,
           count(*) - count(finite) AS num_missing, count(DISTINCT finite) AS num_values,
           min(finite) AS min_power, max(finite) AS max_power,
           count(DISTINCT finite) > 1 AS is_conflict,
           min(received_at) AS first_received_at, max(received_at) AS last_received_at
    FROM (SELECT *, if(isfinite(attribute_1), attribute_1 + 0, NULL) AS finite FROM readings)
    WHERE {HAS_REQUIRED_KEYS} GROUP BY ALL HAVING count(*) >= 2
"""

LATE_ARRIVAL_AUDIT = f"""
    WITH arrivals AS (
        SELECT *, (epoch_us(received_at) - epoch_us(ts)) / 1e6 AS delay,
               max(ts) OVER (
                   PARTITION BY substation_id, source_tag ORDER BY epoch_us(received_at)
                   RANGE BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING
               ) AS newest_before
        FROM readings WHERE {HAS_REQUIRED_KEYS}
    )
    SELECT substation_id, source_tag, count(*) AS num_readings,
           count(*) FILTER (delay < 0) AS num_future,
           count(*) FILTER (delay > 4 * 3600) AS num_missed,
           count(*) FILTER (newest_before > ts) AS num_out_of_order,
           {median("delay")} AS median_delay_seconds, max(delay) AS max_delay_seconds
    FROM arrivals GROUP BY ALL
"""

COPIED_FEEDS = f"""
    WITH points AS (
        SELECT DISTINCT substation_id, ts, {POWER} + 0 AS power
        FROM {VALID_READINGS} WHERE source_tag = 'PSS_SCADA_CLT'
    ), curves AS (
        SELECT ts::DATE AS reading_date, substation_id,
               list((ts, power) ORDER BY ts, power) AS curve
        FROM points GROUP BY ALL HAVING count(DISTINCT power) >= 8
    )
    SELECT reading_date, substation_id, min(substation_id) OVER copies AS group_id,
           count(*) OVER copies AS group_size, len(curve) AS num_points
    FROM curves WINDOW copies AS (PARTITION BY curve) QUALIFY group_size > 1
"""

OUT_OF_RANGE_AUDIT = f"""
    SELECT substation_id, source_tag, ts::DATE AS reading_date, capacity, count(*) AS num_readings,
           count(*) FILTER (attribute_1 < -0.1 * capacity) AS num_too_low,
           count(*) FILTER (attribute_1 > 1.1 * capacity) AS num_too_high,
           min(attribute_1) AS min_power, max(attribute_1) AS max_power
    FROM {VALID_READINGS} JOIN stations USING (substation_id) WHERE isfinite(capacity) AND capacity > 0
    GROUP BY ALL HAVING num_too_low + num_too_high > 0
"""

DISCREPANCY_CAUSES = f"""
    WITH stuck AS (
        SELECT substation_id, ts, bool_or(source_tag = 'PSS_SCADA_CLT') AS scada_stuck,
               bool_or(source_tag = 'PSS_METER_RES') AS meter_stuck
        FROM {labelled_runs_sql()} WHERE num_repeats >= 4 GROUP BY ALL
    )
    SELECT substation_id, ts::DATE AS reading_date,
           CASE WHEN scada_stuck AND meter_stuck THEN 'both_stuck'
                WHEN scada_stuck THEN 'scada_stuck'
                WHEN meter_stuck THEN 'meter_stuck'
                ELSE 'unexplained' END AS cause,
           count(*) AS num_pairs, min(ts) AS first_ts, max(ts) AS last_ts
    FROM {solar_pairs_sql()} LEFT JOIN stuck USING (substation_id, ts)
    WHERE {IS_DAYLIGHT} AND pct >= 15 GROUP BY ALL
"""

STATION_QUALITY_SCORECARD = f"""
    WITH presence AS (
        SELECT substation_id, ts::DATE AS reading_date, count(*) AS num_readings,
               count(DISTINCT {SLOT}) FILTER (isfinite(attribute_1)) AS filled_slots
        FROM readings WHERE substation_id IS NOT NULL AND ts IS NOT NULL GROUP BY ALL
    ), stuck AS (
        SELECT substation_id, ts::DATE AS reading_date, count(*) AS num_stuck
        FROM {labelled_runs_sql()} WHERE num_repeats >= 4 AND power <> 0 GROUP BY ALL
    ), compared AS (
        SELECT substation_id, ts::DATE AS reading_date, count(*) AS pairs,
               count(*) FILTER (pct >= 15) AS breaches
        FROM {solar_pairs_sql()} GROUP BY ALL
    )
    SELECT presence.*, coalesce(num_stuck, 0) AS stuck_readings, coalesce(pairs, 0) AS num_pairs,
           coalesce(breaches, 0) AS num_breaches
    FROM presence LEFT JOIN stuck USING (substation_id, reading_date)
    LEFT JOIN compared USING (substation_id, reading_date)
"""

APPROX_FREQUENT_VALUES = f"""
    SELECT power, count(*) AS approx_count, (sum(count(*)) OVER ())::BIGINT AS total_readings
    FROM (SELECT {POWER} AS power FROM readings) WHERE power <> 0
    GROUP BY power QUALIFY approx_count * 2000 >= total_readings
"""

EXACT_REPORTING_STATIONS = f"""
    SELECT grain, source_tag, period_start, count(*) AS num_readings,
           count(DISTINCT substation_id) AS approx_stations
    FROM (
        SELECT *, unnest(['hour', 'day', 'all']) AS grain,
               unnest([date_trunc('hour', ts), date_trunc('day', ts), NULL]) AS period_start
        FROM {VALID_READINGS}
    )
    GROUP BY ALL
"""
