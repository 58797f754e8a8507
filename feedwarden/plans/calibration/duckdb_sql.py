"""DuckDB reference queries for calibration results, or for the inputs of iterative reports."""

from feedwarden.plans.duckdb_sql import SLOT, median, pivot_sources_sql

NEAREST_SOURCE_PAIRING = f"""
    WITH wide AS {pivot_sources_sql()}
    SELECT own.substation_id, own.ts, own.scada, near.ts AS meter_ts, near.meter,
           abs(own.scada - near.meter) AS abs_diff
    FROM wide AS own LEFT JOIN (SELECT * FROM wide WHERE meter IS NOT NULL) AS near
        ON own.substation_id = near.substation_id
        AND near.ts BETWEEN own.ts - INTERVAL 450 SECOND AND own.ts + INTERVAL 450 SECOND
    WHERE own.scada IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY own.substation_id, own.ts
        ORDER BY abs(epoch_us(near.ts) - epoch_us(own.ts)), near.ts
    ) = 1
"""

CLOCK_SHIFT_DETECTION = f"""
    WITH slots AS {pivot_sources_sql(instant=SLOT)}, scores AS (
        SELECT own.substation_id, shift, count(*) AS matches,
               round({median("abs(own.scada - shifted.meter)")}, 9) AS score
        FROM (SELECT *, unnest(generate_series(-60, 60, 15))::INT AS shift FROM slots) AS own
        JOIN slots AS shifted
            ON own.substation_id = shifted.substation_id AND shifted.ts = own.ts + to_minutes(shift)
        WHERE own.scada > 0.005 AND shifted.meter > 0.005
        GROUP BY ALL HAVING count(*) >= 24
    )
    SELECT substation_id, shift AS shift_minutes, score AS best_diff, matches AS num_matches,
           max(score) FILTER (shift = 0) OVER (PARTITION BY substation_id) AS unshifted_diff
    FROM scores
    QUALIFY row_number() OVER (PARTITION BY substation_id ORDER BY score, abs(shift), shift) = 1
"""

PRODUCING_DIFFERENCES = f"""
    SELECT substation_id, scada - meter FROM {pivot_sources_sql()}
    WHERE scada > 0.005 AND meter > 0.005 ORDER BY ALL
"""

LOADED_PAIRS = f"""
    SELECT substation_id, ts, scada, meter FROM {pivot_sources_sql()} JOIN stations USING (substation_id)
    WHERE isfinite(capacity) AND capacity > 0
      AND scada BETWEEN 0.05 * capacity AND capacity AND meter BETWEEN 0.05 * capacity AND capacity
"""

LOADED_RATIOS = (
    f"SELECT substation_id, ts, meter / scada FROM ({LOADED_PAIRS}) ORDER BY ALL"
)

METER_CALIBRATION_FIT = f"""
    SELECT substation_id, count(*) AS num_pairs, regr_slope(meter, scada) AS gain,
           regr_intercept(meter, scada) AS offset_mw, corr(meter, scada) ** 2 AS r_squared
    FROM ({LOADED_PAIRS}) GROUP BY ALL
    HAVING count(*) >= 12 AND max(scada) - min(scada) > 0.005 AND max(meter) - min(meter) > 0.005
"""
