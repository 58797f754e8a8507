"""DuckDB reference SQL for the generation data products."""

from feedwarden.plans.duckdb_sql import AS_OF, SLOT, VALID_READINGS, labelled_runs_sql

_START = "TIMESTAMP '2024-12-28 00:00'"

VALIDATED_GENERATION_SERIES = f"""
    WITH vetted AS (
        SELECT substation_id, {SLOT} AS slot_start, source_tag, attribute_1, coalesce(
            auto_index IN (
                SELECT auto_index FROM {labelled_runs_sql()} WHERE num_repeats >= 4 AND power <> 0
            ) OR isfinite(capacity) AND capacity > 0
                AND attribute_1 NOT BETWEEN -0.05::DOUBLE * capacity AND 1.1::DOUBLE * capacity,
            false
        ) AS is_rejected
        FROM {VALID_READINGS} JOIN stations USING (substation_id)
        WHERE source_tag IN ('PSS_SCADA_CLT', 'PSS_METER_RES')
    ), means AS (
        SELECT substation_id, slot_start, count(*) FILTER (is_rejected) AS num_rejected,
               avg(attribute_1) FILTER (NOT is_rejected AND source_tag = 'PSS_SCADA_CLT') AS scada,
               avg(attribute_1) FILTER (NOT is_rejected AND source_tag = 'PSS_METER_RES') AS meter
        FROM (
            SELECT substation_id,
                   unnest(generate_series({_START}, {AS_OF}, INTERVAL 15 MINUTE)) AS slot_start
            FROM stations
        ) LEFT JOIN vetted USING (substation_id, slot_start)
        GROUP BY ALL
    ), known AS (
        SELECT substation_id, slot_start, epoch(slot_start) AS x, coalesce(scada, meter) AS y
        FROM means WHERE y IS NOT NULL
    ), bridged AS (
        SELECT means.*, CASE WHEN b.x - a.x <= 3600
            THEN a.y + (b.y - a.y) * (epoch(means.slot_start) - a.x) / (b.x - a.x) END AS on_line
        FROM means
        ASOF LEFT JOIN known AS a
            ON a.substation_id = means.substation_id AND a.slot_start < means.slot_start
        ASOF LEFT JOIN known AS b
            ON b.substation_id = means.substation_id AND b.slot_start > means.slot_start
    )
    SELECT substation_id, slot_start, coalesce(scada, meter, on_line) AS power,
           CASE WHEN scada IS NOT NULL THEN 'scada' WHEN meter IS NOT NULL THEN 'meter'
                WHEN on_line IS NOT NULL THEN 'interpolated' ELSE 'missing' END AS origin,
           coalesce(round_even(abs(scada - meter) / nullif(scada + 1e-5, 0) * 100, 0) >= 15, false)
               AS is_disputed,
           num_rejected
    FROM bridged
"""

ALL_PEER_DISTANCES = f"""
    WITH curves AS (
        SELECT * FROM (
            SELECT substation_id, date_trunc('hour', ts) AS hour,
                   least(greatest(avg(attribute_1) / capacity, 0), 1) AS share
            FROM {VALID_READINGS} JOIN stations USING (substation_id)
            WHERE source_tag = 'PSS_SCADA_CLT' AND isfinite(capacity) AND capacity > 0
              AND hour BETWEEN {_START} AND {AS_OF}
            GROUP BY substation_id, hour, capacity
        )
        QUALIFY count(*) OVER (PARTITION BY substation_id) >= 96
    )
    SELECT own.substation_id, peer.substation_id AS peer_id,
           sqrt(avg((own.share - peer.share) ** 2)) AS distance, count(*) AS num_hours
    FROM curves AS own JOIN curves AS peer USING (hour)
    WHERE own.substation_id <> peer.substation_id GROUP BY ALL
"""
