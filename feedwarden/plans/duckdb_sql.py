"""Shared SQL fragments for the DuckDB reference implementations of the built-in queries.

The statements assume the queries' default arguments and read the input tables as views. They
favour clarity over performance, and the tests compare each query with its reference statement.
"""

AS_OF = "TIMESTAMP '2025-01-03 10:00'"
SCAN_START = "TIMESTAMP '2025-01-03 06:00'"

HAS_REQUIRED_KEYS = (
    "substation_id IS NOT NULL AND source_tag IS NOT NULL AND ts IS NOT NULL"
)
IS_DAYLIGHT = "(ts::TIME > TIME '06:30' AND ts::TIME < TIME '17:45')"
SLOT = "time_bucket(INTERVAL 15 MINUTE, ts)"

SCANNED_READINGS = f"(SELECT * FROM readings WHERE ts >= {SCAN_START})"
VALID_READINGS = (
    f"(SELECT * FROM readings WHERE {HAS_REQUIRED_KEYS} AND isfinite(attribute_1))"
)
HOURS = f"""(
    SELECT unnest(generate_series(TIMESTAMP '2024-12-28 01:00', {AS_OF}, INTERVAL 1 HOUR)) AS as_of
)"""


def round2(value: str) -> str:
    """Build SQL that rounds to two decimals, half to even on the binary value."""
    return f"(round_even(({value}) * 100, 0) / 100)"


POWER = f"CASE WHEN isfinite(attribute_1) THEN {round2('attribute_1')} END"
PCT = round2("abs(scada - meter) / nullif(scada + 1e-5, 0)") + " * 100"


def median(value: str) -> str:
    """Build a median aggregate that averages the two middle values when the count is even."""
    return f"((quantile_disc({value}, 0.5) - quantile_disc(-({value}), 0.5)) / 2)"


def pivot_sources_sql(
    readings: str = "readings", instant: str = "ts", by: str = ""
) -> str:
    """Build SQL for the SCADA and meter means per station and timestamp; `by` adds group keys."""
    return f"""(
        SELECT {by} substation_id, {instant} AS ts,
               avg(attribute_1) FILTER (source_tag = 'PSS_SCADA_CLT') AS scada,
               avg(attribute_1) FILTER (source_tag = 'PSS_METER_RES') AS meter
        FROM {readings}
        WHERE {HAS_REQUIRED_KEYS} AND isfinite(attribute_1)
          AND source_tag IN ('PSS_SCADA_CLT', 'PSS_METER_RES')
        GROUP BY ALL
    )"""


def solar_pairs_sql(readings: str = "readings", by: str = "") -> str:
    """Build SQL for the pairs, differences and details of solar stations with complete metadata."""
    return f"""(
        SELECT *, abs(scada - meter) AS abs_diff, {PCT} AS pct
        FROM {pivot_sources_sql(readings, by=by)} JOIN stations USING (substation_id)
        WHERE scada IS NOT NULL AND meter IS NOT NULL
          AND energy_type = 'SOLAR' AND substation_name IS NOT NULL AND isfinite(capacity)
    )"""


def labelled_runs_sql(readings: str = "readings", by: str = "") -> str:
    """Build SQL labelling repeated-value runs outside solar nights; `by` adds partition keys."""
    partition_keys = f"{by} substation_id, source_tag"
    window_spec = f"PARTITION BY {partition_keys} ORDER BY ts, auto_index"
    return f"""(
        WITH kept AS (
            SELECT *, {POWER} AS power
            FROM {readings} LEFT JOIN stations USING (substation_id)
            WHERE {HAS_REQUIRED_KEYS} AND ({IS_DAYLIGHT} OR energy_type IS DISTINCT FROM 'SOLAR')
        ), flagged AS (
            SELECT *, coalesce(power <> lag(power) OVER ({window_spec}), true) AS value_changed
            FROM kept
        ), numbered AS (
            SELECT *, (sum(value_changed::INT) OVER ({window_spec}))::BIGINT AS repeat_group
            FROM flagged
        )
        SELECT *, count(*) OVER (PARTITION BY {partition_keys}, repeat_group) AS num_repeats FROM numbered
    )"""


def runs(readings: str = "readings", by: str = "") -> str:
    """Build SQL that returns one row per run in `labelled_runs_sql`, regardless of length."""
    return f"""(
        SELECT {by} substation_id, substation_name, source_tag, repeat_group,
               first(auto_index ORDER BY ts, auto_index) AS first_index,
               min(ts) AS start_ts, max(ts) AS end_ts, max(power) + 0 AS power,
               count(*) AS num_repeats
        FROM {labelled_runs_sql(readings, by)}
        GROUP BY ALL
    )"""


def with_gap_levels_sql(last_seen: str) -> str:
    """Build SQL that adds the gap and escalation level to rows with `as_of` and `last_data_ts`."""
    return f"""(
        SELECT *, coalesce((
            SELECT max(gap_level) FROM escalation_levels
            WHERE gap_minutes IS NULL OR gap_minutes >= min_gap_minutes
        ), 0) AS gap_level
        FROM (SELECT *, date_sub('minute', last_data_ts, as_of) AS gap_minutes FROM {last_seen})
    )"""


def hourly_levels_sql(known_from: str) -> str:
    """Build SQL for hourly gap levels per station, using readings with `known_from` <= `as_of`."""
    return with_gap_levels_sql(f"""(
        SELECT as_of, substation_id, last_data_ts
        FROM (SELECT as_of, substation_id FROM {HOURS}, stations)
        ASOF LEFT JOIN (
            SELECT DISTINCT substation_id, {known_from} AS as_of,
                   max(ts) OVER (PARTITION BY substation_id ORDER BY {known_from}) AS last_data_ts
            FROM readings WHERE ts IS NOT NULL AND isfinite(attribute_1)
        ) USING (substation_id, as_of)
    )""")


def hourly_notifications_sql(known_from: str) -> str:
    """Filter `hourly_levels_sql` to levels above 0 and all earlier levels of the same outage."""
    return f"""
        SELECT as_of, substation_id, last_data_ts, gap_minutes, gap_level
        FROM {hourly_levels_sql(known_from)}
        QUALIFY gap_level > greatest(0, max(gap_level) OVER (
            PARTITION BY substation_id, last_data_ts ORDER BY as_of
            ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING
        ))
    """


def successive_notifications_sql(
    last_seen: str, notification_log: str, contacts: str
) -> str:
    """Build SQL for each run's notifications and recipients from `last_data_ts` and contacts."""
    return f"""
        WITH due AS (
            SELECT * FROM (
                FROM {with_gap_levels_sql(last_seen)}
                QUALIFY gap_level > greatest(0, max(gap_level) OVER (
                    PARTITION BY substation_id, last_data_ts ORDER BY as_of
                    ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING
                ))
            ) AS risen
            WHERE NOT EXISTS (
                SELECT 1 FROM {notification_log} AS saved
                WHERE saved.substation_id = risen.substation_id
                  AND saved.last_data_ts IS NOT DISTINCT FROM risen.last_data_ts
                  AND saved.gap_level >= risen.gap_level
            )
        )
        SELECT due.as_of, due.substation_id, last_data_ts, due.gap_level, coalesce(
            list(DISTINCT email ORDER BY email) FILTER (email IS NOT NULL), []
        ) AS recipients
        FROM due LEFT JOIN {contacts} AS told ON told.as_of = due.as_of
            AND told.substation_id = due.substation_id AND told.gap_level <= due.gap_level
        GROUP BY ALL
    """
