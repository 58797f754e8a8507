"""DuckDB SQL equivalents of the silence check's queries and steps."""

from feedwarden.plans.duckdb_sql import (
    AS_OF,
    VALID_READINGS,
    hourly_levels_sql,
    hourly_notifications_sql,
    with_gap_levels_sql,
)

_ALERT = "substation_id, last_data_ts, gap_minutes, gap_level"

LAST_SEEN = """
    SELECT substation_id, max(ts) FILTER (isfinite(attribute_1)) AS last_data_ts
    FROM stations LEFT JOIN readings USING (substation_id) GROUP BY ALL
"""

_BOARD = f"""(
    SELECT {_ALERT}, gap_level > 0 AND NOT EXISTS (
        SELECT 1 FROM status_log AS saved
        WHERE saved.substation_id = present.substation_id
          AND saved.last_data_ts IS NOT DISTINCT FROM present.last_data_ts
          AND saved.gap_level >= present.gap_level
    ) AS is_due
    FROM {with_gap_levels_sql(f"(SELECT *, {AS_OF} AS as_of FROM ({LAST_SEEN}))")} AS present
)"""

GAP_LEVELS = f"""
    SELECT substation_id, substation_name, last_data_ts, gap_minutes, gap_level
    FROM {_BOARD} JOIN stations USING (substation_id)
"""

GAP_CHECK_DRY_RUN = f"SELECT * FROM {_BOARD}"

GAP_NEW_ALERTS = f"SELECT {_ALERT} FROM {_BOARD} WHERE is_due"

_RANKED = f"""(
    SELECT row_number() OVER (ORDER BY gap_level DESC, last_data_ts NULLS FIRST, substation_id)
               AS position, *
    FROM ({GAP_NEW_ALERTS})
)"""

_ROUTED = f"""(
    SELECT DISTINCT due.*, lower(trim(email, ' ')) AS email
    FROM {_RANKED} AS due
    LEFT JOIN contacts ON contacts.substation_id = due.substation_id
        AND contacts.gap_level <= due.gap_level AND trim(email, ' ') <> ''
)"""

GAP_ALERTS = f"""
    SELECT position, {_ALERT},
           coalesce(list(email ORDER BY email) FILTER (email IS NOT NULL), []) AS recipients
    FROM {_ROUTED} GROUP BY ALL
"""

ASSIGN_CONTACTS = f"SELECT {_ALERT}, recipients FROM ({GAP_ALERTS})"

CAP_NOTIFICATIONS = f"SELECT * FROM {_RANKED} WHERE position <= 5"

GAP_ALERTS_CAPPED = f"""
    SELECT 1 AS run_number, * FROM ({CAP_NOTIFICATIONS})
    UNION ALL
    SELECT 2, position - 5, {_ALERT} FROM {_RANKED} WHERE position BETWEEN 6 AND 10
"""

RECIPIENT_DIGEST = f"""
    SELECT email, count(*) AS num_stations, max(gap_level) AS top_level,
           list(substation_id ORDER BY substation_id) AS substation_ids
    FROM {_ROUTED} GROUP BY ALL
"""

RECIPIENT_DIGEST_PAGES = f"""
    SELECT email, page, count(*) AS num_stations, max(gap_level) AS top_level,
           list(substation_id ORDER BY substation_id) AS substation_ids
    FROM (
        SELECT *, (row_number() OVER (PARTITION BY email ORDER BY substation_id) - 1) // 100 AS page
        FROM {_ROUTED}
    ) GROUP BY ALL
"""

STATUS_SAVE = f"""
    SELECT substation_id, gap_level, last_data_ts, notified_at FROM status_log
    UNION ALL
    SELECT substation_id, gap_level, last_data_ts, {AS_OF} FROM ({GAP_NEW_ALERTS})
"""

STATUS_PUBLISH = """
    SELECT substation_id, gap_level, last_data_ts, notified_at FROM status_log
    QUALIFY row_number() OVER (
        PARTITION BY substation_id
        ORDER BY notified_at DESC, gap_level DESC, last_data_ts DESC NULLS LAST
    ) = 1
"""

FILTER_STATIONS = (
    "SELECT auto_index, substation_id, source_tag, ts, attribute_1 FROM readings"
)

SILENT_FEEDS = f"""
    SELECT substation_id, source_tag, last_data_ts,
           max(last_data_ts) OVER (PARTITION BY substation_id) AS station_last_ts,
           date_sub('minute', last_data_ts, {AS_OF}) AS gap_minutes
    FROM (SELECT substation_id, source_tag, max(ts) AS last_data_ts FROM {VALID_READINGS} GROUP BY ALL)
    QUALIFY source_tag IN ('PSS_SCADA_CLT', 'PSS_METER_RES') AND gap_minutes >= 60
        AND station_last_ts > {AS_OF} - INTERVAL 60 MINUTE
"""

HOURLY_LEVELS = f"SELECT as_of, {_ALERT} FROM {hourly_levels_sql('ts')} ORDER BY as_of"

GAP_HOURLY_REPLAY = hourly_notifications_sql(known_from="ts")

MISSED_NOTIFICATIONS = f"""
    SELECT owed.*, min(notified_at) FILTER (saved.gap_level > owed.gap_level) AS escalated_at
    FROM ({hourly_notifications_sql(known_from="received_at")}) AS owed
    LEFT JOIN status_log AS saved ON saved.substation_id = owed.substation_id
        AND saved.last_data_ts IS NOT DISTINCT FROM owed.last_data_ts
    WHERE as_of < {AS_OF}
    GROUP BY ALL HAVING count(*) FILTER (
        saved.gap_level = owed.gap_level
        OR saved.gap_level > owed.gap_level AND notified_at <= as_of
    ) = 0
"""

_PAUSES = """(
    SELECT substation_id, ts AS last_data_ts,
           lead(ts) OVER (PARTITION BY substation_id ORDER BY ts) AS resumed_ts
    FROM (
        SELECT DISTINCT substation_id, ts FROM readings
        WHERE substation_id IS NOT NULL AND ts IS NOT NULL AND isfinite(attribute_1)
    )
)"""

OUTAGE_INTERVALS = f"""
    SELECT substation_id, last_data_ts, resumed_ts, gap_minutes, max(gap_level) AS gap_level
    FROM (
        SELECT *, date_sub('minute', last_data_ts, coalesce(resumed_ts, {AS_OF})) AS gap_minutes
        FROM {_PAUSES}
    ) JOIN escalation_levels ON gap_minutes >= min_gap_minutes
    GROUP BY ALL
"""

SHARED_OUTAGE_GROUPS = f"""
    WITH RECURSIVE signatures AS (
        SELECT DISTINCT substation_id, time_bucket(INTERVAL 15 MINUTE, last_data_ts) AS began,
               time_bucket(INTERVAL 15 MINUTE, resumed_ts) AS ended
        FROM {_PAUSES} WHERE resumed_ts >= last_data_ts + INTERVAL 60 MINUTE
    ), links AS (
        SELECT one.substation_id AS a, other.substation_id AS b
        FROM signatures AS one JOIN signatures AS other USING (began, ended)
        WHERE a <> b GROUP BY ALL HAVING count(*) >= 2
    ), reachable(a, b) AS (
        SELECT a, b FROM links
        UNION
        SELECT reachable.a, links.b FROM reachable JOIN links ON reachable.b = links.a
    )
    SELECT a AS substation_id, min(b) AS group_id, count(*) AS group_size
    FROM reachable GROUP BY a
"""

NOTIFICATION_RECOVERY_TIMES = """
    WITH outages AS (
        SELECT substation_id, last_data_ts, min(notified_at) AS first_notified_at,
               max(gap_level) AS top_level, count(DISTINCT gap_level) AS num_levels
        FROM status_log WHERE last_data_ts >= (SELECT min(ts) FROM readings) GROUP BY ALL
    ), recovered AS (
        SELECT *, (
            SELECT min(received_at) FROM readings
            WHERE readings.substation_id = outages.substation_id
              AND isfinite(attribute_1) AND ts > last_data_ts
        ) AS recovered_at
        FROM outages
    )
    SELECT *, date_sub('minute', first_notified_at, recovered_at) AS recovery_minutes FROM recovered
"""
