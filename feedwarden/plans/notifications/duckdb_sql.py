"""DuckDB reference queries for the source and repeat checks' notifications."""

from feedwarden.plans.discrepancy.duckdb_sql import (
    DISCREPANCY_ALERTS,
    DISCREPANCY_EVIDENCE,
)
from feedwarden.plans.repeats.duckdb_sql import (
    FILTER_RECENT,
    QUALIFYING_RUNS,
    REPEAT_ALERTS,
    REPORTED_SERIES,
)

REPORT_SPAN = f"""
    SELECT * FROM (
        SELECT 'SCADA METER DIFFERENCE' AS check_name, min(ts) AS span_start, max(ts) AS span_end
        FROM ({DISCREPANCY_EVIDENCE})
        UNION ALL
        SELECT 'REPEATED TIMESTAMPS', min(start_ts), max(end_ts) FROM {QUALIFYING_RUNS}
    ) WHERE span_start IS NOT NULL
"""

_SUBJECT = """printf('DATA ALERTS: %s (%s to %s)', check_name,
                     strftime(span_start, '%H:%M'), strftime(span_end, '%H:%M'))"""

FORMAT_SPAN = f"""
    SELECT check_name, {_SUBJECT} AS subject,
           strftime(span_start, '%Y%m%d_%H%M_to_') || strftime(span_end, '%Y%m%d_%H%M')
               AS file_name,
           'Timestamp on ' || strftime(span_start, '%B %d') AS x_label
    FROM ({REPORT_SPAN})
"""

FINDING_TITLE = f"""
    SELECT 'SCADA METER DIFFERENCE' AS check_name, substation_id,
           printf('%s %s %.1f%% [median]', substation_id, substation_name, diff_pct) AS title
    FROM ({DISCREPANCY_ALERTS})
    UNION ALL
    SELECT 'REPEATED TIMESTAMPS', substation_id, title FROM {REPORTED_SERIES}
"""

NOTIFICATION_OUTBOX = f"""
    SELECT check_name, span_start, span_end, {_SUBJECT} AS subject,
           count(DISTINCT title) AS num_findings, list(DISTINCT title ORDER BY title) AS findings
    FROM ({REPORT_SPAN}) JOIN ({FINDING_TITLE}) USING (check_name)
    GROUP BY ALL
"""

NOTIFICATION_PAGES = f"""
    SELECT check_name, page, count(*) AS num_findings, list(title ORDER BY title) AS findings
    FROM (
        SELECT DISTINCT check_name, title,
               (dense_rank() OVER (PARTITION BY check_name ORDER BY title) - 1) // 100 AS page
        FROM ({FINDING_TITLE})
    ) GROUP BY ALL
"""

_CHART_AGGREGATES = "count(*) AS num_points, min(ts) AS first_ts, max(ts) AS last_ts"

MESSAGE_ATTACHMENTS = f"""
    WITH records AS (
        SELECT check_name, position, substation_id, NULL::VARCHAR AS source_tag, title, {_CHART_AGGREGATES}
        FROM ({DISCREPANCY_ALERTS}) JOIN ({FINDING_TITLE}) USING (substation_id)
        JOIN ({DISCREPANCY_EVIDENCE}) USING (substation_id)
        WHERE check_name = 'SCADA METER DIFFERENCE' GROUP BY ALL
        UNION ALL
        SELECT 'REPEATED TIMESTAMPS', position, substation_id, source_tag, title, {_CHART_AGGREGATES}
        FROM ({REPEAT_ALERTS}) JOIN {REPORTED_SERIES} USING (substation_id, source_tag)
        JOIN ({FILTER_RECENT}) USING (substation_id, source_tag) GROUP BY ALL
    )
    SELECT check_name, subject, position AS record_number, substation_id, source_tag,
           dense_rank() OVER (PARTITION BY check_name ORDER BY first_record) AS chart_number,
           title, num_points, first_ts, last_ts
    FROM (
        SELECT *, min(position) OVER (PARTITION BY check_name, substation_id, source_tag)
                      AS first_record
        FROM records
    ) JOIN ({FORMAT_SPAN}) USING (check_name)
"""
