"""DuckDB SQL equivalents of the contact queries."""

NORMALIZED_CONTACT = """
    nullif(upper(trim(substation_id, ' ')), '') AS substation_id, gap_level,
    nullif(lower(trim(email, ' ')), '') AS email
"""
IS_SINGLE_EMAIL = "regexp_full_match(email, '[^@[:space:],;]+@[^@[:space:],;]+')"

CONTACTS_APPLY_EDITS = f"""
    WITH last_edits AS (
        SELECT * FROM (
            SELECT {NORMALIZED_CONTACT}, edited_at, edit_id, edit_kind
            FROM contact_edits WHERE edit_kind IN ('add', 'remove')
        )
        QUALIFY row_number() OVER (
            PARTITION BY substation_id, gap_level, email ORDER BY edited_at DESC, edit_id DESC
        ) = 1
    )
    SELECT substation_id, gap_level, email, edited_at
    FROM (SELECT DISTINCT {NORMALIZED_CONTACT} FROM contacts)
    FULL JOIN last_edits USING (substation_id, gap_level, email)
    WHERE edit_kind IS DISTINCT FROM 'remove'
      AND substation_id IS NOT NULL AND gap_level IS NOT NULL AND email IS NOT NULL
"""

CONTACT_COVERAGE_AUDIT = f"""
    WITH levels AS (
        SELECT gap_level FROM escalation_levels AS own WHERE gap_level > 0 AND NOT EXISTS (
            SELECT 1 FROM escalation_levels AS higher
            WHERE higher.gap_level > own.gap_level AND higher.min_gap_minutes <= own.min_gap_minutes
        )
    ), routed AS (
        SELECT DISTINCT alerts.*, nullif(lower(trim(email, ' ')), '') AS email
        FROM (SELECT substation_id, gap_level FROM stations, levels) AS alerts
        LEFT JOIN contacts ON contacts.substation_id = alerts.substation_id
            AND contacts.gap_level <= alerts.gap_level
    )
    SELECT substation_id, gap_level, count(email) AS num_recipients,
           count(*) FILTER ({IS_SINGLE_EMAIL}) AS num_deliverable, num_deliverable > 0 AS is_covered
    FROM routed GROUP BY substation_id, gap_level
"""
