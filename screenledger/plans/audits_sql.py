"""Reference SQL queries for `audits`."""

from screenledger.plans.shared_sql import EXTRACTED_AT, case_flags_sql

CASE_DEVICE_AUDIT = """
SELECT DISTINCT asset_name, completed_date, cmh_id AS case_cmh_id, cmh_id AS clinic_cmh_id,
    devices.id, client_id, asset_id, type
FROM closed_case_export
JOIN cases USING (case_number)
JOIN clinics USING (cmh_id)
JOIN devices ON clinic_table_id = clinics.id
WHERE ends_with(type, 'MediaPlayer')
"""

RECENT_CLOSED_CASES = f"""
SELECT DISTINCT ams_id, asset_id, cmh_id, date
FROM {case_flags_sql()}
WHERE closed_case = 1 AND device_type = 'LMP'
    AND TIMESTAMP '{EXTRACTED_AT}' - date::TIMESTAMP BETWEEN INTERVAL 0 DAY AND INTERVAL 6 DAY
"""

PLAYERS_WITH_ISSUES = """
SELECT id, client_id, asset_id, type, clinic_table_id
FROM devices SEMI JOIN issue_daily USING (asset_id)
WHERE ends_with(type, 'MediaPlayer')
"""

RECONCILE_CLOSED_CASES = """
SELECT DISTINCT asset_name, completed_date, case_number, cases.cmh_id, ams_id, asset_tag
FROM closed_case_export
JOIN cases USING (case_number)
JOIN (SELECT DISTINCT cmh_id, asset_tag, ams_id FROM assets_history) bearer
    ON bearer.cmh_id = cases.cmh_id AND asset_tag = asset_name
"""

UNRECONCILED_TICKETS = """
WITH tags AS (
    SELECT DISTINCT cmh_id AS site, asset_tag, upper(trim(asset_tag, ' ')) AS tag
    FROM assets_history
),
closures AS (
    SELECT DISTINCT asset_name, completed_date, e.case_number, cmh_id,
        c.case_number AS ticket, upper(trim(asset_name, ' ')) AS name
    FROM closed_case_export e LEFT JOIN cases c ON c.case_number = e.case_number
)
SELECT asset_name, completed_date, case_number, cmh_id,
    CASE
        WHEN ticket IS NULL THEN 'no_ticket'
        WHEN cmh_id IS NULL THEN 'no_site'
        WHEN coalesce(name, '') = '' THEN 'no_name'
        WHEN EXISTS (FROM tags WHERE site = cmh_id AND tag = name) THEN 'spelling'
        WHEN EXISTS (FROM tags WHERE tag = name) THEN 'other_site'
        ELSE 'unknown_tag'
    END AS reason
FROM closures
WHERE NOT EXISTS (FROM tags WHERE site = cmh_id AND asset_tag = asset_name)
"""

# DuckDB's built-in edit distance counts bytes, so insertion, deletion and substitution are
# checked explicitly on characters.
SUGGEST_TICKET_TAGS = """
WITH tags AS (
    SELECT DISTINCT cmh_id AS site, upper(trim(asset_tag, ' ')) AS tag
    FROM assets_history WHERE tag <> ''
),
unknown_names AS (
    SELECT *
    FROM (
        SELECT DISTINCT case_number, asset_name, cmh_id, upper(trim(asset_name, ' ')) AS name
        FROM closed_case_export JOIN cases USING (case_number)
    )
    WHERE cmh_id IS NOT NULL AND name <> ''
        AND NOT EXISTS (FROM tags WHERE site = cmh_id AND tag = name)
),
compared AS (
    SELECT *, list_bool_or([
        left(name, i) = left(tag, i) AND (
            substr(name, i + 2) IN (substr(tag, i + 2), substr(tag, i + 1))
            OR substr(name, i + 1) = substr(tag, i + 2)
        ) FOR i IN range(least(length(name), length(tag)) + 1)
    ]) AS is_near
    FROM unknown_names LEFT JOIN tags ON site = cmh_id
)
SELECT case_number, asset_name, cmh_id,
    count(*) FILTER (is_near) AS candidates, min(tag) FILTER (is_near) AS suggested_tag
FROM compared GROUP BY ALL
"""
