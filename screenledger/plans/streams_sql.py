"""Reference SQL for the final output of the `streams` plans once all rows have arrived."""

from screenledger.plans import coverage_sql, ledger_sql
from screenledger.plans.shared_sql import OUTAGES, TODAY

STREAM_CASE_LEDGER = ledger_sql.CASE_LEDGER

STREAM_DISCONNECTS_BY_RANK = coverage_sql.DISCONNECTS_BY_RANK

STREAM_ISSUE_UPSERT = """
SELECT asset_id, date, ams_id, cmh_id, device_type,
    min(loaded_at) OVER same_key AS first_loaded_at, loaded_at AS last_loaded_at,
    count(*) OVER same_key AS deliveries
FROM issue_daily WHERE asset_id IS NOT NULL AND date IS NOT NULL
WINDOW same_key AS (PARTITION BY asset_id, date)
QUALIFY row_number() OVER (
    same_key ORDER BY loaded_at DESC, ams_id DESC, cmh_id DESC, device_type DESC
) = 1
"""

STREAM_OUTAGE_CASES = f"""
WITH {OUTAGES}
SELECT asset_id, start_date, end_date, days, end_date = {TODAY} AS is_open,
    max(loaded_at) AS last_loaded_at
FROM runs JOIN usable USING (asset_id)
WHERE date BETWEEN start_date AND end_date
GROUP BY ALL
"""

STREAM_TIMELY_COUNTS = """
SELECT date, device_type,
    count(DISTINCT asset_id) FILTER (loaded_at::DATE - date BETWEEN 0 AND 3) AS open_cases,
    count(*) FILTER (loaded_at::DATE > date + 3) AS late_rows,
    count(*) FILTER (loaded_at::DATE < date) AS early_rows
FROM issue_daily WHERE asset_id IS NOT NULL AND date IS NOT NULL
GROUP BY ALL
"""

STREAM_SITE_ALERTS = """
SELECT cmh_id, date, list_sort(list(reported_at))[3] AS alerted_at
FROM (
    SELECT cmh_id, date, asset_id, min(loaded_at) AS reported_at
    FROM issue_daily WHERE asset_id IS NOT NULL AND cmh_id IS NOT NULL AND date IS NOT NULL
    GROUP BY ALL
)
GROUP BY cmh_id, date HAVING count(*) >= 3
"""

STREAM_TICKET_RECURRENCE = """
SELECT DISTINCT case_number, asset_name, completed_date, date AS issue_date,
    (date - completed_date)::INT AS days_after
FROM closed_case_export
JOIN (SELECT DISTINCT asset_id, date FROM issue_daily) ON asset_id = asset_name
WHERE case_number IS NOT NULL AND date - completed_date BETWEEN 1 AND 7
"""

STREAM_INVENTORY_CHANGES = """
WITH states AS (
    SELECT * FROM assets_history WHERE ams_id IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY ams_id, export_date ORDER BY status DESC, cmh_id DESC
    ) = 1
)
SELECT ams_id, export_date, lag(status) OVER life AS old_status, status AS new_status,
    lag(cmh_id) OVER life AS old_cmh_id, cmh_id AS new_cmh_id
FROM states
WINDOW life AS (PARTITION BY ams_id ORDER BY export_date)
QUALIFY row_number() OVER life > 1
    AND (old_status IS DISTINCT FROM status OR old_cmh_id IS DISTINCT FROM cmh_id)
"""
