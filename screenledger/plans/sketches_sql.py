"""Reference SQL for the exact values that the `sketches` plans approximate."""

from screenledger.plans.shared_sql import OUTAGES, SCREEN_ROWS, TODAY, VALID_FEED

EXACT_FLEET_COUNTS = f"""
WITH {SCREEN_ROWS}
SELECT grain, date_trunc(grain, date)::DATE AS period_start, ranking,
    count(DISTINCT ams_id) AS screens
FROM (SELECT *, unnest(['day', 'week', 'month']) AS grain FROM screen_rows)
JOIN accounts USING (cmh_id)
WHERE ams_id IS NOT NULL AND ranking IS NOT NULL
GROUP BY ALL
"""

SORTED_CASE_LENGTHS = f"""
WITH {OUTAGES}
SELECT device_type, list(days ORDER BY days) AS lengths
FROM outages WHERE end_date < {TODAY} GROUP BY ALL
"""

ROWS_PER_SITE = """
SELECT cmh_id, count(*) AS issue_rows FROM issue_daily WHERE cmh_id IS NOT NULL GROUP BY ALL
"""

DEVICES_PER_WEEK = f"""
WITH {VALID_FEED}
SELECT date_trunc('week', date)::DATE AS week, list(DISTINCT asset_id) AS devices
FROM usable GROUP BY ALL
"""
