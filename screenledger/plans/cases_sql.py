"""Reference SQL for the `cases` plans."""

from screenledger.plans.shared_sql import FIRST_VALID_DAY, OUTAGES, SITE_RANKING, TODAY

OUTAGE_CASES = f"""
WITH {OUTAGES}
SELECT asset_id, start_date, end_date, days,
    (row_number() OVER history)::INT AS case_no,
    (start_date - lag(end_date) OVER history - 1)::INT AS healthy_days_before,
    end_date = {TODAY} AS is_open,
    start_date = {FIRST_VALID_DAY} AS opening_stock,
    device_type, cmh_id
FROM outages
WINDOW history AS (PARTITION BY asset_id ORDER BY start_date)
"""

BRIDGED_OUTAGE_CASES = f"""
WITH {OUTAGES},
numbered AS (SELECT *, dense_rank() OVER (ORDER BY date) AS feed_day FROM asset_days),
breaks AS (
    SELECT *, feed_day - lag(feed_day) OVER (PARTITION BY asset_id ORDER BY date) > 2 AS is_break
    FROM numbered
),
labelled AS (
    SELECT *, count(*) FILTER (is_break) OVER (PARTITION BY asset_id ORDER BY date) AS outage
    FROM breaks
)
SELECT asset_id, min(date) AS start_date, max(date) AS end_date,
    count(*)::INT AS issue_days, count(DISTINCT run)::INT AS pieces
FROM labelled GROUP BY asset_id, outage
"""

OPEN_CASE_WORKLIST = f"""
WITH {OUTAGES}, {SITE_RANKING}
SELECT asset_id, start_date, days AS age_days, d.cmh_id, ranking,
    (SELECT count(*) FROM cases t WHERE t.cmh_id = d.cmh_id AND closed_at IS NULL) AS open_tickets,
    row_number() OVER (ORDER BY ranking, days DESC, asset_id) AS queue_position
FROM runs
JOIN asset_days d USING (asset_id)
LEFT JOIN site_ranking ON site_ranking.cmh_id = d.cmh_id
WHERE end_date = {TODAY} AND d.date = {TODAY}
"""

CASE_CLOSURE_REASONS = f"""
WITH {OUTAGES},
closed AS (
    SELECT runs.asset_id, end_date, ams_id
    FROM runs JOIN asset_days d ON d.asset_id = runs.asset_id AND d.date = end_date
    WHERE end_date < {TODAY}
),
exports AS (
    SELECT ams_id, export_date, count(*) FILTER (status = 'Installed') > 0 AS installed
    FROM assets_history GROUP BY ALL
),
with_state AS (
    SELECT c.asset_id, c.end_date, c.ams_id, arg_max(installed, export_date) AS installed
    FROM closed c
    LEFT JOIN exports e ON e.ams_id = c.ams_id AND export_date::DATE <= end_date + 2
    GROUP BY ALL
)
SELECT asset_id, end_date, ams_id,
    CASE
        WHEN end_date + 1 NOT IN (SELECT date FROM usable) THEN 'feed_gap'
        WHEN EXISTS (FROM usable u WHERE u.ams_id = c.ams_id AND u.date = c.end_date + 1)
            THEN 'relabelled'
        WHEN installed IS NULL THEN 'unknown'
        WHEN installed THEN 'recovered'
        ELSE 'uninstalled'
    END AS reason
FROM with_state c
"""

SAMPLE_CASES_FOR_AUDIT = f"""
WITH {OUTAGES}, {SITE_RANKING}
SELECT asset_id, start_date, end_date, cmh_id, ranking,
    count(*) OVER (PARTITION BY ranking) AS stratum_cases
FROM outages LEFT JOIN site_ranking USING (cmh_id)
WHERE end_date < {TODAY}
QUALIFY row_number() OVER (
    PARTITION BY ranking ORDER BY sha256(asset_id || '|' || strftime(start_date, '%Y-%m-%d'))
) <= 20
"""

CASE_DURATION_STATS = f"""
WITH {OUTAGES}, {SITE_RANKING}
SELECT device_type, ranking, count(*) AS case_count, avg(days) AS mean_days,
    list_sort(list(days))[(count(*) + 1) // 2] AS median_days,
    list_sort(list(days))[(count(*) * 9 + 9) // 10] AS p90_days,
    max(days) AS max_days
FROM outages LEFT JOIN site_ranking USING (cmh_id)
WHERE end_date < {TODAY} AND start_date > {FIRST_VALID_DAY}
GROUP BY device_type, ranking
"""

CASE_REOPEN_RATES = f"""
WITH {OUTAGES},
classified AS (
    SELECT *, EXISTS (
        FROM runs later
        WHERE later.asset_id = o.asset_id AND later.start_date - o.end_date BETWEEN 1 AND 7
    ) AS reopened
    FROM outages o WHERE end_date <= {TODAY} - 7
)
SELECT device_type, date_trunc('week', end_date)::DATE AS week_start, count(*) AS closed_cases,
    count(*) FILTER (reopened) AS reopened_cases, avg(reopened::INT) AS reopen_rate
FROM classified GROUP BY ALL
"""

CASE_SURVIVAL_CURVE = f"""
WITH {OUTAGES},
observed AS (
    SELECT device_type, days, end_date < {TODAY} AS closed
    FROM outages WHERE start_date > {FIRST_VALID_DAY}
),
steps AS (
    SELECT step.device_type, step.days,
        count(*) FILTER (o.days > step.days OR o.closed) AS at_risk,
        count(*) FILTER (o.days = step.days AND o.closed) AS closed_cases
    FROM (SELECT DISTINCT device_type, days FROM observed WHERE closed) step
    JOIN observed o ON o.device_type IS NOT DISTINCT FROM step.device_type AND o.days >= step.days
    GROUP BY ALL
)
SELECT *,
    product(1 - closed_cases / at_risk) OVER (PARTITION BY device_type ORDER BY days) AS survival
FROM steps
"""
