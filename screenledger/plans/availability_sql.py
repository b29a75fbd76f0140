"""Reference SQL queries for `availability`."""

from screenledger.plans.shared_sql import SCREEN_DAYS, SINCE, SITE_RANKING

POINT_IN_TIME_OUTAGE_RATE = f"""
WITH {SCREEN_DAYS}, {SITE_RANKING}
SELECT date, ranking, count(*) AS screens, count(*) FILTER (down) AS down_screens,
    avg(down::INT) * 100 AS down_percent
FROM screen_days JOIN site_ranking USING (cmh_id)
WHERE date >= {SINCE} AND ranking IS NOT NULL
GROUP BY ALL
"""

DEVICE_RELIABILITY = f"""
WITH {SCREEN_DAYS},
walked AS (
    SELECT *, down AND NOT lag(down) OVER life AS fails,
        count(*) FILTER (NOT down) OVER life AS stretch
    FROM screen_days
    WINDOW life AS (PARTITION BY ams_id ORDER BY date)
),
stretches AS (
    SELECT *, count(*) FILTER (down) OVER (PARTITION BY ams_id, stretch) AS down_in_a_row
    FROM walked
)
SELECT ams_id, count(*) AS screen_days, count(*) FILTER (down) AS down_days,
    count(*) FILTER (fails) AS failures, max(down_in_a_row) AS longest_down,
    count(*) FILTER (NOT down) / count(*) AS availability,
    count(*) FILTER (NOT down) / nullif(failures, 0) AS days_between_failures
FROM stretches GROUP BY ams_id
"""

SITE_MONTHLY_AVAILABILITY = f"""
WITH {SCREEN_DAYS},
site_months AS (
    SELECT cmh_id, date_trunc('month', date)::DATE AS month_start,
        count(DISTINCT ams_id) AS screens, count(*) AS screen_days,
        count(*) FILTER (down) AS down_days, count(*) FILTER (NOT down) / count(*) AS availability
    FROM screen_days WHERE cmh_id IS NOT NULL GROUP BY ALL
)
SELECT own.*, earlier.availability AS previous_availability
FROM site_months own
LEFT JOIN site_months earlier
    ON earlier.cmh_id = own.cmh_id AND earlier.month_start + INTERVAL 1 MONTH = own.month_start
"""

SITE_WIDE_OUTAGES = f"""
WITH {SCREEN_DAYS},
dark AS (
    SELECT cmh_id, date, count(*) AS screens,
        date - (row_number() OVER (PARTITION BY cmh_id ORDER BY date))::INT AS run
    FROM screen_days WHERE cmh_id IS NOT NULL
    GROUP BY cmh_id, date HAVING count(*) >= 2 AND bool_and(down)
)
SELECT cmh_id, min(date) AS start_date, max(date) AS end_date, count(*)::INT AS days,
    max(screens) AS max_screens
FROM dark GROUP BY cmh_id, run
"""

SKU_OUTAGE_RATES = f"""
WITH {SCREEN_DAYS},
models AS (
    SELECT ams_id, date, max(sku_id) AS sku_id
    FROM screen_rows
    JOIN (SELECT DISTINCT upper(field_services_tag) AS tag, sku_id FROM asset_registry)
        ON tag = upper(asset_tag)
    GROUP BY ALL
)
SELECT sku_id, sku_type.name AS type_name, count(DISTINCT ams_id) AS screens,
    count(*) AS screen_days, count(*) FILTER (down) AS down_days, avg(down::INT) AS down_share
FROM screen_days
LEFT JOIN models USING (ams_id, date)
LEFT JOIN sku ON sku.id = sku_id
LEFT JOIN sku_type ON sku_type.id = sku_type_id
GROUP BY ALL
"""

INSTALL_COHORT_FAILURES = f"""
WITH {SCREEN_DAYS},
aged AS (SELECT *, min(date) OVER (PARTITION BY ams_id) AS installed_on FROM screen_days)
SELECT date_trunc('week', installed_on)::DATE AS cohort_week,
    ((date - installed_on) // 7)::INT AS age_weeks,
    count(DISTINCT ams_id) AS screens,
    count(DISTINCT ams_id) FILTER (down) AS failed_screens,
    avg(down::INT) AS down_share
FROM aged WHERE installed_on > (SELECT min(date) FROM screen_days)
GROUP BY ALL
"""
