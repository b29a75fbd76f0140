"""Reference SQL for the populations, labels and features in `models`; excludes model fitting."""

from screenledger.plans import defaults
from screenledger.plans.shared_sql import (
    DATED_HISTORY,
    EXTRACTED_ON,
    SCREEN_DAYS,
    SCREEN_ROWS,
    SITE_RANKING,
    TAG_TYPES,
    TODAY,
    VALID_FEED,
)

_CUTOFF = f"DATE '{EXTRACTED_ON - defaults.FORECAST_LAG}'"

CLOSURE_LABELS = f"""
WITH {VALID_FEED}
SELECT DISTINCT asset_id, date,
    CASE WHEN date < {TODAY} THEN
        (NOT EXISTS (FROM usable n WHERE n.asset_id = u.asset_id AND n.date = u.date + 1))::INT
    END AS closed
FROM usable u WHERE date >= DATE '{EXTRACTED_ON - defaults.CLOSURE_SCORING_WINDOW}'
"""

OUTAGE_LABELS = f"""
WITH {SCREEN_ROWS}
SELECT ams_id, (count(*) FILTER (date - {_CUTOFF} BETWEEN 1 AND 7) > 0)::INT AS failed
FROM (SELECT ams_id FROM screen_rows WHERE export_date::DATE = {_CUTOFF} AND ams_id IS NOT NULL)
LEFT JOIN issue_daily USING (ams_id)
GROUP BY ams_id HAVING count(*) FILTER (date = {_CUTOFF}) = 0
"""

SITE_COUNTS_AROUND_CUTOFF = f"""
WITH daily AS (
    SELECT cmh_id, date - {_CUTOFF} AS distance, count(DISTINCT asset_id) AS devices
    FROM issue_daily WHERE cmh_id IS NOT NULL AND asset_id IS NOT NULL GROUP BY ALL
)
SELECT cmh_id, {_CUTOFF} + ahead::INT AS date,
    coalesce(max(devices) FILTER (distance = ahead), 0) AS actual,
    coalesce(max(devices) FILTER (distance = 0), 0) AS on_cutoff,
    coalesce(sum(devices) FILTER (distance BETWEEN -27 AND 0), 0) / 28 AS level
FROM (SELECT *, unnest(range(1, 8)) AS ahead FROM daily)
GROUP BY cmh_id, ahead HAVING min(distance) <= 0
"""

SITE_PROFILES = f"""
WITH {SCREEN_DAYS}
SELECT cmh_id, avg(down::INT) AS down_share,
    avg((
        down AND NOT EXISTS (FROM issue_daily i WHERE i.ams_id = s.ams_id AND i.date = s.date - 1)
    )::INT) AS onset_share
FROM screen_days s WHERE cmh_id IS NOT NULL GROUP BY cmh_id
"""

SCREEN_DAY_TERMS = f"""
WITH {SCREEN_DAYS}, {SITE_RANKING}, {TAG_TYPES},
android_days AS (
    SELECT DISTINCT ams_id, date, 1 AS android
    FROM screen_rows JOIN tag_types ON tag = upper(asset_tag)
    WHERE type_name = 'ANDROID_MEDIA_PLAYER'
)
SELECT 1 AS intercept, ranking, (isodow(date) >= 6)::INT AS weekend,
    coalesce(android, 0) AS android, down::INT AS down
FROM screen_days JOIN site_ranking USING (cmh_id) LEFT JOIN android_days USING (ams_id, date)
WHERE ranking BETWEEN 1 AND 10
"""

TICKETS_TO_CLASSIFY = f"""
SELECT case_number, cause FROM cases
WHERE cause IS NULL OR opened_at >= DATE '{EXTRACTED_ON - defaults.TICKET_SCORING_WINDOW}'
"""

FLEET_STATE_PROJECTION = f"""
WITH RECURSIVE {DATED_HISTORY},
device_days AS (
    SELECT ams_id, date,
        CASE
            WHEN NOT installed THEN 'idle'
            WHEN EXISTS (FROM issue_daily i WHERE i.ams_id = d.ams_id AND i.date = d.date)
                THEN 'down'
            ELSE 'up'
        END AS state
    FROM (
        SELECT ams_id, date, count(*) FILTER (status = 'Installed') > 0 AS installed
        FROM described WHERE ams_id IS NOT NULL GROUP BY ALL
    ) d
),
states AS (SELECT unnest(['up', 'down', 'idle']) AS state),
moves AS (
    SELECT a.state, b.state AS target, count(*) AS seen
    FROM device_days a JOIN device_days b ON b.ams_id = a.ams_id AND b.date = a.date + 1
    GROUP BY ALL
),
chances AS (
    SELECT state, target,
        coalesce(coalesce(seen, 0) / sum(seen) OVER (PARTITION BY state), (state = target)::INT)
            AS chance
    FROM (SELECT state, unnest(['up', 'down', 'idle']) AS target FROM states)
    LEFT JOIN moves USING (state, target)
),
projection(step, state, expected_devices) AS (
    SELECT 0, state, count(ams_id)::DOUBLE
    FROM states
    LEFT JOIN (FROM device_days WHERE date = (SELECT max(date) FROM described)) USING (state)
    GROUP BY state
    UNION ALL
    SELECT step + 1, target, sum(expected_devices * chance)
    FROM projection JOIN chances USING (state) WHERE step < 30 GROUP BY step, target
)
SELECT * FROM projection
"""
