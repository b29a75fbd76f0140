"""Reference SQL for the `trends` plans."""

from screenledger.plans.shared_sql import (
    FIRST_VALID_DAY,
    SITE_RANKING,
    TODAY,
    VALID_FEED,
    calendar_sql,
)

WEEKLY_ISSUE_ROLLUP = f"""
WITH {VALID_FEED}, {SITE_RANKING}
SELECT
    CASE grouping(week_start, device_type, ranking)
        WHEN 0 THEN 'ranking' WHEN 1 THEN 'type' WHEN 3 THEN 'week' ELSE 'all'
    END AS level,
    week_start, device_type, ranking,
    count(DISTINCT asset_id) AS assets,
    count(DISTINCT cmh_id) AS sites,
    count(DISTINCT (asset_id, date)) AS asset_days
FROM (SELECT *, date_trunc('week', date)::DATE AS week_start FROM usable)
LEFT JOIN site_ranking USING (cmh_id)
GROUP BY ROLLUP (week_start, device_type, ranking)
HAVING count(*) > 0
"""

DENSE_SITE_LEDGER = f"""
WITH {VALID_FEED},
present AS (SELECT DISTINCT cmh_id, asset_id, date FROM usable WHERE cmh_id IS NOT NULL),
compared AS (
    SELECT *
    FROM (SELECT *, true AS on_day FROM present)
    FULL JOIN (SELECT cmh_id, asset_id, date - 1 AS date, true AS on_next FROM present)
        USING (cmh_id, asset_id, date)
),
every_day AS {calendar_sql("(SELECT min(date) FROM present)", f"{TODAY} - 1")},
site_days AS (
    SELECT cmh_id, unnest((SELECT list(date) FROM every_day)) AS date
    FROM (SELECT DISTINCT cmh_id FROM present)
)
SELECT cmh_id, date,
    count(on_day) AS starting_balance,
    count(on_next) FILTER (on_day IS NULL) AS new_cases,
    count(on_day) FILTER (on_next IS NULL) AS closed_cases,
    count(on_next) AS net_cases
FROM site_days LEFT JOIN compared USING (cmh_id, date)
GROUP BY ALL
"""

ROLLING_AFFECTED_DEVICES = f"""
WITH {VALID_FEED},
type_days AS (
    SELECT device_type, unnest((SELECT list(date) FROM {calendar_sql(FIRST_VALID_DAY, TODAY)})) AS date
    FROM (SELECT DISTINCT device_type FROM usable)
)
SELECT t.device_type, t.date,
    count(DISTINCT asset_id) FILTER (u.date = t.date) AS assets_1d,
    count(DISTINCT asset_id) FILTER (u.date > t.date - 7) AS assets_7d,
    count(DISTINCT asset_id) AS assets_28d
FROM type_days t
LEFT JOIN usable u
    ON u.device_type IS NOT DISTINCT FROM t.device_type AND u.date BETWEEN t.date - 27 AND t.date
GROUP BY ALL
"""

OUTAGE_SPIKE_DAYS = f"""
WITH {VALID_FEED},
numbered AS (SELECT *, dense_rank() OVER (ORDER BY date) AS feed_day FROM usable),
onset_rows AS (
    SELECT * FROM numbered n
    WHERE NOT EXISTS (FROM numbered p WHERE p.asset_id = n.asset_id AND p.feed_day = n.feed_day - 1)
),
type_days AS (
    SELECT device_type,
        unnest((SELECT list(DISTINCT date) FROM numbered WHERE feed_day > 1)) AS date
    FROM (SELECT DISTINCT device_type FROM usable)
),
counted AS (
    SELECT t.device_type, t.date, count(DISTINCT asset_id) AS onsets
    FROM type_days t
    LEFT JOIN onset_rows o ON o.device_type IS NOT DISTINCT FROM t.device_type AND o.date = t.date
    GROUP BY ALL
)
SELECT *,
    if(count(*) OVER recent = 7, median(onsets) OVER recent, NULL)::BIGINT AS baseline,
    coalesce(onsets > 2 * baseline, false) AS is_spike
FROM counted
WINDOW recent AS (PARTITION BY device_type ORDER BY date ROWS BETWEEN 7 PRECEDING AND 1 PRECEDING)
"""

WORST_SITES_BY_RANK = f"""
WITH {VALID_FEED}, {SITE_RANKING},
sites AS (
    SELECT cmh_id, count(DISTINCT (asset_id, date)) AS asset_days,
        count(DISTINCT asset_id) AS assets
    FROM usable WHERE cmh_id IS NOT NULL AND date >= {TODAY} - 27 GROUP BY ALL
)
SELECT ranking,
    (row_number() OVER (PARTITION BY ranking ORDER BY asset_days DESC, cmh_id))::INT AS place,
    cmh_id, asset_days, assets, asset_days / sum(asset_days) OVER (PARTITION BY ranking) AS share
FROM sites LEFT JOIN site_ranking USING (cmh_id)
QUALIFY place <= 10
"""
