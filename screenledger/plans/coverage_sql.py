"""Reference SQL for the `coverage` plans."""

from screenledger.plans.shared_sql import (
    SCREEN_ROWS,
    SINCE,
    TAG_TYPES,
    TODAY,
    case_flags_sql,
)

INSTALLED_FLEET_BY_RANK = f"""
WITH {SCREEN_ROWS}, {TAG_TYPES}
SELECT date, ranking,
    count(DISTINCT ams_id) AS total_wrs,
    count(DISTINCT ams_id) FILTER (type_name = 'LINUX_MEDIA_PLAYER') AS total_lmp,
    count(DISTINCT ams_id) FILTER (type_name = 'ANDROID_MEDIA_PLAYER') AS total_amp
FROM screen_rows
JOIN (SELECT DISTINCT cmh_id, ranking FROM accounts WHERE ranking IS NOT NULL) USING (cmh_id)
LEFT JOIN (SELECT DISTINCT * FROM tag_types) ON tag = upper(asset_tag)
GROUP BY ALL
"""

DISCONNECTS_BY_RANK = """
SELECT date, ranking,
    count(DISTINCT ams_id) AS total_disconnectd,
    count(DISTINCT ams_id) FILTER (device_type = 'AMP') AS num_amp,
    count(DISTINCT ams_id) FILTER (device_type = 'LMP') AS num_lmp
FROM issue_daily
LEFT JOIN (SELECT DISTINCT cmh_id, ranking FROM accounts) USING (cmh_id)
WHERE ams_id IN (SELECT ams_id FROM assets WHERE status = 'Installed')
GROUP BY ALL
"""

FLEET_COVERAGE = f"""
SELECT *
FROM ({INSTALLED_FLEET_BY_RANK}) LEFT JOIN ({DISCONNECTS_BY_RANK}) USING (date, ranking)
WHERE date >= {SINCE}
"""

RANK_BAND_RATE = f"""
SELECT *, total_disconnectd / nullif(total_wrs, 0) * 100 AS percent_
FROM (
    SELECT date, upper(strftime(date, '%b-%y-%d')) AS date2,
        if(ranking < 5, '1-5', '6-10') AS rank_grp,
        sum(total_disconnectd)::BIGINT AS total_disconnectd, sum(total_wrs)::BIGINT AS total_wrs
    FROM ({FLEET_COVERAGE}) GROUP BY ALL
)
"""

DAILY_TOTAL_JOINBACK = f"""
SELECT date, ranking, total_wrs, total_disconnectd,
    (sum(total_disconnectd) OVER (PARTITION BY date))::BIGINT AS ttl
FROM ({FLEET_COVERAGE})
"""

_FEED_WITH_RANKING = """(
    SELECT feed.*, ranking
    FROM (SELECT *, row_number() OVER () AS feed_row FROM issue_daily) feed
    JOIN assets ON assets.ams_id = feed.ams_id AND status = 'Installed'
    LEFT JOIN accounts USING (cmh_id)
)"""

_FLAGGED_FEED_WITH_RANKING = case_flags_sql(
    _FEED_WITH_RANKING, ties="device_type, ams_id, cmh_id, ranking, feed_row"
)

INSTALLED_CASE_FLAGS = f"""
SELECT date, ranking, device_type, ams_id, sum(new_case)::BIGINT AS new_case,
    sum(closed_case)::INT AS closed_case, count(*) AS copies
FROM {_FLAGGED_FEED_WITH_RANKING} GROUP BY feed_row, date, ranking, device_type, ams_id
"""


def _measures_sql(prefix: str, predicate: str) -> str:
    return f"""
    count(DISTINCT ams_id) FILTER ({predicate}) AS {prefix}total_disconnects,
    count(DISTINCT ams_id) FILTER ({predicate} AND new_case = 0) AS {prefix}previously_opened_cases,
    (sum(new_case) FILTER ({predicate}))::BIGINT AS {prefix}new_cases,
    (sum(closed_case) FILTER ({predicate}))::BIGINT AS {prefix}closed_cases"""


DAILY_RANK_SUMMARY = f"""
SELECT date, ranking, {_measures_sql("", "true")},
    {_measures_sql("lmp_", "device_type = 'LMP'")},
    {_measures_sql("amp_", "device_type = 'AMP'")}
FROM {_FLAGGED_FEED_WITH_RANKING} GROUP BY ALL
"""

CURRENT_SNAPSHOT = f"""
WITH summary AS ({DAILY_RANK_SUMMARY})
SELECT coalesce(t.ranking, y.ranking) AS ranking,
    t.total_disconnects, t.previously_opened_cases, t.new_cases,
    t.lmp_total_disconnects, t.lmp_new_cases, t.lmp_previously_opened_cases,
    t.amp_total_disconnects, t.amp_previously_opened_cases, t.amp_new_cases,
    y.closed_cases, y.lmp_closed_cases, y.amp_closed_cases
FROM (FROM summary WHERE date = {TODAY}) t
FULL JOIN (FROM summary WHERE date = {TODAY} - 1) y ON t.ranking IS NOT DISTINCT FROM y.ranking
"""

AUDIT_OUTAGE_RATE = f"""
WITH {SCREEN_ROWS},
fleet AS (
    SELECT DISTINCT date, ranking, ams_id FROM screen_rows JOIN accounts USING (cmh_id)
    WHERE ranking IS NOT NULL AND date >= {SINCE}
),
current AS (SELECT ams_id FROM assets WHERE status = 'Installed'),
reported AS (
    SELECT date, ranking, ams_id FROM issue_daily JOIN accounts USING (cmh_id)
    SEMI JOIN current USING (ams_id) SEMI JOIN fleet USING (date, ranking)
),
expected AS (FROM fleet SEMI JOIN issue_daily USING (date, ams_id))
SELECT date, ranking, ams_id, 1 AS effect,
    CASE
        WHEN count(export_date) = 0 THEN 'not_exported'
        WHEN count(*) FILTER (product = 'Waiting Room Screen') = 0 THEN 'other_product'
        WHEN count(*) FILTER (product = 'Waiting Room Screen' AND status = 'Installed') = 0
            THEN 'not_installed'
        ELSE 'other_ranking'
    END AS reason
FROM (FROM reported EXCEPT FROM expected) LEFT JOIN described USING (date, ams_id)
GROUP BY date, ranking, ams_id
UNION ALL
SELECT *, -1, if(ams_id IN (FROM current), 'other_ranking', 'not_current')
FROM (FROM expected EXCEPT FROM reported)
"""
