"""Reference SQL for the `help_desk` plans."""

from screenledger.plans.shared_sql import (
    OUTAGES,
    SITE_RANKING,
    TODAY,
    VALID_FEED,
    calendar_sql,
)

_TICKET_SPANS = """ticket_spans AS (
    SELECT cmh_id, opened_at::DATE AS opened_on,
        if(closed_at < opened_at, opened_at, closed_at)::DATE AS closed_on
    FROM cases
)"""

TICKET_CASE_MATCH = f"""
WITH {OUTAGES},
matched AS (
    SELECT asset_name, completed_date, case_number,
        max(start_date) AS start_date, max(end_date) AS end_date
    FROM closed_case_export
    LEFT JOIN runs ON asset_id = asset_name AND start_date <= completed_date
    GROUP BY ALL
)
SELECT *, (completed_date - end_date)::INT AS lag_days,
    CASE WHEN lag_days < 0 THEN 'premature' WHEN lag_days >= 0 THEN 'resolved' ELSE 'no_case' END
        AS verdict
FROM matched
"""

CASE_TICKET_COVERAGE = f"""
WITH {OUTAGES}, {_TICKET_SPANS}
SELECT asset_id, start_date, end_date, o.cmh_id, count(opened_on) AS overlapping_tickets,
    (min(opened_on - start_date) FILTER (opened_on >= start_date))::INT AS days_to_ticket
FROM outages o
LEFT JOIN ticket_spans t
    ON t.cmh_id = o.cmh_id AND opened_on <= end_date
    AND coalesce(closed_on, DATE 'infinity') >= start_date
GROUP BY ALL
"""

CLOSURE_COUNT_COMPARISON = f"""
WITH {VALID_FEED},
by_feed AS (
    SELECT asset_id, date, true AS in_feed FROM usable WHERE date < {TODAY}
    EXCEPT
    SELECT asset_id, date - 1, true FROM usable
),
by_desk AS (
    SELECT DISTINCT asset_name AS asset_id, completed_date AS date, true AS at_desk
    FROM closed_case_export WHERE asset_name IS NOT NULL AND completed_date IS NOT NULL
)
SELECT date, count(*) FILTER (in_feed AND at_desk) AS agreed,
    count(*) FILTER (at_desk IS NULL) AS feed_only, count(*) FILTER (in_feed IS NULL) AS ticket_only
FROM by_feed FULL JOIN by_desk USING (asset_id, date)
GROUP BY ALL
"""

TICKET_BACKLOG = f"""
WITH {_TICKET_SPANS}, {SITE_RANKING},
raised AS (
    SELECT * FROM ticket_spans LEFT JOIN site_ranking USING (cmh_id) WHERE opened_on <= {TODAY}
),
every_day AS (SELECT list(date) FROM {calendar_sql("(SELECT min(opened_on) FROM raised)", TODAY)})
SELECT ranking, date,
    count(*) FILTER (opened_on = date) AS opened,
    count(*) FILTER (closed_on = date) AS closed,
    count(*) FILTER (opened_on <= date AND (closed_on IS NULL OR closed_on > date)) AS backlog
FROM (SELECT *, unnest((FROM every_day)) AS date FROM raised)
GROUP BY ALL
"""

TICKET_TURNAROUND = f"""
WITH {SITE_RANKING},
timed AS (
    SELECT cause, ranking, date_diff('hour', opened_at, closed_at) AS open_hours
    FROM cases LEFT JOIN site_ranking USING (cmh_id) WHERE closed_at >= opened_at
)
SELECT cause, ranking, count(*) AS tickets, avg(open_hours) AS mean_hours,
    list_sort(list(open_hours))[(count(*) + 1) // 2] AS median_hours,
    max(open_hours) // 24 AS max_whole_days
FROM timed GROUP BY cause, ranking
"""
