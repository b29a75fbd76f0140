"""Reference SQL for the `ledger` plans."""

from screenledger.plans.shared_sql import TODAY, case_flags_sql


def case_summary(flags_relation: str) -> str:
    """Build the daily case summary query over a subquery of flagged rows."""
    return f"""
SELECT device_type, date,
    count(DISTINCT asset_id) AS open_cases,
    count(*) FILTER (new_case = 1) AS new_cases,
    count(DISTINCT asset_id) FILTER (new_case = 0) AS previously_opened_cases,
    count(*) FILTER (closed_case = 1) AS closed_cases
FROM {flags_relation} GROUP BY ALL
"""


def _balances_sql(flags_relation: str, extra_group_cols: str = "") -> str:
    """Build the ledger query for all dates.

    Each row contributes to its own date (`ahead` = 0) and the previous day (`ahead` = 1).
    """
    return f"""
SELECT *, starting_balance + new_cases - closed_cases AS net_cases
FROM (
    SELECT device_type, date - ahead AS date, {extra_group_cols}
        count(DISTINCT asset_id) FILTER (ahead = 0 OR new_case = 0) AS starting_balance,
        count(DISTINCT asset_id) FILTER (ahead = 1 AND new_case = 1) AS new_cases,
        count(DISTINCT asset_id) FILTER (ahead = 0 AND closed_case = 1) AS closed_cases
    FROM (SELECT *, unnest([0, 1]) AS ahead FROM {flags_relation}) GROUP BY ALL
)
"""


CASE_FLAGS = (
    f"SELECT * FROM {case_flags_sql(ties='device_type, ams_id, cmh_id, loaded_at')}"
)

FLAG_NEW_CASE = f"SELECT * EXCLUDE (closed_case) FROM ({CASE_FLAGS})"

FLAG_CLOSED_CASE = f"SELECT * EXCLUDE (new_case) FROM ({CASE_FLAGS})"

HOURLY_GAP_FLAGS = """
SELECT date, asset_id, ams_id, cmh_id, device_type,
    lag(date) OVER history AS prev_date,
    prev_date - date AS x,
    (x IS DISTINCT FROM -1)::INT AS new_case,
    lead(date) OVER history AS next_date,
    next_date - date AS y,
    (y IS DISTINCT FROM 1)::INT AS closed_case
FROM issue_daily
WINDOW history AS (PARTITION BY asset_id ORDER BY date, device_type, ams_id, cmh_id)
"""

DAILY_CASE_SUMMARY = case_summary(case_flags_sql())

LEAD_CASE_LEDGER = f"""
WITH summary AS (
    SELECT *, row_number() OVER (PARTITION BY device_type ORDER BY date) AS place
    FROM ({DAILY_CASE_SUMMARY})
)
SELECT own.device_type, own.date, later.new_cases,
    later.previously_opened_cases AS starting_balance, own.closed_cases,
    later.open_cases - own.closed_cases AS net_cases
FROM summary own
LEFT JOIN summary later
    ON later.device_type IS NOT DISTINCT FROM own.device_type AND later.place = own.place + 1
WHERE own.date <> {TODAY}
"""

CASE_LEDGER = f"{_balances_sql(case_flags_sql())} WHERE date <> {TODAY}"

ASSET_SITE_MAP = """
SELECT asset_id, max(ams_id) AS ams_id, max(cmh_id) AS cmh_id FROM issue_daily GROUP BY ALL
"""

CASE_LEDGER_BY_RANK = f"""
WITH ranked AS (
    SELECT f.*, ranking::VARCHAR AS clinic_ranking
    FROM {case_flags_sql()} f
    LEFT JOIN ({ASSET_SITE_MAP}) home ON home.asset_id = f.asset_id
    LEFT JOIN accounts ON accounts.cmh_id = home.cmh_id
)
{_balances_sql("ranked", "clinic_ranking,")} WHERE date <> {TODAY}
"""

LEDGER_BALANCE_CHECK = f"""
WITH ledger AS ({CASE_LEDGER})
SELECT own.device_type, own.date, own.net_cases,
    coalesce(later.starting_balance, 0) AS next_starting_balance,
    own.net_cases - next_starting_balance AS imbalance
FROM ledger own
LEFT JOIN ledger later
    ON later.device_type IS NOT DISTINCT FROM own.device_type AND later.date = own.date + 1
WHERE own.date < {TODAY} - 1
"""

LEDGER_ENTRIES = f"""
SELECT DISTINCT ams_id, asset_id, cmh_id, date - ahead AS date, device_type,
    new_case * ahead AS new_case, closed_case * (1 - ahead) AS closed_case
FROM (SELECT *, unnest([0, 1]) AS ahead FROM {case_flags_sql()})
"""

CLOSING_COUNTS = f"""
SELECT device_type, date,
    count(DISTINCT asset_id) FILTER (new_case = 0) AS starting_balance_2,
    count(DISTINCT asset_id) FILTER (closed_case = 1) AS closed_cases
FROM {case_flags_sql()} GROUP BY ALL
"""

OPENING_COUNTS = f"""
SELECT device_type, date - 1 AS date,
    count(DISTINCT asset_id) FILTER (new_case = 0) AS starting_balance,
    count(DISTINCT asset_id) FILTER (new_case = 1) AS new_cases
FROM {case_flags_sql()} GROUP BY ALL
"""

LEDGER_DATES = "SELECT date FROM issue_daily UNION SELECT date - 1 FROM issue_daily"
