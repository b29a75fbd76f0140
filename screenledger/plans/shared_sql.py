"""Shared CTEs, constants and helpers for the reference SQL queries.

The SQL implements the definitions row by row and is not designed to scale. This keeps it
independent of the optimizations in the Spark code that it validates.
"""

import datetime as dt

from screenledger.plans import defaults

# The queries are evaluated as of this timestamp, when the autumn 2020 extract was taken.
EXTRACTED_AT = dt.datetime(2020, 12, 6, 9)
EXTRACTED_ON = EXTRACTED_AT.date()

TODAY = f"DATE '{EXTRACTED_ON}'"
SINCE = f"DATE '{defaults.REPORTED_SINCE}'"


def case_flags_sql(
    source: str = "issue_daily",
    ties: str = "device_type, ams_id, cmh_id",
    feed: str = "issue_daily",
    today: str = TODAY,
) -> str:
    """Build a subquery that adds the `new_case` and `closed_case` flags to `source`.

    Rows on the earliest date in `feed` are never flagged as new.
    """
    return f"""(
    SELECT *,
        coalesce(date > (SELECT min(date) FROM {feed})
                 AND lag(date) OVER history IS DISTINCT FROM date - 1, false)::INT AS new_case,
        coalesce(lead(date) OVER history > date + 1, date <> {today}, false)::INT AS closed_case
    FROM {source}
    WINDOW history AS (PARTITION BY asset_id ORDER BY date, {ties})
)"""


def calendar_sql(start: str, end: str) -> str:
    """Build a date spine subquery with one `date` per day from `start` to `end`, inclusive."""
    return f"(SELECT unnest(generate_series({start}, {end}, INTERVAL 1 DAY))::DATE AS date)"


SITE_RANKING = "site_ranking AS (SELECT cmh_id, max(ranking) AS ranking FROM accounts GROUP BY ALL)"

VALID_FEED = f"usable AS (SELECT * FROM issue_daily WHERE asset_id IS NOT NULL AND date <= {TODAY})"

FIRST_VALID_DAY = "(SELECT min(date) FROM usable)"

OUTAGES = f"""{VALID_FEED},
asset_days AS (
    SELECT asset_id, date, max(device_type) AS device_type, max(cmh_id) AS cmh_id,
        max(ams_id) AS ams_id,
        date - (row_number() OVER (PARTITION BY asset_id ORDER BY date))::INT AS run
    FROM usable GROUP BY asset_id, date
),
runs AS (
    SELECT asset_id, min(date) AS start_date, max(date) AS end_date, count(*)::INT AS days
    FROM asset_days GROUP BY asset_id, run
),
outages AS (
    SELECT runs.*, device_type, cmh_id
    FROM runs JOIN asset_days d ON d.asset_id = runs.asset_id AND d.date = start_date
)"""

DATED_HISTORY = (
    "described AS (SELECT *, export_date::DATE - 1 AS date FROM assets_history)"
)

SCREEN_ROWS = f"""{DATED_HISTORY},
screen_rows AS (
    SELECT * FROM described WHERE status = 'Installed' AND product = 'Waiting Room Screen'
)"""

SCREEN_DAYS = f"""{SCREEN_ROWS},
screen_days AS (
    SELECT *, EXISTS (FROM issue_daily i WHERE i.ams_id = s.ams_id AND i.date = s.date) AS down
    FROM (
        SELECT ams_id, date, max(cmh_id) AS cmh_id
        FROM screen_rows WHERE ams_id IS NOT NULL GROUP BY ALL
    ) s
)"""

TAG_TYPES = """tag_types AS (
    SELECT upper(field_services_tag) AS tag, sku_type.name AS type_name
    FROM asset_registry
    JOIN sku ON sku.id = sku_id
    JOIN sku_type ON sku_type.id = sku_type_id
)"""
