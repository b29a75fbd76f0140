"""Spark SQL definitions of the seven published reports, since a catalog can only store SQL.

The queries return the same rows as the functions in `ledger`, `coverage` and `snapshot`, and handle
key skew the same way: rows are pre-aggregated before any window function, so a device's window
partition is bounded by the number of calendar days. Table names are unqualified.
"""

import datetime as dt

from screenledger.operators.day_masks import BLOCK_DAYS
from screenledger.reports.coverage import BAND_BOUNDARY, LOWER_BAND, UPPER_BAND
from screenledger.reports.snapshot import (
    TODAY_COLUMNS,
    YESTERDAY_COLUMNS,
    SCOPE_FILTERS,
)
from screenledger.vocabulary import ANDROID, INSTALLED, LINUX, SCREEN_PRODUCT

# The current UTC date, regardless of the querying session's time zone.
_UTC_TODAY = "date_from_unix_date(int(unix_seconds(current_timestamp()) div 86400))"

_RANKINGS = "(SELECT DISTINCT cmh_id, ranking FROM accounts WHERE cmh_id IS NOT NULL)"

# Each report's parameter, listed in view dependency order.
REPORT_PARAMETERS = {
    "daily_case_summary": "today",
    "lead_case_ledger": "today",
    "case_ledger": "today",
    "case_ledger_by_rank": "today",
    "fleet_coverage": "since",
    "rank_band_rate": "since",
    "current_snapshot": "today",
}
# Maps a view to the upstream view it depends on.
VIEW_DEPENDENCIES = {"rank_band_rate": "fleet_coverage"}
# ORDER BY clauses for the sorted reports.
SORT_ORDERS = {
    "lead_case_ledger": "device_type NULLS LAST, date DESC",
    "case_ledger": "device_type NULLS LAST, date DESC",
    "case_ledger_by_rank": "date DESC, device_type NULLS LAST, clinic_ranking NULLS LAST",
    "current_snapshot": "ranking NULLS LAST",
}


def view_definitions(
    today: dt.date | None,
    since: dt.date,
    history_is_partitioned: bool = False,
    first_partition_date: dt.date | None = None,
) -> dict[str, str]:
    """Return the query for each view. If `today` is None, views use the UTC date at query time.

    `history_is_partitioned` enables partition pruning on the history's `date` column. Passing the
    feed's `first_partition_date` avoids scanning later partitions to find its earliest date.
    """
    today_sql = _date_sql(today)
    # A single earlier row is enough to show that today is not the feed's first date.
    has_prior_rows = (
        f"isnotnull((SELECT date FROM issue_daily WHERE date < {today_sql} LIMIT 1))"
    )
    queries = _build_report_queries(
        today_sql,
        _date_sql(since),
        _first_day(first_partition_date),
        has_prior_rows,
        history_is_partitioned,
    )
    return queries | {
        "rank_band_rate": _rank_band_rate_sql(VIEW_DEPENDENCIES["rank_band_rate"])
    }


def function_definitions(
    today: dt.date | None,
    since: dt.date,
    history_is_partitioned: bool = False,
    first_partition_date: dt.date | None = None,
) -> dict[str, str]:
    """Return each report's table function DDL: the text after the name in `CREATE FUNCTION`.

    Each function takes a date, which defaults to the one used by the view of the same name.
    """
    defaults = {"today": _date_sql(today), "since": _date_sql(since)}
    first_day = _first_day(first_partition_date)
    # Function parameters cannot be referenced inside a subquery.
    has_prior_rows = f"{first_day} < today"
    queries = _build_report_queries(
        "today", "since", first_day, has_prior_rows, history_is_partitioned
    )
    return {
        name: f"({param} DATE DEFAULT {defaults[param]}) RETURNS TABLE RETURN {queries[name]}"
        for name, param in REPORT_PARAMETERS.items()
    }


def _date_sql(date: dt.date | None) -> str:
    return f"DATE '{date}'" if date else _UTC_TODAY


def _first_day(first_partition_date: dt.date | None) -> str:
    """Build a subquery for the feed's earliest date, like `calendars.live_first_date`."""
    min_date_sql = "SELECT min(date) FROM issue_daily"
    if first_partition_date is None:
        return f"({min_date_sql})"
    return f"({min_date_sql} WHERE date <= coalesce(({min_date_sql} WHERE date <= {_date_sql(first_partition_date)}), date))"


def _build_report_queries(
    today: str,
    since: str,
    first_day: str,
    has_prior_rows: str,
    history_is_partitioned: bool,
) -> dict[str, str]:
    coverage = _fleet_coverage_sql(since, history_is_partitioned)
    queries = {
        "daily_case_summary": _daily_case_summary_sql(today, first_day),
        "lead_case_ledger": _lead_case_ledger_sql(today, first_day),
        "case_ledger": _case_ledger_sql(today, first_day, by_rank=False),
        "case_ledger_by_rank": _case_ledger_sql(today, first_day, by_rank=True),
        "fleet_coverage": coverage,
        "rank_band_rate": _rank_band_rate_sql(f"({coverage})"),
        "current_snapshot": _current_snapshot_sql(today, has_prior_rows),
    }
    return queries | {
        name: f"{queries[name]}\nORDER BY {order}"
        for name, order in SORT_ORDERS.items()
    }


def _flagged_daily_counts_sql(today: str, first_day: str) -> str:
    """Build a subquery counting `copies`, `new_rows` and `closed_rows` by device, date and type."""
    return f"""(
    SELECT asset_id, date, device_type, copies,
        nvl2(asset_id, max(cmh_id) OVER (PARTITION BY asset_id), NULL) AS cmh_id,
        if(date != {first_day},
           copies - int(datediff(date, lag(date) OVER history) <=> 1), 0) AS new_rows,
        int(coalesce(datediff(lead(date) OVER history, date) > 1, date != {today}, false))
            AS closed_rows
    FROM (
        SELECT asset_id, date, device_type, count(*) AS copies, max(cmh_id) AS cmh_id
        FROM issue_daily GROUP BY ALL
    )
    WINDOW history AS (PARTITION BY asset_id ORDER BY date NULLS LAST, device_type NULLS LAST)
)"""


def _daily_case_summary_sql(today: str, first_day: str) -> str:
    return f"""
SELECT device_type, date, count(asset_id) AS open_cases, sum(new_rows) AS new_cases,
    count(asset_id) FILTER (WHERE new_rows < copies) AS previously_opened_cases,
    sum(closed_rows) AS closed_cases
FROM {_flagged_daily_counts_sql(today, first_day)}
GROUP BY ALL"""


def _lead_case_ledger_sql(today: str, first_day: str) -> str:
    return f"""
SELECT * FROM (
    SELECT device_type, date, lead(new_cases) OVER days AS new_cases,
        lead(previously_opened_cases) OVER days AS starting_balance, closed_cases,
        (lead(open_cases) OVER days) - closed_cases AS net_cases
    FROM ({_daily_case_summary_sql(today, first_day)})
    WINDOW days AS (PARTITION BY device_type ORDER BY date NULLS LAST)
)
WHERE date != {today}"""


def _case_ledger_sql(today: str, first_day: str, by_rank: bool) -> str:
    """Build the case ledger query, exploding each daily count onto its date and the day before.

    The flags stay outside the generator so Spark can prune those the selected columns do not
    need. Pruning the new-case flags also avoids the subquery for the feed's earliest date.
    """
    ranking_column, ranking_join = "", ""
    if by_rank:
        ranking_column = "string(ranking) AS clinic_ranking,"
        ranking_join = f"LEFT JOIN {_RANKINGS} site ON site.cmh_id <=> tally.cmh_id"
    return f"""
SELECT *, starting_balance + new_cases - closed_cases AS net_cases
FROM (
    SELECT device_type, tally.date - days_early AS date, {ranking_column}
        count(DISTINCT if(days_early = 0 OR new_rows < copies, asset_id, NULL)) AS starting_balance,
        count(asset_id) FILTER (WHERE days_early = 1 AND new_rows > 0) AS new_cases,
        count(asset_id) FILTER (WHERE days_early = 0 AND closed_rows > 0) AS closed_cases
    FROM {_flagged_daily_counts_sql(today, first_day)} tally {ranking_join}
    LATERAL VIEW explode(array(0, 1)) AS days_early
    WHERE tally.date - days_early != {today}
    GROUP BY ALL
)"""


def _pack_days_sql(source_sql: str, keys: str, date_expr: str = "date") -> str:
    """Build a subquery that packs `date_expr` into day bitmasks, like `day_masks.pack_days`.

    The date, block and bit are computed in one projection so Spark always plans the same scan. A
    query that reads both the coverage and the rates can only reuse identical subplans.
    """
    offset = f"pmod(unix_date({date_expr}), {BLOCK_DAYS})"
    return f"""(
        SELECT {keys}, block, bit_or(day_bit) AS days
        FROM (SELECT {keys}, {date_expr} - {offset} AS block, 1L << {offset} AS day_bit FROM ({source_sql}))
        GROUP BY ALL
    )"""


def _devices_per_day_sql(masks: str, outer_join: str = "", **conditions: str) -> str:
    """Build a subquery counting distinct inventory IDs per date and ranking for each condition.

    `outer_join` is only needed by the conditions. It comes last so Spark can eliminate it when
    none of the counts that depend on it are selected.
    """
    mask_exprs = (
        f"bit_or(if({cond}, days, 0)) AS {name}" for name, cond in conditions.items()
    )
    count_exprs = (
        f"count(if(bit_get({name}, day_no) = 1, ams_id, NULL)) AS {name}"
        for name in conditions
    )
    return f"""(
    SELECT block + day_no AS date, ranking, {", ".join(count_exprs)}
    FROM (
        SELECT ranking, device.ams_id, block, bit_or(days) AS days, {", ".join(mask_exprs)}
        FROM {masks}
        JOIN {_RANKINGS} site ON site.cmh_id <=> device.cmh_id AND ranking IS NOT NULL
        {outer_join}
        GROUP BY ALL
    )
    LATERAL VIEW explode(sequence(0, {BLOCK_DAYS - 1})) AS day_no
    WHERE bit_get(days, day_no) = 1
    GROUP BY ALL
)"""


def _fleet_coverage_sql(since: str, history_is_partitioned: bool) -> str:
    partition_filter = f"date >= {since}" if history_is_partitioned else "true"
    screens = f"""SELECT *
        FROM (SELECT export_date, ams_id, cmh_id, asset_tag FROM assets_history
              WHERE status = '{INSTALLED}' AND product = '{SCREEN_PRODUCT}' AND {partition_filter})
        WHERE export_date >= to_timestamp_ntz({since} + 1)"""
    fleet = _devices_per_day_sql(
        f"{_pack_days_sql(screens, 'ams_id, cmh_id, asset_tag', 'to_date(export_date) - 1')} device",
        """LEFT JOIN (
            SELECT DISTINCT upper(tags.field_services_tag) AS tag, sku_type.name AS type_name
            FROM asset_registry tags
            JOIN sku ON sku.id = tags.sku_id
            JOIN sku_type ON sku_type.id = sku.sku_type_id
        ) ON tag <=> upper(asset_tag) AND tag IS NOT NULL""",
        total_wrs="true",
        total_lmp=f"type_name = '{LINUX.sku_type}'",
        total_amp=f"type_name = '{ANDROID.sku_type}'",
    )
    issues = f"SELECT * FROM issue_daily WHERE date >= {since} AND ams_id IS NOT NULL"
    disconnects = _devices_per_day_sql(
        f"""{_pack_days_sql(issues, "ams_id, cmh_id, device_type")} device
        JOIN (SELECT DISTINCT ams_id FROM assets WHERE status = '{INSTALLED}') installed
            ON installed.ams_id <=> device.ams_id""",
        total_disconnectd="true",
        num_amp=f"device_type = '{ANDROID.feed_type}'",
        num_lmp=f"device_type = '{LINUX.feed_type}'",
    )
    # Union and sum the two sides, since function parameters cannot be used inside an outer join.
    measures = (
        "total_wrs",
        "total_lmp",
        "total_amp",
        "total_disconnectd",
        "num_amp",
        "num_lmp",
    )
    return f"""
SELECT date, ranking, {", ".join(f"sum({name}) AS {name}" for name in measures)}
FROM (
    SELECT *, NULL AS total_disconnectd, NULL AS num_amp, NULL AS num_lmp FROM {fleet}
    UNION ALL
    SELECT date, ranking, NULL, NULL, NULL, total_disconnectd, num_amp, num_lmp FROM {disconnects}
) sides
GROUP BY date, ranking
HAVING count(sides.total_wrs) > 0"""


def _rank_band_rate_sql(coverage: str) -> str:
    return f"""
SELECT *, try_divide(total_disconnectd, total_wrs) * 100 AS percent_
FROM (
    SELECT date, upper(date_format(date, 'MMM-yy-dd')) AS date2,
        if(ranking < {BAND_BOUNDARY}, '{LOWER_BAND}', '{UPPER_BAND}') AS rank_grp,
        sum(total_disconnectd) AS total_disconnectd, sum(total_wrs) AS total_wrs
    FROM {coverage} GROUP BY ALL
)"""


def _current_snapshot_sql(today: str, has_prior_rows: str) -> str:
    """Build the current snapshot query.

    Only a device's first row today can continue a case; only its last row yesterday can close one.
    """
    measures = (
        f"""
        count(DISTINCT if({scope}, ams_id, NULL)) AS {prefix}total_disconnects,
        count(DISTINCT if({scope} AND new_rows < copies, ams_id, NULL))
            AS {prefix}previously_opened_cases,
        sum(if({scope}, new_rows, NULL)) AS {prefix}new_cases,
        sum(if({scope}, closed_rows, NULL)) AS {prefix}closed_cases"""
        for prefix, scope in SCOPE_FILTERS.items()
    )
    output_columns = (
        f"sum({name}) FILTER (WHERE {date_filter}) AS {name}"
        for date_filter, names in [
            ("is_today", TODAY_COLUMNS),
            ("NOT is_today", YESTERDAY_COLUMNS),
        ]
        for name in names
    )
    return f"""
WITH paired AS (
    SELECT asset_id, date = {today} AS is_today, device_type, feed.ams_id, site.ranking,
        struct(isnull(device_type), device_type, feed.ams_id, isnull(feed.cmh_id), feed.cmh_id,
            isnull(site.ranking), site.ranking) AS place,
        sum(installed.listings * coalesce(site.listings, 1)) AS copies
    FROM issue_daily feed
    JOIN (
        SELECT ams_id, count(*) AS listings FROM assets WHERE status = '{INSTALLED}' GROUP BY ALL
    ) installed ON installed.ams_id <=> feed.ams_id
    LEFT JOIN (
        SELECT cmh_id, ranking, count(*) AS listings FROM accounts GROUP BY ALL
    ) site ON site.cmh_id <=> feed.cmh_id AND site.cmh_id IS NOT NULL
    WHERE date BETWEEN {today} - 1 AND {today} AND feed.ams_id IS NOT NULL
    GROUP BY ALL
),
ends AS (
    SELECT asset_id, min(place) FILTER (WHERE is_today) AS first_today,
        max(place) FILTER (WHERE NOT is_today) AS last_yesterday
    FROM paired GROUP BY ALL
),
flagged AS (
    SELECT paired.*,
        if({has_prior_rows},
           copies - int(place <=> first_today AND last_yesterday IS NOT NULL), 0) AS new_rows,
        int(place <=> last_yesterday AND first_today IS NULL) AS closed_rows
    FROM paired JOIN ends ON ends.asset_id <=> paired.asset_id
)
SELECT ranking, {", ".join(output_columns)}
FROM (SELECT is_today, ranking, {",".join(measures)} FROM flagged GROUP BY ALL)
GROUP BY ALL"""
