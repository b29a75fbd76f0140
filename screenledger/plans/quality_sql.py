"""Reference SQL for the `quality` plans."""

from screenledger.plans.shared_sql import TODAY, VALID_FEED, calendar_sql


def _row_rule_sql(rule: str, table: str, violation: str) -> str:
    return f"""
SELECT '{rule}' AS rule, count(*) AS checked, count(*) FILTER ({violation}) AS violations FROM {table}
"""


def _uniqueness_rule_sql(rule: str, table: str, *keys: str) -> str:
    numbered = f"(SELECT *, row_number() OVER (PARTITION BY {', '.join(keys)}) AS nth FROM {table})"
    return _row_rule_sql(
        rule, numbered, " AND ".join(["nth > 1", *(f"{k} IS NOT NULL" for k in keys)])
    )


def _join_key_check_sql(source: str, target: str, key_func: str = "") -> str:
    (source_table, source_key), (target_table, target_key) = source.split(
        "."
    ), target.split(".")
    return f"""
SELECT '{source}' AS link,
    count(*) FILTER (source_key IS NULL) AS null_keys,
    count(source_key) FILTER (partners = 0) AS unmatched,
    count(*) FILTER (partners = 1) AS matched_once,
    count(*) FILTER (partners > 1) AS matched_many,
    coalesce(sum(partners), 0)::BIGINT AS matched_pairs
FROM (
    SELECT s.{source_key} AS source_key, (
        SELECT count(*) FROM {target_table} t
        WHERE {key_func}(t.{target_key}) = {key_func}(s.{source_key})
    ) AS partners
    FROM {source_table} s
)
"""


VALIDATE_INPUTS = "UNION ALL".join(
    [
        _row_rule_sql(
            "feed_null_key",
            "issue_daily",
            "date IS NULL OR asset_id IS NULL OR ams_id IS NULL OR cmh_id IS NULL",
        ),
        _row_rule_sql("feed_future", "issue_daily", f"date > {TODAY}"),
        _row_rule_sql(
            "feed_type",
            "issue_daily",
            "coalesce(device_type, '') NOT IN ('LMP', 'AMP')",
        ),
        _uniqueness_rule_sql("feed_repeat", "issue_daily", "asset_id", "date"),
        _row_rule_sql("history_null_id", "assets_history", "ams_id IS NULL"),
        _uniqueness_rule_sql(
            "history_repeat", "assets_history", "ams_id", "export_date::DATE"
        ),
        _uniqueness_rule_sql("asset_repeat", "assets", "ams_id"),
        _uniqueness_rule_sql("account_repeat", "accounts", "cmh_id"),
        _row_rule_sql(
            "ranking_range", "accounts", "coalesce(ranking, 0) NOT BETWEEN 1 AND 10"
        ),
        _uniqueness_rule_sql(
            "tag_repeat", "asset_registry", "upper(field_services_tag)"
        ),
        _row_rule_sql(
            "export_null_key",
            "closed_case_export",
            "asset_name IS NULL OR case_number IS NULL",
        ),
    ]
)

CHECK_JOIN_KEYS = "UNION ALL".join(
    [
        _join_key_check_sql("issue_daily.ams_id", "assets.ams_id"),
        _join_key_check_sql("issue_daily.cmh_id", "accounts.cmh_id"),
        _join_key_check_sql("assets_history.cmh_id", "accounts.cmh_id"),
        _join_key_check_sql(
            "assets_history.asset_tag", "asset_registry.field_services_tag", "upper"
        ),
        _join_key_check_sql("asset_registry.sku_id", "sku.id"),
        _join_key_check_sql("sku.sku_type_id", "sku_type.id"),
        _join_key_check_sql("closed_case_export.case_number", "cases.case_number"),
        _join_key_check_sql("cases.cmh_id", "clinics.cmh_id"),
        _join_key_check_sql("devices.clinic_table_id", "clinics.id"),
    ]
)

FEED_CALENDAR_HEALTH = f"""
SELECT day.date, feed.*, inventory.*
FROM {calendar_sql("(SELECT min(date) FROM issue_daily)", TODAY)} day,
LATERAL (
    SELECT count(*) AS feed_rows, count(DISTINCT asset_id) AS feed_assets,
        count(asset_id) - count(DISTINCT asset_id) AS repeated_rows,
        count(*) FILTER (loaded_at::DATE > i.date) AS late_rows
    FROM issue_daily i WHERE i.date = day.date
) feed,
LATERAL (
    SELECT count(*) AS inventory_rows, count(DISTINCT export_date) AS inventory_exports
    FROM assets_history WHERE export_date::DATE = day.date + 1
) inventory
"""

FEED_ARRIVAL_DELAYS = f"""
WITH {VALID_FEED},
arrivals AS (
    SELECT date, (min(loaded_at)::DATE - date)::INT AS delay_days
    FROM usable GROUP BY asset_id, date
)
SELECT DISTINCT date, delay_days,
    count(*) OVER (PARTITION BY date, delay_days) AS arrived,
    count(*) OVER so_far AS known,
    cume_dist() OVER so_far AS known_share
FROM arrivals
WINDOW so_far AS (PARTITION BY date ORDER BY delay_days)
"""
