"""Data quality checks for the assumptions that the reports make about their inputs."""

import datetime as dt
from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from screenledger.functions.columns import explode_rows, not_null
from screenledger.functions.dates import date_sequence
from screenledger.functions.text import folded
from screenledger.operators.day_masks import pack_days
from screenledger.reports.cases import filter_valid_rows
from screenledger.reports.screen_days import with_effective_date
from screenledger.vocabulary import HIGHEST_RANKING, LOWEST_RANKING, PLATFORMS

# Join keys used by the reports, mapping source column to target column.
JOIN_KEYS = {
    "issue_daily.ams_id": "assets.ams_id",
    "issue_daily.cmh_id": "accounts.cmh_id",
    "assets_history.cmh_id": "accounts.cmh_id",
    "assets_history.asset_tag": "asset_registry.field_services_tag",
    "asset_registry.sku_id": "sku.id",
    "sku.sku_type_id": "sku_type.id",
    "closed_case_export.case_number": "cases.case_number",
    "cases.cmh_id": "clinics.cmh_id",
    "devices.clinic_table_id": "clinics.id",
}
_CASE_INSENSITIVE_COLUMNS = ("asset_tag", "field_services_tag")


def validate_inputs(
    feed: DataFrame,
    history: DataFrame,
    assets: DataFrame,
    accounts: DataFrame,
    registry: DataFrame,
    closures: DataFrame,
    today: dt.date,
) -> DataFrame:
    """Count the rows `checked` and the `violations` per validation rule, in one scan per table.

    A `_repeat` rule counts duplicates: rows beyond the first for each key with no null columns.
    """
    is_known_type = F.col("device_type").isin(
        [platform.feed_type for platform in PLATFORMS]
    )
    is_valid_ranking = F.col("ranking").between(LOWEST_RANKING, HIGHEST_RANKING)
    tags = registry.select(folded("field_services_tag").alias("tag"))
    null_key_count = F.count_if(~not_null("asset_name", "case_number"))
    checks = [
        _validate_keyed_table(
            feed,
            ["asset_id", "date"],
            "feed_repeat",
            feed_null_key=~not_null("date", "asset_id", "ams_id", "cmh_id"),
            feed_future=F.col("date") > today,
            feed_type=~is_known_type.eqNullSafe(True),
        ),
        _validate_keyed_table(
            with_effective_date(history),
            ["ams_id", "date"],
            "history_repeat",
            history_null_id=F.isnull("ams_id"),
        ),
        _validate_keyed_table(assets, ["ams_id"], "asset_repeat"),
        _validate_keyed_table(
            accounts,
            ["cmh_id"],
            "account_repeat",
            ranking_range=~is_valid_ranking.eqNullSafe(True),
        ),
        _validate_keyed_table(tags, ["tag"], "tag_repeat"),
        _summarise_violations(
            closures, F.count("*"), {"export_null_key": null_key_count}
        ),
    ]
    return reduce(DataFrame.unionByName, checks)


def check_join_keys(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Count the source rows matching zero, one or multiple target rows for each of `JOIN_KEYS`.

    Both sides are counted per key and the counts multiplied, so the joins are never executed.
    """

    def select_keys(qualified_column: str, is_source: bool) -> DataFrame:
        table, column = qualified_column.split(".")
        key = folded(column) if column in _CASE_INSENSITIVE_COLUMNS else F.col(column)
        return tables[table].select(
            key.alias("key"), F.lit(is_source).alias("is_source")
        )

    def check_cardinality(source: str, target: str) -> DataFrame:
        return (
            select_keys(source, True)
            .union(select_keys(target, False))
            .groupBy("key")
            .agg(
                F.expr("count_if(is_source) AS sources"),
                F.expr("if(key IS NULL, NULL, count_if(NOT is_source)) AS targets"),
            )
            .selectExpr(
                f"'{source}' AS link",
                "sum(sources) FILTER (WHERE targets IS NULL) AS null_keys",
                "sum(sources) FILTER (WHERE targets = 0) AS unmatched",
                "sum(sources) FILTER (WHERE targets = 1) AS matched_once",
                "sum(sources) FILTER (WHERE targets > 1) AS matched_many",
                "sum(sources * targets) AS matched_pairs",
            )
        )

    return reduce(
        DataFrame.union, (check_cardinality(*pair) for pair in JOIN_KEYS.items())
    ).fillna(0)


def feed_calendar_health(
    feed: DataFrame, history: DataFrame, today: dt.date
) -> DataFrame:
    """Count feed and inventory export rows per day, to detect missing and duplicate loads."""
    calendar = feed.agg(F.min("date").alias("first_day")).select(
        F.explode(date_sequence(F.col("first_day"), F.lit(today))).alias("date")
    )
    feed_stats = feed.groupBy("date").agg(
        F.count("*").alias("feed_rows"),
        F.count_distinct("asset_id").alias("feed_assets"),
        F.expr("count(asset_id) - count(DISTINCT asset_id) AS repeated_rows"),
        F.expr("count_if(to_date(loaded_at) > date) AS late_rows"),
    )
    export_stats = (
        with_effective_date(history.groupBy("export_date").count())
        .groupBy("date")
        .agg(
            F.sum("count").alias("inventory_rows"),
            F.count("*").alias("inventory_exports"),
        )
    )
    return (
        calendar.join(feed_stats, "date", "left")
        .join(export_stats, "date", "left")
        .fillna(0)
    )


def feed_arrival_delays(feed: DataFrame, today: dt.date) -> DataFrame:
    """Compute the cumulative share of each date's final device count by arrival delay in days."""
    date_window = Window.partitionBy("date")
    return (
        filter_valid_rows(feed, today)
        .groupBy("asset_id", "date")
        .agg(F.expr("datediff(min(loaded_at), date) AS delay_days"))
        .groupBy("date", "delay_days")
        .agg(F.count("*").alias("arrived"))
        .withColumn("known", F.sum("arrived").over(date_window.orderBy("delay_days")))
        .withColumn("known_share", F.col("known") / F.sum("arrived").over(date_window))
    )


def _validate_keyed_table(
    df: DataFrame, keys: Sequence[str], uniqueness_rule: str, **row_rules: Column
) -> DataFrame:
    """Check uniqueness on `keys` and apply `row_rules`, whose conditions match invalid rows."""
    counts = [F.count("*").alias("size")]
    counts += [
        F.count_if(is_invalid).alias(rule) for rule, is_invalid in row_rules.items()
    ]
    if keys[-1] == "date":
        groups = pack_days(df, keys[:-1], *counts)
        duplicates = F.when(
            not_null(*keys[:-1], "block"), F.expr("size - bit_count(days)")
        )
    else:
        groups = df.groupBy(*keys).agg(*counts)
        duplicates = F.when(not_null(*keys), F.expr("size - 1"))
    violations = {rule: F.sum(rule) for rule in row_rules} | {
        uniqueness_rule: F.sum(duplicates)
    }
    return _summarise_violations(groups, F.sum("size"), violations)


def _summarise_violations(
    df: DataFrame, row_count: Column, violations: Mapping[str, Column]
) -> DataFrame:
    totals = df.agg(
        row_count.alias("checked"),
        *(total.alias(rule) for rule, total in violations.items()),
    )
    results = (
        {
            "rule": rule,
            "checked": F.zeroifnull("checked"),
            "violations": F.zeroifnull(rule),
        }
        for rule in violations
    )
    return totals.select(explode_rows(*results))
