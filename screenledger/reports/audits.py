"""Device-level listings for auditing the reports against help desk and device management data."""

import datetime as dt
from collections.abc import Collection

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from screenledger.functions.dates import ONE_DAY
from screenledger.operators.joins import lookup, sorted_join
from screenledger.reports.flags import FEED_COLUMNS, flag_closed_case
from screenledger.reports.reconciliation import with_ticket_site
from screenledger.vocabulary import LINUX, MEDIA_PLAYER_SUFFIX

LOOKBACK_DAYS = 6

_PLAYER_COLUMNS = ("id", "client_id", "asset_id", "type")


def case_device_audit(
    closures: DataFrame,
    tickets: DataFrame,
    clinics: DataFrame,
    devices: DataFrame,
    sites: Collection[int] | None = None,
) -> DataFrame:
    """Join each closed ticket to its site's enrolled media players, optionally filtered to `sites`.

    The manually entered asset name is deliberately not a join key, so an auditor can see every
    player that the ticket could refer to.
    """
    if sites is not None:
        tickets = tickets.filter(F.col("cmh_id").isin(list(sites)))
        clinics = clinics.filter(F.col("cmh_id").isin(list(sites)))
    closed_tickets = with_ticket_site(closures, tickets).select(
        "asset_name", "completed_date", "cmh_id"
    )
    clinic_sites = clinics.selectExpr("id AS clinic_table_id", "cmh_id")
    players = lookup(_media_players(devices), clinic_sites, "clinic_table_id", "inner")
    sort_cols = [F.asc_nulls_last(name) for name in closed_tickets.columns]
    return sorted_join(
        closed_tickets.distinct(), players, "cmh_id", sort_cols, "id"
    ).selectExpr(
        "asset_name",
        "completed_date",
        "cmh_id AS case_cmh_id",
        "cmh_id AS clinic_cmh_id",
        *_PLAYER_COLUMNS,
    )


def recent_closed_cases(
    feed: DataFrame,
    now: dt.datetime,
    device_type: str = LINUX.feed_type,
    lookback_days: int = LOOKBACK_DAYS,
    closed_only: bool = True,
) -> DataFrame:
    """Return devices of `device_type` whose case closed in the lookback window ending at `now`.

    Only days that start within the window are included. If `closed_only` is False, return all
    rows of that device type for those days. Closure depends only on later rows, so earlier days
    are not read.
    """
    start = now - dt.timedelta(days=lookback_days)
    first_day = start.date() if start.time() == dt.time.min else start.date() + ONE_DAY
    recent_feed = feed.select(*FEED_COLUMNS).filter(F.col("date") >= first_day)
    if closed_only:
        recent_feed = flag_closed_case(recent_feed, now.date()).filter(
            "closed_case = 1"
        )
    return (
        recent_feed.filter(
            (F.col("device_type") == device_type) & (F.col("date") <= now.date())
        )
        .select("ams_id", "asset_id", "cmh_id", "date")
        .distinct()
    )


def players_with_issues(devices: DataFrame, feed: DataFrame) -> DataFrame:
    """Return the enrolled media players whose `asset_id` appears anywhere in the feed."""
    return lookup(
        _media_players(devices), feed.select("asset_id").distinct(), "asset_id", "semi"
    )


def _media_players(devices: DataFrame) -> DataFrame:
    players = devices.filter(F.col("type").endswith(MEDIA_PLAYER_SUFFIX))
    return players.select(*_PLAYER_COLUMNS, "clinic_table_id")
