"""Incremental sketch tables that rebuild only the periods with new or changed input."""

import datetime as dt
from collections import defaultdict
from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from screenledger.functions.columns import not_null
from screenledger.functions.dates import is_in_dates, shift_dates
from screenledger.operators.calendars import collect_distinct_days
from screenledger.operators.day_masks import pack_days, unpack_days
from screenledger.operators.joins import lookup
from screenledger.reports.screen_days import with_effective_date
from screenledger.reports.sketches import (
    daily_fleet_sketches,
    screen_days_per_site,
    weekly_device_sketches,
)
from screenledger.sources.digests import FileManifest
from screenledger.sources.revisions import ReplaceTable, repartition_by_day
from screenledger.sources.workspace import ScratchTables

# Maps each period to the digests of the input used to build its sketches.
Sources = Mapping[dt.date, list[str]]


class _StoredSketches:
    def __init__(self, spark: SparkSession, path: str, schema: str, period_column: str):
        self.table = ReplaceTable(
            spark, f"{path}/sketches", schema, partition_by=period_column
        )
        self.census = FileManifest(spark, f"{path}/census")

    def read(self) -> DataFrame:
        """Return the current sketches."""
        return self.table.read()

    def _changed(self, sources: Sources) -> set[dt.date]:
        """Return the periods whose source digests have changed since the last build."""
        serialized = (self.table.last_note() or {}).get("sources", {})
        stored = {
            dt.date.fromisoformat(day): digests for day, digests in serialized.items()
        }
        return {
            day for day in {*stored, *sources} if stored.get(day) != sources.get(day)
        }

    def _replace(
        self,
        periods: set[dt.date],
        sketches: DataFrame,
        sources: Sources,
        **metadata: object,
    ) -> None:
        self.table.write(
            self.table.next_revision(),
            repartition_by_day(sketches, self.table.partition_by),
            covers=periods & self.table.partitions(),
            note={
                "sources": {
                    day.isoformat(): digests for day, digests in sources.items()
                },
                **metadata,
            },
        )


class FleetSketches(_StoredSketches):
    """Stored output of `daily_fleet_sketches`, partitioned by effective date.

    The companion `site_days` table tracks the dates on which each site had screens and the rankings
    it was counted under. The sketch table's metadata records the matching `site_days` revision.
    """

    def __init__(self, spark: SparkSession, path: str):
        super().__init__(spark, path, "date date, ranking int, sketch binary", "date")
        schema = "cmh_id bigint, rankings array<int>, block date, days bigint"
        self.site_days = ReplaceTable(spark, f"{path}/site_days", schema)

    def refresh(
        self, history: DataFrame, accounts: DataFrame, restate: bool = True
    ) -> set[dt.date]:
        """Refresh the sketches from the full `history` and return the rebuilt dates.

        A date is rebuilt if it has new or changed rows, or if the rankings of a site with screens
        on that date have changed. If `restate` is false, rebuilds caused only by ranking changes
        are deferred to a later refresh.
        """
        dated = with_effective_date(history)
        sources = {
            day: [str(digest)]
            for day, digest in self.census.day_digests(dated).items()
            if day
        }
        metadata = self.table.last_note()
        stored_site_days = self.site_days.read(
            before=metadata["site_days"] + 1 if metadata else 0
        )
        rankings = (
            accounts.filter(not_null("ranking"))
            .groupBy("cmh_id")
            .agg(F.sort_array(F.collect_set("ranking")).alias("rankings"))
        )
        stale_dates = self._changed(sources) | (
            _get_dates_with_ranking_changes(stored_site_days, rankings)
            if restate
            else set()
        )
        if not stale_dates:
            return stale_dates
        with ScratchTables() as scratch:
            screens = scratch.store(
                screen_days_per_site(self.census.rows_of(dated, stale_dates))
            )
            sites = screens.groupBy("cmh_id", "block").agg(
                F.bit_or("days").alias("days")
            )
            retained_days = unpack_days(stored_site_days).filter(
                ~is_in_dates("date", stale_dates)
            )
            retained = pack_days(retained_days, ["cmh_id", "rankings"])
            revision = self.site_days.next_revision()
            self.site_days.write(
                revision, retained.unionByName(lookup(sites, rankings, "cmh_id"))
            )
            sketches = daily_fleet_sketches(screens, accounts)
            self._replace(stale_dates, sketches, sources, site_days=revision)
        return stale_dates


class WeeklyDeviceSketches(_StoredSketches):
    """Stored output of `weekly_device_sketches`, partitioned by week."""

    def __init__(self, spark: SparkSession, path: str):
        super().__init__(spark, path, "week date, sketch binary", "week")

    def refresh(self, feed: DataFrame, today: dt.date) -> set[dt.date]:
        """Refresh the sketches from the full `feed` and return the rebuilt weeks."""
        digests = self.census.day_digests(feed)
        sources = defaultdict(list)
        for day in sorted(day for day in digests if day and day <= today):
            sources[day - dt.timedelta(days=day.weekday())].append(str(digests[day]))
        if stale_weeks := self._changed(sources):
            rows = self.census.rows_of(feed, shift_dates(stale_weeks, *range(7)))
            self._replace(stale_weeks, weekly_device_sketches(rows, today), sources)
        return stale_weeks


def _get_dates_with_ranking_changes(
    site_days: DataFrame, rankings: DataFrame
) -> set[dt.date]:
    """Return the dates on which any site's stored rankings differ from its current `rankings`."""
    changed_masks = (
        lookup(site_days, rankings.withColumnRenamed("rankings", "current"), "cmh_id")
        .filter("rankings IS DISTINCT FROM current")
        .groupBy("block")
        .agg(F.bit_or("days").alias("days"))
    )
    return collect_distinct_days(unpack_days(changed_masks), "date")
