"""Publish seven views, the reconciliation table and two audits as of a single timestamp."""

import datetime as dt
from collections.abc import Collection, Iterable, Mapping
from dataclasses import dataclass
from functools import reduce
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F

from screenledger.reports import audits, coverage, ledger, reconciliation, snapshot
from screenledger.reports.view_definitions import SORT_ORDERS
from screenledger.sources.locations import Location
from screenledger.sources.outputs import create_table, ensure_table, publish_view

COVERAGE_INPUTS = (
    "assets_history",
    "accounts",
    "asset_registry",
    "sku",
    "sku_type",
    "issue_daily",
    "assets",
)
INPUTS = (*COVERAGE_INPUTS, "closed_case_export", "cases", "clinics", "devices")
RECONCILIATION = "reconcile_closed_cases"

# All other reports are views.
_KINDS = {
    RECONCILIATION: "table",
    "case_device_audit": "query",
    "recent_closed_cases": "query",
}


class Report(NamedTuple):
    """A run output. `kind` is `view`, `table` or `query`; `row_count` is set if it is stored."""

    name: str
    kind: str
    rows: DataFrame
    row_count: int | None = None


@dataclass(frozen=True)
class ReportingRun:
    """Build the ten reports from the validated `INPUTS`.

    Output tables are versioned by `now`. A restarted run reuses completed tables, and a later run
    writes new versions alongside them.

    `sites` optionally restricts the device audit. `first_day` is the feed's earliest date, if
    already known. `listed_devices` holds every id, site and tag in the asset history, so the
    reconciliation can avoid scanning that table.
    """

    tables: Mapping[str, DataFrame]
    output_dir: str
    now: dt.datetime
    since: dt.date
    sites: Collection[int] | None = None
    first_day: Column | None = None
    listed_devices: DataFrame | None = None

    def publish(self) -> list[Report]:
        """Write the reconciliation table and leave the other reports to be evaluated lazily."""
        feed = self.tables["issue_daily"]
        accounts = self.tables["accounts"]
        date_args = self.now.date(), self.first_day
        reports = {
            "daily_case_summary": ledger.daily_case_summary(feed, *date_args),
            "lead_case_ledger": ledger.lead_case_ledger(feed, *date_args),
            "case_ledger": ledger.case_ledger(feed, *date_args),
            "case_ledger_by_rank": ledger.case_ledger_by_rank(
                feed, accounts, *date_args
            ),
            **self._independent_reports(),
        }
        reports["rank_band_rate"] = coverage.rank_band_rate(reports["fleet_coverage"])
        reconciled = self._store(RECONCILIATION, reports.pop(RECONCILIATION))
        lazy_reports = (
            Report(name, _KINDS.get(name, "view"), df) for name, df in reports.items()
        )
        return _publish_views([*lazy_reports, reconciled])

    def archive(self) -> list[Report]:
        """Write every report as a table, then publish the views on top of those tables.

        Case flags are computed once for all four ledgers, and band rates are derived from the
        stored coverage table. Row counts are collected during the write.
        """
        feed = self.tables["issue_daily"]
        accounts = self.tables["accounts"]
        today = self.now.date()
        counts = ledger.shared_case_counts(feed, accounts, today, self.first_day)
        ledgers = ledger.build_ledgers(
            ensure_table(counts, self._path("case_counts")), today
        )
        reports = ledgers | self._independent_reports()
        stored = {name: self._store(name, df) for name, df in reports.items()}
        rates = coverage.rank_band_rate(stored["fleet_coverage"].rows)
        return _publish_views([*stored.values(), self._store("rank_band_rate", rates)])

    def _independent_reports(self) -> dict[str, DataFrame]:
        """Build the reports that depend on neither the ledgers' case flags nor another report."""

        def get_inputs(*names: str) -> list[DataFrame]:
            return [self.tables[name] for name in names]

        history = self.tables["assets_history"]
        known_devices = history if self.listed_devices is None else self.listed_devices
        return {
            "fleet_coverage": coverage.fleet_coverage(
                *get_inputs(*COVERAGE_INPUTS), self.since
            ),
            "current_snapshot": snapshot.current_snapshot(
                *get_inputs("issue_daily", "assets", "accounts"), self.now.date()
            ),
            RECONCILIATION: reconciliation.reconcile_closed_cases(
                *get_inputs("closed_case_export", "cases"), known_devices
            ),
            "case_device_audit": audits.case_device_audit(
                *get_inputs("closed_case_export", "cases", "clinics", "devices"),
                self.sites,
            ),
            "recent_closed_cases": audits.recent_closed_cases(
                *get_inputs("issue_daily"), self.now
            ),
        }

    def _store(self, name: str, df: DataFrame) -> Report:
        path = self._path(name)
        observation = Observation()
        if Location(df.sparkSession, path).exists():
            stored = ensure_table(df, path)
            row_count = stored.count()
        else:
            stored = create_table(
                df.observe(observation, F.count("*").alias("rows")), path
            )
            row_count = observation.get["rows"]
        if name in SORT_ORDERS:
            # Row order is not guaranteed when files are read back.
            stored = stored.sparkSession.sql(
                f"TABLE {{it}} ORDER BY {SORT_ORDERS[name]}", it=stored
            )
        return Report(name, _KINDS.get(name, "view"), stored, row_count)

    def _path(self, name: str) -> str:
        return f"{self.output_dir}/{name}/{run_folder(self.now)}"


def run_folder(now: dt.datetime) -> str:
    """Return the directory name for a table version as of `now`."""
    return f"as_of={now:%Y%m%dT%H%M%S}"


def get_row_counts(reports: Iterable[Report]) -> DataFrame:
    """Return the row count of each report, without rescanning stored reports."""

    def count_rows(
        name: str, kind: str, df: DataFrame, row_count: int | None
    ) -> DataFrame:
        source, count = df, F.count("*")
        if row_count is not None:
            source = df.sparkSession.range(1, numPartitions=1)
            count = F.lit(row_count)
        values = F.lit(name), F.lit(kind), count.cast("long")
        return source.select(*values).toDF("report", "kind", "row_count")

    return reduce(DataFrame.union, (count_rows(*report) for report in reports))


def _publish_views(reports: list[Report]) -> list[Report]:
    return [
        r._replace(rows=publish_view(r.rows, r.name)) if r.kind == "view" else r
        for r in reports
    ]
