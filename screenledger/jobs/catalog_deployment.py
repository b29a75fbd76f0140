"""Deploy reports to a catalog database so that any session can query them by name.

The views are not materialized, so they reflect the input tables at query time. As with any Spark
table, a session that has already read an input must run `REFRESH TABLE` to see new files. Each view
has a table function of the same name that takes the report date as an argument.
"""

import datetime as dt
from collections.abc import Collection, Sequence

from pyspark.sql import DataFrame, SparkSession

from screenledger.functions.columns import explode_rows
from screenledger.jobs.publishing import INPUTS, RECONCILIATION, Report
from screenledger.reports import audits, reconciliation
from screenledger.reports.view_definitions import (
    REPORT_PARAMETERS,
    VIEW_DEPENDENCIES,
    function_definitions,
    view_definitions,
)
from screenledger.sources.catalog import first_partition_date, register_table
from screenledger.sources.inputs import CATALOG_PREFIX, read_table, read_tables
from screenledger.sources.locations import Location
from screenledger.sources.metadata import (
    list_date_partitions,
    is_partitioned_by_effective_date,
    read_table_schema,
)
from screenledger.sources.outputs import ensure_table
from screenledger.sources.schemas import validate_schema

VIEWS = tuple(REPORT_PARAMETERS)


class NotAReportError(ValueError):
    """Raised when a name does not refer to a report view."""


def register_inputs(
    spark: SparkSession, data_dir: str, database: str, tables: Sequence[str] = INPUTS
) -> None:
    """Register the input tables from `data_dir` in `database` without copying or modifying files.

    Creates the database if needed and skips tables that are already registered.
    """
    read_tables(spark, data_dir, *tables)
    spark.sql("CREATE DATABASE IF NOT EXISTS IDENTIFIER(?)", [database])
    for table in tables:
        name = f"{database}.{table}"
        if spark.catalog.tableExists(name):
            continue
        if data_dir.startswith(CATALOG_PREFIX):
            spark.sql(
                f"CREATE VIEW {name} AS TABLE {data_dir.removeprefix(CATALOG_PREFIX)}.{table}"
            )
            continue
        location = Location(spark, f"{data_dir}/{table}.parquet")
        schema = validate_schema(
            read_table_schema(location, list_date_partitions(location)), table
        )
        register_table(location, name, schema)


def deploy_reports(
    spark: SparkSession,
    database: str,
    now: dt.datetime | None,
    since: dt.date,
    sites: Collection[int] | None = None,
) -> list[Report]:
    """Validate the inputs in `database`, then publish the seven views and the reconciliation table.

    If `now` is None, views use the current UTC time at query time. Redeploying replaces the views
    but leaves the reconciliation table unchanged. If `sites` is given, the result also includes
    the device audit for those sites.
    """
    source = f"{CATALOG_PREFIX}{database}"
    tables = dict(zip(INPUTS, read_tables(spark, source, *INPUTS)))
    settings = (
        now and now.date(),
        since,
        is_partitioned_by_effective_date(tables["assets_history"]),
        first_partition_date(spark, f"{database}.issue_daily"),
    )
    session = _session_in(spark, database)
    functions = function_definitions(*settings)
    reports = []
    for name, query in view_definitions(*settings).items():
        session.sql(f"CREATE OR REPLACE VIEW {name} AS {query}")
        session.sql(f"CREATE OR REPLACE FUNCTION {name}{functions[name]}")
        reports.append(Report(name, "view", spark.table(f"{database}.{name}")))

    closed_cases_df = read_table(spark, source, "closed_case_export", keep_extra=True)
    table = f"{database}.{RECONCILIATION}"
    if not spark.catalog.tableExists(table):
        path = f"{spark.catalog.getDatabase(database).locationUri}/{RECONCILIATION}"
        reconciled_df = reconciliation.reconcile_closed_cases(
            closed_cases_df, tables["cases"], tables["assets_history"]
        )
        spark.catalog.createTable(
            table, path, "parquet", ensure_table(reconciled_df, path).schema
        )
    reports.append(Report(RECONCILIATION, "table", spark.table(table)))
    if sites is not None:
        audit_inputs = (tables[name] for name in ("cases", "clinics", "devices"))
        audit_df = audits.case_device_audit(closed_cases_df, *audit_inputs, sites)
        reports.append(Report("case_device_audit", "query", audit_df))
    return reports


def read_report(
    spark: SparkSession, database: str, name: str, report_date: dt.date
) -> DataFrame:
    """Read a deployed report with `report_date` as `today` (`since` for the two coverage reports).

    In SQL, `USE` the database first, as Spark does not accept qualified table function names.
    """
    if name not in VIEWS:
        raise NotAReportError(f"{name} is not one of the report views")
    return _session_in(spark, database).sql(
        f"SELECT * FROM {name}(DATE '{report_date}')"
    )


def withdraw_reports(
    spark: SparkSession, database: str, views: Collection[str] = VIEWS
) -> None:
    """Drop report `views`, their dependent views and their table functions for all sessions.

    Dependents are dropped first, so an interruption leaves no broken views. Missing names are
    skipped, making this idempotent, and `deploy_reports` recreates the views. Raises
    `NotAReportError` before dropping anything if a name refers to an input or any other table.
    """
    for name in views:
        if name.lower() not in VIEWS and spark.catalog.tableExists(
            f"{database}.{name}"
        ):
            raise NotAReportError(f"{database}.{name} is not one of the report views")
    if not spark.catalog.databaseExists(database):
        return
    requested_views = {name.lower() for name in views}
    views_to_drop = []
    for name in VIEWS:
        if name in requested_views or VIEW_DEPENDENCIES.get(name) in views_to_drop:
            views_to_drop.append(name)
    for name in reversed(views_to_drop):
        spark.sql(f"DROP FUNCTION IF EXISTS {database}.{name}")
        spark.sql(f"DROP VIEW IF EXISTS {database}.{name}")


def catalog_contents(spark: SparkSession, database: str) -> DataFrame:
    """List each input and report by `name` and `kind`, and whether it is `present` in `database`."""
    names_by_kind = {"input": INPUTS, "table": [RECONCILIATION], "view": VIEWS}
    entries = (
        {
            "name": name,
            "kind": kind,
            "present": spark.catalog.tableExists(f"{database}.{name}"),
        }
        for kind, names in names_by_kind.items()
        for name in names
    )
    return spark.range(1, numPartitions=1).select(explode_rows(*entries))


def _session_in(spark: SparkSession, database: str) -> SparkSession:
    """Create a session with `database` as its current database.

    View and function definitions capture the current database, which may differ from the caller's.
    """
    session = spark.newSession()
    session.sql("USE IDENTIFIER(?)", [database])
    return session
