"""Load help desk CSV exports and merge them into the closed-ticket table."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from screenledger.operators.calendars import collect_distinct_days
from screenledger.sources.digests import ChangedInputError, FileManifest
from screenledger.sources.revisions import AppendTable, MergeOnReadTable
from screenledger.sources.schemas import SCHEMAS
from screenledger.sources.ticket_csv import ACCEPTED, parse_export_lines
from screenledger.sources.workspace import ScratchTables

_KEY_COLUMNS = ["case_number", "asset_name"]
_SOURCE_LINE_COLUMNS = ["exported_on", "file_name", "line_no"]
# Ticket numbers increase over time, so an export touches few range partitions. The modulo caps the
# number of partitions that mistyped ticket numbers can create.
_NUMBER_RANGE = "pmod(case_number div 1000000, 1024) AS number_range"


def load_ticket_exports(lines: DataFrame, output_dir: str) -> DataFrame:
    """Append new lines to the records or quarantine table and return the rows of both.

    Previously loaded lines are skipped; this check reads only the matching export date partitions.
    Raises `ChangedInputError` if a loaded line is redelivered with different content.
    """
    spark = lines.sparkSession
    meta_ddl = "file_name string, line_no bigint, exported_on date, outcome string"
    data_ddl = SCHEMAS["closed_case_export"].toDDL()
    records = AppendTable(
        spark, f"{output_dir}/records", f"{meta_ddl}, {data_ddl}", "exported_on"
    )
    quarantine = AppendTable(
        spark,
        f"{output_dir}/quarantine",
        f"{meta_ddl}, line_text string",
        "exported_on",
    )

    def read_loaded_lines(days: set | None = None) -> DataFrame:
        return records.read(days).unionByName(
            quarantine.read(days), allowMissingColumns=True
        )

    is_accepted = F.col("outcome") == ACCEPTED
    loaded = read_loaded_lines(collect_distinct_days(lines, "exported_on"))
    content = F.struct(*loaded.columns)
    with ScratchTables() as scratch:
        new_or_changed = scratch.store(
            parse_export_lines(lines)
            .withColumn("line_text", F.when(~is_accepted, F.col("line_text")))
            .join(
                loaded.select(*_SOURCE_LINE_COLUMNS, content.alias("loaded")),
                _SOURCE_LINE_COLUMNS,
                "left",
            )
            .filter(~content.eqNullSafe(F.col("loaded")))
        )
        if conflict := new_or_changed.filter("loaded IS NOT NULL").first():
            raise ChangedInputError(
                f"line {conflict.line_no} of {conflict.file_name} has changed"
            )
        for table, condition in [(records, is_accepted), (quarantine, ~is_accepted)]:
            if not (rows := new_or_changed.filter(condition)).isEmpty():
                table.write(table.next_revision(), rows)
    return read_loaded_lines().drop("exported_on", "line_text")


class ClosedTickets:
    """Completion date per ticket and asset name, from the latest export containing that key.

    Each row stores its export date, so merges are idempotent and order-independent, and each merge
    writes only the incoming records.
    """

    def __init__(self, spark: SparkSession, path: str):
        schema = (
            "case_number bigint, asset_name string, exported_on date, completed_date date, "
            "number_range bigint"
        )
        self.table = MergeOnReadTable(
            spark, path, schema, _get_latest_per_key, "number_range"
        )
        self._report_census = FileManifest(spark, f"{path}/report_census")

    def create(self, closures: DataFrame) -> None:
        """Initialize the table from the loaded report, unless it already exists.

        Records from any export take precedence over these initial rows.
        Raises `ChangedInputError` if the table was initialized from a different report.
        """
        digests = self._report_census.day_digests(
            closures.withColumn("date", F.expr("date(NULL)"))
        )
        checksums = [digest.checksum for digest in digests.values()]
        if self.table.revisions() and self.table.note(0)["report"] != checksums:
            raise ChangedInputError(
                f"{self.table.location.path} was started from another report"
            )
        initial_rows = closures.withColumn("exported_on", F.lit(None).cast("date"))
        self.table.upsert(0, _prepare_merge_keys(initial_rows), report=checksums)

    def merge(self, lines: DataFrame) -> None:
        """Parse raw export lines and upsert the accepted records. Rows are never deleted."""
        records = parse_export_lines(lines).filter(F.col("outcome") == ACCEPTED)
        self.table.upsert(self.table.next_revision(), _prepare_merge_keys(records))

    def changes_since(self, revision: int) -> DataFrame:
        """Return all current rows, marked `inserted`, `updated` or `unchanged` since `revision`."""
        previous = self.table.read(before=revision + 1).selectExpr(
            *_KEY_COLUMNS, "completed_date AS earlier_date", "true AS existed"
        )
        action = (
            F.when(F.isnull("existed"), "inserted")
            .when(F.expr("completed_date IS DISTINCT FROM earlier_date"), "updated")
            .otherwise("unchanged")
        )
        current = self.table.read().join(previous, _KEY_COLUMNS, "left")
        return current.select(*_KEY_COLUMNS, "completed_date", action.alias("action"))


def _prepare_merge_keys(rows: DataFrame) -> DataFrame:
    return rows.filter("case_number IS NOT NULL AND asset_name != ''").selectExpr(
        "*", _NUMBER_RANGE
    )


def _get_latest_per_key(rows: DataFrame) -> DataFrame:
    latest = F.max(F.struct("exported_on", "completed_date")).alias("latest")
    return (
        rows.groupBy(*_KEY_COLUMNS, "number_range").agg(latest).select("*", "latest.*")
    )
