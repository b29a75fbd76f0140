"""Partition pruning, bucketing and Parquet footer statistics reduce work without changing results."""

import datetime as dt
import re
import shutil

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from screenledger.jobs.catalog_deployment import (
    deploy_reports,
    read_report,
    register_inputs,
)
from screenledger.jobs.inventory_loading import InventoryHistory
from screenledger.jobs.publishing import COVERAGE_INPUTS
from screenledger.plans import maintenance
from screenledger.plans.defaults import REPORTED_SINCE
from screenledger.plans.registry import PLANS
from screenledger.plans.shared_sql import EXTRACTED_AT
from screenledger.reports import coverage
from screenledger.reports.screen_days import (
    filter_history_on_days,
    filter_history_since,
    get_latest_export,
    with_effective_date,
)
from screenledger.sources.digests import ChangedInputError
from screenledger.sources.inputs import read_table, read_tables
from screenledger.sources.locations import Location
from screenledger.sources.metadata import first_stored_day
from screenledger.sources.schemas import SCHEMAS
from tests.messy_inputs import generate_messy_tables
from tests.rows import day, down, listed
from tests.support import (
    SQL,
    arrow_table,
    assert_matches_sql,
    assert_rows,
    frame,
    physical_plan,
    sample_dir,
    corrupt_files,
    write_inputs,
)

EARLY_PARTITION_GLOBS = ("date=2020-09-*/*.parquet", "date=2020-10-0[1-7]/*.parquet")


@pytest.fixture(scope="module")
def source(tmp_path_factory):
    return write_inputs(
        tmp_path_factory.mktemp("source"), **generate_messy_tables(seed=4, days=70)
    )


@pytest.fixture(scope="module")
def arranged(spark, source, tmp_path_factory):
    """Create the partitioned, bucketed `arranged` database and return its storage directory."""
    output_dir = tmp_path_factory.mktemp("arranged")
    maintenance.arrange_inputs(
        spark, source, output_dir=output_dir, database="arranged", buckets=2
    )
    return output_dir


def corrupt_row_groups(path):
    """Zero out a Parquet file except for its footer, so that reading any row fails."""
    content = path.read_bytes()
    footer_size = pq.read_metadata(path).serialized_size + 8
    path.write_bytes(bytes(len(content) - footer_size) + content[-footer_size:])
    path.with_name(f".{path.name}.crc").unlink(missing_ok=True)


def count_shuffles(df):
    return len(re.findall(r"- Exchange ", physical_plan(df)))


def test_coverage_prunes_early_partitions_of_loaded_history(spark, source, tmp_path):
    history, *other_tables = read_tables(spark, source, *COVERAGE_INPUTS)
    store = InventoryHistory(spark, str(tmp_path / "inventory"), required_share=0)
    store.load(history)
    for pattern in EARLY_PARTITION_GLOBS:
        corrupt_files(tmp_path, pattern)
    result = coverage.fleet_coverage(
        store.history.read(), *other_tables, REPORTED_SINCE
    )
    assert_matches_sql(result, source, SQL["fleet_coverage"])
    rates = PLANS["rank_band_rate"](spark, source, loaded_dir=str(tmp_path))
    assert_matches_sql(rates, source, SQL["rank_band_rate"])
    with pytest.raises(FileNotFoundError, match="no inventory has been loaded"):
        PLANS["fleet_coverage"](spark, source, loaded_dir=source)

    input_dir = tmp_path / "inputs"
    shutil.copytree(
        source, input_dir, ignore=shutil.ignore_patterns("assets_history.*")
    )
    shutil.copytree(store.history.location.path, input_dir / "assets_history.parquet")
    for name in ("fleet_coverage", "audit_outage_rate", "point_in_time_outage_rate"):
        assert_matches_sql(PLANS[name](spark, str(input_dir)), source, SQL[name])


def test_deployed_views_and_functions_prune_by_effective_date(spark, source, arranged):
    deploy_reports(spark, "arranged", EXTRACTED_AT, REPORTED_SINCE)
    view_df = spark.table("arranged.fleet_coverage")
    function_df = read_report(spark, "arranged", "rank_band_rate", day(20))
    for result, since in [(view_df, REPORTED_SINCE), (function_df, day(20))]:
        (scan,) = re.findall(r"FileScan \S+ \S+assets_history.*", physical_plan(result))
        assert re.search(rf"PartitionFilters: \[[^\]]*date#\d+ >= {since}", scan)
    assert_matches_sql(view_df, source, SQL["fleet_coverage"])


def test_deployed_ledgers_find_first_day_of_partitioned_feed(spark, source, arranged):
    deploy_reports(spark, "arranged", EXTRACTED_AT, REPORTED_SINCE)
    for name in ("lead_case_ledger", "case_ledger_by_rank"):
        function_df = read_report(spark, "arranged", name, EXTRACTED_AT.date())
        for result in (spark.table(f"arranged.{name}"), function_df):
            assert_matches_sql(result, source, SQL[name])


def test_registered_directory_is_pruned_without_declared_partitions(
    spark, source, tmp_path
):
    history = with_effective_date(read_table(spark, source, "assets_history"))
    history.write.parquet(str(tmp_path / "assets_history.parquet"), partitionBy="date")
    register_inputs(spark, str(tmp_path), "by_day", ["assets_history"])
    register_inputs(spark, source, "by_day")
    for pattern in EARLY_PARTITION_GLOBS:
        corrupt_files(tmp_path, pattern)
    result = PLANS["fleet_coverage"](spark, "catalog:by_day")
    assert_matches_sql(result, source, SQL["fleet_coverage"])


def test_date_filter_and_latest_export_read_only_matching_partitions(spark, tmp_path):
    store = InventoryHistory(spark, str(tmp_path))
    store.load(
        frame(spark, "assets_history", listed(1, 1, 2, 3, 4) + listed(2, 4, hour=15))
    )
    for path in tmp_path.rglob("date=2020-10-0[13]/*.parquet"):
        corrupt_row_groups(path)
    history = store.history.read()
    assert_rows(
        filter_history_on_days(history, [day(2), day(9)]).select("ams_id", "date"),
        [(1, day(2))],
    )
    assert_rows(get_latest_export(history).select("ams_id"), [(2,)])


def test_unrelated_date_column_is_not_used_for_pruning(spark, tmp_path):
    history = frame(spark, "assets_history", listed(1, 9)).selectExpr(
        "*", "DATE '1999-01-01' date"
    )
    history.write.parquet(str(tmp_path / "assets_history.parquet"))
    for df in (history, read_table(spark, tmp_path, "assets_history", keep_extra=True)):
        assert_rows(filter_history_since(df, day(5)).select("date"), [(day(9),)])


@pytest.mark.parametrize(
    ("name", "left"),
    [
        ("case_flags", 0),
        ("daily_case_summary", 1),
        ("case_ledger", 3),
        ("recent_closed_cases", 0),
        ("fleet_coverage", None),
    ],
)
def test_reports_on_bucketed_tables_need_fewer_shuffles(
    spark, source, arranged, name, left
):
    bucketed = PLANS[name](spark, "catalog:arranged")
    # Exclude the first-day subquery on a catalog table, which shuffles only one row per task.
    data_shuffles = count_shuffles(bucketed) - physical_plan(bucketed).count(
        "- Exchange SinglePartition"
    )
    assert data_shuffles < count_shuffles(PLANS[name](spark, source))
    assert left in (None, data_shuffles)
    assert_matches_sql(bucketed, source, SQL[name])


@pytest.mark.parametrize(
    "name",
    [
        "publish_reports",
        "repair_issue_feed",
        "inventory_periods",
        "backfill_snapshots",
        "case_survival_curve",
        "dense_site_ledger",
    ],
)
def test_other_plans_match_sql_on_bucketed_tables(spark, source, arranged, name):
    assert_matches_sql(PLANS[name](spark, "catalog:arranged"), source, SQL[name])


def test_each_partition_has_one_sorted_file_per_bucket(arranged):
    partitions = list(
        (arranged / "arranged_inputs" / "issue_daily.parquet").glob("date=*")
    )
    assert max(len(list(partition.glob("*.parquet"))) for partition in partitions) == 2
    for path in (
        path for partition in partitions for path in partition.glob("*.parquet")
    ):
        asset_ids = pq.ParquetFile(path).read()["asset_id"].drop_null().to_pylist()
        assert asset_ids == sorted(asset_ids)


def test_new_database_reuses_buckets_without_rewriting_files(
    spark, source, arranged, tmp_path
):
    files_before = set(arranged.rglob("*"))
    sizes = maintenance.arrange_inputs(
        spark, source, output_dir=arranged, database="restored"
    )
    assert_matches_sql(sizes, source, SQL["arrange_inputs"])
    assert count_shuffles(PLANS["asset_site_map"](spark, "catalog:restored")) == 0
    assert set(arranged.rglob("*")) == files_before
    with pytest.raises(ChangedInputError):
        maintenance.arrange_inputs(spark, write_inputs(tmp_path), output_dir=arranged)
    register_inputs(spark, source, "taken")
    with pytest.raises(FileExistsError, match="already has a table issue_daily"):
        maintenance.arrange_inputs(spark, source, database="taken")


def test_appending_partitions_preserves_bucketing(spark, tmp_path):
    input_dir = write_inputs(tmp_path, issue_daily=down("A", 2, 3) + down("B", 3))
    maintenance.arrange_inputs(spark, input_dir, database="growing", buckets=3)
    new_batch = frame(spark, "issue_daily", down("A", 1, 4))
    new_batch.select(spark.table("growing.issue_daily").columns).write.insertInto(
        "growing.issue_daily"
    )
    flags = PLANS["case_flags"](spark, "catalog:growing").filter(
        "new_case + closed_case > 0"
    )
    assert_rows(
        flags.select("asset_id", "date", "new_case"),
        [("A", day(4), 0), ("B", day(3), 1)],
    )


def test_arrange_inputs_handles_all_null_dates(spark, tmp_path):
    sizes = maintenance.arrange_inputs(
        spark, write_inputs(tmp_path, issue_daily=down("A", None))
    )
    assert_rows(sizes, [("issue_daily", None, 1, 1)])


def test_skewed_feed_is_not_bucketed(spark, tmp_path):
    feed = [row for n in range(12_000) for row in down(f"T{n % 3 and n}", 1 + n % 2)]
    input_dir = write_inputs(tmp_path, issue_daily=feed)
    with pytest.warns(UserWarning, match="issue_daily.parquet gets no buckets"):
        maintenance.arrange_inputs(spark, input_dir, database="skewed", buckets=8)
    summary = PLANS["daily_case_summary"](spark, "catalog:skewed")
    assert "Bucketed: true" not in physical_plan(summary)
    assert_matches_sql(summary, input_dir, SQL["daily_case_summary"])


@pytest.mark.parametrize(
    "name", ["daily_case_summary", "case_ledger_by_rank", "case_flags"]
)
def test_first_day_lookup_avoids_second_scan(spark, name):
    plan = physical_plan(PLANS[name](spark, sample_dir("sf0.001")))
    assert "Subquery" not in plan and plan.count("FileScan parquet [date") == 1


@pytest.mark.parametrize("first_tag", ["A", None], ids=["usable", "unusable"])
@pytest.mark.parametrize("name", ["case_survival_curve", "dense_site_ledger"])
def test_subquery_is_used_only_when_first_day_has_no_valid_rows(
    spark, tmp_path, name, first_tag
):
    feed = down(first_tag, 1) + down("B", 2, 3) + down("C", 3, 4, 5)
    input_dir = write_inputs(tmp_path, issue_daily=feed)
    result = PLANS[name](spark, input_dir)
    assert ("Subquery" in physical_plan(result)) == (first_tag is None)
    assert_matches_sql(result, input_dir, SQL[name])


def test_first_stored_day_reads_only_parquet_footers(spark, tmp_path):
    for name, days in {"a": [9, None, 5], "b": [7, 3]}.items():
        path = tmp_path / f"{name}.parquet"
        pq.write_table(arrow_table(SCHEMAS["issue_daily"], down("A", *days)), path)
        corrupt_row_groups(path)
    assert first_stored_day(Location(spark, tmp_path)) == day(3)


def test_first_stored_day_uses_earliest_non_empty_partition(spark, tmp_path):
    feed = frame(spark, "issue_daily", down("A", None, 4, 6))
    feed.write.parquet(str(tmp_path / "revision=0"), partitionBy="date")
    feed.drop("date").limit(0).write.parquet(
        str(tmp_path / "revision=1" / f"date={day(2)}")
    )
    (tmp_path / "revision=1" / f"date={day(1)}").mkdir()
    feed.drop("date").write.parquet(str(tmp_path / "_staging=1" / f"date={day(3)}"))
    corrupt_files(tmp_path, f"date={day(6)}/*.parquet")
    assert first_stored_day(Location(spark, tmp_path)) == day(4)


@pytest.mark.parametrize("fault", ["no statistics", "other order", "another date"])
def test_falls_back_to_scan_when_footer_statistics_are_unreliable(
    spark, tmp_path, fault
):
    table_dir = tmp_path / "issue_daily.parquet"
    table_dir.mkdir()
    first, second = (
        arrow_table(SCHEMAS["issue_daily"], down(*args))
        for args in [("A", 5), ("B", 2)]
    )
    if fault == "another date":
        install_dates = pa.array([dt.date(2001, 1, 1)])
        first, second = (
            table.append_column("installed", install_dates) for table in (first, second)
        )
    if fault != "no statistics":
        second = second.select(second.column_names[::-1])
    pq.write_table(first, table_dir / "a.parquet")
    pq.write_table(
        second, table_dir / "b.parquet", write_statistics=fault != "no statistics"
    )
    flags = PLANS["flag_new_case"](spark, str(tmp_path))
    assert_rows(flags.select("asset_id", "new_case"), [("A", 1), ("B", 0)])
