"""Tests that per-task sort and aggregation sizes stay bounded as tables grow."""

import pyarrow.parquet as pq
import pytest

from screenledger.operators import portions
from screenledger.plans import maintenance, streams
from tests.rows import day, down, listed
from tests.support import (
    SQL,
    assert_matches_sql,
    assert_rows,
    get_file_row_counts_by_task,
    max_partition_fraction,
    settings,
    write_inputs,
)

ROWS_PER_TASK = 200


@pytest.fixture
def many(spark, monkeypatch):
    """Lower the target task size and return a row count too large for one task per core."""
    monkeypatch.setattr(portions, "ROWS_PER_TASK", ROWS_PER_TASK)
    return 3 * ROWS_PER_TASK * max(spark.sparkContext.defaultParallelism, 4)


def exports(num_rows, days):
    """Build about `num_rows` inventory history rows, with the same devices on each day."""
    return [
        row for device in range(num_rows // len(days)) for row in listed(device, *days)
    ]


def max_aggregate_output_rows(node):
    """Return the largest output row count of any aggregate node in an executed plan."""
    output_rows = (
        node.metrics().apply("numOutputRows").value()
        if "Aggregate" in node.nodeName()
        else 0
    )
    children = node.children()
    return max(
        [
            output_rows,
            *(
                max_aggregate_output_rows(children.apply(i))
                for i in range(children.size())
            ),
        ]
    )


def test_repartition_splits_skewed_group_and_preserves_rows(spark, many):
    df = spark.range(many).selectExpr(
        "id",
        "if(id % 2 = 0, NULL, id % 50) AS folder",
        "map('a', id) AS extra",
        "1 AS `odd.name`",
    )
    repartitioned_df = portions.repartition_by_group_size(df, "folder")
    assert max_partition_fraction(repartitioned_df) * many < 2.5 * ROWS_PER_TASK
    assert_rows(repartitioned_df, [tuple(row) for row in df.collect()])
    assert_rows(portions.repartition_by_group_size(df.filter("id < 0"), "folder"), [])


@pytest.mark.parametrize("days", [1, 20])
def test_bucketed_write_and_append_have_bounded_task_size(spark, tmp_path, many, days):
    history, database = [], f"portioned_{days}"
    for start_day in (1, 1 + days):
        history += exports(many, range(start_day, start_day + days))
        source_dir = write_inputs(tmp_path / "source", assets_history=history)
        sizes_df = maintenance.arrange_inputs(
            spark,
            source_dir,
            output_dir=tmp_path / "copy",
            database=database,
            buckets=2,
        )
        assert_matches_sql(sizes_df, source_dir, SQL["arrange_inputs"])
        assert (
            max(map(sum, get_file_row_counts_by_task(tmp_path / "copy")))
            < 2.5 * ROWS_PER_TASK
        )
    assert spark.table(f"{database}.assets_history").groupBy(
        "ams_id"
    ).count().count() == (many // days)
    for file_path in (tmp_path / "copy").rglob("date=*/*.parquet"):
        device_ids = pq.ParquetFile(file_path).read()["ams_id"].to_pylist()
        assert device_ids == sorted(device_ids)


def test_unbucketed_write_has_bounded_task_size(spark, tmp_path, many):
    feed = [row for site in range(many) for row in down(None, 1, site=site)]
    source_dir = write_inputs(tmp_path / "source", issue_daily=feed)
    with pytest.warns(UserWarning, match="gets no buckets"):
        sizes_df = maintenance.arrange_inputs(
            spark, source_dir, output_dir=tmp_path / "copy", buckets=8
        )
    assert_rows(sizes_df, [("issue_daily", day(1), many, 0)])
    assert (
        max(map(sum, get_file_row_counts_by_task(tmp_path / "copy")))
        < 2.5 * ROWS_PER_TASK
    )


def test_arrange_inputs_counts_devices_without_grouping_by_device_and_day(
    spark, tmp_path
):
    source_dir = write_inputs(tmp_path, assets_history=exports(3000, range(30)))
    with settings(spark, {"spark.sql.adaptive.enabled": "false"}):
        sizes_df = maintenance.arrange_inputs(spark, source_dir, buckets=2)
        assert_matches_sql(sizes_df, source_dir, SQL["arrange_inputs"])
        assert (
            0
            < max_aggregate_output_rows(sizes_df._jdf.queryExecution().executedPlan())
            < 1000
        )


@pytest.mark.parametrize("days", [1, 20])
def test_inventory_export_load_has_bounded_task_size(spark, tmp_path, many, days):
    source_dir = write_inputs(
        tmp_path / "source", assets_history=exports(many, range(days))
    )
    result_df = maintenance.load_inventory_exports(
        spark, source_dir, output_dir=tmp_path / "loaded"
    )
    assert_matches_sql(result_df, source_dir, SQL["load_inventory_exports"])
    assert (
        max(map(sum, get_file_row_counts_by_task(tmp_path / "loaded")))
        < 2.5 * ROWS_PER_TASK
    )


@pytest.mark.parametrize("batches", [3, 6])
def test_replay_splits_input_into_batches_with_bounded_sort_size(
    spark, tmp_path, many, batches
):
    history = exports(many, [1, 2]) + listed(1, 2, site=11)
    source_dir = write_inputs(tmp_path / "source", assets_history=history)
    changes_df = streams.stream_inventory_changes(
        spark, source_dir, output_dir=tmp_path, batches=batches
    )
    assert_matches_sql(changes_df, source_dir, SQL["stream_inventory_changes"])
    landing_dir = (
        tmp_path / "inventory_changes" / "replay" / "assets_history" / "landed"
    )
    assert len(list(landing_dir.iterdir())) == 2
    row_counts_by_task = get_file_row_counts_by_task(landing_dir)
    assert sum(map(sum, row_counts_by_task)) == len(history)
    assert all(
        len(row_counts) == 1 or sum(row_counts) < 2.5 * ROWS_PER_TASK
        for row_counts in row_counts_by_task
    )
