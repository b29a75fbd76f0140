"""Helpers for building small tables and for comparing results."""

import datetime as dt
import importlib
import importlib.util
import math
import os
import re
from collections import defaultdict
from contextlib import contextmanager
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from screenledger.plans.registry import PLANS
from screenledger.sources.schemas import SCHEMAS

_SPARK_TYPES = {"VARCHAR": "string", "INTEGER": "int", "TIMESTAMP": "timestamp_ntz"}


def _discover_sql_statements():
    for name, plan in PLANS.items():
        module_name = f"{plan.__module__}_sql"
        if importlib.util.find_spec(module_name):
            statement = getattr(
                importlib.import_module(module_name), name.upper(), None
            )
            if statement:
                yield name, statement


# Reference SQL by plan name, for the plans that define it.
SQL = dict(_discover_sql_statements())


def sample_dir(scale):
    """Return the sample dataset directory for the given scale factor."""
    if "TEST_DATA_DIR" not in os.environ:
        raise RuntimeError(
            "set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1"
        )
    return str(Path(os.environ["TEST_DATA_DIR"]) / scale)


def october(day):
    """Return the given day of October 2020; out-of-range days roll over into other months."""
    return dt.date(2020, 9, 30) + dt.timedelta(days=day)


def at(day, hour=6, minute=0):
    return dt.datetime.combine(day, dt.time(hour, minute))


def arrow_table(schema, rows):
    """Convert rows to an Arrow table, filling omitted trailing columns with nulls."""
    records = [dict(zip(schema.names, row)) for row in rows]
    return pa.Table.from_pylist(records, to_arrow_schema(schema))


def frame(spark, schema, rows):
    """Create a DataFrame. `schema` is either an input table name or a DDL string."""
    schema = SCHEMAS.get(schema) or StructType.fromDDL(schema)
    return spark.createDataFrame(arrow_table(schema, rows), schema)


def write_inputs(input_dir, **tables):
    """Write every input table as Parquet. Tables that are not provided are written empty."""
    input_dir.mkdir(parents=True, exist_ok=True)
    for name, schema in SCHEMAS.items():
        pq.write_table(
            arrow_table(schema, tables.get(name, [])), input_dir / f"{name}.parquet"
        )
    return str(input_dir)


def corrupt_files(directory, pattern):
    """Zero out matching files, preserving size and mtime, so that any job reading them fails."""
    files = list(directory.rglob(pattern))
    assert files
    for file in files:
        original_stat = file.stat()
        file.write_bytes(bytes(original_stat.st_size))
        os.utime(file, ns=(original_stat.st_atime_ns, original_stat.st_mtime_ns))


def run_sql(data_dir, statement):
    """Run SQL on the input tables in DuckDB and return the (column, type) pairs and the rows."""
    with duckdb.connect() as conn:
        for name in SCHEMAS:
            conn.execute(f"CREATE VIEW {name} AS FROM '{data_dir}/{name}.parquet'")
        relation = conn.sql(statement)
        types = [
            _SPARK_TYPES.get(str(dtype), str(dtype).lower()) for dtype in relation.types
        ]
        return list(zip(relation.columns, types)), relation.fetchall()


def fetch_sql_rows(data_dir, statement):
    return run_sql(data_dir, statement)[1]


def rows_of(df):
    """Collect a DataFrame as a list of tuples, preserving row order."""
    return [tuple(row) for row in df.collect()]


def physical_plan(df):
    """Return the physical plan as text. This is the final plan if `df` has been collected."""
    return df._jdf.queryExecution().executedPlan().toString()


def max_partition_fraction(df):
    """Return the fraction of rows in the largest partition."""
    sizes = (
        df.select("*", F.spark_partition_id().alias("part"))
        .toArrow()["part"]
        .value_counts()
    )
    return max(sizes.field("counts").to_pylist()) / sum(
        sizes.field("counts").to_pylist()
    )


def get_file_row_counts_by_task(directory):
    """Return the row counts of the Parquet files under `directory`, grouped by writer task."""
    counts_by_task = defaultdict(list)
    for file in directory.rglob("part-*.parquet"):
        task_and_job = re.match(r"part-\d+-[0-9a-f-]{36}", file.name)[0]
        counts_by_task[task_and_job].append(pq.read_metadata(file).num_rows)
    return list(counts_by_task.values())


def _sort_key(row):
    exact_key = [
        (value is None, value) for value in row if not isinstance(value, float | None)
    ]
    return (
        repr(exact_key),
        [value for value in row if isinstance(value, float)],
        repr(row),
    )


def _close(left, right):
    if isinstance(left, float) and isinstance(right, float):
        return math.isclose(left, right, rel_tol=1e-9, abs_tol=1e-12)
    return left == right


def assert_rows(df, expected):
    """Assert that the DataFrame contains exactly the expected rows, ignoring order."""
    assert_same_rows(rows_of(df), expected)


def assert_same_rows(actual, expected):
    actual = sorted(actual, key=_sort_key)
    expected = sorted(expected, key=_sort_key)
    for actual_row, expected_row in zip(actual, expected):
        is_equal = len(actual_row) == len(expected_row) and all(
            map(_close, actual_row, expected_row)
        )
        assert is_equal, f"found {actual_row}, expected {expected_row}"
    assert len(actual) == len(
        expected
    ), f"found {len(actual)} rows, expected {len(expected)}"


def assert_matches_sql(df, data_dir, statement):
    """Assert that the DataFrame's columns, types and rows match the SQL statement's result."""
    columns, expected = run_sql(data_dir, statement)
    assert df.dtypes == columns, f"found {df.dtypes}, expected {columns}"
    assert_rows(df, expected)


@contextmanager
def settings(spark, values):
    """Temporarily override Spark session configuration, restoring it on exit."""
    original_conf = {key: spark.conf.get(key, None) for key in values}
    try:
        for key, value in values.items():
            spark.conf.set(key, value)
        yield
    finally:
        for key, value in original_conf.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)
