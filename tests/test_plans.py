"""Run every plan on sample, messy and empty inputs, and compare with its reference SQL, if any."""

from collections import defaultdict
from concurrent.futures import ThreadPoolExecutor
from typing import NamedTuple

import pytest
from pyspark.sql import DataFrameWriter

from screenledger.plans.registry import PLANS
from screenledger.plans.shared_sql import EXTRACTED_AT
from screenledger.sources.workspace import intermediates
from tests.messy_inputs import generate_messy_tables
from tests.support import (
    SQL,
    assert_same_rows,
    physical_plan,
    rows_of,
    run_sql,
    sample_dir,
    write_inputs,
)

UNSCALABLE_OPERATORS = ("CartesianProduct", "BroadcastNestedLoopJoin", "EvalPython")


class Outcome(NamedTuple):
    columns: list
    rows: list
    plan: str
    tables_left: int


@pytest.fixture(scope="module")
def folders(tmp_path_factory):
    return {
        "sample": sample_dir("sf0.01"),
        "messy": write_inputs(
            tmp_path_factory.mktemp("messy"), **generate_messy_tables(seed=1)
        ),
        "empty": write_inputs(tmp_path_factory.mktemp("empty")),
    }


@pytest.fixture(scope="module")
def outcomes(request, spark, folders):
    """Run the selected plans concurrently, since each uses about one core on inputs this small.

    Each outcome's physical plan also includes the plans of all tables written during the run.
    Writes are attributed to a test through the `test.case` session config, which streaming
    micro-batch sessions inherit.
    """
    write_plans = defaultdict(str)
    original_write = DataFrameWriter.parquet

    def record_plan_and_write(writer, *args, **kwargs):
        write_plans[writer._df.sparkSession.conf.get("test.case")] += physical_plan(
            writer._df
        )
        original_write(writer, *args, **kwargs)

    def run_plan(name, inputs):
        session = spark.newSession()
        case_id = f"{name}_{inputs}"
        session.conf.set("test.case", case_id)
        source = folders[inputs]
        deploy_options = {"database": case_id, "now": EXTRACTED_AT}
        if name == "withdraw_reports":
            PLANS["deploy_reports"](session, source, **deploy_options)
            source = f"catalog:{case_id}"
        options = deploy_options if name == "deploy_reports" else {}
        with intermediates() as tables:
            result = PLANS[name](session, source, **options)
            rows = rows_of(result)
            tables_left = sum(table.exists() for table in tables)
            return Outcome(
                result.dtypes,
                rows,
                write_plans[case_id] + physical_plan(result),
                tables_left,
            )

    selected_cases = [
        item.callspec.params
        for item in request.session.items
        if item.module is request.module
    ]
    with pytest.MonkeyPatch.context() as patch, ThreadPoolExecutor(6) as pool:
        patch.setattr(DataFrameWriter, "parquet", record_plan_and_write)
        return {
            (case["name"], case["inputs"]): pool.submit(run_plan, **case)
            for case in selected_cases
        }


@pytest.mark.parametrize("inputs", ["sample", "messy", "empty"])
@pytest.mark.parametrize("name", PLANS)
def test_plan(outcomes, folders, name, inputs):
    outcome = outcomes[name, inputs].result()
    assert not [
        operator for operator in UNSCALABLE_OPERATORS if operator in outcome.plan
    ]
    assert outcome.tables_left == hasattr(PLANS[name], "__wrapped__")
    if inputs == "sample":
        assert outcome.rows
    if name in SQL:
        expected_columns, expected_rows = run_sql(folders[inputs], SQL[name])
        assert outcome.columns == expected_columns
        assert_same_rows(outcome.rows, expected_rows)
