import pytest

from screenledger.plans.registry import PLANS
from screenledger.sources.schemas import SCHEMAS
from tests.support import write_inputs


@pytest.fixture
def run(spark, tmp_path):
    """Run a plan. Kwargs named after an input table supply its rows; the rest are plan options."""

    def run_plan(name, **kwargs):
        tables = {table: kwargs.pop(table) for table in SCHEMAS if table in kwargs}
        return PLANS[name](spark, write_inputs(tmp_path, **tables), **kwargs)

    return run_plan
