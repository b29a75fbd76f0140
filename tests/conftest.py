import pytest

from screenledger import clock
from screenledger.plans.shared_sql import EXTRACTED_AT
from screenledger.session import build_session
from screenledger.sources.locations import Location
from tests.messy_inputs import generate_messy_tables
from tests.support import write_inputs


@pytest.fixture(scope="session", autouse=True)
def clock_of_the_samples():
    with pytest.MonkeyPatch.context() as patch:
        patch.setenv(clock.NOW_ENV_VAR, EXTRACTED_AT.isoformat())
        yield


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    # Retry a failed task once, to mimic task retries on a cluster.
    session = build_session(
        "local[*,2]",
        {
            "spark.sql.shuffle.partitions": "8",
            "spark.driver.memory": "6g",
            "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
            "spark.ui.showConsoleProgress": "false",
            "spark.log.level": "ERROR",
        },
    )
    if not session.conf.get("spark.checkpoint.dir", None):
        session.sparkContext.setCheckpointDir(
            str(tmp_path_factory.mktemp("checkpoints"))
        )
    yield session
    session.stop()


@pytest.fixture
def stop_before(monkeypatch):
    """Fail the job once, just before it commits a directory whose path contains a substring."""

    def inject_failure(path_substring):
        original_move_to = Location.move_to

        def failing_move_to(location, target):
            if path_substring in target.path:
                monkeypatch.setattr(Location, "move_to", original_move_to)
                raise OSError("stopped on purpose")
            original_move_to(location, target)

        monkeypatch.setattr(Location, "move_to", failing_move_to)
        return pytest.raises(Exception, match="stopped on purpose")

    return inject_failure


@pytest.fixture(scope="session")
def messy_dir(tmp_path_factory):
    return write_inputs(
        tmp_path_factory.mktemp("messy"), **generate_messy_tables(seed=2, days=40)
    )
