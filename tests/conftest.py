import os
from concurrent.futures import Future, ThreadPoolExecutor
from contextlib import contextmanager, nullcontext
from pathlib import Path

import pytest

from fieldops.operators import graphs, skew
from fieldops.session import build_session
from tests.messy import generate_messy_tables
from tests.support import session_settings, write_tables

_BROADCAST_THRESHOLD_SETTING = "spark.sql.autoBroadcastJoinThreshold"


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    session = build_session(
        "fieldops-tests",
        {
            "spark.master": "local[*]",
            "spark.driver.memory": "4g",
            "spark.sql.shuffle.partitions": "8",
            "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("catalog")),
            "spark.ui.showConsoleProgress": "false",
            # This zone has a DST transition in the feeds' date range, which must not affect results.
            "spark.sql.session.timeZone": "Europe/London",
            # Lets concurrent test sessions share the codegen cache.
            "spark.sql.artifact.isolation.enabled": "false",
            # Hundreds of short queries gain nothing from the optimising JIT compiler.
            "spark.driver.extraJavaOptions": "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=1g",
        },
    )
    session.sparkContext.setLogLevel("ERROR")
    return session


def _sample_data_path(scale_factor: str) -> str:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            f"Set TEST_DATA_DIR to the folder that holds {scale_factor}.", pytrace=False
        )
    return str(Path(os.environ["TEST_DATA_DIR"]) / scale_factor)


@pytest.fixture(scope="session")
def small_sample() -> str:
    return _sample_data_path("sf0.001")


@pytest.fixture(scope="session")
def sample() -> str:
    return _sample_data_path("sf0.01")


@pytest.fixture(scope="session")
def large_sample() -> str:
    return _sample_data_path("sf0.1")


@pytest.fixture(scope="session")
def messy(tmp_path_factory) -> str:
    return write_tables(tmp_path_factory.mktemp("messy"), **generate_messy_tables())


@contextmanager
def _force_large_table_paths(spark):
    no_broadcast = session_settings(spark, {_BROADCAST_THRESHOLD_SETTING: "-1"})
    with no_broadcast, pytest.MonkeyPatch.context() as patch:
        patch.setattr(skew, "PROBE_ONE_IN", 8)
        patch.setattr(graphs, "EDGES_PER_PART", 4)
        yield


@pytest.fixture
def as_if_large(spark):
    """Force large-table code paths: no auto-broadcast joins, and a few dozen rows make a hot key."""
    with _force_large_table_paths(spark):
        yield


@pytest.fixture(scope="class")
def side_by_side(request, spark):
    """Run a check concurrently for a test class's selected ``name`` cases, one session per case.

    Small jobs are dominated by single-threaded query planning. Each case reads its own future.
    """
    cases = (item for item in request.session.items if item.cls is request.cls)
    names = [item.callspec.params["name"] for item in cases]

    def create_session():
        session = spark.newSession()
        session.conf.set(
            _BROADCAST_THRESHOLD_SETTING, spark.conf.get(_BROADCAST_THRESHOLD_SETTING)
        )
        return session

    def run(check, large: bool = False) -> dict[str, Future]:
        context = _force_large_table_paths(spark) if large else nullcontext()
        with context, ThreadPoolExecutor(os.cpu_count()) as pool:
            return {name: pool.submit(check, create_session(), name) for name in names}

    return run
