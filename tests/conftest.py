"""Shared Spark session and test data fixtures."""

from collections.abc import Callable, Iterator
from concurrent.futures import Future, ThreadPoolExecutor

import pytest
from pyspark.sql import SparkSession

from lakeloom.operators.hot_keys import ROWS_PER_TASK
from lakeloom.session import build_session
from tests import odd_tables
from tests.support import sample_dir, settings

# Force the large-data code paths on small tables: disable auto-broadcast and set the hot-key threshold to 25 rows.
LARGE_DATA_CONF = {"spark.sql.autoBroadcastJoinThreshold": "-1", ROWS_PER_TASK: "25"}


@pytest.fixture(scope="session")
def spark(tmp_path_factory: pytest.TempPathFactory) -> SparkSession:
    session = build_session(
        "lakeloom tests",
        {
            # Allow one retry per task to mimic a cluster.
            "spark.master": "local[*,2]",
            "spark.driver.memory": "6g",
            # The tables are too small to benefit from the optimising JIT compiler.
            "spark.driver.extraJavaOptions": "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m",
            "spark.sql.shuffle.partitions": "4",
            # Far from UTC and with daylight saving, to expose any dependence on the session time zone.
            "spark.sql.session.timeZone": "America/St_Johns",
            "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
            "spark.ui.showConsoleProgress": "false",
        },
    )
    session.sparkContext.setLogLevel("OFF")
    if not session.conf.get("spark.checkpoint.dir", None):
        session.sparkContext.setCheckpointDir(str(tmp_path_factory.mktemp("shared")))
    return session


@pytest.fixture
def as_if_large(spark: SparkSession) -> Iterator[None]:
    with settings(spark, LARGE_DATA_CONF):
        yield


@pytest.fixture(params=["small", "large"])
def either_size(request: pytest.FixtureRequest) -> None:
    """Run a test twice: with the default configuration and with ``LARGE_DATA_CONF``."""
    if request.param == "large":
        request.getfixturevalue("as_if_large")


@pytest.fixture(scope="session")
def odd_dir(tmp_path_factory: pytest.TempPathFactory) -> str:
    return odd_tables.write(tmp_path_factory.mktemp("odd"), odd_tables.build_tables())


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory: pytest.TempPathFactory) -> str:
    return odd_tables.write(tmp_path_factory.mktemp("empty"), {})


@pytest.fixture(scope="class", params=["sample", "odd", "empty"])
def data_dir(request: pytest.FixtureRequest, spark: SparkSession) -> Iterator[str]:
    """Yield each directory of source extracts. The edge-case ("odd") tables run with ``LARGE_DATA_CONF``."""
    with settings(spark, LARGE_DATA_CONF if request.param == "odd" else {}):
        yield (
            sample_dir("sf0.01")
            if request.param == "sample"
            else request.getfixturevalue(f"{request.param}_dir")
        )


@pytest.fixture(scope="class")
def side_by_side(
    request: pytest.FixtureRequest,
) -> Callable[[Callable[[str], None]], dict[str, Future]]:
    """Provide a function that runs a check concurrently for each selected ``name`` of a test class, returning futures.

    On small tables query planning dominates the runtime, so running serially would leave cores idle.
    """
    names = dict.fromkeys(
        item.callspec.params["name"]
        for item in request.session.items
        if item.parent is request.node
    )

    def run_checks(check: Callable[[str], None]) -> dict[str, Future]:
        with ThreadPoolExecutor(6) as pool:
            return {name: pool.submit(check, name) for name in names}

    return run_checks
