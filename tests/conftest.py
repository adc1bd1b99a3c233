import os
from concurrent.futures import ThreadPoolExecutor
from pathlib import Path

import pytest
from pyspark.sql import SparkSession

from rentlens.queries import catalog
from rentlens.session import SETTINGS, configured
from rentlens.sources.scratch import materialize
from tests import awkward
from tests.support import write_tables


@pytest.fixture(scope="session")
def spark():
    session = (
        SparkSession.builder.master("local[*]")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.driver.memory", "4g")
        .config(map=SETTINGS)
        .config("spark.ui.showConsoleProgress", "false")
        # Use a zone with daylight saving to expose local times converted via the session time zone.
        .config("spark.sql.session.timeZone", "America/Santiago")
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture
def many_partitions(spark):
    """Disable partition coalescing and auto-broadcast joins so small inputs run like large ones."""
    settings = {
        "spark.sql.adaptive.coalescePartitions.enabled": False,
        "spark.sql.autoBroadcastJoinThreshold": -1,
        "spark.sql.shuffle.partitions": 16,
    }
    with configured(spark, settings):
        yield


@pytest.fixture(scope="session")
def sample_dir() -> str:
    return str(Path(os.environ["TEST_DATA_DIR"], "sf0.01"))


@pytest.fixture(scope="session")
def awkward_dir(tmp_path_factory) -> str:
    return write_tables(tmp_path_factory.mktemp("awkward"), **awkward.generate_tables())


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory) -> str:
    return write_tables(tmp_path_factory.mktemp("empty"))


@pytest.fixture(scope="session", params=["sample", "awkward", "empty"])
def data_dir(request) -> str:
    return request.getfixturevalue(f"{request.param}_dir")


@pytest.fixture(scope="session")
def started_queries(request, spark, data_dir):
    """Run the selected tests' queries concurrently, since planning dominates their runtime."""

    def run_query(name: str):
        return materialize(catalog()[name](spark.newSession(), data_dir))

    markers = (
        marker
        for item in request.session.items
        for marker in item.iter_markers("query")
    )
    pool = ThreadPoolExecutor(4)
    yield {
        name: pool.submit(run_query, name)
        for name in dict.fromkeys(marker.args[0] for marker in markers)
    }
    pool.shutdown(cancel_futures=True)


@pytest.fixture
def result(request, started_queries):
    """Return the result of the query named by the test's `query` marker, run on `data_dir`."""
    return started_queries[request.node.get_closest_marker("query").args[0]].result()
