import os
from collections.abc import Callable, Iterator
from concurrent.futures import Future, ThreadPoolExecutor
from functools import cache
from pathlib import Path

import pyarrow as pa
import pytest
from pyspark.sql import SparkSession

from fieldwatch.catalog import discover_queries
from fieldwatch.sources import scratch
from tests.awkward import generate_edge_case_tables
from tests.support import session_settings, write_tables


@pytest.fixture(scope="session")
def spark() -> Iterator[SparkSession]:
    """Create a session in a non-UTC time zone with DST, to check that neither affects results.

    The session also rejects implicit cross joins and retries a failed task once.
    """
    session = (
        SparkSession.builder.master("local[*,2]")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.sql.session.timeZone", "America/St_Johns")
        .config("spark.sql.crossJoin.enabled", "false")
        .config("spark.python.sql.dataFrameDebugging.enabled", "false")
        .config("spark.sql.codegen.cache.maxEntries", "4000")
        .config("spark.driver.memory", "4g")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("FATAL")
    yield session
    session.stop()


@pytest.fixture
def as_on_a_cluster(
    spark: SparkSession, monkeypatch: pytest.MonkeyPatch
) -> Iterator[None]:
    """Force large-table plans on small data: multi-task stages, skew join splits, no broadcasts."""
    monkeypatch.setattr(scratch, "MAX_BROADCAST_ROWS", 0)
    settings = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "1KB",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "1KB",
    }
    with session_settings(spark, settings):
        yield


@pytest.fixture(scope="session")
def sample_dir() -> str:
    """Return the path to a sample dataset with one year of synthetic fetches."""
    return str(Path(os.environ["TEST_DATA_DIR"]) / "sf0.01")


@pytest.fixture(scope="session")
def large_sample_dir() -> str:
    """Return the path to a 10x larger sample, for tests that need enough data to measure accuracy."""
    return str(Path(os.environ["TEST_DATA_DIR"]) / "sf0.1")


@pytest.fixture(scope="session")
def awkward_dir(tmp_path_factory: pytest.TempPathFactory) -> str:
    """Write small tables with many ties, nulls, duplicates and edge-case strings."""
    return write_tables(
        tmp_path_factory.mktemp("awkward"), **generate_edge_case_tables(seed=1)
    )


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory: pytest.TempPathFactory) -> str:
    return write_tables(tmp_path_factory.mktemp("empty"))


@pytest.fixture(scope="session", params=["sample_dir", "awkward_dir"])
def tables_dir(request: pytest.FixtureRequest) -> str:
    return request.getfixturevalue(request.param)


@pytest.fixture(scope="module")
def result_of(
    spark: SparkSession, request: pytest.FixtureRequest
) -> Iterator[Callable[[str, str], pa.Table]]:
    """Yield a function that returns a query's result on a directory, for tests with a `name` param.

    On small tables a query only uses about one core, so the first call for a directory submits the
    queries for all such tests in the module to a thread pool.
    """
    queries = discover_queries()
    tests = [item for item in request.session.items if item.module is request.module]
    query_names = dict.fromkeys(item.callspec.params["name"] for item in tests)
    with ThreadPoolExecutor(4) as pool:

        @cache
        def submit_queries(data_dir: str) -> dict[str, Future]:
            return {
                n: pool.submit(lambda n: queries[n](spark, data_dir).toArrow(), n)
                for n in query_names
            }

        yield lambda name, data_dir: submit_queries(data_dir)[name].result()
        pool.shutdown(cancel_futures=True)
