"""Shared pytest fixtures for Spark sessions, source tables and warehouses."""

import os
from concurrent.futures import Future, ThreadPoolExecutor
from pathlib import Path

import pytest

from stockhouse.operators.components import FINAL_EDGES
from stockhouse.operators.timeline import MIN_SLICE_ROWS
from stockhouse.session import build_session
from stockhouse.sources.warehouse import Warehouse
from tests.awkward_tables import write_edge_case_tables
from tests.support import write_rows


@pytest.fixture(scope="session")
def spark():
    settings = {
        "spark.sql.shuffle.partitions": "4",
        "spark.sql.leafNodeDefaultParallelism": "2",
        "spark.stage.maxConsecutiveAttempts": "100",
        "spark.ui.showConsoleProgress": "false",
        "spark.driver.memory": "6g",
        # Test inputs are tiny, so favor fast JIT compilation over peak performance.
        "spark.driver.extraJavaOptions": "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m",
    }
    session = build_session("local[*]", settings)
    session.sparkContext.setLogLevel("OFF")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def strained_spark(spark):
    """Return a session with a DST time zone and low thresholds that trigger large-group handling on tiny inputs."""
    session = spark.newSession()
    session.conf.set(MIN_SLICE_ROWS, 2)
    session.conf.set(FINAL_EDGES, 2)
    session.conf.set("spark.sql.session.timeZone", "America/New_York")
    return session


@pytest.fixture(scope="session")
def data_root() -> Path:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1",
            pytrace=False,
        )
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def awkward_dir(tmp_path_factory) -> str:
    data_dir = tmp_path_factory.mktemp("awkward")
    write_edge_case_tables(data_dir)
    return str(data_dir)


@pytest.fixture
def warehouse_with(spark, tmp_path):
    """Return a factory that creates a warehouse with the given source table rows."""

    def make_warehouse(kind=Warehouse, **tables):
        for name, rows in tables.items():
            write_rows(tmp_path / "source" / f"{name}.parquet", name, rows)
        return kind(spark, str(tmp_path / "warehouse"), str(tmp_path / "source"))

    return make_warehouse


@pytest.fixture(scope="module")
def side_by_side():
    """Run ``func(**params)`` concurrently for all selected cases of a test and return the current case's result.

    Small Spark jobs spend most of their time in single-threaded query planning, so this saves minutes.
    """
    futures: dict[str, Future] = {}

    def get_result(request, func):
        for item in request.session.items:
            if item.function is request.function and item.nodeid not in futures:
                futures[item.nodeid] = pool.submit(func, **item.callspec.params)
        return futures[request.node.nodeid].result()

    pool = ThreadPoolExecutor(6)
    yield get_result
    pool.shutdown(cancel_futures=True)
