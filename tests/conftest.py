from __future__ import annotations

import os
from concurrent.futures import ThreadPoolExecutor

import pyarrow as pa
import pytest

from routelens.queries.catalog import get_all_queries
from routelens.session import build_session

pytest.register_assert_rewrite("tests.comparing")


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    session = build_session(
        {
            "spark.master": "local[*]",
            "spark.driver.memory": "3g",
            # Disable the C2 JIT compiler: its overhead outweighs the benefit for thousands of tiny query plans.
            "spark.driver.extraJavaOptions": "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m",
            "spark.sql.shuffle.partitions": "8",
            "spark.ui.showConsoleProgress": "false",
            "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
            "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
        }
    )
    session.sparkContext.setLogLevel("OFF")
    yield session
    session.stop()


@pytest.fixture
def settings(spark):
    """Override Spark session settings for one test and restore them afterwards."""
    original_conf = {}

    def set_conf(overrides: dict[str, str]) -> None:
        for name, value in overrides.items():
            original_conf.setdefault(name, spark.conf.get(name, None))
            spark.conf.set(name, value)

    yield set_conf
    for name, value in original_conf.items():
        if value is None:
            spark.conf.unset(name)
        else:
            spark.conf.set(name, value)


@pytest.fixture(scope="module")
def query_result(request, spark):
    """Fetch the result of the query identified by a test case's `name` parameter.

    Spark's scheduling overhead dominates small queries, so the queries for all of a test's cases run concurrently.
    """
    futures = {}

    def fetch_result(case: pytest.Item, folder: str) -> pa.Table:
        if case not in futures:
            for item in request.session.items:
                if item.function is case.function:
                    futures[item] = pool.submit(
                        run_query, item.callspec.params["name"], folder
                    )
        return futures.pop(case).result()

    def run_query(name: str, folder: str) -> pa.Table:
        return get_all_queries()[name](spark, folder).toArrow()

    pool = ThreadPoolExecutor(max_workers=4)
    yield fetch_result
    pool.shutdown(cancel_futures=True)


@pytest.fixture(scope="session")
def small_dataset() -> str:
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")


@pytest.fixture(scope="session")
def dataset() -> str:
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")
