"""Shared fixtures: a single local Spark session and the test data folders."""

import os
from concurrent.futures import ThreadPoolExecutor
from pathlib import Path

import pytest
from pyspark.sql import SparkSession

from plantwatch.session import STARTUP_CONF
from plantwatch.storage.warehouse import Warehouse
from tests.awkward import generate_edge_case_tables
from tests.samples import write_data_folder


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    spark_conf = {
        **STARTUP_CONF,
        "spark.ui.showConsoleProgress": "false",
        "spark.driver.memory": "3g",
        # On tables this small, the optimising JIT compiler costs more time than it saves.
        "spark.driver.extraJavaOptions": "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m",
        "spark.checkpoint.dir": str(tmp_path_factory.mktemp("checkpoints")),
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("catalog")),
        "spark.sql.shuffle.partitions": "8",
        "spark.python.sql.dataFrameDebugging.enabled": "false",
        # Use a zone far from UTC to catch results that depend on the session time zone.
        "spark.sql.session.timeZone": "Asia/Kathmandu",
    }
    session = (
        SparkSession.builder.master("local[*]").config(map=spark_conf).getOrCreate()
    )
    session.sparkContext.setLogLevel("OFF")
    yield session
    session.stop()


@pytest.fixture
def warehouse(spark, tmp_path):
    return Warehouse(spark, str(tmp_path / "warehouse"))


class DataFolders(dict):
    """Resolves the `sample` folder lazily, so tests that do not need it can run without it."""

    def __missing__(self, name: str) -> str:
        if name != "sample":
            raise KeyError(name)
        if "TEST_DATA_DIR" not in os.environ:
            pytest.skip("TEST_DATA_DIR does not name the folder of the sample tables")
        return str(Path(os.environ["TEST_DATA_DIR"]) / "sf0.01")


@pytest.fixture(scope="session")
def data_dirs(tmp_path_factory):
    """Return data folders by name: `sample` (realistic), `awkward` (edge cases) and `empty`."""
    return DataFolders(
        awkward=write_data_folder(
            tmp_path_factory.mktemp("awkward"), generate_edge_case_tables()
        ),
        empty=write_data_folder(tmp_path_factory.mktemp("empty"), {}),
    )


@pytest.fixture(scope="module")
def ahead(request):
    """Provide `ahead(test_item, compute)`, which returns `compute(**params)` for a parametrized test.

    Spark leaves most cores idle on small data, so the first call submits all selected cases of the
    test to a thread pool. Each case then waits only for its own result.
    """
    futures = {}
    pool = ThreadPoolExecutor(max_workers=4)

    def get_result(test_item, compute):
        if test_item not in futures:
            for item in request.session.items:
                if item.function is test_item.function:
                    futures[item] = pool.submit(compute, **item.callspec.params)
        return futures.pop(test_item).result()

    yield get_result
    pool.shutdown(cancel_futures=True)
