"""Shared fixtures for the local Spark session and sample data directories."""

import os
from concurrent.futures import ThreadPoolExecutor

import pytest

from likemind.session import build_session
from tests import awkward_tables


def sample_data_dir(name: str) -> str:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.exit(
            "set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1"
        )
    return os.path.join(os.environ["TEST_DATA_DIR"], name)


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    spark_conf = {
        "spark.sql.shuffle.partitions": "4",
        "spark.driver.memory": "4g",
        "spark.python.sql.dataFrameDebugging.enabled": "false",
        "spark.buffer.pageSize": "1m",
        "spark.sql.codegen.cache.maxEntries": "4000",
        "spark.ui.showConsoleProgress": "false",
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
    }
    session = build_session("local[4]", spark_conf)
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def tiny_dir():
    return sample_data_dir("sf0.001")


@pytest.fixture(scope="session")
def small_dir():
    return sample_data_dir("sf0.01")


@pytest.fixture(scope="session")
def medium_dir():
    return sample_data_dir("sf0.1")


@pytest.fixture(scope="session")
def awkward_dir(spark, tmp_path_factory):
    input_dir = str(tmp_path_factory.mktemp("awkward"))
    awkward_tables.write_input_tables(input_dir)
    return input_dir


@pytest.fixture(scope="module")
def results(spark, request):
    """Yield futures for the module's selected ``(job, folder)`` cases, run concurrently to use idle cores."""
    dependent_tests = [
        item for item in request.session.items if "results" in item.fixturenames
    ]
    selected_cases = [
        item.callspec.params
        for item in dependent_tests
        if item.module is request.module
    ]

    def run_job(job, input_dir):
        return job(spark, input_dir).toArrow()

    pool = ThreadPoolExecutor(4)
    yield {
        (case["job"], case["folder"]): pool.submit(
            run_job, case["job"], request.getfixturevalue(case["folder"])
        )
        for case in selected_cases
    }
    pool.shutdown(cancel_futures=True)


@pytest.fixture
def data_dir(tmp_path):
    """Create an empty directory for a test's input tables."""
    (tmp_path / "data").mkdir()
    return str(tmp_path / "data")


@pytest.fixture
def output_dir(tmp_path):
    return str(tmp_path / "output")


@pytest.fixture
def configure(spark):
    """Override Spark session config for one test and restore it afterwards."""
    original_conf = {}

    def apply_overrides(overrides):
        for key, value in overrides.items():
            original_conf.setdefault(key, spark.conf.get(key))
            spark.conf.set(key, value)

    yield apply_overrides
    for key, value in original_conf.items():
        spark.conf.set(key, value)
