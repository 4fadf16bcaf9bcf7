import os
from pathlib import Path

import pytest

from tests.support.builders import write_tables
from tests.support.tangle import generate_fuzz_tables
from tradetrail.session import get_spark_session
from tradetrail.storage.workspace import Workspace


@pytest.fixture(scope="session")
def spark():
    spark_conf = {
        "spark.driver.memory": "4g",
        "spark.sql.shuffle.partitions": "8",
        "spark.sql.ui.retainedExecutions": "10",
        "spark.ui.showConsoleProgress": "false",
        # Use a large UTC offset to expose results that depend on the session time zone.
        "spark.sql.session.timeZone": "America/Los_Angeles",
    }
    session = get_spark_session("local[*]", spark_conf)
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture
def workspace(spark, tmp_path):
    return Workspace(spark, tmp_path / "workspace")


def _sample_data_path(name):
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1",
            False,
        )
    return str(Path(os.environ["TEST_DATA_DIR"], name))


@pytest.fixture(scope="session")
def small_dir():
    return _sample_data_path("sf0.001")


@pytest.fixture(scope="session")
def sample_dir():
    return _sample_data_path("sf0.01")


@pytest.fixture(scope="session")
def large_dir():
    return _sample_data_path("sf0.1")


@pytest.fixture(scope="session")
def tangled_dir(tmp_path_factory):
    return write_tables(
        tmp_path_factory.mktemp("tangled"), **generate_fuzz_tables(seed=7)
    )


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory):
    return write_tables(tmp_path_factory.mktemp("empty"))


@pytest.fixture
def set_conf(spark):
    """Override Spark config values for one test and restore them on teardown."""
    original_conf = {}

    def override_conf(key, value):
        original_conf.setdefault(key, spark.conf.get(key))
        spark.conf.set(key, value)

    yield override_conf
    for key, value in original_conf.items():
        spark.conf.set(key, value)
