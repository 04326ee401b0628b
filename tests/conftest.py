import os
from pathlib import Path

import pytest
from pyspark.sql import SparkSession

from gantrywatch.operators.joins import BROADCAST_BYTES_SETTING
from gantrywatch.operators.timeline import SKEW_THRESHOLD_SETTING
from gantrywatch.session import build_session
from tests.city import generate_edge_case_city
from tests.rows import write_warehouse


@pytest.fixture(scope="session")
def spark(tmp_path_factory) -> SparkSession:
    settings = {
        "spark.master": "local[*]",
        "spark.driver.memory": "4g",
        "spark.sql.shuffle.partitions": "8",
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("catalog")),
        # A DST transition within the test week exposes any dependence on the session time zone.
        "spark.sql.session.timeZone": "America/New_York",
    }
    session = build_session("tests", settings)
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def strained_spark(spark) -> SparkSession:
    """Return a session that forces large-data code paths: a low skew threshold and no size-based broadcasts."""
    session = spark.newSession()
    session.conf.set(SKEW_THRESHOLD_SETTING, "100")
    session.conf.set(BROADCAST_BYTES_SETTING, "0")
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    return session


@pytest.fixture(scope="session")
def small_data() -> str:
    return _sample_data_path("sf0.001")


@pytest.fixture(scope="session")
def medium_data() -> str:
    return _sample_data_path("sf0.01")


@pytest.fixture(scope="session")
def city(tmp_path_factory) -> str:
    return write_warehouse(tmp_path_factory.mktemp("city"), **generate_edge_case_city())


def _sample_data_path(scale: str) -> str:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            f"Set TEST_DATA_DIR to the folder that holds {scale}.", pytrace=False
        )
    return str(Path(os.environ["TEST_DATA_DIR"]) / scale)
