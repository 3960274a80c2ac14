"""Shared fixtures for the Spark session and test data directories."""

import os

import pytest

from crewlens.runtime.session import build_session
from tests.odd_tables import write_edge_case_tables
from tests.support import LARGE_DATA_CONF, NON_UTC_TIME_ZONE_CONF, settings


@pytest.fixture(scope="session")
def spark():
    session = build_session(
        {
            "spark.master": "local[*]",
            "spark.driver.memory": "3g",
            "spark.sql.shuffle.partitions": "8",
            "spark.default.parallelism": "4",
        }
    )
    session.sparkContext.setLogLevel("OFF")
    return session


def get_sample_dir(name):
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1"
        )
    return os.path.join(os.environ["TEST_DATA_DIR"], name)


@pytest.fixture(scope="session")
def tiny_dir():
    return get_sample_dir("sf0.001")


@pytest.fixture(scope="session")
def small_dir():
    return get_sample_dir("sf0.01")


@pytest.fixture(scope="session")
def large_dir():
    return get_sample_dir("sf0.1")


@pytest.fixture(scope="session")
def odd_dir(spark, tmp_path_factory):
    return write_edge_case_tables(tmp_path_factory.mktemp("odd"))


@pytest.fixture
def as_if_large(spark):
    with settings(spark, LARGE_DATA_CONF):
        yield


@pytest.fixture
def far_time_zone(spark):
    with settings(spark, NON_UTC_TIME_ZONE_CONF):
        yield
