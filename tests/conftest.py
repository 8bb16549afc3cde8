"""Fixtures shared by all tests."""

import os
from pathlib import Path

import pytest

from meterlens.session import build_session
from tests.compare import read_records
from tests.odd_tables import make_edge_case_tables, write_tables


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    """Yield a local SparkSession in a time zone far from UTC to expose time-zone-dependent results."""
    settings = {
        "spark.driver.memory": "6g",
        "spark.sql.shuffle.partitions": "8",
        "spark.sql.session.timeZone": "America/Santiago",
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
    }
    session = build_session("local[*]", settings)
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture
def session_settings(spark):
    """Yield a function that overrides Spark settings, and restore the original values after the test."""
    original_settings = {}

    def override_settings(settings):
        for name, value in settings.items():
            original_settings.setdefault(name, spark.conf.get(name, None))
            spark.conf.set(name, value)

    yield override_settings
    for name, value in original_settings.items():
        if value is None:
            spark.conf.unset(name)
        else:
            spark.conf.set(name, value)


@pytest.fixture(scope="session")
def data_root():
    """Return the root directory containing the sample tables at three scale factors."""
    if not os.environ.get("TEST_DATA_DIR"):
        pytest.fail(
            "set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1",
            pytrace=False,
        )
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def data_dir(data_root):
    """Return the directory of sample tables for a dozen plants."""
    return str(data_root / "sf0.01")


@pytest.fixture(scope="session")
def tiny_dir(data_root):
    """Return the directory of sample tables for a few plants with short histories."""
    return str(data_root / "sf0.001")


@pytest.fixture(scope="session")
def odd_dir(spark, tiny_dir, tmp_path_factory):
    """Write the edge-case tables and return their directory."""
    return write_tables(
        tmp_path_factory.mktemp("odd"),
        **make_edge_case_tables(read_records(tiny_dir, "meters"))
    )


@pytest.fixture(scope="session")
def empty_dir(spark, tiny_dir, tmp_path_factory):
    """Return a directory in which every table except the meter catalog is empty."""
    return write_tables(
        tmp_path_factory.mktemp("empty"), meters=read_records(tiny_dir, "meters")
    )


@pytest.fixture(scope="session", params=["data_dir", "odd_dir"])
def any_dir(request):
    """Parametrize a test over the sample and edge-case data directories."""
    return request.getfixturevalue(request.param)
