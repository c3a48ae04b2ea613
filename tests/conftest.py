"""Shared fixtures for the Spark session and export directories."""

import os

import pytest

from martwright.session import build_session
from martwright.sources.exports import Exports
from martwright.warehouse.store import Warehouse
from tests.samples import EXAMPLE_SOURCES, make_edge_case_sources, write_exports


@pytest.fixture(scope="session")
def spark():
    # Use a zone with daylight saving to catch results that depend on the session time zone.
    settings = {
        "spark.sql.shuffle.partitions": "8",
        "spark.sql.session.timeZone": "America/Sao_Paulo",
        "spark.driver.memory": "4g",
    }
    session = build_session("local[*]", settings)
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture
def configure(spark):
    """Override Spark session settings for one test."""
    original_settings = {}

    def override(settings):
        for name, value in settings.items():
            original_settings.setdefault(name, spark.conf.get(name))
            spark.conf.set(name, value)

    yield override
    for name, value in original_settings.items():
        spark.conf.set(name, value)


@pytest.fixture
def many_partitions(configure):
    """Disable partition coalescing and automatic broadcast joins to simulate large inputs."""
    configure(
        {
            "spark.sql.adaptive.coalescePartitions.enabled": "false",
            "spark.sql.autoBroadcastJoinThreshold": "-1",
        }
    )


def sample_folder(name):
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            f"Set TEST_DATA_DIR to the folder that holds the samples in {name}.",
            pytrace=False,
        )
    return f"{os.environ['TEST_DATA_DIR']}/{name}"


@pytest.fixture(scope="session")
def sample_dir():
    return sample_folder("sf0.01")


@pytest.fixture(scope="session")
def large_sample_dir():
    return sample_folder("sf0.1")


@pytest.fixture(scope="session")
def worked_dir(tmp_path_factory):
    return write_exports(tmp_path_factory.mktemp("worked"), **EXAMPLE_SOURCES)


@pytest.fixture(scope="session")
def awkward_dir(tmp_path_factory):
    return write_exports(tmp_path_factory.mktemp("awkward"), **make_edge_case_sources())


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory):
    return write_exports(tmp_path_factory.mktemp("empty"))


@pytest.fixture
def worked(spark, worked_dir):
    return Exports.from_parquet(spark, worked_dir)


@pytest.fixture
def make_exports(spark, tmp_path_factory):
    """Return a factory that builds ``Exports`` from lists of rows."""

    def make(**sources):
        export_dir = write_exports(tmp_path_factory.mktemp("exports"), **sources)
        return Exports.from_parquet(spark, export_dir)

    return make


@pytest.fixture
def warehouse(spark, tmp_path):
    return Warehouse(spark, str(tmp_path / "warehouse"))
