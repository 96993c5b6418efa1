"""Shared fixtures for the Spark session and test data directories."""

import os
from pathlib import Path

import pytest

from tests.awkward_tables import write_edge_case_tables
from tests.builders import write_tables
from weekbook import build_session

pytest.register_assert_rewrite("tests.comparison")


def generated_tables(scale_factor: str) -> str:
    """Return the directory of the generated tables for a scale factor."""
    if not (root := os.environ.get("TEST_DATA_DIR")):
        pytest.exit(
            "set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1", 2
        )
    return str(Path(root, scale_factor))


@pytest.fixture(scope="session")
def spark():
    """A local Spark session, set far from UTC because no result may depend on the time zone."""
    session = build_session(
        "local[*]",
        {
            "spark.driver.memory": "6g",
            "spark.sql.shuffle.partitions": "8",
            "spark.sql.session.timeZone": "Pacific/Auckland",
            "spark.log.level": "ERROR",
        },
    )
    yield session
    session.stop()


@pytest.fixture(scope="session")
def small_dir() -> str:
    """Generated tables at the smallest scale factor."""
    return generated_tables("sf0.001")


@pytest.fixture(scope="session")
def medium_dir() -> str:
    """Generated tables large enough to train and test models on."""
    return generated_tables("sf0.01")


@pytest.fixture(scope="session")
def awkward_dir(tmp_path_factory) -> str:
    """Small tables of edge-case data."""
    return write_edge_case_tables(tmp_path_factory.mktemp("awkward"))


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory) -> str:
    """A data directory in which every table is empty."""
    return write_tables(tmp_path_factory.mktemp("empty"))


@pytest.fixture
def output(tmp_path) -> str:
    """A fresh output directory with a space in its name."""
    return str(tmp_path / "job output")


@pytest.fixture
def configure(spark):
    """Override Spark configuration for one test and restore it afterwards."""
    original_conf = {}

    def set_conf(settings: dict[str, str]) -> None:
        for name, value in settings.items():
            original_conf.setdefault(name, spark.conf.get(name, None))
            spark.conf.set(name, value)

    yield set_conf
    for name, value in original_conf.items():
        if value is None:
            spark.conf.unset(name)
        else:
            spark.conf.set(name, value)
