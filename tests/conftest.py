"""Shared fixtures for the Spark session and test data directories."""

import pytest

from podiumcast.operators import form, relational
from podiumcast.session import build_session
from tests.awkward_data import write_edge_case_tables
from tests.comparison import get_sample_dir


@pytest.fixture(scope="session")
def spark():
    session = build_session(
        {
            "spark.master": "local[*]",
            "spark.driver.memory": "6g",
            "spark.sql.shuffle.partitions": "8",
            # A time zone with an unusual UTC offset exposes any result that depends on local time.
            "spark.sql.session.timeZone": "Pacific/Chatham",
        }
    )
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def sample() -> str:
    """Return the directory of the smallest sample dataset."""
    return str(get_sample_dir("sf0.001"))


@pytest.fixture(scope="session")
def larger_sample() -> str:
    """Return the directory of a sample dataset large enough to measure accuracy."""
    return str(get_sample_dir("sf0.01"))


@pytest.fixture(scope="session")
def awkward(tmp_path_factory) -> str:
    """Return a directory of small tables full of nulls, duplicates, ties and malformed values."""
    directory = tmp_path_factory.mktemp("awkward")
    write_edge_case_tables(directory)
    return str(directory)


@pytest.fixture
def as_if_large(monkeypatch):
    """Force the large-table code paths by setting the size thresholds to zero."""
    monkeypatch.setattr(relational, "MAX_BROADCAST_ROWS", 0)
    monkeypatch.setattr(form, "MAX_ROWS_PER_WINDOW", 0)


@pytest.fixture
def data_dir(tmp_path) -> str:
    return str(tmp_path / "data")


@pytest.fixture
def output_dir(tmp_path) -> str:
    return str(tmp_path / "output")
