"""Shared fixtures: a session-scoped SparkSession and a fresh lake per test."""

import pytest
from pyspark.sql import SparkSession

from rainledger.jobs.setup import create_tables
from rainledger.session import build_session
from rainledger.sources.lake import Lake
from tests.awkward import write_edge_case_tables
from tests.support import data_dir


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    settings = {
        "spark.sql.shuffle.partitions": "8",
        "spark.sql.artifact.isolation.enabled": "false",
        "spark.driver.memory": "6g",
        "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
        # Use a non-UTC zone with a DST transition in March to expose any dependence on the session time zone.
        "spark.sql.session.timeZone": "America/St_Johns",
    }
    # Allow two attempts per task so that failed tasks are retried, as on a cluster.
    session = SparkSession.getActiveSession() or build_session("local[*,2]", settings)
    session.sparkContext.setLogLevel("OFF")
    yield session
    session.stop()


@pytest.fixture
def empty_lake(spark, tmp_path):
    return Lake(spark, str(tmp_path / "lake"))


@pytest.fixture
def lake(empty_lake):
    """A lake with empty fact, stats and job state tables."""
    create_tables(empty_lake)
    return empty_lake


@pytest.fixture(scope="session")
def awkward_tables(tmp_path_factory):
    folder = tmp_path_factory.mktemp("awkward")
    write_edge_case_tables(folder, seed=1)
    return str(folder)


@pytest.fixture(params=["sample", "awkward"])
def tables(request, awkward_tables):
    """A directory of input tables, parametrized over sample data and edge-case data."""
    return data_dir("sf0.01") if request.param == "sample" else awkward_tables
