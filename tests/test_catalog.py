"""Tests that registered tables are readable by name from any session and return the latest published data."""

from dataclasses import replace

import pytest

from rainledger.errors import SchemaInUseError
from rainledger.jobs.counts import merge_station_stats
from rainledger.jobs.drills import stopping_after_write
from rainledger.jobs.ingest import append_observations
from rainledger.jobs.layout import compact_tables
from rainledger.jobs.setup import LakeNames, register_tables
from rainledger.schemas import JOB_STATE, OBSERVATIONS, STATION_STATS
from rainledger.sources.lake import Lake
from tests.builders import fact, facts
from tests.support import assert_rows_equal

NAMES = LakeNames(
    schema="north", observations="readings", station_stats="counts", job_state="marks"
)


@pytest.fixture
def registered(spark, tmp_path):
    lake = Lake(spark, str(tmp_path / "o'clock"))
    register_tables(lake, NAMES)
    yield lake
    spark.sql("DROP SCHEMA IF EXISTS north CASCADE")


def assert_declared_types(session):
    for name, schema in [
        ("readings", OBSERVATIONS),
        ("counts", STATION_STATS),
        ("marks", JOB_STATE),
    ]:
        assert (
            session.table(f"north.{name}").schema.simpleString()
            == schema.simpleString()
        )


def test_another_session_sees_published_rows_only(spark, registered):
    other_session = spark.newSession()
    rows = [fact(attributes=("a", None)), fact(stamp=None)]
    assert_declared_types(other_session)
    for _ in range(2):
        append_observations(Lake(spark, registered.root), facts(spark, *rows), NAMES)
    compact_tables(registered)
    assert_rows_equal(other_session.table("north.readings"), rows * 2)

    with stopping_after_write(registered, "marks") as failing_lake:
        merge_station_stats(failing_lake, NAMES)
    assert (
        other_session.table("north.counts").isEmpty()
        and other_session.table("north.marks").isEmpty()
    )
    merge_station_stats(registered, NAMES)
    assert_rows_equal(
        other_session.sql("SELECT * FROM north.counts, north.marks"),
        [("N:1", 2, 0, 0.0, NAMES.job, 10)],
    )
    assert_declared_types(other_session)


def test_ingestion_timestamp_filter_prunes_partitions(spark, registered, capsys):
    append_observations(
        registered, facts(spark, fact(stamp=10), fact(stamp=2**40)), NAMES
    )
    spark.sql(
        "SELECT value FROM north.readings WHERE ingestion_timestamp_ms > 10"
    ).explain("formatted")
    assert (
        "PartitionFilters: [isnotnull(ingestion_timestamp_ms" in capsys.readouterr().out
    )


def test_dropping_and_reregistering_schema_preserves_data(spark, registered):
    append_observations(registered, facts(spark, fact(stamp=None)), NAMES)
    before = registered.latest()
    spark.sql("DROP SCHEMA north CASCADE")
    register_tables(registered, NAMES)
    assert registered.latest() == before
    assert_rows_equal(spark.table("north.readings"), [fact(stamp=None)])


def test_enforces_one_to_one_mapping_between_schema_and_lake(registered, empty_lake):
    with pytest.raises(SchemaInUseError):
        register_tables(empty_lake, NAMES)
    with pytest.raises(SchemaInUseError):
        register_tables(registered, replace(NAMES, schema="south"))
