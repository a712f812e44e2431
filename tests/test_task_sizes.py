"""Tests that task size stays bounded as tables grow. All rows are synthetic test data."""

import json
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrameWriter
from pyspark.sql.functions import spark_partition_id

from rainledger.jobs.ingest import append_observations
from rainledger.jobs.layout import compact_tables
from rainledger.jobs.readings import seed_readings
from rainledger.jobs.updates import delete_matching_rows
from rainledger.operators.hot_keys import split_by_candidate_match
from rainledger.operators.source_health import find_cross_page_duplicates
from rainledger.plans import (
    audit,
    audit_sql,
    availability,
    availability_sql,
    counts,
    counts_sql,
    nightly,
    nightly_sql,
    rain,
    rain_sql,
    records,
    records_sql,
    source,
    source_sql,
    storage,
    storage_sql,
    streams,
    streams_sql,
)
from rainledger.schemas import INPUT_TABLES
from rainledger.session import get_shuffle_partitions
from rainledger.sources.lake import Lake
from rainledger.sources.tables import read_table
from tests.builders import (
    DAY_MS,
    JANUARY_1_MS,
    MINUTE_MS,
    MISSING,
    make_arrow_table,
    body,
    fact,
    facts,
    landed,
    pull,
    response,
    responses,
)
from tests.support import assert_matches_sql, assert_rows_equal

NUM_TASKS = 32


@pytest.fixture(scope="module")
def folder(tmp_path_factory):
    path = tmp_path_factory.mktemp("tables")
    values = [5] * 7 + [MISSING] * 3
    readings = [
        fact(
            f"N:{n % 7}",
            values[n // 7 % 10],
            JANUARY_1_MS + (67 + n % 3) * DAY_MS,
            JANUARY_1_MS + n // 7 * 15 * MINUTE_MS,
        )
        for n in range(1400)
    ]
    levels = [
        fact(
            "N:1",
            9 * n,
            JANUARY_1_MS + (67 + n % 2) * DAY_MS,
            JANUARY_1_MS + n // 2 * DAY_MS,
            "LEVEL",
        )
        for n in range(6)
    ]
    rows_by_table = {
        "observations": [*readings, *levels],
        "raw_records": [landed(n, str(n), station=f"N:{n}") for n in range(10)],
        "api_pulls": [pull(1, stamp=10), pull(2, stamp=20)],
        "api_responses": [
            response(n, offset, body(4, 1, 2)) for n in (1, 2) for offset in (1, 3)
        ],
    }
    for name, rows in rows_by_table.items():
        pq.write_table(
            make_arrow_table(INPUT_TABLES[name], rows),
            path / f"{name}.parquet",
            row_group_size=100,
        )
    return path


@pytest.fixture
def assert_spread(spark, folder, monkeypatch):
    """Assert that a query's task count scales with table size and its result matches the reference SQL."""

    def check(query, sql, table="observations"):
        min_tasks = max(NUM_TASKS, 2 * spark.sparkContext.defaultParallelism)
        table_bytes = (folder / f"{table}.parquet").stat().st_size
        monkeypatch.setattr(
            "rainledger.session.TASK_BYTES", table_bytes // min_tasks, raising=False
        )
        session = spark.newSession()
        sc = spark.sparkContext
        job_group = query.__name__
        session.conf.set("spark.sql.adaptive.coalescePartitions.minPartitionSize", "1")
        sc.setLocalProperty("spark.jobGroup.id", job_group)
        try:
            assert_matches_sql(query(session, str(folder)).toArrow(), sql, str(folder))
        finally:
            sc.setLocalProperty("spark.jobGroup.id", None)
        tracker = sc.statusTracker()
        stage_ids = [
            stage
            for job in tracker.getJobIdsForGroup(job_group)
            for stage in tracker.getJobInfo(job).stageIds
        ]
        assert (
            max(info.numTasks for info in map(tracker.getStageInfo, stage_ids) if info)
            >= min_tasks
        )
        assert get_shuffle_partitions(session) >= min_tasks

    return check


def test_upsert_observations_has_bounded_task_size(assert_spread):
    assert_spread(records.upsert_observations, records_sql.UPSERT_OBSERVATIONS)


def test_reading_small_table_does_not_change_session_config(spark, folder):
    session = spark.newSession()
    original_conf = session.conf.getAll
    read_table(session, str(folder), "observations")
    assert session.conf.getAll == original_conf


def test_upsert_shuffles_stored_readings_once_per_write(
    spark, folder, monkeypatch, capsys
):
    write = Lake.write_folders
    monkeypatch.setattr(
        Lake, "write_folders", lambda *args: args[-1].explain() or write(*args)
    )
    records.upsert_observations(spark, str(folder))
    assert capsys.readouterr().out.count("Exchange") == 2


def test_seed_readings_keeps_current_version_of_hot_key(spark, empty_lake):
    skewed_df = (
        facts(spark, fact("hot"))
        .drop("value")
        .crossJoin(spark.range(100_000).toDF("value"))
    )
    seed_readings(
        empty_lake, facts(spark, fact("other", 2), fact(None)).unionByName(skewed_df)
    )
    assert_rows_equal(
        empty_lake.read("readings").select("station", "value"),
        [("hot", 99_999), ("other", 2)],
    )


@pytest.fixture
def assert_unsorted(spark, folder, monkeypatch):
    """Assert that a query's partitioned writes never require a sort in a session with Spark's defaults."""
    conf_key = "spark.sql.maxConcurrentOutputFileWriters"
    write = DataFrameWriter.parquet
    sort_required = []

    def parquet_spy(writer, path):
        write(writer, path)
        if partitions := list(Path(path).glob("*=*")):
            sort_required.append(
                len(partitions) >= int(writer._spark.conf.get(conf_key))
            )

    def check(query, sql):
        session = spark.newSession()
        session.conf.set(conf_key, 0)
        assert_matches_sql(query(session, str(folder)).toArrow(), sql, str(folder))
        assert sort_required and not any(sort_required)
        assert session.conf.get(conf_key) == "0"

    monkeypatch.setattr(DataFrameWriter, "parquet", parquet_spy)
    return check


def test_resume_ingest_after_stop_writes_without_sorting(assert_unsorted):
    assert_unsorted(
        nightly.resume_ingest_after_stop, nightly_sql.RESUME_INGEST_AFTER_STOP
    )


def test_append_record_batches_writes_without_sorting(assert_unsorted):
    assert_unsorted(records.append_record_batches, records_sql.APPEND_RECORD_BATCHES)


def test_records_repeated_across_pages_has_bounded_task_size(assert_spread):
    assert_spread(
        source.records_repeated_across_pages,
        source_sql.RECORDS_REPEATED_ACROSS_PAGES,
        "api_responses",
    )


def test_cross_page_duplicates_are_counted_with_one_hash_table_per_task(spark, capsys):
    a, b, null_station = (
        {"station": station, "datatype": "RAIN", "date": "2010"}
        for station in ("a", "A", None)
    )
    pages = {
        (1, 1): [a, b, None, {**a, "value": 2}, null_station, b],
        (1, 7): [null_station, a],
        (1, 9): [],
        (1, 11): None,
        (1, 13): [a, a],
        (2, 1): [a, b],
    }
    response_rows = [
        response(*page, json.dumps({"results": results}))
        for page, results in pages.items()
    ]
    duplicates_df = find_cross_page_duplicates(
        responses(spark, *response_rows, *response_rows)
    )
    duplicates_df.explain()
    assert_rows_equal(duplicates_df, [(1, "a", "RAIN", "2010", 3, 5, 1, 13)])
    # Expect a partial aggregate before the shuffle and a final aggregate after it.
    assert capsys.readouterr().out.count("HashAggregate") == 2


def test_compaction_uses_one_task_per_large_file(spark, lake, monkeypatch):
    num_runs = 2 * spark.sparkContext.defaultParallelism
    for _ in range(2):
        append_observations(
            lake,
            facts(
                spark, *[fact(stamp=ingestion_ms) for ingestion_ms in range(num_runs)]
            ),
        )
    write, written_dfs = lake.write_folders, []
    monkeypatch.setattr("rainledger.jobs.layout.TASK_BYTES", 100, raising=False)
    monkeypatch.setattr(
        lake,
        "write_folders",
        lambda *args: written_dfs.append(args[-1]) or write(*args),
    )
    compact_tables(lake)
    assert_rows_equal(
        written_dfs[0].groupBy(spark_partition_id()).count().select("count"),
        [(2,)] * num_runs,
    )


def test_observation_revisions_has_bounded_task_size(assert_spread):
    assert_spread(audit.observation_revisions, audit_sql.OBSERVATION_REVISIONS)


def test_stream_station_status_writes_without_sorting(assert_unsorted):
    assert_unsorted(streams.stream_station_status, streams_sql.STREAM_STATION_STATUS)


def test_ingestion_run_summary_has_bounded_task_size(assert_spread):
    assert_spread(audit.ingestion_run_summary, audit_sql.INGESTION_RUN_SUMMARY)


def test_stream_station_stats_writes_without_sorting(assert_unsorted):
    assert_unsorted(streams.stream_station_stats, streams_sql.STREAM_STATION_STATS)


def test_create_lake_tables_writes_without_sorting(assert_unsorted):
    assert_unsorted(nightly.create_lake_tables, nightly_sql.CREATE_LAKE_TABLES)


def test_read_tables_by_name_writes_without_sorting(assert_unsorted):
    assert_unsorted(nightly.read_tables_by_name, nightly_sql.READ_TABLES_BY_NAME)


def test_retract_ingestion_run_writes_without_sorting(assert_unsorted):
    assert_unsorted(counts.retract_ingestion_run, counts_sql.RETRACT_INGESTION_RUN)


@pytest.mark.parametrize("marks", [1, 2**22])
def test_delete_matching_rows_is_exact_despite_hash_collisions(
    spark, lake, monkeypatch, marks
):
    monkeypatch.setattr("rainledger.operators.hot_keys._MARKS", marks)
    duplicate_row = fact(attributes=("a", None))
    null_row = fact(None, None)
    other_row = fact("N:2")
    stored_df = append_observations(
        lake, facts(spark, duplicate_row, duplicate_row, null_row, other_row)
    )
    deletes_df = facts(spark, duplicate_row, null_row, null_row, fact("absent"))
    assert_rows_equal(
        split_by_candidate_match(stored_df, deletes_df)[1],
        [] if marks == 1 else [other_row],
    )
    with lake.change("take out") as change:
        assert_rows_equal(
            delete_matching_rows(change, "observations", deletes_df),
            [duplicate_row, null_row],
        )
    assert_rows_equal(lake.read("observations"), [duplicate_row, other_row])


def test_stuck_gauge_runs_has_bounded_task_size(assert_spread):
    assert_spread(rain.stuck_gauge_runs, rain_sql.STUCK_GAUGE_RUNS)


def test_stream_outage_sessions_writes_without_sorting(assert_unsorted):
    assert_unsorted(streams.stream_outage_sessions, streams_sql.STREAM_OUTAGE_SESSIONS)


def test_stream_hourly_missing_share_writes_without_sorting(assert_unsorted):
    assert_unsorted(
        streams.stream_hourly_missing_share, streams_sql.STREAM_HOURLY_MISSING_SHARE
    )


def test_repartition_by_observation_day_writes_without_sorting(assert_unsorted):
    assert_unsorted(
        storage.repartition_by_observation_day,
        storage_sql.REPARTITION_BY_OBSERVATION_DAY,
    )


def test_rain_level_mismatches_has_bounded_task_size(assert_spread):
    assert_spread(rain.rain_level_mismatches, rain_sql.RAIN_LEVEL_MISMATCHES)


def test_station_day_coverage_has_bounded_task_size(assert_spread):
    assert_spread(
        availability.station_day_coverage, availability_sql.STATION_DAY_COVERAGE
    )


def test_missing_streaks_has_bounded_task_size(assert_spread):
    assert_spread(availability.missing_streaks, availability_sql.MISSING_STREAKS)
