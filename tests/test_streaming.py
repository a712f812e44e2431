"""Tests for streaming checkpoint recovery, exactly-once batch processing and late-arriving data.

The malformed API responses are synthetic test data.
"""

from functools import partial
from itertools import count
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from rainledger.errors import LostCheckpointError
from rainledger.jobs.counts import merge_station_stats, require_no_drift
from rainledger.jobs.drills import stopping_after_write
from rainledger.jobs.ingest import append_observations
from rainledger.jobs.layout import compact_tables
from rainledger.jobs.setup import (
    DEFAULT_NAMES,
    LakeNames,
    check_registered_tables,
    register_tables,
)
from rainledger.schemas import API_RESPONSES, OBSERVATIONS, RAW_RECORDS
from rainledger.streaming import observations, runner, source
from rainledger.streaming.runner import FileSource, start_stream
from tests.builders import (
    DAY_MS,
    HOUR_MS,
    JANUARY_1_MS,
    MINUTE_MS,
    MISSING,
    make_arrow_table,
    body,
    fact,
    facts,
    landed,
    pull,
    pulls,
    response,
)
from tests.support import assert_rows_equal

MONDAY_MS = JANUARY_1_MS + 3 * DAY_MS


@pytest.fixture
def inbox(tmp_path):
    (tmp_path / "inbox").mkdir()
    return FileSource(str(tmp_path / "inbox"), files_per_batch=1)


@pytest.fixture
def deliver(inbox):
    """Return a function that writes rows to a new Parquet file in the source directory."""
    file_ids = count()
    return lambda schema, *rows: pq.write_table(
        make_arrow_table(schema, rows), f"{inbox.folder}/{next(file_ids)}.parquet"
    )


def test_stream_resumes_from_interrupted_batch(empty_lake, inbox, deliver):
    for value in (1, MISSING, None, 1):
        deliver(OBSERVATIONS, fact(None, value, stamp=None))
    with pytest.raises(StreamingQueryException), stopping_after_write(
        empty_lake, "counts", writes=2
    ) as failing_lake:
        observations.keep_station_stats(
            failing_lake, inbox, "counts"
        ).awaitTermination()
    assert_rows_equal(empty_lake.read("counts").select("total_observations"), [(1,)])
    observations.keep_station_stats(empty_lake, inbox, "counts").awaitTermination()
    assert_rows_equal(empty_lake.read("counts"), [(None, 4, 1, 0.25)])


def test_batch_replay_is_idempotent(empty_lake, inbox, deliver):
    deliver(OBSERVATIONS, fact())
    observations.keep_station_stats(empty_lake, inbox, "counts").awaitTermination()
    published = empty_lake.latest()
    # Simulate a crash after the batch is published but before Spark commits it to the checkpoint.
    commits_dir = Path(empty_lake.root, "_streams", "counts", "commits")
    for commit_file in commits_dir.iterdir():
        commit_file.unlink()
    observations.keep_station_stats(empty_lake, inbox, "counts").awaitTermination()
    assert (commits_dir / "0").exists()
    assert empty_lake.latest() == published


def test_batch_is_retried_after_write_conflict(spark, lake, inbox, deliver):
    concurrent_rows = [fact("rival")]

    def process_batch(change, batch_df):
        change.append("observations", batch_df)
        if concurrent_rows:
            append_observations(lake, facts(spark, concurrent_rows.pop()))

    deliver(OBSERVATIONS, fact("streamed"))
    start_stream(
        inbox.read(spark, OBSERVATIONS), inbox, lake, "facts", process_batch
    ).awaitTermination()
    assert_rows_equal(lake.read("observations"), [fact("rival"), fact("streamed")])


def test_stream_fails_when_conflict_retries_are_exhausted(
    spark, lake, inbox, deliver, monkeypatch
):
    def process_batch(change, batch_df):
        change.append("observations", batch_df)
        append_observations(lake, facts(spark, fact("rival")))

    monkeypatch.setattr(runner, "CONFLICT_PAUSES", (0, 0))
    deliver(OBSERVATIONS, fact("streamed"))
    with pytest.raises(StreamingQueryException, match="ConcurrentChangeError"):
        start_stream(
            inbox.read(spark, OBSERVATIONS), inbox, lake, "facts", process_batch
        ).awaitTermination()
    assert_rows_equal(lake.read("observations"), [fact("rival")] * 3)


def test_stream_raises_when_checkpoint_is_lost(empty_lake, inbox):
    with empty_lake.change("restored without checkpoints") as change:
        change.record_batch("counts", 3)
    with pytest.raises(LostCheckpointError):
        observations.keep_station_stats(empty_lake, inbox, "counts")


def test_running_stream_applies_late_rows_after_future_event_time(
    empty_lake, inbox, deliver
):
    future_ms = JANUARY_1_MS + 9000 * DAY_MS
    stream = observations.keep_hourly_counts(
        empty_lake, FileSource(inbox.folder, interval="100 milliseconds")
    )
    try:
        for rows in (
            [fact(date=-1), fact(date=future_ms)],
            [fact("N:2", MISSING, date=-HOUR_MS)],
        ):
            deliver(OBSERVATIONS, *rows)
            stream.processAllAvailable()
    finally:
        stream.stop()
    assert_rows_equal(
        empty_lake.read("hourly_counts").drop("week"),
        [("N", -HOUR_MS, 2, 1, 0.5), ("N", future_ms, 1, 0, 0.0)],
    )


@pytest.mark.parametrize("middle", [MONDAY_MS + DAY_MS, MONDAY_MS, MONDAY_MS - 1])
def test_late_rows_merge_two_outage_sessions(empty_lake, inbox, deliver, middle):
    for minutes in ([-60, 60], [-30, 30], [0, 0]):
        deliver(
            OBSERVATIONS,
            *[
                fact(value=MISSING, date=middle + minute * MINUTE_MS)
                for minute in minutes
            ],
        )
        observations.keep_outages(empty_lake, inbox).awaitTermination()
    assert_rows_equal(
        empty_lake.read("outages").drop("week"),
        [("N:1", middle - HOUR_MS, middle + HOUR_MS, 6)],
    )


@pytest.mark.parametrize("half_hours", [334, 335, 1000])
def test_outage_of_a_week_or_longer_is_extended_at_both_ends(
    empty_lake, inbox, deliver, half_hours
):
    for steps in (range(half_hours + 1), [-1], [half_hours + 1]):
        deliver(
            OBSERVATIONS,
            *[
                fact(value=MISSING, date=MONDAY_MS + step * 30 * MINUTE_MS)
                for step in steps
            ],
        )
        observations.keep_outages(empty_lake, inbox).awaitTermination()
    expected = (
        "N:1",
        MONDAY_MS - 30 * MINUTE_MS,
        MONDAY_MS + (half_hours + 1) * 30 * MINUTE_MS,
        half_hours + 3,
    )
    assert_rows_equal(empty_lake.read("outages").drop("week"), [expected])


def test_older_reading_does_not_overwrite_station_status(empty_lake, inbox, deliver):
    deliver(OBSERVATIONS, fact(value=MISSING, date=8, stamp=10))
    deliver(
        OBSERVATIONS, fact(value=3, date=5, stamp=20), fact(value=4, date=21, stamp=20)
    )
    observations.keep_station_status(empty_lake, inbox).awaitTermination()
    assert_rows_equal(
        empty_lake.read("station_status"), [("N:1", "RAIN", 8, 10, MISSING, True, 5)]
    )


def test_resent_record_is_deduplicated_after_compaction(empty_lake, inbox, deliver):
    duplicate = landed(4, "12.0", date="2010-01-01T01:00+01:00")
    for records in (
        [landed(1, "12")],
        [landed(2, None)],
        [landed(3, None), duplicate, landed(5, "13")],
    ):
        deliver(RAW_RECORDS, *records)
        source.keep_distinct_records(empty_lake, inbox).awaitTermination()
        compact_tables(empty_lake)
    assert_rows_equal(
        empty_lake.read("distinct_records").select("value"), [(12,), (None,), (13,)]
    )


def test_duplicate_request_log_entry_counts_once_per_window(empty_lake, inbox, deliver):
    timeout = response(1, 1, None, status=None)
    deliver(API_RESPONSES, timeout)
    deliver(API_RESPONSES, timeout, response(1, 1, "{}", attempt=2))
    source.keep_error_rate(empty_lake, inbox).awaitTermination()
    assert_rows_equal(
        empty_lake.read("error_rate"),
        [(JANUARY_1_MS - offset * MINUTE_MS, 2, 1, 0, 0.5) for offset in (0, 10, 20)],
    )


def test_lower_attempt_number_replaces_records_from_higher_attempt(
    spark, empty_lake, inbox, deliver
):
    known_pulls = [pull(1)]
    ingest = partial(
        source.ingest_responses,
        empty_lake,
        inbox,
        lambda: pulls(spark, *known_pulls),
        "records",
    )
    second_attempt = response(1, 1, body(3, 20, "T", 21), attempt=2)
    deliver(
        API_RESPONSES,
        second_attempt,
        response(1, 3, body(3, 30)),
        response(9, 1, body(1, 90)),
    )
    ingest().awaitTermination()
    assert_rows_equal(empty_lake.read("records_rejected").select("value"), [("T",)])

    known_pulls.append(pull(2, stamp=20))
    deliver(API_RESPONSES, response(1, 1, body(3, "x", 10)), response(2, 1, "<html>"))
    deliver(API_RESPONSES, second_attempt)
    ingest().awaitTermination()
    assert_rows_equal(
        empty_lake.read("records").select("page_offset", "position", "value"),
        [(1, 2, 10), (3, 1, 30)],
    )
    assert_rows_equal(empty_lake.read("records_rejected").select("value"), [("x",)])
    assert_rows_equal(
        empty_lake.read("records_pages").filter("malformed").select("malformed_body"),
        [("<html>",)],
    )


def test_streamed_pages_update_observations_and_stats_regardless_of_ingestion_time(
    spark, lake, inbox, deliver
):
    duplicate = fact("N:1", MISSING, attributes=("", "", "A"))
    append_observations(lake, facts(spark, duplicate))
    merge_station_stats(lake)
    append_observations(lake, facts(spark, fact("nightly", stamp=15)))
    pulls_df = pulls(spark, pull(1, stamp=10), pull(2, stamp=20))
    ingest = partial(
        source.ingest_responses, lake, inbox, lambda: pulls_df, feed=DEFAULT_NAMES
    )
    deliver(
        API_RESPONSES,
        response(1, 1, body(1, MISSING), 2),
        response(2, 1, body(1, 4, station="replaced"), 2),
    )
    ingest().awaitTermination()
    require_no_drift(lake)

    deliver(API_RESPONSES, response(1, 1, body(1, 7)), response(2, 1, body(1, 8)))
    ingest().awaitTermination()
    assert merge_station_stats(lake).is_empty
    assert_rows_equal(
        lake.read("observations").select("value"), [(MISSING,), (1,), (7,), (8,)]
    )
    assert_rows_equal(
        lake.read("station_stats"), [("N:1", 3, 1, 1 / 3), ("nightly", 1, 0, 0.0)]
    )


def test_registered_tables_show_no_drift_after_streaming_ingest(
    spark, lake, inbox, deliver
):
    names = LakeNames(schema="streamed")
    register_tables(lake, names)
    deliver(API_RESPONSES, response(1, 1, body(2, 7, MISSING)))
    source.ingest_responses(
        lake, inbox, lambda: pulls(spark, pull(1)), feed=names
    ).awaitTermination()
    assert_rows_equal(
        check_registered_tables(spark.newSession(), names), [(2, 1, 10, 0)]
    )
