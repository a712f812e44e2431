"""Tests for the built-in queries on small datasets with hand-computed expected results."""

from datetime import date, datetime

import pytest

from rainledger.operators import versions
from rainledger.plans import all_queries
from rainledger.plans.context import AS_OF_MS
from tests.awkward import write_tables
from tests.builders import (
    DAY_MS,
    JANUARY_1_MS,
    MISSING,
    body,
    fact,
    facts,
    epoch_ms_to_datetime,
    pull,
    response,
)
from tests.support import assert_rows_equal, to_normalized_rows

MB = 2**20
OLD = epoch_ms_to_datetime(AS_OF_MS - 10 * DAY_MS + 1)
WEEK_AGO = epoch_ms_to_datetime(AS_OF_MS - 7 * DAY_MS)

FACTS = [
    fact("a", 5, 10, 0, attributes=["x", None]),
    fact("a", 5, 10, 0, attributes=["x", None]),
    fact("a", MISSING, 20, 0),
    fact("b", None, 20, -1),
    fact(None, 2, 20, 1500),
    fact("c", 2, None, None),
]
# Snapshot ID, table, parent ID, sequence number, timestamp and operation.
SNAPSHOTS = [
    (7, "t", None, 1, OLD, "append"),
    (3, "t", 7, 2, WEEK_AGO, "append"),
    (5, "t", 3, 3, OLD, "replace"),
    (9, "idle", None, 1, OLD, "append"),
]
# Path, table, partition, size in bytes, record count, and the versions that added and removed the file.
FILES = [
    ("s3://b/replaced", "t", 1, 100, 10, 1, 3),
    ("s3://b/whole", "t", 1, 50, 5, 2, None),
    ("s3://b/whole", "t", 1, 50, 5, 2, None),
    ("s3://b/cut", "t", 1, 60, 8, 3, None),
    ("s3://b/lost", "t", 2, 15, 2, 3, None),
]
OBJECTS = [
    ("s3a://b/replaced", "t", 100, OLD),
    ("s3n://b/whole", "t", 50, WEEK_AGO),
    ("s3://b/cut", "t", 41, OLD),
    ("s3://b/stray", "t", 3, WEEK_AGO),
    ("s3://staging/copy", None, 7, OLD),
]


@pytest.fixture
def run(spark, tmp_path):
    """Return a function that runs a named query on the sample rows above, with optional per-table overrides."""

    def run_query(name, **overrides):
        defaults = {
            "observations": FACTS,
            "lake_snapshots": SNAPSHOTS,
            "lake_files": FILES,
            "lake_objects": OBJECTS,
        }
        write_tables(tmp_path, **(defaults | overrides))
        return all_queries()[name](spark, str(tmp_path))

    return run_query


def test_ingestion_overview(run):
    date_range = datetime(1969, 12, 31, 23, 59, 59, 999_000), datetime(
        1970, 1, 1, 0, 0, 1, 500_000
    )
    ingestion_range = datetime(1970, 1, 1, 0, 0, 0, 10_000), datetime(
        1970, 1, 1, 0, 0, 0, 20_000
    )
    assert_rows_equal(run("ingestion_overview"), [(6, *date_range, *ingestion_range)])


def test_latest_ingested_rows_sorts_null_timestamps_last(run):
    assert to_normalized_rows(
        run("latest_ingested_rows").select("station", "attributes", "value")
    ) == [
        ("a", None, MISSING),
        ("b", None, None),
        (None, None, 2),
        ("a", "x|", 5),
        ("a", "x|", 5),
        ("c", None, 2),
    ]


def test_latest_ingested_rows_truncates_run_at_twenty_row_limit(run):
    rows = [
        fact(value=value, stamp=ingestion_ms)
        for ingestion_ms in (None, 10, 20, 30)
        for value in range(15)
    ]
    assert to_normalized_rows(
        run("latest_ingested_rows", observations=rows).select("value")
    ) == [*zip([*range(15), *range(5)])]


def test_observation_profile(run):
    assert_rows_equal(
        run("observation_profile"),
        [
            ("station", 6, 1, 3, 3, None, None),
            ("datatype", 6, 0, 1, 6, None, None),
            ("date", 6, 1, 3, 3, -1, 1500),
            ("attributes", 6, 4, 1, 2, None, None),
            ("value", 6, 1, 3, 2, 2, MISSING),
            ("ingestion_timestamp_ms", 6, 1, 2, 3, 10, 20),
        ],
    )


def test_ingestion_run_summary(run):
    assert_rows_equal(
        run("ingestion_run_summary"),
        [(10, 2, 0, 1, 0, 0, 0, 1, 1), (20, 3, 1, 2, -1, 1500, 1, 1, 1)],
    )


def test_consumer_backlog(run):
    state_rows = [("new", None), ("behind", 5), ("behind", 10), ("done", 25), (None, 0)]
    assert_rows_equal(
        run("consumer_backlog", job_state=state_rows),
        [
            ("new", 0, 5, 2, 2, 10, 20),
            ("behind", 10, 3, 1, 2, 20, 20),
            ("done", 25, 0, 0, 0, None, 25),
        ],
    )


def test_rolling_missing_share(run):
    values = [(0, MISSING), (0, 1), (6, 1), (7, MISSING), (21, 1)]
    rows = [fact("a", value, date=JANUARY_1_MS + day * DAY_MS) for day, value in values]
    assert_rows_equal(
        run("rolling_missing_share", observations=rows),
        [
            ("a", date(2010, 1, 1), 2, 1, 1 / 2, None),
            ("a", date(2010, 1, 7), 3, 1, 1 / 3, None),
            ("a", date(2010, 1, 8), 2, 1, 1 / 2, 1 / 2),
            ("a", date(2010, 1, 22), 1, 0, 0.0, None),
        ],
    )


def test_get_latest_values_picks_latest_timestamp_then_largest_value(spark):
    min_long, max_long = -(2**63), 2**63 - 1
    history_by_station = {
        "later": [(max_long, -9 * 10**12), (min_long, 9 * 10**12)],
        "larger": [(None, 5), (min_long, 5)],
        "withdrawn": [(max_long, -6), (None, -5)],
        "stamped": [(max_long, None), (0, -9 * 10**12)],
        "unstamped": [(max_long, None), (1, None)],
    }
    df = facts(
        spark,
        *[
            fact(station, *version)
            for station, history in history_by_station.items()
            for version in history
        ],
    )
    assert_rows_equal(
        versions.get_latest_values(df).select("station", "value"),
        [
            ("later", min_long),
            ("larger", min_long),
            ("withdrawn", None),
            ("stamped", 0),
            ("unstamped", max_long),
        ],
    )


def test_compaction_plan(run):
    extra_files = [(f"s3://c/{i}", "u", None, 99 * MB, 1, 1, None) for i in range(6)]
    extra_files.append(("s3://c/large", "u", None, 100 * MB, 1, 1, None))
    assert_rows_equal(
        run("compaction_plan", lake_files=FILES + extra_files),
        [("t", 1, 2, 110, 13, 1), ("u", None, 6, 594 * MB, 6, 2)],
    )


def test_expired_snapshots(run):
    assert_rows_equal(run("expired_snapshots"), [(7, "t", 1, 9, 5)])


def test_damaged_data_files(run):
    assert_rows_equal(
        run("damaged_data_files"),
        [
            ("s3://b/cut", "t", "wrong_size", 60, 41, 8),
            ("s3://b/lost", "t", "absent", 15, None, 2),
        ],
    )


def test_storage_usage(run):
    assert_rows_equal(
        run("storage_usage"),
        [
            ("t", "live", 2, 91, 41),
            ("t", "history", 1, 100, 100),
            ("t", "unreferenced", 1, 3, 0),
            (None, "staged", 1, 7, 7),
        ],
    )


def test_snapshot_sizes(run):
    assert_rows_equal(
        run("snapshot_sizes"),
        [
            (7, "t", 1, 1, 10, 100, 1, 0),
            (3, "t", 2, 2, 15, 150, 1, 0),
            (5, "t", 3, 3, 15, 125, 2, 1),
            (9, "idle", 1, 0, 0, 0, 0, 0),
        ],
    )


def test_table_write_amplification(run):
    assert_rows_equal(run("table_write_amplification"), [("t", 150, 75, 1.5)])


def test_pulls_behind_mark(run):
    pull_rows = [
        pull(1, stamp=7),
        pull(2, stamp=10),
        pull(3, stamp=11),
        pull(4, stamp=7),
        pull(5, stamp=7),
    ]
    payloads = {
        1: body(2, 1, 2),
        2: body(1, 1),
        3: body(1, 1),
        4: body(0),
        5: body(3, 1, 2),
    }
    response_rows = [
        response(pull_id, 1, payload) for pull_id, payload in payloads.items()
    ]
    df = run(
        "pulls_behind_mark",
        api_pulls=pull_rows,
        api_responses=response_rows,
        job_state=[("station_missing_stats", 10)],
    )
    assert_rows_equal(df, [(1, "N", 7, 3, 2), (2, "N", 10, 0, 1)])


def test_daily_request_latency(run):
    response_rows = [
        response(1, offset, None, elapsed=elapsed)
        for offset, elapsed in enumerate([40, 10, 30, 20])
    ]
    response_rows += [
        response_rows[1],
        response(2, 1, None, status=None, elapsed=30_000),
    ]
    response_rows.append(response(3, 1, None, status=None, at=JANUARY_1_MS - 1))
    assert_rows_equal(
        run("daily_request_latency", api_responses=response_rows),
        [(date(2010, 1, 1), 5, 1, 20, 40), (date(2009, 12, 31), 1, 1, None, None)],
    )
