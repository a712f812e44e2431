"""Tests for atomic, exactly-once ingestion of pulls and landed records, and for quarantining invalid data."""

from datetime import date

import pytest

from rainledger.errors import RecoveryDrillError, EmptyBatchError
from rainledger.jobs.drills import stopping_after_write
from rainledger.jobs.ingest import (
    IngestReport,
    append_observations,
    append_records,
    ingest_pulls,
    log_outcomes,
    refetch_open_days,
    split_by_run,
)
from rainledger.jobs.landing import quarantine_records, unnest_page_files
from rainledger.jobs.nightly import run_nightly
from rainledger.jobs.setup import LakeNames, import_tables
from rainledger.operators.station_stats import drift
from rainledger.schemas import REFETCH_RESPONSES, INGESTION_TS_COL
from rainledger.sources.lake import Lake
from rainledger.sources.page_files import save_page_files
from tests.builders import (
    DAY_MS,
    JANUARY_1_MS,
    MISSING,
    body,
    fact,
    facts,
    make_df,
    landed,
    pull,
    pulls,
    raw_records,
    response,
    responses,
)
from tests.support import assert_rows_equal, to_normalized_rows

INGESTED = [(1, 10), (MISSING, 10), (5, 20)]


@pytest.fixture
def source(spark):
    """Return three pulls and their responses: one has an invalid value, one fails on page two, one is from a later run."""
    responses_df = responses(
        spark,
        response(1, 1, body(3, 1, "T")),
        response(1, 3, body(3, MISSING)),
        response(1, 5, body(3, 8)),
        response(2, 1, body(4, 3, 4)),
        response(2, 3, None, status=503),
        response(3, 1, body(1, 5)),
    )
    return pulls(spark, pull(1), pull(2), pull(3, stamp=20)), responses_df


def values(lake, table="observations"):
    return lake.read(table).select("value", INGESTION_TS_COL)


def test_ingest_reports_failed_pulls_and_rejected_records(lake, source):
    assert ingest_pulls(lake, *source) == IngestReport(
        pulls=3, failed_pulls=1, appended_rows=3, rejected_records=1
    )
    assert_rows_equal(
        lake.read("observations"),
        [fact("N:1", *row, attributes=("", "", "A")) for row in INGESTED],
    )
    assert_rows_equal(
        lake.read("api_pulls").select("outcome"),
        [("complete",), ("request_failed",), ("complete",)],
    )
    assert_rows_equal(
        lake.read("rejected_records").select(
            "pull_id", "page_offset", "position", "value"
        ),
        [(1, 1, 2, "T")],
    )


@pytest.mark.parametrize("table", ["api_pulls", "observations", "rejected_records"])
def test_interrupted_ingest_resumes_without_data_loss_or_duplicates(
    spark, lake, source, table
):
    with stopping_after_write(lake, table, writes=2) as failing_lake:
        ingest_pulls(failing_lake, *source, steps=2)
    restarted_lake = Lake(spark, lake.root)
    assert_rows_equal(values(restarted_lake), INGESTED[:2])
    assert_rows_equal(restarted_lake.read("api_pulls").select("pull_id"), [(1,), (2,)])

    assert ingest_pulls(restarted_lake, *source) == IngestReport(
        pulls=1, appended_rows=1
    )
    final_version = restarted_lake.latest()
    assert ingest_pulls(restarted_lake, *source) == IngestReport()
    assert restarted_lake.latest() == final_version
    assert_rows_equal(values(restarted_lake), INGESTED)


def test_split_by_run_keeps_runs_intact_and_ordered(spark):
    timestamps = [-3, 5, 5, 5, 5, 5, 5, 8, 9]
    batches = split_by_run(
        pulls(spark, *[pull(pull_id, ts) for pull_id, ts in enumerate(timestamps)]), 4
    )
    assert [
        sorted(ts for (ts,) in to_normalized_rows(batch_df.select(INGESTION_TS_COL)))
        for batch_df in batches
    ] == [timestamps[:7], timestamps[7:]]


def test_nightly_run_produces_stats_consistent_with_observations(empty_lake, source):
    names = LakeNames(
        observations="readings",
        station_stats="counts",
        job_state="marks",
        job="counter",
    )
    report = run_nightly(empty_lake, *source, names)
    assert (report.ingested.appended_rows, report.merged.up_to) == (3, 20)
    assert run_nightly(empty_lake, *source, names).merged.is_empty
    assert_rows_equal(values(empty_lake, "readings"), INGESTED)
    assert_rows_equal(empty_lake.read("counts"), [("N:1", 3, 1, 1 / 3)])
    assert_rows_equal(empty_lake.read("marks"), [("counter", 20)])
    assert drift(empty_lake.read("readings"), empty_lake.read("counts")).isEmpty()


def test_empty_run_fails_before_merge(spark, lake, source):
    import_tables(lake, observations=facts(spark, fact()))
    version_before = lake.latest()
    with pytest.raises(EmptyBatchError):
        run_nightly(lake, pulls(spark, pull(2)), source[1])
    assert lake.latest() == version_before


def test_empty_run_fails_even_if_earlier_run_has_rows(spark, lake, source):
    ingest_pulls(lake, pulls(spark, pull(1)), source[1])
    with pytest.raises(EmptyBatchError):
        ingest_pulls(lake, pulls(spark, pull(1), pull(2, stamp=20)), source[1])
    assert ingest_pulls(
        lake, pulls(spark, pull(1), pull(2)), source[1]
    ) == IngestReport(pulls=1, failed_pulls=1)


def test_recovery_drill_fails_if_job_is_never_interrupted(spark, lake):
    with pytest.raises(RecoveryDrillError), stopping_after_write(
        lake, "observations", writes=2
    ) as failing_lake:
        append_observations(failing_lake, facts(spark, fact()))


def test_second_refetch_requests_only_incomplete_days(spark, lake):
    jan_1, jan_2, jan_3, jan_4 = (date(2010, 1, day) for day in (1, 2, 3, 4))
    log_outcomes(lake, pulls(spark, pull(1, start=jan_1, end=jan_4)), responses(spark))
    bodies_by_day = {jan_1: body(2, 7, "T"), jan_2: body(0), jan_3: body(1001, 8)}
    responses_df = make_df(
        spark,
        REFETCH_RESPONSES,
        [("N", day, *response(0, 1, text)[1:]) for day, text in bodies_by_day.items()],
    )

    report, ranges_df = refetch_open_days(lake, responses_df, stamp_ms=20)
    assert report == IngestReport(
        pulls=4, failed_pulls=2, appended_rows=1, rejected_records=1
    )
    assert_rows_equal(
        ranges_df, [("N", jan_1, jan_2, False, 1), ("N", jan_3, jan_4, True, 0)]
    )
    assert_rows_equal(
        refetch_open_days(lake, responses_df, stamp_ms=30)[1],
        [("N", jan_3, jan_4, True, 0)],
    )
    assert_rows_equal(
        lake.read("planned_pulls").select("start_date"), [(jan_3,), (jan_4,)]
    )
    assert_rows_equal(values(lake), [(7, 20)])


def test_append_preserves_duplicates_and_existing_files(spark, lake):
    append_observations(lake, facts(spark, fact()))
    existing_files = set(lake.read("observations").inputFiles())
    append_records(
        lake,
        raw_records(
            spark, landed(1, batch=10), landed(2, batch=10), landed(3, "2.0", batch=20)
        ),
    )
    assert_rows_equal(values(lake), [(1, 10), (1, 10), (1, 10), (2, 20)])
    assert existing_files < set(lake.read("observations").inputFiles())


def test_empty_append_is_rejected(spark, lake):
    version_before = lake.latest()
    with pytest.raises(EmptyBatchError):
        append_observations(lake, facts(spark))
    for empty_or_invalid_df in (raw_records(spark), raw_records(spark, landed(1, "T"))):
        with pytest.raises(EmptyBatchError):
            append_records(lake, empty_or_invalid_df)
    assert lake.latest() == version_before


def test_only_batches_without_valid_records_are_rejected(spark, lake):
    invalid_rows = [landed(1, "T", batch=10), landed(2, "0.5", batch=20)]
    report = append_records(
        lake, raw_records(spark, *invalid_rows, landed(3, "7", batch=20))
    )
    assert report.refused_batches == [10]
    assert_rows_equal(values(lake), [(7, 20)])
    assert_rows_equal(lake.read("rejected_landed_records"), invalid_rows)


def test_every_landed_record_is_either_valid_or_quarantined(spark, tmp_path):
    malformed_row = landed(3, "1.5", station=" ", datatype=None, date="junk")
    future_dated_row = landed(4, batch=JANUARY_1_MS - 1)
    records_df = raw_records(
        spark,
        landed(1, "99999"),
        landed(2, "-1.0", batch=JANUARY_1_MS, station="\t"),
        malformed_row,
        future_dated_row,
    )
    quarantine_records(records_df, f"{tmp_path}/sound", f"{tmp_path}/faulty")
    valid_df = spark.read.parquet(f"{tmp_path}/sound")
    quarantined_df = spark.read.parquet(f"{tmp_path}/faulty")
    assert_rows_equal(
        valid_df.select("record_id", "value", INGESTION_TS_COL),
        [(1, MISSING, JANUARY_1_MS + DAY_MS), (2, -1, JANUARY_1_MS)],
    )
    assert_rows_equal(
        quarantined_df.select(*records_df.columns, "faults.reason"),
        [
            (*malformed_row, ("no_station", "no_datatype", "bad_date", "bad_value")),
            (*future_dated_row, ("future_date",)),
        ],
    )


def test_malformed_page_file_is_quarantined_in_full(spark, tmp_path):
    # Synthetic example of a truncated response body.
    truncated_body = body(2, 1, 2)[:-5] + "\n"
    responses_df = responses(
        spark,
        response(1, 1, body(1, 7)),
        response(1, 1, truncated_body, attempt=2),
        response(2, 1, "{}", status=500),
    )
    save_page_files(responses_df.union(responses_df), f"{tmp_path}/pages")
    records_df = unnest_page_files(spark, f"{tmp_path}/pages", f"{tmp_path}/malformed")
    assert_rows_equal(records_df.select("pull_id", "attempt", "value"), [(1, 1, 7)])
    assert_rows_equal(
        spark.read.json(f"{tmp_path}/malformed").select("attempt", "body"),
        [(2, truncated_body)],
    )
