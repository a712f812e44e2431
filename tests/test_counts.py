"""Tests that stored stats match a full recompute after merges, interruptions, repairs and retractions."""

from datetime import date
from random import Random

import pytest
from pyspark.sql.functions import raise_error

from rainledger.functions.clock import Period
from rainledger.functions.readings import StatsConfig
from rainledger.jobs import counts
from rainledger.jobs.drills import stopping_after_write
from rainledger.jobs.ingest import append_observations, ingest_pulls, get_refetch_ranges
from rainledger.jobs.progress import advance_watermark, export_new_rows
from rainledger.jobs.setup import import_tables
from rainledger.jobs.summaries import summarize_new_runs
from rainledger.operators import station_stats
from rainledger.operators.marks import IncrementalRange
from rainledger.schemas import JOB_STATE, INGESTION_TS_COL, STATION_STATS
from rainledger.sources.lake import Lake
from tests.builders import (
    DAY_MS,
    JANUARY_1_MS,
    MISSING,
    body,
    fact,
    facts,
    make_df,
    pull,
    pulls,
    response,
    responses,
)
from tests.support import assert_rows_equal

JOB = "station_missing_stats"
NEW_YEAR = Period(date(2010, 1, 1), date(2010, 1, 1))
NULL_AS_STATION = StatsConfig(null_is_station=True)


def stats(spark, *rows):
    return make_df(spark, STATION_STATS, rows)


def test_incremental_merges_match_full_recompute(spark, lake):
    rng = Random(0)
    for ingestion_ts in (1, 5, 6):
        stations = rng.sample(["a", "A", "b", "", None], 4)
        run_rows = [
            fact(rng.choice(stations), rng.choice([1, MISSING, None]), ingestion_ts)
            for _ in range(40)
        ]
        append_observations(lake, facts(spark, *run_rows))
        counts.merge_station_stats(lake, counting=NULL_AS_STATION)
        assert_rows_equal(
            lake.read("station_stats"),
            station_stats.recompute(lake.read("observations")),
        )
        assert_rows_equal(lake.read("job_state"), [(JOB, ingestion_ts)])
    merged_version = lake.latest()
    assert counts.merge_station_stats(lake).is_empty
    assert lake.latest() == merged_version


def test_merge_without_observations_stores_zero_watermark(lake):
    assert counts.merge_station_stats(lake) == IncrementalRange(0, 0)
    assert_rows_equal(lake.read("job_state"), [(JOB, 0)])


def test_merge_interrupted_before_watermark_update_does_not_double_count(spark, lake):
    append_observations(lake, facts(spark, fact(), fact(value=MISSING)))
    with stopping_after_write(lake, "station_stats") as failing_lake:
        counts.merge_station_stats(failing_lake)
    restarted_lake = Lake(spark, lake.root)
    assert "station_stats" in {
        table for _, table, _, _ in restarted_lake.unused_files()
    }
    assert (
        restarted_lake.read("station_stats").count()
        == restarted_lake.read("job_state").count()
        == 0
    )
    counts.merge_station_stats(restarted_lake)
    assert_rows_equal(restarted_lake.read("station_stats"), [("N:1", 2, 1, 0.5)])


def test_rows_appended_during_merge_are_deferred_to_next_merge(
    spark, lake, monkeypatch
):
    append_observations(lake, facts(spark, fact(stamp=10)))
    original_deltas = station_stats.deltas

    def deltas_with_concurrent_append(*args):
        append_observations(Lake(spark, lake.root), facts(spark, fact(stamp=20)))
        return original_deltas(*args)

    with monkeypatch.context() as patch:
        patch.setattr(station_stats, "deltas", deltas_with_concurrent_append)
        assert counts.merge_station_stats(lake) == IncrementalRange(0, 10)
    assert_rows_equal(lake.read("station_stats"), [("N:1", 1, 0, 0.0)])
    assert counts.merge_station_stats(lake) == IncrementalRange(10, 20)
    assert_rows_equal(lake.read("station_stats"), [("N:1", 2, 0, 0.0)])


def test_upsert_increments_all_matching_rows_and_preserves_unmatched_rows(spark):
    stored_df = stats(
        spark,
        ("twice", 1, 1, 1.0),
        ("twice", 3, 0, 0.0),
        ("blank", None, 1, 0.5),
        ("idle", 4, 1, 0.9),
    )
    new_df = facts(
        spark,
        fact("twice"),
        fact("blank", MISSING),
        fact("new", MISSING),
        fact("new", None),
    )
    assert_rows_equal(
        station_stats.upsert(stored_df, station_stats.deltas(new_df)),
        [
            ("twice", 2, 1, 0.5),
            ("twice", 4, 0, 0.0),
            ("blank", None, 2, None),
            ("idle", 4, 1, 0.9),
            ("new", 2, 1, 0.5),
        ],
    )


@pytest.mark.parametrize(
    ("counting", "expected"),
    [
        (StatsConfig(), [(None, 3, 0, 0.0), (None, 1, 0, 0.0)]),
        (NULL_AS_STATION, [(None, 4, 0, 0.0)]),
        (StatsConfig(null_is_station=True, marker=-9, decimals=1), [(None, 4, 1, 0.3)]),
    ],
)
def test_upsert_respects_stats_config(spark, counting, expected):
    deltas_df = station_stats.deltas(facts(spark, fact(None, -9)), counting)
    assert_rows_equal(
        station_stats.upsert(stats(spark, (None, 3, 0, 0.0)), deltas_df, counting),
        expected,
    )


def test_drift_options(spark):
    observations_df = facts(spark, fact("near"), fact("off"), fact("unset"), fact(None))
    stored_df = stats(
        spark,
        ("near", 1, 0, 1e-9),
        ("off", 1, 0, 2e-9),
        ("unset", 1, 0, None),
        (None, 1, 0, 0.0),
    )

    def get_drifted_stations(**options):
        return [
            row.station
            for row in station_stats.drift(
                observations_df, stored_df, **options
            ).collect()
        ]

    assert get_drifted_stations() == [None, None, "off"]
    assert get_drifted_stations(limit=2) == [None, None]
    assert get_drifted_stations(counting=NULL_AS_STATION, flag_null_shares=True) == [
        "off",
        "unset",
    ]


def test_watermark_never_decreases_and_other_jobs_are_unchanged(spark, empty_lake):
    other_jobs = [("JOB", 1), (None, 2), ("paused", None)]
    import_tables(
        empty_lake,
        job_state=make_df(spark, JOB_STATE, [("job", 50), ("job", None), *other_jobs]),
    )
    advance_watermark(
        empty_lake, "job", observations=facts(spark, fact(stamp=20), fact(stamp=None))
    )
    assert_rows_equal(
        empty_lake.read("job_state"), [("job", 50), ("job", 50), *other_jobs]
    )


def test_repair_preserves_watermark_and_is_idempotent(spark, empty_lake):
    import_tables(
        empty_lake,
        observations=facts(
            spark, fact("right"), fact("twice"), fact("absent"), fact("right", stamp=11)
        ),
        station_stats=stats(
            spark,
            ("right", 1, 0, 0.0),
            *[("twice", 1, 0, 0.0)] * 2,
            ("ghost", 1, 0, 0.0),
        ),
        job_state=make_df(spark, JOB_STATE, [(JOB, 10)]),
    )
    corrections_df = counts.repair_station_stats(empty_lake).select("station", "action")
    assert_rows_equal(
        corrections_df,
        [("twice", "replace"), ("absent", "insert"), ("ghost", "delete")],
    )
    assert_rows_equal(
        empty_lake.read("station_stats"),
        [(station, 1, 0, 0.0) for station in ("right", "twice", "absent")],
    )
    assert_rows_equal(empty_lake.read("job_state"), [(JOB, 10)])
    assert counts.repair_station_stats(empty_lake).isEmpty()


def test_retraction_subtracts_only_merged_rows(spark, lake):
    retained_row = fact("stays", MISSING, JANUARY_1_MS - 1)
    retracted_period = Period(date(2010, 1, 1), date(2010, 1, 1))
    append_observations(
        lake,
        facts(
            spark,
            retained_row,
            fact("stays", 1, JANUARY_1_MS),
            fact("goes", 1, JANUARY_1_MS),
        ),
    )
    counts.merge_station_stats(lake)
    append_observations(lake, facts(spark, fact("stays", 1, JANUARY_1_MS + DAY_MS - 1)))
    counts.refresh_daily_stats(lake)
    summarize_new_runs(lake, lake.read("observations"))

    assert counts.retract_runs(lake, retracted_period).count() == 3
    assert_rows_equal(lake.read("observations"), [retained_row])
    assert_rows_equal(lake.read("station_stats"), [("stays", 1, 1, 1.0)])
    assert_rows_equal(
        lake.read("daily_stats").drop("day", "week"), [("stays", 1, 1, 1.0)]
    )
    assert_rows_equal(
        lake.read("run_sketches").select(INGESTION_TS_COL), [(JANUARY_1_MS - 1,)]
    )
    retracted_version = lake.latest()
    assert counts.retract_runs(lake, retracted_period).isEmpty()
    assert lake.latest() == retracted_version


@pytest.mark.parametrize("counting", [StatsConfig(), NULL_AS_STATION])
def test_retraction_reverts_merge_with_duplicate_rows_and_null_counts(
    spark, lake, counting
):
    stored_rows = [
        *[("twice", 3, 1, 1 / 3)] * 2,
        ("unknown", None, 1, None),
        (None, 4, 2, 0.5),
        (None, 2, 0, 0.0),
    ]
    import_tables(lake, station_stats=stats(spark, *stored_rows))
    stations = ["twice", "unknown", "new", None]
    append_observations(
        lake,
        facts(spark, *[fact(station, MISSING, JANUARY_1_MS) for station in stations]),
    )
    counts.merge_station_stats(lake, counting=counting)
    counts.retract_runs(lake, NEW_YEAR, counting=counting)
    assert_rows_equal(lake.read("station_stats"), stored_rows)


def test_retraction_subtracts_null_station_rows_once_across_multiple_merges(
    spark, lake
):
    for timestamps in (
        [JANUARY_1_MS - 1, JANUARY_1_MS],
        [JANUARY_1_MS + 1, JANUARY_1_MS + 2],
    ):
        append_observations(
            lake, facts(spark, *[fact(None, 1, ts) for ts in timestamps])
        )
        counts.merge_station_stats(lake)
    counts.retract_runs(lake, NEW_YEAR)
    assert_rows_equal(lake.read("station_stats"), [(None, 1, 0, 0.0)])


def test_retracted_run_dates_become_eligible_for_refetch(spark, lake):
    source = pulls(spark, pull(1, stamp=JANUARY_1_MS)), responses(
        spark, response(1, 1, body(1, 5))
    )
    ingest_pulls(lake, *source)
    counts.retract_runs(lake, NEW_YEAR)
    assert_rows_equal(
        get_refetch_ranges(lake), [("N", date(2010, 1, 1), date(2010, 1, 2), 2)]
    )
    assert (
        ingest_pulls(lake, *source).appended_rows == 1
        and get_refetch_ranges(lake).isEmpty()
    )


def test_late_row_rewrites_only_its_week_partition_of_daily_stats(spark, lake):
    append_observations(
        lake, facts(spark, fact(), fact(date=JANUARY_1_MS + 10 * DAY_MS))
    )
    counts.refresh_daily_stats(lake)
    version_before = lake.latest()
    append_observations(lake, facts(spark, fact(value=MISSING, stamp=20)))

    assert_rows_equal(
        counts.refresh_daily_stats(lake),
        [("N:1", date(2010, 1, 1), "update", 1, 2, 1, 0.5)],
    )
    assert lake.latest().number == version_before.number + 2
    assert (
        len(
            {*lake.latest().table("daily_stats").folders}
            & {*version_before.table("daily_stats").folders}
        )
        == 1
    )
    assert_rows_equal(
        lake.read("daily_stats").drop("week"),
        station_stats.compute_daily_counts(lake.read("observations")),
    )
    assert_rows_equal(lake.read("job_state"), [("station_daily_stats", 20)])


def test_incremental_export_writes_only_new_rows(spark, lake, tmp_path):
    for ingestion_ts in (10, 20):
        append_observations(
            lake, facts(spark, fact(stamp=ingestion_ts), fact(stamp=None))
        )
        assert_rows_equal(
            export_new_rows(lake, "report", f"{tmp_path}/out"),
            [fact(stamp=ingestion_ts)],
        )
    assert export_new_rows(lake, "report", f"{tmp_path}/out").isEmpty()
    assert_rows_equal(
        spark.read.parquet(f"{tmp_path}/out/*"), [fact(stamp=10), fact(stamp=20)]
    )


def test_failed_export_does_not_advance_watermark(spark, lake, tmp_path):
    append_observations(lake, facts(spark, fact()))
    unreadable_df = lake.read("observations").withColumn(
        "value", raise_error("disk fault").cast("long")
    )
    with pytest.raises(Exception, match="disk fault"):
        export_new_rows(lake, "report", f"{tmp_path}/out", observations=unreadable_df)
    assert lake.read("job_state").isEmpty()
