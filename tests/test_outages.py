"""Boundary-value tests for the analyses of missing readings and reporting gaps."""

from datetime import date

from rainledger.functions.clock import Period
from rainledger.operators import audit, availability, outages, versions
from tests.builders import DAY_MS, MINUTE_MS, MISSING, fact, facts
from tests.support import assert_rows_equal


def make_daily_rows(*values: int | None, **fields) -> list[tuple]:
    """Build one row per value at daily intervals, starting at the Unix epoch."""
    return [
        fact(value=value, date=day * DAY_MS, **fields)
        for day, value in enumerate(values)
    ]


def test_streak_ends_at_any_non_missing_row_or_stays_open(spark):
    df = facts(
        spark,
        *make_daily_rows(MISSING, MISSING, None, MISSING, MISSING),
        fact(value=1, date=3 * DAY_MS, stamp=20)
    )
    assert_rows_equal(
        outages.streaks(df).drop("station", "datatype"),
        [(0, DAY_MS, 2, 2 * DAY_MS), (4 * DAY_MS, 4 * DAY_MS, 1, None)],
    )


def test_levels_are_interpolated_unless_gauge_was_emptied_or_gap_is_unbounded(spark):
    df = facts(
        spark,
        *make_daily_rows(
            MISSING, 10, MISSING, -5, None, 50, MISSING, 0, datatype="LEVEL"
        )
    )
    estimates_df = outages.interpolate_levels(df).select("date", "estimate")
    assert_rows_equal(estimates_df, [(0, None), (2 * DAY_MS, 20.0), (6 * DAY_MS, None)])


def test_reporting_gap_exceeds_two_days_and_may_extend_to_period_end(spark):
    df = facts(
        spark,
        *[
            fact(date=timestamp_ms)
            for timestamp_ms in (3 * DAY_MS, 5 * DAY_MS, 7 * DAY_MS + 1, 10 * DAY_MS)
        ]
    )
    assert_rows_equal(
        availability.find_reporting_gaps(
            df, Period(date(1970, 1, 1), date(1970, 1, 10))
        ),
        [
            ("N:1", 5 * DAY_MS, 7 * DAY_MS + 1, 2 * DAY_MS + 1),
            ("N:1", 7 * DAY_MS + 1, None, 3 * DAY_MS - 1),
        ],
    )


def test_stations_are_grouped_transitively_by_identical_outages_within_network(spark):
    missing_slots = {
        "N:b": [0, 1, 2],
        "N:c": [0, 1, 2, 7, 8, 9],
        "N:a": [7, 8, 9],
        "N:long": [0, 1, 2, 3],
        "M:a": [0, 1, 2],
    }
    rows = [
        fact(station, MISSING, date=slot * 15 * MINUTE_MS)
        for station in missing_slots
        for slot in missing_slots[station]
    ]
    assert_rows_equal(
        outages.group_stations_by_shared_outage(facts(spark, *rows)),
        [(station, "N:a", 3) for station in ("N:a", "N:b", "N:c")],
    )


def test_fill_rates_count_only_initially_missing_readings(spark):
    rows = (
        make_daily_rows(MISSING, MISSING, 4)
        + make_daily_rows(MISSING, None, MISSING, stamp=20)
        + make_daily_rows(7, stamp=40)
    )
    assert_rows_equal(
        versions.compute_fill_rates(facts(spark, *rows)), [("N", 2, 1, 0.5, 30.0)]
    )


def test_station_id_variants_map_to_most_frequent_spelling(spark):
    df = facts(spark, *map(fact, ["n:1", "n:1", "N:1", "N:1 ", "N:2", None]))
    assert_rows_equal(
        audit.find_station_id_variants(df),
        [("N:1", 1, "n:1", 2), ("N:1 ", 1, "n:1", 2)],
    )
