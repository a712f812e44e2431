"""Boundary-value tests for the rainfall analyses."""

from datetime import date

from rainledger.operators import plausibility, rain
from tests.builders import (
    DAY_MS,
    HOUR_MS,
    JANUARY_1_MS,
    MINUTE_MS,
    MISSING,
    fact,
    facts,
)
from tests.support import assert_rows_equal

QUARTER_HOUR_MS = 15 * MINUTE_MS
NEW_YEAR = date(2010, 1, 1)


def make_time_series_rows(
    value_by_offset: dict[int, int | None], **fields
) -> list[tuple]:
    """Build one row per entry, where each key is a millisecond offset from the start of 2010."""
    return [
        fact(value=value, date=JANUARY_1_MS + offset_ms, **fields)
        for offset_ms, value in value_by_offset.items()
    ]


def test_daily_totals_use_only_current_valid_amounts(spark):
    initial_rows = make_time_series_rows(
        {-1: MISSING, 0: 50, 1: 2, 2: MISSING, 3: -1, 4: None, 5: 100_000}
    )
    correction_rows = make_time_series_rows({0: 5}, stamp=20)
    assert_rows_equal(
        rain.compute_daily_totals(
            facts(spark, *initial_rows, *initial_rows, *correction_rows)
        ),
        [
            ("N:1", date(2009, 12, 31), None, None, 0, 1, 0),
            ("N:1", NEW_YEAR, 7, 5, 2, 1, 3),
        ],
    )


def test_storm_spans_six_hour_dry_gap_and_counts_only_missing_readings_within_it(spark):
    rows = make_time_series_rows(
        {
            0: MISSING,
            HOUR_MS: 4,
            3 * HOUR_MS: MISSING,
            7 * HOUR_MS: 4,
            8 * HOUR_MS: MISSING,
            9 * HOUR_MS: 0,
        }
    )
    next_storm_ms = JANUARY_1_MS + 13 * HOUR_MS + 1
    assert_rows_equal(
        rain.storms(facts(spark, *rows, fact(value=9, date=next_storm_ms))),
        [
            (
                "N:1",
                JANUARY_1_MS + HOUR_MS,
                JANUARY_1_MS + 7 * HOUR_MS,
                2,
                8,
                4,
                JANUARY_1_MS + HOUR_MS,
                1,
            ),
            ("N:1", next_storm_ms, next_storm_ms, 1, 9, 9, next_storm_ms, 0),
        ],
    )


def test_wettest_hour_window_crosses_month_boundary_and_excludes_lower_bound(spark):
    rows = make_time_series_rows({-HOUR_MS: 100, -HOUR_MS + 1: 3, 0: 4, 5 * HOUR_MS: 7})
    assert_rows_equal(
        rain.wettest_hours(facts(spark, *rows)),
        [
            ("N:1", date(2009, 12, 1), JANUARY_1_MS - HOUR_MS + 1, 103, 2),
            ("N:1", NEW_YEAR, JANUARY_1_MS, 7, 2),
        ],
    )


def test_outlier_exceeds_five_times_median_of_at_least_three_gauges(spark):
    totals_by_network = {"A": [1, 1, 1, 3, 10, 11], "two": [1, 900], "dry": [0, 0, 9]}
    rows = [
        fact(f"{network}:{index}", total)
        for network in totals_by_network
        for index, total in enumerate(totals_by_network[network])
    ]
    assert_rows_equal(
        plausibility.find_network_outliers(facts(spark, *rows)),
        [("A:5", NEW_YEAR, "A", 11, 2.0, 6)],
    )


def test_gauge_is_stuck_after_six_consecutive_identical_positive_readings(spark):
    amounts = [3] * 6 + [4] + [3] * 5 + [0] * 6 + [MISSING] * 6
    rows = make_time_series_rows(
        {slot * QUARTER_HOUR_MS: amount for slot, amount in enumerate(amounts)}
    )
    stuck_runs_df = plausibility.find_stuck_gauge_runs(facts(spark, *rows, *rows))
    assert_rows_equal(
        stuck_runs_df, [("N:1", 3, JANUARY_1_MS, JANUARY_1_MS + 5 * QUARTER_HOUR_MS, 6)]
    )


def test_flags_level_rise_exceeding_rainfall_but_not_emptied_gauge(spark):
    level_rows = make_time_series_rows(
        {0: 100, DAY_MS: 160, 2 * DAY_MS: 260, 3 * DAY_MS: 0, 5 * DAY_MS: 500},
        datatype="LEVEL",
    )
    amount_rows = make_time_series_rows(
        {HOUR_MS: 20, DAY_MS: 10, DAY_MS + HOUR_MS: MISSING, 2 * DAY_MS: 90}
    ) + make_time_series_rows({HOUR_MS: 15}, datatype="SNOW")
    mismatches_df = plausibility.find_level_mismatches(
        facts(spark, *level_rows, *amount_rows)
    )
    assert_rows_equal(mismatches_df, [("N:1", date(2010, 1, 2), 100, 10, 1, 90)])
