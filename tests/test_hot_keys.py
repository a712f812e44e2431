"""Tests that skew-safe operators, which split large groups across tasks, match naive implementations."""

import statistics
from itertools import combinations, pairwise
from random import Random

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, shiftright

from rainledger.operators.correlation import pair_correlations
from rainledger.operators.graphs import connected_components
from rainledger.operators.hot_keys import (
    running_max,
    skew_safe_full_outer_join,
    smallest,
    total,
    with_running_aggregates,
)
from rainledger.operators.plausibility import compute_sigma_clipped_limits
from rainledger.operators.ranks import (
    median,
    percentile_rank,
    rank_distinct_values,
    value_at_rank,
)
from rainledger.operators.snapshots import compute_lineage
from rainledger.operators.spans import merge_intervals
from rainledger.schemas import LAKE_SNAPSHOTS
from tests.builders import DAY_MS, fact, facts, make_df, epoch_ms_to_datetime
from tests.support import assert_rows_equal


@pytest.mark.parametrize(
    ("null_matches", "null_rows"),
    [(True, [(None, 4, 30)]), (False, [(None, 4, None), (None, None, 30)])],
)
def test_full_outer_join_keeps_unmatched_rows_from_both_sides(
    spark, null_matches, null_rows
):
    left_df = make_df(
        spark, "key string, left long", [("both", 1), ("both", 2), ("", 3), (None, 4)]
    )
    right_df = make_df(
        spark, "key string, right long", [("both", 10), ("table", 20), (None, 30)]
    )
    non_null_key_rows = [
        ("both", 1, 10),
        ("both", 2, 10),
        ("", 3, None),
        ("table", None, 20),
    ]
    assert_rows_equal(
        skew_safe_full_outer_join(left_df, right_df, ["key"], null_matches),
        non_null_key_rows + null_rows,
    )


def test_running_aggregates_carry_across_blocks(spark):
    rng = Random(0)
    rows = [
        (rng.choice("aaab"), rng.randint(-60, 60), rng.choice([None, None, -2, 1, 7]))
        for _ in range(150)
    ]

    def compute_expected(key, position):
        preceding = [
            value
            for row_key, row_position, value in rows
            if row_key == key and row_position <= position and value is not None
        ]
        following = [
            value
            for row_key, row_position, value in rows
            if row_key == key and row_position >= position and value is not None
        ]
        return (
            sum(preceding) if preceding else None,
            max(preceding, default=None),
            min(following, default=None),
        )

    value_col = col("value")
    actual_df = with_running_aggregates(
        make_df(spark, "key string, place long, value long", rows),
        ["key"],
        order="place",
        block=shiftright("place", 2),
        up_to={"sum": total(value_col), "max": running_max(value_col)},
        onward={"min": smallest(value_col)},
    )
    assert_rows_equal(actual_df, [(*row, *compute_expected(*row[:2])) for row in rows])


def test_percentiles_are_exact(spark):
    rng = Random(0)
    groups = {
        size: sorted(rng.randint(-9, 9) * 700_000 for _ in range(size))
        for size in (1, 2, 19, 20, 21, 400)
    }
    df = make_df(
        spark,
        "size long, value long",
        [(size, value) for size in groups for value in groups[size]],
    )
    ranked_df = rank_distinct_values(df, ["size"], "value")
    actual_df = ranked_df.groupBy("size").agg(
        median("value"), value_at_rank("value", percentile_rank(95))
    )

    def p95(values):
        return next(
            value
            for rank, value in enumerate(values, start=1)
            if 100 * rank >= 95 * len(values)
        )

    assert_rows_equal(
        actual_df,
        [
            (size, float(statistics.median(values)), p95(values))
            for size, values in groups.items()
        ],
    )


def test_incremental_interval_merge_matches_full_merge(spark):
    rng, max_gap = Random(0), 10
    starts = sorted(rng.randint(-1000, 1000) for _ in range(120))
    intervals = [
        ("key", start, start + rng.choice([0, 0, 3, 45]), 1) for start in starts
    ]
    expected = [intervals[0]]
    for interval in intervals[1:]:
        _, start, end, count = expected[-1]
        if interval[1] - end > max_gap:
            expected.append(interval)
        else:
            expected[-1] = ("key", start, max(end, interval[2]), count + 1)

    def merge(df):
        return merge_intervals(df, ["key"], max_gap, {"rows": F.sum})

    even_df, odd_df = (
        make_df(
            spark,
            "key string, start_ms long, end_ms long, rows long",
            intervals[offset::2],
        )
        for offset in (0, 1)
    )
    assert_rows_equal(merge(even_df.union(odd_df)), expected)
    assert_rows_equal(merge(merge(even_df).union(odd_df)), expected)


def test_connected_components_on_long_path_star_and_cycle(spark):
    path = Random(0).sample(range(300), 300)
    edges = [
        *pairwise(path),
        *[(1999, leaf) for leaf in range(1000, 1999)],
        (-1, -2),
        (-2, -3),
        (-3, -1),
        (-1, -2),
    ]
    components = {0: path, 1000: range(1000, 2000), -3: [-1, -2, -3]}
    actual_df = connected_components(
        make_df(spark, "left long, right long", [*edges, (5000, 5000)])
    )
    assert_rows_equal(
        actual_df, [(node, root) for root in components for node in components[root]]
    )


def test_lineage_follows_interleaved_branches_to_any_depth(spark):
    def make_snapshot(snapshot_id):
        parent_id = {0: None, 1: 999}.get(snapshot_id, snapshot_id - 2)
        return (
            snapshot_id,
            "t",
            parent_id,
            snapshot_id * 5000,
            epoch_ms_to_datetime(0),
            "replace" if snapshot_id % 4 == 0 else "append",
        )

    snapshots_df = make_df(spark, LAKE_SNAPSHOTS, map(make_snapshot, range(200)))
    expected = [
        (snapshot_id, 0, snapshot_id // 2, True, snapshot_id // 4 + 1)
        for snapshot_id in range(0, 200, 2)
    ]
    expected += [
        (snapshot_id, 1, snapshot_id // 2, False, 0) for snapshot_id in range(1, 200, 2)
    ]
    assert_rows_equal(compute_lineage(snapshots_df), expected)


def test_blockwise_correlation_returns_each_station_pair_once(spark):
    rng = Random(0)
    daily_totals = {"N:flat": dict.fromkeys(range(18), 3)}
    for i in range(14):
        daily_totals[f"N:{i}"] = {
            day: rng.randint(0, 99) for day in rng.sample(range(18), 14)
        }
    expected = []
    for station_a, station_b in combinations(sorted(daily_totals), 2):
        common_days = sorted(
            daily_totals[station_a].keys() & daily_totals[station_b].keys()
        )
        series = [
            [daily_totals[station][day] for day in common_days]
            for station in (station_a, station_b)
        ]
        if len(common_days) >= 10:
            expected.append(
                (
                    station_a,
                    station_b,
                    len(common_days),
                    None if station_b == "N:flat" else statistics.correlation(*series),
                )
            )
    rows = [
        fact(station, amount, date=day * DAY_MS)
        for station in daily_totals
        for day, amount in daily_totals[station].items()
    ]
    assert_rows_equal(pair_correlations(facts(spark, *rows), block_size=3), expected)


def test_sigma_clipping_iterates_and_keeps_boundary_values(spark):
    amounts = {
        "limit": [1] * 9 + [11],
        "beyond": [1] * 10 + [11],
        "twice": [1, 2] * 20 + [30, 9000],
        "one": [5],
    }
    rows = [
        fact(station, value, date=i)
        for station in amounts
        for i, value in enumerate(amounts[station])
    ]
    assert_rows_equal(
        compute_sigma_clipped_limits(facts(spark, *rows)),
        [
            ("limit", 0, 10, 0, 1, 11, 2.0),
            ("beyond", 1, 10, 1, 1, 1, 1.0),
            ("twice", 2, 40, 2, 1, 2, 1.5),
            ("one", 0, 1, 0, 5, 5, 5.0),
        ],
    )
