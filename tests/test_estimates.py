"""Tests that sketches stay within their error bounds and samples are unbiased and reproducible."""

from collections import Counter

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import desc, length

from rainledger.jobs.ingest import append_observations
from rainledger.jobs.summaries import summarize_new_runs
from rainledger.operators import sketches
from rainledger.operators.sampling import stratified_sample
from rainledger.plans import audit, rain
from rainledger.plans.shared_sql import HAS_KEY, NETWORK
from rainledger.sources.tables import read_table
from tests.builders import fact, facts
from tests.support import assert_rows_equal, connect_duckdb, to_normalized_rows


def test_distinct_counts_are_within_five_percent(spark, tables):
    exact_counts = connect_duckdb(tables).sql(
        f"""WITH counted AS (SELECT * FROM observations WHERE {HAS_KEY})
        SELECT run, count(*), count(DISTINCT station), count(DISTINCT (station, datatype, date))
        FROM (SELECT DISTINCT ingestion_timestamp_ms AS run FROM counted) JOIN counted ON ingestion_timestamp_ms <= run
        GROUP BY run ORDER BY run"""
    )
    for actual, expected in zip(
        sorted(to_normalized_rows(audit.approx_distinct_counts(spark, tables))),
        exact_counts.fetchall(),
        strict=True,
    ):
        assert actual[:2] == expected[:2]
        assert actual[2:] == pytest.approx(expected[2:], rel=0.05, abs=2)


def test_sketch_size_is_bounded_for_large_runs(spark):
    ingestion_ts_expr = "if(id < 50000, 1L, 2L) AS ingestion_timestamp_ms"
    observations_df = spark.range(550_000).selectExpr(
        "string(id) AS station", "'' AS datatype", "0L AS date", ingestion_ts_expr
    )
    sketches_df = sketches.run_sketches(observations_df)
    [(small_run_bytes,), (large_run_bytes,)] = to_normalized_rows(
        sketches_df.select(length("readings"))
    )
    assert small_run_bytes == large_run_bytes < 17 * 1024
    estimates = sorted(
        to_normalized_rows(
            sketches.estimate_distinct_growth(sketches_df).select("approx_readings")
        )
    )
    assert [estimate for (estimate,) in estimates] == pytest.approx(
        [50_000, 550_000], rel=0.05
    )


def test_new_runs_are_added_to_stored_sketches_without_earlier_rows(spark, empty_lake):
    summarize_new_runs(
        empty_lake, facts(spark, fact("a", stamp=-1), fact("b", stamp=-1))
    )
    for _ in range(2):
        sketches_df = summarize_new_runs(
            empty_lake, facts(spark, fact("a", stamp=5), fact("a", stamp=5, date=0))
        )
        assert_rows_equal(
            sketches.estimate_distinct_growth(sketches_df),
            [(-1, 2, 2, 2), (5, 4, 2, 3)],
        )


def test_late_runs_and_rows_are_summarized_without_scanning_unchanged_runs(
    spark, lake, monkeypatch
):
    append_observations(lake, facts(spark, fact("a", stamp=10), fact("b", stamp=30)))
    summarize_new_runs(lake)
    append_observations(lake, facts(spark, fact("c", stamp=20), fact("d", stamp=30)))
    scanned_paths, original_open = [], lake._open
    monkeypatch.setattr(
        lake,
        "_open",
        lambda reader, paths: scanned_paths.extend(paths)
        or original_open(reader, paths),
    )
    assert_rows_equal(
        sketches.estimate_distinct_growth(summarize_new_runs(lake)),
        [(10, 1, 1, 1), (20, 2, 2, 2), (30, 4, 4, 4)],
    )
    assert not [path for path in scanned_paths if path.endswith("=10")]


def assert_heavy_stations(actual: list[tuple], exact_counts: dict[tuple, int]) -> None:
    run_totals = Counter()
    for (ingestion_ts, _), count in exact_counts.items():
        run_totals[ingestion_ts] += count
    assert {
        key for key, count in exact_counts.items() if count > 0.02 * run_totals[key[0]]
    } <= {row[:2] for row in actual}
    for ingestion_ts, station, total, estimate in actual:
        assert total == run_totals[ingestion_ts]
        assert (
            exact_counts[ingestion_ts, station]
            >= 0.01 * total
            >= abs(estimate - exact_counts[ingestion_ts, station])
        )


def test_finds_all_heavy_hitter_stations(spark, tables):
    counts = connect_duckdb(tables).sql(
        "SELECT ingestion_timestamp_ms, station, count(*) FROM observations GROUP BY ALL"
    )
    exact_counts = {row[:2]: row[2] for row in counts.fetchall() if None not in row}
    assert_heavy_stations(
        to_normalized_rows(audit.approx_heavy_stations(spark, tables)), exact_counts
    )


def test_finds_heavy_hitters_when_stations_far_outnumber_counters(spark):
    station_expr = "CASE WHEN id % 49 = 0 THEN 'just heavy' WHEN id % 101 = 0 THEN 'just light' ELSE string(id) END"
    run_df = spark.range(300_000).selectExpr(
        "1L AS ingestion_timestamp_ms", f"{station_expr} AS station"
    )
    assert_heavy_stations(
        to_normalized_rows(sketches.find_heavy_hitter_stations(run_df)),
        Counter(to_normalized_rows(run_df)),
    )


def test_quantile_rank_error_is_within_half_a_percent(spark, tables):
    rain_amounts = connect_duckdb(tables).sql(
        f"""SELECT {NETWORK}, list(value) FROM observations
        WHERE station IS NOT NULL AND datatype = 'RAIN' AND value BETWEEN 1 AND 99998 GROUP BY ALL"""
    )
    amounts_by_network = dict(rain_amounts.fetchall())
    for network, row_count, max_amount, *quantiles in to_normalized_rows(
        rain.approx_rain_quantiles(spark, tables)
    ):
        values = amounts_by_network.pop(network)
        assert (row_count, max_amount) == (len(values), max(values))
        for probability, quantile in zip((0.5, 0.9, 0.99), quantiles, strict=True):
            assert quantile in values
            assert (
                sum(value < quantile for value in values) / row_count
                <= probability + 0.005
            )
            assert (
                sum(value <= quantile for value in values) / row_count
                >= probability - 0.005
            )
    assert not amounts_by_network


def test_sample_has_up_to_five_source_rows_per_stratum_and_weights_sum_to_stratum_size(
    spark, tables
):
    columns = "station, value IS NOT DISTINCT FROM 99999, datatype, date, value, ingestion_timestamp_ms"
    population = (
        connect_duckdb(tables).sql(f"SELECT {columns} FROM observations").fetchall()
    )
    sample_df = audit.station_review_sample(spark, tables)
    assert Counter(to_normalized_rows(sample_df.drop("weight"))) <= Counter(population)
    assert_rows_equal(
        sample_df.groupBy("station", "is_missing").agg(F.count("*"), F.sum("weight")),
        [
            (*stratum, min(size, 5), float(size))
            for stratum, size in Counter(row[:2] for row in population).items()
        ],
    )


def test_sample_depends_on_seed_but_not_row_order(spark, tables):
    observations_df = read_table(spark, tables, "observations")
    sample_rows = to_normalized_rows(stratified_sample(observations_df))
    assert_rows_equal(
        stratified_sample(
            observations_df.repartition(5).sortWithinPartitions(desc("date"))
        ),
        sample_rows,
    )
    assert set(to_normalized_rows(stratified_sample(observations_df, seed=1))) != set(
        sample_rows
    )


def test_sampling_is_uniform_with_duplicate_rows(spark):
    values = [0] * 10 + [1] * 3 + list(range(2, 9))
    observations_df = facts(
        spark,
        *[fact(str(station), value) for station in range(3000) for value in values],
    )
    sampled_counts = Counter(
        value
        for (value,) in to_normalized_rows(
            stratified_sample(observations_df).select("value")
        )
    )
    expected_counts = {
        value: 3000 * 5 * count / len(values)
        for value, count in Counter(values).items()
    }
    assert dict(sampled_counts) == pytest.approx(expected_counts, abs=150)
