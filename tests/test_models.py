"""Each model beats a simple baseline on held-out rows, without data leakage."""

from datetime import date

import numpy as np
import pandas as pd
import pytest
from pyspark.sql.functions import col, when

from rainledger.functions.clock import midnight_ms
from rainledger.functions.readings import is_valid_amount
from rainledger.models.imputation import impute_rain, is_quarter_to
from rainledger.models.outage_risk import predict_outages
from rainledger.models.reliability import SHARE_COLUMNS, cluster_stations
from rainledger.plans import availability
from rainledger.plans.context import REPORT_PERIOD
from rainledger.plans.shared_sql import (
    CURRENT_ROWS_CTE,
    DAY,
    IN_REPORT_PERIOD,
    MISSING_COUNT,
)
from rainledger.sources.tables import read_table
from tests.builders import fact, facts
from tests.support import (
    assert_rows_equal,
    data_dir,
    connect_duckdb,
    to_normalized_rows,
)

MARCH_1 = date(2010, 3, 1)

MARCH_DAYS_SQL = f"""
SELECT *, coalesce(avg(had_missing::INT) OVER earlier, 0) AS baseline
FROM (
    SELECT station, {DAY} AS day, {MISSING_COUNT} > 0 AS had_missing
    FROM observations WHERE station IS NOT NULL AND {IN_REPORT_PERIOD} GROUP BY station, day
)
WINDOW earlier AS (PARTITION BY station ORDER BY day ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
QUALIFY day >= DATE '2010-03-01'
"""

RAIN_READINGS_SQL = f"""
WITH {CURRENT_ROWS_CTE}
SELECT station, date, nullif(value, 99999) AS actual,
    actual IS NOT NULL AND (date % 3600000 + 3600000) % 3600000 <> 2700000 AS known
FROM current_rows WHERE datatype = 'RAIN' AND value BETWEEN 0 AND 99999
"""


def area_under_roc(labels: pd.Series, scores: pd.Series) -> float:
    num_positives = labels.sum()
    return (scores.rank()[labels].mean() - (num_positives + 1) / 2) / (
        len(labels) - num_positives
    )


def within_cluster_sum_of_squares(points: pd.DataFrame, cluster_labels) -> float:
    return (
        ((points - points.groupby(cluster_labels).transform("mean")) ** 2).sum().sum()
    )


def test_predicts_probability_for_every_station_day_in_march(spark, tables):
    predictions_df = availability.predict_station_outages(spark, tables)
    assert_rows_equal(
        predictions_df.drop("probability"),
        [row[:3] for row in connect_duckdb(tables).sql(MARCH_DAYS_SQL).fetchall()],
    )
    assert all(
        0 <= probability <= 1
        for (probability,) in to_normalized_rows(predictions_df.select("probability"))
    )


@pytest.mark.parametrize("scale", ["sf0.01", "sf0.1"])
def test_outage_risk_is_calibrated_and_beats_historical_rate_on_auc(spark, scale):
    station_days_pdf = (
        connect_duckdb(data_dir(scale)).sql(MARCH_DAYS_SQL).to_arrow_table().to_pandas()
    )
    predictions_pdf = (
        availability.predict_station_outages(spark, data_dir(scale))
        .toArrow()
        .to_pandas()
    )
    baseline_auc = area_under_roc(
        station_days_pdf.had_missing, station_days_pdf.baseline
    )
    assert (
        area_under_roc(predictions_pdf.had_missing, predictions_pdf.probability)
        > baseline_auc
    )
    assert predictions_pdf.probability.mean() == pytest.approx(
        station_days_pdf.had_missing.mean(), abs=0.02
    )


def test_predictions_do_not_leak_same_day_or_future_data(spark, awkward_tables):
    df = read_table(spark, awkward_tables, "observations")
    cutoff_day = date(2010, 3, 16)
    perturbed_value = when(col("date") >= midnight_ms(cutoff_day), 99999).otherwise(
        col("value")
    )
    original_df, perturbed_df = (
        predict_outages(input_df, REPORT_PERIOD, MARCH_1)
        .filter(col("day") <= cutoff_day)
        .drop("had_missing")
        for input_df in (df, df.union(df).withColumn("value", perturbed_value))
    )
    assert not original_df.filter(col("day") == cutoff_day).isEmpty()
    assert_rows_equal(perturbed_df, original_df)


def test_outage_risk_without_training_data(spark):
    df = facts(spark, fact(date=midnight_ms(MARCH_1)))
    assert_rows_equal(
        predict_outages(df, REPORT_PERIOD, MARCH_1), [("N:1", MARCH_1, False, 0.1)]
    )


def test_reliability_shares(spark, tables):
    expected_shares = connect_duckdb(tables).sql(
        f"""SELECT station, {MISSING_COUNT} / count(*), 1 - count(DISTINCT {DAY}) / 90,
            count(*) FILTER (ingestion_timestamp_ms - date > 172800000) / count(*)
        FROM observations WHERE station IS NOT NULL AND {IN_REPORT_PERIOD} GROUP BY station"""
    )
    assert_rows_equal(
        availability.cluster_station_reliability(spark, tables).drop("cluster"),
        expected_shares.fetchall(),
    )


@pytest.mark.parametrize("scale", ["sf0.01", "sf0.1"])
def test_clusters_converge_and_are_tighter_than_silent_share_quartiles(spark, scale):
    clustered_df = availability.cluster_station_reliability(spark, data_dir(scale))
    stations_pdf = clustered_df.orderBy("silent_share", "station").toArrow().to_pandas()
    points = stations_pdf[list(SHARE_COLUMNS)]
    centroids = points.groupby(stations_pdf.cluster).mean()
    squared_distances = ((points.to_numpy()[:, None] - centroids.to_numpy()) ** 2).sum(
        axis=2
    )
    assert list(centroids.index) == [0, 1, 2, 3]
    assert (squared_distances.argmin(axis=1) == stations_pdf.cluster).mean() >= 0.99
    assert within_cluster_sum_of_squares(
        points, stations_pdf.cluster
    ) < within_cluster_sum_of_squares(points, np.arange(len(points)) * 4 // len(points))


def test_identical_stations_share_a_cluster_with_fewer_stations_than_clusters(spark):
    clustered_df = cluster_stations(
        facts(spark, fact("a"), fact("b"), fact("c", 99999)), REPORT_PERIOD
    )
    cluster_by_station = dict(
        to_normalized_rows(clustered_df.select("station", "cluster"))
    )
    assert cluster_by_station["a"] == cluster_by_station["b"] != cluster_by_station["c"]


def test_imputes_every_missing_or_held_out_reading(spark, empty_lake, awkward_tables):
    estimates_df = impute_rain(
        empty_lake, read_table(spark, awkward_tables, "observations")
    )
    expected = connect_duckdb(awkward_tables).sql(
        f"SELECT station, date, actual FROM ({RAIN_READINGS_SQL}) WHERE NOT known"
    )
    assert_rows_equal(estimates_df.drop("estimate"), expected.fetchall())
    assert all(
        0 <= estimate < 99999
        for (estimate,) in to_normalized_rows(estimates_df.select("estimate"))
    )


@pytest.mark.parametrize("scale", ["sf0.001", "sf0.01", "sf0.1"])
def test_imputation_beats_median_baseline_on_held_out_readings(
    spark, empty_lake, scale
):
    estimates_df = impute_rain(
        empty_lake, read_table(spark, data_dir(scale), "observations")
    )
    holdout_pdf = estimates_df.dropna(subset="actual").toArrow().to_pandas()
    [(median,)] = (
        connect_duckdb(data_dir(scale))
        .sql(f"SELECT median(actual) FROM ({RAIN_READINGS_SQL}) WHERE known")
        .fetchall()
    )
    model_error, baseline_error = (
        abs(np.log1p(prediction) - np.log1p(holdout_pdf.actual)).mean()
        for prediction in (holdout_pdf.estimate, median)
    )
    assert model_error <= 0.7 * baseline_error
    assert_rows_equal(
        empty_lake.read("rain_estimates_error"),
        [(len(holdout_pdf), float(model_error), float(baseline_error))],
    )


def test_imputation_does_not_leak_held_out_values(spark, empty_lake):
    df = read_table(spark, data_dir("sf0.001"), "observations")
    perturbed_value = when(is_quarter_to() & is_valid_amount(), 5000).otherwise(
        col("value")
    )
    original_df, perturbed_df = (
        impute_rain(empty_lake, input_df)
        for input_df in (df, df.withColumn("value", perturbed_value))
    )
    assert_rows_equal(perturbed_df.drop("actual"), original_df.drop("actual"))


@pytest.mark.parametrize(
    ("known", "estimate"), [([], 0.0), ([4], 4.0), ([4, 4, 4], 4.0)]
)
def test_imputation_with_little_or_no_training_data(spark, empty_lake, known, estimate):
    rows = [
        fact(value=value, date=hour * 3_600_000)
        for hour, value in enumerate([99999, *known])
    ]
    assert_rows_equal(
        impute_rain(empty_lake, facts(spark, *rows)), [("N:1", 0, None, estimate)]
    )
