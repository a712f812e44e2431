"""Rainfall queries: totals, storms, peaks, anomaly detection and imputation."""

from pyspark.sql import DataFrame, SparkSession

from rainledger.models.imputation import impute_rain
from rainledger.operators import correlation, plausibility, rain, sketches
from rainledger.plans.context import create_scratch_lake
from rainledger.sources.tables import read_table


def daily_rain_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sum daily rainfall per station, excluding missing-value sentinels and duplicate rows."""
    return rain.compute_daily_totals(read_table(spark, data_dir, "observations"))


def storm_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each station's storms with their total rainfall, peak amount and missing-reading count."""
    return rain.storms(read_table(spark, data_dir, "observations"))


def peak_hourly_rain(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the one-hour sliding window with the most rainfall per station and month."""
    return rain.wettest_hours(read_table(spark, data_dir, "observations"))


def network_rain_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find station-days with rainfall far above their network's median for that day."""
    return plausibility.find_network_outliers(
        read_table(spark, data_dir, "observations")
    )


def stuck_gauge_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find runs where a gauge reported the same positive amount for six or more consecutive 15-minute intervals."""
    return plausibility.find_stuck_gauge_runs(
        read_table(spark, data_dir, "observations")
    )


def rain_level_mismatches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find station-days where total reported precipitation does not match the rise in gauge level."""
    return plausibility.find_level_mismatches(
        read_table(spark, data_dir, "observations")
    )


def station_pair_correlation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Correlate daily rainfall between station pairs in each network to identify substitute gauges."""
    return correlation.pair_correlations(read_table(spark, data_dir, "observations"))


def clipped_rain_limits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute sigma-clipped rainfall limits per station for spike detection."""
    return plausibility.compute_sigma_clipped_limits(
        read_table(spark, data_dir, "observations")
    )


def approx_rain_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the median and upper quantiles of positive 15-minute rainfall amounts per network."""
    return sketches.estimate_rain_quantiles(read_table(spark, data_dir, "observations"))


def impute_missing_rain(spark: SparkSession, data_dir: str) -> DataFrame:
    """Impute missing rainfall amounts, along with held-out amounts used to evaluate accuracy."""
    return impute_rain(
        create_scratch_lake(spark, data_dir),
        read_table(spark, data_dir, "observations"),
    )
