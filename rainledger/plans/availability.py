"""Queries for station data availability and outages."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from rainledger.functions.clock import Period
from rainledger.models.outage_risk import predict_outages
from rainledger.models.reliability import cluster_stations
from rainledger.operators import availability, outages
from rainledger.plans.context import REPORT_PERIOD
from rainledger.sources.tables import read_table


def reporting_gaps(
    spark: SparkSession, data_dir: str, period: Period = REPORT_PERIOD
) -> DataFrame:
    """Find station reporting gaps longer than two days."""
    return availability.find_reporting_gaps(
        read_table(spark, data_dir, "observations"), period
    )


def station_day_coverage(
    spark: SparkSession, data_dir: str, period: Period = REPORT_PERIOD
) -> DataFrame:
    """Return each station's coverage per calendar day, distinguishing usable data, missing values and no reports."""
    return availability.day_coverage(
        read_table(spark, data_dir, "observations"), period
    )


def missing_share_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up the missing rate by month, network and station, including a grand total."""
    return availability.share_rollup(read_table(spark, data_dir, "observations"))


def worst_stations_by_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten stations with the highest missing rate per month, to prioritise repairs."""
    return availability.rank_stations_by_missing_share(
        read_table(spark, data_dir, "observations")
    )


def rolling_missing_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each station's rolling seven-day missing rate with the previous seven days to detect degradation."""
    return availability.rolling_share(read_table(spark, data_dir, "observations"))


def missing_streaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find streaks of consecutive missing readings and their recovery times."""
    return outages.streaks(read_table(spark, data_dir, "observations"))


def interpolate_missing_levels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Interpolate each missing gauge level from the previous and next valid levels."""
    return outages.interpolate_levels(read_table(spark, data_dir, "observations"))


def shared_outage_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group stations with simultaneous outages, which suggest a faulty relay."""
    return outages.group_stations_by_shared_outage(
        read_table(spark, data_dir, "observations")
    )


def cluster_station_reliability(
    spark: SparkSession, data_dir: str, period: Period = REPORT_PERIOD
) -> DataFrame:
    """Cluster stations into four groups by missing values, days without reports and late arrivals."""
    return cluster_stations(read_table(spark, data_dir, "observations"), period)


def predict_station_outages(
    spark: SparkSession,
    data_dir: str,
    period: Period = REPORT_PERIOD,
    predict_from: date = date(2010, 3, 1),
) -> DataFrame:
    """Predict the probability of a missing value per station-day, training on days before ``predict_from``."""
    return predict_outages(
        read_table(spark, data_dir, "observations"), period, predict_from
    )
