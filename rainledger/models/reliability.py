"""Cluster stations by reliability so that each failure mode can be addressed separately."""

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql.functions import array, col, count, count_distinct, count_if, lit

from rainledger.functions.clock import Period, utc_day
from rainledger.functions.readings import count_missing
from rainledger.operators.audit import LATE_AFTER_MS
from rainledger.schemas import INGESTION_TS_COL
from rainledger.session import materialize

SHARE_COLUMNS = ("missing_share", "silent_share", "late_share")


def reliability_shares(observations: DataFrame, period: Period) -> DataFrame:
    """Compute each station's share of missing values, late-arriving rows and days without data."""
    event_time = col("date")
    in_period = observations.filter(
        col("station").isNotNull() & period.contains(event_time)
    )
    days_without_data = period.day_count - count_distinct(utc_day(event_time))
    return in_period.groupBy("station").agg(
        (count_missing() / count("*")).alias("missing_share"),
        (days_without_data / period.day_count).alias("silent_share"),
        (
            count_if(col(INGESTION_TS_COL) - event_time > LATE_AFTER_MS) / count("*")
        ).alias("late_share"),
    )


def cluster_stations(
    observations: DataFrame, period: Period, num_clusters: int = 4, seed: int = 0
) -> DataFrame:
    """Add a k-means ``cluster`` column to the output of :func:`reliability_shares`.

    The features are not scaled: all are fractions, and equal differences are equally significant.
    """
    shares = materialize(reliability_shares(observations, period), "reliability")
    if shares.isEmpty():
        return shares.withColumn("cluster", lit(0))
    with_features = shares.withColumn(
        "features", array_to_vector(array(*SHARE_COLUMNS))
    )
    model = KMeans(k=num_clusters, seed=seed, maxIter=50, predictionCol="cluster").fit(
        with_features
    )
    return model.transform(with_features).drop("features")
