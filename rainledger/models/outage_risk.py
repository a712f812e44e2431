"""Predict the probability that a station reports a missing value on a day, using only earlier days."""

from datetime import date

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    exp,
    lag,
    lit,
    log,
    unix_date,
    when,
)

from rainledger.functions.clock import DAY_MS, HOUR_MS, Period, utc_day
from rainledger.functions.readings import is_missing
from rainledger.session import materialize

# Each station's fault rate is smoothed with a prior of one faulty day in this many days.
_PRIOR_DAYS = 10


def station_days(observations: DataFrame, period: Period) -> DataFrame:
    """Build the ``had_missing`` label and ``features`` from earlier days for each station and day with data.

    The features are the station's historical rate of faulty days (also returned as ``rate``), its
    number of faulty days in the past week, whether its previous day and its most recent reading were
    faulty, and the recency of the last fault as of midnight. Duplicate rows do not affect them.
    """
    event_time = col("date")
    in_period = observations.filter(
        col("station").isNotNull() & period.contains(event_time)
    )
    daily = in_period.groupBy("station", utc_day(event_time).alias("day")).agg(
        F.max(event_time).alias("last_row"),
        F.max(when(is_missing(), event_time)).alias("last_fault"),
    )
    # With one row per day, each window partition is bounded by the number of days in the period.
    station_window = Window.partitionBy("station").orderBy(unix_date("day"))
    history_window = station_window.rowsBetween(Window.unboundedPreceding, -1)
    history = daily.select(
        "station",
        "day",
        col("last_fault").isNotNull().alias("had_missing"),
        (
            (count("last_fault").over(history_window) + 1)
            / (count("*").over(history_window) + _PRIOR_DAYS)
        ).alias("rate"),
        count("last_fault")
        .over(station_window.rangeBetween(-7, -1))
        .alias("recent_faults"),
        lag("last_fault").over(station_window).isNotNull().alias("last_day_faulty"),
        F.max("last_fault").over(history_window).alias("fault_ms"),
        F.max("last_row").over(history_window).alias("seen_ms"),
    )
    rate = col("rate")
    last_fault_ms = col("fault_ms")
    hours_since_fault = (
        unix_date("day").cast("long") * DAY_MS - last_fault_ms
    ) / HOUR_MS
    features = [
        log(rate / (1 - rate)),
        col("recent_faults"),
        col("last_day_faulty"),
        last_fault_ms == col("seen_ms"),
        exp(-hours_since_fault),
    ]
    numeric_features = [
        coalesce(feature.cast("double"), lit(0.0)) for feature in features
    ]
    return history.select(
        "station",
        "day",
        "had_missing",
        "rate",
        array(*numeric_features).alias("features"),
    )


def predict_outages(
    observations: DataFrame, period: Period, predict_from: date
) -> DataFrame:
    """Fit a logistic regression on the days before ``predict_from``, and score the days from then on.

    If the training data does not contain both classes, no model is fitted and ``probability``
    falls back to the station's historical fault rate.
    """
    daily_features = materialize(station_days(observations, period), "station-days")
    examples = daily_features.withColumns(
        {
            "features": array_to_vector(col("features")),
            "label": col("had_missing").cast("double"),
        }
    )
    training = examples.filter(col("day") < predict_from)
    scoring = examples.filter(col("day") >= predict_from)
    probability = col("rate")
    if training.agg(F.max("label") > F.min("label")).first()[0]:
        scoring = (
            LogisticRegression(family="binomial", regParam=1e-3, tol=1e-4)
            .fit(training)
            .transform(scoring)
        )
        probability = vector_to_array(col("probability"))[1]
    return scoring.select(
        "station", "day", "had_missing", probability.alias("probability")
    )
