"""Plausibility checks that compare a gauge's rainfall with its own history and with its network."""

from bisect import bisect_left, bisect_right
from itertools import accumulate
from math import isqrt

import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    count_if,
    date_add,
    lead,
    lit,
    min_by,
    pandas_udf,
    sort_array,
    struct,
    when,
)

from rainledger.functions.clock import MINUTE_MS, utc_day
from rainledger.functions.readings import (
    LEVEL,
    RAIN,
    SNOW,
    is_missing,
    is_valid_amount,
    is_wet,
)
from rainledger.operators.hot_keys import skew_safe_join
from rainledger.operators.rain import get_valid_daily_totals, get_rain_readings
from rainledger.operators.ranks import median, rank_distinct_values
from rainledger.operators.spans import to_point_intervals, merge_intervals
from rainledger.operators.versions import get_latest_values
from rainledger.session import materialize

_LIMITS_SCHEMA = "rounds long, kept long, removed long, min_kept long, max_kept long, mean_kept double"


def find_network_outliers(
    observations: DataFrame, factor: float = 5, min_stations: int = 3
) -> DataFrame:
    """Find station days whose rainfall exceeds ``factor`` times the network's median for that day."""
    keys = ["network", "day"]
    daily_totals = materialize(get_valid_daily_totals(observations), "daily-rain")
    network_medians = (
        rank_distinct_values(daily_totals, keys, "rain_total")
        .groupBy(*keys)
        .agg(
            median("rain_total").alias("network_median"),
            F.sum("weight").alias("station_count"),
        )
        .filter((col("station_count") >= min_stations) & (col("network_median") > 0))
    )
    return skew_safe_join(daily_totals, network_medians, keys).filter(
        col("rain_total") > factor * col("network_median")
    )


def find_stuck_gauge_runs(observations: DataFrame, min_readings: int = 6) -> DataFrame:
    """Find runs of identical wet readings at 15-minute intervals, which suggest a stuck gauge."""
    intervals = to_point_intervals(
        get_rain_readings(observations).filter(is_wet()),
        "station",
        col("value").alias("amount"),
    )
    runs = merge_intervals(
        intervals.withColumn("readings", lit(1)),
        ["station", "amount"],
        15 * MINUTE_MS,
        {"readings": F.sum},
    )
    return runs.filter(col("readings") >= min_readings)


def find_level_mismatches(observations: DataFrame, tolerance: int = 25) -> DataFrame:
    """Find station days where the level rise and reported precipitation differ by more than ``tolerance``.

    The rise is measured from a day's first valid level to the next day's. Days on which the level
    fell are skipped, because the gauge was emptied. ``unexplained`` is the rise minus the reported
    total: positive if precipitation was under-reported, negative if it was over-reported.
    """
    value = col("value")
    is_level = col("datatype") == LEVEL
    readings = get_latest_values(
        observations.filter(col("datatype").isin(RAIN, SNOW, LEVEL))
    )
    daily_stats = readings.groupBy("station", utc_day(col("date")).alias("day")).agg(
        min_by(value, when(is_level & is_valid_amount(), col("date"))).alias("level"),
        F.sum(when(~is_level & is_valid_amount(), value).otherwise(0)).alias(
            "reported"
        ),
        count_if(~is_level & is_missing()).alias("missing_readings"),
    )
    station_window = Window.partitionBy("station").orderBy("day")
    next_level = when(
        lead("day").over(station_window) == date_add("day", 1),
        lead("level").over(station_window),
    )
    level_delta = (next_level - col("level")).alias("rise")
    daily_deltas = daily_stats.select(
        "station", "day", level_delta, "reported", "missing_readings"
    )
    residuals = daily_deltas.filter(col("rise") >= 0).withColumn(
        "unexplained", col("rise") - col("reported")
    )
    return residuals.filter(F.abs("unexplained") > tolerance)


def compute_sigma_clipped_limits(observations: DataFrame, sigmas: int = 3) -> DataFrame:
    """Compute each station's range of wet amounts after sigma clipping to convergence.

    An outlier lies strictly more than ``sigmas`` standard deviations from the mean of the remaining
    values. Clipping needs only a station's histogram, and amounts are integers below the
    missing-value sentinel. Each station therefore fits in one row of bounded size regardless of its
    reading count, and the iterations need no further pass over the data.
    """

    @pandas_udf(_LIMITS_SCHEMA)
    def sigma_clip_udf(amounts: pd.Series, counts: pd.Series) -> pd.DataFrame:
        histograms = zip(amounts, counts, strict=True)
        return pd.DataFrame(
            [_sigma_clip(a.tolist(), c.tolist(), sigmas) for a, c in histograms]
        )

    value_counts = (
        get_rain_readings(observations)
        .filter(is_wet())
        .groupBy("station", "value")
        .count()
    )
    station_histograms = value_counts.groupBy("station").agg(
        sort_array(collect_list(struct("value", "count"))).alias("bars")
    )
    return station_histograms.select(
        "station", sigma_clip_udf("bars.value", "bars.count").alias("limits")
    ).select("station", "limits.*")


def _sigma_clip(amounts: list[int], counts: list[int], sigmas: int) -> dict[str, float]:
    """Sigma-clip a histogram sorted by ascending amount, using exact integer arithmetic."""
    prefix_sums = [
        list(
            accumulate(
                (
                    count * amount**power
                    for amount, count in zip(amounts, counts, strict=True)
                ),
                initial=0,
            )
        )
        for power in range(3)
    ]
    low, high, iterations = 0, len(amounts), 0
    while True:
        size, total, sum_squares = (sums[high] - sums[low] for sums in prefix_sums)
        # Keep x if |size * x - total| <= sigmas * sqrt(size * sum_squares - total ** 2).
        threshold = isqrt(sigmas**2 * (size * sum_squares - total**2))
        lower_bound = -((threshold - total) // size)
        upper_bound = (total + threshold) // size
        inlier_range = bisect_left(amounts, lower_bound, low, high), bisect_right(
            amounts, upper_bound, low, high
        )
        if inlier_range == (low, high):
            return {
                "rounds": iterations,
                "kept": size,
                "removed": prefix_sums[0][-1] - size,
                "min_kept": amounts[low],
                "max_kept": amounts[high - 1],
                "mean_kept": total / size,
            }
        (low, high), iterations = inlier_range, iterations + 1
