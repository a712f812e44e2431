"""Rain totals, storms and peaks, computed from each reading's latest version to avoid double counting."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    explode,
    lit,
    sequence,
    struct,
    when,
)

from rainledger.functions.clock import DAY_MS, HOUR_MS, floor_div, utc_day, utc_month
from rainledger.functions.readings import (
    RAIN,
    count_missing,
    is_missing,
    is_valid_amount,
    is_wet,
    network,
)
from rainledger.operators.spans import merge_intervals
from rainledger.operators.versions import get_latest_series


def get_rain_readings(observations: DataFrame) -> DataFrame:
    """Return the latest ``value`` of each 15-minute rain reading, per station and ``date``."""
    return get_latest_series(observations, RAIN)


def compute_daily_totals(observations: DataFrame) -> DataFrame:
    """Compute the sum and maximum of valid amounts, and reading counts by validity, per station and UTC day."""
    valid_amount = when(is_valid_amount(), col("value"))
    by_station_day = get_rain_readings(observations).groupBy(
        "station", utc_day(col("date")).alias("day")
    )
    return by_station_day.agg(
        F.sum(valid_amount).alias("rain_total"),
        F.max(valid_amount).alias("max_amount"),
        count(valid_amount).alias("valid_readings"),
        count_missing().alias("missing_readings"),
        (count("*") - count(valid_amount) - count_missing()).alias("invalid_readings"),
    )


def get_valid_daily_totals(observations: DataFrame) -> DataFrame:
    """Return the ``rain_total`` and network of each station day with at least one valid amount."""
    daily_totals = compute_daily_totals(observations).dropna(subset="rain_total")
    return daily_totals.select(
        "station", "day", network().alias("network"), "rain_total"
    )


def storms(observations: DataFrame, max_gap_ms: int = 6 * HOUR_MS) -> DataFrame:
    """Sessionize each station's wet readings into storms, splitting on gaps longer than ``max_gap_ms``.

    Missing readings inside a storm are counted, but neither extend nor split it. Rows are
    pre-aggregated into time buckets of ``max_gap_ms``. A storm's buckets are contiguous, so its
    missing count is their total minus the missing readings before its start and after its end.
    """
    buckets = _aggregate_wet_buckets(get_rain_readings(observations), max_gap_ms)
    aggregates = {
        "wet_readings": F.sum,
        "rain_total": F.sum,
        "missing": F.sum,
        "peak": F.max,
        "head": F.min,
        "tail": F.max,
    }
    return merge_intervals(buckets, ["station"], max_gap_ms, aggregates).select(
        "station",
        "start_ms",
        "end_ms",
        "wet_readings",
        "rain_total",
        col("peak.value").alias("peak_amount"),
        (-col("peak.earliness")).alias("peak_ms"),
        (col("missing") - col("head.missing") - col("tail.missing")).alias(
            "missing_readings"
        ),
    )


def _aggregate_wet_buckets(readings: DataFrame, bucket_ms: int) -> DataFrame:
    """Compute the interval, totals and ``peak`` of the wet readings per station and time bucket.

    Buckets without a wet reading are dropped. ``missing`` counts all of a bucket's missing
    readings, ``head`` those before the interval and ``tail`` those after it. Both structs have
    their timestamp as the first field, so that they sort by time.
    """
    date = col("date")
    wet = is_wet()
    start = col("start_ms")
    end = col("end_ms")
    bucketed = readings.filter(wet | is_missing()).withColumn(
        "slot", floor_div(date, bucket_ms)
    )
    bucket_window = Window.partitionBy("station", "slot")
    wet_date = when(wet, date)
    with_bounds = bucketed.withColumns(
        {
            "start_ms": F.min(wet_date).over(bucket_window),
            "end_ms": F.max(wet_date).over(bucket_window),
        }
    )
    by_bucket = with_bounds.dropna(subset="start_ms").groupBy(
        "station", "slot", "start_ms", "end_ms"
    )
    return by_bucket.agg(
        count_if(wet).alias("wet_readings"),
        F.sum(when(wet, col("value"))).alias("rain_total"),
        F.max(when(wet, struct("value", (-date).alias("earliness")))).alias("peak"),
        count_if(~wet).alias("missing"),
        struct(start, count_if(date < start).alias("missing")).alias("head"),
        struct(end, count_if(date > end).alias("missing")).alias("tail"),
    )


def wettest_hours(observations: DataFrame) -> DataFrame:
    """Find the wettest one-hour sliding window per station and month, taking the earliest on ties.

    A window ends at every valid reading. Rows are partitioned by station and day, and each
    partition includes a copy of the previous day's last hour.
    """
    date = col("date")
    reading_day = floor_div(date, DAY_MS)
    day_blocks = sequence(reading_day, floor_div(date + HOUR_MS, DAY_MS))
    readings = (
        get_rain_readings(observations)
        .filter(is_valid_amount())
        .withColumn("block", explode(day_blocks))
    )
    block_window = Window.partitionBy("station", "block").orderBy("date")

    def aggregate_trailing_hour(aggregate: Column) -> Column:
        # Subtract running totals: Spark recomputes a sliding frame per row, but updates a growing one incrementally.
        before_hour = aggregate.over(
            block_window.rangeBetween(Window.unboundedPreceding, -HOUR_MS)
        )
        return aggregate.over(block_window) - coalesce(before_hour, lit(0))

    hour_stats = struct(
        aggregate_trailing_hour(F.sum("value")).alias("rain_total"),
        (-date).alias("earliness"),
        aggregate_trailing_hour(count("*")).alias("readings"),
    )
    rolling_totals = readings.withColumn("hour", hour_stats).filter(
        col("block") == reading_day
    )
    monthly_peaks = rolling_totals.groupBy(
        "station", utc_month(date).alias("month")
    ).agg(F.max("hour").alias("hour"))
    return monthly_peaks.select(
        "station",
        "month",
        (-col("hour.earliness")).alias("hour_end_ms"),
        "hour.rain_total",
        "hour.readings",
    )
