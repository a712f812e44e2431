"""Station data completeness: missing shares over time, and reporting gaps with no missing-value sentinel.

Window functions run over one row per station and day, so partition sizes are bounded by the date range.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_distinct,
    date_add,
    date_from_unix_date,
    desc,
    explode,
    grouping,
    lag,
    lead,
    lit,
    row_number,
    sequence,
    unix_date,
    when,
)

from rainledger.functions.clock import (
    DAY_MS,
    HOUR_MS,
    Period,
    floor_div,
    utc_day,
    utc_month,
)
from rainledger.functions.readings import count_missing, missing_share, network
from rainledger.operators.spans import to_point_intervals, merge_intervals
from rainledger.operators.station_stats import COUNTS, count_by, compute_daily_counts
from rainledger.operators.versions import get_latest_values


def monthly_counts(observations: DataFrame) -> DataFrame:
    """Count observations per UTC ``month`` and station, skipping rows with a null station or date."""
    keyed_rows = observations.dropna(subset=["station", "date"])
    return count_by(keyed_rows, utc_month(col("date")).alias("month"), "station")


def hourly_counts(observations: DataFrame) -> DataFrame:
    """Count observations per network and UTC hour."""
    keyed_rows = observations.dropna(subset=["station", "date"])
    hour_start = floor_div(col("date"), HOUR_MS) * HOUR_MS
    return count_by(
        keyed_rows, network().alias("network"), hour_start.alias("hour_start_ms")
    )


def share_rollup(observations: DataFrame) -> DataFrame:
    """Roll up missing shares to each ``level``: station and month, network and month, month, and grand total."""
    monthly = monthly_counts(observations).withColumn("network", network())
    sums = [coalesce(F.sum(name), lit(0)).alias(name) for name in COUNTS]
    keys = ["month", "network", "station"]
    level = (
        when(grouping("station") == 0, "station")
        .when(grouping("network") == 0, "network")
        .otherwise("month")
    )
    by_month = monthly.groupingSets([keys, keys[:2], keys[:1]], *keys).agg(
        level.alias("level"), *sums, count("*").alias("station_count")
    )
    # Aggregate the grand total separately: it counts each station once and must exist for empty input.
    grand_total = monthly.agg(
        lit("all").alias("level"),
        *sums,
        count_distinct("station").alias("station_count")
    )
    return by_month.unionByName(grand_total, allowMissingColumns=True).select(
        "level", *keys, *COUNTS, missing_share().alias("missing_pct"), "station_count"
    )


def rank_stations_by_missing_share(
    observations: DataFrame, top_n: int = 10, min_rows: int = 30
) -> DataFrame:
    """Return each month's ``top_n`` stations by missing share, among those with at least ``min_rows`` rows."""
    eligible = monthly_counts(observations).filter(
        (col("total_observations") >= min_rows) & (col("missing_observations") > 0)
    )
    # Spark applies the limit in every task before the shuffle, so no task receives an entire month.
    rank_window = Window.partitionBy("month").orderBy(
        desc("missing_pct"), desc("total_observations"), "station"
    )
    ranked = eligible.withColumn("place", row_number().over(rank_window))
    return ranked.filter(col("place") <= top_n).select(
        "month", "place", "station", *COUNTS, "missing_pct"
    )


def rolling_share(observations: DataFrame) -> DataFrame:
    """Compute the trailing seven-day and previous-week missing shares for each station and day with data."""
    station_window = Window.partitionBy("station").orderBy(unix_date("day"))

    def rolling_sums(start_offset: int, end_offset: int) -> list[Column]:
        return [
            F.sum(name).over(station_window.rangeBetween(start_offset, end_offset))
            for name in COUNTS
        ]

    total, missing = rolling_sums(-6, 0)
    prev_total, prev_missing = rolling_sums(-13, -7)
    return compute_daily_counts(observations).select(
        "station",
        "day",
        total.alias("week_total"),
        missing.alias("week_missing"),
        missing_share(missing, total).alias("week_pct"),
        missing_share(prev_missing, prev_total).alias("previous_week_pct"),
    )


def find_reporting_gaps(
    observations: DataFrame, period: Period, gap_threshold_ms: int = 2 * DAY_MS
) -> DataFrame:
    """Find each station's gaps longer than ``gap_threshold_ms`` in the period, including any still open at its end."""
    in_period = observations.filter(
        col("station").isNotNull() & period.contains(col("date"))
    )
    active_intervals = merge_intervals(
        to_point_intervals(in_period, "station"), ["station"], gap_threshold_ms
    )
    next_seen = lead("start_ms").over(Window.partitionBy("station").orderBy("start_ms"))
    gaps = active_intervals.select(
        "station", col("end_ms").alias("last_seen_ms"), next_seen.alias("next_seen_ms")
    )
    gap_ms = coalesce("next_seen_ms", lit(period.end_ms)) - col("last_seen_ms")
    return gaps.withColumn("gap_ms", gap_ms).filter(col("gap_ms") > gap_threshold_ms)


def day_coverage(observations: DataFrame, period: Period) -> DataFrame:
    """Classify every day of the period for each station seen in it.

    The ``status`` is ``clean``, ``partial``, ``all_missing`` or ``silent`` (no readings).
    """
    readings = get_latest_values(observations.filter(period.contains(col("date"))))
    daily_counts = readings.groupBy(
        "station", utc_day(col("date")).alias("reported")
    ).agg(count("*").alias("readings"), count_missing().alias("missing_readings"))
    # Fill date gaps: each reported day covers the gap before it, and the last also extends to the period's end.
    station_window = Window.partitionBy("station").orderBy("reported")
    range_start = coalesce(
        date_add(lag("reported").over(station_window), 1), lit(period.first_day)
    )
    range_end = when(
        lead("reported").over(station_window).isNull(), lit(period.last_day)
    ).otherwise(col("reported"))
    date_ranges = daily_counts.withColumn(
        "days", sequence(unix_date(range_start), unix_date(range_end))
    )
    date_spine = date_ranges.withColumn("day", explode("days")).withColumn(
        "day", date_from_unix_date("day")
    )

    counts = [
        when(col("day") == col("reported"), col(name)).otherwise(0).alias(name)
        for name in ("readings", "missing_readings")
    ]
    status = (
        when(col("readings") == 0, "silent")
        .when(col("missing_readings") == col("readings"), "all_missing")
        .when(col("missing_readings") > 0, "partial")
        .otherwise("clean")
    )
    return date_spine.select("station", "day", *counts).withColumn("status", status)
