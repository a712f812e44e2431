"""Detection and analysis of outages: periods in which a gauge reported the missing-value sentinel."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit, struct, when

from rainledger.functions.clock import DAY_MS, MINUTE_MS, floor_div
from rainledger.functions.readings import (
    LEVEL,
    RAIN,
    is_missing,
    is_valid_amount,
    network,
)
from rainledger.operators.graphs import connected_components
from rainledger.operators.hot_keys import (
    running_max,
    smallest,
    with_group_aggregates,
    with_running_aggregates,
)
from rainledger.operators.spans import to_point_intervals, merge_intervals
from rainledger.operators.versions import get_latest_series, get_latest_values
from rainledger.session import materialize

# Maximum gap between consecutive missing readings of the same outage.
OUTAGE_GAP_MS = 30 * MINUTE_MS


def streaks(observations: DataFrame) -> DataFrame:
    """Find streaks of consecutive missing readings per station and datatype, with their recovery times.

    Missing readings belong to the same streak if and only if they share the next non-missing reading.
    """
    series_keys = ["station", "datatype"]
    date = col("date")
    readings = get_latest_values(observations).select(
        *series_keys, "date", is_missing().alias("missing")
    )
    with_recovery = with_running_aggregates(
        readings,
        series_keys,
        order="date",
        block=floor_div(date, DAY_MS),
        onward={"recovered_ms": smallest(when(~col("missing"), date))},
    )
    by_streak = with_recovery.filter("missing").groupBy(*series_keys, "recovered_ms")
    return by_streak.agg(
        F.min("date").alias("start_ms"),
        F.max("date").alias("end_ms"),
        count("*").alias("readings"),
    ).select(*series_keys, "start_ms", "end_ms", "readings", "recovered_ms")


def interpolate_levels(observations: DataFrame) -> DataFrame:
    """Linearly interpolate each missing gauge level between the previous and next valid readings.

    The estimate is null if either is absent, or if the level fell because the gauge was emptied.
    """
    levels = get_latest_series(observations, LEVEL).filter(
        is_valid_amount() | is_missing()
    )
    valid_reading = when(is_valid_amount(), struct("date", "value"))
    with_neighbours = with_running_aggregates(
        levels,
        ["station"],
        order="date",
        block=floor_div(col("date"), DAY_MS),
        up_to={"before": running_max(valid_reading)},
        onward={"after": smallest(valid_reading)},
    )
    before, after = col("before"), col("after")
    level_delta = after["value"] - before["value"]
    elapsed_fraction = (col("date") - before["date"]) / (after["date"] - before["date"])
    return with_neighbours.filter(is_missing()).select(
        "station",
        "date",
        before["date"].alias("before_ms"),
        before["value"].alias("before_value"),
        after["date"].alias("after_ms"),
        after["value"].alias("after_value"),
        when(level_delta >= 0, before["value"] + level_delta * elapsed_fraction).alias(
            "estimate"
        ),
    )


def get_missing_intervals(observations: DataFrame) -> DataFrame:
    """Convert each row with the missing-value sentinel to a point interval for :func:`merge_outages`."""
    missing = observations.dropna(subset=["station", "date"]).filter(is_missing())
    return to_point_intervals(missing, "station").withColumn(
        "row_count", lit(1).cast("long")
    )


def merge_outages(intervals: DataFrame, max_gap_ms: int = OUTAGE_GAP_MS) -> DataFrame:
    """Merge each station's nearby intervals, new or stored, into outages and sum their ``row_count``."""
    return merge_intervals(intervals, ["station"], max_gap_ms, {"row_count": F.sum})


def group_stations_by_shared_outage(
    observations: DataFrame, max_gap_ms: int = 15 * MINUTE_MS, min_readings: int = 3
) -> DataFrame:
    """Group the stations of a network that are linked, directly or transitively, by identical rain outages.

    Each station in a shared outage gets an edge to the smallest station id only. This yields the
    same connected components as linking every pair, with just one edge per station outage.
    """
    intervals = get_missing_intervals(
        observations.filter(col("datatype") == RAIN)
    ).distinct()
    outages = merge_outages(intervals, max_gap_ms).filter(
        col("row_count") >= min_readings
    )
    network_outages = materialize(
        outages.select("station", network().alias("network"), "start_ms", "end_ms"),
        "outages",
    )
    edges = with_group_aggregates(
        network_outages,
        ["network", "start_ms", "end_ms"],
        F.min("station").alias("first"),
    )
    components = connected_components(edges.select("station", "first")).toDF(
        "station", "group_station"
    )
    return with_group_aggregates(
        components, ["group_station"], count("*").alias("group_size")
    )
