"""Merge nearby time intervals, e.g. to sessionize readings with rainfall into storms."""

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if

from rainledger.functions.clock import floor_div


def merge_intervals(
    intervals: DataFrame,
    keys: Sequence[str],
    max_gap_ms: int,
    aggregations: Mapping[str, Callable[[str], Column]] | None = None,
) -> DataFrame:
    """Merge each key's intervals (``start_ms`` to ``end_ms``) that are at most ``max_gap_ms`` apart.

    ``aggregations`` maps each additional column to ``sum``, ``min`` or ``max``. The result has the
    same structure as the input, so it can be merged again with intervals that arrive later.

    Intervals that start in the same ``max_gap_ms`` time bucket always merge, so they are
    pre-aggregated. The window then has at most one row per bucket, so its partition size is
    bounded by the time range regardless of how many rows a key has.
    """
    agg_exprs = [F.min("start_ms").alias("start_ms"), F.max("end_ms").alias("end_ms")]
    agg_exprs += [
        agg_fn(name).alias(name) for name, agg_fn in (aggregations or {}).items()
    ]
    start = col("start_ms")
    buckets = intervals.groupBy(*keys, floor_div(start, max_gap_ms).alias("_slot")).agg(
        *agg_exprs
    )

    key_window = Window.partitionBy(*keys).orderBy("start_ms")
    prev_max_end = F.max("end_ms").over(
        key_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    flagged = buckets.withColumn(
        "_opens", prev_max_end.isNull() | (start - prev_max_end > max_gap_ms)
    )
    numbered = flagged.withColumn("_span", count_if("_opens").over(key_window))
    return numbered.groupBy(*keys, "_span").agg(*agg_exprs).drop("_span")


def to_point_intervals(df: DataFrame, *columns: Column | str) -> DataFrame:
    """Convert each row's ``date`` to a zero-length interval, keeping the given columns."""
    return df.select(
        *columns, col("date").alias("start_ms"), col("date").alias("end_ms")
    )
