"""Exact medians and percentiles for groups of any size."""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, shiftright, when

from rainledger.functions.clock import ceil_div
from rainledger.operators.hot_keys import total, with_running_aggregates

# A block spans this many bits of the value, so it holds at most about a million distinct values.
_BLOCK_BITS = 20

RankFunction = Callable[[Column], Column]


def percentile_rank(percent: int) -> RankFunction:
    """Return a function that maps a group size to a percentile's rank, using the nearest-rank method."""
    return lambda group_size: ceil_div(group_size * percent, 100)


def rank_distinct_values(
    df: DataFrame, keys: Sequence[str], value_col: str
) -> DataFrame:
    """Return one ranked row per key and distinct integer in ``value_col``, for :func:`value_at_rank`.

    ``weight`` counts the rows with that value, ``last_rank`` those at or below it, and
    ``group_size`` all rows of the key. Unlike Spark's ``percentile``, this never holds a group's
    values in the memory of one task.
    """
    weight = col("weight")
    histogram = df.groupBy(*keys, value_col).agg(count("*").alias("weight"))
    ranked = with_running_aggregates(
        histogram,
        keys,
        order=value_col,
        block=shiftright(value_col, _BLOCK_BITS),
        up_to={"last_rank": total(weight)},
        onward={"_at_or_above": total(weight)},
    )
    group_size = col("last_rank") + col("_at_or_above") - weight
    return ranked.withColumn("group_size", group_size).drop("_at_or_above")


def value_at_rank(value_col: str, rank_fn: RankFunction) -> Column:
    """Return the value at a 1-based rank, as an aggregate over :func:`rank_distinct_values`."""
    return F.min(when(col("last_rank") >= rank_fn(col("group_size")), col(value_col)))


def median(value_col: str) -> Column:
    """Return the median, as an aggregate over :func:`rank_distinct_values`.

    For groups of even size, this is the mean of the two middle values.
    """
    lower = value_at_rank(value_col, lambda group_size: ceil_div(group_size, 2))
    upper = value_at_rank(value_col, lambda group_size: ceil_div(group_size + 1, 2))
    return (lower + upper) / 2
