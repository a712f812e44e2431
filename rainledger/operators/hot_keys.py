"""Skew-safe joins and running aggregates for data with hot keys.

All unregistered gauges share one station id, and one pull or table can be far larger than the rest.
Aggregations tolerate this skew because Spark partially aggregates before the shuffle. Windows and
joins do not, so operators use these functions wherever the row count per key is unbounded.
"""

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc,
    broadcast,
    coalesce,
    col,
    desc,
    greatest,
    isnull,
    least,
    lit,
    pmod,
    xxhash64,
)

_BLOCK = "_block"
# Number of hash buckets, which bounds the broadcast size in :func:`split_by_candidate_match`.
_MARKS = 2**22


def skew_safe_join(
    df: DataFrame,
    table: DataFrame,
    keys: Sequence[str],
    how: str = "inner",
    match_nulls: bool = True,
) -> DataFrame:
    """Join ``df`` to a lookup ``table`` with one row per key, as an inner, left, semi or anti join.

    Adaptive query execution splits a hot key across tasks only if both sides are shuffled directly
    below the join and nothing downstream relies on that shuffle. A plain join with an aggregate on
    the same keys meets neither condition. A null-safe join is partitioned by expressions of the
    keys, so it meets both. Spark still broadcasts the table if its measured size is small enough.
    """
    key_aliases = {key: f"_lookup_{key}" for key in keys}
    conditions = [col(key).eqNullSafe(col(alias)) for key, alias in key_aliases.items()]
    if not match_nulls:
        conditions += [col(key).isNotNull() for key in keys]
    joined = df.join(
        table.withColumnsRenamed(key_aliases), reduce(Column.__and__, conditions), how
    )
    return joined.drop(*key_aliases.values())


def skew_safe_full_outer_join(
    df: DataFrame, table: DataFrame, keys: Sequence[str], match_nulls: bool = True
) -> DataFrame:
    """Build a full outer join from :func:`skew_safe_join`, since Spark cannot split a skewed full join."""
    left_keys = df.select(*keys, lit(True).alias("_present")).distinct()
    # Avoid an anti join, which Spark would push below the table's aggregation, computing it twice.
    unmatched = (
        skew_safe_join(table, left_keys, keys, "left", match_nulls)
        .filter(isnull("_present"))
        .drop("_present")
    )
    return skew_safe_join(df, table, keys, "left", match_nulls).unionByName(
        unmatched, allowMissingColumns=True
    )


def left_join_large_table(
    batch: DataFrame, large_table: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Left join ``batch`` to a table that may be far larger.

    Spark cannot broadcast the left side of a left join, and would shuffle the whole table for even
    a tiny batch. The table is therefore first semi joined to the batch's keys, which can be broadcast.
    """
    return batch.join(
        large_table.join(batch.select(*keys), list(keys), "semi"), list(keys), "left"
    )


def split_by_candidate_match(
    df: DataFrame, lookup_keys: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Split ``df``, without shuffling it, into rows that may match ``lookup_keys`` and rows that cannot.

    Matching by hash bucket allows false positives, so only the first part needs an exact comparison.
    """
    key_cols = [
        col(name).try_cast(df.schema[name].dataType) for name in lookup_keys.columns
    ]
    bucket = pmod(xxhash64(*key_cols), lit(_MARKS))
    buckets = broadcast(lookup_keys.select(bucket.alias("_mark")).distinct())
    condition = bucket == col("_mark")
    return df.join(buckets, condition, "semi"), df.join(buckets, condition, "anti")


def with_group_aggregates(
    df: DataFrame, keys: Sequence[str], *aggregates: Column
) -> DataFrame:
    """Add group-level aggregates to each row, without shuffling a whole group to one task.

    This reads ``df`` twice, so materialize it first if it is expensive to compute.
    """
    return skew_safe_join(df, df.groupBy(*keys).agg(*aggregates), keys)


@dataclass(frozen=True)
class RunningAggregate:
    """An aggregate of ``value`` whose partial results can be combined. Nulls are skipped."""

    value: Column
    aggregate: Callable[[Column | str], Column]
    combine: Callable[[Column, Column], Column]


def total(value: Column) -> RunningAggregate:
    """Define a running sum of ``value``."""
    return RunningAggregate(
        value, F.sum, lambda left, right: coalesce(left + right, left, right)
    )


def running_max(value: Column) -> RunningAggregate:
    """Define a running maximum of ``value``."""
    return RunningAggregate(value, F.max, greatest)


def smallest(value: Column) -> RunningAggregate:
    """Define a running minimum of ``value``."""
    return RunningAggregate(value, F.min, least)


def with_running_aggregates(
    df: DataFrame,
    keys: Sequence[str],
    order: str,
    block: Column,
    up_to: Mapping[str, RunningAggregate] | None = None,
    onward: Mapping[str, RunningAggregate] | None = None,
) -> DataFrame:
    """Add running aggregates over each key's rows in ascending ``order``.

    ``up_to`` columns cover the rows at or before each row, ``onward`` columns those at or after
    it. ``block`` buckets the order column into ranges, such as the day of a timestamp, and must be
    non-decreasing in ``order``. Rows are sorted only within a block; one summary row per block then
    carries the aggregates across blocks. The key and order columns must not be null.
    """
    specs = [(name, spec, asc) for name, spec in (up_to or {}).items()]
    specs += [(name, spec, desc) for name, spec in (onward or {}).items()]
    block_keys = [*keys, _BLOCK]
    # Both sides of the join below reuse this shuffle. With a nullable block, Spark would add
    # a null check to one side only, and then compute the input twice.
    partitioned = df.withColumn(_BLOCK, coalesce(block, lit(0))).repartition(
        *block_keys
    )

    in_block_cols = {}
    partial_aggs = []
    carry_cols = []
    result_cols = []
    for name, spec, direction in specs:
        carry_name = f"_carry_{name}"
        block_window = Window.partitionBy(*block_keys).orderBy(direction(order))
        carry_window = (
            Window.partitionBy(*keys)
            .orderBy(direction(_BLOCK))
            .rowsBetween(Window.unboundedPreceding, -1)
        )
        in_block_cols[name] = spec.aggregate(spec.value).over(block_window)
        partial_aggs.append(spec.aggregate(spec.value).alias(carry_name))
        carry_cols.append(
            spec.aggregate(carry_name).over(carry_window).alias(carry_name)
        )
        result_cols.append(spec.combine(col(carry_name), col(name)).alias(name))

    carryovers = (
        partitioned.groupBy(*block_keys)
        .agg(*partial_aggs)
        .select(*block_keys, *carry_cols)
    )
    return (
        partitioned.withColumns(in_block_cols)
        .join(carryovers, block_keys)
        .select(*df.columns, *result_cols)
    )
