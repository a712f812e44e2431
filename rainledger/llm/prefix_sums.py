"""Corpus-wide prefix sums, computed per range so that no single task processes all the data."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    ceil,
    col,
    collect_list,
    from_json,
    lit,
    pmod,
    size,
    sort_array,
    struct,
    to_json,
    try_element_at,
    when,
    xxhash64,
)

from rainledger.llm.documents import get_unused_column_names

_SAMPLES_PER_RANGE = 20


def compute_range_id(df: DataFrame, order_by: Sequence[str], num_ranges: int) -> Column:
    """Return a range id from 0 to ``num_ranges``, non-decreasing in ``order_by``, with similar row counts per range.

    ``repartitionByRange`` resamples its bounds on every run. These bounds are sampled once, so they
    are consistent across multiple passes and task retries. They affect only load balancing.
    """
    sort_key = struct(
        *[col(name).alias(f"key_{index}") for index, name in enumerate(order_by)]
    )
    sample_interval = max(1, df.count() // (num_ranges * _SAMPLES_PER_RANGE))
    sampled_keys = (
        df.select(sort_key.alias("place"))
        .filter(pmod(xxhash64("place"), lit(sample_interval)) == 0)
        .distinct()
    )
    sample = sampled_keys.select(sort_array(collect_list("place")).alias("places"))
    stride = ceil((size("places") + 1) / num_ranges)
    split_points = F.filter("places", lambda _, index: index % stride == stride - 1)
    bounds = from_json(
        lit(sample.select(to_json(split_points)).first()[0]),
        sample.schema["places"].dataType,
    )

    def bisect(low: Column, step: Column) -> Column:
        return when(
            try_element_at(bounds, low + step) < sort_key, low + step
        ).otherwise(low)

    steps = [1 << power for power in reversed(range(num_ranges.bit_length()))]
    return aggregate(lit(steps), lit(0), bisect)


def range_starts(
    totals: DataFrame, group_by: Sequence[str], range_col: str, amounts: Sequence[str]
) -> DataFrame:
    """Replace each range's ``amounts`` with exclusive prefix sums within its group, ordered by ``range_col``."""
    window = Window.partitionBy(*group_by).orderBy(range_col)
    return totals.withColumns(
        {name: F.sum(name).over(window) - col(name) for name in amounts}
    )


def with_prefix_sums(
    df: DataFrame,
    range_offsets: DataFrame,
    range_keys: Sequence[str],
    order_by: Sequence[str],
    amounts: Mapping[str, Column],
    broadcast: bool = True,
) -> DataFrame:
    """Add the exclusive prefix sums of ``amounts`` to each row. Ties are ordered arbitrarily.

    ``range_offsets`` holds the prefix sums at the start of each range. Use ``broadcast`` when its size
    scales with the number of tasks rather than the data volume. The rows are shuffled once.
    """
    offset_cols = dict(
        zip(
            amounts,
            get_unused_column_names(df.withColumns(dict(amounts)), *amounts),
            strict=True,
        )
    )
    window = (
        Window.partitionBy(*range_keys)
        .orderBy(*order_by)
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    local_sums = df.withColumns(
        {name: F.sum(amount).over(window) - amount for name, amount in amounts.items()}
    )
    range_offsets = range_offsets.withColumnsRenamed(offset_cols)
    joined = local_sums.join(
        F.broadcast(range_offsets) if broadcast else range_offsets, list(range_keys)
    )
    return joined.withColumns(
        {name: col(name) + col(offset_cols[name]) for name in amounts}
    ).drop(*offset_cols.values())
