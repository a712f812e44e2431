"""Pairwise correlation of daily rainfall between stations in the same network.

Only the final result has one row per station pair. Each station's daily series is first collected
into a single row. A network's stations are hashed into blocks, and each task correlates a pair of
blocks, called a tile. This keeps task size bounded regardless of network size.
"""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array_size,
    col,
    collect_list,
    count,
    explode,
    greatest,
    least,
    lit,
    pmod,
    sequence,
    struct,
    unix_date,
    xxhash64,
)

from rainledger.functions.clock import ceil_div
from rainledger.operators.hot_keys import with_group_aggregates
from rainledger.operators.rain import get_valid_daily_totals
from rainledger.session import materialize, get_shuffle_partitions

_TILE_KEYS = ("network", "row_block", "column_block")
_PAIR_SCHEMA = (
    "station_a string, station_b string, shared_days long, correlation double"
)
_PAIR_BATCH_SIZE = 1024


def pair_correlations(
    observations: DataFrame, min_days: int = 10, block_size: int = 256
) -> DataFrame:
    """Compute the Pearson correlation of daily rainfall for same-network stations sharing at least ``min_days`` days."""
    daily_totals = collect_list(struct(unix_date("day").alias("day"), "rain_total"))
    series = (
        get_valid_daily_totals(observations)
        .groupBy("network", "station")
        .agg(daily_totals.alias("days"))
    )
    eligible_series = materialize(
        series.filter(array_size("days") >= min_days), "rain-series"
    )

    def correlate(tile: pa.Table) -> pa.Table:
        return _correlate_tile(tile, min_days)

    # Tiles are small but expensive to compute, so set the partition count to stop AQE coalescing by size.
    tiles = _build_tiles(eligible_series, block_size).repartition(
        get_shuffle_partitions(observations.sparkSession), *_TILE_KEYS
    )
    return tiles.groupBy(*_TILE_KEYS).applyInArrow(correlate, _PAIR_SCHEMA)


def _build_tiles(series: DataFrame, block_size: int) -> DataFrame:
    """Replicate each station once per block in its network, including its own block."""
    with_block_count = with_group_aggregates(
        series, ["network"], ceil_div(count("*"), block_size).alias("blocks")
    )
    with_block = with_block_count.withColumn(
        "block", pmod(xxhash64("station"), "blocks")
    )
    return with_block.withColumn(
        "partner", explode(sequence(lit(0), col("blocks") - 1))
    ).select(
        "network",
        least("block", "partner").alias("row_block"),
        greatest("block", "partner").alias("column_block"),
        "block",
        "partner",
        "station",
        "days",
    )


def _correlate_tile(tile: pa.Table, min_days: int) -> pa.Table:
    """Correlate each station in a tile with the stations in its partner block."""
    tile = tile.sort_by("station")
    totals = _build_daily_matrix(tile["days"].combine_chunks())
    has_total = (~np.isnan(totals)).astype(float)
    shared_days = (has_total @ has_total.T).astype("int64")
    in_partner_block = np.equal.outer(
        tile["partner"].to_numpy(), tile["block"].to_numpy()
    )
    left_idx, right_idx = np.nonzero(
        np.triu(in_partner_block & (shared_days >= min_days), k=1)
    )

    correlation = np.empty(len(left_idx))
    for start in range(0, len(left_idx), _PAIR_BATCH_SIZE):
        batch = slice(start, start + _PAIR_BATCH_SIZE)
        correlation[batch] = _pearson(totals[left_idx[batch]], totals[right_idx[batch]])
    return pa.table(
        {
            "station_a": tile["station"].take(left_idx),
            "station_b": tile["station"].take(right_idx),
            "shared_days": shared_days[left_idx, right_idx],
            "correlation": pa.array(correlation, mask=np.isnan(correlation)),
        }
    )


def _build_daily_matrix(series: pa.ListArray) -> np.ndarray:
    """Pivot daily totals into a station-by-day matrix, with NaN where there is no total."""
    entries = series.flatten()
    unique_days, day_idx = np.unique(
        entries.field("day").to_numpy(), return_inverse=True
    )
    totals = np.full((len(series), len(unique_days)), np.nan)
    totals[series.value_parent_indices().to_numpy(), day_idx] = entries.field(
        "rain_total"
    ).to_numpy()
    return totals


def _pearson(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Compute row-wise Pearson correlation over pairwise-complete values, or NaN if either side is constant on them."""
    valid_mask = ~np.isnan(left) & ~np.isnan(right)
    x, y = (
        np.where(
            valid_mask, values - values.mean(axis=1, where=valid_mask, keepdims=True), 0
        )
        for values in (left, right)
    )
    denominator = np.sqrt((x * x).sum(axis=1) * (y * y).sum(axis=1))
    correlation = np.divide(
        (x * y).sum(axis=1),
        denominator,
        out=np.full(len(x), np.nan),
        where=denominator > 0,
    )
    return correlation.clip(-1, 1)
