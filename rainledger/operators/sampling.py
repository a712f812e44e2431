"""Reproducible random samples for manual review.

Each row gets a random arrival time and the earliest are selected, which gives a uniform sample. The
times come from a hash of the row's content, so row order and task retries do not affect them.
Duplicate rows would share a hash, so they are counted instead and their arrivals are generated
sequentially: with ``n`` copies remaining, the interarrival time is exponential with rate ``n``.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import (
    aggregate,
    col,
    count,
    explode,
    isnull,
    least,
    lit,
    log,
    row_number,
    sequence,
    shiftrightunsigned,
    xxhash64,
)

from rainledger.functions.readings import is_missing
from rainledger.operators.hot_keys import skew_safe_join
from rainledger.schemas import INGESTION_TS_COL

_STRATUM_COLUMNS = ("station", "is_missing")
_SAMPLE_COLUMNS = ("datatype", "date", "value", INGESTION_TS_COL)


def stratified_sample(
    observations: DataFrame, sample_size: int = 5, seed: int = 0
) -> DataFrame:
    """Sample up to ``sample_size`` missing and ``sample_size`` other rows per station, without replacement.

    A sampled row's ``weight`` is the number of input rows it represents.
    """
    population = observations.select(
        "station", is_missing().alias("is_missing"), *_SAMPLE_COLUMNS
    )
    # xxhash64 skips nulls, so include null indicators in the hash.
    row_hash = xxhash64(lit(seed), *population.columns, *map(isnull, _SAMPLE_COLUMNS))
    distinct_rows = (
        population.groupBy(*population.columns)
        .agg(count("*").alias("copies"))
        .withColumn("content", row_hash)
    )

    # A duplicate can be sampled only if its first copy is, so only a few candidates need exploding.
    candidates = _take_first_per_stratum(
        distinct_rows, _interarrival_time(lit(0)), sample_size
    )
    copies = candidates.withColumn(
        "copy",
        explode(sequence(lit(0), least("copies", lit(sample_size)).cast("int") - 1)),
    )
    arrival_time = aggregate(
        sequence(lit(0), "copy"),
        lit(0.0),
        lambda acc, index: acc + _interarrival_time(index),
    )
    sampled = _take_first_per_stratum(copies, arrival_time, sample_size).select(
        *population.columns
    )

    stratum_size = count("*")
    weights = population.groupBy(*_STRATUM_COLUMNS).agg(
        (stratum_size / least(stratum_size, lit(sample_size))).alias("weight")
    )
    return skew_safe_join(sampled, weights, _STRATUM_COLUMNS)


def _interarrival_time(copy_index: Column) -> Column:
    """Return the time between the arrivals of a row's previous copy and the one at 0-based ``copy_index``."""
    uniform = (shiftrightunsigned(xxhash64("content", copy_index), 11) + 1) / 2**53
    return -log(uniform) / (col("copies") - copy_index)


def _take_first_per_stratum(
    df: DataFrame, arrival_time: Column, limit: int
) -> DataFrame:
    # Spark applies the limit in every task before the shuffle, so no task receives a whole stratum.
    stratum_window = Window.partitionBy(*_STRATUM_COLUMNS).orderBy(
        arrival_time, *_SAMPLE_COLUMNS
    )
    return (
        df.withColumn("place", row_number().over(stratum_window))
        .filter(col("place") <= limit)
        .drop("place")
    )
