"""Column expressions for interpreting reading values and station ids."""

from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    col,
    count,
    count_if,
    substring_index,
    try_divide,
)

# Sentinel value that a gauge sends when it cannot take a reading.
MISSING_VALUE = 99999

RAIN = "RAIN"
SNOW = "SNOW"
LEVEL = "LEVEL"


@dataclass(frozen=True)
class StatsConfig:
    """Aggregation settings for a station counts table. All jobs on a table must use the same settings.

    ``decimals`` rounds the missing fraction. Use 1 for compatibility with a table populated by an SQL
    engine in which ``missing * 1.0 / total`` has a scale of 1. As in SQL, a null station matches no
    stored row, so every merge that includes one inserts a row, unless ``null_is_station`` is set.
    """

    marker: int = MISSING_VALUE
    decimals: int | None = None
    null_is_station: bool = False


DEFAULT_STATS_CONFIG = StatsConfig()


def is_missing(value_col: str = "value", marker: int = MISSING_VALUE) -> Column:
    """Return whether a value equals the missing-value sentinel. Returns false for null."""
    return col(value_col).eqNullSafe(marker)


def is_valid_amount() -> Column:
    """Return whether the value is a valid measurement: non-negative and below the missing-value sentinel."""
    return col("value").between(0, MISSING_VALUE - 1)


def is_wet() -> Column:
    """Return whether the value is a valid measurement above zero."""
    return col("value").between(1, MISSING_VALUE - 1)


def count_missing(marker: int = MISSING_VALUE) -> Column:
    """Return an aggregate that counts the rows containing the missing-value sentinel."""
    return count_if(is_missing(marker=marker))


def missing_counts(marker: int = MISSING_VALUE) -> list[Column]:
    """Return the ``total_observations`` and ``missing_observations`` aggregates."""
    return [
        count("*").alias("total_observations"),
        count_missing(marker).alias("missing_observations"),
    ]


def missing_share(
    missing: Column | str = "missing_observations",
    total: Column | str = "total_observations",
    decimals: int | None = None,
) -> Column:
    """Return the missing fraction from 0 to 1, or null if either count is null or the total is 0."""
    fraction = try_divide(missing, total)
    return fraction if decimals is None else F.round(fraction, decimals)


def network() -> Column:
    """Return a station's network: the id prefix before the first colon, or the full id if it has none."""
    return substring_index("station", ":", 1)


def format_attributes() -> Column:
    """Join the attributes with ``|`` for display. Null items become empty strings."""
    return array_join("attributes", "|", "")
