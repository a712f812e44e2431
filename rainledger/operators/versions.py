"""Deduplicate readings and track their versions.

The fact table is append-only, so a re-ingested reading (station, datatype and date) has multiple
rows. Its current row has the latest ingestion timestamp, then the largest value, with nulls lowest.
Deduplication uses aggregation, so duplicates are combined map-side before the shuffle.
"""

from decimal import Decimal

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    count,
    lag,
    lit,
    max_by,
    struct,
    when,
)

from rainledger.functions.readings import (
    MISSING_VALUE,
    format_attributes,
    count_missing,
    is_missing,
    missing_share,
    network,
)
from rainledger.operators.hot_keys import left_join_large_table
from rainledger.operators.normalize import to_valid_observations
from rainledger.schemas import READING_KEY, INGESTION_TS_COL

# Ingestion timestamps are within 10**18 ms of the Unix epoch. Values are nullable 64-bit integers.
_NULL_TIMESTAMP_SENTINEL = -(10**18)
_NULL_VALUE_SENTINEL = Decimal(-(2**63) - 1)
_VALUE_RADIX = Decimal(2**64 + 1)


def has_key() -> Column:
    """Return whether all columns of the reading key are non-null."""
    return (
        col("station").isNotNull()
        & col("datatype").isNotNull()
        & col("date").isNotNull()
    )


def _latest_value() -> Column:
    """Select the latest value, packing timestamp and value into one decimal to avoid a sort-based aggregation."""
    ingestion_ts = coalesce(INGESTION_TS_COL, lit(_NULL_TIMESTAMP_SENTINEL))
    ordering_key = ingestion_ts * lit(_VALUE_RADIX) + coalesce(
        "value", lit(_NULL_VALUE_SENTINEL)
    )
    return max_by("value", ordering_key).alias("value")


def get_latest_values(observations: DataFrame) -> DataFrame:
    """Return one row per reading with its latest ``value``."""
    return observations.filter(has_key()).groupBy(*READING_KEY).agg(_latest_value())


def get_latest_series(observations: DataFrame, datatype: str) -> DataFrame:
    """Return the latest ``value`` per ``station`` and ``date`` for one datatype."""
    datatype_rows = observations.filter(has_key() & (col("datatype") == datatype))
    return datatype_rows.groupBy("station", "date").agg(_latest_value())


def current_rows(observations: DataFrame, *derived_cols: str) -> DataFrame:
    """Return each reading's full current row, with its number of ``copies`` and ``first_stamp_ms``.

    Ties on ingestion timestamp and value are broken by attributes, so the result is deterministic.
    ``derived_cols`` lists additional columns to keep, which must be determined by the reading key.
    """
    version = struct(
        INGESTION_TS_COL, "value", format_attributes().alias("shown"), "attributes"
    )
    by_reading = observations.filter(has_key()).groupBy(*derived_cols, *READING_KEY)
    latest_versions = by_reading.agg(
        F.max(version).alias("row"),
        count("*").alias("copies"),
        F.min(INGESTION_TS_COL).alias("first_stamp_ms"),
    )
    return latest_versions.select(
        *READING_KEY,
        "row.attributes",
        "row.value",
        f"row.{INGESTION_TS_COL}",
        "copies",
        "first_stamp_ms",
        *derived_cols,
    )


def latest_records(raw_records: DataFrame) -> DataFrame:
    """Return each reading's latest valid raw record by batch, breaking ties by highest ``record_id``."""
    valid_records = to_valid_observations(
        raw_records, col("batch_ms"), "record_id"
    ).filter(has_key())
    version = struct(INGESTION_TS_COL, "record_id", "attributes", "value")
    return (
        valid_records.groupBy(*READING_KEY)
        .agg(F.max(version).alias("row"))
        .select(*READING_KEY, "row.*")
    )


def classify_upserts(source: DataFrame, target: DataFrame) -> DataFrame:
    """Classify :func:`latest_records` as ``insert``, ``update`` or ``same`` against a target with one row per reading."""
    stored = target.select(
        *READING_KEY, col("value").alias("old_value"), lit(True).alias("stored")
    )
    action = (
        when(col("stored").isNull(), "insert")
        .when(col("old_value").eqNullSafe(col("value")), "same")
        .otherwise("update")
    )
    return left_join_large_table(source, stored, READING_KEY).select(
        *READING_KEY,
        action.alias("action"),
        "old_value",
        col("value").alias("new_value"),
        "record_id",
    )


def revisions(observations: DataFrame) -> DataFrame:
    """Return each reading's value changes between runs, classified as ``filled``, ``withdrawn`` or ``corrected``.

    If a run has multiple values for a reading, the largest is used.
    """
    valid_rows = observations.filter(has_key() & col(INGESTION_TS_COL).isNotNull())
    versions = valid_rows.groupBy(*READING_KEY, INGESTION_TS_COL).agg(
        F.max("value").alias("new_value")
    )
    # Each reading has one row per run, so window partition size is bounded by the number of runs.
    version_window = Window.partitionBy(*READING_KEY).orderBy(INGESTION_TS_COL)
    transitions = versions.select(
        *READING_KEY,
        INGESTION_TS_COL,
        lag(INGESTION_TS_COL).over(version_window).alias("previous_stamp_ms"),
        lag("new_value").over(version_window).alias("old_value"),
        "new_value",
    )
    new_value = col("new_value")
    has_changed = col("previous_stamp_ms").isNotNull() & ~new_value.eqNullSafe(
        col("old_value")
    )
    change_type = (
        when(new_value.isNull() | is_missing("new_value"), "withdrawn")
        .when(is_missing("old_value"), "filled")
        .otherwise("corrected")
    )
    return transitions.filter(has_changed).withColumn("kind", change_type)


def compute_fill_rates(observations: DataFrame) -> DataFrame:
    """Count each network's initially missing readings and how many a later run filled in.

    ``mean_fill_ms`` is the mean time from a filled reading's first missing value to its first valid one.
    """
    ingestion_ts = col(INGESTION_TS_COL)
    by_reading = observations.filter(has_key() & ingestion_ts.isNotNull()).groupBy(
        *READING_KEY
    )
    first_seen = by_reading.agg(
        F.min(when(is_missing(), ingestion_ts)).alias("missing_at"),
        F.min(when(col("value") != MISSING_VALUE, ingestion_ts)).alias("usable_at"),
    )
    fill_delay = col("usable_at") - col("missing_at")
    initially_missing = first_seen.filter(
        col("missing_at").isNotNull() & (fill_delay.isNull() | (fill_delay > 0))
    )
    return initially_missing.groupBy(network().alias("network")).agg(
        count("*").alias("missing_readings"),
        count(fill_delay).alias("filled_readings"),
        (count(fill_delay) / count("*")).alias("filled_share"),
        avg(fill_delay).alias("mean_fill_ms"),
    )


def compute_reingestion_effect(observations: DataFrame) -> DataFrame:
    """Compare each station's missing ratio over all ingested rows with its ratio over current rows only."""
    by_reading = observations.filter(has_key()).groupBy(*READING_KEY)
    reading_counts = by_reading.agg(
        count("*").alias("rows"), count_missing().alias("missing_rows"), _latest_value()
    )
    station_counts = reading_counts.groupBy("station").agg(
        F.sum("rows").alias("ingested_rows"),
        F.sum("missing_rows").alias("ingested_missing"),
        count("*").alias("readings"),
        count_missing().alias("missing_readings"),
    )
    return station_counts.withColumns(
        {
            "ingested_pct": missing_share("ingested_missing", "ingested_rows"),
            "reading_pct": missing_share("missing_readings", "readings"),
        }
    )


def get_first_arrivals(observations: DataFrame) -> DataFrame:
    """Return one row per reading with its earliest ingestion timestamp."""
    valid_rows = observations.filter(has_key() & col(INGESTION_TS_COL).isNotNull())
    return valid_rows.groupBy(*READING_KEY).agg(
        F.min(INGESTION_TS_COL).alias(INGESTION_TS_COL)
    )
