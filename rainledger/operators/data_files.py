"""Reconcile the data files referenced in table metadata with the object storage listing.

``files`` may contain duplicate rows and reference a file under different URI schemes (``s3``,
``s3a``, ...). Paths are always matched without the scheme; otherwise live files would look orphaned.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    col,
    count,
    greatest,
    lit,
    regexp_replace,
    when,
)

from rainledger.functions.clock import ceil_div
from rainledger.operators.hot_keys import skew_safe_join
from rainledger.operators.snapshots import (
    RETENTION_DAYS,
    get_referenced_files,
    is_live,
    is_past_retention,
)
from rainledger.sources.lake import TARGET_FILE_BYTES

# Files below this size are candidates for compaction.
SMALL_FILE_BYTES = 100 * 1024**2

_PARTITION_KEYS = ("table_name", "partition_ms")


def location(path_col: str) -> Column:
    """Strip the URI scheme (everything up to and including the first ``://``) from a path."""
    return regexp_replace(path_col, r"(?s)\A.*?://", "").alias("location")


def target_files(size_bytes: Column, target_bytes: int = TARGET_FILE_BYTES) -> Column:
    """Return the number of output files needed for ``size_bytes``, with a minimum of one."""
    return greatest(ceil_div(size_bytes, target_bytes), lit(1))


def _live_files(files: DataFrame) -> DataFrame:
    return (
        files.filter(is_live())
        .select("file_path", *_PARTITION_KEYS, "size_bytes", "record_count")
        .distinct()
    )


def find_fragmented_partitions(
    files: DataFrame,
    partition_cols: Sequence[str],
    extra_agg: Column,
    small_file_bytes: int,
    target_bytes: int,
) -> DataFrame:
    """Find partitions with multiple small files, computing ``extra_agg`` over those files.

    ``files`` must already be deduplicated.
    """
    return (
        files.filter(col("size_bytes") < small_file_bytes)
        .groupBy(*partition_cols)
        .agg(
            count("*").alias("small_files"),
            F.sum("size_bytes").alias("small_bytes"),
            extra_agg,
            target_files(F.sum("size_bytes"), target_bytes).alias("target_files"),
        )
        .filter(col("small_files") > 1)
    )


def compaction_plan(
    files: DataFrame,
    small_file_bytes: int = SMALL_FILE_BYTES,
    target_bytes: int = TARGET_FILE_BYTES,
) -> DataFrame:
    """Return the partitions with multiple small live files and the target file count for compacting them."""
    record_count = F.sum("record_count").alias("record_count")
    return find_fragmented_partitions(
        _live_files(files),
        _PARTITION_KEYS,
        record_count,
        small_file_bytes,
        target_bytes,
    )


def files_to_compact(
    files: DataFrame, small_file_bytes: int = SMALL_FILE_BYTES
) -> DataFrame:
    """Return the small live files in the partitions selected by :func:`compaction_plan`."""
    plan = compaction_plan(files, small_file_bytes).select(
        *_PARTITION_KEYS, "target_files"
    )
    return skew_safe_join(
        _live_files(files).filter(col("size_bytes") < small_file_bytes),
        plan,
        _PARTITION_KEYS,
    )


def orphans(
    objects: DataFrame,
    files: DataFrame,
    snapshots: DataFrame,
    now_ms: int,
    retention_days: float = RETENTION_DAYS,
) -> DataFrame:
    """Find objects in table directories that are past retention and unreferenced by any table's ``snapshots``.

    Recent objects are excluded because they may belong to an in-progress write.
    """
    referenced = (
        get_referenced_files(files, snapshots).select(location("file_path")).distinct()
    )
    expired = objects.filter(
        col("table_name").isNotNull()
        & is_past_retention("modified_at", now_ms, retention_days)
    )
    candidates = expired.select("path", "table_name", "size_bytes", location("path"))
    return candidates.join(referenced, "location", "anti").drop("location")


def find_damaged_files(files: DataFrame, objects: DataFrame) -> DataFrame:
    """Find live files that are missing from storage (``absent``) or have a size mismatch (``wrong_size``)."""
    live_files = (
        files.filter(is_live())
        .select("file_path", "table_name", "size_bytes", "record_count")
        .distinct()
    )
    expected = live_files.select("*", location("file_path"))
    actual = objects.select(location("path"), "size_bytes")
    unmatched = expected.join(actual, ["location", "size_bytes"], "anti")
    actual_sizes = actual.groupBy("location").agg(
        F.max("size_bytes").alias("found_bytes")
    )
    return unmatched.join(actual_sizes, "location", "left").select(
        "file_path",
        "table_name",
        when(col("found_bytes").isNull(), "absent")
        .otherwise("wrong_size")
        .alias("problem"),
        col("size_bytes").alias("expected_bytes"),
        "found_bytes",
        "record_count",
    )


def summarize_storage_usage(
    objects: DataFrame,
    files: DataFrame,
    now_ms: int,
    retention_days: float = RETENTION_DAYS,
) -> DataFrame:
    """Summarize each table's storage usage by ``category``: live, history, staged or unreferenced."""
    referenced = files.groupBy(location("file_path")).agg(
        bool_or(is_live()).alias("live")
    )
    category = (
        when(col("live"), "live")
        .when(~col("live"), "history")
        .when(col("table_name").isNull(), "staged")
        .otherwise("unreferenced")
    )
    bytes_past_retention = when(
        is_past_retention("modified_at", now_ms, retention_days), col("size_bytes")
    ).otherwise(0)
    return (
        objects.select("*", location("path"))
        .join(referenced, "location", "left")
        .groupBy("table_name", category.alias("category"))
        .agg(
            count("*").alias("object_count"),
            F.sum("size_bytes").alias("size_bytes"),
            F.sum(bytes_past_retention).alias("old_bytes"),
        )
    )
