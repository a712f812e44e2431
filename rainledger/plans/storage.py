"""Queries on the layout, snapshots and data files of lake tables."""

from pyspark.sql import DataFrame, SparkSession

from rainledger.jobs.layout import partition_by_day
from rainledger.operators import audit, data_files, snapshots
from rainledger.plans.context import AS_OF_MS, create_scratch_lake
from rainledger.session import new_scratch_path, write_and_read
from rainledger.sources.tables import read_table, read_tables


def compaction_plan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the partitions to compact and the target file count for each."""
    return data_files.compaction_plan(read_table(spark, data_dir, "lake_files"))


def repartition_by_observation_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rewrite the fact table partitioned by observation day, and return per-partition statistics."""
    lake = create_scratch_lake(spark, data_dir)
    return audit.day_counts(
        partition_by_day(lake, read_table(spark, data_dir, "observations"))
    )


def expired_snapshots(
    spark: SparkSession, data_dir: str, now_ms: int = AS_OF_MS
) -> DataFrame:
    """Return snapshots older than the retention period. A table's current snapshot never expires."""
    return snapshots.expired(read_table(spark, data_dir, "lake_snapshots"), now_ms)


def orphan_files(
    spark: SparkSession, data_dir: str, now_ms: int = AS_OF_MS
) -> DataFrame:
    """Write and return the list of files past the retention period that no snapshot references."""
    objects, files, lake_snapshots = read_tables(
        spark, data_dir, "lake_objects", "lake_files", "lake_snapshots"
    )
    return write_and_read(
        data_files.orphans(objects, files, lake_snapshots, now_ms),
        new_scratch_path(spark, "orphans"),
    )


def damaged_data_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return live data files that are missing from storage or have an unexpected size."""
    return data_files.find_damaged_files(
        *read_tables(spark, data_dir, "lake_files", "lake_objects")
    )


def storage_usage(
    spark: SparkSession, data_dir: str, now_ms: int = AS_OF_MS
) -> DataFrame:
    """Return each table's storage usage in bytes, split into live, history, staged and unreferenced files."""
    return data_files.summarize_storage_usage(
        *read_tables(spark, data_dir, "lake_objects", "lake_files"), now_ms
    )


def snapshot_sizes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the file, record and byte counts of every table snapshot."""
    return snapshots.sizes(
        *read_tables(spark, data_dir, "lake_snapshots", "lake_files")
    )


def table_write_amplification(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each table's write amplification (bytes written per byte appended), a measure of maintenance cost."""
    return snapshots.compute_write_amplification(
        *read_tables(spark, data_dir, "lake_snapshots", "lake_files")
    )


def snapshot_lineage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trace each snapshot's lineage back to its oldest reachable ancestor."""
    return snapshots.compute_lineage(read_table(spark, data_dir, "lake_snapshots"))
