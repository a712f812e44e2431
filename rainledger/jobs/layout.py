"""Compact and repartition tables. A rewrite is committed only if its rows match the source."""

import logging
import math
from collections.abc import Collection, Iterator
from dataclasses import replace
from itertools import accumulate

import pyarrow as pa
from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    collect_list,
    concat_ws,
    count,
    isnull,
    lit,
    pmod,
    substring_index,
    xxhash64,
)
from pyspark.sql.types import AtomicType

from rainledger.errors import VerificationError
from rainledger.functions.clock import utc_day
from rainledger.operators.audit import run_counts
from rainledger.operators.data_files import SMALL_FILE_BYTES, find_fragmented_partitions
from rainledger.operators.hot_keys import skew_safe_join
from rainledger.schemas import INGESTION_TS_COL
from rainledger.session import TASK_BYTES
from rainledger.sources.lake import Lake, folder_of, get_partition_folders, partition_of
from rainledger.sources.manifest import Table, Version

log = logging.getLogger(__name__)

# Compaction commits after writing roughly this many files, which limits the work lost on failure.
FILES_PER_STEP = 2_000


def compact_tables(
    lake: Lake,
    tables: Collection[str] | None = None,
    small_bytes: int = SMALL_FILE_BYTES,
    target_bytes: int | None = None,
    since: Version | None = None,
    files_per_step: int = FILES_PER_STEP,
) -> bool:
    """Compact the small files in each partition of the given tables (all tables by default).

    Selects the same files as ``compaction_plan``; larger files are neither read nor rewritten.
    Partitions unchanged since version ``since`` are not listed. Other jobs may run concurrently:
    their appends are preserved, and if one replaces files being compacted, that batch is skipped
    until the next compaction. Returns True if no batch was skipped.
    """
    version = lake.latest()
    target_bytes = target_bytes or lake.target_file_bytes
    names = version.tables if tables is None else tables
    before = since.tables if since else {}
    files = lake.list_files(
        {
            name: _filter_changed_partitions(version.table(name), before.get(name))
            for name in names
        }
    )
    files = files.withColumn(
        "file", concat_ws("/", "folder", substring_index("path", "/", -1))
    )
    keys = ["table_name", "partition"]
    fragmented = find_fragmented_partitions(
        files, keys, collect_list("file").alias("merged"), small_bytes, target_bytes
    )
    # Only file names are collected, which the driver already holds for any files Spark lists or reads.
    partitions, complete = fragmented.collect(), True
    large_files = (
        partitions
        and files.filter(col("size_bytes") >= small_bytes)
        .select("table_name", "file")
        .collect()
    )
    for name in names:
        retained_files = [row.file for row in large_files if row.table_name == name]
        for batch in _batch_partitions(
            [row for row in partitions if row.table_name == name], files_per_step
        ):
            complete &= _compact_partitions(
                lake, name, version.table(name), batch, retained_files, target_bytes
            )
    return complete


def _filter_changed_partitions(table: Table, before: Table | None) -> Table:
    added_folders = set(table.folders).difference(before.folders if before else [])
    return replace(
        table,
        folders=get_partition_folders(table, set(map(partition_of, added_folders))),
    )


def _batch_partitions(
    partitions: list[Row], files_per_step: int
) -> Iterator[list[Row]]:
    batch, file_count = [], 0
    for partition in partitions:
        batch.append(partition)
        file_count += partition.target_files
        if file_count >= files_per_step or partition is partitions[-1]:
            yield batch
            batch, file_count = [], 0


def _compact_partitions(
    lake: Lake,
    name: str,
    table: Table,
    partitions: list[Row],
    large_files: list[str],
    target_bytes: int,
) -> bool:
    """Compact the partitions' small files with one scan and one shuffle, then verify and commit the result."""
    small_files = [file for partition in partitions for file in partition.merged]
    rows = lake.read_folders(name, table, small_files)
    new_folders = lake.write_folders(
        name, table, _repartition_by_target_file(rows, table, partitions, target_bytes)
    )
    require_same_rows(rows, lake.read_folders(name, table, new_folders))

    affected_folders = set(map(folder_of, small_files))
    old_entries, retained_files = (
        [entry for entry in entries if folder_of(entry) in affected_folders]
        for entries in (table.folders, large_files)
    )
    with lake.change(f"compact {name}") as change:
        if not set(old_entries) <= set(change.table(name).folders):
            log.info(
                "Left partitions of %s as they are, because another job rewrote them meanwhile",
                name,
            )
            return False
        change.swap_folders(name, old_entries, [*retained_files, *new_folders])
    log.info("Compacted %d partitions of %s", len(partitions), name)
    return True


def _repartition_by_target_file(
    rows: DataFrame, table: Table, partitions: list[Row], target_bytes: int
) -> DataFrame:
    """Distribute each partition's rows evenly across tasks, according to its target file count."""
    spark = rows.sparkSession
    file_counts = [partition.target_files for partition in partitions]
    # Output files share a task only when they are very small.
    tasks_by_size = math.ceil(
        sum(partition.small_bytes for partition in partitions)
        / min(target_bytes, TASK_BYTES)
    )
    num_tasks = min(
        sum(file_counts), max(tasks_by_size, spark.sparkContext.defaultParallelism)
    )
    plan = {
        "_partition": pa.array(
            [partition.partition for partition in partitions], pa.string()
        ),
        "_first": list(accumulate(file_counts[:-1], initial=0)),
        "_files": file_counts,
    }
    # A batch has no more partitions than files, which bounds the broadcast size.
    plan_df = broadcast(spark.createDataFrame(pa.table(plan)))
    partition_value = col(table.partition_by) if table.partition_by else lit(None)
    hashed_df = rows.withColumns(
        {
            "_partition": partition_value.cast("string"),
            "_draw": xxhash64("_metadata.file_size", "_metadata.row_index"),
        }
    )
    file_id = (col("_first") + pmod("_draw", "_files")).cast("int")
    assigned_df = skew_safe_join(hashed_df, plan_df, ["_partition"]).select(
        *table.columns, file_id.alias("_file")
    )
    return assigned_df.repartitionById(num_tasks, "_file").drop("_file")


def compaction_report(lake: Lake, table: str, version_before: int) -> DataFrame:
    """Return a fact table's current counts per run, with ``files_before`` and ``files_after`` compaction."""
    latest = lake.latest()
    report = run_counts(lake.read(table, latest.number))
    for name, version in (
        ("files_before", lake.version(version_before)),
        ("files_after", latest),
    ):
        files = lake.list_files({table: version.tables[table]})
        file_counts = files.groupBy(
            col("partition").cast("long").alias(INGESTION_TS_COL)
        ).agg(count("*").alias(name))
        report = skew_safe_join(report, file_counts, [INGESTION_TS_COL], "left")
    return report


def partition_by_day(
    lake: Lake, observations: DataFrame, table: str = "observations_by_day"
) -> DataFrame:
    """Publish and return a copy of the facts partitioned by UTC ``day`` of observation.

    This enables partition pruning for date range queries, which must scan every run of the fact table.
    """
    rows = observations.withColumn("day", utc_day(col("date")))
    with lake.change("partition by day") as change:
        stored = change.store(table, rows, partition_by="day")
        require_same_rows(rows, stored)
    return stored


def require_same_rows(source: DataFrame, target: DataFrame) -> None:
    """Raise unless both DataFrames have the same rows, including duplicates, by row count and sum of row hashes.

    This takes one scan of each side and does not shuffle rows.
    """
    # xxhash64 skips nulls, so also hash their positions, using null flags and complex columns cast to string.
    complex_cols = [
        col(field.name).cast("string")
        for field in source.schema
        if not isinstance(field.dataType, AtomicType)
    ]
    row_hash = xxhash64(
        *source.columns, *map(isnull, source.columns), *complex_cols
    ).cast("decimal(20,0)")
    aggregates = count("*").alias("rows"), F.sum(row_hash).alias("digest")
    expected, actual = source.agg(*aggregates).union(target.agg(*aggregates)).collect()
    if expected != actual:
        raise VerificationError(
            f"the rewrite holds {actual}, but its source {expected}"
        )
