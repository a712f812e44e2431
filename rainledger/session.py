"""SparkSession setup and helpers for intermediate results that survive executor loss."""

import atexit
import math
import shutil
import tempfile
import threading
import uuid
from collections.abc import Iterator, Mapping
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from rainledger.sources.storage import Folder

CHECKPOINT_DIR_CONF = "spark.checkpoint.dir"

_READER_BATCH_SIZE_CONF = "spark.sql.parquet.columnarReaderBatchSize"
# A full page is over 100 KB, so Spark's default batch of 4,096 rows would use half a gigabyte per task.
_BODIES_PER_BATCH = 256

# This much Parquet holds about a million readings, which take over 100 MB when sorted or grouped.
TASK_BYTES = 4 * 1024**2
_FILES_PER_TASK = 32
_MAX_PARTITION_BYTES_CONF = "spark.sql.files.maxPartitionBytes"
_OPEN_COST_CONF = "spark.sql.files.openCostInBytes"
_SHUFFLE_PARTITIONS_CONF = "spark.sql.shuffle.partitions"
_INITIAL_PARTITIONS_CONF = "spark.sql.adaptive.coalescePartitions.initialPartitionNum"
_MIN_PARTITIONS_CONF = "spark.sql.adaptive.coalescePartitions.minPartitionNum"

# Maximum open files per write task. Each open file buffers one row group in memory.
_MAX_OPEN_FILES = 64

# Maps (session, setting) to the original value followed by the active overrides.
_OVERRIDES: dict[tuple[SparkSession, str], list[str | None]] = {}
_OVERRIDES_LOCK = threading.Lock()


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session for these jobs. Any session with adaptive query execution also works."""
    builder = SparkSession.builder.appName("rainledger")
    if master:
        builder = builder.master(master)
    defaults = {
        "spark.ui.enabled": "false",
        "spark.ui.showConsoleProgress": "false",
        "spark.sql.session.timeZone": "UTC",
        "spark.sql.adaptive.enabled": "true",
        "spark.sql.adaptive.skewJoin.enabled": "true",
        "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
        # Recording the Python call site of every column expression makes plans slow to build.
        "spark.python.sql.dataFrameDebugging.enabled": "false",
        # Lets a task that writes to a single partition skip the sort before writing.
        "spark.sql.maxConcurrentOutputFileWriters": "2",
        # Streaming and iterative jobs reuse more plans than Spark's codegen cache holds by default.
        "spark.sql.codegen.cache.maxEntries": "2000",
    }
    return builder.config(map={**defaults, **(settings or {})}).getOrCreate()


def build_local_session(
    cores: int, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a local session tuned to use all its cores, even on tables of a few megabytes."""
    local_defaults = {
        "spark.sql.artifact.isolation.enabled": "false",
        "spark.sql.shuffle.partitions": str(cores),
        "spark.sql.files.openCostInBytes": "256k",
        "spark.sql.adaptive.coalescePartitions.minPartitionSize": "128k",
    }
    return build_session(f"local[{cores}]", {**local_defaults, **(settings or {})})


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the session's configured number of shuffle partitions."""
    return int(spark.conf.get(_SHUFFLE_PARTITIONS_CONF))


@contextmanager
def overridden(spark: SparkSession, setting: str, value: object) -> Iterator[None]:
    """Temporarily override a Spark SQL setting. Overrides from multiple threads may overlap."""
    with _OVERRIDES_LOCK:
        values = _OVERRIDES.setdefault(
            (spark, setting), [spark.conf.get(setting, None)]
        )
        values.append(str(value))
        spark.conf.set(setting, str(value))
    try:
        yield
    finally:
        with _OVERRIDES_LOCK:
            del values[len(values) - 1 - values[::-1].index(str(value))]
            if values[-1] is None:
                spark.conf.unset(setting)
            else:
                spark.conf.set(setting, values[-1])
            if len(values) == 1:
                del _OVERRIDES[spark, setting]


def limit_scan_batch_size(rows: DataFrame) -> DataFrame:
    """Cap the Parquet reader batch size if ``rows`` has a ``body`` column, so batches fit in memory.

    Spark has no per-scan option for this and reads the setting only at execution time, so the
    smaller batch size stays in effect for the session.
    """
    settings = rows.sparkSession.conf
    if (
        "body" in rows.columns
        and int(settings.get(_READER_BATCH_SIZE_CONF)) > _BODIES_PER_BATCH
    ):
        settings.set(_READER_BATCH_SIZE_CONF, _BODIES_PER_BATCH)
    return rows


def limit_partition_size(df: DataFrame) -> DataFrame:
    """Configure the session for one input and shuffle partition per ``TASK_BYTES`` of a large Parquet scan.

    Spark sizes tasks by compressed bytes, and readings compress so well that a default split holds
    tens of millions of rows. As with the batch size, the settings persist for the session. They only
    ever shrink partitions, and are left unchanged if the table needs at most one task per core.
    """
    spark = df.sparkSession
    # The size estimate reuses the scan's existing file listing.
    num_partitions = math.ceil(
        int(str(df._jdf.queryExecution().analyzed().stats().sizeInBytes())) / TASK_BYTES
    )
    if num_partitions <= spark.sparkContext.defaultParallelism:
        return df
    for setting, max_bytes in (
        (_MAX_PARTITION_BYTES_CONF, TASK_BYTES),
        (_OPEN_COST_CONF, TASK_BYTES // _FILES_PER_TASK),
    ):
        if _parse_byte_size(spark.conf.get(setting)) > max_bytes:
            spark.conf.set(setting, max_bytes)
    # Unlike a target size, a minimum partition count still applies when an append requests large files.
    for setting, default in (
        (_SHUFFLE_PARTITIONS_CONF, get_shuffle_partitions(spark)),
        (_INITIAL_PARTITIONS_CONF, num_partitions),
        (_MIN_PARTITIONS_CONF, 0),
    ):
        if int(spark.conf.get(setting, None) or default) < num_partitions:
            spark.conf.set(setting, num_partitions)
    return df


def _parse_byte_size(size: str) -> int:
    """Parse a size string such as ``128MB``, ``256k`` or ``4096`` into bytes."""
    size = size.strip().lower().removesuffix("b")
    return int(size.rstrip("kmgtp")) * 1024 ** ("kmgtp".find(size[-1]) + 1)


def get_shared_folder(spark: SparkSession) -> str:
    """Return the folder that ``spark.checkpoint.dir`` names, which every executor can reach.

    Only a local session without the setting gets a temporary folder, which ends with the process.
    """
    sc = spark.sparkContext
    checkpoint_dir = spark.conf.get(CHECKPOINT_DIR_CONF, None) or sc.getCheckpointDir()
    if checkpoint_dir is None:
        if sc.master.partition("[")[0] != "local":
            raise ValueError(
                f"set {CHECKPOINT_DIR_CONF} to a folder that all executors share"
            )
        checkpoint_dir = tempfile.mkdtemp(prefix="rainledger-")
        atexit.register(shutil.rmtree, checkpoint_dir, ignore_errors=True)
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(checkpoint_dir)
    return checkpoint_dir.rstrip("/")


def new_scratch_path(spark: SparkSession, label: str) -> str:
    """Return a unique scratch path in the shared directory, namespaced by application ID."""
    return f"{_get_application_folder(spark)}/{label}-{uuid.uuid4().hex}"


@contextmanager
def scratch_folder(spark: SparkSession, label: str) -> Iterator[str]:
    """Create a temporary directory under the shared directory, and delete it when the block exits."""
    with Folder(spark, _get_application_folder(spark)).temporary_child(label) as path:
        yield path


def _get_application_folder(spark: SparkSession) -> str:
    return f"{get_shared_folder(spark)}/{spark.sparkContext.applicationId}"


def write_partitioned(rows: DataFrame, partition_column: str, path: str) -> None:
    """Write rows to a new Parquet directory, partitioned by ``partition_column``.

    Concurrent writers avoid the per-task sort that Spark does by default. Row groups are kept
    small so that open files use little memory and large files can be split across many tasks.
    """
    with overridden(
        rows.sparkSession, "spark.sql.maxConcurrentOutputFileWriters", _MAX_OPEN_FILES
    ):
        rows.write.option("parquet.block.size", TASK_BYTES).partitionBy(
            partition_column
        ).parquet(path)


def write_and_read(rows: DataFrame, path: str) -> DataFrame:
    """Write rows to a new Parquet directory and read them back."""
    rows.write.parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


def materialize(rows: DataFrame, label: str) -> DataFrame:
    """Materialize ``rows`` to Parquet, so they are computed once and later reads benefit from column pruning."""
    return write_and_read(rows, new_scratch_path(rows.sparkSession, label))


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Persist ``rows`` for the duration of a ``with`` block.

    Partitioning and lineage are preserved, so partitions on a lost executor are recomputed.
    """
    rows.persist()
    try:
        yield rows
    finally:
        rows.unpersist()


def checkpoint(rows: DataFrame) -> DataFrame:
    """Checkpoint ``rows`` to the shared directory, truncating lineage for iterative algorithms."""
    get_shared_folder(rows.sparkSession)
    return rows.checkpoint()
