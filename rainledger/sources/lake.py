"""Versioned Parquet tables with atomic multi-table commits.

Plain Spark cannot update a Parquet table or change two tables atomically, and the jobs need both:
readers must never see counts without their high-water mark, or a partially written pull. Jobs
therefore only write new folders, then commit a small manifest listing every table's folders::

    <root>/_versions/0000000007.json
    <root>/observations/load=<id>/ingestion_timestamp_ms=<timestamp>/part-*.parquet
    <root>/station_stats/load=<id>/part-*.parquet

All rows are read and written through Spark. A job that stops before committing leaves unreferenced
folders that are invisible to readers. Nothing is overwritten or deleted, so earlier versions stay
readable until maintenance expires them.
"""

import re
import uuid
from collections.abc import Callable, Collection, Iterator
from contextlib import contextmanager
from dataclasses import replace

from pyspark.sql import Column, DataFrame, DataFrameReader, SparkSession
from pyspark.sql.functions import col, explode, regexp_extract, when
from pyspark.sql.types import StructType

from rainledger.errors import (
    ConcurrentChangeError,
    MissingVersionError,
    SchemaMismatchError,
)
from rainledger.functions.clock import now_ms
from rainledger.session import (
    overridden,
    limit_scan_batch_size,
    limit_partition_size,
    write_partitioned,
)
from rainledger.sources.catalog import CatalogRegistration
from rainledger.sources.manifest import (
    HISTORY_SCHEMA,
    ManifestStore,
    Table,
    Version,
    version_number,
)
from rainledger.sources.storage import Folder

# Target file size for appends and compaction.
TARGET_FILE_BYTES = 512 * 1024**2
# Approximate ratio of shuffle size to Parquet size for the same rows.
_SHUFFLE_EXPANSION = 4

_TABLE_NAME_PATTERN = "[A-Za-z][A-Za-z0-9_]*"
_LOAD_COL = "load"
_VERSIONS_DIR = "_versions"
_NULL_PARTITION = "__HIVE_DEFAULT_PARTITION__"
_LISTING_PARALLELISM_CONF = "spark.sql.sources.parallelPartitionDiscovery.parallelism"
_ADVISORY_PARTITION_SIZE_CONF = "spark.sql.adaptive.advisoryPartitionSizeInBytes"

# Captures a data file's table name, folder and optional partition value.
_DATA_FILE_PATTERN = rf"/([^/]+)/({_LOAD_COL}=[0-9a-f]+(?:/[^/=]+=([^/]+))?)/[^/]+$"


def folder_of_file(path: Column) -> Column:
    """Extract a data file's folder in the format used by manifests."""
    return regexp_extract(path, _DATA_FILE_PATTERN, 2)


def folder_of(entry: str) -> str:
    """Return the folder of a manifest entry, which may reference a whole folder or a single file."""
    return entry.rpartition("/")[0] if entry.endswith(".parquet") else entry


def partition_of(entry: str) -> str | None:
    """Return a manifest entry's partition value as a string, or None if it is null or absent."""
    value = folder_of(entry).partition("/")[2].partition("=")[2]
    return None if value in ("", _NULL_PARTITION) else value


def get_partition_folders(table: Table, partitions: Collection[object]) -> list[str]:
    """Return a table's folders for the given partition values (integers, dates or None)."""
    partition_values = {None if value is None else str(value) for value in partitions}
    return [
        folder for folder in table.folders if partition_of(folder) in partition_values
    ]


def prune_folders_by_ingestion_ts(
    table: Table, predicate: Callable[[int], bool]
) -> list[str]:
    """Return the folders whose ingestion timestamp matches ``predicate``.

    Only folder names are checked, so pruned folders are never listed.
    """
    return [
        folder
        for folder in table.folders
        if (ingestion_ts := partition_of(folder)) and predicate(int(ingestion_ts))
    ]


class Lake:
    """Tables under one root folder, which acts as a database schema. ``clock`` supplies commit timestamps."""

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        target_file_bytes: int = TARGET_FILE_BYTES,
        clock: Callable[[], int] = now_ms,
    ):
        self.spark = spark
        self.root = root.rstrip("/")
        self.target_file_bytes = target_file_bytes
        self.clock = clock
        self.manifests = ManifestStore(spark, f"{self.root}/{_VERSIONS_DIR}")
        self.registration = CatalogRegistration(spark, self.root, self.latest)

    def latest(self) -> Version:
        """Return the latest version committed by any job."""
        return self.manifests.latest()

    def version(self, number: int | None = None) -> Version:
        """Return a retained version, defaulting to the latest."""
        latest = self.latest()
        if number is None or number == latest.number:
            return latest
        if not latest.oldest_kept <= number < latest.number:
            raise MissingVersionError(
                f"{self.root} keeps the versions {latest.oldest_kept} to {latest.number}"
            )
        return self.manifests.load(number)

    def history(self) -> DataFrame:
        """Return one row per retained version, with the ``folders`` of each of its ``tables``."""
        reader = (
            self.spark.read.format("json")
            .schema(HISTORY_SCHEMA)
            .option("mode", "FAILFAST")
        )
        return self._open(reader, self.manifests.kept_paths())

    def read(self, name: str, version: int | None = None) -> DataFrame:
        """Read a table snapshot at the latest or a given version. Later commits do not affect the result."""
        table = self.version(version).table(name)
        return self.read_folders(name, table, table.folders)

    def create(
        self, name: str, schema: StructType, partition_by: str | None = None
    ) -> None:
        """Create an empty table if it does not already exist."""
        with self.change(f"create {name}") as txn:
            txn.create(name, schema, partition_by)

    def create_views(self, version: int | None = None) -> None:
        """Register every table in the latest or a given version as a Spark SQL temporary view."""
        for name, table in self.version(version).tables.items():
            self.read_folders(name, table, table.folders).createOrReplaceTempView(name)

    def read_folders(
        self, name: str, table: Table, folders: Collection[str]
    ) -> DataFrame:
        """Read the given folders of a table. The result supports partition pruning."""
        if not folders:
            return self.spark.createDataFrame([], table.ddl).limit(0)
        base_path = f"{self.root}/{name}"
        reader = (
            self.spark.read.format("parquet")
            .schema(f"{table.ddl}, {_LOAD_COL} string")
            .option("basePath", base_path)
        )
        df = limit_partition_size(
            self._open(reader, [f"{base_path}/{folder}" for folder in folders])
        )
        return limit_scan_batch_size(df.select(*table.columns))

    def write_folders(self, name: str, table: Table, df: DataFrame) -> list[str]:
        """Write rows to new, uncommitted folders of a table and return those folders."""
        load_folder = f"{_LOAD_COL}={uuid.uuid4().hex}"
        path = f"{self.root}/{name}/{load_folder}"
        if table.partition_by is None:
            df.write.parquet(path)
            return [load_folder]
        write_partitioned(df, table.partition_by, path)
        entries = Folder(self.spark, path).names()
        return [
            f"{load_folder}/{entry}"
            for entry in entries
            if entry.startswith(f"{table.partition_by}=")
        ]

    def list_files(self, tables: dict[str, Table] | None = None) -> DataFrame:
        """List the data files of the given tables, defaulting to all tables in the latest version.

        Each row includes ``table_name``, ``folder`` and ``partition`` as strings. No data file is opened.
        """
        tables = self.latest().tables if tables is None else tables
        paths = [
            f"{self.root}/{name}/{folder}"
            for name, table in tables.items()
            for folder in table.folders
        ]
        files_df = self._open(
            self.spark.read.format("binaryFile").option("recursiveFileLookup", True),
            paths,
        )
        table_name, folder, partition = (
            regexp_extract("path", _DATA_FILE_PATTERN, group) for group in (1, 2, 3)
        )
        return files_df.filter(folder != "").select(
            "path",
            table_name.alias("table_name"),
            folder.alias("folder"),
            when(~partition.isin("", _NULL_PARTITION), partition).alias("partition"),
            col("length").alias("size_bytes"),
            col("modificationTime").alias("modified_at"),
        )

    def unused_files(self) -> Iterator[tuple[str, str | None, int, int]]:
        """Yield (path, table, size, modified time in ms) for each lake-managed file no retained version needs.

        This covers replaced data, orphan files from failed or killed writes, and expired manifests,
        whose table is None. Folders that are still referenced are not traversed.
        """
        oldest_retained = self.latest().oldest_kept
        tables_df = self.history().select(explode("tables").alias("name", "table"))
        referenced_df = tables_df.select(
            "name", explode("table.folders").alias("folder")
        ).distinct()
        referenced_paths = {
            f"{name}/{folder}" for name, folder in referenced_df.collect()
        }
        success_markers = {
            "/".join([*path.split("/")[:2], "_SUCCESS"]) for path in referenced_paths
        }

        def is_protected(path: str) -> bool:
            top_dir, _, subpath = path.partition("/")
            if top_dir == _VERSIONS_DIR:
                return (version_number(subpath) or 0) >= oldest_retained
            is_managed = re.fullmatch(
                f"{_TABLE_NAME_PATTERN}(/{_LOAD_COL}=.+)?", path, re.DOTALL
            )
            return not is_managed or path in referenced_paths or path in success_markers

        for path, size, modified_ms in Folder(self.spark, self.root).walk(is_protected):
            top_dir, _, subpath = path.partition("/")
            if subpath:
                yield f"{self.root}/{path}", (
                    None if top_dir == _VERSIONS_DIR else top_dir
                ), size, modified_ms

    @contextmanager
    def change(self, operation: str) -> Iterator["Change"]:
        """Open a transaction and commit its writes as one version if the block exits without an error."""
        txn = Change(self, self.latest(), operation)
        yield txn
        txn.publish()

    def _open(self, reader: DataFrameReader, paths: list[str]) -> DataFrame:
        # By default, Spark lists many folders with one task each, and the task overhead exceeds the listing cost.
        with overridden(
            self.spark,
            _LISTING_PARALLELISM_CONF,
            self.spark.sparkContext.defaultParallelism,
        ):
            return reader.load(paths)


class Change:
    """A transaction on a base version. Reads see that version plus the transaction's uncommitted writes."""

    def __init__(self, lake: Lake, base: Version, operation: str):
        self.lake = lake
        self.base = base
        self.operation = operation
        self._tables: dict[str, Table] = {}
        self._stream_batches: dict[str, int] = {}
        self._oldest_kept = 0

    def table(self, name: str) -> Table:
        """Return a table's metadata, including uncommitted writes."""
        return self._tables.get(name) or self.base.table(name)

    def read(self, name: str, folders: Collection[str] | None = None) -> DataFrame:
        """Read a table, optionally restricted to the given folders."""
        table = self.table(name)
        return self.lake.read_folders(
            name, table, table.folders if folders is None else folders
        )

    def create(
        self, name: str, schema: StructType, partition_by: str | None = None
    ) -> None:
        """Create an empty table if it does not already exist."""
        if not re.fullmatch(_TABLE_NAME_PATTERN, name):
            raise ValueError(
                f"a table name is a letter, then letters, digits or underscores: {name!r}"
            )
        if name not in self._tables and name not in self.base.tables:
            columns = {column.name: column.dataType.simpleString() for column in schema}
            self._tables[name] = Table(columns, partition_by, [])

    def append(self, name: str, df: DataFrame, rebalance: bool = True) -> list[str]:
        """Append rows to a table and return the new folders.

        Writes to a partitioned table are rebalanced first, so each small partition becomes one file
        and large ones are split into files near the target size that need no further compaction.
        Pass ``rebalance=False`` if ``df`` is already partitioned for writing.
        """
        table = self.table(name)
        if dict(df.dtypes) != table.columns:
            raise SchemaMismatchError(
                f"{name} holds {table.columns}, not {dict(df.dtypes)}"
            )
        if rebalance and table.partition_by:
            with overridden(
                df.sparkSession,
                _ADVISORY_PARTITION_SIZE_CONF,
                _SHUFFLE_EXPANSION * self.lake.target_file_bytes,
            ):
                return self.append(
                    name, df.hint("rebalance", table.partition_by), rebalance=False
                )
        new_folders = self.lake.write_folders(name, table, df.select(*table.columns))
        self.swap_folders(name, old=[], new=new_folders)
        return new_folders

    def swap_folders(
        self, name: str, old: Collection[str], new: Collection[str]
    ) -> None:
        """Replace folders in a table's metadata. The old files remain available to earlier versions."""
        table = self.table(name)
        removed_folders = set(old)
        retained_folders = [
            folder for folder in table.folders if folder not in removed_folders
        ]
        self._tables[name] = replace(table, folders=[*retained_folders, *new])

    def overwrite(
        self,
        name: str,
        df: DataFrame,
        folders: Collection[str] | None = None,
        rebalance: bool = True,
    ) -> None:
        """Overwrite a table, or only the given folders, with ``df``."""
        self.swap_folders(
            name, old=self.table(name).folders if folders is None else folders, new=[]
        )
        self.append(name, df, rebalance)

    def store(
        self, name: str, df: DataFrame, partition_by: str | None = None
    ) -> DataFrame:
        """Create or overwrite a table with ``df`` and return the stored rows."""
        self.create(name, df.schema, partition_by)
        self.overwrite(name, df)
        return self.read(name)

    def record_batch(self, stream_id: str, batch_id: int) -> None:
        """Record a stream's micro-batch ID in this transaction so that a replayed batch can be skipped."""
        self._stream_batches[stream_id] = batch_id

    def expire_before(self, number: int) -> None:
        """Expire versions before ``number``, making them unreadable and releasing their files for cleanup."""
        self._oldest_kept = number

    def publish(self) -> None:
        """Commit the pending changes as one version. Do nothing if there are none.

        Concurrent commits are preserved, provided they changed different tables.
        """
        changed_tables = {
            name: table
            for name, table in self._tables.items()
            if table != self.base.tables.get(name)
        }
        if (
            not changed_tables
            and not self._stream_batches
            and self._oldest_kept <= self.base.oldest_kept
        ):
            return
        version = self._on_top_of_latest(changed_tables)
        while not self.lake.manifests.add(version):
            version = self._on_top_of_latest(changed_tables)
        self.base, self._tables, self._stream_batches = version, {}, {}
        self.lake.registration.refresh()

    def _on_top_of_latest(self, changed_tables: dict[str, Table]) -> Version:
        latest = self.lake.latest()
        for name in changed_tables:
            if latest.tables.get(name) != self.base.tables.get(name):
                raise ConcurrentChangeError(
                    f"{name} was changed during '{self.operation}'"
                )
        return Version(
            number=latest.number + 1,
            operation=self.operation,
            committed_ms=self.lake.clock(),
            tables={**latest.tables, **changed_tables},
            stream_batches={**latest.stream_batches, **self._stream_batches},
            oldest_kept=max(latest.oldest_kept, self._oldest_kept),
        )
