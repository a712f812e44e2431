"""Table maintenance: compaction, version expiry, and listing files that are safe to delete.

These jobs never delete files. They write lists for the storage owner to act on.
"""

import logging
from functools import reduce

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    concat_ws,
    explode,
    least,
    lit,
    regexp_replace,
)
from pyspark.sql.pandas.types import to_arrow_schema

from rainledger.errors import VerificationError
from rainledger.jobs.layout import compact_tables
from rainledger.jobs.setup import DEFAULT_NAMES, LakeNames
from rainledger.operators import data_files
from rainledger.operators.snapshots import (
    RETENTION_DAYS,
    retention_cutoff_ms,
    with_expiry,
)
from rainledger.schemas import REMOVABLE_FILES
from rainledger.session import write_and_read
from rainledger.sources.lake import Lake

log = logging.getLogger(__name__)

# The last compacted version is checkpointed under this key, in the same way as a streaming batch ID.
_LAST_COMPACTION_KEY = "last compaction"


def maintain_lake(
    lake: Lake,
    names: LakeNames = DEFAULT_NAMES,
    now_ms: int | None = None,
    retention_days: float = RETENTION_DAYS,
) -> None:
    """Compact what changed since the last call, expire old versions, and publish the list of removable files."""
    now_ms = lake.clock() if now_ms is None else now_ms
    start_version = lake.latest()
    last_compacted = start_version.stream_batches.get(_LAST_COMPACTION_KEY, 0)
    since = (
        lake.version(last_compacted)
        if last_compacted >= start_version.oldest_kept
        else None
    )
    complete = compact_tables(
        lake,
        [name for name in start_version.tables if name != names.removable_files],
        since=since,
    )
    expire_versions(lake, now_ms, retention_days)
    with lake.change("list removable files") as change:
        removable = unused_files(lake, now_ms, retention_days)
        _require_unreferenced(lake, removable)
        change.store(names.removable_files, removable)
        if complete:
            change.record_batch(_LAST_COMPACTION_KEY, start_version.number)


def expire_versions(
    lake: Lake, now_ms: int, retention_days: float = RETENTION_DAYS
) -> None:
    """Expire versions committed before the retention cutoff. The current version is always retained."""
    with lake.change("expire versions") as change:
        recent = lake.history().filter(
            col("committed_ms") >= retention_cutoff_ms(now_ms, retention_days)
        )
        (oldest_retained,) = recent.agg(
            least(F.min("number"), lit(change.base.number))
        ).first()
        change.expire_before(oldest_retained)
    log.info("Versions of %s are kept from %d on", lake.root, oldest_retained)


def unused_files(
    lake: Lake, now_ms: int, retention_days: float = RETENTION_DAYS
) -> DataFrame:
    """Return old files that no retained version references. Newer files may belong to an in-progress write."""
    cutoff_ms = retention_cutoff_ms(now_ms, retention_days)
    old_files = [
        dict(zip(REMOVABLE_FILES.names, file, strict=True))
        for *file, file_ms in lake.unused_files()
        if file_ms < cutoff_ms
    ]
    return lake.spark.createDataFrame(
        pa.Table.from_pylist(old_files, to_arrow_schema(REMOVABLE_FILES)),
        REMOVABLE_FILES,
    )


def _require_unreferenced(lake: Lake, removable: DataFrame) -> None:
    """Raise if a retained version, such as one committed during the listing, references a listed file."""
    if removable.isEmpty():
        return
    tables = lake.history().select(explode("tables").alias("name", "table"))
    entries = tables.select("name", explode("table.folders").alias("entry"))
    referenced_paths = entries.select(
        concat_ws("/", lit(lake.root), "name", "entry").alias("place")
    )
    candidate_paths = removable.withColumn(
        "place", explode(array("path", regexp_replace("path", "/[^/]*$", "")))
    )
    if conflict := candidate_paths.join(referenced_paths, "place", "semi").first():
        raise VerificationError(f"a kept version needs {conflict.path}")


def plan_maintenance(
    snapshots: DataFrame,
    files: DataFrame,
    objects: DataFrame,
    folder: str,
    now_ms: int,
    retention_days: float = RETENTION_DAYS,
) -> DataFrame:
    """Plan maintenance for any number of lake tables from their metadata and a storage listing.

    Writes ``files_to_compact``, ``kept_snapshots`` and ``objects_to_remove`` into ``folder``, and
    returns their totals per table. An object is removable if it is old and no retained version references it.
    """
    to_compact = write_and_read(
        data_files.files_to_compact(files), f"{folder}/files_to_compact"
    )
    unexpired = with_expiry(snapshots, now_ms, retention_days).filter("NOT expired")
    retained_snapshots = write_and_read(
        unexpired.select(*snapshots.columns), f"{folder}/kept_snapshots"
    )
    removable = data_files.orphans(
        objects, files, retained_snapshots, now_ms, retention_days
    )
    to_remove = write_and_read(removable, f"{folder}/objects_to_remove")

    metric_dfs = [
        to_compact.selectExpr("table_name", "1 AS files_to_compact"),
        snapshots.selectExpr("table_name", "1 AS snapshots_expired"),
        retained_snapshots.selectExpr(
            "table_name", "-1 AS snapshots_expired", "1 AS snapshots_kept"
        ),
        to_remove.selectExpr(
            "table_name", "1 AS objects_to_remove", "size_bytes AS bytes_to_remove"
        ),
        files.select("table_name"),
        objects.select("table_name").dropna(),
    ]
    metrics = reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True),
        metric_dfs,
    )
    sums = [coalesce(F.sum(name), lit(0)).alias(name) for name in metrics.columns[1:]]
    return metrics.groupBy("table_name").agg(*sums)
