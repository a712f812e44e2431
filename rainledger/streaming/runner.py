"""Read a directory as a stream and commit each micro-batch to a lake exactly once."""

import time
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from rainledger.errors import ConcurrentChangeError, LostCheckpointError
from rainledger.session import limit_scan_batch_size
from rainledger.sources.lake import Change, Lake
from rainledger.sources.storage import Folder

# Backoff in seconds after each commit conflict. The stream fails once these retries are exhausted.
CONFLICT_PAUSES = (0.1, 0.5, 2, 10, 30)


@dataclass(frozen=True)
class FileSource:
    """A directory of incoming Parquet files, with its rate limit and trigger interval.

    Without an ``interval`` such as ``"5 minutes"``, the stream processes the available files and stops.
    """

    folder: str
    files_per_batch: int | None = None
    interval: str | None = None

    def read(self, spark: SparkSession, schema: StructType) -> DataFrame:
        """Read incoming files, including those in subdirectories, as a streaming DataFrame."""
        # By default Spark ignores files that are a week older than the newest one it has seen.
        reader = spark.readStream.schema(schema).options(
            recursiveFileLookup=True, maxFileAge="36500d"
        )
        if self.files_per_batch:
            reader = reader.option("maxFilesPerTrigger", self.files_per_batch)
        return limit_scan_batch_size(reader.parquet(self.folder))


def start_stream(
    rows: DataFrame,
    inbox: FileSource,
    lake: Lake,
    name: str,
    process_batch: Callable[[Change, DataFrame], None],
) -> StreamingQuery:
    """Start or resume the stream ``name``, writing each micro-batch of ``rows`` with ``process_batch``.

    The Spark checkpoint is stored in the lake and records which files belong to each batch. The
    batch ID is committed atomically with the batch's writes, so a replayed batch is skipped. A batch
    that conflicts with a concurrent commit, such as the nightly compaction, is retried against the
    latest version a limited number of times.
    """
    checkpoint = Folder(lake.spark, f"{lake.root}/_streams/{name}")
    if name in lake.latest().stream_batches and not checkpoint.exists():
        raise LostCheckpointError(
            f"{checkpoint.path} is gone, so {name} cannot tell which files it has read"
        )

    def commit_batch(batch_df: DataFrame, batch_id: int) -> None:
        retry_delays = list(CONFLICT_PAUSES)
        while batch_id > lake.latest().stream_batches.get(name, -1):
            try:
                with lake.change(f"{name} batch {batch_id}") as change:
                    process_batch(change, batch_df)
                    change.record_batch(name, batch_id)
            except ConcurrentChangeError:
                if not retry_delays:
                    raise
                time.sleep(retry_delays.pop(0))

    trigger = (
        {"processingTime": inbox.interval} if inbox.interval else {"availableNow": True}
    )
    writer = rows.writeStream.option("checkpointLocation", checkpoint.path)
    return writer.foreachBatch(commit_batch).trigger(**trigger).start()
