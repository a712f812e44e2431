"""Replay a stored table through a streaming job for backfills or testing."""

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql.functions import floor, rand
from pyspark.sql.streaming import StreamingQuery

from rainledger.session import new_scratch_path, write_partitioned
from rainledger.sources.lake import Lake
from rainledger.sources.storage import Folder
from rainledger.streaming.runner import FileSource

StreamingJob = Callable[[Lake, FileSource], StreamingQuery]


def replay(df: DataFrame, lake: Lake, job: StreamingJob, num_batches: int = 3) -> None:
    """Feed all rows of ``df`` to a job in random batches to simulate late and out-of-order data.

    The job terminates after each batch and resumes from its checkpoint for the next.
    """
    scratch_folder = Folder(lake.spark, new_scratch_path(lake.spark, "replay"))
    batched_df = df.withColumn("delivery", floor(rand(seed=0) * num_batches))
    write_partitioned(batched_df, "delivery", f"{scratch_folder.path}/waiting")
    source = FileSource(scratch_folder.make_child("inbox"))
    for batch_index in range(num_batches):
        if scratch_folder.exists(f"waiting/delivery={batch_index}"):
            scratch_folder.rename(
                f"waiting/delivery={batch_index}", f"inbox/{batch_index}"
            )
        job(lake, source).awaitTermination()
