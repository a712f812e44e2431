"""Streaming jobs that incrementally maintain tables derived from observations."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import array, col, explode, lit, when
from pyspark.sql.streaming import StreamingQuery

from rainledger.functions.clock import WEEK_MS, utc_week
from rainledger.jobs.updates import get_affected_folders, merge_into
from rainledger.operators import availability, outages, station_stats, status
from rainledger.schemas import (
    HOURLY_COUNTS,
    OBSERVATIONS,
    OUTAGES,
    STATION_STATS,
    STATION_STATUS,
)
from rainledger.sources.lake import Change, Lake
from rainledger.streaming.runner import FileSource, start_stream


def keep_station_stats(
    lake: Lake, inbox: FileSource, table: str = "live_station_stats"
) -> StreamingQuery:
    """Maintain missing-value counts per station. Spark tracks processed files, so no high-water mark is needed.

    Unlike the batch merge, this also counts rows whose ingestion timestamp is null or older than one already seen.
    """

    def process_batch(txn: Change, batch_df: DataFrame) -> None:
        counts_df = station_stats.recompute(batch_df)
        txn.overwrite(
            table, station_stats.add_counts(txn.read(table), counts_df, ["station"])
        )

    lake.create(table, STATION_STATS)
    stream_df = inbox.read(lake.spark, OBSERVATIONS).select("station", "value")
    return start_stream(stream_df, inbox, lake, table, process_batch)


def keep_hourly_counts(
    lake: Lake, inbox: FileSource, table: str = "hourly_counts"
) -> StreamingQuery:
    """Maintain missing-value counts per network and observation hour. Late rows update their event-time hour."""

    def with_week(counts_df: DataFrame) -> DataFrame:
        return counts_df.withColumn("week", utc_week(col("hour_start_ms")))

    def merge_counts(existing_df: DataFrame, counts_df: DataFrame) -> DataFrame:
        return with_week(
            station_stats.add_counts(
                existing_df, counts_df, ["network", "hour_start_ms"]
            )
        )

    def process_batch(txn: Change, batch_df: DataFrame) -> None:
        merge_into(
            txn, table, with_week(availability.hourly_counts(batch_df)), merge_counts
        )

    lake.create(table, HOURLY_COUNTS, partition_by="week")
    stream_df = inbox.read(lake.spark, OBSERVATIONS).select("station", "date", "value")
    return start_stream(stream_df, inbox, lake, table, process_batch)


def keep_station_status(
    lake: Lake, inbox: FileSource, table: str = "station_status"
) -> StreamingQuery:
    """Maintain the latest reading and the time of the last usable reading per station and datatype."""

    def process_batch(txn: Change, batch_df: DataFrame) -> None:
        txn.overwrite(table, status.latest(batch_df.unionByName(txn.read(table))))

    lake.create(table, STATION_STATUS)
    return start_stream(
        status.to_status_rows(inbox.read(lake.spark, OBSERVATIONS)),
        inbox,
        lake,
        table,
        process_batch,
    )


def keep_outages(
    lake: Lake,
    inbox: FileSource,
    table: str = "outages",
    max_gap_ms: int = outages.OUTAGE_GAP_MS,
) -> StreamingQuery:
    """Maintain outage intervals per station. A late row can extend an existing outage or merge two.

    Outages are partitioned by the last ``week`` in which a row could extend them, so each row
    requires rewriting its own week and the next. The rare outages longer than a week go in the
    null partition, which is rewritten in every batch.
    """

    def with_week(intervals_df: DataFrame) -> DataFrame:
        padded_start = col("start_ms") - max_gap_ms
        padded_end = col("end_ms") + max_gap_ms
        return intervals_df.withColumn(
            "week", when(padded_end - padded_start <= WEEK_MS, utc_week(padded_end))
        )

    def process_batch(txn: Change, intervals_df: DataFrame) -> None:
        weeks = array(
            utc_week(col("start_ms")), utc_week(col("start_ms") + WEEK_MS), lit(None)
        )
        affected_folders = get_affected_folders(
            txn, table, intervals_df.select(explode(weeks).alias("week"))
        )
        existing_df = txn.read(table, affected_folders).drop("week")
        txn.overwrite(
            table,
            with_week(
                outages.merge_outages(intervals_df.unionByName(existing_df), max_gap_ms)
            ),
            affected_folders,
        )

    lake.create(table, OUTAGES, partition_by="week")
    return start_stream(
        outages.get_missing_intervals(inbox.read(lake.spark, OBSERVATIONS)),
        inbox,
        lake,
        table,
        process_batch,
    )
