"""Streaming jobs that incrementally update tables from logged API responses and raw records."""

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, unix_millis
from pyspark.sql.streaming import StreamingQuery

from rainledger.functions.clock import utc_week
from rainledger.jobs.counts import append_and_update_stats
from rainledger.jobs.setup import LakeNames, create_tables
from rainledger.jobs.updates import (
    append_if_absent,
    delete_from,
    get_affected_folders,
    merge_into,
)
from rainledger.operators import source_health
from rainledger.operators.hot_keys import skew_safe_join, split_by_candidate_match
from rainledger.operators.normalize import to_valid_observations, rejected_records
from rainledger.operators.versions import has_key
from rainledger.schemas import (
    API_RESPONSES,
    DISTINCT_RECORDS,
    INGESTED_PAGES,
    OBSERVATIONS,
    PAGE_KEY,
    PAGE_OBSERVATIONS,
    RAW_RECORDS,
    READING_KEY,
    REJECTED_RECORDS,
    REQUEST_COUNTS,
    SEEN_REQUESTS,
    INGESTION_TS_COL,
)
from rainledger.session import cached, scratch_folder, write_and_read
from rainledger.sources.lake import Change, Lake
from rainledger.sources.pages import first_successes, explode_page_records, parse_pages
from rainledger.streaming.runner import FileSource, start_stream


def keep_distinct_records(
    lake: Lake, inbox: FileSource, table: str = "distinct_records"
) -> StreamingQuery:
    """Append records deduplicated by reading key and value, with no lateness limit. Corrections are kept."""
    dedup_keys = [*READING_KEY, "value"]

    def process_batch(change: Change, batch_df: DataFrame) -> None:
        append_if_absent(change, table, batch_df, dedup_keys)

    lake.create(table, DISTINCT_RECORDS, partition_by="week")
    records = to_valid_observations(
        inbox.read(lake.spark, RAW_RECORDS), col("batch_ms")
    ).filter(has_key())
    stream_df = records.select(*dedup_keys, utc_week(col("date")).alias("week"))
    return start_stream(stream_df, inbox, lake, table, process_batch)


def keep_error_rate(
    lake: Lake, inbox: FileSource, table: str = "error_rate"
) -> StreamingQuery:
    """Maintain the request error rate over 30-minute sliding windows.

    Attempts already counted are stored in ``<table>_requests``, so a duplicate log entry is never
    double-counted, however late it arrives.
    """
    seen_table = f"{table}_requests"

    def process_batch(change: Change, batch_df: DataFrame) -> None:
        new_requests = change.read(
            seen_table,
            append_if_absent(change, seen_table, batch_df, [*PAGE_KEY, "attempt"]),
        )
        merge_into(
            change,
            table,
            source_health.count_requests_by_window(new_requests),
            source_health.add_request_counts,
        )

    lake.create(seen_table, SEEN_REQUESTS, partition_by="week")
    lake.create(table, REQUEST_COUNTS)
    responses = inbox.read(lake.spark, API_RESPONSES).withColumn(
        "week", utc_week(unix_millis("requested_at"))
    )
    return start_stream(
        responses.select(*SEEN_REQUESTS.names), inbox, lake, table, process_batch
    )


def ingest_responses(
    lake: Lake,
    inbox: FileSource,
    read_pulls: Callable[[], DataFrame],
    table: str = "page_observations",
    feed: LakeNames | None = None,
) -> StreamingQuery:
    """Append each page's records exactly once as its responses are logged.

    Responses for unknown pulls are ignored. Pulls are reloaded for every batch so that a
    long-running stream picks up those created after it started.

    Each page uses its lowest-numbered successful attempt. If that arrives after a higher one, it
    replaces the records already written. ``<table>_pages`` tracks the attempt ingested for each page,
    along with its body if malformed, and ``<table>_rejected`` holds records with an invalid value.

    If ``feed`` is set, the records are also appended to the fact table it names, and its station stats
    and high-water mark are updated in the same commit. ``table`` then tracks each record's source page.
    """
    pages_table = f"{table}_pages"
    rejected_table = f"{table}_rejected"

    def process_batch(change: Change, batch_df: DataFrame) -> None:
        pull_timestamps = read_pulls().select("pull_id", INGESTION_TS_COL)
        batch_pulls = skew_safe_join(
            pull_timestamps, batch_df.select("pull_id").distinct(), ["pull_id"], "semi"
        )
        ingested_pages = change.read(
            pages_table, get_affected_folders(change, pages_table, batch_pulls)
        )
        pending_pages = skew_safe_join(
            _filter_new_or_superseding_pages(first_successes(batch_df), ingested_pages),
            pull_timestamps,
            ["pull_id"],
        )
        with cached(parse_pages(pending_pages)) as pages, scratch_folder(
            lake.spark, "superseded"
        ) as scratch_dir:
            superseded = pages.filter("supersedes").select(*PAGE_KEY, INGESTION_TS_COL)
            replaced_records = None
            if not superseded.isEmpty():
                superseded = write_and_read(
                    superseded.hint("rebalance"), f"{scratch_dir}/pages"
                )
                candidates, _ = split_by_candidate_match(
                    change.read(table, get_affected_folders(change, table, superseded)),
                    superseded,
                )
                replaced_records = candidates.join(
                    superseded, superseded.columns, "semi"
                ).select(*OBSERVATIONS.names)
                replaced_records = write_and_read(
                    replaced_records, f"{scratch_dir}/records"
                )
                for table_name in (table, pages_table, rejected_table):
                    delete_from(change, table_name, superseded)
            records = explode_page_records(pages, *PAGE_KEY, INGESTION_TS_COL)
            added = change.append(
                table,
                to_valid_observations(
                    records, col(INGESTION_TS_COL), *PAGE_KEY, "position"
                ),
            )
            change.append(rejected_table, rejected_records(records))
            change.append(pages_table, pages.select(*INGESTED_PAGES.names))
            if feed:
                append_and_update_stats(
                    change,
                    feed,
                    change.read(table, added).select(*OBSERVATIONS.names),
                    replaced_records,
                )

    if feed:
        create_tables(lake, feed)
    lake.create(table, PAGE_OBSERVATIONS, partition_by=INGESTION_TS_COL)
    lake.create(pages_table, INGESTED_PAGES, partition_by=INGESTION_TS_COL)
    lake.create(rejected_table, REJECTED_RECORDS, partition_by=INGESTION_TS_COL)
    return start_stream(
        inbox.read(lake.spark, API_RESPONSES), inbox, lake, table, process_batch
    )


def _filter_new_or_superseding_pages(
    incoming_pages: DataFrame, ingested_pages: DataFrame
) -> DataFrame:
    """Return pages that are new or have a lower attempt than the one ingested, flagging the latter in ``supersedes``."""
    ingested_attempt = col("taken_attempt")
    joined = incoming_pages.join(
        ingested_pages.select(*PAGE_KEY, col("attempt").alias("taken_attempt")),
        list(PAGE_KEY),
        "left",
    )
    pending_pages = joined.filter(
        ingested_attempt.isNull() | (col("attempt") < ingested_attempt)
    )
    return pending_pages.select(
        *incoming_pages.columns, ingested_attempt.isNotNull().alias("supersedes")
    )
