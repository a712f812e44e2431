"""Queries on the paginated source API: pull outcomes and page contents."""

from pyspark.sql import DataFrame, SparkSession

from rainledger.jobs.ingest import log_outcomes, refetch_open_days
from rainledger.jobs.landing import unnest_page_files
from rainledger.jobs.setup import DEFAULT_NAMES, create_tables
from rainledger.operators import marks, paging, source_health
from rainledger.plans.context import AS_OF_MS, create_scratch_lake
from rainledger.schemas import PAGE_KEY
from rainledger.session import materialize, new_scratch_path
from rainledger.sources.page_files import save_page_files
from rainledger.sources.pages import RECORD_FIELDS, summarize_pages
from rainledger.sources.tables import read_table, read_tables


def pull_outcomes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each pull's pagination outcome and any shortfall against the reported record count."""
    return _load_pull_outcomes(spark, data_dir).select(
        "pull_id", *paging.OUTCOME_COLUMNS
    )


def refetch_ranges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the date ranges to refetch: those requested by failed pulls and not covered by any other pull."""
    return source_health.find_unfetched_ranges(_load_pull_outcomes(spark, data_dir))


def refetch_failed_pulls(
    spark: SparkSession, data_dir: str, ingestion_ts_ms: int = AS_OF_MS
) -> DataFrame:
    """Refetch each day missed by failed pulls, and return the backfilled and still-missing ranges."""
    pulls, responses, refetch_responses = read_tables(
        spark, data_dir, "api_pulls", "api_responses", "refetch_responses"
    )
    lake = create_scratch_lake(spark, data_dir)
    create_tables(lake)
    log_outcomes(lake, pulls, responses)
    _, ranges = refetch_open_days(lake, refetch_responses, ingestion_ts_ms)
    return ranges


def pulls_behind_mark(
    spark: SparkSession, data_dir: str, job_name: str = DEFAULT_NAMES.job
) -> DataFrame:
    """Return pulls at or below the high-water mark. Merges skip them, so ingesting one requires a count repair."""
    high_water_mark = marks.select_high_water_mark(
        read_table(spark, data_dir, "job_state"), job_name
    ).scalar()
    return source_health.find_pulls_behind_high_water_mark(
        _load_pull_outcomes(spark, data_dir), high_water_mark
    )


def _load_pull_outcomes(spark: SparkSession, data_dir: str) -> DataFrame:
    pulls, responses = read_tables(spark, data_dir, "api_pulls", "api_responses")
    return paging.with_outcomes(pulls, materialize(summarize_pages(responses), "pages"))


def page_retry_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each pull's retry statistics under the three-attempt limit, and the time lost to failed requests."""
    return source_health.build_retry_report(
        read_table(spark, data_dir, "api_responses")
    )


def daily_request_latency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return daily request counts and latencies, for tuning the timeout and monitoring quota usage."""
    return source_health.compute_daily_latency(
        read_table(spark, data_dir, "api_responses")
    )


def page_field_inventory(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the observed record fields and their JSON types, to detect schema drift early."""
    return source_health.build_field_inventory(
        read_table(spark, data_dir, "api_responses")
    )


def records_repeated_across_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return readings duplicated across pages of the same pull."""
    return source_health.find_cross_page_duplicates(
        read_table(spark, data_dir, "api_responses")
    )


def read_page_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Save the successful responses as files, and return the records read from those files."""
    scratch_dir = new_scratch_path(spark, "page-files")
    save_page_files(
        read_table(spark, data_dir, "api_responses"), f"{scratch_dir}/pages"
    )
    records = unnest_page_files(
        spark, f"{scratch_dir}/pages", f"{scratch_dir}/quarantine"
    )
    return records.select(
        *PAGE_KEY,
        "attempt",
        "position",
        *RECORD_FIELDS,
        "value_rejected",
        "reported_count",
    )
