"""Queries that replay a table through a streaming job and return the job's output table."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from rainledger.functions.readings import StatsConfig
from rainledger.jobs.counts import rebuild_station_stats, require_no_drift
from rainledger.jobs.setup import DEFAULT_NAMES, create_tables
from rainledger.operators.audit import format_for_display
from rainledger.plans.context import create_scratch_lake
from rainledger.sources.tables import read_table
from rainledger.streaming import observations, source
from rainledger.streaming.replay import StreamingJob, replay


def _run_replay(
    spark: SparkSession,
    data_dir: str,
    table: str,
    job: StreamingJob,
    *unused_columns: str
) -> DataFrame:
    """Replay a table through a job and return its output. ``unused_columns`` are dropped before staging the input."""
    lake = create_scratch_lake(spark, data_dir)
    replay(
        read_table(spark, data_dir, table).drop(*unused_columns),
        lake,
        partial(job, table="result"),
    )
    return lake.read("result").drop("week")


def stream_station_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each station's missing counts, maintained from a file stream without a high-water mark."""
    return _run_replay(
        spark, data_dir, "observations", observations.keep_station_stats, "attributes"
    )


def stream_hourly_missing_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each network's missing rate per event-time hour, including arbitrarily late rows."""
    return _run_replay(
        spark, data_dir, "observations", observations.keep_hourly_counts, "attributes"
    )


def stream_station_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest reading and the time of the last valid one, per station and datatype."""
    return _run_replay(
        spark, data_dir, "observations", observations.keep_station_status, "attributes"
    )


def stream_outage_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each station's outage sessions, merged and extended as late rows arrive."""
    return _run_replay(
        spark, data_dir, "observations", observations.keep_outages, "attributes"
    )


def stream_distinct_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate the landed records, dropping redeliveries."""
    return _run_replay(
        spark, data_dir, "raw_records", source.keep_distinct_records, "attributes"
    )


def stream_source_error_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the API failure rate over 30-minute sliding windows, to distinguish outages from transient errors."""
    return _run_replay(spark, data_dir, "api_responses", source.keep_error_rate, "body")


def stream_ingest_responses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest each page exactly once as responses are logged, and return the records."""
    job = partial(
        source.ingest_responses,
        read_pulls=partial(read_table, spark, data_dir, "api_pulls"),
    )
    return format_for_display(_run_replay(spark, data_dir, "api_responses", job))


def stream_pages_to_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream logged pages into the fact table and station stats, then check the stats for drift and return them."""
    lake = create_scratch_lake(spark, data_dir, "observations")
    create_tables(lake)
    rebuild_station_stats(lake)
    read_pulls = partial(read_table, spark, data_dir, "api_pulls")
    job = partial(source.ingest_responses, read_pulls=read_pulls, feed=DEFAULT_NAMES)
    replay(read_table(spark, data_dir, "api_responses"), lake, job)
    require_no_drift(lake, counting=StatsConfig(null_is_station=True))
    return lake.read(DEFAULT_NAMES.station_stats)
