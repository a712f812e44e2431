"""CLI command handlers. Their docstrings are used as help text."""

from argparse import Namespace
from dataclasses import fields
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import desc, timestamp_millis

from rainledger.errors import DriftError, FailedPullsError
from rainledger.functions.readings import StatsConfig
from rainledger.jobs import counts, readings
from rainledger.jobs.ingest import (
    IngestReport,
    Source,
    append_records,
    ingest_pulls,
    refetch_open_days,
)
from rainledger.jobs.layout import partition_by_day
from rainledger.jobs.maintenance import maintain_lake
from rainledger.jobs.nightly import run_nightly
from rainledger.jobs.progress import export_new_rows
from rainledger.jobs.setup import (
    LakeNames,
    create_tables,
    describe_tables,
    import_tables,
    open_lake,
    register_tables,
)
from rainledger.jobs.summaries import summarize_new_runs
from rainledger.models.imputation import impute_rain
from rainledger.operators import audit, station_stats
from rainledger.plans import all_queries
from rainledger.session import cached
from rainledger.sources.endpoint import HttpEndpoint, ServiceConfig
from rainledger.sources.lake import Lake
from rainledger.sources.pulls import build_date_ranges, plan_pulls
from rainledger.sources.tables import read_table, read_tables
from rainledger.streaming import observations, source
from rainledger.streaming.runner import FileSource

STREAMS = {
    "station-stats": observations.keep_station_stats,
    "hourly-counts": observations.keep_hourly_counts,
    "station-status": observations.keep_station_status,
    "outages": observations.keep_outages,
    "distinct-records": source.keep_distinct_records,
    "error-rate": source.keep_error_rate,
    "responses": source.ingest_responses,
}

DERIVED_TABLES = {
    "current_observations": readings.publish_current_rows,
    "observations_by_day": partition_by_day,
    "readings": readings.seed_readings,
    "run_sketches": summarize_new_runs,
    "rain_estimates": impute_rain,
}

_SHOWN_ROWS = 50


def run(spark: SparkSession, options: Namespace) -> None:
    """Set up, ingest, merge and maintain, stopping at the first stage that fails."""
    lake, names = _open(spark, options)
    pulls_df, ingest_source = _build_pulls_and_source(spark, options)
    report = run_nightly(
        lake,
        pulls_df,
        ingest_source,
        names,
        _build_stats_config(options),
        options.retention_days,
    )
    _require_no_failures(report.ingested)


def setup(spark: SparkSession, options: Namespace) -> None:
    """Create any missing tables and describe all stored tables."""
    lake, names = _open(spark, options)
    create_tables(lake, names)
    if options.register:
        register_tables(lake, names)
    _show(describe_tables(lake))


def import_data(spark: SparkSession, options: Namespace) -> None:
    """Copy existing fact, count and state tables into the warehouse."""
    lake, names = _open(spark, options)
    tables = {
        name: read_table(spark, options.data, name)
        for name in ("observations", "station_stats", "job_state")
    }
    import_tables(lake, names, **tables)


def ingest(spark: SparkSession, options: Namespace) -> None:
    """Read paginated API pulls and append their records to the fact table."""
    lake, names = _open(spark, options)
    _require_no_failures(
        ingest_pulls(
            lake, *_build_pulls_and_source(spark, options), names, options.steps
        )
    )


def refetch(spark: SparkSession, options: Namespace) -> None:
    """Backfill the days requested by failed pulls that no other pull has covered."""
    lake, names = _open(spark, options)
    service = _build_service(options)
    report, ranges_df = refetch_open_days(
        lake, service, options.stamp_ms, names, options.page_limit, options.by_day
    )
    _show(ranges_df)
    _require_no_failures(report)


def append(spark: SparkSession, options: Namespace) -> None:
    """Normalise the landed batches in the raw_records table and append them to the fact table."""
    lake, names = _open(spark, options)
    _show(
        audit.run_counts(
            append_records(
                lake, read_table(spark, options.data, "raw_records"), names
            ).appended
        )
    )


def merge(spark: SparkSession, options: Namespace) -> None:
    """Merge new observations into the station counts and advance the high-water mark."""
    counts.merge_station_stats(
        *_open(spark, options), counting=_build_stats_config(options)
    )


def merge_daily(spark: SparkSession, options: Namespace) -> None:
    """Merge new observations into the daily station counts, building the table first if it is missing."""
    counts.refresh_daily_stats(*_open(spark, options))


def derive(spark: SparkSession, options: Namespace) -> None:
    """Publish a table derived from the fact table."""
    lake, names = _open(spark, options)
    job = DERIVED_TABLES[options.table]
    if job is summarize_new_runs:
        summarize_new_runs(lake, names=names)
    else:
        job(lake, lake.read(names.observations), table=options.table)


def upsert(spark: SparkSession, options: Namespace) -> None:
    """Upsert the raw_records table into the derived, deduplicated readings table."""
    lake, _ = _open(spark, options)
    _show(
        readings.upsert_records(lake, read_table(spark, options.data, "raw_records"))
        .groupBy("action")
        .count()
    )


def maintain(spark: SparkSession, options: Namespace) -> None:
    """Compact the tables, expire old versions and list the files that may be removed."""
    maintain_lake(*_open(spark, options), retention_days=options.retention_days)


def check(spark: SparkSession, options: Namespace) -> None:
    """Summarise the ingested data and fail if the station counts differ from a full recompute."""
    lake, names = _open(spark, options)
    version = lake.latest().number
    observations_df = lake.read(names.observations, version)
    stats_df = lake.read(names.station_stats, version)
    _show(audit.summarize_observations(observations_df))
    _show(audit.get_latest_rows(observations_df))
    with cached(
        station_stats.drift(observations_df, stats_df, _build_stats_config(options))
    ) as drift_df:
        if not drift_df.isEmpty():
            _show(drift_df)
            raise DriftError(f"{names.station_stats} differs from a recompute")


def repair(spark: SparkSession, options: Namespace) -> None:
    """Reconcile the station counts with the fact table up to the high-water mark."""
    _show(
        counts.repair_station_stats(
            *_open(spark, options), counting=_build_stats_config(options)
        )
    )


def retract(spark: SparkSession, options: Namespace) -> None:
    """Retract the runs ingested in a date range from the fact table and the station counts."""
    lake, names = _open(spark, options)
    _show(
        audit.run_counts(
            counts.retract_runs(lake, options.days, names, _build_stats_config(options))
        )
    )


def export(spark: SparkSession, options: Namespace) -> None:
    """Export the observations a consumer has not yet received, then advance its high-water mark."""
    lake, names = _open(spark, options)
    export_new_rows(lake, options.consumer, options.folder, names)


def stream(spark: SparkSession, options: Namespace) -> None:
    """Run a streaming job that updates a table from files arriving in a folder."""
    lake, names = _open(spark, options)
    job = STREAMS[options.kind]
    if job is source.ingest_responses:
        job = partial(
            job,
            read_pulls=partial(read_table, spark, options.pulls, "api_pulls"),
            feed=names,
        )
    job(
        lake, FileSource(options.inbox, options.files_per_batch, options.interval)
    ).awaitTermination()


def history(spark: SparkSession, options: Namespace) -> None:
    """Show the latest table versions and the job that committed each."""
    lake, _ = _open(spark, options)
    versions_df = lake.history().select(
        "number", timestamp_millis("committed_ms").alias("committed_at"), "operation"
    )
    _show(versions_df.orderBy(desc("number")))


def sql(spark: SparkSession, options: Namespace) -> None:
    """Run a Spark SQL query on the tables."""
    lake, _ = _open(spark, options)
    lake.create_views(options.version)
    _write_or_show(spark.sql(options.statement, dict(options.param)), options)


def query(spark: SparkSession, options: Namespace) -> None:
    """Run a predefined query on a folder of Parquet tables or a warehouse schema."""
    _write_or_show(
        all_queries()[options.name](spark, options.data, **dict(options.param)), options
    )


def _open(spark: SparkSession, options: Namespace) -> tuple[Lake, LakeNames]:
    names = LakeNames(
        **{field.name: getattr(options, field.name) for field in fields(LakeNames)}
    )
    return open_lake(spark, options.warehouse, names), names


def _build_stats_config(options: Namespace) -> StatsConfig:
    return StatsConfig(
        null_is_station=options.null_is_station, decimals=options.share_decimals
    )


def _build_pulls_and_source(
    spark: SparkSession, options: Namespace
) -> tuple[DataFrame, Source]:
    if options.logged:
        pulls_df, responses_df = read_tables(
            spark, options.logged, "api_pulls", "api_responses"
        )
        return pulls_df, responses_df
    ranges_df = build_date_ranges(spark, options.dataset, options.days)
    return plan_pulls(
        ranges_df, options.stamp_ms, options.first_offset, options.page_limit
    ), _build_service(options)


def _build_service(options: Namespace) -> ServiceConfig:
    return ServiceConfig(
        HttpEndpoint(options.url, options.token),
        options.connections,
        options.retry_pause,
    )


def _require_no_failures(report: IngestReport) -> None:
    if report.failed_pulls:
        raise FailedPullsError(
            f"{report.failed_pulls} of {report.pulls} pulls failed; refetch asks for their days"
        )


def _write_or_show(rows: DataFrame, options: Namespace) -> None:
    if options.output:
        rows.write.parquet(options.output)
    else:
        _show(rows)


def _show(rows: DataFrame) -> None:
    rows.show(_SHOWN_ROWS, truncate=False)
