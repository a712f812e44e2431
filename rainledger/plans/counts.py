"""Queries for missing-observation stats and their high-water marks."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from rainledger.functions.clock import Period
from rainledger.jobs import counts, progress
from rainledger.jobs.setup import DEFAULT_NAMES, create_tables
from rainledger.operators import marks, station_stats, versions
from rainledger.plans.context import create_scratch_lake
from rainledger.sources.tables import read_table, read_tables


def recompute_station_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recompute each station's missing count and rate from the full fact table."""
    return station_stats.recompute(read_table(spark, data_dir, "observations"))


def station_deltas(
    spark: SparkSession, data_dir: str, job: str = DEFAULT_NAMES.job
) -> DataFrame:
    """Return the per-station count deltas that the next merge would apply."""
    observations, job_state = read_tables(spark, data_dir, "observations", "job_state")
    return station_stats.deltas(
        marks.filter_after_high_water_mark(
            observations, marks.select_high_water_mark(job_state, job).scalar()
        )
    )


def stats_drift_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the first 50 mismatches between stored and recomputed station stats. An empty result means no drift."""
    return station_stats.drift(
        *read_tables(spark, data_dir, "observations", "station_stats")
    )


def advance_high_water_mark(
    spark: SparkSession, data_dir: str, job: str = DEFAULT_NAMES.job
) -> DataFrame:
    """Advance a job's high-water mark to the latest ingestion timestamp and return the state of all jobs."""
    lake = create_scratch_lake(spark, data_dir, "job_state")
    progress.advance_watermark(
        lake, job, observations=read_table(spark, data_dir, "observations")
    )
    return lake.read(DEFAULT_NAMES.job_state)


def consumer_backlog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise each incremental job's backlog of unprocessed fact rows."""
    return marks.compute_backlog(
        *read_tables(spark, data_dir, "observations", "job_state")
    )


def repair_station_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile stored stats with the fact table up to their high-water mark and return the corrections."""
    lake = create_scratch_lake(spark, data_dir, "station_stats", "job_state")
    return counts.repair_station_stats(
        lake, observations=read_table(spark, data_dir, "observations")
    )


def retract_ingestion_run(
    spark: SparkSession, data_dir: str, day: date = date(2010, 3, 10)
) -> DataFrame:
    """Retract one day's ingestion runs and return the removed and remaining counts per affected station."""
    lake = create_scratch_lake(spark, data_dir, "observations")
    create_tables(lake)
    counts.rebuild_station_stats(lake)
    retracted = counts.retract_runs(lake, Period(day, day))
    return station_stats.summarize_retractions(
        retracted, lake.read(DEFAULT_NAMES.station_stats)
    )


def station_stats_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each station's cumulative counts and missing rate after every run that ingested rows for it."""
    return station_stats.history(read_table(spark, data_dir, "observations"))


def refresh_daily_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild daily stats up to their high-water mark, merge newer rows and return the changed station-days."""
    lake = create_scratch_lake(spark, data_dir, "job_state")
    observations = read_table(spark, data_dir, "observations")
    counts.rebuild_daily_stats(lake, observations=observations)
    return counts.refresh_daily_stats(lake, observations=observations)


def deduplicated_station_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each station's missing rate before and after deduplicating re-ingested rows."""
    return versions.compute_reingestion_effect(
        read_table(spark, data_dir, "observations")
    )
