"""Audit queries for the fact table: ingestion volume, latency, revisions and data quality."""

from pyspark.sql import DataFrame, SparkSession

from rainledger.jobs.summaries import summarize_new_runs
from rainledger.operators import audit, sampling, sketches, versions
from rainledger.plans.context import create_scratch_lake
from rainledger.sources.tables import read_table


def ingestion_overview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the row count and the observation and ingestion time ranges, to verify that ingestion is running."""
    return audit.summarize_observations(read_table(spark, data_dir, "observations"))


def latest_ingested_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 20 most recently ingested rows, selected deterministically."""
    return audit.get_latest_rows(read_table(spark, data_dir, "observations"))


def ingestion_run_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize the data ingested by each run and how much of it was new."""
    return audit.run_summary(read_table(spark, data_dir, "observations"))


def observation_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile each fact table column: nulls, distinct values and frequency of the most common value."""
    return audit.profile(read_table(spark, data_dir, "observations"))


def observation_revisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every revision in which a later run filled in, withdrew or corrected a reading."""
    return versions.revisions(read_table(spark, data_dir, "observations"))


def missing_fill_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each network's fill rate and delay for missing readings, to assess whether refetching is worthwhile."""
    return versions.compute_fill_rates(read_table(spark, data_dir, "observations"))


def station_id_variants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find misspelled station IDs that split one station's counts, each with its canonical spelling."""
    return audit.find_station_id_variants(read_table(spark, data_dir, "observations"))


def arrival_delays(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute ingestion latency per observation day, to determine when a day can be considered complete."""
    return audit.arrival_delays(read_table(spark, data_dir, "observations"))


def attribute_flag_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count attribute flags by position, and how often each occurs with a missing value."""
    return audit.flag_counts(read_table(spark, data_dir, "observations"))


def station_review_sample(
    spark: SparkSession, data_dir: str, seed: int = 0
) -> DataFrame:
    """Draw a reproducible, weighted stratified sample of five missing and five other rows per station."""
    return sampling.stratified_sample(
        read_table(spark, data_dir, "observations"), seed=seed
    )


def approx_distinct_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store one sketch per run and estimate the cumulative distinct stations and readings after each run."""
    summaries = summarize_new_runs(
        create_scratch_lake(spark, data_dir),
        read_table(spark, data_dir, "observations"),
    )
    return sketches.estimate_distinct_growth(summaries)


def approx_heavy_stations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find heavy-hitter stations with over 2% of a run's rows, such as shared IDs or IDs resent in a loop."""
    return sketches.find_heavy_hitter_stations(
        read_table(spark, data_dir, "observations")
    )
