"""Queries that normalise, validate, append, upsert, publish and export records."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array_size, inline

from rainledger.jobs import readings
from rainledger.jobs.ingest import append_records
from rainledger.jobs.landing import quarantine_records
from rainledger.jobs.progress import export_new_rows
from rainledger.jobs.setup import DEFAULT_NAMES
from rainledger.operators import audit
from rainledger.operators.normalize import normalize
from rainledger.plans.context import AS_OF_MS, create_scratch_lake
from rainledger.schemas import READING_KEY, INGESTION_TS_COL
from rainledger.session import new_scratch_path
from rainledger.sources.tables import read_table


def normalize_records(
    spark: SparkSession, data_dir: str, ingestion_ts_ms: int = AS_OF_MS
) -> DataFrame:
    """Normalise raw records to the fact table schema, using a single ingestion timestamp."""
    records = normalize(read_table(spark, data_dir, "raw_records"), ingestion_ts_ms)
    attribute_count = array_size("attributes").cast("long").alias("attribute_count")
    return audit.format_for_display(
        records.select(
            "record_id",
            *READING_KEY,
            "attributes",
            attribute_count,
            "value",
            "value_rejected",
            INGESTION_TS_COL,
        )
    )


def quarantine_raw_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split raw records into valid and quarantined sets. Return one row per validation error, with its raw text."""
    output_path = new_scratch_path(spark, "checked-records")
    invalid_records = quarantine_records(
        read_table(spark, data_dir, "raw_records"),
        f"{output_path}/sound",
        f"{output_path}/quarantine",
    )
    return invalid_records.select("record_id", inline("faults"), "batch_ms")


def append_record_batches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append raw record batches to the fact table and return the total and appended counts per ingestion run."""
    lake = create_scratch_lake(spark, data_dir, "observations")
    report = append_records(lake, read_table(spark, data_dir, "raw_records"))
    return audit.append_report(lake.read(DEFAULT_NAMES.observations), report.appended)


def upsert_observations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert raw records into a table with one row per reading and return the merge action for each incoming key."""
    lake = create_scratch_lake(spark, data_dir)
    readings.seed_readings(lake, read_table(spark, data_dir, "observations"))
    return readings.upsert_records(lake, read_table(spark, data_dir, "raw_records"))


def current_observations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish and return the latest version of each reading."""
    lake = create_scratch_lake(spark, data_dir)
    return audit.format_for_display(
        readings.publish_current_rows(lake, read_table(spark, data_dir, "observations"))
    )


def export_new_observations(
    spark: SparkSession, data_dir: str, consumer: str = "weekly_report"
) -> DataFrame:
    """Export and return the observations ingested after a consumer's high-water mark."""
    lake = create_scratch_lake(spark, data_dir, "job_state")
    observations = read_table(spark, data_dir, "observations")
    return audit.format_for_display(
        export_new_rows(
            lake, consumer, new_scratch_path(spark, "export"), observations=observations
        )
    )
