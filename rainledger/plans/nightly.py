"""Queries that run the nightly pipeline, its four stages and its crash recovery scenarios."""

import uuid
from datetime import date
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from rainledger.functions.clock import midnight_ms
from rainledger.functions.readings import StatsConfig
from rainledger.jobs import counts
from rainledger.jobs.drills import stopping_after_write
from rainledger.jobs.ingest import ingest_pulls, split_by_run
from rainledger.jobs.maintenance import plan_maintenance
from rainledger.jobs.nightly import run_nightly
from rainledger.jobs.setup import (
    DEFAULT_NAMES,
    LakeNames,
    check_registered_tables,
    create_tables,
    describe_tables,
    register_tables,
)
from rainledger.operators import audit, marks
from rainledger.operators.snapshots import RETENTION_DAYS
from rainledger.plans.context import AS_OF_MS, create_scratch_lake
from rainledger.schemas import INGESTION_TS_COL
from rainledger.session import new_scratch_path
from rainledger.sources.lake import Lake
from rainledger.sources.tables import read_table, read_tables


def full_etl_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run setup, ingestion of logged API pulls, merge and maintenance, and return the updated station stats."""
    lake = create_scratch_lake(
        spark, data_dir, "observations", "station_stats", "job_state"
    )
    run_nightly(lake, *read_tables(spark, data_dir, "api_pulls", "api_responses"))
    return lake.read(DEFAULT_NAMES.station_stats)


def create_lake_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run setup twice on a lake containing only the fact table and return the stored table schemas."""
    lake = create_scratch_lake(spark, data_dir, "observations")
    create_tables(lake)
    create_tables(lake)
    return describe_tables(lake)


def read_tables_by_name(
    spark: SparkSession, data_dir: str, schema: str = ""
) -> DataFrame:
    """Create, load, merge and rewrite the tables, querying them by name from a second session after each stage.

    Return the results for every stage. The tables are registered under a new schema unless ``schema`` is given.
    """
    names = LakeNames(schema=schema or f"{DEFAULT_NAMES.schema}_{uuid.uuid4().hex}")
    lake = create_scratch_lake(spark, data_dir)
    reader_session = spark.newSession()
    output_path = new_scratch_path(spark, "stages")

    def record_table_state(stage: str) -> None:
        check_registered_tables(reader_session, names).select(
            lit(stage).alias("stage"), "*"
        ).write.mode("append").parquet(output_path)

    register_tables(lake, names)
    record_table_state("created")
    with lake.change("append") as txn:
        txn.append(names.observations, read_table(spark, data_dir, "observations"))
    record_table_state("appended")
    counts.merge_station_stats(lake, names, StatsConfig(null_is_station=True))
    record_table_state("merged")
    with lake.change("rewrite") as txn:
        for table_name in (names.observations, names.station_stats):
            txn.overwrite(table_name, txn.read(table_name))
        register_tables(lake, names)
        record_table_state("staged")
    record_table_state("rewritten")
    return spark.read.parquet(output_path)


def ingest_api_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest all logged API pulls into an empty fact table and return the table."""
    lake = create_scratch_lake(spark, data_dir)
    create_tables(lake)
    ingest_pulls(lake, *read_tables(spark, data_dir, "api_pulls", "api_responses"))
    return audit.format_for_display(lake.read(DEFAULT_NAMES.observations))


def merge_station_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge observations above the stored high-water mark into the station stats and return the updated stats."""
    lake = create_scratch_lake(spark, data_dir, "station_stats", "job_state")
    counts.merge_station_stats(
        lake, observations=read_table(spark, data_dir, "observations")
    )
    return lake.read(DEFAULT_NAMES.station_stats)


def maintain_lake_tables(
    spark: SparkSession,
    data_dir: str,
    now_ms: int = AS_OF_MS,
    retention_days: float = RETENTION_DAYS,
) -> DataFrame:
    """Plan file compaction, snapshot expiration and orphan file removal for each lake table."""
    snapshots, files, objects = read_tables(
        spark, data_dir, "lake_snapshots", "lake_files", "lake_objects"
    )
    return plan_maintenance(
        snapshots,
        files,
        objects,
        new_scratch_path(spark, "maintenance"),
        now_ms,
        retention_days,
    )


def resume_ingest_after_stop(spark: SparkSession, data_dir: str) -> DataFrame:
    """Interrupt ingestion before it commits its second half, restart it twice and return the counts per run."""
    pulls, responses = read_tables(spark, data_dir, "api_pulls", "api_responses")
    lake = create_scratch_lake(spark, data_dir)
    create_tables(lake)
    with stopping_after_write(
        lake, DEFAULT_NAMES.observations, writes=len(split_by_run(pulls, 2))
    ) as failing_lake:
        ingest_pulls(failing_lake, pulls, responses, steps=2)
    for _ in range(2):
        ingest_pulls(Lake(spark, lake.root), pulls, responses)
    return audit.run_counts(lake.read(DEFAULT_NAMES.observations))


def resume_stats_after_stop(
    spark: SparkSession,
    data_dir: str,
    first_day: date = date(2010, 2, 1),
    second_day: date = date(2010, 3, 1),
) -> DataFrame:
    """Merge the fact table as of two cutoff dates, then in full, and return the stats and high-water mark.

    The second merge is interrupted between writing the stats and the high-water mark, then restarted.
    The third merge runs twice.
    """
    observations = read_table(spark, data_dir, "observations")
    first_snapshot, second_snapshot = (
        observations.filter(col(INGESTION_TS_COL) < midnight_ms(day))
        for day in (first_day, second_day)
    )
    lake = create_scratch_lake(spark, data_dir)
    create_tables(lake)
    merge_stats = partial(
        counts.merge_station_stats, counting=StatsConfig(null_is_station=True)
    )
    merge_result = merge_stats(lake, observations=first_snapshot)
    if not marks.filter_after_high_water_mark(
        second_snapshot, merge_result.up_to
    ).isEmpty():
        with stopping_after_write(lake, DEFAULT_NAMES.station_stats) as failing_lake:
            merge_stats(failing_lake, observations=second_snapshot)
    for snapshot in (second_snapshot, observations, observations):
        merge_stats(Lake(spark, lake.root), observations=snapshot)
    high_water_mark = marks.select_high_water_mark(
        lake.read(DEFAULT_NAMES.job_state), DEFAULT_NAMES.job
    )
    return lake.read(DEFAULT_NAMES.station_stats).withColumn(
        "mark_ms", high_water_mark.scalar()
    )
