"""Create the schema and its tables, import existing data, and describe the stored tables."""

from dataclasses import dataclass
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array, count, inline, lit, struct

from rainledger.errors import TableInUseError
from rainledger.functions.readings import MISSING_VALUE
from rainledger.schemas import JOB_STATE, OBSERVATIONS, INGESTION_TS_COL, STATION_STATS
from rainledger.sources.lake import Lake


@dataclass(frozen=True)
class LakeNames:
    """Names of the schema, its tables and the jobs that track a watermark."""

    schema: str = "gauges"
    observations: str = "observations"
    station_stats: str = "station_stats"
    job_state: str = "job_state"
    pull_log: str = "api_pulls"
    planned_pulls: str = "planned_pulls"
    response_log: str = "api_responses"
    rejected_records: str = "rejected_records"
    rejected_landed: str = "rejected_landed_records"
    removable_files: str = "removable_files"
    daily_stats: str = "daily_stats"
    run_sketches: str = "run_sketches"
    job: str = "station_missing_stats"
    daily_job: str = "station_daily_stats"


DEFAULT_NAMES = LakeNames()

# Duplicate stats rows are grouped first, since every merge may have added one for the null station.
_CATALOG_CHECK_SQL = """
WITH recomputed AS (
    SELECT station, count(*) AS total, count_if(value = :marker) AS missing FROM IDENTIFIER(:facts) GROUP BY station
), stored AS (
    SELECT station, total_observations AS total, missing_observations AS missing, count(*) AS copies
    FROM IDENTIFIER(:stats) GROUP BY ALL
)
SELECT
    (SELECT coalesce(sum(total), 0) FROM recomputed) AS fact_rows,
    (SELECT coalesce(sum(copies), 0) FROM stored) AS stats_rows,
    (SELECT max(last_ingestion_timestamp_ms) FROM IDENTIFIER(:state) WHERE pipeline_name = :job) AS mark_ms,
    (SELECT coalesce(sum(coalesce(copies, 1)), 0) FROM recomputed AS r FULL JOIN stored AS s USING (station)
     WHERE NOT (r.total = s.total AND r.missing = s.missing) <=> true) AS drift_rows
"""


def open_lake(
    spark: SparkSession, warehouse: str, names: LakeNames = DEFAULT_NAMES
) -> Lake:
    """Return the schema's lake in a warehouse folder. Nothing is written until its first table is created."""
    return Lake(spark, f"{warehouse.rstrip('/')}/{names.schema}")


def create_tables(lake: Lake, names: LakeNames = DEFAULT_NAMES) -> None:
    """Create the fact, aggregate and state tables if they do not exist. Existing tables are unchanged."""
    with lake.change("create tables") as change:
        change.create(names.observations, OBSERVATIONS, partition_by=INGESTION_TS_COL)
        change.create(names.station_stats, STATION_STATS)
        change.create(names.job_state, JOB_STATE)


def register_tables(lake: Lake, names: LakeNames = DEFAULT_NAMES) -> None:
    """Create the fact, aggregate and state tables if needed, and register them in the session's catalog.

    Every session that shares the catalog then sees the latest commit, with the stats always
    consistent with their watermark. Registering again does not modify any data.
    """
    create_tables(lake, names)
    lake.registration.create(
        names.schema, [[names.observations], [names.station_stats, names.job_state]]
    )


def check_registered_tables(
    spark: SparkSession, names: LakeNames = DEFAULT_NAMES
) -> DataFrame:
    """Reconcile the registered tables in plain SQL. Return one row with row counts, watermark and drift count."""
    tables = {
        "facts": names.observations,
        "stats": names.station_stats,
        "state": names.job_state,
    }
    qualified_names = {
        role: f"`{names.schema}`.`{name}`" for role, name in tables.items()
    }
    return spark.sql(
        _CATALOG_CHECK_SQL,
        {**qualified_names, "job": names.job, "marker": MISSING_VALUE},
    )


def import_tables(
    lake: Lake,
    names: LakeNames = DEFAULT_NAMES,
    *,
    observations: DataFrame | None = None,
    station_stats: DataFrame | None = None,
    job_state: DataFrame | None = None,
) -> None:
    """Import external tables into the lake in a single commit. Raises if a target was already written to."""
    sources = [
        (names.observations, observations, OBSERVATIONS, INGESTION_TS_COL),
        (names.station_stats, station_stats, STATION_STATS, None),
        (names.job_state, job_state, JOB_STATE, None),
    ]
    with lake.change("import") as change:
        for name, df, schema, partition_by in sources:
            if df is not None:
                change.create(name, schema, partition_by)
                if change.table(name).folders:
                    raise TableInUseError(
                        f"{name} has been written to, so an import could double its rows"
                    )
                change.append(name, df)


def describe_tables(lake: Lake) -> DataFrame:
    """Return one row per column of every table, with its position, type, partition flag and table row count."""
    version = lake.latest()

    def describe_table(name: str) -> DataFrame:
        df = lake.read(name, version.number)
        columns = [
            struct(
                lit(name).alias("table_name"),
                lit(column).alias("column_name"),
                lit(position).alias("position"),
                lit(data_type).alias("data_type"),
                lit(column == version.tables[name].partition_by).alias("is_partition"),
            )
            for position, (column, data_type) in enumerate(df.dtypes, start=1)
        ]
        return df.agg(count("*").alias("row_count")).select(
            inline(array(*columns)), "row_count"
        )

    return reduce(DataFrame.unionByName, map(describe_table, version.tables))
