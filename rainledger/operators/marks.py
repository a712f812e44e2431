"""High-water marks that track how far each incremental job has read the fact table.

A job has processed every row whose ingestion timestamp is at or below its high-water mark. Rows
with a null ingestion timestamp are never treated as new.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_first,
    coalesce,
    col,
    count,
    count_if,
    desc,
    every,
    isnotnull,
    lit,
    when,
)

from rainledger.schemas import HIGH_WATER_MARK_COL, INGESTION_TS_COL


@dataclass(frozen=True)
class IncrementalRange:
    """The ingestion timestamp range of one job run, from ``after`` (exclusive) to ``up_to`` (inclusive).

    Fixing both bounds up front keeps the processed rows consistent with the stored high-water mark.
    """

    after: int
    up_to: int

    @property
    def is_empty(self) -> bool:
        """Whether there is nothing to process."""
        return self.up_to <= self.after

    def rows(self, observations: DataFrame) -> DataFrame:
        """Return the rows in range, pruning partitions if the table is partitioned by ingestion timestamp."""
        return filter_after_high_water_mark(observations, self.after).filter(
            col(INGESTION_TS_COL) <= self.up_to
        )


def select_high_water_mark(state: DataFrame, job_name: str) -> DataFrame:
    """Return one row with the job's largest stored high-water mark as ``mark_ms``, defaulting to 0."""
    return state.filter(col("pipeline_name") == job_name).agg(_high_water_mark_expr())


def read_high_water_mark(state: DataFrame, job_name: str) -> int:
    """Collect :func:`select_high_water_mark` as an int, so Spark can prune partitions and row groups up front."""
    return select_high_water_mark(state, job_name).first()["mark_ms"]


def _high_water_mark_expr() -> Column:
    return coalesce(F.max(HIGH_WATER_MARK_COL), lit(0)).alias("mark_ms")


def filter_after_high_water_mark(
    observations: DataFrame, high_water_mark: Column | int
) -> DataFrame:
    """Return the rows ingested strictly after ``high_water_mark``, a number or a scalar subquery."""
    return observations.filter(col(INGESTION_TS_COL) > high_water_mark)


def get_incremental_range(
    observations: DataFrame, high_water_mark: int
) -> IncrementalRange:
    """Return the unprocessed range, from the high-water mark to the latest ingestion timestamp."""
    (latest_ts,) = (
        filter_after_high_water_mark(observations, high_water_mark)
        .agg(F.max(INGESTION_TS_COL))
        .first()
    )
    return IncrementalRange(
        high_water_mark, high_water_mark if latest_ts is None else latest_ts
    )


def has_high_water_mark(state: DataFrame, job_name: str, expected: int) -> bool:
    """Return whether the job has state rows and all of them hold the ``expected`` high-water mark."""
    (all_match,) = (
        state.filter(col("pipeline_name") == job_name)
        .agg(every(col(HIGH_WATER_MARK_COL).eqNullSafe(expected)))
        .first()
    )
    return bool(all_match)


def upsert_high_water_mark(
    state: DataFrame, job_name: str, high_water_mark: int
) -> DataFrame:
    """Update the high-water mark in all of the job's rows, or insert one. Other jobs' rows are unchanged."""
    is_job = col("pipeline_name").eqNullSafe(job_name)
    new_mark = lit(high_water_mark).cast("long")
    updated = state.withColumn(
        HIGH_WATER_MARK_COL, when(is_job, new_mark).otherwise(col(HIGH_WATER_MARK_COL))
    )
    to_insert = state.agg(count_if(is_job).alias("rows")).filter(col("rows") == 0)
    return updated.unionByName(
        to_insert.select(
            lit(job_name).alias("pipeline_name"), new_mark.alias(HIGH_WATER_MARK_COL)
        )
    )


def compute_backlog(observations: DataFrame, state: DataFrame) -> DataFrame:
    """Return each job's pending row, run and station counts, and their ingestion timestamp range.

    The fact table is scanned once for all jobs and aggregated to one row per run. The high-water
    marks are then unioned into that small timeline, where a job's backlog is the sum of all later runs.
    """
    high_water_marks = (
        state.dropna(subset="pipeline_name")
        .groupBy("pipeline_name")
        .agg(_high_water_mark_expr())
    )
    pending = filter_after_high_water_mark(
        observations, high_water_marks.agg(F.min("mark_ms")).scalar()
    )
    runs = _summarize_runs(pending)
    timeline = runs.withColumn("run", col("at")).unionByName(
        high_water_marks.withColumn("at", col("mark_ms")), allowMissingColumns=True
    )
    # Sort newest first. On ties, the high-water mark precedes the run, which is already processed.
    backlog_window = Window.orderBy(desc("at"), asc_nulls_first("run"))
    return timeline.select(
        "pipeline_name",
        "mark_ms",
        coalesce(F.sum("rows").over(backlog_window), lit(0)).alias("pending_rows"),
        count("run").over(backlog_window).alias("pending_runs"),
        coalesce(F.sum("stations").over(backlog_window), lit(0)).alias(
            "pending_stations"
        ),
        F.min("run").over(backlog_window).alias("oldest_pending_ms"),
        coalesce(F.max("run").over(backlog_window), "mark_ms").alias("next_mark_ms"),
    ).dropna(subset="pipeline_name")


def _summarize_runs(observations: DataFrame) -> DataFrame:
    """For each ingestion timestamp (``at``), count its ``rows`` and the ``stations`` last seen in it.

    A station is pending for a job if and only if its latest row is, so these counts are additive.
    """
    with_run = observations.withColumn("run", col(INGESTION_TS_COL))
    by_run_or_station = with_run.groupingSets([["run"], ["station"]], "run", "station")
    subtotals = by_run_or_station.agg(
        count("*").alias("rows"), F.max(INGESTION_TS_COL).alias("at")
    )
    run_rows = when(isnotnull("run"), col("rows"))
    return subtotals.groupBy("at").agg(
        F.sum(run_rows).alias("rows"), count("station").alias("stations")
    )
