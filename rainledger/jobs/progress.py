"""Read and advance the watermarks of incremental jobs, and export incrementally to consumers."""

import uuid

from pyspark.sql import DataFrame

from rainledger.jobs.setup import DEFAULT_NAMES, LakeNames
from rainledger.operators.marks import (
    IncrementalRange,
    has_high_water_mark,
    get_incremental_range,
    read_high_water_mark,
    upsert_high_water_mark,
)
from rainledger.session import write_and_read
from rainledger.sources.lake import Change, Lake, prune_folders_by_ingestion_ts


def get_pending_increment(
    change: Change, names: LakeNames, job: str, observations: DataFrame | None = None
) -> tuple[IncrementalRange, DataFrame]:
    """Return a job's unprocessed timestamp range and its rows, from ``observations`` or else the fact table.

    Fact table folders at or below the job's watermark are pruned without being listed.
    """
    fact_table = change.table(names.observations) if observations is None else None
    watermark = read_high_water_mark(change.read(names.job_state), job)
    if fact_table:
        observations = change.read(
            names.observations,
            prune_folders_by_ingestion_ts(fact_table, lambda ts: ts > watermark),
        )
    increment = get_incremental_range(observations, watermark)
    return increment, increment.rows(observations)


def save_watermark(
    change: Change, names: LakeNames, job: str, increment: IncrementalRange
) -> None:
    """Save the end of a processed increment as the job's watermark, unless it is already up to date."""
    state = change.read(names.job_state)
    if not increment.is_empty or not has_high_water_mark(state, job, increment.up_to):
        # The table has one row per job, so a single file is enough.
        change.overwrite(
            names.job_state,
            upsert_high_water_mark(state, job, increment.up_to).coalesce(1),
        )


def advance_watermark(
    lake: Lake,
    job: str,
    names: LakeNames = DEFAULT_NAMES,
    observations: DataFrame | None = None,
) -> IncrementalRange:
    """Advance a job's watermark to the latest ingestion timestamp. It never decreases; other jobs are unaffected."""
    with lake.change(f"advance {job}") as change:
        increment, _ = get_pending_increment(change, names, job, observations)
        save_watermark(change, names, job, increment)
    return increment


def export_new_rows(
    lake: Lake,
    consumer: str,
    folder: str,
    names: LakeNames = DEFAULT_NAMES,
    observations: DataFrame | None = None,
) -> DataFrame:
    """Write the observations above a consumer's watermark to a new subfolder of ``folder`` and return them.

    The watermark advances only after the export completes, so an interruption never loses rows. The subfolder
    is named ``<old watermark>-<new watermark>-<id>``; if several share an old watermark, use the latest.
    """
    with lake.change(f"export to {consumer}") as change:
        increment, rows = get_pending_increment(change, names, consumer, observations)
        if not increment.is_empty:
            rows = write_and_read(
                rows, f"{folder}/{increment.after}-{increment.up_to}-{uuid.uuid4().hex}"
            )
        save_watermark(change, names, consumer, increment)
    return rows
