"""Maintain per-run sketches that answer distinct counts without rescanning the fact table."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array_distinct,
    col,
    collect_set,
    explode,
    input_file_name,
    transform,
)

from rainledger.jobs.setup import DEFAULT_NAMES, LakeNames
from rainledger.operators.sketches import run_sketches
from rainledger.schemas import INGESTION_TS_COL
from rainledger.sources.lake import (
    Change,
    Lake,
    folder_of,
    folder_of_file,
    get_partition_folders,
    partition_of,
)


def summarize_new_runs(
    lake: Lake, observations: DataFrame | None = None, names: LakeNames = DEFAULT_NAMES
) -> DataFrame:
    """Summarise each changed run, regardless of its ingestion timestamp, and return all summaries.

    Each summary records the ``folders`` it covers, so unchanged runs need no file listing. If external
    ``observations`` are given, every run in them is recomputed and must be complete.
    """
    with lake.change("summarise runs") as change:
        stale_runs = (
            _get_changed_run_timestamps(change, names) if observations is None else []
        )
        if observations is None:
            observations = change.read(
                names.observations,
                get_partition_folders(change.table(names.observations), stale_runs),
            )
        with_file_df = observations.withColumn("file", input_file_name())
        summaries = run_sketches(with_file_df, collect_set("file").alias("folders"))
        updated_df = summaries.withColumn(
            "folders", array_distinct(transform("folders", folder_of_file))
        )
        change.create(names.run_sketches, updated_df.schema)
        existing_df = change.read(names.run_sketches).filter(
            ~col(INGESTION_TS_COL).isin(stale_runs)
        )
        unchanged_df = existing_df.join(
            observations.select(INGESTION_TS_COL).distinct(), INGESTION_TS_COL, "anti"
        )
        return change.store(names.run_sketches, unchanged_df.unionByName(updated_df))


def _get_changed_run_timestamps(change: Change, names: LakeNames) -> list[int]:
    """Return the timestamps of runs with folders added or removed since they were last summarised."""
    summarized_folders = set()
    if names.run_sketches in change.base.tables:
        # Safe to collect: one row per folder, bounded by the size of the version manifest.
        summarized_folders = {
            folder
            for (folder,) in change.read(names.run_sketches)
            .select(explode("folders"))
            .collect()
        }
    changed_folders = summarized_folders.symmetric_difference(
        map(folder_of, change.table(names.observations).folders)
    )
    return [int(ts) for ts in set(map(partition_of, changed_folders)) if ts]
