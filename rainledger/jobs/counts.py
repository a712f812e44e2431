"""Keep the stored counts of missing observations in sync with the fact table.

Counts and their high-water mark are always committed atomically. Jobs that take
``observations`` read the lake's own fact table unless an external DataFrame is passed.
"""

import logging
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, lit, struct, when

from rainledger.errors import DriftError
from rainledger.functions.clock import DAY_MS, Period, midnight_ms, week_of
from rainledger.functions.readings import (
    DEFAULT_STATS_CONFIG,
    StatsConfig,
    missing_share,
)
from rainledger.jobs.progress import get_pending_increment, save_watermark
from rainledger.jobs.setup import DEFAULT_NAMES, LakeNames
from rainledger.jobs.updates import merge_into, delete_matching_rows
from rainledger.operators import station_stats
from rainledger.operators.hot_keys import left_join_large_table
from rainledger.operators.marks import (
    IncrementalRange,
    filter_after_high_water_mark,
    read_high_water_mark,
)
from rainledger.operators.paging import WITHDRAWN
from rainledger.operators.station_stats import COUNTS
from rainledger.schemas import INGESTION_TS_COL
from rainledger.session import materialize
from rainledger.sources.lake import Change, Lake, prune_folders_by_ingestion_ts

log = logging.getLogger(__name__)

_STATION_DAY_KEYS = ["station", "day"]


def merge_station_stats(
    lake: Lake,
    names: LakeNames = DEFAULT_NAMES,
    counting: StatsConfig = DEFAULT_STATS_CONFIG,
    observations: DataFrame | None = None,
) -> IncrementalRange:
    """Merge observations above the job's high-water mark into the station counts, and advance the mark.

    Only new partitions are read. Rows appended concurrently are picked up by the next merge.
    """
    with lake.change("merge station counts") as change:
        increment, pending_df = get_pending_increment(
            change, names, names.job, observations
        )
        if not increment.is_empty:
            deltas_df = station_stats.deltas(pending_df, counting)
            merge_into(
                change,
                names.station_stats,
                deltas_df,
                partial(station_stats.upsert, counting=counting),
            )
        save_watermark(change, names, names.job, increment)
    log.info("Merged %s into %s", increment, names.station_stats)
    return increment


def append_and_update_stats(
    change: Change, names: LakeNames, added_df: DataFrame, replaced_df: DataFrame | None
) -> None:
    """Append ``added_df`` to the fact table, delete ``replaced_df``, and update the counts in one transaction.

    Added rows may have any ingestion timestamp. Those at or below the high-water mark are counted
    here, since an incremental merge would skip them. All rows above it are also merged, so the next
    merge does not double-count. Null stations form a single group. Added rows are written without
    rebalancing, so they should come from a table partitioned by ingestion timestamp.
    """
    stats_config = StatsConfig(null_is_station=True)
    if replaced_df is not None:
        deleted_df = delete_matching_rows(change, names.observations, replaced_df)
        high_water_mark = read_high_water_mark(change.read(names.job_state), names.job)
        deleted_counts_df = station_stats.recompute(
            deleted_df.filter(col(INGESTION_TS_COL) <= high_water_mark)
        )
        merge_into(
            change,
            names.station_stats,
            deleted_counts_df,
            partial(station_stats.subtract, counting=stats_config),
        )
    change.append(names.observations, added_df, rebalance=False)
    increment, pending_df = get_pending_increment(change, names, names.job)
    deltas_df = station_stats.deltas(
        pending_df.unionByName(
            added_df.filter(col(INGESTION_TS_COL) <= increment.after)
        )
    )
    merge_into(
        change,
        names.station_stats,
        deltas_df,
        partial(station_stats.upsert, counting=stats_config),
    )
    save_watermark(change, names, names.job, increment)


def require_no_drift(
    lake: Lake,
    names: LakeNames = DEFAULT_NAMES,
    counting: StatsConfig = DEFAULT_STATS_CONFIG,
) -> None:
    """Raise ``DriftError`` if the stored counts differ from a full recompute over the fact table."""
    version = lake.latest().number
    observations_df = lake.read(names.observations, version)
    stats_df = lake.read(names.station_stats, version)
    if first_mismatch := station_stats.drift(
        observations_df, stats_df, counting, limit=None
    ).first():
        raise DriftError(
            f"{names.station_stats} differs from a recompute, as in {first_mismatch}"
        )


def repair_station_stats(
    lake: Lake,
    names: LakeNames = DEFAULT_NAMES,
    counting: StatsConfig = DEFAULT_STATS_CONFIG,
    observations: DataFrame | None = None,
) -> DataFrame:
    """Reconcile the station counts with the fact table up to the high-water mark, and return the corrections."""
    with lake.change("repair station counts") as change:
        expected_df = station_stats.recompute(
            _get_merged_observations(change, names, names.job, observations), counting
        )
        stored_df = change.read(names.station_stats)
        corrections_df = materialize(
            station_stats.corrections(stored_df, expected_df), "corrections"
        )
        if not corrections_df.isEmpty():
            change.overwrite(
                names.station_stats,
                station_stats.apply_corrections(stored_df, corrections_df),
            )
    return corrections_df


def rebuild_station_stats(
    lake: Lake,
    names: LakeNames = DEFAULT_NAMES,
    counting: StatsConfig = DEFAULT_STATS_CONFIG,
) -> None:
    """Recompute the counts from the entire fact table and advance the high-water mark to cover it.

    Rows with a null ingestion timestamp are included.
    """
    with lake.change("rebuild station counts") as change:
        observations_df = change.read(names.observations)
        change.overwrite(
            names.station_stats, station_stats.recompute(observations_df, counting)
        )
        save_watermark(
            change,
            names,
            names.job,
            get_pending_increment(change, names, names.job, observations_df)[0],
        )


def retract_runs(
    lake: Lake,
    ingestion_period: Period,
    names: LakeNames = DEFAULT_NAMES,
    counting: StatsConfig = DEFAULT_STATS_CONFIG,
) -> DataFrame:
    """Retract the runs with ingestion timestamps in a period, correct the aggregates, and return the removed rows.

    Only those runs are read, and their partitions are dropped without rewriting any fact rows.
    Runs above a job's high-water mark were never counted, so nothing is subtracted for them. Retracted
    pulls are logged as withdrawn, which makes their days eligible for a refetch.
    """
    is_withdrawn = ingestion_period.contains(col(INGESTION_TS_COL))
    ingestion_ts_range = range(
        midnight_ms(ingestion_period.first_day),
        midnight_ms(ingestion_period.last_day) + DAY_MS,
    )
    with lake.change("retract runs") as change:
        folders = prune_folders_by_ingestion_ts(
            change.table(names.observations), lambda ts: ts in ingestion_ts_range
        )
        withdrawn_df = change.read(names.observations, folders)
        if names.pull_log in change.base.tables:
            _mark_pulls_withdrawn(change, names, is_withdrawn)
        if folders:
            change.swap_folders(names.observations, old=folders, new=[])
            merged_df = _get_merged_observations(change, names, names.job, withdrawn_df)
            withdrawn_counts_df = materialize(
                station_stats.recompute(merged_df, counting), "withdrawn-counts"
            )
            merge_into(
                change,
                names.station_stats,
                withdrawn_counts_df,
                partial(station_stats.subtract, counting=counting),
            )
            if names.daily_stats in change.base.tables:
                daily_counts_df = station_stats.compute_daily_counts(
                    _get_merged_observations(
                        change, names, names.daily_job, withdrawn_df
                    )
                )
                merge_into(
                    change,
                    names.daily_stats,
                    _with_week_partition(station_stats.negate_counts(daily_counts_df)),
                    _merge_daily_counts,
                )
            if names.run_sketches in change.base.tables:
                change.overwrite(
                    names.run_sketches,
                    change.read(names.run_sketches).filter(~is_withdrawn),
                )
    return withdrawn_df


def _mark_pulls_withdrawn(
    change: Change, names: LakeNames, is_withdrawn: Column
) -> None:
    pulls_df = change.read(names.pull_log)
    outcome = col("outcome")
    if not pulls_df.filter(is_withdrawn & (outcome != WITHDRAWN)).isEmpty():
        updated_outcome = when(is_withdrawn, WITHDRAWN).otherwise(outcome)
        change.overwrite(
            names.pull_log, pulls_df.withColumn("outcome", updated_outcome)
        )


def rebuild_daily_stats(
    lake: Lake, names: LakeNames = DEFAULT_NAMES, observations: DataFrame | None = None
) -> None:
    """Rebuild the counts per station and observation day up to the daily job's high-water mark."""
    with lake.change("rebuild daily counts") as change:
        daily_counts_df = _with_week_partition(
            station_stats.compute_daily_counts(
                _get_merged_observations(change, names, names.daily_job, observations)
            )
        )
        change.store(names.daily_stats, daily_counts_df, partition_by="week")


def refresh_daily_stats(
    lake: Lake, names: LakeNames = DEFAULT_NAMES, observations: DataFrame | None = None
) -> DataFrame:
    """Merge observations above the daily job's high-water mark into the counts per station and day.

    Late-arriving rows update past days, but only the affected week partitions are rewritten. Returns
    the changed days with the ``action`` taken, the ``total_delta`` and their updated counts. If the
    table does not exist, it is first built up to the high-water mark.
    """
    if names.daily_stats not in lake.latest().tables:
        rebuild_daily_stats(lake, names, observations)
    with lake.change("refresh daily counts") as change:
        increment, pending_df = get_pending_increment(
            change, names, names.daily_job, observations
        )
        daily_counts_df = station_stats.compute_daily_counts(
            filter_after_high_water_mark(pending_df, 0)
        )
        deltas_df = materialize(_with_week_partition(daily_counts_df), "daily-deltas")
        pre_merge_df = merge_into(
            change, names.daily_stats, deltas_df, _merge_daily_counts
        )
        save_watermark(change, names, names.daily_job, increment)

    stored_df = pre_merge_df.select(*_STATION_DAY_KEYS, struct(*COUNTS).alias("stored"))
    changed_df = left_join_large_table(deltas_df, stored_df, _STATION_DAY_KEYS).select(
        *_STATION_DAY_KEYS,
        when(col("stored").isNull(), "insert").otherwise("update").alias("action"),
        col("total_observations").alias("total_delta"),
        *[
            (col(name) + coalesce(f"stored.{name}", lit(0))).alias(name)
            for name in COUNTS
        ],
    )
    return changed_df.withColumn("missing_pct", missing_share())


def _merge_daily_counts(stored: DataFrame, deltas: DataFrame) -> DataFrame:
    return _with_week_partition(
        station_stats.add_counts(stored, deltas, _STATION_DAY_KEYS).filter(
            col("total_observations") > 0
        )
    )


def _with_week_partition(daily_counts_df: DataFrame) -> DataFrame:
    return daily_counts_df.withColumn("week", week_of(col("day")))


def _get_merged_observations(
    change: Change, names: LakeNames, job_name: str, observations: DataFrame | None
) -> DataFrame:
    """Return the observations that a job has already merged, up to its high-water mark."""
    high_water_mark = read_high_water_mark(change.read(names.job_state), job_name)
    return IncrementalRange(0, high_water_mark).rows(
        change.read(names.observations) if observations is None else observations
    )
