"""Build, merge, reconcile and repair per-station counts of total and missing observations.

The counts are over ingested rows, so a reading that was fetched twice counts twice. ``missing_pct``
is a fraction from 0 to 1, despite its name.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    isnotnull,
    isnull,
    lit,
    when,
    zeroifnull,
)

from rainledger.functions.clock import utc_day
from rainledger.functions.readings import (
    DEFAULT_STATS_CONFIG,
    StatsConfig,
    count_missing,
    missing_counts,
    missing_share,
)
from rainledger.operators.hot_keys import skew_safe_join, skew_safe_full_outer_join
from rainledger.operators.marks import filter_after_high_water_mark
from rainledger.schemas import INGESTION_TS_COL, STATION_STATS

# Absolute tolerance for comparing missing ratios, and the default row limit of a drift report.
SHARE_TOLERANCE = 1e-9
DRIFT_ROWS = 50

COUNTS = ("total_observations", "missing_observations")


def count_by(
    observations: DataFrame,
    *keys: Column | str,
    counting: StatsConfig = DEFAULT_STATS_CONFIG,
) -> DataFrame:
    """Compute total and missing counts and the missing ratio per group. Null is a valid grouping key."""
    counts = observations.groupBy(*keys).agg(*missing_counts(counting.marker))
    return counts.withColumn("missing_pct", missing_share(decimals=counting.decimals))


def recompute(
    observations: DataFrame, counting: StatsConfig = DEFAULT_STATS_CONFIG
) -> DataFrame:
    """Recompute the full station stats table from the fact table."""
    return count_by(observations, "station", counting=counting)


def compute_daily_counts(observations: DataFrame) -> DataFrame:
    """Compute counts per station and UTC observation ``day``, skipping rows with a null station or date."""
    valid_rows = observations.dropna(subset=["station", "date"])
    return count_by(valid_rows, "station", utc_day(col("date")).alias("day"))


def deltas(
    new_rows: DataFrame, counting: StatsConfig = DEFAULT_STATS_CONFIG
) -> DataFrame:
    """Aggregate new rows into ``total_delta`` and ``missing_delta`` per station."""
    return new_rows.groupBy("station").agg(*_delta_counts(counting))


def _delta_counts(counting: StatsConfig = DEFAULT_STATS_CONFIG) -> list[Column]:
    return [
        count("*").alias("total_delta"),
        count_missing(counting.marker).alias("missing_delta"),
    ]


def upsert(
    stats: DataFrame,
    station_deltas: DataFrame,
    counting: StatsConfig = DEFAULT_STATS_CONFIG,
) -> DataFrame:
    """Upsert :func:`deltas` into the stored counts, with SQL ``MERGE ... ON station`` semantics.

    A matched delta is added to every stored row for its station, and null counts stay null.
    An unmatched delta is inserted. Rows without a delta are unchanged.
    """
    stored = stats.withColumn("stored", lit(True))
    joined = skew_safe_full_outer_join(
        stored, station_deltas, ["station"], counting.null_is_station
    )

    def apply_delta(count_col: str, delta_col: str) -> Column:
        updated = col(count_col) + coalesce(delta_col, lit(0))
        return when(col("stored"), updated).otherwise(col(delta_col))

    total = apply_delta("total_observations", "total_delta")
    missing = apply_delta("missing_observations", "missing_delta")
    is_unchanged = col("total_delta").isNull()
    ratio = when(is_unchanged, col("missing_pct")).otherwise(
        missing_share(missing, total, counting.decimals)
    )
    return joined.select("station", total, missing, ratio).toDF(*STATION_STATS.names)


def add_counts(
    stored: DataFrame, more: DataFrame, keys: Sequence[str], decimals: int | None = None
) -> DataFrame:
    """Sum two count tables into one row per key. ``more`` may contain negative counts."""
    combined = stored.select(*keys, *COUNTS).unionByName(more.select(*keys, *COUNTS))
    totals = combined.groupBy(*keys).agg(*[F.sum(name).alias(name) for name in COUNTS])
    return totals.withColumn("missing_pct", missing_share(decimals=decimals))


def negate_counts(counts: DataFrame) -> DataFrame:
    """Negate the counts so that :func:`add_counts` subtracts them."""
    return counts.withColumns({name: -col(name) for name in COUNTS})


def subtract(
    stats: DataFrame, removed: DataFrame, counting: StatsConfig = DEFAULT_STATS_CONFIG
) -> DataFrame:
    """Reverse an :func:`upsert` by subtracting the ``removed`` counts, dropping stations with no observations left.

    Counts are subtracted from every stored row for their station, and null counts stay null. If ``null_is_station``
    is false, each merge inserted its own null-station row, so counts are subtracted only once across those rows.
    """
    negative_deltas = (
        negate_counts(removed)
        .select("station", *COUNTS)
        .toDF("station", "total_delta", "missing_delta")
    )
    joined = skew_safe_join(
        stats, negative_deltas, ["station"], "left", counting.null_is_station
    )
    is_unchanged = col("total_delta").isNull()
    total = col("total_observations") + zeroifnull("total_delta")
    missing = col("missing_observations") + zeroifnull("missing_delta")
    ratio = when(is_unchanged, col("missing_pct")).otherwise(
        missing_share(missing, total, counting.decimals)
    )
    remaining = joined.filter(is_unchanged | total.isNull() | (total > 0)).select(
        "station", total, missing, ratio
    )
    remaining = remaining.toDF(*STATION_STATS.names)
    return (
        remaining
        if counting.null_is_station
        else _subtract_null_station_counts(remaining, removed, counting)
    )


def _subtract_null_station_counts(
    stats: DataFrame, removed: DataFrame, counting: StatsConfig
) -> DataFrame:
    """Drop the null-station row matching the removed counts, or else subtract them from the sum of all such rows."""
    has_null_station_counts = (
        isnull("station") & isnotnull(COUNTS[0]) & isnotnull(COUNTS[1])
    )
    stored, retracted = (
        df.filter(has_null_station_counts).select(*STATION_STATS.names)
        for df in (stats, removed)
    )
    remaining = stored.exceptAll(retracted)
    unmatched = retracted.exceptAll(stored)
    to_adjust, unchanged = (
        skew_safe_join(remaining, unmatched.select("station"), ["station"], how)
        for how in ("semi", "anti")
    )
    adjusted = add_counts(
        to_adjust, negate_counts(unmatched), ["station"], counting.decimals
    ).filter(col(COUNTS[0]) > 0)
    return (
        stats.filter(~has_null_station_counts)
        .unionByName(unchanged)
        .unionByName(adjusted)
    )


def summarize_retractions(withdrawn: DataFrame, stats: DataFrame) -> DataFrame:
    """Count the ``withdrawn`` rows per station, alongside the counts remaining in ``stats``."""
    removed = deltas(withdrawn).toDF("station", "removed_total", "removed_missing")
    remaining_counts = [coalesce(name, lit(0)).alias(name) for name in COUNTS]
    return skew_safe_join(removed, stats, ["station"], "left").select(
        *removed.columns, *remaining_counts, "missing_pct"
    )


def drift(
    observations: DataFrame,
    stats: DataFrame,
    counting: StatsConfig = DEFAULT_STATS_CONFIG,
    limit: int | None = DRIFT_ROWS,
    tolerance: float = SHARE_TOLERANCE,
    flag_null_shares: bool = False,
) -> DataFrame:
    """Return up to ``limit`` mismatches between stored and recomputed stats. An empty result means no drift.

    A row present on only one side also counts as drift. If the counts match but the missing ratio
    is null on one side, the row is reported only when ``flag_null_shares`` is set.
    """
    recomputed = recompute(observations, counting).toDF(
        "station", "recompute_total", "recompute_missing", "recompute_pct"
    )
    stored = stats.select(*STATION_STATS.names).toDF(
        "station", "stats_total", "stats_missing", "stats_pct"
    )
    recomputed_ratio = col("recompute_pct")
    stored_ratio = col("stats_pct")
    has_drift = (
        ~col("recompute_total").eqNullSafe(col("stats_total"))
        | ~col("recompute_missing").eqNullSafe(col("stats_missing"))
        | (F.abs(recomputed_ratio - stored_ratio) > tolerance)
    )
    if flag_null_shares:
        has_drift |= recomputed_ratio.isNull() != stored_ratio.isNull()
    joined = skew_safe_full_outer_join(
        stored, recomputed, ["station"], counting.null_is_station
    )
    comparison_cols = [
        f"{side}_{name}"
        for name in ("total", "missing", "pct")
        for side in ("recompute", "stats")
    ]
    report = joined.filter(has_drift).select("station", *comparison_cols)
    if limit is None:
        return report
    return report.orderBy(
        "station", "recompute_total", "stats_total", "stats_missing", "stats_pct"
    ).limit(limit)


def corrections(
    stats: DataFrame, expected_stats: DataFrame, tolerance: float = SHARE_TOLERANCE
) -> DataFrame:
    """Return the ``action`` and expected values for each station not stored as exactly its expected row.

    The action is ``insert``, ``delete`` or ``replace``. Null stations are treated as a single station.
    """
    stored = stats.groupBy("station").agg(
        count("*").alias("stored_rows"),
        *[F.max(name).alias(f"stored_{name}") for name in (*COUNTS, "missing_pct")],
    )
    joined = skew_safe_full_outer_join(stored, expected_stats, ["station"])
    stored_row_count = coalesce("stored_rows", lit(0))
    is_correct = (
        (stored_row_count == 1)
        & (col("stored_total_observations") == col("total_observations"))
        & (col("stored_missing_observations") == col("missing_observations"))
        & (F.abs(col("stored_missing_pct") - col("missing_pct")) <= tolerance)
    )
    action = (
        when(stored_row_count == 0, "insert")
        .when(col("total_observations").isNull(), "delete")
        .otherwise("replace")
    )
    return joined.filter(~is_correct.eqNullSafe(True)).select(
        "station",
        action.alias("action"),
        stored_row_count.alias("stored_rows"),
        *COUNTS,
        "missing_pct",
    )


def apply_corrections(stats: DataFrame, station_corrections: DataFrame) -> DataFrame:
    """Return the stored stats with :func:`corrections` applied."""
    unchanged = skew_safe_join(
        stats, station_corrections.select("station"), ["station"], "anti"
    )
    corrected = station_corrections.filter(col("action") != "delete")
    return unchanged.unionByName(corrected.select(*STATION_STATS.names))


def history(observations: DataFrame) -> DataFrame:
    """Compute each station's deltas and running totals for every run that ingested rows for it."""
    run_deltas = (
        filter_after_high_water_mark(observations, 0)
        .groupBy("station", INGESTION_TS_COL)
        .agg(*_delta_counts())
    )
    # Each station has one row per run, so window partition size is bounded by the number of runs.
    cumulative_window = Window.partitionBy("station").orderBy(INGESTION_TS_COL)
    running_totals = run_deltas.withColumns(
        {
            "total_observations": F.sum("total_delta").over(cumulative_window),
            "missing_observations": F.sum("missing_delta").over(cumulative_window),
        }
    )
    return running_totals.withColumn("missing_pct", missing_share())
