"""Analyze the snapshot history of lake tables using their metadata.

``snapshots`` lists the snapshots of all tables. ``files`` lists their data files; a snapshot references
those with ``added_sequence <= sequence_number < removed_sequence``, and a file that was never
removed is live. Range-joining snapshots to their files would be quadratic in the length of a
table's history, so both are ordered on a single timeline by sequence number instead.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    count_if,
    every,
    inline,
    lag,
    last,
    lit,
    shiftright,
    struct,
    timestamp_millis,
    try_divide,
    unix_micros,
    when,
    zeroifnull,
)

from rainledger.functions.clock import DAY_MS, floor_div
from rainledger.operators.graphs import resolve_roots
from rainledger.operators.hot_keys import (
    skew_safe_join,
    smallest,
    total,
    with_group_aggregates,
    with_running_aggregates,
)
from rainledger.session import materialize

# Retention period for snapshots and unreferenced files.
RETENTION_DAYS = 7

_VERSION_KEY = ("table_name", "sequence_number")
_SIZE_COLUMNS = ("file_count", "record_count", "size_bytes")


def _sequence_block() -> Column:
    """Bucket a table's history into blocks of 2**10 sequence numbers."""
    return shiftright("sequence_number", 10)


def is_live() -> Column:
    """Return whether a data file belongs to its table's current snapshot."""
    return col("removed_sequence").isNull()


def retention_cutoff_ms(now_ms: int, retention_days: float = RETENTION_DAYS) -> int:
    """Return the epoch milliseconds before which snapshots and unreferenced files are past retention."""
    return now_ms - int(retention_days * DAY_MS)


def is_past_retention(
    timestamp_col: str, now_ms: int, retention_days: float = RETENTION_DAYS
) -> Column:
    """Return whether a timestamp is strictly before the retention cutoff."""
    return col(timestamp_col) < timestamp_millis(
        lit(retention_cutoff_ms(now_ms, retention_days))
    )


def with_expiry(
    snapshots: DataFrame, now_ms: int, retention_days: float = RETENTION_DAYS
) -> DataFrame:
    """Add each table's ``current_snapshot_id`` and flag non-current snapshots past retention as ``expired``."""
    current_snapshot = F.max(struct("sequence_number", "snapshot_id")).alias("current")
    is_superseded = col("sequence_number") < col("current.sequence_number")
    return with_group_aggregates(snapshots, ["table_name"], current_snapshot).select(
        *snapshots.columns,
        col("current.snapshot_id").alias("current_snapshot_id"),
        (
            is_superseded & is_past_retention("committed_at", now_ms, retention_days)
        ).alias("expired"),
    )


def expired(
    snapshots: DataFrame, now_ms: int, retention_days: float = RETENTION_DAYS
) -> DataFrame:
    """Return the expired snapshots with their age in whole days."""
    age_days = floor_div(now_ms * 1000 - unix_micros("committed_at"), DAY_MS * 1000)
    return (
        with_expiry(snapshots, now_ms, retention_days)
        .filter("expired")
        .select(
            "snapshot_id",
            *_VERSION_KEY,
            age_days.alias("age_days"),
            "current_snapshot_id",
        )
    )


def get_referenced_files(files: DataFrame, snapshots: DataFrame) -> DataFrame:
    """Return the ``files`` that are live or referenced by any of the ``snapshots``.

    A removed file is referenced if and only if the first snapshot at or after its addition precedes
    its removal, so only that snapshot is looked up for each commit that added files.
    """
    removed_files = files.filter(~is_live())
    additions = removed_files.select(
        "table_name", col("added_sequence").alias("sequence_number")
    )
    timeline = (
        additions.withColumn("listed", lit(False))
        .unionByName(snapshots.select(*_VERSION_KEY, lit(True).alias("listed")))
        .groupBy(*_VERSION_KEY)
        .agg(F.max("listed").alias("listed"))
    )
    next_snapshots = with_running_aggregates(
        timeline,
        ["table_name"],
        order="sequence_number",
        block=_sequence_block(),
        onward={"next_version": smallest(when(col("listed"), col("sequence_number")))},
    ).select(
        "table_name", col("sequence_number").alias("added_sequence"), "next_version"
    )
    referenced_files = skew_safe_join(
        removed_files, next_snapshots, ["table_name", "added_sequence"]
    ).filter(col("next_version") < col("removed_sequence"))
    return files.filter(is_live()).unionByName(referenced_files.select(*files.columns))


def sizes(snapshots: DataFrame, files: DataFrame) -> DataFrame:
    """Compute each snapshot's file, record and byte totals, and the number of files it added and removed."""
    events = _build_file_events(files.distinct())
    timeline = events.unionByName(
        snapshots.select(*_VERSION_KEY), allowMissingColumns=True
    )
    sum_exprs = [
        zeroifnull(F.sum(name)).alias(name)
        for name in events.columns
        if name not in _VERSION_KEY
    ]
    running_totals = with_running_aggregates(
        timeline.groupBy(*_VERSION_KEY).agg(*sum_exprs),
        ["table_name"],
        order="sequence_number",
        block=_sequence_block(),
        up_to={name: total(col(f"{name}_change")) for name in _SIZE_COLUMNS},
    )
    return skew_safe_join(snapshots, running_totals, _VERSION_KEY).select(
        "snapshot_id", *_VERSION_KEY, *_SIZE_COLUMNS, "files_added", "files_removed"
    )


def _build_file_events(files: DataFrame) -> DataFrame:
    """Build one event per file addition or removal, with its file, record and byte deltas."""
    added_seq = col("added_sequence")
    removed_seq = col("removed_sequence")
    was_ever_live = (is_live() | (added_seq < removed_seq)).cast("long")

    def build_event(sequence: Column, sign: int) -> Column:
        return struct(
            sequence.alias("sequence_number"),
            lit(int(sign > 0)).alias("files_added"),
            lit(int(sign < 0)).alias("files_removed"),
            *[
                (col(name) * was_ever_live * sign).alias(f"{name}_change")
                for name in _SIZE_COLUMNS
            ],
        )

    events = inline(array(build_event(added_seq, 1), build_event(removed_seq, -1)))
    return (
        files.withColumn("file_count", lit(1))
        .select("table_name", events)
        .dropna(subset="sequence_number")
    )


def compute_write_amplification(snapshots: DataFrame, files: DataFrame) -> DataFrame:
    """Compute the bytes appended and rewritten by the given snapshots, per table.

    ``amplification`` is total bytes written divided by bytes appended. Compacting less often lowers it.
    """
    commits = snapshots.groupBy(
        "table_name", col("sequence_number").alias("added_sequence")
    ).agg(every(col("operation") == "append").alias("is_append"))
    written_files = files.select(
        "file_path", "table_name", "added_sequence", "size_bytes"
    ).distinct()
    appended_bytes = F.sum(when(col("is_append"), col("size_bytes")).otherwise(0))
    return (
        skew_safe_join(written_files, commits, ["table_name", "added_sequence"])
        .groupBy("table_name")
        .agg(
            appended_bytes.alias("appended_bytes"),
            (F.sum("size_bytes") - appended_bytes).alias("rewritten_bytes"),
            try_divide(F.sum("size_bytes"), appended_bytes).alias("amplification"),
        )
    )


def compute_lineage(snapshots: DataFrame) -> DataFrame:
    """Compute each snapshot's root ancestor, ``depth`` and number of ``rewrites``.

    A parent link is valid if the parent is in ``snapshots``, in the same table and earlier. ``complete``
    is true if the root has a null ``parent_id``. ``rewrites`` counts the non-append operations in the
    ancestor chain, including both endpoints; any rewrite prevents reading the chain incrementally.

    Nearly every snapshot's parent is its immediate predecessor, so these linear segments are computed
    with a window. Only the first snapshot of each segment, its head, then needs graph traversal.
    """
    segmented = materialize(_with_chain_segments(snapshots), "stretches")
    heads = segmented.filter(col("snapshot_id") == col("head"))
    parents = segmented.select(
        col("snapshot_id").alias("parent_id"),
        "table_name",
        struct("sequence_number", "head", "depth", "rewrites").alias("parent"),
    )
    valid_parent = when(
        col("parent.sequence_number") < col("sequence_number"), col("parent")
    )
    edges = skew_safe_join(heads, parents, ["parent_id", "table_name"], "left").select(
        col("head").alias("node"),
        coalesce(valid_parent["head"], "head").alias("target"),
        coalesce(valid_parent["depth"] + 1, lit(0)).alias("depth"),
        coalesce(valid_parent["rewrites"], lit(0)).alias("rewrites"),
    )
    head_lineage = resolve_roots(edges, ["depth", "rewrites"]).toDF(
        "head", "root_snapshot_id", "depth_above", "rewrites_above"
    )
    roots = heads.select(
        col("head").alias("root_snapshot_id"),
        col("parent_id").isNull().alias("complete"),
    )
    return skew_safe_join(
        segmented, skew_safe_join(head_lineage, roots, ["root_snapshot_id"]), ["head"]
    ).select(
        "snapshot_id",
        "root_snapshot_id",
        (col("depth") + col("depth_above")).alias("depth"),
        "complete",
        (col("rewrites") + col("rewrites_above")).alias("rewrites"),
    )


def _with_chain_segments(snapshots: DataFrame) -> DataFrame:
    """Add the ``head`` of each snapshot's linear segment, with ``depth`` and ``rewrites`` counted from it."""
    block_window = Window.partitionBy("table_name", "block")
    sequence_window = block_window.orderBy("sequence_number", "snapshot_id")
    follows_parent = (col("parent_id") == lag("snapshot_id").over(sequence_window)) & (
        col("sequence_number") > lag("sequence_number").over(sequence_window)
    )
    flagged = snapshots.withColumn("block", _sequence_block()).withColumn(
        "is_head", ~follows_parent.eqNullSafe(True)
    )
    head_id = last(when(col("is_head"), col("snapshot_id")), ignorenulls=True).over(
        sequence_window
    )
    segment_window = Window.partitionBy("table_name", "block", "head").orderBy(
        "sequence_number"
    )
    return flagged.withColumn("head", head_id).select(
        "snapshot_id",
        *_VERSION_KEY,
        "parent_id",
        "head",
        (count("*").over(segment_window) - 1).alias("depth"),
        count_if(col("operation") != "append").over(segment_window).alias("rewrites"),
    )
