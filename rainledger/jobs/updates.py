"""Update stored tables with joins, rewriting as few of their folders as possible.

Only partition and folder names are collected to the driver, bounded by the size of a version manifest.
"""

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, input_file_name

from rainledger.operators.hot_keys import skew_safe_join, split_by_candidate_match
from rainledger.session import cached
from rainledger.sources.lake import (
    Change,
    folder_of,
    folder_of_file,
    get_partition_folders,
)


def get_affected_folders(change: Change, name: str, rows: DataFrame) -> list[str]:
    """Return the table's folders for the partitions that ``rows`` belong to."""
    table = change.table(name)
    if table.partition_by is None or not table.folders:
        return table.folders
    partition_values = (
        rows.select(table.partition_by)
        .distinct()
        .select(col(table.partition_by).cast("string"))
    )
    return get_partition_folders(
        table, [value for (value,) in partition_values.collect()]
    )


def merge_into(
    change: Change,
    name: str,
    rows: DataFrame,
    merge_fn: Callable[[DataFrame, DataFrame], DataFrame],
    rebalance: bool = True,
) -> DataFrame:
    """Overwrite the partitions that ``rows`` belong to with ``merge_fn(existing_df, rows)``.

    Returns ``existing_df``, their previous contents. Disable ``rebalance`` if ``merge_fn`` partitions its own output.
    """
    folders = get_affected_folders(change, name, rows)
    existing_df = change.read(name, folders)
    change.overwrite(name, merge_fn(existing_df, rows), folders, rebalance)
    return existing_df


def delete_from(change: Change, name: str, keys: DataFrame) -> None:
    """Delete the rows that match ``keys`` on all of its columns. Only folders with matches are rewritten."""
    existing_df = change.read(name, get_affected_folders(change, name, keys))
    with_file_df = existing_df.select(*keys.columns, input_file_name().alias("file"))
    candidates_df, _ = split_by_candidate_match(with_file_df, keys)
    folders_df = (
        candidates_df.join(keys, keys.columns, "semi")
        .select(folder_of_file(col("file")))
        .distinct()
    )
    matched_folders = {folder for (folder,) in folders_df.collect()}
    if folders := [
        entry
        for entry in change.table(name).folders
        if folder_of(entry) in matched_folders
    ]:
        candidates_df, unmatched_df = split_by_candidate_match(
            change.read(name, folders), keys
        )
        retained_df = candidates_df.join(keys, keys.columns, "anti")
        change.overwrite(
            name,
            _union_with_rebalanced(change, name, unmatched_df, retained_df),
            folders,
            rebalance=False,
        )


def delete_matching_rows(change: Change, name: str, rows: DataFrame) -> DataFrame:
    """Delete one stored occurrence of each row in ``rows``, and return the rows that were deleted."""

    def subtract_rows(existing_df: DataFrame, deletes_df: DataFrame) -> DataFrame:
        candidates_df, unmatched_df = split_by_candidate_match(existing_df, deletes_df)
        return _union_with_rebalanced(
            change, name, unmatched_df, candidates_df.exceptAll(deletes_df)
        )

    candidates_df, _ = split_by_candidate_match(
        merge_into(change, name, rows, subtract_rows, rebalance=False), rows
    )
    return rows.intersectAll(candidates_df)


def _union_with_rebalanced(
    change: Change, name: str, unshuffled_df: DataFrame, shuffled_df: DataFrame
) -> DataFrame:
    """Union rows still in their stored layout with shuffled rows, rebalancing the latter for partitioned tables."""
    partition_col = change.table(name).partition_by
    return unshuffled_df.unionByName(
        shuffled_df.hint("rebalance", partition_col) if partition_col else shuffled_df
    )


def append_if_absent(
    change: Change, name: str, rows: DataFrame, key_cols: Sequence[str]
) -> list[str]:
    """Append the distinct rows that have no match in the table on ``key_cols``, and return their folders."""
    with cached(rows.distinct()) as incoming_df:
        existing_keys = change.read(
            name, get_affected_folders(change, name, incoming_df)
        ).select(*key_cols)
        # Semi join before the anti join, so that a small batch can be broadcast without shuffling the table.
        matched_keys = skew_safe_join(
            existing_keys, incoming_df.select(*key_cols), key_cols, "semi"
        )
        return change.append(
            name, skew_safe_join(incoming_df, matched_keys, key_cols, "anti")
        )


def append_to_log(change: Change, name: str, rows: DataFrame) -> DataFrame:
    """Append to a table that is created on first use, and return the rows as stored."""
    change.create(name, rows.schema)
    return change.read(name, change.append(name, rows))
