"""Split a corpus into contiguous shards of approximately equal byte size."""

from collections.abc import Sequence

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    broadcast,
    call_function,
    col,
    count,
    lag,
    length,
    lit,
    octet_length,
    struct,
)

from rainledger.llm import documents
from rainledger.llm.prefix_sums import compute_range_id, range_starts, with_prefix_sums
from rainledger.session import materialize, get_shuffle_partitions

_RANGES_PER_TASK = 4
# Caps the sample and broadcast sizes. Using fewer ranges only makes each range larger.
_MAX_RANGES = 50_000


def assign_shards(
    docs: DataFrame,
    num_shards: int,
    order_by: Sequence[str] = ("doc_id",),
    row_overhead: int = 16,
) -> DataFrame:
    """Add ``size``, ``byte_offset``, ``shard`` (zero-based) and ``slot`` (consecutive from 0 within each shard).

    Documents get cumulative byte offsets in ``order_by`` order, and the total is split into equal
    intervals. Each document goes to the shard containing its midpoint, so a shard deviates from the
    target size by at most the size of the largest document. An offset is the total of the preceding
    sort key ranges plus a running sum within its own range, so no task sorts an entire shard.

    ``size`` is the text's UTF-8 byte length (0 for null) plus ``row_overhead``. Nulls sort first,
    ties are broken by size, and duplicate rows each get their own slot. A shard can be empty only
    next to a document larger than the target size. Empty input returns no rows, and existing
    columns with the output names are overwritten.
    """
    return _assign_shards_by_size(
        docs, _row_size_bytes(row_overhead), num_shards, order_by
    )


def assign_shards_as_stored(
    docs: DataFrame,
    num_shards: int,
    row_overhead: int = 16,
    max_row_ranges: int = 250_000,
) -> DataFrame:
    """Add ``size``, ``shard`` and ``slot`` like :func:`assign_shards`, using the row order of the source files.

    Only row sizes are shuffled. They determine each shard's row range in each Parquet file, and the
    ranges are broadcast-joined to the documents. If there are more than ``max_row_ranges`` ranges,
    or a filter or join has left gaps or duplicates in them, the texts are shuffled once instead, with
    the same result. Rows not read from Parquet are ordered by ``doc_id``. Any existing
    ``byte_offset`` column is dropped.
    """
    size = _row_size_bytes(row_overhead)
    order_by = _, path_col, row_col = documents.get_unused_column_names(
        docs, "path_length", "path", "row"
    )
    try:
        metadata = docs.metadataColumn("_metadata")
        # Sort by path length first, because file numbers can exceed their zero-padded width.
        sort_exprs = [
            length(metadata["file_path"]),
            metadata["file_path"],
            metadata["row_index"],
        ]
        indexed_docs = docs.withColumns(dict(zip(order_by, sort_exprs, strict=True)))
    except AnalysisException:
        return _assign_shards_by_size(docs, size, num_shards, ["doc_id"]).drop(
            "byte_offset"
        )

    sizes = materialize(
        indexed_docs.select(*order_by, size.alias("bytes")), "stored-sizes"
    )
    row_ranges = materialize(
        _get_shard_row_ranges(
            _assign_shards_by_size(sizes, col("bytes"), num_shards, order_by),
            path_col,
            row_col,
        ),
        "shard-runs",
    )
    num_ranges, has_invalid_range = row_ranges.select(
        count("*"), bool_or("broken")
    ).first()
    if has_invalid_range or num_ranges > max_row_ranges:
        return _assign_shards_by_size(indexed_docs, size, num_shards, order_by).drop(
            *order_by, "byte_offset"
        )

    (range_col,) = documents.get_unused_column_names(indexed_docs, "run")
    row_range = col(range_col)
    join_condition = (col(path_col) == row_range["file"]) & col(row_col).between(
        row_range["first_row"], row_range["last_row"]
    )
    joined = indexed_docs.join(
        broadcast(row_ranges.select(struct("*").alias(range_col))), join_condition
    )
    output_cols = {
        "size": size,
        "shard": row_range["shard"],
        "slot": col(row_col) + row_range["shift"],
    }
    return documents.move_columns_to_end(
        joined.withColumns(output_cols).drop(*order_by, range_col, "byte_offset"),
        *output_cols,
    )


def build_shard_manifest(sharded: DataFrame) -> DataFrame:
    """Return ``n_docs``, ``n_bytes``, ``first_byte`` and ``first_doc`` (a row offset) for each non-empty shard."""
    totals = sharded.groupBy("shard").agg(
        count("*").alias("n_docs"), F.sum("size").alias("n_bytes")
    )
    increments = {"first_byte": col("n_bytes"), "first_doc": col("n_docs")}
    return range_starts(totals.withColumns(increments), [], "shard", list(increments))


def write_shards(sharded: DataFrame, path: str) -> None:
    """Write Parquet to a new directory, partitioned by shard. Reading a shard's files in name order gives slot order."""
    ordered = sharded.repartitionByRange("shard", "slot").sortWithinPartitions(
        "shard", "slot"
    )
    ordered.write.partitionBy("shard").parquet(path)


def _row_size_bytes(row_overhead: int) -> Column:
    if row_overhead < 1:
        raise ValueError("row_overhead must be positive")
    return octet_length(documents.text()).cast("long") + row_overhead


def _assign_shards_by_size(
    docs: DataFrame, row_bytes: Column, num_shards: int, order_by: Sequence[str]
) -> DataFrame:
    """Assign shards as described in :func:`assign_shards`, using ``row_bytes`` as the size of each row."""
    if num_shards < 1:
        raise ValueError("shards must be positive")
    range_col, rank_col, first_rank_col, *sort_keys = documents.get_unused_column_names(
        docs,
        "range",
        "rank",
        "first_rank",
        *[f"key_{index}" for index in range(len(order_by))],
    )
    size = col("size")
    num_ranges = min(
        _RANGES_PER_TASK * get_shuffle_partitions(docs.sparkSession), _MAX_RANGES
    )
    keyed_docs = docs.withColumns(
        {name: col(column) for name, column in zip(sort_keys, order_by, strict=True)}
    )
    sized_docs = keyed_docs.drop("size", "byte_offset", "shard", "slot").withColumns(
        {
            "size": row_bytes,
            range_col: compute_range_id(keyed_docs, sort_keys, num_ranges),
        }
    )
    increments = {"byte_offset": size, rank_col: lit(1)}
    sizes = materialize(
        sized_docs.select(range_col, *sort_keys, "size"), "document-sizes"
    )
    range_totals = sizes.groupBy(range_col).agg(
        *[F.sum(increment).alias(name) for name, increment in increments.items()]
    )
    range_offsets = materialize(
        range_starts(range_totals, [], range_col, list(increments)), "range-starts"
    )
    total_bytes = sizes.select(F.sum(size)).first()[0] or 1

    def with_shard(df: DataFrame) -> DataFrame:
        twice_midpoint = (2 * col("byte_offset") + size).cast("decimal(20,0)")
        shard = call_function(
            "div", twice_midpoint * num_shards, lit(2 * total_bytes)
        ).cast("int")
        return with_prefix_sums(
            df, range_offsets, [range_col], [*sort_keys, "size"], increments
        ).withColumn("shard", shard)

    # One row per shard, so this is small enough to broadcast.
    first_ranks = (
        with_shard(sizes).groupBy("shard").agg(F.min(rank_col).alias(first_rank_col))
    )
    sharded = (
        with_shard(sized_docs)
        .join(broadcast(first_ranks), "shard")
        .withColumn("slot", col(rank_col) - col(first_rank_col))
    )
    return documents.move_columns_to_end(
        sharded.drop(range_col, rank_col, first_rank_col, *sort_keys),
        "size",
        "byte_offset",
        "shard",
        "slot",
    )


def _get_shard_row_ranges(sharded: DataFrame, path_col: str, row_col: str) -> DataFrame:
    """Return the first and last row index for each ``file`` and ``shard``.

    A row's slot is its index plus ``shift``, unless gaps or duplicates mark the range as ``broken``.
    """
    shift = col("slot") - col(row_col)
    row_ranges = sharded.groupBy(col(path_col).alias("file"), "shard").agg(
        F.min(row_col).alias("first_row"),
        F.max(row_col).alias("last_row"),
        F.min(shift).alias("shift"),
        (F.min(shift) != F.max(shift)).alias("broken"),
    )
    previous_end = lag("last_row", default=-1).over(
        Window.partitionBy("file").orderBy("shard")
    )
    return row_ranges.withColumn(
        "broken", col("broken") | (col("first_row") <= previous_end)
    )
