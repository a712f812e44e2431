"""Find exact duplicates with Grace hashing: partition by hash, then compare the full texts.

Each task first deduplicates within its batches, so even a text that makes up a third of the corpus is
shuffled only once per batch. The remaining texts are spilled to shared storage and bucketed by the
leading bits of their hash. A bucket that exceeds the memory budget is spilled again and repartitioned
on more bits. Each bucket that fits is deduplicated with an open-addressing hash table.
"""

import math
from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    col,
    octet_length,
    shiftrightunsigned,
    struct,
    xxhash64,
)
from pyspark.sql.types import StructType

from rainledger.llm import documents
from rainledger.llm.documents import DOCUMENT_KEY
from rainledger.session import materialize, get_shuffle_partitions

_HASH_BITS = 64
_BUCKETS_PER_TASK = 4
# Memory overhead per hash table entry, excluding its text.
_ENTRY_BYTES = 256


class ContentHashTable:
    """An open-addressing hash table with linear probing that assigns zero-based ids to distinct contents."""

    def __init__(self) -> None:
        self._slots: list[tuple[int, bytes, int] | None] = [None] * 17
        self._count = 0

    def number(self, hash_code: int, content: bytes) -> int:
        """Return the id of ``content`` given its ``hash_code``, assigning the next id if it is new."""
        slot = self._probe(hash_code, content)
        if entry := self._slots[slot]:
            return entry[2]
        self._slots[slot] = (hash_code, content, self._count)
        self._count += 1
        if 2 * self._count > len(self._slots):
            entries, self._slots = filter(None, self._slots), [None] * (
                2 * len(self._slots) + 1
            )
            for entry in entries:
                self._slots[self._probe(*entry[:2])] = entry
        return self._count - 1

    def _probe(self, hash_code: int, content: bytes) -> int:
        slot = hash_code % len(self._slots)
        while (entry := self._slots[slot]) and (
            entry[0] != hash_code or entry[1] != content
        ):
            slot = (slot + 1) % len(self._slots)
        return slot


def find_exact_duplicates(
    docs: DataFrame,
    bucket_bytes: int = 64 << 20,
    fan_out_bits: int = 24,
    content_hash: Callable[[Column], Column] = xxhash64,
) -> DataFrame:
    """Add ``keep_id``, ``group_size`` and ``kept`` to each row and drop its text.

    Texts are compared byte for byte, with null treated as empty. Each duplicate group keeps exactly
    one row, the one with the largest ``doc_id``. This also holds for identical rows, which each
    count towards ``group_size``. Null ids sort lowest. Empty input returns no rows.
    Result columns replace input columns of the same name.

    A task holds up to ``bucket_bytes`` of distinct texts at a time, or a single larger text. Each level splits
    a bucket into at most 2 ** ``fan_out_bits`` buckets. Results do not depend on these settings or on the hash.
    """
    if bucket_bytes < 1 or fan_out_bits < 1:
        raise ValueError("bucket_bytes and fan_out_bits must be positive")
    passthrough = docs.drop("text", "keep_id", "group_size", "kept")
    records = docs.select(
        struct(*documents.quoted(passthrough.columns)).alias("row"),
        col("doc_id").cast("long").alias("doc_id"),
        content_hash(documents.text()).cast("long").alias("code"),
        (octet_length(documents.text()).cast("long") + _ENTRY_BYTES).alias("bytes"),
        documents.text().cast("binary").alias("content"),
    )
    schema = (
        StructType(records.schema.fields[:-1])
        .add("content", "binary")
        .add("fold", "long")
        .add("copies", "long")
    )
    spilled = materialize(
        records.mapInArrow(_deduplicate_within_batches, schema), "dedup-spill"
    )

    texts = spilled.filter(col("copies") > 0).drop("row")
    min_bits = (
        _BUCKETS_PER_TASK * get_shuffle_partitions(docs.sparkSession) - 1
    ).bit_length()
    total_bytes = texts.select(F.sum("bytes")).first()[0] or 1
    bits = min(
        max(min_bits, _required_bucket_bits(total_bytes, bucket_bytes)), fan_out_bits
    )
    groups = _resolve(texts, bits, bucket_bytes, fan_out_bits)

    joined = spilled.select("row", "fold", "copies").join(groups, "fold")
    return joined.select(
        "row.*",
        "keep_id",
        "group_size",
        (col("wins") & (col("copies") > 0)).alias("kept"),
    )


def drop_exact_duplicates(docs: DataFrame, bucket_bytes: int = 64 << 20) -> DataFrame:
    """Return the rows that :func:`find_exact_duplicates` keeps, unchanged."""
    decisions = find_exact_duplicates(
        docs.select("doc_id", "text", documents.key()), bucket_bytes
    )
    by_document = decisions.groupBy(DOCUMENT_KEY).agg(
        bool_or("kept").alias("kept"), F.count("*").alias("rows")
    )
    return documents.deduplicate_documents(docs, by_document)


def _required_bucket_bits(size: int, bucket_bytes: int) -> int:
    """Return the number of extra hash bits needed to split ``size`` bytes into half-full buckets."""
    return max(1, math.ceil(math.log2(2 * size / bucket_bytes)))


def _resolve(
    texts: DataFrame, bits: int, bucket_bytes: int, fan_out_bits: int
) -> DataFrame:
    """Bucket by the leading ``bits`` hash bits and resolve duplicates, recursively splitting oversized buckets."""
    bucketed = texts.withColumn("bucket", shiftrightunsigned("code", _HASH_BITS - bits))
    distinct_hashes = bucketed.select("bucket", "code", "bytes").distinct()
    can_split = (F.min("code") < F.max("code")).alias("can_split")
    bucket_sizes = distinct_hashes.groupBy("bucket").agg(
        F.sum("bytes").alias("bytes"), can_split
    )
    oversized = materialize(
        bucket_sizes.filter(col("can_split") & (col("bytes") > bucket_bytes)),
        "crowded-buckets",
    )

    leaf_buckets = bucketed.join(oversized.select("bucket"), "bucket", "anti").groupBy(
        "bucket"
    )
    resolved = leaf_buckets.applyInArrow(
        _resolve_bucket_duplicates,
        "fold long, keep_id long, group_size long, wins boolean",
    )
    largest_bucket_bytes = oversized.select(F.max("bytes")).first()[0]
    if largest_bucket_bytes is None:
        return resolved
    overflow = materialize(
        bucketed.join(oversized, "bucket", "semi").drop("bucket"), "dedup-spill"
    )
    next_bits = min(
        bits
        + min(_required_bucket_bits(largest_bucket_bytes, bucket_bytes), fan_out_bits),
        _HASH_BITS,
    )
    return resolved.unionByName(
        _resolve(overflow, next_bits, bucket_bytes, fan_out_bits)
    )


class _DuplicateGroups:
    """Group records by content, tracking each group's size and its record with the largest id."""

    def __init__(self) -> None:
        self._table = ContentHashTable()
        self.of_record: list[int] = []
        self.sizes: list[int] = []
        self.leaders: list[int] = []
        self.ids: list[int | None] = []

    def add(self, batch: pa.RecordBatch, copies: list[int]) -> None:
        records = zip(
            batch["code"].to_pylist(),
            batch["content"],
            batch["doc_id"].to_pylist(),
            copies,
            strict=True,
        )
        for record_index, (hash_code, content, doc_id, count) in enumerate(
            records, len(self.of_record)
        ):
            group = self._table.number(hash_code, content.as_py())
            self.of_record.append(group)
            if group == len(self.sizes):
                self.sizes.append(0)
                self.leaders.append(record_index)
                self.ids.append(doc_id)
            elif doc_id is not None and (
                self.ids[group] is None or doc_id > self.ids[group]
            ):
                self.leaders[group], self.ids[group] = record_index, doc_id
            self.sizes[group] += count


def _deduplicate_within_batches(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Give duplicates in a batch one group id (``fold``). Only the largest-id row has the text and ``copies`` count."""
    group_id_offset = TaskContext.get().partitionId() << 33
    for batch in batches:
        groups = _DuplicateGroups()
        groups.add(batch, [1] * batch.num_rows)
        sizes = dict(zip(groups.leaders, groups.sizes, strict=True))
        row_indices = range(batch.num_rows)
        new_columns = {
            "content": batch["content"].take(
                pa.array([i if i in sizes else None for i in row_indices], pa.int64())
            ),
            "fold": pa.array(
                [group_id_offset + group for group in groups.of_record], pa.int64()
            ),
            "copies": pa.array([sizes.get(i, 0) for i in row_indices], pa.int64()),
        }
        yield pa.record_batch(
            {name: batch[name] for name in batch.column_names} | new_columns
        )
        group_id_offset += len(sizes)


def _resolve_bucket_duplicates(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """For each batch-level group in a bucket, yield the final kept id and size, and whether it holds the kept row."""
    groups, batch_group_ids = _DuplicateGroups(), []
    for batch in batches:
        groups.add(batch, batch["copies"].to_pylist())
        batch_group_ids += batch["fold"].to_pylist()
    yield pa.record_batch(
        {
            "fold": pa.array(batch_group_ids, pa.int64()),
            "keep_id": pa.array(
                [groups.ids[group] for group in groups.of_record], pa.int64()
            ),
            "group_size": pa.array(
                [groups.sizes[group] for group in groups.of_record], pa.int64()
            ),
            "wins": pa.array(
                [
                    groups.leaders[group] == i
                    for i, group in enumerate(groups.of_record)
                ],
                pa.bool_(),
            ),
        }
    )
