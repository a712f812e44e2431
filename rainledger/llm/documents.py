"""Shared operator helpers for identifying documents and joining results back to their rows.

A document table has an integer ``doc_id`` and a ``text`` column. Operators work on narrow rows and
shuffle the text at most once. Documents are keyed on both id and text, so rows that match on both
are one document, and null or reused ids do not merge different texts. Other columns are passed
through, except that result columns replace input columns of the same name.
"""

import string
from collections.abc import Iterable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    lit,
    row_number,
    struct,
    translate,
    xxhash64,
)

from rainledger.llm import bitmaps
from rainledger.operators.hot_keys import skew_safe_join
from rainledger.session import materialize

DOCUMENT_KEY = "document"

# Broadcasting this many document keys takes about 1 MB per executor.
_MAX_BROADCAST_ROWS = 1 << 14


def text() -> Column:
    """Return the document text, treating null as an empty string."""
    return coalesce(col("text"), lit(""))


def key() -> Column:
    """Return the document key, a non-null struct of id and text hash."""
    return struct(
        col("doc_id").cast("long").alias("doc_id"), xxhash64(text()).alias("text_hash")
    ).alias(DOCUMENT_KEY)


def ascii_lower(value: Column) -> Column:
    """Lowercase ASCII letters only, so results do not depend on the locale or Unicode version."""
    return translate(value, string.ascii_uppercase, string.ascii_lowercase)


def get_unused_column_names(df: DataFrame, *names: str) -> list[str]:
    """Return temporary column names that do not collide with the columns of ``df``."""
    prefix = "_"
    while any(column.startswith(prefix) for column in df.columns):
        prefix += "_"
    return [prefix + name for name in names]


def join_results(docs: DataFrame, results: DataFrame) -> DataFrame:
    """Left join ``results`` to ``docs`` on the document key. Unmatched rows get nulls."""
    (key_col,) = get_unused_column_names(docs, DOCUMENT_KEY)
    keyed = docs.withColumn(key_col, key()).drop(
        *[name for name in results.columns if name != DOCUMENT_KEY]
    )
    return keyed.join(
        results.withColumnRenamed(DOCUMENT_KEY, key_col), key_col, "left"
    ).drop(key_col)


def exclude_documents(
    docs: DataFrame,
    exclusions: DataFrame,
    max_broadcast_rows: int = _MAX_BROADCAST_ROWS,
) -> DataFrame:
    """Return the rows whose document key is not in ``exclusions``, which is read more than once.

    Up to ``max_broadcast_rows`` keys are broadcast directly. Above that, only a bitmap of their ids is
    broadcast, and only the rows that match the bitmap are shuffled for an exact anti join.
    """
    (key_col,) = get_unused_column_names(docs, DOCUMENT_KEY)
    excluded_keys = exclusions.select(col(DOCUMENT_KEY).alias(key_col))
    if excluded_keys.count() <= max_broadcast_rows:
        return (
            docs.withColumn(key_col, key())
            .join(broadcast(excluded_keys), key_col, "anti")
            .drop(key_col)
        )

    bitmap = bitmaps.broadcast_bitmap(excluded_keys, xxhash64(col(key_col)["doc_id"]))
    bitmap_row, bit_mask = bitmaps.cell(xxhash64(col("doc_id").cast("long")))
    in_bitmap = (bitmap_row == bitmap["bitmap_row"]) & (
        bitmap["bits"].bitwiseAND(bit_mask) != 0
    )
    candidates = docs.join(bitmap, in_bitmap, "semi").withColumn(key_col, key())
    return docs.join(bitmap, in_bitmap, "anti").union(
        candidates.join(excluded_keys, key_col, "anti").drop(key_col)
    )


def deduplicate_documents(docs: DataFrame, decisions: DataFrame) -> DataFrame:
    """Return one row per ``kept`` document. ``decisions`` lists every document, with its row count in ``rows``.

    Most documents are kept and have a single row, so only the exceptions are joined to the texts. Only
    duplicate rows are sorted, and each task deduplicates them locally before the shuffle.
    """
    exceptions = materialize(
        decisions.filter(~col("kept") | (col("rows") > 1)).select(DOCUMENT_KEY, "kept"),
        "exceptions",
    )
    duplicate_keys = materialize(
        exceptions.filter("kept").select(DOCUMENT_KEY), "repeated"
    )
    key_col, row_num_col = get_unused_column_names(docs, DOCUMENT_KEY, "repeat")
    duplicate_rows = skew_safe_join(
        docs.withColumn(key_col, key()), duplicate_keys.toDF(key_col), [key_col], "semi"
    )
    ranked = duplicate_rows.withColumn(
        row_num_col, row_number().over(Window.partitionBy(key_col).orderBy(key_col))
    )
    return exclude_documents(docs, exceptions).union(
        ranked.filter(col(row_num_col) == 1).drop(key_col, row_num_col)
    )


def quoted(names: Iterable[str]) -> list[str]:
    """Quote column names with backticks so they can contain dots and other special characters."""
    return ["`" + name.replace("`", "``") + "`" for name in names]


def move_columns_to_end(df: DataFrame, *names: str) -> DataFrame:
    """Move the named columns to the end."""
    return df.select(*quoted(name for name in df.columns if name not in names), *names)
