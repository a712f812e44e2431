"""Fixed-size bitmaps of 64-bit hashes, used to prefilter rows before a shuffle."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    bit_or,
    broadcast,
    call_function,
    lit,
    pmod,
    shiftrightunsigned,
)

# A bitmap is capped at 2 ** 20 rows of 64 bits. Adding more hashes only raises the false positive rate.
_ROW_BITS = 20


def cell(hash_col: Column) -> tuple[Column, Column]:
    """Return the ``bitmap_row`` of a hash and its bit mask within that row."""
    bit_mask = call_function(
        "shiftleft", lit(1).cast("long"), pmod(hash_col, 64).cast("int")
    )
    return shiftrightunsigned(hash_col, 64 - _ROW_BITS), bit_mask


def broadcast_bitmap(df: DataFrame, hash_col: Column) -> DataFrame:
    """Build a broadcast bitmap of the hashes in ``df``, with the ``bits`` set in each non-empty ``bitmap_row``."""
    bitmap_row, bit_mask = cell(hash_col)
    return broadcast(
        df.groupBy(bitmap_row.alias("bitmap_row")).agg(bit_or(bit_mask).alias("bits"))
    )
