"""Remove boilerplate lines shared by many documents, such as menus, footers and licence notices."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array,
    array_except,
    array_join,
    btrim,
    coalesce,
    col,
    collect_set,
    count_distinct,
    get,
    length,
    lit,
    posexplode,
    sequence,
    size,
    sort_array,
    split,
    transform,
    xxhash64,
)

from rainledger.llm import documents
from rainledger.llm.documents import DOCUMENT_KEY
from rainledger.session import materialize

_WHITE_SPACE = " \t\n\v\f\r"


def drop_common_lines(
    docs: DataFrame, min_documents: int = 10, min_length: int = 1
) -> DataFrame:
    """Remove common lines from ``text``, and add ``n_lines``, ``n_dropped`` and ``dropped_lines``.

    Text is split on line feeds. Lines are compared by a 128-bit hash after trimming whitespace and
    lowercasing ASCII letters. A normalised line with at least ``min_length`` characters that occurs
    in at least ``min_documents`` documents is removed from all of them. Other lines are unchanged.
    ``dropped_lines`` holds zero-based positions, and ``n_lines`` is the original line count.

    Counting shuffles only hashes and positions, and partial aggregation in each task handles lines
    that occur in every document. A null or empty text counts as one empty line and is returned
    empty, as is a text whose lines are all removed. Duplicate rows count as one document and get
    identical results. Empty input returns no rows. Input columns with the same names as the results
    are overwritten.
    """
    lowercased = docs.select(
        documents.key(), documents.ascii_lower(documents.text()).alias("text")
    )
    exploded = lowercased.select(DOCUMENT_KEY, posexplode(split("text", "\n")))
    trimmed = exploded.select(
        DOCUMENT_KEY, "pos", btrim("col", lit(_WHITE_SPACE)).alias("line")
    )
    line_hashes = trimmed.filter(length("line") >= min_length).select(
        DOCUMENT_KEY,
        "pos",
        xxhash64("line").alias("high"),
        xxhash64(lit(1), "line").alias("low"),
    )
    line_hashes = materialize(line_hashes, "line-hashes")

    doc_frequencies = line_hashes.groupBy("high", "low").agg(
        count_distinct(DOCUMENT_KEY).alias("documents")
    )
    common_lines = materialize(
        doc_frequencies.filter(col("documents") >= min_documents), "common-lines"
    )
    dropped_lines = line_hashes.join(common_lines, ["high", "low"], "semi").groupBy(
        DOCUMENT_KEY
    )
    dropped_lines = materialize(
        dropped_lines.agg(sort_array(collect_set("pos")).alias("dropped_lines")),
        "dropped-lines",
    )

    (lines_col,) = documents.get_unused_column_names(docs, "lines")
    joined = documents.join_results(docs, dropped_lines).withColumns(
        {
            lines_col: split(documents.text(), "\n"),
            "dropped_lines": coalesce("dropped_lines", array()),
        }
    )
    retained_positions = array_except(
        sequence(lit(0), size(lines_col) - 1), "dropped_lines"
    )
    cleaned = joined.withColumns(
        {
            "text": array_join(
                transform(
                    retained_positions, lambda position: get(lines_col, position)
                ),
                "\n",
            ),
            "n_lines": size(lines_col).cast("long"),
            "n_dropped": size("dropped_lines").cast("long"),
        }
    )
    return documents.move_columns_to_end(
        cleaned.drop(lines_col), "n_lines", "n_dropped", "dropped_lines"
    )
