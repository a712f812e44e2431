"""Test deduplicating and excluding documents by key."""

import pytest
from pyspark.sql.functions import col, count, zeroifnull

from rainledger.llm import documents
from rainledger.llm.documents import DOCUMENT_KEY
from rainledger.session import materialize, overridden
from tests.llm.corpus import (
    assert_conflicting_columns_preserved,
    generate_text,
    table,
    add_conflicting_columns,
)


def flag_even_ids(docs):
    row_counts = docs.groupBy(documents.key()).agg(count("*").alias("rows"))
    return documents.deduplicate_documents(
        docs,
        row_counts.withColumn("kept", zeroifnull(col(DOCUMENT_KEY)["doc_id"]) % 2 == 0),
    )


@pytest.mark.parametrize("broadcast_bytes", [-1, 10 << 20])
def test_deduplicates_to_one_row_per_kept_document(spark, broadcast_bytes):
    distinct_rows = [
        *[(doc_id, generate_text(doc_id, 5)) for doc_id in range(200)],
        (None, None),
        (2, "a reused id"),
    ]
    rows = (
        distinct_rows + 150 * [distinct_rows[4]] + 3 * [distinct_rows[5], (None, None)]
    )
    docs = add_conflicting_columns(table(spark, rows), "kept", "rows")
    with overridden(spark, "spark.sql.autoBroadcastJoinThreshold", broadcast_bytes):
        deduped_docs = materialize(flag_even_ids(docs), "kept")
    actual = [tuple(row) for row in deduped_docs.select("doc_id", "text").collect()]
    assert sorted(actual, key=str) == sorted(
        (row for row in distinct_rows if (row[0] or 0) % 2 == 0), key=str
    )
    assert deduped_docs.columns == docs.columns
    assert_conflicting_columns_preserved(deduped_docs)


def test_scans_text_once_without_shuffle_given_few_exclusions_and_no_duplicates(spark):
    deduped_docs = flag_even_ids(
        materialize(
            table(spark, [(doc_id, generate_text(doc_id, 5)) for doc_id in range(20)]),
            "docs",
        )
    )
    assert len(deduped_docs.collect()) == 10
    final_plan = (
        deduped_docs._jdf.queryExecution()
        .executedPlan()
        .toString()
        .partition("== Initial Plan ==")[0]
    )
    above_scan, *scans = final_plan.split("FileScan parquet [doc_id")
    assert len(scans) == 1 and "Exchange" not in above_scan


@pytest.mark.parametrize("short_list", [0, 1000])
def test_excludes_only_listed_documents_regardless_of_list_size(spark, short_list):
    rows = [
        *[(doc_id, generate_text(doc_id, 5)) for doc_id in range(300)],
        (None, None),
        (None, "no id"),
        (3, "a reused id"),
    ]
    excluded_rows = [*rows[:300:3], (None, None), (999, "unknown")]
    docs = materialize(
        add_conflicting_columns(table(spark, rows + rows[:5]), "bits", "bitmap_row"),
        "docs",
    )
    with overridden(spark, "spark.sql.autoBroadcastJoinThreshold", -1):
        filtered_docs = documents.exclude_documents(
            docs, table(spark, excluded_rows).select(documents.key()), short_list
        )
        actual = [(row.doc_id, row.text) for row in filtered_docs.collect()]
    assert sorted(actual, key=str) == sorted(
        (row for row in rows + rows[:5] if row not in excluded_rows), key=str
    )
    assert filtered_docs.columns == docs.columns
