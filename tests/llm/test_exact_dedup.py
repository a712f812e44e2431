"""Test exact deduplication against a dictionary-based reference."""

import random
from collections import defaultdict

import pytest
from pyspark.sql.functions import length, xxhash64

from rainledger.llm import exact_dedup
from rainledger.llm.exact_dedup import (
    ContentHashTable,
    drop_exact_duplicates,
    find_exact_duplicates,
)
from tests.llm.corpus import (
    assert_conflicting_columns_preserved,
    make_docs_df,
    generate_text,
    table,
    add_conflicting_columns,
)

RNG = random.Random(1)
TEXTS = [
    None,
    "",
    " ",
    "a",
    "A",
    "a ",
    "é",
    "é",
    *[generate_text(RNG.randrange(300), 20) for _ in range(600)],
]
TEXTS += ["a third of all rows"] * 300
RNG.shuffle(TEXTS)


def reference_exact_dedup(texts):
    groups = defaultdict(list)
    for doc_id, text in enumerate(texts):
        groups[text or ""].append(doc_id)
    return sorted(
        (doc_id, ids[-1], len(ids), doc_id == ids[-1])
        for ids in groups.values()
        for doc_id in ids
    )


def test_hash_table_resolves_collisions_across_resizes():
    hash_table = ContentHashTable()
    for _ in range(2):
        assert [hash_table.number(-(i % 3), b"%d" % i) for i in range(200)] == list(
            range(200)
        )


@pytest.mark.parametrize("content_hash", [xxhash64, lambda text: length(text) % 2])
def test_duplicate_groups_match_reference_regardless_of_hash_function(
    spark, content_hash
):
    result = find_exact_duplicates(
        make_docs_df(spark, TEXTS), content_hash=content_hash
    )
    assert sorted(result.collect()) == reference_exact_dedup(TEXTS)


def test_oversized_buckets_are_split_recursively(spark, monkeypatch):
    levels = []
    original_resolve = exact_dedup._resolve
    monkeypatch.setattr(
        exact_dedup,
        "_resolve",
        lambda *args: levels.append(args[1]) or original_resolve(*args),
    )
    texts = [*TEXTS, "longer than any bucket" * 2000]
    result = find_exact_duplicates(
        make_docs_df(spark, texts), bucket_bytes=12_000, fan_out_bits=3
    )
    assert sorted(result.collect()) == reference_exact_dedup(texts)
    assert levels[:3] == [3, 6, 9]


def test_handles_edge_case_rows(spark):
    long_text = generate_text(1, 200_000)
    rows = [
        (None, "a"),
        (-4, "a"),
        (None, "b"),
        (2, "c"),
        (2, "c"),
        (3, long_text + "x"),
        (4, long_text + "y"),
    ]
    docs = add_conflicting_columns(
        table(spark, rows), "kept", "keep_id", "fold", "content"
    )
    result = find_exact_duplicates(docs)
    assert result.orderBy("keep_id", "kept").select(
        "doc_id", "keep_id", "group_size", "kept"
    ).collect() == [
        (None, None, 1, True),
        (None, -4, 2, False),
        (-4, -4, 2, True),
        (2, 2, 2, False),
        (2, 2, 2, True),
        (3, 3, 1, True),
        (4, 4, 1, True),
    ]
    assert_conflicting_columns_preserved(result)
    deduped_docs = drop_exact_duplicates(docs)
    assert deduped_docs.columns == docs.columns and [
        row.doc_id for row in deduped_docs.sort("doc_id").collect()
    ] == [None, -4, 2, 3, 4]
    assert find_exact_duplicates(docs.limit(0)).isEmpty()
