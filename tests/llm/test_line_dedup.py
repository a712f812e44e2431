"""Test common-line removal against an in-memory document frequency reference."""

import random
from collections import Counter

import pytest

from rainledger.llm.line_dedup import drop_common_lines
from tests.llm.corpus import (
    assert_conflicting_columns_preserved,
    make_docs_df,
    generate_text,
    table,
    add_conflicting_columns,
)


@pytest.mark.parametrize(("min_documents", "min_length"), [(10, 1), (3, 2), (2, 0)])
def test_drops_common_lines_and_preserves_line_order(spark, min_documents, min_length):
    rng = random.Random(1)
    line_pool = [
        "",
        " ",
        "Menu",
        "\tMENU \r",
        "É",
        "é",
        "menu ",
        *[generate_text(seed, 3) for seed in range(60)],
    ]
    texts = [None, "", "only here\n" * 20]
    texts += [
        "\n".join(rng.choices(line_pool, k=rng.randint(1, 12))) for _ in range(100)
    ]

    def normalize_line(line):
        return line.encode().strip().lower().decode()

    doc_frequencies = Counter(
        line_key
        for text in texts
        for line_key in set(map(normalize_line, (text or "").split("\n")))
    )
    common_lines = {
        line_key
        for line_key, count in doc_frequencies.items()
        if len(line_key) >= min_length and count >= min_documents
    }
    rows = drop_common_lines(
        make_docs_df(spark, texts), min_documents, min_length
    ).collect()
    assert len(rows) == len(texts)
    for row in rows:
        lines = (texts[row.doc_id] or "").split("\n")
        dropped_indices = [
            i for i, line in enumerate(lines) if normalize_line(line) in common_lines
        ]
        assert row.text == "\n".join(
            line for i, line in enumerate(lines) if i not in dropped_indices
        )
        assert (row.n_lines, row.n_dropped, row.dropped_lines) == (
            len(lines),
            len(dropped_indices),
            dropped_indices,
        )


def test_handles_edge_case_rows(spark):
    rows = [
        (None, "footer"),
        (1, "twice"),
        (1, "twice"),
        (2, None),
        (3, "footer\nbody\n" * 100_000),
    ]
    docs = table(spark, rows)
    cleaned = drop_common_lines(
        add_conflicting_columns(docs, "n_lines", "dropped_lines", "pos"),
        min_documents=2,
    )
    assert cleaned.orderBy("doc_id").select(
        "text", "n_lines", "n_dropped"
    ).collect() == [
        ("", 1, 1),
        ("twice", 1, 0),
        ("twice", 1, 0),
        ("", 1, 0),
        ("body\n" * 100_000, 200_001, 100_000),
    ]
    assert_conflicting_columns_preserved(cleaned)
    assert drop_common_lines(docs.limit(0)).isEmpty()
