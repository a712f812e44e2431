"""Test benchmark decontamination against a brute-force n-gram matching reference."""

import random
import re

import pytest

from rainledger.llm.decontamination import drop_contaminated, find_contamination
from tests.llm.corpus import (
    assert_conflicting_columns_preserved,
    make_docs_df,
    generate_text,
    table,
    add_conflicting_columns,
)


def items(spark, rows):
    return spark.createDataFrame(list(rows), "item_id long, text string")


def tokenize(text):
    return re.findall(
        rb"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").encode().lower()
    )


def reference_contamination(text, benchmark, width):
    words = tokenize(text)
    hit_positions = set()
    matched_item_ids = set()
    for item_id, item in benchmark:
        item_words = tokenize(item)
        for ngram in (
            item_words[start : start + width]
            for start in range(max(len(item_words) - width + 1, bool(item_words)))
        ):
            for start in range(len(words)):
                if words[start : start + len(ngram)] == ngram:
                    hit_positions.update(range(start, start + len(ngram)))
                    matched_item_ids.add(item_id)
    return len(words), sorted(hit_positions), sorted(matched_item_ids)


@pytest.mark.parametrize(("width", "shingle"), [(10, 3), (4, 1), (2, 3)])
def test_contamination_matches_reference(spark, width, shingle):
    rng = random.Random(width)

    def random_text(length):
        words = rng.choices(
            ["a", "A", "b", "é", "É", "7", "😀\xa0", "rare"],
            [9, 9, 9, 1, 1, 1, 1, 0.3],
            k=length,
        )
        return "".join(
            word + rng.choice([" ", ", ", "_", "\n", "\0", "\\", "\x7f"])
            for word in words
        )

    benchmark = [
        (item_id, random_text(length))
        for item_id, length in enumerate([5, 9, 10, 11, 14, 25])
    ]
    benchmark += [
        (6, "Rare!"),
        (7, "É 7"),
        (8, None),
        (9, "..."),
        (2, random_text(10)),
        benchmark[3],
    ]
    texts = [
        None,
        "",
        *(random_text(rng.randint(1, 60)) for _ in range(150)),
        *(item for _, item in benchmark),
    ]
    rows = find_contamination(
        make_docs_df(spark, texts), items(spark, benchmark), width, shingle
    ).collect()
    assert len(rows) == len(texts)
    for row in rows:
        hit_positions = [
            position
            for span in row.hit_spans
            for position in range(span.start, span.end)
        ]
        assert (row.n_words, hit_positions, row.item_ids) == reference_contamination(
            row.text, benchmark, width
        )
        assert (row.n_hit, row.contaminated) == (
            len(hit_positions),
            bool(hit_positions),
        )


def test_nine_word_overlap_is_not_contamination(spark):
    item_words = generate_text("item", 30).split()
    docs = make_docs_df(
        spark,
        [
            f"{generate_text(length, 50)} {' '.join(item_words[7 : 7 + length]).upper()}."
            for length in (9, 10)
        ],
    )
    clean_docs = drop_contaminated(docs, items(spark, [(0, " ".join(item_words))]))
    assert clean_docs.collect() == docs.filter("doc_id = 0").collect()


def test_handles_edge_case_rows(spark):
    item = generate_text("item", 12)
    docs = table(
        spark,
        [
            (None, item),
            (None, "other"),
            (1, item),
            (1, item),
            (2, f"{generate_text(2, 200_000)} {item}"),
        ],
    )
    benchmark = add_conflicting_columns(items(spark, [(None, item)]), "phrase", "start")
    result = find_contamination(
        add_conflicting_columns(docs, "n_hit", "item_ids", "n_words"), benchmark
    )
    assert sorted(result.select("n_words", "n_hit", "item_ids").collect()) == [
        (1, 0, []),
        *[(12, 12, [])] * 3,
        (200_012, 12, []),
    ]
    assert_conflicting_columns_preserved(result)
    assert find_contamination(docs.limit(0), benchmark).isEmpty()
    assert drop_contaminated(docs, benchmark.limit(0)).count() == 5
