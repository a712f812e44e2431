"""Tests for SimHash near-duplicate detection, checked against a bit-by-bit, all-pairs reference implementation."""

import random
import re

import pytest
import xxhash

from rainledger.llm import queries
from rainledger.llm.simhash import (
    drop_near_duplicates,
    find_near_duplicates,
    link_fingerprints,
)
from tests.llm.corpus import (
    assert_conflicting_columns_preserved,
    make_docs_df,
    generate_text,
    table,
    add_conflicting_columns,
)


def plain_fingerprint(text):
    words = re.findall(
        r"[^\x20\x09-\x0D]+",
        re.sub("[A-Z]", lambda match: match[0].lower(), text or ""),
    )
    shingles = [
        " ".join(words[start : start + 4])
        for start in range(max(len(words) - 3, bool(words)))
    ]
    hashes = [
        xxhash.xxh64(shingle.encode(), seed=42).intdigest() for shingle in shingles
    ]
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * sum(value >> bit & 1 for value in hashes) > len(hashes)
    )


def reference_connected_components(nodes, edges):
    components = {node: {node} for node in nodes}
    for left, right in edges:
        if components[left] is not components[right]:
            components[left] |= components[right]
            components.update(dict.fromkeys(components[right], components[left]))
    return {node: min(component) for node, component in components.items()}


def hamming_distance(left, right):
    return ((left ^ right) % 2**64).bit_count()


def test_query_matches_brute_force_fingerprints_and_components(spark, tmp_path):
    rng = random.Random(1)
    words = generate_text(1, 300).split()
    texts = [
        None,
        "",
        " \t\v\n",
        "One",
        "one",
        "É a",
        "é a",
        "a b c\x1cd",
        "a b c d",
        "a b a b a b a b",
    ]
    for _ in range(80):
        words[rng.randrange(300)] = generate_text(rng.random(), 1)
        texts += [" ".join(words), generate_text(rng.random(), 40)]
    make_docs_df(spark, texts).write.parquet(str(tmp_path / "documents.parquet"))

    fingerprints = dict(enumerate(map(plain_fingerprint, texts)))
    components = reference_connected_components(
        fingerprints,
        [
            (a, b)
            for a in fingerprints
            for b in fingerprints
            if hamming_distance(fingerprints[a], fingerprints[b]) <= 4
        ],
    )
    assert 80 < len(set(components.values())) < 130
    expected = [
        (doc_id, f"{fingerprints[doc_id]:016x}", components[doc_id])
        for doc_id in fingerprints
    ]
    assert (
        sorted(queries.simhash_components(spark, str(tmp_path)).collect()) == expected
    )


@pytest.mark.parametrize(
    ("max_distance", "tile_size"), [(4, 1024), (4, 3), (1, 2), (3, 8), (7, 8)]
)
def test_linking_preserves_components_without_emitting_all_pairs(
    spark, max_distance, tile_size
):
    rng, values = random.Random(max_distance), set()
    for centre in (rng.getrandbits(64) for _ in range(120)):
        for num_flips in (0, max_distance, max_distance + 1):
            values.add(
                centre ^ sum(1 << bit for bit in rng.sample(range(64), num_flips))
            )
    values |= {
        sum(1 << bit for bit in (0, 1, 5, 20, 21, 41, 42, 63) if rng.random() < 0.5)
        for _ in range(200)
    }
    values = [value - (value >> 63 << 64) for value in values]

    fingerprints_df = spark.createDataFrame(
        [(value,) for value in values], "fingerprint long"
    )
    edges = link_fingerprints(fingerprints_df, max_distance, tile_size).collect()
    matching_pairs = [
        (a, b)
        for a in values
        for b in values
        if a < b and hamming_distance(a, b) <= max_distance
    ]
    assert reference_connected_components(
        values, edges
    ) == reference_connected_components(values, matching_pairs)
    assert tile_size < 1024 or len(edges) < len(matching_pairs) / 2


def test_handles_edge_cases(spark):
    long_text = generate_text(3, 200_000)
    rows = [
        (None, "alone"),
        (None, "Alone"),
        (None, None),
        (5, ""),
        (5, ""),
        (5, " "),
        (7, long_text),
        (6, long_text),
    ]
    docs = add_conflicting_columns(table(spark, rows), "fingerprint", "component_id")
    result_df = find_near_duplicates(docs)
    assert sorted(
        row.component_id or 0 for row in result_df.select("component_id").collect()
    ) == [0, 0, 5, 5, 5, 5, 6, 6]
    assert result_df.filter(
        "doc_id = 7"
    ).first().fingerprint % 2**64 == plain_fingerprint(long_text)
    assert_conflicting_columns_preserved(result_df)

    deduped_df = drop_near_duplicates(docs)
    assert deduped_df.columns == docs.columns and sorted(
        row.doc_id or 0 for row in deduped_df.collect()
    ) == [0, 5, 6]
    assert find_near_duplicates(docs.limit(0)).isEmpty()
