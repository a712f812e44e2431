"""Tests for source mixing, checked against a slot-by-slot reference scheduler."""

import math
from collections import Counter
from fractions import Fraction

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, when

from rainledger.llm.mixing import (
    RESULT_COLUMNS,
    TargetWeights,
    interleave,
    mix_sources,
    compute_tempered_weights,
)
from tests.llm.corpus import (
    assert_conflicting_columns_preserved,
    table,
    add_conflicting_columns,
)


def make_corpus(spark, sizes):
    sources = [source for source, size in sizes.items() for _ in range(size)]
    return table(
        spark,
        [(doc_id, "text", source) for doc_id, source in enumerate(sources)],
        "source string",
    )


def earliest_deadline_first(weights, num_slots):
    counts = dict.fromkeys(sorted(weights), 0)
    for slot in range(num_slots):
        released = [
            source
            for source in counts
            if math.floor(counts[source] / weights[source]) <= slot
        ]
        source = min(
            released,
            key=lambda source: math.ceil((counts[source] + 1) / weights[source]),
        )
        counts[source] += 1
        yield source


@pytest.mark.parametrize(
    ("block_size", "longest_period"), [(1, 10_000), (1, 100), (3, 100)]
)
def test_order_matches_earliest_deadline_first_and_drift_is_under_one_block(
    spark, block_size, longest_period
):
    # With this many low-weight sources, sorting by deadline alone would let the high-weight source exceed its share.
    shares = {"heavy": 79, "mid": 11, **{f"light{i}": 1 for i in range(10)}}
    docs = make_corpus(
        spark,
        {
            source: 6 * share + (source == "heavy") * 200
            for source, share in shares.items()
        },
    )
    rows = mix_sources(
        docs, TargetWeights(shares), block_size, longest_period=longest_period
    ).collect()
    selected = [row for row in rows if row.selected]
    assert len(rows) == 800 and Counter(row.source for row in selected) == {
        key: 6 * n for key, n in shares.items()
    }
    assert set(Counter(row.slot for row in selected).values()) == {block_size}
    assert all(row.release <= row.slot < row.deadline for row in selected)
    assert all(row.target == row.weight == shares[row.source] / 100 for row in rows)

    weights = {source: Fraction(share, 100) for source, share in shares.items()}
    schedule = sorted({(row.slot, row.source) for row in selected})
    assert schedule == list(
        enumerate(earliest_deadline_first(weights, 600 // block_size))
    )
    counts = Counter()
    for slot, source in schedule:
        counts[source] += 1
        assert all(
            abs(counts[name] - weight * (slot + 1)) < 1
            for name, weight in weights.items()
        )


@pytest.mark.parametrize("longest_period", [16_384, 50])
def test_document_counts_stay_within_one_block_of_target(spark, longest_period):
    docs = make_corpus(
        spark, {"hot": 3001, "a": 701, "b": 333, "c": 97, "d": 11, None: 1}
    )
    mixed_df = mix_sources(
        docs,
        compute_tempered_weights(docs),
        block_size=8,
        longest_period=longest_period,
    )
    rows = mixed_df.filter("selected").orderBy("slot", "source_offset").collect()
    targets = {row.source: row.target for row in rows}
    counts = Counter()
    for prefix_length, row in enumerate(rows, start=1):
        counts[row.source] += 1
        assert all(
            abs(counts[source] - target * prefix_length) < 8
            for source, target in targets.items()
        )


def test_mixture_depends_on_seed_but_not_partitioning(spark):
    docs = make_corpus(spark, {"a": 60, "b": 30})
    targets = TargetWeights({"a": 1, "b": 1})
    baseline, repartitioned, reseeded = (
        interleave(df, targets, seed=seed).collect()
        for df, seed in [(docs, 0), (docs.repartition(3), 0), (docs, 1)]
    )
    assert baseline == repartitioned != reseeded
    assert [row.source for row in baseline] == ["a", "b"] * 30 and list(
        baseline[0].asDict()
    ) == docs.columns


def test_dropping_unselected_rows_early_preserves_positions(spark):
    docs = make_corpus(spark, {"hot": 900, "a": 50, "unwanted": 20})
    targets = TargetWeights({"hot": 2, "a": 1})
    selected = mix_sources(docs, targets, block_size=4).filter("selected").collect()
    assert len(selected) == 150
    assert sorted(
        mix_sources(docs, targets, block_size=4, left_overs=False).collect()
    ) == sorted(selected)


def test_shares_can_be_measured_in_tokens(spark):
    docs = make_corpus(spark, {"long": 100, "short": 300})
    tokens = when(col("source") == "long", 30).otherwise(2)
    mixed_df = mix_sources(
        docs, TargetWeights({"long": 1, "short": 1}), block_size=30, size=tokens
    ).filter("selected")
    assert dict(mixed_df.groupBy("source").agg(F.sum(tokens)).collect()) == {
        "long": 600,
        "short": 600,
    }


def test_tempering_downsamples_only_large_sources(spark):
    docs = make_corpus(spark, {"hot": 400, "a": 60, "b": 35, "tiny": 1, None: 4})
    targets = compute_tempered_weights(docs)
    assert dict(targets.collect()) == {"hot": 200, "a": 60, "b": 35, "tiny": 1, None: 4}
    counts_df = interleave(docs, targets, block_size=8).groupBy("source").count()
    assert dict(counts_df.collect()) == {
        "hot": 200,
        "a": 60,
        "b": 35,
        "tiny": 1,
        None: 4,
    }


@pytest.mark.parametrize("broadcast_ranges", [0, 1 << 19])
def test_per_source_quotas_and_deadlines_hold_with_many_sources(
    spark, monkeypatch, broadcast_ranges
):
    monkeypatch.setattr(
        "rainledger.llm.mixing._BROADCAST_RANGES", broadcast_ranges, raising=False
    )
    sizes = {**{f"site{i}": 4 + i % 5 for i in range(600)}, None: 1800}
    mean_size = sum(sizes.values()) / len(sizes)
    quotas = {**sizes, None: math.ceil(math.sqrt(mean_size * sizes[None]))}
    docs = make_corpus(spark, sizes)
    total = sum(quotas.values())
    rows = (
        mix_sources(docs, compute_tempered_weights(docs))
        .filter("selected")
        .orderBy("slot")
        .collect()
    )
    assert Counter(row.source for row in rows) == quotas
    counts = Counter()
    for slot, row in enumerate(rows):
        assert (
            row.release <= slot == row.slot < row.deadline
            and row.target == quotas[row.source] / total
        )
        share = Fraction(quotas[row.source], total)
        assert share * slot - 1 < counts[row.source] < share * (slot + 1)
        counts[row.source] += 1


def test_single_document_sources_are_distributed_across_all_periods(spark):
    docs = make_corpus(spark, {f"site{i}": 1 for i in range(400)})
    rows = mix_sources(
        docs, compute_tempered_weights(docs), longest_period=100
    ).collect()
    assert len({row.slot for row in rows}) == 400 and all(
        row.release <= row.slot < row.deadline for row in rows
    )
    assert all(
        60 < sum(row.block == period for row in rows) < 140 for period in range(4)
    )


def test_handles_edge_cases(spark):
    rows = [
        (None, None, "a"),
        (1, "", "a"),
        (1, "", "a"),
        (2, "x" * 1_000_000, None),
        (3, "x", "unwanted"),
    ]
    docs = table(spark, rows, "source string")
    mixed_df = mix_sources(
        add_conflicting_columns(docs, *RESULT_COLUMNS),
        TargetWeights({"a": 3, "absent": 5, "unwanted": 0}, others=1),
    )
    assert Counter((row.source, row.selected) for row in mixed_df.collect()) == {
        ("a", True): 3,
        (None, True): 1,
        ("unwanted", False): 1,
    }
    assert {row.slot for row in mixed_df.collect()} == {0, 1, 2, 3, None}
    assert_conflicting_columns_preserved(mixed_df)
    assert mix_sources(docs.limit(0), compute_tempered_weights(docs.limit(0))).isEmpty()
    assert mix_sources(docs, TargetWeights({})).filter("selected").isEmpty()
    with pytest.raises(ValueError):
        TargetWeights({"a": -1})
