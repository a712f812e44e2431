"""Tests for toxicity scoring. The toxic terms are made-up nonsense words."""

import math
import random
from collections import Counter

import numpy as np
import pytest
from pyspark.sql.functions import explode, expr

from rainledger.llm import queries
from rainledger.llm.block_max import BlockMaxIndex
from rainledger.llm.toxicity import ClassifierConfig, score_toxicity
from tests.llm.corpus import (
    assert_conflicting_columns_preserved,
    make_docs_df,
    generate_text,
    table,
    add_conflicting_columns,
)
from tests.support import data_dir

TOXIC_WORDS = ["gwx", "hjyq", "pfwç"]


def generate_toxic_corpus():
    rng, texts = random.Random(1), []
    for doc_id in range(400):
        toxic_words = (
            rng.choices(TOXIC_WORDS, k=rng.randint(1, 6)) if doc_id % 5 == 0 else []
        )
        texts.append(
            generate_text(doc_id, 60)
            + "".join(f" {word.upper()}!" for word in toxic_words)
        )
    return texts


def make_labels_df(spark, rows):
    return spark.createDataFrame(list(rows), "doc_id long, toxic int")


def make_initial_labels_df(spark):
    return make_labels_df(
        spark, ((doc_id, int(doc_id % 5 == 0)) for doc_id in range(300))
    )


@pytest.mark.parametrize("block_size", [1, 8, 1000])
def test_index_matches_brute_force_search(block_size):
    rng = np.random.default_rng(block_size)
    vectors = rng.integers(1, 4, (700, 40)) * (
        rng.random((700, 40)) < 1 / np.arange(2, 42)
    )
    vectors = vectors / np.maximum(np.linalg.norm(vectors, axis=1, keepdims=True), 1e-9)
    examples = vectors[:600]
    index = BlockMaxIndex(
        *np.nonzero(examples), examples[np.nonzero(examples)], block_size
    )
    for query in vectors[550:]:
        terms = np.flatnonzero(query)
        cosines = sum(
            (examples[:, term] * query[term] for term in terms), np.zeros(600)
        )
        expected_ids = [
            i for i in np.argsort(-cosines, kind="stable")[:7] if cosines[i] > 0
        ]
        neighbour_ids, scores = index.nearest(terms, query[terms], 7)
        assert (
            neighbour_ids.tolist() == expected_ids
            and scores.tolist() == cosines[expected_ids].tolist()
        )


@pytest.mark.parametrize("block_size", [1, 8, 1000])
def test_low_weight_terms_break_ties_on_high_weight_terms(block_size):
    rng = np.random.default_rng(block_size)
    vectors = (rng.random((700, 40)) < 1 / np.arange(1, 41)) * np.logspace(-8, 0, 40)
    vectors /= np.linalg.norm(vectors, axis=1, keepdims=True)
    examples = vectors[:600]
    index = BlockMaxIndex(
        *np.nonzero(examples), examples[np.nonzero(examples)], block_size
    )
    for query in vectors[550:]:
        terms = np.flatnonzero(query)
        cosines = sum(examples[:, term] * query[term] for term in terms)
        assert (
            index.nearest(terms, query[terms], 7)[0].tolist()
            == np.argsort(-cosines, kind="stable")[:7].tolist()
        )


def test_detects_unlabelled_toxic_documents_and_returns_exact_neighbours(spark):
    texts = generate_toxic_corpus()
    rows = score_toxicity(
        make_docs_df(spark, texts),
        make_initial_labels_df(spark),
        ClassifierConfig(half_association=30),
    ).collect()
    assert sorted((row.doc_id, row.predicted) for row in rows) == [
        (n, int(n % 5 == 0)) for n in range(400)
    ]

    doc_words = [text.lower().replace("!", "").split() for text in texts]
    counts = [
        Counter([*words, *(word[:5] + "*" for word in words if len(word) >= 5)])
        for words in doc_words
    ]
    doc_freq, train_freq, toxic_freq = (
        Counter(term for term_counts in subset for term in term_counts)
        for subset in (counts, counts[:300], counts[:300:5])
    )
    # Log-likelihood ratio per term: independent of the label vs. 200 times as frequent in toxic examples.
    toxic_share = toxic_freq.total() / train_freq.total()
    log_odds = {
        term: train_freq[term] * math.log(1 + 199 * toxic_share)
        - toxic_freq[term] * math.log(200)
        for term in train_freq
    }
    vectors = np.zeros((400, len(train_freq)))
    vocabulary = {term: column for column, term in enumerate(train_freq)}
    for vector, term_counts in zip(vectors, counts, strict=True):
        for term in term_counts.keys() & train_freq.keys():
            idf = 1 + math.log(401 / (1 + doc_freq[term]))
            relevance = 1 / (1 + math.exp(15 + log_odds[term])) + 1e-5 / (
                1 + (train_freq[term] / 16) ** 6
            )
            vector[vocabulary[term]] = (
                (1 + math.log(term_counts[term])) * idf * relevance
            )
    vectors /= np.maximum(np.linalg.norm(vectors, axis=1, keepdims=True), 1e-9)
    for row in rows:
        cosines = vectors[:300] @ vectors[row.doc_id]
        assert [neighbour.cosine for neighbour in row.neighbours] == pytest.approx(
            sorted(cosines[cosines > 0])[::-1][:15]
        )
        assert all(
            neighbour.cosine == pytest.approx(cosines[neighbour.doc_id])
            for neighbour in row.neighbours
        )
        assert set(row.cues) == set(counts[row.doc_id]) & set(TOXIC_WORDS)


def test_index_contains_exactly_max_examples(spark):
    docs = make_docs_df(spark, generate_toxic_corpus())
    scored_df = score_toxicity(
        docs,
        make_initial_labels_df(spark),
        ClassifierConfig(neighbours=99, max_examples=200),
    )
    assert scored_df.select(explode("neighbours.doc_id")).distinct().count() == 200


@pytest.mark.parametrize("scale", ["sf0.001", "sf0.01"])
def test_every_language_has_neighbours_and_minimum_recall_with_few_labels(spark, scale):
    docs, labels = (
        queries.read_corpus_table(spark, data_dir(scale), name)
        for name in ("documents", "labels")
    )
    scored_df = queries.toxicity_scores(spark, data_dir(scale)).join(
        docs.select("doc_id", "lang"), "doc_id"
    )
    toxic_docs = scored_df.join(labels.filter("toxic = 1"), "doc_id").toPandas()
    assert toxic_docs.evidence_ids.map(len).min() > 0
    # Training rows are included because the held-out set is too small to measure per-language recall.
    assert toxic_docs.groupby("lang").predicted.mean().min() >= 0.5


def test_held_out_scores_have_high_auc_good_calibration_and_no_label_leakage(
    spark, tmp_path
):
    input_dir = data_dir("sf0.1")
    labels = queries.read_corpus_table(spark, input_dir, "labels")
    scored_df = queries.toxicity_scores(spark, input_dir)
    held_out = (
        scored_df.join(labels, "doc_id")
        .filter("held_out")
        .select("score", "predicted", "toxic")
        .toPandas()
    )
    toxic_scores, clean_scores = (
        held_out.score[held_out.toxic == label].to_numpy() for label in (1, 0)
    )
    roc_auc = (toxic_scores[:, None] > clean_scores).mean() + (
        toxic_scores[:, None] == clean_scores
    ).mean() / 2
    assert roc_auc > 0.95
    assert (held_out.predicted == held_out.toxic).mean() > 0.97 and (
        (held_out.score - held_out.toxic) ** 2
    ).mean() < 0.02

    (tmp_path / "documents.parquet").symlink_to(f"{input_dir}/documents.parquet")
    flipped_df = labels.join(scored_df, "doc_id").select(
        "doc_id", expr("IF(held_out, 1 - toxic, toxic) AS toxic")
    )
    flipped_df.write.parquet(str(tmp_path / "labels.parquet"))
    assert queries.toxicity_scores(spark, str(tmp_path)).exceptAll(scored_df).isEmpty()


def test_handles_edge_cases(spark):
    edge_cases = [
        (None, "gwx"),
        (500, None),
        (501, ""),
        (502, "hjyq"),
        (502, "hjyq"),
        (503, generate_text(1, 800_000) + " gwx"),
    ]
    docs = table(spark, [*enumerate(generate_toxic_corpus()), *edge_cases])
    labels = make_initial_labels_df(spark).union(
        make_labels_df(spark, [(None, 1), (500, 0), (501, None), (999, 1), (0, 0)])
    )
    scored_df = score_toxicity(
        add_conflicting_columns(docs, "score", "toxic", "cues"),
        add_conflicting_columns(labels, "text"),
    )
    rows = (
        scored_df.filter("doc_id IS NULL OR doc_id >= 500")
        .orderBy("doc_id")
        .select("predicted", "score")
        .collect()
    )
    assert [row.predicted for row in rows] == [1, 0, 0, 1, 1, 1] and all(
        0 < row.score < 1 for row in rows
    )
    assert_conflicting_columns_preserved(scored_df)
    assert score_toxicity(docs.limit(0), labels).isEmpty()
    assert (
        score_toxicity(docs.limit(5), labels.limit(0))
        .select("score", "neighbours")
        .collect()
        == [(0.0, [])] * 5
    )
