"""Test language identification on held-out documents and two synthetic languages."""

import numpy as np
import pytest
from pyspark.sql.functions import avg, col, count_distinct, count_if

from rainledger.llm import queries
from rainledger.llm.language import (
    EvidenceWeights,
    fit_text_model,
    identify_languages,
    identify_page_languages,
    filter_by_language,
)
from tests.llm.corpus import (
    assert_conflicting_columns_preserved,
    generate_text,
    table,
    add_conflicting_columns,
)
from tests.support import data_dir

SYLLABLES = {"de": "sch ung keit ver ö", "fr": "eau oi ment qu é"}
SHARED_WORD = "taxi"


def generate_language_text(language, seed=0, words=60):
    return f"{generate_text(seed, words, SYLLABLES[language])} {SHARED_WORD}"


@pytest.fixture(scope="module")
def model(spark):
    rows = [
        (seed, generate_language_text(language, seed), language)
        for language in SYLLABLES
        for seed in range(30)
    ]
    return fit_text_model(
        table(
            spark, [*rows, (None, None, "it"), (1, "unlabelled", None)], "lang string"
        )
    )


def test_held_out_documents_are_identified_and_kept(spark):
    docs = queries.read_corpus_table(spark, data_dir("sf0.01"), "documents")
    trained_model = fit_text_model(docs.filter("doc_id % 2 = 0"), 50)
    held_out_docs = docs.filter("doc_id % 2 = 1")
    predictions = identify_languages(held_out_docs, trained_model, address="source")
    assert (
        predictions.select(avg((col("language") == col("lang")).cast("int"))).first()[0]
        > 0.98
    )
    assert (
        filter_by_language(held_out_docs, trained_model, address="source").count()
        >= 499
    )


def test_rare_languages_are_identified_and_kept_with_many_classes(spark):
    # Each synthetic language repeats a single word made of three characters unique to that language.
    word_by_language = {
        f"l{n:03}": "".join(chr(0x4E00 + 128 * n + offset) for offset in range(3))
        for n in range(120)
    }
    labels = [*word_by_language, *list(word_by_language)[:100]]
    docs = table(
        spark,
        [(n, f"{word_by_language[lang]} " * 20, lang) for n, lang in enumerate(labels)],
        "lang string",
    )
    trained_model = fit_text_model(docs)
    predictions = (
        identify_languages(docs, trained_model).select("language", "lang").collect()
    )
    assert (
        sum(row.language == row.lang for row in predictions),
        filter_by_language(docs, trained_model).count(),
    ) == (220, 220)


def test_languages_query_covers_every_page_and_document(spark):
    predictions = queries.languages(spark, data_dir("sf0.01"))
    match_count_expr = count_if(col("language") == col("declared_language"))
    doc_count, page_count, match_count = predictions.select(
        count_distinct("doc_id"), count_distinct("page_id"), match_count_expr
    ).first()
    assert (doc_count, page_count) == (1000, 250) and match_count > 225


def test_metadata_disambiguates_short_text_without_overriding_long_text(spark, model):
    context = [
        (generate_language_text("de", seed), "https://de.shop.com/a", None)
        for seed in range(20)
    ]
    context += [
        (generate_language_text("fr", seed), "http://user@FR.shop.com:80/", None)
        for seed in range(60)
    ]
    context += [
        (generate_language_text("de", seed), f"site{seed}.berlin", None)
        for seed in range(40)
    ]
    cases = [
        (SHARED_WORD, "de.shop.com", None, "de"),
        (SHARED_WORD, "fr.shop.com", None, "fr"),
        (SHARED_WORD, "new.shop.com", None, "fr"),
        (SHARED_WORD, "new.berlin", None, "de"),
        (SHARED_WORD, "unseen.at", None, "de"),
        (SHARED_WORD, "unseen.fr", None, "fr"),
        (SHARED_WORD, None, "DE-at", "de"),
        (SHARED_WORD, None, "fr", "fr"),
        (generate_language_text("de"), "fr.shop.com", "fr", "de"),
        ("совсем другой язык", "fr.shop.com", "fr", "und"),
    ]
    rows = [(doc_id, *row[:3]) for doc_id, row in enumerate(cases + context)]
    predictions = identify_languages(
        table(spark, rows, "url string, tag string"), model, "url", "tag"
    )
    assert [row.language for row in predictions.orderBy("doc_id").take(len(cases))] == [
        case[3] for case in cases
    ]


def test_posterior_follows_bayes_rule(spark, model):
    rows = [
        (0, SHARED_WORD, "a.x.org", "fr"),
        (1, generate_language_text("de"), "a.x.org", None),
    ]
    rows += [
        (2, generate_language_text("de"), "b.x.org", None),
        (3, generate_language_text("fr"), "y.org", None),
    ]
    docs = table(spark, rows, "url string, tag string")

    def get_posterior(*evidence_columns):
        predictions = identify_languages(
            docs, model, *evidence_columns, EvidenceWeights(declared=0.4, smoothing=2)
        )
        probabilities = predictions.filter("doc_id = 0").first().probabilities
        return np.array([probabilities[language] for language in ("de", "fr", "und")])

    text_only_posterior = get_posterior(None, None)
    corpus_prior = np.array([3, 2, 1]) / 6
    prior = corpus_prior
    for other_doc_counts in ([2, 1, 0], [2, 0, 0], [1, 0, 0]):
        prior = (other_doc_counts + 2 * prior) / (sum(other_doc_counts) + 2)
    expected = text_only_posterior / corpus_prior * prior * [0.2, 0.6, 0.2]
    assert get_posterior("url", "tag") == pytest.approx(expected / expected.sum())


def test_page_language_uses_visible_text_and_lang_attribute(spark, model):
    rows = [
        (
            1,
            None,
            f"<html lang=de><script>{generate_language_text('fr')}</script>{SHARED_WORD}",
        ),
        (None, "x", None),
    ]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string")
    predictions = identify_page_languages(
        add_conflicting_columns(pages, "text", "doc_id"), model
    ).orderBy("page_id")
    assert predictions.select("page_id", "language", "declared_language").collect() == [
        (None, "und", None),
        (1, "de", "de"),
    ]


def test_handles_edge_case_rows(spark, model):
    rows = [
        (None, generate_language_text("de"), None),
        (1, None, "://"),
        (2, "", ""),
        (3, "12 + 34", "1.2.3.4"),
    ]
    rows += [(4, generate_language_text("fr", words=200_000), "...")] * 2
    docs = add_conflicting_columns(
        table(spark, rows, "url string"), "language", "confidence", "tag"
    )
    predictions = identify_languages(docs, model, "url", "tag")
    assert [row.language for row in predictions.orderBy("doc_id").collect()] == [
        "de",
        "und",
        "und",
        "und",
        "fr",
        "fr",
    ]
    assert_conflicting_columns_preserved(predictions)
    filtered_docs = filter_by_language(docs, model, ["fr"], "url")
    assert filtered_docs.columns == docs.columns and [
        row.doc_id for row in filtered_docs.collect()
    ] == [4, 4]

    assert identify_languages(docs.limit(0), model).isEmpty()
    empty_model = fit_text_model(table(spark, [], "lang string"))
    assert identify_languages(docs, empty_model).select(
        "language", "confidence"
    ).distinct().collect() == [("und", 1.0)]
    assert filter_by_language(docs, empty_model).count() == len(rows)
