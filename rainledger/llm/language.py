"""Bayesian language identification from text, markup, URL and site-level statistics.

For long texts, the text likelihood dominates. For short ones, the declared language and the
languages of other pages with the same host, domain and top-level domain (TLD) can change the result.
"""

import math
import string
from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_max,
    array_position,
    arrow_udf,
    btrim,
    coalesce,
    col,
    get,
    greatest,
    isnotnull,
    lit,
    lower,
    map_from_arrays,
    pmod,
    regexp_extract,
    transform,
    trim,
    try_element_at,
    when,
    xxhash64,
    zip_with,
)

from rainledger.llm import documents, markup
from rainledger.llm.documents import DOCUMENT_KEY
from rainledger.operators.hot_keys import skew_safe_join
from rainledger.session import materialize

UNDETERMINED = "und"

# Country-code TLDs, grouped by each country's primary language.
COUNTRY_SUFFIXES = {
    "de": "at de li",
    "en": "au ie nz uk us",
    "es": "ar cl es mx pe",
    "fr": "fr mc sn",
    "it": "it sm",
    "ja": "jp",
    "ko": "kr",
    "nl": "nl",
    "pl": "pl",
    "pt": "br pt",
    "ru": "ru",
    "sv": "se",
    "tr": "tr",
    "zh": "cn tw",
}

_TRIGRAM_BITS = 17
# Assumed fraction of any text that is names, quotations or other out-of-language content.
_FOREIGN_SHARE = 0.05
# Lowercases ASCII letters, maps other ASCII bytes to a space and leaves non-ASCII bytes unchanged.
_CASE_FOLD_TABLE = bytes(
    byte if byte > 127 or chr(byte) in string.ascii_letters else 32
    for byte in range(256)
).lower()
_HOST_LEVELS = ("suffix", "domain", "host")


@dataclass(frozen=True)
class TextModel:
    """Log-likelihood ratios against random bytes, indexed by hashed byte trigram and language."""

    languages: tuple[str, ...]
    log_ratios: np.ndarray


@dataclass(frozen=True)
class EvidenceWeights:
    """Weights for the signals other than the text itself."""

    # Probability that the declared language, or the one implied by the TLD, is correct rather than random.
    declared: float = 0.9
    suffix: float = 0.7
    # Pseudo-count, in pages, given to the prior from the parent level of the host hierarchy.
    smoothing: float = 10.0

    def __post_init__(self) -> None:
        if not (0 <= self.declared < 1 and 0 <= self.suffix < 1 and self.smoothing > 0):
            raise ValueError(
                "trust in tags and suffixes must be from 0 to below 1, and smoothing positive"
            )


def fit_text_model(examples: DataFrame, examples_per_language: int = 2000) -> TextModel:
    """Fit a trigram model on ``text`` for every value of ``lang``, however rare.

    Each language uses a deterministic sample of about ``examples_per_language`` rows. Rows without
    a language or a text are ignored. The model takes half a megabyte per language.
    """
    labelled = examples.filter((col("lang") != UNDETERMINED) & isnotnull("text"))
    row_counts = dict(labelled.groupBy("lang").count().collect())
    languages = sorted(row_counts)
    language_index = (
        array_position(lit(languages).cast("array<string>"), col("lang")) - 1
    )
    row_count = get(
        lit([row_counts[name] for name in languages]).cast("array<long>"),
        language_index,
    )
    sampled = labelled.filter(
        pmod(xxhash64(documents.key()), row_count) < examples_per_language
    )

    def count_partition_trigrams(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        totals = np.zeros((1 << _TRIGRAM_BITS, len(languages)), np.int64)
        for batch in batches:
            for language, text in zip(batch[0].to_pylist(), batch[1], strict=True):
                trigrams, frequencies = _count_trigrams(text.as_py())
                totals[trigrams, language] += frequencies
        indices = np.flatnonzero(totals)
        yield pa.record_batch({"cell": indices, "times": totals.ravel()[indices]})

    partial_counts = sampled.select(
        language_index, col("text").cast("binary")
    ).mapInArrow(count_partition_trigrams, "cell long, times long")
    sparse_counts = (
        partial_counts.groupBy("cell").agg(F.sum("times").alias("times")).toArrow()
    )
    counts = np.zeros((1 << _TRIGRAM_BITS, len(languages)), np.float32)
    counts.ravel()[sparse_counts["cell"].to_numpy()] = sparse_counts["times"].to_numpy()
    # Witten-Bell smoothing: estimate the probability of unseen trigrams from the number of distinct ones seen.
    unseen_weight = np.count_nonzero(counts, axis=0) + 1
    ratios = (counts * len(counts) + unseen_weight) / (
        counts.sum(axis=0, dtype=np.float64) + unseen_weight
    )
    return TextModel(
        tuple(languages),
        np.log((1 - _FOREIGN_SHARE) * ratios + _FOREIGN_SHARE, dtype=np.float32),
    )


def identify_languages(
    docs: DataFrame,
    model: TextModel,
    address: str | None = None,
    declared: str | None = None,
    weights: EvidenceWeights = EvidenceWeights(),
) -> DataFrame:
    """Add ``language``, ``confidence``, ``probabilities`` and the text-only prediction ``text_language``.

    ``address`` names a column of URLs or bare hosts, and ``declared`` a column of language tags such
    as ``de-AT``. A page's prior is estimated from the texts of the other pages on its host, with
    hierarchical smoothing: host towards domain, domain towards TLD, and TLD towards the corpus
    distribution weighted by the TLD's language. Each level is a grouped sum over all documents.

    The language is ``und`` if the text has no letters (including null and empty texts) or is more
    likely to be random bytes than any language in the model. Null or unknown addresses and tags are
    ignored. Ties go to the language that sorts first. Rows with the same id and text count as one
    document, using the host and the tag that sort first. Empty input returns no rows. Input columns
    with the same names as the results are overwritten.
    """
    posteriors = _compute_posteriors(
        _select_evidence(docs, address, declared), model, weights
    )
    return documents.join_results(
        docs, posteriors.select(DOCUMENT_KEY, *_prediction_columns(model))
    )


def identify_page_languages(
    pages: DataFrame, model: TextModel, weights: EvidenceWeights = EvidenceWeights()
) -> DataFrame:
    """Like :func:`identify_languages`, for web pages with ``page_id``, ``url`` and ``html`` columns.

    Returns ``page_id``, ``url``, the prediction columns and ``declared_language`` without its region.
    """
    docs = pages.select(
        col("page_id").alias("doc_id"), col("html").alias("text"), "url"
    )
    parsed = docs.select(
        documents.key(), "url", markup.page_content(col("text")).alias("page")
    )
    evidence = parsed.select(
        DOCUMENT_KEY, "page.text", "url", col("page.declared_language").alias("tag")
    )
    results = _compute_posteriors(evidence, model, weights).select(
        DOCUMENT_KEY, *_prediction_columns(model), col("tag").alias("declared_language")
    )
    return (
        documents.join_results(docs, results)
        .withColumnRenamed("doc_id", "page_id")
        .drop("text")
    )


def filter_by_language(
    docs: DataFrame,
    model: TextModel,
    languages: Sequence[str] | None = None,
    address: str | None = None,
    declared: str | None = None,
    min_probability: float = 0.5,
    weights: EvidenceWeights = EvidenceWeights(),
) -> DataFrame:
    """Return the rows, unchanged, whose total probability over ``languages`` is at least ``min_probability``.

    ``languages`` defaults to all languages in the model, so a short text that is ambiguous between
    them is kept. Texts without letters are dropped. If the model has no languages, every row is
    kept. See :func:`identify_languages` for details.
    """
    if not model.languages:
        return docs
    indices = [
        index
        for index, name in enumerate(model.languages)
        if languages is None or name in languages
    ]
    # Aggregate over an array, as chained additions would nest the expression one level per language.
    index_array = lit(indices).cast("array<int>")
    probability = aggregate(
        index_array, lit(0.0), lambda total, index: total + col("posterior")[index]
    )
    posteriors = _compute_posteriors(
        _select_evidence(docs, address, declared), model, weights
    )
    scored = materialize(
        posteriors.select(DOCUMENT_KEY, probability.alias("chance")), "language-chances"
    )
    return documents.exclude_documents(
        docs, materialize(scored.filter(col("chance") < min_probability), "rejected")
    )


def _select_evidence(
    docs: DataFrame, address: str | None, declared: str | None
) -> DataFrame:
    url, tag = (
        col(name) if name else lit(None).cast("string") for name in (address, declared)
    )
    return docs.select(documents.key(), "text", url.alias("url"), tag.alias("tag"))


def _prediction_columns(model: TextModel) -> list[Column]:
    labels = lit([*model.languages, UNDETERMINED])

    def argmax_label(probs_col: str) -> Column:
        return get(labels, array_position(probs_col, array_max(probs_col)) - 1)

    return [
        argmax_label("posterior").alias("language"),
        array_max("posterior").alias("confidence"),
        map_from_arrays(labels, "posterior").alias("probabilities"),
        argmax_label("by_text").alias("text_language"),
    ]


def _count_trigrams(text: bytes) -> tuple[np.ndarray, np.ndarray]:
    """Return the distinct hashed byte trigrams of a text's words, and their counts."""
    padded = np.frombuffer(
        b" " + text.translate(_CASE_FOLD_TABLE) + b" ", np.uint8
    ).astype(np.uint32)
    codes = (padded[:-2] << 16 | padded[1:-1] << 8 | padded[2:])[padded[1:-1] != 32]
    return np.unique(
        codes * np.uint32(2654435761) >> (32 - _TRIGRAM_BITS), return_counts=True
    )


def _text_probabilities(model: TextModel) -> Column:
    """Return the text's likelihood under each language and under ``und``, normalised to sum to 1."""
    log_ratios = model.log_ratios

    @arrow_udf("array<double>")
    def text_likelihoods(texts: pa.Array) -> pa.Array:
        log_likelihoods = np.zeros((len(texts), log_ratios.shape[1] + 1))
        for row, text in enumerate(texts):
            trigrams, frequencies = _count_trigrams(text.as_py())
            # Divide by 3 because each byte appears in three overlapping trigrams.
            log_likelihoods[row, :-1] = (
                frequencies @ log_ratios.take(trigrams, axis=0) / 3
                if len(trigrams)
                else -math.inf
            )
        probs = np.exp(log_likelihoods - log_likelihoods.max(axis=1, keepdims=True))
        probs /= probs.sum(axis=1, keepdims=True)
        return pa.ListArray.from_arrays(
            np.arange(len(texts) + 1) * probs.shape[1], probs.ravel()
        )

    return text_likelihoods(documents.text().cast("binary"))


def _compute_posteriors(
    evidence: DataFrame, model: TextModel, weights: EvidenceWeights
) -> DataFrame:
    """Compute each document's ``by_text`` and ``posterior`` distributions over the model's languages and ``und``."""
    labels = [*model.languages, UNDETERMINED]
    host = regexp_extract(
        lower(trim("url")),
        r"^(?:(?:[a-z][a-z0-9+.-]*:)?//)?(?:[^/?#@]*@)?([^/?#:]*)",
        1,
    )
    features = evidence.select(
        DOCUMENT_KEY,
        coalesce(btrim(host, lit(".")), lit("")).alias("host"),
        regexp_extract(lower(trim("tag")), "^[a-z]+", 0).alias("tag"),
        _text_probabilities(model).alias("by_text"),
    )
    pages = features.groupBy(DOCUMENT_KEY).agg(
        *[F.min(name).alias(name) for name in ("host", "tag", "by_text")]
    )
    pages = materialize(pages, "language-evidence")

    corpus_counts = [
        1 + (total or 0.0)
        for total in pages.select(_sum_probabilities("by_text", len(labels))).first()[0]
    ]
    language_by_suffix = {
        suffix: name
        for name, suffixes in COUNTRY_SUFFIXES.items()
        for suffix in suffixes.split()
    }
    suffix_language = try_element_at(
        map_from_arrays(
            lit(list(language_by_suffix)), lit(list(language_by_suffix.values()))
        ),
        "suffix",
    )
    enriched = pages.join(_site_counts(pages, len(labels)), "host", "left")
    enriched = enriched.withColumn(
        "prior",
        _apply_hint(
            _leave_one_out(lit(corpus_counts)), labels, suffix_language, weights.suffix
        ),
    )
    for level in _HOST_LEVELS:
        other_counts = _leave_one_out(coalesce(f"in_{level}", "by_text"))
        smoothed = zip_with(
            other_counts,
            _normalised("prior"),
            lambda count, parent_prior: count + weights.smoothing * parent_prior,
        )
        enriched = enriched.withColumn("prior", smoothed)
    prior_with_tag = _apply_hint(col("prior"), labels, col("tag"), weights.declared)
    enriched = enriched.withColumn(
        "joint",
        zip_with(
            prior_with_tag, "by_text", lambda prior, likelihood: prior * likelihood
        ),
    )
    return enriched.select(
        DOCUMENT_KEY, "tag", "by_text", _normalised("joint").alias("posterior")
    )


def _site_counts(pages: DataFrame, num_classes: int) -> DataFrame:
    """Return each host's expected page counts per language: ``in_host``, ``in_domain`` and ``in_suffix``."""
    hosts = (
        pages.filter(col("host") != "")
        .groupBy("host")
        .agg(_sum_probabilities("by_text", num_classes).alias("in_host"))
    )
    sites = hosts = materialize(
        hosts.withColumns(_parse_host(col("host"))), "language-hosts"
    )
    for level in ("domain", "suffix"):
        sites = skew_safe_join(
            sites,
            hosts.groupBy(level).agg(
                _sum_probabilities("in_host", num_classes).alias(f"in_{level}")
            ),
            [level],
        )
    return sites


def _leave_one_out(counts: Column) -> Column:
    """Subtract a page's own contribution from its prior counts to avoid double counting."""
    return zip_with(
        counts,
        "by_text",
        lambda total, contribution: greatest(total - contribution, lit(0.0)),
    )


def _sum_probabilities(probs_col: str, num_classes: int) -> Column:
    return array(*[F.sum(col(probs_col)[index]) for index in range(num_classes)])


def _normalised(array_col: str) -> Column:
    def divide(total: Column) -> Column:
        return transform(array_col, lambda value: value / total)

    return aggregate(array_col, lit(0.0), lambda total, value: total + value, divide)


def _apply_hint(
    priors: Column, labels: list[str], hint: Column, reliability: float
) -> Column:
    """Multiply ``priors`` by the likelihood of a hint, modelled as either correct or uniformly random."""
    noise_prob = (1 - reliability) / len(labels)
    likelihoods = transform(
        lit(labels),
        lambda label: when(label == hint, reliability + noise_prob).otherwise(
            noise_prob
        ),
    )
    return zip_with(priors, likelihoods, lambda prior, likelihood: prior * likelihood)


def _parse_host(host: Column) -> dict[str, Column]:
    """Extract a host's TLD and registered domain, which has three labels under a suffix such as ``co.uk``."""
    domain_pattern = r"([^.]+\.(?:(?:ac|co|com|edu|gov|net|org)\.[a-z]{2}|[^.]+))$"
    domain = when(host.rlike(r"^[0-9.]+$|^[^.]+$"), host).otherwise(
        regexp_extract(host, domain_pattern, 1)
    )
    return {"domain": domain, "suffix": regexp_extract(host, r"\.([^.0-9][^.]*)$", 1)}
