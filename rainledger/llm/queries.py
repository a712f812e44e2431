"""Predefined queries that each apply one operator, with production settings, to a directory of Parquet tables."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    col,
    concat_ws,
    crc32,
    lit,
    lower,
    lpad,
    sha2,
    size,
    sort_array,
    transform,
)

from rainledger.llm import documents, language, mixing
from rainledger.llm.decontamination import find_contamination
from rainledger.llm.exact_dedup import find_exact_duplicates
from rainledger.llm.line_dedup import drop_common_lines
from rainledger.llm.secret_scan import PATTERN_KINDS, find_secrets
from rainledger.llm.sharding import assign_shards
from rainledger.llm.simhash import find_near_duplicates
from rainledger.llm.toxicity import score_toxicity

SHARDS = 40
BLOCK_DOCUMENTS = 8


def read_corpus_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read the ``documents``, ``benchmark``, ``labels`` or ``pages`` table from ``data_dir``."""
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def secret_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count and locate the credentials in each document."""

    def filter_by_kind(*kinds: str) -> Column:
        return F.filter("secrets", lambda span: span["kind"].isin(*kinds))

    def format_spans(spans: Column) -> Column:
        return array_join(
            transform(
                spans, lambda span: concat_ws(":", span.kind, span.start, span.end)
            ),
            ",",
        )

    return find_secrets(read_corpus_table(spark, data_dir, "documents")).select(
        "doc_id",
        *[
            size(filter_by_kind(kind)).cast("long").alias(f"n_{kind}")
            for kind in PATTERN_KINDS
        ],
        sha2(format_spans(filter_by_kind(*PATTERN_KINDS)), 256).alias("base_sha256"),
        format_spans(col("secrets")).alias("spans"),
        size(filter_by_kind("literal")).cast("long").alias("n_literal"),
    )


def source_mixture(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each document a position in a mixture that downsamples large sources, or mark it as unselected."""
    docs = read_corpus_table(spark, data_dir, "documents").select("doc_id", "source")
    return mixing.mix_sources(
        docs, mixing.compute_tempered_weights(docs), BLOCK_DOCUMENTS
    )


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each document's words covered by 10-grams from benchmark items, and report the matched items."""
    docs, benchmark = (
        read_corpus_table(spark, data_dir, name) for name in ("documents", "benchmark")
    )
    item_ids = array_join(sort_array(col("item_ids").cast("array<string>")), ",")
    return find_contamination(docs, benchmark).select(
        "doc_id",
        "n_words",
        "n_hit",
        size("item_ids").cast("long").alias("n_items"),
        sha2(item_ids, 256).alias("items_sha256"),
        "contaminated",
    )


def simhash_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group documents into connected components, linking SimHash fingerprints within Hamming distance 4."""
    components = find_near_duplicates(read_corpus_table(spark, data_dir, "documents"))
    return components.select(
        "doc_id",
        lower(lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"),
        "component_id",
    )


def balanced_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split the documents, ordered by id, into 40 shards of nearly equal byte size."""
    docs = read_corpus_table(spark, data_dir, "documents")
    return assign_shards(
        docs.withColumn("text_crc32", crc32(documents.text().cast("binary"))), SHARDS
    ).select(
        "doc_id",
        "size",
        "text_crc32",
        lit("bytes").alias("law"),
        "shard",
        "slot",
        lit(None).cast("int").alias("grown_shard"),
        "byte_offset",
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every document for toxicity, holding out a fifth of the labels for evaluation."""
    docs, labels = (
        read_corpus_table(spark, data_dir, name) for name in ("documents", "labels")
    )
    held_out = crc32(col("doc_id").cast("string").cast("binary")) % 5 == 0
    scored = score_toxicity(docs, labels.filter(~held_out))
    evidence_ids = col("neighbours.doc_id").alias("evidence_ids")
    return scored.select(
        "doc_id", held_out.alias("held_out"), "score", "predicted", evidence_ids, "cues"
    )


def exact_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each document to the canonical document among those with identical text."""
    docs = read_corpus_table(spark, data_dir, "documents")
    dedup_results = find_exact_duplicates(
        docs.select("doc_id", "text", sha2(documents.text(), 256).alias("text_sha256"))
    )
    return dedup_results.select(
        "doc_id", "keep_id", "group_size", "kept", "text_sha256"
    )


def common_line_removal(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove lines shared by ten or more documents, and report the number dropped per document."""
    cleaned = drop_common_lines(read_corpus_table(spark, data_dir, "documents"))
    return cleaned.select(
        "doc_id", "n_lines", "n_dropped", sha2("text", 256).alias("kept_sha256")
    )


def languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Identify the language of every web page and document, using a model trained on the documents.

    Each row has either a ``page_id`` or a ``doc_id``. Pages use their markup and URL as evidence.
    Documents have neither, so their source is used as the host.
    """
    docs, pages = (
        read_corpus_table(spark, data_dir, name) for name in ("documents", "pages")
    )
    model = language.fit_text_model(docs)
    result_cols = ["language", "confidence", "text_language"]
    doc_predictions = language.identify_languages(docs, model, address="source").select(
        "doc_id", *result_cols
    )
    page_predictions = language.identify_page_languages(pages, model).select(
        "page_id", *result_cols, "declared_language"
    )
    predictions = doc_predictions.unionByName(
        page_predictions, allowMissingColumns=True
    )
    return predictions.select("doc_id", "page_id", *result_cols, "declared_language")
