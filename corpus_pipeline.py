"""Build training shards from raw documents: filter, deduplicate, decontaminate, mix and shard.

Each stage takes the session, the previous stage's output, and the input table directory. All
but the last return rows of ``documents`` unchanged, including any extra columns. Empty input
produces empty output.

    spark-submit --conf spark.checkpoint.dir=SHARED corpus_pipeline.py DATA_DIR OUTPUT
"""

import argparse

from pyspark.sql import DataFrame, SparkSession

from rainledger.llm import decontamination, language, mixing, sharding, simhash
from rainledger.llm.queries import BLOCK_DOCUMENTS, SHARDS, read_corpus_table
from rainledger.session import build_session, materialize


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that match none of the corpus's labelled languages.

    Texts that are null, empty or contain no letters are dropped. A null ``lang`` or ``source`` is
    ignored as a signal. If no row has a ``lang``, all rows are kept.
    """
    return language.filter_by_language(
        docs, language.fit_text_model(docs), address="source"
    )


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the first document in each group of exact and near duplicates.

    Repeated rows count as duplicates, as do all texts without words. Null ids sort last.
    """
    return simhash.drop_near_duplicates(docs, shingle_words=4, max_distance=4)


def drop_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that share a word 10-gram with a benchmark item. Null and empty texts are kept."""
    return decontamination.drop_contaminated(
        docs, read_corpus_table(spark, sf_dir, "benchmark")
    )


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Downsample large sources to their target weights and interleave the remaining rows.

    Sources at or below the mean size are kept in full. Null is treated as its own source, and size
    is measured in rows, regardless of their text.
    """
    return mixing.interleave(
        docs, mixing.compute_tempered_weights(docs), BLOCK_DOCUMENTS
    )


def cut_shards(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Assign each document a shard and slot, so that every shard is a contiguous range of the mixture.

    The mixture follows the row order of its Parquet files. Rows not read from Parquet are ordered
    by id. Every row gets a slot, and a null text counts as zero bytes.
    """
    return sharding.assign_shards_as_stored(docs, SHARDS)


STAGES = [
    ("language_id", keep_known_languages),
    ("simhash_near_dedup", drop_near_duplicates),
    ("benchmark_decontamination", drop_benchmark_leaks),
    ("source_mixing", mix_sources),
    ("sharding", cut_shards),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply the stages to ``documents``, materializing each result in the shared checkpoint directory."""
    docs = read_corpus_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir), name)
    return docs


def main() -> None:
    parser = argparse.ArgumentParser(
        description="Prepare a corpus for training, and write it as shards."
    )
    parser.add_argument(
        "data_dir", help="the folder that holds documents.parquet and benchmark.parquet"
    )
    parser.add_argument("output", help="a new folder for the shards")
    args = parser.parse_args()
    sharded_df = run(build_session(), args.data_dir)
    sharding.write_shards(sharded_df, args.output)
    sharding.build_shard_manifest(sharded_df).show(SHARDS)


if __name__ == "__main__":
    main()
