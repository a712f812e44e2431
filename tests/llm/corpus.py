"""Helpers for building small synthetic corpora."""

import random
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit


def generate_text(
    seed: object, num_words: int, syllables: str = "ba ke li mo nu ra se ti vo zu"
) -> str:
    rng = random.Random(str(seed))
    return " ".join(
        "".join(rng.choices(syllables.split(), k=rng.randint(2, 4)))
        for _ in range(num_words)
    )


def table(
    spark: SparkSession, rows: Iterable[tuple], extra_columns_ddl: str = ""
) -> DataFrame:
    return spark.createDataFrame(
        list(rows),
        "doc_id long, text string" + (extra_columns_ddl and f", {extra_columns_ddl}"),
    )


def make_docs_df(spark: SparkSession, texts: Iterable[str | None]) -> DataFrame:
    return table(spark, enumerate(texts))


def add_conflicting_columns(docs: DataFrame, *output_columns: str) -> DataFrame:
    """Add columns whose names collide with output and internal columns, each holding its own name."""
    return docs.withColumns(
        {name: lit(name) for name in (*INTERNAL_COLUMN_NAMES, *output_columns)}
    )


def assert_conflicting_columns_preserved(result: DataFrame) -> None:
    assert len({name.lower() for name in result.columns}) == len(result.columns)
    assert result.select(
        *[f"`{name}`" for name in INTERNAL_COLUMN_NAMES]
    ).distinct().collect() == [INTERNAL_COLUMN_NAMES]


INTERNAL_COLUMN_NAMES = (
    "document",
    "_document",
    "_range",
    "_lines",
    "row",
    "words",
    "bucket",
    "count",
    "host",
    "a.b",
)
