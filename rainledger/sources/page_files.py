"""Save raw pages to files so that they can be reprocessed without calling the API."""

from pyspark.sql import DataFrame, SparkSession

from rainledger.sources.pages import deduplicate_successful_responses

# JSON Lines, one document per line. The body is stored as a string, so a truncated or non-JSON
# body cannot corrupt adjacent documents, and the files remain splittable.
_DOCUMENT_SCHEMA = "pull_id long, page_offset long, attempt int, body string"


def save_page_files(responses_df: DataFrame, path: str) -> None:
    """Append the deduplicated successful responses, with their bodies, to a folder."""
    deduplicate_successful_responses(responses_df).write.mode("append").json(path)


def load_page_files(spark: SparkSession, path: str) -> DataFrame:
    """Read the documents saved in a folder without parsing their bodies."""
    return spark.read.schema(_DOCUMENT_SCHEMA).json(path, mode="FAILFAST", lineSep="\n")
