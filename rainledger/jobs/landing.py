"""Validate landed data before ingestion and quarantine invalid records."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from rainledger.operators.normalize import split_valid_and_invalid, with_integer_values
from rainledger.schemas import PAGE_KEY
from rainledger.session import materialize, write_and_read
from rainledger.sources.page_files import load_page_files
from rainledger.sources.pages import explode_page_records, parse_pages


def quarantine_records(
    raw_records: DataFrame, valid_folder: str, quarantine_folder: str
) -> DataFrame:
    """Write valid and invalid records to separate new folders, and return the quarantined records.

    Valid records are normalised and given their batch timestamp. Invalid records are written
    unchanged with a ``faults`` column, so that they can be fixed and landed again.
    """
    valid_df, invalid_df = split_valid_and_invalid(raw_records)
    valid_df.write.parquet(valid_folder)
    return write_and_read(invalid_df, quarantine_folder)


def unnest_page_files(
    spark: SparkSession, folder: str, quarantine_folder: str
) -> DataFrame:
    """Return the records from the page files in a folder. Malformed documents go to a new quarantine folder."""
    document_key = [*PAGE_KEY, "attempt"]
    pages = materialize(parse_pages(load_page_files(spark, folder)), "saved-pages")
    malformed = pages.filter("malformed").select(
        *document_key, col("malformed_body").alias("body")
    )
    malformed.write.json(quarantine_folder)
    return with_integer_values(
        explode_page_records(pages, *document_key, "reported_count")
    )
