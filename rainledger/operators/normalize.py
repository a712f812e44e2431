"""Parse raw string records into fact table rows and report validation errors."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, array_compact, coalesce, col, lit, struct, when

from rainledger.functions.parsing import (
    with_pushdown_barrier,
    is_blank,
    parse_epoch_ms,
    parse_long,
    split_attributes,
)
from rainledger.schemas import OBSERVATIONS, INGESTION_TS_COL


def with_integer_values(records: DataFrame) -> DataFrame:
    """Parse ``value`` and add ``value_rejected``, true where non-null text is not a 64-bit integer."""
    parsed = _with_parsed_value(records)
    return parsed.withColumns(
        {"value": col("_number"), "value_rejected": _is_rejected()}
    ).drop("_number")


def normalize(records: DataFrame, ingestion_ts: Column | int) -> DataFrame:
    """Convert records to the fact table's types and add an ingestion timestamp.

    All rows and extra columns are preserved. ``date`` becomes epoch milliseconds, ``attributes`` an
    array and ``value`` an integer, with a ``value_rejected`` flag. Columns missing from the source
    are added as null. The timestamp is passed in rather than read from the clock, so that task
    retries produce the same rows.
    """
    missing_cols = [
        name
        for name in OBSERVATIONS.names
        if name not in [*records.columns, INGESTION_TS_COL]
    ]
    padded = records.withColumns(
        {name: lit(None).cast("string") for name in missing_cols}
    )
    return _to_fact_schema(_with_date_ms(_with_parsed_value(padded)), ingestion_ts)


def to_valid_observations(
    records: DataFrame, ingestion_ts: Column | int, *extra_cols: str
) -> DataFrame:
    """Convert records with a null or integer value to fact rows, with ``extra_cols`` first."""
    accepted = normalize(records, ingestion_ts).filter(~col("value_rejected"))
    return accepted.select(*extra_cols, *OBSERVATIONS.names)


def rejected_records(records: DataFrame) -> DataFrame:
    """Return the records that :func:`to_valid_observations` filters out, unchanged."""
    return _with_parsed_value(records).filter(_is_rejected()).drop("_number")


def split_valid_and_invalid(raw_records: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split raw records into valid and invalid. The missing-value sentinel and negative values are valid.

    Valid records become fact rows with a leading ``record_id`` and ``batch_ms`` as their ingestion
    timestamp. Invalid records keep their raw columns and gain a ``faults`` array with the
    ``reason`` and offending ``raw_text`` of each failed check.
    """
    date_ms = col("_date_ms")
    checks = [
        ("no_station", "station", is_blank(col("station"))),
        ("no_datatype", "datatype", is_blank(col("datatype"))),
        ("bad_date", "date", date_ms.isNull()),
        ("future_date", "date", date_ms > col("batch_ms")),
        ("bad_value", "value", _is_rejected()),
    ]
    errors = [
        when(
            condition, struct(lit(reason).alias("reason"), col(name).alias("raw_text"))
        )
        for reason, name, condition in checks
    ]
    parsed = _with_date_ms(_with_parsed_value(raw_records))
    is_valid = coalesce(*errors).isNull()
    valid = _to_fact_schema(parsed.filter(is_valid), col("batch_ms")).select(
        "record_id", *OBSERVATIONS.names
    )
    invalid = parsed.filter(~is_valid).select(
        *raw_records.columns, array_compact(array(*errors)).alias("faults")
    )
    return valid, invalid


def _with_parsed_value(records: DataFrame) -> DataFrame:
    return records.withColumn(
        "_number", with_pushdown_barrier(parse_long(col("value").cast("string")))
    )


def _with_date_ms(records: DataFrame) -> DataFrame:
    return records.withColumn(
        "_date_ms", with_pushdown_barrier(parse_epoch_ms(col("date").cast("string")))
    )


def _is_rejected() -> Column:
    return col("value").isNotNull() & col("_number").isNull()


def _to_fact_schema(parsed: DataFrame, ingestion_ts: Column | int) -> DataFrame:
    """Replace raw columns with their parsed values, and add the rejection flag and ingestion timestamp."""
    fields = {
        "date": col("_date_ms"),
        "attributes": split_attributes(col("attributes").cast("string")),
        "value": col("_number"),
        "value_rejected": _is_rejected(),
        INGESTION_TS_COL: lit(ingestion_ts).cast("long"),
    }
    return parsed.withColumns(fields).drop("_date_ms", "_number")
