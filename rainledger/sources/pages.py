"""Parse the API's JSON response pages into typed rows."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_size,
    coalesce,
    col,
    concat,
    from_json,
    get,
    lit,
    min_by,
    posexplode,
    regexp_replace,
    substr,
    when,
)

from rainledger.functions.parsing import (
    with_pushdown_barrier,
    expand_scientific_notation,
)
from rainledger.schemas import PAGE_KEY
from rainledger.session import limit_scan_batch_size

# Maximum attempts per page, and the lowest HTTP status treated as a failure.
MAX_ATTEMPTS = 3
MIN_ERROR_STATUS = 400

# The declared fields of a record. The value may be a number or a string.
RECORD_FIELDS = ("station", "datatype", "date", "attributes", "value")

_RECORD_SCHEMA = "struct<" + ", ".join(f"{name} string" for name in RECORD_FIELDS) + ">"

# Spark parses numbers with a fraction or exponent as doubles and rejects very long ones, so these are
# first rewritten as prefixed strings. Any letter of the JSON key may be written as a Unicode escape.
_VALUE_KEY_PATTERN = "".join(
    rf"(?:{letter}|\\u00(?i:{ord(letter):x}))" for letter in "value"
)
_LOSSY_NUMBER_PATTERN = r"(?=-?[0-9]+[.eE]|-?[0-9]{20})-?(?:0|[1-9][0-9]*+)(?:\.[0-9]++)?(?:[eE][+-]?[0-9]++)?"
_LOSSY_VALUE_PATTERN = rf'("{_VALUE_KEY_PATTERN}"\s*:\s*)({_LOSSY_NUMBER_PATTERN})'
_NUMBER_PREFIX = "rainledger_number:"

_WRAPPER_FIELD = "rainledger_wrapper"
_STRICT_JSON_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": "corrupt",
}


def is_successful() -> Column:
    """Return whether a logged request has an HTTP status below 400. Timeouts have a null status."""
    status = col("http_status")
    return status.isNotNull() & (status < MIN_ERROR_STATUS)


def filter_successful_responses(responses_df: DataFrame) -> DataFrame:
    """Return the successful attempts in the response log, with their bodies."""
    return (
        limit_scan_batch_size(responses_df)
        .filter(is_successful())
        .select(*PAGE_KEY, "attempt", "body")
    )


def deduplicate_successful_responses(responses_df: DataFrame) -> DataFrame:
    """Return successful responses, deduplicated by page key and attempt."""
    request_key = [*PAGE_KEY, "attempt"]
    return (
        filter_successful_responses(responses_df)
        .repartition(*request_key)
        .dropDuplicates(request_key)
    )


def first_successes(responses_df: DataFrame) -> DataFrame:
    """Return each page's first successful attempt within the retry limit, with its body."""
    # Repartition first: partial aggregation before the shuffle would sort the bodies twice for almost no gain.
    return _get_first_attempts(
        _filter_successes_within_retry_limit(responses_df).repartition(*PAGE_KEY),
        "body",
    )


def summarize_pages(responses_df: DataFrame) -> DataFrame:
    """Return the :func:`parse_pages` metadata for each page's first successful attempt, without records.

    Bodies are summarized map-side, so they are never shuffled.
    """
    attempts_df = parse_pages(
        _filter_successes_within_retry_limit(responses_df), record_type="struct<>"
    )
    return _get_first_attempts(
        attempts_df, "malformed", "reported_count", "record_count"
    )


def _filter_successes_within_retry_limit(responses_df: DataFrame) -> DataFrame:
    return filter_successful_responses(responses_df).filter(
        col("attempt").between(1, MAX_ATTEMPTS)
    )


def _get_first_attempts(attempts_df: DataFrame, *columns: str) -> DataFrame:
    agg_exprs = [min_by(name, "attempt").alias(name) for name in columns]
    return attempts_df.groupBy(*PAGE_KEY).agg(
        F.min("attempt").alias("attempt"), *agg_exprs
    )


def parse_pages(
    responses_df: DataFrame, record_type: str = _RECORD_SCHEMA
) -> DataFrame:
    """Parse each ``body`` once and replace it with the parsed columns.

    Adds ``reported_count`` (the pull's total according to this page), ``results`` (the records,
    typed as ``record_type``), ``record_count`` and ``malformed``. A body that is not exactly one
    JSON object is malformed: it yields no records and is preserved in ``malformed_body``.
    """
    body = (
        regexp_replace("body", _LOSSY_VALUE_PATTERN, f'$1"{_NUMBER_PREFIX}$2"')
        if record_type == _RECORD_SCHEMA
        else "body"
    )
    # from_json stops after the first value and returns partial results for malformed input. Wrap the body in
    # an array followed by a sentinel, which parses as the second element only after one complete value.
    wrapped_body = concat(
        lit(f'{{"{_WRAPPER_FIELD}":['), body, lit(f',{{"{_WRAPPER_FIELD}":true}}]}}')
    )
    fields = f"metadata struct<resultset struct<count long>>, results array<{record_type}>, {_WRAPPER_FIELD} boolean"
    schema = f"{_WRAPPER_FIELD} array<struct<{fields}>>, corrupt string"
    parsed_df = responses_df.withColumn(
        "document",
        with_pushdown_barrier(from_json(wrapped_body, schema, _STRICT_JSON_OPTIONS)),
    )

    items = col("document")[_WRAPPER_FIELD]
    page = when(
        col("document.corrupt").isNull() & get(items, 1)[_WRAPPER_FIELD], get(items, 0)
    )
    return parsed_df.select(
        *[name for name in responses_df.columns if name != "body"],
        page.isNull().alias("malformed"),
        when(page.isNull(), col("body")).alias("malformed_body"),
        page["metadata"]["resultset"]["count"].alias("reported_count"),
        coalesce(array_size(page["results"]), lit(0)).alias("record_count"),
        page["results"].alias("results"),
    )


def explode_page_records(pages_df: DataFrame, *passthrough_cols: str) -> DataFrame:
    """Explode parsed pages into one row per record, with a 1-based ``position`` and string fields."""
    records_df = pages_df.select(
        *passthrough_cols, posexplode("results").alias("index", "record")
    )
    record = col("record")
    value = col("record.value")
    expanded_number = expand_scientific_notation(
        substr(value, lit(len(_NUMBER_PREFIX) + 1))
    )
    return records_df.select(
        *passthrough_cols,
        (col("index") + 1).alias("position"),
        *[record[name].alias(name) for name in RECORD_FIELDS if name != "value"],
        when(value.startswith(_NUMBER_PREFIX), expanded_number)
        .otherwise(value)
        .alias("value"),
    )
