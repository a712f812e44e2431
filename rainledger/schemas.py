"""Explicit schemas for the tables that the jobs read and write. Schemas are never inferred."""

from pyspark.sql.types import (
    ArrayType,
    BooleanType,
    DataType,
    DateType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

# Timestamp of the run that ingested a row. The fact table is partitioned by this column.
INGESTION_TS_COL = "ingestion_timestamp_ms"

# High-water mark: the latest ingestion timestamp that an incremental job has processed.
HIGH_WATER_MARK_COL = "last_ingestion_timestamp_ms"

# Natural key of a reading. The fact table may contain multiple versions per key.
READING_KEY = ("station", "datatype", "date")

# Composite key of a source API page.
PAGE_KEY = ("pull_id", "page_offset")

_TEXT = StringType()
_INT = IntegerType()
_LONG = LongType()
_DOUBLE = DoubleType()
_FLAG = BooleanType()
_DATE = DateType()
_TIME = TimestampType()


def _table(**columns: DataType) -> StructType:
    return StructType(
        [StructField(name, data_type) for name, data_type in columns.items()]
    )


_RAW_RECORD_FIELDS = {
    "station": _TEXT,
    "datatype": _TEXT,
    "date": _TEXT,
    "attributes": _TEXT,
    "value": _TEXT,
}
_READING_FIELDS = {
    **_RAW_RECORD_FIELDS,
    "date": _LONG,
    "attributes": ArrayType(_TEXT),
    "value": _LONG,
}
_COUNT_FIELDS = {
    "total_observations": _LONG,
    "missing_observations": _LONG,
    "missing_pct": _DOUBLE,
}
_PAGE_KEY_FIELDS = {"pull_id": _LONG, "page_offset": _LONG}
_RESPONSE_FIELDS = {
    "attempt": _INT,
    "requested_at": _TIME,
    "elapsed_ms": _LONG,
    "http_status": _INT,
    "body": _TEXT,
}

# Fact, aggregate and state tables.
OBSERVATIONS = _table(**_READING_FIELDS, ingestion_timestamp_ms=_LONG)
STATION_STATS = _table(station=_TEXT, **_COUNT_FIELDS)
JOB_STATE = _table(pipeline_name=_TEXT, last_ingestion_timestamp_ms=_LONG)

# Source API requests, responses and raw records.
API_PULLS = _table(
    pull_id=_LONG,
    dataset_id=_TEXT,
    start_date=_DATE,
    end_date=_DATE,
    first_offset=_LONG,
    page_limit=_LONG,
    ingestion_timestamp_ms=_LONG,
)
API_RESPONSES = _table(**_PAGE_KEY_FIELDS, **_RESPONSE_FIELDS)
REFETCH_RESPONSES = _table(
    dataset_id=_TEXT, day=_DATE, page_offset=_LONG, **_RESPONSE_FIELDS
)
RAW_RECORDS = _table(record_id=_LONG, **_RAW_RECORD_FIELDS, batch_ms=_LONG)
REJECTED_RECORDS = _table(
    **_PAGE_KEY_FIELDS,
    position=_INT,
    **_RAW_RECORD_FIELDS,
    ingestion_timestamp_ms=_LONG
)

# Lake table metadata and storage listings.
LAKE_SNAPSHOTS = _table(
    snapshot_id=_LONG,
    table_name=_TEXT,
    parent_id=_LONG,
    sequence_number=_LONG,
    committed_at=_TIME,
    operation=_TEXT,
)
LAKE_FILES = _table(
    file_path=_TEXT,
    table_name=_TEXT,
    partition_ms=_LONG,
    size_bytes=_LONG,
    record_count=_LONG,
    added_sequence=_LONG,
    removed_sequence=_LONG,
)
LAKE_OBJECTS = _table(path=_TEXT, table_name=_TEXT, size_bytes=_LONG, modified_at=_TIME)
REMOVABLE_FILES = _table(path=_TEXT, table_name=_TEXT, size_bytes=_LONG)

# Tables maintained by streaming jobs.
HOURLY_COUNTS = _table(network=_TEXT, hour_start_ms=_LONG, **_COUNT_FIELDS, week=_DATE)
OUTAGES = _table(
    station=_TEXT, start_ms=_LONG, end_ms=_LONG, row_count=_LONG, week=_DATE
)
STATION_STATUS = _table(
    station=_TEXT,
    datatype=_TEXT,
    last_date_ms=_LONG,
    last_stamp_ms=_LONG,
    latest_value=_LONG,
    is_missing=_FLAG,
    last_good_ms=_LONG,
)
DISTINCT_RECORDS = _table(
    station=_TEXT, datatype=_TEXT, date=_LONG, value=_LONG, week=_DATE
)
SEEN_REQUESTS = _table(
    **_PAGE_KEY_FIELDS, attempt=_INT, requested_at=_TIME, http_status=_INT, week=_DATE
)
REQUEST_COUNTS = _table(
    period_start_ms=_LONG,
    attempts=_LONG,
    timeouts=_LONG,
    errors=_LONG,
    failure_pct=_DOUBLE,
)
INGESTED_PAGES = _table(
    **_PAGE_KEY_FIELDS,
    attempt=_INT,
    malformed=_FLAG,
    malformed_body=_TEXT,
    ingestion_timestamp_ms=_LONG
)
PAGE_OBSERVATIONS = _table(
    **_PAGE_KEY_FIELDS, position=_INT, **_READING_FIELDS, ingestion_timestamp_ms=_LONG
)

INPUT_TABLES = {
    "observations": OBSERVATIONS,
    "station_stats": STATION_STATS,
    "job_state": JOB_STATE,
    "api_pulls": API_PULLS,
    "api_responses": API_RESPONSES,
    "refetch_responses": REFETCH_RESPONSES,
    "raw_records": RAW_RECORDS,
    "lake_snapshots": LAKE_SNAPSHOTS,
    "lake_files": LAKE_FILES,
    "lake_objects": LAKE_OBJECTS,
}
