"""Builders for small, hand-written test inputs. All stations, readings and responses are synthetic."""

import json
from collections.abc import Iterable
from datetime import UTC, date, datetime

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from rainledger.schemas import API_PULLS, API_RESPONSES, OBSERVATIONS, RAW_RECORDS
from rainledger.sources.endpoint import PageRequest, Transport

MISSING = 99999
JANUARY_1_MS = 1_262_304_000_000
MINUTE_MS = 60_000
HOUR_MS = 60 * MINUTE_MS
DAY_MS = 24 * HOUR_MS


def make_arrow_table(schema: StructType, rows: Iterable[tuple]) -> pa.Table:
    records = [dict(zip(schema.names, row, strict=True)) for row in rows]
    return pa.Table.from_pylist(records, to_arrow_schema(schema))


def make_df(
    spark: SparkSession, schema: StructType | str, rows: Iterable[tuple]
) -> DataFrame:
    schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    return spark.createDataFrame(make_arrow_table(schema, rows), schema)


def epoch_ms_to_datetime(epoch_ms: int) -> datetime:
    return datetime.fromtimestamp(epoch_ms / 1000, UTC)


def fact(
    station="N:1",
    value=1,
    stamp=10,
    date=JANUARY_1_MS,
    datatype="RAIN",
    attributes=None,
) -> tuple:
    return station, datatype, date, attributes, value, stamp


def facts(spark: SparkSession, *rows: tuple) -> DataFrame:
    return make_df(spark, OBSERVATIONS, rows)


def landed(
    record_id,
    value="1",
    batch=JANUARY_1_MS + DAY_MS,
    station="N:1",
    datatype="RAIN",
    date="2010-01-01",
) -> tuple:
    return record_id, station, datatype, date, "a,,b", value, batch


def raw_records(spark: SparkSession, *rows: tuple) -> DataFrame:
    return make_df(spark, RAW_RECORDS, rows)


def pull(
    pull_id,
    stamp=10,
    limit=2,
    first=1,
    dataset="N",
    start=date(2010, 1, 1),
    end=date(2010, 1, 2),
) -> tuple:
    return pull_id, dataset, start, end, first, limit, stamp


def pulls(spark: SparkSession, *rows: tuple) -> DataFrame:
    return make_df(spark, API_PULLS, rows)


def body(count: int | None, *values: object, station: str = "N:1") -> str:
    """Build a JSON response body that reports ``count`` and has one record per value."""
    record = {
        "station": station,
        "datatype": "RAIN",
        "date": "2010-01-01T00:00:00",
        "attributes": ",,A",
    }
    results = [{**record, "value": value} for value in values]
    return json.dumps({"metadata": {"resultset": {"count": count}}, "results": results})


def response(
    pull_id, offset, response_body, attempt=1, status=200, at=JANUARY_1_MS, elapsed=5
) -> tuple:
    return (
        pull_id,
        offset,
        attempt,
        epoch_ms_to_datetime(at),
        elapsed,
        status,
        response_body,
    )


def responses(spark: SparkSession, *rows: tuple) -> DataFrame:
    return make_df(spark, API_RESPONSES, rows)


def make_offset_transport(total: int) -> Transport:
    """Build a fake transport that serves ``total`` records per pull, each with its offset as its value."""

    def handle_request(request: PageRequest) -> tuple[int, str]:
        offsets = range(
            request.page_offset,
            min(request.page_offset + request.page_limit, total + 1),
        )
        results = [
            {"station": request.dataset_id, "value": offset} for offset in offsets
        ]
        return 200, json.dumps(
            {"metadata": {"resultset": {"count": total}}, "results": results}
        )

    return handle_request


def make_replay_transport(response_log: Iterable[tuple]) -> Transport:
    """Build a fake transport that replays :func:`response` rows and simulates a timeout for unmatched requests."""
    responses_by_request = {row[:3]: row[-2:] for row in response_log}
    return lambda request: responses_by_request.get(
        (request.pull_id, request.page_offset, request.attempt), (None, None)
    )
