"""Fetch pulls from the remote API, requesting pages in parallel from Spark tasks."""

import json
import time
import urllib.error
import urllib.parse
import urllib.request
from collections.abc import Callable, Iterator
from contextlib import AbstractContextManager, nullcontext
from dataclasses import dataclass, field
from datetime import UTC, date, datetime
from functools import partial, reduce
from http import client

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array_size,
    coalesce,
    col,
    count_if,
    explode,
    least,
    lit,
    max_by,
    sequence,
    when,
)
from pyspark.sql.pandas.types import to_arrow_schema

from rainledger.schemas import API_RESPONSES, PAGE_KEY
from rainledger.session import checkpoint, materialize
from rainledger.sources.pages import MIN_ERROR_STATUS, MAX_ATTEMPTS, summarize_pages

TIMEOUT_SECONDS = 30
MAX_CONNECTIONS = 4

# Response bodies are large, so tasks return them to Spark in small batches.
_PAGES_PER_BATCH = 100

# Cap the pages per round, because a round's offsets are held in a single array per pull.
_MAX_PAGES_PER_ROUND = 1_000_000

_PULL_COLUMNS = ("pull_id", "dataset_id", "start_date", "end_date", "page_limit")


@dataclass(frozen=True)
class PageRequest:
    """A single request attempt for one page of a pull."""

    pull_id: int
    dataset_id: str
    start_date: date
    end_date: date
    page_limit: int
    page_offset: int
    attempt: int


# Sends a request and returns (status, body), or (None, None) if there was no response. Each task gets
# its own copy and, if it is a context manager, enters it for the duration of the task.
Transport = Callable[[PageRequest], tuple[int | None, str | None]]


@dataclass
class HttpEndpoint:
    """Transport that sends HTTP GET requests over a persistent connection."""

    url: str
    token: str = field(repr=False)
    timeout_seconds: float = TIMEOUT_SECONDS
    _connection: client.HTTPConnection | None = field(
        default=None, init=False, repr=False, compare=False
    )

    def __post_init__(self) -> None:
        if not self.token or self.token.isspace():
            raise ValueError("the service needs a token")
        if urllib.parse.urlsplit(self.url).scheme not in ("http", "https"):
            raise ValueError(f"not an HTTP address: {self.url}")

    def __enter__(self) -> "HttpEndpoint":
        return self

    def __exit__(self, *exc_info: object) -> None:
        self._disconnect()

    def __call__(self, request: PageRequest) -> tuple[int | None, str | None]:
        # The query parameter and header names are defined by the API.
        query = urllib.parse.urlencode(
            {
                "datasetid": request.dataset_id,
                "startdate": request.start_date.isoformat(),
                "enddate": request.end_date.isoformat(),
                "limit": request.page_limit,
                "offset": request.page_offset,
            }
        )
        url_parts = urllib.parse.urlsplit(self.url)
        try:
            response = self._get(
                f"{url_parts.path or '/'}?{url_parts.query}{'&' if url_parts.query else ''}{query}"
            )
            status, content = response.status, response.read()
            if status // 100 == 3 and (location := response.getheader("Location")):
                status, content = self._follow(urllib.parse.urljoin(self.url, location))
        except (OSError, client.HTTPException):
            self._disconnect()
            return None, None
        return status, (
            content.decode(errors="replace") if status < MIN_ERROR_STATUS else None
        )

    def _get(self, target: str) -> client.HTTPResponse:
        is_reused = self._connection is not None
        self._connection = self._connection or self._connect()
        try:
            self._connection.request("GET", target, headers={"token": self.token})
            return self._connection.getresponse()
        except ConnectionError:
            if not is_reused:
                raise
        # The server closed an idle connection. Reconnect without counting it as a failed attempt.
        self._disconnect()
        return self._get(target)

    def _connect(self) -> client.HTTPConnection:
        url_parts = urllib.parse.urlsplit(self.url)
        connection_cls = (
            client.HTTPSConnection
            if url_parts.scheme == "https"
            else client.HTTPConnection
        )
        proxy = urllib.parse.urlsplit(
            urllib.request.getproxies().get(url_parts.scheme, "")
        )
        if not proxy.hostname or urllib.request.proxy_bypass(url_parts.hostname):
            return connection_cls(url_parts.netloc, timeout=self.timeout_seconds)
        connection = connection_cls(
            proxy.hostname, proxy.port, timeout=self.timeout_seconds
        )
        connection.set_tunnel(url_parts.netloc)
        return connection

    def _disconnect(self) -> None:
        if self._connection:
            self._connection.close()
        self._connection = None

    def _follow(self, url: str) -> tuple[int, bytes]:
        """Follow a redirect without sending the token, since it may point to another host."""
        if urllib.parse.urlsplit(url).scheme not in ("http", "https"):
            raise client.InvalidURL(url)
        try:
            with urllib.request.urlopen(url, timeout=self.timeout_seconds) as response:
                return response.status, response.read()
        except urllib.error.HTTPError as error:
            error.close()
            return error.code, b""


@dataclass(frozen=True)
class ServiceConfig:
    """Transport, concurrency and retry settings for the remote API.

    ``connections`` limits concurrent requests regardless of cluster size. ``retry_pause_seconds``
    is the delay before each retry. A connection stops fetching a pull at its first failed or
    empty page, so a failing pull causes at most three failed requests per connection.
    """

    transport: Transport
    connections: int = MAX_CONNECTIONS
    retry_pause_seconds: float = 0
    wave_growth: int = 256

    def fetch(
        self, pulls_df: DataFrame, store: Callable[[DataFrame], DataFrame] | None = None
    ) -> DataFrame:
        """Fetch every page of the given pulls and return a log of all attempts.

        The first round requests each pull's first page, whose reported count determines the
        remaining offsets. Later rounds fetch those in parallel until the latest count is reached.
        The pages per pull grow by at most a factor of ``wave_growth`` each round, so a badly
        inflated count cannot overload the API.

        ``store`` persists each round and returns the stored DataFrame, using the shared folder by
        default. Losing an executor therefore repeats only that executor's requests, and all
        downstream steps see the same responses.
        """
        store = store or partial(materialize, label="responses")
        null_count = lit(None).cast("long")
        cursors_df = pulls_df.select(
            *_PULL_COLUMNS,
            col("first_offset").alias("next_offset"),
            null_count.alias("known_count"),
        )
        page_limit = col("page_limit")
        start_offset = col("next_offset")
        round_dfs = []
        while not round_dfs or not cursors_df.isEmpty():
            max_pages = min(self.wave_growth ** len(round_dfs), _MAX_PAGES_PER_ROUND)
            end_offset = least(
                start_offset + page_limit * (max_pages - 1), "known_count"
            )
            offsets_df = cursors_df.withColumn(
                "offsets", sequence(start_offset, end_offset, page_limit)
            )
            pages_df = offsets_df.select(
                *_PULL_COLUMNS, explode("offsets").alias("page_offset")
            )
            round_dfs.append(store(self._request(pages_df)))
            cursors_df = checkpoint(
                _advance_cursors(
                    offsets_df.withColumn("asked", array_size("offsets")), round_dfs[-1]
                )
            )
        return reduce(DataFrame.unionByName, round_dfs)

    def _request(self, pages_df: DataFrame) -> DataFrame:
        partitioned_df = pages_df.repartition(
            self.connections, *PAGE_KEY
        ).sortWithinPartitions(*PAGE_KEY)
        return partitioned_df.mapInArrow(
            partial(_request_batches, self.transport, self.retry_pause_seconds),
            API_RESPONSES,
        )


def _request_batches(
    transport: Transport, pause_seconds: float, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Request pages already sorted by page key, skipping the rest of a pull after a failed or empty page."""
    schema = to_arrow_schema(API_RESPONSES)
    responses = []
    stopped_pull_id = None
    with transport if isinstance(transport, AbstractContextManager) else nullcontext():
        for page in (page for batch in batches for page in batch.to_pylist()):
            if page["pull_id"] == stopped_pull_id:
                continue
            responses += _request_with_retries(transport, pause_seconds, page)
            if not _has_records(responses[-1]):
                stopped_pull_id = page["pull_id"]
            if len(responses) >= _PAGES_PER_BATCH:
                yield pa.RecordBatch.from_pylist(responses, schema)
                responses = []
    yield pa.RecordBatch.from_pylist(responses, schema)


def _has_records(response: dict) -> bool:
    if response["http_status"] is None or response["http_status"] >= MIN_ERROR_STATUS:
        return False
    try:
        page = json.loads(response["body"] or "", parse_int=str)
    except (ValueError, RecursionError):
        return False
    return isinstance(page, dict) and bool(page.get("results"))


def _request_with_retries(
    transport: Transport, pause_seconds: float, page: dict
) -> Iterator[dict]:
    """Request a page until it succeeds or reaches ``MAX_ATTEMPTS``, yielding one log row per attempt."""
    for attempt in range(1, MAX_ATTEMPTS + 1):
        if attempt > 1:
            time.sleep(pause_seconds)
        requested_at = datetime.now(UTC)
        start_time = time.monotonic()
        status, body = transport(PageRequest(**page, attempt=attempt))
        yield {
            "pull_id": page["pull_id"],
            "page_offset": page["page_offset"],
            "attempt": attempt,
            "requested_at": requested_at,
            "elapsed_ms": int((time.monotonic() - start_time) * 1000),
            "http_status": status,
            "body": body,
        }
        if status is not None and status < MIN_ERROR_STATUS:
            return


def _advance_cursors(cursors_df: DataFrame, responses_df: DataFrame) -> DataFrame:
    """Advance the pagination cursors after a round, keeping only pulls that may have more pages."""
    pages_df = summarize_pages(responses_df)
    reported_count = col("reported_count")
    pull_stats_df = pages_df.groupBy("pull_id").agg(
        count_if(col("record_count") > 0).alias("filled"),
        max_by(
            reported_count, when(reported_count.isNotNull(), col("page_offset"))
        ).alias("latest_count"),
    )
    active_df = cursors_df.join(pull_stats_df, "pull_id").filter(
        col("filled") == col("asked")
    )
    advanced_df = active_df.select(
        *_PULL_COLUMNS,
        (col("next_offset") + col("asked") * col("page_limit")).alias("next_offset"),
        coalesce("latest_count", "known_count").alias("known_count"),
    )
    return advanced_df.filter(col("next_offset") <= col("known_count"))
