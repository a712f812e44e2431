"""Tests for parallel page fetching and retries. No real network requests are made.

The URL, token and responses are synthetic test data.
"""

import io
import json
import urllib.parse
import urllib.request
from datetime import date
from http import client
from random import Random

import pytest
from pyspark import TaskContext

from rainledger.functions.clock import Period
from rainledger.jobs.ingest import IngestReport, ingest_pulls, get_refetch_ranges
from rainledger.jobs.setup import create_tables
from rainledger.operators.source_health import build_retry_report
from rainledger.schemas import API_PULLS
from rainledger.sources.endpoint import HttpEndpoint, PageRequest, ServiceConfig
from rainledger.sources.lake import Lake
from rainledger.sources.pulls import build_date_ranges, plan_pulls
from tests.awkward import generate_api_log
from tests.builders import (
    make_offset_transport,
    pull,
    pulls,
    make_replay_transport,
    responses,
)
from tests.support import assert_rows_equal, to_normalized_rows

URL = "https://gauges.invalid/data?units=mm"
REQUEST = PageRequest(
    1,
    "N 1",
    date(2010, 1, 1),
    date(2010, 3, 31),
    page_limit=25,
    page_offset=51,
    attempt=1,
)


def make_http_response(status=200, text='{"é":1}', **headers):
    response = io.BytesIO(text.encode())
    response.status, response.getheader = status, headers.get
    return response


@pytest.fixture
def connections(monkeypatch):
    """Patch ``HTTPSConnection`` with a fake that returns ``replies`` in order and records requests in ``sent``."""

    class FakeConnection:
        opened, sent, replies = [], [], []

        def __init__(self, host, timeout):
            self.opened.append(self)
            self.host = host
            self.timeout = timeout
            self.closed = False

        def request(self, method, target, headers):
            self.sent.append((target, headers))

        def getresponse(self):
            if isinstance(response := self.replies.pop(0), Exception):
                raise response
            return response

        def close(self):
            self.closed = True

    monkeypatch.setattr(client, "HTTPSConnection", FakeConnection)
    monkeypatch.setattr(urllib.request, "getproxies", dict)
    return FakeConnection


def test_requests_reuse_connection_and_set_params_token_and_timeout(connections):
    connections.replies += [make_http_response(), make_http_response()]
    with HttpEndpoint(URL, "made-up-token") as endpoint:
        assert [endpoint(REQUEST), endpoint(REQUEST)] == [(200, '{"é":1}')] * 2
    [connection], (target, headers) = connections.opened, connections.sent[0]
    assert (connection.host, connection.timeout, connection.closed) == (
        "gauges.invalid",
        30,
        True,
    )
    assert headers == {"token": "made-up-token"} and "made-up-token" not in repr(
        endpoint
    )
    assert dict(urllib.parse.parse_qsl(target.removeprefix("/data?"))) == {
        "units": "mm",
        "datasetid": "N 1",
        "startdate": "2010-01-01",
        "enddate": "2010-03-31",
        "limit": "25",
        "offset": "51",
    }


def test_reconnects_within_same_attempt_after_server_disconnect(connections):
    connections.replies += [
        make_http_response(),
        client.RemoteDisconnected(),
        make_http_response(text="{}"),
    ]
    endpoint = HttpEndpoint(URL, "made-up-token")
    assert [endpoint(REQUEST), endpoint(REQUEST)][1] == (200, "{}") and len(
        connections.opened
    ) == 2


def test_redirect_is_followed_without_token(connections, monkeypatch):
    connections.replies.append(
        make_http_response(302, Location="//mirror.invalid/page")
    )
    monkeypatch.setattr(
        urllib.request, "urlopen", lambda url, timeout: make_http_response(text=url)
    )
    assert HttpEndpoint(URL, "made-up-token")(REQUEST) == (
        200,
        "https://mirror.invalid/page",
    )


@pytest.mark.parametrize(
    ("answer", "status"),
    [
        (make_http_response(429), 429),
        (ConnectionRefusedError(), None),
        (TimeoutError(), None),
        (client.IncompleteRead(b""), None),
    ],
)
def test_failed_request_returns_status_or_none(connections, answer, status):
    connections.replies.append(answer)
    assert HttpEndpoint(URL, "made-up-token")(REQUEST) == (status, None)


@pytest.mark.parametrize(
    ("url", "token"), [(URL, ""), (URL, "  "), ("file:///data", "made-up-token")]
)
def test_endpoint_requires_token_and_http_url(url, token):
    with pytest.raises(ValueError):
        HttpEndpoint(url, token)


def test_each_page_is_fetched_once_across_waves(spark):
    service = ServiceConfig(
        make_offset_transport(total=11), connections=3, wave_growth=2
    )
    responses_df = service.fetch(
        pulls(spark, pull(1, limit=2), pull(2, first=9, limit=5))
    )
    assert_rows_equal(
        responses_df.select("pull_id", "page_offset"),
        [*[(1, offset) for offset in range(1, 12, 2)], (2, 9)],
    )


def test_inflated_result_count_stops_after_one_empty_page_per_connection(spark):
    def inflated_count_transport(request):
        results = [{}] if request.page_offset < 3 else []
        return 200, json.dumps(
            {"metadata": {"resultset": {"count": 10**15}}, "results": results}
        )

    assert (
        ServiceConfig(inflated_count_transport, connections=2, wave_growth=10)
        .fetch(pulls(spark, pull(1, limit=1)))
        .count()
        == 2 + 2
    )


def test_failing_pull_stops_after_three_failed_requests_per_connection(spark):
    healthy_transport = make_offset_transport(total=100_000)
    service = ServiceConfig(
        lambda request: (
            healthy_transport(request) if request.page_offset < 258 else (429, None)
        )
    )
    responses_df = service.fetch(pulls(spark, pull(1, limit=1)))
    assert_rows_equal(
        responses_df.groupBy("http_status").count(),
        [(200, 257), (429, 3 * service.connections)],
    )


def test_ingest_from_service_matches_ingest_from_response_log(spark, lake, tmp_path):
    pull_rows, response_rows = generate_api_log(Random(3))
    expected_lake = Lake(spark, str(tmp_path / "from_log"))
    create_tables(expected_lake)
    report = ingest_pulls(
        expected_lake, pulls(spark, *pull_rows), responses(spark, *response_rows)
    )
    assert (
        ingest_pulls(
            lake,
            pulls(spark, *pull_rows),
            ServiceConfig(make_replay_transport(response_rows)),
        )
        == report
    )
    assert_rows_equal(lake.read("observations"), expected_lake.read("observations"))


def test_pagination_continues_when_result_count_grows(spark, lake):
    initial_transport = make_offset_transport(total=3)
    updated_transport = make_offset_transport(total=7)
    service = ServiceConfig(
        lambda request: (
            initial_transport if request.page_offset == 1 else updated_transport
        )(request),
        connections=2,
    )
    ingest_pulls(lake, pulls(spark, pull(1)), service)
    assert_rows_equal(
        lake.read("observations").select("value"), [(value,) for value in range(1, 8)]
    )


def test_failed_fetch_task_is_retried_without_duplicating_records(spark, lake):
    healthy_transport = make_offset_transport(total=250)

    def crashing_transport(request):
        if request.page_offset == 240 and TaskContext.get().attemptNumber() == 0:
            raise MemoryError
        return healthy_transport(request)

    ingest_pulls(
        lake,
        pulls(spark, pull(1, limit=1)),
        ServiceConfig(crashing_transport, connections=1),
    )
    assert_rows_equal(
        lake.read("observations").select("value"), [(value,) for value in range(1, 251)]
    )


def test_page_gets_three_attempts_and_failed_pull_can_be_refetched(spark, lake):
    healthy_transport = make_offset_transport(total=3)

    def flaky_transport(request):
        failure_count = {"recovers": 2, "fails": 3}[request.dataset_id]
        return (
            (503, None)
            if request.page_offset == 3 and request.attempt <= failure_count
            else healthy_transport(request)
        )

    pulls_df = pulls(spark, pull(1, dataset="recovers"), pull(2, dataset="fails"))
    assert ingest_pulls(
        lake, pulls_df, ServiceConfig(flaky_transport, connections=2)
    ) == IngestReport(2, 1, 3, 0)
    retries_df = build_retry_report(lake.read("api_responses"))
    assert_rows_equal(
        retries_df.select("pull_id", "recovered", "given_up", "failed_attempts"),
        [(1, 1, 0, 2), (2, 0, 1, 3)],
    )
    assert_rows_equal(
        get_refetch_ranges(lake), [("fails", date(2010, 1, 1), date(2010, 1, 2), 2)]
    )

    refetch_pulls_df = plan_pulls(get_refetch_ranges(lake), stamp_ms=20)
    assert ingest_pulls(
        lake, refetch_pulls_df, ServiceConfig(healthy_transport, connections=2)
    ) == IngestReport(1, 0, 3, 0)
    assert get_refetch_ranges(lake).isEmpty()


def test_retries_wait_for_configured_delay(spark):
    responses_df = ServiceConfig(
        lambda request: (429, None), connections=1, retry_pause_seconds=0.2
    ).fetch(pulls(spark, pull(1)))
    (first_attempt_at,), _, (third_attempt_at,) = sorted(
        to_normalized_rows(responses_df.select("requested_at"))
    )
    assert (third_attempt_at - first_attempt_at).total_seconds() >= 0.4


def test_planned_pull_ids_are_deterministic_for_same_timestamp(spark):
    ranges_df = build_date_ranges(
        spark, ["A", "B", "A"], Period(date(2010, 1, 1), date(2010, 1, 9))
    )
    first_df, rerun_df, later_df = (plan_pulls(ranges_df, ts) for ts in (10, 10, 11))
    assert first_df.schema.simpleString() == API_PULLS.simpleString()
    assert_rows_equal(
        first_df.drop("pull_id"),
        [
            (dataset_id, date(2010, 1, 1), date(2010, 1, 9), 1, 1000, 10)
            for dataset_id in "AB"
        ],
    )
    assert_rows_equal(first_df, rerun_df)
    assert len(set(to_normalized_rows(first_df.union(later_df).select("pull_id")))) == 4
    with pytest.raises(ValueError):
        plan_pulls(ranges_df, 10, page_limit=1001)
