"""JSON pages are parsed into records, and pagination stops where a sequential client would stop.

The malformed response bodies are synthetic test data.
"""

import json
from itertools import count
from random import Random

import pytest

from rainledger.operators.normalize import with_integer_values
from rainledger.operators.paging import get_delivered_pages, with_outcomes
from rainledger.operators.source_health import build_field_inventory
from rainledger.sources.pages import (
    first_successes,
    explode_page_records,
    summarize_pages,
    parse_pages,
)
from tests.awkward import generate_api_log
from tests.builders import body, make_df, pull, pulls, response, responses
from tests.support import assert_rows_equal


def parse_bodies(spark, bodies):
    return parse_pages(make_df(spark, "label string, body string", bodies))


def test_body_is_malformed_unless_it_is_a_single_json_object(spark):
    page = body(2, 1, 2)
    malformed_bodies = [
        None,
        "",
        " ",
        "null",
        "7",
        '"{}"',
        "[]",
        f"[{page}]",
        "<html>",
        "{'results':[]}",
        '{"a":NaN}',
    ]
    malformed_bodies += [
        page + "x",
        page + page,
        f"{page},{page}",
        f"{page},",
        page.replace("}, {", "} {"),
        '{}],"a":[1',
    ]
    malformed_bodies += [page[:length] for length in range(1, len(page))]
    valid_bodies = {
        page: 2,
        f" {page}\n": 2,
        "{}": 0,
        '{"metadata":null,"results":null}': 0,
        '{"Results":[{}]}': 0,
    }
    pages_df = parse_bodies(
        spark, [(text, text) for text in (*malformed_bodies, *valid_bodies)]
    )
    assert_rows_equal(
        pages_df.select("label", "malformed", "malformed_body", "record_count"),
        [(text, True, text, 0) for text in malformed_bodies]
        + [
            (text, False, None, record_count)
            for text, record_count in valid_bodies.items()
        ],
    )


def test_values_are_parsed_without_precision_loss(spark):
    accepted = {
        "12": 12,
        "12.0": 12,
        '"12"': 12,
        '"12.0"': 12,
        "1e2": 100,
        "1.2E10": 12 * 10**9,
        "-0.0": 0,
    }
    accepted |= {
        "9007199254740993.0": 9007199254740993,
        str(-(2**63)): -(2**63),
        "null": None,
    }
    rejected = [
        "12.5",
        "1e-2",
        "1e300",
        "9007199254740993.5",
        str(2**63),
        '"1e2"',
        '"1E2"',
        '""',
        "true",
        "[1]",
        "{}",
    ]
    accepted |= {
        "9007199254740993e0": 9007199254740993,
        "1234567890123456789e0": 1234567890123456789,
        "0e9999999999": 0,
    }
    accepted |= {
        "9.223372036854775807e18": 2**63 - 1,
        "-1200E-2": -12,
        "0.001e+3": 1,
        "1." + "0" * 50: 1,
    }
    rejected += [
        "1e-400",
        "1.0000000000000000001e0",
        "9.223372036854775808e18",
        "1e9999999999",
        '{"a":1,"a":2}',
    ]
    rejected += ["1." + "0" * 50 + "1", "9" * 2000]
    pages_df = parse_bodies(
        spark,
        [
            (text, f'{{"results":[{{"value":{text}}}]}}')
            for text in (*accepted, *rejected)
        ],
    )
    assert_rows_equal(
        with_integer_values(explode_page_records(pages_df, "label")).select(
            "label", "value", "value_rejected"
        ),
        [(text, value, False) for text, value in accepted.items()]
        + [(text, None, True) for text in rejected],
    )


def test_preserving_precision_does_not_alter_strings_or_repair_malformed_numbers(spark):
    text = (
        r'{"results":[{"station":"\"value\":1e2", "va\u006Cue" : 9007199254740993e0}]}'
    )
    records_df = explode_page_records(parse_bodies(spark, [("", text)]))
    assert_rows_equal(
        records_df.select("station", "value"), [('"value":1e2', "9007199254740993")]
    )
    malformed_bodies = [
        f'{{"results":[{{"value":{number}}}]}}'
        for number in ("01.5", "1.", "1.e2", "1e", "1.5.5", "1.5x")
    ]
    assert (
        parse_bodies(spark, [("", text) for text in malformed_bodies])
        .filter("NOT malformed")
        .isEmpty()
    )


def test_records_have_positions_and_only_declared_fields(spark):
    text = r'{"results":[{"station":"\u00e9\n","Station":"x","extra":{"date":"y"}},{},{"date":"2010","value":3}]}'
    assert_rows_equal(
        explode_page_records(parse_bodies(spark, [("", text)])),
        [
            (1, "é\n", None, None, None, None),
            (2, None, None, None, None, None),
            (3, None, None, "2010", None, "3"),
        ],
    )


def test_duplicate_json_key_uses_last_value(spark):
    text = '{"results":[{"value":"1","extra":{"a":1,"a":2},"value":2}]}'
    responses_df = responses(spark, response(1, 1, text))
    assert_rows_equal(
        build_field_inventory(responses_df),
        [("value", "number", 1, 1, True), ("extra", "object", 1, 1, False)],
    )
    assert_rows_equal(
        explode_page_records(parse_pages(responses_df)).select("value"), [("2",)]
    )


def test_page_uses_first_successful_response_within_three_attempts(spark):
    responses_df = responses(
        spark,
        response(1, 1, "error", attempt=1, status=400),
        response(1, 1, None, attempt=2, status=304),
        response(1, 1, "later", attempt=3),
        response(1, 3, None, attempt=1, status=None),
        response(1, 3, "too late", attempt=4),
    )
    assert_rows_equal(
        first_successes(responses_df.union(responses_df)), [(1, 1, 2, None)]
    )


def simulate_sequential_pull(pull_row: tuple, response_rows: list[tuple]) -> tuple:
    """Return the outcome of a pull for a client that requests pages sequentially."""
    pull_id, _, _, _, first_offset, limit, _ = pull_row
    record_counts, reported_count = [], None
    for offset in count(first_offset, limit):
        body_by_attempt = {
            row[2]: row[6]
            for row in response_rows
            if row[:2] == (pull_id, offset) and (row[5] or 400) < 400
        }
        successful_bodies = [
            body_by_attempt[attempt]
            for attempt in (1, 2, 3)
            if attempt in body_by_attempt
        ]
        try:
            page = json.loads(successful_bodies[0])
        except (IndexError, TypeError, ValueError):
            page = None
        if isinstance(page, dict):
            metadata_count = (
                (page.get("metadata") or {}).get("resultset", {}).get("count")
            )
            reported_count = (
                reported_count if metadata_count is None else metadata_count
            )
            record_counts.append(len(page.get("results") or []))
            stop_conditions = {
                "no_count": reported_count is None,
                "empty_page": not record_counts[-1],
                "complete": offset + limit > (reported_count or 0),
            }
        else:
            stop_conditions = {
                "request_failed": not successful_bodies,
                "bad_body": True,
            }
        for outcome in filter(stop_conditions.get, stop_conditions):
            return (
                pull_id,
                outcome,
                offset,
                len(record_counts),
                sum(record_counts),
                reported_count,
            )


@pytest.mark.parametrize("seed", [2, 3])
def test_outcomes_match_sequential_client(spark, seed):
    pull_rows, response_rows = generate_api_log(Random(seed))
    outcomes_df = with_outcomes(
        pulls(spark, *pull_rows), summarize_pages(responses(spark, *response_rows))
    )
    expected = [simulate_sequential_pull(row, response_rows) for row in pull_rows]
    assert len({row[1] for row in expected}) == 5
    columns = [
        "pull_id",
        "outcome",
        "last_offset",
        "pages_read",
        "records_received",
        "reported_count",
    ]
    assert_rows_equal(outcomes_df.select(*columns), expected)


def test_first_page_count_is_forward_filled_across_very_long_pull(spark):
    pages_df = spark.range(1, 200_001).selectExpr(
        "1L AS pull_id",
        "id AS page_offset",
        "false AS malformed",
        "if(id = 1, 150000L, NULL) AS reported_count",
        "1 AS record_count",
    )
    outcomes_df = with_outcomes(pulls(spark, pull(1, limit=1)), pages_df)
    assert_rows_equal(
        outcomes_df.select("outcome", "last_offset", "shortfall"),
        [("complete", 150_000, 0)],
    )
    assert get_delivered_pages(outcomes_df, pages_df).count() == 150_000
