"""Tests that the CLI runs jobs and reports their outcome to a scheduler through its exit code."""

import re

import pyarrow.parquet as pq
import pytest

from rainledger.cli import commands, main
from rainledger.schemas import API_RESPONSES
from rainledger.sources.lake import Lake
from tests.awkward import write_tables
from tests.builders import (
    JANUARY_1_MS,
    MISSING,
    make_arrow_table,
    body,
    fact,
    landed,
    make_offset_transport,
    pull,
    response,
)
from tests.support import assert_rows_equal

# The URL and token used in these tests are fake.
URL_ARGS = ["--url", "https://gauges.invalid/data"]
DAYS_ARGS = ["--days", "2010-01-01/2010-01-31"]


@pytest.fixture
def command(spark, tmp_path):
    """Return a function that runs a CLI command against a per-test warehouse and returns its exit code."""
    return lambda *arguments: main(
        [*arguments, "--warehouse", f"{tmp_path}/warehouse"], spark
    )


@pytest.fixture
def warehouse(spark, tmp_path):
    return Lake(spark, f"{tmp_path}/warehouse/gauges")


def test_run_ingests_and_aggregates_idempotently_for_same_timestamp(
    command, warehouse, monkeypatch
):
    monkeypatch.setenv("RAINLEDGER_TOKEN", "made-up-token")
    monkeypatch.setattr(
        commands, "HttpEndpoint", lambda url, token: make_offset_transport(total=5)
    )
    options = [
        "--dataset",
        "A",
        "--dataset",
        "B",
        "--page-limit",
        "2",
        "--connections",
        "2",
        "--stamp-ms",
        "7",
    ]
    assert [command("run", *URL_ARGS, *DAYS_ARGS, *options) for _ in range(2)] == [0, 0]
    assert_rows_equal(
        warehouse.read("station_stats"), [("A", 5, 0, 0.0), ("B", 5, 0, 0.0)]
    )
    assert command("check") == 0


def test_failed_pull_exits_nonzero_and_refetch_recovers(
    command, warehouse, monkeypatch
):
    monkeypatch.setenv("RAINLEDGER_TOKEN", "made-up-token")
    healthy_transport = make_offset_transport(total=1)

    def fail_for_dataset_b(request):
        return (None, None) if request.dataset_id == "B" else healthy_transport(request)

    monkeypatch.setattr(commands, "HttpEndpoint", lambda url, token: fail_for_dataset_b)
    assert command("setup") == 0
    assert (
        command("ingest", *URL_ARGS, *DAYS_ARGS, "--dataset", "A", "--dataset", "B")
        == 1
    )
    monkeypatch.setattr(commands, "HttpEndpoint", lambda url, token: healthy_transport)
    assert [command("refetch", *URL_ARGS) for _ in range(2)] == [0, 0]
    assert_rows_equal(
        warehouse.read("observations").select("station"), [("A",), ("B",)]
    )


def test_runs_individual_stages_on_imported_tables(
    spark, command, warehouse, tmp_path, capsys
):
    write_tables(
        tmp_path,
        observations=[fact(stamp=5)],
        station_stats=[("ghost", 1, 0, 0.0)],
        api_pulls=[pull(1, JANUARY_1_MS), pull(2, JANUARY_1_MS)],
        api_responses=[response(1, 1, body(2, 1, MISSING))],
    )
    assert command("import", "--data", str(tmp_path)) == command("setup") == 0
    assert command("ingest", "--logged", str(tmp_path)) == 1
    assert command("merge") == 0
    assert command("check") == 1
    assert "ghost" in capsys.readouterr().out
    assert command("repair") == command("maintain") == command("check") == 0

    assert command("export", "report", f"{tmp_path}/export") == 0
    assert spark.read.parquet(f"{tmp_path}/export/*").count() == 3
    statement = "SELECT missing_observations FROM station_stats WHERE station = :id"
    assert (
        command(
            "sql", statement, "--param", "id", "N:1", "--output", f"{tmp_path}/answer"
        )
        == 0
    )
    assert_rows_equal(spark.read.parquet(f"{tmp_path}/answer"), [(1,)])
    assert command("retract", "2010-01-01") == 0
    assert_rows_equal(warehouse.read("station_stats"), [("N:1", 1, 0, 0.0)])

    capsys.readouterr()
    assert (
        command("history")
        == command("sql", "SELECT station FROM station_stats", "--version", "1")
        == 0
    )
    assert {"retract", "ghost"} <= set(re.findall(r"\w+", capsys.readouterr().out))


def test_builds_derived_tables_from_observations(command, warehouse, tmp_path):
    rows = [fact(stamp=5), fact(value=MISSING, stamp=9)]
    write_tables(
        tmp_path,
        observations=rows,
        job_state=[("station_daily_stats", 5)],
        raw_records=[landed(1, "3")],
    )
    assert command("import", "--data", str(tmp_path)) == command("merge-daily") == 0
    assert_rows_equal(
        warehouse.read("daily_stats").select(
            "total_observations", "missing_observations"
        ),
        [(2, 1)],
    )
    for table in commands.DERIVED_TABLES:
        assert command("derive", table) == 0
        assert not warehouse.read(table).isEmpty()
    assert command("upsert", "--data", str(tmp_path)) == command("maintain") == 0
    assert_rows_equal(warehouse.read("readings").select("value"), [(3,)])


def test_stream_processes_available_files(command, warehouse, tmp_path):
    write_tables(tmp_path, api_pulls=[pull(1)])
    (tmp_path / "inbox").mkdir()
    pq.write_table(
        make_arrow_table(API_RESPONSES, [response(1, 1, body(1, 7))]),
        tmp_path / "inbox" / "log.parquet",
    )
    assert (
        command("stream", "responses", f"{tmp_path}/inbox", "--pulls", str(tmp_path))
        == 0
    )
    assert command("stream", "error-rate", f"{tmp_path}/inbox") == 0
    assert_rows_equal(warehouse.read("page_observations").select("value"), [(7,)])
    assert warehouse.read("error_rate").count() == 3


def test_queries_warehouse_with_parameter_and_options_file(
    spark, command, warehouse, tmp_path
):
    write_tables(tmp_path, raw_records=[landed(1)])
    assert command("setup") == command("append", "--data", str(tmp_path)) == 0
    (tmp_path / "options").write_text(
        f"--data={warehouse.root}\n--output={tmp_path}/answer\n"
    )
    query_args = ["query", "station_day_coverage", f"@{tmp_path}/options", "--param"]
    assert main([*query_args, "period", "2009-12-31/2010-01-01"], spark) == 0
    assert_rows_equal(
        spark.read.parquet(f"{tmp_path}/answer").select("status"),
        [("silent",), ("clean",)],
    )
    for invalid_param in (["period", "2010-01-02/2010-01-01"], ["days", "2010-01-01"]):
        with pytest.raises(SystemExit, match="2"):
            main([*query_args, *invalid_param], spark)


def test_job_fails_on_uninitialized_warehouse(command, caplog):
    assert command("merge") == 1
    assert "no table observations" in caplog.text


@pytest.mark.parametrize(
    ("token", "arguments"),
    [
        (" ", [*URL_ARGS, "--dataset", "A", *DAYS_ARGS]),
        ("made-up-token", URL_ARGS),
        ("", []),
    ],
)
def test_rejects_incomplete_options(command, monkeypatch, token, arguments):
    monkeypatch.setenv("RAINLEDGER_TOKEN", token)
    with pytest.raises(SystemExit, match="2"):
        command("run", *arguments)
