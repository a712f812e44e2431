"""The final physical plans that Spark executes scale to large tables."""

import re
from contextlib import ExitStack

import pytest
from pyspark.sql.functions import count

from rainledger.jobs.counts import merge_station_stats
from rainledger.jobs.ingest import append_observations
from rainledger.jobs.maintenance import maintain_lake
from rainledger.jobs.nightly import run_nightly
from rainledger.operators import (
    audit,
    availability,
    marks,
    outages,
    rain,
    source_health,
    station_stats,
    versions,
)
from rainledger.operators.hot_keys import with_group_aggregates
from rainledger.operators.normalize import to_valid_observations
from rainledger.plans.context import REPORT_PERIOD
from rainledger.session import materialize, overridden
from rainledger.sources.pages import (
    first_successes,
    explode_page_records,
    summarize_pages,
    parse_pages,
)
from rainledger.sources.storage import Folder
from rainledger.sources.tables import read_table
from tests.builders import body, fact, facts, pull, pulls, response, responses
from tests.support import data_dir


@pytest.fixture
def final_plan(spark, capsys):
    """A function that runs a query and returns its final AQE plan as text. Auto-broadcast joins are off by default."""

    def execute_and_explain(df, broadcast_bytes=-1):
        conf_overrides = {
            "spark.sql.autoBroadcastJoinThreshold": broadcast_bytes,
            "spark.sql.maxMetadataStringLength": 1000,
            "spark.sql.adaptive.advisoryPartitionSizeInBytes": "16k",
            "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "64k",
            "spark.sql.shuffle.partitions": 16,
        }
        with ExitStack() as stack:
            for key, value in conf_overrides.items():
                stack.enter_context(overridden(spark, key, value))
            df.toArrow()
            df.explain()
        return capsys.readouterr().out.rpartition("== Initial Plan ==")[0]

    return execute_and_explain


def sample(spark, table_name):
    return read_table(spark, data_dir("sf0.001"), table_name)


@pytest.mark.parametrize("broadcast_bytes", [-1, 10**7])
def test_merge_scans_once_with_partition_and_column_pruning(
    spark, lake, final_plan, broadcast_bytes
):
    append_observations(lake, facts(spark, fact(stamp=10), fact(stamp=20)))
    deltas_df = station_stats.deltas(
        marks.IncrementalRange(10, 20).rows(lake.read("observations"))
    )
    plan = final_plan(
        station_stats.upsert(sample(spark, "station_stats"), deltas_df), broadcast_bytes
    )
    [scan] = re.findall(r"FileScan .*/observations/.*", plan)
    assert re.search(r"PartitionFilters: \[.*ingestion_timestamp_ms#\d+L > 10", scan)
    assert scan.endswith("ReadSchema: struct<station:string,value:bigint>")


def test_latest_rows_use_partition_pruning_and_predicate_pushdown(spark, lake, capsys):
    append_observations(lake, facts(spark, fact(stamp=10), *[fact(stamp=20)] * 20))
    audit.get_latest_rows(lake.read("observations")).explain("formatted")
    assert re.search(r"PartitionFilters: \[[^\]]*>= 20", capsys.readouterr().out)
    audit.get_latest_rows(sample(spark, "observations")).explain("formatted")
    assert re.search(
        r"PushedFilters: \[.*GreaterThanOrEqual\(ingestion_timestamp_ms",
        capsys.readouterr().out,
    )


def test_latest_values_use_hash_aggregate_without_sort(spark, final_plan):
    plan = final_plan(versions.get_latest_values(sample(spark, "observations")))
    assert "HashAggregate" in plan and "Sort" not in plan


def test_nightly_run_lists_only_new_partitions(spark, lake, monkeypatch):
    append_observations(lake, facts(spark, fact(stamp=10), fact(stamp=None)))
    merge_station_stats(lake)
    maintain_lake(lake)
    listed_paths = []
    original_open = lake._open
    original_walk = Folder.walk
    monkeypatch.setattr(
        lake,
        "_open",
        lambda reader, paths: listed_paths.extend(paths)
        or original_open(reader, paths),
    )
    monkeypatch.setattr(
        Folder,
        "walk",
        lambda *args: listed_paths.extend(args[2:]) or original_walk(*args),
    )
    run_nightly(
        lake,
        pulls(spark, pull(1, stamp=20)),
        responses(spark, response(1, 1, body(1, 5))),
    )
    assert set(re.findall(r"ingestion_timestamp_ms=(\w+)", " ".join(listed_paths))) == {
        "20"
    }


def test_bodies_are_scanned_in_small_batches_in_any_session(spark):
    new_session = spark.newSession()
    summarize_pages(
        new_session.read.parquet(f"{data_dir('sf0.001')}/api_responses.parquet")
    )
    assert new_session.conf.get("spark.sql.parquet.columnarReaderBatchSize") == "256"


def test_bodies_are_shuffled_and_sorted_once(spark, final_plan):
    plan = final_plan(first_successes(sample(spark, "api_responses")))
    assert (plan.count("Exchange"), plan.count(" Sort [")) == (1, 1)


@pytest.mark.parametrize(
    "operator",
    [
        audit.arrival_delays,
        availability.share_rollup,
        outages.interpolate_levels,
        outages.streaks,
        rain.storms,
        rain.wettest_hours,
        versions.revisions,
        pytest.param(
            lambda df: availability.day_coverage(df, REPORT_PERIOD), id="day_coverage"
        ),
        pytest.param(
            lambda df: station_stats.drift(
                df, sample(df.sparkSession, "station_stats")
            ),
            id="drift",
        ),
    ],
)
def test_observations_are_scanned_once_without_cross_joins(spark, final_plan, operator):
    plan = final_plan(operator(sample(spark, "observations")))
    [scan] = re.findall(r"FileScan .*observations\.parquet.*", plan)
    assert "attributes" not in scan
    assert not re.search("CartesianProduct|NestedLoopJoin|Python", plan)


def test_retry_report_does_not_read_bodies(spark, final_plan):
    assert "body" not in final_plan(
        source_health.build_retry_report(sample(spark, "api_responses"))
    )


def test_pages_are_summarized_before_shuffle(spark, final_plan):
    after_shuffle, _, before_shuffle = final_plan(
        summarize_pages(sample(spark, "api_responses"))
    ).partition("Exchange")
    assert "from_json" in before_shuffle and "body" not in after_shuffle


def test_filters_do_not_duplicate_parsing(spark, final_plan):
    records_df = explode_page_records(
        parse_pages(first_successes(sample(spark, "api_responses")))
    )
    plan = final_plan(to_valid_observations(records_df, 1).filter(versions.has_key()))
    assert (
        plan.count("from_json("),
        plan.count("substring_index("),
        plan.count("regexp_replace("),
    ) == (1, 1, 3)


def test_skewed_key_is_split_across_tasks(spark, final_plan):
    skewed_df = spark.range(0, 90_000, 1, 8).selectExpr(
        "if(id % 3 = 0, -1, id) AS key", "xxhash64(id) AS payload"
    )
    totals_df = with_group_aggregates(
        materialize(skewed_df, "skewed"), ["key"], count("*").alias("size")
    )
    assert "skew=true" in final_plan(totals_df)


def test_top_n_limit_is_applied_before_shuffle(spark, final_plan):
    plan = final_plan(
        availability.rank_stations_by_missing_share(sample(spark, "observations"))
    )
    assert re.search("WindowGroupLimit .*Partial", plan)
