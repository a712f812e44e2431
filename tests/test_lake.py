"""Tests that lake transactions commit atomically and earlier versions stay readable."""

from concurrent.futures import ThreadPoolExecutor
from datetime import date

import pytest

from rainledger.errors import (
    ConcurrentChangeError,
    MissingTableError,
    SchemaMismatchError,
    TableInUseError,
)
from rainledger.jobs.setup import (
    LakeNames,
    create_tables,
    describe_tables,
    import_tables,
    open_lake,
)
from rainledger.jobs.updates import delete_from, merge_into
from rainledger.schemas import JOB_STATE, INGESTION_TS_COL
from rainledger.sources.lake import Lake, get_partition_folders
from tests.builders import fact, facts, make_df
from tests.support import assert_rows_equal


def state(spark, watermark):
    return make_df(spark, JOB_STATE, [("job", watermark)])


def test_uncommitted_writes_are_visible_only_within_transaction(spark, lake):
    reader = Lake(spark, lake.root)
    with lake.change("two tables") as txn:
        txn.append("observations", facts(spark, fact()))
        txn.append("job_state", state(spark, 1))
        assert txn.read("observations").count() == 1
        assert (
            reader.read("observations").count() == reader.read("job_state").count() == 0
        )
    assert reader.read("observations").count() == reader.read("job_state").count() == 1


def test_failed_transaction_leaves_tables_unchanged(spark, lake):
    version_before = lake.latest()
    with pytest.raises(KeyboardInterrupt), lake.change("stopped") as txn:
        txn.append("observations", facts(spark, fact()))
        raise KeyboardInterrupt
    assert Lake(spark, lake.root).latest() == version_before


def test_earlier_versions_stay_readable(spark, lake):
    first_version = lake.latest().number + 1
    for watermark in range(5):
        with lake.change("overwrite") as txn:
            txn.overwrite("job_state", state(spark, watermark))
    reopened_lake = Lake(spark, lake.root)
    assert_rows_equal(
        reopened_lake.history().select("number"),
        [(version,) for version in range(1, first_version + 5)],
    )
    for watermark in range(5):
        assert_rows_equal(
            reopened_lake.read("job_state", first_version + watermark),
            [("job", watermark)],
        )


def test_rows_round_trip_for_any_partition_value(spark, tmp_path):
    rows = [
        fact(stamp=ts, attributes=(None, "")) for ts in (None, -1, 0, 2**63 - 1)
    ] + [(None,) * 6] * 2
    lake = Lake(spark, str(tmp_path / "a folder é"))
    import_tables(lake, observations=facts(spark, *rows))
    assert_rows_equal(lake.read("observations"), rows)
    assert_rows_equal(
        lake.list_files().select("partition"),
        [(None,), ("-1",), ("0",), (str(2**63 - 1),)],
    )


def test_second_concurrent_commit_to_same_table_is_rejected(spark, lake):
    with pytest.raises(ConcurrentChangeError), lake.change("slow") as slow_txn:
        slow_txn.overwrite("job_state", state(spark, 1))
        with Lake(spark, lake.root).change("quick") as quick_txn:
            quick_txn.overwrite("job_state", state(spark, 2))
    assert_rows_equal(lake.read("job_state"), [("job", 2)])


def test_concurrent_commits_to_different_tables_all_succeed(spark, empty_lake):
    names = [f"table_{i}" for i in range(16)]
    with ThreadPoolExecutor(8) as pool:
        list(
            pool.map(
                lambda name: Lake(spark, empty_lake.root).create(name, JOB_STATE), names
            )
        )
    assert sorted(empty_lake.latest().tables) == sorted(names)


def test_append_enforces_table_schema(spark, lake):
    df = facts(spark, fact())
    with lake.change("append") as txn:
        for mismatched_df in (
            df.drop("value"),
            df.selectExpr("*", "1 AS more"),
            df.withColumn("value", df.station),
        ):
            with pytest.raises(SchemaMismatchError):
                txn.append("observations", mismatched_df)
        txn.append("observations", df.select(*reversed(df.columns)))
    assert_rows_equal(lake.read("observations"), [fact()])


def test_merge_rewrites_only_affected_partitions(spark, empty_lake):
    monday = date(2010, 1, 4)
    tuesday = date(2010, 1, 5)
    schema = "day date, amount long"
    with empty_lake.change("seed") as txn:
        txn.store(
            "days",
            make_df(spark, schema, [(monday, 1), (tuesday, 2), (None, 3)]),
            partition_by="day",
        )
    untouched_folders = get_partition_folders(
        empty_lake.latest().table("days"), [monday]
    )
    with empty_lake.change("merge") as txn:
        previous_df = merge_into(
            txn,
            "days",
            make_df(spark, schema, [(tuesday, 5), (None, 6)]),
            lambda target_df, source_df: source_df,
        )
    assert_rows_equal(previous_df, [(tuesday, 2), (None, 3)])
    assert_rows_equal(empty_lake.read("days"), [(monday, 1), (tuesday, 5), (None, 6)])
    assert (
        get_partition_folders(empty_lake.latest().table("days"), [monday])
        == untouched_folders
        != []
    )


def test_delete_rewrites_only_folders_with_matching_rows(spark, lake):
    with lake.change("append and delete") as txn:
        untouched_folders = txn.append(
            "observations", facts(spark, fact("stays"), fact("goes", stamp=20))
        )
        txn.append(
            "observations", facts(spark, fact("goes"), fact("goes", 2), fact("moves"))
        )
        delete_from(
            txn,
            "observations",
            facts(spark, fact("goes")).select("station", INGESTION_TS_COL),
        )
    assert_rows_equal(
        lake.read("observations"),
        [fact("stays"), fact("goes", stamp=20), fact("moves")],
    )
    assert set(untouched_folders) < set(lake.latest().table("observations").folders)


def test_import_into_populated_table_is_rejected(spark, lake):
    import_tables(lake, observations=facts(spark, fact()))
    with pytest.raises(TableInUseError):
        import_tables(lake, observations=facts(spark, fact()))
    assert lake.read("observations").count() == 1


def test_table_names_are_validated(empty_lake):
    with pytest.raises(MissingTableError):
        empty_lake.read("observations")
    for name in ("", "_hidden", "../outside", "a=b"):
        with pytest.raises(ValueError):
            empty_lake.create(name, JOB_STATE)


def test_setup_uses_custom_names_and_preserves_existing_tables(spark, tmp_path):
    names = LakeNames(
        schema="north",
        observations="readings",
        station_stats="counts",
        job_state="marks",
    )
    lake = open_lake(spark, str(tmp_path), names)
    with lake.change("by hand") as txn:
        txn.store("marks", make_df(spark, "owner string", [("someone",)]))
    create_tables(lake, names)
    created_version = lake.latest()
    create_tables(lake, names)
    assert (lake.root, lake.latest()) == (f"{tmp_path}/north", created_version)
    assert set(created_version.tables) == {"readings", "counts", "marks"}
    assert_rows_equal(
        describe_tables(lake).filter("table_name = 'marks'"),
        [("marks", "owner", 1, "string", False, 1)],
    )
