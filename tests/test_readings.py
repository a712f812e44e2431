"""Deduplicated tables keep the correct version of each reading."""

from rainledger.jobs.readings import publish_current_rows, seed_readings, upsert_records
from rainledger.schemas import INGESTION_TS_COL
from tests.builders import DAY_MS, JANUARY_1_MS, fact, facts, landed, raw_records
from tests.support import assert_rows_equal


def test_deduplication_preserves_arrays_and_quarantines_null_key_rows(
    spark, empty_lake
):
    current_row = fact(value=1, stamp=20, attributes=("b", None))
    null_key_rows = [fact(None), fact(date=None), fact(date=None)]
    superseded_rows = [
        fact(value=9, stamp=10),
        fact(value=9, stamp=None),
        fact(value=None, stamp=20),
    ]
    tied_row = fact(value=1, stamp=20, attributes=("a", "z"))
    publish_current_rows(
        empty_lake,
        facts(spark, *superseded_rows, current_row, tied_row, *null_key_rows),
    )
    assert_rows_equal(empty_lake.read("current_observations"), [(*current_row, 5, 10)])
    assert_rows_equal(empty_lake.read("keyless_observations"), null_key_rows)


def test_upsert_updates_only_matching_readings_and_is_idempotent(spark, empty_lake):
    existing_df = facts(
        spark,
        fact("changed", 1),
        fact("other", 2),
        fact("far", 3, date=JANUARY_1_MS + 30 * DAY_MS),
    )
    seed_readings(empty_lake, existing_df)
    duplicate_key_rows = [landed(9, "4", 20, "changed"), landed(1, "5", 30, "changed")]
    records_df = raw_records(
        spark, *duplicate_key_rows, landed(2, "6", 30, "new"), landed(3, "T", 40)
    )
    expected_rows = [
        ("changed", 5, 30),
        ("new", 6, 30),
        ("other", 2, 10),
        ("far", 3, 10),
    ]
    for expected_actions in (
        [("changed", "update"), ("new", "insert")],
        [("changed", "same"), ("new", "same")],
    ):
        assert_rows_equal(
            upsert_records(empty_lake, records_df).select("station", "action"),
            expected_actions,
        )
        assert_rows_equal(
            empty_lake.read("readings").select("station", "value", INGESTION_TS_COL),
            expected_rows,
        )
