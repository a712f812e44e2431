"""Rewrites preserve every row, and files referenced by a retained version are never listed for removal."""

from collections import Counter
from pathlib import Path

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, explode, input_file_name, lit, sequence

from rainledger.errors import MissingVersionError, VerificationError
from rainledger.functions.clock import now_ms
from rainledger.jobs import layout
from rainledger.jobs.drills import stopping_after_write
from rainledger.jobs.ingest import append_observations
from rainledger.jobs.layout import (
    compact_tables,
    compaction_report,
    partition_by_day,
    require_same_rows,
)
from rainledger.jobs.maintenance import (
    expire_versions,
    maintain_lake,
    plan_maintenance,
    unused_files,
)
from rainledger.jobs.nightly import run_nightly
from rainledger.jobs.setup import import_tables
from rainledger.operators.data_files import SMALL_FILE_BYTES
from rainledger.schemas import (
    LAKE_FILES,
    LAKE_OBJECTS,
    LAKE_SNAPSHOTS,
    INGESTION_TS_COL,
)
from rainledger.session import overridden
from rainledger.sources.lake import Change, Lake, get_partition_folders
from tests.builders import (
    DAY_MS,
    JANUARY_1_MS,
    MISSING,
    body,
    fact,
    facts,
    make_df,
    epoch_ms_to_datetime,
    pull,
    pulls,
    response,
    responses,
)
from tests.support import assert_rows_equal, to_normalized_rows

BATCH = [fact(), fact(), fact(None, MISSING, None, attributes=(None, "a"))]


@pytest.fixture
def fragmented(spark, lake):
    """A lake with two ingestion partitions of two files each, and one with a single file."""
    append_observations(lake, facts(spark, *BATCH))
    append_observations(lake, facts(spark, *BATCH, fact(stamp=20)))
    return lake


class DuplicateDroppingLake(Lake):
    """A lake that simulates data loss by dropping duplicate rows on write."""

    def write_folders(self, name, table, df):
        return super().write_folders(name, table, df.distinct())


def get_relative_paths(paths):
    return {"/".join(path.split("/")[-3:]) for path in paths}


def test_compaction_merges_files_and_preserves_rows(fragmented):
    before = fragmented.latest()
    compact_tables(fragmented)
    after = fragmented.latest()
    assert_rows_equal(
        compaction_report(fragmented, "observations", before.number),
        [(10, 4, 0, 1, 2, 1), (None, 2, 2, 0, 2, 1), (20, 1, 0, 1, 1, 1)],
    )
    assert_rows_equal(
        fragmented.read("observations"), fragmented.read("observations", before.number)
    )
    assert get_partition_folders(
        after.table("observations"), [20]
    ) == get_partition_folders(before.table("observations"), [20])
    compact_tables(fragmented)
    assert fragmented.latest() == after


def test_compaction_splits_large_partition_evenly_alongside_small_partitions(
    spark, fragmented
):
    replicated_df = facts(spark, fact(stamp=99)).withColumn(
        "copy", explode(sequence(lit(1), lit(200_000)))
    )
    with fragmented.change("fragment") as change:
        change.append(
            "observations",
            replicated_df.repartition(48, "copy").drop("copy"),
            rebalance=False,
        )
    version_before = fragmented.latest().number
    [(partition_bytes,)] = to_normalized_rows(
        fragmented.list_files().filter("partition = '99'").agg(F.sum("size_bytes"))
    )
    # As in production, the target file size is several times the input size of one scan task.
    with overridden(spark, "spark.sql.files.minPartitionNum", 48):
        compact_tables(fragmented, target_bytes=partition_bytes // 3 + 1)

    report_df = compaction_report(fragmented, "observations", version_before).select(
        INGESTION_TS_COL, "files_before", "files_after"
    )
    assert_rows_equal(report_df, [(99, 48, 3), (10, 2, 1), (None, 2, 1), (20, 1, 1)])
    large_partition_df = fragmented.read("observations").filter(
        col(INGESTION_TS_COL) == 99
    )
    rows_per_file = Counter(
        to_normalized_rows(large_partition_df.select(input_file_name()))
    ).values()
    assert sum(rows_per_file) == 200_000 and max(rows_per_file) < 1.5 * min(
        rows_per_file
    )


@pytest.mark.parametrize(
    ("write", "rows", "files"), [(Change.append, 8, 4), (Change.overwrite, 1, 1)]
)
def test_compaction_preserves_concurrent_writes(
    spark, fragmented, monkeypatch, write, rows, files
):
    def write_concurrently(source_df, rewritten_df):
        with Lake(spark, fragmented.root).change("meanwhile") as change:
            write(change, "observations", facts(spark, fact("new")))

    monkeypatch.setattr(layout, "require_same_rows", write_concurrently)
    compact_tables(fragmented)
    stored_df = fragmented.read("observations")
    assert (stored_df.count(), len(stored_df.inputFiles())) == (rows, files)


def test_large_files_are_not_rewritten(fragmented):
    before = fragmented.latest()
    compact_tables(fragmented, small_bytes=100)
    assert fragmented.latest() == before


def generate_facts_df(spark, num_rows, num_partitions):
    columns = [
        "'N:' || id % 500 AS station",
        "'RAIN' AS datatype",
        "id AS date",
        "array('', 'A') AS attributes",
    ]
    return spark.range(0, num_rows, 1, num_partitions).selectExpr(
        *columns, "xxhash64(id) % 999 AS value", f"10L AS {INGESTION_TS_COL}"
    )


def test_compaction_merges_small_files_and_skips_large_file_in_same_folder(spark, lake):
    source_df = generate_facts_df(spark, 100_000, 1).union(
        generate_facts_df(spark, 3, 3)
    )
    with lake.change("one large file and three small ones") as change:
        change.append("observations", source_df, rebalance=False)
    [(large_file_path,)] = to_normalized_rows(
        lake.list_files().filter("size_bytes > 10000").select("path")
    )
    compact_tables(lake, small_bytes=10_000)
    stored_df = lake.read("observations")
    assert len(stored_df.inputFiles()) == 2 and get_relative_paths(
        [large_file_path]
    ) < get_relative_paths(stored_df.inputFiles())
    require_same_rows(source_df, stored_df)

    maintain_lake(lake, now_ms=now_ms() + 8 * DAY_MS)
    require_same_rows(source_df, lake.read("observations"))


def test_large_file_in_partially_compacted_folder_is_not_removable(spark, lake):
    with lake.change("mixed") as change:
        change.append(
            "observations",
            generate_facts_df(spark, 100_000, 1).union(generate_facts_df(spark, 2, 2)),
            rebalance=False,
        )
    small_file_rows = to_normalized_rows(
        lake.list_files().filter("size_bytes < 10000").select("path")
    )
    compact_tables(lake, small_bytes=10_000)
    expire_versions(lake, now_ms() + 8 * DAY_MS)
    unused_file_rows = to_normalized_rows(
        unused_files(lake, now_ms() + 8 * DAY_MS)
        .filter("path LIKE '%.parquet'")
        .select("path")
    )
    assert get_relative_paths(
        path for (path,) in unused_file_rows
    ) == get_relative_paths(path for (path,) in small_file_rows)


def test_large_append_needs_no_compaction(spark, lake):
    # All sizes are scaled down to 1/512 of their production values.
    lake.target_file_bytes //= 512
    append_observations(lake, generate_facts_df(spark, 1_000_000, 64))
    version_after_append = lake.latest()
    compact_tables(lake, small_bytes=SMALL_FILE_BYTES // 512)
    assert lake.latest() == version_after_append and lake.list_files().count() > 2


def test_each_compaction_step_is_committed_separately(fragmented):
    with stopping_after_write(fragmented, "observations", writes=2) as failing_lake:
        compact_tables(failing_lake, files_per_step=1)
    assert (
        fragmented.list_files().count(),
        fragmented.read("observations").count(),
    ) == (4, 7)


def test_interrupted_or_lossy_rewrite_is_not_committed(spark, fragmented):
    before = fragmented.latest()
    with stopping_after_write(fragmented, "observations") as failing_lake:
        compact_tables(failing_lake)
    lossy_lake = DuplicateDroppingLake(spark, fragmented.root)
    with pytest.raises(VerificationError):
        compact_tables(lossy_lake)
    with pytest.raises(VerificationError):
        partition_by_day(lossy_lake, lossy_lake.read("observations"))
    assert fragmented.latest() == before
    assert fragmented.read("observations").count() == 7


@pytest.mark.parametrize(
    ("source", "copy"),
    [
        ([fact(), fact(), fact(value=2)], [fact(), fact(value=2), fact(value=2)]),
        ([fact(attributes=(None, "a"))], [fact(attributes=("a", None))]),
        ([fact(attributes=(None,))], [fact(attributes=("null",))]),
        ([fact(attributes=())], [fact(attributes=None)]),
        ([fact(value=7, stamp=None)], [fact(value=None, stamp=7)]),
    ],
)
def test_verification_detects_subtle_differences(spark, source, copy):
    require_same_rows(facts(spark, *source), facts(spark, *reversed(source)))
    with pytest.raises(VerificationError):
        require_same_rows(facts(spark, *source), facts(spark, *copy))


def test_maintenance_lists_replaced_and_orphan_files_as_removable_after_a_week(
    spark, fragmented
):
    old_version = fragmented.latest().number
    with stopping_after_write(fragmented, "observations") as failing_lake:
        append_observations(failing_lake, facts(spark, fact(stamp=30)))

    maintain_lake(fragmented, now_ms=now_ms() + 6 * DAY_MS)
    assert fragmented.read("removable_files").isEmpty()
    assert fragmented.read("observations", old_version).count() == 7

    stored_paths = get_relative_paths(
        map(str, Path(fragmented.root).glob("observations/**/*.parquet"))
    )
    maintain_lake(fragmented, now_ms=now_ms() + 8 * DAY_MS)
    removable_df = fragmented.read("removable_files").filter(
        "table_name = 'observations' AND path LIKE '%.parquet'"
    )
    removable_paths = get_relative_paths(
        path for (path,) in to_normalized_rows(removable_df.select("path"))
    )
    assert removable_paths == stored_paths - get_relative_paths(
        fragmented.read("observations").inputFiles()
    )
    assert len(removable_paths) == 5
    assert (
        get_relative_paths(
            map(str, Path(fragmented.root).glob("observations/**/*.parquet"))
        )
        == stored_paths
    )
    with pytest.raises(MissingVersionError):
        fragmented.read("observations", old_version)


def test_lake_remains_usable_after_deleting_all_removable_files(spark, fragmented):
    root = Path(fragmented.root)
    orphan_paths = [
        root / table / "load=dead/_temporary/0/part-0.parquet"
        for table in ("observations", "never_published")
    ]
    for file in orphan_paths:
        file.parent.mkdir(parents=True)
        file.write_bytes(b"PAR1")
    stale_lake = Lake(spark, fragmented.root)
    stale_lake.latest()
    source_dfs = pulls(spark, pull(1, stamp=30)), responses(
        spark, response(1, 1, body(1, 5))
    )
    run_nightly(fragmented, *source_dfs, now_ms=now_ms() + 30 * DAY_MS)

    removable_paths = {
        Path(path)
        for (path,) in to_normalized_rows(
            fragmented.read("removable_files").select("path")
        )
    }
    assert {*orphan_paths, root / "_versions/0000000001.json"} < removable_paths
    for file in removable_paths:
        file.unlink()
    assert (
        stale_lake.latest()
        == Lake(spark, fragmented.root).latest()
        == fragmented.latest()
    )
    append_observations(stale_lake, facts(spark, fact()))
    for (version_number,) in to_normalized_rows(stale_lake.history().select("number")):
        row_counts = {
            name: stale_lake.read(name, version_number).count()
            for name in stale_lake.version(version_number).tables
        }
        assert (
            row_counts["observations"]
            == (9 if version_number == stale_lake.latest().number else 8)
            and row_counts["station_stats"] == 1
        )


def test_nested_lake_files_are_not_removable(spark, lake):
    import_tables(Lake(spark, f"{lake.root}/nested"), observations=facts(spark, fact()))
    Path(lake.root, "README").write_text("not written by any job")
    maintain_lake(lake, now_ms=now_ms() + 8 * DAY_MS)
    assert lake.read("removable_files").isEmpty()


@pytest.mark.parametrize(
    ("days", "kept", "removed"),
    [(7, [(2,)], [("s3a://old",)]), (9.5, [(1,), (2,)], [])],
)
def test_maintenance_plan_writes_compaction_retention_and_removal_lists(
    spark, tmp_path, days, kept, removed
):
    def days_ago(num_days):
        return epoch_ms_to_datetime(JANUARY_1_MS - num_days * DAY_MS)

    snapshots_df = make_df(
        spark,
        LAKE_SNAPSHOTS,
        [
            (1, "t", None, 1, days_ago(9), "append"),
            (2, "t", 1, 2, days_ago(8), "replace"),
        ],
    )
    small_file_rows = [
        (f"s3://{name}", "t", None, 5, 1, 2, None) for name in ("a", "b", "b")
    ]
    files_df = make_df(
        spark, LAKE_FILES, [("s3://old", "t", None, 5, 1, 1, 2), *small_file_rows]
    )
    objects_df = make_df(
        spark,
        LAKE_OBJECTS,
        [(f"s3a://{name}", "t", 5, days_ago(10)) for name in ("old", "a", "b")],
    )
    summary_df = plan_maintenance(
        snapshots_df, files_df, objects_df, str(tmp_path), JANUARY_1_MS, days
    )
    assert_rows_equal(
        summary_df, [("t", 2, 2 - len(kept), len(kept), len(removed), 5 * len(removed))]
    )
    assert_rows_equal(
        spark.read.parquet(f"{tmp_path}/files_to_compact").select("file_path"),
        [("s3://a",), ("s3://b",)],
    )
    assert_rows_equal(
        spark.read.parquet(f"{tmp_path}/kept_snapshots").select("snapshot_id"), kept
    )
    assert_rows_equal(
        spark.read.parquet(f"{tmp_path}/objects_to_remove").select("path"), removed
    )
