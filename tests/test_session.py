"""Intermediate results are written to the checkpoint directory shared by all executors."""

from pathlib import Path
from types import SimpleNamespace

import pytest

from rainledger.session import (
    cached,
    checkpoint,
    materialize,
    scratch_folder,
    get_shared_folder,
)


def test_intermediate_results_are_written_to_checkpoint_dir(spark):
    checkpoint_dir = Path(spark.conf.get("spark.checkpoint.dir"))
    assert all(
        str(checkpoint_dir) in path
        for path in materialize(spark.range(3), "numbers").inputFiles()
    )
    existing_checkpoints = set(checkpoint_dir.glob("*/rdd-*"))
    checkpointed_df = checkpoint(spark.range(3))
    assert (
        set(checkpoint_dir.glob("*/rdd-*")) - existing_checkpoints
        and checkpointed_df.count() == 3
    )


@pytest.mark.parametrize(
    "master", ["yarn", "spark://head:7077", "local-cluster[2,1,1024]"]
)
def test_cluster_requires_checkpoint_dir(master):
    session = SimpleNamespace(
        conf={},
        sparkContext=SimpleNamespace(master=master, getCheckpointDir=lambda: None),
    )
    with pytest.raises(ValueError, match="spark.checkpoint.dir"):
        get_shared_folder(session)


def test_scratch_folder_cleanup_preserves_other_data(spark):
    unrelated_df = materialize(spark.range(3), "neighbour")
    with scratch_folder(spark, "work") as folder:
        spark.range(3).write.parquet(f"{folder}/numbers")
    assert not Path(folder).exists()
    assert unrelated_df.count() == 3


def test_cached_unpersists_on_context_exit(spark):
    with cached(spark.range(12345)) as df:
        assert df.is_cached
    assert not df.is_cached
