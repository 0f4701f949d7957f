"""Tests for the shared directory and SparkSession helpers."""

from pathlib import Path
from types import SimpleNamespace

import pytest

from claimloom import session
from tests.support import Stopped, stop


def test_checkpoints_are_written_to_configured_directory(spark):
    checkpoint_dir = Path(spark.conf.get("spark.checkpoint.dir"))
    existing_checkpoints = set(checkpoint_dir.glob("*/rdd-*"))
    checkpointed_df = session.checkpoint(spark.range(3))
    assert set(checkpoint_dir.glob("*/rdd-*")) - existing_checkpoints
    assert checkpointed_df.count() == 3
    assert Path(session.new_scratch_path(spark, "trial")).parent == checkpoint_dir


@pytest.mark.parametrize("master", ["yarn", "spark://master.example:7077"])
def test_cluster_requires_checkpoint_directory(master):
    context = SimpleNamespace(master=master, getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        session.shared_folder(SimpleNamespace(conf={}, sparkContext=context))


def test_config_is_restored_after_failure(spark):
    overrides = {"spark.sql.shuffle.partitions": "3", "claimloom.trial": "on"}
    original_conf = {key: spark.conf.get(key, None) for key in overrides}
    with pytest.raises(Stopped), session.overridden(spark, overrides):
        stop()
    assert {key: spark.conf.get(key, None) for key in overrides} == original_conf


def test_concurrent_actions_preserve_result_order_and_propagate_errors(spark):
    assert session.concurrently(spark, [spark.range(n).count for n in (3, 1, 2)]) == [
        3,
        1,
        2,
    ]
    with pytest.raises(Stopped):
        session.concurrently(spark, [spark.range(1).count, stop])


def test_scratch_scope_deletes_only_tables_created_in_scope(spark):
    def write_scratch_table():
        df = session.materialise(spark.range(1), "rows")
        return Path(df.inputFiles()[0].removeprefix("file:"))

    unscoped_path = write_scratch_table()
    with session.scratch_scope(spark):
        scoped_paths = [
            write_scratch_table(),
            *session.concurrently(spark, [write_scratch_table]),
        ]
        assert all(path.exists() for path in scoped_paths)
    assert unscoped_path.exists() and not any(path.exists() for path in scoped_paths)
