"""Tests for the runtime safeguards that keep jobs within cluster limits."""

from types import SimpleNamespace

import numpy as np
import pytest

from tablewright import runtime
from tablewright.operators import batches
from tablewright.sources.outputs import OutputFolder


def session_without_checkpoint_folder(master, conf):
    context = SimpleNamespace(master=master, folder=None)
    context.getCheckpointDir = lambda: context.folder
    context.setCheckpointDir = lambda path: setattr(context, "folder", path)
    return SimpleNamespace(sparkContext=context, conf=conf)


def test_cluster_requires_configured_shared_dir():
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        runtime.get_shared_dir(session_without_checkpoint_folder("yarn", {}))


def test_temp_path_uses_configured_shared_dir():
    session = session_without_checkpoint_folder(
        "yarn", {"spark.checkpoint.dir": "hdfs:///shared"}
    )
    assert runtime.new_temp_path(session, "output").startswith("hdfs:///shared/output-")


@pytest.mark.usefixtures("many_partitions")
@pytest.mark.parametrize(("text_length", "broadcast"), [(1, True), (10_000, False)])
def test_broadcasts_only_when_measured_size_is_within_limit(
    spark, capsys, text_length, broadcast
):
    lookup_df = spark.range(10).selectExpr("id", f"repeat('x', {text_length}) AS text")
    spark.range(100).join(
        runtime.broadcast_if_small(lookup_df, limit_bytes=5_000), "id"
    ).explain()
    assert ("BroadcastHashJoin" in capsys.readouterr().out) == broadcast


def test_exploded_table_is_not_broadcast_when_joined_to_large_lookup(spark, capsys):
    exploded_df = spark.range(10).selectExpr("explode(sequence(0L, 9999L)) AS id")
    exploded_df.join(
        runtime.broadcast_if_small(spark.range(500), limit_bytes=100), "id"
    ).explain()
    assert "Broadcast" not in capsys.readouterr().out


def test_cached_dataframe_is_unpersisted_on_error(spark):
    df = spark.range(7)
    with pytest.raises(KeyError), runtime.cached(df):
        assert df.storageLevel.useMemory
        raise KeyError
    assert not df.storageLevel.useMemory


def test_overwrites_only_previous_job_outputs(spark, tmp_path):
    (tmp_path / "notes.csv").write_text("someone's own file")
    for size in (3, 2):
        assert (
            OutputFolder(spark, tmp_path).table("numbers", spark.range(size)).count()
            == size
        )
    with pytest.raises(FileExistsError, match="notes.csv"):
        OutputFolder(spark, tmp_path).csv("notes", spark.range(1))
    assert (tmp_path / "notes.csv").read_text() == "someone's own file"


def test_collect_bounded_raises_instead_of_truncating(spark):
    assert len(runtime.collect_bounded(spark.range(3), 3, "rows")) == 3
    with pytest.raises(ValueError, match="at most 3 rows"):
        runtime.collect_bounded(spark.range(4), 3, "rows")


def test_parallel_actions_preserve_order_and_propagate_errors(spark):
    assert runtime.parallel_map(lambda size: spark.range(size).count(), [3, 1, 2]) == [
        3,
        1,
        2,
    ]
    with pytest.raises(ZeroDivisionError):
        runtime.run_in_parallel(lambda: 1, lambda: 1 / 0)


def test_partial_results_are_merged_by_tree_reduction(spark, monkeypatch):
    monkeypatch.setattr(batches, "MERGE_FAN_IN", 3)
    df = spark.range(1_000, numPartitions=12)
    assert batches.fold_batches(df, ["id"], np.sum, np.add) == sum(range(1_000))
    assert batches.fold_batches(df.filter("id < 0"), ["id"], np.sum, np.add) is None
