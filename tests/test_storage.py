"""Tests for scratch directories, checkpoints and size-based broadcast hints."""

from types import SimpleNamespace

import pytest

from tests.support import collect_sorted_rows
from viewtide.session import run_concurrently
from viewtide.sources import storage


def make_stub_session(master):
    context = SimpleNamespace(master=master, folders=[], getCheckpointDir=lambda: None)
    context.setCheckpointDir = context.folders.append
    return SimpleNamespace(sparkContext=context, conf={})


def test_uses_configured_checkpoint_dir():
    session = make_stub_session("yarn")
    session.conf["spark.checkpoint.dir"] = "hdfs:///shared"
    assert (
        [storage.get_shared_dir(session)]
        == session.sparkContext.folders
        == ["hdfs:///shared"]
    )


@pytest.mark.parametrize(
    "master", ["yarn", "spark://host:7077", "local-cluster[2,1,1024]"]
)
def test_cluster_requires_checkpoint_dir(master):
    with pytest.raises(ValueError, match="spark.checkpoint.dir"):
        storage.get_shared_dir(make_stub_session(master))


def test_local_session_defaults_to_temp_dir():
    session = make_stub_session("local[2]")
    assert [storage.get_shared_dir(session)] == session.sparkContext.folders


def test_scratch_dirs_are_unique_and_under_shared_dir(spark):
    first_dir = storage.create_scratch_dir(spark)
    second_dir = storage.create_scratch_dir(spark)
    assert first_dir != second_dir
    assert first_dir.startswith(storage.get_shared_dir(spark))


@pytest.mark.parametrize("keep", [storage.checkpointed, storage.written])
def test_materialized_dataframe_is_not_recomputed(spark, keep):
    df = keep(
        spark.range(3).selectExpr("reflect('java.util.UUID', 'randomUUID') AS token")
    )
    assert collect_sorted_rows(df) == collect_sorted_rows(df.repartition(2))


@pytest.mark.parametrize(("length", "is_broadcast"), [(10, True), (10_000, False)])
def test_broadcast_depends_on_measured_bytes(spark, capsys, length, is_broadcast):
    lookup_df = spark.range(3).selectExpr("id", f"repeat('x', {length}) AS text")
    storage.broadcast_if_small(lookup_df, limit_bytes=1000).explain("extended")
    assert ("strategy=broadcast" in capsys.readouterr().out) == is_broadcast


def test_job_failure_is_raised_after_other_jobs_finish(spark):
    finished = []
    with pytest.raises(ZeroDivisionError):
        run_concurrently(spark, [lambda: 1 / 0, lambda: finished.append(True)])
    assert finished
