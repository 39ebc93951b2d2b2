"""Tests for scratch paths, cache lifecycle and concurrent actions."""

from types import SimpleNamespace

import pytest

from fareledger import workspace
from fareledger.concurrency import run_concurrently


def make_stub_session(master: str, conf: dict):
    context = SimpleNamespace(master=master, getCheckpointDir=lambda: None)
    return SimpleNamespace(conf=conf, sparkContext=context)


def test_scratch_paths_are_unique_and_under_checkpoint_dir():
    session = make_stub_session("yarn", {"spark.checkpoint.dir": "hdfs:///shared/"})
    first_path, second_path = (
        workspace.new_scratch_path(session, "job") for _ in range(2)
    )
    assert first_path.startswith("hdfs:///shared/fareledger/job-")
    assert first_path != second_path


@pytest.mark.parametrize("master", ["yarn", "local-cluster[2,1,1024]"])
def test_cluster_session_requires_checkpoint_dir(master):
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        workspace.get_shared_dir(make_stub_session(master, {}))


def test_local_session_does_not_require_checkpoint_dir():
    assert workspace.get_shared_dir(make_stub_session("local[8]", {}))


def test_cached_unpersists_on_exception(spark):
    df = spark.range(11)
    with pytest.raises(ZeroDivisionError), workspace.cached(df):
        assert df.storageLevel.useMemory
        raise ZeroDivisionError
    assert not df.storageLevel.useMemory


def test_cached_preserves_existing_cache(spark):
    with workspace.cached(spark.range(12)) as df:
        with workspace.cached(df):
            pass
        assert df.storageLevel.useMemory


def test_failed_action_does_not_cancel_concurrent_actions(spark):
    finished = []
    with pytest.raises(ZeroDivisionError):
        run_concurrently(
            spark, {"fails": lambda: 1 / 0, "works": lambda: finished.append(True)}
        )
    assert finished
