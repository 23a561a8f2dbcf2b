"""Tests for scratch paths and concurrent job execution."""

from types import SimpleNamespace

import pytest

from feedloom.session import run_concurrently, new_scratch_path
from tests.support import Stopped


def test_scratch_paths_are_unique_and_under_checkpoint_dir(spark):
    first_path, second_path = (new_scratch_path(spark, "step") for _ in range(2))
    assert first_path != second_path
    assert first_path.startswith(spark.conf.get("spark.checkpoint.dir"))


def test_scratch_path_requires_checkpoint_dir_on_cluster():
    spark_context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        new_scratch_path(SimpleNamespace(conf={}, sparkContext=spark_context), "step")


def test_failure_is_raised_after_other_concurrent_jobs_finish(spark):
    counts = []

    def fail():
        raise Stopped

    with pytest.raises(Stopped):
        run_concurrently(spark, fail, lambda: counts.append(spark.range(3).count()))
    assert counts == [3]
