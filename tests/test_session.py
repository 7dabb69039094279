"""Tests for checkpoint directory selection, checkpointing and concurrent execution."""

from __future__ import annotations

from pathlib import Path
from unittest.mock import Mock

import pytest

from galewire.operators.sizing import checkpoint
from galewire.session import CHECKPOINT_SETTING, ensure_shared_folder, run_concurrently


def make_mock_session(master: str, conf: dict[str, str]) -> Mock:
    return Mock(
        conf=conf, sparkContext=Mock(master=master, getCheckpointDir=lambda: None)
    )


def test_cluster_uses_configured_checkpoint_dir():
    session = make_mock_session("yarn", {CHECKPOINT_SETTING: "hdfs:///shared"})
    assert ensure_shared_folder(session) == "hdfs:///shared"
    session.sparkContext.setCheckpointDir.assert_called_once_with("hdfs:///shared")


@pytest.mark.parametrize("master", ["yarn", "local-cluster[2,1,1024]"])
def test_cluster_requires_configured_checkpoint_dir(master):
    with pytest.raises(ValueError, match=CHECKPOINT_SETTING):
        ensure_shared_folder(make_mock_session(master, {}))


def test_local_mode_creates_checkpoint_dir():
    assert Path(ensure_shared_folder(make_mock_session("local[2]", {}))).is_dir()


def test_checkpoint_keeps_size_estimates_bounded_across_iterations(spark):
    df = spark.range(3)
    for _ in range(3):
        df = checkpoint(df.join(df, "id").join(df, "id"))
    assert df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes() < 2**64


def test_run_concurrently_preserves_result_order_and_propagates_errors(spark):
    assert run_concurrently(spark, spark.range(2).count, spark.range(1).count) == (2, 1)
    with pytest.raises(ZeroDivisionError):
        run_concurrently(spark, spark.range(2).count, lambda: 1 / 0)
