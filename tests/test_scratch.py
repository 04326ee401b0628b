"""Tests for resolving the scratch directory used for intermediate results."""

from types import SimpleNamespace
from unittest.mock import Mock

import pytest

from gantrywatch.scratch import SCRATCH_DIR_SETTING, new_scratch_path, get_scratch_dir


def session(master: str, conf: dict[str, str]) -> SimpleNamespace:
    """Return a mock SparkSession with the given master URL and configuration."""
    return SimpleNamespace(
        conf=conf, sparkContext=Mock(master=master, getCheckpointDir=lambda: None)
    )


def test_uses_configured_scratch_dir():
    spark = session("yarn", {SCRATCH_DIR_SETTING: "hdfs:///shared/"})
    first_path = new_scratch_path(spark, "export")
    second_path = new_scratch_path(spark, "export")
    assert first_path.startswith("hdfs:///shared/export-") and first_path != second_path


@pytest.mark.parametrize("master", ["yarn", "local-cluster[2,1,1024]"])
def test_cluster_does_not_fall_back_to_local_dir(master):
    with pytest.raises(RuntimeError, match=SCRATCH_DIR_SETTING):
        get_scratch_dir(session(master, {}))
