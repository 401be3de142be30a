"""Intermediate data is written to the shared folder, and session settings are restored."""

from pathlib import Path
from unittest.mock import patch

import pytest
from pyspark import SparkContext

from tickloom import scratch
from tickloom.session import settings


def test_materialize_writes_to_configured_folder(spark):
    files = scratch.materialize(spark.range(10)).inputFiles()
    assert files
    assert all(spark.conf.get(scratch.SHARED_FOLDER_SETTING) in file for file in files)


def test_staging_cleans_up_only_its_own_folder_on_error(spark):
    materialized_df = scratch.materialize(spark.range(3))
    shared_folder = Path(scratch.get_shared_folder(spark))
    before = set(shared_folder.iterdir())
    with pytest.raises(RuntimeError), scratch.staged(
        spark, spark.range(5)
    ) as staged_df:
        assert staged_df.count() == 5
        raise RuntimeError
    assert set(shared_folder.iterdir()) == before
    assert materialized_df.count() == 3


def test_shared_folder_must_be_configured_on_a_cluster(spark):
    with (
        patch.object(spark.conf, "get", return_value=None),
        patch.object(SparkContext, "getCheckpointDir", return_value=None),
        patch.object(spark.sparkContext, "master", "yarn"),
        pytest.raises(ValueError, match="spark.checkpoint.dir"),
    ):
        scratch.get_shared_folder(spark)


def test_temporary_settings_are_restored_on_error(spark):
    overrides = {"spark.sql.shuffle.partitions": "3", "spark.tickloom.unused": "1"}
    with pytest.raises(RuntimeError), settings(spark, overrides):
        assert spark.conf.get("spark.sql.shuffle.partitions") == "3"
        raise RuntimeError
    assert [spark.conf.get(key, None) for key in overrides] == ["8", None]
