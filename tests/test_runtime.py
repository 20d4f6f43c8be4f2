"""Tests for the shared checkpoint directory and temporary Spark config defaults."""

from unittest.mock import Mock

import pytest

from callcast.runtime import default_settings, get_shared_folder


def make_mock_session(master: str, checkpoint_dir: str | None) -> Mock:
    spark = Mock()
    spark.sparkContext.master = master
    spark.sparkContext.getCheckpointDir.return_value = None
    spark.conf.get.return_value = checkpoint_dir
    return spark


def test_uses_configured_checkpoint_dir():
    spark = make_mock_session("yarn", "hdfs:///shared/checkpoints")
    get_shared_folder(spark)
    spark.sparkContext.setCheckpointDir.assert_called_once_with(
        "hdfs:///shared/checkpoints"
    )


@pytest.mark.parametrize("master", ["yarn", "local-cluster[2,1,1024]"])
def test_cluster_requires_configured_checkpoint_dir(master):
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_shared_folder(make_mock_session(master, None))


def test_local_session_gets_default_checkpoint_dir():
    spark = make_mock_session("local[4]", None)
    get_shared_folder(spark)
    spark.sparkContext.setCheckpointDir.assert_called_once()


def test_default_settings_respect_session_config_and_reset_on_exit(spark):
    configured_key = "spark.sql.shuffle.partitions"
    unset_key = "spark.sql.files.maxRecordsPerFile"
    with default_settings(spark, {configured_key: "3", unset_key: "5"}):
        assert (spark.conf.get(configured_key), spark.conf.get(unset_key)) == ("8", "5")
    assert (spark.conf.get(configured_key), spark.conf.get(unset_key)) == ("8", "0")
