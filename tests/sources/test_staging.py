from unittest.mock import Mock

import pytest

from caselake.sources.staging import materialize, get_checkpoint_dir, short_lived
from tests.support import rows


def session(master, checkpoint_dir):
    spark = Mock()
    spark.conf.get.return_value = checkpoint_dir
    spark.sparkContext.getCheckpointDir.return_value = None
    spark.sparkContext.master = master
    return spark


def test_uses_configured_checkpoint_dir():
    spark = session("yarn", "hdfs:///shared/checkpoints/")
    assert get_checkpoint_dir(spark) == "hdfs:///shared/checkpoints"
    spark.sparkContext.setCheckpointDir.assert_not_called()


@pytest.mark.parametrize("master", ["yarn", "local-cluster[2,1,1024]"])
def test_cluster_requires_configured_checkpoint_dir(master):
    with pytest.raises(ValueError, match="spark.checkpoint.dir"):
        get_checkpoint_dir(session(master, None))


def test_materialized_dataframe_reads_from_checkpoint_dir(spark):
    materialized_df = materialize(spark.range(3))
    assert rows(materialized_df) == [(0,), (1,), (2,)]
    assert all(
        get_checkpoint_dir(spark).removeprefix("file:") in path
        for path in materialized_df.inputFiles()
    )


def test_temporary_files_are_deleted_on_context_exit(spark):
    with short_lived(spark) as materialize_temp:
        files = materialize_temp(spark.range(3)).inputFiles()
    with pytest.raises(Exception, match="PATH_NOT_FOUND"):
        spark.read.parquet(*files)
