from pathlib import Path
from unittest import mock

import pytest

from wickwork.sources.workspace import create_scratch_folder, get_shared_folder


def test_scratch_folders_are_unique_empty_and_under_shared_folder(spark):
    first, second = (
        Path(create_scratch_folder(spark, "test").removeprefix("file:"))
        for _ in range(2)
    )
    assert first != second
    assert first.parent == second.parent
    assert first.is_relative_to(get_shared_folder(spark).removeprefix("file:"))
    assert list(first.iterdir()) == []


def test_shared_folder_requires_checkpoint_dir_on_cluster():
    mock_spark = mock.Mock()
    mock_spark.sparkContext.master = "yarn"
    mock_spark.sparkContext.getCheckpointDir.return_value = None
    mock_spark.conf.get.return_value = None
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_shared_folder(mock_spark)

    mock_spark.conf.get.return_value = "hdfs:///shared"
    assert get_shared_folder(mock_spark) == "hdfs:///shared"
    mock_spark.sparkContext.setCheckpointDir.assert_called_once_with("hdfs:///shared")
