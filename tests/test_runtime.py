from pathlib import Path
from unittest.mock import Mock

import pytest

from staffmart import runtime
from staffmart.errors import SetupError
from staffmart.runtime import (
    SHARED_DIR_SETTING,
    pin,
    run_concurrently,
    new_scratch_path,
    get_shared_dir,
)


def mock_cluster_session(shared_dir: str | None) -> Mock:
    session = Mock()
    session.sparkContext.master = "yarn"
    session.sparkContext.getCheckpointDir.return_value = None
    session.conf.get.return_value = shared_dir
    return session


def test_checkpoints_and_scratch_paths_use_shared_dir(spark):
    shared_dir = spark.conf.get(SHARED_DIR_SETTING)
    checkpoints_before = set(Path(shared_dir).glob("*/rdd-*"))
    checkpointed_df = pin(spark.range(3))
    assert set(Path(shared_dir).glob("*/rdd-*")) - checkpoints_before
    assert checkpointed_df.count() == 3
    assert new_scratch_path(spark, "a").startswith(f"file:{shared_dir}/")
    assert new_scratch_path(spark, "a") != new_scratch_path(spark, "a")


def test_cluster_never_falls_back_to_local_dir():
    with pytest.raises(SetupError, match=SHARED_DIR_SETTING):
        get_shared_dir(mock_cluster_session(None))


def test_shared_dir_configured_after_startup_is_used():
    session = mock_cluster_session("hdfs:///shared")
    get_shared_dir(session)
    session.sparkContext.setCheckpointDir.assert_called_once_with("hdfs:///shared")


def test_concurrent_actions_all_finish_before_error_is_raised(spark):
    results = []
    with pytest.raises(ZeroDivisionError):
        run_concurrently(spark, lambda divisor: results.append(6 // divisor), [0, 2, 3])
    assert sorted(results) == [2, 3]


def test_materialize_reduces_file_count_only_for_small_tables(spark, monkeypatch):
    target_files = 2 * spark.sparkContext.defaultParallelism
    df = spark.range(0, 1000, 1, target_files + 5)
    materialized_df = runtime.materialize_as_table(df)
    assert (len(materialized_df.inputFiles()), materialized_df.count()) == (
        target_files,
        1000,
    )
    monkeypatch.setattr(runtime, "_INPUT_BYTES_PER_FILE", 1)
    assert len(runtime.materialize_as_table(df).inputFiles()) == target_files + 5
