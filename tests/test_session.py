from pathlib import Path
from unittest.mock import Mock

import pytest

from candlemill.session import materialize, run_concurrently, get_shared_dir
from tests.support import values


def make_session(master, checkpoint_dir):
    spark = Mock()
    spark.conf.get.return_value = checkpoint_dir
    spark.sparkContext.master = master
    spark.sparkContext.getCheckpointDir.return_value = None
    return spark


def test_shared_dir_uses_configured_checkpoint_dir():
    spark = make_session("yarn", "hdfs:///shared/")
    assert get_shared_dir(spark) == "hdfs:///shared"
    spark.sparkContext.setCheckpointDir.assert_called_once_with("hdfs:///shared/")


@pytest.mark.parametrize("master", ["yarn", "local-cluster[2,1,1024]"])
def test_shared_dir_requires_checkpoint_dir_on_cluster(master):
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_shared_dir(make_session(master, None))


def test_shared_dir_defaults_to_temp_dir_in_local_mode(tmp_path, monkeypatch):
    monkeypatch.setattr("tempfile.tempdir", str(tmp_path))
    assert Path(get_shared_dir(make_session("local[2]", None))).parent == tmp_path


def test_materialized_rows_are_computed_once(spark):
    df = materialize(
        spark.range(5).selectExpr(
            "java_method('java.util.UUID', 'randomUUID') AS token"
        )
    )
    assert values(df) == values(df)


def test_concurrent_steps_inherit_job_group_and_finish_despite_failure(spark):
    sc, job_groups = spark.sparkContext, []

    def fail():
        raise OSError("first")

    sc.setLocalProperty("spark.jobGroup.id", "together")
    try:
        with pytest.raises(OSError, match="first"):
            run_concurrently(
                spark,
                fail,
                lambda: job_groups.append(sc.getLocalProperty("spark.jobGroup.id")),
            )
    finally:
        sc.setLocalProperty("spark.jobGroup.id", None)
    assert job_groups == ["together"]
