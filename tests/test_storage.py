from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.sql.functions import col, raise_error, when

from sluicework import storage
from sluicework.errors import IO_ERRORS
from sluicework.session import run_concurrently, session_settings


def test_scratch_path_is_under_shared_root(spark):
    assert storage.make_scratch_path(spark, "anything").startswith(
        storage.get_shared_root(spark)
    )


def test_shared_root_requires_checkpoint_dir_on_cluster():
    spark_context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(ValueError, match="spark.checkpoint.dir"):
        storage.get_shared_root(SimpleNamespace(conf={}, sparkContext=spark_context))


def test_scratch_scope_deletes_only_its_own_files(spark):
    outer_df = storage.materialize(spark.range(3), "outer")
    with storage.scratch_scope(spark):
        inner_dfs = run_concurrently(
            spark, lambda size: storage.materialize(spark.range(size), "inner"), [1, 2]
        )
        files = [path for df in inner_dfs for path in df.inputFiles()]
        assert [df.count() for df in inner_dfs] == [1, 2]
    assert not any(storage.exists(spark, path) for path in files)
    assert outer_df.count() == 3


def test_write_if_absent_is_atomic_and_does_not_overwrite(spark, tmp_path):
    failing_df = spark.range(8).select(
        when(col("id") == 7, raise_error("lost")).otherwise(col("id"))
    )
    with pytest.raises(IO_ERRORS):
        storage.write_if_absent(failing_df, tmp_path, "out")
    assert not (tmp_path / "out").exists()

    storage.write_if_absent(spark.range(2), tmp_path, "out")
    assert (
        spark.read.parquet(
            storage.write_if_absent(spark.range(5), tmp_path, "out")
        ).count()
        == 2
    )


def test_marker_keeps_initial_value(spark, tmp_path):
    assert [
        storage.get_or_create_marker(spark, tmp_path / "new", "start", value)
        for value in ("één", "two")
    ] == ["één", "één"]


def test_retention_deletes_only_versions_created_by_current_run(spark, tmp_path):
    (tmp_path / "v0").mkdir()
    retention = storage.VersionRetention(spark, keep=2)
    for version in range(5):
        with retention.adding(path := str(tmp_path / f"v{version}")):
            Path(path).mkdir(exist_ok=True)
    assert storage.list_published_names(spark, tmp_path) == ["v0", "v3", "v4"]


def test_settings_are_restored_after_an_error(spark):
    with pytest.raises(KeyError), session_settings(
        spark, {"spark.sql.shuffle.partitions": "3", "my.setting": "on"}
    ):
        raise KeyError
    assert spark.conf.get("spark.sql.shuffle.partitions") == "8"
    assert spark.conf.get("my.setting", None) is None
