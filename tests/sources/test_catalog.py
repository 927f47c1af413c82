import pytest
from pyspark.sql.functions import col, lit, nullifzero, raise_error, when

from sluicework.errors import IO_ERRORS
from sluicework.sources.catalog import Dataset
from tests.support import assert_rows_equal


def test_swap_is_atomic_and_preserves_attached_files(spark, tmp_path):
    dataset = Dataset(spark, "swapped", tmp_path / "it's 100% here")
    spark.range(3).write.parquet(source_path := str(tmp_path / "source files"))
    dataset.attach("numbers", source_path, spark.range(3).schema)
    original_df = dataset.read("numbers")

    failing_df = original_df.select(
        when(col("id") == 2, raise_error("lost")).otherwise(col("id") + 5).alias("id")
    )
    with pytest.raises(IO_ERRORS):
        dataset.swap("numbers", failing_df)
    with pytest.raises(ValueError, match="columns"):
        dataset.swap("numbers", original_df.withColumn("extra", lit(1)))
    assert_rows_equal(dataset.read("numbers"), [(0,), (1,), (2,)])

    assert_rows_equal(
        dataset.swap("numbers", original_df.filter("id > 1"), version="v1"), [(2,)]
    )
    assert dataset.version("numbers") == "v1"
    assert original_df.count() == spark.read.parquet(source_path).count() == 3


def test_replace_drops_stale_partitions_and_views_read_new_data(spark, dataset):
    df = spark.range(4).withColumn("part", nullifzero(col("id") % 3))
    dataset.replace("parts", df, partition_by=["part"])
    assert (
        dataset.define_view(
            "everything", f"SELECT * FROM {dataset.qualified('parts')}"
        ).count()
        == 4
    )

    dataset.replace("parts", df.filter("id < 2"), partition_by=["part"])
    with pytest.raises(IO_ERRORS):
        dataset.replace("parts", df.filter(raise_error("lost").cast("boolean")))
    assert_rows_equal(dataset.read("everything"), [(0, None), (1, 1)])
    assert dataset.views() == ["everything"]


def test_ensure_preserves_existing_table_and_status_distinguishes_empty_from_missing(
    spark, dataset
):
    dataset.append("filled", spark.range(2))
    for table in ("filled", "empty"):
        dataset.ensure(table, {"Lead Name": "string"})
    assert dataset.read("filled").dtypes == [("id", "bigint")]
    status_df = dataset.table_status(["filled", "empty", "absent"])
    assert_rows_equal(
        status_df, [("filled", True, 2), ("empty", True, 0), ("absent", False, None)]
    )


def test_crash_during_replace_preserves_previous_table(spark, dataset, monkeypatch):
    dataset.replace("numbers", spark.range(3))
    original_rename = Dataset._rename
    rename_calls = []

    def fail_after_first_rename(self, table, new_name):
        rename_calls.append(table)
        if len(rename_calls) > 1:
            raise ConnectionError("catalog lost")
        original_rename(self, table, new_name)

    with monkeypatch.context() as patch, pytest.raises(ConnectionError):
        patch.setattr(Dataset, "_rename", fail_after_first_rename)
        dataset.replace("numbers", spark.range(4))
        assert not rename_calls
        dataset.replace("numbers", spark.range(5).toDF("other"))
    assert dataset.exists("numbers") and dataset.read("numbers").count() == 4
    assert dataset.replace("numbers", spark.range(5).toDF("other")).count() == 5
    assert [
        table.name
        for table in spark.catalog.listTables(dataset.name)
        if not table.isTemporary
    ] == ["numbers"]
