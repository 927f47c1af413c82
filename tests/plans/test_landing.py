import pytest

from sluicework.plans import music_tables
from sluicework.plans.music_tables import MUSIC_TABLE_SCHEMAS
from sluicework.sources.stores import Stores
from tests.support import assert_rows_equal, collect_column, write_files


def test_overwrites_music_tables_using_declared_schemas(spark, dataset, tmp_path):
    header = ",".join(MUSIC_TABLE_SCHEMAS["data_by_year"])
    files = {
        "music/_d1/data_by_year.csv": f"{header}\n1,1921,.9,,1,1,1,1,-17,1,1e2,1,1,2\n",
        "music/2/data_by_year.csv": f"{header}\n1,1922.0,.9,,1,1,1,1,-17,1,1e2,1,1,2\n",
        "music/2/data_by_genres.csv": header,
        "music/2/deeper/data.csv": "not a delivery",
    }
    dataset.append("data", spark.range(3))
    load_result = music_tables.load_music_tables(
        Stores(spark, {"local": write_files(tmp_path, files)}), dataset
    )
    assert_rows_equal(
        load_result.tables,
        [
            ("data", 0, 0, 0, 19, 0, None),
            ("data_by_artist", 0, 0, 0, 15, 0, None),
            ("data_by_genres", 0, 1, 0, 14, 0, None),
            ("data_by_year", 1, 1, 1, 14, 1, 100.0),
            ("data_w_genres", 0, 0, 0, 16, 0, None),
        ],
    )
    assert all(
        dataset.read(table).dtypes == list(schema.items())
        for table, schema in MUSIC_TABLE_SCHEMAS.items()
    )
    assert "record 1: year is not a valid bigint" in collect_column(
        load_result.rejected, "reason"
    )
