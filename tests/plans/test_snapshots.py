import json
import os

import pytest

from sluicework.errors import DataQualityError
from sluicework.plans import validation
from sluicework.sources.stores import Stores
from tests.support import assert_rows_equal, read_json_lines, table, write_files

FLAGS = (
    "has_required_columns",
    "no_empty_required",
    "unique_ids",
    "no_duplicates",
    "valid_types",
)
# Snapshot name -> (CSV content, expected status, flags expected to be false).
SNAPSHOTS = {
    "clean": ("userId,id,title,body\r\n,1,t,b\r\n2.5,01,t,b\r\n", "valid", set()),
    "bare": ("id,title,body", "valid", set()),
    "same_id": ("id,title,body\n1,t,b\n1,u,b\n", "valid", {"unique_ids"}),
    "text_id": ("body,title,id\nb,t,p-1\n", "valid", {"valid_types"}),
    "repeat": (
        "id,title,body,lang\n1,t,b\n1,t,b,,surplus\n",
        "invalid",
        {"unique_ids", "no_duplicates"},
    ),
    "no_id": (
        'id,title,body\n"",t,b\n',
        "invalid",
        {"no_empty_required", "unique_ids"},
    ),
    "no_body": (
        "id,title,Body\n1,t,b\n",
        "invalid",
        {"has_required_columns", "no_empty_required"},
    ),
    "wide": (
        "a,b,c,d,e,f,g,id,title,body\n,,,,,,,1,t,b\n,,,,,,,2,t,b\n",
        "valid",
        set(),
    ),
    "empty": ("", "failed", set()),
}


def test_validation_results_are_saved_before_invalid_snapshots_raise(spark, tmp_path):
    files = {
        f"output/api_data_{name}.csv": content
        for name, (content, *_) in SNAPSHOTS.items()
    }
    with pytest.raises(DataQualityError, match="4 snapshots"):
        validation.validate_snapshots(
            Stores(spark, {"local": write_files(tmp_path, files)}), tmp_path / "results"
        )

    results_by_path = {
        result["path"]: result for result in read_json_lines(tmp_path / "results")
    }
    for name, (_, status, false_flags) in SNAPSHOTS.items():
        result = results_by_path[f"output/api_data_{name}.csv"]
        assert (
            result["status"],
            {flag for flag in FLAGS if result[flag] is False},
        ) == (status, false_flags), name
    assert results_by_path["output/api_data_empty.csv"]["row_count"] is None
    assert results_by_path["output/api_data_wide.csv"]["column_count"] == 10


def test_latest_snapshot_is_selected_by_mtime_then_path_then_store(spark, tmp_path):
    stores = Stores(spark, {"local": tmp_path / "local", "bucket": tmp_path / "bucket"})
    skipped = validation.read_latest_snapshot(stores)
    assert (skipped.status, skipped.rows.count()) == ("skipped", 0)

    for store, suffix, mtime in [
        ("local", 9, 100),
        ("local", 1, 200),
        ("local", 2, 200),
        ("bucket", 2, 200),
    ]:
        write_files(
            tmp_path / store,
            {f"output/api_data_{suffix}.csv": f"title,id,lang\n {store},{suffix}\n"},
        )
        os.utime(tmp_path / store / f"output/api_data_{suffix}.csv", (0, mtime))
    latest = validation.read_latest_snapshot(stores)
    assert_rows_equal(
        latest.rows, [("local", "output/api_data_2.csv", None, "2", " local", None)]
    )
    assert latest.rows.dtypes == skipped.rows.dtypes
