import os
import shlex
import signal

import pytest

from sluicework.cli import main
from sluicework.plans.music_tables import MUSIC_TABLE_SCHEMAS
from sluicework.sources.catalog import Dataset
from sluicework.sources.tables import read_table, get_table_path
from sluicework.streaming.runner import read_output
from tests.support import write_files


@pytest.fixture(scope="module")
def small_dir(data_root):
    return str(data_root / "sf0.001")


@pytest.fixture
def run(spark, small_dir, tmp_path):
    """Return a CLI runner that expands ``{db}`` to a dataset of sample tables and ``{tmp}`` to an empty directory."""
    dataset = Dataset.scratch(
        spark,
        small_dir,
        ["employees", "departments", "shop_customers", "shop_orders", "tracks"],
    )
    placeholders = {
        "db": dataset.name,
        "tmp": tmp_path,
        "data": small_dir,
        "log": get_table_path(small_dir, "topic_messages"),
    }
    return lambda line: main([arg.format(**placeholders) for arg in shlex.split(line)])


def test_cli_preserves_active_session_config(spark, run):
    assert run("sql SELECT(:x) --bind x=1") == 0
    assert spark.conf.get("spark.sql.session.timeZone") == "America/New_York"


def test_every_query_is_listed_with_a_description(run, capsys):
    assert run("list-queries") == 0
    stdout = capsys.readouterr().out
    assert (
        "sales.conversion_rates\n    Each salesperson" in stdout
        and "    None\n" not in stdout
    )


def test_reports_and_exports(spark, run, tmp_path):
    assert run("query sales.conversion_rates {data} --output {tmp}/rates") == 0
    assert spark.read.parquet(str(tmp_path / "rates")).count() > 0
    assert run("apply-changes --dataset {db} {data}/employee_changes.parquet") == 0
    assert (
        run(
            "export-reports --dataset {db} --output {tmp}/exports --run-time 2025-05-31T12:00"
        )
        == 0
    )
    export_command = (
        "export-table --table {db}.employees --output {tmp}/exports --name staff.csv"
    )
    assert [run(export_command), run(export_command)] == [0, 0]
    assert len(list((tmp_path / "exports").glob("*.csv"))) == 5
    publish_command = (
        export_command.replace("export-table", "publish-table")
        + " --store bucket=offline://bucket"
    )
    assert [
        run(publish_command),
        run(publish_command + " --store local={tmp}/local"),
    ] == [1, 0]


def test_passing_data_tests_exit_with_0(run, tmp_path):
    write_files(
        tmp_path,
        {
            "tests.json": '{"employees": {"id": ["unique", "not_null", "positive_values"]}}'
        },
    )
    assert run("test-data --dataset {db} {tmp}/tests.json") == 0


def test_failed_data_tests_and_unknown_tracks_exit_with_1(run):
    assert run("build-orders --dataset {db}") == 1
    assert run("recommend --table {db}.tracks no-such-track") == 1


@pytest.mark.parametrize(
    "line",
    [
        "load-csv --store a=b --dataset d x.csv",
        "query sales.nothing {data}",
        "inventory --store x",
    ],
)
def test_invalid_arguments_are_rejected(run, line):
    with pytest.raises(SystemExit, match="2"):
        run(line)


def test_recommender_uses_loaded_catalogue_after_failed_reload(run, tmp_path):
    columns = list(MUSIC_TABLE_SCHEMAS["data"])
    csv_rows = [
        columns,
        *([track_id if name == "id" else "1" for name in columns] for track_id in "ab"),
    ]
    write_files(tmp_path, {"music/1/data.csv": "\n".join(map(",".join, csv_rows))})
    assert run("load-music --store local={tmp} --dataset {db}") == 0
    assert run("load-music --store local={tmp} --dataset {db} --folder musik") == 1
    assert run("recommend --table {db}.data a") == 0


def test_answer_requests_writes_recommendations(spark, run, tmp_path):
    assert (
        run(
            "answer-requests --table {db}.tracks {data}/recommend_requests.parquet --output {tmp}/answers"
        )
        == 0
    )
    assert (
        spark.read.parquet(str(tmp_path / "answers")).filter("status = 'ok'").count()
        > 0
    )


@pytest.mark.parametrize(
    "line",
    [
        "sensor-hours --log {log} --late-output {tmp}/late",
        "click-sessions --log {log}",
        "dedupe-plays --log {log} --unusable-output {tmp}/unusable",
        "suggest-tracks --log {log} --dataset {db}",
    ],
)
def test_streaming_jobs_write_output(spark, run, tmp_path, line):
    if line.startswith("suggest"):
        assert run("build-neighbours --table {db}.tracks --dataset {db}") == 0
    assert run(line + " --output {tmp}/out --checkpoint {tmp}/checkpoint") == 0
    assert read_output(spark, tmp_path / "out", "user_id string").count() > 0


def test_running_average_job_consumes_published_rows(spark, run, tmp_path):
    readings_df = (
        spark.range(4).selectExpr("'s' AS sensor_id", "id AS value").coalesce(1)
    )
    readings_df.write.partitionBy("sensor_id").parquet(str(tmp_path / "rows"))
    assert (
        run(
            "publish {tmp}/rows --log {tmp}/log --topic sensor-data --checkpoint {tmp}/a"
        )
        == 0
    )
    assert (
        run("average-sensors --log {tmp}/log --checkpoint {tmp}/b --batch-messages 3")
        == 0
    )
    assert (
        run(
            "consume averages --log {tmp}/log --topic sensor-avg --checkpoint {tmp}/c --output {tmp}/out"
        )
        == 0
    )
    assert sorted(
        row.avg for row in spark.read.parquet(str(tmp_path / "out")).collect()
    ) == [0, 0.5, 1, 1.5]
