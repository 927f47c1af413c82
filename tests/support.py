"""Test helpers for building small inputs and comparing results."""

import json
import math
from collections.abc import Callable, Iterable
from datetime import UTC, datetime
from pathlib import Path

import duckdb
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col

from sluicework.operators.frames import create_small_dataframe
from sluicework.schemas import Schema, to_ddl


def table(spark, schema: Schema, *rows: dict) -> DataFrame:
    """Build a DataFrame from row dicts, filling omitted columns with null."""
    assert all(row.keys() <= schema.keys() for row in rows)
    return create_small_dataframe(
        spark, [[row.get(name) for name in schema] for row in rows], to_ddl(schema)
    )


def collect_rows(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect rows as tuples, preserving order. Timezone-aware timestamps are converted to UTC."""
    return _to_tuples((df.select(*columns) if columns else df).toArrow())


def collect_column(df: DataFrame, name: str) -> list:
    return [value for (value,) in collect_rows(df, name)]


def evaluate(
    spark,
    column_fn: Callable[[Column], Column],
    values: Iterable,
    sql_type: str = "string",
) -> dict:
    """Apply a column function to each value and return a mapping of input to result."""
    df = create_small_dataframe(
        spark, [(value,) for value in values], f"value {sql_type}"
    )
    return dict(
        collect_rows(df.select("value", column_fn(col("value")).alias("result")))
    )


def sort_rows(rows) -> list[tuple]:
    """Sort rows with nulls last. Floats only break ties, so that rounding errors do not reorder rows."""

    def sort_key(row):
        exact_keys = [
            (value is None, "" if isinstance(value, float) else str(value))
            for value in row
        ]
        return exact_keys, [value for value in row if isinstance(value, float)]

    return sorted(map(tuple, rows), key=sort_key)


def assert_rows_equal(actual: DataFrame | list, expected: DataFrame | list) -> None:
    """Assert that rows match in any order, including duplicates, with a float tolerance of 1e-12."""
    actual_rows, expected_rows = (
        sort_rows(collect_rows(rows) if isinstance(rows, DataFrame) else rows)
        for rows in (actual, expected)
    )
    assert len(actual_rows) == len(
        expected_rows
    ), f"{len(actual_rows)} rows instead of {len(expected_rows)}: {actual_rows[:10]}"
    for actual_row, expected_row in zip(actual_rows, expected_rows, strict=True):
        rows_match = all(
            _values_equal(*values)
            for values in zip(actual_row, expected_row, strict=True)
        )
        assert rows_match, f"{actual_row} instead of {expected_row}"


def run_sql(data_dir: str, sql: str) -> pa.Table:
    """Run a DuckDB query against the Parquet tables in ``data_dir``."""
    with duckdb.connect() as connection:
        for path in Path(data_dir).glob("*.parquet"):
            if path.stem in sql:
                connection.read_parquet(
                    str(path / "*.parquet" if path.is_dir() else path)
                ).create_view(path.stem)
        return connection.sql(sql).to_arrow_table()


def collect_sql_rows(data_dir: str, sql: str) -> list[tuple]:
    return _to_tuples(run_sql(data_dir, sql))


def assert_matches_sql(actual_df: DataFrame, data_dir: str, sql: str) -> None:
    expected = run_sql(data_dir, sql)
    assert actual_df.columns == expected.column_names
    assert_rows_equal(actual_df, _to_tuples(expected))


def write_files(root: Path, files: dict[str, str]) -> str:
    """Write UTF-8 files under ``root`` without newline translation."""
    root.mkdir(parents=True, exist_ok=True)
    for name, content in files.items():
        (root / name).parent.mkdir(parents=True, exist_ok=True)
        (root / name).write_bytes(content.encode())
    return str(root)


def read_json_lines(directory: Path) -> list[dict]:
    return [
        json.loads(line)
        for path in directory.glob("*.json")
        for line in path.read_text().splitlines()
    ]


def physical_plan(df: DataFrame) -> str:
    """Return the current physical plan, which is final once the DataFrame has been collected."""
    return df._jdf.queryExecution().executedPlan().toString()


def count_operator_output_rows(df: DataFrame, operator: str) -> int:
    """Sum ``numOutputRows`` over all plan nodes named ``operator`` for an already collected DataFrame."""

    def sum_output_rows(node) -> int:
        if node.nodeName() == "AdaptiveSparkPlan":
            return sum_output_rows(node.executedPlan())
        if node.nodeName().endswith("QueryStage"):
            return sum_output_rows(node.plan())
        node_row_count = (
            node.metrics().apply("numOutputRows").value()
            if node.nodeName() == operator
            else 0
        )
        return node_row_count + sum(
            sum_output_rows(node.children().apply(n))
            for n in range(node.children().size())
        )

    return sum_output_rows(df._jdf.queryExecution().executedPlan())


def _to_tuples(arrow_table: pa.Table) -> list[tuple]:
    def to_utc(value):
        return (
            value.astimezone(UTC)
            if isinstance(value, datetime) and value.tzinfo
            else value
        )

    return list(
        zip(
            *(
                [to_utc(value) for value in column.to_pylist()]
                for column in arrow_table.columns
            ),
            strict=True,
        )
    )


def _values_equal(left, right) -> bool:
    if isinstance(left, float) and isinstance(right, float):
        return math.isclose(left, right, rel_tol=1e-12, abs_tol=1e-12) or (
            math.isnan(left) and math.isnan(right)
        )
    return left == right
