"""Declarative data quality tests.

A test is a function of a table and a column that returns the failing rows; it passes if there are none.
A :class:`DataQualitySuite` applies tests by name, as configured per table and column::

    DataQualitySuite(
        {"orders": {
            "amount": ["not_null", "at_most_100"],
            "customer_id": [{"relationships": {"to": "customers", "field": "id"}}],
        }},
        custom_tests={"at_most_100": RowTest(lambda value: value > 100)},
    ).results(spark.table)
"""

from collections import Counter
from collections.abc import Callable, Iterator, Mapping, Sequence
from dataclasses import dataclass
from itertools import groupby

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_if,
    inline,
    isnull,
    lit,
    struct,
    zeroifnull,
)

from sluicework.errors import DataQualityError
from sluicework.operators.frames import prepend_literal_columns, union_by_name
from sluicework.operators.skew import join_lookup

DataTest = Callable[..., DataFrame]
TableReader = Callable[[str], DataFrame]
SuiteConfig = Mapping[
    str, Mapping[str, Sequence[str | Mapping[str, Mapping[str, object]]]]
]


@dataclass(frozen=True)
class RowTest:
    """A test that checks each value independently. A suite counts failures for all of a table's row tests in one scan."""

    offends: Callable[..., Column]

    def __call__(self, rows: DataFrame, column: str, **options: object) -> DataFrame:
        return rows.filter(self.offends(col(column), **options))


not_null = RowTest(isnull)


def unique(rows: DataFrame, column: str) -> DataFrame:
    """Return each duplicated non-null value with its number of ``occurrences``."""
    counts = (
        rows.filter(col(column).isNotNull())
        .groupBy(column)
        .agg(count("*").alias("occurrences"))
    )
    return counts.filter(col("occurrences") > 1)


def relationships(rows: DataFrame, column: str, to: DataFrame, field: str) -> DataFrame:
    """Return the rows whose non-null foreign key is missing from column ``field`` of the parent table."""
    parent_keys = to.select(col(field).alias(column)).distinct()
    orphans = join_lookup(
        rows.filter(col(column).isNotNull()), parent_keys, column, "left_anti"
    )
    return orphans.select(*rows.columns)


BUILT_IN_TESTS: Mapping[str, DataTest] = {
    "not_null": not_null,
    "unique": unique,
    "relationships": relationships,
}


@dataclass(frozen=True)
class DataQualityCheck:
    """One test applied to one column."""

    table: str
    column: str
    name: str
    test: DataTest
    options: Mapping[str, object]

    @property
    def labels(self) -> dict[str, str]:
        """The columns that identify this check in a report."""
        return {
            "table_name": self.table,
            "column_name": self.column,
            "check_name": self.name,
        }

    def offenders(self, read_table: TableReader) -> DataFrame:
        """Run the test and return the failing rows."""
        return self._apply(read_table(self.table), read_table)

    def failures(self, read_table: TableReader) -> DataFrame:
        """Return a single row with the failure count."""
        if self.test is not relationships:
            return self.offenders(read_table).agg(count("*").alias("failures"))
        # Pre-aggregate by value to keep the rows of a hot key out of the join.
        value_counts = (
            read_table(self.table).groupBy(self.column).agg(count("*").alias("_rows"))
        )
        return self._apply(value_counts, read_table).agg(
            zeroifnull(F.sum("_rows")).alias("failures")
        )

    def _apply(self, rows: DataFrame, read_table: TableReader) -> DataFrame:
        """Apply the test, resolving the table name in the ``to`` option to a DataFrame."""
        options = {
            name: read_table(value) if name == "to" else value
            for name, value in self.options.items()
        }
        return self.test(rows, self.column, **options)


class DataQualitySuite:
    """A set of checks parsed from a config, which can reference ``custom_tests`` by name like the built-in tests."""

    def __init__(
        self, config: SuiteConfig, custom_tests: Mapping[str, DataTest] | None = None
    ):
        self.checks = list(
            _parse_checks(config, {**BUILT_IN_TESTS, **(custom_tests or {})})
        )
        if not self.checks:
            raise ValueError("The declaration has no tests")

    def results(self, read_table: TableReader) -> DataFrame:
        """Return one row per check with its labels, the number of ``failures`` and whether it ``passed``."""
        row_checks = [check for check in self.checks if isinstance(check.test, RowTest)]
        failure_counts = [
            _count_failures_single_pass(read_table(table), list(checks))
            for table, checks in groupby(row_checks, lambda check: check.table)
        ]
        failure_counts += [
            prepend_literal_columns(check.failures(read_table), **check.labels)
            for check in self.checks
            if check not in row_checks
        ]
        return union_by_name(failure_counts).withColumn("passed", col("failures") == 0)

    def offenders(
        self, read_table: TableReader, value_type: str = "string"
    ) -> DataFrame:
        """Return every check's failing rows, prefixed with its labels and the tested value as ``offending_value``.

        A column that has different types in different tables is cast to string.
        """
        failure_dfs = [
            prepend_literal_columns(
                check.offenders(read_table),
                **check.labels,
                offending_value=col(check.column).cast(value_type),
            )
            for check in self.checks
        ]
        type_counts = Counter(
            name for name, _ in {column for df in failure_dfs for column in df.dtypes}
        )
        return union_by_name(
            df.withColumns(
                {
                    name: df[name].cast("string")
                    for name in df.columns
                    if type_counts[name] > 1
                }
            )
            for df in failure_dfs
        )


def require_passed(results: DataFrame) -> None:
    """Raise :class:`DataQualityError` listing the failed checks, if a suite's results contain any."""
    failed_checks = [
        f"{row.check_name} on {row.table_name}.{row.column_name} ({row.failures})"
        for row in results.filter(~col("passed")).collect()
    ]
    if failed_checks:
        raise DataQualityError("Failed data tests: " + ", ".join(sorted(failed_checks)))


def _parse_checks(
    config: SuiteConfig, tests: Mapping[str, DataTest]
) -> Iterator[DataQualityCheck]:
    for table, columns in config.items():
        for column, entries in columns.items():
            for entry in entries:
                [(name, options)] = (
                    [(entry, {})] if isinstance(entry, str) else entry.items()
                )
                if name not in tests:
                    raise ValueError(
                        f"Unknown test {name!r} on {table}.{column}; known: {sorted(tests)}"
                    )
                yield DataQualityCheck(table, column, name, tests[name], options)


def _count_failures_single_pass(
    rows: DataFrame, checks: Sequence[DataQualityCheck]
) -> DataFrame:
    def build_result_struct(check: DataQualityCheck) -> Column:
        failure_count = count_if(check.test.offends(col(check.column), **check.options))
        labels = (lit(value).alias(name) for name, value in check.labels.items())
        return struct(*labels, failure_count.alias("failures"))

    return rows.agg(array(*map(build_result_struct, checks)).alias("results")).select(
        inline("results")
    )
