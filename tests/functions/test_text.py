import csv
import io
from datetime import date
from decimal import Decimal

import pytest
from pyspark.sql.functions import col

from sluicework.functions.text import to_csv_line, matches_term, parse_as, quoted_names
from sluicework.operators.frames import create_small_dataframe
from tests.support import collect_column, evaluate

PARSE_CASES = {
    "bigint": {
        "7": 7,
        "+7": 7,
        "-007": -7,
        " 7": None,
        "7\n": None,
        "7.0": None,
        str(2**63): None,
        "٧": None,
    },
    "double": {
        "1": 1.0,
        "-.5": -0.5,
        "2.": 2.0,
        "1E-3": 0.001,
        "NaN": None,
        "Infinity": None,
        "1d": None,
        ".": None,
    },
    "decimal(18,2)": {
        "1.005": Decimal("1.01"),
        "-1.005": Decimal("-1.01"),
        "1e2": None,
        "1" * 17: None,
        "1,5": None,
    },
    "boolean": {
        "TRUE": True,
        "fAlse": False,
        "yes": None,
        "1": None,
        "true ": None,
        "truefalse": None,
    },
    "date": {
        "2024-02-29": date(2024, 2, 29),
        "2023-02-29": None,
        "2024-1-1": None,
        "2024": None,
        "0000-01-01": None,
    },
    "string": {" padded ": " padded ", None: None},
}


@pytest.mark.parametrize("sql_type", PARSE_CASES)
def test_parse_as_enforces_strict_formats(spark, sql_type):
    assert (
        evaluate(spark, lambda text: parse_as(text, sql_type), PARSE_CASES[sql_type])
        == PARSE_CASES[sql_type]
    )


@pytest.mark.parametrize(
    ("term", "ignore_case", "expected"),
    [
        ("john", False, {"a\njohn"}),
        ("JOHN", True, {"a\njohn", "Johnson"}),
        ("j_hn", False, {"a\njohn", "jöhn"}),
        ("J%son", False, {"Johnson"}),
        ("\\", False, {"back\\slash"}),
    ],
)
def test_matches_term_supports_wildcards_but_not_escapes(
    spark, term, ignore_case, expected
):
    values = ["a\njohn", "Johnson", "jöhn", "back\\slash", None]
    actual = evaluate(
        spark, lambda _: matches_term(["value"], term, ignore_case), values
    )
    assert {value for value, is_match in actual.items() if is_match} == expected


def test_quoted_names_handles_embedded_commas_and_quotes(spark):
    expected = {
        """['Ann, Bo', "D'Cy", 'The "Ed"']""": ["Ann, Bo", "D'Cy", 'The "Ed"'],
        "['Ann', 'Ann', 'ann', '', 'two\nlines']": ["Ann", "ann", "", "two\nlines"],
        "['cut off": [],
        "[]": [],
        None: None,
    }
    assert evaluate(spark, quoted_names, expected) == expected


def test_csv_lines_round_trip_through_stdlib_reader(spark):
    records = [["a,b", 'say "hi"', "two\r\nlines", " pad\\", None], [None], ["", ""]]
    df = create_small_dataframe(
        spark, [(record,) for record in records], "fields array<string>"
    )
    text = "\n".join(
        collect_column(df.select(to_csv_line(col("fields")).alias("line")), "line")
    )
    assert list(csv.reader(io.StringIO(text, newline=""))) == [
        [field or "" for field in row] for row in records
    ]
