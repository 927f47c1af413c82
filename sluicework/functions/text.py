"""Expressions for parsing, searching and quoting strings."""

from collections.abc import Sequence
from functools import reduce
from operator import or_

from pyspark.sql import Column
from pyspark.sql.functions import (
    array_distinct,
    array_join,
    col,
    concat,
    lit,
    regexp_extract_all,
    regexp_replace,
    replace,
    transform,
    when,
)

_DECIMAL_NUMBER = r"[+-]?([0-9]++\.?[0-9]*+|\.[0-9]++)"

# Spark's casts also accept padded numbers, "NaN", "yes" or a bare year as a date. Loads must reject these.
_TYPE_PATTERNS = {
    "int": r"[+-]?[0-9]+",
    "bigint": r"[+-]?[0-9]+",
    "decimal": _DECIMAL_NUMBER,
    "double": _DECIMAL_NUMBER + r"([eE][+-]?[0-9]+)?",
    "boolean": r"(?i:true|false)",
    "date": r"(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}",
}


def _matches_fully(text: Column, pattern: str) -> Column:
    return text.rlike(rf"\A{pattern}\z")


def is_decimal_number(text: Column) -> Column:
    """Check whether the entire text is an optionally signed decimal number."""
    return _matches_fully(text, _DECIMAL_NUMBER)


def parse_as(text: Column, sql_type: str) -> Column:
    """Parse the untrimmed text as ``sql_type``, returning null if it is invalid. Never raises."""
    pattern = _TYPE_PATTERNS.get(sql_type.partition("(")[0])
    value = text.try_cast(sql_type)
    return value if pattern is None else when(_matches_fully(text, pattern), value)


def matches_term(
    columns: Sequence[str], term: str, ignore_case: bool = False
) -> Column:
    """Check whether any column contains ``term``, treating ``%`` and ``_`` as SQL LIKE wildcards."""
    pattern = "%" + term.replace("\\", "\\\\") + "%"
    return reduce(
        or_,
        (
            col(name).ilike(pattern) if ignore_case else col(name).like(pattern)
            for name in columns
        ),
    )


def quoted_names(text: Column) -> Column:
    """Extract the distinct names from a list literal such as ``['Ann, Bo', "D'Cy"]``."""
    names = regexp_extract_all(text, lit(r"""(?s)(['"])(.*?)\1"""), 2)
    return array_distinct(names)


def to_csv_line(values: Column) -> Column:
    """Format an array of strings as one CSV record. A single empty field is quoted to avoid a blank line."""

    def escape_field(value: Column) -> Column:
        quoted = concat(lit('"'), replace(value, lit('"'), lit('""')), lit('"'))
        return when(value.rlike('[",\r\n]'), quoted).otherwise(value)

    line = array_join(transform(values, escape_field), ",", null_replacement="")
    return regexp_replace(line, r"\A\z", '""')
