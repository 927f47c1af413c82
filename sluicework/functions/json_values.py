"""Strict JSON decoding and lossless JSON encoding.

Spark's JSON functions stop after the first value, so they accept trailing garbage, and they coerce
types, so ``"7"`` is accepted as a number. These expressions do neither.
"""

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql.functions import (
    array,
    concat,
    exists,
    from_json,
    get,
    lit,
    regexp_replace,
    rint,
    schema_of_variant,
    struct,
    to_json,
    when,
)

from sluicework.schemas import Schema, to_ddl, quote_name
from sluicework.storage import make_unique_name

# By default the parser rejects long strings and numbers as malformed. Its nesting limit of 1000 levels is kept,
# since a deeper value would overflow the stack and fail the whole job.
_UNLIMITED_LENGTH_OPTIONS = dict.fromkeys(["maxStringLen", "maxNumLen"], str(2**31 - 1))
_STRICT_PARSE_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": "fault",
    **_UNLIMITED_LENGTH_OPTIONS,
}
_LOSSLESS_WRITE_OPTIONS = {
    "ignoreNullFields": "false",
    "timeZone": "UTC",
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX",
    "timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS",
}
_END_MARKER = make_unique_name("end")
# From the end of the last match, consume strings, integers and other tokens up to the next float literal.
_NEXT_FLOAT_PATTERN = (
    r'\G((?:[^"\d-]++|"(?:[^"\\]++|\\.)*+"|-?\d++(?![.eE]))*+)(-?\d[-+.\deE]++)'
)


def parse_document(text: Column, value_type: str | Schema) -> Column:
    """Parse JSON text as a string, variant or struct, for use with :func:`is_complete` and :func:`document_value`.

    The text is wrapped in an array, followed by a sentinel that parses as the second element only if the text is
    exactly one well-formed value. The array and sentinel use a random key, so the input cannot spoof either.
    """
    if not isinstance(value_type, str):
        value_type = f"struct<{to_ddl({**value_type, _END_MARKER: 'string'})}>"
    wrapped = concat(
        lit(f'{{"{_END_MARKER}":['),
        text,
        lit(f',{{"{_END_MARKER}":"{_END_MARKER}"}}]}}'),
    )
    return from_json(
        wrapped,
        f"{_END_MARKER} array<{value_type}>, fault string",
        _STRICT_PARSE_OPTIONS,
    )


def parse_valid_json(text: Column, value_type: str) -> Column:
    """Parse text known to be valid JSON. Where a string is expected, other values are returned as JSON text."""
    return from_json(text, value_type, _UNLIMITED_LENGTH_OPTIONS)


class NumberLiteralCodec:
    """Encodes numeric literals as tagged strings so :func:`parse_valid_json` does not round them to doubles."""

    def __init__(self):
        self._mark = make_unique_name("number") + ":"

    def protect(self, json_text: Column) -> Column:
        """Encode every number with a fraction or exponent in valid JSON text as a tagged string."""
        return regexp_replace(json_text, _NEXT_FLOAT_PATTERN, f'$1"{self._mark}$2"')

    def restore(self, text: Column) -> Column:
        """Restore the original numeric literals in a value parsed from :meth:`protect` output."""
        untagged = regexp_replace(text, f'"?{self._mark}([^"]*)"?', "$1")
        return when(text.contains(self._mark), untagged).otherwise(text)


def is_complete(document: Column) -> Column:
    """Check whether a parsed document contains exactly one value of the expected type. Never returns null."""
    has_end_marker = get(document[_END_MARKER], 1).cast("string").contains(_END_MARKER)
    return (document["fault"].isNull() & has_end_marker).eqNullSafe(True)


def document_value(document: Column) -> Column:
    """Return the parsed value if the document is complete, otherwise null."""
    return when(is_complete(document), get(document[_END_MARKER], 0))


def is_json(text: Column) -> Column:
    """Check whether the text is exactly one JSON value of any type. Never returns null."""
    # The single-element array makes Spark parse once, even if the predicate references the document repeatedly.
    return exists(array(parse_document(text, "string")), is_complete)


def json_string(value: Column) -> Column:
    """Return a variant's text if it is a JSON string, otherwise null."""
    return when(schema_of_variant(value) == "STRING", value.cast("string"))


def json_boolean(value: Column) -> Column:
    """Return a variant's value if it is a JSON boolean, otherwise null."""
    return when(schema_of_variant(value) == "BOOLEAN", value.try_cast("boolean"))


def json_number(value: Column) -> Column:
    """Return a variant's value as a double if it is a JSON number, otherwise null."""
    return when(
        ~schema_of_variant(value).isin("STRING", "BOOLEAN"), value.try_cast("double")
    )


def json_integer(value: Column) -> Column:
    """Return a variant's value if it is an integral JSON number that fits in 32 bits, otherwise null."""
    number = json_number(value)
    return when(number == rint(number), number.try_cast("int"))


def to_json_bytes(columns: Sequence[str]) -> Column:
    """Serialize the columns as a UTF-8 JSON object, preserving null fields and microsecond precision."""
    return to_json(struct(*map(quote_name, columns)), _LOSSLESS_WRITE_OPTIONS).cast(
        "binary"
    )
