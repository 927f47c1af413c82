import pytest
from pyspark.sql.functions import concat, lit, parse_json

from sluicework.functions import json_values
from tests.support import evaluate


def test_is_json_requires_exactly_one_well_formed_value(spark):
    valid = [
        "null",
        "7",
        '""',
        ' {"a": [1, {}]}\n',
        '{"a": 1, "a": 2}',
        "[]",
        "1e999",
        "9" * 5000,
    ]
    # Synthetic examples of malformed JSON.
    invalid = [
        "",
        " ",
        "{bad",
        '{"a": 1} x',
        "1, 2",
        "1 2",
        "[1,]",
        "{'a': 1}",
        "NaN",
        '"\\q"',
        "1] x",
        "<html>",
        None,
    ]
    invalid += [
        '{"id": 1}], "next": [1',
        '1, 2], "next": [1',
        '[{"id":1}],null],"closed":true} <html>',
    ]
    invalid += ['1, null], "next": [1', '1], "values": [2', "1, [2", '1, {"a": [2']
    assert evaluate(spark, json_values.is_json, valid + invalid) == {
        text: text in valid for text in valid + invalid
    }


@pytest.mark.parametrize(
    ("convert", "expected"),
    [
        (json_values.json_string, {'"7"': "7", '"true"': "true"}),
        (json_values.json_boolean, {"true": True}),
        (json_values.json_number, {"7": 7.0, "7.0": 7.0, "7.5": 7.5, "3e9": 3e9}),
        (json_values.json_integer, {"7": 7, "7.0": 7}),
    ],
)
def test_values_are_not_coerced_between_json_types(spark, convert, expected):
    texts = [
        '"7"',
        '"true"',
        "true",
        "7",
        "7.0",
        "7.5",
        "3e9",
        "null",
        "[7]",
        '{"a": 7}',
        None,
    ]
    assert (
        evaluate(spark, lambda text: convert(parse_json(text)), texts)
        == dict.fromkeys(texts) | expected
    )


def test_number_literal_codec_preserves_precision_formatting_and_key_order(spark):
    literals = [
        "3",
        "3.0",
        "1.50",
        "-1e-07",
        "1E999",
        "1" * 42,
        "0." + "3" * 40,
        "true",
        '{"b":1,"a":[2.0,"2.0"]}',
    ]
    expected = {text: text for text in literals} | {
        r'" \"1.5\\"': ' "1.5\\',
        '"1.50"': "1.50",
        "null": None,
    }
    codec = json_values.NumberLiteralCodec()

    def round_trip(text):
        protected_array = codec.protect(concat(lit("["), text, lit("]")))
        return codec.restore(
            json_values.parse_valid_json(protected_array, "array<string>")[0]
        )

    assert evaluate(spark, round_trip, expected) == expected
