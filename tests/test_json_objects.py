"""Tests for strict JSON object parsing. All malformed inputs are synthetic."""

import json
from itertools import product
from math import inf, nan

from pyspark.sql.functions import size
from pyspark.sql.types import StructType

from eventlake.operators.json_objects import with_json_object
from tests.compare import assert_same_rows, rows_of
from tests.rows import make_dataframe

OBJECT_SCHEMA = (
    "id string, amount double, items array<struct<name: string, price: double>>"
)


def parse(spark, payloads):
    df = make_dataframe(spark, "text string", zip(payloads))
    return with_json_object(df, "o", "text", StructType.fromDDL(OBJECT_SCHEMA)).select(
        "text", "o.*"
    )


def test_malformed_or_non_object_json_yields_null_fields(spark):
    payloads = [
        None,
        "",
        " ",
        "id",
        "null",
        "7",
        '"id"',
        "[]",
        '[{"id": "a"}]',
        '{"id": "a"',
    ]
    payloads += [
        '{"id": "a", "amount": "x", "it',
        '{"id": "a", "items": [{"price": "x"}',
    ]
    assert_same_rows(
        parse(spark, payloads), [(payload, None, None, None) for payload in payloads]
    )


def test_matches_exact_top_level_keys_and_keeps_last_duplicate(spark):
    expected = {
        '{"ID": "a"}': (None, None),
        '{"trace": {"id": "a"}}': (None, None),
        ' {\n"\\u0069d" : " \\u00e9\\n" } ': (" é\n", None),
        '{"id": "a", "id": "b"}': ("b", None),
        '{"id": "a", "id": null}': (None, None),
        '{"amount": 1, "amount": "x"}': (None, None),
        '{"amount": "x", "amount": 1}': (None, 1.0),
    }
    parsed_df = parse(spark, expected).drop("items")
    assert_same_rows(
        parsed_df, [(payload, *values) for payload, values in expected.items()]
    )


def test_numeric_field_rejects_strings_except_nan_and_infinity(spark):
    expected = {
        "1": 1.0,
        "-2.5e1": -25.0,
        '"NaN"': nan,
        '"Infinity"': inf,
        '"-Infinity"': -inf,
    }
    expected |= dict.fromkeys(
        ['"64.50"', '""', '"INF"', '"+Infinity"', "true", "[1]", "{}"]
    )
    cases = {
        f'{{"amount": {value}, "id": 17}}': amount for value, amount in expected.items()
    }
    parsed_df = parse(spark, cases).drop("items")
    assert_same_rows(
        parsed_df, [(payload, "17", amount) for payload, amount in cases.items()]
    )


def test_type_mismatch_nulls_only_the_invalid_value_in_any_position(spark):
    elements = [
        None,
        3,
        "x",
        [],
        {},
        {"name": "n", "price": 2.5},
        {"price": "x", "name": 5},
    ]
    items_values = [
        None,
        "x",
        3,
        {"name": "n"},
        [],
        *map(list, product(elements, repeat=2)),
    ]
    documents = [
        dict(fields[rotation:] + fields[:rotation])
        for amount, items, rotation in product([1.5, "x", None], items_values, range(3))
        for fields in [[("id", "a"), ("amount", amount), ("items", items)]]
    ]

    def float_or_none(value):
        return value if isinstance(value, float) else None

    def coerce_item(value):
        if not isinstance(value, dict):
            return None
        name = str(value["name"]) if "name" in value else None
        return {"name": name, "price": float_or_none(value.get("price"))}

    def build_expected_row(document):
        items = (
            list(map(coerce_item, document["items"]))
            if isinstance(document["items"], list)
            else None
        )
        return json.dumps(document), "a", float_or_none(document["amount"]), items

    assert_same_rows(
        parse(spark, map(json.dumps, documents)), map(build_expected_row, documents)
    )


def test_string_values_are_not_parsed_as_arrays_or_objects(spark):
    expected = {
        '{"items": [{"name": "old"}], "items": "[none]"}': None,
        '{"items": [{"name": "old"}], "items": "\\u005b]"}': None,
        '{"items": "[]", "items": [{"name": "[new]"}]}': [
            {"name": "[new]", "price": None}
        ],
        json.dumps({"items": ['{"name": "ghost", "price": 5}']}): [None],
        '{"items": [7, {"name": "a", "name": "{b}"}]}': [
            None,
            {"name": "{b}", "price": None},
        ],
    }
    assert_same_rows(parse(spark, expected).select("text", "items"), expected.items())


def test_number_in_string_field_preserves_original_formatting(spark):
    numbers = [
        "12.50",
        "-0.10",
        "1e3",
        "2.5E-7",
        "12345678.90",
        "0.12345678901234567890123",
        "7",
    ]
    note = json.dumps('1.0 " -2 \\' * 20_000)
    cases = {
        f'{{"note": {note}, "id": {token}, "amount": 1.50, "items": [{{"name": {token}}}]}}': number
        for number in numbers
        for token in (number, f'"{number}"')
    }
    assert_same_rows(
        parse(spark, cases).drop("text"),
        [(token, 1.5, [{"name": token, "price": None}]) for token in cases.values()],
    )
    nested_only_df = parse(spark, ['{"items": [{"name": 3.10, "price": 3.10}]}'])
    assert rows_of(nested_only_df.select("items")) == [
        ([{"name": "3.10", "price": 3.1}],)
    ]


def test_large_payload_is_parsed_without_truncation(spark):
    payload = json.dumps(
        {"note": "x" * 100_000, "items": [{"name": "n"}] * 400, "id": "last"}
    )
    assert rows_of(parse(spark, [payload]).select("id", size("items"))) == [
        ("last", 400)
    ]
