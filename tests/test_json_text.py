"""Tests for JSON parsing. The malformed documents are synthetic."""

import json
import random

from pyspark.sql.functions import array_size

from hirelake.functions.json_text import (
    array_objects,
    as_written,
    read_paths,
    value_types,
    well_formed,
)
from hirelake.schemas import schema_from_sql_types
from tests.support import evaluate


def strict_load(text: str):
    def reject_constant(constant: str):
        raise ValueError(constant)

    try:
        value = json.loads(text, parse_constant=reject_constant)
    except ValueError:
        return None
    return value if isinstance(value, (list, dict)) else None


def test_well_formed_matches_strict_parser_on_malformed_documents(spark):
    rng = random.Random(1)
    valid_texts = [
        ' {"a": [1, {"b": "x\\"y]"}, null], "c": -2.5e3}\n',
        '[{"id": true}, [], "é"]',
    ]
    texts = [text[:end] for text in valid_texts for end in range(len(text) + 1)]
    for text in valid_texts * 600:
        pos = rng.randrange(len(text) + 1)
        inserted = rng.choice([*'[]{},:"\\\t 0x', ""])
        suffix_start = pos + rng.randrange(2)
        texts.append(text[:pos] + inserted + text[suffix_start:])
    texts += ["[1],2", "[1],2]", "{} {}", "[NaN]", "{'a': 1}", "[1,]", "[/**/]"]
    texts += ['"[]"', "7", "\ufeff[]"]

    actual = evaluate(spark, lambda text: as_written(well_formed(text)), texts)
    documents = list(map(strict_load, texts))
    assert [text and json.loads(text) for text in actual] == documents

    nested_values = [
        value.get("a") if isinstance(value, dict) else None for value in documents
    ]
    for key, arrays in ((None, documents), ("a", nested_values)):
        sizes = evaluate(
            spark, lambda text: array_size(array_objects(text, key)), texts
        )
        assert sizes == [
            len(array) if isinstance(array, list) else None for array in arrays
        ]


def test_array_objects_nulls_non_objects_and_preserves_positions(spark):
    array = (
        '[7, {"id": 1}, "{\\"id\\": 2}", null, "\\u007b}", [{"id": 3}], {"text": "{"}]'
    )
    (actual,) = evaluate(spark, array_objects, [array])
    assert actual == [None, '{"id":1}', None, None, None, None, '{"text":"{"}']


def test_array_objects_returns_null_for_missing_or_non_array_field(spark):
    texts = [
        '{"r": []}',
        '{"r": "[{}]"}',
        '{"r": {}}',
        '{"r": null}',
        "{}",
        '[{"r": [{}]}]',
    ]
    actual = evaluate(spark, lambda text: array_objects(text, "r"), texts)
    assert actual == [[], None, None, None, None, None]


def test_non_string_values_are_returned_as_json(spark):
    values = [
        7,
        72000.0,
        12000000.5,
        -1.5e15,
        0.0005,
        10**30,
        True,
        [1, "é"],
        {"b": 1, "a": 2},
    ]
    texts = [json.dumps({"v": value}) for value in [*values, "1.5E7", " as is "]]
    actual = evaluate(
        spark, lambda text: read_paths(well_formed(text), ["v"])["v"], texts
    )
    serialized = [
        json.dumps(value, separators=(",", ":"), ensure_ascii=False) for value in values
    ]
    assert actual == [*serialized, "1.5E7", " as is "]


def test_number_formatting_is_preserved(spark):
    numbers = ["7.5e4", "1.10", "12345678901234567.5", "0.00001", "-0", "1E+400"]
    texts = [
        f'[{{"s": "\\"1.50,", "v": {n} , "o": {{"x":{n}}}, "l": [{n}]}}]'
        for n in numbers
    ]
    paths = ["s", "v", "o"], ["l"]
    actual = evaluate(
        spark, lambda text: read_paths(array_objects(text)[0], *paths), texts
    )
    assert actual == [
        {"s": '"1.50,', "v": n, "o": f'{{"x":{n}}}', "l": [n]} for n in numbers
    ]


def test_typed_fields_are_null_on_type_mismatch(spark):
    schema = schema_from_sql_types(
        {"a": "struct<n: bigint, t: string, b: boolean>", "d": "array<double>"}
    )
    cases = {
        '{"a": {"n": 7, "t": 1.50, "b": true}, "d": [1.50, 2]}': (
            [7, "1.50", True],
            [1.5, 2.0],
        ),
        '{"a": {"n": "7", "t": [1], "b": "true"}, "d": 1}': ([None, "[1]", None], None),
        '{"a": {"n": 7.0, "b": 1, "t": "x"}, "d": []}': ([None, "x", None], []),
        '{"a": {"n": 9223372036854775808, "b": false}}': ([None, None, False], None),
        '{"a": {"n": {"b": true}, "t": null}}': ([None, None, None], None),
        '{"a": [{"n": 7}], "d": [null]}': (None, [None]),
    }
    actual = evaluate(
        spark, lambda text: read_paths(well_formed(text), ["id"], (), schema), cases
    )
    assert [(row["a"] and list(row["a"].values()), row["d"]) for row in actual] == [
        *cases.values()
    ]


def test_type_mismatch_does_not_affect_other_fields(spark):
    record = '{"company": ["A"], "tags": {"x": [1]}, "ID": 1, "id": 2}'
    paths = ["company.name", "id"]
    actual = evaluate(spark, lambda text: read_paths(text, paths, ["tags"]), [record])
    assert actual == [{"company.name": None, "id": "2", "tags": None}]


def test_value_types_deduplicates_keys(spark):
    record = '{"a": 1, "b": "1", "c": null, "d": {"x": 1}, "e": [], "f": 1e3, "a": false, "": 0.5}'
    (actual,) = evaluate(spark, lambda text: value_types(well_formed(text)), [record])
    assert sorted((pair["field"], pair["json_type"]) for pair in actual) == [
        ("", "number"),
        ("a", "boolean"),
        ("b", "string"),
        ("c", "null"),
        ("d", "object"),
        ("e", "array"),
        ("f", "number"),
    ]


def test_value_types_ignores_string_contents_and_nested_keys(spark):
    quoted = json.dumps('true\\", "x": {' * 50_000)
    (actual,) = evaluate(
        spark, value_types, [f'{{"a\\"": {quoted}, "b": {{"x": 1, "x": 2}}}}']
    )
    assert actual == [
        {"field": 'a"', "json_type": "string"},
        {"field": "b", "json_type": "object"},
    ]
