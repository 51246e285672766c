"""Parse loosely typed JSON with Spark's built-in parser.

Feeds mix records with non-object values, and the same field may arrive as a number or a string.
Values are therefore read as strings: JSON strings unchanged, everything else as its JSON text.

Spark's parser normalizes numeric literals, e.g. 7.5e4 to 75000.0. To preserve them, non-integer
numbers are encoded as marker-prefixed strings before parsing ("marked JSON") and decoded on read.
"""

from collections.abc import Callable, Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_position,
    coalesce,
    concat,
    from_json,
    get,
    left,
    lit,
    ltrim,
    map_entries,
    regexp_replace,
    reverse,
    size,
    substr,
    transform,
    transform_values,
    when,
    xxhash64,
    zip_with,
)
from pyspark.sql.types import ArrayType, DataType, FractionalType, MapType, StructType

from hirelake.functions.common import first_matching_label, let
from hirelake.schemas import EMPTY_SCHEMA, TEXT, TEXTS, build_schema

_STRICT_JSON_OPTIONS = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}
# Arbitrary string that is not expected to occur in feed data.
_NUMBER_MARKER = "number-9f3b6c1e"
_STRING_CONTENT = r'(?:[^"\\]++|\\.)*+'
_UP_TO_NUMBER = rf'(?:[^"\d-]++|"{_STRING_CONTENT}"|(?:0|-?[1-9]\d*+)(?![.eE]))*+'
_NUMBER = r"-?(?:0|[1-9]\d*+)(?:\.\d++)?+(?:[eE][+-]?\d++)?+(?=\s*+[,\]}])"


def well_formed(text: Column) -> Column:
    """Return `text` as compact, marked JSON, or null unless it is exactly one array or object."""
    first_char = left(ltrim(text, lit(" \t\r\n")), lit(1))
    return when(first_char.isin("[", "{"), _parse_strict(text, TEXT, "%s", lambda x: x))


def array_objects(text: Column, key: str | None = None) -> Column:
    """Extract the elements of a top-level JSON array, or the array under `key`, in one parse.

    Objects are returned as marked JSON and all other elements as null, preserving positions.
    Returns null if the text is malformed or has no such array.
    """

    def parse_elements(document: Column) -> Column:
        if key is None:
            return _parse_strict(document, TEXTS, "[%s]", lambda x: get(x, 0))
        schema = build_schema(**{key: TEXTS})
        template = f'{{"{key}":[%s]}}'
        return _parse_strict(document, schema, template, lambda x: get(x[key], 0))[key]

    # Once parsed as text, a string starting with a brace is indistinguishable from an object. The
    # rare documents that contain one are parsed a second time with those braces masked.
    masked = regexp_replace(text, r'"(?:\{|\\u007[bB])', '"_')
    is_ambiguous = text.contains('"{') | text.contains('"\\u007')
    return zip_with(
        parse_elements(text),
        when(is_ambiguous, parse_elements(masked)).otherwise(array()),
        lambda element, mask: when(coalesce(mask, element).startswith("{"), element),
    )


def as_written(marked: Column) -> Column:
    """Restore the original numeric literals in marked JSON or a value extracted from it."""
    unmarked = regexp_replace(marked, f'"?{_NUMBER_MARKER}([^"]*+)"?', "$1")
    return when(marked.contains(_NUMBER_MARKER), unmarked).otherwise(marked)


def read_paths(
    record: Column,
    text_paths: Sequence[str],
    array_paths: Sequence[str] = (),
    typed_schema: StructType = EMPTY_SCHEMA,
) -> Column:
    """Extract dotted paths from a marked JSON object into a struct with fields named by path.

    `text_paths` are read as strings, `array_paths` as string arrays, and the fields of
    `typed_schema` as their declared types. Missing, null or mistyped values yield null.
    """
    schema = _nested_schema(
        dict.fromkeys(text_paths, TEXT) | dict.fromkeys(array_paths, TEXTS)
    )

    def flatten(parsed: Column) -> Column:
        values = array(*(_get_nested_field(parsed, path) for path in text_paths))
        return let(
            transform(values, as_written),
            lambda unmarked: F.struct(
                *(unmarked[i].alias(path) for i, path in enumerate(text_paths)),
                *(
                    transform(_get_nested_field(parsed, path), as_written).alias(path)
                    for path in array_paths
                ),
            ),
        )

    path_values = let(from_json(record, schema), flatten)
    if not typed_schema.names:
        return path_values
    combined = F.struct(
        path_values.alias("paths"),
        from_json(record, _marked_type(typed_schema)).alias("typed"),
    )
    return let(
        combined,
        lambda parsed: F.struct(
            *(
                parsed["paths"][path].alias(path)
                for path in (*text_paths, *array_paths)
            ),
            *(
                _unmark(parsed["typed"][field.name], field.dataType).alias(field.name)
                for field in typed_schema
            ),
        ),
    )


def value_types(record: Column) -> Column:
    """Return a (field, json_type) pair for each top-level key of a marked JSON object."""

    def infer_field_type(entry: Column) -> Column:
        value = entry["value"]
        type_by_prefix = {
            "s": "string",
            "{": "object",
            "[": "array",
            "t": "boolean",
            "f": "boolean",
        }
        cases = [
            (type_name, value.startswith(prefix))
            for prefix, type_name in type_by_prefix.items()
        ]
        cases = [
            ("null", value.isNull()),
            ("number", value.startswith(f"s{_NUMBER_MARKER}")),
            *cases,
        ]
        json_type = first_matching_label(cases, default="number")
        field = substr(entry["key"], lit(2))
        return F.struct(field.alias("field"), json_type.alias("json_type"))

    def keep_last_per_key(entries: Column) -> Column:
        reversed_keys = reverse(entries["key"])
        return F.filter(
            entries,
            lambda entry, i: array_position(reversed_keys, entry["key"])
            == size(entries) - i,
        )

    # Prefix every string, including keys, with 's' so a value's first character identifies its type.
    prefixed = regexp_replace(record, f'"({_STRING_CONTENT})"', '"s$1"')
    entries = map_entries(from_json(prefixed, "map<string, string>"))
    return transform(let(entries, keep_last_per_key), infer_field_type)


def _nested_schema(type_by_path: dict[str, DataType]) -> StructType:
    children_by_field: dict[str, dict[str, DataType]] = {}
    for path, data_type in type_by_path.items():
        name, _, subpath = path.partition(".")
        children_by_field.setdefault(name, {})[subpath] = data_type
    return build_schema(
        **{
            name: children[""] if "" in children else _nested_schema(children)
            for name, children in children_by_field.items()
        }
    )


def _get_nested_field(struct: Column, path: str) -> Column:
    for name in path.split("."):
        struct = struct[name]
    return struct


def _parse_strict(
    text: Column,
    data_type: DataType,
    sentinel_template: str,
    get_sentinel: Callable[[Column], Column],
) -> Column:
    """Mark and parse `text`, returning null unless it is exactly one valid `data_type` value.

    Spark's parser stops after the first value and ignores trailing content. To detect this, the
    text is wrapped in an array and followed by a sentinel: its own hash, formatted as `data_type`
    using `sentinel_template`. If the second element holds the sentinel, all input was consumed.
    """
    sentinel = xxhash64(text).cast("string")
    marked = regexp_replace(
        text, rf"\G({_UP_TO_NUMBER})({_NUMBER})", f'$1"{_NUMBER_MARKER}$2"'
    )
    before_sentinel, after_sentinel = f",{sentinel_template}]}}".split("%s")
    wrapped = concat(
        lit(f'{{"{_NUMBER_MARKER}":['),
        marked,
        lit(before_sentinel),
        sentinel,
        lit(after_sentinel),
    )
    wrapper_schema = build_schema(**{_NUMBER_MARKER: ArrayType(data_type)}, damage=TEXT)

    def unwrap(parsed: Column) -> Column:
        is_valid = parsed["damage"].isNull() & (
            get_sentinel(get(parsed[_NUMBER_MARKER], 1)) == sentinel
        )
        return when(is_valid, get(parsed[_NUMBER_MARKER], 0))

    options = _STRICT_JSON_OPTIONS | {"columnNameOfCorruptRecord": "damage"}
    return let(from_json(wrapped, wrapper_schema, options), unwrap)


def _marked_type(data_type: DataType) -> DataType:
    """Recursively replace fractional types with strings, as their values arrive as marked strings."""
    if isinstance(data_type, StructType):
        return build_schema(
            **{field.name: _marked_type(field.dataType) for field in data_type}
        )
    if isinstance(data_type, ArrayType):
        return ArrayType(_marked_type(data_type.elementType))
    if isinstance(data_type, MapType):
        return MapType(data_type.keyType, _marked_type(data_type.valueType))
    return TEXT if isinstance(data_type, FractionalType) else data_type


def _unmark(value: Column, data_type: DataType) -> Column:
    """Convert a value from `_marked_type(data_type)` back to `data_type`."""
    if isinstance(data_type, StructType):
        fields = [
            _unmark(value[field.name], field.dataType).alias(field.name)
            for field in data_type
        ]
        return when(value.isNotNull(), F.struct(*fields))
    if isinstance(data_type, ArrayType):
        return transform(value, lambda element: _unmark(element, data_type.elementType))
    if isinstance(data_type, MapType):
        return transform_values(
            value, lambda _, element: _unmark(element, data_type.valueType)
        )
    return (
        as_written(value).try_cast(data_type)
        if _marked_type(data_type) == TEXT
        else value
    )
