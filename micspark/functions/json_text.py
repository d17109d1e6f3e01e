"""JSON parsing for string columns, using Arrow UDFs.

The parsers return null unless the input is exactly one well-formed UTF-8 document, and they preserve
source values. See ``strict_json``.
"""

from collections import Counter
from collections.abc import Callable
from typing import Any

import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql.functions import (
    arrow_udf,
    coalesce,
    expr,
    lit,
    schema_of_variant,
    substring_index,
    transform,
    try_element_at,
    try_parse_json,
    when,
)
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import ArrayType, DataType, StructType

from micspark.functions import strict_json
from micspark.schemas import VARIANT, INT, LONG, TEXT, struct

# Maps a variant's SQL type to its JSON type. Unlisted types are numbers.
_JSON_TYPES = "map('STRING', 'string', 'BOOLEAN', 'boolean', 'ARRAY', 'array', 'OBJECT', 'object', 'VOID', 'null')"

# Approximate bytes to parse at a time, since Python objects use far more memory than their JSON text.
_BATCH_BYTES = 1024 * 1024


def is_json(text: Column) -> Column:
    """Return whether the text is exactly one valid JSON document."""
    return _apply_parser(
        text, lambda document: strict_json.type_name(strict_json.load(document)), TEXT
    ).isNotNull()


def parse_object_array(text: Column, schema: StructType) -> Column:
    """Parse a JSON array of objects, selecting the fields in ``schema``. Return null for any other input.

    Fields must be strings or variants. In string fields, non-string values are serialized as JSON.
    """
    extract_fields = _make_field_extractor(schema)
    objects = _apply_parser(
        text,
        lambda document: list(map(extract_fields, _extract_objects(document))),
        ArrayType(_to_string_schema(schema)),
    )
    return transform(
        objects, lambda struct_col: _parse_variant_fields(struct_col, schema)
    )


def parse_object_fields(text: Column, schema: StructType) -> Column:
    """Parse one JSON object, handling fields as in ``parse_object_array``. Return null for any other input."""
    extract_fields = _make_field_extractor(schema)

    def parse_object(document: str) -> tuple[str | None, ...] | None:
        return (
            extract_fields(item)
            if isinstance(item := strict_json.load(document), dict)
            else None
        )

    return _parse_variant_fields(
        _apply_parser(text, parse_object, _to_string_schema(schema)), schema
    )


def count_objects(text: Column) -> Column:
    """Return the length of a JSON array of objects, or null for any other input."""
    return _apply_parser(text, lambda document: len(_extract_objects(document)), INT)


def count_field_types(text: Column) -> Column:
    """Count the ``objects`` in a JSON array of objects by top-level ``field`` and ``json_type``."""

    def count_types(document: str) -> list[tuple[str, str, int]]:
        members = (
            member for item in _extract_objects(document) for member in item.items()
        )
        type_counts = Counter(
            (key, strict_json.type_name(value)) for key, value in members
        )
        return [
            (strict_json.as_text(key), type_name, count)
            for (key, type_name), count in type_counts.items()
        ]

    return _apply_parser(
        text, count_types, ArrayType(struct(field=TEXT, json_type=TEXT, objects=LONG))
    )


def parse_response_items(http_status: Column, body: Column) -> Column:
    """Return each item in a service response as single-line JSON, or null if the request failed.

    A request succeeded if its status is 200 and its body is valid JSON. Items come from the top-level array
    or the ``data`` array; any other JSON returns an empty array.
    """
    return _apply_parser(
        when(http_status == 200, body), strict_json.answer_items, ArrayType(TEXT)
    )


def json_type(value: Column) -> Column:
    """Return a variant's JSON type: 'string', 'number', 'boolean', 'array', 'object' or 'null'."""
    sql_type = coalesce(substring_index(schema_of_variant(value), "<", 1), lit("VOID"))
    return coalesce(try_element_at(expr(_JSON_TYPES), sql_type), lit("number"))


def json_string(value: Column) -> Column:
    """Return a variant's string value, or null if it is not a JSON string."""
    return when(json_type(value) == "string", value.cast("string"))


def _apply_parser(
    text: Column, parser: Callable[[str], Any], return_type: DataType
) -> Column:
    """Apply ``parser`` to each value in an Arrow UDF, returning null for malformed input."""
    arrow_type = to_arrow_type(return_type)

    def try_parse(document: bytes | None) -> Any:
        try:
            return parser((document or b"").decode())
        except strict_json.PARSE_ERRORS:
            return None

    def read_json(documents: pa.Array) -> pa.Array:
        batch_size = len(documents) * _BATCH_BYTES // (documents.nbytes + 1) + 1
        batches = (
            documents[start : start + batch_size]
            for start in range(0, len(documents) + 1, batch_size)
        )
        return pa.concat_arrays(
            [
                pa.array(list(map(try_parse, batch.to_pylist())), arrow_type)
                for batch in batches
            ]
        )

    return arrow_udf(read_json, return_type)(text.cast("binary"))


def _extract_objects(document: str) -> list[dict[str, Any]]:
    items = strict_json.load(document)
    if not isinstance(items, list) or not all(isinstance(item, dict) for item in items):
        raise ValueError("Not an array of objects")
    return items


def _make_field_extractor(
    schema: StructType,
) -> Callable[[dict[str, Any]], tuple[str | None, ...]]:
    converters_by_type = {VARIANT: strict_json.dump, TEXT: strict_json.as_text}
    field_converters = [
        (field.name, converters_by_type[field.dataType]) for field in schema
    ]
    return lambda item: tuple(
        [convert(item.get(name)) for name, convert in field_converters]
    )


def _to_string_schema(schema: StructType) -> StructType:
    return struct(**dict.fromkeys(schema.names, TEXT))


def _parse_variant_fields(struct_col: Column, schema: StructType) -> Column:
    for name in (field.name for field in schema if field.dataType == VARIANT):
        struct_col = struct_col.withField(name, try_parse_json(struct_col[name]))
    return struct_col
