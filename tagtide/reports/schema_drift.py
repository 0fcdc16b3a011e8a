"""Schema drift detection: compare observed keys and JSON types with the declared schema.

Payloads are parsed as string-to-string maps, which would make ``"1"`` and ``1`` indistinguishable. Every JSON string
is therefore prefixed with a marker before parsing, so the first character of a value identifies its type.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_contains,
    array_distinct,
    array_position,
    char,
    coalesce,
    col,
    concat,
    count,
    create_map,
    explode,
    flatten,
    from_json,
    greatest,
    lit,
    map_keys,
    map_values,
    nullifzero,
    reverse,
    size,
    struct,
    substr,
    substring,
    transform,
    try_element_at,
    when,
    zip_with,
)
from pyspark.sql.types import MapType, StructType

from tagtide.functions.columns import with_pushdown_barrier, alias_columns
from tagtide.functions.json_text import STRING_MARKER, mark_strings, parse_json
from tagtide.schemas import POST, STRING

_JSON_OBJECT_TYPE = MapType(STRING, STRING)
_TYPE_BY_FIRST_CHAR = {
    STRING_MARKER: "string",
    "9": "number",
    "t": "boolean",
    "f": "boolean",
    "n": "null",
    "{": "object",
    "[": "array",
}


def detect_schema_drift(messages: DataFrame, schema: StructType = POST) -> DataFrame:
    """Count well-formed messages by field path and JSON type, and flag whether ``schema`` declares each field.

    Covers top-level keys and the direct children of the top-level structs in ``schema``. For duplicate keys
    within an object, the last value is used.
    """
    struct_fields = [
        field for field in schema if isinstance(field.dataType, StructType)
    ]
    nested_paths = [
        f"{field.name}.{name}"
        for field in struct_fields
        for name in field.dataType.names
    ]
    is_declared = col("field_path").isin(schema.names + nested_paths)

    prefixes = lit(["", *(f"{field.name}." for field in struct_fields)])
    typed_paths = flatten(array_compact(zip_with("outlines", prefixes, _typed_paths)))
    type_lookup = create_map(
        *(lit(part) for entry in _TYPE_BY_FIRST_CHAR.items() for part in entry)
    )
    return (
        _count_schema_signatures(messages, [field.name for field in struct_fields])
        .withColumn("field", explode(array_distinct(typed_paths)))
        .withColumn("field_path", substr("field", lit(2)))
        .withColumn("json_type", type_lookup[substring("field", 1, 1)])
        .groupBy("field_path", "json_type", is_declared.alias("declared"))
        .agg(
            F.sum("messages").alias("messages"),
            F.min("first_logged").alias("first_logged"),
        )
    )


def _count_schema_signatures(messages: DataFrame, struct_names: list[str]) -> DataFrame:
    """Count messages by schema signature (``outlines``). Signatures have low cardinality, so later steps are cheap."""
    marked_payload = mark_strings(col("payload").cast("string"))
    objects = array(
        "top", *(_get_nested_object(col("top"), name) for name in struct_names)
    )
    return (
        messages.withColumn(
            "top", with_pushdown_barrier(parse_json(marked_payload, _JSON_OBJECT_TYPE))
        )
        .groupBy(transform(objects, _schema_signature).alias("outlines"))
        .agg(count("*").alias("messages"), F.min("logged_at").alias("first_logged"))
    )


def _get_nested_object(root: Column, name: str) -> Column:
    """Return the object under the last occurrence of top-level key ``name``, or null if there is none."""
    index_from_end = nullifzero(
        array_position(reverse(map_keys(root)), STRING_MARKER + name)
    ).cast("int")
    value = try_element_at(map_values(root), -index_from_end)
    return from_json(when(value.startswith("{"), value), _JSON_OBJECT_TYPE)


def _schema_signature(json_object: Column) -> Column:
    """Return an object's keys and type codes: each value's first character, with 9 for numbers and n for nulls."""

    def get_type_code(value: Column) -> Column:
        return greatest(F.ascii(coalesce(value, lit("n"))), lit(ord("9")))

    type_codes = transform(map_values(json_object), get_type_code)
    return struct(*alias_columns(keys=map_keys(json_object), initials=type_codes))


def _typed_paths(outline: Column, prefix: Column) -> Column:
    """Return a signature's field paths prefixed with their type codes, keeping the last of any duplicate keys."""
    keys = outline["keys"]

    def format_typed_path(key: Column, type_code: Column) -> Column:
        return concat(char(type_code), prefix, substr(key, lit(len(STRING_MARKER) + 1)))

    def is_last_occurrence(_: Column, index: Column) -> Column:
        return ~array_contains(F.slice(keys, index + 2, size(keys)), keys[index])

    paths = zip_with(keys, outline["initials"], format_typed_path)
    return when(array_distinct(keys) == keys, paths).otherwise(
        F.filter(paths, is_last_occurrence)
    )
