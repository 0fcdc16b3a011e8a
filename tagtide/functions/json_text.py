"""Strict JSON parsing."""

import secrets
from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    concat,
    forall,
    from_json,
    get,
    lit,
    map_keys,
    regexp_replace,
    size,
    substr,
    when,
)
from pyspark.sql.types import ArrayType, DataType, MapType, StructType

from tagtide.schemas import STRING, struct

STRING_MARKER = "s"

_STRING_PATTERN = r'"((?:[^"\\]++|\\.)*+")'
_MARKED_STRING_PATTERN = f'"{STRING_MARKER}{_STRING_PATTERN[1:]}'

_STRICT_JSON_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": "error",
}

# The envelope is {"<sentinel>": {"body": [<text>], "<sentinel>": null}}.
# The sentinel key is random, so input cannot forge it to close the envelope early.
_SENTINEL_KEY = secrets.token_hex(6)
_ENVELOPE_PREFIX = f'{{"{_SENTINEL_KEY}":{{"body":['
_ENVELOPE_SUFFIX = f'],"{_SENTINEL_KEY}":null}}}}'


def parse_json(text: Column, data_type: DataType) -> Column:
    """Parse ``text`` as exactly one JSON value of ``data_type``, returning null for any other input.

    A field that is missing, has the wrong type or overflows becomes null without affecting other fields.

    ``from_json`` alone ignores trailing content after the first value, and reports type mismatches and
    syntax errors the same way. The text is therefore wrapped in an envelope that is valid only if there is no
    trailing content. The few rows that report an error are reparsed as strings to distinguish the two cases.
    """
    envelope = concat(lit(_ENVELOPE_PREFIX), text, lit(_ENVELOPE_SUFFIX))

    def parse_as(element_type: DataType) -> Column:
        schema = struct(
            **{_SENTINEL_KEY: MapType(STRING, ArrayType(element_type))}, error=STRING
        )
        return from_json(envelope, schema, _STRICT_JSON_OPTIONS)

    def is_single_value(parsed: Column) -> Column:
        return (
            _is_valid_envelope(parsed)
            | _null_unless(parse_as(STRING), _is_valid_envelope).isNotNull()
        )

    return get(
        _null_unless(parse_as(data_type), is_single_value)[_SENTINEL_KEY]["body"], 0
    )


def parse_json_objects(text: Column, schema: StructType) -> Column:
    """Parse a JSON object or array of objects into an array of structs. Any other input returns ``[null]``."""

    def has_only_objects(items: Column) -> Column:
        return forall(items, lambda item: item.isNotNull())

    parsed_array = _null_unless(parse_json(text, ArrayType(schema)), has_only_objects)
    return coalesce(
        when(text.rlike(r"\A\s*\["), parsed_array), array(parse_json(text, schema))
    )


def mark_strings(text: Column) -> Column:
    """Prefix every string value and key in JSON text with :data:`STRING_MARKER`.

    This keeps JSON strings distinguishable from other types after values are parsed as ``StringType``.
    """
    return regexp_replace(text, _STRING_PATTERN, f'"{STRING_MARKER}$1')


def unmark_strings(value: Column) -> Column:
    """Strip markers from a value parsed as text, returning a string's content or any other type's original JSON."""
    is_string = value.startswith(STRING_MARKER)
    content = substr(value, lit(len(STRING_MARKER) + 1))
    return when(is_string, content).otherwise(
        regexp_replace(value, _MARKED_STRING_PATTERN, '"$1')
    )


def _is_valid_envelope(envelope: Column) -> Column:
    has_expected_keys = map_keys(envelope[_SENTINEL_KEY]) == lit(
        ["body", _SENTINEL_KEY]
    )
    return (
        envelope["error"].isNull()
        & has_expected_keys
        & (size(envelope[_SENTINEL_KEY]["body"]) == 1)
    )


def _null_unless(value: Column, predicate: Callable[[Column], Column]) -> Column:
    """Return ``value`` if it satisfies ``predicate``, else null. Unlike ``when``, this evaluates it only once."""
    return get(F.filter(array(value), predicate), 0)
