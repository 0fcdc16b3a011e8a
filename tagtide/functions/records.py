"""Field serialization and parsing for the delimited record format."""

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql.functions import (
    call_function,
    coalesce,
    concat,
    lit,
    regexp_extract,
    struct,
    substring_index,
    when,
)
from pyspark.sql.types import DataType

from tagtide.functions.columns import ColumnOrName, as_column, alias_columns
from tagtide.functions.times import RECORD_DATE_FORMAT, format_utc, parse_feed_date
from tagtide.schemas import LONG, RECORD_DELIMITER, TIMESTAMP

NULL_FIELD = "null"

_DECIMAL_PATTERN = r"(-?\d+(?:\.\d+)?)"
_GEO_LOCATION_PATTERN = (
    rf"\AGeoLocation\{{latitude={_DECIMAL_PATTERN}, longitude={_DECIMAL_PATTERN}\}}\z"
)

# Enough optional decimal places for the smallest double, so coordinates never need scientific notation.
_PLAIN_DECIMAL_FORMAT = "0.0" + "#" * 339


def parse_field(text: Column, data_type: DataType) -> Column:
    """Parse a field as ``data_type``, returning null for the literal ``null`` or an unparseable value."""
    if data_type == LONG:
        return when(text.rlike(r"\A-?\d+\z"), text.try_cast(LONG))
    if data_type == TIMESTAMP:
        return parse_feed_date(text)
    return when(text != NULL_FIELD, text)


def format_field(value: Column, data_type: DataType) -> Column:
    """Serialize a field to a string. Timestamps are formatted in UTC and truncated to seconds."""
    text = (
        format_utc(value, RECORD_DATE_FORMAT)
        if data_type == TIMESTAMP
        else value.cast("string")
    )
    return coalesce(text, lit(NULL_FIELD))


def extract_post_id(payload: ColumnOrName) -> Column:
    """Extract the post ID from a record's first field. This works even if an extra delimiter shifts later fields."""
    first_field = substring_index(
        as_column(payload).cast("string"), RECORD_DELIMITER, 1
    )
    return parse_field(first_field, LONG)


def format_geo_location(geo: ColumnOrName) -> Column:
    """Coordinates as ``GeoLocation{latitude=12.5, longitude=-3.0}``, or null if one is missing."""
    latitude, longitude = (
        call_function("format_number", as_column(geo)[axis], lit(_PLAIN_DECIMAL_FORMAT))
        for axis in ("latitude", "longitude")
    )
    return concat(
        lit("GeoLocation{latitude="), latitude, lit(", longitude="), longitude, lit("}")
    )


def parse_geo_location(
    text: ColumnOrName, prepare: Callable[[Column], Column] = lambda x: x
) -> Column:
    """Parse a location field into a ``latitude``/``longitude`` struct. Both are null if the field is malformed.

    ``prepare`` optionally transforms each coordinate string before it is rounded by the cast to double.
    """
    latitude, longitude = (
        prepare(regexp_extract(text, _GEO_LOCATION_PATTERN, group)).try_cast("double")
        for group in (1, 2)
    )
    return struct(*alias_columns(latitude=latitude, longitude=longitude))
