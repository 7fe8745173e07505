"""Strict parsing of strings into declared types.

Spark's casts accept whitespace, plus signs, exponents and partial dates. These indicate a
malformed delivery, so values must match the expected format exactly before they are cast.
"""

from pyspark.sql import Column
from pyspark.sql.functions import lit, regexp_extract, try_to_binary, when
from pyspark.sql.types import (
    BinaryType,
    BooleanType,
    DataType,
    DecimalType,
    IntegralType,
    StringType,
    TimestampNTZType,
)

_DATE_PATTERN = r"(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}"
_TIME_PATTERN = r"[0-9]{2}:[0-9]{2}:[0-9]{2}(?:\.[0-9]{1,6})?"

_TYPE_PATTERNS = {
    IntegralType: r"-?[0-9]+",
    DecimalType: r"-?[0-9]+(?:\.[0-9]+)?",
    TimestampNTZType: f"{_DATE_PATTERN} {_TIME_PATTERN}",
    BooleanType: "true|false",
}


def parse_as(text: Column, data_type: DataType) -> Column:
    """Parse `text` as `data_type`, returning null if it is malformed or out of range.

    Decimals are rounded half up to their scale. Binary values must be base64-encoded.
    """
    if isinstance(data_type, StringType):
        return text
    if isinstance(data_type, BinaryType):
        return try_to_binary(text, lit("base64"))
    for type_class, pattern in _TYPE_PATTERNS.items():
        if isinstance(data_type, type_class):
            return when(text.rlike(rf"\A(?:{pattern})\z"), text.try_cast(data_type))
    raise TypeError(f"no text form is defined for {data_type.simpleString()}")


def parse_utc_time(text: Column) -> Column:
    """Parse a string like `2024-06-13T05:19:57.307Z` as TIMESTAMP_NTZ, ignoring the session time zone."""
    return regexp_extract(text, rf"\A({_DATE_PATTERN}T{_TIME_PATTERN})Z\z", 1).try_cast(
        TimestampNTZType()
    )
