"""Strict parsing and type inference for string columns.

Spark's casts accept padding, exponents and partial dates. These expressions accept a value only
if the entire string is in canonical format. Invalid values parse to null instead of raising.
"""

from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, instr, lit, octet_length, replace, when
from pyspark.sql.types import (
    BooleanType,
    DataType,
    DateType,
    FractionalType,
    IntegralType,
    StringType,
    TimestampNTZType,
)

_BOOLEAN = "(?i:true|false)"
_INTEGER = "[+-]?[0-9]{1,18}"
_DECIMAL = r"[+-]?[0-9]++(?:\.[0-9]++)?"
_MEASURE = r"[+-]?[0-9]{1,12}(?:\.[0-9]{1,6})?"
_DATE = "(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}"
_TIMESTAMP = _DATE + " (?:[01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9]"

# The pattern a field must match to be parsed as each declared type.
_TYPE_PATTERNS = (
    (BooleanType, _BOOLEAN),
    (IntegralType, "-?[0-9]{1,18}"),
    (FractionalType, _DECIMAL),
    (DateType, _DATE),
    (TimestampNTZType, _TIMESTAMP),
)

# One bit flag per inferable type, in order of precedence.
TYPE_BITS = {"boolean": 1, "integer": 2, "decimal": 4, "date": 8, "timestamp": 16}


def matches(text: Column, pattern: str) -> Column:
    """Check whether the entire string matches a regular expression."""
    return text.rlike(rf"\A(?:{pattern})\z")


def parse_as(text: Column, data_type: DataType) -> Column:
    """Parse a string as ``data_type``, returning null if it is not valid for that type."""
    if isinstance(data_type, StringType):
        return text
    for type_cls, pattern in _TYPE_PATTERNS:
        if isinstance(data_type, type_cls):
            return when(matches(text, pattern), text.try_cast(data_type))
    raise ValueError(f"fields cannot be extracted as {data_type.simpleString()}")


def parse_measure(text: Column) -> Column:
    """Parse a number with up to 12 integer digits and 6 decimal places as a double.

    Return null for anything else. Longer numbers are assumed to be IDs.
    """
    return when(_is_measure(text), text.try_cast("double"))


def as_millionths(text: Column) -> Column:
    """Parse the same numbers as ``parse_measure`` into exact 64-bit integers scaled by 10^6."""
    dot_position = instr(text, ".")
    scale = when(dot_position > 0, octet_length(text) - dot_position).otherwise(0)
    unscaled = replace(text, lit(".")).try_cast("bigint")
    return when(_is_measure(text), unscaled * F.pow(10, 6 - scale).cast("bigint"))


def from_millionths(millionths: Column) -> Column:
    """Convert a fixed-point value in millionths to the nearest double."""
    return (millionths / Decimal(10**6)).cast("double")


def is_decimal(text: Column) -> Column:
    """Check whether a string is a plain number of any length, with optional sign and fraction."""
    return matches(text, _DECIMAL)


def compatible_type_mask(text: Column, long_decimals: bool = True) -> Column:
    """Return the ``TYPE_BITS`` mask of the types compatible with a value.

    Aggregate with ``bit_and`` to get the mask for a column. If ``long_decimals`` is false, the
    integer part of a decimal has the same digit limit as an integer.
    """
    decimal_pattern = _DECIMAL if long_decimals else rf"{_INTEGER}(?:\.[0-9]++)?"
    is_valid_date = text.try_cast("date").isNotNull()
    boolean_mask = when(matches(text, _BOOLEAN), TYPE_BITS["boolean"]).otherwise(0)
    return (
        when(~_may_be_numeric(text), boolean_mask)
        .when(matches(text, _INTEGER), TYPE_BITS["integer"] | TYPE_BITS["decimal"])
        .when(matches(text, decimal_pattern), TYPE_BITS["decimal"])
        .when(matches(text, _DATE) & is_valid_date, TYPE_BITS["date"])
        .when(matches(text, _TIMESTAMP) & is_valid_date, TYPE_BITS["timestamp"])
        .otherwise(0)
    )


def preferred_type(mask: Column) -> Column:
    """Return the highest-precedence type in ``mask``: ``string`` if none, ``empty`` if null."""
    candidates = [
        when(mask.bitwiseAND(bit) != 0, name) for name, bit in TYPE_BITS.items()
    ]
    return when(mask.isNull(), "empty").otherwise(coalesce(*candidates, lit("string")))


def _is_measure(text: Column) -> Column:
    return _may_be_numeric(text) & matches(text, _MEASURE)


def _may_be_numeric(text: Column) -> Column:
    """Cheaply pre-check the first character: signs and digits sort from ``+`` to before ``:``."""
    return (text >= "+") & (text < ":")
