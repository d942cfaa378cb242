"""Raw and quote-aware parsing of delimited text.

Raw parsing splits on every separator and treats quotes as ordinary characters; profiling uses it
because it never rejects a line. Quote-aware parsing follows RFC 4180 strictly; extraction uses it
because a lenient parser would silently shift values into the wrong column.
"""

import re

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    concat,
    length,
    lit,
    octet_length,
    regexp_extract_all,
    replace,
    split,
    substring,
    substring_index,
    transform,
    when,
)

# Possessive quantifiers keep Java regex matching linear and avoid stack overflows on long fields.
# Each comma in these patterns is a placeholder for the separator.
_FIELD = r'(?:(?:"[^"]*+")++|[^,"\r\n]*+)'
_RECORD = rf"\A{_FIELD}(?:,{_FIELD})*+\z"
_DOCUMENT = rf"\A{_FIELD}(?:[,\r\n]{_FIELD})*+\z"
_RAW_RECORD = r'(?:"[^"]*+"|[^"\r\n]++)++'


def split_fields(line: Column, sep: str = ",") -> Column:
    """Split on every literal ``sep``. Empty fields are kept, so a blank line has one field."""
    if not sep:
        raise ValueError("the separator must not be empty")
    return split(line, re.escape(sep), -1)


def field_count(line: Column, sep: str = ",") -> Column:
    """Count the fields ``split_fields`` would return, without building the array."""
    separator_bytes = octet_length(line) - octet_length(replace(line, lit(sep)))
    return (separator_bytes / len(sep.encode())).cast("int") + 1


def field_at(line: Column, position: int) -> Column:
    """Return one comma-separated field without a full split, or null if the line is too short."""
    field = substring_index(substring_index(line, ",", position + 1), ",", -1)
    return (
        when(substring_index(line, ",", position) != line, field) if position else field
    )


def is_csv_record(line: Column, sep: str = ",") -> Column:
    """Check that each field either has no quotes or is fully quoted with inner quotes doubled."""
    return ~line.contains('"') | line.rlike(_RECORD.replace(",", re.escape(sep)))


def is_csv_document(body: Column) -> Column:
    """Check that an entire file follows the CSV quoting rules. Quoted fields may span lines."""
    return ~body.contains('"') | body.rlike(_DOCUMENT)


def split_csv_records(body: Column) -> Column:
    """Split a well-formed file into non-empty records, preserving quotes."""
    return regexp_extract_all(body, lit(_RAW_RECORD), 0)


def parse_csv_fields(record: Column, sep: str = ",") -> Column:
    """Parse a well-formed record into an array of unquoted fields."""
    unquoted = transform(_split_raw_fields(record, sep), _unquote)
    return when(record.contains('"'), unquoted).otherwise(split_fields(record, sep))


def csv_tail(record: Column, offset: Column, sep: str = ",") -> Column:
    """Return the raw text of a well-formed record after its first ``offset`` fields."""
    return array_join(
        F.slice(_split_raw_fields(record, sep), offset + 1, length(record)), sep
    )


def _split_raw_fields(record: Column, sep: str) -> Column:
    pattern = f"({_FIELD}),".replace(",", re.escape(sep))
    return regexp_extract_all(concat(record, lit(sep)), lit(pattern), 1)


def _unquote(field: Column) -> Column:
    inner = substring(field, lit(2), length(field) - 2)
    return when(field.startswith('"'), replace(inner, lit('""'), lit('"'))).otherwise(
        field
    )
