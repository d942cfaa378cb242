"""Serialization and parsing of JSON results that map names to counts."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    array_join,
    arrays_zip,
    collect_list,
    concat,
    exists,
    from_json,
    isnull,
    lit,
    map_from_entries,
    regexp_extract_all,
    sort_array,
    struct,
    to_json,
    transform,
    when,
)

# The subset of the JSON grammar (RFC 8259) allowed in a result.
_SPACE = r"[ \t\r\n]*+"
_STRING = r'"(?:[^"\\\x00-\x1F]++|\\["\\/bfnrt]|\\u[0-9a-fA-F]{4})*+"'
_INTEGER = "-?(?:0|[1-9][0-9]*+)"
_MEMBER = f"({_STRING}){_SPACE}:{_SPACE}({_INTEGER}){_SPACE}"
_OBJECT = rf"\A{_SPACE}\{{{_SPACE}(?:{_MEMBER}(?:,{_SPACE}{_MEMBER})*+)?\}}{_SPACE}\z"


def counts_to_json(name: Column, count: Column, order: Column | None = None) -> Column:
    """Aggregate rows with unique names into one compact JSON object.

    Entries are sorted by ``order``, if given, then by the UTF-8 bytes of their names. Each group is
    collected into a single value, so use this for low-cardinality groups such as header columns.
    """
    entry = struct(name.alias("name"), count.alias("n")).alias("entry")
    ranked = collect_list(
        struct((lit(0) if order is None else order).alias("rank"), entry)
    )
    return to_json(map_from_entries(sort_array(ranked)["entry"]))


def parse_counts(text: Column) -> Column:
    """Parse a JSON object into ``array<struct<name, n>>``, preserving order and duplicate keys.

    Return null unless the entire text is one strict JSON object of 64-bit integers. ``from_json``
    alone is too lenient: it accepts trailing text, single quotes and null values.
    """
    quoted_names = array_join(regexp_extract_all(text, lit(_MEMBER), 1), ",")
    names = from_json(concat(lit("["), quoted_names, lit("]")), "array<string>")
    counts = transform(
        regexp_extract_all(text, lit(_MEMBER), 2),
        lambda digits: digits.try_cast("bigint"),
    )
    entries = arrays_zip(names, counts).cast("array<struct<name:string,n:bigint>>")
    return when(text.rlike(_OBJECT) & ~exists(counts, isnull), entries)
