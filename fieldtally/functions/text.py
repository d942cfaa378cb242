"""Line and token splitting. Empty tokens are kept; no trimming, case folding or normalization."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import lit, replace, size, split


def line_tokens(line: Column) -> Column:
    """Split a line on the space character only: k spaces produce k + 1 tokens."""
    return split(line, " ", -1)


def text_tokens(text: Column) -> Column:
    """Split multiline text on every space and line ending."""
    return line_tokens(replace(_normalize_line_endings(text), lit("\n"), lit(" ")))


def split_lines(text: Column) -> Column:
    """Split text into lines. Text after the last line ending counts as a line only if non-empty."""
    lines = split(_normalize_line_endings(text), "\n", -1)
    has_trailing_empty = (text == "") | text.endswith("\n") | text.endswith("\r")
    return F.slice(lines, 1, size(lines) - has_trailing_empty.cast("int"))


def _normalize_line_endings(text: Column) -> Column:
    lf = lit("\n")
    return replace(replace(text, lit("\r\n"), lf), lit("\r"), lf)
