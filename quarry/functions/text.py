"""Text clean-up for typed-in labels such as priorities, statuses and segments."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Characters removed at both ends of a label: space, tab, newline, carriage return,
# form feed and vertical tab.
WHITESPACE = " \t\n\r\f\v"


def trimmed(col: str | Column) -> Column:
    """The value with white space removed at both ends."""
    return F.trim(F.col(col) if isinstance(col, str) else col, F.lit(WHITESPACE))


def normalized_label(col: str | Column) -> Column:
    """Trimmed, lower-cased value; null when null or empty after trimming."""
    value = F.lower(trimmed(col))
    return F.when(value != F.lit(""), value)


# One or more white-space characters inside a value (same set as WHITESPACE).
_INNER_RUN = r"[ \t\n\r\f\x0B]+"


def collapsed(col: str | Column) -> Column:
    """Trimmed value with each inner run of white space replaced by one space; null
    when null or empty after trimming."""
    value = F.regexp_replace(trimmed(col), _INNER_RUN, " ")
    return F.when(value != F.lit(""), value)
