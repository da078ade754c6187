"""Lenient numeric casts for float text and doubles.

Order counts arrive as float text ('7.0'), sometimes as plain integers, blanks
or junk.  Spark's string-to-double cast also takes 'NaN', 'Infinity' and Java
suffixes such as '2d', so the text is first checked against a plain decimal
number with an optional exponent.  Doubles become integers by truncation toward
zero; values outside the int range become null instead of failing under ANSI
mode.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A decimal number with optional sign, fraction and exponent, allowing white
# space around it: '7.0', ' 7.0', '12', '-1.0', '1e1', '.5'.
NUMBER_TEXT_PATTERN = r"^\s*[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?\s*$"


def _as_col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def text_to_double(c: Column | str) -> Column:
    """Double from number text; null for blanks, 'NaN' and anything non-numeric."""
    c = _as_col(c)
    return F.when(c.rlike(NUMBER_TEXT_PATTERN), F.trim(c).try_cast("double"))


def double_to_int(c: Column | str) -> Column:
    """Int by truncation toward zero; null for null, NaN, infinities and overflow."""
    c = _as_col(c)
    return F.when(~F.isnan(c), c.try_cast("int"))


def text_to_int(c: Column | str) -> Column:
    """Int from float text by truncation: '4.9' is 4, '1e1' is 10, 'abc' is null."""
    return double_to_int(text_to_double(c))


def to_int(c: Column | str, source_type: str) -> Column:
    """Lenient int cast chosen by the column's Spark type name."""
    c = _as_col(c)
    if source_type == "string":
        return text_to_int(c)
    if source_type in ("double", "float"):
        return double_to_int(c)
    return c.try_cast("int")


def is_whole_number(d: Column) -> Column:
    """True when a double is finite and equal to a whole number."""
    finite = ~F.isnan(d) & (F.abs(d) != F.lit(float("inf")))
    return finite & (d == F.floor(d))
