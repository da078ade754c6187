"""Word columns: words are runs of characters other than ASCII white space."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

#: One word, as a regular expression.
WORD = r"[^\x20\x09-\x0D]+"


def text_or_empty(column: str = "text") -> Column:
    """The text column as a string, null as an empty text."""
    return F.coalesce(F.col(column).cast("string"), F.lit(""))


def words(column: str = "text") -> Column:
    """The words of a text, in order."""
    return F.regexp_extract_all(text_or_empty(column), F.lit(WORD), F.lit(0))


def word_count(column: str = "text") -> Column:
    """The number of words in a text."""
    return F.size(words(column)).cast("long")
