"""Text expressions: word tokens and byte-safe strings."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from shoreline.functions.predicates import col

# ASCII white space: space, tab, LF, CR, vertical tab and form feed. Non-ASCII spaces
# such as U+00A0 do not separate words.
ASCII_WHITESPACE_RUN = r"[ \t\n\r\x0B\f]+"


def ascii_words(c: str | Column) -> Column:
    """Array of the maximal runs of characters between ASCII white space.

    May hold empty strings (leading or trailing white space); drop them after exploding.
    """
    return F.split(col(c), ASCII_WHITESPACE_RUN)


def valid_utf8(c: str | Column) -> Column:
    """The text with every byte sequence that is not valid UTF-8 replaced by U+FFFD."""
    return F.make_valid_utf8(col(c))
