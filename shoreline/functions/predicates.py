"""Row predicates and scalar conversions, all as JVM-side ``Column`` expressions.

A predicate that meets NULL yields NULL, which ``where`` treats as false, so every
predicate here drops NULL values unless it says otherwise.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F

# Answers that count as "yes" in a free-text flag, compared after lower-casing.
TRUTHY_TOKENS = ("yes", "y", "true", "1")


def col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def fold_case(c: str | Column) -> Column:
    """Lower-cased text."""
    return F.lower(col(c))


def equals_ignore_case(c: str | Column, value: str) -> Column:
    """Equal after lower-casing both sides; outer spaces are not removed."""
    return fold_case(c) == F.lit(value.lower())


def at_least(c: str | Column, bound) -> Column:
    """Inclusive lower bound."""
    return col(c) >= F.lit(bound)


def is_truthy(c: str | Column, tokens: Iterable[str] = TRUTHY_TOKENS) -> Column:
    """True when the lower-cased text is one of ``tokens`` exactly (no trimming).

    Unlike a boolean cast this rejects ``t`` and padded values.
    """
    return fold_case(c).isin(*[t.lower() for t in tokens])


def not_null(c: str | Column) -> Column:
    return col(c).isNotNull()


def trimmed_length(c: str | Column) -> Column:
    """Length after removing leading and trailing space characters; tabs still count."""
    return F.length(F.trim(col(c)))


def non_blank(c: str | Column) -> Column:
    """Not NULL and still holding a character once outer spaces are removed."""
    return not_null(c) & (trimmed_length(c) > 0)


def to_int(c: str | Column) -> Column:
    """Whole number, truncating toward zero. Bad text fails the job under ANSI mode."""
    return col(c).cast("long")


def all_of(predicates: Iterable[Column]) -> Column:
    """AND of several predicates; true for an empty list."""
    result = F.lit(True)
    for p in predicates:
        result = result & p
    return result
