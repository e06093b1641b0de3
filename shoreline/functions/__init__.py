"""Column expressions used by the operators and jobs."""

from shoreline.functions.bands import AGE_BAND_EDGES, AGE_BAND_LABELS, bucketize, label_rank
from shoreline.functions.predicates import (
    TRUTHY_TOKENS,
    all_of,
    at_least,
    equals_ignore_case,
    fold_case,
    is_truthy,
    non_blank,
    not_null,
    to_int,
    trimmed_length,
)
from shoreline.functions.text import ascii_words, valid_utf8

__all__ = [
    "AGE_BAND_EDGES",
    "AGE_BAND_LABELS",
    "TRUTHY_TOKENS",
    "all_of",
    "ascii_words",
    "at_least",
    "bucketize",
    "equals_ignore_case",
    "fold_case",
    "is_truthy",
    "label_rank",
    "non_blank",
    "not_null",
    "to_int",
    "trimmed_length",
    "valid_utf8",
]
