"""Label numbers by left-closed bands, and rank labels in a given order."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from shoreline.functions.predicates import col

# Customer age bands: edges 30, 45 and 60, open at both ends.
AGE_BAND_EDGES = (30, 45, 60)
AGE_BAND_LABELS = ("<30", "[30,45)", "[45,60)", ">=60")


def bucketize(c: str | Column, edges: Sequence, labels: Sequence[str]) -> Column:
    """Label of the left-closed band holding the value; NULL stays NULL.

    ``labels`` has one more entry than ``edges``: the first band is everything below the
    first edge, the last everything from the last edge up.
    """
    if len(labels) != len(edges) + 1:
        raise ValueError("bucketize needs exactly one more label than edges")
    if list(edges) != sorted(edges):
        raise ValueError("bucketize edges must be ascending")
    value = col(c)
    expr = F.when(value.isNull(), F.lit(None).cast("string"))
    for edge, label in zip(edges, labels):
        expr = expr.when(value < F.lit(edge), F.lit(label))
    return expr.otherwise(F.lit(labels[-1]))


def label_rank(c: str | Column, labels: Sequence[str]) -> Column:
    """Position of the label in ``labels``, from 1; unknown and NULL labels rank last."""
    value = col(c)
    expr = None
    for position, label in enumerate(labels, start=1):
        cond = value == F.lit(label)
        expr = F.when(cond, F.lit(position)) if expr is None else expr.when(cond, F.lit(position))
    fallback = F.lit(len(labels) + 1)
    return fallback if expr is None else expr.otherwise(fallback)
