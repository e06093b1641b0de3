"""Label-order sorts and previews."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame

from shoreline.functions.bands import label_rank


def order_by_labels(df: DataFrame, column: str, labels: Sequence[str]) -> DataFrame:
    """Sort by the position of ``column`` in ``labels``; unknown and NULL labels go last.

    The sort key is not part of the output.
    """
    return df.orderBy(label_rank(column, labels))


def preview(df: DataFrame, n: int = 20, order_by: Sequence[str] | None = None) -> DataFrame:
    """First ``n`` rows. With ``order_by`` the rows are repeatable: Spark plans a
    per-partition top-n followed by one small merge, never a full sort."""
    if order_by:
        return df.orderBy(*order_by).limit(n)
    return df.limit(n)
