"""Ordering and small previews of results."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def newest_first(df: DataFrame) -> DataFrame:
    """Latest hour first: ``dt`` then ``hr``, both descending (a global sort; use on aggregates)."""
    return df.orderBy(F.col("dt").desc(), F.col("hr").desc())


def preview(df: DataFrame, n: int = 5, order: list[str] | None = None) -> DataFrame:
    """``n`` rows for a look at the data; with ``order`` the same rows every time.

    An ordered preview is a top-n: each partition keeps its own first ``n``
    before one small merge, so it never sorts the whole input.
    """
    if order:
        return df.orderBy(*order).limit(n)
    return df.limit(n)
