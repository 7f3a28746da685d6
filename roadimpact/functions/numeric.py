"""Finiteness tests for double columns."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def is_finite(c) -> Column:
    """True for a number that is neither null, NaN nor an infinity."""
    col = F.col(c) if isinstance(c, str) else c
    return (col.isNotNull() & ~F.isnan(col)
            & (col != F.lit(float("inf"))) & (col != F.lit(float("-inf"))))


def is_nonfinite(c) -> Column:
    """True for NaN, +Infinity or -Infinity (false for null)."""
    col = F.col(c) if isinstance(c, str) else c
    return F.isnan(col) | (col == F.lit(float("inf"))) | (col == F.lit(float("-inf")))
