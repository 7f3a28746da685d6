"""Embedding vectors as whole numbers, in the form that the vector operators share."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def usable_vectors(vectors: DataFrame, column: str = "embedding") -> tuple[DataFrame, int]:
    """Rows whose vector is complete and finite, and the vectors' length.

    That length is the one of the usable vector with the smallest ``vec_id``; rows
    with vectors of another length are left out too.  Without usable rows it is 0.
    """
    bad = F.exists(column, lambda c: c.isNull() | F.isnan(c) | (F.abs(c) == float("inf")))
    usable = vectors.where(F.col(column).isNotNull() & (F.size(column) > 0) & ~bad)
    first = usable.select("vec_id", F.size(column).alias("size")).orderBy(F.asc_nulls_last("vec_id"), "size").first()
    return (usable.where(F.size(column) == first.size), first.size) if first else (usable, 0)


def whole_numbers(column: pa.ListArray, size: int, scale: float, limit: int) -> np.ndarray:
    """``floor(scale * c)`` of every component, one row for each vector, held between -limit and limit."""
    values = column.flatten().to_numpy(zero_copy_only=False).astype(np.float64).reshape(len(column), size)
    return np.clip(np.floor(values * scale), -limit, limit).astype(np.int64)
