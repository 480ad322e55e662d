"""Vectors as whole numbers, so that sums, products and distances are exact."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Whole components stay below this, so that sums of their products are exact in double precision.
LARGEST = 1 << 22


def whole(vector: Column, scale: int) -> Column:
    """``floor(scale * x)`` of every component.

    Null for vectors that are null or empty, hold a null or non-finite
    component, or one beyond ``LARGEST``.
    """
    def fits(x: Column) -> Column:
        return F.coalesce(~F.isnan(x) & (F.abs(x.cast("double")) < LARGEST / scale), F.lit(False))

    return F.when((F.size(vector) > 0) & F.forall(vector, fits),
                  F.transform(vector, lambda x: F.floor(x.cast("double") * scale).cast("int")))


def of_common_length(rows: DataFrame, column: str) -> tuple[DataFrame, int]:
    """Rows whose array has the most frequent length, the shortest among equals, and that length; 0 for no rows."""
    found = (rows.where(F.col(column).isNotNull()).groupBy(F.size(column).alias("n")).count()
             .orderBy(F.desc("count"), "n").first())
    size = found["n"] if found else 0
    return rows.where(F.size(column) == size), size


def matrix(vectors: pa.Array, size: int) -> np.ndarray:
    """One row of doubles per vector; all have ``size`` components."""
    return vectors.flatten().to_numpy(zero_copy_only=False).reshape(-1, size).astype(np.float64)
