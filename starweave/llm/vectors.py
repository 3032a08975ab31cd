"""Checks and small array helpers for vector columns."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def matrix(vectors: pa.ChunkedArray | pa.Array) -> np.ndarray:
    """An Arrow list column of equal-length vectors as a matrix in double precision."""
    if isinstance(vectors, pa.ChunkedArray):
        vectors = vectors.combine_chunks()
    return vectors.flatten().to_numpy(zero_copy_only=False).astype(np.float64).reshape(len(vectors), -1)


def _usable(vector: Column) -> Column:
    """Not null or zero, and without null or non-finite components."""
    wide = vector.cast("array<double>")
    finite = F.forall(wide, lambda v: v.isNotNull() & ~F.isnan(v) & (F.abs(v) < float("inf")))
    return vector.isNotNull() & F.coalesce(finite & F.exists(wide, lambda v: v != 0), F.lit(False))


def usable_vectors(rows: DataFrame, vector: str) -> list[tuple[DataFrame, int]]:
    """The rows whose vectors can be compared, apart for each length of vector; without any, one empty part of length 0."""
    good = rows.where(_usable(F.col(vector)))
    # At most one row for each length.
    sizes = sorted(r["n"] for r in good.select(F.size(vector).alias("n")).distinct().collect())
    return [(good.where(F.size(vector) == n), n) for n in sizes or [0]]
