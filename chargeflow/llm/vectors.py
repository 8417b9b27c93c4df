"""What vector search and vector deduplication share."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def usable(vectors: DataFrame, column: str = "embedding") -> DataFrame:
    """Rows whose vector has a direction: not NULL or zero, every component finite, and
    as many components as the usable vector of the smallest first column."""
    good = vectors.where(_finite(F.col(column)) & F.exists(column, lambda x: x != 0))
    size = good.select(F.min_by(F.size(column), F.col(vectors.columns[0]))).first()[0]
    return good.where(F.size(column) == F.lit(size if size is not None else 0))


def _finite(vector: Column) -> Column:
    return F.coalesce(F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) != float("inf"))),
                      F.lit(False))


def matrix(vectors: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """Equal-length lists as the rows of a double-precision matrix."""
    lists = vectors.combine_chunks() if isinstance(vectors, pa.ChunkedArray) else vectors
    return lists.flatten().to_numpy().astype(np.float64).reshape(len(lists), -1) if len(lists) else np.zeros((0, 1))


def cosines(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """The cosine of each row of ``a`` with the same row of ``b``."""
    return np.einsum("ij,ij->i", a, b) / np.sqrt(np.einsum("ij,ij->i", a, a) * np.einsum("ij,ij->i", b, b))
