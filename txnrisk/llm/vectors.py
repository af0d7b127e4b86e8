"""Embedding columns as matrices, and the rows that can be compared."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def is_finite(vector: Column) -> Column:
    """Whether a vector is there and all its components are numbers."""
    return vector.isNotNull() & F.coalesce(F.forall(vector, lambda x: x.isNotNull() & (F.abs(x.cast("double")) < float("inf"))), F.lit(False))


def one_per_id(rows: DataFrame, id_col: str) -> DataFrame:
    """One row for each id that is not null: of rows repeated with an id, the least by its other columns in their order."""
    others = [c for c in rows.columns if c != id_col]
    return rows.where(F.col(id_col).isNotNull()).groupBy(id_col).agg(F.min(F.struct(*others)).alias("least")).select(id_col, *[F.col(f"least.{c}") for c in others])


def matrix(vectors: pa.Array | pa.ChunkedArray, dim: int) -> np.ndarray:
    """Vectors as the rows of a matrix of doubles with ``dim`` columns; shorter ones end in zeros."""
    if isinstance(vectors, pa.ChunkedArray):
        vectors = vectors.combine_chunks()
    flat = np.asarray(vectors.flatten(), np.float64)
    if len(flat) == len(vectors) * dim:
        return flat.reshape(len(vectors), dim)
    sizes = np.asarray(vectors.value_lengths())
    full = np.zeros((len(vectors), dim))
    full[np.arange(dim) < sizes[:, None]] = flat
    return full


def as_lists(rows: np.ndarray) -> pa.Array:
    """The rows of a matrix as an Arrow column of lists."""
    offsets = np.arange(len(rows) + 1, dtype=np.int32) * rows.shape[1]
    return pa.ListArray.from_arrays(pa.array(offsets), pa.array(rows.ravel()))


def spread_directions(sample: np.ndarray, count: int) -> np.ndarray:
    """Up to ``count`` unit vectors of ``sample``, each farthest from those chosen before it."""
    norms = np.linalg.norm(sample, axis=1)
    units = sample[norms > 0] / norms[norms > 0, None]
    chosen, nearest = [], np.full(len(units), -np.inf)
    while len(chosen) < min(count, len(units)):
        at = int(np.argmin(nearest))
        if nearest[at] > 1 - 1e-9:
            break
        chosen.append(units[at])
        nearest = np.maximum(nearest, units @ units[at])
    return np.array(chosen).reshape(len(chosen), sample.shape[1])
