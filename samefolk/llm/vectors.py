"""Helpers for embeddings stored as DataFrame rows or NumPy matrices."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import expr, struct

# SQL predicate: ``embedding`` is a non-zero vector whose components are all finite.
IS_VALID_EMBEDDING = "forall(embedding, x -> abs(x) < double('infinity')) AND exists(embedding, x -> x != 0)"


def deduplicate_by_id(vectors: DataFrame, *columns: str) -> DataFrame:
    """Return ``vec_id`` and ``columns``, keeping the greatest row per id and dropping null ids."""
    grouped = vectors.filter("vec_id IS NOT NULL").groupBy(
        expr("bigint(vec_id) AS vec_id")
    )
    return grouped.agg(F.max(struct(*columns)).alias("row")).select("vec_id", "row.*")


def as_matrix(lists: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """Convert a non-empty array of equal-length lists to a matrix with one row per list."""
    return pc.list_flatten(lists).to_numpy().reshape(len(lists), -1)


def as_lists(matrix: np.ndarray) -> pa.ListArray:
    offsets = np.arange(len(matrix) + 1, dtype=np.int32) * matrix.shape[1]
    return pa.ListArray.from_arrays(offsets, matrix.ravel())


def l2_normalize(matrix: np.ndarray) -> np.ndarray:
    """Scale each row to unit L2 norm in double precision, avoiding overflow."""
    scaled = matrix.astype(np.float64) / np.abs(matrix).max(axis=1, keepdims=True)
    return scaled / np.linalg.norm(scaled, axis=1, keepdims=True)
