"""Shared helpers for exact and approximate vector search."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, forall, isnotnull, xxhash64
from pyspark.sql.types import IntegralType

from tallymart.llm.arrays import combine_chunks


def select_valid_vectors(df: DataFrame, id_col: str, vector_col: str) -> DataFrame:
    """Select ``id`` and ``vector``, dropping rows where either is null or a component is not finite.

    Integer components are cast to long, and all others to double.
    """
    is_integral = isinstance(
        df.select(vector_col).schema[0].dataType.elementType, IntegralType
    )
    vector_type = "array<long>" if is_integral else "array<double>"
    vectors = df.select(
        col(id_col).cast("long"), col(vector_col).cast(vector_type)
    ).toDF("id", "vector")
    is_finite = forall("vector", lambda x: F.abs(x.cast("double")) < float("inf"))
    return vectors.filter(isnotnull("id") & is_finite)


def deduplicate_by_id(vectors: DataFrame) -> DataFrame:
    return vectors.groupBy("id").agg(F.min("vector").alias("vector"))


def sample_matrix(vectors: DataFrame, size: int, dim: int) -> np.ndarray:
    """Sample ``size`` rows by hash, independent of row order, and return their distinct vectors."""
    sample = (
        vectors.orderBy(xxhash64("id", "vector")).limit(size).select("vector").toArrow()
    )
    return np.unique(as_matrix(sample["vector"], dim), axis=0).astype(np.float64)


def as_matrix(vectors: pa.Array | pa.ChunkedArray, dim: int) -> np.ndarray:
    """Stack vectors as matrix rows, zero-padding those shorter than ``dim``."""
    list_array = combine_chunks(vectors)
    values = list_array.flatten().to_numpy()
    matrix = np.zeros((len(list_array), dim), values.dtype)
    matrix[np.arange(dim) < list_array.value_lengths().to_numpy()[:, None]] = values
    return matrix


def squared_norms(matrix: np.ndarray) -> np.ndarray:
    return np.einsum("ij,ij->i", matrix, matrix)


def squared_distances(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Compute pairwise squared distances in one matrix product. Loses precision for close points."""
    return squared_norms(left)[:, None] + squared_norms(right) - 2 * left @ right.T


def distances(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Compute Euclidean distances between corresponding rows at full precision."""
    return np.sqrt(squared_norms(np.subtract(left, right, dtype=np.float64)))
