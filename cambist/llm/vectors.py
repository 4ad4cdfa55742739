"""Helpers for validating embedding columns and converting them to matrices."""

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, forall, lit


def is_finite(vector: Column) -> Column:
    """Return whether a vector is non-null and all of its components are finite."""
    # Spark orders NaN above infinity, so one comparison rules out both.
    return coalesce(forall(vector, lambda x: F.abs(x) < float("inf")), lit(False))


def to_padded_matrix(vectors: pa.Array) -> np.ndarray:
    """Stack non-null numeric lists into a matrix, zero-padding shorter rows."""
    lengths = vectors.value_lengths().to_numpy()
    values = vectors.flatten().to_numpy()
    matrix = np.zeros((len(lengths), lengths.max(initial=0)), values.dtype)
    matrix[np.arange(matrix.shape[1]) < lengths[:, None]] = values
    return matrix
