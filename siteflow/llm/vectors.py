"""Vectors with whole-number components, so that products and distances are exact."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

#: Components beyond this size, either way, count as this size.
LARGEST = 1 << 24


def is_complete(vector: Column) -> Column:
    """True when a vector and all its components are non-null and finite."""
    return vector.isNotNull() & F.forall(vector, lambda x: x.isNotNull() & (F.abs(x.cast("double")) < float("inf")))


def scaled(vector: Column, scale: int) -> Column:
    """Each component times `scale`, rounded down, as an array of int."""
    floor = lambda x: F.floor(x.cast("double") * scale)
    return F.transform(vector, lambda x: F.greatest(F.least(floor(x), F.lit(LARGEST)), F.lit(-LARGEST)).cast("int"))


def as_matrix(column: pa.Array, n_dims: int) -> np.ndarray:
    """A column of integer lists as a matrix; shorter ones are filled up with zeros."""
    lengths, values = column.value_lengths().to_numpy(), column.flatten().to_numpy()
    if len(values) == len(column) * n_dims:
        return values.reshape(len(column), n_dims)
    matrix = np.zeros((len(column), n_dims), values.dtype)
    matrix[np.arange(n_dims) < lengths[:, None]] = values
    return matrix
