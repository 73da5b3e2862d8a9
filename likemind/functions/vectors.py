"""Expressions on array columns, and their conversion to and from NumPy inside tasks."""

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

from likemind.functions.numeric import is_finite


def dot(left: str | Column, right: str | Column) -> Column:
    """Return the dot product in double precision, or NULL if either vector is NULL."""
    products = F.zip_with(left, right, lambda a, b: a.cast("double") * b)
    return F.aggregate(products, F.lit(0.0), lambda total, product: total + product)


def norm(vector: str | Column) -> Column:
    """Return the Euclidean (L2) norm."""
    return F.sqrt(dot(vector, vector))


def is_finite_vector(vector: str | Column, size: int) -> Column:
    """Return true if the array has exactly ``size`` elements, all finite."""
    return (F.size(vector) == size) & F.forall(vector, is_finite)


def all_between(vector: str | Column, low: int, high: int) -> Column:
    """Return true if the array is non-empty and no element is null, NaN or outside ``low..high``."""
    # For an absent value, array_contains returns NULL rather than false if and only if the array contains a null.
    no_nulls = F.array_contains(vector, low - 1).isNotNull()
    return F.coalesce(
        (F.array_min(vector) >= low) & (F.array_max(vector) <= high) & no_nulls,
        F.lit(False),
    )


def argmax(vector: str | Column) -> Column:
    """Return the 0-based index of the first maximum."""
    return (F.array_position(vector, F.array_max(vector)) - 1).cast("int")


def one_hot(label: Column, classes: list) -> Column:
    """One-hot encode the label over ``classes``; return NULL for an unknown label."""
    return F.when(
        label.isin(classes),
        F.array(*(label == value for value in classes)).cast("array<int>"),
    )


def to_matrix(vectors: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """View a non-empty Arrow column of equal-length lists as a matrix with one row per list."""
    if isinstance(vectors, pa.ChunkedArray):
        vectors = vectors.combine_chunks()
    return vectors.flatten().to_numpy().reshape(len(vectors), -1)


def from_matrix(matrix: np.ndarray) -> pa.ListArray:
    """Convert a matrix to an Arrow list array with one list per row."""
    rows, width = matrix.shape
    return pa.ListArray.from_arrays(
        np.arange(rows + 1, dtype=np.int32) * width, matrix.ravel()
    )
