"""Linear algebra on small per-group vectors and matrices in array columns. Matrices are row-major."""

from collections.abc import Sequence

import numpy as np
import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import col, covar_samp, pandas_udf, when

# A correlation matrix with an eigenvalue below this threshold is numerically singular.
_MIN_EIGENVALUE = 1e-11


def covariance(x: Column, y: Column) -> Column:
    """Compute the group's sample covariance, returning exactly 0 if either column is constant."""
    both_vary = (F.min(x) < F.max(x)) & (F.min(y) < F.max(y))
    return when(both_vary, covar_samp(x, y)).otherwise(0.0)


def covariance_matrix(columns: Sequence[str]) -> Column:
    """Compute the group's sample covariance matrix over ``columns``."""
    upper_triangle = {
        (a, b): covariance(col(a), col(b)) for a in columns for b in columns if a <= b
    }
    return F.array(
        *(upper_triangle[min(a, b), max(a, b)] for a in columns for b in columns)
    )


def inverse_covariance(matrix: Column, size: int) -> Column:
    """Invert a covariance matrix, returning null if it is singular or has non-finite values.

    Singularity is checked on the correlation matrix, so the check is scale-invariant.
    """

    def invert(flat_matrix: np.ndarray) -> np.ndarray | None:
        covariances = np.asarray(flat_matrix, dtype=float).reshape(size, size)
        if not np.isfinite(covariances).all() or covariances.diagonal().min() <= 0:
            return None
        stddevs = np.sqrt(covariances.diagonal())
        scales = np.outer(stddevs, stddevs)
        correlations = covariances / scales
        if np.linalg.eigvalsh(correlations)[0] < _MIN_EIGENVALUE:
            return None
        return (np.linalg.inv(correlations) / scales).ravel()

    @pandas_udf("array<double>")
    def invert_udf(matrices: pd.Series) -> pd.Series:
        return matrices.map(invert)

    return invert_udf(matrix)


def dot(left: Sequence[Column], right: Sequence[Column]) -> Column:
    """Return the dot product of two vectors."""
    return sum(a * b for a, b in zip(left, right, strict=True))


def array_elements(array: Column, size: int, start: int = 0) -> list[Column]:
    """Return ``size`` array elements, beginning at ``start``, as a list of columns."""
    return [array[start + index] for index in range(size)]


def matrix_vector_product(matrix: Column, vector: Sequence[Column]) -> list[Column]:
    """Multiply a square matrix by a vector."""
    size = len(vector)
    return [
        dot(array_elements(matrix, size, row * size), vector) for row in range(size)
    ]
