"""The array arithmetic that runs inside tasks.

This module travels with the tasks that call it, so executors need numpy but not this package.
"""

import sys

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import cloudpickle


def to_matrix(lists: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """An Arrow column of equally long lists as a matrix with one row per list."""
    return pc.list_flatten(lists).to_numpy().reshape(len(lists), -1)


def from_matrix(matrix: np.ndarray) -> pa.ListArray:
    """The rows of ``matrix`` as an Arrow column of lists."""
    offsets = np.arange(len(matrix) + 1, dtype=np.int32) * matrix.shape[1]
    return pa.ListArray.from_arrays(offsets, matrix.ravel())


def safe_divide(numerator: np.ndarray | float, denominator: np.ndarray) -> np.ndarray:
    """``numerator / denominator``, and 0 where the denominator is 0."""
    return np.where(
        denominator > 0, numerator / np.where(denominator > 0, denominator, 1.0), 0.0
    )


def solve_ridge(
    n_rows: np.ndarray, scatter: np.ndarray, reg_param: float
) -> tuple[np.ndarray, np.ndarray]:
    """The ridge coefficients of a stack of data sets, for standardised and for unscaled features.

    ``scatter[i]`` holds the summed products of deviations over the ``n_rows[i]`` rows of one data set,
    with the label in the last row and column. A data set whose sums overflowed gets NaN, and harms no other.
    """
    is_finite = np.isfinite(scatter).all(axis=(1, 2))
    scatter = np.where(is_finite[:, None, None], scatter, 0.0)
    covariance = scatter / np.maximum(n_rows - 1, 1)[:, None, None]
    inverse_std = safe_divide(
        1.0, np.sqrt(np.diagonal(covariance, axis1=1, axis2=2)[:, :-1])
    )
    penalty = safe_divide(reg_param, np.sqrt(scatter[:, -1, -1] / n_rows))
    correlation = (
        covariance[:, :-1, :-1] * inverse_std[:, :, None] * inverse_std[:, None, :]
    )
    system = correlation + penalty[:, None, None] * np.eye(correlation.shape[1])
    target = covariance[:, :-1, -1] * inverse_std
    solution = np.einsum("gij,gj->gi", np.linalg.pinv(system, hermitian=True), target)
    coefficients = np.where(inverse_std > 0, solution, 0.0)
    coefficients[~is_finite] = np.nan
    return coefficients, coefficients * inverse_std


def residual_scatter(scatter: np.ndarray, slopes: np.ndarray) -> np.ndarray:
    """The summed squared deviations of a linear model's errors from their mean, for one or many models."""
    contrast = np.concatenate([-slopes, np.ones_like(slopes[..., :1])], axis=-1)
    return np.maximum(
        np.einsum("...i,...ij,...j->...", contrast, scatter, contrast), 0.0
    )


cloudpickle.register_pickle_by_value(sys.modules[__name__])
