"""Single-pass models that need only means and covariances: least squares and principal component analysis (PCA)."""

import functools
from collections.abc import Iterable
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame

from gristline.functions.arrays import map_matrix, matrix_slices
from gristline.functions.literals import ColumnOrName
from gristline.plans.parallel import reduce_batches

# Directions with less than this fraction of the largest variance are rounding noise from collinear features.
RELATIVE_NOISE_THRESHOLD = 1e-13
# Above this many features a scatter matrix exceeds a megabyte, too large to collect from every task.
WIDE_VECTOR_THRESHOLD = 360


@dataclass(frozen=True)
class Moments:
    """The count, mean and scatter matrix (sum of outer products of deviations from the mean) of a set of vectors."""

    count: int
    mean: np.ndarray
    scatter: np.ndarray

    def standardised(self, vector_col: ColumnOrName) -> Column:
        """Convert each vector to z-scores using the population standard deviation. Constant features become 0."""
        mean = self.mean
        std = np.sqrt(np.diag(self.scatter) / max(self.count, 1))
        return map_matrix(vector_col, lambda x: (x - mean) / np.where(std > 0, std, 1))


def _compute_batch_moments(batch: pa.RecordBatch) -> tuple:
    return functools.reduce(
        _merged,
        (
            _compute_matrix_moments(x.astype(float))
            for x in matrix_slices(batch.column(0))
        ),
    )


def _compute_matrix_moments(x: np.ndarray) -> tuple:
    # Subtract the first row so that the deviations of a constant column are exactly 0.
    shifted = x - x[0]
    deviations = shifted - shifted.mean(axis=0)
    return len(x), x[0] + shifted.mean(axis=0), deviations.T @ deviations


def _merged(left: tuple, right: tuple) -> tuple:
    n_left, mean_left, scatter_left = left
    n_right, mean_right, scatter_right = right
    count = n_left + n_right
    delta = mean_right - mean_left
    scatter_between = np.outer(delta, delta) * (n_left / count * n_right)
    return (
        count,
        mean_left + delta * (n_right / count),
        scatter_left + scatter_right + scatter_between,
    )


def moments(df: DataFrame, vector_col: ColumnOrName, width: int) -> Moments:
    """Compute the moments of an array column. Every array must have length `width`."""
    stats = reduce_batches(
        df.select(vector_col),
        _compute_batch_moments,
        _merged,
        large=width > WIDE_VECTOR_THRESHOLD,
    )
    return Moments(*(stats or (0, np.zeros(width), np.zeros((width, width)))))


def solve_least_squares(
    stats: Moments, features: Iterable[int], target: int, ridge: float = 0.0
) -> tuple[np.ndarray, float]:
    """Return the coefficients and intercept that minimise the sum of squared errors plus `ridge` * |coefficients|^2.

    Collinear and constant features are allowed: the fitted values are unique even if the coefficients are not.
    """
    features = list(features)
    normal_matrix = stats.scatter[np.ix_(features, features)] + ridge * np.eye(
        len(features)
    )
    scale = np.sqrt(np.diag(normal_matrix))
    scale[scale == 0] = 1
    scaled_matrix = normal_matrix / np.outer(scale, scale)
    coefficients = (
        np.linalg.lstsq(
            scaled_matrix,
            stats.scatter[features, target] / scale,
            rcond=RELATIVE_NOISE_THRESHOLD,
        )[0]
        / scale
    )
    return coefficients, float(stats.mean[target] - stats.mean[features] @ coefficients)


def compute_f_scores(stats: Moments) -> np.ndarray:
    """Compute each feature's univariate F statistic against the last column; NaN if either is constant."""
    sum_squares = np.diag(stats.scatter)
    with np.errstate(divide="ignore", invalid="ignore"):
        r_squared = np.minimum(
            stats.scatter[-1, :-1] ** 2 / (sum_squares[:-1] * sum_squares[-1]), 1
        )
        return (stats.count - 2) * r_squared / (1 - r_squared)


@dataclass(frozen=True)
class PrincipalComponents:
    """Principal axes as unit columns, in descending order of variance. Each one's largest entry is made positive."""

    mean: np.ndarray
    axes: np.ndarray
    spreads: np.ndarray

    @classmethod
    def of(cls, stats: Moments) -> "PrincipalComponents":
        """Compute the principal components by eigendecomposition of the scatter matrix."""
        eigenvalues, axes = np.linalg.eigh(stats.scatter)
        signs = np.sign(axes[np.abs(axes).argmax(axis=0), np.arange(len(axes))])
        return cls(
            stats.mean, (axes * signs)[:, ::-1], np.maximum(eigenvalues[::-1], 0)
        )

    def cumulative_shares(self) -> list[float | None]:
        """Return the cumulative explained variance ratios, or all None if the total variance is 0."""
        cumulative = np.cumsum(self.spreads)
        return (
            (cumulative / cumulative[-1]).tolist()
            if cumulative[-1] > 0
            else [None] * len(cumulative)
        )

    def project(
        self, vector_col: ColumnOrName, n_components: int, centre: bool = True
    ) -> Column:
        """Project each vector onto the first `n_components` principal components."""
        origin = self.mean * centre
        axes = self.axes[:, :n_components].copy()
        return map_matrix(vector_col, lambda x: (x - origin) @ axes)
