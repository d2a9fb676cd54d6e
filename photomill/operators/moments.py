"""Single-pass means, variances and covariances of vectors.

Summaries are centred on their own mean and merged with the pairwise update of Chan, Golub and
LeVeque (1979). This avoids precision loss for large means and gives exactly zero variance for
constant features.
"""

from dataclasses import dataclass
from typing import Self

import numpy as np
from pyspark.sql import DataFrame, SparkSession

from photomill.operators.folding import aggregate_vectors
from photomill.sources.sinks import read_arrays, write_arrays

# A covariance matrix is 134 MB at this width; anything wider is too large to shuffle.
MAX_SCATTER_WIDTH = 4096


@dataclass(frozen=True, eq=False)
class Moments:
    """Vector count, with the mean and sum of squared deviations of each feature."""

    count: int
    mean: np.ndarray
    squares: np.ndarray

    @classmethod
    def of(cls, matrix: np.ndarray) -> Self:
        mean, deviations = centre(matrix)
        return cls(len(matrix), mean, np.einsum("ij,ij->j", deviations, deviations))

    def __add__(self, other: Self) -> Self:
        count, mean, scaled_delta = _pool_means(self, other)
        return Moments(count, mean, self.squares + other.squares + scaled_delta**2)


@dataclass(frozen=True, eq=False)
class Scatter:
    """Vector count, mean and scatter matrix (the sum of outer products of the deviations).

    These are sufficient statistics for PCA. The matrix is symmetric, so only its lower triangle
    is stored, in row-major order.
    """

    count: int
    mean: np.ndarray
    triangle: np.ndarray

    @classmethod
    def of(cls, matrix: np.ndarray) -> Self:
        if matrix.shape[1] > MAX_SCATTER_WIDTH:
            raise ValueError(
                f"Vectors of {matrix.shape[1]} values are too wide for a covariance matrix; "
                "use photomill.operators.iterative_pca"
            )
        mean, deviations = centre(matrix)
        return cls(len(matrix), mean, _lower_triangle(deviations.T @ deviations))

    def __add__(self, other: Self) -> Self:
        count, mean, scaled_delta = _pool_means(self, other)
        triangle = _lower_triangle(np.outer(scaled_delta, scaled_delta))
        triangle += self.triangle
        triangle += other.triangle
        return Scatter(count, mean, triangle)

    @property
    def varies(self) -> bool:
        """Whether any feature has nonzero variance."""
        return bool(self.triangle.any())

    def products(self) -> np.ndarray:
        """Return the full scatter matrix. Divide by ``count - 1`` for the sample covariance."""
        lower_mask = np.tri(len(self.mean), dtype=bool)
        matrix = np.empty(lower_mask.shape)
        matrix[lower_mask] = matrix.T[lower_mask] = self.triangle
        return matrix

    def projected(self, components: np.ndarray) -> Self:
        """Return the scatter of the vectors projected onto the rows of `components`."""
        projected_matrix = components @ self.products() @ components.T
        return Scatter(
            self.count, components @ self.mean, _lower_triangle(projected_matrix)
        )

    def save(self, spark: SparkSession, uri: str) -> None:
        """Save the summary so it can be updated incrementally without rereading existing rows."""
        write_arrays(spark, uri, vars(self))

    @classmethod
    def load(cls, spark: SparkSession, uri: str) -> Self:
        arrays = read_arrays(spark, uri)
        return cls(int(arrays["count"]), arrays["mean"], arrays["triangle"])


def compute_scatter(df: DataFrame, column: str = "features") -> Scatter | None:
    """Compute the `Scatter` of a column of valid vectors. Return None if `df` is empty."""
    return aggregate_vectors(df, column, Scatter.of)


def centre(matrix: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the column means and the mean-centred matrix.

    Shifting by the first row before averaging avoids rounding error in constant columns.
    """
    deviations = matrix - matrix[0]
    offset = deviations.mean(axis=0)
    deviations -= offset
    return matrix[0] + offset, deviations


def _pool_means(
    a: Moments | Scatter, b: Moments | Scatter
) -> tuple[int, np.ndarray, np.ndarray]:
    """Return the combined count, the pooled mean and the scaled difference between the means.

    The difference is scaled so that its square is the correction term for the sum of squares.
    """
    count, delta = a.count + b.count, b.mean - a.mean
    return (
        count,
        a.mean + delta * (b.count / count),
        delta * (a.count * b.count / count) ** 0.5,
    )


def _lower_triangle(matrix: np.ndarray) -> np.ndarray:
    return matrix[np.tri(len(matrix), dtype=bool)]
