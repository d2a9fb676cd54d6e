"""Principal component analysis of a vector column.

Results follow ``pyspark.ml.feature.PCA``: the sample covariance is not standardised, and vectors
are projected without centring. Unlike Spark ML, fitting takes a single pass, supports incremental
updates, and normalizes the sign of each component so that scores are reproducible across runs.
"""

from collections.abc import Sequence
from dataclasses import dataclass, replace
from typing import Self

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit, posexplode

from photomill.defaults import N_COMPONENTS
from photomill.errors import InsufficientDataError
from photomill.functions.arrays import row_dot_products, squared_norms
from photomill.operators.moments import Scatter, compute_scatter
from photomill.operators.rowwise import with_vector_results
from photomill.sources.sinks import read_arrays, write_arrays
from photomill.sources.tables import table_from_columns

# Values below these tolerances are floating-point noise and are reported as 0. They apply to the
# explained variance ratio, the loadings and the relative reconstruction error, respectively.
_EIGENVALUE_TOLERANCE = 1e-12
_LOADING_TOLERANCE = 1e-9
_RECONSTRUCTION_TOLERANCE = 1e-9


@dataclass(frozen=True, eq=False)
class PcaModel:
    """Unit-norm components (one per row, by descending eigenvalue) and training statistics."""

    components: np.ndarray
    eigenvalues: np.ndarray
    mean: np.ndarray
    variance_sum: float
    n_rows: int

    @classmethod
    def from_scatter(cls, scatter: Scatter | None, k: int = N_COMPONENTS) -> Self:
        """Fit the top `k` components from scatter statistics."""
        covariance = _covariance(scatter)
        validate_component_count(k, len(covariance))
        eigvals, eigvecs = np.linalg.eigh(covariance)
        components = normalize_signs(eigvecs.T[::-1][:k])
        eigenvalues = _zero_small_eigenvalues(eigvals[::-1])[:k]
        return cls(
            components,
            eigenvalues,
            scatter.mean,
            float(covariance.trace()),
            scatter.count,
        )

    @property
    def ratios(self) -> np.ndarray:
        """The explained variance ratio of each component."""
        return self.eigenvalues / self.variance_sum

    @property
    def kept_variance(self) -> float:
        """The total explained variance ratio of the components."""
        return min(float(self.ratios.sum()), 1.0)

    def leading(self, k: int) -> Self:
        """Return the model truncated to its first `k` components."""
        return replace(
            self, components=self.components[:k], eigenvalues=self.eigenvalues[:k]
        )

    def save(self, spark: SparkSession, uri: str) -> None:
        """Save the model as a small Parquet table."""
        write_arrays(spark, uri, vars(self))

    @classmethod
    def load(cls, spark: SparkSession, uri: str) -> Self:
        arrays = read_arrays(spark, uri)
        scalars = {
            "variance_sum": float(arrays["variance_sum"]),
            "n_rows": int(arrays["n_rows"]),
        }
        return cls(**arrays | scalars)


def fit_pca(
    rows: DataFrame, k: int = N_COMPONENTS, column: str = "features"
) -> PcaModel:
    """Fit `k` components on valid vectors. Raises `InsufficientDataError` if no two differ."""
    return PcaModel.from_scatter(compute_scatter(rows, column), k)


def project(
    rows: DataFrame,
    model: PcaModel,
    column: str = "features",
    output: str = "pca_features",
) -> DataFrame:
    """Append each vector's projection onto the components. Equal vectors get equal scores."""
    components = model.components
    return with_vector_results(
        rows,
        column,
        lambda matrix: [row_dot_products(matrix, components)],
        f"{output} array<double>",
    )


def with_random_projection(
    rows: DataFrame, k: int = N_COMPONENTS, column: str = "features", seed: int = 0
) -> DataFrame:
    """Append ``reduced``, a `k`-dimensional random projection that roughly preserves distances.

    No fitting is needed: the random sign matrix (Achlioptas, 2003) depends only on the seed.
    """

    def project_batch(matrix: np.ndarray) -> list[np.ndarray]:
        signs = np.random.RandomState(seed).choice([-1.0, 1.0], (k, matrix.shape[1]))
        return [row_dot_products(matrix, signs / np.sqrt(k))]

    return with_vector_results(rows, column, project_batch, "reduced array<double>")


def with_reconstruction_error(
    rows: DataFrame, model: PcaModel, column: str = "features"
) -> DataFrame:
    """Append the squared reconstruction error and its ratio to the squared distance to the mean."""

    def compute_errors(matrix: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        residuals = matrix - model.mean
        total = squared_norms(residuals)
        residuals -= (residuals @ model.components.T) @ model.components
        error = squared_norms(residuals)
        ratio = np.divide(error, total, out=np.zeros_like(error), where=total > 0).clip(
            max=1
        )
        above_tolerance = ratio >= _RECONSTRUCTION_TOLERANCE
        return error * above_tolerance, ratio * above_tolerance

    return with_vector_results(
        rows, column, compute_errors, "squared_error double, lost_share double"
    )


def loadings_table(spark: SparkSession, model: PcaModel) -> DataFrame:
    """Return the loadings with one row per component and position, both 1-based."""
    loadings = np.where(
        np.abs(model.components) < _LOADING_TOLERANCE, 0.0, model.components
    )
    components = component_table(spark, "loadings array<double>", list(loadings))
    return components.select(
        "component", posexplode("loadings").alias("position", "loading")
    ).withColumn("position", col("position") + 1)


def variance_table(spark: SparkSession, model: PcaModel) -> DataFrame:
    """Return the per-component, cumulative and total explained variance."""
    fields = "eigenvalue double, ratio double, cumulative_ratio double"
    cumulative = model.ratios.cumsum().clip(max=1)
    table = component_table(spark, fields, model.eigenvalues, model.ratios, cumulative)
    return table.withColumn("total_variance", lit(model.kept_variance))


def drift_table(spark: SparkSession, before: PcaModel, after: PcaModel) -> DataFrame:
    """Compare each component of two models by eigenvalue and absolute cosine similarity."""
    cosines = np.abs((before.components * after.components).sum(axis=1)).clip(max=1)
    alignment = np.ma.masked_where(
        (before.eigenvalues == 0) | (after.eigenvalues == 0), cosines
    )
    fields = "eigenvalue_before double, eigenvalue_after double, alignment double"
    return component_table(
        spark, fields, before.eigenvalues, after.eigenvalues, alignment.tolist()
    )


def components_needed(
    rows: DataFrame,
    percents: Sequence[int] = (80, 90, 95, 99),
    column: str = "features",
) -> DataFrame:
    """Return the minimum component count for each variance target, and the ratio it achieves."""
    eigenvalues = np.linalg.eigvalsh(_covariance(compute_scatter(rows, column)))[::-1]
    cumulative = _zero_small_eigenvalues(eigenvalues).cumsum()
    ratios = cumulative / cumulative[-1]
    indices = np.searchsorted(ratios, np.divide(percents, 100) - _EIGENVALUE_TOLERANCE)
    fields = "target_percent int, n_components int, kept_variance double"
    return table_from_columns(
        rows.sparkSession, fields, percents, indices + 1, ratios[indices]
    )


def component_table(spark: SparkSession, fields: str, *columns: Sequence) -> DataFrame:
    """Build a DataFrame of per-component values with a 1-based ``component`` column."""
    return table_from_columns(
        spark, f"component int, {fields}", range(1, len(columns[0]) + 1), *columns
    )


def normalize_signs(components: np.ndarray) -> np.ndarray:
    """Flip signs so each component's largest-magnitude loading (the first, if tied) is positive."""
    magnitudes = np.abs(components)
    is_largest = (
        magnitudes >= magnitudes.max(axis=1, keepdims=True) - _EIGENVALUE_TOLERANCE
    )
    top_loadings = np.take_along_axis(
        components, is_largest.argmax(axis=1, keepdims=True), axis=1
    )
    return np.ascontiguousarray(components * np.sign(top_loadings))


def validate_component_count(k: int, dim: int) -> None:
    """Raise `ValueError` unless `k` is between 1 and the vector dimension."""
    if not 1 <= k <= dim:
        raise ValueError(f"Vectors of {dim} values have 1 to {dim} components, not {k}")


def _covariance(scatter: Scatter | None) -> np.ndarray:
    if scatter is None or not scatter.varies:
        raise InsufficientDataError(
            "No two usable vectors differ, so there are no principal components"
        )
    covariance = scatter.products()
    covariance /= scatter.count - 1
    return covariance


def _zero_small_eigenvalues(eigenvalues: np.ndarray) -> np.ndarray:
    return np.where(
        eigenvalues < _EIGENVALUE_TOLERANCE * eigenvalues.sum(), 0.0, eigenvalues
    )
