"""Per-feature statistics of valid feature vectors, each computed in a single pass.

Feature positions are 1-based. Tasks aggregate whole matrices; vectors are never exploded into rows.
"""

from collections.abc import Iterable, Sequence
from dataclasses import dataclass
from typing import Self

import numpy as np
from pyspark.sql import DataFrame

from photomill.functions.arrays import chunks, to_matrix
from photomill.operators.folding import FAN_IN, Batches, fold, aggregate_vectors
from photomill.operators.moments import Moments, compute_scatter
from photomill.sources.tables import empty_table, table_from_columns

# Points retained per feature in a quantile sketch, and rows sorted per chunk to build one.
_SKETCH_POINTS = 1024
_SKETCH_ROWS = 8192


@dataclass(frozen=True, eq=False)
class _FeatureStats:
    moments: Moments
    lowest: np.ndarray
    highest: np.ndarray
    n_zeros: np.ndarray

    @classmethod
    def of(cls, matrix: np.ndarray) -> Self:
        n_zeros = (matrix == 0).sum(axis=0)
        return cls(Moments.of(matrix), matrix.min(axis=0), matrix.max(axis=0), n_zeros)

    def __add__(self, other: Self) -> Self:
        return _FeatureStats(
            self.moments + other.moments,
            np.minimum(self.lowest, other.lowest),
            np.maximum(self.highest, other.highest),
            self.n_zeros + other.n_zeros,
        )


@dataclass(frozen=True, eq=False)
class QuantileSketch:
    """Mergeable quantile sketch with a sorted row of equally weighted observed values per feature.

    Downsampling adds a rank error of at most 1/2048 of the row count per merge level. Even for
    10^15 rows, the cumulative error stays below one percent, regardless of row order.
    """

    count: int
    points: np.ndarray

    @classmethod
    def of(cls, matrix: np.ndarray) -> Self:
        sorted_values = matrix.T.copy()
        sorted_values.sort(axis=1)
        return cls(
            len(matrix), sorted_values[:, _midpoint_ranks(len(matrix)).astype(int)]
        )

    @classmethod
    def merge(cls, sketches: Iterable[Self]) -> Self | None:
        """Merge sketches, combining similar sizes first to keep the merge depth logarithmic."""
        levels: dict[int, list[Self]] = {}
        for sketch in sketches:
            level = 0
            levels.setdefault(level, []).append(sketch)
            while len(levels[level]) == FAN_IN:
                levels.setdefault(level + 1, []).append(cls._combine(levels.pop(level)))
                level += 1
        remaining = [sketch for pending in levels.values() for sketch in pending]
        return cls._combine(remaining) if remaining else None

    def quantile(self, probability: float) -> np.ndarray:
        """Return the approximate quantile of each feature for a probability in [0, 1]."""
        return self.points[
            :, max(int(np.ceil(probability * self.points.shape[1])) - 1, 0)
        ]

    @classmethod
    def _combine(cls, sketches: Sequence[Self]) -> Self:
        if len(sketches) == 1:
            return sketches[0]
        count = sum(sketch.count for sketch in sketches)
        sizes = [sketch.points.shape[1] for sketch in sketches]
        weights = np.repeat(
            np.divide([sketch.count for sketch in sketches], sizes), sizes
        )
        ranks, downsampled = _midpoint_ranks(count), []
        for feature_points in zip(*(sketch.points for sketch in sketches)):
            values = np.concatenate(feature_points)
            order = values.argsort(kind="stable")
            downsampled.append(
                values[order[weights[order].cumsum().searchsorted(ranks)]]
            )
        return cls(count, np.stack(downsampled))


def position_stats(df: DataFrame, column: str = "features") -> DataFrame:
    """Compute the mean, sample variance, min, max and fraction of exact zeros per feature."""
    schema = (
        "position int, mean_value double, sample_variance double, min_value double, "
        "max_value double, zero_share double"
    )
    stats = aggregate_vectors(df, column, _FeatureStats.of)
    if stats is None:
        return empty_table(df.sparkSession, schema)
    n = stats.moments.count
    mean = stats.moments.mean
    sum_squares = stats.moments.squares
    variance = sum_squares / (n - 1) if n > 1 else [None] * len(mean)
    columns = mean, variance, stats.lowest, stats.highest, stats.n_zeros / n
    return table_from_columns(
        df.sparkSession, schema, range(1, len(mean) + 1), *columns
    )


def position_quantiles(
    df: DataFrame, percentiles: Sequence[int] = (50, 90, 99), column: str = "features"
) -> DataFrame:
    """Compute approximate percentiles per feature as 32-bit floats, plus the exact ``n_rows``."""

    def build_sketches(batches: Batches) -> Iterable[QuantileSketch]:
        for chunk in chunks(batches, _SKETCH_ROWS):
            yield QuantileSketch.of(to_matrix(chunk[column], np.float32))

    schema = ", ".join(
        ["position int, n_rows bigint", *(f"p{p} float" for p in percentiles)]
    )
    sketch = fold(df.select(column), build_sketches, QuantileSketch.merge)
    if sketch is None:
        return empty_table(df.sparkSession, schema)
    width = len(sketch.points)
    quantiles = (sketch.quantile(percentile / 100) for percentile in percentiles)
    columns = range(1, width + 1), [sketch.count] * width, *quantiles
    return table_from_columns(df.sparkSession, schema, *columns)


def correlated_positions(
    df: DataFrame, threshold: float = 0.6, column: str = "features"
) -> DataFrame:
    """Return pairs of non-constant features with absolute Pearson correlation >= `threshold`."""
    schema = "position_a int, position_b int, correlation double"
    scatter = compute_scatter(df, column)
    if scatter is None:
        return empty_table(df.sparkSession, schema)
    scatter_matrix = scatter.products()
    varying = np.flatnonzero(scatter_matrix.diagonal())
    norms = np.sqrt(scatter_matrix.diagonal()[varying])
    correlations = (
        scatter_matrix[np.ix_(varying, varying)] / np.outer(norms, norms)
    ).clip(-1, 1)
    a, b = np.nonzero(np.triu(np.abs(correlations) >= threshold, 1))
    columns = varying[a] + 1, varying[b] + 1, correlations[a, b]
    return table_from_columns(df.sparkSession, schema, *columns)


def _midpoint_ranks(count: int) -> np.ndarray:
    """Return the midpoint rank of each equal-frequency bucket in a sketch of `count` rows."""
    n_points = min(count, _SKETCH_POINTS)
    return (np.arange(n_points) + 0.5) * (count / n_points)
