"""Approximate PCA fitted on a sample, and evaluation of any PCA model on a full table."""

from functools import cache

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql.functions import lit, xxhash64

from photomill.cluster import use_scan_settings
from photomill.defaults import N_COMPONENTS
from photomill.errors import InsufficientDataError
from photomill.operators.folding import aggregate_vectors
from photomill.operators.moments import Moments, compute_scatter
from photomill.operators.pca import PcaModel, fit_pca

# Allowed relative deviation from the target sample size, and the limit on sampling attempts.
_SIZE_TOLERANCE = 0.1
_MAX_SAMPLE_ATTEMPTS = 200


def fit_pca_on_sample(
    df: DataFrame,
    k: int = N_COMPONENTS,
    column: str = "features",
    *,
    key: str = "path",
    fraction: float = 0.1,
    min_rows: int = 2000,
) -> PcaModel:
    """Fit PCA on a uniform sample of about `fraction` of the rows, targeting at least `min_rows`.

    Rows are sampled by a hash of their unique `key`, so task retries select the same rows. The
    model's ``n_rows`` is the sample size. A sample with zero variance is redrawn.
    """
    with use_scan_settings(df.sparkSession):
        n_rows = df.count()
    target_size = max(min_rows, round(n_rows * fraction), 2)
    if n_rows <= target_size:
        return fit_pca(df, k, column)
    # Hashes are uniformly distributed over the signed 64-bit range.
    threshold = 2**64 * target_size // n_rows - 2**63
    has_variance = cache(
        lambda: aggregate_vectors(df, column, Moments.of).squares.any()
    )
    for seed in range(_MAX_SAMPLE_ATTEMPTS):
        scatter = compute_scatter(
            df.filter(xxhash64(key, lit(seed)) < threshold), column
        )
        if scatter and abs(scatter.count - target_size) < _SIZE_TOLERANCE * target_size:
            if scatter.varies:
                return PcaModel.from_scatter(scatter, k)
            if not has_variance():
                raise InsufficientDataError(
                    "No two usable vectors differ, so there is nothing to sample"
                )
    raise ValueError(
        f"No varied sample of about {target_size} rows could be drawn; is {key} unique?"
    )


def measure_explained_variance(
    df: DataFrame, model: PcaModel, column: str = "features"
) -> tuple[int, float]:
    """Return the row count and the model's explained variance ratio on `df`."""

    def compute_moments(matrix: np.ndarray) -> Moments:
        return Moments.of(np.hstack([matrix @ model.components.T, matrix]))

    moments = aggregate_vectors(df, column, compute_moments)
    explained, total = np.split(moments.squares, [len(model.components)])
    return moments.count, min(float(explained.sum() / total.sum()), 1.0)
