"""K-means clustering with an initialization that avoids poor local optima.

A single k-means initialization can give some true clusters two centres and others none. To avoid
this, the initial centres are oversampled and then merged greedily using Ward's criterion. Lloyd's
algorithm then runs until convergence.
"""

from collections.abc import Iterator

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, col, zip_with

from photomill.defaults import N_CLASSES
from photomill.errors import ConvergenceError
from photomill.functions.arrays import iter_matrices, squared_norms
from photomill.functions.vectors import euclidean_norm, to_vector
from photomill.operators.folding import Batches, fold
from photomill.operators.label_moments import label_moments
from photomill.operators.rowwise import with_vector_results

_INIT_OVERSAMPLING = 4
_INIT_ITERATIONS = 2


def with_cluster(
    df: DataFrame, n_clusters: int = N_CLASSES, column: str = "pca_features", **options
) -> DataFrame:
    """Add a ``cluster_no`` in ``[0, n_clusters)``. Persist `df` first; it is scanned repeatedly."""
    centres = fit_centres(df, n_clusters, column, **options)
    return with_vector_results(
        df, column, lambda m: [_nearest_centre(m, centres)], "cluster_no int"
    )


def fit_centres(
    df: DataFrame,
    n_clusters: int,
    column: str,
    *,
    tolerance: float = 1e-5,
    max_passes: int = 1000,
    seed: int = 0,
) -> np.ndarray:
    """Fit up to `n_clusters` centres, until the relative drop in inertia is within `tolerance`.

    Raises `ConvergenceError` if that takes more than `max_passes` iterations.
    """
    from pyspark.ml.clustering import KMeans

    # The block solver fails when there are fewer distinct vectors than clusters.
    k_means = KMeans(
        k=_INIT_OVERSAMPLING * n_clusters,
        maxIter=_INIT_ITERATIONS,
        seed=seed,
        solver="row",
    )
    initial_centres = k_means.fit(
        df.select(to_vector(column).alias("features"))
    ).clusterCenters()
    means, counts, _ = _lloyd_iteration(df, column, np.array(initial_centres))
    centres = _merge_clusters(means, counts, n_clusters)
    previous_cost = np.inf
    for _ in range(max_passes):
        centres, _, cost = _lloyd_iteration(df, column, centres)
        if previous_cost - cost <= tolerance * cost:
            return centres
        previous_cost = cost
    raise ConvergenceError(f"The clusters did not converge within {max_passes} passes")


def cluster_centres(clustered: DataFrame, column: str = "pca_features") -> DataFrame:
    """Compute each cluster's final size and mean; the fitted centres lag by one iteration."""
    labelled = clustered.select(col("cluster_no").cast("string").alias("label"), column)
    return label_moments(labelled, column).select(
        col("label").cast("int").alias("cluster_no"),
        "n_rows",
        col("centroid").alias("centre"),
    )


def with_centre_distance(
    clustered: DataFrame, centres: DataFrame, column: str = "pca_features"
) -> DataFrame:
    """Add each row's ``distance`` from the centre of its cluster."""
    # Safe to broadcast: there is one centre per cluster, which k-means has already broadcast.
    residuals = zip_with(column, "centre", lambda value, centre: value - centre)
    joined = clustered.join(
        broadcast(centres.select("cluster_no", "centre")), "cluster_no"
    )
    return joined.select(
        *clustered.columns, euclidean_norm(residuals).alias("distance")
    )


def _nearest_centre(matrix: np.ndarray, centres: np.ndarray) -> np.ndarray:
    """Return nearest-centre indices, using the first centre as origin for numerical stability."""
    offsets = centres - centres[0]
    return (squared_norms(offsets) - 2 * (matrix - centres[0]) @ offsets.T).argmin(
        axis=1
    )


def _lloyd_iteration(df: DataFrame, column: str, centres: np.ndarray) -> tuple:
    """Run one iteration and return the means and sizes of non-empty clusters and the total cost."""

    def compute_partial_sums(batches: Batches) -> Iterator[np.ndarray]:
        for matrix in iter_matrices(batches, column):
            assignments = _nearest_centre(matrix, centres)
            residuals = matrix - centres[assignments]
            totals = np.zeros((len(centres), matrix.shape[1] + 2))
            np.add.at(
                totals,
                assignments,
                np.c_[np.ones(len(residuals)), squared_norms(residuals), residuals],
            )
            yield totals

    totals = fold(df.select(column), compute_partial_sums)
    non_empty = totals[:, 0] > 0
    return (
        centres[non_empty] + totals[non_empty, 2:] / totals[non_empty, :1],
        totals[non_empty, 0],
        totals[:, 1].sum(),
    )


def _merge_clusters(
    means: np.ndarray, counts: np.ndarray, n_clusters: int
) -> np.ndarray:
    """Repeatedly merge the pair with the lowest Ward cost until at most `n_clusters` remain."""
    active = np.ones(len(means), bool)

    def ward_costs(i: int) -> np.ndarray:
        costs = (
            squared_norms(means - means[i]) * counts * counts[i] / (counts + counts[i])
        )
        return np.where(active & (np.arange(len(means)) != i), costs, np.inf)

    costs = np.array([ward_costs(i) for i in range(len(means))])
    for _ in range(len(means) - n_clusters):
        target, source = np.unravel_index(costs.argmin(), costs.shape)
        counts[target] += counts[source]
        means[target] += (
            (means[source] - means[target]) * counts[source] / counts[target]
        )
        active[source] = False
        costs[source] = costs[:, source] = np.inf
        costs[target] = costs[:, target] = ward_costs(target)
    return means[active]
