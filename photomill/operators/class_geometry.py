"""Class geometry in feature space, and how well PCA preserves it."""

from collections.abc import Iterator

import numpy as np
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    col,
    count,
    count_distinct,
    count_if,
    floor,
    lit,
    row_number,
    sqrt,
    when,
)

from photomill.cluster import checkpoint
from photomill.defaults import N_COMPONENTS
from photomill.errors import InsufficientDataError
from photomill.operators.folding import Batches, fold
from photomill.operators.label_moments import (
    label_moments,
    summarize_labels,
    weighted_mean_deviations,
)
from photomill.operators.neighbours import nearest_of_few, nearest_to_few
from photomill.operators.pca import PcaModel, component_table, project


def centroids(df: DataFrame, column: str = "features") -> DataFrame:
    """Return each label's centroid and the root mean squared distance of its rows from it."""
    sum_of_squares = aggregate("squares", lit(0.0), lambda acc, x: acc + x)
    return checkpoint(label_moments(df, column)).select(
        "label",
        "n_rows",
        "centroid",
        sqrt(sum_of_squares / col("n_rows")).alias("spread"),
    )


def closest_labels(
    df: DataFrame, n_closest: int = 3, k: int = N_COMPONENTS
) -> DataFrame:
    """Find each label's nearest other labels by centroid distance on `k` principal components."""
    summary = summarize_labels(df)
    centres = summary.projected(summary.fit_pca(k)).means.select("label", "centroid")
    targets = centres.withColumnRenamed("label", "other_label")
    neighbours = nearest_of_few(
        centres, "label", targets, "other_label", n_closest + 1, ["centroid"]
    )
    rank = row_number().over(Window.partitionBy("label").orderBy("place"))
    return (
        neighbours.filter(col("label") != col("other_label"))
        .select("label", rank.alias("place"), "other_label", "distance")
        .filter(col("place") <= n_closest)
    )


def component_separation(df: DataFrame, k: int = N_COMPONENTS) -> DataFrame:
    """Return the labelled rows' sum of squares and between-class share per non-constant component."""
    summary = summarize_labels(df)
    if summary.labelled is None:
        raise InsufficientDataError("No row has a label")
    model = summary.fit_pca(k)
    components = model.components[model.eigenvalues > 0]
    mean = summary.labelled.mean
    total_squares = summary.labelled.projected(components).products().diagonal().clip(0)

    def sum_between_class_squares(batches: Batches) -> Iterator[np.ndarray]:
        return (
            ((deviations @ components.T) ** 2).sum(axis=0)
            for deviations in weighted_mean_deviations(batches, mean)
        )

    shares = np.ma.divide(
        fold(summary.means, sum_between_class_squares), total_squares
    ).clip(max=1)
    schema = "total_squares double, between_share double"
    return component_table(df.sparkSession, schema, total_squares, shares.tolist())


def density_grid(df: DataFrame, model: PcaModel, cell_size: float = 1.0) -> DataFrame:
    """Count rows per label and square grid cell over the first two principal components."""
    scores = col("pca_features")
    cell_x, cell_y = (floor(scores[axis] / cell_size) for axis in (0, 1))
    return (
        project(df, model.leading(2))
        .groupBy("label", cell_x.alias("cell_x"), cell_y.alias("cell_y"))
        .agg(count("*").alias("n_rows"))
    )


def neighbour_recall(
    photos: DataFrame, reference_df: DataFrame, model: PcaModel, k: int = 10
) -> DataFrame:
    """Compute recall@k per photo: how many of its `k` nearest neighbours PCA preserves."""
    neighbours = nearest_to_few(
        project(photos.select("photo_id", "features"), model),
        "photo_id",
        project(reference_df.select("path", "features"), model),
        "path",
        k,
        ["features", "pca_features"],
    )
    is_full_space = col("space") == "features"
    is_nearest = col("place") == 1
    path = col("path")
    n_shared = count("*") - count_distinct("path")
    return neighbours.groupBy("photo_id").agg(
        F.max(when(is_nearest & is_full_space, path)).alias("nearest_full"),
        F.max(when(is_nearest & ~is_full_space, path)).alias("nearest_reduced"),
        n_shared.cast("int").alias("n_shared"),
        (n_shared / count_if(is_full_space)).alias("recall"),
    )
