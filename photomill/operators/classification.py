"""Nearest-centroid and k-nearest-neighbour classification, with evaluation metrics."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count_if,
    desc,
    inline,
    lit,
    max_by,
    row_number,
    struct,
    try_divide,
    when,
)

from photomill.operators.feature_table import labelled_rows
from photomill.operators.label_moments import label_moments, summarize_labels
from photomill.operators.neighbours import nearest_of_few, nearest_to_few
from photomill.operators.pca import project

CENTROID_FIELDS = "label string, centroid array<double>"


def fit_centroids(df: DataFrame, column: str = "features") -> DataFrame:
    """Fit a nearest-centroid classifier on the labelled rows, as a `CENTROID_FIELDS` table."""
    return label_moments(df, column).select("label", "centroid")


def nearest_centroid(
    df: DataFrame, centroids: DataFrame, column: str = "features", key: str = "path"
) -> DataFrame:
    """Replace `column` with the nearest centroid's label (``predicted``) and its ``distance``."""
    targets = centroids.select(
        col("label").alias("predicted"), col("centroid").alias(column)
    )
    return nearest_of_few(df, key, targets, "predicted", spaces=[column]).drop(
        "space", "place"
    )


def neighbour_vote(photos: DataFrame, reference_df: DataFrame, k: int = 5) -> DataFrame:
    """Classify each photo by a vote of its `k` nearest labelled rows; ties go to the nearer row."""
    queries = photos.select("photo_id", "features")
    targets = labelled_rows(reference_df).select("path", "label", "features")
    neighbours = nearest_to_few(queries, "photo_id", targets, "path", k)
    votes = neighbours.groupBy("photo_id", "space", "label").agg(
        F.count("*").cast("int").alias("n_votes"),
        F.min("place").alias("first_place"),
        F.min("distance").alias("distance"),
    )
    predictions = votes.groupBy("photo_id", "space").agg(
        max_by("label", struct("n_votes", -col("first_place"))).alias("predicted"),
        F.max("n_votes").alias("n_votes"),
        F.min("distance").alias("nearest_distance"),
    )
    return predictions.drop("space")


def confusion_counts(predictions: DataFrame) -> DataFrame:
    """Count rows for each observed pair of true and predicted labels."""
    return predictions.groupBy("label", "predicted").agg(F.count("*").alias("n_rows"))


def per_label_report(confusion: DataFrame) -> DataFrame:
    """Compute per-label precision, recall and top misclassification from `confusion_counts`."""
    # Emit each count under both its true and predicted label, so one aggregation gives both totals.
    label_roles = array(
        struct(col("label").alias("subject"), lit(True).alias("is_true")),
        struct(col("predicted").alias("subject"), lit(False).alias("is_true")),
    )
    is_true = col("is_true")
    is_correct = col("label") == col("predicted")
    n = col("n_rows")
    n_true, n_predicted, n_correct = (
        F.sum(when(condition, n).otherwise(0))
        for condition in (is_true, ~is_true, is_true & is_correct)
    )
    most_common_error = F.min(when(is_true & ~is_correct, struct(-n, "predicted")))
    return (
        confusion.select("*", inline(label_roles))
        .groupBy("subject")
        .agg(
            n_true.alias("n_true"),
            n_predicted.alias("n_predicted"),
            n_correct.alias("n_correct"),
            try_divide(n_correct, n_predicted).alias("label_precision"),
            try_divide(n_correct, n_true).alias("label_recall"),
            most_common_error["predicted"].alias("confused_with"),
        )
        .withColumnRenamed("subject", "label")
    )


def accuracy_by_component_count(
    train_df: DataFrame,
    holdout_df: DataFrame,
    component_counts: Sequence[int] = (8, 16, 32, 42, 64, 128),
) -> DataFrame:
    """Compute nearest-centroid holdout accuracy for each number of principal components.

    All component counts share one fit and one pass over the holdout set. ``is_best`` marks the
    highest accuracy, with ties going to the fewest components.
    """
    summary = summarize_labels(train_df)
    model = summary.fit_pca(max(component_counts))
    spaces = [str(count) for count in component_counts]
    pca_slices = [
        F.slice("pca_features", 1, count).alias(str(count))
        for count in component_counts
    ]
    means = summary.projected(model).means.withColumnRenamed("centroid", "pca_features")
    targets = means.select(col("label").alias("predicted"), *pca_slices)
    queries = project(holdout_df, model).select("path", "label", *pca_slices)
    n_held_out = F.count("*")
    n_correct = count_if(col("label") == col("predicted"))
    scores = (
        nearest_of_few(queries, "path", targets, "predicted", spaces=spaces)
        .groupBy(col("space").cast("int").alias("n_components"))
        .agg(
            n_held_out.alias("n_held_out"),
            n_correct.alias("n_correct"),
            (n_correct / n_held_out).alias("accuracy"),
        )
    )
    # This unpartitioned window holds only one row per requested component count.
    rank_window = Window.orderBy(desc("n_correct"), "n_components")
    return scores.withColumn("is_best", row_number().over(rank_window) == 1)
