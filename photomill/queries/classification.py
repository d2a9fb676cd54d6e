"""Queries that classify photos by their features and evaluate the predictions."""

from pyspark.sql import DataFrame, SparkSession

from photomill.cluster import new_scratch_dir, spread
from photomill.defaults import N_COMPONENTS
from photomill.operators import classification
from photomill.operators.feature_table import filter_valid_vectors
from photomill.plans.learn import Classifier, classify_uploads, train_on_photos
from photomill.queries.feature_space import FEATURE_VALUES_SQL
from photomill.queries.inputs import (
    IS_USABLE_SQL,
    USABLE_FEATURES_SQL,
    empty_if_nothing_to_fit,
    load_feature_network,
    read_train_test_split,
    read_valid_features,
)
from photomill.sources.tables import read_table, read_tables

_PREDICTION_FIELDS = "path string, label string, predicted string, probability double"


def nearest_centroid_classify(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each held-out photo to the class with the nearest training centroid."""
    training, held_out = read_train_test_split(spark, data_dir)
    return classification.nearest_centroid(
        held_out, classification.fit_centroids(training)
    )


NEAREST_CENTROID_CLASSIFY_SQL = f"""
    WITH means AS (
        SELECT label, position, avg(value) AS mean
        FROM ({FEATURE_VALUES_SQL})
        WHERE label IS NOT NULL AND NOT contains(path, '/test/')
        GROUP BY ALL
    ), centroids AS (
        SELECT label AS predicted, list(mean ORDER BY position) AS centroid FROM means GROUP BY ALL
    )
    SELECT path, label, predicted, list_distance(features::DOUBLE[], centroid) AS distance
    FROM ({USABLE_FEATURES_SQL}), centroids
    WHERE label IS NOT NULL AND contains(path, '/test/')
    QUALIFY row_number() OVER (PARTITION BY path ORDER BY distance, predicted) = 1
"""


def classification_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report nearest-centroid precision, recall and most common misclassification per class."""
    predictions = nearest_centroid_classify(spark, data_dir)
    return classification.per_label_report(classification.confusion_counts(predictions))


CLASSIFICATION_REPORT_SQL = f"""
    WITH pairs AS MATERIALIZED (
        SELECT label, predicted, count(*) AS n FROM ({NEAREST_CENTROID_CLASSIFY_SQL}) GROUP BY ALL
    ), truths AS (
        SELECT
            label,
            sum(n) AS n_true,
            sum(n) FILTER (label = predicted) AS n_right,
            first(predicted ORDER BY n DESC, predicted) FILTER (label <> predicted) AS confused_with
        FROM pairs
        GROUP BY label
    ), guesses AS (
        SELECT predicted AS label, sum(n) AS n_predicted FROM pairs GROUP BY predicted
    )
    SELECT
        label,
        coalesce(truths.n_true, 0)::BIGINT AS n_true,
        coalesce(guesses.n_predicted, 0)::BIGINT AS n_predicted,
        coalesce(n_right, 0)::BIGINT AS n_correct,
        n_correct / guesses.n_predicted AS label_precision,
        n_correct / truths.n_true AS label_recall,
        confused_with
    FROM truths FULL JOIN guesses USING (label)
"""


def classify_query_photos(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify unlabelled photos by a 5-nearest-neighbour vote; invalid vectors yield null."""
    photos = read_table(spark, data_dir, "query_photos")
    reference = spread(read_valid_features(spark, data_dir))
    votes = classification.neighbour_vote(filter_valid_vectors(photos), reference)
    return photos.select("photo_id").join(votes, "photo_id", "left")


CLASSIFY_QUERY_PHOTOS_SQL = f"""
    WITH photos AS (
        SELECT photo_id, features::DOUBLE[] AS probe FROM query_photos WHERE {IS_USABLE_SQL}
    ), neighbours AS (
        SELECT
            photo_id,
            label,
            list_distance(probe, features::DOUBLE[]) AS distance,
            row_number() OVER (PARTITION BY photo_id ORDER BY distance, path) AS place
        FROM photos, ({USABLE_FEATURES_SQL})
        WHERE label IS NOT NULL
        QUALIFY place <= 5
    ), winners AS (
        SELECT
            photo_id,
            label AS predicted,
            count(*)::INT AS n_votes,
            min(min(distance)) OVER (PARTITION BY photo_id) AS nearest_distance
        FROM neighbours
        GROUP BY photo_id, label
        QUALIFY row_number() OVER (PARTITION BY photo_id ORDER BY count(*) DESC, min(place)) = 1
    )
    SELECT photo_id, predicted, n_votes, nearest_distance
    FROM query_photos LEFT JOIN winners USING (photo_id)
"""


@empty_if_nothing_to_fit(
    "n_components int, n_held_out bigint, n_correct bigint, accuracy double, is_best boolean"
)
def tune_component_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report held-out accuracy for 8 to 128 components, to check whether 42 are enough."""
    return classification.accuracy_by_component_count(
        *read_train_test_split(spark, data_dir)
    )


@empty_if_nothing_to_fit(_PREDICTION_FIELDS)
def train_classifier_head(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train and save a classification head on frozen features, and classify the held-out photos."""
    return _classify_held_out(spark, data_dir, k=None)


@empty_if_nothing_to_fit(_PREDICTION_FIELDS)
def classify_reduced_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train and save a classifier on 42 principal components, and classify the held-out photos."""
    return _classify_held_out(spark, data_dir, k=N_COMPONENTS)


@empty_if_nothing_to_fit(
    "upload_id bigint, path string, label string, predicted string"
)
def classify_uploads_end_to_end(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train on the photo corpus and classify new uploads, starting from raw image bytes."""
    files, uploads = read_tables(spark, data_dir, "image_files", "image_uploads")
    network = load_feature_network(spark, data_dir)
    classifier_uri = new_scratch_dir(spark, "classifier")
    train_on_photos(files, network, classifier_uri)
    predictions_uri = new_scratch_dir(spark, "predictions")
    predictions = classify_uploads(
        uploads, files, network, classifier_uri, predictions_uri
    )
    return predictions.drop("probability")


def _classify_held_out(spark: SparkSession, data_dir: str, k: int | None) -> DataFrame:
    training, held_out = read_train_test_split(spark, data_dir)
    uri = new_scratch_dir(spark, "classifier")
    Classifier.train(training, k).calibrated(training).save(uri)
    return Classifier.load(spark, uri).predict(held_out)
