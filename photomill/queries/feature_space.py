"""Queries for feature distributions and class structure in feature space."""

from pyspark.sql import DataFrame, SparkSession

from photomill.cluster import new_scratch_dir, spread
from photomill.operators import class_geometry, feature_stats
from photomill.operators.feature_table import filter_valid_vectors
from photomill.operators.pca import fit_pca
from photomill.plans.learn import cluster_features
from photomill.queries.inputs import (
    USABLE_FEATURES_SQL,
    empty_if_nothing_to_fit,
    read_valid_features,
)
from photomill.sources.tables import read_table

FEATURE_VALUES_SQL = f"""
    SELECT path, label, unnest(range(1, 1281))::INT AS position, unnest(features)::DOUBLE AS value
    FROM ({USABLE_FEATURES_SQL})
"""


def feature_position_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile each of the 1280 features to identify dead, sparse and dominant ones."""
    return feature_stats.position_stats(read_valid_features(spark, data_dir))


FEATURE_POSITION_STATS_SQL = f"""
    SELECT
        position,
        avg(value) AS mean_value,
        var_samp(value) AS sample_variance,
        min(value) AS min_value,
        max(value) AS max_value,
        avg((value = 0)::INT) AS zero_share
    FROM ({FEATURE_VALUES_SQL})
    GROUP BY position
"""


def approx_feature_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the median, 90th and 99th percentiles of each feature."""
    return feature_stats.position_quantiles(read_valid_features(spark, data_dir))


def correlated_feature_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find highly correlated feature pairs, showing the redundancy that PCA removes."""
    return feature_stats.correlated_positions(read_valid_features(spark, data_dir))


def label_centroids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each class's centroid and the RMS distance of its vectors from that centroid."""
    return class_geometry.centroids(read_valid_features(spark, data_dir))


LABEL_CENTROIDS_SQL = f"""
    WITH cells AS (
        SELECT label, position, count(*) AS n_rows, avg(value) AS mean, var_pop(value) AS variance
        FROM ({FEATURE_VALUES_SQL})
        WHERE label IS NOT NULL
        GROUP BY ALL
    )
    SELECT label, n_rows, list(mean ORDER BY position) AS centroid, sqrt(sum(variance)) AS spread
    FROM cells
    GROUP BY ALL
"""


@empty_if_nothing_to_fit("label string, place int, other_label string, distance double")
def closest_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the three nearest classes to each class in PCA space."""
    return class_geometry.closest_labels(read_valid_features(spark, data_dir))


@empty_if_nothing_to_fit("component int, total_squares double, between_share double")
def component_label_separation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure class separation as the between-class share of each component's variance."""
    return class_geometry.component_separation(read_valid_features(spark, data_dir))


@empty_if_nothing_to_fit("label string, cell_x bigint, cell_y bigint, n_rows bigint")
def pca_density_grid(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bin photos by class over the first two principal components, for plotting at any scale."""
    features = read_valid_features(spark, data_dir)
    return class_geometry.density_grid(spread(features), fit_pca(features))


@empty_if_nothing_to_fit(
    "photo_id bigint, nearest_full string, nearest_reduced string, n_shared int, recall double"
)
def reduction_neighbour_recall(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute nearest-neighbour recall@10 after PCA for each query photo."""
    corpus_vectors = read_valid_features(spark, data_dir)
    query_vectors = filter_valid_vectors(read_table(spark, data_dir, "query_photos"))
    return class_geometry.neighbour_recall(
        query_vectors, spread(corpus_vectors), fit_pca(corpus_vectors)
    )


@empty_if_nothing_to_fit("path string, label string, cluster_no int, distance double")
def cluster_reduced_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster the reduced vectors without labels to check whether clusters match the classes."""
    centroids_uri = new_scratch_dir(spark, "cluster-centres")
    return cluster_features(read_valid_features(spark, data_dir), centroids_uri)
