"""Tests for PCA and clustering properties and edge cases."""

import numpy as np
import pytest
from pyspark.ml.feature import PCA

from photomill.errors import InsufficientDataError
from photomill.functions.vectors import to_doubles, to_vector
from photomill.operators.clustering import with_cluster
from photomill.operators.pca import fit_pca, project, normalize_signs
from photomill.operators.sampled_pca import fit_pca_on_sample
from tests.support.compare import column
from tests.support.handmade import make_vector_df

VECTORS = np.random.default_rng(0).normal(3, np.linspace(1, 2, 60), (200, 60))


def test_scores_match_spark_ml_up_to_sign(spark):
    df = make_vector_df(spark, VECTORS).withColumn("vector", to_vector("features"))
    model = fit_pca(df, 5)
    ml_model = PCA(k=5, inputCol="vector", outputCol="scores").fit(df)
    result = project(ml_model.transform(df), model).withColumn(
        "scores", to_doubles("scores")
    )
    scores, expected = (
        column(result.drop("vector"), c, "path") for c in ("pca_features", "scores")
    )
    np.testing.assert_allclose(
        scores, expected * np.sign(scores[0] * expected[0]), atol=1e-9
    )
    np.testing.assert_allclose(model.ratios, ml_model.explainedVariance.toArray())


@pytest.mark.parametrize("fit", [fit_pca])
def test_rejects_constant_rows_and_too_many_components(spark, fit):
    for n_rows in (0, 1, 7):
        with pytest.raises(InsufficientDataError):
            fit(make_vector_df(spark, [[0.1, 0.7]] * n_rows), 1)
    with pytest.raises(ValueError, match="1 to 60 components"):
        fit(make_vector_df(spark, VECTORS), 61)


def test_normalize_signs_breaks_ties_by_first_largest_loading():
    components = np.array([[0.1, -0.7, 0.7], [0.6, 0.0, -0.8]])
    assert np.array_equal(normalize_signs(components), -components)


def test_clustering_inertia_is_no_worse_than_ground_truth(spark):
    rng = np.random.default_rng(0)
    labels = np.arange(131).repeat(20)
    vectors = rng.uniform(1, 4, (131, 42))[labels] + rng.normal(
        0, 0.5, (len(labels), 42)
    )
    clustered_df = with_cluster(make_vector_df(spark, vectors), 131, "features")
    cluster_ids = column(clustered_df, "cluster_no", "path")

    def inertia(groups: np.ndarray) -> float:
        return sum(
            vectors[groups == g].var(axis=0).sum() * sum(groups == g)
            for g in set(groups)
        )

    assert cluster_ids.max() < 131 and inertia(cluster_ids) <= inertia(labels) * (
        1 + 1e-9
    )


def test_sampled_pca_resamples_nearly_constant_rows(spark):
    for outlier_index in (0, 1, 2):
        df = make_vector_df(spark, np.eye(600)[:, outlier_index : outlier_index + 1])
        assert fit_pca_on_sample(df, 1, min_rows=200).n_rows == pytest.approx(
            200, rel=0.1
        )
    with pytest.raises(InsufficientDataError):
        fit_pca_on_sample(make_vector_df(spark, np.ones((600, 1))), 1, min_rows=200)


def test_rejects_ragged_vectors(spark):
    with pytest.raises(Exception, match="differ in length"):
        fit_pca(make_vector_df(spark, [[1.0], [1.0, 2.0, 3.0]]).coalesce(1), 1)
