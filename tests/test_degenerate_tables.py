"""Tests for queries on empty tables, constant vectors and very small tables."""

import inspect

import numpy as np
import pytest

from photomill.cli import get_named_queries
from photomill.queries import classification, corpus, feature_space, inference
from tests.support import handmade
from tests.support.compare import collect_rows

# Expected row counts for the queries that return rows even when their input is empty.
EMPTY_INPUT_ROW_COUNTS = {"describe_corpus_schema": 5, "validate_feature_table": 1}


@pytest.fixture(scope="module")
def empty_dir(tmp_path_factory):
    tables = dict.fromkeys(handmade.TABLE_NAMES, []) | {
        "model_layers": handmade.model_layers()
    }
    return handmade.write_tables(tmp_path_factory.mktemp("empty"), **tables)


@pytest.fixture(scope="module")
def uniform_dir(tmp_path_factory):
    label_by_path = {
        "b/train/1": "y",
        "b/train/2": "x",
        "b/train/3": "x",
        "b/test/4": "y",
    }
    rows = [
        (path, label, [0.1] * handmade.WIDTH) for path, label in label_by_path.items()
    ]
    return handmade.write_tables(
        tmp_path_factory.mktemp("uniform"), feature_vectors=rows
    )


@pytest.fixture(scope="module")
def tiny_dir(tmp_path_factory):
    a, b, c = np.random.default_rng(0).random((3, handmade.WIDTH))
    rows = [
        ("/train/1", "x", a),
        ("/train/2", "x", b),
        ("/train/3", "y", c),
        ("/test/4", "y", c),
    ]
    tables = {"feature_vectors": rows, "query_photos": [(1, None, a)]}
    return handmade.write_tables(tmp_path_factory.mktemp("tiny"), **tables)


@pytest.mark.parametrize("name", get_named_queries())
def test_query_handles_empty_tables(spark, empty_dir, name):
    result = get_named_queries()[name](spark, empty_dir)
    assert result.columns
    assert len(result.collect()) == EMPTY_INPUT_ROW_COUNTS.get(name, 0)


@pytest.mark.parametrize(
    "query",
    [
        feature_space.closest_labels,
        feature_space.correlated_feature_pairs,
        classification.classify_reduced_features,
    ],
)
def test_constant_vectors_produce_empty_result(spark, uniform_dir, query):
    assert query(spark, uniform_dir).count() == 0


def test_constant_vectors_have_exactly_zero_variance(spark, uniform_dir):
    centroids = collect_rows(feature_space.label_centroids(spark, uniform_dir))
    position_stats = collect_rows(
        feature_space.feature_position_stats(spark, uniform_dir)
    )
    assert {row["spread"] for row in centroids} == {0}
    assert {row["sample_variance"] for row in position_stats} == {0}


def test_classifier_head_predicts_majority_class_for_constant_vectors(
    spark, uniform_dir
):
    [row] = collect_rows(classification.train_classifier_head(spark, uniform_dir))
    assert (row["predicted"], row["probability"]) == ("x", pytest.approx(2 / 3))


def test_distinct_vectors_get_separate_clusters_when_k_exceeds_row_count(
    spark, tiny_dir
):
    rows = collect_rows(feature_space.cluster_reduced_features(spark, tiny_dir))
    assert len({row["cluster_no"] for row in rows}) == 3
    assert {row["distance"] for row in rows} == {0}


def test_uploads_to_empty_corpus_are_inserted_as_second_run(spark, tmp_path):
    tables = {
        "image_uploads": handmade.image_uploads(),
        "model_layers": handmade.model_layers(),
    }
    data_dir = handmade.write_tables(tmp_path, image_files=[], **tables)
    assert {
        row.run_no for row in corpus.incremental_ingest(spark, data_dir).collect()
    } == {2}
    merged_df = inference.featurize_upsert(spark, data_dir)
    assert {row.outcome for row in merged_df.collect()} == {"inserted"}
