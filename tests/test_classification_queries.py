"""Test the accuracy of trained classifiers on held-out data."""

import numpy as np
import pytest

from photomill.queries import classification
from tests.support import brute_force
from tests.support.brute_force import matrix, nearest_mean_accuracy, pca, projected
from tests.support.compare import assert_same_rows, index_by_key, stored_rows


def labelled_split(data_dir):
    return brute_force.split(brute_force.labelled(brute_force.usable(data_dir)))


def reduced_accuracy(training, held_out, components):
    return nearest_mean_accuracy(
        projected(training, components), projected(held_out, components)
    )


def accuracy(predictions):
    return np.mean([row["label"] == row["predicted"] for row in predictions.values()])


def test_accuracy_by_component_count(spark, data_dir):
    training, held_out = labelled_split(data_dir)
    components = pca(matrix(training), 128)[1]
    component_counts = 8, 16, 32, 42, 64, 128
    accuracy_by_k = {
        k: reduced_accuracy(training, held_out, components[:k])
        for k in component_counts
    }
    expected = [
        {
            "n_components": k,
            "n_held_out": len(held_out),
            "n_correct": round(score * len(held_out)),
            "accuracy": score,
            "is_best": k == max(accuracy_by_k, key=accuracy_by_k.get),
        }
        for k, score in accuracy_by_k.items()
    ]
    assert_same_rows(classification.tune_component_count(spark, data_dir), expected)


@pytest.mark.parametrize(
    ("query", "k"),
    [
        (classification.train_classifier_head, None),
        (classification.classify_reduced_features, 42),
    ],
)
def test_classifier_heads_predict_every_held_out_row(
    spark, data_dir, sample_dir, query, k
):
    training, held_out = labelled_split(data_dir)
    actual = index_by_key(query(spark, data_dir), "path")
    assert sorted(actual) == sorted(row["path"] for row in held_out)
    assert all(actual[row["path"]]["label"] == row["label"] for row in held_out)
    assert {row["predicted"] for row in actual.values()} <= {
        row["label"] for row in training
    }
    assert all(0 < row["probability"] <= 1 for row in actual.values())
    if data_dir == sample_dir:
        components = np.eye(1280) if k is None else pca(matrix(training))[1]
        assert accuracy(actual) >= reduced_accuracy(training, held_out, components)
        confidence = np.mean([row["probability"] for row in actual.values()])
        assert confidence == pytest.approx(accuracy(actual), abs=0.15)


def test_classifies_new_uploads_end_to_end(spark, data_dir, sample_dir):
    files = stored_rows(data_dir, "image_files")
    existing_paths = {row["path"] for row in files}
    upload_events = stored_rows(data_dir, "image_uploads")
    uploads = {
        row["upload_id"]: row
        for row in upload_events
        if row["path"] not in existing_paths
    }
    training = brute_force.expected_feature_rows(spark, data_dir, files, "label")
    new_rows = brute_force.expected_feature_rows(
        spark, data_dir, uploads.values(), "upload_id", "path", "label"
    )

    predictions_df = classification.classify_uploads_end_to_end(spark, data_dir)
    actual = index_by_key(predictions_df, "upload_id", "path", "label")
    assert actual.keys() == index_by_key(new_rows, "upload_id", "path", "label").keys()
    assert {
        row["predicted"] for row in actual.values()
    } <= brute_force.vectors_by_label(training).keys()
    if data_dir == sample_dir:
        assert accuracy(actual) >= reduced_accuracy(
            training, new_rows, pca(matrix(training))[1]
        )
