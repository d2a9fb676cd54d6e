"""Tests comparing image and inference queries with brute-force reference implementations."""

import hashlib
import re
from collections import defaultdict
from urllib.parse import unquote

import numpy as np
import pytest

from photomill.queries import images, inference
from photomill.queries.corpus import INCREMENTAL_INGEST_SQL
from tests.support import brute_force
from tests.support.compare import (
    assert_same_rows,
    index_by_key,
    collect_rows,
    run_sql,
    stored_rows,
)


def per_colour(prefix, values):
    return {
        f"{prefix}_{colour}": v for colour, v in zip(("red", "green", "blue"), values)
    }


def decoded_photos(spark, data_dir):
    decoded = brute_force.decoded_contents(spark, data_dir)
    photos = filter(brute_force.is_photo, stored_rows(data_dir, "image_files"))
    return {row["path"]: decoded[row["content"]] for row in photos}


def test_decode_corpus_matches_spark_image_source(spark, data_dir):
    expected = []
    for path, samples in decoded_photos(spark, data_dir).items():
        shape = (-1, -1, -1) if samples is None else samples.shape
        means = (
            [None] * 3
            if samples is None
            else brute_force.to_rgb(samples).mean(axis=(0, 1))
        )
        dimensions = dict(zip(("height", "width", "n_channels"), shape))
        expected.append({"path": path, **dimensions, **per_colour("mean", means)})
    assert_same_rows(images.decode_corpus(spark, data_dir), expected)


def test_image_validation_reports_first_failed_check(spark, data_dir):
    expected = []
    for path, samples in decoded_photos(spark, data_dir).items():
        height, width, channels = (
            (None, None, None) if samples is None else samples.shape
        )
        problem = {None: "undecodable", 1: "grey", 4: "alpha", 3: "size"}[channels]
        if (height, width, channels) != (100, 100, 3):
            issue = {"problem": problem, "height": height, "width": width}
            expected.append(
                {"path": path, "label": brute_force.label_from_path(path), **issue}
            )
    assert_same_rows(images.check_corpus_images(spark, data_dir), expected)


def test_resize_matches_exact_integer_arithmetic(spark, data_dir):
    expected = []
    for origin, pixels in brute_force.valid_images(data_dir).items():
        resized = brute_force.resize(pixels)
        digest = hashlib.sha256(resized.tobytes()).hexdigest()
        sums = per_colour("sum", resized.sum(axis=(0, 1)).tolist())
        expected.append({"origin": origin, "pixels_sha256": digest, **sums})
    assert_same_rows(images.resize_images(spark, data_dir), expected)


def test_tensors_are_rgb_normalized_between_minus_one_and_one(spark, data_dir):
    expected = []
    for origin, pixels in brute_force.valid_images(data_dir).items():
        tensor = pixels / 127.5 - 1
        expected.append(
            {
                "origin": origin,
                "height": tensor.shape[0],
                "width": tensor.shape[1],
                "n_values": tensor.size,
                "min_value": tensor.min(),
                "max_value": tensor.max(),
                **per_colour("mean", tensor.mean(axis=(0, 1))),
                "weighted_mean": np.average(
                    tensor.ravel(), weights=np.arange(tensor.size) + 1
                ),
            }
        )
    assert_same_rows(images.normalize_pixels(spark, data_dir), expected, atol=2e-7)


def test_colour_profile_weights_pixels_equally(spark, data_dir):
    pixels_by_label = defaultdict(list)
    for origin, pixels in brute_force.valid_images(data_dir).items():
        if "/" in origin and "%" not in re.sub("%[0-9a-fA-F]{2}", "", origin):
            pixels_by_label[brute_force.label_from_path(unquote(origin))].append(
                pixels.reshape(-1, 3)
            )
    expected = [
        {
            "label": label,
            "n_images": len(pixel_arrays),
            "n_pixels": len(np.vstack(pixel_arrays)),
            **per_colour("mean", np.vstack(pixel_arrays).mean(axis=0)),
            **per_colour("sd", np.vstack(pixel_arrays).std(axis=0)),
        }
        for label, pixel_arrays in pixels_by_label.items()
    ]
    assert_same_rows(images.label_colour_profile(spark, data_dir), expected)


@pytest.mark.parametrize(
    ("query", "layer"),
    [
        (inference.featurize_decoded, "pool"),
        (inference.flattened_layer_features, "block"),
    ],
)
def test_features_match_flattened_layer_output(spark, data_dir, query, layer):
    result = index_by_key(query(spark, data_dir), "origin")
    valid_images = brute_force.valid_images(data_dir)
    assert result.keys() == valid_images.keys()
    for origin, row in result.items():
        features = brute_force.network_output(data_dir, valid_images[origin], layer)
        np.testing.assert_allclose(row["features"], features, atol=2e-5)
        assert row.get("n_features", 1280) == len(features)
        assert row["feature_norm"] == pytest.approx(np.linalg.norm(features), rel=1e-6)
        weighted_sum = features @ np.arange(1, len(features) + 1)
        assert row["weighted_sum"] == pytest.approx(weighted_sum, rel=1e-6)


def test_top_classes_returns_five_most_probable(spark, data_dir):
    result = index_by_key(
        inference.network_top_classes(spark, data_dir), "origin", "place"
    )
    valid_images = brute_force.valid_images(data_dir)
    assert len(result) == 5 * len(valid_images)
    for origin, pixels in valid_images.items():
        probabilities = brute_force.network_output(data_dir, pixels, "head")
        for rank, index in enumerate(np.argsort(-probabilities)[:5], start=1):
            assert result[origin, rank]["class_index"] == index
            assert result[origin, rank]["probability"] == pytest.approx(
                probabilities[index], 2e-5
            )


def test_trial_run_samples_300_smallest_path_hashes(spark, data_dir):
    photos = filter(brute_force.is_photo, stored_rows(data_dir, "image_files"))
    expected = []
    for row in sorted(
        photos, key=lambda row: hashlib.sha256(row["path"].encode()).digest()
    )[:300]:
        features = brute_force.features_of(spark, data_dir, row["content"])
        metadata = {
            "path": row["path"],
            "label": brute_force.label_from_path(row["path"]),
        }
        expected.append(
            {**metadata, "decoded": features["features"] is not None, **features}
        )
    assert_same_rows(inference.trial_run_sample(spark, data_dir), expected, atol=1e-4)


def current_files(data_dir):
    files = stored_rows(data_dir, "image_files")
    contents = [
        row["content"] or b"" for row in files + stored_rows(data_dir, "image_uploads")
    ]
    by_digest = {hashlib.sha256(content).hexdigest(): content for content in contents}
    initial_paths = {row["path"] for row in files}
    current = []
    for row in run_sql(data_dir, INCREMENTAL_INGEST_SQL).to_pylist():
        if row["is_current"]:
            change_type = "updated" if row["path"] in initial_paths else "inserted"
            outcome = "kept" if row["run_no"] == 1 else change_type
            current.append(
                row | {"content": by_digest[row["content_sha256"]], "outcome": outcome}
            )
    return current


def test_featurize_applies_model_specific_preprocessing(spark, handmade_dir):
    preprocessors = {
        "symmetric": lambda v: v / 127.5 - 1,
        "standardised": lambda v: (v / 255 - [0.485, 0.456, 0.406])
        / [0.229, 0.224, 0.225],
        "centred_bgr": lambda v: v[:, :, ::-1] - [103.939, 116.779, 123.68],
    }
    result = inference.featurize_with_model_preprocessing(spark, handmade_dir)
    expected = [
        {"origin": origin, "model_name": name}
        | {
            "features": brute_force.network_output(
                handmade_dir, pixels, prepare=preprocess
            )
        }
        for origin, pixels in brute_force.valid_images(handmade_dir).items()
        for name, preprocess in preprocessors.items()
    ]
    assert_same_rows(result.drop("feature_norm", "weighted_sum"), expected, atol=1e-4)


def test_upsert_returns_features_for_current_file_versions(spark, data_dir):
    current = current_files(data_dir)
    cols = ("path", "label", "modification_time", "outcome")
    result = inference.featurize_upsert(spark, data_dir).select(
        *cols, "features", "feature_norm"
    )
    assert_same_rows(
        result,
        brute_force.expected_feature_rows(spark, data_dir, current, *cols),
        atol=1e-4,
    )


def test_resumed_run_matches_uninterrupted_run(spark, data_dir):
    rows = collect_rows(inference.featurize_resume(spark, data_dir))
    assert {row.pop("attempt") for row in rows} == {1, 2}
    files = stored_rows(data_dir, "image_files")
    expected = brute_force.expected_feature_rows(
        spark, data_dir, files, "path", "label"
    )
    assert_same_rows(rows, expected, atol=1e-4)
