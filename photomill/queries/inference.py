"""Queries that run inference on photos with the frozen network."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array_size

from photomill.cluster import new_scratch_dir, spread
from photomill.defaults import BATCH_SIZE
from photomill.functions.preprocessing import PRESETS
from photomill.operators.inference import featurize, featurize_with_each, top_classes
from photomill.plans.featurize import trial_run
from photomill.plans.resume import ResumableRun
from photomill.plans.upsert import FeatureStore
from photomill.queries.inputs import (
    load_feature_network,
    read_valid_images,
    load_full_network,
)
from photomill.sources.models import open_network, save_model
from photomill.sources.tables import read_table


def featurize_decoded(
    spark: SparkSession, data_dir: str, batch_size: int = BATCH_SIZE
) -> DataFrame:
    """Extract transfer-learning features from decoded images, omitting the classifier head."""
    images = spread(read_valid_images(spark, data_dir))
    return featurize(images, load_feature_network(spark, data_dir), batch_size)


def featurize_with_model_preprocessing(
    spark: SparkSession, data_dir: str, batch_size: int = BATCH_SIZE
) -> DataFrame:
    """Featurize decoded images with three saved models, each with its own preprocessing preset."""
    preset_names = "symmetric", "standardised", "centred_bgr"
    model_uris = {
        name: new_scratch_dir(spark, f"{name}-model") for name in preset_names
    }
    for name, uri in model_uris.items():
        save_model(read_table(spark, data_dir, "model_layers"), uri, PRESETS[name])
    networks = {name: open_network(spark, uri) for name, uri in model_uris.items()}
    return featurize_with_each(
        spread(read_valid_images(spark, data_dir)), networks, batch_size
    )


def flattened_layer_features(
    spark: SparkSession, data_dir: str, layer: str = "block"
) -> DataFrame:
    """Flatten an intermediate layer's feature maps into one vector per decoded image."""
    network = load_full_network(spark, data_dir).up_to(layer)
    n_features = array_size("features").alias("n_features")
    features = featurize(spread(read_valid_images(spark, data_dir)), network)
    return features.select(
        "origin", "features", n_features, "feature_norm", "weighted_sum"
    )


def network_top_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the top five classes for each decoded image using the full network."""
    return top_classes(
        spread(read_valid_images(spark, data_dir)), load_full_network(spark, data_dir)
    )


def trial_run_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Featurize a deterministic sample of 300 photos as a cheap check before the full run."""
    files = read_table(spark, data_dir, "image_files")
    return trial_run(
        files, new_scratch_dir(spark, "trial"), load_feature_network(spark, data_dir)
    )


def featurize_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Featurize the collection, upsert its uploads, and report each row's change status."""
    network = load_feature_network(spark, data_dir)
    store = FeatureStore(spark, new_scratch_dir(spark, "feature-store"))
    store.merge(read_table(spark, data_dir, "image_files"), network)
    baseline_run = store.last_run()
    store.merge(read_table(spark, data_dir, "image_uploads"), network)
    return store.read(since_run=baseline_run)


def featurize_resume(spark: SparkSession, data_dir: str) -> DataFrame:
    """Featurize half of the collection per attempt, resuming from the written output alone."""
    files = read_table(spark, data_dir, "image_files")
    network = load_feature_network(spark, data_dir)
    uri = new_scratch_dir(spark, "resumable-features")
    while not (run := ResumableRun(spark, uri)).is_complete():
        run.attempt(files, network, n_chunks=2, max_chunks=1)
    return run.read()
