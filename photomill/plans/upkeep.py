"""Maintenance jobs for the photo corpus, the bucket and the feature table."""

import logging
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, isnull, when

from photomill.cluster import checkpoint, use_scan_settings
from photomill.defaults import FEATURE_DIM, N_SHARDS, TRAIN_FOLDER
from photomill.functions.vectors import vector_validation_error
from photomill.operators import bucket
from photomill.operators.corpus import assign_shards
from photomill.sources.sinks import write_parquet

logger = logging.getLogger(__name__)


class SyncPlan(NamedTuple):
    """The upload manifest, read back from storage, and the number of unreadable files skipped."""

    manifest: DataFrame
    n_unreadable: int


class FeatureValidationResult(NamedTuple):
    """Valid rows, and invalid rows with their ``reason``, both read back from storage."""

    clean: DataFrame
    quarantine: DataFrame


def write_shards(photos: DataFrame, uri: str, n_shards: int = N_SHARDS) -> DataFrame:
    """Write photos and their content to balanced ``shard`` partitions, and read them back."""
    # The count and the write must use the same input partitioning.
    with use_scan_settings(photos.sparkSession):
        return write_parquet(
            assign_shards(photos, n_shards), uri, partition_by=["shard"]
        )


def plan_sync(
    entries: DataFrame, events: DataFrame, manifest_uri: str, root: str = TRAIN_FOLDER
) -> SyncPlan:
    """Write a manifest of the new and changed files to upload. Nothing is deleted."""
    manifest = write_parquet(
        bucket.files_to_upload(entries, events, root), manifest_uri
    )
    if n_unreadable := bucket.unreadable_files(entries).count():
        logger.warning("The sync skips %d unreadable entries", n_unreadable)
    return SyncPlan(manifest, n_unreadable)


def audit_coverage(
    events: DataFrame, features: DataFrame, pending_uri: str, dim: int = FEATURE_DIM
) -> DataFrame:
    """Write the keys of photos with missing or invalid features, and return counts per folder."""
    coverage = checkpoint(bucket.coverage_by_key(events, features, dim))
    pending = coverage.filter(col("status").isin("missing", "faulty"))
    write_parquet(pending.select("object_key", "status"), pending_uri)
    return bucket.coverage_by_folder(coverage)


def quarantine_invalid_features(
    features: DataFrame, uri: str, dim: int = FEATURE_DIM
) -> FeatureValidationResult:
    """Split a feature table into ``table=clean`` and ``table=quarantine`` partitions under `uri`.

    Both are written in a single pass and commit, so every row is in exactly one of them.
    """
    destination = when(isnull("reason"), "clean").otherwise("quarantine")
    validated = features.withColumn("reason", vector_validation_error(width=dim))
    stored = write_parquet(
        validated.withColumn("table", destination), uri, partition_by=["table"]
    )
    return FeatureValidationResult(
        stored.filter(col("table") == "clean").drop("table", "reason"),
        stored.filter(col("table") == "quarantine").drop("table"),
    )
