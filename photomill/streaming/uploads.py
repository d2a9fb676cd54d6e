"""Streaming jobs on uploaded files. Events are deduplicated by ``upload_id``."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, isnotnull, isnull, max_by, sha2, struct, when

from photomill.operators.corpus import labelled_photos
from photomill.operators.inference import featurize_files
from photomill.operators.networks import Network
from photomill.operators.versions import VERSION, compare_with_corpus
from photomill.sources.commits import KeyedTable
from photomill.streaming.base import AppendJob, UpsertJob, deduplicate_stream


class FeaturizeUploads(AppendJob):
    """Appends features for each uploaded photo. Bad files are recorded without failing the job."""

    fields = (
        "upload_id bigint, path string, label string, features array<float>, feature_norm double, "
        "problem string"
    )

    def __init__(self, spark: SparkSession, uri: str, network: Network):
        super().__init__(spark, uri)
        self.network = network

    def new_rows(self, stream: DataFrame) -> DataFrame:
        # The deduplication shuffle also distributes the photos evenly across executors.
        photos = labelled_photos(stream).select("upload_id", "path", "label", "content")
        deduped = deduplicate_stream(photos, "upload_id").withColumn(
            "failed", isnull("content")
        )
        problem = when(col("failed"), "failed").when(isnull("features"), "undecodable")
        return (
            featurize_files(deduped, self.network)
            .withColumn("problem", problem)
            .drop("failed")
        )

    def result(self) -> DataFrame:
        return super().result().filter(isnull("problem")).drop("problem")

    def rejected(self) -> DataFrame:
        """Return uploads without features, each with its ``problem``: failed or undecodable."""
        return (
            super()
            .result()
            .filter(isnotnull("problem"))
            .select("upload_id", "path", "problem")
        )


class CompareUploads(UpsertJob):
    """Compares each upload with the corpus file at the same path and records the result."""

    fields = "upload_id bigint, path string, verdict string"
    keys = ("upload_id",)

    def __init__(self, spark: SparkSession, uri: str, corpus: DataFrame):
        super().__init__(spark, uri)
        self.corpus = corpus

    def changed_rows(self, stream: DataFrame) -> DataFrame:
        return stream.select("upload_id", *VERSION, isnull("content").alias("failed"))

    def merge(self, batch: DataFrame, table: KeyedTable) -> DataFrame:
        return compare_with_corpus(
            batch.distinct(), _filter_to_batch_paths(batch, self.corpus)
        )


class LatestUploads(UpsertJob):
    """Upserts the latest uploaded version of each path, including its binary content.

    The target table holds the state, which keeps file content out of Spark's state store.
    """

    fields = (
        "path string, upload_id bigint, modification_time timestamp, length bigint, "
        "content_sha256 string, content binary"
    )
    keys = ("path",)
    compact_every = 1000

    def changed_rows(self, stream: DataFrame) -> DataFrame:
        return stream.filter(isnotnull("content"))

    def merge(self, batch: DataFrame, table: KeyedTable) -> DataFrame:
        upload = struct("upload_id", "modification_time", "length", "content")
        latest = batch.groupBy("path").agg(
            max_by(upload, _recency_key()).alias("upload")
        )
        existing = _filter_to_batch_paths(
            batch, table.read_unmerged(near=batch)
        ).select(
            col("path").alias("stored_path"), _recency_key().alias("stored_recency")
        )
        is_stale = (col("path") == col("stored_path")) & (
            _recency_key() <= col("stored_recency")
        )
        return (
            latest.select("path", "upload.*")
            .join(existing, is_stale, "left_anti")
            .withColumn("content_sha256", sha2("content", 256))
        )


def _filter_to_batch_paths(batch: DataFrame, files: DataFrame) -> DataFrame:
    """Filter files to the batch's few paths, so a later join avoids shuffling the full table."""
    return files.join(batch.select("path").distinct(), "path", "left_semi")


def _recency_key() -> Column:
    return struct("modification_time", "upload_id")
