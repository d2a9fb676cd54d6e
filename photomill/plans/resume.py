"""Resumable feature extraction that preserves completed work when interrupted."""

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import isnotnull, isnull, lit, pmod, xxhash64, zeroifnull

from photomill.defaults import N_CHUNKS
from photomill.operators.corpus import labelled_photos
from photomill.operators.networks import Network
from photomill.plans.featurize import TreeOptions
from photomill.sources.commits import BatchTable
from photomill.sources.locations import child, is_complete, mark_complete

logger = logging.getLogger(__name__)

_FIELDS = (
    "path string, label string, features array<float>, feature_norm double, attempt int"
)


class ResumableRun:
    """A feature table that is committed in chunks over one or more attempts.

    Files that fail to decode are stored with null features so that later attempts skip them.
    """

    def __init__(self, spark: SparkSession, uri: str):
        self.spark = spark
        self.chunks = BatchTable(spark, uri, _FIELDS)

    def attempt(
        self,
        files: DataFrame,
        network: Network,
        n_chunks: int = N_CHUNKS,
        max_chunks: int | None = None,
        options: TreeOptions = TreeOptions(),
    ) -> bool:
        """Featurize photos not yet in a committed chunk and return whether the table is complete.

        `max_chunks` limits the chunks processed, so that an attempt can fit a time window.
        """
        if self.is_complete():
            return True
        committed = self.chunks.read()
        attempt = committed.agg(zeroifnull(F.max("attempt"))).first()[0] + 1
        staged = self._staged(labelled_photos(files, options.ending), n_chunks)
        unprocessed = staged.join(committed.select("path"), "path", "left_anti")
        pending = sorted(unprocessed.groupBy("batch", "chunk").count().collect())
        for batch, chunk, n_photos in pending[:max_chunks]:
            photos = staged.filter(f"batch = {batch} AND chunk = {chunk}").drop(
                "batch", "chunk"
            )
            photos = photos.withColumn("attempt", lit(attempt))
            features = options.featurize(photos, network, n_photos)
            self.chunks.append(features, self.chunks.last_batch() + 1)
            logger.info("Attempt %d stored %d more photos", attempt, n_photos)
        if max_chunks is None or len(pending) <= max_chunks:
            mark_complete(self.spark, self.chunks.uri)
        return self.is_complete()

    def is_complete(self) -> bool:
        """Return whether an attempt has marked the table complete."""
        return is_complete(self.spark, self.chunks.uri)

    def read(self) -> DataFrame:
        """Return the features committed so far, with the ``attempt`` that wrote each row."""
        return self.chunks.read().filter(isnotnull("features")).drop("batch")

    def undecodable(self) -> DataFrame:
        """Return the paths of the files that have failed to decode so far."""
        return self.chunks.read().filter(isnull("feature_norm")).select("path")

    def _staged(self, photos: DataFrame, n_chunks: int) -> DataFrame:
        """Stage new photos and return the staging table.

        The table is partitioned by ``batch`` and ``chunk`` so that each chunk scans only its own
        rows. A photo is staged once, by the first attempt that sees it. For photos from a directory
        tree, only the file locations are stored.
        """
        chunk_col = pmod(xxhash64("path"), lit(n_chunks)).alias("chunk")
        photos = photos.select("path", "label", "content", chunk_col)
        schema = ", ".join(map(" ".join, photos.dtypes))
        table = BatchTable(self.spark, child(self.chunks.uri, "pending"), schema)
        new_photos = photos.join(table.read().select("path"), "path", "left_anti")
        if not new_photos.select("path").isEmpty():
            table.append(new_photos, table.last_batch() + 1, partition_by=["chunk"])
        return table.read()
