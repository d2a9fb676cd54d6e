"""Incremental ingestion of new and changed files into an append-only version store."""

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import sha2

from photomill.cluster import new_scratch_dir
from photomill.operators.versions import (
    VERSION_FIELDS,
    is_snapshot,
    unseen_versions,
    with_content,
    with_is_current,
    without_upload,
)
from photomill.sources.commits import NO_BATCH, BatchTable
from photomill.sources.sinks import write_parquet
from photomill.sources.tree import with_bytes

logger = logging.getLogger(__name__)


class PhotoStore:
    """The full version history of every ingested file, including its content."""

    def __init__(self, spark: SparkSession, uri: str):
        self.spark = spark
        self.runs = BatchTable(
            spark, uri, f"{VERSION_FIELDS}, content binary, content_sha256 string"
        )

    def ingest(self, incoming: DataFrame, run_no: int | None = None) -> int:
        """Append new file versions as run `run_no` (by default the next) and return their count.

        New versions are identified from metadata and materialized first. Their size is then known,
        so a small set can be joined to its content without shuffling a large input. Runs commit
        atomically, so an interrupted run is safe to retry.
        """
        last_run = self.runs.last_batch()
        run_no = run_no or last_run + 1
        if last_run == NO_BATCH and is_snapshot(incoming):
            new_versions = files = without_upload(incoming)
        else:
            unseen = unseen_versions(incoming, self.runs.read())
            new_versions = write_parquet(
                unseen, new_scratch_dir(self.spark, "unseen-versions")
            )
            files = with_content(new_versions, incoming)
        if n_new := new_versions.count():
            if run_no <= last_run:
                raise ValueError(
                    f"Run {run_no} is over and cannot take {n_new} more versions"
                )
            hashed = with_bytes(files).withColumn(
                "content_sha256", sha2("content", 256)
            )
            self.runs.append(hashed, run_no)
        logger.info("Added %d file versions to %s", n_new, self.runs.uri)
        return n_new

    def read(self) -> DataFrame:
        """Return all versions with the ``run_no`` that added them and an ``is_current`` flag."""
        return with_is_current(self.runs.read().withColumnRenamed("batch", "run_no"))
