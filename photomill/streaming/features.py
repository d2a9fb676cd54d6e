"""Streaming jobs on feature vectors. Each job expects a stream of valid rows."""

import logging
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import lit
from pyspark.sql.streaming import DataStreamWriter

from photomill.defaults import N_COMPONENTS
from photomill.errors import InsufficientDataError
from photomill.operators.classification import (
    CENTROID_FIELDS,
    confusion_counts,
    fit_centroids,
    nearest_centroid,
)
from photomill.operators.pca import PcaModel, fit_pca, project, variance_table
from photomill.plans.reduce import update_model
from photomill.sources.commits import BatchFolders, KeyedTable
from photomill.sources.locations import child, is_complete, mark_complete
from photomill.sources.sinks import write_parquet
from photomill.sources.tables import read_parquet
from photomill.streaming.base import AppendJob, StreamJob, UpsertJob

logger = logging.getLogger(__name__)


class ProjectFeatures(AppendJob):
    """Appends the principal component scores of incoming rows, using a fixed PCA model."""

    fields = "path string, label string, pca_features array<double>"

    def fit_once(self, train_df: DataFrame, k: int = N_COMPONENTS) -> None:
        """Fit and save the PCA model, unless a previous run already saved one."""
        _save_model_if_absent(
            self, lambda uri: fit_pca(train_df, k).save(self.spark, uri)
        )

    def new_rows(self, stream: DataFrame) -> DataFrame:
        model = PcaModel.load(self.spark, _saved_model_uri(self))
        return project(stream, model).select("path", "label", "pca_features")


class CountPredictions(UpsertJob):
    """Maintains running confusion matrix counts for a saved nearest-centroid classifier."""

    fields = "label string, predicted string, n_rows bigint"
    keys = ("label", "predicted")

    def fit_once(self, train_df: DataFrame) -> None:
        """Fit and save the classifier, unless a previous run already saved one."""
        _save_model_if_absent(
            self, lambda uri: write_parquet(fit_centroids(train_df), uri)
        )

    def merge(self, batch: DataFrame, table: KeyedTable) -> DataFrame:
        centroids = read_parquet(self.spark, _saved_model_uri(self), CENTROID_FIELDS)
        counts = confusion_counts(nearest_centroid(batch, centroids)).unionByName(
            table.read()
        )
        return counts.groupBy(*self.keys).agg(F.sum("n_rows").alias("n_rows"))


class RefreshComponents(StreamJob):
    """Incrementally updates a PCA model to match a full fit on all rows received so far.

    Each micro-batch adds its scatter matrix to the running total and saves the total and the model.
    """

    def __init__(self, spark: SparkSession, uri: str, k: int = N_COMPONENTS):
        super().__init__(spark, uri)
        self.k = k
        self.fits = BatchFolders(spark, child(uri, "fits"))

    def writer(self, stream: DataFrame) -> DataStreamWriter:
        return stream.select("features").writeStream.foreachBatch(self._update)

    def model(self) -> PcaModel:
        """Load the latest model.

        Raises `InsufficientDataError` until two distinct vectors have been received.
        """
        latest_uri = self.fits.finished(self.fits.last_batch())
        if latest_uri is None or not is_complete(
            self.spark, child(latest_uri, "model")
        ):
            raise InsufficientDataError("No two different vectors have arrived yet")
        return PcaModel.load(self.spark, child(latest_uri, "model"))

    def result(self) -> DataFrame:
        model = self.model()
        n_rows = lit(model.n_rows).cast("bigint").alias("n_rows")
        return variance_table(self.spark, model).select(
            "component", "eigenvalue", "ratio", n_rows
        )

    def _update(self, batch: DataFrame, batch_id: int) -> None:
        batch_number = batch_id + 1
        if self.fits.finished(batch_number):
            return
        batch_uri = self.fits.new_folder(batch_number)
        try:
            update_model(batch, batch_uri, self.fits.finished(batch_number - 1), self.k)
        except InsufficientDataError:
            logger.info(
                "No model yet after batch %d: all vectors so far are equal",
                batch_number,
            )
        if is_complete(self.spark, child(batch_uri, "state")):
            mark_complete(self.spark, batch_uri)


def _save_model_if_absent(job: StreamJob, save_model: Callable[[str], object]) -> None:
    model_folders = BatchFolders(job.spark, child(job.uri, "model"))
    if not model_folders.finished(1):
        save_model(model_folders.new_folder(1))


def _saved_model_uri(job: StreamJob) -> str:
    if uri := BatchFolders(job.spark, child(job.uri, "model")).finished(1):
        return uri
    raise FileNotFoundError(
        f"The job at {job.uri} has no model yet; call fit_once first"
    )
