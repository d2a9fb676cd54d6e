"""Jobs that train models on features: a persistable classifier and clustering."""

from dataclasses import dataclass, replace
from typing import Self

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import isnotnull, xxhash64

from photomill.cluster import checkpoint, spread, repartition_by_row_count
from photomill.defaults import N_CLASSES, N_COMPONENTS
from photomill.errors import InsufficientDataError
from photomill.functions.arrays import to_matrix
from photomill.operators.clustering import (
    cluster_centres,
    with_centre_distance,
    with_cluster,
)
from photomill.operators.corpus import labelled_photos
from photomill.operators.inference import featurize_files
from photomill.operators.label_moments import summarize_labels
from photomill.operators.networks import Network
from photomill.operators.pca import PcaModel, fit_pca, project
from photomill.operators.softmax_head import (
    HEAD_FIELDS,
    apply_head,
    fit_temperature,
    train_head,
    with_temperature,
)
from photomill.operators.versions import with_content
from photomill.sources.locations import child, glob_uris, is_complete, mark_complete
from photomill.sources.sinks import write_parquet
from photomill.sources.tables import read_parquet

CALIBRATION_ROWS = 1000


@dataclass(frozen=True)
class Classifier:
    """A softmax head, preceded by a PCA reduction if it was trained on PCA scores."""

    head: DataFrame
    reduction: PcaModel | None = None

    @classmethod
    def train(cls, df: DataFrame, k: int | None = None) -> Self:
        """Train on valid feature vectors, or on their top `k` principal components if `k` is set."""
        summary = summarize_labels(df)
        if k is None:
            return cls(train_head(summary))
        reduction = summary.fit_pca(k)
        return cls(train_head(summary.projected(reduction)), reduction)

    def calibrated(self, df: DataFrame, max_rows: int = CALIBRATION_ROWS) -> Self:
        """Return the classifier calibrated by temperature scaling, given its training data.

        The temperature is fitted on a holdout of 20% of the rows, capped at `max_rows`, using an
        auxiliary classifier trained on the rest. Rows are split by feature hash so that duplicates
        cannot leak across the split.
        """
        fraction = min(0.2, max_rows / df.count())
        is_held_out = xxhash64("features") < int(2**64 * fraction) - 2**63
        k = None if self.reduction is None else len(self.reduction.components)
        try:
            aux_model = self.train(df.filter(~is_held_out), k)
        except InsufficientDataError:
            return self
        held_out = (
            df.filter(is_held_out).select("label", "features").dropna().distinct()
        )
        held_out = (
            held_out.orderBy(xxhash64("features"), "label").limit(max_rows).toArrow()
        )
        if not len(held_out):
            return self
        vectors = to_matrix(held_out["features"])
        head_inputs = (
            vectors if k is None else vectors @ aux_model.reduction.components.T
        )
        temperature = fit_temperature(aux_model.head, held_out["label"], head_inputs)
        return replace(self, head=with_temperature(self.head, temperature))

    def predict(self, df: DataFrame, key: str = "path") -> DataFrame:
        """Replace the ``features`` of valid rows with ``predicted`` and its ``probability``."""
        if self.reduction is not None:
            df = project(df, self.reduction, output="features")
        return apply_head(df, self.head, key=key)

    def save(self, uri: str) -> None:
        """Save the head and reduction to a new directory, to avoid mixing different models."""
        spark = self.head.sparkSession
        if glob_uris(spark, uri, "*"):
            raise FileExistsError(
                f"{uri} is not empty; give every classifier a folder of its own"
            )
        write_parquet(self.head, child(uri, "head"))
        if self.reduction is not None:
            self.reduction.save(spark, child(uri, "reduction"))
        mark_complete(spark, uri)

    @classmethod
    def load(cls, spark: SparkSession, uri: str) -> Self:
        if not is_complete(spark, uri):
            raise FileNotFoundError(f"{uri} holds no completely saved classifier")
        reduction_uri = child(uri, "reduction")
        has_reduction = is_complete(spark, reduction_uri)
        reduction = PcaModel.load(spark, reduction_uri) if has_reduction else None
        return cls(read_parquet(spark, child(uri, "head"), HEAD_FIELDS), reduction)


def train_on_photos(
    files: DataFrame, network: Network, classifier_uri: str, k: int = N_COMPONENTS
) -> None:
    """Featurize labelled photos, then train and save a classifier on their PCA scores."""
    photos = labelled_photos(files).select("label", "content")
    Classifier.train(_extract_features(spread(photos), network), k).save(classifier_uri)


def classify_uploads(
    uploads: DataFrame,
    files: DataFrame,
    network: Network,
    classifier_uri: str,
    predictions_uri: str,
) -> DataFrame:
    """Classify uploads whose path is not in `files`, write the predictions and read them back."""
    classifier = Classifier.load(uploads.sparkSession, classifier_uri)
    new_uploads = (
        labelled_photos(uploads)
        .filter(isnotnull("content"))
        .select("upload_id", "path", "label")
        .distinct()
        .join(files.select("path"), "path", "left_anti")
    )
    new_uploads = checkpoint(new_uploads)
    features = _extract_features(
        repartition_by_row_count(
            with_content(new_uploads, uploads), new_uploads.count()
        ),
        network,
    )
    return write_parquet(classifier.predict(features, key="upload_id"), predictions_uri)


def cluster_features(
    df: DataFrame, centres_uri: str, n_clusters: int = N_CLASSES, k: int = N_COMPONENTS
) -> DataFrame:
    """Cluster valid rows on PCA scores, replacing ``features`` with ``cluster_no`` and ``distance``.

    The distance is to the cluster's centre. Cluster sizes and centres are written to `centres_uri`.
    """
    scores = checkpoint(project(df, fit_pca(df, k)).drop("features"))
    clustered = with_cluster(scores, n_clusters)
    centres = write_parquet(cluster_centres(clustered), centres_uri)
    return with_centre_distance(clustered, centres).drop("pca_features")


def _extract_features(photos: DataFrame, network: Network) -> DataFrame:
    """Extract features. Shared by training and inference to keep the two consistent."""
    return (
        featurize_files(photos, network)
        .filter(isnotnull("features"))
        .drop("feature_norm")
    )
