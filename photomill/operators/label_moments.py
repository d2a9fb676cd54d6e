"""Per-label mean vectors, optionally computed together with the scatter matrix of all rows."""

from collections.abc import Iterator
from dataclasses import dataclass
from typing import Self

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql.functions import isnull

from photomill.cluster import checkpoint, get_num_partitions, ship_package
from photomill.functions.arrays import chunks, to_matrix
from photomill.operators.folding import (
    LABEL_FAN_IN,
    LABEL_PARTIAL_FIELDS,
    Batches,
    fold,
    serialize_label_partials,
    merge_by_label,
    total,
    unpack,
)
from photomill.operators.moments import Moments, Scatter
from photomill.operators.pca import PcaModel, project

# A task flushes its buffered moments once it holds more than this many labels.
_MAX_BUFFERED_LABELS = 2048


@dataclass(frozen=True)
class LabelSummary:
    """Sufficient statistics for linear models.

    Holds a ``label, n_rows, centroid`` table and scatter matrices for labelled and unlabelled rows.
    """

    means: DataFrame
    labelled: Scatter | None
    unlabelled: Scatter | None

    def fit_pca(self, k: int) -> PcaModel:
        """Fit a PCA model on all rows, both labelled and unlabelled."""
        return PcaModel.from_scatter(
            total(filter(None, [self.labelled, self.unlabelled])), k
        )

    def projected(self, model: PcaModel) -> Self:
        """Project the summary into PCA space. Projection is linear, so the rows are not needed."""
        scatters = (
            s and s.projected(model.components)
            for s in (self.labelled, self.unlabelled)
        )
        return LabelSummary(
            project(self.means, model, "centroid", "centroid"), *scatters
        )


def label_moments(
    df: DataFrame, column: str = "features", fan_in: int = LABEL_FAN_IN
) -> DataFrame:
    """Compute ``n_rows``, ``centroid`` and ``squares`` for each non-null label.

    ``squares`` holds each feature's sum of squared deviations from the centroid.
    """
    return _merge_partials(
        _compute_partials(df.dropna(subset="label"), column, with_scatter=False), fan_in
    )


def summarize_labels(df: DataFrame, column: str = "features") -> LabelSummary:
    """Compute label means and scatter matrices in a single pass over valid vectors."""
    partials = checkpoint(_compute_partials(df, column, with_scatter=True))
    scatters = fold(partials.filter(isnull("label")), unpack) or {}
    means = checkpoint(
        _merge_partials(partials.dropna(subset="label"), LABEL_FAN_IN).drop("squares")
    )
    return LabelSummary(means, scatters.get("labelled"), scatters.get("unlabelled"))


def weighted_mean_deviations(
    means: Batches, global_mean: np.ndarray
) -> Iterator[np.ndarray]:
    """Yield the deviations of label means from the global mean. Runs on executors.

    Deviations are scaled by ``sqrt(n_rows)`` so that their squares are weighted by row count.
    """
    for chunk in chunks(means):
        yield (to_matrix(chunk["centroid"]) - global_mean) * np.sqrt(chunk["n_rows"])[
            :, None
        ]


class _KeyedSummaries(dict):
    """Dictionary of summaries that merges by key on addition."""

    def add(self, name: str, summary: Moments | Scatter) -> None:
        self[name] = self[name] + summary if name in self else summary

    def __add__(self, other: Self) -> Self:
        result = _KeyedSummaries(self)
        for name, summary in other.items():
            result.add(name, summary)
        return result


def _compute_partials(df: DataFrame, column: str, with_scatter: bool) -> DataFrame:
    """Compute partial moments by label for each partition.

    If `with_scatter` is set, also emit the partition's scatter matrices under the null label.
    """

    def summarize_partition(batches: Batches) -> Batches:
        slot = TaskContext.get().partitionId()
        moments = _KeyedSummaries()
        scatters = _KeyedSummaries()
        for chunk in chunks(batches):
            matrix = to_matrix(chunk[column])
            for label, row_selector in _row_indices_by_label(chunk["label"]).items():
                moments.add(label, Moments.of(matrix[row_selector]))
            if len(moments) > _MAX_BUFFERED_LABELS:
                yield serialize_label_partials(moments, slot)
                moments.clear()
            if with_scatter:
                has_label = chunk["label"].is_valid().to_numpy(zero_copy_only=False)
                for name, row_selector in (
                    ("labelled", has_label),
                    ("unlabelled", ~has_label),
                ):
                    if row_selector.any():
                        scatters.add(name, Scatter.of(matrix[row_selector]))
        yield serialize_label_partials(moments, slot)
        if scatters:
            yield serialize_label_partials({None: scatters}, slot)

    ship_package(df.sparkSession)
    return df.select("label", column).mapInArrow(
        summarize_partition, LABEL_PARTIAL_FIELDS
    )


def _merge_partials(partials: DataFrame, fan_in: int) -> DataFrame:
    def finalize(moments: Moments) -> dict:
        return {
            "n_rows": moments.count,
            "centroid": moments.mean,
            "squares": moments.squares,
        }

    schema = "n_rows bigint, centroid array<double>, squares array<double>"
    return merge_by_label(
        partials, get_num_partitions(partials), finalize, schema, fan_in
    )


def _row_indices_by_label(labels: pa.Array) -> dict[str, np.ndarray]:
    """Map each non-null label to its row indices."""
    encoded = labels.dictionary_encode(null_encoding="encode")
    codes = encoded.indices.to_numpy()
    groups = np.split(
        np.argsort(codes, kind="stable"), np.bincount(codes).cumsum()[:-1]
    )
    label_groups = zip(encoded.dictionary.to_pylist(), groups)
    return {label: indices for label, indices in label_groups if label is not None}
