"""A classification head for frozen features: one linear score per label, followed by a softmax.

The head uses linear discriminant analysis, with within-class covariance shrinkage as in Chen,
Wiesel, Eldar and Hero (2010). It has a closed form in the class means and the total scatter, so
training takes one pass instead of the dozens gradient descent needs, and has no hyperparameters.
Its probabilities are overconfident until calibrated with `fit_temperature`.

A head is a DataFrame of ``label, bias, weights`` and stays distributed for any number of labels.
"""

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, exp, log, row_number, transform

from photomill.cluster import checkpoint
from photomill.errors import InsufficientDataError
from photomill.functions.arrays import chunks, squared_norms, to_matrix
from photomill.operators.blocks import BLOCK_ROWS, apply_blockwise, schema_fields
from photomill.operators.folding import Batches, fold
from photomill.operators.label_moments import LabelSummary, weighted_mean_deviations
from photomill.operators.rowwise import with_vector_results

HEAD_FIELDS = "label string, bias double, weights array<double>"

# Lower bound on shrinkage. Keeps the covariance invertible when some features are constant.
_MIN_SHRINKAGE = 1e-4

_TEMPERATURES = 2.0 ** np.arange(0, 16, 0.25)


def train_head(summary: LabelSummary) -> DataFrame:
    """Train a head from `summary`. Raises `InsufficientDataError` with fewer than two labels."""
    means = summary.means
    n_labels = summary.means.count()
    if n_labels < 2:
        raise InsufficientDataError("A classifier needs at least two labels")
    mean = summary.labelled.mean
    n_rows = summary.labelled.count
    between_scatter = fold(
        means,
        lambda batches: (
            dev.T @ dev for dev in weighted_mean_deviations(batches, mean)
        ),
    )
    covariance = _shrunk_covariance(
        summary.labelled.products(), between_scatter, n_rows, n_labels
    )
    precision = means.sparkSession.sparkContext.broadcast(np.linalg.inv(covariance))

    def compute_discriminants(centroids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        weights = (centroids - mean) @ precision.value
        return -0.5 * (weights * (centroids + mean)).sum(axis=1), weights

    fields = "offset double, weights array<double>"
    bias = col("offset") + log(col("n_rows") / n_rows)
    layer = with_vector_results(means, "centroid", compute_discriminants, fields)
    return layer.select("label", bias.alias("bias"), "weights")


def fit_temperature(
    head: DataFrame, labels: pa.ChunkedArray, vectors: np.ndarray
) -> float:
    """Return the softmax temperature that minimizes the top-label Brier score.

    `labels` and `vectors` are a small calibration set, which must be held out from training.
    """

    def summarize(batches: Batches) -> Iterator[np.ndarray]:
        """Yield each row's max logit, true-label logit and log-sum-exp at each temperature."""
        for layer in chunks(batches):
            logits = vectors @ to_matrix(layer["weights"]).T + layer["bias"].to_numpy()
            true_idx = pc.index_in(labels, layer["label"]).fill_null(-1).to_numpy()
            true_logit = np.where(
                true_idx >= 0, logits[np.arange(len(true_idx)), true_idx], -np.inf
            )
            logsumexps = (
                np.logaddexp.reduce(logits / t, axis=1) for t in _TEMPERATURES
            )
            yield np.array([logits.max(axis=1), true_logit, *logsumexps])

    def combine(a: np.ndarray | None, b: np.ndarray) -> np.ndarray:
        return (
            b
            if a is None
            else np.r_[np.maximum(a[:2], b[:2]), np.logaddexp(a[2:], b[2:])]
        )

    max_logit, true_logit, *logsumexps = fold(
        head, summarize, lambda parts: reduce(combine, parts, None)
    )
    probabilities = np.exp(max_logit / _TEMPERATURES[:, None] - logsumexps)
    return float(
        _TEMPERATURES[squared_norms(probabilities - (true_logit == max_logit)).argmin()]
    )


def with_temperature(head: DataFrame, temperature: float) -> DataFrame:
    """Apply temperature scaling to the head, which changes probabilities but not predictions."""
    weights = transform("weights", lambda weight: weight / temperature)
    return head.withColumns({"bias": col("bias") / temperature, "weights": weights})


def apply_head(
    df: DataFrame,
    head: DataFrame,
    column: str = "features",
    key: str = "path",
    block_rows: int = BLOCK_ROWS,
) -> DataFrame:
    """Replace `column` with the most likely label, ``predicted``, and its ``probability``.

    A head that fits in one block is applied eagerly. If deferred to a later action, every worker
    would receive the vectors in Spark's large default batches and retain that memory.
    """
    passthrough_cols = [name for name in df.columns if name != column]

    def predict_block(batches: Batches, block: pa.Table) -> Batches:
        layer = block.sort_by("label").combine_chunks().to_batches()[0]
        weights = to_matrix(layer["weights"])
        bias = layer["bias"].to_numpy()
        for chunk in chunks(batches):
            logits = to_matrix(chunk[column]) @ weights.T + bias
            max_logit = logits.max(axis=1)
            sum_exp = np.exp(logits - max_logit[:, None]).sum(axis=1)
            outputs = [layer["label"].take(logits.argmax(axis=1)), max_logit, sum_exp]
            names = [*passthrough_cols, "predicted", "_best", "_mass"]
            yield pa.record_batch(
                chunk.select(passthrough_cols).columns + outputs, names
            )

    fields = ", ".join(
        [
            *schema_fields(df, passthrough_cols),
            "predicted string, _best double, _mass double",
        ]
    )
    scored, is_single_block = apply_blockwise(
        df, key, head, "label", predict_block, fields, block_rows
    )
    scored = (
        checkpoint(scored) if is_single_block else _merge_block_predictions(scored, key)
    )
    return scored.select(
        *passthrough_cols, "predicted", (1 / col("_mass")).alias("probability")
    )


def _merge_block_predictions(scored: DataFrame, key: str) -> DataFrame:
    """Select each key's top label across blocks, with the softmax denominator relative to it."""
    window = Window.partitionBy(key)
    rescaled = col("_mass") * exp(col("_best") - F.max("_best").over(window))
    rank = row_number().over(window.orderBy(desc("_best"), "predicted"))
    return (
        scored.withColumn("_mass", rescaled)
        .withColumns({"_mass": F.sum("_mass").over(window), "_place": rank})
        .filter(col("_place") == 1)
    )


def _shrunk_covariance(
    total_scatter: np.ndarray, between_scatter: np.ndarray, n_rows: int, n_labels: int
) -> np.ndarray:
    """Return the within-class covariance, shrunk towards a scaled identity (more for fewer rows)."""
    dim, dof = len(total_scatter), n_rows - n_labels
    within = total_scatter - between_scatter
    if not dof or within.trace() <= 1e-9 * total_scatter.trace():
        # With no within-class variance, the scale can only come from between-class distances.
        return np.eye(dim) * (
            _MIN_SHRINKAGE * total_scatter.trace() / (n_rows * dim) or 1.0
        )
    within /= dof
    trace = within.trace()
    sum_squares = np.vdot(within, within)
    dispersion = (dof + 1) * (sum_squares - trace**2 / dim)
    shrinkage = (sum_squares + trace**2) / dispersion if dispersion > 0 else 1.0
    shrinkage = min(max(shrinkage, _MIN_SHRINKAGE), 1.0)
    within *= 1 - shrinkage
    within[np.diag_indices(dim)] += shrinkage * trace / dim
    return within
