"""Score documents with n-grams smoothed by deleted interpolation (Jelinek and Mercer, 1980).

    P_n(w | h) = weight_n[bucket] * count(h w) / count(h) + (1 - weight_n[bucket]) * P_(n-1)(w | h')

The bucket is the bit length of count(h), an unseen context has weight zero, and P_0 is uniform
over the vocabulary plus one unknown token. The weights are fitted by expectation-maximisation,
lowest order first, on a validation fold (the deleted fold) of the training documents, which is
excluded from the counts during fitting. Scoring then uses the counts of all training documents.
"""

from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, when

from photomill.llm.ngram_counts import (
    CHUNK_BYTES,
    SHARD_TOKENS,
    Chunk,
    Fold,
    count_ngrams,
    get_count_dtype,
    pack_documents,
    lookup_token_counts,
)
from photomill.llm.staging import stage

ORDER = 3
N_BUCKETS = 64

# Weights are fitted on each token's ratio of higher- to lower-order estimate. Ratios within 2% share
# a histogram bin, which limits each bucket to a few thousand rows regardless of corpus size.
_BINS_PER_OCTAVE = 32
_N_BINS = 256 * _BINS_PER_OCTAVE

_TOLERANCE = 1e-8
_SCORE_SCHEMA = (
    "doc_id long, held_out boolean, n_tokens long, n_known long, train_tokens long, "
    "base_score double, score double"
)


@dataclass(frozen=True)
class ScoredCorpus:
    """Document scores and the fitted per-bucket weights for each order, starting with unigrams."""

    scores: DataFrame
    weights: list[np.ndarray]


@dataclass(frozen=True)
class _CorpusTotals:
    """Document, token and vocabulary totals for the folds included in one count column."""

    column: str
    dtype: np.dtype
    n_docs: int
    n_tokens: int
    n_types: int

    def estimates(
        self, chunk: Chunk, responses: pa.Table, order: int
    ) -> Iterator[tuple]:
        """Yield per-token n-gram counts, relative frequencies and buckets for each order."""
        context_counts = np.full(len(chunk.tokens), float(self.n_tokens))
        for n in range(1, order + 1):
            counts = lookup_token_counts(chunk, responses, n, self.column, self.dtype)
            yield counts, counts / np.maximum(context_counts, 1), np.frexp(
                context_counts
            )[1]
            context_counts = chunk.previous(counts, self.n_docs)


def score_documents(
    docs: DataFrame,
    *,
    held_out: Column,
    deleted: Column,
    order: int = ORDER,
    chunk_bytes: int = CHUNK_BYTES,
    shard_tokens: int = SHARD_TOKENS,
) -> ScoredCorpus:
    """Score every row with a model trained on the rows that are not `held_out`.

    Training rows flagged as `deleted` are used to fit the weights. Null flags are treated as false,
    and duplicate rows are all counted. Each text is tokenised into ASCII-lowercased words followed
    by an end token. The output columns are:

    - ``doc_id, held_out``, and ``n_tokens``, of which ``n_known`` occur in training;
    - ``train_tokens``: N, the number of training tokens, of which V are distinct;
    - ``base_score``: the sum of log10((count + 0.5) / (N + 0.5 (V + 1))), a unigram baseline;
    - ``score``: the model's log10 probability of the text. With no training rows, both are zero.
    """
    if order < 1:
        raise ValueError(f"The order must be at least 1, got {order}")
    fold = when(held_out, Fold.HELD_OUT.value).when(deleted, Fold.DELETED.value)
    chunks = pack_documents(docs, fold.otherwise(Fold.KEPT.value), chunk_bytes)
    fold_sizes = np.zeros((len(Fold), 2), np.int64)
    for row in chunks.groupBy("fold").agg(F.sum("n_docs"), F.sum("n_tokens")).collect():
        fold_sizes[row.fold] = row[1:]
    n_tokens = int(fold_sizes[:, 1].sum())

    # Count the highest order first: it has the largest shuffle, and no responses take up space yet.
    responses_by_order = [
        count_ngrams(chunks, n, n_tokens, shard_tokens) for n in range(order, 0, -1)
    ]
    responses = reduce(lambda a, b: a.union(b), responses_by_order)
    n_types, n_kept_types = (
        responses_by_order[-1].agg(F.sum("n_types"), F.sum("n_kept_types")).first()
    )
    dtype = get_count_dtype(n_tokens)
    train_sizes = fold_sizes[Fold.KEPT] + fold_sizes[Fold.DELETED]
    kept_totals = _CorpusTotals(
        "kept_counts", dtype, *fold_sizes[Fold.KEPT].tolist(), n_kept_types or 0
    )
    train_totals = _CorpusTotals("counts", dtype, *train_sizes.tolist(), n_types or 0)

    weights = []
    for _ in range(order):
        weights.append(
            _fit_next_order_weights(chunks, responses, kept_totals, tuple(weights))
        )

    def score_group(chunk_row: pa.Table, chunk_responses: pa.Table) -> pa.Table:
        return _score_chunk(chunk_row, chunk_responses, train_totals, weights)

    scores = _apply_per_chunk(
        chunks, responses, train_totals, score_group, _SCORE_SCHEMA
    )
    return ScoredCorpus(stage(scores, "lm-scores"), weights)


def fit_weights(
    buckets: np.ndarray, ratios: np.ndarray, counts: np.ndarray
) -> np.ndarray:
    """Fit per-bucket weights by EM on a histogram of higher- to lower-order estimate ratios.

    Each estimate gets a pseudocount of 0.5, which keeps weights away from 0 and 1.
    Weights for empty buckets are interpolated from their neighbours.
    """
    totals = np.bincount(buckets, counts, N_BUCKETS)
    weights, delta = np.full(N_BUCKETS, 0.5), 1.0
    while delta > _TOLERANCE:
        weighted_ratios = weights[buckets] * ratios
        expected_counts = (
            counts * weighted_ratios / (weighted_ratios + 1 - weights[buckets])
        )
        new_weights = (np.bincount(buckets, expected_counts, N_BUCKETS) + 0.5) / (
            totals + 1
        )
        weights, delta = new_weights, np.abs(new_weights - weights).max()
    if len(nonempty_buckets := np.flatnonzero(totals)):
        weights = np.interp(
            np.arange(N_BUCKETS), nonempty_buckets, weights[nonempty_buckets]
        )
    weights[0] = 0.0
    return weights


def _fit_next_order_weights(
    chunks: DataFrame,
    responses: DataFrame,
    kept_totals: _CorpusTotals,
    lower_weights: Sequence[np.ndarray],
) -> np.ndarray:
    """Fit the next order's weights on the deleted fold, given the lower-order weights."""
    is_deleted = col("fold") == Fold.DELETED.value
    fold_responses = responses.filter(
        is_deleted & (col("order") <= len(lower_weights) + 1)
    )

    def build_histogram(chunk_row: pa.Table, chunk_responses: pa.Table) -> pa.Table:
        return _ratio_histogram(
            Chunk.read(chunk_row), chunk_responses, kept_totals, lower_weights
        )

    schema = "cell long, n long, sum double"
    histograms = _apply_per_chunk(
        chunks.filter(is_deleted), fold_responses, kept_totals, build_histogram, schema
    )
    merged = (
        histograms.groupBy("cell")
        .agg(F.sum("n"), F.sum("sum"))
        .toArrow()
        .sort_by("cell")
    )
    cell_ids, counts, ratio_sums = (column.to_numpy() for column in merged.columns)
    return fit_weights(cell_ids // _N_BINS, ratio_sums / counts, counts)


def _apply_per_chunk(
    chunks: DataFrame,
    responses: DataFrame,
    totals: _CorpusTotals,
    func: Callable,
    schema: str,
) -> DataFrame:
    responses = responses.select("chunk", "order", "shard", totals.column)
    return (
        chunks.groupBy("chunk")
        .cogroup(responses.groupBy("chunk"))
        .applyInArrow(func, schema)
    )


def _ratio_histogram(
    chunk: Chunk,
    responses: pa.Table,
    kept_totals: _CorpusTotals,
    lower_weights: Sequence[np.ndarray],
) -> pa.Table:
    estimates = kept_totals.estimates(chunk, responses, len(lower_weights) + 1)
    probability = 1 / (kept_totals.n_types + 1)
    for weights, (_, frequency, bucket) in zip(lower_weights, estimates):
        probability = probability + weights[bucket] * (frequency - probability)
    _, frequency, bucket = next(estimates)
    ratio = (frequency / probability)[bucket > 0]
    bucket = bucket[bucket > 0]
    with np.errstate(divide="ignore"):
        bins = (np.log2(ratio) * _BINS_PER_OCTAVE + _N_BINS / 2).clip(0, _N_BINS - 1)
    cell_ids = bucket * _N_BINS + bins.astype(np.int64)
    counts = np.bincount(cell_ids)
    ratio_sums = np.bincount(cell_ids, ratio).astype(np.float64)
    nonempty_cells = np.flatnonzero(counts)
    return pa.table(
        {
            "cell": nonempty_cells,
            "n": counts[nonempty_cells],
            "sum": ratio_sums[nonempty_cells],
        }
    )


def _score_chunk(
    chunk_row: pa.Table,
    responses: pa.Table,
    train_totals: _CorpusTotals,
    weights_by_order: Sequence[np.ndarray],
) -> pa.Table:
    chunk = Chunk.read(chunk_row)
    probability = 1 / (train_totals.n_types + 1)
    unigram_counts = None
    estimates = train_totals.estimates(chunk, responses, len(weights_by_order))
    for weights, (counts, frequency, bucket) in zip(weights_by_order, estimates):
        probability = probability + weights[bucket] * (frequency - probability)
        unigram_counts = counts if unigram_counts is None else unigram_counts
    base_probability = (unigram_counts + 0.5) / (
        train_totals.n_tokens + 0.5 * (train_totals.n_types + 1)
    )
    n_docs = len(chunk.lengths)
    return pa.table(
        {
            "doc_id": chunk_row["doc_ids"][0].values,
            "held_out": np.full(n_docs, chunk_row["fold"][0].as_py() == Fold.HELD_OUT),
            "n_tokens": chunk.lengths.astype(np.int64),
            "n_known": np.add.reduceat(
                unigram_counts > 0, chunk.starts, dtype=np.int64
            ),
            "train_tokens": np.full(n_docs, train_totals.n_tokens),
            "base_score": np.add.reduceat(np.log10(base_probability), chunk.starts),
            "score": np.add.reduceat(np.log10(probability), chunk.starts),
        }
    )
