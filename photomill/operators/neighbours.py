"""Exact k-nearest-neighbour search by Euclidean distance.

Both tables must have valid vectors in the columns named by `spaces`. Each vector space is searched
independently in the same pass. All other column names must be distinct across the two tables. Each
result row has the non-vector columns of a probe (query row) and one of its neighbours, followed by
``space``, ``distance`` and ``place`` (the 1-based rank). Ties are broken by ascending target key,
using byte order for strings.

Single-block searches run eagerly. If deferred to a later action, every worker would receive the
vectors in Spark's large default batches and retain that memory.
"""

import itertools
from collections import defaultdict
from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import col, row_number

from photomill.cluster import checkpoint
from photomill.functions.arrays import chunks, squared_norms, to_matrix
from photomill.operators.blocks import BLOCK_ROWS, apply_blockwise, schema_fields
from photomill.operators.folding import Batches

# Batch sizes: rows per block comparison, and pairs per exact distance computation.
_CHUNK_ROWS = 1024
_EXACT_PAIRS = 256

# Rounding error bound for squared distances from dot products, relative to summed squared norms.
_ROUNDING_TOLERANCE = 1e-11


def nearest_of_few(
    probes: DataFrame,
    probe_key: str,
    targets: DataFrame,
    target_key: str,
    k: int = 1,
    spaces: Sequence[str] = ("features",),
    block_rows: int = BLOCK_ROWS,
) -> DataFrame:
    """Find the `k` nearest targets per probe. Optimized for few targets, such as class means."""
    search = _BlockSearch(probes, targets, target_key, k, spaces)

    def search_block(batches: Batches, block: pa.Table) -> Batches:
        target_block = search.prepare_targets(block)
        for chunk in chunks(batches, _CHUNK_ROWS):
            yield from search.match(
                search.prepare_probes(pa.table(chunk)), target_block
            )

    result = apply_blockwise(
        probes, probe_key, targets, target_key, search_block, search.fields, block_rows
    )
    if result.saw_all:
        return checkpoint(result.rows)
    return _merge_top_k(result.rows, probe_key, target_key, k)


def nearest_to_few(
    probes: DataFrame,
    probe_key: str,
    targets: DataFrame,
    target_key: str,
    k: int = 1,
    spaces: Sequence[str] = ("features",),
    block_rows: int = BLOCK_ROWS,
) -> DataFrame:
    """Return the same result as `nearest_of_few`, optimized for few probes and many targets."""
    search = _BlockSearch(probes, targets, target_key, k, spaces)

    def search_block(batches: Batches, block: pa.Table) -> Batches:
        probe_block = search.prepare_probes(block)
        for chunk in chunks(batches, _CHUNK_ROWS):
            yield from search.match(
                probe_block, search.prepare_targets(pa.table(chunk))
            )

    result = apply_blockwise(
        targets, target_key, probes, probe_key, search_block, search.fields, block_rows
    )
    neighbours = _merge_top_k(result.rows, probe_key, target_key, k)
    return checkpoint(neighbours) if result.saw_all else neighbours


# A block's passthrough columns and one matrix per vector space.
_PreparedBlock = tuple[pa.Table, list[np.ndarray]]


class _BlockSearch:
    """Executor-side search of one probe block against one target block."""

    def __init__(
        self,
        probes: DataFrame,
        targets: DataFrame,
        target_key: str,
        k: int,
        spaces: Sequence[str],
    ):
        self.target_key = target_key
        self.k = k
        self.spaces = spaces
        self.probe_columns = [name for name in probes.columns if name not in spaces]
        self.target_columns = [name for name in targets.columns if name not in spaces]
        passthrough = schema_fields(probes, self.probe_columns) + schema_fields(
            targets, self.target_columns
        )
        self.fields = ", ".join(
            [*passthrough, "space string, distance double, place int"]
        )

    def prepare_probes(self, probes: pa.Table) -> _PreparedBlock:
        return probes.select(self.probe_columns), [
            to_matrix(probes[s]) for s in self.spaces
        ]

    def prepare_targets(self, targets: pa.Table) -> _PreparedBlock:
        ordered = targets.sort_by(self.target_key)
        return ordered.select(self.target_columns), [
            to_matrix(ordered[s]) for s in self.spaces
        ]

    def match(self, probes: _PreparedBlock, targets: _PreparedBlock) -> Batches:
        (probe_rows, probe_vectors), (target_rows, target_vectors) = probes, targets
        column_names = [
            *self.probe_columns,
            *self.target_columns,
            "space",
            "distance",
            "place",
        ]
        for space, a, b in zip(self.spaces, probe_vectors, target_vectors):
            probe_idx, target_idx, distance, rank = _nearest_pairs(a, b, self.k)
            passthrough = (
                probe_rows.take(probe_idx).columns
                + target_rows.take(target_idx).columns
            )
            match_columns = [
                pa.repeat(space, len(probe_idx)),
                distance,
                rank.astype(np.int32),
            ]
            yield from pa.table(passthrough + match_columns, column_names).to_batches()


def _nearest_pairs(a: np.ndarray, b: np.ndarray, k: int) -> tuple[np.ndarray, ...]:
    """Find the `k` nearest rows of `b` for each row of `a`.

    Returns indices into `a`, indices into `b`, distances and ranks. One matrix product prunes rows
    farther than the k-th nearest, allowing for rounding error. Distances to the remaining
    candidates are computed directly, so equal vectors tie exactly. Ties go to the lower `b` index.
    """
    k = min(k, len(b))
    norms = squared_norms(a)[:, None] + squared_norms(b)
    approx_sq_dist = norms - 2 * (a @ b.T)
    error_bound = _ROUNDING_TOLERANCE * norms
    cutoff = np.partition(approx_sq_dist + error_bound, k - 1, axis=1)[:, k - 1, None]
    is_candidate = approx_sq_dist - error_bound <= cutoff
    if is_candidate.sum() > 2 * k * len(a):
        is_candidate &= _first_k_duplicates_mask(b, k)
    a_idx, b_idx = np.nonzero(is_candidate)
    slices = (
        slice(start, start + _EXACT_PAIRS)
        for start in range(0, len(a_idx), _EXACT_PAIRS)
    )
    distance = np.sqrt(
        np.concatenate([squared_norms(a[a_idx[s]] - b[b_idx[s]]) for s in slices])
    )
    order = np.lexsort((b_idx, distance, a_idx))
    rank = np.arange(len(order)) - np.searchsorted(a_idx, a_idx) + 1
    top_k = order[rank <= k]
    return a_idx[top_k], b_idx[top_k], distance[top_k], rank[rank <= k]


def _first_k_duplicates_mask(vectors: np.ndarray, k: int) -> np.ndarray:
    """Flag the first `k` occurrences of each vector. Later duplicates cannot rank in the top k."""
    counters = defaultdict(itertools.count)
    return np.array([next(counters[vector.tobytes()]) < k for vector in vectors])


def _merge_top_k(
    candidates: DataFrame, probe_key: str, target_key: str, k: int
) -> DataFrame:
    """Merge per-block results into the top `k` for each probe and space.

    Spark applies the limit within each task before the shuffle.
    """
    window = Window.partitionBy(probe_key, "space").orderBy("distance", target_key)
    return candidates.withColumn("place", row_number().over(window)).filter(
        col("place") <= k
    )
