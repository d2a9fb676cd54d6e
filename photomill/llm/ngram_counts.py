"""Compute corpus-wide n-gram counts for every token without exploding to one row per token.

Documents are packed into chunks of about a million tokens. For each order, n-gram counts are
pre-aggregated per chunk and partitioned into shards by hash. Each shard sums the counts and returns
the totals in request order. An n-gram is shuffled once per chunk regardless of its frequency, and
the number of shards scales to keep each one small. No n-grams are pruned.

N-grams are keyed by 64-bit hashes. With a trillion n-grams, about one in twenty million collides.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from enum import IntEnum
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, lit, monotonically_increasing_id
from pyspark.sql.pandas.types import from_arrow_schema
from xxhash import xxh3_64_intdigest

from photomill.cluster import ship_package
from photomill.llm.batches import from_blobs, slices_by_size, to_blobs
from photomill.llm.staging import stage, compute_num_tasks
from photomill.llm.text import null_to_empty

CHUNK_BYTES = 6 << 20
SHARD_TOKENS = 1 << 20

_TEXT_START = np.uint64(1)
_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)

_CHUNK_SCHEMA = pa.schema(
    {
        "fold": pa.int32(),
        "n_docs": pa.int64(),
        "n_tokens": pa.int64(),
        "doc_ids": pa.list_(pa.int64()),
        "lengths": pa.list_(pa.int32()),
        "vocabulary": pa.binary(),
        "tokens": pa.binary(),
    }
)
_COUNT_REQUEST_SCHEMA = "chunk long, fold int, shard long, keys binary, counts binary"
_COUNT_RESPONSE_SCHEMA = (
    "chunk long, fold int, shard long, counts binary, kept_counts binary, "
    "n_types long, n_kept_types long"
)


class Fold(IntEnum):
    """A document's data split. KEPT and DELETED together form the training set."""

    KEPT = 0
    DELETED = 1
    HELD_OUT = 2


@dataclass(frozen=True)
class Chunk:
    """Whole documents from one fold, dictionary-encoded with a sorted vocabulary of token hashes."""

    lengths: np.ndarray
    vocabulary: np.ndarray
    tokens: np.ndarray

    @classmethod
    def read(cls, rows: pa.Table | pa.RecordBatch, row_index: int = 0) -> "Chunk":
        n_tokens = rows["n_tokens"][row_index].as_py()
        byte_planes = pa.decompress(
            rows["tokens"][row_index].as_buffer(), 4 * n_tokens, "zstd"
        )
        return cls(
            rows["lengths"][row_index].values.to_numpy(),
            np.frombuffer(rows["vocabulary"][row_index].as_py(), np.uint64),
            np.frombuffer(byte_planes, np.uint8)
            .reshape(4, -1)
            .T.copy()
            .view(np.int32)
            .ravel(),
        )

    @property
    def starts(self) -> np.ndarray:
        return self.lengths.cumsum() - self.lengths

    def previous(self, values: np.ndarray, fill_value) -> np.ndarray:
        """Lag `values` by one token, using `fill_value` at the start of each document."""
        shifted = np.roll(values, 1)
        shifted[self.starts] = fill_value
        return shifted

    def keys(self, order: int) -> np.ndarray:
        """Return the hash of the n-gram ending at each token."""
        keys = token_hashes = self.vocabulary[self.tokens]
        for _ in range(order - 1):
            context = self.previous(keys, _TEXT_START) * _HASH_MULTIPLIER
            keys = (
                context ^ context >> np.uint64(32)
            ) * _HASH_MULTIPLIER + token_hashes
        return keys

    def places(self, order: int) -> np.ndarray:
        """Return each token's index into the chunk's distinct n-grams, in request order."""
        return (
            self.tokens
            if order == 1
            else np.unique(self.keys(order), return_inverse=True)[1]
        )


def pack_documents(
    docs: DataFrame, fold: Column, chunk_bytes: int = CHUNK_BYTES
) -> DataFrame:
    """Pack documents into one row per `Chunk`. Tokens are ASCII-lowercased words plus an end token."""
    ship_package(docs.sparkSession)
    rows = docs.select(
        col("doc_id").cast("long"),
        fold.cast("int").alias("fold"),
        null_to_empty("text").alias("text"),
    )
    chunks = rows.mapInArrow(
        partial(_pack_batches, chunk_bytes=chunk_bytes),
        from_arrow_schema(_CHUNK_SCHEMA),
    )
    return stage(
        chunks.withColumn("chunk", monotonically_increasing_id()), "token-chunks"
    )


def get_count_dtype(n_tokens: int) -> np.dtype:
    """Return the smallest dtype that can hold counts up to `n_tokens`."""
    return np.min_scalar_type(n_tokens)


def count_ngrams(
    chunks: DataFrame, order: int, n_tokens: int, shard_tokens: int
) -> DataFrame:
    """Count the n-grams of one order, returning one response row per chunk and shard.

    ``counts`` covers both training folds. Chunks in the deleted fold also get ``kept_counts``, which
    excludes that fold. ``n_types`` and ``n_kept_types`` sum to the respective distinct n-gram counts.
    """
    n_shards = compute_num_tasks(chunks.sparkSession, n_tokens, shard_tokens)
    dtype = get_count_dtype(n_tokens)

    def generate_requests(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in range(len(batch)):
                yield _build_count_requests(batch, i, order, n_shards)

    def aggregate_shard(requests: pa.Table) -> pa.Table:
        return _build_count_responses(requests, dtype)

    requests = chunks.drop("doc_ids").mapInArrow(
        generate_requests, _COUNT_REQUEST_SCHEMA
    )
    responses = requests.groupBy("shard").applyInArrow(
        aggregate_shard, _COUNT_RESPONSE_SCHEMA
    )
    return stage(responses, "ngram-counts", codec="zstd").withColumn(
        "order", lit(order)
    )


def lookup_token_counts(
    chunk: Chunk, responses: pa.Table, order: int, column: str, dtype: np.dtype
) -> np.ndarray:
    """Look up the corpus count of the n-gram ending at each token in the chunk's responses."""
    order_responses = responses.select(["order", "shard", column]).filter(
        pc.equal(responses["order"], order)
    )
    counts, _ = from_blobs(order_responses.sort_by("shard")[column], dtype)
    return counts[chunk.places(order)].astype(np.float64)


def _pack_batches(
    batches: Iterator[pa.RecordBatch], chunk_bytes: int
) -> Iterator[pa.RecordBatch]:
    buffers = {fold: [] for fold in Fold}
    for batch in batches:
        for row_slice in slices_by_size(batch["text"], -(-chunk_bytes // 8)):
            sub_batch = batch[row_slice]
            for fold, buffer in buffers.items():
                if len(
                    fold_rows := sub_batch.filter(
                        pc.equal(sub_batch["fold"], fold.value)
                    )
                ):
                    buffer.append(fold_rows)
                if sum(b.nbytes for b in buffer) >= chunk_bytes:
                    yield _build_chunk_row(pa.concat_batches(buffer), fold)
                    buffer.clear()
    yield from (
        _build_chunk_row(pa.concat_batches(b), fold) for fold, b in buffers.items() if b
    )


def _build_chunk_row(docs: pa.RecordBatch, fold: Fold) -> pa.RecordBatch:
    # Append a space so that splitting yields a trailing empty string, which is the end token.
    texts = pc.binary_join_element_wise(
        pc.ascii_lower(docs["text"].cast(pa.string())), "", " "
    )
    tokens = pc.ascii_split_whitespace(pc.ascii_ltrim_whitespace(texts))
    encoded = tokens.flatten().cast(pa.binary()).dictionary_encode()
    distinct_tokens = encoded.dictionary.to_numpy(zero_copy_only=False)
    hashes = np.fromiter(map(xxh3_64_intdigest, distinct_tokens), np.uint64)
    vocabulary, rank = np.unique(hashes, return_inverse=True)
    token_ids = rank.astype(np.int32)[encoded.indices.to_numpy()]
    byte_planes = token_ids.view(np.uint8).reshape(-1, 4).T.tobytes()
    row = [
        fold.value,
        len(docs),
        len(token_ids),
        docs["doc_id"].to_pylist(),
        tokens.value_lengths().to_numpy(),
        vocabulary.tobytes(),
        pa.compress(byte_planes, "zstd", asbytes=True),
    ]
    return pa.record_batch([[value] for value in row], schema=_CHUNK_SCHEMA)


def _build_count_requests(
    chunks: pa.RecordBatch, row_index: int, order: int, n_shards: int
) -> pa.RecordBatch:
    keys, counts = np.unique(
        Chunk.read(chunks, row_index).keys(order), return_counts=True
    )
    shard_ids = ((keys >> np.uint64(32)) * np.uint64(n_shards) >> np.uint64(32)).astype(
        np.int64
    )
    offsets = np.flatnonzero(np.diff(shard_ids, prepend=-1, append=n_shards))
    counts *= chunks["fold"][row_index].as_py() != Fold.HELD_OUT
    return pa.record_batch(
        {
            "chunk": pa.repeat(chunks["chunk"][row_index], len(offsets) - 1),
            "fold": pa.repeat(chunks["fold"][row_index], len(offsets) - 1),
            "shard": shard_ids[offsets[:-1]],
            "keys": to_blobs(keys, offsets),
            "counts": to_blobs(counts.astype(np.uint32), offsets),
        }
    )


def _build_count_responses(requests: pa.Table, dtype: np.dtype) -> pa.Table:
    keys, offsets = from_blobs(requests["keys"], np.uint64)
    counts, _ = from_blobs(requests["counts"], np.uint32)
    request_sizes = np.diff(offsets)
    from_deleted_fold = requests["fold"].to_numpy() == Fold.DELETED
    is_deleted = np.repeat(from_deleted_fold, request_sizes)
    _, ngram_ids = np.unique(keys, return_inverse=True)
    total_counts = np.bincount(ngram_ids, counts).astype(dtype)
    kept_counts = np.bincount(ngram_ids, counts * ~is_deleted).astype(dtype)
    kept_offsets = np.concatenate([[0], (request_sizes * from_deleted_fold).cumsum()])
    is_first_row = (np.arange(len(requests)) == 0).astype(np.int64)
    return pa.table(
        {name: requests[name] for name in ("chunk", "fold", "shard")}
        | {
            "counts": to_blobs(total_counts[ngram_ids], offsets),
            "kept_counts": to_blobs(kept_counts[ngram_ids[is_deleted]], kept_offsets),
            "n_types": is_first_row * np.count_nonzero(total_counts),
            "n_kept_types": is_first_row * np.count_nonzero(kept_counts),
        }
    )
