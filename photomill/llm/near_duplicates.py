"""Group near-duplicate documents by the Hamming distance between their SimHash fingerprints.

Candidates come from covering locality-sensitive hashing (Pagh, 2016, "Locality-sensitive Hashing
without False Negatives"): every pair within the radius shares a bucket under at least one mask.
Fingerprints are deduplicated first, oversized buckets are split by a second covering of their
remaining bits, and each bucket emits a spanning forest instead of all pairs. Every step preserves
connectivity.
"""

import random
from collections.abc import Iterator, Sequence
from itertools import count, cycle, repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrow_udf,
    coalesce,
    col,
    collect_list,
    explode,
    expr,
    from_json,
    lit,
    posexplode,
    sort_array,
    struct,
    transform,
    when,
    xxhash64,
)
from xxhash import xxh64_intdigest

from photomill.cluster import ship_package
from photomill.llm.bits import BITS, build_bitmask
from photomill.llm.components import connected_components
from photomill.llm.skew import with_group_aggregates, with_lookup
from photomill.llm.staging import stage
from photomill.llm.text import KEY_COLUMNS, is_first_copy, with_row_key, null_to_empty

SHINGLE_WORDS = 4
RADIUS = 4
MAX_BUCKET_SIZE = 1024

_HASH_SEED = 42
_MAX_RADIUS = 7
_SHINGLES_PER_BATCH = 1 << 15


def find_near_duplicate_groups(
    docs: DataFrame, *, shingle_words: int = SHINGLE_WORDS, radius: int = RADIUS
) -> DataFrame:
    """Return ``doc_id, fingerprint, component_id, is_first`` and the row key for every row.

    Documents are connected if their Hamming distance is at most `radius`. ``component_id`` is the
    smallest id in the connected component, or null if all its ids are null. ``is_first`` flags the
    component's first document, including its duplicate rows. Texts without words have fingerprint
    zero and are matched like any other text.
    """
    if shingle_words < 1:
        raise ValueError(f"A shingle needs at least one word, got {shingle_words}")
    ship_package(docs.sparkSession)
    fingerprint = _simhash_column(null_to_empty("row.text"), shingle_words).alias(
        "fingerprint"
    )
    fingerprints = stage(
        with_row_key(docs).select(*KEY_COLUMNS, "row.doc_id", fingerprint),
        "fingerprints",
    )

    roots = connected_components(build_fingerprint_edges(fingerprints, radius)).toDF(
        "fingerprint", "root"
    )
    grouped = with_lookup(fingerprints, roots, ["fingerprint"], spread_by="doc_rank")
    grouped = with_group_aggregates(
        grouped.withColumn("root", coalesce("root", "fingerprint")),
        ["root"],
        F.min("doc_id").alias("component_id"),
        F.min(struct(*KEY_COLUMNS)).alias("first"),
        spread_by="doc_rank",
    )
    is_first = (struct(*KEY_COLUMNS) == col("first")).alias("is_first")
    return grouped.select(
        "doc_id", "fingerprint", "component_id", is_first, *KEY_COLUMNS
    )


def drop_near_duplicates(
    docs: DataFrame, *, shingle_words: int = SHINGLE_WORDS, radius: int = RADIUS
) -> DataFrame:
    """Keep exactly one row, with the smallest id, per group from `find_near_duplicate_groups`."""
    groups = find_near_duplicate_groups(
        docs, shingle_words=shingle_words, radius=radius
    )
    canonical_docs = with_row_key(docs).join(
        groups.filter("is_first"), KEY_COLUMNS, "semi"
    )
    return (
        canonical_docs.select("row", is_first_copy().alias("stays"))
        .filter("stays")
        .select("row.*")
    )


def compute_simhash(text: bytes, shingle_words: int) -> bytes:
    """Return the 8-byte little-endian SimHash: the bits set in over half the shingle hashes.

    Text is ASCII-lowercased and duplicate shingles are all counted. A text with fewer than
    `shingle_words` words forms a single shingle.
    """
    words = text.lower().split()
    shifted_words = (words[i:] for i in range(min(shingle_words, len(words))))
    shingles = map(b" ".join, zip(*shifted_words))
    hashes = np.fromiter(map(xxh64_intdigest, shingles, repeat(_HASH_SEED)), "<u8")
    bit_counts = np.zeros(BITS, np.int64)
    for start in range(0, len(hashes), _SHINGLES_PER_BATCH):
        hash_bytes = hashes[start : start + _SHINGLES_PER_BATCH].view(np.uint8)
        bit_counts += (
            np.unpackbits(hash_bytes, bitorder="little")
            .reshape(-1, BITS)
            .sum(0, np.uint16)
        )
    return np.packbits(2 * bit_counts > len(hashes), bitorder="little").tobytes()


def build_covering_masks(
    radius: int, positions: Sequence[int] = range(BITS)
) -> list[int]:
    """Build 2^(radius + 1) - 1 masks so that any `radius` of `positions` are unset in some mask.

    Each position gets a non-zero vector of radius + 1 bits, and mask v selects the positions whose
    vector has an odd dot product with v. Any `radius` vectors are all orthogonal to some non-zero v.
    """
    if not 0 <= radius <= _MAX_RADIUS:
        raise ValueError(f"The radius must be from 0 to {_MAX_RADIUS}, got {radius}")
    vectors = range(1, 2 << radius)
    position_vectors = list(
        zip(positions, cycle(random.Random(0).sample(vectors, len(vectors))))
    )
    return [
        build_bitmask(
            i for i, vector in position_vectors if (vector & v).bit_count() % 2
        )
        for v in vectors
    ]


def build_fingerprint_edges(
    fingerprints: DataFrame, radius: int, max_bucket_size: int = MAX_BUCKET_SIZE
) -> DataFrame:
    """Build ``fingerprint`` edges with the same connected components as all pairs within `radius`.

    Buckets larger than `max_bucket_size` are split by a second covering. Up to radius 4, that
    leaves at most 17 bits free, so no task ever compares more than 2^17 fingerprints at once.
    """
    ship_package(fingerprints.sparkSession)
    masks = build_covering_masks(radius)
    secondary_masks = [
        build_covering_masks(radius, [i for i in range(BITS) if not m >> i & 1])
        for m in masks
    ]
    fingerprint = col("fingerprint")
    bucket = col("bucket")

    entries = fingerprints.select(fingerprint).distinct()
    entries = entries.select(
        fingerprint, posexplode(_nested_array_literal(masks, 1)).alias("table", "mask")
    )
    entries = entries.withColumn("bucket", expr("xxhash64(table, fingerprint & mask)"))
    bucket_size = F.count("*").alias("size")
    candidates = with_group_aggregates(
        entries, ["bucket"], bucket_size, spread_by=fingerprint, having=col("size") > 1
    )
    sub_buckets = transform(
        _nested_array_literal(secondary_masks, 2)[col("table")],
        lambda mask: xxhash64(bucket, mask, fingerprint.bitwiseAND(mask)),
    )
    bucket_ids = when(col("size") > max_bucket_size, sub_buckets).otherwise(
        array(bucket)
    )
    members = candidates.select(fingerprint, explode(bucket_ids).alias("cell"))
    members = members.groupBy("cell").agg(
        sort_array(collect_list(fingerprint)).alias("prints")
    )

    def generate_edges(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield pa.record_batch(
                _find_spanning_edges(batch["prints"], radius), ["a", "b"]
            )

    return (
        members.filter("size(prints) > 1")
        .select("prints")
        .mapInArrow(generate_edges, "a long, b long")
    )


def _find_spanning_edges(buckets: pa.ListArray, radius: int) -> list[np.ndarray]:
    """Pair each non-root fingerprint with its root within its bucket, using vectorised union-find."""
    fingerprints = buckets.flatten().to_numpy()
    sizes = buckets.value_lengths().to_numpy()
    bits = fingerprints.view(np.uint64)
    bucket_end = np.repeat(sizes.cumsum(), sizes)
    indexes = np.arange(len(fingerprints))
    root, left = indexes.copy(), indexes
    for offset in count(1):
        left = left[left + offset < bucket_end[left]]
        if not len(left):
            return [fingerprints[root != indexes], fingerprints[root[root != indexes]]]
        matches = left[np.bitwise_count(bits[left] ^ bits[left + offset]) <= radius]
        while len(matches := matches[root[matches] != root[matches + offset]]):
            endpoint_roots = root[matches], root[matches + offset]
            root[np.maximum(*endpoint_roots)] = np.minimum(*endpoint_roots)
            while not np.array_equal(next_root := root[root], root):
                root = next_root


def _simhash_column(text: Column, shingle_words: int) -> Column:
    @arrow_udf("long")
    def compute_fingerprints(texts: pa.Array) -> pa.Array:
        packed = b"".join(
            compute_simhash(value.as_py(), shingle_words) for value in texts
        )
        return pa.array(np.frombuffer(packed, "<i8"))

    return compute_fingerprints(text.cast("binary"))


def _nested_array_literal(masks: list, depth: int) -> Column:
    """Build a nested array of longs from one literal, avoiding a JVM call per element."""
    return from_json(lit(str(masks)), "array<" * depth + "long" + ">" * depth)
