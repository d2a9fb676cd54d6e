"""Test SimHash near-duplicate groups against brute-force fingerprints and Hamming distances."""

import random
from collections import Counter
from itertools import combinations

import numpy as np
import pytest
from xxhash import xxh64_intdigest

from photomill.llm import queries
from photomill.llm.near_duplicates import (
    build_covering_masks,
    drop_near_duplicates,
    build_fingerprint_edges,
    find_near_duplicate_groups,
)
from photomill.llm.staging import stage
from tests.llm.support import (
    ascii_lower,
    components,
    documents,
    edge_case_rows,
    prose,
    split_words,
)
from tests.support.compare import executed_plan, stored_rows


def fingerprint(text: str | None) -> int:
    words = split_words(ascii_lower(text))
    shingles = [
        " ".join(words[i : i + 4]) for i in range(max(len(words) - 3, bool(words)))
    ]
    hashes = np.array(
        [xxh64_intdigest(shingle.encode(), 42) for shingle in shingles], np.uint64
    )
    return sum(
        1 << i
        for i in range(64)
        if 2 * np.count_nonzero(hashes & (1 << i)) > len(hashes)
    )


def cluster_fingerprints(fingerprints: set[int], radius: int) -> dict:
    edges = (
        p
        for p in combinations(fingerprints, 2)
        if ((p[0] ^ p[1]) % 2**64).bit_count() <= radius
    )
    return components(fingerprints, edges)


def brute_force(rows: list[tuple]) -> Counter:
    fingerprints = [(doc_id, fingerprint(text)) for doc_id, text in rows]
    groups = cluster_fingerprints({fp for _, fp in fingerprints}, 4)

    def min_doc_id(group: set[int]) -> int | None:
        return min(
            (i for i, fp in fingerprints if fp in group and i is not None), default=None
        )

    return Counter((doc_id, fp, min_doc_id(groups[fp])) for doc_id, fp in fingerprints)


def test_sample_corpus_groups_match_brute_force(spark, sample_dir):
    rows = [
        (row["doc_id"], row["text"]) for row in stored_rows(sample_dir, "documents")
    ]
    expected = {(i, f"{fp:016x}", component) for i, fp, component in brute_force(rows)}
    assert sorted(
        queries.covering_simhash_dedup(spark, sample_dir).collect()
    ) == sorted(expected)


def test_deduplicates_edge_case_rows_and_skewed_group(spark):
    base = prose(1, 1500)
    rows = edge_case_rows() + [
        (i, base.upper() if i % 2 else f"{base} {i}") for i in range(60)
    ]
    docs = documents(spark, rows)
    actual = (
        find_near_duplicate_groups(docs)
        .select("doc_id", "fingerprint", "component_id")
        .collect()
    )
    assert Counter(
        (i, fp % 2**64, component) for i, fp, component in actual
    ) == brute_force(rows)

    deduped = drop_near_duplicates(docs)
    assert deduped.columns == docs.columns
    expected = [None, -5, 0, 901, 904, 905, 906, 907, 907, 908, 2**63 - 1]
    assert Counter(row.doc_id for row in deduped.select("doc_id").collect()) == Counter(
        expected
    )


def test_empty_input_returns_no_rows(spark):
    assert drop_near_duplicates(documents(spark, [])).collect() == []


def test_masks_cover_every_four_bit_difference():
    flips = np.array(
        [sum(1 << i for i in bits) for bits in combinations(range(64), 4)], np.uint64
    )
    masks = np.array(build_covering_masks(4)).view(np.uint64)
    assert len(masks) == 31 and np.bitwise_count(masks).min() >= 32
    assert np.any([flips & mask == 0 for mask in masks], axis=0).all()


@pytest.mark.parametrize("crowded", [2, 10_000])
def test_edges_preserve_components_with_and_without_bucket_splitting(spark, crowded):
    rng = random.Random(0)
    flips = (rng.sample(range(40), rng.randint(0, 7)) for _ in range(500))
    fingerprints = {-77 ^ sum(1 << i for i in bits) for bits in flips}
    df = spark.createDataFrame([(fp,) for fp in fingerprints], "fingerprint long")
    edges = build_fingerprint_edges(df, 4, crowded).distinct().collect()
    assert components(fingerprints, edges) == cluster_fingerprints(fingerprints, 4)
    assert len(edges) < 31 * len(fingerprints)


def test_buckets_of_small_staged_table_are_not_broadcast(spark):
    fingerprints = stage(
        spark.createDataFrame([(0,), (1,), (-1,)], "fingerprint long"), "prints"
    )
    edges = build_fingerprint_edges(fingerprints, 4)
    assert set(edges.collect()) == {(1, 0)}
    assert "Broadcast" not in executed_plan(edges)
