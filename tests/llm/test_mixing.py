"""Test budget fitting against brute force, and source targets against hand-computed values."""

import random
from collections import Counter
from itertools import product

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from photomill import cluster
from photomill.llm import queries
from photomill.llm.mixing import (
    apply_mix,
    bounded_knapsack,
    assign_cyclic_weights,
    compute_document_sizes,
    fit_budget,
    plan_mix,
)
from tests.llm.support import documents, edge_case_rows, split_words
from tests.support.compare import collect_rows, stored_rows

SOURCE_INVENTORIES = st.dictionaries(
    st.integers(0, 40), st.integers(0, 5), min_size=1, max_size=4
)


def sampled_by_source(plan: list[dict]) -> Counter:
    totals = Counter()
    for row in plan:
        totals[row["source"]] += row["taken"]
    return totals


@given(SOURCE_INVENTORIES, st.integers(0, 250))
@settings(max_examples=300, deadline=None, database=None)
def test_knapsack_finds_sum_closest_to_budget(inventory, budget):
    lengths = np.array(list(inventory))
    counts = np.array(list(inventory.values()))
    sums = {
        lengths @ candidate for candidate in product(*(range(n + 1) for n in counts))
    }
    selected = bounded_knapsack(lengths, counts, budget, seed=0)
    assert ((selected >= 0) & (selected <= counts)).all()
    assert lengths @ selected == min(
        sums, key=lambda total: (abs(total - budget), total)
    )


def test_trillion_scale_budget_is_met_exactly_and_proportionally():
    lengths = np.arange(5000)
    counts = 10**10 // (lengths + 10)
    budget = int(lengths @ counts) * 3 // 10 + 1
    selected = fit_budget(lengths, counts, budget, seed=0)
    assert lengths @ selected == budget
    np.testing.assert_allclose(selected[1:] / counts[1:], 0.3, atol=1e-4)


def test_cyclic_weights_continue_across_range_partitions(spark):
    names = [*sorted(f"{letter}{i}" for letter in "aZé🙂" for i in range(250)), None]
    docs = documents(spark, [(0, "", None, name) for name in names * 2])
    with cluster.settings(
        spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
    ):
        weights = assign_cyclic_weights(docs, (5, 2, 1)).collect()
    assert Counter(weights) == Counter(
        (name, (5, 2, 1)[i % 3]) for i, name in enumerate(names)
    )


def test_redistributes_excess_until_no_target_exceeds_its_cap(spark):
    rng = random.Random(0)
    sizes = {"B": [10], "a": [30, 20, 20], "b": [rng.randint(1, 9) for _ in range(100)]}
    sizes |= {"é": [0], None: [5] * 50}
    rows = [
        (0, "w " * n, None, source)
        for source, lengths in sizes.items()
        for n in lengths
    ]
    sizes_df = compute_document_sizes(
        documents(spark, [(i, *row[1:]) for i, row in enumerate(rows)])
    )
    plan = collect_rows(plan_mix(sizes_df, assign_cyclic_weights(sizes_df, (5, 2, 1))))

    remaining = sum(map(sum, sizes.values())) - 30 - 210
    targets = {"B": 30, "a": 210, "b": remaining / 3, "é": 0, None: remaining * 2 / 3}
    assert {row["source"]: row["target"] for row in plan} == pytest.approx(targets)
    expected = targets | {
        "b": round(remaining / 3),
        None: 5 * round(remaining * 2 / 15),
    }
    assert sampled_by_source(plan) == Counter(expected)


def test_sample_corpus_mix_is_deterministic_and_meets_targets(spark, sample_dir):
    first, second = (
        collect_rows(queries.knapsack_source_mix(spark, sample_dir)) for _ in range(2)
    )
    assert sorted(first, key=str) == sorted(second, key=str)
    sizes = {
        r["doc_id"]: len(split_words(r["text"]))
        for r in stored_rows(sample_dir, "documents")
    }
    assert {row["doc_id"]: row["size"] for row in first} == sizes
    targets = {row["source"]: row["target"] for row in first}
    assert sum(targets.values()) == pytest.approx(sum(sizes.values()))
    assert sampled_by_source(first) == pytest.approx(targets, rel=0.002)
    assert all(
        row["taken"] == row["copies"] * row["size"] <= 3 * row["size"] for row in first
    )


@pytest.mark.parametrize("rows", [edge_case_rows(), []], ids=["odd", "empty"])
def test_apply_mix_upsamples_edge_case_rows_as_planned(spark, rows):
    rows = [(i, text, None, "long" if i == 908 else None) for i, text in rows]
    docs = documents(
        spark, rows + [(i, text, None, "unwanted") for i, text, *_ in rows[:7]]
    )
    weights = spark.createDataFrame(
        [(None, 1.0), ("long", 0.0)], "source string, weight double"
    )
    mixed = apply_mix(docs, plan_mix(compute_document_sizes(docs), weights))
    assert mixed.columns == docs.columns
    expected = Counter(
        row for row in rows * 3 if row[3] is None and split_words(row[1])
    )
    assert Counter(row[:4] for row in mixed.collect()) == expected
