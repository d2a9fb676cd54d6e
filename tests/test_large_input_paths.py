"""Tests for large-input code paths, triggered on small inputs by lowering size thresholds."""

import numpy as np
import pytest

from photomill.operators import label_join, neighbours
from photomill.operators.feature_stats import QuantileSketch
from photomill.operators.folding import fold
from photomill.operators.label_moments import label_moments, summarize_labels
from photomill.operators.label_pca import variance_per_label
from photomill.operators.moments import compute_scatter
from photomill.operators.pca import fit_pca
from photomill.operators.sampled_pca import (
    fit_pca_on_sample,
    measure_explained_variance,
)
from photomill.operators.softmax_head import apply_head, train_head
from photomill.plans.upkeep import write_shards
from photomill.queries.inputs import read_valid_images
from tests.support import brute_force
from tests.support.compare import (
    assert_same_rows,
    index_by_key,
    executed_plan,
    collect_rows,
)
from tests.support.handmade import make_vector_df

# Skewed distribution: half of the rows have the "hot" label.
LABELS = ["hot", "a", "hot", "b", "hot", "c", "hot", None]


def random_vectors(n_rows, n_features=12, seed=0):
    std_devs = np.linspace(3, 0.2, n_features)
    values = np.random.default_rng(seed).normal(size=(n_rows, n_features)) * std_devs
    return values.astype(np.float32).astype(float)


def test_tree_aggregation_respects_fan_in(spark):
    def summarize(batches):
        yield sum(sum(batch["id"].to_pylist()) for batch in batches), 1

    def merge(summaries):
        sums, max_fan_ins = zip(*summaries)
        return sum(sums), max(*max_fan_ins, len(sums))

    assert fold(spark.range(0, 1000, 1, 11), summarize, merge, fan_in=3) == (
        sum(range(1000)),
        3,
    )


def test_scatter_across_partitions_is_numerically_stable_with_large_mean(spark):
    vectors = (random_vectors(100) + 1e6).astype(np.float32).astype(float)
    scatter = compute_scatter(make_vector_df(spark, vectors).repartition(20))
    np.testing.assert_allclose(scatter.products() / 99, np.cov(vectors.T), atol=1e-9)


@pytest.mark.parametrize(
    ("labels", "partitions"), [(LABELS, 9), ([*map(str, range(2100))], 1)]
)
def test_label_moments_with_many_partitions_or_many_labels(spark, labels, partitions):
    vectors = random_vectors(4200, 3)
    df = make_vector_df(spark, vectors, labels).repartition(partitions)
    rows = [
        {"label": labels[i % len(labels)], "features": v} for i, v in enumerate(vectors)
    ]
    expected = [
        {
            "label": label,
            "n_rows": len(v),
            "centroid": v.mean(0),
            "squares": v.var(0) * len(v),
        }
        for label, v in brute_force.vectors_by_label(rows).items()
    ]
    assert_same_rows(label_moments(df, fan_in=2), expected)


def test_salting_skewed_label_does_not_change_variance(spark):
    vectors = random_vectors(400)
    df = make_vector_df(spark, vectors, LABELS)
    result = variance_per_label(df, k=3, width=12, max_shard_rows=10)
    rows = [
        {"label": LABELS[i % 8], "features": vector} for i, vector in enumerate(vectors)
    ]
    assert_same_rows(result, brute_force.variance_per_label(rows, 3))


@pytest.mark.parametrize("how", ["inner", "left"])
def test_label_join_uses_salting_above_broadcast_threshold(spark, monkeypatch, how):
    monkeypatch.setattr(label_join, "MAX_BROADCAST_BYTES", 0)
    df = make_vector_df(spark, random_vectors(200), LABELS).select("path", "label")
    lookup_df = spark.createDataFrame(
        [("hot", 1), ("a", 2), (None, 3), ("unused", 4)], ["label", "n"]
    )
    joined_df = label_join.join_by_label(df, lookup_df, how)
    assert "SortMergeJoin" in executed_plan(joined_df) and "_salt" in executed_plan(
        joined_df
    )
    assert_same_rows(joined_df, collect_rows(df.join(lookup_df, "label", how)))


@pytest.mark.parametrize(
    "search", [neighbours.nearest_of_few, neighbours.nearest_to_few]
)
@pytest.mark.parametrize("block_rows", [1000, 16])
def test_neighbours_are_exact_whether_broadcast_or_tiled(spark, search, block_rows):
    # With this large offset, distances from dot products alone would be mostly rounding error.
    vectors = (random_vectors(90) + 1e7).astype(np.float32).astype(float)
    vectors[::3] = vectors[0]
    targets_df = make_vector_df(spark, vectors).drop("label")
    probes_df = targets_df.withColumnRenamed("path", "probe")
    result = search(probes_df, "probe", targets_df, "path", k=4, block_rows=block_rows)
    assert ("FlatMapCoGroupsInArrow" in executed_plan(result)) == (block_rows < 90)
    targets = {f"{i:06d}": vector for i, vector in enumerate(vectors)}
    expected = [
        {
            "probe": probe,
            "path": path,
            "space": "features",
            "distance": distance,
            "place": rank,
        }
        for probe, vector in targets.items()
        for rank, (distance, path) in enumerate(
            brute_force.rank_by_distance(vector, targets)[:4], start=1
        )
    ]
    assert_same_rows(result, expected)


@pytest.mark.parametrize("block_rows", [1000, 4])
def test_softmax_normalizes_over_all_labels_whether_broadcast_or_tiled(
    spark, block_rows
):
    vectors = random_vectors(60)
    df = make_vector_df(spark, vectors, [*"abcdefghijk"])
    head = train_head(summarize_labels(df))
    layer = collect_rows(head)
    scores = np.exp(
        vectors @ brute_force.matrix(layer, "weights").T + [r["bias"] for r in layer]
    )
    result = index_by_key(apply_head(df, head, block_rows=block_rows), "path")
    for row, score in zip(
        (result[path] for path in sorted(result)), scores, strict=True
    ):
        assert row["predicted"] == layer[score.argmax()]["label"]
        assert row["probability"] == pytest.approx(score.max() / score.sum())


@pytest.mark.parametrize("order", ["sorted", "shuffled"])
def test_quantile_sketch_stays_within_error_bound_after_many_merges(order):
    rng = np.random.default_rng(0)
    ranks = (
        np.arange(1.0, 600_001) if order == "sorted" else rng.permutation(600_000) + 1.0
    )
    chunks = np.split(
        ranks[:, None], np.sort(rng.choice(599_999, 300, replace=False)) + 1
    )
    sketch = QuantileSketch.merge(map(QuantileSketch.of, chunks))
    assert sketch.count == 600_000
    for quantile in (0.01, 0.5, 0.9, 0.99):
        assert abs(sketch.quantile(quantile)[0] / 600_000 - quantile) < 0.003


def test_sampled_pca_uses_target_sample_size_and_approximates_full_pca(spark):
    df = make_vector_df(spark, random_vectors(3000))
    model = fit_pca_on_sample(df, 4, min_rows=100)
    assert model.n_rows == pytest.approx(300, rel=0.1)
    n_rows, explained_variance = measure_explained_variance(df, model)
    assert n_rows == 3000
    assert 0 < fit_pca(df, 4).kept_variance - explained_variance < 0.02


def test_shards_are_balanced_with_many_small_partitions(spark, tmp_path):
    shards_df = write_shards(spark.range(0, 143, 1, 30), str(tmp_path / "shards"))
    assert sorted(row.id for row in shards_df.collect()) == list(range(143))
    assert {size for _, size in shards_df.groupBy("shard").count().collect()} == {7, 8}


def batch_limited_vectors(spark, n_rows):
    """Return a single-partition vector DataFrame that fails on Arrow batches over 1024 rows."""

    def check_batch_size(batches):
        for batch in batches:
            if len(batch) > 1024:
                raise ValueError(f"A batch of {len(batch)} vectors")
            yield batch

    df = make_vector_df(spark, random_vectors(n_rows)).repartition(1)
    return df.mapInArrow(check_batch_size, df.schema)


def test_apply_head_limits_arrow_batch_size(spark):
    head = train_head(
        summarize_labels(make_vector_df(spark, random_vectors(60), LABELS))
    )
    assert len(apply_head(batch_limited_vectors(spark, 3000), head).collect()) == 3000


def test_neighbour_search_limits_arrow_batch_size(spark):
    large_df = batch_limited_vectors(spark, 3000).drop("label")
    small_df = make_vector_df(spark, random_vectors(2)).selectExpr(
        "path AS other", "features"
    )
    result = neighbours.nearest_to_few(small_df, "other", large_df, "path").select(
        "other", "path"
    )
    assert sorted(result.collect()) == [("000000", "000000"), ("000001", "000001")]
    assert (
        len(neighbours.nearest_of_few(large_df, "path", small_df, "other").collect())
        == 3000
    )
