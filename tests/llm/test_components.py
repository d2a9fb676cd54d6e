"""Test connected components and the underlying salted joins."""

import random

from pyspark.sql.functions import count, spark_partition_id

from photomill.cluster import settings
from photomill.llm.components import connected_components
from photomill.llm.skew import with_group_aggregates, with_lookup
from tests.llm.support import components


def test_labels_chains_stars_cycles_and_self_loops_with_min_node(spark):
    nodes = random.Random(0).sample(range(-500, 500), 200)
    chain, star = nodes[:100], nodes[100:180]
    edges = [*zip(chain, chain[1:]), *((max(star), node) for node in star)]
    edges += [(600, 601), (601, 602), (602, 600), (601, 600), (700, 700)]
    reachable = components({node for edge in edges for node in edge}, edges)
    expected = {
        node: min(group) for node, group in reachable.items() if node != min(group)
    }
    actual = connected_components(
        spark.createDataFrame(edges, "a long, b long")
    ).collect()
    assert sorted(actual) == sorted(expected.items())


def test_salting_spreads_skewed_key_across_all_partitions(spark):
    df = spark.range(6000).selectExpr("id", "if(id % 3 = 0, id, -1) AS key")
    conf = {"spark.sql.adaptive.enabled": "false"}
    conf["spark.sql.autoBroadcastJoinThreshold"] = "-1"
    with settings(spark, conf):
        result = with_group_aggregates(
            df, ["key"], count("*").alias("n"), spread_by="id"
        )
        sizes = (
            result.filter("n = 4000").groupBy(spark_partition_id()).count().collect()
        )
    assert (
        len(sizes) == 4
        and sum(n for _, n in sizes) == 4000
        and max(n for _, n in sizes) < 1800
    )


def test_lookup_preserves_unmatched_rows(spark):
    df = spark.range(200).selectExpr("id", "id % 2 AS key")
    lookup_df = spark.createDataFrame(
        [(0, "even"), (7, "unused")], "key long, name string"
    )
    actual = (
        with_lookup(df, lookup_df, ["key"], spread_by="id")
        .select("id", "name")
        .collect()
    )
    assert sorted(actual) == [(i, None if i % 2 else "even") for i in range(200)]
