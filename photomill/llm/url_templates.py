"""Distributed computation of `template_tree` templates for hosts of any size.

A subtree that fits in one task is merged in memory. For a larger one, only the top level is merged,
from a sorted stream of its children, and each merged child is then processed as its own subtree.
The resulting templates do not depend on how the tree is partitioned.
"""

from collections.abc import Iterable, Iterator
from itertools import groupby, islice

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat_ws,
    count,
    desc,
    expr,
    length,
    lit,
    posexplode,
    split,
    substr,
    substring_index,
    xxhash64,
)

from photomill.llm.skew import with_group_aggregates, with_lookup
from photomill.llm.staging import stage
from photomill.llm.template_tree import Branch, merge_siblings

_PATTERNS_PER_TASK = 20_000
_ROWS_PER_BATCH = 10_000

# A subtree is keyed by its host and the path of its ancestors' group leaders.
_NODE = ["host", "node"]
_CHILD = [*_NODE, "child"]
_PATTERN_COUNT_COLUMNS = ["host", "pattern", "n_labelled", "n_bad"]


def with_templates(pattern_counts: DataFrame) -> DataFrame:
    """Add a ``template`` to each distinct ``host, pattern``, keeping ``n_labelled, n_bad``."""
    rows = pattern_counts.withColumns(
        {"node": lit(""), "stem": lit(""), "rest": col("pattern")}
    )
    rows = stage(rows, "url-subtrees")
    finished = rows.limit(0)
    while True:
        sizes = rows.where("rest != ''").groupBy(*_NODE).agg(count("*").alias("size"))
        oversized = sizes.where(col("size") > _PATTERNS_PER_TASK)
        if oversized.isEmpty():
            break
        joined = with_lookup(rows, oversized, _NODE, spread_by="pattern")
        needs_split = expr("size IS NOT NULL AND rest != ''")
        finished = finished.unionByName(
            stage(joined.where(~needs_split).drop("size"), "url-subtrees")
        )
        rows = stage(
            _merge_next_level(joined.where(needs_split).drop("size")), "url-subtrees"
        )

    subtrees = finished.unionByName(rows)
    resolved = subtrees.where("rest = ''").selectExpr(
        *_PATTERN_COUNT_COLUMNS, "if(stem = '', '/', stem) AS template"
    )
    schema = "host string, pattern string, n_labelled long, n_bad long, template string"
    merged = (
        subtrees.where("rest != ''")
        .groupBy(*_NODE)
        .applyInPandas(_merge_subtree, schema)
    )
    return resolved.union(merged)


def _merge_subtree(rows: pd.DataFrame) -> pd.DataFrame:
    tree = Branch()
    for row in rows.itertuples():
        tree.add(row.rest, row.n_labelled, row.n_bad)
    templates = dict(tree.templates(rows["stem"].iloc[0]))
    return rows[_PATTERN_COUNT_COLUMNS].assign(template=rows["rest"].map(templates))


def _merge_next_level(rows: DataFrame) -> DataFrame:
    """Merge siblings at the first segment of ``rest`` and move the merged segment to ``stem``."""
    rows = stage(
        rows.withColumn("child", substring_index("rest", "/", 1)), "url-children"
    )
    path_counts = _shared_path_counts(rows).repartition(*_NODE)
    path_counts = path_counts.sortWithinPartitions(*_NODE, desc("weight"), "child")
    schema = "host string, node string, child string, leader string, spelled string"
    groups = stage(path_counts.mapInPandas(_merge_children, schema), "url-siblings")
    group_name = F.max("spelled").alias("name")
    groups = with_group_aggregates(
        groups, [*_NODE, "leader"], group_name, spread_by="child"
    )
    return with_lookup(rows, groups, _CHILD, spread_by="pattern").select(
        *_PATTERN_COUNT_COLUMNS,
        concat_ws("/", "node", coalesce("leader", "child")).alias("node"),
        concat_ws("/", "stem", coalesce("name", "child")).alias("stem"),
        substr("rest", length("child") + 2).alias("rest"),
    )


def _shared_path_counts(rows: DataFrame) -> DataFrame:
    """Count each child's labels on comparable paths: those where a sibling also has labels."""
    segments = split("rest", "/")
    prefixes = rows.where("n_labelled > 0").select(
        "*", posexplode(segments).alias("depth", "step")
    )
    prefixes = prefixes.withColumn("path", xxhash64(F.slice(segments, 2, col("depth"))))
    paths = prefixes.groupBy(*_CHILD, "depth", "path").agg(
        F.sum("n_labelled").alias("n_labelled"), F.sum("n_bad").alias("n_bad")
    )
    is_shared = (count("*") > 1).alias("shared")
    paths = with_group_aggregates(
        paths, [*_NODE, "path"], is_shared, spread_by="child", having=col("shared")
    )
    weight = F.max("n_labelled").alias("weight")
    return with_group_aggregates(
        stage(paths, "url-paths"), _CHILD, weight, spread_by="path"
    )


def _merge_children(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Yield each child with its group's ``leader``. Leader rows name the group in ``spelled``."""
    paths = (row for batch in batches for row in batch.itertuples())
    for node, node_paths in groupby(paths, lambda row: (row.host, row.node)):
        children = (
            (name, _build_flat_branch(child_paths))
            for name, child_paths in groupby(node_paths, lambda row: row.child)
        )
        merged = (
            (*node, name, group.leader, group.spelled if name == group.leader else None)
            for name, group in merge_siblings(children)
        )
        while batch := list(islice(merged, _ROWS_PER_BATCH)):
            yield pd.DataFrame(batch, columns=[*_CHILD, "leader", "spelled"])


def _build_flat_branch(paths: Iterable) -> Branch:
    """Build a branch with all paths as direct children. It compares and merges as if nested."""
    branch = Branch()
    for row in paths:
        if row.depth:
            branch.children[str(row.path)] = Branch(row.n_labelled, row.n_bad)
        else:
            branch.n_labelled, branch.n_bad = row.n_labelled, row.n_bad
    return branch
