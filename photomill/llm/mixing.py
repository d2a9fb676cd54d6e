"""Mix sources to target weights, meeting each source's word budget exactly where possible.

Each source is first repeated in full as often as its target allows. The remainder is sampled,
stratified by exact document length: each length gets a proportional quota, and a bounded knapsack
fills the rest of the budget. Seeded sampling then selects that many documents of each length.
A task only needs the length histogram of one source, with one row per distinct length.
"""

from collections.abc import Sequence

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    coalesce,
    col,
    concat,
    explode,
    expr,
    greatest,
    least,
    lit,
    row_number,
    sequence,
    shiftright,
    spark_partition_id,
    when,
    xxhash64,
)

from photomill.cluster import ship_package
from photomill.llm.staging import stage
from photomill.llm.text import KEY_COLUMNS, is_first_copy, with_row_key, words

MAX_COPIES = 3
KNAPSACK_WORDS = 1 << 16

# Rank the documents of each source and length in 2^12 range partitions (cells) of the seeded hash.
_CELL_SHIFT = 64 - 12


def compute_document_sizes(docs: DataFrame) -> DataFrame:
    """Materialise the row key, ``doc_id``, ``source`` and word count (``size``) of every row."""
    size = F.size(words("row.text")).cast("long").alias("size")
    return stage(
        with_row_key(docs, "source").select(
            *KEY_COLUMNS, "row.doc_id", "row.source", size
        ),
        "sizes",
    )


def assign_cyclic_weights(sizes: DataFrame, pattern: Sequence[float]) -> DataFrame:
    """Return ``source, weight``, cycling `pattern` over the sources sorted by name, nulls last.

    Sources are numbered within range partitions, so the global window only sees partition counts.
    """
    source_order = asc_nulls_last("source")
    partitioned = sizes.select("source").distinct().repartitionByRange(source_order)
    sources = stage(
        partitioned.withColumn("range", spark_partition_id()), "source-names"
    )
    offset = F.sum("count").over(Window.orderBy("range")) - col("count")
    partition_offsets = sources.groupBy("range").count().withColumn("start", offset)
    source_index = (
        col("start")
        + row_number().over(Window.partitionBy("range").orderBy(source_order))
        - 1
    )
    weight = lit([float(value) for value in pattern])[source_index % len(pattern)]
    return sources.join(partition_offsets, "range").select(
        "source", weight.alias("weight")
    )


def plan_mix(
    sizes: DataFrame,
    weights: DataFrame,
    *,
    word_fraction: float = 1.0,
    max_copies: int = MAX_COPIES,
    seed: int = 0,
) -> DataFrame:
    """Add ``source_size, target, copies`` and ``taken`` (copies x size) to the document sizes.

    `sizes` comes from `compute_document_sizes`. A budget of `word_fraction` times the total word
    count is allocated to sources by `weights`. Each target is capped at `max_copies` times the
    source size, and the excess is redistributed. Each source's sampled word count is the reachable
    sum closest to its target. Null is a valid source. Sources without a weight and documents
    without words are never sampled, and duplicate rows count as separate documents.
    """
    if word_fraction < 0 or max_copies < 1:
        raise ValueError(
            f"Cannot take {word_fraction} of the words in up to {max_copies} copies"
        )
    ship_package(sizes.sparkSession)
    sample_hash = xxhash64(lit(seed), *KEY_COLUMNS)
    rows = sizes.withColumns(
        {
            "name": _source_key(),
            "draw": sample_hash,
            "cell": shiftright(sample_hash, _CELL_SHIFT),
        }
    )
    cell_counts = stage(
        rows.groupBy("name", "size", "cell").agg(F.count("*").alias("n")), "size-cells"
    )
    length_counts = cell_counts.groupBy("name", "size").agg(F.sum("n").alias("n"))

    def compute_quotas(source_pdf: pd.DataFrame) -> pd.DataFrame:
        source_pdf = source_pdf.sort_values("size")
        source_size = int(source_pdf["source_size"].iloc[0])
        target = round(source_pdf["target"].iloc[0])
        passes, remainder = divmod(target, max(source_size, 1))
        quota = fit_budget(
            source_pdf["size"].to_numpy(), source_pdf["n"].to_numpy(), remainder, seed
        )
        return source_pdf.drop(columns="n").assign(passes=passes, quota=quota)

    schema = "name string, size long, source_size long, target double, passes long, quota long"
    budgets = length_counts.join(
        _compute_source_targets(length_counts, weights, word_fraction, max_copies),
        "name",
    )
    quotas = budgets.groupBy("name").applyInPandas(compute_quotas, schema)

    cell_offset = F.sum("n").over(
        Window.partitionBy("name", "size").orderBy("cell")
    ) - col("n")
    cell_quotas = cell_counts.join(quotas, ["name", "size"]).withColumn(
        "quota", col("quota") - cell_offset
    )
    rank = row_number().over(
        Window.partitionBy("name", "size", "cell").orderBy("draw", *KEY_COLUMNS)
    )
    copies = col("passes") + (rank <= col("quota")).cast("long")
    plan = rows.join(cell_quotas, ["name", "size", "cell"]).select(
        *sizes.columns,
        "source_size",
        "target",
        when(col("size") > 0, copies).otherwise(0).alias("copies"),
    )
    return plan.withColumn("taken", col("copies") * col("size"))


def apply_mix(docs: DataFrame, plan: DataFrame) -> DataFrame:
    """Return each document row unchanged, repeated as many times as the plan specifies."""
    copy_counts = stage(
        plan.where("copies > 0").groupBy(*KEY_COLUMNS).agg(F.sum("copies").alias("n")),
        "mix",
    )
    rows = (
        with_row_key(docs, "source")
        .join(copy_counts, KEY_COLUMNS)
        .withColumn("first", is_first_copy())
    )
    repeated = rows.where("first").select("row", explode(sequence(lit(1), "n")))
    return repeated.select("row.*")


def fit_budget(
    lengths: np.ndarray,
    counts: np.ndarray,
    budget: int,
    seed: int,
    knapsack_words: int = KNAPSACK_WORDS,
) -> np.ndarray:
    """Return a document quota for each of the ascending `lengths` to meet a `budget` in words.

    All but the last `knapsack_words` are allocated proportionally to keep the length distribution.
    """
    quotas = np.zeros_like(counts)
    total_words = int(lengths @ counts)
    proportional_budget = max(budget - knapsack_words, 0)
    cumulative_words = 0
    allocated_words = 0
    for i in np.flatnonzero(lengths)[::-1]:
        length, count = int(lengths[i]), int(counts[i])
        cumulative_words += length * count
        quotas[i] = min(
            count,
            (cumulative_words * proportional_budget // total_words - allocated_words)
            // length,
        )
        allocated_words += int(quotas[i]) * length
    return quotas + bounded_knapsack(
        lengths, counts - quotas, budget - allocated_words, seed
    )


def bounded_knapsack(
    lengths: np.ndarray, counts: np.ndarray, budget: int, seed: int
) -> np.ndarray:
    """Return quotas up to `counts` with the total length closest to `budget`, the lower on ties."""
    # Binary splitting: bundles of 1, 2, 4, ... documents plus a remainder can form any valid count.
    bundles = []
    for i in np.flatnonzero((lengths > 0) & (lengths < 2 * budget)):
        remaining_docs = min(int(counts[i]), 2 * budget // int(lengths[i]))
        bundle_size = 1
        while remaining_docs:
            bundles.append((i, min(bundle_size, remaining_docs)))
            remaining_docs = remaining_docs - min(bundle_size, remaining_docs)
            bundle_size = 2 * bundle_size

    reachable = np.zeros(2 * budget + 1, bool)
    reachable[0] = True
    last_bundle = np.zeros(len(reachable), np.int32)
    for bundle_index in np.random.default_rng(abs(seed)).permutation(len(bundles)):
        if reachable[budget]:
            break
        i, n = bundles[bundle_index]
        bundle_words = n * int(lengths[i])
        new_sums = bundle_words + np.flatnonzero(
            reachable[:-bundle_words] & ~reachable[bundle_words:]
        )
        reachable[new_sums], last_bundle[new_sums] = True, bundle_index

    sums = np.flatnonzero(reachable)
    remaining_words = sums[np.abs(sums - budget).argmin()]
    quotas = np.zeros_like(counts)
    while remaining_words:
        i, n = bundles[last_bundle[remaining_words]]
        quotas[i] += n
        remaining_words -= n * lengths[i]
    return quotas


def _compute_source_targets(
    length_counts: DataFrame, weights: DataFrame, word_fraction: float, max_copies: int
) -> DataFrame:
    """Return ``name, source_size, target``, allocating the word budget by weighted water-filling."""
    sources = length_counts.groupBy("name").agg(expr("sum(size * n) AS source_size"))
    weights = weights.groupBy(_source_key().alias("name")).agg(
        F.max("weight").alias("weight")
    )
    sources = stage(sources.join(weights, "name", "left"), "sources")
    weight = greatest(col("weight").cast("double"), lit(0.0))
    max_words = col("source_size") * max_copies

    words_per_weight = 0.0
    while True:
        is_capped = max_words <= weight * words_per_weight
        total_words, capped_words, uncapped_weight = sources.agg(
            F.sum("source_size"),
            F.sum(when(is_capped, max_words)),
            F.sum(when(~is_capped, weight)),
        ).first()
        if (
            not uncapped_weight
            or (
                updated := (word_fraction * total_words - (capped_words or 0))
                / uncapped_weight
            )
            <= words_per_weight
        ):
            target = least(max_words.cast("double"), weight * words_per_weight).alias(
                "target"
            )
            return sources.select("name", "source_size", target)
        words_per_weight = updated


def _source_key() -> Column:
    """Encode ``source`` as a non-null join key."""
    return coalesce(concat(lit("="), col("source").cast("string")), lit(""))
