"""Remove exact and near-duplicate lines across a corpus. No Python runs on the executors.

1. Compute a SimHash for each normalised line and reduce exact duplicates to their first occurrence.
2. Assign each distinct line to one bucket per combination of its fingerprint's blocks. One changed
   word can flip many bits, so lines are also bucketed by character-based keys (`line_keys`).
3. Link lines that share a bucket if their edit similarity meets the threshold.
4. Keep only the first occurrence in each connected component (group).

The lines in a bucket are first compared with one representative, the hub. This links any number of
near duplicates in linear time. Only lines still outside the bucket's largest group are then
compared with the rest, one slice per task, which gives the same groups as an all-pairs comparison.
Lines with a common passage share about a hundred buckets, which are bundled and searched together.

Blocking keys and candidate pairs are many times larger than their lines. They are shuffled in
sequential passes of about the size of the text, and each intermediate table is deleted after use.
"""

from collections.abc import Iterator
from contextlib import closing
from dataclasses import dataclass
from functools import reduce
from itertools import combinations, product
from math import isqrt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_distinct,
    array_join,
    array_size,
    bit_count,
    bit_xor,
    ceil,
    coalesce,
    col,
    collect_list,
    concat,
    count,
    desc,
    explode,
    expr,
    first,
    greatest,
    least,
    lit,
    lower,
    min_by,
    monotonically_increasing_id,
    octet_length,
    pmod,
    posexplode,
    regexp_replace,
    replace,
    row_number,
    sort_array,
    split,
    struct,
    transform,
    trim,
    when,
    xxhash64,
)

from photomill.cluster import use_default_settings
from photomill.llm.bits import BITS, build_bitmask
from photomill.llm.components import connected_components
from photomill.llm.edit_distance import allowed_edits, within_edits
from photomill.llm.line_keys import SKETCH_SIZE, deletion_keys, gram_keys, sketched
from photomill.llm.simhash import simhash
from photomill.llm.skew import with_group_aggregates, with_lookup
from photomill.llm.staging import (
    Store,
    broadcast_if_small,
    stage,
    compute_num_tasks,
    temporary_store,
)
from photomill.llm.text import (
    KEY_COLUMNS,
    is_first_copy,
    with_row_key,
    select_before_explode,
)

_IGNORED_PUNCTUATION = ".,;:!?\r"
_NON_WHITESPACE_PATTERN = r"\S"
_POSITION_COLUMNS = [*KEY_COLUMNS, "line_no"]

# Used with the line length to prefilter pairs. Columns that do not apply to a key type are 0.
_PREFILTER_COLUMNS = ["fingerprint", "at", "next_at"]
_MEMBER_COLUMNS = ["line_id", "length", *_PREFILTER_COLUMNS]

# Lines up to this length have few enough deletion variants to enumerate them all.
_TINY_LINE_CHARS = 14

# N-gram size by maximum line length. Longer lines share more n-grams by chance.
_NGRAM_SIZE_BY_LENGTH = {31: 5, 79: 7, 199: 9, 499: 10, 2**31 - 1: 10}

# Long words are rare and cost many edits, so they weigh more. The cap stops one dominating a line.
_MAX_WORD_WEIGHT = 8

# A line's total weight is at most its byte length, which lowercasing can increase by up to 50%.
# Up to this size, 16-bit counters are sufficient.
_SHORT_LINE_BYTES = 40_000

# Splitting a text replaces each invalid UTF-8 byte with a three-byte replacement character.
_MAX_REPAIR_GROWTH = 3

# Nearly all bucket keys are distinct, so a task that aggregates many more than this spills to disk.
_BUCKETS_PER_TASK = 1 << 19

# Minimum shuffle budget per pass, in keys (or the equivalent bytes), regardless of corpus size.
_KEYS_PER_PASS = 1 << 23

# Cap passes over buckets, since each one rescans them all. Passes over pairs are not capped.
_MAX_PASSES = 8

# Approximate disk usage in a pass per key, per member of a large bucket, and per pair of ids.
_KEY_BYTES = 24
_MEMBER_BYTES = 96
_PAIR_BYTES = 40

# Passes over pairs are planned by counting the pairs within a 1-in-N sample of the lines.
_PLANNING_DIVISOR = 8

# Large buckets are salted into slices of about this many lines.
_LINES_PER_SLICE = 1024

# The JVM lower-cases text several times faster than ICU does.
_FAST_LOWERCASE_SETTINGS = {"spark.sql.icu.caseMappings.enabled": "false"}


@dataclass(frozen=True)
class LineMatchConfig:
    """Thresholds for matching two normalised lines as near duplicates.

    The lines must meet the edit `similarity` threshold and share a bucket in one of these ways:

    - Their fingerprints agree in all but `radius` of `blocks` blocks, and their Hamming distance is
      at most `max_distance`. The pigeonhole principle guarantees this up to a distance of `radius`.
    - Neither is longer than 14 characters, in which case a shared bucket is guaranteed.
    - Their character n-gram MinHashes share two adjacent values. This is almost guaranteed if whole
      words differ, or up to 10% of the characters. If isolated edits affect 20% of a long line, few
      n-grams stay intact, and about half of such pairs are missed.
    """

    similarity: float = 0.8
    radius: int = 3
    blocks: int = 6
    max_distance: int = 12

    def __post_init__(self):
        if not (
            0 <= self.radius < self.blocks <= BITS and self.radius <= self.max_distance
        ):
            raise ValueError(
                f"The radius must be below blocks, and within max_distance: {self}"
            )
        if not 0 < self.similarity <= 1:
            raise ValueError(f"The similarity must be above 0 and at most 1: {self}")

    def masks(self) -> list[int]:
        """Return a bitmask for each combination of blocks on which two fingerprints may match."""
        return [
            build_bitmask(i for i in range(BITS) if i % self.blocks in block_ids)
            for block_ids in combinations(range(self.blocks), self.blocks - self.radius)
        ]


def dedup_lines(
    docs: DataFrame, config: LineMatchConfig = LineMatchConfig()
) -> DataFrame:
    """Remove duplicate lines from ``text`` and add ``n_lines`` and ``n_removed``, keeping all rows.

    Lines are split on ``\\n``. The first occurrence, by ``doc_id`` and then position, is kept
    verbatim. Blank lines are always kept, and a null text stays null and has no lines. Among
    duplicate rows, one is treated as the first; the others keep only their blank lines.
    """
    row = col("row").withField("n_lines", col("n_lines"))
    row = row.withField("n_removed", col("n_removed"))
    return (
        _remove_duplicate_lines(docs, config).select(row.alias("row")).select("row.*")
    )


def drop_repeated_lines(
    docs: DataFrame, config: LineMatchConfig = LineMatchConfig()
) -> DataFrame:
    """Deduplicate like `dedup_lines`, but keep the input schema and drop rows that become blank."""
    return (
        _remove_duplicate_lines(docs, config)
        .filter("size(stay) > 0 OR n_removed = 0")
        .select("row.*")
    )


def get_distinct_lines(keyed_docs: DataFrame) -> DataFrame:
    """Return ``line_id, length, fingerprint`` and the ``first`` position per normalised line."""
    is_short = octet_length("line") <= _SHORT_LINE_BYTES
    long_docs = keyed_docs.filter(
        octet_length("row.text") > _SHORT_LINE_BYTES // _MAX_REPAIR_GROWTH
    )
    return (
        _fingerprint_lines(_explode_lines(keyed_docs).filter(is_short), counter_bits=16)
        .union(
            _fingerprint_lines(
                _explode_lines(long_docs).filter(~is_short), counter_bits=32
            )
        )
        .groupBy("digest", "length", "fingerprint")
        .agg(F.min(struct(*_POSITION_COLUMNS)).alias("first"))
        .select(
            monotonically_increasing_id().alias("line_id"),
            "length",
            "fingerprint",
            "first",
        )
    )


def _remove_duplicate_lines(docs: DataFrame, config: LineMatchConfig) -> DataFrame:
    """Return each deduplicated ``row``, its kept non-blank line numbers (``stay``) and counts."""
    keyed_docs = with_row_key(docs)
    with use_default_settings(docs.sparkSession, _FAST_LOWERCASE_SETTINGS):
        lines = stage(get_distinct_lines(keyed_docs), "lines")
        retained_lines = lines.join(
            _find_near_duplicate_lines(keyed_docs, lines, config), "line_id", "anti"
        )
    retained_by_doc = (
        retained_lines.select("first.*")
        .groupBy(*KEY_COLUMNS)
        .agg(collect_list("line_no").alias("stay"))
    )

    line_numbers = coalesce(when(is_first_copy(), col("stay")), array())
    joined = keyed_docs.join(retained_by_doc, KEY_COLUMNS, "left").select(
        "row", line_numbers.alias("stay")
    )
    joined = joined.withColumn("before", split("row.text", "\n"))
    n_before, n_after = (coalesce(array_size(c), lit(0)) for c in ("before", "after"))
    return joined.withColumn("after", _select_lines("before", "stay")).select(
        col("row").withField("text", array_join("after", "\n")).alias("row"),
        "stay",
        n_before.cast("long").alias("n_lines"),
        (n_before - n_after).cast("long").alias("n_removed"),
    )


def _explode_lines(keyed_docs: DataFrame) -> DataFrame:
    """Return one row per non-blank ``line``, with its position."""
    texts = select_before_explode(keyed_docs, *KEY_COLUMNS, "row.text")
    lines = texts.select(
        *KEY_COLUMNS, posexplode(split("text", "\n")).alias("line_no", "line")
    )
    return lines.filter(col("line").rlike(_NON_WHITESPACE_PATTERN))


def _normalise_lines(lines: DataFrame) -> DataFrame:
    """Lowercase ``line``, strip sentence punctuation and collapse spaces and tabs."""
    line = col("line")
    cleaned = replace(lower(line), lit("\t"), lit(" "))
    for char in _IGNORED_PUNCTUATION:
        cleaned = replace(cleaned, lit(char))
    collapsed = when(line.contains("  "), regexp_replace(line, " +", " ")).otherwise(
        line
    )
    return lines.withColumn("line", cleaned).withColumn("line", trim(collapsed))


def _fingerprint_lines(lines: DataFrame, counter_bits: int) -> DataFrame:
    """Return each line's position and its ``digest, length, fingerprint`` after normalisation."""
    digest = xxhash64("line").alias("digest")
    length = F.length("line").alias("length")
    lines = select_before_explode(
        _normalise_lines(lines), *_POSITION_COLUMNS, "line", digest, length
    )
    features = lines.withColumn("word", explode(array_distinct(split("line", " "))))
    weight = least(octet_length("word"), lit(_MAX_WORD_WEIGHT)).cast("long")
    features = features.withColumns({"hash": xxhash64("word"), "weight": weight})
    return simhash(features, [*_POSITION_COLUMNS, "digest", "length"], counter_bits)


def _find_near_duplicate_lines(
    keyed_docs: DataFrame, lines: DataFrame, config: LineMatchConfig
) -> DataFrame:
    """Return the ``line_id`` of each distinct line that is not the first in its group."""
    n_chars = lines.agg(F.sum("length")).first()[0] or 0
    pass_bytes = max(n_chars, _KEYS_PER_PASS * _KEY_BYTES)
    with temporary_store() as store:
        texts = store(_with_line_text(lines, keyed_docs), "line-texts")
        members = _build_bucket_members(texts, config, pass_bytes, store)
        hub_edges = _verify_pairs(
            _build_hub_pairs(members), texts, config, pass_bytes, store
        )
        hub_components = connected_components(hub_edges)
        large_bucket_members = members.filter("bucket IS NOT NULL").select(
            "bucket", *_MEMBER_COLUMNS
        )
        n_passes = min(
            large_bucket_members.count() * _MEMBER_BYTES // pass_bytes + 1, _MAX_PASSES
        )
        grouped = large_bucket_members.join(
            hub_components.toDF("line_id", "root"), "line_id", "left"
        )
        grouped = grouped.withColumn("group", coalesce("root", "line_id")).drop("root")
        pairs = _build_cross_group_pairs(grouped, config, store, n_passes)
        n_partitions = max(
            n_passes,
            isqrt(_estimate_pair_count(pairs, store) * _PAIR_BYTES // pass_bytes) + 1,
        )
        edges = [
            _verify_pairs(
                tile_pairs, tile_texts, config, pass_bytes, store, likely=False
            )
            for tile_pairs, tile_texts in _iter_pair_tiles(pairs, texts, n_partitions)
        ]
        merged_components = connected_components(_union_all(edges))

    clustered = lines.join(hub_components.toDF("line_id", "root"), "line_id", "left")
    clustered = clustered.select(
        "line_id", "first", coalesce("root", "line_id").alias("node")
    )
    clustered = with_lookup(clustered, merged_components, ["node"], spread_by="line_id")
    clustered = clustered.withColumn("group", coalesce("root", "node"))
    with_group_start = with_group_aggregates(
        clustered, ["group"], F.min("first").alias("start"), spread_by="line_id"
    )
    return stage(
        with_group_start.filter("first > start").select("line_id"), "near-repeats"
    )


def _with_line_text(lines: DataFrame, keyed_docs: DataFrame) -> DataFrame:
    """Add the normalised ``line`` text to each distinct line."""
    first_occurrences = broadcast_if_small(
        lines.select("*", "first.*"), 64 * lines.count()
    )
    return _normalise_lines(
        _explode_lines(keyed_docs).join(first_occurrences, _POSITION_COLUMNS)
    ).select(*lines.columns, "line")


def _split_into_passes(df: DataFrame, key_col: str, n_passes: int) -> list[DataFrame]:
    """Hash-partition `df` on `key_col` into `n_passes` DataFrames of roughly equal size."""
    if n_passes == 1:
        return [df]
    return [
        df.filter(pmod(xxhash64(key_col), lit(n_passes)) == i) for i in range(n_passes)
    ]


def _union_all(dfs: list[DataFrame]) -> DataFrame:
    return reduce(lambda a, b: a.union(b), dfs)


def _build_bucket_members(
    texts: DataFrame, config: LineMatchConfig, pass_bytes: int, store: Store
) -> DataFrame:
    """Return one `_with_hubs` row per line and bucket in which the line may have a match."""
    member_dfs = []
    with closing(_iter_blocking_keys(texts, config)) as key_tables:
        for keys, n_keys in key_tables:
            n_passes = min(n_keys * _KEY_BYTES // pass_bytes + 1, _MAX_PASSES)
            for pass_keys in _split_into_passes(
                keys, "lot" if "lot" in keys.columns else "bucket", n_passes
            ):
                members = _filter_shared_buckets(
                    pass_keys.drop("lot"), n_keys // n_passes, config
                )
                member_dfs.append(store(_with_hubs(members, config), "line-buckets"))
    return _union_all(member_dfs)


def _iter_blocking_keys(
    texts: DataFrame, config: LineMatchConfig
) -> Iterator[tuple[DataFrame, int]]:
    """Yield each type of blocking key with its estimated row count.

    Each DataFrame is valid only until the next one is requested.
    """

    def repartition_lines(
        lines: DataFrame, keys_per_line: int = SKETCH_SIZE
    ) -> tuple[DataFrame, int]:
        n_keys = lines.count() * keys_per_line
        n_tasks = compute_num_tasks(lines.sparkSession, n_keys, _BUCKETS_PER_TASK)
        # Deduplicate, since duplicate input rows each contribute a copy of their lines.
        return lines.repartition(n_tasks, "line_id").distinct(), n_keys

    length, masks = col("length"), config.masks()
    block_keys = [
        xxhash64(lit(table_id), col("fingerprint").bitwiseAND(mask))
        for table_id, mask in enumerate(masks)
    ]
    fingerprints, n_keys = repartition_lines(
        texts.select("line_id", "length", "fingerprint"), len(masks)
    )
    yield fingerprints.withColumn("bucket", explode(array(*block_keys))), n_keys

    texts = texts.select("line_id", "length", "line")
    tiny_lines, n_keys = repartition_lines(texts.filter(length <= _TINY_LINE_CHARS))
    yield deletion_keys(tiny_lines, config.similarity), n_keys

    for lower_bound, (upper_bound, ngram_size) in zip(
        [_TINY_LINE_CHARS, *_NGRAM_SIZE_BY_LENGTH], _NGRAM_SIZE_BY_LENGTH.items()
    ):
        # A pair is found in its longer line's length range, so include shorter potential matches.
        in_range = (length > lower_bound * config.similarity) & (length <= upper_bound)
        lines, n_keys = repartition_lines(texts.filter(in_range))
        if n_keys:
            with temporary_store() as store:
                sketches = store(sketched(lines, ngram_size), "line-sketches")
                yield gram_keys(sketches, ngram_size, seed=upper_bound), n_keys


def _filter_shared_buckets(
    keys: DataFrame, n_keys: int, config: LineMatchConfig
) -> DataFrame:
    """Drop keys in singleton buckets and in two-line buckets whose lines cannot match.

    Keys are computed and shuffled once. Each partition is read twice, to aggregate the buckets and
    to filter their keys. Spark reuses the shuffle only if both reads need every column.
    """
    keys = keys.repartition(
        compute_num_tasks(keys.sparkSession, n_keys, _BUCKETS_PER_TASK), "bucket"
    )
    # The smaller of two values can be recovered from their maximum and their XOR.
    offset_cols = [c for c in ("length", "at", "next_at") if c in keys.columns]
    diffs = (F.max(c) - F.max(c).bitwiseXOR(bit_xor(c)) for c in offset_cols)
    max_edits = allowed_edits(F.max("length"), F.max("length"), config.similarity)
    is_candidate = greatest(lit(0), *diffs) <= max_edits
    if "fingerprint" in keys.columns:
        is_candidate &= bit_count(bit_xor("fingerprint")) <= config.max_distance
    is_pair = (count("*") == 2) & (bit_xor("line_id") != 0)
    buckets = keys.groupBy("bucket").agg(
        ((count("*") > 2) | (is_pair & is_candidate)).alias("shared")
    )
    members = keys.join(buckets.filter("shared").hint("shuffle_hash"), "bucket")
    members = members.withColumns(
        {c: lit(0) for c in _PREFILTER_COLUMNS if c not in keys.columns}
    )
    return members.select("bucket", *_MEMBER_COLUMNS)


def _with_hubs(members: DataFrame, config: LineMatchConfig) -> DataFrame:
    """Add the bucket's ``hub`` to each member, or null if the member cannot match it.

    The input is already partitioned by bucket, so no shuffle is needed. The hub comparison resolves
    a two-line bucket, so only members of larger buckets keep ``bucket`` and the prefilter columns.
    """
    ordered_window = Window.partitionBy("bucket").orderBy("line_id")
    bucket_window = ordered_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    hub_cols = {f"other_{c}": first(c).over(bucket_window) for c in _MEMBER_COLUMNS}
    pairs = members.withColumns(
        {**hub_cols, "crowded": count("*").over(bucket_window) > 2}
    )
    is_candidate = expr("line_id != other_line_id") & _is_candidate_pair(config)
    return pairs.filter(is_candidate | col("crowded")).select(
        "line_id",
        "length",
        when(is_candidate, col("other_line_id")).alias("hub"),
        *(
            when(col("crowded"), col(c)).alias(c)
            for c in ("bucket", *_PREFILTER_COLUMNS)
        ),
    )


def _build_hub_pairs(members: DataFrame) -> DataFrame:
    """Pair each line with the hubs that it may match."""
    pairs = members.filter("hub IS NOT NULL").withColumnRenamed("hub", "other_line_id")
    return pairs.withColumns(
        {"group": col("line_id"), "other_group": col("other_line_id")}
    )


def _build_cross_group_pairs(
    grouped: DataFrame, config: LineMatchConfig, store: Store = stage, n_passes: int = 1
) -> DataFrame:
    """Return candidate pairs from different groups that share a bucket, excluding its hub."""
    pass_dfs = _split_into_passes(grouped, "bucket", n_passes)
    bundled = _union_all(
        [store(_bundle_lines(df), "unsettled-lines") for df in pass_dfs]
    )
    non_main_lines = bundled.filter("group != main_group").select(
        "bundle",
        expr("explode(sequence(0L, n_slices - 1)) AS slice"),
        *(col(c).alias(f"other_{c}") for c in ("buckets", "group", *_MEMBER_COLUMNS)),
    )
    salted = bundled.withColumn("slice", pmod(xxhash64("line_id"), "n_slices"))
    shares_bucket = expr("(buckets & other_buckets) != 0")
    needs_comparison = expr("group = main_group OR group < other_group")
    # Force a sort-merge join. Spark uses the pre-explode size and would broadcast the right side.
    pairs = salted.join(non_main_lines.hint("merge"), ["bundle", "slice"])
    return pairs.filter(shares_bucket & needs_comparison & _is_candidate_pair(config))


def _bundle_lines(grouped: DataFrame) -> DataFrame:
    """Return the lines of each ``bundle``, with a ``buckets`` bitmask of their bucket membership.

    Prefilter values are made relative to the bucket's shortest line. This preserves their
    differences and makes them equal for all n-grams of a shared passage, so a line's rows aggregate
    into one. As in `_filter_shared_buckets`, the aggregation and the join reuse a single shuffle.
    """
    grouped = grouped.repartition("bucket")
    members = grouped.join(_find_multi_group_buckets(grouped).hint("merge"), "bucket")
    relative_cols = {c: col(c) - col(f"shortest_{c}") for c in ("at", "next_at")}
    relative_cols["fingerprint"] = expr("fingerprint ^ shortest_fingerprint")
    # With !=, Spark would add a null filter to only one branch, which prevents shuffle reuse.
    return (
        members.filter("line_id IS DISTINCT FROM hub")
        .withColumns(relative_cols)
        .groupBy("bundle", "n_slices", "main_group", "group", *_MEMBER_COLUMNS)
        .agg(expr("bit_or(shiftleft(1L, bit))").alias("buckets"))
    )


def _find_multi_group_buckets(grouped: DataFrame) -> DataFrame:
    """Return buckets with multiple groups, bundling up to 64 that have the same shortest line."""
    # Packing the key into a long instead of a struct avoids a sort-based aggregate over all lines.
    length_key = expr(
        "shiftleft(bigint(length), 32) | shiftrightunsigned(xxhash64(line_id), 32)"
    )
    prefilter_cols = {f"shortest_{c}": col(c) for c in _PREFILTER_COLUMNS}
    initial_cols = {"n": lit(1), "hub": col("line_id"), "shortest": length_key}
    aggs = [F.sum("n").alias("n"), *(F.min(c).alias(c) for c in ("hub", "shortest"))]
    aggs += [min_by(c, "shortest").alias(c) for c in prefilter_cols]
    groups = (
        grouped.withColumns(initial_cols | prefilter_cols)
        .groupBy("bucket", "group")
        .agg(*aggs)
    )
    main_group = expr("max_by(group, struct(n, -hub)) AS main_group")
    buckets = groups.groupBy("bucket").agg(
        main_group, count("*").alias("n_groups"), *aggs
    )

    bundle_window = Window.partitionBy("shortest").orderBy(desc("n"), "bucket")
    ranked = buckets.filter("n_groups > 1 AND n > 2").withColumns(
        {
            "number": row_number().over(bundle_window) - 1,
            "fullest": first("bucket").over(bundle_window),
            "main_group": first("main_group").over(bundle_window),
            "n_slices": ceil(first("n").over(bundle_window) / _LINES_PER_SLICE),
        }
    )
    bundle = expr(f"xxhash64(fullest, number div {BITS}) AS bundle")
    bit = expr(f"number % {BITS} AS bit")
    return ranked.select(
        "bucket", bundle, bit, "hub", "main_group", "n_slices", *prefilter_cols
    )


def _iter_pair_tiles(
    pairs: DataFrame, texts: DataFrame, n_partitions: int
) -> Iterator[tuple[DataFrame, DataFrame]]:
    """Yield the candidate pairs and line texts for each tile (ordered pair of line partitions).

    A pair produced by multiple buckets always maps to the same tile, where it is compared once.
    """
    partition_id = _line_partition_id("line_id", n_partitions)
    other_partition_id = _line_partition_id("other_line_id", n_partitions)
    for i, j in product(range(n_partitions), repeat=2):
        yield pairs.filter(
            (partition_id == i) & (other_partition_id == j)
        ), texts.filter(partition_id.isin(i, j))


def _estimate_pair_count(pairs: DataFrame, store: Store) -> int:
    """Estimate the number of pairs by extrapolating from a single tile."""
    partition_id, other_partition_id = (
        _line_partition_id(c, _PLANNING_DIVISOR) for c in ("line_id", "other_line_id")
    )
    count_df = (
        pairs.filter((partition_id == 0) & (other_partition_id == 0)).groupBy().count()
    )
    return store(count_df, "pair-count").first()[0] * _PLANNING_DIVISOR**2


def _line_partition_id(id_col: str, n_partitions: int) -> Column:
    """Hash a line id to a partition, independently of `_split_into_passes` and Spark partitions."""
    return pmod(xxhash64(lit(n_partitions), id_col), lit(n_partitions))


def _is_candidate_pair(config: LineMatchConfig) -> Column:
    """Return a predicate that prefilters a pair of lines without reading their texts."""
    length = col("length")
    other_length = col("other_length")
    within_hamming_distance = (
        expr("bit_count(fingerprint ^ other_fingerprint)") <= config.max_distance
    )
    max_edits = allowed_edits(length, other_length, config.similarity)
    # Aligning on a shared n-gram costs at least the prefix plus the suffix length difference.
    shifts = [col(c) - col(f"other_{c}") for c in ("at", "next_at")]
    min_edits = [
        F.abs(shift) + F.abs(length - other_length - shift) for shift in shifts
    ]
    return within_hamming_distance & (greatest(*min_edits) <= max_edits)


def _verify_pairs(
    pairs: DataFrame,
    texts: DataFrame,
    config: LineMatchConfig,
    pass_bytes: int,
    store: Store,
    likely: bool = True,
) -> DataFrame:
    """Return ``group, other_group`` for pairs that meet the edit similarity threshold.

    `likely` is a hint that the pairs are expected to match.
    """
    # Aliasing instead of renaming columns lets both joins reuse the same shuffle of the texts.
    left_texts, right_texts = (
        texts.select("line_id", "line").alias(name) for name in ("one", "other")
    )
    line = col("one.line")
    other_line = col("other.line")
    max_edits = allowed_edits(col("length"), F.length(other_line), config.similarity)
    is_similar = within_edits(line, other_line, max_edits, likely)
    pairs = pairs.select(
        "line_id", "other_line_id", "group", "other_group", "length"
    ).distinct()
    edges = []
    with temporary_store() as store_pairs:
        pairs = store_pairs(pairs, "line-pairs")
        n_chars = pairs.agg(F.sum("length")).first()[0] or 0
        for pass_pairs in _split_into_passes(
            pairs, "line_id", n_chars // pass_bytes + 1
        ):
            joined = pass_pairs.join(left_texts, "line_id").join(
                right_texts, expr("other.line_id = other_line_id")
            )
            edges.append(
                store(
                    joined.filter(is_similar).select("group", "other_group"),
                    "line-links",
                )
            )
    return _union_all(edges)


def _select_lines(lines_col: str, line_numbers_col: str) -> Column:
    """Select the blank lines and those with the given line numbers, preserving their order."""
    blank_indices = array_compact(
        transform(
            lines_col, lambda line, i: when(~line.rlike(_NON_WHITESPACE_PATTERN), i)
        )
    )
    return transform(
        sort_array(concat(line_numbers_col, blank_indices)), lambda i: col(lines_col)[i]
    )
