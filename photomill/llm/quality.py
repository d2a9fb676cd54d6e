"""Quality filter rules with cutoffs calibrated to bound the false rejection rate.

Each rule has a grid of cutoff levels from lax to strict. Within a stratum, an exact binomial test
on the labelled good documents checks whether all rules combined, at a given level, stay within the
allowed false rejection rate (Angelopoulos et al., 2021, "Learn then Test"). Fixed-sequence testing
over levels and a Bonferroni correction over strata make all bounds hold simultaneously. Laxer
cutoffs never reject more, so each rule can then use its best cutoff up to the certified level.

The bound applies to documents that pass the base rules, and assumes that the labelled ones are a
random sample of their stratum. No Python runs on the executors.
"""

import math
import operator
from collections.abc import Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_compact,
    array_distinct,
    array_join,
    col,
    count_if,
    exp,
    explode,
    expr,
    flatten,
    get,
    greatest,
    isnull,
    length,
    lit,
    log,
    log1p,
    map_from_entries,
    max_by,
    octet_length,
    regexp_replace,
    sequence,
    size,
    sort_array,
    split,
    struct,
    transform,
    when,
)

from photomill.llm.skew import with_lookup
from photomill.llm.staging import stage
from photomill.llm.text import (
    KEY_COLUMNS,
    with_row_key,
    let,
    sequence_from_one,
    null_to_empty,
    words,
)

MIN_WORDS = 10
MAX_REPEAT_PERCENT = 20
REPEAT_WINDOW = 5
LEVELS = 20

_SYMBOL_PATTERN = "[#*$%&|<>]"


@dataclass(frozen=True)
class Rule:
    """Rejects a document if `value`, an SQL expression on its signals, is above a cutoff."""

    name: str
    value: str
    lax: float
    strict: float

    def cutoff(self, level: Column) -> Column:
        """Return the cutoff for a level from 1 to `LEVELS`."""
        return self.lax + (level - 1) * ((self.strict - self.lax) / (LEVELS - 1))

    def first_level(self) -> Column:
        """Return the lowest level that rejects a document, or ``LEVELS + 1`` if none does."""
        levels = sequence(lit(1), lit(LEVELS))
        failed_levels = F.filter(
            levels, lambda level: expr(self.value) > self.cutoff(level)
        )
        return LEVELS + 1 - size(failed_levels)


RULES = (
    Rule("symbols", "try_divide(n_symbols, n_words)", lax=1.0, strict=0.05),
    Rule("duplicate_lines", "try_divide(n_dup_lines, n_lines)", lax=0.9, strict=0.3),
    Rule("stutter", "try_divide(n_stutters, n_words)", lax=0.75, strict=0.1),
    Rule("long_words", "try_divide(word_chars, n_words)", lax=30.0, strict=8.0),
    Rule("short_words", "try_divide(n_words, word_chars)", lax=0.9, strict=0.3),
)


@dataclass(frozen=True)
class RiskLimit:
    """Bounds every stratum's false rejection rate by `false_rejection`, with given `confidence`."""

    false_rejection: float = 0.05
    confidence: float = 0.95

    def __post_init__(self):
        if not (0 < self.false_rejection < 1 and 0.5 <= self.confidence < 1):
            raise ValueError(
                f"Both must be shares, and the confidence at least half: {self}"
            )

    def labels_needed(self, n_tests: int) -> int:
        """Return the minimum number of good documents to certify a level, given `n_tests` tests."""
        return math.ceil(
            math.log((1 - self.confidence) / n_tests, 1 - self.false_rejection)
        )


def evaluate_quality(
    docs: DataFrame,
    labels: DataFrame,
    *,
    stratum: str = "lang",
    limit: RiskLimit = RiskLimit(),
    rules: Sequence[Rule] = RULES,
) -> DataFrame:
    """Return the `quality_signals`, ``failed_rules`` and ``kept`` flag for every row.

    `labels` has ``doc_id`` and ``quality``, which is 1 for a good document. A null or empty text
    fails the base rules. With too few labels, nothing is certified and only the base rules apply.
    """
    signals = stage(quality_signals(docs, stratum), "quality-signals")
    return apply_cutoffs(signals, calibrate(signals, labels, limit, rules), rules)


def drop_low_quality(
    docs: DataFrame, labels: DataFrame, *, stratum: str = "lang", **options
) -> DataFrame:
    """Return the rows that pass `evaluate_quality`, unchanged. Duplicates get the same result."""
    passing_docs = evaluate_quality(docs, labels, stratum=stratum, **options).filter(
        "kept"
    )
    return (
        with_row_key(docs, stratum)
        .join(passing_docs, KEY_COLUMNS, "semi")
        .select("row.*")
    )


def quality_signals(docs: DataFrame, stratum: str) -> DataFrame:
    """Return each row's key, ``doc_id``, ``stratum``, text statistics and ``base_failed`` flag.

    - ``n_words`` and ``word_chars``: the number of words and their total length in code points;
    - ``n_symbols``: occurrences of ``# * $ % & | < >``;
    - ``n_lines`` and ``n_dup_lines``: non-blank lines, and those that duplicate an earlier line;
    - ``n_stutters``: words that equal the previous word;
    - ``n_repeat_words``: words covered by a 5-gram that occurs more than once.

    The base rules require at least ten words, with at most 20% of them in repeated 5-grams.
    """
    text = null_to_empty("row.text")
    lines = F.filter(split(text, "\n"), lambda line: line.rlike(r"\S"))
    n_symbols = octet_length(text) - octet_length(
        regexp_replace(text, _SYMBOL_PATTERN, "")
    )
    text_stats = with_row_key(docs, stratum).select(
        *KEY_COLUMNS,
        "row.doc_id",
        col("row")[stratum].cast("string").alias("stratum"),
        n_symbols.cast("long").alias("n_symbols"),
        let(words(text), _word_counts).alias("words"),
        let(lines, _line_counts).alias("lines"),
    )
    too_short = col("n_words") < MIN_WORDS
    too_repetitive = 100 * col("n_repeat_words") > MAX_REPEAT_PERCENT * col("n_words")
    counts = text_stats.select("*", "words.*", "lines.*").drop("words", "lines")
    return counts.withColumn("base_failed", too_short | too_repetitive)


def calibrate(
    signals: DataFrame,
    labels: DataFrame,
    limit: RiskLimit = RiskLimit(),
    rules: Sequence[Rule] = RULES,
) -> DataFrame:
    """Return a map of ``cutoffs`` by rule for each ``stratum``, with the binomial test results.

    The results are ``n_rejected`` out of ``n_good`` and the ``p_value`` at the certified ``level``.
    If no level passes, there are no cutoffs. A rule also gets no cutoff unless it rejects more bad
    documents than good ones. Strata with too few labels are pooled under the null stratum, whose
    bound applies to the pool as a whole. Null labels are ignored, and conflicts resolve to good.
    """
    counts, n_tests = _pool_small_strata(
        _aggregate_holdout_counts(signals, labels, rules), limit
    )
    level, n_good = col("level"), col("n_good")
    rejections = [col("first_levels")[i] <= level for i in range(len(rules))]
    gain = col("n_bad") - n_good
    level_stats = (
        counts.withColumn("level", explode(sequence(lit(1), lit(LEVELS))))
        .groupBy("stratum", "level")
        .agg(
            F.sum(n_good).alias("n_good"),
            _sum_where(reduce(operator.or_, rejections), n_good).alias("n_rejected"),
            array(*(_sum_where(rejected, gain) for rejected in rejections)).alias(
                "gains"
            ),
        )
    )
    # Rejections are monotonic in the level, so all passing levels precede the first failing one.
    below_limit = col("n_rejected") < n_good * limit.false_rejection
    p_value = when(
        below_limit, binomial_cdf(col("n_rejected"), n_good, limit.false_rejection)
    )
    passes = col("p_value") <= (1 - limit.confidence) / n_tests

    def select_cutoff(i: int, rule: Rule) -> Column:
        rule_gain = col("gains")[i]
        best_level = max_by(
            level, when(passes & (rule_gain > 0), struct(rule_gain, -level))
        )
        return when(
            best_level.isNotNull(), struct(lit(rule.name), rule.cutoff(best_level))
        )

    cutoffs = array_compact(
        array(*(select_cutoff(i, rule) for i, rule in enumerate(rules)))
    )
    test_results = level_stats.withColumn("p_value", p_value)
    calibration = test_results.groupBy("stratum").agg(
        map_from_entries(cutoffs).alias("cutoffs"),
        F.max(n_good).alias("n_good"),
        *(
            F.max(when(passes, col(c))).alias(c)
            for c in ("level", "n_rejected", "p_value")
        ),
    )
    return stage(calibration, "quality-cutoffs")


def apply_cutoffs(
    signals: DataFrame, calibration: DataFrame, rules: Sequence[Rule] = RULES
) -> DataFrame:
    """Add ``failed_rules`` and ``kept``. Strata not in `calibration` use the pooled cutoffs."""
    pooled_row = calibration.filter(isnull("stratum")).first()
    pooled_cutoffs = pooled_row.cutoffs if pooled_row else {}
    join_key = struct("stratum").alias("key")
    lookup_df = calibration.select(join_key, "cutoffs")
    joined = with_lookup(
        signals.select("*", join_key), lookup_df, ["key"], spread_by="doc_rank"
    )

    def name_if_failed(rule: Rule) -> Column:
        cutoff = when(isnull("cutoffs"), lit(pooled_cutoffs.get(rule.name)))
        cutoff = cutoff.otherwise(col("cutoffs")[rule.name])
        return when(expr(rule.value) > cutoff, rule.name)

    failed_rules = array_compact(array(*map(name_if_failed, rules))).alias(
        "failed_rules"
    )
    evaluated = joined.select(*signals.columns, failed_rules)
    return evaluated.withColumn(
        "kept", expr("NOT base_failed AND size(failed_rules) = 0")
    )


def binomial_cdf(k: Column, n: Column, p: float) -> Column:
    """Return the exact probability of at most `k` successes in `n` trials, summed in log space."""

    def add_term(acc: Column, i: Column) -> Column:
        term = acc.term + log((n - i + 1) / i) + math.log(p / (1 - p))
        total = greatest(acc.total, term) + log1p(exp(-F.abs(acc.total - term)))
        return struct(term.alias("term"), total.alias("total"))

    log_prob_zero = n * math.log1p(-p)
    initial = struct(log_prob_zero.alias("term"), log_prob_zero.alias("total"))
    return aggregate(
        sequence_from_one(k), initial, add_term, lambda acc: exp(acc.total)
    )


def _aggregate_holdout_counts(
    signals: DataFrame, labels: DataFrame, rules: Sequence[Rule]
) -> DataFrame:
    """Count ``n_good, n_bad`` by ``stratum`` and the ``first_levels`` at which the rules reject."""
    targets = labels.groupBy("doc_id").agg(
        F.max(col("quality").cast("int") == 1).alias("good")
    )
    labelled = signals.filter("NOT base_failed").join(targets.dropna(), "doc_id")
    first_levels = array(*(rule.first_level() for rule in rules)).alias("first_levels")
    holdout = labelled.select(*KEY_COLUMNS, "stratum", "good", first_levels).distinct()
    counts = holdout.groupBy("stratum", "first_levels").agg(
        count_if("good").alias("n_good"), count_if(~col("good")).alias("n_bad")
    )
    return stage(counts, "quality-holdout")


def _pool_small_strata(counts: DataFrame, limit: RiskLimit) -> tuple[DataFrame, int]:
    """Set strata too small to test alone to null. Return the counts and the number of tests."""
    strata = (
        counts.dropna(subset="stratum")
        .groupBy("stratum")
        .agg(F.sum("n_good").alias("n"))
    )
    large_strata = strata.filter(col("n") >= limit.labels_needed(strata.count() + 1))
    stratum_or_null = when(col("n").isNotNull(), col("stratum"))
    pooled = counts.join(large_strata, "stratum", "left").withColumn(
        "stratum", stratum_or_null
    )
    return pooled, large_strata.count() + 1


def _sum_where(condition: Column, value: Column) -> Column:
    return F.sum(when(condition, value).otherwise(0))


def _counts_struct(**counts: Column) -> Column:
    return struct(*(count.cast("long").alias(name) for name, count in counts.items()))


def _line_counts(lines: Column) -> Column:
    n_lines = size(lines)
    return _counts_struct(
        n_lines=n_lines, n_dup_lines=n_lines - size(array_distinct(lines))
    )


def _word_counts(tokens: Column) -> Column:
    starts = sequence_from_one(size(tokens) - REPEAT_WINDOW + 1)
    windows = transform(
        starts, lambda i: array_join(F.slice(tokens, i, REPEAT_WINDOW), " ")
    )
    return _counts_struct(
        n_words=size(tokens),
        word_chars=length(array_join(tokens, "")),
        n_stutters=size(F.filter(tokens, lambda word, i: word == get(tokens, i - 1))),
        n_repeat_words=let(windows, _count_words_in_repeats),
    )


def _count_words_in_repeats(windows: Column) -> Column:
    """Count words in duplicate n-grams, found by sorting. Many texts have none and skip the sort."""

    def count_covered_words(ngrams: Column) -> Column:
        def is_dup(entry: Column, i: Column) -> Column:
            prev_entry = get(ngrams, i - 1)
            next_entry = get(ngrams, i + 1)
            return (entry.window == prev_entry.window) | (
                entry.window == next_entry.window
            )

        def to_indices(entry: Column) -> Column:
            return array(*(entry.start + i for i in range(REPEAT_WINDOW)))

        return size(
            array_distinct(flatten(transform(F.filter(ngrams, is_dup), to_indices)))
        )

    entries = transform(
        windows, lambda text, i: struct(text.alias("window"), i.alias("start"))
    )
    all_distinct = size(array_distinct(windows)) == size(windows)
    return when(all_distinct, 0).otherwise(
        let(sort_array(entries), count_covered_words)
    )
