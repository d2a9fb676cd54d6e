"""Allow or block URLs by rule, falling back to the label statistics of their path template.

Spark normalizes every path to a pattern: numbers and ids become ``{n}`` and ``{id}``, a segment
that is rare at its depth becomes ``*``, and everything from a rare prefix onward becomes ``**``.
Each host's pattern counts then form a tree whose similar branches are merged into templates. The
minimum support is independent of host size, so a small branch of a large host gets its own verdict.
"""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    array_remove,
    bit_xor,
    coalesce,
    col,
    collect_list,
    concat_ws,
    count,
    count_if,
    every,
    expr,
    lit,
    monotonically_increasing_id,
    octet_length,
    posexplode,
    regexp_extract,
    regexp_replace,
    sort_array,
    split,
    struct,
    when,
    xxhash64,
)

from photomill.cluster import ship_package
from photomill.llm.skew import with_group_aggregates, with_lookup
from photomill.llm.staging import stage
from photomill.llm.template_tree import ANY_REST, ANY_SEGMENT
from photomill.llm.text import ascii_lower, null_to_empty
from photomill.llm.url_templates import with_templates

ALLOW, BLOCK = "allow", "block"

_HOST_AND_PATH_PATTERN = "://([^/?#]*)([^?#]*)"

# A UUID, or eight or more hex characters with at least one digit and one letter.
_IDENTIFIER_PATTERN = (
    r"(?i)\b(?:[0-9a-f]{8}(?:-[0-9a-f]{4}){3}-[0-9a-f]{12}"
    r"|(?=[0-9]*+[a-f])(?=[a-f]*+[0-9])[0-9a-f]{8,}+)\b"
)


@dataclass(frozen=True)
class UrlRule:
    """A rule matching URLs on `host` or its subdomains whose path starts with `path`."""

    verdict: str
    host: str
    path: str = "/"

    def __post_init__(self):
        if self.verdict not in (ALLOW, BLOCK):
            raise ValueError(f"A rule must {ALLOW} or {BLOCK}, got {self.verdict!r}")

    @property
    def name(self) -> str:
        return self.host + self.path

    def fits(self, host: Column, path: Column) -> Column:
        return ((host == self.host) | host.endswith(f".{self.host}")) & path.startswith(
            self.path
        )


@dataclass(frozen=True)
class TemplatePolicy:
    """A template is blocked if its smoothed fraction of bad URLs is at least `purity`.

    Smoothing adds `prior_weight` pseudo-counts at the bad rate of the rest of the host. A segment
    or prefix is rare if it occurs in fewer than `min_urls` URLs.
    """

    purity: float = 0.8
    prior_weight: float = 2.0
    min_urls: int = 3

    def __post_init__(self):
        if not (0.5 < self.purity <= 1 and self.prior_weight > 0):
            raise ValueError(
                f"The purity must be over half, and the weight positive: {self}"
            )


def classify_urls(
    pages: DataFrame,
    is_bad: Column,
    rules: Sequence[UrlRule] = (),
    policy: TemplatePolicy = TemplatePolicy(),
) -> DataFrame:
    """Return ``page_id, host, path, rule, verdict, template, purity`` for every row.

    `is_bad` is the page's label, or null if unlabelled. The longest matching rule takes precedence,
    and block rules win ties. URLs that are null or lack ``://`` get an empty host and path, and are
    classified as one group. Rows are not deduplicated.
    """
    ship_package(pages.sparkSession)
    host, path = (
        regexp_extract(null_to_empty("url"), _HOST_AND_PATH_PATTERN, i) for i in (1, 2)
    )
    urls = pages.select(
        "page_id",
        ascii_lower(host).alias("host"),
        path.alias("path"),
        is_bad.alias("is_bad"),
    )
    urls = stage(urls.withColumn("shape", _normalize_path(col("path"))), "urls")
    shape_counts = urls.groupBy("host", "shape").agg(
        count("*").alias("n_urls"),
        count("is_bad").alias("n_labelled"),
        count_if("is_bad").alias("n_bad"),
    )
    patterns = stage(_with_patterns(shape_counts, policy), "url-patterns")
    templates = with_lookup(
        patterns,
        _score_templates(patterns, policy),
        ["host", "pattern"],
        spread_by="shape",
    ).select("host", "shape", "template", "purity")

    scored = with_lookup(urls, templates, ["host", "shape"], spread_by="page_id")
    scored = scored.withColumn("rule", _longest_matching_rule(rules))
    template_verdict = when(col("purity") >= policy.purity, BLOCK).otherwise(ALLOW)
    rule = col("rule.name").alias("rule")
    verdict = coalesce("rule.verdict", template_verdict)
    return scored.select(
        "page_id", "host", "path", rule, verdict.alias("verdict"), "template", "purity"
    )


def is_low_quality_html(html: Column | str) -> Column:
    """Flag very short text or a high symbol ratio, as a weak label for unlabelled pages."""
    markup_pattern = r"(?is)<(?:(script|style)\b.*?(?:</\1>|\z)|[^<>]*+>)"
    text = regexp_replace(html, markup_pattern, "")
    n_bytes = octet_length(text)
    n_symbols = n_bytes - octet_length(regexp_replace(text, "[#*$%|]+", ""))
    return (n_bytes < 50) | (20 * n_symbols > n_bytes)


def _longest_matching_rule(rules: Sequence[UrlRule]) -> Column:
    sorted_rules = sorted(
        rules, key=lambda rule: (-len(rule.name), rule.verdict != BLOCK)
    )
    matches = [
        when(
            rule.fits(col("host"), col("path")),
            struct(lit(rule.name).alias("name"), lit(rule.verdict).alias("verdict")),
        )
        for rule in sorted_rules
    ]
    return coalesce(*matches, lit(None).cast("struct<name: string, verdict: string>"))


def _normalize_path(path: Column) -> Column:
    """Replace ids and numbers with placeholders and drop empty path segments."""
    masked = regexp_replace(
        regexp_replace(path, _IDENTIFIER_PATTERN, "{id}"), "[0-9]+", "{n}"
    )
    return array_join(array_remove(split(masked, "/"), ""), "/")


def _with_patterns(shapes: DataFrame, policy: TemplatePolicy) -> DataFrame:
    """Add a ``pattern`` to each normalized path, with wildcards for rare segments and prefixes."""

    def with_support(df: DataFrame, *keys: str) -> DataFrame:
        support = F.sum("n_urls").alias("support")
        return with_group_aggregates(
            df.drop("support"), ["host", *keys], support, spread_by="id"
        )

    shapes = stage(shapes.withColumn("id", monotonically_increasing_id()), "url-shapes")
    segments = shapes.select(
        "id",
        "host",
        "n_urls",
        posexplode(array_remove(split("shape", "/"), "")).alias("depth", "segment"),
    )
    is_frequent = col("support") >= policy.min_urls
    segment = col("segment")
    segments = with_support(segments, "depth", "segment")
    segments = segments.withColumn(
        "segment", when(is_frequent, segment).otherwise(ANY_SEGMENT)
    )
    prefix = bit_xor(xxhash64("depth", segment)).over(
        Window.partitionBy("id").orderBy("depth")
    )
    segments = with_support(
        stage(segments.withColumn("prefix", prefix), "url-steps"), "prefix"
    )

    # Support never increases with depth, so the frequent segments form a prefix of the path.
    frequent = sort_array(collect_list(when(is_frequent, struct("depth", segment))))
    pattern = concat_ws("/", frequent["segment"], when(~every(is_frequent), ANY_REST))
    patterns = segments.groupBy("id").agg(pattern.alias("pattern"))
    return shapes.join(patterns, "id", "left").fillna({"pattern": ""})


def _score_templates(patterns: DataFrame, policy: TemplatePolicy) -> DataFrame:
    """Return ``host, pattern, template, purity``; purity is the template's smoothed bad rate."""
    n_labelled, n_bad = patterns.agg(F.sum("n_labelled"), F.sum("n_bad")).first()
    # Cap the prior so that a host without bad labels is not blocked, even if most labels are bad.
    global_prior = min(n_bad / n_labelled, 0.5) if n_labelled else 0.0

    def smoothed_rate(
        n_bad: Column, n_labelled: Column, prior: Column | float
    ) -> Column:
        weight = policy.prior_weight
        return (n_bad + weight * prior) / (n_labelled + weight)

    def sum_counts(prefix: str) -> list[Column]:
        return [
            F.sum(f"n_{kind}").alias(f"{prefix}_{kind}") for kind in ("labelled", "bad")
        ]

    pattern_counts = patterns.groupBy("host", "pattern").agg(*sum_counts("n"))
    df = stage(with_templates(pattern_counts), "url-templates")
    df = with_group_aggregates(
        df, ["host", "template"], *sum_counts("own"), spread_by="pattern"
    )
    df = with_group_aggregates(df, ["host"], *sum_counts("host"), spread_by="pattern")
    host_prior = smoothed_rate(
        expr("host_bad - own_bad"), expr("host_labelled - own_labelled"), global_prior
    )
    purity = smoothed_rate(col("own_bad"), col("own_labelled"), prior=host_prior)
    return stage(
        df.select("host", "pattern", "template", purity.alias("purity")), "url-purities"
    )
