"""Test URL rules against known cases and URL templates on URLs with held-out labels.

All URLs in this module are synthetic.
"""

import random
import uuid
from collections import Counter

import pyarrow as pa
from pyspark.sql.functions import col, expr, format_string, isnotnull, translate, when

from photomill.cluster import ship_package
from photomill.llm import queries, url_templates
from photomill.llm.template_tree import Branch
from photomill.llm.url_filter import classify_urls, is_low_quality_html
from tests.llm.support import prose, table
from tests.support.compare import assert_matches_sql, index_by_key


def run_url_filter(spark, rows, rules=()):
    pages_df = table(spark, rows, page_id=pa.int64(), url=pa.string(), bad=pa.bool_())
    return classify_urls(pages_df, col("bad"), rules)


def test_url_parsing_and_rule_matching_handle_edge_cases(spark):
    cases = {
        "https://A.Example.ORG/en/12?x=/": (
            "a.example.org",
            "/en/12",
            "example.org/en/1",
            "block",
        ),
        "http://example.org/en/2#/es/": ("example.org", "/en/2", "org/", "allow"),
        "http://myexample.org/es/": ("myexample.org", "/es/", "org/", "allow"),
        "http://example.org": ("example.org", "", None, "allow"),
        "http://example.org?/es/": ("example.org", "", None, "allow"),
        "ftp://com/de/": ("com", "/de/", "com/de/", "block"),
        "http://É.com/DE/": ("É.com", "/DE/", None, "allow"),
        "http://a.com:80/de/": ("a.com:80", "/de/", None, "allow"),
        "x\n://a.com/fr/b://c\n": ("a.com", "/fr/b://c\n", "com/fr/", "allow"),
        "example.org/es/": ("", "", None, "allow"),
        "": ("", "", None, "allow"),
        None: ("", "", None, "allow"),
        "http://deep" + "/a" * 3000: ("deep", "/a" * 3000, None, "allow"),
    }
    rows = [(None, url, None) for url in cases] * 3
    actual_df = run_url_filter(spark, rows, queries.URL_RULES).select(
        "host", "path", "rule", "verdict"
    )
    assert Counter(map(tuple, actual_df.collect())) == Counter([*cases.values()] * 3)


def test_unlabelled_urls_are_classified_by_template(spark):
    verdict_by_pattern = {
        "a.test/news/{n}/{slug}": "allow",
        "a.test/blog/{n}/{slug}": "allow",
        "a.test/tag/{slug}": "block",
        "a.test/search/{slug}": "block",
        "a.test/user/{slug}/likes": "block",
        "a.test/user/{slug}/essay": "allow",
        "a.test/cart/{id}": "block",
        "b.test/tag/{slug}": "allow",
    }
    rows = [(-1, "http://b.test/once", True)]
    expected = {-1: "allow"}
    for pattern, verdict in verdict_by_pattern.items():
        for i in range(40):
            slug = prose(len(rows), 2).replace(" ", "-")
            url = "http://" + pattern.format(
                n=i, slug=slug, id=uuid.uuid5(uuid.NAMESPACE_URL, slug)
            )
            # For each pattern, hold out ten labels and flip one.
            rows.append(
                (len(rows), url, None if i < 10 else (verdict == "block") != (i == 10))
            )
            expected[len(rows) - 1] = verdict
    actual = index_by_key(run_url_filter(spark, rows), "page_id")
    assert {page_id: row["verdict"] for page_id, row in actual.items()} == expected
    templates = {row["template"] for row in actual.values() if row["host"] == "a.test"}
    assert {
        "/{blog|news}/{n}/*",
        "/user/*/likes",
        "/{cart|search|tag}/{*|{id}}",
    } <= templates


def test_blocks_small_low_quality_subtree_of_large_host(spark):
    # 25,000 users with 12 pages each; only the first user's pages are labelled bad.
    user = translate(expr("CAST(id div 12 AS string)"), "0123456789", "ghijklmnop")
    url = format_string("http://a.test/user/%s/%d", user, col("id") % 12)
    pages_df = spark.range(300_000).select(col("id").alias("page_id"), url.alias("url"))
    blocked_df = classify_urls(pages_df, col("page_id") < 12).filter(
        "verdict = 'block'"
    )
    actual = sorted(blocked_df.select("page_id", "template").collect())
    assert actual == [(i, "/user/g/{n}") for i in range(12)]


def test_partitioning_tree_across_tasks_preserves_templates(spark, monkeypatch):
    monkeypatch.setattr(url_templates, "_PATTERNS_PER_TASK", 10)
    ship_package(spark)
    rng, rows, expected = random.Random(0), [], []
    for host, n in {"a.test": 400, "b.test": 60, "c.test": 5}.items():
        tree = Branch()
        patterns = {
            "/".join(rng.choices("abcdefghijklmé*", k=rng.randint(0, 3)))
            for _ in range(n)
        }
        for pattern in sorted(patterns):
            n_labelled = 0 if "a" in pattern else rng.choice([0, 2, 9])
            n_bad = rng.choice([0] * 8 + [n_labelled // 2, n_labelled])
            tree.add(pattern, n_labelled, n_bad)
            rows.append((host, pattern, n_labelled, n_bad))
        expected += [(host, *pair) for pair in tree.templates()]
    schema = "host string, pattern string, n_labelled long, n_bad long"
    actual_df = url_templates.with_templates(spark.createDataFrame(rows, schema))
    assert sorted(actual_df.select("host", "pattern", "template").collect()) == sorted(
        expected
    )


def test_branches_differing_only_in_descendants_are_not_merged():
    tree = Branch()
    for pattern, n_bad in {
        "a/x": 20,
        "a/y": 0,
        "b/x": 0,
        "b/y": 20,
        "c/x": 19,
        "c/y": 1,
    }.items():
        tree.add(pattern, 20, n_bad)
    tree.add("unlabelled", 0, 0)
    templates = dict(tree.templates())
    assert (templates["c/x"], templates["b/x"]) == ("/{a|c}/x", "/b/x")
    assert templates["unlabelled"] == "/unlabelled"


def test_weak_labels_flag_low_quality_html(spark):
    cases = [
        (f"<style>{'#a{} ' * 99}</style><p>{prose(0, 30)}</p>", False),
        (f"<p>{prose(0, 30).replace(' ', ' | ')}</p>", True),
        (f"<p>Not found</p><script>{prose(0, 30)}", True),
        (None, None),
    ]
    pages_df = spark.createDataFrame(cases, "html string, expected boolean")
    assert pages_df.select("html", is_low_quality_html("html")).collect() == cases


def test_rule_verdicts_match_sql_on_sample_pages(spark, sample_dir):
    rule_verdict = when(isnotnull("rule"), col("verdict")).alias("verdict")
    actual_df = queries.url_template_filter(spark, sample_dir)
    actual_df = actual_df.select("page_id", "host", "path", "rule", rule_verdict)
    assert_matches_sql(actual_df, sample_dir, queries.URL_RULE_VERDICTS_SQL)


def test_url_filter_handles_empty_input(spark):
    assert run_url_filter(spark, []).collect() == []
