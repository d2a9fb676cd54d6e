"""Test quality signals against a pure-Python reference and cutoffs against their risk bound."""

import math
import random
import re
from collections import Counter

import pytest

from photomill.llm import queries
from photomill.llm.quality import (
    apply_cutoffs,
    binomial_cdf,
    calibrate,
    drop_low_quality,
    quality_signals,
)
from tests.llm.support import documents, edge_case_rows, prose, split_words
from tests.support.compare import index_by_key, executed_plan, stored_rows

METRIC_COLUMNS = [
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "base_failed",
]
LABEL_SCHEMA = "doc_id long, quality int"


def expected_metrics(text: str | None) -> tuple:
    words = split_words(text)
    lines = [line for line in (text or "").split("\n") if split_words(line)]
    ngrams = [tuple(words[i : i + 5]) for i in range(len(words) - 4)]
    counts = Counter(ngrams)
    n_repeat_words = len(
        {i + j for i, ngram in enumerate(ngrams) if counts[ngram] > 1 for j in range(5)}
    )
    return (
        len(words),
        sum(map(len, words)),
        len(re.findall("[#*$%&|<>]", text or "")),
        len(lines) - len(set(lines)),
        n_repeat_words,
        len(words) < 10 or 100 * n_repeat_words > 20 * len(words),
    )


def test_quality_signals_match_reference_on_edge_cases(spark):
    ngram = "a b c d e"
    texts = [
        "x " * 6,
        f"{ngram} {prose(1, 40)} {ngram}",
        f"{ngram} {prose(1, 39)} {ngram}",
    ]
    rows = edge_case_rows() + list(
        enumerate([*texts, "a\n \n \na\na\r\n#* <b> 5% $|&"])
    )
    signals_df = quality_signals(documents(spark, rows), "lang")
    actual = Counter(map(tuple, signals_df.select("doc_id", *METRIC_COLUMNS).collect()))
    assert actual == Counter((doc_id, *expected_metrics(text)) for doc_id, text in rows)
    assert not re.search("Python|Arrow|Pandas", executed_plan(signals_df))


def test_filter_separates_low_and_high_quality_sample_documents(spark, sample_dir):
    actual = index_by_key(queries.risk_controlled_quality(spark, sample_dir), "doc_id")
    expected = {
        row["doc_id"]: expected_metrics(row["text"])
        for row in stored_rows(sample_dir, "documents")
    }
    assert {
        i: tuple(row[name] for name in METRIC_COLUMNS) for i, row in actual.items()
    } == expected
    assert not any(row["kept"] and row["base_failed"] for row in actual.values())
    confusion_matrix = Counter(
        (label["quality"], row["kept"])
        for label in stored_rows(sample_dir, "labels")
        if not (row := actual[label["doc_id"]])["base_failed"]
    )
    assert confusion_matrix[1, False] <= 0.01 * confusion_matrix[1, True]
    assert confusion_matrix[0, True] <= 0.2 * confusion_matrix[0, False]


def test_risk_bound_holds_per_stratum_on_held_out_documents(spark):
    # Mean symbols per 100 words. High-quality code is symbol-heavy, and low-quality documents
    # outnumber high-quality ones, with overlapping distributions.
    rng = random.Random(0)
    mean_symbols = {"prose": 10, "code": 50, "tables": 300, "rare": 10, None: 10}
    rows, labels, held_out = [], [], {}
    for lang, mean in mean_symbols.items():
        for n, quality in (
            (40 if lang in ("rare", None) else 300, 1),
            (900, 0),
            (400, None),
        ):
            for _ in range(n):
                n_symbols = max(0, round(rng.gauss(mean + 20 * (quality == 0), 10)))
                rows.append((len(rows), f"{prose(0, 100)}{'#' * n_symbols}", lang))
                labels.append((len(rows) - 1, quality))
                held_out |= {len(rows) - 1: lang} if quality is None else {}
    signals_df = quality_signals(documents(spark, rows), "lang").cache()
    calibration_df = calibrate(
        signals_df, spark.createDataFrame(labels + labels[:50], LABEL_SCHEMA)
    )
    report = {row.stratum: row for row in calibration_df.collect()}
    kept_by_id = dict(
        apply_cutoffs(signals_df, calibration_df).select("doc_id", "kept").collect()
    )
    signals_df.unpersist()

    assert {stratum: row.n_good for stratum, row in report.items()} == {
        "prose": 300,
        "code": 300,
        "tables": 300,
        None: 80,
    }
    assert report["prose"].cutoffs["symbols"] < 0.5 < report["code"].cutoffs["symbols"]
    assert max(report["prose"].p_value, report["code"].p_value) <= 0.05 / 4
    assert report["tables"].cutoffs == report[None].cutoffs == {}
    false_rejections = Counter(
        lang for doc_id, lang in held_out.items() if not kept_by_id[doc_id]
    )
    assert (
        false_rejections.keys() <= {"prose", "code"}
        and 0 < max(false_rejections.values()) <= 0.05 * 400
    )


def test_binomial_cdf_matches_exact_values(spark):
    cases_df = spark.createDataFrame(
        [(0, 59), (3, 100), (40, 1000), (900, 20_000)], "k long, n long"
    )
    for k, n, actual in cases_df.select(
        "*", binomial_cdf(cases_df.k, cases_df.n, 0.05)
    ).collect():
        expected = sum(math.comb(n, i) * 19 ** (n - i) for i in range(k + 1)) / 20**n
        assert actual == pytest.approx(expected, rel=1e-9)


@pytest.mark.parametrize("rows", [edge_case_rows(), []], ids=["odd", "empty"])
def test_only_base_rules_apply_without_labels(spark, rows):
    docs_df = documents(spark, rows)
    filtered_df = drop_low_quality(
        docs_df, spark.createDataFrame([(None, 1), (906, None)], LABEL_SCHEMA)
    )
    assert filtered_df.columns == docs_df.columns
    expected = Counter(row for row in rows if not expected_metrics(row[1])[-1])
    assert (
        Counter(map(tuple, filtered_df.select("doc_id", "text").collect())) == expected
    )
