"""Test the distributed language model against an in-memory reference implementation."""

import math
import random
import zlib
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import lit, pmod

from photomill.llm import queries
from photomill.llm.language_model import score_documents
from tests.llm.support import ascii_lower, documents, edge_case_rows, split_words
from tests.support.compare import assert_same_rows, collect_rows, stored_rows

END_TOKEN = " "


def tokenize(text: str | None) -> list[str]:
    return [*split_words(ascii_lower(text)), END_TOKEN]


def trigrams(text: str | None) -> list[tuple]:
    tokens = [None, None, *tokenize(text)]
    return list(zip(tokens, tokens[1:], tokens[2:]))


class ReferenceModel:
    def __init__(self, texts: list):
        ngrams = [
            trigram[-n:]
            for text in texts
            for trigram in trigrams(text)
            for n in (1, 2, 3)
        ]
        self.counts = Counter(ngrams)
        self.contexts = Counter(ngram[:-1] for ngram in ngrams)
        self.n_types = sum(len(ngram) == 1 for ngram in self.counts)

    def estimate(self, ngram: tuple) -> tuple[int, float]:
        context_count = self.contexts[ngram[:-1]]
        return context_count.bit_length(), self.counts[ngram] / max(context_count, 1)

    def probability(self, ngram: tuple, weights: list) -> float:
        prob = 1 / (self.n_types + 1)
        for n, bucket_weights in enumerate(weights, 1):
            bucket, frequency = self.estimate(ngram[-n:])
            prob = (
                bucket_weights[bucket] * frequency + (1 - bucket_weights[bucket]) * prob
            )
        return prob

    def base(self, text: str | None) -> dict:
        counts = [self.counts[token,] for token in tokenize(text)]
        n = self.contexts[()]
        return {
            "n_tokens": len(counts),
            "n_known": sum(count > 0 for count in counts),
            "train_tokens": n,
            "base_score": sum(
                math.log10((c + 0.5) / (n + (self.n_types + 1) / 2)) for c in counts
            ),
        }


def markov_text(seed: int) -> str:
    """Generate text from a noisy second-order Markov chain."""
    rng, states = random.Random(seed), [seed % 12, 0]
    for _ in range(rng.randint(5, 120)):
        use_context = rng.random() < 0.7
        noise = int(rng.paretovariate(0.5))
        states.append((3 * states[-1] + states[-2]) % 12 if use_context else noise)
    return " ".join(f"{rng.choice('Ww')}{state}" for state in states)


@pytest.fixture(scope="module")
def rows():
    return edge_case_rows() + [(i, markov_text(i)) for i in range(300)]


def texts_in_folds(rows: list[tuple], *folds: int | None) -> list:
    return [text for i, text in rows if (None if i is None else i % 5) in folds]


@pytest.fixture(scope="module")
def scored(spark, rows):
    fold = pmod("doc_id", lit(5))
    limits = {"chunk_bytes": 8000, "shard_tokens": 5000}
    return score_documents(
        documents(spark, rows), held_out=fold == 1, deleted=fold == 0, **limits
    )


def test_scores_match_reference_across_chunks_and_shards(rows, scored):
    model = ReferenceModel(texts_in_folds(rows, 0, 2, 3, 4, None))
    expected = [
        {"doc_id": i, "held_out": i is not None and i % 5 == 1}
        | model.base(text)
        | {
            "score": sum(
                math.log10(model.probability(g, scored.weights)) for g in trigrams(text)
            )
        }
        for i, text in rows
    ]
    actual = sorted(collect_rows(scored.scores), key=lambda row: row["base_score"])
    assert_same_rows(
        actual, sorted(expected, key=lambda row: row["base_score"]), atol=1e-6
    )


def test_probabilities_sum_to_one(rows, scored):
    model = ReferenceModel(texts_in_folds(rows, 0, 2, 3, 4, None))
    tokens = [ngram[0] for ngram in model.counts if len(ngram) == 1] + ["never seen"]
    for context in [(None, None), ("w0", "w1"), ("never seen", "w1")]:
        total = sum(
            model.probability((*context, token), scored.weights) for token in tokens
        )
        assert total == pytest.approx(1)


@pytest.mark.parametrize("order", [1, 2, 3])
def test_weights_maximise_deleted_fold_likelihood(rows, scored, order):
    model = ReferenceModel(texts_in_folds(rows, 2, 3, 4, None))
    events = defaultdict(list)
    for ngram in (
        ngram for text in texts_in_folds(rows, 0) for ngram in trigrams(text)
    ):
        bucket, frequency = model.estimate(ngram[-order:])
        events[bucket].append(
            (frequency, model.probability(ngram, scored.weights[: order - 1]))
        )
    grid = np.linspace(0.001, 0.999, 999)
    for bucket in events.keys() - {0}:
        p_higher, p_lower = np.array(events[bucket]).T
        log_likelihood = np.log(
            np.outer(grid, p_higher) + np.outer(1 - grid, p_lower)
        ).sum(axis=1)
        best_weight = grid[np.argmax(log_likelihood + np.log(grid * (1 - grid)) / 2)]
        assert scored.weights[order - 1][bucket] == pytest.approx(
            best_weight, abs=0.002
        )


def test_model_outperforms_baseline_on_sample_corpus(spark, sample_dir):
    docs = {row["doc_id"]: row["text"] for row in stored_rows(sample_dir, "documents")}
    held_out = {i for i in docs if zlib.crc32(str(i).encode()) % 5 == 1}
    model = ReferenceModel([text for i, text in docs.items() if i not in held_out])
    result = queries.interpolated_lm_scores(spark, sample_dir)
    expected = [
        {"doc_id": i, "held_out": i in held_out} | model.base(t)
        for i, t in docs.items()
    ]
    assert_same_rows(result.drop("score"), expected, atol=1e-6)
    score, base_score = (
        result.filter("held_out").agg(F.sum("score"), F.sum("base_score")).first()
    )
    assert base_score < score < 0


@pytest.mark.parametrize(
    "rows", [[(1, "a b"), (2, None)], []], ids=["held out", "empty"]
)
def test_scores_are_zero_without_training_rows(spark, rows):
    result = score_documents(
        documents(spark, rows), held_out=lit(True), deleted=lit(False)
    )
    scores = result.scores.select(
        "n_known", "train_tokens", "base_score", "score"
    ).collect()
    assert scores == [(0, 0, 0.0, 0.0)] * len(rows)
