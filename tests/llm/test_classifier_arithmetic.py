"""The classifiers' probabilities equal a plain calculation over n-grams. All texts are made up for
the test."""

from __future__ import annotations

import math
import random
from collections import Counter

import numpy as np
import pytest

from opsledger.llm import language_id, toxicity
from opsledger.llm.ngrams import hashed_ngrams


def _ngrams(text, orders=(1, 2, 3)):
    """All n-grams, those that run into the end of the text included."""
    return Counter((n, text.lower()[i : i + n]) for n in orders for i in range(len(text)))


def test_language_scores_are_naive_bayes(spark):
    rows = [(1, "Der Hund", "de"), (2, "das Haus", "de"), (3, "the dog", "en"), (4, "this house", "en"), (5, "the end", "en")]
    model = language_id.train(spark.createDataFrame(rows, "doc_id long, text string, lang string"))
    counts = {lang: sum((_ngrams(text) for _, text, of in rows if of == lang), Counter()) for lang in ("de", "en")}
    asked = ["the", "Hand", "do us", "x"]
    found = language_id.predict(spark.createDataFrame(list(enumerate(asked)), "doc_id long, text string"), model)
    for r in found.collect():
        logs = {
            lang: sum(times * math.log((seen[gram] + 0.5) / (seen.total() + 0.5 * 2**16)) for gram, times in _ngrams(asked[r.doc_id]).items())
            for lang, seen in counts.items()
        }
        best = max(logs, key=logs.get)
        assert r.lang_pred == best
        assert r.score == pytest.approx(1 / sum(math.exp(v - logs[best]) for v in logs.values()), rel=1e-4)


def _buckets(text):
    return [b for _, _, lines in hashed_ngrams([text], toxicity.ORDERS, toxicity.BITS) for b in lines.ravel() if b < 1 << toxicity.BITS]


def test_toxicity_is_a_regression_on_scaled_ngrams(spark):
    rng = random.Random(6)
    rows = []
    for i in range(60):
        words = rng.choices(["calm", "river", "stone", "light"], k=6) + (["grumblefoot"] if i % 3 == 0 or i % 20 == 1 else [])
        rng.shuffle(words)
        rows.append((i, " ".join(words), int(i % 3 == 0), 1.0 + (i % 3 > 0)))
    model = toxicity.train(spark.createDataFrame(rows, "doc_id long, text string, label int, weight double"), regularisation=0.01, iterations=500)

    toxic, other = (sum((Counter(_buckets(text)) for _, text, of, _ in rows if of == label), Counter()) for label in (1, 0))
    cells = 1 << toxicity.BITS
    ratios = {b: math.log((toxic[b] + 1) / (toxic.total() + cells) / ((other[b] + 1) / (other.total() + cells))) for b in toxic | other if toxic[b] + other[b] >= 5}
    ratios = {b: r for b, r in ratios.items() if abs(r) >= 1}
    assert ratios and set(np.flatnonzero(model.weights)) <= set(ratios)

    features = np.array([[r * (b in present) for b, r in ratios.items()] for present in (set(_buckets(text)) for _, text, _, _ in rows)])
    coefficients = np.array([model.weights[b] / r for b, r in ratios.items()])
    expected = 1 / (1 + np.exp(-(features @ coefficients + model.intercept)))
    scores = {r.doc_id: r.score for r in toxicity.score(spark.createDataFrame(rows, "doc_id long, text string, label int, weight double"), model).collect()}
    assert [scores[i] for i in range(len(rows))] == pytest.approx(expected, rel=1e-6)
    # At the best fit the slope of the penalised, weighted error is zero.
    weight = np.array([w for *_, w in rows])
    error = weight * (expected - np.array([label for _, _, label, _ in rows])) / weight.sum()
    assert features.T @ error + 0.01 * coefficients == pytest.approx(np.zeros(len(ratios)), abs=1e-3)
    assert error.sum() == pytest.approx(0, abs=1e-3)
