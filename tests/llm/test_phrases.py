"""Collocations against a plain restatement of the counts, cuts and drops."""

from __future__ import annotations

import random
import re
import tracemalloc
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from opsledger.llm import phrases


def _plain_collocations(docs, min_count, top):
    counts, totals = Counter(), Counter()
    for text, lang in docs:
        lang = "und" if lang is None else lang
        lowered = "".join(c.lower() if "A" <= c <= "Z" else c for c in text or "")
        for piece in re.split("[.,;:!?\n-\r]", lowered):
            words = re.findall("[^ \t]+", piece)
            totals[lang] += len(words)
            counts.update((lang, *words[i : i + n]) for n in range(1, 5) for i in range(len(words) - n + 1))
    frequent = {p: a for p, a in counts.items() if len(p) > 2 and a >= min_count}
    rows = []
    for (lang, *words), a in frequent.items():
        cuts = []
        for k in range(1, len(words)):
            left, right = counts[lang, *words[:k]], counts[lang, *words[k:]]
            cuts.append((2_000_000 * a // (left + right), k, left, right))
        inside = any(
            other[0] == lang and len(other) > len(words) + 1 and 100 * b >= 80 * a and any(list(other[i : i + len(words)]) == words for i in range(1, len(other)))
            for other, b in frequent.items()
        )
        if not inside:
            score, _, left, right = min(cuts)
            rows.append((lang, -score, -a, " ".join(words).encode(), left, right))
    result = []
    for lang in totals:
        for rank, (_, score, a, phrase, left, right) in enumerate(sorted(r for r in rows if r[0] == lang)[:top], 1):
            result.append((lang, rank, phrase.decode(), -a, left, right, totals[lang], -score))
    return sorted(result)


@pytest.fixture(scope="module")
def texts():
    rng = random.Random(5)
    words = ["a", "B", "ä", "the", "of", "x-y", "\x00", "日本", "Ä", "end"]
    made = ["".join(rng.choice(words) + rng.choice([" ", " ", " ", "  ", "\t", ", ", "\n", ".", " \x0b"]) for _ in range(rng.randrange(60))) for _ in range(60)]
    made += ["new york times square", "New York times Square, new york"] * 6 + ["", None, " ", "\n.,", "one"] + ["hot line again " * 40] * 5
    return [(t, rng.choice(["en", "en", "und", None, ""])) for t in made]


@pytest.mark.parametrize("filter_bits", [64, 1 << 16])
def test_equals_plain_counts(spark, texts, filter_bits, monkeypatch):
    # A filter of 64 bits lets nearly every pair pass; that may not change the result.
    monkeypatch.setattr(phrases, "FILTER_BITS", filter_bits)
    monkeypatch.setattr(phrases.count_phrases, "__defaults__", (filter_bits,))
    docs = spark.createDataFrame([(t, lang, 1, "x") for t, lang in texts], "text string, lang string, n int, phrase string")
    found = phrases.collocations(docs, min_count=4, top=25)
    assert found.columns == ["lang", "rank", "phrase", "a", "l", "r", "n", "score"]
    assert sorted(map(tuple, found.collect())) == _plain_collocations(texts, 4, 25)


def test_blocks_add_up(spark, texts, monkeypatch):
    docs = spark.createDataFrame(texts, "text string, lang string")
    one = phrases.count_phrases(docs, 3)
    monkeypatch.setattr(phrases, "BLOCK_WORDS", 50)
    assert sorted(one.collect()) == sorted(phrases.count_phrases(docs, 3).collect())


def test_counting_a_block_takes_little_memory():
    rng = np.random.default_rng(1)
    block = phrases.WordBlock()
    for _ in range(100):
        block.add(" ".join(map(str, rng.integers(0, 5000, 10_000))), "en")
    block.close()
    every_pair = np.full(1 << 10, 255, np.uint8)
    found = Counter()
    tracemalloc.start()
    for batches in phrases._count_words_and_pairs(block), phrases._count_longer(block, every_pair):
        for batch in batches:
            assert batch.nbytes < 5_000_000
            found[batch.column("phrase")[0].as_py().count(" ")] += sum(batch.column("n").to_pylist())
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    # The row for all words has no space either.
    assert found == {0: 2_000_000, 1: 999_900, 2: 999_800, 3: 999_700}
    assert peak < 30 * block.size


def test_score_is_exact_beyond_64_bits(spark):
    a = 9_000_000_000_000_000
    score = spark.range(1).select(F.expr(f"2000000 * cast({a}L as decimal(30, 0)) div ({a}L + {a}L + 1)")).first()[0]
    assert score == 2_000_000 * a // (2 * a + 1)


def test_empty_table(spark):
    assert phrases.collocations(spark.createDataFrame([], "text string, lang string")).count() == 0
