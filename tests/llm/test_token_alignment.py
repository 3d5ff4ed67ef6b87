"""Token alignment against whole-text encodings, set intersection and plain sums."""

from __future__ import annotations

import hashlib
import random
import tracemalloc
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from opsledger.llm import token_alignment
from opsledger.llm.tokens import default_tokenizer

TEXTS = [
    "Plain words, some twice: words, some.",
    "line one\nLine two\n\nline  four \n five",
    "ünïcödé 日本語のテキスト and emoji 👩‍👩‍👧 end",
    "the mark ▁ is not a space",
    "<|endoftext|> and <s> are plain </s> text",
    " leading and trailing ",
    "\n",
    " ",
    "",
    None,
    "tab\there\x00null \x85 next\u2003em",
    "a" * 3000 + " " + "é" * 500,
    "word " * 2000 + "end",
    "Plain words, some twice: words, some.",
    "don't won't 'll it's \"quoted\" (x) [y] {z} 1234567 3.14",
]


def _plain_alignment(aligner, text):
    """(n_a, n_b, groups, links) from whole encodings, with cuts as a set."""
    if not text:
        return 0, 0, "", []
    a = aligner.a.encode(f" {text}", add_special_tokens=False).ids
    b = aligner.b.encode(text)
    sides = []
    for ids, spell in ((a, aligner.a_bytes.to_pylist()), (b, aligner.b_bytes.to_pylist())):
        end, tokens = 0, []
        for i in ids:
            tokens.append((i, end, end + len(spell[i])))
            end += len(spell[i])
        if b"".join(spell[i] for i in ids) != f" {text}".encode():
            return 0, 0, "", []
        sides.append(tokens)
    cuts = sorted({t[2] for t in sides[0]} & {t[2] for t in sides[1]})
    groups = []
    for start, end in zip([0, *cuts], cuts, strict=False):
        groups.append("|".join(",".join(str(t[0]) for t in side if start < t[2] <= end) for side in sides))
    starts = {}
    for t in sides[1]:
        for byte in range(t[1], t[2]):
            starts[byte] = t
    links = [(x[0], y[0]) for x in sides[0] for y in dict.fromkeys(starts[byte] for byte in range(x[1], x[2]))]
    return len(a), len(b), ";".join(groups), links


def _plain_rows(texts):
    aligner = token_alignment.Aligner(default_tokenizer(), token_alignment.default_pieces())
    found = [_plain_alignment(aligner, t) for t in texts]
    count = Counter(link for *_, links in found for link in links)
    highest = Counter()
    for (_, b), n in count.items():
        highest[b] = max(highest[b], n)
    return [
        (
            i, n_a, n_b, len(groups.split(";")) if groups else 0, len(links),
            sum(count[link] == highest[link[1]] for link in links), sum(count[link] for link in links),
            hashlib.sha256(groups.encode()).hexdigest() if groups else "",
        )
        for i, (n_a, n_b, groups, links) in enumerate(found)
    ]


@pytest.mark.parametrize("max_pairs_sent", [0, 1_000_000])
def test_equals_whole_encodings(spark, max_pairs_sent):
    rng = random.Random(3)
    letters = "aeiou  nrst.,'\nÄß日"
    texts = TEXTS + ["".join(rng.choice(letters) for _ in range(rng.randrange(200))) for _ in range(80)]
    docs = spark.createDataFrame([(i, t, 5, "x") for i, t in enumerate(texts)], "doc_id long, text string, n_a int, row string")
    aligned = token_alignment.align_documents(docs, default_tokenizer(), token_alignment.default_pieces())
    scored = token_alignment.score_links(aligned, max_pairs_sent)
    columns = ["doc_id", "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", "groups_sha256"]
    assert sorted(map(tuple, scored.select(columns).collect())) == _plain_rows(texts)


def test_shared_cuts():
    rng = np.random.default_rng(2)
    for size in (1, 2, 5, 60, 400):
        for share in (0.02, 0.3, 0.9):
            a, b = [np.append(np.flatnonzero(rng.random(size) < share), size) for _ in range(2)]
            of_a, of_b = token_alignment.shared_cuts(a, b)
            assert a[of_a - 1].tolist() == b[of_b - 1].tolist() == np.intersect1d(a, b).tolist()


def test_counting_links_takes_less_memory_than_they_do():
    links = np.random.default_rng(1).integers(0, 1000, (1000, 15_000)).astype("<u4")
    batch = pa.RecordBatch.from_arrays([pa.array(range(1000)), pa.array([x.tobytes() for x in links], pa.binary())], names=["row", "links"])
    tracemalloc.start()
    total = np.zeros(1000, np.int64)
    for counts in token_alignment.count_links([batch], per_row=False):
        np.add.at(total, counts.column("pair").to_numpy(), counts.column("n").to_numpy())
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert (total == np.bincount(links.ravel())).all()
    assert peak < links.nbytes


def test_empty_table_and_null_ids(spark):
    schema = "doc_id long, text string"
    paths = default_tokenizer(), token_alignment.default_pieces()
    assert token_alignment.align_corpus(spark.createDataFrame([], schema), *paths).count() == 0
    rows = token_alignment.align_corpus(spark.createDataFrame([(None, "same"), (None, "same"), (1, None)], schema), *paths).collect()
    assert sorted((r.doc_id is None, r.n_a, r.count_sum) for r in rows) == [(False, 0, 0), (True, 1, 2), (True, 1, 2)]
