"""Other columns pass through, whatever they are called, and change no result."""

from __future__ import annotations

from itertools import product

import pytest
from pyspark.sql import functions as F

from opsledger.llm import language_id, mixing, pii, simhash, toxicity

# Names that the operators use for columns of their own.
NAMES = (
    "spans", "generalise", "remove", "disclosed_id", "term", "row", "plan", "copy", "own_size", "planned_id", "taken",
    "size", "weight", "shard", "lang_pred", "score", "node", "fingerprint", "component_id", "label",
)


@pytest.fixture(scope="module")
def plain(spark):
    # Made up for the test: "Quorvex" always stands near one invented address.
    words = ["".join(p) for p in product("abcd", repeat=4)]
    near = [f"{' '.join(words[i * 8 : i * 8 + 4])} Quorvex box@mail.example {' '.join(words[i * 8 + 4 : i * 8 + 8])}" for i in range(8)]
    texts = near + [f"quite another text number {i} with words of its own" for i in range(60)] + [None, ""]
    return spark.createDataFrame([(i, t, "ab"[i % 2]) for i, t in enumerate(texts)], "doc_id long, text string, source string")


@pytest.fixture(scope="module")
def crowded(plain):
    return plain.select("*", *[F.lit(7).alias(name) for name in NAMES])


def rows_of(df):
    return sorted(map(tuple, df.collect()), key=str)


def test_personal_data(plain, crowded):
    found = pii.find_personal_data(crowded)
    assert sorted(found.columns) == sorted(crowded.columns)
    expected = rows_of(pii.find_personal_data(plain).select("doc_id", "text", "spans"))
    assert rows_of(found.select("doc_id", "text", "spans")) == expected
    assert any(span.rank > 3 for _, _, spans in expected for span in spans or [])


def test_mixed_documents(plain, crowded):
    weights = mixing.rotating_weights(plain)
    out = mixing.mixed_documents(crowded, mixing.plan_mix(crowded, weights))
    assert out.columns == crowded.columns and out.where("plan <> 7 or size <> 7").isEmpty()
    assert rows_of(out.select(*plain.columns)) == rows_of(mixing.mixed_documents(plain, mixing.plan_mix(plain, weights)))


def test_languages(plain, crowded):
    model = language_id.train(plain, label="source")
    found = language_id.predict(crowded, model, keep=crowded.columns)
    assert sorted(found.columns) == sorted(crowded.columns)
    assert rows_of(found.select("doc_id", "lang_pred", "score")) == rows_of(language_id.predict(plain, model))


def test_groups_and_scores(plain, crowded):
    assert rows_of(simhash.near_duplicates(crowded)) == rows_of(simhash.near_duplicates(plain))
    labels = plain.select("doc_id", (F.col("doc_id") % 2).alias("label"))
    results = [rows_of(toxicity.labelled_sample(docs, labels, 1000)) for docs in (plain, crowded)]
    assert results[0] == results[1] != []
