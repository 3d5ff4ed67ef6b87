"""Each stage of corpus preparation on odd rows, repeated rows and an empty table."""

from __future__ import annotations

import random

import pytest

import corpus_pipeline as pipeline

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"


def _text(seed, words=60):
    rng = random.Random(seed)
    return " ".join("".join(rng.choices("abcdefgh", k=5)) for _ in range(words))


@pytest.fixture(scope="module")
def docs(spark):
    rows = [(i, _text(i), "en", "web" if i % 2 else None, 0) for i in range(10)]
    rows += [rows[1]] * 3  # Repeated rows.
    rows += [(3, _text("other"), "en", "web", 0)]  # A different text under a used id.
    rows += [(None, _text(4), "en", "web", 0), (None, _text("nameless"), None, None, None)]
    rows += [(20, None, "en", "web", None), (21, "", "en", "web", 0), (22, "12 ½ ²", "en", "web", 6)]
    return spark.createDataFrame(rows, SCHEMA)


def _rows(df):
    return sorted(map(tuple, df.select("doc_id", "text").collect()), key=str)


def test_language_stage_drops_texts_without_letters(spark, docs):
    kept = pipeline.identify_language(spark, docs, "")
    assert kept.columns == docs.columns and kept.count() == docs.count() - 3
    assert {r.lang for r in kept.collect()} == {"en"}


def test_one_row_of_each_group_stays(spark, docs):
    kept = pipeline.drop_near_duplicates(spark, docs, "")
    assert kept.columns == docs.columns
    expected = [(i, _text(i)) for i in range(10)] + [(3, _text("other")), (None, _text("nameless"))]
    found = _rows(kept)
    assert [r for r in found if r[0] is None or r[0] < 20] == sorted(expected, key=str)
    # Null and empty texts have no words and are one group; "12 ½ ²" has three.
    assert [r[0] for r in found if r[0] is not None and r[0] >= 20] == [20, 22]


def test_personal_data_stage_keeps_every_row(spark, docs):
    kept = pipeline.remove_personal_data(spark, docs, "")
    assert kept.columns == docs.columns
    assert _rows(kept) == _rows(docs)


def test_mix_takes_documents_of_all_sources(spark, docs):
    mixed = pipeline.mix_sources(spark, docs, "")
    assert mixed.columns == docs.columns and {r.source for r in mixed.collect()} == {None, "web"}
    assert all(text for _, text in _rows(mixed))


def test_packed_pieces_cover_every_row(spark, docs):
    pieces = pipeline.pack_sequences(spark, docs, "").collect()
    assert sum(p.start == 0 for p in pieces) == docs.count()
    assert sum(p.length for p in pieces) == sum(p.doc_tokens for p in pieces if p.start == 0)


@pytest.mark.parametrize("name, stage", pipeline.STAGES)
def test_empty_table(spark, name, stage):
    assert stage(spark, spark.createDataFrame([], SCHEMA), "").count() == 0


def test_all_stages(spark, docs, scratch):
    docs.write.parquet(str(scratch / "corpus" / "documents.parquet"))
    assert pipeline.run(spark, str(scratch / "corpus")).count() > 0
