"""Page texts, nearest vectors, and the two trained classifiers. All texts are made up."""

from __future__ import annotations

import random

import numpy as np
import pytest

import corpus_pipeline
from opsledger.llm import language_id, main_text, neighbours, toxicity


def _page(i, body):
    share = "<div><p>Sign up today and never miss a story</p></div>"
    return (
        f"<html><head><title>Story {i}</title><script>if (a < b) x('</p>')</script></head><body class=has-sidebar><nav><li>Home {i}<li>News</nav>"
        f"<div id='cookie-notice'>Accept {i}</div><article><h1>Story {i}</h1>{body}{share}<div class=comments><p>Reply {i}</div></article>"
        f"<aside>More {i}</aside><footer>&copy; {i}</footer>"
    )


def test_template_and_side_matter_are_left_out(spark):
    rows = [(i, f"https://News.example.org/{i}", _page(i, f"<p>First &amp; {i}\n  line<br>goes on<p><b>Second {i}</b> part"), "x") for i in range(12)]
    rows += [(50, None, None, "x"), (51, "no url", "", "x"), (52, "http://one.example", "plain <b>text", "x"), (52, "http://one.example", "plain <b>text", "x")]
    rows += [(53, "http://deep.example", "<div>" * 3000 + "deep", "x")]
    found = main_text.extract_main_text(spark.createDataFrame(rows, "page_id long, url string, html string, text string")).collect()
    texts = {r.page_id: r.text for r in found}
    assert len(found) == len(rows)
    assert all(texts[i] == f"Story {i}\nFirst & {i} line goes on\nSecond {i} part" for i in range(12))
    assert (texts[50], texts[51], texts[52], texts[53]) == ("", "", "plain text", "deep")


def test_repeated_article_does_not_become_template(spark):
    rows = [(i, f"http://copy.example/{i}", _page(1, "<p>Printed many times")) for i in range(30)]
    found = main_text.extract_main_text(spark.createDataFrame(rows, "page_id long, url string, html string")).collect()
    assert all("Printed many times" in r.text for r in found)


def test_pages_that_share_their_title_have_a_template(spark):
    rows = [(i, f"http://one.example/{i}", f"<title>The site</title><div>Sign up today</div><div>Text {i}</div>") for i in range(12)]
    found = main_text.extract_main_text(spark.createDataFrame(rows, "page_id long, url string, html string")).collect()
    assert {r.page_id: r.text for r in found} == {i: f"Text {i}" for i in range(12)}


@pytest.mark.parametrize("around", ["<div class='layout with-sidebar'>{}</div>", "<form id=page>{}</form>", "<form><div class=no-sidebar><div class='elementor-widget'>{}</div></div></form>"])
def test_marks_around_the_page_do_not_hide_its_article(around):
    side = "<div class=related><article>Another story</article></div><div class=sidebar>Side</div>"
    article = "<article><p>The story itself is told here</p><div class=share>Share</div><form>Write to us</form><p>and ends</article>"
    html = f"<body><nav><article>Menu</article></nav>{around.format(article + side)}"
    assert main_text.content(html, None, None) == "The story itself is told here\nand ends"


STORY = "The story itself is told here in a good many words, and it goes on for a while."
TEASER = "<article class=teaser><h3><a href=/2>Another story</a></h3><p>Told elsewhere</p></article>"
COMMENTS = "<div class=comments>" + "<p>A reader writes something long about the story.</p>" * 8 + "</div>"


@pytest.mark.parametrize(
    "html",
    [
        f"<article class='post category-social-media'><p>{STORY}</p></article>{COMMENTS}",
        f"<main class=widget><p>{STORY}</p></main><div class=sidebar>Side</div>",
        f"<div class=text><p>{STORY}</p></div>{TEASER * 3}",
        f"<form action=/><ul><li><a href=/>Home</a></ul><div><p>{STORY}</p></div></form>",
        f"<div class='layout with-sidebar'><p>{STORY}</p><div class=sidebar>Side</div></div>{COMMENTS}",
        f"<form><div class=no-sidebar><p>{STORY}</p><div class=share>Share</div></div></form>",
        f"<article><section id=related-work><p>{STORY}</p></section><section id=related-posts>More</section></article>",
        f"<div><p><a href=/source>{STORY}</a></p></div><div><a href=/>Home</a></div>",
        f"<article><p>{STORY}</p><article class=comment>{COMMENTS}</article></article>",
    ],
)
def test_layouts(html):
    assert main_text.content(f"<body><nav>Menu</nav>{html}<footer>Imprint</footer>", None, None) == STORY


def test_neighbours_against_brute_force(spark):
    rng = np.random.default_rng(1)
    points = rng.normal(size=(1500, 16)).astype("f4")
    points[200:500] = points[7]
    rows = [(i, p.tolist()) for i, p in enumerate(points)]
    odd = [(9000, None), (9001, [0.0] * 16), (9002, [float("nan")] * 16), (9003, [1.0, None]), (9004, [1.0])]
    vectors = spark.createDataFrame(rows + odd, "vec_id long, embedding array<float>")
    found = neighbours.nearest_neighbours(vectors, vectors.where("vec_id % 50 = 0 or vec_id = 7"), k=10, shard_size=400).collect()
    hits, asked = 0, {r.query_id for r in found}
    assert asked == {*range(0, 1500, 50), 7} and all(r.query_id != r.vec_id for r in found)
    for q in asked:
        far = np.sqrt(np.square(points.astype("f8") - points[q].astype("f8")).sum(axis=1))
        far[q] = np.inf
        best = np.lexsort((np.arange(len(far)), far))[:10].tolist()
        mine = [r.vec_id for r in sorted((r for r in found if r.query_id == q), key=lambda r: r.rank)]
        assert len(mine) == 10 and all(r.score == pytest.approx(far[r.vec_id]) for r in found if r.query_id == q)
        hits += len(set(best) & set(mine))
        if q == 7:
            assert mine == list(range(200, 210))
    assert hits >= 9 * len(asked)


@pytest.mark.parametrize("clusters", [0, 40])
def test_recall_on_a_full_shard(clusters):
    rng = np.random.default_rng(3)
    points = rng.normal(size=(8192, 64)).astype("f4")
    if clusters:
        points = (points * 0.05 + rng.normal(size=(clusters, 64))[rng.integers(0, clusters, 8192)]).astype("f4")
    graph, entries = neighbours.build_graph(points)
    assert neighbours.reachable(graph, entries).all()
    queries = points[::40]
    found, _ = neighbours.beam_search(points, graph, entries, queries, neighbours.SEARCH_BEAM)
    exact = np.argsort(np.square(points).sum(axis=1) - 2 * queries @ points.T, axis=1)[:, :11]
    assert np.mean([len(set(a[:11]) & set(b)) / 11 for a, b in zip(found.tolist(), exact.tolist(), strict=True)]) >= 0.93


def test_few_vectors_list_all_others(spark):
    vectors = spark.createDataFrame([(i, [float(i), 1.0]) for i in range(3)], "vec_id long, embedding array<float>")
    found = neighbours.nearest_neighbours(vectors, vectors.where("vec_id = 0"), k=10).collect()
    assert sorted((r.rank, r.vec_id) for r in found) == [(1, 1), (2, 2)]


def _texts(letters, n, seed):
    rng = random.Random(seed)
    return [" ".join("".join(rng.choices(letters, k=5)) for _ in range(30)) for _ in range(n)]


def test_language_on_held_out_texts(spark):
    spoken = {"aa": "aeiourst", "bb": "zxkwqjvy"}
    rows = [(i, t, lang) for lang, letters in spoken.items() for i, t in enumerate(_texts(letters, 40, lang))]
    model = language_id.train(spark.createDataFrame([*rows, (9, None, "aa"), (9, "text", None)], "doc_id long, text string, lang string"))
    asked = [(i, t, lang) for lang, letters in spoken.items() for i, t in enumerate(_texts(letters, 20, lang + "x"))]
    asked += [(99, None, "und"), (99, "", "und"), (99, "12 34 !?", "und"), (99, "zxkw" * 200_000, "bb")]
    found = language_id.predict(spark.createDataFrame(asked, "doc_id long, text string, lang string"), model, keep=["doc_id", "lang"]).collect()
    assert len(found) == len(asked) and all(r.lang_pred == r.lang and 0 <= r.score <= 1 for r in found)


def test_found_language_replaces_a_wrong_one(spark):
    rows = [(t, lang, lang) for lang, letters in (("aa", "aeiourst"), ("bb", "zxkwqjvy")) for t in _texts(letters, 20, lang)]
    rows += [(_texts("zxkwqjvy", 1, "wrong")[0], "aa", "bb"), (_texts("aeiourst", 1, "none")[0], None, "aa"), ("12 34", "aa", "dropped")]
    found = corpus_pipeline.identify_language(spark, spark.createDataFrame(rows, "text string, lang string, real string"), "").collect()
    assert len(found) == 42 and all(r.lang == r.real for r in found)


def test_toxicity_on_held_out_texts(spark):
    texts = [(i, t + (" blorfing" if i % 3 == 0 else " pleasant")) for i, t in enumerate(_texts("aeiourst", 600, 3))]
    docs = spark.createDataFrame([*texts, (900, None), (901, "")], "doc_id long, text string")
    labels = spark.createDataFrame([(i, int(i % 3 == 0)) for i in range(400)] + [(5, None), (None, 1)], "doc_id long, label int")
    model = toxicity.train(toxicity.labelled_sample(docs, labels, max_per_class=120))
    scores = {r.doc_id: r.score for r in toxicity.score(docs, model).collect()}
    assert len(scores) == 602 and all(0 <= s <= 1 for s in scores.values())
    assert all((scores[i] > 0.5) == (i % 3 == 0) for i in range(400, 600))
