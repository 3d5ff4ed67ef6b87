"""Web address verdicts against plain parsing, rule search and support counts."""

from __future__ import annotations

from itertools import combinations
from urllib.parse import urlsplit

from pyspark.sql import functions as F

from opsledger.llm import url_rules
from opsledger.llm.url_rules import UrlRule

RULES = [UrlRule("allow", "org", "/"), UrlRule("block", "example.org", "/es/"), UrlRule("block", "example.org", "/en/1"), UrlRule("block", "com", "/de/")]


def _verdicts(spark, urls, **options):
    pages = spark.createDataFrame([(i, u, "<p>", "x") for i, u in enumerate(urls)], "page_id long, url string, html string, host string")
    return [tuple(r)[1:] for r in sorted(url_rules.judge_urls(pages, RULES, **options).collect())]


def test_listed_rules(spark):
    assert _verdicts(
        spark,
        [
            "http://a.Example.ORG/es/5?x=/en/1",
            "https://example.org/en/12#top",
            "https://notexample.org/es/",
            "https://org/",
            "https://example.org",
            "//example.org/es/",
            None,
            "",
            "ftp://x.com/de/a://b",
            "https://x.com?/de/",
            "https://x.community/de/",
        ],
    ) == [
        ("a.example.org", "/es/5", "example.org/es/", "block"),
        ("example.org", "/en/12", "example.org/en/1", "block"),
        ("notexample.org", "/es/", "org/", "allow"),
        ("org", "/", "org/", "allow"),
        ("example.org", "", None, "allow"),
        ("", "", None, "allow"),
        ("", "", None, "allow"),
        ("", "", None, "allow"),
        ("x.com", "/de/a://b", "com/de/", "block"),
        ("x.com", "", None, "allow"),
        ("x.community", "/de/", None, "allow"),
    ]


def test_host_and_path_like_a_url_library(spark):
    urls = [f"{s}://{h}{p}{q}" for s in ("http", "HTTPS") for h in ("a.b", "X.Org:80", "u@h.c") for p in ("", "/", "/A/b;c") for q in ("", "?q=/x", "#f?g", "?a#b")]
    expected = [(urlsplit(u).netloc.lower(), urlsplit(u).path) for u in urls]
    assert [(host, path) for host, path, *_ in _verdicts(spark, urls)] == expected


def test_mined_rules_judge_other_hosts(spark):
    listed = [f"https://s{i}.example.org/{lang}/casino/{i}" for i in range(30) for lang in ("es", "fr")]
    other = ["https://new.net/es/1", "https://new.net/fr/1", "https://new.net/it/1", "https://new.net/ES/casino/77"]
    found = _verdicts(spark, listed + other + other[:1], min_count=10)
    assert [verdict for *_, verdict in found[-5:]] == ["block", "allow", "allow", "block", "block"]


def test_rules_equal_plain_support_counts(spark):
    rows = [(f"u{i}", [p for p, step in (("a", 2), ("b", 3), ("c", 5), ("d", 7)) if i % step == 0], "block" if i % 6 == 0 or i % 35 == 0 else "allow") for i in range(1, 400)]
    known = spark.createDataFrame(rows + rows[:50] + [(None, ["a"], "allow"), ("u", ["a"], None)], "url string, parts array<string>, label string")
    plain = {}
    for size in (1, 2, 3, 4):
        for items in combinations("abcd", size):
            labels = [label for _, parts, label in rows if set(items) <= set(parts)]
            for label in ("allow", "block"):
                n = labels.count(label)
                if n >= 10 and n >= 0.7 * len(labels):
                    plain[items, label] = (n / len(labels), n / len(rows))
    needed = {k: v for k, v in plain.items() if not any(plain.get((rest, k[1]), (0,))[0] >= v[0] for rest in combinations(k[0], len(k[0]) - 1))}
    found = url_rules.mine_rules(known, 0.0, 10, 0.7).collect()
    assert {(tuple(r["items"]), r.label): (round(r.confidence, 9), round(r.support, 9)) for r in found} == {k: (round(c, 9), round(s, 9)) for k, (c, s) in needed.items()}


def test_parts_that_always_stand_together_count_as_one(spark):
    long = "/".join(f"part{i}" for i in range(60))
    listed = [f"https://s.example.org/es/{long}"] * 3 + [f"https://s{i}.example.org/es/{long}" for i in range(20)]
    assert _verdicts(spark, [*listed, f"https://x.example.net/es/{long}"], min_count=10)[-1][-1] == "block"


def test_empty_table(spark):
    assert url_rules.judge_urls(spark.createDataFrame([], "page_id long, url string"), RULES).count() == 0
    assert spark.range(1).select(F.size(url_rules.url_parts(F.lit(""), F.lit("/")))).first()[0] == 0
