"""Allow or block web addresses by listed rules, and by rules mined from what these judge.

The listed rules label the addresses they fit. Frequent-pattern mining finds combinations of
address parts that nearly always come with one label. Such mined rules then judge the other
addresses: an index from parts to rules names the rules to look at.
"""

from __future__ import annotations

import string
from collections.abc import Sequence
from typing import NamedTuple

from pyspark.ml.fpm import FPGrowth
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from opsledger.llm.common import checkpointed, sized

RULE_SCHEMA = "items array<string>, label string, confidence double, support double"


class UrlRule(NamedTuple):
    """``verdict`` for a host, its subdomains, and the paths that start with ``path``."""

    verdict: str
    host: str
    path: str


def host_and_path(url: Column) -> tuple[Column, Column]:
    """Host in lower case and path of an address; both empty without ``://``."""
    scheme = F.instr(url, "://")
    rest = F.when(scheme > 0, F.substring(url, scheme + 3, F.length(url))).otherwise("")
    host = F.regexp_extract(rest, "^[^/?#]*", 0)
    path = F.regexp_extract(F.substring(rest, F.length(host) + 1, F.length(rest)), "^[^?#]*", 0)
    return F.translate(host, string.ascii_uppercase, string.ascii_lowercase), path


def longest_rule(host: Column, path: Column, rules: Sequence[UrlRule]) -> Column:
    """(rule, verdict) of the longest rule that fits, else null. Of equal ones the first in
    alphabetical order counts."""
    ordered = sorted(rules, key=lambda r: (-len(r.host + r.path), r))
    return F.coalesce(
        F.lit(None).cast("struct<rule:string,verdict:string>"),
        *[
            F.when(
                ((host == r.host) | host.endswith(f".{r.host}")) & path.startswith(r.path),
                F.struct(F.lit(r.host + r.path).alias("rule"), F.lit(r.verdict).alias("verdict")),
            )
            for r in ordered
        ],
    )


def url_parts(host: Column, path: Column) -> Column:
    """Distinct words of the host and of the path, marked with where they stand."""

    def words(text: Column, place: str) -> Column:
        found = F.filter(F.split(F.lower(text), r"[^\p{L}\p{N}]+"), lambda w: w != "")
        return F.transform(found, lambda w: F.concat(F.lit(place), w))

    return F.array_distinct(F.concat(words(host, "host:"), words(path, "path:")))


def _without_twins(labelled: DataFrame) -> DataFrame:
    """Of parts that occur in exactly the same addresses keep one. They say the same, and the
    number of combinations doubles with each of them."""
    parts = labelled.select(F.explode("parts").alias("part"), F.xxhash64("url").cast("decimal(20,0)").alias("place"))
    seen = parts.groupBy("part").agg(F.count("*").alias("n"), F.sum("place").alias("places"))
    twins = seen.groupBy("n", "places").agg(F.min("part").alias("part"))
    kept = twins.select("part", F.col("part").alias("kept"))
    rows = labelled.select("url", "label", F.explode_outer("parts").alias("part")).join(kept, "part", "left")
    return rows.groupBy("url", "label").agg(F.collect_set("kept").alias("parts"))


def mine_rules(labelled: DataFrame, min_support: float, min_count: int, min_confidence: float) -> DataFrame:
    """Combinations of parts that come with one label, from (url, parts, label) rows.

    Returns (items, label, confidence, support). A combination has to occur with its label in
    a share ``min_support`` of the addresses and at least ``min_count`` times, and have that
    label in a share ``min_confidence`` of its occurrences. It is left out if dropping one of
    its parts gives a rule that is as sure. Repeated addresses count once, nulls not at all.
    """
    spark = labelled.sparkSession
    known = checkpointed(_without_twins(labelled.where("label is not null and url is not null").dropDuplicates(["url"])))
    total = known.count()
    if total < min_count:
        return spark.createDataFrame([], RULE_SCHEMA)
    baskets = known.select(F.concat("parts", F.array(F.concat(F.lit("label:"), "label"))).alias("items"))
    growth = FPGrowth(itemsCol="items", minSupport=max(min_support, min_count / total), minConfidence=min_confidence)
    found = growth.fit(baskets).associationRules.where(F.col("consequent")[0].startswith("label:"))
    rules = checkpointed(
        found.select(
            F.array_sort("antecedent").alias("items"),
            F.substring(F.col("consequent")[0], len("label:") + 1, 1 << 30).alias("label"),
            "confidence",
            "support",
        )
    )
    shorter = rules.select("label", F.col("items").alias("rest"), F.col("confidence").alias("shorter_confidence"))
    each_less_one = rules.select("*", F.explode("items").alias("item")).withColumn("rest", F.array_remove("items", F.col("item")))
    needless = each_less_one.join(shorter, ["label", "rest"]).where("shorter_confidence >= confidence")
    return rules.join(needless.select("items", "label"), ["items", "label"], "left_anti").select("items", "label", "confidence", "support")


def judge_urls(
    pages: DataFrame,
    rules: Sequence[UrlRule],
    min_support: float = 0.002,
    min_count: int = 20,
    min_confidence: float = 0.95,
    default: str = "allow",
) -> DataFrame:
    """Verdict for the address of every (page_id, url) row.

    Returns (page_id, host, path, rule, verdict). ``rule`` is the longest listed rule that
    fits, else null; then the surest mined rule decides, of equally sure ones the one with
    more support, then the first by its parts, and without any the verdict is ``default``.
    Null addresses and those without ``://`` have an empty host and path. Repeated rows each
    stay, other columns are ignored, an empty table gives no rows.
    """
    host, path = host_and_path(F.col("url"))
    parsed = pages.select("page_id", "url", host.alias("host"), path.alias("path"))
    listed = parsed.withColumn("listed", longest_rule(F.col("host"), F.col("path"), rules)).withColumn(
        "parts", url_parts(F.col("host"), F.col("path"))
    )
    mined = checkpointed(mine_rules(listed.select("url", "parts", F.col("listed.verdict").alias("label")), min_support, min_count, min_confidence))
    # Each part of a mined rule stands in a share min_support of the labelled addresses, so
    # their number is bounded by the parts of an address over that share.
    telling = sorted(r.item for r in mined.select(F.explode("items").alias("item")).distinct().collect())
    telling_parts = F.array_sort(F.array_intersect("parts", F.array(*map(F.lit, telling)).cast("array<string>")))
    unlisted = listed.withColumn("telling", F.when(F.col("listed").isNull(), telling_parts))

    # Addresses with the same telling parts are judged once. A rule is found by its first part.
    index = sized(mined.withColumn("part", F.col("items")[0]))
    sets = unlisted.where("size(telling) > 0").select("telling").distinct()
    matches = sets.select("telling", F.explode("telling").alias("part")).join(index, "part").where(F.size(F.array_except("items", "telling")) == 0)
    surest = F.min(F.struct(-F.col("confidence"), -F.col("support"), F.col("items"), F.col("label").alias("label")))
    judged = sized(matches.groupBy("telling").agg(surest["label"].alias("mined")))
    verdict = F.coalesce("listed.verdict", "mined", F.lit(default))
    return unlisted.join(judged, "telling", "left").select("page_id", "host", "path", F.col("listed.rule").alias("rule"), verdict.alias("verdict"))
