"""Mix sources of documents to target weights by Sainte-Laguë apportionment.

Each source gets a target number of words. Blocks of equal length are then apportioned, first
to the sources and then to the shards of each source, each block going to the highest
quotient target / (2 * blocks + 1). Every shard takes its whole number of blocks from a seeded
order of its documents.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from opsledger.llm.common import SPACE, WORD, checkpointed


def rotating_weights(docs: DataFrame, cycle: int = 3) -> DataFrame:
    """Weights 1, 2, ..., ``cycle``, repeating, for the sources in code point order, null last."""
    place = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last()))
    return docs.select("source").distinct().select("source", ((place - 1) % cycle + 1).cast("double").alias("weight"))


def source_targets(sizes: DataFrame, weights: DataFrame, max_repeats: int) -> DataFrame:
    """Share the words of all sources by weight: (source, source_size, target).

    No target exceeds ``max_repeats`` times its source's size; what a full source leaves is
    shared by the others, again by weight. Sources are taken in the order in which they fill
    up, so one pass finds all that do. A source without a weight gets nothing.
    """
    by_source = sizes.groupBy("source").agg(F.sum("size").alias("source_size"))
    named = weights.select(F.col("source").alias("weighted"), "weight")
    rows = by_source.join(named, by_source["source"].eqNullSafe(named["weighted"]), "left").drop("weighted")
    rows = rows.withColumn("weight", F.coalesce("weight", F.lit(0.0))).withColumn(
        "limit", F.when(F.col("weight") > 0, F.col("source_size") * max_repeats).otherwise(0).cast("double")
    )
    # One row per source from here on.
    filling = Window.orderBy((F.col("limit") / F.greatest("weight", F.lit(1e-300))).asc(), F.col("source").asc_nulls_last())
    everything = Window.partitionBy()
    before = F.coalesce(F.sum("limit").over(filling.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0.0))
    weight_left = F.sum("weight").over(filling.rowsBetween(0, Window.unboundedFollowing))
    total = F.sum("source_size").over(everything)
    full = F.col("limit") * weight_left <= F.col("weight") * (total - before)
    rows = rows.withColumn("full", full)
    rest = total - F.sum(F.when(F.col("full"), F.col("limit")).otherwise(0.0)).over(everything)
    open_weight = F.sum(F.when(F.col("full"), 0.0).otherwise(F.col("weight"))).over(everything)
    target = F.when(F.col("full"), F.col("limit")).otherwise(F.col("weight") * rest / F.greatest(open_weight, F.lit(1e-300)))
    return rows.select("source", "source_size", target.alias("target"))


def sainte_lague(parties: DataFrame, house: Column, votes: str, within: list[str], order: list[str]) -> DataFrame:
    """Add ``seats``: the ``house`` seats of each group of parties, by highest quotients.

    Most seats are certain: a party's share of a house smaller by half the number of parties,
    rounded, is below its seats, and that of a house larger by as much is above. Only the
    quotients in between, two per party on average, are ranked, whatever the number of seats.
    Parties are grouped by the columns ``within``; ties go to the party first in ``order``.
    """
    group = Window.partitionBy(*within)
    share = F.col(votes) / F.greatest(F.sum(votes).over(group), F.lit(1e-300))
    half = F.count("*").over(group) / 2
    certain = F.floor(share * F.greatest(F.col("house") - half, F.lit(0.0)) + 0.5)
    possible = F.floor(share * (F.col("house") + half) + 0.5)
    kept = [c for c in parties.columns]
    rows = parties.withColumn("house", house).withColumns({"certain": certain, "possible": possible})
    rows = rows.withColumn("spare", F.col("house") - F.sum("certain").over(group))
    open_seats = F.when(F.col("possible") > F.col("certain"), F.sequence(F.col("certain") + 1, F.col("possible")))
    quotients = rows.withColumn("seat", F.explode_outer(open_seats)).withColumn("quotient", F.col(votes) / (2 * F.col("seat") - 1))
    ranked = quotients.withColumn(
        "rank", F.row_number().over(group.orderBy(F.col("quotient").desc_nulls_last(), *[F.col(c).asc_nulls_last() for c in order], "seat"))
    )
    won = F.count_if(F.col("seat").isNotNull() & (F.col("rank") <= F.col("spare")))
    return ranked.groupBy(*kept, "certain").agg(won.alias("won")).select(*kept, (F.col("certain") + F.col("won")).alias("seats"))


def plan_mix(
    docs: DataFrame, weights: DataFrame, block_words: int = 64, max_repeats: int = 3, shard_words: int = 1_000_000, seed: int = 42
) -> DataFrame:
    """Decide how many words the mix takes from each (doc_id, source, text) row.

    Returns doc_id, source, size (words), source_size, target, taken, and what
    ``mixed_documents`` needs: ``copies`` whole repeats, and the position of the row's words in
    its shard together with the run of blocks that is taken once more. No row is taken more
    than ``max_repeats`` times, a source misses its target by about one block, and reruns agree.
    A null text has no words; a null source is a source of its own; repeated rows count each
    time. A large source is split into shards of about ``shard_words`` words.
    """
    size = F.coalesce(F.regexp_count("text", F.lit(WORD)), F.lit(0)).cast("long")
    sizes = checkpointed(docs.select("doc_id", "source", size.alias("size")))
    targets = checkpointed(source_targets(sizes, weights, max_repeats))
    blocks = F.round(F.sum("target").over(Window.partitionBy()) / block_words)
    quotas = sainte_lague(targets, blocks, "target", [], ["source"]).withColumnRenamed("seats", "source_blocks")
    quotas = quotas.withColumn("shards", F.greatest(F.ceil(F.col("source_size") / shard_words), F.lit(1)))
    named = checkpointed(quotas.withColumnRenamed("source", "named"))

    dealt = sizes.join(named, sizes["source"].eqNullSafe(named["named"])).drop("named")
    dealt = dealt.withColumn("shard", F.pmod(F.xxhash64(F.lit(seed), "doc_id"), "shards"))
    by_shard = dealt.groupBy("source", "shard", "source_blocks").agg(F.sum("size").cast("double").alias("shard_size"))
    shares = sainte_lague(by_shard, F.col("source_blocks"), "shard_size", ["source"], ["shard"])
    words = F.least(F.col("seats") * block_words, F.col("shard_size") * max_repeats).cast("long")
    length = F.greatest(F.col("shard_size").cast("long"), F.lit(1))
    first_block = F.pmod(F.xxhash64(F.lit(seed), "source", "shard"), F.ceil(length / block_words))
    runs = shares.select(
        F.col("source").alias("named"),
        F.col("shard").alias("numbered"),
        length.alias("shard_size"),
        F.floor(words / length).alias("copies"),
        (words % length).alias("run"),
        (first_block * block_words).alias("run_start"),
    )

    shuffled = Window.partitionBy("source", "shard").orderBy(F.xxhash64("doc_id", F.lit(seed)), "doc_id", "size")
    placed = dealt.withColumn("position", F.sum("size").over(shuffled.rowsBetween(Window.unboundedPreceding, 0)) - F.col("size"))
    rows = placed.join(runs, placed["source"].eqNullSafe(runs["named"]) & (placed["shard"] == runs["numbered"]))

    def overlap(start: Column, end: Column) -> Column:
        return F.greatest(F.least(F.col("position") + F.col("size"), end) - F.greatest(F.col("position"), start), F.lit(0))

    run_end = F.col("run_start") + F.col("run")
    # The shard's words form a ring, so a run may go on at the first document.
    once_more = overlap(F.col("run_start"), F.least(run_end, "shard_size")) + overlap(F.lit(0), run_end - F.col("shard_size"))
    taken = (F.col("copies") * F.col("size") + once_more).cast("long")
    return rows.select(
        "doc_id", "source", "size", "source_size", "target", taken.alias("taken"), "copies", "position", "shard_size", "run_start", "run"
    )


def mixed_documents(docs: DataFrame, plan: DataFrame) -> DataFrame:
    """The documents as the plan takes them, with the columns of ``docs``.

    A row is repeated for each whole copy; words taken once more form another row with that
    part of the text, white space included. Rows that agree in doc_id, source and size share one
    decision.
    """
    decision = ["taken", "copies", "position", "shard_size", "run_start", "run"]
    one = plan.where("taken > 0").groupBy(F.col("doc_id").alias("planned_id"), F.col("source").alias("planned_source"), F.col("size").alias("planned_size"))
    one = one.agg(F.min(F.struct(*decision)).alias("plan"))
    # The row's own columns stay in one struct, so their names cannot clash with the plan's.
    own_size = F.coalesce(F.regexp_count("text", F.lit(WORD)), F.lit(0)).cast("long")
    rows = docs.select(F.struct(*docs.columns).alias("row"), own_size.alias("own_size"))
    same = F.col("row.doc_id").eqNullSafe(F.col("planned_id")) & F.col("row.source").eqNullSafe(F.col("planned_source"))
    rows = rows.join(one, same & (F.col("own_size") == F.col("planned_size")))
    partly = F.col("plan.taken") > F.col("plan.copies") * F.col("own_size")
    rows = rows.withColumn("copy", F.explode(F.sequence(F.lit(1), F.col("plan.copies") + partly.cast("int"))))
    words = F.regexp_extract_all("row.text", F.lit(f"[{SPACE}]*{WORD}"), F.lit(0))

    def in_run(_, i):
        return F.pmod(F.col("plan.position") + i - F.col("plan.run_start"), F.col("plan.shard_size")) < F.col("plan.run")

    text = F.when(F.col("copy") <= F.col("plan.copies"), F.col("row.text")).otherwise(F.array_join(F.filter(words, in_run), ""))
    return rows.select(F.col("row").withField("text", text).alias("row")).select("row.*")
