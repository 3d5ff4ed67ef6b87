"""Find personal data, and the terms that would still give it away once it is removed.

Addresses and numbers are found by pattern. Other terms are judged by what the corpus tells:
if documents that mention a term mention the same address or number far more often than
chance, the term discloses it. Disclosure is the share of the entity's information that the
term carries, pointwise mutual information over the entity's own information content.
"""

from __future__ import annotations

from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from opsledger.llm.common import checkpointed, sized

# Kinds in the order in which spans with the same start are listed. The patterns never give
# back what a part has matched, and start only where such a part can start, so their time
# grows with the text's length.
LOCAL = "[A-Za-z0-9._%+-]"
PATTERNS = {
    "email": rf"(?:\G|(?<!{LOCAL})){LOCAL}++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    "ip": r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++",
    "card": r"[0-9](?:[\x20-]?[0-9]){11,}+",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}
# What a text must hold for a pattern to be tried.
HINTS = {"email": "@", "ip": "[0-9][.][0-9]", "card": PATTERNS["card"], "phone": "[+][0-9]"}
GENERALISED, REMOVED = "generalised", "removed"
KINDS = [*PATTERNS, GENERALISED, REMOVED]

# What a term looks like.
TERM = r"(?<![\p{L}\p{N}])\p{L}{3,40}(?![\p{L}\p{N}])"
# Copies of a text are told by this many of its terms, those with the smallest hashes. Texts
# are not copies if more than this share of them differs.
SKETCH = 64
OWN_SHARE = 0.3
SPAN = "struct<start:bigint,rank:int,end:bigint,kind:string,value:string>"


def _valid(kind: str, span: Column) -> Column:
    value = span["value"]
    if kind == "ip":
        return F.forall(F.split(value, r"\."), lambda part: part.cast("double") <= 255)
    if kind == "card":
        digits = F.regexp_replace(value, "[^0-9]", "")
        return F.length(digits).between(12, 19) & F.call_function("luhn_check", digits)
    if kind == "phone":
        return F.length(F.regexp_replace(value, "[^0-9]", "")).between(9, 15)
    return F.lit(True)


def _spans(text: Column, pattern: Column, kind: Column, rank: Column) -> Column:
    """All matches of a pattern with their places, which follow from the text between them."""
    between = F.split(text, pattern, -1)
    pairs = F.arrays_zip(between.alias("gap"), F.regexp_extract_all(text, pattern, F.lit(0)).alias("value"))

    def add(found: Column, pair: Column) -> Column:
        start = found["at"] + F.length(pair["gap"])
        end = start + F.length(pair["value"])
        span = F.struct(start.alias("start"), rank.alias("rank"), end.alias("end"), kind.alias("kind"), pair["value"].alias("value"))
        return F.struct(end.alias("at"), F.concat(found["spans"], F.array(span.cast(SPAN))).alias("spans"))

    none = F.struct(F.lit(0).cast("long").alias("at"), F.array().cast(f"array<{SPAN}>").alias("spans"))
    complete = F.filter(pairs, lambda p: p["value"].isNotNull())
    return F.aggregate(complete, none, add, lambda found: found["spans"])


def find_entities(text: Column) -> Column:
    """Spans of e-mail and IP addresses, card and phone numbers in a text, by start and kind.

    Each kind takes its leftmost matches that do not overlap; matches with a wrong checksum,
    length or number range are dropped. Kinds may overlap each other. Places count characters
    from 0, the end excluded. A null text has no spans.
    """
    none = F.array().cast(f"array<{SPAN}>")
    kinds = []
    for rank, (kind, pattern) in enumerate(PATTERNS.items()):
        spans = _spans(text, F.lit(pattern), F.lit(kind), F.lit(rank))
        valid = F.filter(spans, partial(_valid, kind))
        kinds.append(F.when(text.rlike(HINTS[kind]), valid).otherwise(none))
    return F.array_sort(F.concat(*kinds))


def _disclosure(total: int, with_term: Column) -> Column:
    """Share of an entity's information that a term carries, from counts of documents."""
    shared_information = F.log(F.lit(total) * F.col("together") / (with_term * F.col("with_entity")))
    return shared_information / F.log(F.lit(total + 1) / F.col("with_entity"))


def _independence(mentions: DataFrame) -> DataFrame:
    """For each (key, entity, sketch) row one over the number of documents with the entity that
    are copies of it or near-copies, itself included: (key, entity, weight)."""
    sketched = mentions.select("key", "entity", F.explode("sketch").alias("term"))
    shared = sketched.groupBy("entity", "term").agg(F.count("*").alias("n"))
    counts = sketched.join(shared, ["entity", "term"]).groupBy("key", "entity").agg(F.sort_array(F.collect_list("n")).alias("counts"))
    # Terms of its own stand first. If they are few, the count after them is that of the copies.
    place = F.floor(F.size("counts") * OWN_SHARE).cast("int")
    return counts.select("key", "entity", (1 / F.get("counts", place)).alias("weight"))


def disclosing_terms(
    docs: DataFrame, generalise_from: float = 0.8, remove_from: float = 0.95, min_contexts: int = 3
) -> DataFrame | None:
    """Terms that disclose an entity, by document: (doc_id, generalise, remove), two term lists.

    Counts cover whole documents and all of them. A term has to stand in ``min_contexts``
    documents with the entity, a group of copies or near-copies counting as one. Its disclosure
    decides whether a term is left alone, generalised or removed. None if no term qualifies.
    """
    names = F.transform(find_entities(F.col("text")), lambda s: F.concat_ws(":", s["kind"], F.lower(s["value"])))

    def words(text: Column) -> Column:
        return F.array_distinct(F.transform(F.regexp_extract_all(text, F.lit(TERM), F.lit(0)), F.lower))

    naming = docs.select(F.xxhash64("doc_id", "text").alias("key"), "text", F.array_distinct(names).alias("entities")).where("size(entities) > 0")
    # Words inside an address are not terms that stand beside it.
    beside = F.regexp_replace("text", PATTERNS["email"], " ")
    naming = checkpointed(naming.select("key", "entities", words(beside).alias("terms")).dropDuplicates(["key"]))
    total = docs.count()

    mentions = naming.select("key", F.explode("entities").alias("entity"))
    with_entity = mentions.groupBy("entity").agg(F.count("*").alias("with_entity")).where(F.col("with_entity") >= min_contexts)
    hashes = F.array_sort(F.transform("terms", lambda t: F.xxhash64(t)))
    sketches = naming.select("key", F.slice(hashes, 1, SKETCH).alias("sketch"))
    mentions = checkpointed(mentions.join(with_entity, "entity"))
    weights = _independence(mentions.join(sketches, "key"))
    mentions = checkpointed(mentions.join(weights, ["key", "entity"]))

    # A term's documents are at least those with any entity. That alone shows of most words that
    # they are too common to disclose even the most frequent entity of a document.
    terms = naming.select("key", F.explode("terms").alias("term"))
    near_any = terms.groupBy("term").agg(F.count("*").alias("near_any")).where(F.col("near_any") >= min_contexts)
    most = mentions.groupBy("key").agg(F.max("with_entity").alias("most"))
    rare_enough = F.col("near_any") <= total * F.pow(F.col("most") / (total + 1), F.lit(generalise_from)) * (1 + 1e-9)
    telling = terms.join(near_any, "term").join(most, "key").where(rare_enough).select("key", "term", "near_any")
    together = mentions.join(telling, "key").groupBy("entity", "term", "with_entity", "near_any")
    together = together.agg(F.count("*").alias("together"), F.sum("weight").alias("contexts")).where(F.col("contexts") >= min_contexts - 1e-9)
    together = checkpointed(together.where(_disclosure(total, F.col("near_any")) >= generalise_from))
    if together.isEmpty():
        return None

    candidates = sized(together.select(F.col("term").alias("candidate")).distinct())
    uses = docs.select("doc_id", F.explode(words(F.col("text"))).alias("term")).join(candidates, F.col("term") == F.col("candidate"))
    uses = checkpointed(uses.select("doc_id", "term"))
    with_term = uses.groupBy("term").agg(F.count("*").alias("with_term"))
    disclosure = _disclosure(total, F.col("with_term"))
    judged = together.join(with_term, "term").groupBy("term").agg(F.max(disclosure).alias("disclosure"))
    judged = sized(judged.where(F.col("disclosure") >= generalise_from))
    removed = F.col("disclosure") >= remove_from
    return (
        uses.join(judged, "term")
        .groupBy("doc_id")
        .agg(F.collect_set(F.when(~removed, F.col("term"))).alias("generalise"), F.collect_set(F.when(removed, F.col("term"))).alias("remove"))
    )


def find_personal_data(docs: DataFrame, **thresholds: float) -> DataFrame:
    """Add ``spans`` to the rows of ``docs``: entities found by pattern and disclosing terms.

    ``thresholds`` are those of ``disclosing_terms``. Null and empty texts have no spans; rows
    that repeat a doc_id are each searched for the terms of all of them. A column that is
    named ``spans`` already is replaced.
    """
    # The row's own columns stay in one struct, so their names cannot clash with those below.
    kept = [c for c in docs.columns if c.lower() != "spans"]
    rows, text = docs.select(F.struct(*kept).alias("row")), F.col("row.text")
    spans = find_entities(text)
    terms = disclosing_terms(docs, **thresholds)
    if terms is not None:
        named = sized(terms.select(F.col("doc_id").alias("disclosed_id"), "generalise", "remove"))
        rows = rows.join(named, F.col("row.doc_id") == F.col("disclosed_id"), "left")
        lists = []
        for kind, column in ((GENERALISED, "generalise"), (REMOVED, "remove")):
            pattern = F.concat(F.lit(r"(?<![\p{L}\p{N}])(?iu:"), F.array_join(column, "|"), F.lit(r")(?![\p{L}\p{N}])"))
            found = _spans(text, pattern, F.lit(kind), F.lit(KINDS.index(kind)))
            lists.append(F.when(F.size(column) > 0, found).otherwise(F.array().cast(f"array<{SPAN}>")))
        spans = F.array_sort(F.concat(spans, *lists))
    return rows.select("row.*", spans.alias("spans"))


def redact(text: Column, spans: Column) -> Column:
    """The text with each span replaced by its kind in angle brackets; removed terms leave
    nothing. Spans that overlap are replaced as one, by the kind of the first."""

    def cut(done: Column, span: Column) -> Column:
        label = F.when(span["kind"] == REMOVED, "").otherwise(F.concat(F.lit("<"), F.upper(span["kind"]), F.lit(">")))
        between = F.substring(text, (done["at"] + 1).cast("int"), (span["start"] - done["at"]).cast("int"))
        parts = F.when(span["start"] >= done["at"], F.concat(done["parts"], F.array(between, label))).otherwise(done["parts"])
        return F.struct(F.greatest(done["at"], span["end"]).alias("at"), parts.alias("parts"))

    def finish(done: Column) -> Column:
        return F.concat(F.array_join(done["parts"], ""), F.substring(text, (done["at"] + 1).cast("int"), F.length(text)))

    start = F.struct(F.lit(0).cast("long").alias("at"), F.array().cast("array<string>").alias("parts"))
    return F.when(F.size(spans) > 0, F.aggregate(spans, start, cut, finish)).otherwise(text)
