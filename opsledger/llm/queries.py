"""Corpus jobs of (spark, data_dir): each applies one operator to a whole table.

They return digests of the operators' results (counts, checksums, places) beside the row ids.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from opsledger.llm import language_id, main_text, mixing, neighbours, packing, phrases, pii, quality_rules, simhash
from opsledger.llm import token_alignment, token_files, toxicity, url_rules
from opsledger.llm.common import checkpointed, id_bucket, read
from opsledger.llm.tokens import default_tokenizer
from opsledger.sources.sinks import shared_dir

TOXIC_FROM = 0.7
# Parts of the web that are listed as wanted or not.
URL_RULES = [
    url_rules.UrlRule("allow", "org", "/"),
    url_rules.UrlRule("block", "example.org", "/es/"),
    url_rules.UrlRule("block", "example.org", "/en/1"),
    url_rules.UrlRule("allow", "com", "/fr/"),
    url_rules.UrlRule("block", "com", "/de/"),
]


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Main text of every page with its length in characters."""
    texts = main_text.extract_main_text(read(spark, data_dir, "pages"))
    return texts.withColumn("n_chars", F.length("text").cast("long"))


def personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Personal data in every document: counts per kind, and the places of all spans."""
    found = pii.find_personal_data(read(spark, data_dir, "documents").select("doc_id", "text"))

    def listed(spans):
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")

    kinds = F.transform("spans", lambda s: s["kind"])
    counts = [F.size(kinds) - F.size(F.array_remove(kinds, kind)) for kind in pii.PATTERNS]
    counts = [n.cast("long").alias(f"n_{kind}") for n, kind in zip(counts, pii.PATTERNS, strict=True)]
    base = F.filter("spans", lambda s: s["rank"] < len(pii.PATTERNS))
    return found.select("doc_id", *counts, F.sha2(listed(base), 256).alias("base_sha256"), listed(F.col("spans")).alias("spans"))


def packed_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Where each piece of every document lies in training sequences of 1,024 tokens."""
    pieces = packing.pack_documents(read(spark, data_dir, "documents"), default_tokenizer())
    return pieces.select("doc_id", "start", "length", F.crc32("token_ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset")


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Toxicity of every document, learned from labels of two thirds of the ids."""
    docs = read(spark, data_dir, "documents")
    labels = read(spark, data_dir, "labels").where(id_bucket("doc_id", 3) != 1).select("doc_id", F.col("toxic").alias("label"))
    model = toxicity.train(toxicity.labelled_sample(docs, labels, max_per_class=10_000))
    scores = toxicity.score(docs, model)
    predicted = (F.col("score") >= TOXIC_FROM).cast("int")
    return scores.select("doc_id", (id_bucket("doc_id", 3) == 1).alias("held_out"), "score", predicted.alias("predicted"))


def nearest_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten nearest vectors of every hundredth vector."""
    vectors = read(spark, data_dir, "embeddings")
    return neighbours.nearest_neighbours(vectors, vectors.where("vec_id % 100 = 0"))


def token_file_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the token ids of every document to seekable files and read all of them back."""
    folder = f"{shared_dir(spark)}/token-files-{uuid.uuid4().hex}"
    files = token_files.write_token_files(read(spark, data_dir, "documents"), folder, default_tokenizer(), end_id=2)
    return token_files.read_token_files(spark, folder, files).select("doc_id", "start", "n_tokens", F.crc32("token_ids").alias("ids_crc32"))


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Language of every document, learned from the named languages of three quarters of the ids."""
    docs = read(spark, data_dir, "documents")
    model = language_id.train(docs.where(id_bucket("doc_id", 4) != 2))
    found = language_id.predict(docs, model)
    return found.select("doc_id", (id_bucket("doc_id", 4) == 2).alias("held_out"), "lang_pred", "score")


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality counts and verdict of every document, with cutoffs proven on the labelled ones."""
    counts = checkpointed(quality_rules.measure_documents(read(spark, data_dir, "documents"), "lang"))
    measured = quality_rules.with_measures(counts)
    good = read(spark, data_dir, "labels").where("quality = 1").select("doc_id").distinct()
    cutoffs = quality_rules.calibrate(measured.join(good, "doc_id").where("not base_failed"))
    verdicts = quality_rules.judge(measured, cutoffs)
    return verdicts.select("doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept")


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Words that a mix with rotating source weights takes from every document."""
    docs = read(spark, data_dir, "documents")
    return mixing.plan_mix(docs, mixing.rotating_weights(docs)).select("doc_id", "size", "source_size", "target", "taken")


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fingerprint of every document and the smallest id of its group of near-duplicates."""
    found = simhash.near_duplicates(read(spark, data_dir, "documents"), shingle=3, radius=2)
    return found.select("doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id")


def corpus_collocations(spark: SparkSession, data_dir: str) -> DataFrame:
    """The most telling phrases of each language."""
    return phrases.collocations(read(spark, data_dir, "documents"))


def token_alignments(spark: SparkSession, data_dir: str) -> DataFrame:
    """How the tokens of two vocabularies go together in every document."""
    docs = read(spark, data_dir, "documents")
    return token_alignment.align_corpus(docs, default_tokenizer(), token_alignment.default_pieces())


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whether to take the page at each address."""
    return url_rules.judge_urls(read(spark, data_dir, "pages"), URL_RULES)
