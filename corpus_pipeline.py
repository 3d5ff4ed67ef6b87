"""Prepare a document corpus for language-model training, stage by stage.

Each stage takes (spark, docs, data_dir) and returns a DataFrame that is written as Parquet
and read again as the next stage's documents. All but the last keep the columns of documents.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from opsledger.llm import language_id, mixing, packing, pii, simhash
from opsledger.llm.common import checkpointed, read
from opsledger.llm.tokens import default_tokenizer
from opsledger.sources.sinks import shared_dir


# Column that holds a row's number while near-duplicates are looked for.
ROW = "_row"


def identify_language(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents that have no text in a known language, and name the language of the rest.

    Null texts and texts without a letter go, repeated rows and null ids stay. If no row names
    its language, or the table is empty, nothing is left.
    """
    found = language_id.predict(docs, language_id.train(docs), keep=docs.columns)
    known = found.where(F.col("lang_pred") != language_id.UNKNOWN)
    return known.withColumn("lang", F.col("lang_pred")).select(*docs.columns)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep one document of each group of near-duplicates, the one with the smallest id.

    Rows are told apart by a number of their own. So of repeated rows one stays, different
    texts under one id both stay, and a null id comes last. Null and empty texts are one group,
    and an empty table stays empty.
    """
    numbered = checkpointed(docs.withColumn(ROW, F.monotonically_increasing_id()))
    groups = simhash.near_duplicates(numbered.select(F.col(ROW).alias("doc_id"), "text"), shingle=3, radius=2)
    members = groups.select(F.col("doc_id").alias(ROW), "component_id").join(numbered.select(ROW, "doc_id"), ROW)
    first = members.groupBy("component_id").agg(F.min(F.struct(F.col("doc_id").isNull(), "doc_id", ROW))[ROW].alias(ROW))
    return numbered.join(first.select(ROW), ROW, "left_semi").select(*docs.columns)


def remove_personal_data(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Replace personal data, and terms that disclose it, by the name of their kind.

    Every row stays, repeated ones and those with a null id included, and a null text stays null.
    """
    found = pii.find_personal_data(docs)
    text = pii.redact(F.col("text"), F.col("spans"))
    return _with_text(found, text).select(*docs.columns)


def mix_sources(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Repeat and thin out documents until the sources have their shares of the words.

    Documents without words go. Null is a source like any other, and repeated rows are
    documents of their own. An empty table stays empty.
    """
    plan = mixing.plan_mix(docs, mixing.rotating_weights(docs))
    mixed = mixing.mixed_documents(docs, plan)
    return _with_text(mixed, F.col("text")).select(*docs.columns)


def pack_sequences(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Token ids of all documents in sequences of 1,024 tokens.

    A null or empty text is a single end mark, and repeated rows are packed each time.
    """
    return packing.pack_documents(docs, default_tokenizer())


def _with_text(docs: DataFrame, text) -> DataFrame:
    """Set the text and its stored length."""
    return docs.withColumn("text", text).withColumn("n_chars", F.length("text").cast("long"))


STAGES = [
    ("identify_language", identify_language),
    ("drop_near_duplicates", drop_near_duplicates),
    ("remove_personal_data", remove_personal_data),
    ("mix_sources", mix_sources),
    ("pack_sequences", pack_sequences),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to the documents table; each result is kept in the shared folder."""
    folder = f"{shared_dir(spark)}/corpus-{uuid.uuid4().hex}"
    docs = read(spark, data_dir, "documents")
    for name, stage in STAGES:
        stage(spark, docs, data_dir).write.parquet(f"{folder}/{name}")
        docs = spark.read.parquet(f"{folder}/{name}")
    return docs
