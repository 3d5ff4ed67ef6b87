"""Toxicity scores from a linear classifier over character n-grams.

Each n-gram's presence in a text is scaled by its naive Bayes log-count ratio, that is by how
much more often it occurs in toxic than in other texts, and a logistic regression learns the
weights of the scaled features.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import CountVectorizerModel, ElementwiseProduct
from pyspark.ml.linalg import Vectors
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from opsledger.llm.common import checkpointed
from opsledger.llm.ngrams import bucket_counts, hashed_ngrams

ORDERS = (3, 4, 5)
BITS = 20


@dataclass(frozen=True)
class ToxicityModel:
    # One weight per n-gram bucket (log-count ratio x learned coefficient), last one zero.
    weights: np.ndarray
    intercept: float


def labelled_sample(docs: DataFrame, labels: DataFrame, max_per_class: int) -> DataFrame:
    """Texts of at most ``max_per_class`` labelled documents of each class.

    ``labels`` has (doc_id, label) with labels 0 and 1; others are left out. The sample is
    the documents that come first by a hash of their id, and ``weight`` gives each class its
    share among all labels.
    """
    known = labels.select("doc_id", "label").where("label in (0, 1) and doc_id is not null").distinct()
    parts = []
    for label in (0, 1):
        rows = known.where(F.col("label") == label)
        share = rows.count() / max_per_class
        first = rows.orderBy(F.xxhash64("doc_id"), "doc_id").limit(max_per_class)
        parts.append(first.withColumn("weight", F.lit(max(1.0, share))))
    # At most two times max_per_class rows of three numbers.
    chosen = F.broadcast(parts[0].unionByName(parts[1]))
    return docs.select("doc_id", "text").join(chosen, "doc_id")


def _present(texts: list[str | None], wanted: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """(row, bucket) once for each text and each wanted bucket that occurs in it."""
    found = [np.zeros(0, np.int64)]
    for rows, starts, buckets in hashed_ngrams(texts, ORDERS, BITS):
        owner = np.repeat(rows, np.diff(np.append(starts, buckets.shape[1])))
        for line in buckets:
            hit = wanted[line]
            found.append(np.unique(owner[hit].astype(np.int64) << 32 | line[hit]))
    keys = np.unique(np.concatenate(found))
    return keys >> 32, keys & 0xFFFFFFFF


def train(
    sample: DataFrame, smoothing: float = 1.0, min_ratio: float = 1.0, min_count: int = 5, regularisation: float = 0.001, iterations: int = 30
) -> ToxicityModel:
    """Fit the classifier to (text, label, weight) rows, label 1 being toxic.

    N-grams seen fewer than ``min_count`` times, or with a log-count ratio nearer to zero
    than ``min_ratio``, count as neutral. Without rows of both classes every text scores the
    share of toxic rows.
    """
    rows = checkpointed(sample)
    weights = np.zeros((1 << BITS) + 1)
    classes = {r.label: r.w for r in rows.groupBy("label").agg(F.sum("weight").alias("w")).collect()}
    if len(classes) < 2:
        return ToxicityModel(weights, np.inf if 1 in classes else -np.inf)
    by_class = bucket_counts(rows, "text", "label", ORDERS, BITS).groupBy("bucket")
    n = [F.sum(F.when(F.col("label") == label, F.col("n")).otherwise(0)).alias(name) for label, name in ((1, "toxic"), (0, "other"))]
    counts = checkpointed(by_class.agg(*n))
    totals = counts.agg(F.sum("toxic").alias("toxic"), F.sum("other").alias("other")).first()
    share = [(F.col(c) + smoothing) / F.lit((totals[c] or 0) + smoothing * (1 << BITS)) for c in ("toxic", "other")]
    ratios = counts.where(F.col("toxic") + F.col("other") >= min_count).select("bucket", F.log(share[0] / share[1]).alias("ratio"))
    # Only the telling n-grams reach the driver, at most one row per bucket.
    chosen = ratios.where(F.abs("ratio") >= min_ratio).orderBy("bucket").toPandas()
    vocabulary, ratio = chosen["bucket"].to_numpy(), chosen["ratio"].to_numpy()
    telling = np.zeros((1 << BITS) + 1, bool)
    telling[vocabulary] = True
    if not len(vocabulary):
        return ToxicityModel(weights, float(np.log(classes[1] / classes[0])))

    def present(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            owner, buckets = _present(batch.column("text").to_pylist(), telling)
            ends = np.searchsorted(owner, np.arange(len(batch) + 1)).astype(np.int32)
            grams = pa.ListArray.from_arrays(pa.array(ends), pa.array(buckets).cast(pa.string()))
            yield pa.RecordBatch.from_arrays([batch.column("label"), batch.column("weight"), grams], names=["label", "weight", "grams"])

    label_type = rows.schema["label"].dataType.simpleString()
    features = rows.select("text", "label", "weight").mapInArrow(present, f"label {label_type}, weight double, grams array<string>")
    vectors = CountVectorizerModel.from_vocabulary([str(v) for v in vocabulary], "grams", "present").setBinary(True)
    scaled = ElementwiseProduct(scalingVec=Vectors.dense(ratio), inputCol="present", outputCol="features")
    regression = LogisticRegression(weightCol="weight", regParam=regularisation, maxIter=iterations, standardization=False)
    fitted = regression.fit(scaled.transform(vectors.transform(features)).select("label", "weight", "features"))
    weights[vocabulary] = fitted.coefficients.toArray() * ratio
    return ToxicityModel(weights, fitted.intercept)


def score(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """Probability that each whole text is toxic: (doc_id, score).

    A null or empty text has no n-grams and scores what the model gives such a text. Repeated
    rows score alike, other columns are ignored.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model.weights)
    intercept = model.intercept

    def apply(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        telling = shared.value != 0
        for batch in batches:
            owner, buckets = _present(batch.column("text").to_pylist(), telling)
            total = intercept + np.bincount(owner, shared.value[buckets], len(batch))
            chance = np.exp(-np.logaddexp(0, -total))
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(chance)], names=["doc_id", "score"])

    id_type = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(apply, f"doc_id {id_type}, score double")
