"""Language identification by multinomial naive Bayes over hashed character n-grams.

Training adds up n-gram counts per language over all labelled texts. Their log-probabilities
form a small matrix (buckets x languages) that is broadcast; a text is scored by summing the
rows of its n-grams.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.types import DoubleType, StringType, StructField, StructType

from opsledger.llm.common import checkpointed
from opsledger.llm.ngrams import bucket_counts, hashed_ngrams

UNKNOWN = "und"
# More labels than this are taken for a column that does not hold languages.
MAX_LANGUAGES = 500


@dataclass(frozen=True)
class LanguageModel:
    languages: list[str]
    # One row per n-gram bucket and a last row of zeros for positions without an n-gram.
    log_probability: np.ndarray
    orders: tuple[int, ...]
    bits: int


def train(
    labelled: DataFrame, text: str = "text", label: str = "lang", orders: tuple[int, ...] = (1, 2, 3), bits: int = 16, smoothing: float = 0.5
) -> LanguageModel:
    """Learn from every row whose label is not null. Rows without text add nothing.

    What reaches the driver is one number per language and bucket, whatever the input's size.
    A column with more than ``MAX_LANGUAGES`` different labels is refused.
    """
    stored = checkpointed(bucket_counts(labelled, text, label, orders, bits))
    found = stored.select("label").distinct().count()
    if found > MAX_LANGUAGES:
        raise ValueError(f"{label} holds {found} different values, too many for languages")
    counts = stored.toPandas()
    languages = sorted(counts["label"].unique())
    n = np.full(((1 << bits) + 1, len(languages)), smoothing)
    n[counts["bucket"], np.searchsorted(languages, counts["label"])] += counts["n"]
    logs = np.log(n / n[:-1].sum(axis=0))
    logs[-1] = 0
    return LanguageModel(languages, logs.astype(np.float32), orders, bits)


def predict(docs: DataFrame, model: LanguageModel, keep: Sequence[str] = ("doc_id",)) -> DataFrame:
    """Language of each whole text: lang_pred and score beside the columns to ``keep``.

    ``score`` is the language's share of the likelihood, 0 to 1. A text that is null or has
    no letter is ``und`` with score 0, and so is every text if no language was learned. Ties
    go to the language that sorts first. Kept columns with the names of the two results are
    replaced by them.
    """
    keep = [c for c in keep if c.lower() not in ("lang_pred", "score")]
    shared = docs.sparkSession.sparkContext.broadcast(model.log_probability)
    languages, orders, bits = model.languages, model.orders, model.bits

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = batch.column("text").to_pylist()
            logs = np.zeros((len(texts), len(languages)))
            if languages:
                for rows, starts, buckets in hashed_ngrams(texts, orders, bits):
                    for line in buckets:
                        np.add.at(logs, rows, np.add.reduceat(shared.value[line], starts, axis=0, dtype=np.float64))
            found = np.array([bool(languages and t and any(map(str.isalpha, t))) for t in texts], bool)
            best = logs.argmax(axis=1) if languages else np.zeros(len(texts), int)
            share = 1 / np.exp(logs - logs.max(axis=1, initial=-np.inf, keepdims=True)).sum(axis=1) if languages else np.zeros(len(texts))
            yield pa.RecordBatch.from_arrays(
                [
                    *[batch.column(c) for c in keep],
                    pa.array([languages[b] if ok else UNKNOWN for b, ok in zip(best, found, strict=True)], pa.string()),
                    pa.array(np.where(found, share, 0.0)),
                ],
                names=[*keep, "lang_pred", "score"],
            )

    fields = [*[docs.schema[c] for c in keep], StructField("lang_pred", StringType()), StructField("score", DoubleType())]
    return docs.select(*dict.fromkeys([*keep, "text"])).mapInArrow(score, StructType(fields))
