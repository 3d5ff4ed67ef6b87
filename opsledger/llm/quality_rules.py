"""Quality rules whose cutoffs keep the loss of good documents under control.

A rule rejects a document whose measure exceeds a cutoff. For each stratum of documents, the
cutoffs are the strictest ones for which documents labelled as good prove, by an exact binomial
bound, that good documents rarely exceed any of them.
"""

from __future__ import annotations

from collections.abc import Iterator
from math import comb

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from opsledger.llm.common import checkpointed, sized

SYMBOLS = b"#*$%&|<>"
_SHARES = (0.9, 0.8, 0.7, 0.6, 0.5, 0.4, 0.3, 0.25, 0.2, 0.15, 0.1, 0.07, 0.05, 0.03, 0.02, 0.01)
# Measures of bad quality with their possible cutoffs, loosest first.
MEASURES: dict[str, tuple[float, ...]] = {
    "symbol_share": _SHARES,
    "dup_line_share": _SHARES,
    "repeat_word_share": _SHARES,
    "mean_word_chars": (60.0, 40.0, 30.0, 25.0, 20.0, 18.0, 16.0, 14.0, 13.0, 12.0, 11.0, 10.0, 9.0, 8.0),
}


def _repeated_words(words: list[bytes]) -> int:
    """Words inside 3-word windows that occur at least twice in the text."""
    if len(words) < 4:
        return 0
    ids, distinct = pd.factorize(np.array(words, object))
    pairs, _ = pd.factorize(ids[:-1] * len(distinct) + ids[1:])
    windows, _ = pd.factorize(pairs[:-1] * len(distinct) + ids[2:])
    twice = np.bincount(windows)[windows] >= 2
    inside = np.zeros(len(words), bool)
    for shift in range(3):
        inside[shift : shift + len(twice)] |= twice
    return int(inside.sum())


def measure_text(text: str | None) -> tuple[int, int, int, int, int, int]:
    """(n_words, word_chars, n_symbols, n_lines, n_dup_lines, n_repeat_words) of a text.

    Words are separated by ASCII white space; only lines that hold a word count.
    """
    data = (text or "").encode("utf-8", "surrogatepass")
    words = data.split()
    # Bytes that continue a character do not begin one.
    word_chars = sum(map(len, words)) - len(data) + len(text or "")
    lines = [line for line in data.split(b"\n") if line.strip()] if b"\n" in data else [data] * bool(words)
    return (
        len(words),
        word_chars,
        sum(map(data.count, [bytes([s]) for s in SYMBOLS])),
        len(lines),
        len(lines) - len(set(lines)),
        _repeated_words(words),
    )


def measure_documents(docs: DataFrame, stratum: str) -> DataFrame:
    """The counts of ``measure_text`` for each row, with doc_id and the stratum column.

    A null text counts as empty. Repeated rows are measured each time.
    """
    names = ["n_words", "word_chars", "n_symbols", "n_lines", "n_dup_lines", "n_repeat_words"]

    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            counts = np.array([measure_text(t) for t in batch.column("text").to_pylist()], np.int64).reshape(-1, len(names))
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), batch.column("stratum"), *map(pa.array, np.ascontiguousarray(counts.T))], names=["doc_id", "stratum", *names]
            )

    id_type = docs.schema["doc_id"].dataType.simpleString()
    rows = docs.select("doc_id", "text", F.coalesce(F.col(stratum).cast("string"), F.lit("")).alias("stratum"))
    return rows.mapInArrow(measure, f"doc_id {id_type}, stratum string, {', '.join(f'{n} long' for n in names)}")


def with_measures(counts: DataFrame) -> DataFrame:
    """Add the measures that rules compare with cutoffs, and ``base_failed``: fewer than 50
    words, or more than half of the words in repeated windows."""

    def share(part: str, whole: str):
        return F.col(part) / F.greatest(F.col(whole), F.lit(1))

    return counts.withColumns(
        {
            "symbol_share": share("n_symbols", "word_chars"),
            "dup_line_share": share("n_dup_lines", "n_lines"),
            "repeat_word_share": share("n_repeat_words", "n_words"),
            "mean_word_chars": share("word_chars", "n_words"),
            "base_failed": (F.col("n_words") < 50) | (100 * F.col("n_repeat_words") > 50 * F.col("n_words")),
        }
    )


def binomial_at_most(k: int, n: int, p: float) -> float:
    """Exact probability of at most ``k`` successes in ``n`` trials of chance ``p``."""
    if k >= n:
        return 1.0
    i = np.arange(1, k + 1)
    steps = np.log((n - i + 1) / i) + np.log(p / (1 - p))
    logs = n * np.log1p(-p) + np.concatenate([[0.0], np.cumsum(steps)])
    return float(min(1.0, np.exp(logs - logs.max()).sum() * np.exp(logs.max())))


def calibrate(good: DataFrame, max_false_rejection: float = 0.02, confidence: float = 0.95) -> DataFrame:
    """Cutoffs per stratum from measured documents that are known to be good.

    With the stated confidence for all strata together, the rules of a stratum, taken together,
    reject at most ``max_false_rejection`` of its good documents. The error probability is shared
    equally by the strata. A measure for which no cutoff can be proven has a null cutoff and
    rejects nothing; with four strata, a first cutoff takes 217 good documents.
    """
    exceeded = [sum((F.col(m) > c).cast("int") for c in cutoffs).alias(m) for m, cutoffs in MEASURES.items()]
    # Documents that exceed the same cutoffs are counted as one row, so a stratum has few.
    alike = checkpointed(good.select("stratum", *exceeded).groupBy("stratum", *MEASURES).agg(F.count("*").alias("n")))
    error = (1 - confidence) / max(1, alike.select("stratum").distinct().count())

    def choose(rows: pd.DataFrame) -> pd.DataFrame:
        cutoffs = strictest_cutoffs(rows[list(MEASURES)].to_numpy(), rows["n"].to_numpy(), max_false_rejection, error)
        return pd.DataFrame({"stratum": rows["stratum"].iloc[:1], **{f"max_{m}": [c] for m, c in cutoffs.items()}})

    return alike.groupBy("stratum").applyInPandas(choose, "stratum string, " + ", ".join(f"max_{m} double" for m in MEASURES))


def strictest_cutoffs(exceeded: np.ndarray, n: np.ndarray, loss: float, error: float) -> dict[str, float | None]:
    """The strictest cutoffs proven to reject, together, at most ``loss`` of the good documents.

    ``exceeded`` has, for ``n`` documents a row, how many cutoffs of each measure they exceed.
    The cutoffs are tightened one step at a time, measure by measure, and each step tests all
    cutoffs so far as one rule. A step that fails ends its measure, and the next one goes on.

    Between two failures the rules only get stricter, so only the first that loses too much can
    do harm, however many are tried. What is tried next depends on which steps have failed, so
    the error is shared by all sets of steps that may fail before the last test. The number of
    documents decides how many failures can be afforded.
    """
    steps, total = sum(map(len, MEASURES.values())), int(n.sum())
    shares = error / np.cumsum([comb(steps, failures) for failures in range(len(MEASURES))])
    shares = shares[shares >= binomial_at_most(0, total, loss)]
    rejected, proven, failed = np.zeros(len(n), bool), dict.fromkeys(MEASURES), 0
    for column, (measure, cutoffs) in enumerate(MEASURES.items()):
        if failed == len(shares):
            break
        for i, cutoff in enumerate(cutoffs):
            stricter = rejected | (exceeded[:, column] >= len(cutoffs) - i)
            if binomial_at_most(int(n[stricter].sum()), total, loss) > shares[-1]:
                failed += 1
                break
            rejected, proven[measure] = stricter, cutoff
    return proven


def judge(measured: DataFrame, cutoffs: DataFrame) -> DataFrame:
    """Add ``kept``: the document passes the base rules and exceeds no cutoff of its stratum.

    A stratum without cutoffs, or a null one, is held to the base rules only.
    """
    limits = [F.coalesce(F.col(m) <= F.col(f"max_{m}"), F.lit(True)) for m in MEASURES]
    kept = ~F.col("base_failed")
    for within in limits:
        kept = kept & within
    return measured.join(sized(cutoffs), "stratum", "left").withColumn("kept", kept)
