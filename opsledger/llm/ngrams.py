"""Hashed character n-grams of whole texts, computed in numpy for many texts at once."""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Texts are hashed in pieces of this many characters, which bounds a task's memory.
PIECE_CHARS = 1 << 18


def _pieces(texts: Iterable[str | None], longest: int) -> Iterator[tuple[int, str, int]]:
    """(row, text, n-gram starts) of pieces that overlap so that no n-gram is lost."""
    for row, text in enumerate(texts):
        text = (text or "").lower()
        for at in range(0, max(len(text), 1), PIECE_CHARS):
            yield row, text[at : at + PIECE_CHARS + longest - 1], min(PIECE_CHARS, len(text) - at)


def hashed_ngrams(
    texts: Iterable[str | None], orders: tuple[int, ...], bits: int
) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Yield (rows, starts, buckets) for successive groups of text pieces.

    ``buckets`` has one line per n-gram order and one column per character position;
    piece ``i`` belongs to text ``rows[i]`` and begins at column ``starts[i]``. Positions
    where no n-gram starts hold the extra bucket ``2 ** bits``. Every n-gram of every text
    appears once; a text's last characters also give n-grams that run into its end.
    """
    longest = max(orders)
    group: list[tuple[int, str, int]] = []
    size = 0
    for piece in _pieces(texts, longest):
        group.append(piece)
        size += len(piece[1]) + longest
        if size >= PIECE_CHARS:
            yield _hash_group(group, orders, bits)
            group, size = [], 0
    if group:
        yield _hash_group(group, orders, bits)


def _hash_group(group, orders, bits):
    longest = max(orders)
    gap = "\0" * longest
    codes = np.frombuffer((gap.join(text for _, text, _ in group) + gap).encode("utf-32-le", "surrogatepass"), "<u4")
    lengths = np.array([len(text) for _, text, _ in group])
    starts = np.concatenate([[0], np.cumsum(lengths + longest)[:-1]])
    outside = codes == 0
    for start, length, kept in zip(starts, lengths, (kept for _, _, kept in group), strict=True):
        if kept < length:
            outside[start + kept : start + length] = True
    padded = np.concatenate([codes, np.zeros(longest, "<u4")])
    buckets = np.empty((len(orders), len(codes)), np.int32)
    rolling = np.zeros(len(codes), np.uint32)
    for n in range(1, longest + 1):
        rolling = rolling * np.uint32(0x01000193) + padded[n - 1 : n - 1 + len(codes)]
        if n in orders:
            mixed = (rolling ^ (rolling >> np.uint32(15)) ^ np.uint32(n)) * np.uint32(0x9E3779B1)
            line = (mixed >> np.uint32(32 - bits)).astype(np.int32)
            line[outside] = 1 << bits
            buckets[orders.index(n)] = line
    return np.array([row for row, _, _ in group]), starts, buckets


def bucket_counts(df: DataFrame, text: str, label: str, orders: tuple[int, ...], bits: int) -> DataFrame:
    """How often each n-gram bucket occurs in the texts of each label: (label, bucket, n).

    Each task adds up its own rows first, so it sends at most one row per label and bucket.
    """

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        totals: dict[str, np.ndarray] = {}
        for batch in batches:
            for value, rows in batch.groupby("label"):
                total = totals.setdefault(value, np.zeros((1 << bits) + 1, np.int64))
                for _, _, buckets in hashed_ngrams(rows["text"], orders, bits):
                    total += np.bincount(buckets.ravel(), minlength=(1 << bits) + 1)
        for value, total in totals.items():
            seen = np.flatnonzero(total[:-1])
            yield pd.DataFrame({"label": value, "bucket": seen, "n": total[seen]})

    rows = df.select(F.col(label).cast("string").alias("label"), F.col(text).alias("text")).where("label is not null")
    counted = rows.mapInPandas(count, "label string, bucket int, n long")
    return counted.groupBy("label", "bucket").agg(F.sum("n").alias("n"))
