"""Phrases whose words occur together far more often than apart, per language.

Counts of all frequent phrases are kept as two sorted streams: in prefix order, where a phrase
follows its first words, and in suffix order, where it follows its last words. Merge joins of
the streams give the counts of both sides of every cut, and of extensions by a word.

The counts are exact. A phrase can only be frequent if all pairs of words in it are, so pairs
are counted first. Longer phrases are then counted where a filter of fixed size lets all their
pairs pass. Pairs that pass wrongly cost time and change nothing.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Callable, Iterator
from itertools import count

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from opsledger.llm.common import checkpointed, sized

# Texts are cut into pieces at these characters, and pieces into words at spaces and tabs.
PIECE_ENDS = b".,;:!?\n\x0b\x0c\r"
# A byte that UTF-8 never uses marks the end of a piece.
_END = b"\xff"
_MARK_ENDS = bytes.maketrans(PIECE_ENDS, _END * len(PIECE_ENDS))
LONGEST = 4
# Words whose phrases a task counts together before passing the counts on.
BLOCK_WORDS = 4_000_000
# A block's phrases are counted in so many parts, told apart by the first word. Equal phrases lie
# in one part, so more parts take less memory and give the same rows.
PARTS = 16
# Positions looked up, and rows passed on, at once.
SLICE = 1 << 16
# Bits of the filter of frequent pairs. It is sent to every task, whatever the data's size.
FILTER_BITS = 1 << 27

COUNTS = "lang string, phrase string, n long"


class WordBlock:
    """Words of many texts as numbers; 0 ends a piece."""

    def __init__(self):
        self.numbers: dict[bytes, int] = defaultdict(count(1).__next__)
        self.numbers[_END] = 0
        self.langs: dict[str, int] = defaultdict(count().__next__)
        self.texts: list[np.ndarray] = []
        self.text_langs: list[int] = []
        self.size = 0

    def add(self, text: str, lang: str) -> None:
        words = text.encode().lower().translate(_MARK_ENDS).replace(_END, b" \xff ").split()
        words.append(_END)
        self.texts.append(np.fromiter(map(self.numbers.__getitem__, words), np.int32, len(words)))
        self.text_langs.append(self.langs[lang])
        self.size += len(words)

    def close(self) -> None:
        """Set ``words`` and ``lang_of``, the word and language numbers of all positions."""
        self.words = np.concatenate(self.texts)
        self.lang_of = np.repeat(np.array(self.text_langs, np.int32), [len(t) for t in self.texts])
        self.spelling = pa.array(list(self.numbers), pa.binary())
        self.lang_names = pa.array(list(self.langs), pa.string())
        del self.texts, self.numbers

    def counts(self, begins: np.ndarray, pairs: np.ndarray, lengths: range) -> Iterator[pa.RecordBatch]:
        """Rows for the phrases of these lengths that begin where ``begins`` is set and in which
        every pair of words begins where ``pairs`` is set."""
        part_of = (self.words % PARTS).astype(np.uint8)
        for part in range(PARTS):
            at = np.flatnonzero(begins & (part_of == part))
            group = self.lang_of[at].astype(np.int64)
            for length in range(1, lengths.stop):
                if length > 1:
                    goes_on = pairs[at + length - 2]
                    at, group = at[goes_on], group[goes_on]
                keys = group * len(self.spelling) + self.words[at + length - 1]
                _, first, group, n = np.unique(keys, return_index=True, return_inverse=True, return_counts=True)
                if length in lengths:
                    yield from self.spelled(at[first], length, n)

    def spelled(self, first: np.ndarray, length: int, n: np.ndarray) -> Iterator[pa.RecordBatch]:
        """Rows for the phrases of ``length`` words that begin at the positions ``first``."""
        for start in range(0, len(first), SLICE):
            at = first[start : start + SLICE]
            words = [self.spelling.take(pa.array(self.words[at + i])) for i in range(length)]
            yield self.rows(self.lang_of[at], pc.binary_join_element_wise(*words, b" "), n[start : start + SLICE])

    def rows(self, lang: np.ndarray, phrase: pa.Array, n: np.ndarray) -> pa.RecordBatch:
        columns = [self.lang_names.take(pa.array(lang)), phrase.cast(pa.string()), pa.array(n.astype(np.int64))]
        return pa.RecordBatch.from_arrays(columns, names=["lang", "phrase", "n"])


def _count_blocks(docs: DataFrame, count_block: Callable[[WordBlock], Iterator[pa.RecordBatch]]) -> DataFrame:
    """Sum what ``count_block`` counts in each block of words."""

    def count_texts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        block = WordBlock()
        for batch in batches:
            for text, lang in zip(batch.column("text"), batch.column("lang"), strict=True):
                block.add(text.as_py(), lang.as_py())
                if block.size >= BLOCK_WORDS:
                    block.close()
                    yield from count_block(block)
                    block = WordBlock()
        if block.size:
            block.close()
            yield from count_block(block)

    texts = docs.select("text", F.coalesce(F.col("lang").cast("string"), F.lit("und")).alias("lang")).where("text is not null")
    # The blocks are counted already, so rows go straight to where they are summed.
    return texts.mapInArrow(count_texts, COUNTS).repartition("lang", "phrase").groupBy("lang", "phrase").agg(F.sum("n").alias("n"))


def _pairs(real: np.ndarray) -> np.ndarray:
    """Where a word is followed by another in its piece."""
    return np.append(real[:-1] & real[1:], False)


def _count_words_and_pairs(block: WordBlock) -> Iterator[pa.RecordBatch]:
    """Words, pairs of words, and all words of each language under the empty phrase."""
    real = block.words > 0
    total = np.bincount(block.lang_of[real], minlength=len(block.lang_names))
    yield block.rows(np.arange(len(total)), pa.array([b""] * len(total), pa.binary()), total)
    yield from block.counts(real, _pairs(real), range(1, 3))


def _pair_bits(lang: np.ndarray, first: np.ndarray, second: np.ndarray, bits: int) -> tuple[np.ndarray, np.ndarray]:
    """Two places in the filter for each pair, from 64-bit hashes of its parts."""
    mixed = (lang * np.uint64(0x9E3779B97F4A7C15) + first) * np.uint64(0xC2B2AE3D27D4EB4F) + second
    mixed = (mixed ^ (mixed >> np.uint64(29))) * np.uint64(0x165667B19E3779F9)
    return (mixed >> np.uint64(32)) % np.uint64(bits), (mixed & np.uint64(0xFFFFFFFF)) % np.uint64(bits)


def _hashes(values: list[bytes]) -> np.ndarray:
    return np.fromiter(map(xxhash.xxh64_intdigest, values), np.uint64, len(values))


def pair_filter(pairs: DataFrame, bits: int = FILTER_BITS) -> np.ndarray:
    """Bit field in which the places of all (lang, phrase) pairs are set."""

    def places(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            both = [p.encode().split(b" ") for p in batch.column("phrase").to_pylist()]
            langs = _hashes([lang.encode() for lang in batch.column("lang").to_pylist()])
            found = np.concatenate(_pair_bits(langs, _hashes([b[0] for b in both]), _hashes([b[1] for b in both]), bits))
            yield pa.RecordBatch.from_pydict({"byte": (found >> np.uint64(3)).astype(np.int64), "bit": (found & np.uint64(7)).astype(np.int32)})

    # At most one small row per byte of the filter reaches the driver.
    set_bits = pairs.mapInArrow(places, "byte long, bit int").groupBy("byte").agg(F.bit_or(F.expr("shiftleft(1, bit)")).cast("short").alias("bits"))
    table = set_bits.toArrow()
    field = np.zeros(bits // 8, np.uint8)
    field[table["byte"].to_numpy()] = table["bits"].to_numpy().astype(np.uint8)
    return field


def _count_longer(block: WordBlock, field: np.ndarray) -> Iterator[pa.RecordBatch]:
    """Phrases of three and four words in which every pair passes the filter."""
    words, passes = block.words, _pairs(block.words > 0)
    hashes = _hashes(block.spelling.to_pylist())
    langs = _hashes([name.encode() for name in block.lang_names.to_pylist()])
    for start in range(0, len(words), SLICE):
        at = start + np.flatnonzero(passes[start : start + SLICE])
        for place in _pair_bits(langs[block.lang_of[at]], hashes[words[at]], hashes[words[at + 1]], len(field) * 8):
            passes[at] &= (field[place >> np.uint64(3)] >> (place & np.uint64(7)).astype(np.uint8) & 1).astype(bool)
    yield from block.counts(passes, passes, range(3, LONGEST + 1))


def count_phrases(docs: DataFrame, min_count: int, filter_bits: int = FILTER_BITS) -> DataFrame:
    """Phrases of one to four words that occur ``min_count`` times in their language, from
    (text, lang) rows: (lang, phrase, n). The empty phrase holds the language's number of words."""
    short = checkpointed(_count_blocks(docs, _count_words_and_pairs).where((F.col("n") >= min_count) | (F.col("phrase") == "")))
    field = docs.sparkSession.sparkContext.broadcast(pair_filter(short.where("phrase like '% %'"), filter_bits))
    longer = checkpointed(_count_blocks(docs, lambda block: _count_longer(block, field.value)).where(F.col("n") >= min_count))
    return short.unionByName(longer)


def collocations(docs: DataFrame, min_count: int = 30, absorbed_percent: int = 80, top: int = 2000) -> DataFrame:
    """The ``top`` phrases of two to four words of each language, from (text, lang) rows.

    Returns (lang, rank, phrase, a, l, r, n, score): ``a`` counts the phrase, ``l`` and ``r``
    the two sides of its weakest cut, ``n`` all words of the language, and the score is
    2,000,000 a / (l + r), rounded down. Phrases stand in pieces between punctuation marks and
    line ends, A-Z in lower case. A phrase is dropped if a longer one around it occurs at least
    ``absorbed_percent`` as often. Ties go to the more frequent phrase, then by spelling.

    A null language is ``und``, null and empty texts have no words, repeated rows count each
    time, other columns are ignored, and an empty table gives no phrases.
    """
    counts = count_phrases(docs.select("text", "lang"), min_count)
    words = F.split("phrase", " ")
    stored = counts.where("phrase <> ''").select("lang", "phrase", F.array_join(F.reverse(words), " ").alias("backwards"), F.size(words).alias("size"), F.col("n").alias("a"))

    prefix_order = stored.select("lang", F.col("phrase").alias("head"), F.col("a").alias("l")).hint("merge")
    suffix_order = stored.select("lang", F.col("backwards").alias("tail"), F.col("a").alias("r")).hint("merge")
    candidates = stored.where("size > 1")
    cuts = (
        candidates.select("*", F.explode(F.sequence(F.lit(1), F.col("size") - 1)).alias("k"))
        .select("lang", "phrase", "a", "k", F.expr("substring_index(phrase, ' ', k)").alias("head"), F.expr("substring_index(backwards, ' ', size - k)").alias("tail"))
        .join(prefix_order, ["lang", "head"])
        .join(suffix_order, ["lang", "tail"])
        .withColumn("score", F.expr("2000000 * cast(a as decimal(30, 0)) div (l + r)"))
    )
    weakest = cuts.groupBy("lang", "phrase", "a").agg(F.min(F.struct("score", "k", "l", "r")).alias("cut"))

    # Any longer phrase around a candidate lies around one that is a single word longer.
    extended = candidates.where("size > 2").select(
        "lang",
        F.explode(F.array(F.expr("substring_index(phrase, ' ', size - 1)"), F.expr("substring_index(phrase, ' ', 1 - size)"))).alias("phrase"),
        F.col("a").alias("longer"),
    )
    longest = extended.groupBy("lang", "phrase").agg(F.max("longer").alias("longer")).hint("merge")
    kept = weakest.join(longest, ["lang", "phrase"], "left").where(F.expr(f"longer is null or 100 * longer < {absorbed_percent} * a"))

    totals = sized(counts.where("phrase = ''").select("lang", "n"))
    order = Window.partitionBy("lang").orderBy(F.desc("cut.score"), F.desc("a"), "phrase")
    best = kept.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= top)
    return best.join(totals, "lang").select("lang", F.col("rank").cast("long"), "phrase", "a", "cut.l", "cut.r", "n", "cut.score")
