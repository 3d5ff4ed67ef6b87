"""Align the tokens that two tokenizers make of the same texts, and count which go together.

Byte offsets at which tokens of both end are shared cuts. They are found by divide and conquer:
a shared cut near the middle of an interval is located by bisection and both halves are treated
the same way. An interval without one is a group of tokens that belong together.

Neither tokenizer joins anything across a single space between visible characters, so texts are
cut there first and each distinct word is aligned once.
"""

from __future__ import annotations

import hashlib
import os
from collections.abc import Iterator
from functools import lru_cache
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from opsledger.llm.common import checkpointed
from opsledger.llm.tokens import IRREGULAR_SPACE, grouped

# Distinct words that are encoded in one call, and bytes of text that are aligned together.
WORDS_AT_ONCE = 20_000
GROUP_BYTES = 1_000_000
# Bytes of linked pairs that are counted together.
LINK_BYTES = 8_000_000
# Pair counts are sent to every task up to this many pairs, and joined by a shuffle beyond it.
MAX_PAIRS_SENT = 4_000_000

_ALIGNED = "row long, doc_id {id_type}, n_a long, n_b long, n_groups long, n_links long, groups_sha256 string, links binary"


def default_pieces() -> str:
    """Path of the sentence-piece vocabulary in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")


def shared_cuts(a: np.ndarray, b: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Where both tokenizations of a text have an end, as token counts of each from the start.

    ``a`` and ``b`` are ascending end offsets with the same last one. All intervals of a level
    are cut at once, each at the shared end nearest to the middle of its ``a`` tokens.
    """
    first, last = np.array([0]), np.array([len(a) - 1])  # Tokens of the open intervals.
    cuts = [last]
    while len(first):
        middle, cut, looking, distance = (first + last) // 2, np.full(len(first), -1), np.flatnonzero(first < last), 0
        while len(looking):
            for i in (middle[looking] - distance, middle[looking] + distance):
                inside = (i >= first[looking]) & (i < last[looking])
                end = a[np.where(inside, i, 0)]
                shared = inside & (b[np.searchsorted(b, end)] == end)
                cut[looking[shared]] = i[shared]
            distance += 1
            looking = looking[(cut[looking] < 0) & (distance <= last[looking] - middle[looking])]
        found = cut >= 0  # An interval without a shared end is a group.
        first, last = np.concatenate([first[found], cut[found] + 1]), np.concatenate([cut[found], last[found]])
        cuts.append(cut[found])
    of_a = np.sort(np.concatenate(cuts))
    return of_a + 1, np.searchsorted(b, a[of_a]) + 1


class Aligned(NamedTuple):
    """Alignment of a text: its groups as text, its linked id pairs, and its counts."""

    groups: bytes
    links: bytes
    n_a: int
    n_b: int
    n_groups: int
    odd: int  # How many words the tokens of either side don't spell.


NOTHING = Aligned(b"", b"", 0, 0, 0, 0)


class Words(NamedTuple):
    """The same for many words: Arrow arrays of the first two, and a line of counts each."""

    groups: pa.Array
    links: pa.Array
    counts: np.ndarray

    def text(self, indices: pa.Array, ends: np.ndarray) -> list[Aligned]:
        """The alignments of texts made of the words at ``indices``, up to each of ``ends``."""
        sums = np.add.reduceat(self.counts[indices.to_numpy()], ends[:-1], axis=0)
        joined = [_joined(values.take(indices), ends) for values in (self.groups, self.links)]
        return [Aligned(*x) for x in zip(*joined, *sums.T.tolist(), strict=True)]


def _joined(values: pa.Array, ends: np.ndarray) -> list[memoryview]:
    """Binary values joined between successive ``ends``."""
    _, starts, data = values.buffers()
    at = np.frombuffer(starts, np.int64, len(values) + 1)[ends].tolist() if len(values) else [0] * len(ends)
    data = memoryview(data or b"")
    return [data[a:b] for a, b in zip(at, at[1:], strict=False)]


def _binary(data: bytes | pa.Buffer, ends: np.ndarray) -> pa.Array:
    """``data`` cut at ``ends``, the first of which is where it starts."""
    return pa.LargeBinaryArray.from_buffers(pa.large_binary(), len(ends) - 1, [None, pa.py_buffer(ends.astype(np.int64)), pa.py_buffer(data)])


class Aligner:
    """Aligns a byte-level BPE (a) with a sentence-piece BPE (b)."""

    def __init__(self, bytes_path: str, pieces_path: str):
        from sentencepiece import SentencePieceProcessor
        from tokenizers import Tokenizer
        from tokenizers.pre_tokenizers import ByteLevel

        self.a = Tokenizer.from_file(bytes_path)
        self.a.encode_special_tokens = True
        self.b = SentencePieceProcessor(model_file=pieces_path)
        # Byte-level vocabularies spell printable bytes as themselves and the others, in
        # order, as the characters from 256 on.
        alphabet = set(ByteLevel.alphabet())
        others = [b for b in range(256) if chr(b) not in alphabet]
        spelled = {c: ord(c) for c in alphabet if ord(c) < 256} | {chr(256 + i): b for i, b in enumerate(others)}
        vocabulary = sorted((i, token) for token, i in self.a.get_vocab().items())
        self.a_bytes = pa.array([bytes(spelled.get(c, 0) for c in token) for _, token in vocabulary], pa.large_binary())
        self.b_bytes = pa.array(
            [
                bytes([int(piece[3:-1], 16)]) if self.b.is_byte(i) else piece.replace("▁", " ").encode()
                for i, piece in enumerate(map(self.b.id_to_piece, range(self.b.get_piece_size())))
            ],
            pa.large_binary(),
        )
        if max(len(self.a_bytes), len(self.b_bytes)) > 1 << 16:
            raise ValueError("a pair of ids is kept in 32 bits, so vocabularies may hold 65,536 tokens at most")
        self.decimals = pa.array([str(i).encode() for i in range(max(len(self.a_bytes), len(self.b_bytes)))], pa.large_binary())

    def _align(self, text: str, word_ends: np.ndarray) -> Words | None:
        """Align a text that begins with a space, which ``word_ends`` cuts where no token
        crosses; None if the tokens of either side don't spell it."""
        ids, ends = [], []
        encoded = self.a.encode_batch_fast([text], add_special_tokens=False)[0].ids, self.b.encode(text[1:], num_threads=1)
        for tokens, spelling in zip(encoded, (self.a_bytes, self.b_bytes), strict=True):
            spelled = spelling.take(pa.array(tokens, pa.int32()))
            if not tokens or spelled.buffers()[2].to_pybytes() != text.encode():
                return None
            ids.append(np.array(tokens))
            ends.append(np.frombuffer(spelled.buffers()[1], np.int64, len(spelled) + 1)[1:])
        a, b = ends
        cuts = shared_cuts(a, b)

        # Groups as text: the ids of a, a bar, those of b, and a semicolon.
        group_of = [np.repeat(np.arange(len(c)), np.diff(c, prepend=0)) for c in cuts]
        order = np.argsort(np.concatenate([2 * group_of[0], 2 * group_of[1] + 1]), kind="stable")
        marks = np.zeros(len(order), np.int64)
        marks[cuts[0] - 1], marks[len(a) + cuts[1] - 1] = 1, 2
        marks = pa.array([b",", b"|", b";"], pa.large_binary()).take(pa.array(marks[order]))
        written = pc.binary_join_element_wise(self.decimals.take(pa.array(np.concatenate(ids)[order])), marks, pa.scalar(b"", pa.large_binary()))

        # Between successive ends of either side lie the bytes that one token of each shares.
        either = np.sort(np.concatenate([a, b[a[np.searchsorted(a, b)] != b]]))
        links = ids[0][np.searchsorted(a, either)] << 16 | ids[1][np.searchsorted(b, either)]

        at = [np.append(0, np.searchsorted(x, word_ends) + 1) for x in (a, b, a[cuts[0] - 1], either)]
        starts = np.frombuffer(written.buffers()[1], np.int64, len(written) + 1)
        counts = np.stack([*(np.diff(x) for x in at[:3]), np.zeros(len(word_ends), np.int64)], axis=1).astype(np.int32)
        return Words(_binary(written.buffers()[2], starts[at[0] + at[1]]), _binary(links.astype("<u4").tobytes(), at[3] * 4), counts)

    def _align_words(self, words: pa.Array) -> list[Words]:
        """Align words that follow a space, or begin with the line end that they follow."""
        # A word put first keeps the space before the text away from line ends.
        joined = pc.binary_join(pa.ListArray.from_arrays([0, len(words)], words), " ")[0].as_py()
        line_end = pc.starts_with(words, "\n").to_numpy(zero_copy_only=False)
        ends = np.cumsum(np.append(2, pc.binary_length(words).to_numpy() + ~line_end))
        found = self._align(f" x {joined}".replace(" \n", "\n"), ends)
        if found:
            return [Words(found.groups.slice(1), found.links.slice(1), found.counts[1:])]
        if len(words) == 1:
            nothing = _binary(b"", np.zeros(2))
            return [Words(nothing, nothing, np.array([[0, 0, 0, 1]]))]
        half = len(words) // 2
        return self._align_words(words.slice(0, half)) + self._align_words(words.slice(half))

    def align_texts(self, texts: pa.Array) -> Iterator[Aligned]:
        """The alignment of each text with a space before it. Missing and empty texts, and
        those whose tokens don't spell them, have no tokens."""
        texts = pc.fill_null(texts, "")
        whole = pc.or_(pc.equal(texts, ""), pc.match_substring_regex(texts, IRREGULAR_SPACE))
        cut = pc.split_pattern(pc.replace_substring(texts.filter(pc.invert(whole)), "\n", " \n"), " ")
        words = cut.flatten().dictionary_encode()
        parts = [w for i in range(0, len(words.dictionary), WORDS_AT_ONCE) for w in self._align_words(words.dictionary.slice(i, WORDS_AT_ONCE))]
        regular = iter(())
        if parts:
            groups, links, counts = zip(*parts, strict=True)
            ends = np.append(0, np.cumsum(pc.list_value_length(cut).to_numpy()))
            regular = iter(Words(pa.concat_arrays(groups), pa.concat_arrays(links), np.concatenate(counts)).text(words.indices, ends))
        for i, irregular in enumerate(whole.to_pylist()):
            found = self._align_whole(texts[i].as_py()) if irregular else next(regular)
            yield NOTHING if found.odd else found

    def _align_whole(self, text: str) -> Aligned:
        found = self._align(f" {text}", np.array([len(text.encode()) + 1])) if text else None
        return found.text(pa.array([0]), np.array([0, 1]))[0] if found else NOTHING


@lru_cache(maxsize=1)
def _aligner(bytes_path: str, pieces_path: str) -> Aligner:
    """The aligner of two vocabularies; a Python worker keeps it from task to task."""
    return Aligner(bytes_path, pieces_path)


def align_documents(docs: DataFrame, bytes_path: str, pieces_path: str) -> DataFrame:
    """Align the tokens of each (doc_id, text) row.

    Returns (row, doc_id, n_a, n_b, n_groups, n_links, groups_sha256, links). ``links`` holds
    the linked id pairs as little-endian 32-bit integers, the first id in the upper half. The
    checksum is of the groups as ``a1,a2|b1;a3|b2,b3``, and empty for texts without tokens.
    ``row`` tells repeated rows apart.
    """

    def align_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        aligner, row = _aligner(bytes_path, pieces_path), TaskContext.get().partitionId() << 33
        for batch in batches:
            at = 0
            for texts in grouped(batch.column("text"), GROUP_BYTES):
                found = list(aligner.align_texts(texts))
                sums = np.array([[f.n_a, f.n_b, f.n_groups, len(f.links) // 4] for f in found], np.int64).T
                checksums = [hashlib.sha256(f.groups[:-1]).hexdigest() if f.n_a else "" for f in found]
                yield pa.RecordBatch.from_arrays(
                    [
                        pa.array(np.arange(row, row + len(found))),
                        batch.column("doc_id").slice(at, len(found)),
                        *map(pa.array, sums),
                        pa.array(checksums),
                        pa.array([f.links for f in found], pa.binary()),
                    ],
                    names=["row", "doc_id", "n_a", "n_b", "n_groups", "n_links", "groups_sha256", "links"],
                )
                row, at = row + len(found), at + len(found)

    schema = _ALIGNED.format(id_type=docs.schema["doc_id"].dataType.simpleString())
    return docs.select("doc_id", "text").mapInArrow(align_batches, schema)


def count_links(batches: Iterator[pa.RecordBatch], per_row: bool) -> Iterator[pa.RecordBatch]:
    """How often each id pair is linked, in each row or in parts of about LINK_BYTES."""
    for batch in batches:
        rows, data = batch.column("row"), batch.column("links")
        if per_row:
            parts = ((row.as_py(), links.as_buffer()) for row, links in zip(rows, data, strict=True))
        else:
            parts = ((None, b"".join(links.to_pylist())) for links in grouped(data, LINK_BYTES))
        for row, part in parts:
            pairs, n = np.unique(np.frombuffer(part, "<u4"), return_counts=True)
            yield pa.RecordBatch.from_arrays([pa.array([row] * len(pairs), pa.int64()), pa.array(pairs.astype(np.int64)), pa.array(n)], names=["row", "pair", "n"])


def _count_pairs(links: DataFrame, per_row: bool) -> DataFrame:
    """Counts (row, pair, n) of ``count_links``, to be added up."""
    return links.select("row", "links").mapInArrow(lambda batches: count_links(batches, per_row), "row long, pair long, n long")


def pair_counts(aligned: DataFrame) -> DataFrame:
    """Links of each id pair in all documents: (pair, count, best), ``best`` being 1 where no
    other first id is linked more often with the pair's second id."""
    counts = checkpointed(_count_pairs(aligned, per_row=False).groupBy("pair").agg(F.sum("n").alias("count")))
    second = F.col("pair").bitwiseAND(0xFFFF).alias("second")
    highest = counts.groupBy(second).agg(F.max("count").alias("highest"))
    return counts.withColumn("second", second).join(highest, "second").select("pair", "count", (F.col("count") == F.col("highest")).cast("long").alias("best"))


def score_links(aligned: DataFrame, max_pairs_sent: int = MAX_PAIRS_SENT) -> DataFrame:
    """Add to each row ``n_best``, its links whose pair is the most frequent of its second id
    (ties included), and ``count_sum``, the counts of all its links added up."""
    pairs = checkpointed(pair_counts(aligned))
    if pairs.count() > max_pairs_sent:
        linked = _count_pairs(aligned, per_row=True).join(pairs, "pair")
        sums = linked.groupBy("row").agg(F.sum(F.col("n") * F.col("best")).alias("n_best"), F.sum(F.col("n") * F.col("count")).alias("count_sum"))
        return aligned.drop("links").join(sums, "row", "left").fillna(0, ["n_best", "count_sum"])

    table = pairs.orderBy("pair").toArrow()
    sent = aligned.sparkSession.sparkContext.broadcast((table["pair"].to_numpy().astype("<u4"), table["count"].to_numpy(), table["best"].to_numpy()))

    def add_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pair, count, best = sent.value
        for batch in batches:
            sums = []
            for links in batch.column("links"):
                at = np.searchsorted(pair, np.frombuffer(links.as_buffer(), "<u4"))
                sums.append((int(best[at].sum()), int(count[at].sum())))
            new = np.array(sums, np.int64).reshape(-1, 2).T
            kept = batch.drop_columns(["links"])
            yield pa.RecordBatch.from_arrays([*kept.columns, *map(pa.array, new)], names=[*kept.schema.names, "n_best", "count_sum"])

    kept = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in aligned.schema if f.name != "links")
    return aligned.mapInArrow(add_up, f"{kept}, n_best long, count_sum long")


def align_corpus(docs: DataFrame, bytes_path: str, pieces_path: str) -> DataFrame:
    """Alignment of every (doc_id, text) row, with how typical its links are of the corpus.

    Returns (doc_id, n_a, n_b, n_groups, n_links, n_best, count_sum, groups_sha256). Null and
    empty texts have no tokens, nor have texts that one of the tokenizers can't spell, such as
    those with the mark that it uses for spaces. Repeated rows are counted each time, other
    columns are ignored, and an empty table gives no rows.
    """
    scored = score_links(checkpointed(align_documents(docs, bytes_path, pieces_path)))
    return scored.select("doc_id", "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", "groups_sha256")
