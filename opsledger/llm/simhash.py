"""Near-duplicate documents by SimHash fingerprints that differ in few bits.

Fingerprints are compared bit-sliced: 64 of them are stored as 64 bit planes, one machine
word per bit position, so that a few word operations update 64 distances at once.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce
from itertools import combinations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from opsledger.llm.common import checkpointed
from opsledger.llm.components import connected_components

BITS = 64
LANES = 64
SEED = 42
# Buckets of more fingerprints than this are split.
BLOCK = 512
# Buckets that are compared in one go.
BUCKETS_AT_ONCE = 200
# Comparisons held in memory at once, and bit positions between two looks for lost blocks.
CHUNK = 1 << 17
PLANES_PER_LOOK = 8


def text_fingerprint(text: str | None, shingle: int) -> int:
    """Majority of the bits of the XXH64 hashes of all word shingles of a text.

    Words are separated by ASCII white space, A-Z are lower-cased and repeated shingles count
    each time. A text with fewer words is one shingle, one without words gives zero.
    """
    words = (text or "").encode("utf-8", "surrogatepass").lower().split()
    if not words:
        return 0
    parts = [words[i:] for i in range(shingle)] if len(words) >= shingle else [[w] for w in words]
    hashes = np.array([xxhash.xxh64_intdigest(s, SEED) for s in map(b" ".join, zip(*parts))], "<u8")
    ones = np.zeros(BITS, np.int64)
    for at in range(0, len(hashes), CHUNK):
        part = hashes[at : at + CHUNK]
        ones += np.unpackbits(part.view(np.uint8).reshape(len(part), 8), axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * ones > len(hashes), bitorder="little").view("<u8")[0])


def fingerprints(docs: DataFrame, shingle: int = 3) -> DataFrame:
    """(doc_id, fingerprint) of each whole text, the 64 bits stored as a signed long."""

    def compute(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = np.array([text_fingerprint(t, shingle) for t in batch.column("text").to_pylist()], np.uint64)
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(found.view(np.int64))], names=["doc_id", "fingerprint"])

    id_type = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(compute, f"doc_id {id_type}, fingerprint long")


def within_radius(planes: np.ndarray, word: np.ndarray, query: np.ndarray, radius: int) -> np.ndarray:
    """For each comparison of ``query[i]`` with the 64 fingerprints in ``planes[:, word[i]]``,
    the lanes at most ``radius`` bits away, as the bits of one word.

    Every lane counts its differing bits in a vertical binary counter that starts so high
    that it overflows at radius + 1. A block whose lanes have all overflowed is abandoned.
    """
    digits = max(1, int(radius).bit_length())
    start = (1 << digits) - 1 - radius
    full = np.uint64(0xFFFFFFFFFFFFFFFF)
    result = np.zeros(len(word), np.uint64)
    alive = np.arange(len(word))
    counter = [np.full(len(word), full if start >> d & 1 else np.uint64(0)) for d in range(digits)]
    beyond = np.zeros(len(word), np.uint64)
    for bit in range(BITS):
        carry = planes[bit][word] ^ (np.uint64(0) - (query >> np.uint64(bit) & np.uint64(1)))
        for d in range(digits):
            counter[d], carry = counter[d] ^ carry, counter[d] & carry
        beyond |= carry
        if bit % PLANES_PER_LOOK == PLANES_PER_LOOK - 1:
            open_ = beyond != full
            alive, word, query, beyond = alive[open_], word[open_], query[open_], beyond[open_]
            counter = [c[open_] for c in counter]
            if not len(alive):
                return result
    result[alive] = ~beyond
    return result


def linked_pairs(prints: np.ndarray, bucket: np.ndarray, radius: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Positions (i, j), i < j, of fingerprints in the same bucket within the radius.

    ``bucket`` is sorted. Each bucket fills words of 64 lanes of its own.
    """
    first = np.flatnonzero(np.append(True, bucket[1:] != bucket[:-1]))
    sizes = np.diff(np.append(first, len(bucket)))
    place = np.arange(len(bucket)) - np.repeat(first, sizes)
    words = -(-sizes // LANES)
    first_word = np.repeat(np.cumsum(words) - words, sizes)
    own = first_word + place // LANES
    starts = np.flatnonzero(place % LANES == 0)
    lane = (place % LANES).astype(np.uint64)
    planes = np.stack([np.bitwise_or.reduceat((prints >> np.uint64(b) & np.uint64(1)) << lane, starts) for b in range(BITS)])
    lanes_used = np.diff(np.append(starts, len(bucket)))
    # Each fingerprint meets its own word and the later words of its bucket.
    meets = np.repeat(words, sizes) - place // LANES
    meets[(np.repeat(sizes, sizes) == 1)] = 0
    ends = np.cumsum(meets)
    at = 0
    while at < len(prints):
        stop = max(at + 1, int(np.searchsorted(ends, (ends[at - 1] if at else 0) + CHUNK, "right")))
        query = np.repeat(np.arange(at, stop), meets[at:stop])
        if len(query):
            begin = np.repeat(ends[at:stop] - meets[at:stop], meets[at:stop])
            word = own[query] + np.arange(ends[stop - 1] - len(query), ends[stop - 1]) - begin
            hits = within_radius(planes, word, prints[query], radius)
            some = np.flatnonzero(hits)
            bits = np.unpackbits(hits[some].astype("<u8").view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
            row, found = np.nonzero(bits)
            word = word[some][row]
            i, j = query[some][row], starts[word] + found
            real = (found < lanes_used[word]) & (j > i)
            yield i[real], j[real]
        at = stop


def _smallest_linked(n: int, i: np.ndarray, j: np.ndarray) -> np.ndarray:
    """Smallest position that each of ``n`` positions reaches over the links."""
    label = np.arange(n)
    while True:
        low = np.minimum(label[i], label[j])
        new = label.copy()
        np.minimum.at(new, label[i], low)
        np.minimum.at(new, label[j], low)
        new = new[new]
        if (new == label).all():
            return label
        label = new


def _signed(mask: int) -> int:
    return mask - (1 << BITS) if mask >> (BITS - 1) else mask


def _finer(mask: int, radius: int) -> list[int]:
    """Masks that add one of radius + 1 parts of the other bits. Fingerprints within the radius
    that agree under ``mask`` agree under at least one of these."""
    free = [b for b in range(BITS) if not mask >> b & 1]
    return [mask | sum(1 << int(b) for b in part) for part in np.array_split(free, radius + 1)]


def small_buckets(distinct: DataFrame, radius: int, block: int = BLOCK) -> DataFrame:
    """Buckets (mask, key) of fingerprints such that any two within the radius share one.

    The bits are cut into radius + 2 parts. Two fingerprints within the radius agree in at least
    two of these, so buckets form by all pairs of parts. A bucket of more than ``block``
    fingerprints is split by parts of its other bits, again and again. Each split copies a
    fingerprint radius + 1 times, and the splits end when a bucket has too few free bits for more
    than ``block`` fingerprints. So the copies don't grow with the size of a bucket.
    """
    parts = np.array_split(np.arange(BITS), radius + 2)
    masks = [sum(1 << int(b) for b in np.concatenate(pair)) for pair in combinations(parts, 2)]
    start = F.array(*[F.lit(_signed(m)) for m in masks])
    members = distinct.select("node", "fingerprint", F.explode(start).alias("mask"))
    found = []
    while True:
        members = members.withColumn("key", F.col("fingerprint").bitwiseAND(F.col("mask")))
        sizes = checkpointed(members.groupBy("mask", "key").agg(F.count("*").alias("size")).where("size > 1"))
        splits = {m: _finer(m, radius) for m in masks if BITS - m.bit_count() > max(radius, int(block).bit_length() - 1)}
        large = F.col("size") > block
        if not splits or sizes.where(large).isEmpty():
            return reduce(DataFrame.unionByName, [*found, members.join(sizes.drop("size"), ["mask", "key"])])
        large = large & F.col("mask").isin([_signed(m) for m in splits])
        found.append(members.join(sizes.where(~large).drop("size"), ["mask", "key"]))
        finer = F.create_map(*[c for m, f in splits.items() for c in (F.lit(_signed(m)), F.array(*[F.lit(_signed(x)) for x in f]))])
        members = members.join(sizes.where(large).drop("size"), ["mask", "key"]).select("node", "fingerprint", F.explode(finer[F.col("mask")]).alias("mask"))
        members = members.distinct()  # Several masks may lead to the same finer one.
        masks = sorted({x for f in splits.values() for x in f})


def link_fingerprints(distinct: DataFrame, radius: int, block: int = BLOCK) -> DataFrame:
    """Links (a, b) that join the same components as all pairs within ``radius`` bits.

    ``distinct`` has (node, fingerprint), each fingerprint once. Fingerprints are compared
    inside their buckets, and each task reports a chain of links instead of all pairs.
    """

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, batch.num_rows, BUCKETS_AT_ONCE):
                yield _links(batch.column("members").slice(at, BUCKETS_AT_ONCE), radius)

    node_type = distinct.schema["node"].dataType.simpleString()
    # A bucket is gathered into one row: the planner may undo a repartition that follows a join.
    buckets = small_buckets(distinct, radius, block).groupBy("mask", "key").agg(F.collect_list(F.struct("node", "fingerprint")).alias("members"))
    return buckets.select("members").mapInArrow(compare, f"a {node_type}, b {node_type}")


def _links(buckets: pa.ListArray, radius: int) -> pa.RecordBatch:
    nodes, prints = buckets.flatten().flatten()
    bucket = np.repeat(np.arange(len(buckets)), pc.list_value_length(buckets).to_numpy())
    every = np.arange(len(nodes))
    label = every
    for i, j in linked_pairs(prints.to_numpy().view(np.uint64), bucket, radius):
        label = _smallest_linked(len(nodes), np.concatenate([i, every]), np.concatenate([j, label]))
    moved = np.flatnonzero(label != every)
    return pa.RecordBatch.from_arrays([nodes.take(pa.array(moved)), nodes.take(pa.array(label[moved]))], names=["a", "b"])


def near_duplicates(docs: DataFrame, shingle: int = 3, radius: int = 2) -> DataFrame:
    """Groups of documents linked by fingerprints at most ``radius`` bits apart.

    Returns (doc_id, fingerprint, component_id) for every row, component_id being the
    smallest doc_id that can be reached over links; a document without links is its own
    group. Null and empty texts have fingerprint zero and are linked like any other. Only
    fingerprints link rows: a doc_id may be repeated with another text, and rows with a null
    doc_id link others, but only a group without any doc_id has a null component.
    """
    prints = checkpointed(fingerprints(docs, shingle))
    distinct = checkpointed(prints.groupBy("fingerprint").agg(F.min("doc_id").alias("smallest")))
    links = link_fingerprints(distinct.select(F.col("fingerprint").alias("node"), "fingerprint"), radius)
    linked = connected_components(links).withColumnRenamed("node", "fingerprint")
    ids = linked.join(distinct, "fingerprint").groupBy("component").agg(F.min("smallest").alias("component_id"))
    found = distinct.join(linked.join(ids, "component"), "fingerprint", "left")
    groups = found.select("fingerprint", F.coalesce("component_id", "smallest").alias("component_id"))
    return prints.join(groups, "fingerprint").select("doc_id", "fingerprint", "component_id")
