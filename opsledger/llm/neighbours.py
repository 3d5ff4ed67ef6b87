"""Approximate nearest neighbours by pruned graphs, one per shard of vectors.

In a shard's graph each vector points to near vectors in diverse directions: a neighbour is
dropped if one already kept is nearer to it by a factor. A search walks the graph from the
nearest of a sample of entry vectors, always expanding the nearest vectors found so far.
Vectors that no walk can reach are entries themselves. Steps run for many vectors at once in
numpy.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from opsledger.llm.common import checkpointed

DEGREE = 24
BEAM = 48
SEARCH_BEAM = 96
ENTRIES = 512
RELAXATION = 1.2
BATCH = 512
EXPAND = 4


def _distances(vectors: np.ndarray, queries: np.ndarray, ids: np.ndarray) -> np.ndarray:
    """Squared distances of each query to the vectors in its line of ``ids``; -1 is no vector."""
    near = vectors[ids]
    near -= queries[:, None, :]
    return np.where(ids < 0, np.inf, np.einsum("qnd,qnd->qn", near, near))


def _nearest_entries(vectors: np.ndarray, entries: np.ndarray, queries: np.ndarray) -> np.ndarray:
    points = vectors[entries]
    return entries[(np.square(points).sum(axis=1) - 2 * queries @ points.T).argmin(axis=1)]


def beam_search(vectors: np.ndarray, graph: np.ndarray, entries: np.ndarray, queries: np.ndarray, beam: int) -> tuple[np.ndarray, np.ndarray]:
    """Nearest vectors found for each query, nearest first: (ids, squared distances).

    Each step expands the nearest ``EXPAND`` vectors of every beam that have not been expanded.
    """
    n = len(queries)
    lines = np.arange(n)[:, None]
    seen = np.zeros((n, len(vectors) + 1), bool)
    ids = np.full((n, beam), -1)
    ids[:, 0] = _nearest_entries(vectors, entries, queries)
    seen[:, -1] = True
    seen[lines, ids[:, :1]] = True
    far = _distances(vectors, queries, ids)
    done = ids < 0
    while not done.all():
        # Beams are sorted, so the first open places are the nearest.
        order = np.argsort(done, axis=1, kind="stable")[:, :EXPAND]
        chosen = np.where(done[lines, order], -1, ids[lines, order])
        done[lines, order] = True
        new = np.where(chosen[:, :, None] < 0, -1, graph[chosen]).reshape(n, -1)
        new.sort(axis=1)
        new[:, 1:][new[:, 1:] == new[:, :-1]] = -1
        new[seen[lines, new]] = -1
        seen[lines, new] = True
        all_ids = np.concatenate([ids, new], axis=1)
        all_far = np.concatenate([far, _distances(vectors, queries, new)], axis=1)
        all_done = np.concatenate([done, new < 0], axis=1)
        best = np.argsort(all_far, axis=1, kind="stable")[:, :beam]
        ids, far, done = all_ids[lines, best], all_far[lines, best], all_done[lines, best]
    return ids, far


def robust_prune(vectors: np.ndarray, nodes: np.ndarray, candidates: np.ndarray, relaxation: float, degree: int) -> np.ndarray:
    """Neighbours of each node: the nearest candidate is kept and those much nearer to it than
    to the node are dropped, again and again."""
    candidates = np.sort(candidates, axis=1)
    candidates[candidates == nodes[:, None]] = -1
    candidates[:, 1:][candidates[:, 1:] == candidates[:, :-1]] = -1
    far = _distances(vectors, vectors[nodes], candidates)
    order = np.argsort(far, axis=1, kind="stable")
    lines = np.arange(len(nodes))
    candidates, far = candidates[lines[:, None], order], far[lines[:, None], order]
    points = vectors[candidates]
    kept = np.full((len(nodes), degree), -1)
    for place in range(degree):
        nearest = far.argmin(axis=1)
        found = np.isfinite(far[lines, nearest])
        if not found.any():
            break
        kept[:, place] = np.where(found, candidates[lines, nearest], -1)
        between = points - points[lines, nearest][:, None, :]
        covered = relaxation**2 * np.einsum("qnd,qnd->qn", between, between) <= far
        covered[lines, nearest] = True
        far[covered & found[:, None]] = np.inf
    return kept


def reachable(graph: np.ndarray, entries: np.ndarray) -> np.ndarray:
    """Which vectors can be reached from the entries."""
    found = np.zeros(len(graph) + 1, bool)
    found[-1] = True  # -1 is no vector.
    new = entries
    while len(new):
        found[new] = True
        new = np.unique(graph[new])
        new = new[~found[new]]
    return found[:-1]


def build_graph(vectors: np.ndarray, seed: int = 42) -> tuple[np.ndarray, np.ndarray]:
    """Graph of a shard (neighbours per vector, -1 for none) and the vectors to start from."""
    n = len(vectors)
    random = np.random.default_rng(seed)
    entries = np.sort(random.permutation(n)[:ENTRIES])
    graph = random.integers(0, n, (n, DEGREE))
    for relaxation in (1.0, RELAXATION):
        order = random.permutation(n)
        for at in range(0, n, BATCH):
            nodes = order[at : at + BATCH]
            near, _ = beam_search(vectors, graph, entries, vectors[nodes], BEAM)
            graph[nodes] = robust_prune(vectors, nodes, np.concatenate([near, graph[nodes]], axis=1), relaxation, DEGREE)
            _link_back(vectors, graph, nodes, relaxation)
    return graph, np.concatenate([entries, np.flatnonzero(~reachable(graph, entries))])


def _link_back(vectors: np.ndarray, graph: np.ndarray, nodes: np.ndarray, relaxation: float) -> None:
    """Let the new neighbours of ``nodes`` point back, pruning their own lists again."""
    source, target = np.repeat(nodes, DEGREE), graph[nodes].ravel()
    source, target = source[target >= 0], target[target >= 0]
    order = np.argsort(target, kind="stable")
    source, target = source[order], target[order]
    touched, first, counts = np.unique(target, return_index=True, return_counts=True)
    place = np.arange(len(target)) - np.repeat(first, counts)
    for low in range(0, len(touched), BATCH):
        part = slice(low, low + BATCH)
        inside = (target >= touched[part][0]) & (target <= touched[part][-1])
        back = np.full((len(touched[part]), counts[part].max()), -1)
        back[np.searchsorted(touched[part], target[inside]), place[inside]] = source[inside]
        graph[touched[part]] = robust_prune(vectors, touched[part], np.concatenate([graph[touched[part]], back], axis=1), relaxation, DEGREE)


def usable(vectors: DataFrame) -> DataFrame:
    """Rows of (vec_id, embedding) whose vector can be compared: not null, of the usual length,
    with finite components that are not all zero."""
    finite = F.forall("embedding", lambda x: F.coalesce(F.abs(x) < float("inf"), F.lit(False)) & ~F.isnan(x))
    rows = vectors.select("vec_id", "embedding").where(finite & F.exists("embedding", lambda x: x != 0) & F.col("vec_id").isNotNull())
    usual = rows.groupBy(F.size("embedding").alias("n")).count().orderBy(F.desc("count"), "n").first()
    return rows.where(F.size("embedding") == (usual.n if usual else 0))


def build_index(vectors: DataFrame, shard_size: int = 8192) -> DataFrame:
    """One graph per shard over rows of (vec_id, embedding): (shard, entries, ids, points, graph).

    The last four are packed little-endian arrays. Shards are dealt by a hash of the id and
    hold about ``shard_size`` vectors, so a task's memory does not grow with the input. Every
    row is indexed.
    """
    shards = max(1, -(-vectors.count() // shard_size))

    def build(rows: pd.DataFrame) -> pd.DataFrame:
        rows = rows.sort_values("vec_id")
        points = np.stack(rows["embedding"]).astype("<f4")
        graph, entries = build_graph(points)
        packed = [entries.astype("<i4").tobytes(), rows["vec_id"].to_numpy("<i8").tobytes(), points.tobytes(), graph.astype("<i4").tobytes()]
        return pd.DataFrame([[rows["shard"].iloc[0], *packed]], columns=["shard", "entries", "ids", "points", "graph"])

    dealt = vectors.select(F.pmod(F.xxhash64("vec_id"), F.lit(shards)).cast("int").alias("shard"), "vec_id", "embedding")
    return dealt.groupBy("shard").applyInPandas(build, "shard int, entries binary, ids binary, points binary, graph binary")


def search_index(index: DataFrame, queries: DataFrame, k: int, block: int = 4096) -> DataFrame:
    """The ``k`` nearest indexed vectors found for each (query_id, embedding) row.

    Returns (query_id, vec_id, score), score being the Euclidean distance in double precision,
    ties going to the smaller vec_id. Each shard is searched by blocks of about ``block``
    queries, a task holding one shard and one block.
    """
    shards = [r.shard for r in index.select("shard").collect()]
    blocks = max(1, -(-queries.count() // block))

    def search(_, shard: pd.DataFrame, asked: pd.DataFrame) -> pd.DataFrame:
        found = [pd.DataFrame({"query_id": [], "vec_id": [], "score": []})]
        if len(shard) and len(asked):
            found += _search_shard(shard.iloc[0], asked["query_id"].to_numpy(), np.stack(asked["embedding"]), k)
        return pd.concat(found).astype({"query_id": "int64", "vec_id": "int64", "score": "float64"})

    each_block = index.withColumn("block", F.explode(F.sequence(F.lit(0), F.lit(blocks - 1))))
    block_of = F.pmod(F.xxhash64("query_id"), F.lit(blocks)).cast("int")
    each_shard = queries.select("query_id", "embedding", block_of.alias("block"), F.explode(F.lit(shards).cast("array<int>")).alias("shard"))
    pairs = each_block.groupBy("shard", "block").cogroup(each_shard.groupBy("shard", "block"))
    found = pairs.applyInPandas(search, "query_id long, vec_id long, score double")
    nearest = F.row_number().over(Window.partitionBy("query_id").orderBy("score", "vec_id"))
    return found.withColumn("place", nearest).where(F.col("place") <= k).drop("place")


def _search_shard(shard: pd.Series, query_ids: np.ndarray, queries: np.ndarray, k: int) -> Iterator[pd.DataFrame]:
    ids = np.frombuffer(shard["ids"], "<i8")
    points = np.frombuffer(shard["points"], "<f4").reshape(len(ids), -1)
    graph = np.frombuffer(shard["graph"], "<i4").reshape(len(ids), -1)
    entries = np.frombuffer(shard["entries"], "<i4")
    for at in range(0, len(queries), BATCH):
        part = queries[at : at + BATCH].astype("<f4")
        near, _ = beam_search(points, graph, entries, part, max(SEARCH_BEAM, 2 * k))
        exact = np.sqrt(np.square(points[near].astype(np.float64) - part[:, None, :].astype(np.float64)).sum(axis=2))
        exact[near < 0] = np.inf
        order = np.lexsort((ids[near], exact), axis=1)[:, :k]
        lines = np.arange(len(part))[:, None]
        rows = pd.DataFrame(
            {"query_id": np.repeat(query_ids[at : at + BATCH], order.shape[1]), "vec_id": ids[near[lines, order]].ravel(), "score": exact[lines, order].ravel()}
        )
        yield rows[np.isfinite(rows["score"])]


def nearest_neighbours(vectors: DataFrame, queries: DataFrame, k: int = 10, shard_size: int = 8192) -> DataFrame:
    """For each query its ``k`` nearest other vectors found: (query_id, rank, vec_id, score).

    Both inputs have (vec_id, embedding); a query does not find its own id. Equal vectors share
    one place in the graph, and a result lists them by id, so thousands of copies neither
    crowd the graph nor lose a tie. Vectors that are null, zero, not finite or of another length
    take no part. With fewer than ``k`` others, all are listed.
    """
    points = usable(vectors)
    # Only the k + 1 smallest ids of equal vectors can be in a result.
    place = F.row_number().over(Window.partitionBy("embedding").orderBy("vec_id"))
    few = points.distinct().withColumn("place", place).where(F.col("place") <= k + 1)
    equal = checkpointed(few.groupBy("embedding").agg(F.min("vec_id").alias("vec_id"), F.collect_list("vec_id").alias("members")))
    index = checkpointed(build_index(equal, shard_size))
    asked = checkpointed(usable(queries).select(F.col("vec_id").alias("query_id"), "embedding").dropDuplicates(["query_id"]))
    found = search_index(index, asked, k + 1).join(equal.select("vec_id", "members"), "vec_id")
    rows = found.select("query_id", F.explode("members").alias("vec_id"), "score").where("vec_id <> query_id")
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy("score", "vec_id"))
    return rows.withColumn("rank", rank).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")
