"""Approximate nearest neighbours through a hierarchical navigable small-world graph per shard."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from wicketlake.sources.tables import written


ROWS_PER_SHARD = 16_384
# Every block of queries gets a copy of every shard, so blocks are as large as shards.
QUERIES_AT_ONCE = ROWS_PER_SHARD
# Links of a vector in the bottom layer; the layers above have half as many.
LINKS = 32
# Vectors kept in view while looking for the place of a new vector, and for the answer to a query.
BUILD_WIDTH = 64
SEARCH_WIDTH = 160
# Each layer has this fraction of the vectors of the layer below.
THINNING = 16
INSERTED_AT_ONCE = 1024
INDEX_FIELDS = "width int, shard int, layers array<int>, links array<int>, vectors array<double>, ids array<long>, id_ends array<int>"


def beam(points: np.ndarray, links: np.ndarray, queries: np.ndarray, entries: np.ndarray, width: int) -> tuple[np.ndarray, np.ndarray]:
    """The ``width`` points most like each query that a walk over ``links`` finds, best first; -1 where there are fewer.

    All queries walk together: each step follows the links of the best point
    that a query has not left yet.
    """
    n = len(queries)
    found = np.full((n, width), -1, np.int32)
    score = np.full((n, width), -np.inf, np.float32)
    left = np.ones((n, width), bool)
    seen = np.zeros((n, len(points)), bool)
    entries = entries[:, :width]
    at = np.arange(n)[:, None]
    known = entries >= 0
    score[:, : entries.shape[1]] = np.where(known, np.einsum("nd,nkd->nk", queries, points[entries]), -np.inf)
    found[:, : entries.shape[1]] = entries
    left[:, : entries.shape[1]] = ~known
    seen[np.broadcast_to(at, entries.shape)[known], entries[known]] = True
    active = np.arange(n)
    while len(active):
        next_one = np.where(left[active], -np.inf, score[active]).argmax(axis=1)
        going = ~left[active, next_one]
        active, next_one = active[going], next_one[going]
        if not len(active):
            break
        left[active, next_one] = True
        near = links[found[active, next_one]]
        fresh = (near >= 0) & ~seen[active[:, None], near]
        row, column = np.nonzero(fresh)
        seen[active[row], near[row, column]] = True
        reached = np.full(near.shape, -np.inf, np.float32)
        reached[row, column] = np.einsum("nd,nd->n", queries[active[row]], points[near[row, column]])
        both = np.concatenate([score[active], reached], axis=1)
        best = np.argpartition(-both, width - 1, axis=1)[:, :width]
        score[active] = np.take_along_axis(both, best, 1)
        found[active] = np.take_along_axis(np.concatenate([found[active], np.where(fresh, near, -1)], axis=1), best, 1)
        left[active] = np.take_along_axis(np.concatenate([left[active], ~fresh], axis=1), best, 1)
    order = np.argsort(-score, axis=1, kind="stable")
    return np.take_along_axis(found, order, 1), np.take_along_axis(score, order, 1)


def spread(points: np.ndarray, candidates: np.ndarray, score: np.ndarray, count: int) -> np.ndarray:
    """Up to ``count`` of each row's candidates, given best first, that are less like each other than like the row's point.

    Links then lead into all directions. Places left over go to the best of the others.
    """
    near = points[candidates]
    alike = np.matmul(near, near.transpose(0, 2, 1))
    real = candidates >= 0
    kept = np.zeros(candidates.shape, bool)
    for n in range(candidates.shape[1]):
        closer = (kept[:, :n] & (alike[:, n, :n] > score[:, n, None])).any(axis=1)
        kept[:, n] = real[:, n] & ~closer & (kept[:, :n].sum(axis=1) < count)
    order = np.argsort(np.where(kept, 0, np.where(real, 1, 2)), axis=1, kind="stable")[:, :count]
    return np.take_along_axis(candidates, order, 1)


def insert(points: np.ndarray, links: np.ndarray, begin: int, end: int, entries: np.ndarray) -> None:
    """Link the points from ``begin`` to ``end`` with those before them and with each other."""
    new, count = np.arange(begin, end), links.shape[1]
    found, score = beam(points[:begin], links[:begin], points[begin:end], entries, BUILD_WIDTH)
    among = points[begin:end] @ points[begin:end].T
    np.fill_diagonal(among, -np.inf)
    peers = np.argsort(-among, axis=1)[:, :count]
    found = np.concatenate([found, peers + begin], axis=1)
    score = np.concatenate([score, np.take_along_axis(among, peers, 1)], axis=1)
    found[np.isneginf(score)] = -1
    order = np.argsort(-score, axis=1)[:, :BUILD_WIDTH]
    chosen = spread(points, np.take_along_axis(found, order, 1), np.take_along_axis(score, order, 1), count)
    links[begin:end, : chosen.shape[1]] = chosen
    # The way back: each point that was linked to chooses anew among its links and the newcomers.
    source, target = np.broadcast_to(new[:, None], chosen.shape)[chosen >= 0], chosen[chosen >= 0]
    alike = np.einsum("nd,nd->n", points[source], points[target])
    order = np.lexsort((-alike, target))
    source, target = source[order], target[order]
    place = np.arange(len(target)) - np.searchsorted(target, target)
    source, target, place = source[place < count], target[place < count], place[place < count]
    changed, row = np.unique(target, return_inverse=True)
    wider = np.full((len(changed), 2 * count), -1, np.int32)
    wider[:, :count] = links[changed]
    wider[row, count + place] = source
    wider[:, count:][(wider[:, count:, None] == wider[:, None, :count]).any(axis=2)] = -1
    score = np.where(wider >= 0, np.einsum("nd,nkd->nk", points[changed], points[wider]), -np.inf)
    order = np.argsort(-score, axis=1)
    links[changed] = spread(points, np.take_along_axis(wider, order, 1), np.take_along_axis(score, order, 1), count)


@dataclass
class Graph:
    """Points of equal length and, from the thinnest layer to the full one, the links of the first points."""

    points: np.ndarray
    layers: list[np.ndarray]

    def enter(self, queries: np.ndarray, layers: list[np.ndarray]) -> np.ndarray:
        """Where to begin in the layer below ``layers``: what a narrow walk through each of them ends at."""
        entries = np.zeros((len(queries), 1), np.int32)
        for links in layers:
            entries = beam(self.points[: len(links)], links, queries, entries, 8)[0]
        return entries

    def nearest(self, queries: np.ndarray, width: int) -> np.ndarray:
        """The points that a search of this width finds for each query, best first."""
        return beam(self.points, self.layers[-1], queries, self.enter(queries, self.layers[:-1]), width)[0]


def build_graph(points: np.ndarray) -> Graph:
    """A graph over ``points``, which are in random order, so the first ones make the upper layers."""
    sizes = [len(points)]
    while sizes[0] > 4 * THINNING:
        sizes.insert(0, sizes[0] // THINNING)
    graph = Graph(points, [])
    for size in sizes:
        links = np.full((size, LINKS if size == len(points) else LINKS // 2), -1, np.int32)
        done = 1
        while done < size:
            # No more points at once than there are to link to.
            end = min(size, done + min(done, INSERTED_AT_ONCE))
            insert(points, links, done, end, np.minimum(graph.enter(points[done:end], graph.layers), done - 1) if graph.layers else np.zeros((end - done, 1), np.int32))
            done = end
        graph.layers.append(links)
    return graph


def level(vectors: np.ndarray) -> np.ndarray:
    """The vectors with one more component that gives all of them the same length.

    The most alike of equally long vectors are also the nearest, so a graph of
    near vectors finds the largest inner products.
    """
    lengths = np.einsum("nd,nd->n", vectors, vectors)
    longest = lengths.max(initial=0)
    scale = np.sqrt(longest) or 1.0
    return (np.c_[vectors, np.sqrt(np.maximum(longest - lengths, 0))] / scale).astype(np.float32)


def usable(vectors: DataFrame, vec_id: str = "vec_id", embedding: str = "embedding") -> DataFrame:
    """vec_id and vector of the rows that can be searched: an id, and finite components that are not all zero.

    Of rows that repeat an id, the one with the greatest vector is taken.
    """
    x = F.col(embedding).cast("array<double>")
    good = F.forall(x, lambda v: v.isNotNull() & ~F.isnan(v) & (F.abs(v) != float("inf"))) & F.exists(x, lambda v: v != 0)
    rows = vectors.where(good & F.col(vec_id).isNotNull())
    return rows.groupBy(F.col(vec_id).cast("long").alias("vec_id")).agg(F.max(x).alias("vector"))


def _matrix(table: pa.Table, column: str) -> np.ndarray:
    values = table.column(column).combine_chunks()
    return values.flatten().to_numpy().reshape(len(values), -1)


def _index_shard(key: tuple, rows: pa.Table) -> pa.Table:
    ids, vectors = rows.column("vec_id").to_numpy(), _matrix(rows, "vector") + 0.0
    order = np.argsort(ids, kind="stable")
    # Equal vectors are one point with several ids.
    distinct, owner = np.unique(vectors[order], axis=0, return_inverse=True)
    mixed = np.random.default_rng(0).permutation(len(distinct))
    distinct, owner = distinct[mixed], np.argsort(mixed)[owner.ravel()]
    ids = ids[order][np.argsort(owner, kind="stable")]
    graph = build_graph(level(distinct))
    row = {
        "width": key[0].as_py(), "shard": key[1].as_py(), "layers": [x for links in graph.layers for x in links.shape],
        "links": np.concatenate([x.ravel() for x in graph.layers]), "vectors": distinct.ravel(), "ids": ids, "id_ends": np.cumsum(np.bincount(owner)),
    }
    return pa.Table.from_pylist([row], pa.schema([
        ("width", pa.int32()), ("shard", pa.int32()), ("layers", pa.list_(pa.int32())), ("links", pa.list_(pa.int32())),
        ("vectors", pa.list_(pa.float64())), ("ids", pa.list_(pa.int64())), ("id_ends", pa.list_(pa.int32())),
    ]))


def build_index(vectors: DataFrame, rows_per_shard: int = ROWS_PER_SHARD) -> DataFrame:
    """One row per shard of ``vectors(vec_id, vector)``: its graph as flat arrays, written to the shared folder.

    Every row is indexed. Shards are dealt by a hash of the id and hold about
    ``rows_per_shard`` rows, so each task builds a graph of bounded size. Each
    length of vector has shards of its own.
    """
    shards = vectors.count() // rows_per_shard + 1
    shard = F.pmod(F.xxhash64("vec_id"), F.lit(shards)).cast("int")
    dealt = vectors.select(F.size("vector").alias("width"), shard.alias("shard"), "vec_id", "vector")
    return written(dealt.groupBy("width", "shard").applyInArrow(_index_shard, INDEX_FIELDS), "vector-graphs")


def _search_shard(k: int, search_width: int, queries: pa.Table, index: pa.Table) -> pa.Table:
    names = ["query_id", "vec_id", "score"]
    if not len(queries) or not len(index):
        return pa.table({"query_id": pa.array([], pa.int64()), "vec_id": pa.array([], pa.int64()), "score": pa.array([], pa.float64())})
    flat = {name: index.column(name).combine_chunks().flatten().to_numpy() for name in ("layers", "links", "vectors", "ids", "id_ends")}
    query_ids, wanted = queries.column("vec_id").to_numpy(), _matrix(queries, "vector")
    vectors = flat["vectors"].reshape(-1, wanted.shape[1])
    shapes = flat["layers"].reshape(-1, 2)
    cuts = np.cumsum(shapes.prod(axis=1))[:-1]
    graph = Graph(level(vectors), [part.reshape(shape) for part, shape in zip(np.split(flat["links"], cuts), shapes)])
    sides = np.c_[wanted, np.zeros(len(wanted))] / np.linalg.norm(wanted, axis=1, keepdims=True)
    out = []
    for at in range(0, len(wanted), INSERTED_AT_ONCE):
        part = slice(at, at + INSERTED_AT_ONCE)
        found = graph.nearest(sides[part].astype(np.float32), search_width)
        q, point = np.nonzero(found >= 0)[0] + at, found[found >= 0]
        # Added up component by component, so that equal vectors get equal scores.
        score = sum(wanted[q, d] * vectors[point, d] for d in range(wanted.shape[1]))
        ends = flat["id_ends"]
        begins = np.r_[0, ends[:-1]]
        # Of a point's ids only the smallest can be among the k best, besides the query's own.
        copies = np.minimum(ends[point] - begins[point], k + 1)
        row = np.repeat(np.arange(len(point)), copies)
        ids = flat["ids"][begins[point][row] + np.arange(len(row)) - np.repeat(np.cumsum(copies) - copies, copies)]
        q, score = q[row], score[row]
        other = ids != query_ids[q]
        q, score, ids = q[other], score[other], ids[other]
        order = np.lexsort((ids, -score, q))
        q, score, ids = q[order], score[order], ids[order]
        best = np.arange(len(q)) - np.searchsorted(q, q) < k
        out.append(pa.table([query_ids[q[best]], ids[best], score[best]], names))
    return pa.concat_tables(out)


def search(index: DataFrame, queries: DataFrame, k: int = 20, search_width: int = SEARCH_WIDTH) -> DataFrame:
    """query_id, rank, vec_id, score: for each of ``queries(vec_id, vector)`` the ``k`` largest inner products found.

    Blocks of queries meet each shard in a task of their own, and the shards'
    results are merged by score. A row is never its own query's result; ties
    go to the smaller vec_id. Scores are exact.
    """
    blocks = queries.count() // QUERIES_AT_ONCE + 1
    shards = index.select(F.col("width").alias("width"), F.col("shard").alias("shard"))
    block = F.pmod(F.xxhash64("vec_id", F.lit(1)), F.lit(blocks)).cast("int")
    asked = queries.select(F.size("vector").alias("width"), block.alias("block"), "vec_id", "vector").join(shards, "width")
    offered = index.withColumn("block", F.explode(F.sequence(F.lit(0), F.lit(blocks - 1))))
    key = ["width", "shard", "block"]

    def run(queries: pa.Table, index: pa.Table) -> pa.Table:
        return _search_shard(k, search_width, queries, index)

    found = asked.groupBy(*key).cogroup(offered.groupBy(*key)).applyInArrow(run, "query_id long, vec_id long, score double")
    best = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return found.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")


def nearest(vectors: DataFrame, every: int = 20, k: int = 20, vec_id: str = "vec_id", embedding: str = "embedding") -> DataFrame:
    """Search all ``vectors`` for the rows whose id is divisible by ``every``.

    Vectors that are null, all zero or hold a null or non-finite component
    take no part, nor do rows without an id; an id that is repeated counts
    once. Equal vectors share a point of the graph but keep their ids. Tables
    without a usable vector give no rows.
    """
    rows = written(usable(vectors, vec_id, embedding), "graph-vectors")
    return search(build_index(rows), rows.where(F.col("vec_id") % every == 0), k)
