"""Exact top-k search by inner product with branch-and-bound over dimension blocks."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from wicketlake.sources.tables import written


# Queries and rows that meet in one task.
QUERIES_PER_BLOCK = 16_384
ROWS_PER_BLOCK = 8192
# What a task compares at a time.
QUERIES_AT_ONCE = 512
ROWS_AT_ONCE = 2048
DIMENSIONS_AT_ONCE = 16


def quantised(vectors: DataFrame, vec_id: str = "vec_id", embedding: str = "embedding", scale: int = 1024) -> DataFrame:
    """vec_id and floor(scale * x) of every component; vectors with null or non-finite parts are left out.

    Of rows that repeat an id, the one with the greatest vector is taken.
    """
    x = F.col(embedding).cast("array<double>")
    bad = F.exists(x, lambda v: v.isNull() | F.isnan(v) | (F.abs(v) == float("inf")))
    whole = F.transform(x, lambda v: F.floor(v * scale).cast("double"))
    rows = vectors.where(x.isNotNull() & ~bad & F.col(vec_id).isNotNull())
    return rows.groupBy(F.col(vec_id).cast("long").alias("vec_id")).agg(F.max(whole).alias("vector"))


def _vertical(table: pa.Table) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Ids, vectors with one row per dimension, and for each dimension the length of what is left from there on.

    Each length is a little longer than it is, by a part of the whole vector's, so that rounding never drops a pair.
    """
    column = table.column("vector").combine_chunks()
    values = np.ascontiguousarray(column.flatten().to_numpy().reshape(len(column), -1).T)
    rest = np.sqrt(np.cumsum((values * values)[::-1], axis=0)[::-1])
    return table.column("vec_id").to_numpy(), values, np.r_[rest, np.zeros((1, len(column)))] + 1e-5 * rest[0]


def _whole_scores(query: np.ndarray, row: np.ndarray, q: np.ndarray, r: np.ndarray) -> np.ndarray:
    """Inner products of the pairs (q, r) in whole numbers, which doubles cannot hold beyond 2**53."""
    score = np.zeros(len(q), np.int64)
    for one, other in zip(query.astype(np.int64), row.astype(np.int64)):
        score += one[q] * other[r]
    return score


def _best(queries: tuple, rows: tuple, floor: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(query, row, score) of the rows that can be among each query's k best; raises ``floor``.

    Dimensions are added up block by block. After each block a pair's score
    can grow by at most the product of the two vectors' remaining lengths, so
    pairs that cannot reach the query's k-th best score so far are dropped.
    """
    (query_ids, query, query_rest), (ids, row, row_rest) = queries, rows
    end = min(DIMENSIONS_AT_ONCE, len(query))
    partial = query[:end].T @ row[:end]
    reach = partial + np.outer(query_rest[end], row_rest[end])
    q, r = np.nonzero((reach >= floor[:, None]) & (query_ids[:, None] != ids[None, :]))
    score = partial[q, r]
    for start in range(end, len(query), DIMENSIONS_AT_ONCE):
        end = min(start + DIMENSIONS_AT_ONCE, len(query))
        for dimension in range(start, end):
            score += query[dimension][q] * row[dimension][r]
        stay = score + query_rest[end][q] * row_rest[end][r] >= floor[q]
        q, r, score = q[stay], r[stay], score[stay]
    # No sum on the way is larger than the product of the two lengths.
    exact = query_rest[0].max(initial=0) * row_rest[0].max(initial=0) < 2**53
    score = score.astype(np.int64) if exact else _whole_scores(query, row, q, r)
    order = np.lexsort((ids[r], -score, q))
    q, r, score = q[order], r[order], score[order]
    place = np.arange(len(q)) - np.searchsorted(q, q)
    full = q[place == k - 1]
    floor[full] = np.maximum(floor[full], score[place == k - 1])
    return q[place < k], r[place < k], score[place < k]


def _slice(block: tuple, start: int, size: int) -> tuple:
    part = slice(start, start + size)
    return block[0][part], block[1][:, part], block[2][:, part]


def top_k(queries: DataFrame, rows: DataFrame, k: int = 10) -> DataFrame:
    """query_id, rank, vec_id, score: each query's ``k`` highest inner products.

    Both tables hold vec_id and vector as made by :func:`quantised`. A row is
    never its own query's result; ties go to the smaller vec_id; fewer rows
    than ``k`` give them all; without queries or rows there are no results.
    Scores are exact as long as they fit a long. Vectors of another length
    than the query take no part.

    Queries and rows are dealt into blocks, and each pair of blocks is a group
    of its own, so memory is bounded and no vector passes through the driver.
    """
    query_blocks, row_blocks = queries.count() // QUERIES_PER_BLOCK + 1, rows.count() // ROWS_PER_BLOCK + 1
    key = ["width", "query_block", "row_block"]

    def dealt(df: DataFrame, own: str, blocks: int, other: str, others: int) -> DataFrame:
        block, all_others = F.pmod(F.xxhash64("vec_id"), F.lit(blocks)), F.sequence(F.lit(0), F.lit(others - 1))
        return df.where(F.size("vector") > 0).select(F.size("vector").alias("width"), block.alias(own), F.explode(all_others).alias(other), "vec_id", "vector").groupBy(*key)

    def search(asked: pa.Table, offered: pa.Table) -> pa.Table:
        found = [(np.zeros(0, np.int64),) * 3]
        if len(asked) and len(offered):
            wanted, given = _vertical(asked), _vertical(offered)
            for first in range(0, len(asked), QUERIES_AT_ONCE):
                some = _slice(wanted, first, QUERIES_AT_ONCE)
                floor = np.full(len(some[0]), -np.inf)
                for at in range(0, len(offered), ROWS_AT_ONCE):
                    part = _slice(given, at, ROWS_AT_ONCE)
                    q, r, score = _best(some, part, floor, k)
                    found.append((some[0][q], part[0][r], score))
        return pa.table([np.concatenate(c) for c in zip(*found)], ["query_id", "vec_id", "score"])

    pairs = dealt(queries, "query_block", query_blocks, "row_block", row_blocks).cogroup(dealt(rows, "row_block", row_blocks, "query_block", query_blocks))
    found = pairs.applyInArrow(search, "query_id long, vec_id long, score long")
    best = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return found.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")


def nearest(vectors: DataFrame, every: int = 100, k: int = 10) -> DataFrame:
    """Search all ``vectors`` for the rows whose id is divisible by ``every``."""
    rows = written(quantised(vectors), "topk-vectors")
    return top_k(rows.where(F.col("vec_id") % every == 0), rows, k)
