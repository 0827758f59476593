"""Neighbours found through graphs against all inner products."""

from __future__ import annotations

import numpy as np
import pytest

from wicketlake.llm import graph_search

SCHEMA = "vec_id long, embedding array<double>, score string, shard string"


def exact(rows, every, k):
    """(query_id, rank) -> (vec_id, score), added up in the order of the components."""
    ids, vectors = np.array([i for i, _ in rows]), np.array([v for _, v in rows])
    out = {}
    for q in np.flatnonzero(ids % every == 0):
        score = sum(vectors[:, d] * vectors[q, d] for d in range(vectors.shape[1]))
        order = [i for i in np.lexsort((ids, -score)) if i != q][:k]
        out |= {(int(ids[q]), rank): (int(ids[i]), float(score[i])) for rank, i in enumerate(order, 1)}
    return out


def test_recall_over_several_shards(spark):
    random = np.random.default_rng(4)
    # Vectors of different lengths, in groups, so that nearness by angle and by product differ.
    vectors = (random.normal(size=(40, 24))[random.integers(0, 40, 6000)] + random.normal(size=(6000, 24))) * random.uniform(0.3, 2, (6000, 1))
    rows = [(i, v) for i, v in enumerate(vectors.tolist())]
    table = spark.createDataFrame([(i, v, "s", "h") for i, v in rows], SCHEMA)
    usable = graph_search.usable(table)
    index = graph_search.build_index(usable, rows_per_shard=1500)
    assert index.count() == 5 and sum(len(r["ids"]) for r in index.collect()) == 6000
    found = {(r["query_id"], r["rank"]): (r["vec_id"], r["score"]) for r in graph_search.search(index, usable.where("vec_id % 20 = 0")).collect()}
    expected = exact(rows, 20, 20)
    assert found.keys() == expected.keys()
    partners = lambda table: {(q, i) for (q, _), (i, _) in table.items()}
    assert len(partners(found) & partners(expected)) >= 0.95 * len(expected)
    scores = {(q, i): s for (q, _), (i, s) in found.items()}
    assert all(s == pytest.approx(sum(a * b for a, b in zip(rows[q][1], rows[i][1]))) for (q, i), s in scores.items())


def test_copies_ties_and_odd_rows(spark):
    random = np.random.default_rng(5)
    base = random.normal(size=(30, 6)).tolist()
    rows = [(i, base[i % 3 if i < 300 else i % 30]) for i in range(400)]
    odd = [(1000, None), (1020, []), (1040, [0.0] * 6), (1060, [None] * 6), (1080, [float("nan")] * 6), (1100, [float("inf")] * 6), (None, base[0])]
    table = spark.createDataFrame([(i, v, "s", "h") for i, v in rows + odd + rows[:50]], SCHEMA)
    found = {(r["query_id"], r["rank"]): (r["vec_id"], r["score"]) for r in graph_search.nearest(table).collect()}
    assert found == exact(rows, 20, 20)


def test_blocks_of_queries_find_the_same(spark, monkeypatch):
    vectors = np.random.default_rng(6).normal(size=(600, 6)).tolist()
    rows = graph_search.usable(spark.createDataFrame([(i, v, "s", "h") for i, v in enumerate(vectors)], SCHEMA))
    index = graph_search.build_index(rows, rows_per_shard=250)
    together = graph_search.search(index, rows.where("vec_id % 5 = 0")).collect()
    monkeypatch.setattr(graph_search, "QUERIES_AT_ONCE", 30)
    assert len(together) == 120 * 20 and sorted(graph_search.search(index, rows.where("vec_id % 5 = 0")).collect()) == sorted(together)


@pytest.mark.parametrize("rows, expected", [([], 0), ([(0, [1.0])], 0), ([(0, [1.0]), (1, [2.0]), (20, [1.0, 1.0])], 1)])
def test_few_rows(spark, rows, expected):
    table = spark.createDataFrame([(i, v, "s", "h") for i, v in rows], SCHEMA)
    assert graph_search.nearest(table).count() == expected
