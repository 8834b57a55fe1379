"""Vector searches against brute force, on small made-up vectors."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from ingestlens.llm import ann, topk


@pytest.fixture(scope="module")
def vectors(spark):
    rng = np.random.default_rng(4)
    centres = rng.normal(0, 0.2, (8, 16))
    rows = [(i, (centres[i % 8] + rng.normal(0, 0.05, 16)).tolist(), "x") for i in range(900)]
    rows += [(i, rows[0][1], "x") for i in range(900, 1300)]  # a very common vector
    rows += [(1300, None, "x"), (1310, [float("nan")] * 16, "x"), (1320, [None] * 16, "x"), (1330, [], "x"), (1340, [1.0], "x"), (1350, [0.0] * 16, "x")]
    return spark.createDataFrame(rows, "vec_id long, embedding array<double>, cell string")


def _usable(vectors, zero):
    rows = [(r.vec_id, r.embedding) for r in vectors.collect() if r.embedding and len(r.embedding) == 16]
    rows = [(i, v) for i, v in rows if None not in v and np.isfinite(v).all() and (zero or np.any(v))]
    return np.array([i for i, _ in rows]), np.array([v for _, v in rows])


def test_products_are_exact_with_ties_to_the_smaller_id(vectors):
    ids, points = _usable(vectors, zero=True)
    whole = np.floor(64 * points).astype(int)
    wanted = set()
    for query in ids[ids % 50 == 0]:
        scores, other = whole @ whole[ids == query][0], ids != query
        best = np.lexsort((ids[other], -scores[other]))[:20]
        wanted |= {(int(query), n + 1, int(ids[other][i]), int(scores[other][i])) for n, i in enumerate(best)}
    found = topk.top_inner_products(vectors, F.col("vec_id") % 50 == 0, sample_rows=100, pivots=8).collect()
    assert {tuple(r) for r in found} == wanted and len(found) == len(wanted)


def test_neighbours_reach_the_wanted_recall(vectors):
    ids, points = _usable(vectors, zero=False)
    found = ann.nearest_neighbours(vectors, F.col("vec_id") % 50 == 0, leaf_sample=20).collect()
    hits = total = 0
    for query in ids[ids % 50 == 0]:
        distances, other = np.sqrt(((points - points[ids == query][0]) ** 2).sum(axis=1)), ids != query
        best = set(ids[other][np.lexsort((ids[other], distances[other]))[:10]])
        own = [r for r in found if r.query_id == query]
        assert [r.rank for r in own] == list(range(1, 11)) and [r.score for r in own] == sorted(r.score for r in own)
        hits, total = hits + len(best & {r.vec_id for r in own}), total + 10
    assert hits >= 0.9 * total


def test_empty_tables_give_empty_results(vectors):
    for rows in (vectors.limit(0), vectors.where("vec_id in (1300, 1310)")):
        assert topk.top_inner_products(rows, F.lit(True)).count() == 0
        assert ann.nearest_neighbours(rows, F.lit(True)).count() == 0


def test_queries_in_sparse_regions_find_k_rows(spark):
    pick = np.random.default_rng(5)
    # Made-up vectors: tight clusters, and a few lone points far from all.
    points = np.vstack((np.repeat(pick.normal(0, 10, (20, 8)), 100, axis=0) + pick.normal(0, 0.01, (2000, 8)), pick.normal(0, 500, (10, 8))))
    rows = spark.createDataFrame([(i, p.tolist()) for i, p in enumerate(points)], "vec_id long, embedding array<double>")
    found = ann.nearest_neighbours(rows, F.col("vec_id") % 20 == 0, recall=0.5).groupBy("query_id").count().collect()
    assert len(found) == 101 and all(r["count"] == 10 for r in found)


def test_a_crowded_region_is_split_into_small_leaves(spark, monkeypatch):
    pick = np.random.default_rng(7)
    # Made-up vectors: most lie close together, where a small sample sees one leaf, and 300 are equal.
    points = np.vstack((pick.normal(0, 0.01, (3000, 8)), pick.normal(0, 10, (300, 8)), np.full((300, 8), 5.0)))
    rows = spark.createDataFrame([(i, p.tolist()) for i, p in enumerate(points)], "vec_id long, embedding array<double>")
    held, search = [], ann.search_blocks
    monkeypatch.setattr(ann, "search_blocks", lambda a, b, sizes, *more: held.extend(sizes) or search(a, b, sizes, *more))
    found = ann.nearest_neighbours(rows, F.col("vec_id") % 40 == 0, fit_rows=100, leaf_rows=150).collect()
    assert sum(held) == 3600 and sorted(held)[-2] <= 150 and max(held) == 300
    hits = 0
    for query in range(0, 3600, 40):
        distances = np.sqrt(((points - points[query]) ** 2).sum(axis=1))
        distances[query] = np.inf
        hits += len(set(np.lexsort((np.arange(3600), distances))[:10]) & {r.vec_id for r in found if r.query_id == query})
    assert hits >= 0.9 * 900


@pytest.mark.parametrize("spread, size", [(3, 1), (300, 1), (300, 1000), (300, 1_000_000)])
def test_a_block_gives_every_candidate_that_counts(spread, size):
    pick = np.random.default_rng(6)
    # Made-up vectors around 40 centres, close together or far apart, with small or very large components.
    points = np.repeat(pick.integers(-spread, spread, (40, 6)), 50, axis=0) + pick.integers(-3, 4, (2000, 6))
    points, ids = points * size, pick.permutation(2000)
    longest = float((points.astype(float) ** 2).sum(axis=1).max())
    pivots = topk.choose_pivots(topk._lengthened(points.astype(float), longest), 16)
    table = topk._distances(topk._lengthened(points.astype(float), longest), pivots)
    to_pivots = topk._distances(np.column_stack((points[::40], np.zeros(50))).astype(float), pivots)
    rows = points.astype(topk.exact_type(longest))
    query, row, scores = topk.best_in_block(rows, ids, table, rows[::40], ids[::40], to_pivots, longest, np.full(50, -np.inf), 20)
    for i, own in enumerate(ids[::40]):
        exact, other = points @ points[::40][i], ids != own
        best = np.lexsort((ids[other], -exact[other]))[:20]
        assert ids[row[query == i]].tolist() == ids[other][best].tolist()
        assert scores[query == i].tolist() == exact[other][best].tolist()
