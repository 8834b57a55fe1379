"""Exact top-k inner products by pivot-table elimination.

Adding one component makes all candidates equally long, which turns the
largest inner product into the smallest distance.  Distances from every
candidate to a set of pivots are computed once.  By the triangle inequality
they bound the distance of a query to a candidate from below, the tightest
pivot counts, and candidates are evaluated in the order of their bounds until
none left can enter the result.  The same bounds, over whole cells of
candidates, keep most queries away from most cells.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ingestlens.llm.vectors import bounded_sample, matrix, ranked, search_blocks, usable_vectors
from ingestlens.session import cut_lineage

SCALE = 64
K = 20
PIVOTS = 32
SAMPLE_ROWS = 2_000
_PAIRS = 1_000_000  # scores held at a time


def choose_pivots(points: np.ndarray, count: int) -> np.ndarray:
    """Points far from each other: each next one is farthest from those chosen."""
    chosen, nearest = [0], np.full(len(points), np.inf)
    while len(chosen) < min(count, len(points)):
        nearest = np.minimum(nearest, ((points - points[chosen[-1]]) ** 2).sum(axis=1))
        chosen.append(int(nearest.argmax()))
    return points[chosen]


def _distances(points: np.ndarray, pivots: np.ndarray) -> np.ndarray:
    square = (points ** 2).sum(axis=1)[:, None] + (pivots ** 2).sum(axis=1) - 2 * points @ pivots.T
    return np.sqrt(np.maximum(square, 0))


def _lengthened(vectors: np.ndarray, longest: float) -> np.ndarray:
    return np.column_stack((vectors, np.sqrt(np.maximum(longest - (vectors ** 2).sum(axis=1), 0))))


def _slack(query_square: np.ndarray, longest: float) -> np.ndarray:
    """Room for the rounding of distances."""
    return 1e-5 * (query_square + longest) + 1e-5


def _upper(query_square: np.ndarray, longest: float, low: np.ndarray) -> np.ndarray:
    """The largest inner product at a distance of at least ``low``."""
    return (query_square + longest - low ** 2) / 2 + _slack(query_square, longest)


def exact_type(longest: float) -> type:
    """The fastest number type in which sums of integer products up to ``longest`` stay exact."""
    return np.float32 if longest < 2 ** 24 else np.float64 if longest < 2 ** 53 else np.int64


def best_in_block(candidates: np.ndarray, ids: np.ndarray, table: np.ndarray, queries: np.ndarray, own: np.ndarray,
                  to_pivots: np.ndarray, longest: float, floor: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Query, row and score of the candidates that can be among the ``k`` best of each query.

    Candidates come in the order of their bounds.  The first ones of each query
    raise its threshold ``floor``; of the rest only those are scored whose bound
    reaches it.  ``table`` and ``to_pivots`` hold distances to the pivots.
    """
    near = np.zeros((len(queries), len(candidates)), np.float32)
    gap = np.empty_like(near)
    for ours, theirs in zip(to_pivots.T.astype(np.float32), table.T.astype(np.float32)):
        np.subtract(theirs, ours[:, None], out=gap)
        np.maximum(near, np.abs(gap, out=gap), out=near)
    if len(candidates) > 4 * k:
        first = np.argpartition(near, 2 * k, axis=1)[:, :2 * k]
        scores = np.einsum("qd,qcd->qc", queries, candidates[first]).astype(np.float64)
        scores[ids[first] == own[:, None]] = -np.inf
        floor = np.maximum(floor, np.partition(scores, k, axis=1)[:, k])
    # The bound reaches the threshold up to this distance.
    squares = (queries.astype(np.float64) ** 2).sum(axis=1)
    most = np.sqrt(np.maximum(squares + longest - 2 * (floor - _slack(squares, longest)), 0))
    open_ = near <= most.astype(np.float32)[:, None]
    if open_.mean() < 0.1:
        query, row = np.nonzero(open_)
        scores = np.concatenate([np.einsum("pd,pd->p", queries[q], candidates[r]) for q, r in zip(
            np.array_split(query, 1 + len(query) // _PAIRS), np.array_split(row, 1 + len(row) // _PAIRS))])
        good = scores >= floor[query]
        query, row, scores = query[good], row[good], scores[good]
    else:
        whole = queries @ candidates.T
        query, row = np.nonzero(open_ & (whole >= floor[:, None]))
        scores = whole[query, row]
    other = ids[row] != own[query]
    query, row, scores = query[other], row[other], scores[other].astype(np.int64)
    order = np.lexsort((ids[row], -scores, query))
    query, row, scores = query[order], row[order], scores[order]
    best = np.arange(len(query)) - np.searchsorted(query, query) < k
    return query[best], row[best], scores[best]


def top_inner_products(df: DataFrame, is_query: Column, id_col: str = "vec_id", vector_col: str = "embedding",
                       k: int = K, scale: int = SCALE, pivots: int = PIVOTS,
                       sample_rows: int = SAMPLE_ROWS) -> DataFrame:
    """``query_id, rank, vec_id, score``: the ``k`` largest inner products of every
    query (a row for which ``is_query`` holds) with all rows of another id.

    Components are scaled to integers, ``floor(scale * x)``.  The result is
    exact, ties go to the smaller id.  Unusable vectors take no part (see
    ``usable_vectors``); of a repeated id, one row asks and every row can be
    found.  ``sample_rows`` rows give the pivots and each query's first
    threshold; they bound the work, not the result.
    """
    vectors = cut_lineage(usable_vectors(df, id_col, vector_col).select(
        "id", F.transform("vector", lambda x: F.floor(x * scale)).cast("array<long>").alias("vector")))
    sample_ids, sample = bounded_sample(vectors, sample_rows)
    schema = "query_id long, vec_id long, score long"
    if not len(sample):
        return ranked(vectors.sparkSession.createDataFrame([], schema), k, F.desc("score"))
    square = F.aggregate("vector", F.lit(0.0), lambda total, x: total + x * x)
    longest = float(vectors.agg(F.max(square)).first()[0])
    points = choose_pivots(_lengthened(sample, longest), pivots)
    exact = exact_type(longest)
    whole = sample.astype(exact)

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                table = _distances(_lengthened(matrix(batch.column(1)).astype(np.float64), longest), points)
                yield pa.RecordBatch.from_arrays(
                    [*batch.columns, pa.array(table.argmin(axis=1).astype(np.int32)),
                     pa.array(list(table), pa.list_(pa.float64()))], names=["id", "vector", "cell", "table"])

    placed = cut_lineage(vectors.mapInArrow(place, "id long, vector array<long>, cell int, table array<double>"))
    n = len(points)
    cells = {r.cell: r for r in placed.groupBy("cell").agg(
        F.count("*").alias("rows"), F.array(*[F.min(F.col("table")[i]) for i in range(n)]).alias("low"),
        F.array(*[F.max(F.col("table")[i]) for i in range(n)]).alias("high")).collect()}
    known = np.array(sorted(cells))
    low = np.array([cells[c].low for c in known.tolist()])
    high = np.array([cells[c].high for c in known.tolist()])

    def ask(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if not batch.num_rows:
                continue
            own, query = batch.column(0).to_numpy(), matrix(batch.column(1))
            scores = (query.astype(exact) @ whole.T).astype(np.float64)
            scores[own[:, None] == sample_ids] = -np.inf
            floor = -np.partition(-scores, k - 1, axis=1)[:, k - 1] if len(whole) >= k else np.full(len(own), -np.inf)
            to_pivots = _distances(np.column_stack((query, np.zeros(len(query)))).astype(np.float64), points)
            gap = np.maximum(np.maximum(low - to_pivots[:, None], to_pivots[:, None] - high), 0).max(axis=2)
            squares = (query.astype(np.float64) ** 2).sum(axis=1)[:, None]
            asked = [known[near].tolist() for near in _upper(squares, longest, gap) >= floor[:, None]]
            yield pa.RecordBatch.from_arrays(
                [*batch.columns, pa.array(asked, pa.list_(pa.int32())), pa.array(floor, pa.float64()),
                 pa.array(list(to_pivots), pa.list_(pa.float64()))], names=["query_id", "query", "cells", "floor", "to_pivots"])

    def search(block: pa.Table, queries: pa.Table) -> pa.Table:
        out = [np.zeros((3, 0), np.int64)]
        if block.num_rows and queries.num_rows:
            ids, rows, table = block["id"].to_numpy(), matrix(block["vector"]).astype(exact), matrix(block["table"])
            own, query = queries["query_id"].to_numpy(), matrix(queries["query"]).astype(exact)
            floor, to_pivots = queries["floor"].to_numpy(), matrix(queries["to_pivots"])
            for part in np.array_split(np.arange(len(own)), 1 + len(own) * len(ids) // _PAIRS):
                asking, best, scores = best_in_block(rows, ids, table, query[part], own[part], to_pivots[part], longest, floor[part], k)
                out.append(np.stack((own[part][asking], ids[best], scores)))
        return pa.table(list(np.concatenate(out, axis=1)), names=["query_id", "vec_id", "score"])

    asking = (df.where(is_query).select(F.col(id_col).alias("id")).distinct()
              .join(vectors, "id").groupBy("id").agg(F.min("vector").alias("vector")))
    queries = cut_lineage(asking.mapInArrow(
        ask, "query_id long, query array<long>, cells array<int>, floor double, to_pivots array<double>"))
    sizes = [cells[c].rows if c in cells else 0 for c in range(n)]
    return ranked(search_blocks(placed, queries, sizes, search, schema), k, F.desc("score"))


def embedding_top_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """The largest products of every twentieth embedding with all others."""
    return top_inner_products(spark.read.parquet(f"{data_dir}/embeddings.parquet"), F.col("vec_id") % 20 == 0)
