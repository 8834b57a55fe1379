"""Approximate nearest neighbours with a hierarchical k-means tree.

The tree is fitted on a bounded sample; every vector then belongs to a leaf.
Leaves that turn out too large are split again, each by a bounded sample of its
own vectors, so that leaves stay as small however many vectors there are.
A query walks the tree best bin first: a priority queue holds the branches not
yet taken by the distance of their centres, and leaves are visited in the
order in which they come off it.  How many leaves a query visits is widened
until a set of calibration queries, answered exactly over all rows, reaches
the wanted recall.
"""

from __future__ import annotations

import heapq
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from ingestlens.llm.vectors import bounded_sample, matrix, ranked, search_blocks, usable_vectors
from ingestlens.session import cut_lineage

K = 10
RECALL = 0.97
BRANCHES = 8
LEAF_SAMPLE = 64
LEAF_ROWS = 8_192
MOST_SPLITS = 20
FIT_ROWS = 16_384
CALIBRATION_QUERIES = 200


def _squares(points: np.ndarray, centres: np.ndarray) -> np.ndarray:
    return (points ** 2).sum(axis=1)[:, None] + (centres ** 2).sum(axis=1) - 2 * points @ centres.T


def k_means(points: np.ndarray, k: int, rng: np.random.Generator, rounds: int = 12) -> np.ndarray:
    centres = points[rng.choice(len(points), k, replace=False)]
    for _ in range(rounds):
        nearest = _squares(points, centres).argmin(axis=1)
        counts = np.bincount(nearest, minlength=k)
        sums = np.zeros_like(centres)
        np.add.at(sums, nearest, points)
        centres = np.where(counts[:, None] > 0, sums / np.maximum(counts, 1)[:, None], centres)
    return centres


class Tree:
    """Centres of every inner node's children; a child is a node (>= 0) or leaf ``~child``."""

    def __init__(self, points: np.ndarray, branches: int, leaf_sample: int, seed: int = 3):
        self.centres: list[np.ndarray] = []
        self.children: list[list[int]] = []
        self.leaves = 0
        rng = np.random.default_rng(seed)
        waiting = [(points, None, 0)]
        while waiting:
            own, parent, at = waiting.pop()
            split = len(np.unique(own, axis=0)) > branches and len(own) > leaf_sample
            if parent is not None:
                self.children[parent][at] = len(self.centres) if split else ~self.leaves
            if not split and parent is not None:
                self.leaves += 1
                continue
            centres = k_means(own, min(branches, len(own)), rng)
            node = len(self.centres)
            self.centres.append(centres)
            self.children.append([0] * len(centres))
            nearest = _squares(own, centres).argmin(axis=1)
            waiting += [(own[nearest == i], node, i) for i in range(len(centres))]

    def split(self, centres: dict[int, np.ndarray]) -> None:
        """Turn leaves into nodes with these centres; the first child keeps the leaf's number."""
        places = {~child: (node, i) for node, own in enumerate(self.children) for i, child in enumerate(own) if child < 0}
        for leaf, own in centres.items():
            node, i = places[leaf]
            self.children[node][i] = len(self.centres)
            self.centres.append(own)
            self.children.append([~leaf, *(~n for n in range(self.leaves, self.leaves + len(own) - 1))])
            self.leaves += len(own) - 1

    def leaf_of(self, points: np.ndarray) -> np.ndarray:
        leaf, waiting = np.zeros(len(points), np.int32), [(0, np.arange(len(points)))]
        while waiting:
            node, rows = waiting.pop()
            nearest = _squares(points[rows], self.centres[node]).argmin(axis=1)
            for i, child in enumerate(self.children[node]):
                below = rows[nearest == i]
                if child < 0:
                    leaf[below] = ~child
                elif len(below):
                    waiting.append((child, below))
        return leaf

    def visits(self, query: np.ndarray, width: int, sizes: dict[int, int] | None = None, least: int = 0) -> list[int]:
        """The first ``width`` leaves, best bin first, and with ``sizes`` (rows by
        leaf) as many more as it takes to see ``least`` rows."""
        queue, found, seen = [(0.0, 0)], [], 0
        while queue and (len(found) < width or (sizes is not None and seen < least)):
            _, node = heapq.heappop(queue)
            if node < 0:
                found.append(~node)
                seen += sizes.get(~node, 0) if sizes is not None else 0
                continue
            distances = ((self.centres[node] - query) ** 2).sum(axis=1)
            for distance, child in zip(distances.tolist(), self.children[node]):
                heapq.heappush(queue, (distance, child))
        return found


def _nearest(block: pa.Table, queries: pa.Table, k: int) -> pa.Table:
    """Each query's ``k`` nearest rows of a block, with their leaf."""
    out = []
    if block.num_rows and queries.num_rows:
        ids, rows, leaves = block["id"].to_numpy(), matrix(block["vector"]), block["cell"].to_numpy()
        for own, query in zip(queries["query_id"].to_pylist(), matrix(queries["query"])):
            distances = np.sqrt(((rows - query) ** 2).sum(axis=1))
            distances[ids == own] = np.inf
            if len(distances) > k:
                near = np.flatnonzero(distances <= np.partition(distances, k - 1)[k - 1])
            else:
                near = np.arange(len(distances))
            near = near[np.isfinite(distances[near])]
            near = near[np.lexsort((ids[near], distances[near]))[:k]]
            out.append((np.full(len(near), own), ids[near], distances[near], leaves[near]))
    columns = [np.concatenate(c) for c in zip(*out)] if out else [()] * 4
    return pa.table([pa.array(c, t) for c, t in zip(columns, (pa.int64(), pa.int64(), pa.float64(), pa.int32()))],
                    names=["query_id", "vec_id", "score", "leaf"])


_FOUND = "query_id long, vec_id long, score double, leaf int"


def leaves_to_visit(tree: Tree, indexed: DataFrame, queries: DataFrame, k: int, recall: float, most: int) -> int:
    """How many leaves the calibration queries must visit for ``recall``."""
    asked = queries.orderBy(F.xxhash64(F.lit(9), "query_id")).limit(most).collect()
    ids, vectors = [r.query_id for r in asked], np.array([r.query for r in asked])
    table = pa.table([pa.array(ids, pa.int64()), pa.array(list(vectors), pa.list_(pa.float64()))],
                     names=["query_id", "query"])

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield from _nearest(pa.Table.from_batches([batch]), table, k).to_batches()

    exact = indexed.select("id", "vector", "cell").mapInArrow(scan, _FOUND)
    rank = {i: {leaf: n for n, leaf in enumerate(tree.visits(v, tree.leaves))} for i, v in zip(ids, vectors)}
    order = ranked(exact.withColumn("vec_id", F.struct("vec_id", "leaf")), k, F.col("score")).collect()
    needed = sorted(rank[r.query_id][r.vec_id.leaf] + 1 for r in order)
    return needed[min(len(needed), int(np.ceil(recall * len(needed)))) - 1] if needed else 1


def split_centres(indexed: DataFrame, leaves: list[int], branches: int, sample_rows: int) -> dict[int, np.ndarray]:
    """Centres that split each of the leaves, from at most ``sample_rows`` of its rows.

    Leaves whose sampled vectors are all the same are left out.
    """
    if not leaves:
        return {}
    order = Window.partitionBy("cell").orderBy(F.xxhash64(F.lit(11), "id"), "id")
    sample = (indexed.where(F.col("cell").isin(leaves)).withColumn("n", F.row_number().over(order))
              .where(F.col("n") <= sample_rows).select("cell", "vector"))

    def centres(group: pa.Table) -> pa.Table:
        points = np.unique(matrix(group["vector"]), axis=0)
        found = k_means(points, min(branches, len(points)), np.random.default_rng(3)) if len(points) > 1 else points[:0]
        return pa.table([pa.array([group["cell"][0].as_py()] * len(found), pa.int32()),
                         pa.array(list(found), pa.list_(pa.float64()))], names=["cell", "centre"])

    rows = sample.groupBy("cell").applyInArrow(centres, "cell int, centre array<double>").collect()
    own: dict[int, list] = {}
    for r in rows:
        own.setdefault(r.cell, []).append(r.centre)
    return {cell: np.array(found) for cell, found in own.items()}


def _rows_by_leaf(indexed: DataFrame) -> dict[int, int]:
    return {r.cell: r["count"] for r in indexed.groupBy("cell").count().collect()}


def nearest_neighbours(df: DataFrame, is_query: Column, id_col: str = "vec_id", vector_col: str = "embedding",
                       k: int = K, recall: float = RECALL, branches: int = BRANCHES, leaf_sample: int = LEAF_SAMPLE,
                       leaf_rows: int = LEAF_ROWS, fit_rows: int = FIT_ROWS, calibration_queries: int = CALIBRATION_QUERIES) -> DataFrame:
    """``query_id, rank, vec_id, score``: about the ``k`` nearest rows of another id
    for every query (a row for which ``is_query`` holds); ``score`` is the distance.

    All rows are indexed; ``fit_rows`` rows shape the tree and
    ``calibration_queries`` queries set its width, both chosen by a hash of the
    id.  Leaves with over ``leaf_rows`` rows are split until only equal vectors
    share a larger one.  Unusable vectors (see ``usable_vectors``) and zero vectors take no
    part; of a repeated id, one row asks and every row can be found.  Ties go to
    the smaller id.
    """
    vectors = cut_lineage(usable_vectors(df, id_col, vector_col).where(F.exists("vector", lambda x: x != 0)))
    _, sample = bounded_sample(vectors, fit_rows)
    if not len(sample):
        return ranked(vectors.sparkSession.createDataFrame([], _FOUND), k, F.col("score"))
    tree = Tree(sample, branches, leaf_sample)

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(tree.leaf_of(matrix(batch.column(1))))],
                                                 names=["id", "vector", "cell"])

    indexed = cut_lineage(vectors.mapInArrow(place, "id long, vector array<double>, cell int"))
    sizes = _rows_by_leaf(indexed)
    for _ in range(MOST_SPLITS):
        centres = split_centres(indexed, [cell for cell, n in sizes.items() if n > leaf_rows], branches, branches * leaf_sample)
        if not centres:
            break
        tree.split(centres)
        indexed = cut_lineage(indexed.select("id", "vector").mapInArrow(place, "id long, vector array<double>, cell int"))
        sizes = _rows_by_leaf(indexed)
    asking = (df.where(is_query).select(F.col(id_col).alias("query_id")).distinct()
              .join(vectors.withColumnRenamed("id", "query_id"), "query_id")
              .groupBy("query_id").agg(F.min("vector").alias("query"), F.count("*").alias("own")))
    asking = cut_lineage(asking)
    width = leaves_to_visit(tree, indexed, asking, k, recall, calibration_queries)

    def ask(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            # Rows of the query's own id are no candidates.
            cells = [tree.visits(query, width, sizes, k + own)
                     for query, own in zip(matrix(batch.column(1)), batch.column(2).to_pylist())]
            yield pa.RecordBatch.from_arrays([*batch.columns[:2], pa.array(cells, pa.list_(pa.int32()))],
                                             names=["query_id", "query", "cells"])

    queries = cut_lineage(asking.mapInArrow(ask, "query_id long, query array<double>, cells array<int>"))
    found = search_blocks(indexed, queries, [sizes.get(leaf, 0) for leaf in range(tree.leaves)],
                          lambda block, asked: _nearest(block, asked, k), _FOUND)
    return ranked(found, k, F.col("score"))


def embedding_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """The nearest neighbours of every hundredth embedding."""
    return nearest_neighbours(spark.read.parquet(f"{data_dir}/embeddings.parquet"), F.col("vec_id") % 100 == 0)
