"""Ranked lexical search of many queries at once, sharing what they have in common.

Queries of a set repeat each other's terms.  Pairs of terms that several
queries hold are mined greedily, pairs of pairs after them, which gives a graph
of partial sums: each node adds two others, and a query adds the few nodes that
are left of it.  For a block of documents every partial sum is made once,
however many queries use it.

Documents are read once for a batch of queries: a first pass keeps, for each
document, the query terms that it holds, and gives the counts over the whole
collection; the scores come from what it kept.
"""

from __future__ import annotations

import heapq
import math
from collections import Counter, defaultdict
from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ingestlens.llm.batches import flat_bytes, slices
from ingestlens.llm.pieces import byte_table, cut_pieces
from ingestlens.session import cut_lineage

K = 20
# Queries are answered in batches of at most so many, or so many terms.
BATCH_QUERIES, BATCH_TERMS = 1_000, 200_000
# Bytes that the partial sums of one block of documents take.
BLOCK_BYTES = 24 << 20

_TERM = byte_table([(0x30, 0x39), (0x41, 0x5A), (0x61, 0x7A), (0x80, 0xFF)])
_SMALL = np.arange(256, dtype=np.uint8)
_SMALL[0x41:0x5B] += 32

SCORE_RULE = """A document of ``n`` terms has the length factor ``m = 75 + (25 * n * N) div L``, with ``N`` documents
that hold terms and ``L`` terms in all; a term that stands ``tf`` times in it and in ``df`` documents adds
``floor(1000 * ln((2N + 2) / (2df + 1))) * ((10^9 * tf) div (1000 * tf + 12 * m))`` to its score."""


def text_terms(flat: np.ndarray, offsets: np.ndarray) -> tuple[pa.Array, np.ndarray]:
    """The terms of all texts in ``flat``, and where those of each text begin.  Terms are
    runs of ASCII letters and digits and all other non-ASCII characters; A-Z become small."""
    return cut_pieces(_SMALL[flat], offsets, _TERM[flat])


@dataclass
class SumGraph:
    """Partial sums that a set of queries shares.

    The first nodes stand for terms (``leaves``); each further one adds the two
    nodes in ``pairs``, which come before it.  A query adds its ``parts``.
    """
    leaves: list[int] = field(default_factory=list)
    pairs: list[tuple[int, int]] = field(default_factory=list)
    parts: list[list[int]] = field(default_factory=list)

    def levels(self) -> list[tuple[np.ndarray, np.ndarray, np.ndarray]]:
        """``(node, left, right)`` of the pairs, grouped so that each group needs earlier ones only."""
        depth, groups = [0] * len(self.leaves), defaultdict(list)
        for left, right in self.pairs:
            depth.append(max(depth[left], depth[right]) + 1)
            groups[depth[-1]].append((len(depth) - 1, left, right))
        return [tuple(np.array(groups[d], np.int64).T) for d in sorted(groups)]


def shared_sums(queries: list[list[int]]) -> SumGraph:
    """Mine the graph of partial sums from the term numbers of each query, repeats included.

    The pair of nodes that most queries hold becomes a node of its own and
    takes their place, again and again, until no pair is held twice.
    """
    graph, leaf, held = SumGraph(), {}, []
    for terms in queries:
        own = set()
        for term, times in sorted(Counter(terms).items()):
            for again in range(times):  # the second "the" of a query is a leaf of its own
                node = leaf.setdefault((term, again), len(leaf))
                if node == len(graph.leaves):
                    graph.leaves.append(term)
                own.add(node)
        held.append(own)
    users = defaultdict(set)
    for query, own in enumerate(held):
        for node in own:
            users[node].add(query)

    def partners(node: int) -> Counter:
        return Counter(other for query in users[node] for other in held[query] if other != node)

    # Each entry is an upper bound: users of a pair only become fewer, so a stale one is counted again.
    heap = [(-n, a, b) for a in list(users) if len(users[a]) > 1 for b, n in partners(a).items() if n > 1 and a < b]
    heapq.heapify(heap)
    while heap:
        bound, a, b = heapq.heappop(heap)
        both = users[a] & users[b]
        if len(both) < 2:
            continue
        if len(both) < -bound:
            heapq.heappush(heap, (-len(both), a, b))
            continue
        node = len(graph.leaves) + len(graph.pairs)
        graph.pairs.append((a, b))
        for query in both:
            held[query] -= {a, b}
            held[query].add(node)
        users[a] -= both
        users[b] -= both
        users[node] = both
        for other, n in partners(node).items():
            if n > 1:
                heapq.heappush(heap, (-n, other, node))
    graph.parts = [sorted(own) for own in held]
    return graph


def keep_query_terms(docs: DataFrame, terms: pa.Array, id_col: str, text_col: str) -> DataFrame:
    """``doc_id, n, terms, times``: the number of terms of every document, and which of
    ``terms`` it holds how often, as 32-bit integers."""
    rows = docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).cast("string").alias("text"))

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            flat, offsets = flat_bytes(batch.column(1))
            for a, b in slices(offsets, 1 << 20):
                found, at = text_terms(flat[offsets[a]:offsets[b]], offsets[a:b + 1] - offsets[a])
                number = pc.index_in(found, value_set=terms)
                hit = np.flatnonzero(number.is_valid())
                text_of = np.searchsorted(at, hit, side="right") - 1
                keys, times = np.unique(text_of * len(terms) + number.drop_null().to_numpy(), return_counts=True)
                bounds = pa.py_buffer((4 * np.searchsorted(keys, np.arange(b - a + 1) * len(terms))).astype(np.int32))
                packed = [pa.Array.from_buffers(pa.binary(), b - a, [None, bounds, pa.py_buffer(np.ascontiguousarray(v, np.int32))])
                          for v in (keys % max(len(terms), 1), times)]
                yield pa.RecordBatch.from_arrays([batch.column(0).slice(a, b - a), pa.array(np.diff(at)), *packed],
                                                 names=["doc_id", "n", "terms", "times"])

    return rows.mapInArrow(count, "doc_id long, n long, terms binary, times binary")


def _document_counts(kept: DataFrame, n_terms: int) -> np.ndarray:
    """In how many documents each query term stands."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(n_terms, np.int64)
        for batch in batches:
            total += np.bincount(flat_bytes(batch.column(0))[0].view(np.int32), minlength=n_terms)
        used = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(used), pa.array(total[used])], names=["term", "n"])

    found = np.zeros(n_terms, np.int64)
    for r in kept.select("terms").mapInArrow(count, "term long, n long").groupBy("term").agg(F.sum("n").alias("n")).collect():
        found[r.term] = r.n
    return found


class BestRows:
    """The ``k`` best rows of every query so far: highest score, ties to the smaller id, null ids last."""

    def __init__(self, queries: int, k: int) -> None:
        self.k, self.floor = k, np.ones(queries, np.int64)
        self.query, self.id, self.score = (np.zeros(0, np.int64) for _ in range(3))
        self.no_id = np.zeros(0, bool)

    def add(self, scores: np.ndarray, ids: np.ndarray, no_id: np.ndarray) -> None:
        """``scores`` has a row for each query and a column for each document."""
        query, column = np.nonzero(scores >= self.floor[:, None])
        if not len(query):
            return
        rows = [np.concatenate(pair) for pair in ((self.query, query), (self.id, ids[column]), (self.no_id, no_id[column]),
                                                  (self.score, scores[query, column]))]
        order = np.lexsort((rows[1], rows[2], -rows[3], rows[0]))
        query = rows[0][order]
        place = np.arange(len(query)) - np.searchsorted(query, query)
        last = order[place == self.k - 1]
        self.floor[rows[0][last]] = rows[3][last]
        self.query, self.id, self.no_id, self.score = (r[order[place < self.k]] for r in rows)


def _search(docs: DataFrame, queries: list[tuple[int, str | None]], k: int, id_col: str, text_col: str) -> DataFrame:
    """``query, doc_id, score``: at least the ``k`` best documents of each numbered query."""
    flat, offsets = flat_bytes(pa.array([text for _, text in queries], pa.string()))
    found, at = text_terms(flat, offsets)
    coded = found.dictionary_encode()
    terms, numbers = coded.dictionary, coded.indices.to_pylist()
    graph = shared_sums([numbers[a:b] for a, b in zip(at[:-1], at[1:])])
    kept = cut_lineage(keep_query_terms(docs, terms, id_col, text_col))
    n_docs, n_all = kept.agg(F.count_if(F.col("n") > 0), F.coalesce(F.sum("n"), F.lit(0))).first()
    weights = np.array([math.floor(1000 * math.log((2 * n_docs + 2) / (2 * int(df) + 1)))
                        for df in _document_counts(kept, len(terms))], np.int64)

    leaves, levels, n_nodes = np.array(graph.leaves, np.int64), graph.levels(), len(graph.leaves) + len(graph.pairs)
    asked = [i for i, parts in enumerate(graph.parts) if parts]
    parts = np.array([p for i in asked for p in graph.parts[i]], np.int64)
    begins = np.cumsum([0] + [len(graph.parts[i]) for i in asked])[:-1]
    query_numbers = np.array([queries[i][0] for i in asked], np.int64)
    docs_at_once = max(1, BLOCK_BYTES // (8 * max(n_nodes + len(parts), 1)))

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        best, sums = BestRows(len(asked), k), np.zeros((n_nodes, docs_at_once), np.int64)
        for batch in batches if asked else []:
            no_id = batch.column(0).is_null().to_numpy(zero_copy_only=False)
            ids = batch.column(0).fill_null(0).to_numpy()
            factor = 75 + 25 * batch.column(1).to_numpy() * n_docs // max(n_all, 1)
            held, bounds = flat_bytes(batch.column(2))
            held, bounds, times = held.view(np.int32), bounds // 4, flat_bytes(batch.column(3))[0].view(np.int32).astype(np.int64)
            column = np.repeat(np.arange(batch.num_rows), np.diff(bounds))
            adds = weights[held] * (10**9 * times // (1000 * times + 12 * factor[column]))
            for a in range(0, batch.num_rows, docs_at_once):
                b = min(a + docs_at_once, batch.num_rows)
                own = slice(bounds[a], bounds[b])
                of_terms = np.zeros((len(terms), b - a), np.int64)
                of_terms[held[own], column[own] - a] = adds[own]
                block = sums[:, :b - a]
                block[:len(leaves)] = of_terms[leaves]
                for node, left, right in levels:
                    block[node] = block[left] + block[right]
                best.add(np.add.reduceat(block[parts], begins, axis=0), ids[a:b], no_id[a:b])
        yield pa.RecordBatch.from_arrays([pa.array(query_numbers[best.query]), pa.array(best.id, mask=best.no_id),
                                          pa.array(best.score)], names=["query", "doc_id", "score"])

    return kept.mapInArrow(score, "query long, doc_id long, score long")


def _query_batches(rows: Iterator) -> Iterator[list[tuple[int, str | None]]]:
    batch, size = [], 0
    for number, text in rows:
        words = len(text or "") // 2
        if batch and (len(batch) == BATCH_QUERIES or size + words > BATCH_TERMS):
            yield batch
            batch, size = [], 0
        batch.append((number, text))
        size += words
    if batch:
        yield batch


def rank_documents(docs: DataFrame, queries: DataFrame, k: int = K, query_id: str = "item_id", query_text: str = "text",
                   id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``<query_id>, rank, doc_id, score``: the ``k`` best documents of every query with a score above 0.

    {rule}

    Equal scores go to the smaller document id, null ids last.  Every row of
    ``queries`` is a query of its own and every row of ``docs`` a document, also
    where ids repeat; a null or empty text has no terms.  ``docs`` is read once
    for each batch of queries.
    """
    asked = cut_lineage(queries.select(F.monotonically_increasing_id().alias("query"), F.col(query_id).alias("_id"),
                                       F.col(query_text).cast("string").alias("_text")))
    schema = "query long, doc_id long, score long"
    found = docs.sparkSession.createDataFrame([], schema)
    for batch in _query_batches(asked.select("query", "_text").toLocalIterator()):
        found = found.unionByName(_search(docs, batch, k, id_col, text_col))
    order = Window.partitionBy("query").orderBy(F.desc("score"), F.asc_nulls_last("doc_id"))
    best = found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
    return best.join(asked.select("query", "_id"), "query").select(F.col("_id").alias(query_id), "rank", "doc_id", "score")


rank_documents.__doc__ = rank_documents.__doc__.format(rule=SCORE_RULE.replace("\n", "\n    "))


def benchmark_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """The documents that come closest to each ``benchmark`` item by their terms."""
    return rank_documents(spark.read.parquet(f"{data_dir}/documents.parquet"),
                          spark.read.parquet(f"{data_dir}/benchmark.parquet"))
