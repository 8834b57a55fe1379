"""SimHash near-duplicates by a self-join of a binary trie.

Each text gets a 64-bit fingerprint from the hashes of its word shingles.
Distinct fingerprints are the leaves of a binary trie.  The join walks pairs
of trie nodes together, adds up the bits in which their prefixes differ, and
drops a pair once the sum exceeds the budget.  The upper levels of the trie
are dealt out as tasks; below them each task walks its own pair of subtrees.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from functools import reduce

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ingestlens.llm.batches import flat_bytes, row_key, slices, tidy
from ingestlens.llm.components import connected_components
from ingestlens.session import cut_lineage

SHINGLE_WORDS = 3
MOST_BITS = 2
NODE_FINGERPRINTS = 50_000
DEEPER_BITS = 4

_LOWER = bytes(range(65)) + bytes(range(97, 123)) + bytes(range(91, 256))


def _spread() -> np.ndarray:
    """For every byte, its eight bits in the eight bytes of one integer, lowest first."""
    bits = np.unpackbits(np.arange(256, dtype=np.uint8)[:, None], axis=1, bitorder="little")
    return np.ascontiguousarray(bits).view(np.uint64).ravel()


def fingerprint_of(hashes: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """Fingerprints of consecutive runs of ``counts`` hashes: a bit is set if more
    than half of the run's hashes have it; an empty run gives zero."""
    # Lanes of eight bits hold up to 255 hashes: sum chunks of runs, then whole runs.
    chunks = np.maximum(-(-counts // 255), 0)
    chunk_run = np.repeat(np.arange(len(counts)), chunks)
    if not len(chunk_run):
        return np.zeros(len(counts), np.uint64)
    place = np.arange(len(chunk_run)) - np.repeat(np.cumsum(chunks) - chunks, chunks)
    starts = (np.cumsum(counts) - counts)[chunk_run] + place * 255
    first_chunk = np.flatnonzero(place == 0)
    runs = np.flatnonzero(chunks)
    lanes, table = hashes.view(np.uint8).reshape(-1, 8), _spread()
    out = np.zeros((len(counts), 64), np.uint8)
    for byte in range(8):
        sums = np.add.reduceat(table[lanes[:, byte]], starts).view(np.uint8).reshape(-1, 8)
        total = np.add.reduceat(sums.astype(np.int64), first_chunk, axis=0)
        out[runs, byte * 8:byte * 8 + 8] = total * 2 > counts[runs, None]
    return np.packbits(out, axis=1, bitorder="little").view(np.uint64).ravel()


def fingerprints(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                 shingle_words: int = SHINGLE_WORDS) -> DataFrame:
    """``doc_id, bits``: the fingerprint of every whole text as a signed 64-bit integer.

    A-Z are lower-cased; words end at blanks, tabs and line ends; a shingle is
    hashed with XXH64 (seed 42).  A text with fewer words than a shingle is one
    shingle; a null text or one without words gets zero.
    """
    docs = docs.select(F.col(id_col).alias("doc_id"), F.col(text_col).cast("string").alias("text"))

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        digest = xxhash.xxh64_intdigest
        for batch in batches:
            flat, offsets = flat_bytes(batch.column(1))
            found = [np.zeros(0, np.uint64)]
            for a, b in slices(offsets):
                hashes, counts = [], []
                for lo, hi in zip(offsets[a:b].tolist(), offsets[a + 1:b + 1].tolist()):
                    words = flat[lo:hi].tobytes().translate(_LOWER).split()
                    text = b" ".join(words)
                    ends = np.cumsum(np.fromiter(map(len, words), np.int64, len(words)) + 1) - 1
                    n = min(shingle_words, len(words))
                    last = ends[n - 1:].tolist() if words else []
                    first = [0, *(ends[:len(last) - 1] + 1).tolist()] if words else []
                    hashes += [digest(text[i:j], 42) for i, j in zip(first, last)]
                    counts.append(len(last))
                found.append(fingerprint_of(np.array(hashes, np.uint64), np.array(counts, np.int64)))
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(np.concatenate(found).view(np.int64))],
                                             names=["doc_id", "bits"])

    return docs.mapInArrow(tidy(scan), f"doc_id {docs.schema['doc_id'].dataType.simpleString()}, bits long")


def trie_pairs(left: np.ndarray, right: np.ndarray, same: bool, depth: int,
               most_bits: int) -> tuple[np.ndarray, np.ndarray]:
    """Pairs of values at most ``most_bits`` apart, one from each sorted array
    of unsigned integers; the arrays are two trie nodes ``depth`` bits deep.

    ``same``: both are one node, and each pair is wanted once.  The frontier
    holds pairs of child nodes as ranges of the arrays.  A pair of small nodes
    is compared leaf by leaf.
    """
    found: list[np.ndarray] = []
    spans = np.array([[0, len(left), 0, len(right)]], np.int64)
    own = np.array([same])
    start = np.zeros(1, np.uint64) if not len(left) or not len(right) else np.bitwise_count(
        (left[:1] ^ right[:1]) >> np.uint64(64 - depth) if depth else np.zeros(1, np.uint64)).astype(np.uint64)
    spent = start.astype(np.int64)
    if not len(left) or not len(right):
        return left[:0], right[:0]
    while len(spans):
        size = (spans[:, 1] - spans[:, 0]) * (spans[:, 3] - spans[:, 2])
        small = (size <= 16) | (depth == 64)
        for part in np.array_split(spans[small], max(1, len(spans) // 200_000)):
            if not len(part):
                continue
            wide = part[:, 3] - part[:, 2]
            n = (part[:, 1] - part[:, 0]) * wide
            at = np.arange(n.sum()) - np.repeat(np.cumsum(n) - n, n)
            i = np.repeat(part[:, 0], n) + at // np.repeat(wide, n)
            j = np.repeat(part[:, 2], n) + at % np.repeat(wide, n)
            near = np.bitwise_count(left[i] ^ right[j]) <= most_bits
            if same:
                near &= i < j
            found.append(np.stack((i[near], j[near])))
        spans, spent, own = spans[~small], spent[~small], own[~small]
        if not len(spans):
            break
        bit = np.uint64(1) << np.uint64(63 - depth)
        # Each node splits where the next bit turns from 0 to 1.
        middle_left = _split(left, spans[:, 0], spans[:, 1], bit)
        middle_right = _split(right, spans[:, 2], spans[:, 3], bit)
        children, costs, owns = [], [], []
        for a, b in ((0, 0), (1, 1), (0, 1), (1, 0)):
            child = np.stack((middle_left if a else spans[:, 0], spans[:, 1] if a else middle_left,
                              middle_right if b else spans[:, 2], spans[:, 3] if b else middle_right), axis=1)
            cost = spent + (a != b)
            keep = (child[:, 0] < child[:, 1]) & (child[:, 2] < child[:, 3]) & (cost <= most_bits)
            if (a, b) == (1, 0):
                keep &= ~own  # the mirror image of (0, 1)
            children.append(child[keep])
            costs.append(cost[keep])
            owns.append(own[keep] & (a == b))
        spans, spent, own = np.concatenate(children), np.concatenate(costs), np.concatenate(owns)
        depth += 1
    pairs = np.concatenate(found, axis=1) if found else np.zeros((2, 0), np.int64)
    return left[pairs[0]], right[pairs[1]]


def _split(values: np.ndarray, first: np.ndarray, last: np.ndarray, bit: np.uint64) -> np.ndarray:
    """Per range of sorted values with a common prefix, where those with ``bit`` begin."""
    has = np.concatenate(([0], np.cumsum((values & bit) != 0)))
    return last - (has[last] - has[first])


def near_fingerprints(bits: DataFrame, most_bits: int = MOST_BITS,
                      node_size: int = NODE_FINGERPRINTS) -> DataFrame:
    """``a, b``: pairs of the distinct fingerprints in column ``bits`` that differ in
    one to ``most_bits`` bits, each pair once.

    The trie is cut where its nodes hold about ``node_size`` fingerprints if they
    are spread evenly.  Pairs of nodes that hold over four times as many are cut
    again, a few bits deeper, until none is left; the others stay as they are.
    """
    depth = max(0, (bits.count() // node_size).bit_length())
    # ``step`` holds the bits in which the two nodes of a pair differ.
    rows, deeper, parts = bits.select("bits", F.lit(0).cast("long").alias("step")), depth, []
    while True:
        dealt = _node_pairs(_at_node(rows, depth), deeper, most_bits)
        sizes = _node_pairs(_at_node(rows, depth).groupBy("node", "step").agg(F.count("*").alias("n")), deeper, most_bits)
        large = cut_lineage(sizes.groupBy("low", "high").agg(F.sum("n").alias("n"))
                            .where((F.col("n") > 4 * node_size) & F.lit(depth < 64)).select("low", "high"))
        last = large.isEmpty()
        small = dealt if last else dealt.join(large, ["low", "high"], "left_anti")
        parts.append(small.groupBy("low", "high").applyInPandas(_pairs_at(depth, most_bits), "a long, b long"))
        if last:
            return reduce(DataFrame.union, parts)
        rows = cut_lineage(dealt.join(large, ["low", "high"], "left_semi").select("bits", "step"))
        deeper = min(DEEPER_BITS, 64 - depth)
        depth += deeper


def _at_node(rows: DataFrame, depth: int) -> DataFrame:
    return rows.withColumn("node", F.shiftrightunsigned("bits", 64 - depth) if depth else F.lit(0).cast("long"))


def _node_pairs(rows: DataFrame, deeper: int, most_bits: int) -> DataFrame:
    """Every row once for each pair of nodes, ``deeper`` bits below the last, that it
    belongs to and whose prefixes differ in at most ``most_bits`` bits."""
    children = np.arange(1 << deeper)
    steps = children[np.bitwise_count(children) <= most_bits].tolist()
    other = F.col("node").bitwiseXOR(F.col("step"))
    return (rows.withColumn("more", F.explode(F.array(*[F.lit(s).cast("long") for s in steps])))
            .withColumn("step", F.shiftleft("step", deeper).bitwiseOR(F.col("more"))).drop("more")
            .where(F.bit_count("step") <= most_bits)
            .withColumn("low", F.least("node", other)).withColumn("high", F.greatest("node", other)).drop("node"))


def _pairs_at(depth: int, most_bits: int) -> Callable[[tuple, pd.DataFrame], pd.DataFrame]:
    def pairs(key: tuple, group: pd.DataFrame) -> pd.DataFrame:
        values = group["bits"].to_numpy().view(np.uint64)
        values.sort()
        if key[0] == key[1]:
            a, b = trie_pairs(values, values, True, depth, most_bits)
        else:
            low, high = np.array(key, np.int64).view(np.uint64)
            node = values >> np.uint64(64 - depth)
            a, b = trie_pairs(values[node == low], values[node == high], False, depth, most_bits)
        return pd.DataFrame({"a": a.view(np.int64), "b": b.view(np.int64)})

    return pairs


def near_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                    shingle_words: int = SHINGLE_WORDS, most_bits: int = MOST_BITS) -> DataFrame:
    """``doc_id, bits, component_id``: the smallest id reachable over links between
    fingerprints that differ in at most ``most_bits`` bits.

    Copies share a fingerprint, so each distinct one is joined once however
    many rows have it.  All rows come back, repeated and null ids included (a
    null id is never a component's name while another id is there).
    """
    prints = cut_lineage(fingerprints(docs, id_col, text_col, shingle_words))
    classes = cut_lineage(prints.groupBy("bits").agg(F.min("doc_id").alias("doc_id")))
    links = near_fingerprints(classes.select("bits"), most_bits)
    groups = connected_components(links)  # node, component
    linked = (classes.join(groups, classes["bits"] == groups["node"], "left")
              .select("bits", "doc_id", F.coalesce("component", "bits").alias("component")))
    names = linked.groupBy("component").agg(F.min("doc_id").alias("component_id"))
    members = linked.join(names, "component").select("bits", "component_id")
    return prints.join(members, "bits").select("doc_id", "bits", "component_id")


def document_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fingerprint and near-duplicate group of every document."""
    found = near_duplicates(spark.read.parquet(f"{data_dir}/documents.parquet"))
    return found.select("doc_id", F.lower(F.lpad(F.hex("bits"), 16, "0")).alias("fingerprint"), "component_id")


def distinct_documents(docs: DataFrame) -> DataFrame:
    """One document of each near-duplicate group: the one with the smallest id.

    Rows are told apart by id and text, so a repeated id does not keep a second
    document of a group, and a row that repeats both stays once.
    """
    found = near_duplicates(docs.select(row_key().alias("doc_id"), "text"))
    kept = found.where("doc_id = component_id").groupBy(F.col("doc_id").alias("_kept")).count()
    # Only rows that are there several times are compared with each other.
    repeated = cut_lineage(kept.where("count > 1").select("_kept"))
    once = docs.join(kept.where("count = 1"), row_key() == F.col("_kept"), "left_semi")
    several = docs.join(repeated, row_key() == F.col("_kept"), "left_semi").select(F.struct("*").alias("row"), row_key().alias("key"))
    return once.union(several.dropDuplicates(["key"]).select("row.*"))
