"""Removal of long repeated passages, found by hashes of ranges between anchors.

A suffix array of a large collection takes many times its size, and only one
thing is asked of it: which suffixes share their first ``length`` bytes with a
neighbour.  So no suffix is sorted; hashes are grouped and counted instead.
The text itself chooses anchors (the smallest hash in every window), hence equal
passages have equal anchors.  An anchor stands for a range of suffixes to its
left, with

* a common prefix, the part that all suffixes of the range contain, and
* a full prefix, everything that any of them covers.

The hashes of these two are counted.  If the
full prefix occurs again, all suffixes of the range are repeated; if the common
prefix is unique, none is.  Only the ranges in between, at the edges of a
repeat, recurse into shorter ranges with longer common prefixes, down to single
suffixes.  Equal tuples are merged before each step, so neither a passage that
stands in every document nor a large group of copies gathers in one task.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ingestlens.llm.batches import flat_bytes, slices, tidy, unused_name, OUTPUT_BYTES
from ingestlens.session import cut_lineage, stored_meanwhile

LENGTH = 400
ANCHOR_BYTES = 64
# Suffixes per range below the anchors' own ranges.
RANGES = (19, 1)

_TUPLE = "ref struct<id:{id},text:bigint,at:bigint,low:int,high:int>, common long, full binary"


def anchor_hashes(flat: np.ndarray, size: int) -> np.ndarray:
    """A hash of the ``size`` bytes from every position that has so many after it."""
    base = 0x9E3779B97F4A7C15
    values = np.random.default_rng(7).integers(1, 2**63, 256, dtype=np.uint64)
    power = np.full(len(flat), base, np.uint64)
    back = np.full(len(flat), pow(base, -1, 2**64), np.uint64)
    power[:1] = back[:1] = 1
    sums = np.zeros(len(flat) + 1, np.uint64)
    np.cumsum(values[flat] * np.multiply.accumulate(power), out=sums[1:])
    found = (sums[size:] - sums[:-size]) * np.multiply.accumulate(back)[:len(flat) - size + 1]
    found ^= found >> np.uint64(32)
    found *= np.uint64(0xD6E8FEB86659FD93)
    return found ^ (found >> np.uint64(32))


def _sliding_minimum(values: np.ndarray, width: int) -> np.ndarray:
    """The minimum of every ``width`` consecutive values."""
    n = len(values) - width + 1
    blocks = np.full(-(-len(values) // width) * width, np.iinfo(np.uint64).max, np.uint64)
    blocks[:len(values)] = values
    blocks = blocks.reshape(-1, width)
    upto = np.minimum.accumulate(blocks, axis=1).ravel()
    onward = np.minimum.accumulate(blocks[:, ::-1], axis=1)[:, ::-1].ravel()
    return np.minimum(onward[:n], upto[width - 1:width - 1 + n])


def anchored_ranges(flat: np.ndarray, offsets: np.ndarray, length: int,
                    anchor: int) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Ranges of suffixes with one anchor: the anchor's position, the first and the
    last suffix, and the anchor's hash.

    Only suffixes with at least ``length`` bytes left in their text count.
    """
    width = length - anchor + 1
    if len(flat) < length:
        return (np.zeros(0, np.int64),) * 3 + (np.zeros(0, np.uint64),)
    hashes = anchor_hashes(flat, anchor)
    # On a tie the position decides, so the first of equal hashes wins.
    keyed = (hashes & np.uint64(0xFFFFFFFF00000000)) | np.arange(len(hashes), dtype=np.uint64)
    at = (_sliding_minimum(keyed, width) & np.uint64(0xFFFFFFFF)).astype(np.int64)
    whole = np.diff(offsets) >= length
    edge = np.zeros(len(at) + 1, np.int8)
    first, last = offsets[:-1][whole], offsets[1:][whole] - length
    edge[first] += 1
    edge[last + 1] -= 1
    inside = np.cumsum(edge[:-1], dtype=np.int8) > 0
    changes = np.ones(len(at) + 1, bool)
    changes[1:-1] = at[1:] != at[:-1]
    changes[first] = changes[last + 1] = True
    begins = np.flatnonzero(changes[:-1] & inside)
    ends = np.flatnonzero(changes[1:] & inside)
    return at[begins], begins, ends, hashes[at[begins]]


def _signed(value: int) -> int:
    return value - (1 << 64) if value >> 63 else value


def _keyed(docs: DataFrame, id_col: str, text_col: str, *more: Column) -> DataFrame:
    """``id, text_key, text``: the key comes from the text, so every scan gives the same
    one and rows that share id and key are copies of each other."""
    text = F.coalesce(F.col(text_col).cast("string"), F.lit(""))
    return docs.select(F.col(id_col).alias("id"), F.xxhash64(text).alias("text_key"), text.alias("text"), *more)


def _counted(tuples: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Ranges repeated as a whole, and one range of each kind that needs a closer look.

    The second holds every distinct full prefix whose common prefix has others
    too: also one of each repeated range, since it may settle its neighbours.
    Neither reads ``tuples`` again.
    """
    # Most common prefixes are unique; what has one needs no further step.  The
    # list is stored first, so that Spark can split a very common prefix in the join.
    shared = cut_lineage(tuples.groupBy("common").count().where("count > 1").select("common"))
    tuples = cut_lineage(tuples.join(shared, "common", "left_semi"))
    kinds = cut_lineage(tuples.groupBy("common", "full").agg(F.count("*").alias("n"), F.min("ref").alias("ref")))
    repeated = tuples.join(kinds.where("n > 1").select("full"), "full", "left_semi").select("ref")
    shared = cut_lineage(kinds.groupBy("common").count().where("count > 1").select("common"))
    return repeated, kinds.join(shared, "common", "left_semi").select("ref")


def repeated_spans(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", length: int = LENGTH,
                   anchor: int = ANCHOR_BYTES, ranges: tuple[int, ...] = RANGES) -> DataFrame:
    """``id, text_key, spans``: per text, the stretches whose suffixes are repeated, as
    (begin, end) in bytes; they may overlap."""
    keyed = _keyed(docs, id_col, text_col)
    kind = keyed.schema["id"].dataType.simpleString()
    schema = _TUPLE.format(id=kind)
    def batch_of(ids: pa.Array, text: np.ndarray, at: np.ndarray, low: np.ndarray, high: np.ndarray,
                 common: np.ndarray, full: list[bytes]) -> pa.RecordBatch:
        refs = pa.StructArray.from_arrays(
            [ids, pa.array(text, pa.int64()), pa.array(at, pa.int64()), pa.array(low, pa.int32()), pa.array(high, pa.int32())],
            names=["id", "text", "at", "low", "high"])
        return pa.RecordBatch.from_arrays([refs, pa.array(common, pa.int64()), pa.array(full, pa.binary())],
                                          names=["ref", "common", "full"])

    def sample(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            flat, offsets = flat_bytes(batch.column(2))
            keys = batch.column(1).to_numpy()
            for a, b in slices(offsets):
                text, own = flat[offsets[a]:offsets[b]], offsets[a:b + 1] - offsets[a]
                at, first, last, common = anchored_ranges(text, own, length, anchor)
                low, high = at - last, at - first
                view = text.tobytes()
                full = [xxhash.xxh3_128_digest(view[i:j], seed) for i, j, seed in
                        zip(first.tolist(), (last + length).tolist(), (low * 65536 + high).tolist())]
                doc = np.searchsorted(own, at, side="right") - 1
                yield batch_of(batch.column(0).take(pa.array(a + doc)), keys[a + doc], at - own[doc], low, high,
                               common.view(np.int64), full)

    def cut_out(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """The bytes around each range that needs a closer look."""
        for batch in batches:
            (flat, offsets), wanted = flat_bytes(batch.column(0)), batch.column(1)
            for a, b in slices(offsets, OUTPUT_BYTES):
                refs = [(begin, r) for begin, own in zip(offsets[a:b].tolist(), wanted.slice(a, b - a).to_pylist()) for r in own]
                out = [flat[begin + r["at"] - r["high"]:begin + r["at"] - r["low"] + length].tobytes() for begin, r in refs]
                yield pa.RecordBatch.from_arrays([pa.array([r for _, r in refs], wanted.type.value_type), pa.array(out, pa.binary())],
                                                 names=["ref", "around"])

    def narrowed(size: int):
        def divide(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                rows: list[tuple] = []
                refs, parts = batch.column(0), batch.column(2)
                highs = refs.field("high").to_pylist()
                for i, (high, around, wanted) in enumerate(zip(highs, batch.column(1).to_pylist(), parts.to_pylist())):
                    for begin, end in ((w["low"], w["high"]) for w in wanted):
                        for start in range(begin // size * size, end + 1, size):
                            low, top = max(begin, start), min(end, start + size - 1)
                            # Offsets count to the left of the anchor; ``around`` begins ``high`` before it.
                            common = around[high - start:high - (start + size - 1) + length]
                            full = xxhash.xxh3_128_digest(around[high - top:high - low + length], low * 65536 + top)
                            rows.append((i, low, top, _signed(xxhash.xxh3_64_intdigest(common, start)), full))
                at, low, top, common, full = zip(*rows) if rows else [()] * 5
                own = refs.take(pa.array(at, pa.int64()))
                yield batch_of(own.field("id"), own.field("text").to_numpy(), own.field("at").to_numpy(),
                               np.array(low, np.int32), np.array(top, np.int32), np.array(common, np.int64), list(full))
        return divide

    with stored_meanwhile(keyed.mapInArrow(tidy(sample), schema)) as tuples:
        repeated, open_ = _counted(tuples)
    found = [repeated]
    by_text = open_.groupBy(F.col("ref.id").alias("id"), F.col("ref.text").alias("text_key")).agg(F.collect_list("ref").alias("refs"))
    around = (_same_row(keyed, by_text).select("text", "refs")
              .mapInArrow(tidy(cut_out), schema.split(", common")[0] + ", around binary"))
    with stored_meanwhile(around) as around:
        wanted = around.select("ref", "around", F.array(F.struct("ref.low", "ref.high")).alias("parts"))
        for size in ranges:
            with stored_meanwhile(wanted.mapInArrow(tidy(narrowed(size)), schema)) as tuples:
                repeated, open_ = _counted(tuples)
            found.append(repeated)
            if size > 1:
                parts = open_.groupBy("ref.id", "ref.text", "ref.at").agg(F.collect_list(F.struct("ref.low", "ref.high")).alias("parts"))
                wanted = (around.join(parts, F.col("ref.id").eqNullSafe(parts["id"]) & (F.col("ref.text") == parts["text"])
                                      & (F.col("ref.at") == parts["at"])).select("ref", "around", "parts"))
    spans = found[0]
    for more in found[1:]:
        spans = spans.union(more)
    span = F.struct((F.col("ref.at") - F.col("ref.high")).alias("begin"), (F.col("ref.at") - F.col("ref.low") + length).alias("end"))
    return (spans.groupBy(F.col("ref.id").alias("id"), F.col("ref.text").alias("text_key"))
            .agg(F.collect_set(span).alias("spans")))


def _same_row(keyed: DataFrame, other: DataFrame, how: str = "inner") -> DataFrame:
    same: Column = keyed["id"].eqNullSafe(other["id"]) & (keyed["text_key"] == other["text_key"])
    return keyed.join(other, same, how).drop(other["id"]).drop(other["text_key"])


def remove_repeats(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", length: int = LENGTH,
                   anchor: int = ANCHOR_BYTES, carry: tuple[str, ...] = (), as_text: bool = False) -> DataFrame:
    """``doc_id, n_bytes, removed, kept, row``: every whole text without the bytes covered by a
    ``length``-byte string that also starts anywhere else.

    Texts are bytes in UTF-8 and matches never cross them.  ``removed`` lists
    the maximal removed runs as (begin, end); ``kept`` is what remains, in
    order; ``row`` holds the columns named in ``carry``.  All copies of a passage go, and all rows come back; a null text is
    empty.  Rows with equal or null ids each keep their own result.  With ``as_text``, ``kept`` is a string instead of
    bytes, and a character that a removed run cuts in two goes with it.
    """
    filler = F.lit(0).alias(unused_name("_", carry))  # a struct can't be empty
    keyed = _keyed(docs, id_col, text_col, F.struct(filler, *[F.col(f"`{c}`") for c in carry]).alias("row"))
    spans = repeated_spans(docs, id_col, text_col, length, anchor)

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        runs_kind = pa.list_(pa.struct([("begin", pa.int64()), ("end", pa.int64())]))
        for batch in batches:
            flat, offsets = flat_bytes(batch.column(1))
            for a, b in slices(offsets, OUTPUT_BYTES):
                removed, kept = [], []
                for i, spans in zip(range(a, b), batch.column(2).slice(a, b - a).to_pylist()):
                    text, runs = flat[offsets[i]:offsets[i + 1]], []
                    for begin, end in sorted((s["begin"], s["end"]) for s in spans or ()):
                        if runs and begin <= runs[-1]["end"]:
                            runs[-1]["end"] = max(end, runs[-1]["end"])
                        else:
                            runs.append({"begin": begin, "end": end})
                    edges = [0, *(e for r in runs for e in (r["begin"], r["end"])), len(text)]
                    removed.append(runs)
                    rest = b"".join(text[x:y].tobytes() for x, y in zip(edges[::2], edges[1::2]))
                    kept.append(rest.decode("utf-8", "ignore") if as_text else rest)
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).slice(a, b - a), pa.array(np.diff(offsets[a:b + 1])), pa.array(removed, runs_kind),
                     pa.array(kept, pa.string() if as_text else pa.binary()), batch.column(3).slice(a, b - a)],
                    names=["doc_id", "n_bytes", "removed", "kept", "row"])

    kind, row = (keyed.schema[c].dataType.simpleString() for c in ("id", "row"))
    return _same_row(keyed, spans, "left").select("id", "text", "spans", "row").mapInArrow(
        tidy(cut), f"doc_id {kind}, n_bytes long, removed array<struct<begin:bigint,end:bigint>>, "
                   f"kept {'string' if as_text else 'binary'}, row {row}")


def document_repeats(spark: SparkSession, data_dir: str) -> DataFrame:
    """How much of every document is repeated elsewhere, and a digest of the rest."""
    found = remove_repeats(spark.read.parquet(f"{data_dir}/documents.parquet"))
    return found.select("doc_id", "n_bytes", (F.col("n_bytes") - F.octet_length("kept")).alias("n_removed"),
                        F.size("removed").cast("long").alias("n_spans"), F.sha2("kept", 256).alias("kept_sha256"))


def documents_without_repeats(docs: DataFrame, length: int = LENGTH, anchor: int = ANCHOR_BYTES) -> DataFrame:
    """The documents with repeated passages of ``length`` or more bytes removed from their text.

    A character that a removed passage cuts in two goes with it.  ``n_chars``
    follows the new text; documents with nothing left are dropped.
    """
    found = remove_repeats(docs, length=length, anchor=anchor, carry=tuple(c for c in docs.columns if c != "text"), as_text=True)
    n_removed = F.expr("aggregate(removed, 0L, (n, run) -> n + run.end - run.begin)")
    texts = found.where(F.col("n_bytes") > n_removed).select(F.col("kept").alias("text"), "row")
    now = {"text": F.col("text"), "n_chars": F.length("text").cast("long")}
    return texts.select(*[now.get(c, F.col("row")[c]).alias(c) for c in docs.columns])
