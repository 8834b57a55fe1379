"""Mixing sources to target weights.

Every source gets a target number of words.  Its documents are taken as often
as the target asks (whole passes over the source, then one more pass in the
order of a hash that skips what does not fit), the taken rows are dealt into
random blocks, and a splitting tree shares the exact block quotas of all
sources among the output shards: at each node the blocks that go left are
drawn from the multivariate hypergeometric distribution, so every shard is an
unbiased sample of the mixture and no block is used twice.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from ingestlens.llm.batches import row_key, small_table
from ingestlens.session import cut_lineage

WORD = r"[^\x20\x09-\x0D]+"
_HASH_BITS, _LEVEL_BITS = 60, 10

WEIGHTS = (3.0, 1.0, 2.0)
SHARE_OF_ALL = 1.5
MOST_REPEATS = 2.0
BLOCK_WORDS = 20_000
SHARD_WORDS = 2_000_000


def source_targets(sizes: list[int], weights: list[float], budget: float, most_repeats: float) -> list[float]:
    """Share ``budget`` words by weight; a source stops at ``most_repeats``
    times its size and the excess goes to the others by weight."""
    targets = [0.0] * len(sizes)
    open_ = [i for i, s in enumerate(sizes) if s > 0]
    left = float(budget)
    while open_:
        unit = left / sum(weights[i] for i in open_)
        over = [i for i in open_ if unit * weights[i] > most_repeats * sizes[i]]
        if not over:
            for i in open_:
                targets[i] = unit * weights[i]
            break
        for i in over:
            targets[i] = most_repeats * sizes[i]
            left -= targets[i]
        open_ = [i for i in open_ if i not in over]
    return targets


def sized_documents(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                    source_col: str = "source") -> DataFrame:
    """``doc_id, source, size, row_hash`` with the number of words of each whole
    text (null: 0) and a hash of id and text."""
    return docs.select(F.col(id_col).alias("doc_id"), F.col(source_col).alias("source"),
                       F.coalesce(F.regexp_count(F.col(text_col), F.lit(WORD)), F.lit(0)).cast("long").alias("size"),
                       F.xxhash64(row_key(id_col, text_col)).alias("row_hash"))


def _thresholds(rows: DataFrame, wanted: dict[int, tuple[int, float, float]]) -> dict[int, tuple[int, int, float]]:
    """How far each source can be filled in the order of its hashes.

    ``wanted`` has, per source, the hash to begin at, the most words a document
    may have to count, and the words to fill.  Returns the hash below which all
    counted documents fit, the hash to go on from, and the words still missing.

    A radix search: each level sums the words per hash bin of the source and
    keeps the bin in which the wanted total is exceeded.  Only one row per
    source comes back to the caller.
    """
    found, state = {}, {no: (0, need) for no, (_, _, need) in wanted.items()}
    for level in range(1, _HASH_BITS // _LEVEL_BITS + 1):
        if not state:
            break
        shift = _HASH_BITS - level * _LEVEL_BITS
        limits = small_table(rows.sparkSession, [(no, prefix, float(need), wanted[no][1], wanted[no][0])
                                                 for no, (prefix, need) in state.items()],
                             "no int, prefix long, need double, most double, begin long")
        over = F.col("upto") > F.col("need")
        hit = (rows.join(limits, "no")
               .where((F.shiftright("hash", shift + _LEVEL_BITS) == F.col("prefix"))
                      & (F.col("hash") >= F.col("begin")) & (F.col("size") <= F.col("most")))
               .groupBy("no", "need", F.shiftright("hash", shift).alias("bin"))
               .agg(F.sum("size").alias("words"), F.count("*").alias("docs"))
               .withColumn("upto", F.sum("words").over(Window.partitionBy("no").orderBy("bin")))
               # The first bin that exceeds the need or, if none does, the last one.
               .withColumn("rank", F.row_number().over(Window.partitionBy("no").orderBy(
                   over.desc(), F.when(over, F.col("bin")).otherwise(-F.col("bin")))))
               .where("rank = 1").collect())
        state = {}
        for r in hit:
            if r.upto <= r.need:
                found[r.no] = (1 << _HASH_BITS, 1 << _HASH_BITS, r.need - r.upto)
                continue
            need = r.need - (r.upto - r.words)
            if r.docs == 1 or shift == 0:
                found[r.no] = (r.bin << shift, (r.bin + 1) << shift, need)
            else:
                state[r.no] = (r.bin, need)
    return {no: found.get(no, (1 << _HASH_BITS, 1 << _HASH_BITS, need)) for no, (_, _, need) in wanted.items()}


def _fill(rows: DataFrame, extra: dict[int, float], ordinary: dict[int, float]) -> DataFrame:
    """``no, begin, below, most``: hash ranges whose documents of up to ``most``
    words together fill the ``extra`` words of each source.

    A document that does not fit is skipped, and filling goes on behind it with
    those that do, until less is missing than an ordinary document has.  Then
    the one document that comes closest to the rest is added, if any does.
    """
    ranges, missing = [], {}
    state = {no: (0, float("inf"), need) for no, need in extra.items() if need > 0}
    while state:
        found = _thresholds(rows, state)
        ranges += [(no, state[no][0], below, state[no][1]) for no, (below, _, _) in found.items()]
        missing |= {no: rest for no, (_, _, rest) in found.items()}
        state = {no: (after, rest, rest) for no, (_, after, rest) in found.items()
                 if after < 1 << _HASH_BITS and rest > ordinary[no]}
    schema = "no int, begin long, below long, most double"
    taken, spark = small_table(rows.sparkSession, ranges, schema), rows.sparkSession
    left = small_table(spark, [(no, float(rest)) for no, rest in missing.items()], "no int, missing double")
    off = F.abs(F.col("size") - F.col("missing"))
    best = (rows.join(taken, _in_range(rows, taken), "left_anti").groupBy("no", "hash").agg(F.sum("size").alias("size"))
            .join(left, "no").where(off < F.col("missing"))
            .groupBy("no").agg(F.min(F.struct(off.alias("off"), "hash"))["hash"].alias("last")))
    return small_table(spark, ranges + [(r.no, r["last"], r["last"] + 1, float("inf")) for r in best.collect()], schema)


def _in_range(rows: DataFrame, ranges: DataFrame) -> Column:
    return ((rows["no"] == ranges["no"]) & (rows["hash"] >= ranges["begin"]) & (rows["hash"] < ranges["below"])
            & (rows["size"] <= ranges["most"]))


def shard_quotas(spark: SparkSession, blocks: list[int], shards: int, seed: int) -> DataFrame:
    """``no, block, shard``: the splitting tree over ``shards`` leaves.

    Every task walks from the root to its own leaves only.  The draw at a node
    is seeded by the node, so all tasks see the same split.
    """
    def quotas(parts: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        def descend(lo: int, hi: int, first: np.ndarray, left: np.ndarray, want: np.ndarray):
            if not len(want):
                return
            if hi - lo == 1:
                for no in np.flatnonzero(left):
                    yield lo, int(no), int(first[no]), int(left[no])
                return
            mid, total = (lo + hi) // 2, int(left.sum())
            draw = np.random.default_rng([seed, lo, hi]).multivariate_hypergeometric(
                left, total * (mid - lo) // (hi - lo), method="marginals")
            yield from descend(lo, mid, first, draw, want[want < mid])
            yield from descend(mid, hi, first + draw, left - draw, want[want >= mid])

        for part in parts:
            rows = list(descend(0, shards, np.zeros(len(blocks), np.int64), np.array(blocks, np.int64),
                                part["id"].to_numpy()))
            yield pd.DataFrame(rows, columns=["shard", "no", "first", "count"])

    return (spark.range(shards).mapInPandas(quotas, "shard long, no int, first long, count long")
            .select("no", "shard", F.explode(F.expr("sequence(first, first + count - 1)")).alias("block")))


def mix(sized: DataFrame, weights: tuple[float, ...] = WEIGHTS, share: float = SHARE_OF_ALL,
        most_repeats: float = MOST_REPEATS, block_words: int = BLOCK_WORDS, shard_words: int = SHARD_WORDS,
        seed: int = 17) -> tuple[DataFrame, DataFrame]:
    """Mix ``doc_id, source, size, row_hash`` rows; returns ``(taken, sources)``.

    ``taken`` has one row per taken copy: ``doc_id, source, size, row_hash, copy,
    shard, position`` (the place in the shard, a seeded hash).  ``sources`` has
    ``source, source_size, target``.  Sources are ordered by code point, null
    last, and take the weights in turn.  One row per source is held by the
    caller's process; everything else stays distributed.  An empty table gives
    two empty tables; documents without words are never taken; rows of a source
    with the same id and text are taken or left together.
    """
    spark = sized.sparkSession
    totals = sorted(sized.groupBy("source").agg(
        F.sum("size").alias("size"), F.percentile_approx(F.when(F.col("size") > 0, F.col("size")), 0.5).alias("ordinary")).collect(),
                    key=lambda r: (r.source is None, r.source or ""))
    sizes = [int(r["size"] or 0) for r in totals]
    targets = source_targets(sizes, [weights[i % len(weights)] for i in range(len(sizes))],
                             share * sum(sizes), most_repeats)
    whole = [int(t // s) if s else 0 for t, s in zip(targets, sizes)]
    rows = [(r.source, no, size, target, passes)
            for no, (r, size, target, passes) in enumerate(zip(totals, sizes, targets, whole))]
    sources = small_table(spark, rows, "source string, no int, source_size long, target double, passes int")
    hashed = (sized.where("size > 0").join(sources, sized["source"].eqNullSafe(sources["source"]))
              .select("doc_id", sized["source"], "size", "row_hash", "no", "passes",
                      F.shiftrightunsigned(F.xxhash64(F.lit(seed), "row_hash"), 64 - _HASH_BITS).alias("hash")))
    ranges = _fill(hashed, {no: t - w * s for no, (t, w, s) in enumerate(zip(targets, whole, sizes))},
                   {no: r.ordinary or 0 for no, r in enumerate(totals)})
    limits = small_table(spark, [(no, max(1, round(t / block_words))) for no, t in enumerate(targets)], "no int, blocks long")
    extra = ranges["begin"].isNotNull()
    copies = F.col("passes") + extra.cast("int")
    taken = (hashed.join(ranges, _in_range(hashed, ranges), "left").select(*[hashed[c] for c in hashed.columns], copies.alias("copies"))
             .where("copies > 0").join(limits, "no")
             .withColumn("copy", F.explode(F.expr("sequence(1, copies)")))
             .withColumn("position", F.xxhash64(F.lit(seed + 1), "row_hash", "copy"))
             .withColumn("block", F.expr("pmod(position, blocks)")))
    blocks = [max(1, round(targets[no] / block_words)) for no in range(len(sizes))]
    shards = max(1, min(sum(blocks), round(sum(targets) / shard_words)))
    dealt = shard_quotas(spark, blocks or [1], shards, seed)
    taken = (taken.join(dealt, ["no", "block"])
             .select("doc_id", "source", "size", "row_hash", "copy", "shard",
                     F.xxhash64(F.lit(seed + 2), "position").alias("position")))
    return taken, sources.select("source", "source_size", "target")


def _copies(taken: DataFrame) -> DataFrame:
    """How often the mix takes each document, and the shard and position of every
    copy; one document can stand in several sources."""
    return (taken.groupBy(F.col("row_hash").alias("_row"), F.col("source").alias("_source"))
            .agg(F.max("copy").alias("_copies"), F.collect_set(F.struct("copy", "shard", "position")).alias("_places")))


def _is_document(docs: DataFrame, copies: DataFrame) -> Column:
    return (docs["row_hash"] == copies["_row"]) & docs["source"].eqNullSafe(copies["_source"])


def words_taken(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mix the ``documents`` table; per document, how many of its words the mix takes."""
    sized = cut_lineage(sized_documents(spark.read.parquet(f"{data_dir}/documents.parquet")))
    taken, sources = mix(sized)
    per_doc, copies = _copies(taken), F.coalesce("_copies", F.lit(0))
    return (sized.join(per_doc, _is_document(sized, per_doc), "left")
            .join(sources, sized["source"].eqNullSafe(sources["source"]))
            .select("doc_id", "size", "source_size", "target", (copies * F.col("size")).alias("taken"), copies.alias("copies")))


def mixed_documents(docs: DataFrame) -> DataFrame:
    """The mixed collection itself: each document as often as the mix takes it,
    columns unchanged.  The rows of a shard stand together, in the order of
    their positions."""
    taken, _ = mix(cut_lineage(sized_documents(docs)))
    copies = cut_lineage(_copies(taken).drop("_copies"))
    rows = docs.where(F.col("text").rlike(WORD)).select(
        F.struct("*").alias("document"), F.xxhash64(row_key()).alias("row_hash"), "source")
    return (rows.join(copies, _is_document(rows, copies)).select("document", F.explode("_places").alias("place"))
            .repartition("place.shard").sortWithinPartitions("place.shard", "place.position").select("document.*"))
