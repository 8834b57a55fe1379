"""Sharding by extendible hashing.

Rows are addressed by the leading bits of a hash.  The directory starts with
one bucket; a bucket above the byte limit splits on its next hash bit, and
only such buckets split, until every shard fits.  Sizes are summed once for
cells several bits deep and rolled up, so a run needs one or two passes over
the row sizes, not one for each bit.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, BinaryType, DataType, MapType, StringType, StructType, VariantType

from ingestlens.session import cut_lineage

SHARD_BYTES = 8 << 20
_HASH_BITS = 62


def _value_bytes(value: Column, kind: DataType) -> Column:
    """Bytes of one value: strings and binaries in full, arrays, maps and structs
    by what they hold, eight for anything else."""
    zero = F.lit(0).cast("long")
    if isinstance(kind, (StringType, BinaryType)):
        return F.coalesce(F.octet_length(value).cast("long"), zero)
    if isinstance(kind, VariantType):
        return F.coalesce(F.octet_length(F.to_json(value)).cast("long"), zero)
    if isinstance(kind, StructType):
        return reduce(lambda a, b: a + b, [_value_bytes(value.getField(f.name), f.dataType) for f in kind], zero)
    if isinstance(kind, MapType):
        return (_value_bytes(F.map_keys(value), ArrayType(kind.keyType))
                + _value_bytes(F.map_values(value), ArrayType(kind.valueType)))
    if isinstance(kind, ArrayType):
        if isinstance(kind.elementType, (StringType, BinaryType, VariantType, StructType, MapType, ArrayType)):
            total = F.aggregate(value, zero, lambda sum_, item: sum_ + _value_bytes(item, kind.elementType))
        else:
            total = F.size(value).cast("long") * 8
        return F.when(value.isNull(), zero).otherwise(total)
    return F.lit(8).cast("long")


def row_bytes(df: DataFrame) -> Column:
    """Bytes of a row, nested columns by all that they hold."""
    return reduce(lambda a, b: a + b, [_value_bytes(F.col(_quoted(f.name)), f.dataType) for f in df.schema],
                  F.lit(0).cast("long"))


def _quoted(name: str) -> str:
    return "`" + name.replace("`", "``") + "`"


def _address(key: str) -> Column:
    """62 hash bits: 31 of the key, then 31 that also tell rows of one key
    apart, so that even a key with most of the rows can be split."""
    row = F.monotonically_increasing_id()
    return F.shiftleft(F.shiftrightunsigned(F.xxhash64(key), 33), 31) + F.shiftrightunsigned(F.xxhash64(key, row), 33)


def _directory(rows: DataFrame, base: int, bits: int, limit: int) -> DataFrame:
    """``cell, depth, shard_bytes``: the bucket of every ``bits``-bit cell of
    ``rows``, whose ``base``-bit prefixes are known to be oversized.  Cells
    that are still too large have a null ``depth``."""
    cells = (rows.groupBy(F.shiftright("hash", _HASH_BITS - bits).alias("cell"))
             .agg(F.sum("n_bytes").alias("bytes"), F.count("*").alias("rows")))
    prefixes = (cells.withColumn("depth", F.explode(F.sequence(F.lit(base), F.lit(bits))))
                .withColumn("prefix", F.expr(f"shiftright(cell, {bits} - depth)")))
    fitting = (prefixes.groupBy("depth", "prefix").agg(F.sum("bytes").alias("shard_bytes"), F.sum("rows").alias("rows"))
               .where((F.col("shard_bytes") <= limit) | (F.col("rows") == 1)).drop("rows"))
    return (prefixes.join(fitting, ["depth", "prefix"], "left")
            .groupBy("cell").agg(F.min(F.when(F.col("shard_bytes").isNotNull(), F.struct("depth", "shard_bytes"))).alias("bucket"))
            .select("cell", "bucket.depth", "bucket.shard_bytes"))


def assign_shards(df: DataFrame, key: str, limit: int = SHARD_BYTES, row: str | None = None) -> DataFrame:
    """One row per input row: ``key, n_bytes, shard, depth, shard_bytes``, and
    with ``row`` the whole input row as a struct of that name.

    ``shard`` is the row's hash prefix as a string of ``depth`` bits (empty if
    all rows fit one shard).  Only a single row larger than the limit exceeds
    it, alone in its shard.  Null keys are a key like any other; an empty table
    gives an empty result.  ``df`` should be a stored table, since rows of one
    key are told apart by their place in it.
    """
    whole = [F.struct(*[F.col(_quoted(c)) for c in df.columns]).alias("row")] if row else []
    rows = df.select(F.col(_quoted(key)).alias("key"), row_bytes(df).alias("n_bytes"), _address(_quoted(key)).alias("hash"), *whole)
    total = rows.agg(F.sum("n_bytes")).first()[0] or 0
    base, bits, pending, placed = 0, max(1, (total // limit).bit_length() + 3), rows, []
    while True:
        cell = F.shiftright("hash", _HASH_BITS - bits).alias("cell")
        directory = cut_lineage(_directory(pending, base, bits, limit))
        placed.append(pending.select("*", cell).join(directory.where("depth is not null"), "cell"))
        over = directory.where("depth is null").select("cell")
        if bits == _HASH_BITS or over.isEmpty():
            break
        pending = pending.select("*", cell).join(over, "cell", "left_semi").drop("cell")
        base, bits = bits + 1, min(_HASH_BITS, bits + 12)
    address = F.lpad(F.bin("hash"), _HASH_BITS, "0")
    return reduce(DataFrame.unionByName, placed).select(
        F.col("key").alias(key), "n_bytes", F.substring(address, F.lit(1), F.col("depth")).alias("shard"),
        "depth", "shard_bytes", *([F.col("row").alias(row)] if row else []))


def write_shards(df: DataFrame, key: str, path: str, limit: int = SHARD_BYTES) -> None:
    """Write every row of ``df`` once, as one Parquet folder ``shard=b<bits>`` per
    shard; ``df`` may have repeated and null keys, but no column ``shard``."""
    if "shard" in map(str.lower, df.columns):
        raise ValueError("the table has a column named shard, which names the folders")
    # The letter keeps readers from taking the bits for a number, which would drop leading zeros.
    (assign_shards(cut_lineage(df), key, limit, row="_row").select("_row.*", F.concat(F.lit("b"), "shard").alias("shard"))
     .repartition("shard").write.partitionBy("shard").parquet(path))


def document_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """The shard of every row of ``documents``."""
    return assign_shards(spark.read.parquet(f"{data_dir}/documents.parquet"), "doc_id")
