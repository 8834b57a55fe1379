"""Shared helpers for operators that work on Arrow batches of texts."""

from __future__ import annotations

import ctypes
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

# Result batches hold about this many bytes of text.
OUTPUT_BYTES = 6 << 20
# One step of vectorised work covers about this many bytes of text, so that a
# task's scratch arrays stay small whatever the length of the batch.
SLICE_BYTES = 1 << 19


def flat_bytes(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """All texts of an Arrow string or binary column as one byte array, and the
    ``n + 1`` offsets where each begins and the last ends.  A null text is empty."""
    column = pc.fill_null(column.cast(pa.large_binary()), b"")
    if len(column) == 0:
        return np.zeros(0, np.uint8), np.zeros(1, np.int64)
    _, offsets, data = column.buffers()
    offsets = np.frombuffer(offsets, np.int64)[column.offset:column.offset + len(column) + 1]
    flat = np.frombuffer(data, np.uint8) if data is not None else np.zeros(0, np.uint8)
    return flat[offsets[0]:offsets[-1]], offsets - offsets[0]


def slices(offsets: np.ndarray, size: int = SLICE_BYTES) -> Iterator[tuple[int, int]]:
    """Ranges of whole texts that hold about ``size`` bytes each (one text at least)."""
    first, n = 0, len(offsets) - 1
    while first < n:
        last = int(np.searchsorted(offsets, offsets[first] + size, side="right")) - 1
        last = min(max(last, first + 1), n)
        yield first, last
        first = last


def sums_between(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Sum of ``values`` between consecutive offsets; empty ranges give zero."""
    total = np.zeros((len(values) + 1, *values.shape[1:]), np.float64 if values.dtype.kind == "f" else np.int64)
    np.cumsum(values, axis=0, out=total[1:])
    return total[offsets[1:]] - total[offsets[:-1]]


def row_key(id_col: str = "doc_id", text_col: str = "text") -> Column:
    """A key for one document row made from its id and text only, so every scan
    gives the same one and rows that share it are copies of each other.  Keys
    sort by id, null ids last."""
    text = F.coalesce(F.col(text_col).cast("string"), F.lit(""))
    return F.struct(F.col(id_col).isNull().alias("no_id"), F.col(id_col).alias("id"), F.xxhash64(text, F.lit(1)).alias("a"),
                    F.xxhash64(F.lit(2), text).alias("b"))


def release_memory() -> None:
    """Give unused memory of this Python worker back.

    Spark keeps workers for later tasks, idle ones too, and each would
    otherwise hold on to the most that it ever needed.
    """
    pa.default_memory_pool().release_unused()
    trim = getattr(ctypes.CDLL(None), "malloc_trim", None)  # GNU systems have it
    if trim:
        trim(0)


def tidy(work: Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """``work`` for ``mapInArrow``, followed by :func:`release_memory`."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        yield from work(batches)
        release_memory()
    return run


def unused_name(name: str, columns: list[str] | tuple[str, ...]) -> str:
    """``name``, lengthened until no column has it in any case."""
    taken = {c.lower() for c in columns}
    while name.lower() in taken:
        name += "_"
    return name


def small_table(spark: SparkSession, rows: list[tuple], schema: str) -> DataFrame:
    """A table of a few rows that Spark keeps in the plan."""
    names = [column.split()[0] for column in schema.split(", ")]
    kinds = {"int": pa.int32(), "long": pa.int64(), "double": pa.float64(), "string": pa.string()}
    columns = list(zip(*rows)) or [()] * len(names)
    return spark.createDataFrame(pa.table(
        [pa.array(c, kinds[column.split()[1]]) for c, column in zip(columns, schema.split(", "))], names=names))
