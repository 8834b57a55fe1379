"""Searches of a stated query set against all vectors, block by block.

Vectors lie in cells, each with a known number of rows.  A large cell is cut
into blocks and the queries that ask for it, if many, into slices, so that a
task holds one block and one slice however the vectors are spread; every query
meets every block of the cells it asks for.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

BLOCK_ROWS = 20_000
SLICE_QUERIES = 20_000


def usable_vectors(df: DataFrame, id_col: str, vector_col: str) -> DataFrame:
    """``id, vector`` (doubles) of the rows that can take part.

    Left out are null vectors, vectors that hold a null or non-finite
    component, and vectors whose length is not the table's commonest.
    """
    rows = df.select(F.col(id_col).alias("id"), F.col(vector_col).cast("array<double>").alias("vector")).where(
        F.size("vector") > 0).where(F.forall("vector", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) != float("inf"))))
    length = (df.groupBy(F.size(F.col(vector_col)).alias("n")).count().where("n > 0")
              .orderBy(F.desc("count"), F.desc("n")).first())
    return rows.where(F.size("vector") == (length.n if length else 0))


def bounded_sample(vectors: DataFrame, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Ids and vectors of at most ``size`` rows, chosen by a hash of the id."""
    rows = vectors.orderBy(F.xxhash64(F.lit(5), "id"), "id").limit(size).collect()
    return np.array([r.id for r in rows], np.int64), np.array([r.vector for r in rows] or np.zeros((0, 0)), np.float64)


def matrix(column: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """An Arrow column of equally long lists as a matrix."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    values = column.flatten().to_numpy(zero_copy_only=False)
    return values.reshape(len(column), -1) if len(column) else np.zeros((0, 0))


def _per_cell(values: list[int], cell: Column) -> Column:
    return F.element_at(F.array(*[F.lit(int(v)).cast("long") for v in values]), cell + 1)


def search_blocks(candidates: DataFrame, queries: DataFrame, rows_per_cell: list[int],
                  search: Callable[[pa.Table, pa.Table], pa.Table], schema: str,
                  block_rows: int = BLOCK_ROWS, slice_queries: int = SLICE_QUERIES) -> DataFrame:
    """Call ``search(candidates, queries)`` for every block and slice that meet.

    ``candidates`` has ``id, cell``; ``queries`` has ``query_id, cells``, the
    cells to search; other columns are passed through.  ``queries`` is read
    twice, so it should be stored.
    """
    blocks = [max(1, -(-n // block_rows)) for n in rows_per_cell]
    asked = {r.cell: r["count"] for r in queries.select(F.explode("cells").alias("cell")).groupBy("cell").count().collect()}
    slices = [max(1, -(-asked.get(cell, 0) // slice_queries)) for cell in range(len(blocks))]
    left = (candidates.withColumn("block", F.pmod(F.xxhash64("id"), _per_cell(blocks, F.col("cell"))))
            .withColumn("slice", F.explode(F.sequence(F.lit(0).cast("long"), _per_cell(slices, F.col("cell")) - 1))))
    right = (queries.withColumn("cell", F.explode("cells")).drop("cells")
             .withColumn("block", F.explode(F.sequence(F.lit(0).cast("long"), _per_cell(blocks, F.col("cell")) - 1)))
             .withColumn("slice", F.pmod(F.xxhash64("query_id"), _per_cell(slices, F.col("cell")))))
    keys = ["cell", "block", "slice"]
    return left.groupBy(*keys).cogroup(right.groupBy(*keys)).applyInArrow(search, schema)


def ranked(found: DataFrame, k: int, best_first: Column) -> DataFrame:
    """The best ``k`` of each query's finds, ranked from 1, ties to the smaller id."""
    order = Window.partitionBy("query_id").orderBy(best_first, "vec_id")
    return (found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
            .select("query_id", "rank", "vec_id", "score"))
