"""Text sources, CSV sinks and a pass-through reader and writer for search indexes.

The index functions hand ``format`` and options to Spark unchanged, so the
same code drives a search-index connector (for example
``org.elasticsearch.spark.sql`` with ``es.mapping.id``) or plain JSON files.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ingestlens.session import cut_lineage

_SEARCH_FORMATS = ("es", "org.elasticsearch.spark.sql", "opensearch", "org.opensearch.spark.sql")


def read_lines(spark: SparkSession, path: str) -> DataFrame:
    """One row per line, column ``value``."""
    return spark.read.text(path)


def write_csv(df: DataFrame, path: str, mode: str = "overwrite") -> None:
    """CSV with Spark's default options (no header, comma separated)."""
    df.write.mode(mode).csv(path)


def read_index(spark: SparkSession, index: str, fmt: str = "json", options: dict[str, str] | None = None,
               schema: T.StructType | None = None, match: tuple[str, object] | None = None) -> DataFrame:
    """Documents of ``index``; ``match=(field, value)`` keeps documents whose field equals value.

    The equality is an ordinary filter, which search-index connectors push
    down as a term query.
    """
    reader = spark.read.format(fmt).options(**(options or {}))
    if schema is not None:
        reader = reader.schema(schema)
    docs = reader.load(index)
    if match is not None:
        field, value = match
        docs = docs.where(F.col(f"`{field}`") == F.lit(value))
    return docs


def write_index(df: DataFrame, index: str, fmt: str = "json", mode: str = "append",
                options: dict[str, str] | None = None, id_col: str | None = None) -> None:
    """Append to or overwrite ``index``; ``id_col`` names the document key."""
    opts = dict(options or {})
    if id_col is not None and fmt in _SEARCH_FORMATS:
        opts.setdefault("es.mapping.id", id_col)
    df.write.format(fmt).options(**opts).mode(mode).save(index)


def upsert_index(spark: SparkSession, docs: DataFrame, index: str, id_col: str, fmt: str = "json",
                 options: dict[str, str] | None = None) -> None:
    """Write ``docs`` so that each replaces the stored document with the same id.

    A search index does this itself when writes carry the document id; for
    file formats the stored documents without a new version are kept, the
    merged set is materialised in the checkpoint folder, and the index is
    rewritten from it.
    """
    if fmt in _SEARCH_FORMATS:
        write_index(docs, index, fmt, "append", options, id_col)
        return
    try:
        old = read_index(spark, index, fmt, options, schema=docs.schema)
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        old = docs.limit(0)
    merged = cut_lineage(old.join(docs.select(id_col), id_col, "left_anti").unionByName(docs))
    write_index(merged, index, fmt, "overwrite", options)
