"""Exports: the keyword search index, word-count CSV files and index copies."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ingestlens.operators import text
from ingestlens.plans.publish import Warehouse
from ingestlens.session import cut_lineage
from ingestlens.sources import files


def _as_index_fields(docs: DataFrame) -> DataFrame:
    return docs.select("id", F.col("target_words").alias("targetWords"), F.col("indexed_at").alias("@timestamp"))


def _from_index_fields(docs: DataFrame) -> DataFrame:
    return docs.select("id", F.col("targetWords").alias("target_words"), F.col("`@timestamp`").alias("indexed_at"))


def _replace_by_id(old: DataFrame, new: DataFrame) -> DataFrame:
    return old.join(new.select("id"), "id", "left_anti").unionByName(new)


def publish_keyword_index(wh: Warehouse, words: DataFrame, as_of: datetime,
                          table: str = "keyword_index") -> DataFrame:
    """Build one document per brand and upsert it into the keyword index by id.

    Stored fields are ``id``, ``targetWords`` and ``@timestamp``; a document
    replaces the stored one with the same id and other documents stay.
    """
    docs = _as_index_fields(text.keyword_documents(words, as_of))
    wh.upsert_by_key(docs, table, "id", _replace_by_id, buckets=16)
    return _from_index_fields(wh.read(table))


def publish_keyword_index_to(spark: SparkSession, words: DataFrame, as_of: datetime, index: str,
                             fmt: str = "json", options: dict[str, str] | None = None) -> None:
    """The same documents upserted into an external index (a connector or files)."""
    docs = _as_index_fields(text.keyword_documents(words, as_of))
    files.upsert_index(spark, docs, index, "id", fmt, options)


def word_count_export(spark: SparkSession, lines_path: str, out_path: str) -> DataFrame:
    """Count the words of a text log and write the counts as a CSV folder."""
    counts = cut_lineage(text.word_count(files.read_lines(spark, lines_path)))
    files.write_csv(counts, out_path)
    return counts


def copy_index(spark: SparkSession, source: str, target: str, fmt: str = "json",
               options: dict[str, str] | None = None, match: tuple[str, object] | None = None,
               mode: str = "append", schema=None) -> DataFrame:
    """Read ``source`` (optionally only documents whose field equals a value) and
    append them to, or overwrite, ``target``; returns the target's documents."""
    docs = files.read_index(spark, source, fmt, options, schema=schema, match=match)
    files.write_index(cut_lineage(docs), target, fmt, mode, options)
    return files.read_index(spark, target, fmt, options, schema=docs.schema)
