"""Training-data pipeline: from raw documents to token ids.

Each stage takes the documents that its predecessor kept.  The stages in order:
drop documents in no known language, keep one document of each group of near
duplicates, remove passages that repeat, mix the sources to their target
weights, and encode the texts.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ingestlens.llm import bpe, langid, mixing, repeats, simhash
from ingestlens.session import cut_lineage

# Passages of over 50 words are removed where they repeat: a word with its space is counted as five bytes.
PASSAGE_BYTES = 50 * 5
# Short anchors leave fewer of them in passages of this length.
PASSAGE_ANCHOR = 32


def known_languages(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    return langid.documents_in_known_languages(docs)


def near_duplicates(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    return simhash.distinct_documents(docs)


def repeated_passages(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    return repeats.documents_without_repeats(docs, PASSAGE_BYTES, PASSAGE_ANCHOR)


def source_mix(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    return mixing.mixed_documents(docs)


def token_ids(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    return bpe.encoded_documents(docs)


STAGES = [
    ("known_languages", known_languages),
    ("near_duplicates", near_duplicates),
    ("repeated_passages", repeated_passages),
    ("source_mix", source_mix),
    ("token_ids", token_ids),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """All stages over the ``documents`` table; each result is stored before the next stage reads it."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    for _, stage in STAGES:
        docs = cut_lineage(stage(spark, docs, data_dir))
    return docs
