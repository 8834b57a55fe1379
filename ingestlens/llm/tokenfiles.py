"""Token ids of a collection as ORC files that can be read in parallel and in part.

Documents are sorted by id.  Each file holds one range of ids: integer columns
in run-length encoding, cut into stripes that separate tasks can read, with
row indexes and Bloom filters on the document id, so that a look-up of a few
documents skips the rest.  A row knows its file's number and how many ids
stand before it in that file; one sum per file turns this into the document's
place in the whole collection.
"""

from __future__ import annotations

import os
import uuid
import zlib
from collections.abc import Iterator
from unicodedata import is_normalized

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from ingestlens.llm.batches import flat_bytes, slices
from ingestlens.llm.pieces import KnownPieces, Lists, byte_table, cut_pieces, kept_by_worker, letters_meet_marks
from ingestlens.session import bounded_broadcast, checkpoint_dir

TOKENIZER_FILE = "word_bpe_49k.json"
END_ID = 1

ORC_LAYOUT = {
    "orc.bloom.filter.columns": "doc_id",
    "orc.bloom.filter.fpp": "0.01",
    "orc.row.index.stride": "2000",
    "orc.stripe.size": str(16 << 20),
}

# Byte-level vocabularies write each byte as a printable character: itself, or one from U+0100 on.
_BYTE_CHARS = {byte: 0x100 + i for i, byte in enumerate([*range(0x21), *range(0x7F, 0xA1), 0xAD])}

_SPACE = byte_table([(0x09, 0x0D), (0x20, 0x20)])
_CAPITAL = byte_table([(0x41, 0x5A)])


class WordEncoder:
    """Token ids of whole texts, with each distinct word encoded once.

    The tokenizer drops white space and ends a token where letters meet a mark
    like a comma, so texts can be cut there without changing any id.  Capitals
    are made small beforehand, as the tokenizer does too, but not before a
    character that may combine with them, nor where a special token may stand.
    """

    def __init__(self, tokenizer_json: str) -> None:
        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark runs the tasks in parallel already
        self._tokenizer = Tokenizer.from_str(tokenizer_json)
        self._forget()

    def _forget(self) -> None:
        self._ids, self._words = Lists(), KnownPieces(self._encode)

    def _encode(self, words: list[bytes]) -> None:
        merge, found = self._tokenizer.model.tokenize, []
        append = found.append
        for word in words:
            text = word.decode()
            # Small Latin letters only: nothing to normalise or to split, so the merges alone decide.
            if text.isascii() and text.isalpha() and text.islower():
                append([token.id for token in merge(text)])
            elif text.isalpha() and max(text) < "\u0180" and text == text.lower() and is_normalized("NFC", text):
                append([token.id for token in merge(word.decode("latin-1").translate(_BYTE_CHARS))])
            else:
                append(self._tokenizer.encode(text, add_special_tokens=False).ids)
        self._ids.extend(found)

    def encode(self, flat: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all texts in ``flat``, and where those of each text begin."""
        if self._words.full():
            self._forget()
        if b"<|" not in flat.tobytes():
            alone = np.append(flat[1:] < 0x80, True)
            flat = flat + 32 * (_CAPITAL[flat] & alone).astype(np.uint8)
        words, at = cut_pieces(flat, offsets, ~_SPACE[flat], letters_meet_marks(flat))
        ids, sizes = self._ids.take(self._words.numbers(words))
        return ids, np.concatenate(([0], np.cumsum(sizes)))[at]


def write_token_files(docs: DataFrame, path: str, tokenizer_json: str, end_id: int = END_ID,
                      id_col: str = "doc_id", text_col: str = "text") -> None:
    """Write the token ids of every whole text to ORC files in the new folder ``path``.

    Columns ``file, before, n_tokens, doc_id, ids``.  Rows are in ascending
    order of their id, null ids first; rows that share an id are ordered by a
    hash of their text.  Each text's ids end with ``end_id``; a null or empty
    text has this one only.  Other columns of ``docs`` play no part.
    """
    rows = (docs.select(F.col(id_col).alias("doc_id"), F.col(text_col).cast("string").alias("text"))
            .orderBy("doc_id", F.xxhash64("text")))
    kind = rows.schema["doc_id"].dataType.simpleString()

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = kept_by_worker(f"words {zlib.crc32(tokenizer_json.encode())}", lambda: WordEncoder(tokenizer_json))
        before, file = 0, TaskContext.get().partitionId()
        for batch in batches:
            flat, offsets = flat_bytes(batch.column(1))
            for a, b in slices(offsets, 4 << 20):
                ids, ends = encoder.encode(flat[offsets[a]:offsets[b]], offsets[a:b + 1] - offsets[a])
                ids = np.insert(ids, ends[1:], end_id).astype(np.int32)
                ends = ends + np.arange(b - a + 1)
                yield pa.RecordBatch.from_arrays(
                    [pa.array(np.full(b - a, file, np.int32)), pa.array(before + ends[:-1]), pa.array(np.diff(ends)),
                     batch.column(0).slice(a, b - a), pa.ListArray.from_arrays(pa.array(ends.astype(np.int32)), pa.array(ids))],
                    names=["file", "before", "n_tokens", "doc_id", "ids"])
                before += int(ends[-1])

    (rows.mapInArrow(encode, f"file int, before long, n_tokens long, doc_id {kind}, ids array<int>")
     .write.options(**ORC_LAYOUT).orc(path))


def read_token_files(spark: SparkSession, path: str) -> DataFrame:
    """``doc_id, start, n_tokens, ids`` from the files in ``path``; ``start`` counts the
    ids of all documents before this one.  A filter on ``doc_id`` skips stripes and
    row groups that can't hold it."""
    stored = spark.read.orc(path)
    # One row per file from here on.
    files = stored.groupBy("file").agg(F.max(F.col("before") + F.col("n_tokens")).alias("_n"))
    earlier = Window.orderBy("file").rowsBetween(Window.unboundedPreceding, -1)
    starts = files.select("file", F.coalesce(F.sum("_n").over(earlier), F.lit(0)).alias("_first"))
    return (stored.join(bounded_broadcast(starts), "file")
            .select("doc_id", (F.col("_first") + F.col("before")).alias("start"), "n_tokens", "ids"))


def id_checksums(tokens: DataFrame) -> DataFrame:
    """``tokens`` with ``ids_crc32``, the checksum of a row's ids as little-endian 32-bit integers, in place of ``ids``."""
    kept = [c for c in tokens.columns if c != "ids"]

    def sums(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids = batch.column(len(kept))
            data, ends = ids.flatten().to_numpy().astype("<i4", copy=False), np.cumsum([0, *ids.value_lengths().to_pylist()])
            found = [zlib.crc32(data[a:b]) for a, b in zip(ends[:-1], ends[1:])]
            yield pa.RecordBatch.from_arrays([*batch.columns[:-1], pa.array(found, pa.int64())], names=[*kept, "ids_crc32"])

    schema = ", ".join(f"`{c}` {tokens.schema[c].dataType.simpleString()}" for c in kept)
    return tokens.select(*kept, "ids").mapInArrow(sums, schema + ", ids_crc32 long")


def tokenizer_text(folder: str | None = None) -> str:
    """The tokenizer file in ``folder`` (default: the folder that TOKENIZER_DIR names)."""
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], TOKENIZER_FILE), encoding="utf-8") as file:
        return file.read()


def document_token_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the ids of all ``documents`` to files in the shared folder and check them in."""
    path = f"{checkpoint_dir(spark).rstrip('/')}/tokens/{uuid.uuid4().hex}"
    write_token_files(spark.read.parquet(f"{data_dir}/documents.parquet"), path, tokenizer_text())
    return id_checksums(read_token_files(spark, path))
