"""Byte-level BPE encoding and decoding by a global shuffle of distinct words.

Documents are split into pre-tokens in packs.  A pack keeps, for every
position, the number of the word that stands there, and sends each of its
distinct words once, addressed by the word's hash.  Whoever receives an
address range encodes each distinct word of the whole collection once and
sends the ids back to the packs, which put them in place by position.  Word
frequency does not matter: a word that stands in every document is sent once
per pack.  Decoding looks the ids up in the table of token bytes.
"""

from __future__ import annotations

import base64
import hashlib
import os
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import regex
import tiktoken
import zstandard
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ingestlens.llm.batches import flat_bytes, release_memory, slices, tidy, SLICE_BYTES

PACK_BYTES = 4 << 20
RANK_FILE = "byte_bpe_50k.tiktoken"

# Character classes of the split pattern.
_LETTER, _NUMBER, _SPACE, _OTHER, _END = 1, 2, 3, 4, 5


def char_classes() -> np.ndarray:
    """The class of every code point."""
    table = np.full(0x110000, _OTHER, np.uint8)
    codes = np.arange(0x110000, dtype="<u4")
    every = np.delete(codes, slice(0xD800, 0xE000)).tobytes().decode("utf-32-le")
    for kind, pattern in ((_LETTER, r"\p{L}+"), (_NUMBER, r"\p{N}+"), (_SPACE, r"\p{White_Space}+")):
        for m in regex.finditer(pattern, every):
            table[ord(m[0][0]):ord(m[0][-1]) + 1] = kind
    table[0xD800:0xE000] = _OTHER
    return table


def word_starts(flat: np.ndarray, offsets: np.ndarray, classes: np.ndarray) -> np.ndarray:
    """Byte positions where the pre-tokens of the texts in ``flat`` begin.

    The split pattern is local, so it needs no scan from left to right: a run
    of one class is a token, a blank before it joins it, the rest of a run of
    white space stands alone, and an apostrophe on its own starts a contraction
    if the letters after it say so.
    """
    if not len(flat):
        return np.zeros(0, np.int64)
    lead = np.flatnonzero((flat & 0xC0) != 0x80)  # first byte of every character
    chars = np.frombuffer(flat.tobytes().decode("utf-8").encode("utf-32-le"), np.uint32)
    kind, n = classes[chars], len(chars)
    begins = np.zeros(n + 1, bool)  # where a text begins
    begins[np.searchsorted(lead, offsets)] = True
    begins[n] = True
    before = np.concatenate(([_END], kind[:-1]))
    run = begins[:n] | (kind != before)  # first character of a run
    after = np.concatenate((kind[1:], [_END]))
    after[begins[1:]] = _END
    space = kind == _SPACE
    last_space = space & (after != _SPACE) & (after != _END)  # white space right before a word
    joins = last_space & (chars == 32)
    start = run | last_space
    start[1:] &= ~joins[:-1] | begins[1:n]  # a word whose blank belongs to it

    quote = np.flatnonzero((chars == 39) & start & (after == _LETTER))
    if len(quote):
        def char(k: int) -> np.ndarray:
            at = np.minimum(quote + k, n - 1)
            inside = quote + k < n
            for step in range(1, k + 1):
                inside &= ~begins[np.minimum(quote + step, n)]
            return np.where(inside, chars[at], 0)
        one, two = char(1), char(2)
        short = np.isin(one, [ord(c) for c in "stmd"])
        long = np.zeros(len(quote), bool)
        for a, b in ("re", "ve", "ll"):
            long |= (one == ord(a)) & (two == ord(b))
        for length, hit in ((2, short), (3, long)):
            at = quote[hit]
            start[at + 1] = False
            ends = at + length
            ends = ends[ends < n]
            # What follows a contraction starts anew, unless its blank did already.
            start[ends] |= kind[ends] == _LETTER
    return lead[start]


def _squeeze(values: np.ndarray) -> bytes:
    """Integers, compressed byte plane by byte plane."""
    planes = np.ascontiguousarray(values).view(np.uint8).reshape(-1, values.dtype.itemsize).T
    return zstandard.ZstdCompressor(level=3).compress(planes.tobytes())


def _unsqueeze(data: bytes, kind: str) -> np.ndarray:
    planes = np.frombuffer(zstandard.ZstdDecompressor().decompress(data), np.uint8)
    return np.ascontiguousarray(planes.reshape(np.dtype(kind).itemsize, -1).T).view(kind).ravel()


def _numbered(text: np.ndarray, at: np.ndarray, classes: np.ndarray,
              addresses: int) -> tuple[np.ndarray, np.ndarray, pa.Array, np.ndarray]:
    """Where the words of a pack begin, the number of the word at each place, the
    distinct words in that order, and the words' addresses, which it follows."""
    starts = np.concatenate([np.zeros(0, np.int64)] + [
        at[a] + word_starts(text[at[a]:at[b]], at[a:b + 1] - at[a], classes) for a, b in slices(at)])
    bounds = np.concatenate((starts, [len(text)])).astype(np.int32)
    tokens = pa.Array.from_buffers(pa.binary(), len(starts), [None, pa.py_buffer(bounds), pa.py_buffer(text)])
    coded = tokens.dictionary_encode()
    address = word_address(coded.dictionary, addresses)
    order = np.argsort(address, kind="stable")
    number_of = np.empty(len(order), np.int32)
    number_of[order] = np.arange(len(order), dtype=np.int32)
    return starts, number_of[coded.indices.to_numpy()], coded.dictionary.take(pa.array(order)), address[order]


def word_address(words: pa.Array, addresses: int) -> np.ndarray:
    """An address from each word's bytes, the same in every task."""
    data, offsets = flat_bytes(words)
    if not len(words):
        return np.zeros(0, np.int64)
    place = np.arange(len(data), dtype=np.uint64) - np.repeat(offsets[:-1].astype(np.uint64), np.diff(offsets))
    mixed = (data + np.uint64(1)) * (place * np.uint64(0x9E3779B97F4A7C15) + np.uint64(0xD6E8FEB86659FD93))
    mixed ^= mixed >> np.uint64(29)
    total = np.add.reduceat(mixed, offsets[:-1]) * np.uint64(0xBF58476D1CE4E5B9)
    return ((total >> np.uint64(33)) % np.uint64(addresses)).astype(np.int64)


def read_ranks(ranks: bytes) -> dict[bytes, int]:
    """Token bytes and their ranks from the text of a rank file."""
    return {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, ranks.splitlines())}


def _token_bytes(ranks: bytes) -> pa.Array:
    by_id = {rank: token for token, rank in read_ranks(ranks).items()}
    return pa.array([by_id.get(i, b"") for i in range(max(by_id) + 1)], pa.large_binary())


def encode_documents(docs: DataFrame, ranks: bytes, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``doc_id, ids, decoded``: token ids of every whole text as little-endian
    32-bit integers, and the bytes they decode to.

    A null text is empty and has no ids.  Rows with equal or null ids each keep
    their own result.  ``docs`` is scanned twice and should be a stored table.
    ``ranks`` is the text of a rank file, a fixed vocabulary.
    """
    return _encoded(docs, ranks, id_col, text_col, digest=False)


def encoding_digests(docs: DataFrame, ranks: bytes, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """As :func:`encode_documents`, with digests in place of ids and bytes:
    ``doc_id, n_tokens, ids_sha256, decoded_sha256``."""
    return _encoded(docs, ranks, id_col, text_col, digest=True)


def _encoded(docs: DataFrame, ranks: bytes, id_col: str, text_col: str, digest: bool) -> DataFrame:
    docs = docs.select(F.col(id_col).alias("doc_id"), F.col(text_col).cast("string").alias("text"))
    kind = docs.schema["doc_id"].dataType.simpleString()
    addresses = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))

    def packs(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
        """Both scans below cut the same packs: a pack is known by its partition and its place there."""
        classes, number = char_classes(), TaskContext.get().partitionId() << 32
        for batch in batches:
            flat, offsets = flat_bytes(batch.column(1))
            for a, b in slices(offsets, PACK_BYTES):
                at = offsets[a:b + 1] - offsets[a]
                yield number, batch.column(0).slice(a, b - a), at, _numbered(flat[offsets[a]:offsets[b]], at, classes, addresses)
                number += 1

    def places(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for number, ids, at, (starts, codes, _, _) in packs(batches):
            yield pa.RecordBatch.from_arrays([
                pa.array([number], pa.int64()), pa.array([ids.to_pylist()], pa.list_(ids.type)),
                pa.array([_squeeze(np.searchsorted(starts, at))], pa.binary()), pa.array([_squeeze(codes)], pa.binary())],
                names=["pack", "ids", "counts", "body"])

    def words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for number, _, _, (_, _, distinct, address) in packs(batches):
            ends = np.searchsorted(address, np.arange(addresses + 1))
            used = np.flatnonzero(np.diff(ends)).tolist()
            sent = [flat_bytes(distinct.slice(ends[a], ends[a + 1] - ends[a])) for a in used]
            yield pa.RecordBatch.from_arrays([
                pa.array([number] * len(used), pa.int64()), pa.array(used, pa.int32()),
                pa.array([_squeeze(np.diff(offsets).astype(np.int32)) for _, offsets in sent], pa.binary()),
                pa.array([_squeeze(data) for data, _ in sent], pa.binary())], names=["pack", "address", "counts", "body"])

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        # The split pattern has been applied: each word is one piece.
        encoding = tiktoken.Encoding("words", pat_str=r"(?s).+", mergeable_ranks=read_ranks(ranks), special_tokens={})
        known: dict[bytes, bytes] = {}
        for batch in batches:
            counts, body = [], []
            for sizes, sent in zip(batch.column(2).to_pylist(), batch.column(3).to_pylist()):
                ids, first, sent = [], 0, _unsqueeze(sent, "u1").tobytes()
                for end in np.cumsum(_unsqueeze(sizes, "<i4")).tolist():
                    word, first = sent[first:end], end
                    found = known.get(word)
                    if found is None:
                        found = known[word] = np.array(encoding.encode_ordinary(word.decode()), "<u4").tobytes()
                    ids.append(found)
                counts.append(_squeeze(np.fromiter(map(len, ids), np.int32, len(ids)) // 4))
                body.append(_squeeze(np.frombuffer(b"".join(ids), "<u4")))
            yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(1), pa.array(counts, pa.binary()),
                                              pa.array(body, pa.binary())], names=["pack", "address", "counts", "body"])

    def reassemble(places: pa.Table, answers: pa.Table) -> pa.Table:
        answers = answers.sort_by("address")
        counts = np.concatenate([np.zeros(0, np.int64)] + [_unsqueeze(c, "<i4") for c in answers["counts"].to_pylist()])
        ids = np.concatenate([np.zeros(0, "<u4")] + [_unsqueeze(i, "<u4") for i in answers["body"].to_pylist()])
        first = np.cumsum(counts) - counts
        codes = _unsqueeze(places["body"][0].as_py(), "<i4")
        per_doc = _unsqueeze(places["counts"][0].as_py(), "<i8")
        if len(counts) != codes.max(initial=-1) + 1:
            raise ValueError("the two scans of the documents differ; store them as a table first")
        tokens, rows = _token_bytes(ranks), []
        for a, b in slices(per_doc, SLICE_BYTES // 4):  # a few documents at a time
            own = codes[per_doc[a]:per_doc[b]]
            n = counts[own]
            ends = np.concatenate(([0], np.cumsum(n)))
            picked = ids[np.repeat(first[own] - ends[:-1], n) + np.arange(ends[-1])]
            decoded, at = flat_bytes(tokens.take(pa.array(picked)))
            cuts = ends[per_doc[a:b + 1] - per_doc[a]].tolist()
            for lo, hi in zip(cuts[:-1], cuts[1:]):
                found, text = picked[lo:hi], decoded[at[lo]:at[hi]]
                rows.append((hi - lo, hashlib.sha256(found).hexdigest(), hashlib.sha256(text).hexdigest())
                            if digest else (found.tobytes(), text.tobytes()))
        columns = list(zip(*rows))
        release_memory()
        return pa.table([places["ids"].chunk(0).flatten(), *map(pa.array, columns)], names=names)

    schema = f"doc_id {kind}, " + ("n_tokens long, ids_sha256 string, decoded_sha256 string" if digest
                                   else "ids binary, decoded binary")
    names = [column.split()[0] for column in schema.split(", ")]
    answers = (docs.mapInArrow(tidy(words), "pack long, address int, counts binary, body binary")
               .repartition(addresses, "address").mapInArrow(tidy(encode), "pack long, address int, counts binary, body binary"))
    return (docs.mapInArrow(tidy(places), f"pack long, ids array<{kind}>, counts binary, body binary").groupBy("pack")
            .cogroup(answers.groupBy("pack")).applyInArrow(reassemble, schema))


def rank_text(folder: str | None = None) -> bytes:
    """The rank file in ``folder`` (default: the folder that TOKENIZER_DIR names)."""
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], RANK_FILE), "rb") as file:
        return file.read()


def token_digests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode and decode every text of ``documents``."""
    return encoding_digests(spark.read.parquet(f"{data_dir}/documents.parquet"), rank_text())


def encoded_documents(docs: DataFrame) -> DataFrame:
    """``doc_id, n_tokens, ids, decoded_sha256``: token ids ready for training, and the
    digest of the text that they decode to."""
    found = encode_documents(docs, rank_text())
    return found.select("doc_id", (F.octet_length("ids") / 4).cast("long").alias("n_tokens"), "ids",
                        F.sha2("decoded", 256).alias("decoded_sha256"))
