"""How two tokenizers cut the same texts, and which of their tokens belong together.

Tokenizer A is a byte-level BPE, tokenizer B works on pieces with byte
fallback; both see a blank before the text.  Where a token of A and one of B
end together, a group ends.  Most groups hold one token of each with the same
bytes: a table made beforehand maps every id of A to the id of B with the same
bytes, so these groups are counted in one vector as long as A's vocabulary.
Only the links of the other groups are counted by pair in a shuffle.

Both tokenizers always cut before a blank that follows a visible character, and
between a letter and a mark like a comma, so each distinct piece between such
places is aligned once per worker.
"""

from __future__ import annotations

import hashlib
import json
import os
import re
import uuid
import zlib
from array import array
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import sentencepiece
import tiktoken
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ingestlens.llm.batches import flat_bytes, slices, sums_between
from ingestlens.llm.pieces import KnownPieces, Lists, cut_pieces, kept_by_worker, letters_meet_marks
from ingestlens.session import checkpoint_dir, cut_lineage

A_FILE, B_FILE = "byte_bpe_50k.json", "piece_bpe_32k.model"
PACK_BYTES = 4 << 20
# A stored file holds few packs, since readers take in many rows of a file at once.
PACKS_PER_FILE = 8
# A worker starts anew when it knows the alignment of this many pieces.
KNOWN_ALIGNMENTS = 250_000

# The split pattern of byte-level vocabularies.
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
_BLANK = "▁"
# A model file is a protobuf message, and what is added at its end takes precedence: normalizer_spec {add_dummy_prefix: false}.
# Texts are encoded in parts, so the blank before a text is added here, not by the model before every part.
_NO_PREFIX = b"\x1a\x02\x18\x00"

TOTALS = ["n_a", "n_b", "n_groups", "n_links"]
# What a pack of documents keeps for the second step, once the counts of all links are known.
PACK_COLUMNS = ("pack long, ids array<{kind}>, totals binary, digests array<string>, places binary, units binary, "
                "same binary, same_sizes binary, other binary, other_sizes binary, vector binary, pairs array<long>, times array<long>")


def byte_level_vocabulary(tokenizer_json: str) -> dict[bytes, int]:
    """Token bytes and ids of a byte-level BPE whose merges stand in the order of their ids."""
    model = json.loads(tokenizer_json)["model"]
    printable = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    rest = [b for b in range(256) if b not in set(printable)]
    byte_of = {chr(b): b for b in printable} | {chr(0x100 + i): b for i, b in enumerate(rest)}
    merges = [pair if isinstance(pair, str) else " ".join(pair) for pair in model["merges"]]
    order = [model["vocab"][pair.replace(" ", "")] for pair in merges]
    if order != sorted(order):
        raise ValueError("the merges of the byte-level vocabulary don't stand in the order of their ids")
    held = set(order)
    return {bytes(byte_of[c] for c in token): i for token, i in model["vocab"].items()
            if i in held or len(token) == 1}


class Aligner:
    """Both tokenizers, and the alignment of every distinct piece that a worker has met."""

    def __init__(self, a_json: str, b_model: bytes) -> None:
        ranks = byte_level_vocabulary(a_json)
        self._a = tiktoken.Encoding("a", pat_str=PATTERN, mergeable_ranks=ranks, special_tokens={})
        self._a_bytes = {i: token for token, i in ranks.items()}
        self._b = sentencepiece.SentencePieceProcessor(model_proto=b_model + _NO_PREFIX)
        pieces = [self._b.id_to_piece(i) for i in range(self._b.get_piece_size())]
        if any(_BLANK in piece.lstrip(_BLANK) or re.search("[A-Za-z][,.;:!?]|[,.;:!?][A-Za-z]", piece) for piece in pieces):
            raise ValueError("a piece goes on after a blank or mark, so texts can't be cut there")
        self._b_bytes = [bytes([int(piece[3:-1], 16)]) if self._b.is_byte(i) else piece.replace(_BLANK, " ").encode()
                         for i, piece in enumerate(pieces)]
        of_bytes = {token: i for i, token in reversed(list(enumerate(self._b_bytes))) if not self._b.is_control(i)}
        #: For every id of A the id of B with the same bytes, or -1.
        self.same = np.full(max(self._a_bytes) + 1, -1, np.int64)
        for i, token in self._a_bytes.items():
            self.same[i] = of_bytes.get(token, -1)
        self._same = self.same.tolist()
        self.forget()

    def forget(self) -> None:
        self._known = KnownPieces(self._align, KNOWN_ALIGNMENTS)
        self.groups: list[bytes] = []  # as text: A's ids|B's ids, and ; between groups
        self._totals = array("q")
        self.same_links, self.other_links = Lists(), Lists()

    def _align(self, units: list[bytes]) -> None:
        texts, same_links, other_links = [unit.decode() for unit in units], [], []
        of_b = self._b.encode(texts, num_threads=1)
        for unit, text, b in zip(units, texts, of_b):
            a = self._a.encode_ordinary(text)
            a_bytes, b_bytes = [self._a_bytes[i] for i in a], [self._b_bytes[i] for i in b]
            if b"".join(a_bytes) != unit or b"".join(b_bytes) != unit:
                self._totals.extend((-1, 0, 0, 0))
                self.groups.append(b"")
                same_links.append([])
                other_links.append([])
                continue
            groups, same, other = [], [], []
            i = j = first_a = first_b = 0
            end_a, end_b = len(a_bytes[0]), len(b_bytes[0])
            while True:
                if end_a == end_b:
                    if i == first_a and j == first_b and self._same[a[i]] == b[j]:
                        same.append(a[i])
                    else:
                        other.append(a[i] << 32 | b[j])
                    groups.append(f"{','.join(map(str, a[first_a:i + 1]))}|{','.join(map(str, b[first_b:j + 1]))}")
                    i, j = i + 1, j + 1
                    if i == len(a):
                        break
                    first_a, first_b, end_a, end_b = i, j, end_a + len(a_bytes[i]), end_b + len(b_bytes[j])
                else:
                    other.append(a[i] << 32 | b[j])
                    if end_a < end_b:
                        i += 1
                        end_a += len(a_bytes[i])
                    else:
                        j += 1
                        end_b += len(b_bytes[j])
            self._totals.extend((len(a), len(b), len(groups), len(same) + len(other)))
            self.groups.append(";".join(groups).encode())
            same_links.append(same)
            other_links.append(other)
        self.same_links.extend(same_links)
        self.other_links.extend(other_links)

    def align(self, flat: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The numbers of the aligned pieces of all texts in ``flat``, and where those of each text begin."""
        full = np.insert(flat, offsets[:-1], 0x20)  # the blank before each text
        at = offsets + np.arange(len(offsets))
        before = np.concatenate(([0x20] * 3, full[:-1]))  # full[i - 3], full[i - 2] and full[i - 1] at i
        last, second, third = before[2:], before[1:-1], before[:-2]
        visible = (last > 0x20) & (last != 0x7F)
        # Characters from U+0080 on count as visible unless they may be a kind of blank.
        visible &= (last < 0x80) | ((second != 0xC2) & ~np.isin(third, [0xE1, 0xE2, 0xE3]))
        units, begins = cut_pieces(full, at, np.ones(len(full), bool),
                                   (full == 0x20) & visible | letters_meet_marks(full))
        return self._known.numbers(units), begins

    def full(self) -> bool:
        return self._known.full()

    def totals(self, numbers: np.ndarray) -> np.ndarray:
        """``TOTALS`` of the numbered pieces; the first is -1 where a tokenizer can't give the piece back."""
        return np.frombuffer(self._totals, np.int64).reshape(-1, len(TOTALS))[numbers]


def _packed(values: np.ndarray, kind: str = "<i4") -> bytes:
    return np.ascontiguousarray(values, kind).tobytes()


def _weighted(keys: np.ndarray, weights: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Distinct keys, the sum of their weights, and the place of each key among them."""
    distinct, place = np.unique(keys, return_inverse=True)
    return distinct, np.bincount(place, weights, len(distinct)).astype(np.int64), place


def _aligned_packs(docs: DataFrame, a_json: str, b_model: bytes) -> DataFrame:
    """Align all texts and store one row for each pack of documents (``PACK_COLUMNS``)."""
    kind, path = docs.schema["doc_id"].dataType.simpleString(), f"{checkpoint_dir(docs.sparkSession).rstrip('/')}/staged/{uuid.uuid4().hex}"

    def packs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        aligner = kept_by_worker(f"alignment {zlib.crc32(a_json.encode())} {zlib.crc32(b_model)}", lambda: Aligner(a_json, b_model))
        number = TaskContext.get().partitionId() << 32
        for batch in batches:
            flat, offsets = flat_bytes(batch.column(1))
            for first, last in slices(offsets, PACK_BYTES):
                if aligner.full():
                    aligner.forget()
                units, counts, digests = [np.zeros(0, np.int64)], [np.zeros(0, np.int64)], []
                for a, b in slices(offsets[first:last + 1], 1 << 20):
                    a, b = a + first, b + first
                    found, at = aligner.align(flat[offsets[a]:offsets[b]], offsets[a:b + 1] - offsets[a])
                    size = np.diff(at)
                    # Texts that are empty, or that a tokenizer can't give back, have no tokens.
                    out = (np.diff(offsets[a:b + 1]) == 0) | (sums_between(aligner.totals(found)[:, 0] < 0, at) > 0)
                    found, size = found[~np.repeat(out, size)], np.where(out, 0, size)
                    numbers, ends = found.tolist(), np.cumsum(size).tolist()
                    for lo, hi in zip([0, *ends[:-1]], ends):
                        digests.append(hashlib.sha256(b";".join([aligner.groups[u] for u in numbers[lo:hi]])).hexdigest() if hi > lo else "")
                    units.append(found)
                    counts.append(size)
                own, place = np.unique(np.concatenate(units), return_inverse=True)
                at = np.cumsum(np.concatenate(([0], *counts)))
                times = np.bincount(place, minlength=len(own))
                same, same_sizes = aligner.same_links.take(own)
                other, other_sizes = aligner.other_links.take(own)
                vector = np.bincount(same, np.repeat(times, same_sizes), len(aligner.same)).astype(np.int64)
                pairs, sums, other = _weighted(other, np.repeat(times, other_sizes))
                totals = sums_between(aligner.totals(own)[place], at)
                row = [number, batch.column(0).slice(first, last - first).to_pylist(), _packed(totals, "<i8"), digests, _packed(place),
                       _packed(np.diff(at)), _packed(same), _packed(same_sizes), _packed(other), _packed(other_sizes), _packed(vector, "<i8"),
                       pairs, sums]
                yield pa.RecordBatch.from_arrays([pa.array([value], field.type) for value, field in zip(row, fields)],
                                                 names=[field.name for field in fields])
                number += 1

    id_type = {"bigint": pa.int64(), "int": pa.int32(), "string": pa.string()}[kind]
    types = {"long": pa.int64(), "binary": pa.binary(), "array<string>": pa.list_(pa.string()), "array<long>": pa.list_(pa.int64())}
    fields = [pa.field(c.split()[0], types.get(c.split()[1], pa.list_(id_type))) for c in PACK_COLUMNS.split(", ")]
    schema = PACK_COLUMNS.format(kind=kind)
    docs.mapInArrow(packs, schema).write.option("maxRecordsPerFile", PACKS_PER_FILE).parquet(path)
    return docs.sparkSession.read.schema(schema).parquet(path)


def link_counts(packs: DataFrame, same: np.ndarray) -> DataFrame:
    """``pair, count, best, plain``: how often each pair of ids is linked, and whether no
    other id of A is linked more often to its id of B.  ``pair`` is A's id times 2^32
    plus B's; ``plain`` marks pairs that the table of equal bytes holds."""
    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(len(same), np.int64)
        for batch in batches:
            for vector in batch.column(0):
                total += np.frombuffer(vector.as_buffer(), np.int64)
        used = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(used << 32 | same[used]), pa.array(total[used])], names=["pair", "n"])

    plain = packs.select("vector").mapInArrow(add, "pair long, n long").withColumn("plain", F.lit(True))
    other = packs.select(F.inline(F.arrays_zip(F.col("pairs").alias("pair"), F.col("times").alias("n")))).withColumn("plain", F.lit(False))
    counts = plain.unionByName(other).groupBy("pair").agg(F.sum("n").alias("count"), F.max("plain").alias("plain"))
    most = F.max("count").over(Window.partitionBy(F.col("pair").bitwiseAND(0xFFFFFFFF)))
    return counts.select("pair", "count", (F.col("count") == most).alias("best"), "plain")


def align_tokenizers(docs: DataFrame, a_json: str, b_model: bytes, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``doc_id, n_a, n_b, n_groups, n_links, n_best, count_sum, groups_sha256`` for every row of ``docs``.

    A link is a token of A and one of B that share bytes.  ``count_sum`` adds,
    over the links of a document, how often the whole collection links their
    two ids; ``n_best`` counts the links whose id of A is the commonest partner
    of their id of B.  Null and empty texts, and texts that one of the
    tokenizers can't give back byte by byte, have no tokens: all figures are 0
    and the digest is empty.  Rows with equal or null ids each keep their own
    result; other columns play no part.
    """
    docs = docs.select(F.col(id_col).alias("doc_id"), F.col(text_col).cast("string").alias("text"))
    kind = docs.schema["doc_id"].dataType.simpleString()
    same = Aligner(a_json, b_model).same
    packs = _aligned_packs(docs, a_json, b_model)
    counts = cut_lineage(link_counts(packs, same))
    # At most one row for each id of A: counts and marks of the plain pairs.
    known = np.zeros((len(same), 2), np.int64)
    for r in counts.where("plain").collect():
        known[r.pair >> 32] = r["count"], r.best

    def finish(pack: pa.Table, answers: pa.Table) -> pa.Table:
        def read(name: str, kind: str = "<i4") -> np.ndarray:
            return np.frombuffer(pack[name][0].as_py(), kind).astype(np.int64)

        answers = answers.sort_by("pair")
        found = np.stack([answers["count"].to_numpy(), answers["best"].cast(pa.int64()).to_numpy()], axis=1)
        per_unit = np.zeros((len(read("same_sizes")), 2), np.int64)
        for links, sizes in ((known[read("same")], read("same_sizes")), (found[read("other")], read("other_sizes"))):
            per_unit += sums_between(links, np.concatenate(([0], np.cumsum(sizes))))
        sums = sums_between(per_unit[read("places")], np.concatenate(([0], np.cumsum(read("units")))))
        totals = read("totals", "<i8").reshape(-1, len(TOTALS))
        return pa.table([pack["ids"].combine_chunks().flatten(), *map(pa.array, totals.T.copy()), pa.array(sums[:, 1].copy()),
                         pa.array(sums[:, 0].copy()), pack["digests"].combine_chunks().flatten()],
                        names=["doc_id", *TOTALS, "n_best", "count_sum", "groups_sha256"])

    asked = packs.select(F.col("pack").alias("asked_by"), F.explode("pairs").alias("pair"))
    answers = asked.join(counts.select("pair", "count", "best"), "pair")
    return (packs.drop("vector", "pairs", "times").groupBy("pack").cogroup(answers.groupBy("asked_by"))
            .applyInArrow(finish, f"doc_id {kind}, " + ", ".join(f"{c} long" for c in [*TOTALS, "n_best", "count_sum"]) + ", groups_sha256 string"))


def tokenizer_files(folder: str | None = None) -> tuple[str, bytes]:
    """Both tokenizer files in ``folder`` (default: the folder that TOKENIZER_DIR names)."""
    folder = folder or os.environ["TOKENIZER_DIR"]
    with open(os.path.join(folder, A_FILE), encoding="utf-8") as a, open(os.path.join(folder, B_FILE), "rb") as b:
        return a.read(), b.read()


def document_alignment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Align the two tokenizers over all ``documents``."""
    return align_tokenizers(spark.read.parquet(f"{data_dir}/documents.parquet"), *tokenizer_files())
