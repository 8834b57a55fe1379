"""The jobs over a ``documents`` table, and the whole pipeline, against plain restatements on all columns."""

import collections
import hashlib
import random
import re

import pytest
import tiktoken
import xxhash

import corpus_pipeline
from ingestlens.llm import bpe, licenses, repeats, sharding, simhash

PICK = random.Random(8)
WORDS = ["".join(PICK.choices("abcdefghé", k=5)) for _ in range(400)]
# Made-up texts: prose, a passage that many share, licenses named, copies with one word changed, and odd ones.
PASSAGE = " ".join(PICK.choices(WORDS, k=90))
TEXTS = [" ".join(PICK.choices(WORDS, k=60)) for _ in range(30)]
TEXTS += [f"{t} {PASSAGE} {t[::-1]}" for t in TEXTS[:6]]
TEXTS += [t + " more" for t in TEXTS[6:12]] + TEXTS[12:15]
TEXTS += ["Under the MIT License. CC-BY-NC; under the mit license", "apache license, version 2", None, "", " \n", "one two", "x" * 900]


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    path = str(tmp_path_factory.mktemp("documents"))
    rows = [(i, t, "en", "ab"[i % 2], len(t or "")) for i, t in enumerate(TEXTS)]
    spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long").write.parquet(f"{path}/documents.parquet")
    return path


def _rows(df):
    return sorted(map(tuple, df.collect()))


def test_repeats_of_every_document(spark, folder):
    texts = [(t or "").encode() for t in TEXTS]
    seen = collections.Counter(t[i:i + 400] for t in texts for i in range(len(t) - 399))
    wanted = []
    for doc, text in enumerate(texts):
        gone = [False] * len(text)
        for i in range(len(text) - 399):
            if seen[text[i:i + 400]] > 1:
                gone[i:i + 400] = [True] * 400
        runs = sum(g and not before for g, before in zip(gone, [False, *gone]))
        kept = bytes(b for b, g in zip(text, gone) if not g)
        wanted.append((doc, len(text), sum(gone), runs, hashlib.sha256(kept).hexdigest()))
    assert sum(w[3] for w in wanted) >= 6
    assert _rows(repeats.document_repeats(spark, folder)) == wanted


def test_group_of_every_document(spark, folder):
    prints = []
    for text in TEXTS:
        words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
        hashes = [xxhash.xxh64_intdigest(" ".join(words[i:i + 3]).encode(), 42) for i in range(max(1, len(words) - 2))] if words else []
        prints.append(sum(1 << b for b in range(64) if sum(h >> b & 1 for h in hashes) * 2 > len(hashes)))
    group = list(range(len(prints)))
    for _ in prints:
        group = [min(group[j] for j, b in enumerate(prints) if (a ^ b).bit_count() <= 2) for a in prints]
    assert _rows(simhash.document_components(spark, folder)) == [(i, f"{p:016x}", g) for i, (p, g) in enumerate(zip(prints, group))]


def test_licenses_of_every_document(spark, folder):
    phrases = {"under the mit license": "mit", "apache license version 2": "apache-2", "cc by nc": "cc-by-nc"}
    wanted = []
    for doc, text in enumerate(TEXTS):
        words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
        found = [(i, label) for phrase, label in phrases.items() for i in range(len(words))
                 if words[i:i + len(phrase.split())] == phrase.split()]
        places, labels = [i for i, _ in found], ",".join(sorted({label for _, label in found}))
        wanted.append((doc, len(words), len(found), min(places, default=None), max(places, default=None), labels, labels, float(bool(found)), ""))
    got = licenses.document_licenses(spark, folder).collect()
    # A text that only resembles a template may score below 1.
    assert sorted(tuple(r)[:7] + (float(r.score == 1), r.changed_terms) for r in got) == wanted
    assert all(0 <= r.score <= 1 for r in got)


def test_shard_of_every_document(spark, folder):
    found = sharding.document_shards(spark, folder).collect()
    sizes = collections.Counter()
    for r in found:
        sizes[r.shard] += r.n_bytes
    assert sorted(r.doc_id for r in found) == list(range(len(TEXTS)))
    assert all(r.shard_bytes == sizes[r.shard] and r.depth == len(r.shard) for r in found)
    by_doc = {r.doc_id: r.n_bytes for r in found}
    assert by_doc[len(TEXTS) - 1] - by_doc[len(TEXTS) - 4] == 900  # "x" * 900 against an empty text


def test_pipeline_gives_token_ids_of_what_is_kept(spark, folder):
    pattern = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
    library = tiktoken.Encoding("own", pat_str=pattern, mergeable_ranks=bpe.read_ranks(bpe.rank_text()), special_tokens={})
    found = corpus_pipeline.run(spark, folder).collect()
    passage, texts = PASSAGE.encode()[:400], collections.defaultdict(set)
    for r in found:
        ids = [int.from_bytes(r.ids[i:i + 4], "little") for i in range(0, len(r.ids), 4)]
        text = library.decode_bytes(ids)
        assert r.n_tokens == len(ids) and r.decoded_sha256 == hashlib.sha256(text).hexdigest()
        assert passage not in text and ids == library.encode_ordinary(text.decode())
        texts[r.doc_id].add(text.decode())
    assert all(len(t) == 1 for t in texts.values())
    # Exact copies are gone; plain documents that are there have their whole text.
    assert not set(texts) & {42, 43, 44} and len(texts) >= 20
    assert all(texts[i] == {TEXTS[i]} for i in texts if 6 <= i < 30)


def test_pipeline_removes_repeated_passages_of_over_50_words(spark):
    pick = random.Random(11)
    words = lambda n: " ".join("".join(pick.choice("abcdefgh") for _ in range(pick.randrange(3, 8))) for _ in range(n))  # made up
    passage, own = words(55), [words(80) for _ in range(6)]
    assert 250 < len(passage) < 400
    # Other letters beside the passage in every text, so that no match goes beyond it.
    texts = [f"{a}{edge} {passage} {edge}{b}" for a, b, edge in zip(own[:3], own[3:], "xyz")] + [words(200)]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    found = {r.doc_id: r.text for r in corpus_pipeline.repeated_passages(spark, docs, "").collect()}
    assert found == {**{i: own[i] + 2 * "xyz"[i] + own[i + 3] for i in range(3)}, 3: texts[3]}
