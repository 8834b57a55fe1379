"""Alignment of two tokenizers against a plain restatement, on small texts made up for the tests."""

import collections
import hashlib
import random

import sentencepiece
from tokenizers import Tokenizer

from ingestlens.llm import alignment

ODD_TEXTS = [None, "", " ", "  ", "a ", "a  b", "\n b", "\t\n  x  \n", "the <|endoftext|> <s> </s> <0x41> <unk>", "a▁b", "▁", "é é",
             "aaaaaaa " * 30, "a  b　 c\x85 d  e", "手机 \U0001f642\U0001f642'm it's5", "x\x00y \x1c z\x7f q", "a" * 900, "12 345", "the cat", "the cat"]


def _wanted(rows):
    a_json, b_model = alignment.tokenizer_files()
    a_of = Tokenizer.from_str(a_json)
    a_of.encode_special_tokens = True
    b_of = sentencepiece.SentencePieceProcessor(model_proto=b_model)
    a_bytes = {i: token for token, i in alignment.byte_level_vocabulary(a_json).items()}
    aligned, counts = [], collections.Counter()
    for i, text in rows:
        full = (" " + (text or "")).encode()
        a = a_of.encode(" " + text, add_special_tokens=False).ids if text else []
        b = b_of.encode(text) if text else []
        b_tokens = [bytes([int(b_of.id_to_piece(x)[3:-1], 16)]) if b_of.is_byte(x) else b_of.id_to_piece(x).replace("▁", " ").encode() for x in b]
        a_tokens = [a_bytes[x] for x in a]
        if b"".join(a_tokens) != full or b"".join(b_tokens) != full:
            a, b, a_tokens, b_tokens = [], [], [], []
        ranges = []
        for tokens in (a_tokens, b_tokens):
            ends = [sum(map(len, tokens[:n + 1])) for n in range(len(tokens))] if len(tokens) < 2000 else []
            ranges.append(list(zip([0, *ends[:-1]], ends)))
        links = [(x, y) for x, (s, e) in zip(a, ranges[0]) for y, (t, u) in zip(b, ranges[1]) if s < u and t < e]
        both = sorted({e for _, e in ranges[0]} & {e for _, e in ranges[1]})
        groups = [tuple([x for x, (_, e) in zip(ids, r) if lo < e <= hi] for ids, r in zip((a, b), ranges)) for lo, hi in zip([0, *both[:-1]], both)]
        aligned.append((i, a, b, groups, links))
        counts.update(links)
    best = collections.defaultdict(int)
    for (_, y), n in counts.items():
        best[y] = max(best[y], n)
    for i, a, b, groups, links in aligned:
        text = ";".join(",".join(map(str, x)) + "|" + ",".join(map(str, y)) for x, y in groups)
        yield (i, len(a), len(b), len(groups), len(links), sum(counts[link] == best[link[1]] for link in links),
               sum(counts[link] for link in links), hashlib.sha256(text.encode()).hexdigest() if text else "")


def test_alignment_equals_a_plain_restatement(spark, monkeypatch):
    pick = random.Random(10)
    parts = ["a", "the", "The", " ", "  ", "\n", "'s", "é", "́", "7", "42", "!", "<s>", "中文", "tion", "un", " ", "　", " ", "_", "qx", "\t"]
    texts = ODD_TEXTS + ["".join(pick.choices(parts, k=pick.randrange(60))) for _ in range(250)]
    rows = [(i % 240 or None, t) for i, t in enumerate(texts)]
    docs = spark.createDataFrame([(i, t, 1, "x") for i, t in rows], "doc_id long, text string, pack int, ids string").repartition(3).cache()
    wanted = collections.Counter(_wanted(rows))
    tokenizers = alignment.tokenizer_files()
    assert collections.Counter(map(tuple, alignment.align_tokenizers(docs, *tokenizers).collect())) == wanted
    monkeypatch.setattr(alignment, "PACK_BYTES", 500)
    assert collections.Counter(map(tuple, alignment.align_tokenizers(docs, *tokenizers).collect())) == wanted
    assert alignment.align_tokenizers(docs.limit(0), *tokenizers).count() == 0
