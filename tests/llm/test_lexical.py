"""Ranked lexical search against a plain restatement, on small texts made up for the tests."""

import collections
import math
import random
import re

from ingestlens.llm import lexical

WORDS = ["the", "of", "and", "in", "Cat", "dog", "café", "手机", "x1", "rare", "word", "again", "I", "it's"]


def _terms(text):
    return re.findall(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))


def _ranked(docs, items, k):
    held = [(i, collections.Counter(_terms(t))) for i, t in docs]
    n_docs, n_all = sum(1 for _, c in held if c), sum(sum(c.values()) for _, c in held)
    df = collections.Counter(term for _, c in held for term in c)
    for item, text in items:
        scored = []
        for i, c in held:
            m = 75 + 25 * sum(c.values()) * n_docs // max(n_all, 1)
            score = sum(math.floor(1000 * math.log((2 * n_docs + 2) / (2 * df[t] + 1))) * (10**9 * c[t] // (1000 * c[t] + 12 * m))
                        for t in _terms(text) if t in c)
            if score > 0:
                scored.append((-score, i is None, i or 0, i))
        for rank, (score, _, _, i) in enumerate(sorted(scored)[:k], 1):
            yield item, rank, i, -score


def _text(pick, most):
    return pick.choice(" ,\n").join(pick.choices(WORDS, range(len(WORDS), 0, -1), k=pick.randrange(most)))


def test_ranks_equal_a_plain_restatement(spark, monkeypatch):
    pick = random.Random(8)
    docs = [(i, _text(pick, 60)) for i in range(400)] + [(500, None), (501, ""), (502, "- -"), (None, "the rare dog"), (None, "rare"),
                                                         (7, "rare rare"), (503, "x1 " * 5000)]
    items = [(i % 28, _text(pick, 25)) for i in range(30)] + [(None, "rare dog"), (40, None), (41, ""), (42, "unseen terms only")]
    wanted = collections.Counter(_ranked(docs, items, 20))
    tables = (spark.createDataFrame([(i, t, 3, 1) for i, t in docs], "doc_id long, text string, n int, query int").repartition(3),
              spark.createDataFrame([(i, t, 2) for i, t in items], "item_id long, text string, rank int"))
    assert collections.Counter(map(tuple, lexical.rank_documents(*tables).collect())) == wanted
    # The same in small batches and blocks.
    monkeypatch.setattr(lexical, "BATCH_QUERIES", 7)
    monkeypatch.setattr(lexical, "BLOCK_BYTES", 2000)
    assert collections.Counter(map(tuple, lexical.rank_documents(*tables).collect())) == wanted
    assert lexical.rank_documents(tables[0].limit(0), tables[1]).count() == 0
    assert lexical.rank_documents(tables[0], tables[1].limit(0)).count() == 0


def test_shared_sums_add_up_and_save_additions():
    pick = random.Random(9)
    queries = [pick.choices(range(40), range(40, 0, -1), k=pick.randrange(30)) for _ in range(50)]
    graph = lexical.shared_sums(queries)
    held = [collections.Counter([term]) for term in graph.leaves]
    for left, right in graph.pairs:
        held.append(held[left] + held[right])
    assert [sum((held[p] for p in parts), collections.Counter()) for parts in graph.parts] == list(map(collections.Counter, queries))
    additions = len(graph.pairs) + sum(max(0, len(p) - 1) for p in graph.parts)
    assert additions < 0.7 * sum(max(0, len(q) - 1) for q in queries)
    # A group only adds what earlier groups made.
    made = set(range(len(graph.leaves)))
    for node, left, right in graph.levels():
        assert made >= {*left.tolist(), *right.tolist()}
        made |= set(node.tolist())
    assert len(made) == len(held)
