"""Token files against the tokenizers library, on small texts made up for the tests."""

import random
import zlib

import numpy as np
from tokenizers import Tokenizer

from ingestlens.llm import tokenfiles

ODD_TEXTS = [None, "", " ", "A, b", "a,b.C!'s", "!'s it's IT'S", "H̱ ẖ T̈x", "<|endoftext|> <|ENDOFTEXT|>,a", "İstanbul ΣΣ",
             "a b　c\x85d\x1ce", "12,345.6 7²", "≠ ,̸a", "x" * 3000, "手机壳 café café", "'.s s'.S", "\U0001f642,\U0001f642"]


def _random_text(pick):
    return "".join(pick.choice(["a", "B", "the", " ", ",", ".", "'", "s", "T", "\n", "é", "́", "̱", "7", "!", "<", "|", " ", "中"])
                   for _ in range(pick.randrange(40)))


def _wanted(rows):
    library = Tokenizer.from_str(tokenfiles.tokenizer_text())
    start = 0
    for i, text in rows:
        ids = library.encode(text or "", add_special_tokens=False).ids + [tokenfiles.END_ID]
        yield i, start, len(ids), ids
        start += len(ids)


def test_ids_equal_the_library_and_stand_in_order(spark, tmp_path):
    pick = random.Random(6)
    texts = ODD_TEXTS + [_random_text(pick) for _ in range(600)]
    rows = [(i * 7 % 10_007, t) for i, t in enumerate(texts)]
    docs = spark.createDataFrame([(i, t, 5, [1]) for i, t in rows], "doc_id long, text string, file int, ids array<int>")
    tokenfiles.write_token_files(docs.repartition(5), f"{tmp_path}/tokens", tokenfiles.tokenizer_text())
    read = tokenfiles.read_token_files(spark, f"{tmp_path}/tokens")
    found = sorted((r.doc_id, r.start, r.n_tokens, r.ids) for r in read.collect())
    assert found == list(_wanted(sorted(rows)))
    sums = {r.doc_id: r.ids_crc32 for r in tokenfiles.id_checksums(read).collect()}
    assert sums == {i: zlib.crc32(np.array(ids, "<u4").tobytes()) for i, _, _, ids in found}


def test_repeated_null_and_missing_ids(spark, tmp_path):
    rows = [(None, "no id"), (None, "no id"), (3, "three"), (3, "again"), (3, None), (1, "first, by id")]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    for name, part in (("some", docs), ("none", docs.limit(0))):
        tokenfiles.write_token_files(part, f"{tmp_path}/{name}", tokenfiles.tokenizer_text())
        found = sorted(tokenfiles.read_token_files(spark, f"{tmp_path}/{name}").collect(), key=lambda r: r.start)
        assert [r.doc_id for r in found] == ([None, None, 1, 3, 3, 3] if name == "some" else [])
        assert [r.start for r in found] == np.cumsum([0, *(r.n_tokens for r in found)])[:-1].tolist()


def test_a_look_up_skips_row_groups(spark, tmp_path):
    docs = spark.range(0, 40_000, 2).selectExpr("id as doc_id", "'some words' as text").coalesce(1)
    tokenfiles.write_token_files(docs, f"{tmp_path}/tokens", tokenfiles.tokenizer_text())

    def rows_read(doc_id):
        look_up = spark.read.orc(f"{tmp_path}/tokens").where(f"doc_id = {doc_id}")
        plan = look_up._jdf.queryExecution().executedPlan()
        found = plan.executeCollect()
        leaves = plan.collectLeaves()
        return len(found), sum(leaves.apply(i).metrics().apply("numOutputRows").value() for i in range(leaves.size()))

    assert rows_read(20_002)[0] == 1 and 0 < rows_read(20_002)[1] <= 2000
    assert rows_read(20_001) == (0, 0)  # within the range of a row group, but not in its Bloom filter
