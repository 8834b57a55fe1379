"""Text operators against plain restatements, on small tables made up for the tests."""

import collections
import hashlib
import os
import random
import re
import tracemalloc
from importlib import resources

import numpy as np
import pytest
import tiktoken
import xxhash
from pyspark.sql import functions as F

from ingestlens.llm import bpe, components, langid, licenses, mixing, quality, repeats, sharding, simhash
from ingestlens.session import checkpoint_dir

# Made-up texts: empty, null, odd characters, long, and repeated.
ODD_TEXTS = ["", None, " ", "  a", "\n\n b", "don't I've we'll 'sabc ''s ' s", "x 's y'rea\n'd", "\u624b\u673a 12\u00b3 \u2167 a\u00a0b\u3000 c",
             "a" * 5000, " " * 300, "<|endoftext|>", "\x1c\x1d a\x85b", "'", "it's5 it'd've", "\U0001f642\U0001f642'm x", "Same text", "Same text"]


@pytest.fixture(scope="module")
def odd_docs(spark):
    rows = [(i, t, "no", 1) for i, t in enumerate(ODD_TEXTS)] + [(None, "no id", "no", 1), (3, "again", "no", 1)]
    return spark.createDataFrame(rows, "doc_id long, text string, ids string, bits int")


def test_encoding_equals_the_library_and_decodes_back(odd_docs):
    pattern = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
    library = tiktoken.Encoding("own", pat_str=pattern, mergeable_ranks=bpe.read_ranks(bpe.rank_text()), special_tokens={})
    found = collections.Counter((r.doc_id, bytes(r.ids), bytes(r.decoded)) for r in bpe.encode_documents(odd_docs, bpe.rank_text()).collect())
    wanted = collections.Counter(
        (r.doc_id, b"".join(i.to_bytes(4, "little") for i in library.encode_ordinary(r.text or "")), (r.text or "").encode())
        for r in odd_docs.collect())
    assert found == wanted


def test_table_of_character_classes_needs_little_memory():
    tracemalloc.start()
    classes = bpe.char_classes()
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert [classes[ord(c)] for c in "a\u00e91 ."] == [1, 1, 2, 3, 4]
    assert peak < 32 << 20  # every task makes its own


def _fingerprint(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    hashes = [xxhash.xxh64_intdigest(" ".join(words[i:i + 3]).encode(), 42) for i in range(max(1, len(words) - 2))] if words else []
    return sum(1 << b for b in range(64) if sum(h >> b & 1 for h in hashes) * 2 > len(hashes))


def test_fingerprints_and_groups(spark, odd_docs):
    found = simhash.near_duplicates(odd_docs).collect()
    assert collections.Counter((r.doc_id, r.bits % 2**64) for r in found) == \
        collections.Counter((r.doc_id, _fingerprint(r.text)) for r in odd_docs.collect())
    assert {r.component_id for r in found if r.doc_id in (15, 16)} == {15}
    assert {r.component_id for r in found if r.doc_id in (0, 1, 2, 9)} == {0}


def test_one_row_of_each_group_stays_under_repeated_ids(spark):
    words = " ".join(f"word{i}" for i in range(50))
    rows = [(3, words), (5, words), (5, "something else"), (5, "something else"), (None, "something else"), (None, "third text")]
    docs = spark.createDataFrame([(i, t, "x") for i, t in rows], "doc_id long, text string, key string")
    found = simhash.distinct_documents(docs)
    assert found.columns == docs.columns
    assert collections.Counter((r.doc_id, r.text) for r in found.collect()) == \
        collections.Counter([(3, words), (5, "something else"), (None, "third text")])


def test_trie_join_finds_every_close_pair_once(spark):
    pick = random.Random(1)
    values = {pick.getrandbits(64) for _ in range(150)}
    values |= {v ^ (1 << pick.randrange(64)) ^ (1 << pick.randrange(64)) for v in list(values) for _ in range(3)}
    bits = spark.createDataFrame([(v - 2**64 if v >> 63 else v,) for v in values], "bits long")
    found = [tuple(sorted((r.a % 2**64, r.b % 2**64))) for r in simhash.near_fingerprints(bits, 2, node_size=50).collect()]
    wanted = {(a, b) for a in values for b in values if a < b and (a ^ b).bit_count() <= 2}
    assert len(found) == len(set(found)) and set(found) == wanted


def test_a_crowded_prefix_is_split_and_loses_no_pair(spark, monkeypatch):
    pick = random.Random(5)
    # Made-up fingerprints: most begin with the same 20 bits.
    values = {0xABCDE << 44 | pick.getrandbits(44) for _ in range(400)} | {pick.getrandbits(64) for _ in range(100)}
    values |= {v ^ (1 << pick.randrange(64)) ^ (1 << pick.randrange(64)) for v in list(values) for _ in range(2)}
    values |= {0xABCDE << 44 | i for i in range(64)}
    held, at = [], simhash._pairs_at

    def recorded(depth, most_bits):
        held.append(depth)
        pairs = at(depth, most_bits)

        def bounded(key, group):
            assert len(group) <= 80
            return pairs(key, group)
        return bounded

    monkeypatch.setattr(simhash, "_pairs_at", recorded)
    bits = spark.createDataFrame([(v - 2**64 if v >> 63 else v,) for v in values], "bits long")
    found = [tuple(sorted((r.a % 2**64, r.b % 2**64))) for r in simhash.near_fingerprints(bits, 2, node_size=20).collect()]
    wanted = {(a, b) for a in values for b in values if a < b and (a ^ b).bit_count() <= 2}
    assert len(held) > 3 and len(found) == len(set(found)) and set(found) == wanted


def test_long_chain_is_one_component(spark):
    links = [(i, i + 1) for i in range(60)] + [(100, 101), (101, 102), (7, 7)]
    random.Random(2).shuffle(links)
    found = {r.node: r.component for r in components.connected_components(spark.createDataFrame(links, "a long, b long")).collect()}
    assert found == {i: 0 for i in range(61)} | {100: 100, 101: 100, 102: 100}


def _without_repeats(texts, length):
    seen = collections.Counter(t[i:i + length] for t in texts for i in range(len(t) - length + 1))
    for text in texts:
        gone = set()
        for i in range(len(text) - length + 1):
            if seen[text[i:i + length]] > 1:
                gone |= set(range(i, i + length))
        yield bytes(b for i, b in enumerate(text) if i not in gone)


def test_repeated_passages_are_removed_exactly(spark):
    pick = random.Random(3)
    passage = "".join(pick.choice("abc\u00e9 ") for _ in range(900))
    noise = lambda: "".join(pick.choice("xyz") for _ in range(pick.randrange(300)))
    texts = []
    for _ in range(40):
        begin = pick.randrange(450)
        texts.append(noise() + passage[begin:begin + pick.randrange(380, 450)] + noise())
    texts += ["a" * 1500, "ab" * 700, None, "", "q" * 399, "zyx" * 200 + "a" * 400, "r" * 401, texts[0]]
    docs = spark.createDataFrame([(i % 45 or None, t, "x") for i, t in enumerate(texts)], "doc_id long, text string, id string")
    found = collections.Counter((r.doc_id, bytes(r.kept)) for r in repeats.remove_repeats(docs).collect())
    kept = _without_repeats([(t or "").encode() for t in texts], 400)
    assert found == collections.Counter((i % 45 or None, k) for i, k in enumerate(kept))
    assert repeats.documents_without_repeats(docs.withColumn("n_chars", F.lit(0))).columns == ["doc_id", "text", "id", "n_chars"]


def test_large_rows_between_steps_do_not_stay_on_disk(spark):
    texts = ["".join(random.Random(i).choices("abcdefgh", k=3000)) for i in range(50)]  # made up, nothing repeats
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    root = checkpoint_dir(spark).removeprefix("file:") + "/staged"
    folders = lambda: set(os.listdir(root)) if os.path.isdir(root) else set()
    before = folders()
    spans = repeats.repeated_spans(docs)
    left = [f"{root}/{folder}" for folder in folders() - before]
    assert left and all(spark.read.parquet(folder).count() == 0 for folder in left)
    assert spans.count() == 0


def test_texts_without_repeats_come_from_one_python_step(spark):
    passage = "".join(random.Random(5).choices("abcdefgh", k=130))
    # Made-up texts: the last byte of the characters before the passage is the same, so it cuts them in two.
    docs = spark.createDataFrame([(1, "one \u00e9" + passage), (2, "two \u0129" + passage), (3, passage), (4, None)], "doc_id long, text string")
    found = repeats.documents_without_repeats(docs, 100, 16)
    assert found._jdf.queryExecution().sparkPlan().toString().count("MapInArrow") == 1
    assert {r.doc_id: r.text for r in found.collect()} == {1: "one ", 2: "two "}


def test_license_templates(spark):
    texts = ["Released UNDER the MIT-License, under the mit license.", "cc by nc nc", "apache license\nversion 2", "apache license version 3",
             "GNU General Public License, version 3", "gnu general public license 3", "gnu general strict license 3", None, "", "under the mit"]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    automata = [licenses.compile_template(*t, base=True) for t in licenses.MENTIONS] + [licenses.compile_template(*t) for t in licenses.NOTICES]
    found = {r.doc_id: r for r in licenses.scan_licenses(docs, automata).collect()}
    places = {i: [(m.label, m.word) for m in r.matches] for i, r in found.items()}
    assert places == {0: [("mit", 1), ("mit", 5)], 1: [("cc-by-nc", 0)], 2: [("apache-2", 0)], 3: [], 4: [("gpl-3", 0)],
                      5: [("gpl-3", 0)], 6: [], 7: [], 8: [], 9: []}
    assert [found[i].n_words for i in (0, 7, 8)] == [9, 0, 0] and found[4].nearest == 1.0 and found[6].nearest < 1.0


def test_only_whole_licenses_with_unchanged_terms_match(spark):
    full = {label: re.sub("<<any 1>>|<</?optional>>", "", t) for label, t in licenses.NOTICES if label in ("mit", "bsd", "isc")}
    full = {label: re.sub(r"<<any \d+>>", "the authors", t) for label, t in full.items()}
    # Made-up changes of the terms.
    changed = {"mit": ("without restriction", "without restriction for research"), "bsd": ("binary form must", "binary form may"),
               "isc": ("with or without fee", "without fee")}
    texts = [*full.values(), *(full[k].replace(*v) for k, v in changed.items()), "GNU General Public License, version 2",
             "the GNU Lesser General Public License", "Mozilla Public License, v. 2.0"]
    assert not set(texts[:3]) & set(texts[3:6])
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    found = licenses.scan_licenses(docs, [licenses.compile_template(*t) for t in licenses.NOTICES]).collect()
    assert [[m.label for m in r.matches] for r in sorted(found, key=lambda r: r.doc_id)] == \
        [[k] for k in full] + [[], [], []] + [["gpl-2"], ["lgpl"], ["mpl-2"]]
    assert all(r.nearest < 1 for r in found if 3 <= r.doc_id < 6)


def test_long_licenses_match_as_a_whole_and_not_with_changed_terms(spark):
    folder = resources.files(licenses.__package__) / "templates"
    full = [(label, re.sub(r"<<any 1>>", "lesser", (folder / file).read_text())) for label, file in licenses.TEXTS]
    full = [(label, re.sub(r"<<any \d+>>", "<https://fsf.org/>", text)) for label, text in full]
    # Made-up changes of the terms, late in the text; notices that name the license follow.
    notices = "\nLicensed under the GNU General Public License, version 3, or the Mozilla Public License, version 2."
    changed = [re.sub(r"(?s)\b(not|no)\b(?!.*\b(not|no)\b)", "hardly", text) for _, text in full]
    texts = [t for _, t in full] + changed + [full[2][1] + notices, changed[2] + notices, changed[2] + full[2][1]]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    found = [({m.label for m in r.matches if not m.base}, r.changed) for r in
             sorted(licenses.scan_licenses(docs, licenses.known_licenses()).collect(), key=lambda r: r.doc_id)]
    assert found[:6] == [({label}, []) for label, _ in full]
    assert all(label not in labels and other == [label] for (labels, other), (label, _) in zip(found[6:12], full))
    assert found[12:] == [({"gpl-3", "mpl-2"}, []), ({"mpl-2"}, ["gpl-3"]), ({"gpl-3"}, [])]


def test_replaceable_region_takes_a_bounded_number_of_words():
    automaton = licenses.compile_template("x", "granted to <<any 2>> by us")
    assert [automaton.match(iter(t.encode().split()))[0] for t in
            ("granted to by us", "granted to you all by us", "granted to each of you by us")] == [4, 6, 0]


def test_languages_are_learned_and_held_out(spark, data_root):
    docs = spark.read.parquet(os.path.join(data_root, "sf0.01", "documents.parquet"))
    found = langid.document_languages(spark, os.path.join(data_root, "sf0.01"))
    tested = found.where("held_out").join(docs, "doc_id").where("lang is not null and n_chars > 50")
    assert tested.where("lang = lang_pred").count() >= 0.97 * tested.count() > 0
    assert found.where("rejected").count() <= 0.02 * docs.count() and found.count() == docs.count()


def test_unlearned_languages_and_letter_junk_are_rejected(spark, data_root):
    docs = spark.read.parquet(os.path.join(data_root, "sf0.01", "documents.parquet")).where("n_chars > 200")
    model = langid.fit_languages(docs.where("lang != 'de'"), F.lit(True))
    found = langid.identify_languages(docs, model).join(docs.select("doc_id", "lang"), "doc_id")
    shares = {r.lang: r.share for r in found.groupBy("lang").agg(F.avg(F.col("rejected").cast("int")).alias("share")).collect()}
    assert shares.pop("de") > 0.95 and max(shares.values()) < 0.03
    pick = random.Random(4)
    # Letters made up at random, no language.
    junk = [(i, " ".join("".join(pick.choices("abcdefghijklmnopqrstuvwxyz", k=6)) for _ in range(40))) for i in range(20)]
    assert langid.identify_languages(spark.createDataFrame(junk, "doc_id long, text string"), model).where("not rejected").count() == 0


def test_a_rejected_row_does_not_take_others_of_its_id_along(spark):
    texts = ["the cat and the dog are here", "der Hund und die Katze sind da"] * 40
    rows = [(i, t, "en" if i % 2 == 0 else "de") for i, t in enumerate(texts)] + [(1, "123", None), (None, "...", None), (None, texts[0], None)]
    kept = langid.documents_in_known_languages(spark.createDataFrame(rows, "doc_id long, text string, lang string"))
    assert collections.Counter(map(tuple, kept.collect())) == collections.Counter(r for r in rows if r[1] not in ("123", "..."))


def test_language_of_texts_without_letters_or_labels(spark, odd_docs):
    model = langid.fit_languages(odd_docs.withColumn("lang", F.lit(None).cast("string")), F.lit(True))
    found = langid.identify_languages(odd_docs, model).collect()
    assert len(found) == odd_docs.count() and {r.lang_pred for r in found} == {"und"}
    assert {r.doc_id for r in found if r.rejected} == {0, 1, 2, 9, 12}


def test_quality_agrees_with_held_labels(spark, data_root):
    folder = os.path.join(data_root, "sf0.1")
    judged = quality.document_quality(spark, folder).join(spark.read.parquet(f"{folder}/labels.parquet"), "doc_id")
    right = judged.where(F.col("keep") == (F.col("quality") == 1)).count()
    assert right >= 0.93 * judged.count()
    assert judged.where("quality = 1 and not keep").count() <= 0.01 * judged.count()


def test_training_samples_stay_bounded_under_a_shared_id(spark, monkeypatch):
    # Made-up texts, all under one id or none, and one of them with many copies.
    texts = [f"some words of text number {i if i % 3 else 0}" for i in range(600)]
    learned, scored = [], []
    descend, fit = langid._descend, quality.fit_scorer
    monkeypatch.setattr(langid, "_descend", lambda grams, *more: learned.append(len(grams)) or descend(grams, *more))
    monkeypatch.setattr(quality, "fit_scorer", lambda found, *more: scored.append(len(found)) or fit(found, *more))
    for shared in (None, 1, 2):
        docs = spark.createDataFrame([(shared, t, "en") for t in texts], "doc_id long, text string, lang string")
        langid.fit_languages(docs, F.lit(True), texts_per_language=40, epochs=1)
        quality.score_quality(docs, training_texts=40)
    assert 0 < min(learned) and max(learned) <= 40 and 0 < min(scored) and max(scored) <= 40


def test_repeated_lines_count_against_a_text():
    line, other = b"Some words stand here.\n", b"Other words stand there.\n"
    texts = [line * 8, b"".join(other.replace(b"O", b"%d O" % i) for i in range(8))]
    votes = quality.text_votes(np.frombuffer(b"".join(texts), np.uint8), np.cumsum([0, *map(len, texts)]))
    assert votes[:, quality.LABELLERS.index("line_variety")].tolist() == [quality.BAD, quality.GOOD]


def test_quality_of_odd_texts(spark, odd_docs):
    found = quality.score_quality(odd_docs).collect()
    assert len(found) == odd_docs.count() and all(0 <= r.score <= 1 for r in found)
    assert {r.score for r in found if r.doc_id in (0, 1, 2)} == {0.0}
    assert quality.score_quality(odd_docs.limit(0)).count() == 0


def test_mix_reaches_its_targets(spark):
    rows = [(i, "w " * (i % 40), ["a", "b", "c", None][min(3, i % 7)]) for i in range(4000)]
    sized = mixing.sized_documents(spark.createDataFrame(rows, "doc_id long, text string, source string")).cache()
    taken, sources = mixing.mix(sized, block_words=500, shard_words=10_000)
    rows, again = taken.collect(), taken.collect()
    assert sorted(rows) == sorted(again)
    assert len({(r.doc_id, r.copy) for r in rows}) == len(rows) and max(r["copy"] for r in rows) == 2
    words = collections.Counter()
    for r in rows:
        words[r.source] += r["size"]
    targets = {r.source: r.target for r in sources.collect()}
    assert all(abs(words[s] - t) <= 20 for s, t in targets.items())
    # Every shard holds the sources in about the mixture's proportions.
    shards = collections.Counter((r.shard, r.source) for r in rows)
    assert len({s for s, _ in shards}) > 5 and all(shards[s, None] for s, _ in shards)
    assert mixing.mix(sized.limit(0))[0].count() == 0


def test_mix_of_repeated_and_null_ids(spark, tmp_path):
    rows = [(i % 300 or None, "w " * (i % 23), "abc"[i % 7 % 3]) for i in range(900)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string")
    docs.write.parquet(f"{tmp_path}/documents.parquet")
    found = mixing.words_taken(spark, str(tmp_path)).collect()
    assert len(found) == len(rows) and all(r.taken <= 2 * r["size"] for r in found)
    assert any(r.taken for r in found if r.doc_id is None)
    mixed = mixing.mixed_documents(docs).withColumn("n", F.regexp_count("text", F.lit("w"))).agg(F.sum("n")).first()[0]
    assert mixed == sum(r.taken for r in found)


def test_mix_fills_a_source_behind_documents_that_do_not_fit(spark):
    # Made-up sizes: a few documents hold much of each source, and a third of the rows have no id.
    rows = [(i if i % 3 else None, f"t{i} " + "w " * (3000 if i % 250 < 2 else i % 20), "ab"[i % 2]) for i in range(2000)]
    sized = mixing.sized_documents(spark.createDataFrame(rows, "doc_id long, text string, source string")).cache()
    for seed in range(3):
        taken, sources = mixing.mix(sized, share=0.7, seed=seed)
        words = {r.source: r.words for r in taken.groupBy("source").agg(F.sum("size").alias("words")).collect()}
        assert all(abs(words[r.source] - r.target) <= 10 for r in sources.collect())


def test_mixed_documents_stand_in_the_order_of_their_shards(spark, monkeypatch):
    docs = spark.createDataFrame([(i, f"t{i} " + "w " * 20, "ab"[i // 500]) for i in range(1000)], "doc_id long, text string, source string")
    mix, kept = mixing.mix, []
    monkeypatch.setattr(mixing, "mix", lambda sized: kept.append(mix(sized, block_words=500, shard_words=5000)) or kept[0])
    found = [r.doc_id for r in mixing.mixed_documents(docs).collect()]
    shards = collections.defaultdict(list)
    for r in sorted(kept[0][0].collect(), key=lambda r: r.position):
        shards[r.shard].append(r.doc_id)
    assert len(shards) > 3 and len(found) == sum(map(len, shards.values()))
    begins = {tuple(ids[:5]): ids for ids in shards.values()}
    while found:
        ids = begins.pop(tuple(found[:5]))
        assert found[:len(ids)] == ids
        found = found[len(ids):]


def test_targets_stop_at_the_most_repeats():
    assert mixing.source_targets([10, 100, 0], [3, 1, 2], 165, 2.0) == [20, 145, 0]


def test_shards_fit_their_limit(spark):
    hot = F.when(F.col("id") < 8000, 1).when(F.col("id") < 8100, None).otherwise(F.col("id"))
    rows = spark.range(20_000).select(hot.alias("k"), F.lit("x" * 100).alias("hash"))
    found = sharding.assign_shards(rows, "k", 50_000).collect()
    sizes = collections.Counter()
    for r in found:
        sizes[r.shard] += r.n_bytes
    assert len(found) == 20_000 and max(sizes.values()) <= 50_000 and all(r.shard_bytes == sizes[r.shard] for r in found)
    assert not any(a != b and b.startswith(a) for a in sizes for b in sizes)
    assert sharding.assign_shards(rows.limit(0), "k").count() == 0


def test_written_shards_hold_every_row_once(spark, tmp_path):
    key = F.when(F.col("id") < 500, 1).when(F.col("id") < 600, None).otherwise(F.col("id"))
    vector = F.when(F.col("id") % 10 > 0, F.array_repeat(F.col("id").cast("float"), 50))
    rows = spark.range(2000).select(key.alias("k"), "id", vector.alias("vector"), F.create_map("id", F.lit("ab")).alias("tags"),
                                    F.array(F.struct(F.lit("abc").alias("a"), "id")).alias("parts"))
    sizes = {r.id: r.n for r in rows.select("id", sharding.row_bytes(rows).alias("n")).collect()}
    assert sizes[10] == 8 + 8 + 0 + 10 + 11 and sizes[11] == sizes[10] + 400
    free = spark.range(1).select(F.parse_json(F.lit('{"a":1}')).alias("v"))
    assert free.select(sharding.row_bytes(free)).first()[0] == 7
    sharding.write_shards(rows, "k", f"{tmp_path}/shards", 20_000)
    written = spark.read.parquet(f"{tmp_path}/shards").select("k", "id", "vector", "shard").collect()
    assert sorted((r.id, r.k, r.vector) for r in written) == sorted((r.id, r.k, r.vector) for r in rows.collect())
    held = collections.Counter()
    for r in written:
        held[r.shard] += sizes[r.id]
    assert max(held.values()) <= 20_000
    assert not any(a != b and b.startswith(a) for a in held for b in held)


def test_stages_keep_columns_of_any_name(spark):
    # Columns named like what the operators use inside.
    names = ["length", "row_hash", "row", "size", "key", "_", "spans", "_place", "document", "kept"]
    rows = [(i, f"word{i} and some other words of text {i * i}", "ab"[i % 2], *[f"{n} {i}" for n in names]) for i in range(60)]
    docs = spark.createDataFrame(rows, ["doc_id", "text", "source", *names]).withColumn("lang", F.lit("en"))
    for stage in (langid.documents_in_known_languages, simhash.distinct_documents, repeats.documents_without_repeats, mixing.mixed_documents):
        found = stage(docs)
        assert found.columns == docs.columns and found.count() >= 40
        assert {tuple(r)[3:-1] for r in found.collect()} <= {r[3:] for r in rows}
    assert bpe.encoded_documents(docs).count() == 60
