"""License scans by template markup.

A template is a license notice whose wording is partly optional and partly
replaceable::

    permission to use <<optional>>copy and modify<</optional>> <<any 5>> is granted

Templates are compiled into token automata.  A place in a text matches if its
words take an automaton to its end: mandatory words must stand there exactly,
optional ones may, and a replaceable region takes up to the given number of
arbitrary words.

The long licenses stand as templates in the folder ``templates``.  A text that
begins like one of them and then departs from its terms is not labelled by
notices that merely name the license.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass
from importlib import resources

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ingestlens.llm.batches import flat_bytes, slices

# (label, template) of plain mentions of a license.
MENTIONS = (
    ("mit", "under the mit license"),
    ("apache-2", "apache license version 2"),
    ("cc-by-nc", "cc by nc"),
)
# (label, file) of long licenses in full, up to the end of their terms.
TEXTS = (("apache-2", "apache-2.txt"), ("gpl-2", "gpl-2.txt"), ("gpl-3", "gpl-3.txt"), ("lgpl", "lgpl-2.1.txt"),
         ("lgpl", "lgpl-3.txt"), ("mpl-2", "mpl-2.txt"))
# (label, template) of notices with optional and replaceable wording.  Licenses of
# a few paragraphs stand here in full, so that one with changed terms does not
# match; notices of the long ones name them.
NOTICES = (
    ("gpl-3", "gnu general public license <<optional>>as published by the free software foundation<</optional>> "
              "<<optional>>either<</optional>> <<optional>>version<</optional>> <<optional>>v<</optional>> 3"),
    ("gpl-2", "gnu general public license <<optional>>as published by the free software foundation<</optional>> "
              "<<optional>>either<</optional>> <<optional>>version<</optional>> <<optional>>v<</optional>> 2"),
    ("lgpl", "gnu lesser general public license"),
    ("lgpl", "gnu library general public license"),
    ("mpl-2", "mozilla public license <<optional>>version<</optional>> <<optional>>v<</optional>> 2"),
    ("mit", "permission is hereby granted free of charge to any person obtaining a copy of this software and associated "
            "documentation files the software to deal in the software without restriction including without limitation the "
            "rights to use copy modify merge publish distribute sublicense and or sell copies of the software and to permit "
            "persons to whom the software is furnished to do so subject to the following conditions the above copyright "
            "notice and this permission notice <<optional>>including the next paragraph<</optional>> shall be included in all "
            "copies or substantial portions of the software the software is provided as is without warranty of any kind "
            "express or implied including but not limited to the warranties of merchantability fitness for a particular "
            "purpose and noninfringement in no event shall <<any 12>> be liable for any claim damages or other liability "
            "whether in an action of contract tort or otherwise arising from out of or in connection with the software or "
            "the use or other dealings in the software"),
    ("isc", "permission to use copy modify and <<optional>>or<</optional>> distribute this software for any purpose with or "
            "without fee is hereby granted provided that the above copyright notice and this permission notice appear in all "
            "copies the software is provided as is and <<any 12>> disclaims all warranties with regard to this software "
            "including all implied warranties of merchantability and fitness in no event shall <<any 12>> be liable for any "
            "special direct indirect or consequential damages or any damages whatsoever resulting from loss of use data or "
            "profits whether in an action of contract negligence or other tortious action arising out of or in connection "
            "with the use or performance of this software"),
    ("apache-2", "licensed under the apache license <<optional>>version<</optional>> <<optional>>v<</optional>> 2 "
                 "<<optional>>0<</optional>>"),
    ("bsd", "redistribution and use in source and binary forms with or without modification are permitted "
            "<<optional>>subject to the limitations in the disclaimer below<</optional>> provided that the following "
            "conditions are met <<any 1>> redistributions of source code must retain the above copyright notice this list of "
            "conditions and the following disclaimer <<any 1>> redistributions in binary form must reproduce the above "
            "copyright notice this list of conditions and the following disclaimer in the documentation and or other "
            "materials provided with the distribution <<any 1>> <<optional>>neither the name of <<any 20>> nor the names of "
            "its contributors may be used to endorse or promote products derived from this software without specific prior "
            "written permission<</optional>> <<optional>>no express or implied licenses to any party s patent rights are "
            "granted by this license<</optional>> this software is provided by <<any 12>> as is and any express or implied "
            "warranties including but not limited to the implied warranties of merchantability and fitness for a particular "
            "purpose are disclaimed in no event shall <<any 12>> be liable for any direct indirect incidental special "
            "exemplary or consequential damages including but not limited to procurement of substitute goods or services "
            "loss of use data or profits or business interruption however caused and on any theory of liability whether in "
            "contract strict liability or tort including negligence or otherwise arising in any way out of the use of this "
            "software even if advised of the possibility of such damage"),
    ("cc-by-nc", "creative commons attribution <<any 1>> noncommercial"),
)
_ANCHOR_WORDS = 3
# A text that follows a long license for so many words is meant to be that license.
_OPENING_WORDS = 20
_MARK = re.compile(rb"<<(optional|/optional|any (\d+))>>|([0-9a-z\x80-\xff]+)")


@dataclass
class Automaton:
    """State ``i`` moves to ``i + 1`` on ``words[i]`` (None: any word), or to
    ``skips[i]`` without reading a word.  The last state accepts."""
    label: str
    base: bool
    words: list[bytes | None]
    skips: dict[int, int]
    whole: bool = False  # a long license in full

    def closure(self, states: set[int]) -> set[int]:
        reached, waiting = set(states), list(states)
        while waiting:
            after = self.skips.get(waiting.pop())
            if after is not None and after not in reached:
                reached.add(after)
                waiting.append(after)
        return reached

    def beginnings(self, length: int) -> set[tuple[bytes, ...]]:
        """All sequences of up to ``length`` fixed words with which a match can begin."""
        found, waiting = set(), [((), state) for state in self.closure({0})]
        while waiting:
            words, state = waiting.pop()
            if len(words) == length or state == len(self.words) or self.words[state] is None:
                found.add(words)
                continue
            waiting += [((*words, self.words[state]), after) for after in self.closure({state + 1})]
        return found

    def match(self, words: Iterator[bytes]) -> tuple[int, float]:
        """Words read until it accepts (0: it doesn't), and how far it came, from 0 to 1."""
        states, read, far = self.closure({0}), 0, 0
        for word in words:
            states = self.closure({s + 1 for s in states if s < len(self.words) and self.words[s] in (None, word)})
            if not states:
                break
            read, far = read + 1, max(far, max(states))
            if far == len(self.words):
                return read, 1.0
        return 0, far / len(self.words)


def compile_template(label: str, template: str, base: bool = False, whole: bool = False) -> Automaton:
    """The automaton of one template; letter case and punctuation do not count."""
    words: list[bytes | None] = []
    skips: dict[int, int] = {}
    opened: list[int] = []
    for mark, most, word in _MARK.findall(template.encode().lower()):
        if word:
            words.append(word)
        elif mark == b"optional":
            opened.append(len(words))
        elif mark == b"/optional":
            skips[opened.pop()] = len(words)
        else:
            end = len(words) + int(most)
            skips |= {state: end for state in range(len(words), end)}
            words += [None] * int(most)
    return Automaton(label, base, words, skips, whole)


def known_licenses() -> list[Automaton]:
    """Automata of all mentions, notices and long licenses."""
    folder = resources.files(__package__) / "templates"
    return ([compile_template(*t, base=True) for t in MENTIONS] + [compile_template(*t) for t in NOTICES]
            + [compile_template(label, (folder / file).read_text(encoding="utf-8"), whole=True) for label, file in TEXTS])


def _folding() -> np.ndarray:
    """Word characters (ASCII digits, letters in lower case, all beyond ASCII); others are blanks."""
    table = np.arange(256, dtype=np.uint8)
    table[:128] = 32
    table[48:58] = np.arange(48, 58)
    table[65:91] = table[97:123] = np.arange(97, 123)
    return table


def scan_licenses(docs: DataFrame, automata: list[Automaton], id_col: str = "doc_id",
                  text_col: str = "text") -> DataFrame:
    """``doc_id, n_words, matches, nearest, changed`` for every whole text.

    ``matches`` holds ``label, base, word, words``: where each match starts,
    counted in words from 0, and its length.  ``nearest`` is the largest part
    of a template that the text follows, 1 with a match.  ``changed`` holds the
    long licenses that the text begins to state but only states with other terms;
    notices of these, and notices inside the terms of a license that matches,
    are no matches.  A null or empty text
    has no words and no matches; one row comes back for every row.
    """
    rows = docs.select(F.col(id_col).alias("doc_id"), F.col(text_col).cast("string").alias("text"))
    heads: dict[tuple[bytes, ...], list[Automaton]] = {}
    for automaton in automata:
        for head in automaton.beginnings(_ANCHOR_WORDS):
            heads.setdefault(head, []).append(automaton)
    # A look-ahead finds places that overlap; every head that stands at a place counts.
    anchors = [(re.compile(b"(?= " + b" ".join(map(re.escape, head)) + b"[ \n])"), own) for head, own in heads.items()]

    def words_from(text: bytes, at: int) -> Iterator[bytes]:
        while text[at] == 32:
            end = at + 1
            while text[end] > 32:
                end += 1
            yield text[at + 1:end]
            at = end

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        fold = _folding()
        for batch in batches:
            flat, offsets = flat_bytes(batch.column(1))
            n_words, matches, nearest, changed = [], [], [], []
            for a, b in slices(offsets):
                texts = [flat[lo:hi].tobytes() for lo, hi in zip(offsets[a:b].tolist(), offsets[a + 1:b + 1].tolist())]
                padded = np.frombuffer(b"\n " + b"\n ".join(texts) + b"\n", np.uint8)
                edges = np.cumsum([0, *(len(t) + 2 for t in texts)])
                folded = fold[padded]
                folded[edges] = 10
                # Every word keeps one blank before it, every text its line end.
                keep = folded != 32
                keep[:-1] |= folded[1:] > 32
                packed = folded[keep]
                blanks = np.flatnonzero(packed == 32)
                breaks = np.flatnonzero(packed == 10)
                first_word = np.searchsorted(blanks, breaks)
                n_words += np.diff(first_word).tolist()
                own, far, text = [[] for _ in texts], [0.0] * len(texts), packed.tobytes()
                stated: list[list[tuple[str, int, int]]] = [[] for _ in texts]  # long licenses: label, first word, words
                seen: set[tuple[int, int]] = set()
                for anchor, group in anchors:
                    for found in anchor.finditer(text):
                        place = found.start()
                        doc = int(np.searchsorted(breaks, place, side="right")) - 1
                        word = int(np.searchsorted(blanks, place) - first_word[doc])
                        for automaton in group:
                            if (place, id(automaton)) in seen:
                                continue
                            seen.add((place, id(automaton)))
                            length, part = automaton.match(words_from(text, place))
                            far[doc] = max(far[doc], part)
                            if automaton.whole and part * len(automaton.words) >= _OPENING_WORDS:
                                stated[doc].append((automaton.label, word, length))
                            if length:
                                own[doc].append({"label": automaton.label, "base": automaton.base, "word": word, "words": length})
                for doc, licenses in enumerate(stated):
                    other = {label for label, _, _ in licenses} - {label for label, _, length in licenses if length}
                    own[doc] = [m for m in own[doc] if m["base"] or m["label"] not in other and not any(
                        begin <= m["word"] < begin + length and m["words"] < length for _, begin, length in licenses)]
                    changed.append(sorted(other))
                matches += own
                nearest += far
            kind = pa.list_(pa.struct([("label", pa.string()), ("base", pa.bool_()), ("word", pa.int64()), ("words", pa.int32())]))
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(n_words, pa.int64()), pa.array(matches, kind), pa.array(nearest, pa.float64()),
                 pa.array(changed, pa.list_(pa.string()))],
                names=["doc_id", "n_words", "matches", "nearest", "changed"])

    kind = rows.schema["doc_id"].dataType.simpleString()
    match = "struct<label:string,base:boolean,word:bigint,words:int>"
    return rows.mapInArrow(scan, f"doc_id {kind}, n_words long, matches array<{match}>, nearest double, changed array<string>")


def document_licenses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Licenses named or granted in every document, with the places of plain mentions."""
    found = scan_licenses(spark.read.parquet(f"{data_dir}/documents.parquet"), known_licenses())
    base = F.filter("matches", lambda m: m["base"])
    places = F.transform(base, lambda m: m["word"])
    labels = lambda m: F.array_join(F.array_sort(F.array_distinct(F.transform(m, lambda x: x["label"]))), ",")
    return found.select("doc_id", "n_words", F.size(base).cast("long").alias("n_base"),
                        F.array_min(places).alias("first_word"), F.array_max(places).alias("last_word"),
                        labels(base).alias("base_labels"), labels(F.col("matches")).alias("labels"),
                        F.col("nearest").alias("score"), F.array_join("changed", ",").alias("changed_terms"))
