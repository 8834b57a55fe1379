"""Corrections for misspelt search words that found nothing.

Comparing every word with every other is out of the question, so words meet
only where they can be close.  Two words within ``d`` edits leave the same
string when some ``d`` characters at most are taken out of each.  Every word
lists these remainders, words that share one are compared, and no close pair is
missed.

A long word has many remainders, but ``d`` edits can't touch each of ``d + 1``
parts: one part stands unchanged in the other word, shifted by ``d`` places at
most.  Long words are therefore listed by their parts.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Words of more characters are listed by parts, not by remainders.
LONG = 24


def searched_words(words: DataFrame) -> DataFrame:
    """``(word, searches)``; spellings that differ only in case or blanks are one word."""
    word = F.trim(F.regexp_replace(F.lower("targetword"), " +", " "))
    return words.select(word.alias("word")).where(F.col("word") != "").groupBy("word").agg(F.count(F.lit(1)).alias("searches"))


def _allowed(length: Column) -> Column:
    """How many edits a word of this length may be away from its correction."""
    return F.when(length >= 6, 2).when(length >= 3, 1).otherwise(0)


def _without_one(words: Column) -> Column:
    """Every string that one of ``words`` leaves when one character is taken out."""
    return F.array_distinct(F.flatten(F.transform(words, lambda w: F.transform(
        F.sequence(F.lit(1), F.greatest(F.length(w), F.lit(1))),
        lambda i: F.concat(F.substring(w, F.lit(1), i - 1), F.substring(w, i + 1, F.length(w)))))))


def _remainders(word: Column, most: Column) -> Column:
    """``word`` and what it leaves without one or, if ``most`` is 2, two characters."""
    once = _without_one(F.array(word))
    return F.array_distinct(F.concat(F.array(word), once, F.when(most == 2, _without_one(once)).otherwise(F.array().cast("array<string>"))))


def _parts(word: Column, shifts: Column) -> Column:
    """Three parts of ``word``, tagged by the length of a word and the part's number.

    The parts are those of a word of each length that two edits allow, read at
    each place to which ``shifts`` may move them.
    """
    def at(length: Column, k: Column, shift: Column) -> Column:
        size = F.floor(length / 3).cast("int")
        part = F.when(k == 2, F.substring(word, 2 * size + 1 + shift, length - 2 * size)).otherwise(
            F.substring(word, k * size + 1 + shift, size))
        inside = (k * size + shift >= 0) & (F.when(k == 2, length).otherwise((k + 1) * size) + shift <= F.length(word))
        return F.when(inside, F.concat_ws("|", length.cast("string"), k.cast("string"), part))

    lengths = F.when(F.size(shifts) == 1, F.array(F.length(word))).otherwise(
        F.transform(F.sequence(F.lit(-2), F.lit(2)), lambda d: F.length(word) + d))
    found = F.flatten(F.transform(lengths, lambda n: F.flatten(F.transform(F.array(*[F.lit(k) for k in range(3)]), lambda k: F.transform(
        shifts, lambda s: at(n, k, s))))))
    return F.array_distinct(F.filter(found, lambda p: p.isNotNull()))


def word_corrections(words: DataFrame, long: int = LONG) -> DataFrame:
    """For each word the closest one that is searched for more often.

    ``(word, searches, correction, correction_searches, distance)``.  The
    distance counts characters inserted, deleted or replaced; words of 3 to 5
    characters may be one away, longer ones two.  Of equally close words the
    most searched counts, then the first in code point order.
    """
    known = searched_words(words).withColumn("n", F.length("word"))
    wrong = known.where(_allowed(F.col("n")) > 0)
    # Two edits change the length by two at most: close pairs are both listed in one of the two ways.
    short, still = F.array(F.lit(0)), F.sequence(F.lit(-2), F.lit(2))

    def listed(rows: DataFrame, keys: Column, name: str) -> DataFrame:
        return rows.select(F.explode(keys).alias("key"), F.struct("word", "searches").alias(name))

    by_remainder = (listed(wrong.where(F.col("n") <= long), _remainders(F.col("word"), _allowed(F.col("n"))), "w")
                    .join(listed(known.where(F.col("n") <= long + 2), _remainders(F.col("word"), F.when(F.col("n") >= 4, 2).otherwise(1)), "c"),
                          "key"))
    by_part = (listed(wrong.where(F.col("n") > long), _parts(F.col("word"), short), "w")
               .join(listed(known.where(F.col("n") > long - 2), _parts(F.col("word"), still), "c"), "key"))
    near = by_remainder.unionByName(by_part).where("c.searches > w.searches")
    distance = F.levenshtein(F.col("w.word"), F.col("c.word"), 2)
    best = F.min(F.struct(distance.alias("distance"), (-F.col("c.searches")).alias("s"), F.col("c.word").alias("word")))
    return (near.where((distance >= 0) & (distance <= _allowed(F.length("w.word"))))
            .groupBy(F.col("w.word").alias("word"), F.col("w.searches").alias("searches")).agg(best.alias("b"))
            .select("word", "searches", F.col("b.word").alias("correction"), (-F.col("b.s")).alias("correction_searches"), "b.distance"))
