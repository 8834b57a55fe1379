"""Text quality learned from weak labels.

Several cheap heuristics vote on each text: good, bad, or no opinion.  Nobody
says which of them to trust; expectation-maximisation estimates how often each
is right from how they agree over the whole collection.  The resulting label
probabilities train a linear scorer over hashed n-grams, which also judges
texts on which the heuristics are silent.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ingestlens.llm.batches import flat_bytes, row_key, slices, sums_between
from ingestlens.llm.grams import BUCKET_BITS, gram_counts, mean_scores

TRAINING_TEXTS = 3_000
SILENT, BAD, GOOD = 0, 1, 2
LABELLERS = ("letter_case", "symbols", "word_endings", "symbol_runs", "word_variety", "line_variety", "word_length", "sentences", "length")


def text_votes(flat: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """One column of votes per labeller for the texts in ``flat``."""
    kinds = np.zeros((256, 4), np.int64)  # upper case, lower case, symbols, sentence marks
    kinds[65:91, 0] = 1
    kinds[97:123, 1] = 1
    kinds[[ord(c) for c in "#$%&*+/<=>@\\^_`{|}~!"], 2] = 1
    kinds[[ord(c) for c in ".?;:,"], 3] = 1
    upper, lower, symbols, marks = (sums_between(kinds[:, i][flat], offsets) for i in range(4))
    symbol, after = kinds[:, 2][flat].astype(bool), np.append(flat[1:], 32)[:len(flat)]
    endings = sums_between(symbol & (after <= 32), offsets)
    runs = sums_between(symbol & (after == flat), offsets)
    words, distinct, lines, distinct_lines = [], [], [], []
    for a, b in zip(offsets[:-1].tolist(), offsets[1:].tolist()):
        text = flat[a:b].tobytes()
        own, rows = text.split(), text.split(b"\n")
        words.append(len(own))
        distinct.append(len(set(own)))
        lines.append(len(rows))
        distinct_lines.append(len(set(rows)))
    n, lines = np.array(words), np.array(lines)
    per_word = np.diff(offsets) / np.maximum(n, 1)

    def vote(bad: np.ndarray, good: np.ndarray) -> np.ndarray:
        return np.where(n == 0, BAD, np.where(bad, BAD, np.where(good, GOOD, SILENT)))

    variety = np.array(distinct) / np.maximum(n, 1) * np.sqrt(np.maximum(n, 1) / 100).clip(1)
    return np.stack((
        vote(upper > lower, upper < 0.2 * lower),
        vote(symbols > 0.25 * n, symbols < 0.02 * n),
        vote(endings > 0.2 * n, endings < 0.02 * n),
        vote(runs > 0.1 * n, runs < 0.01 * n),
        vote((variety < 0.3) & (n > 20), (variety > 0.5) & (n > 20)),
        vote((np.array(distinct_lines) < 0.7 * lines) & (lines > 3), (np.array(distinct_lines) > 0.95 * lines) & (lines > 3)),
        vote((per_word < 3) | (per_word > 14), (per_word > 4) & (per_word < 10)),
        vote((marks < 0.02 * n) & (n > 50), (marks > 0.05 * n) & (marks < 0.5 * n)),
        vote(n < 5, n > 100),
    ), axis=1)


def estimate_labels(votes: np.ndarray, counts: np.ndarray, rounds: int = 200) -> tuple[np.ndarray, np.ndarray]:
    """Probability of "good" for every pattern of votes, and how often each
    labeller is right on good and on bad texts, by expectation-maximisation."""
    said_good, said_bad = votes == GOOD, votes == BAD
    good = (said_good.sum(axis=1) + 1) / (said_good.sum(axis=1) + said_bad.sum(axis=1) + 2)
    for _ in range(rounds):
        weight_good, weight_bad = counts * good, counts * (1 - good)
        prior = (weight_good.sum() + 1) / (counts.sum() + 2)
        # A few imagined texts keep a labeller from being taken as always right.
        right_good = (weight_good @ said_good + 8) / (weight_good @ (said_good | said_bad) + 10)
        right_bad = (weight_bad @ said_bad + 8) / (weight_bad @ (said_good | said_bad) + 10)
        log_good = np.log(prior) + said_good @ np.log(right_good) + said_bad @ np.log1p(-right_good)
        log_bad = np.log1p(-prior) + said_bad @ np.log(right_bad) + said_good @ np.log1p(-right_bad)
        after = 1 / (1 + np.exp(np.clip(log_bad - log_good, -500, 500)))
        if np.abs(after - good).max(initial=0) < 1e-6:
            break
        good = after
    return good, np.stack((right_good, right_bad), axis=1)


def fit_scorer(texts: list[np.ndarray], labels: np.ndarray, epochs: int = 5, rate: float = 300.0,
               seed: int = 5) -> tuple[np.ndarray, float]:
    """Weights of the n-gram buckets and a bias, by stochastic gradient descent."""
    weights, bias, rng = np.zeros(1 << BUCKET_BITS, np.float32), 0.0, np.random.default_rng(seed)
    grams = [gram_counts(text) for text in texts]
    steps = epochs * len(texts)
    for step, at in enumerate(np.concatenate([rng.permutation(len(texts)) for _ in range(epochs)]) if texts else ()):
        buckets, shares = grams[at]
        error = 1 / (1 + np.exp(-np.clip(shares @ weights[buckets] + bias, -50, 50))) - labels[at]
        now = 1 - step / steps
        weights[buckets] -= rate * now * error * shares
        bias -= 0.1 * now * error
    return weights, float(bias)


def score_quality(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                  training_texts: int = TRAINING_TEXTS) -> DataFrame:
    """``doc_id, votes, label_probability, score`` for every whole text, both for "good".

    ``votes`` has a digit per labeller (0 silent, 1 bad, 2 good).  All texts
    count in the estimate of the labellers; only the scorer is trained on a
    sample of at most ``training_texts``, chosen by a hash of id and text.
    Texts without words, null ones too, are bad.  One row comes back for every
    row; an empty table gives none.
    """
    rows = docs.select(F.col(id_col).alias("doc_id"), F.col(text_col).cast("string").alias("text"))
    kind = rows.schema["doc_id"].dataType.simpleString()

    def votes_of(column: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        flat, offsets = flat_bytes(column)
        found = [text_votes(flat[offsets[a]:offsets[b]], offsets[a:b + 1] - offsets[a]) for a, b in slices(offsets)]
        return flat, offsets, np.concatenate([np.zeros((0, len(LABELLERS)), np.int64), *found])

    def ask(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield pa.RecordBatch.from_arrays([pa.array(_digits(votes_of(batch.column(0))[2]), pa.string())], names=["votes"])

    # At most one row for each combination of votes.
    patterns = rows.select("text").mapInArrow(ask, "votes string").groupBy("votes").count().collect()
    counts = np.array([r["count"] for r in patterns], np.float64)
    total = max(1.0, counts.sum())
    votes = np.array([[int(v) for v in r.votes] for r in patterns], np.int64).reshape(-1, len(LABELLERS))
    labels, _ = estimate_labels(votes, counts)
    known = {r.votes: float(p) for r, p in zip(patterns, labels)}

    spread = 1 << 30
    share = min(spread, int(spread * 1.2 * training_texts / total))
    place = F.pmod(F.xxhash64(F.lit(3), row_key()), F.lit(spread))
    # The share keeps the sort short; the limit holds even if one row has countless copies.
    sample = (rows.where("text is not null").select(place.alias("place"), "text").where(F.col("place") < share)
              .orderBy("place").limit(training_texts))
    texts = [r[1].encode() for r in sorted(sample.select(F.xxhash64("text"), "text").collect())]
    _, _, own = votes_of(pa.array(texts, pa.binary()))
    weights, bias = fit_scorer([np.frombuffer(t, np.uint8) for t in texts], np.array([known.get(v, 0.5) for v in _digits(own)]))

    def judge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            flat, offsets, found = votes_of(batch.column(1))
            logits = [mean_scores(flat[offsets[a]:offsets[b]], offsets[a:b + 1] - offsets[a], weights[:, None])[:, 0]
                      for a, b in slices(offsets)]
            logits = np.concatenate([np.zeros(0), *logits]) + bias
            scores = 1 / (1 + np.exp(-np.clip(logits, -50, 50)))
            scores[(found == BAD).all(axis=1)] = 0.0  # no words
            digits = _digits(found)
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(digits, pa.string()), pa.array([known.get(d, 0.5) for d in digits], pa.float64()),
                 pa.array(scores, pa.float64())], names=["doc_id", "votes", "label_probability", "score"])

    return rows.mapInArrow(judge, f"doc_id {kind}, votes string, label_probability double, score double")


def _digits(votes: np.ndarray) -> list[str]:
    return ["".join(map(str, row)) for row in votes.tolist()]


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """The quality of every document, and whether to keep it."""
    found = score_quality(spark.read.parquet(f"{data_dir}/documents.parquet"))
    return found.withColumn("keep", F.col("score") >= 0.5)
