"""Language identification with averaged hashed subword embeddings.

A text is the average of the embeddings of its hashed byte n-grams, followed
by a linear softmax.  The model is trained here by stochastic gradient descent
on a bounded, balanced sample of labelled texts.  Part of the sample is kept
back to calibrate the scores and to set when a text is rejected: for a low
score, or because its n-grams are unusual in the language it comes closest to.
Scores only compare the learned languages with each other; how usual the
n-grams are also tells texts in other languages and letter junk.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from ingestlens.llm.batches import flat_bytes, row_key, slices, tidy
from ingestlens.llm.grams import BUCKET_BITS, LENGTHS, gram_counts, mean_scores
from ingestlens.session import cut_lineage

TEXTS_PER_LANGUAGE = 800
DIMENSIONS = 8
EPOCHS = 6
WANTED_PRECISION = 0.98
UNKNOWN = "und"
# Share of the texts kept back that may count as too unusual for their language.
LOST_SHARE = 0.005
# A text whose n-grams are on average up to e times rarer than usual always passes.
_LEAST_MARGIN = 1.0
# Averages over a text of this many bytes count about 0.7 times, shorter ones less.
_SHORT_BYTES = 100


def _folding() -> np.ndarray:
    """ASCII letters in lower case, every other ASCII character as a blank."""
    table = np.arange(256, dtype=np.uint8)
    table[:128] = 32
    letters = np.arange(26, dtype=np.uint8)
    table[97 + letters] = table[65 + letters] = 97 + letters
    return table


@dataclass
class LanguageModel:
    languages: list[str]
    table: np.ndarray  # score of every n-gram bucket for every language
    bias: np.ndarray
    sharpness: float
    lowest_score: float
    log_shares: np.ndarray  # logarithm of every n-gram bucket's share in every language
    usual: np.ndarray  # mean of these over an ordinary text of the language
    lowest_familiarity: float

    def judge(self, flat: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Per text: its language, the calibrated probability of it, and whether the text is rejected."""
        found = mean_scores(_folding()[flat], offsets, np.hstack((self.table, self.log_shares)))
        n = len(self.languages)
        scores = _softmax(self.sharpness * (found[:, :n] + self.bias))
        best, score = scores.argmax(axis=1), scores.max(axis=1)
        familiar = familiarity(found[:, n:], self.usual, best, np.diff(offsets))
        return best, score, (score < self.lowest_score) | (familiar < self.lowest_familiarity)


def familiarity(means: np.ndarray, usual: np.ndarray, languages: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """How usual the n-grams of each text are in its language: about 0 for an
    ordinary text, negative for a strange one.  Short texts vary more by chance
    and count less."""
    return (means[np.arange(len(means)), languages] - usual[languages]) * np.sqrt(lengths / (lengths + _SHORT_BYTES))


def _log_shares(texts: list[np.ndarray], grams: list[tuple[np.ndarray, np.ndarray]], labels: np.ndarray, n: int) -> np.ndarray:
    counts = np.full((1 << BUCKET_BITS, n), 0.5)
    for text, (buckets, shares), label in zip(texts, grams, labels):
        counts[buckets, label] += shares * len(LENGTHS) * len(text)
    return np.log(counts / counts.sum(axis=0))


def _softmax(x: np.ndarray) -> np.ndarray:
    e = np.exp(x - x.max(axis=-1, keepdims=True))
    return e / e.sum(axis=-1, keepdims=True)


def _descend(texts: list[tuple[np.ndarray, np.ndarray]], labels: np.ndarray, n: int, rng: np.random.Generator,
             dimensions: int, epochs: int, rate: float = 20.0) -> tuple[np.ndarray, np.ndarray]:
    """Embeddings times output weights, and the bias."""
    embeddings = rng.normal(0, 0.1, (1 << BUCKET_BITS, dimensions)).astype(np.float32)
    weights, bias = rng.normal(0, 0.5, (dimensions, n)).astype(np.float32), np.zeros(n, np.float32)
    steps = epochs * len(texts)
    for step in range(steps):
        if step % len(texts) == 0:
            order = rng.permutation(len(texts))
        at = order[step % len(texts)]
        buckets, shares = texts[at]
        mean = shares @ embeddings[buckets]
        error = _softmax(mean @ weights + bias)
        error[labels[at]] -= 1
        now = rate * (1 - step / steps)
        back = weights @ error
        weights -= now * 0.02 * np.outer(mean, error)
        bias -= now * 0.001 * error
        embeddings[buckets] -= now * np.outer(shares, back)
    return embeddings @ weights, bias


def fit_languages(docs: DataFrame, learn_from: Column, text_col: str = "text", label_col: str = "lang",
                  id_col: str = "doc_id", texts_per_language: int = TEXTS_PER_LANGUAGE, dimensions: int = DIMENSIONS,
                  epochs: int = EPOCHS, wanted_precision: float = WANTED_PRECISION, seed: int = 11) -> LanguageModel:
    """Train on up to ``texts_per_language`` labelled texts of each language,
    chosen by a hash of id and text."""
    labelled = docs.where(learn_from & F.col(label_col).isNotNull() & F.col(text_col).isNotNull())
    counts = {r[0]: r[1] for r in labelled.groupBy(label_col).count().collect()}
    languages, spread = sorted(counts), 1 << 30
    if not languages:
        none = np.zeros((1 << BUCKET_BITS, 0))
        return LanguageModel([], none, np.zeros(0), 1.0, 0.0, none, np.zeros(0), -np.inf)
    share = F.create_map(*[F.lit(v) for lang in languages
                           for v in (lang, min(spread, int(spread * 1.2 * texts_per_language / counts[lang])))])
    key = row_key(id_col, text_col)
    place = F.pmod(F.xxhash64(F.lit(seed), key), F.lit(spread))
    # The share keeps the sort short; the rank bounds the sample even if one row has countless copies.
    chosen = (labelled.select(F.col(label_col).alias("label"), F.col(text_col).alias("text"), place.alias("place"),
                              F.xxhash64(F.lit(seed + 1), key).alias("order"))
              .where(F.col("place") < share[F.col("label")])
              .withColumn("rank", F.row_number().over(Window.partitionBy("label").orderBy("place")))
              .where(F.col("rank") <= texts_per_language))
    rows = chosen.select("label", F.encode("text", "utf-8"), "order").collect()
    rows.sort(key=lambda r: (r[2], r[0]))
    fold = _folding()
    flats = [fold[np.frombuffer(bytes(r[1]), np.uint8)] for r in rows]
    labels = np.array([languages.index(r[0]) for r in rows], np.int64)
    held = np.arange(len(rows)) % 4 == 3
    learn = np.flatnonzero(~held)
    rng = np.random.default_rng(seed)
    grams = [gram_counts(flats[i]) for i in learn]
    table, bias = _descend(grams, labels[learn], len(languages), rng, dimensions, epochs)
    log_shares = _log_shares([flats[i] for i in learn], grams, labels[learn], len(languages))
    sharpness, lowest, usual, least = 1.0, 0.0, np.zeros(len(languages)), -np.inf
    if held.any():
        own = [flats[i] for i in np.flatnonzero(held)]
        flat, offsets = np.concatenate(own), np.cumsum([0, *map(len, own)])
        logits = mean_scores(flat, offsets, table) + bias
        right = labels[held]
        loss = lambda s: -np.log(_softmax(s * logits)[np.arange(len(right)), right] + 1e-9).mean()
        sharpness = float(min(2.0 ** np.arange(-4, 5.5, 0.5), key=loss))
        lowest = rejection_score(_softmax(sharpness * logits), right, wanted_precision)
        means = mean_scores(flat, offsets, log_shares)
        in_own = means[np.arange(len(right)), right]
        usual = np.array([np.median(in_own[right == i] if (right == i).any() else in_own) for i in range(len(languages))])
        least = min(-_LEAST_MARGIN, float(np.quantile(familiarity(means, usual, right, np.diff(offsets)), LOST_SHARE)))
    return LanguageModel(languages, table, bias, sharpness, lowest, log_shares, usual, least)


def rejection_score(scores: np.ndarray, right: np.ndarray, wanted: float) -> float:
    """The lowest score from which predictions are right often enough."""
    best = scores.max(axis=1)
    order = np.argsort(-best)
    precision = np.cumsum(scores.argmax(axis=1)[order] == right[order]) / np.arange(1, len(order) + 1)
    good = np.flatnonzero(precision >= wanted)
    if not len(good):
        return 1.0
    return 0.0 if good[-1] == len(order) - 1 else float(best[order[good[-1]]])


def identify_languages(docs: DataFrame, model: LanguageModel, id_col: str = "doc_id",
                       text_col: str = "text") -> DataFrame:
    """``doc_id, lang_pred, score, rejected`` for every whole text.

    A text without any letter (a null one too) is ``und`` with score 0 and
    rejected.  So is a text in no learned language, as far as its n-grams tell;
    ``lang_pred`` is then the closest one.  If the model has seen no labelled
    text, every text is ``und`` and only those without a letter are rejected.
    One row comes back for every row.
    """
    has_letter = F.coalesce(F.col(text_col).rlike(r"\p{L}"), F.lit(False))
    rows = docs.select(F.col(id_col).alias("doc_id"), F.col(text_col).cast("string").alias("text"),
                       has_letter.alias("letters"))
    names = np.array([*model.languages, UNKNOWN], object)

    def predict(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            flat, offsets = flat_bytes(batch.column(1))
            letters = batch.column(2).to_numpy(zero_copy_only=False).astype(bool)
            best, score, rejected = np.full(len(letters), len(names) - 1), np.zeros(len(letters)), ~letters
            if model.languages:
                for a, b in slices(offsets):
                    best[a:b], score[a:b], strange = model.judge(flat[offsets[a]:offsets[b]], offsets[a:b + 1] - offsets[a])
                    rejected[a:b] |= strange
            best[~letters], score[~letters] = len(names) - 1, 0.0
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(names[best], pa.string()), pa.array(score), pa.array(rejected)],
                names=["doc_id", "lang_pred", "score", "rejected"])

    kind = rows.schema["doc_id"].dataType.simpleString()
    return rows.mapInArrow(tidy(predict), f"doc_id {kind}, lang_pred string, score double, rejected boolean")


def held_out(key: str = "doc_id") -> Column:
    """A fifth of the documents, never learned from."""
    return F.crc32(F.col(key).cast("string")) % 5 == 0


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """The language of every document, learned from four fifths of the labelled ones."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    return (identify_languages(docs, fit_languages(docs, ~held_out()))
            .select("doc_id", held_out().alias("held_out"), "lang_pred", "score", "rejected"))


def documents_in_known_languages(docs: DataFrame) -> DataFrame:
    """The documents that language identification does not reject.  Each row is
    judged by its own text, whatever other rows have its id."""
    judged = identify_languages(docs.select(row_key().alias("key"), "text"), fit_languages(docs, ~held_out()), "key")
    # Stored first: Spark then knows its size and need not shuffle the texts for a short list.
    rejected = cut_lineage(judged.where("rejected").select(F.col("doc_id").alias("_rejected")).distinct())
    return docs.join(rejected, row_key() == F.col("_rejected"), "left_anti")
