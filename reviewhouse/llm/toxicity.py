"""Toxicity by two class-conditional Kneser-Ney models over the bytes of words.

One model is learnt from toxic documents and one from ordinary ones.  Both
smooth with the same lower orders, whose continuation counts come from all of
them, so an expression that neither class has seen says nothing either way.  A
text's score compares the two log-likelihoods, divided by the text's length.
Bytes within words let a stem count in all its inflected forms.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import reduce
from operator import add

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reviewhouse.llm.shared import ROW_KEY, keyed_rows, split_words, text_slices, Words

BOUNDARY = 32
# Difference per byte from which on a single word counts as toxic.
STRONG = 1.0


def word_grams(words: pa.Array, order: int) -> tuple[np.ndarray, np.ndarray]:
    """(word, gram) for each byte of each word and its end; ``order`` is 8 at most.

    A gram packs the byte and those before it in the word, a boundary first,
    into an integer whose lowest byte is the last one.
    """
    words = words.cast(pa.binary())
    offsets = np.frombuffer(words.buffers()[1], np.int32)[words.offset:words.offset + len(words) + 1].astype(np.int64) \
        if len(words) else np.zeros(1, np.int64)
    length = np.diff(offsets) + 2
    word = np.repeat(np.arange(len(words)), length)
    place = np.arange(length.sum()) - np.repeat(np.cumsum(length) - length, length)
    text = np.full(len(word), BOUNDARY, np.uint8)
    if len(words):
        text[(place > 0) & (place < length[word] - 1)] = np.frombuffer(words.buffers()[2], np.uint8)[offsets[0]:offsets[-1]]
    grams = np.zeros(len(word), np.uint64)
    for back in range(order):
        grams[back:] |= np.where(place[back:] >= back, text[:len(text) - back], 0).astype(np.uint64) << np.uint64(8 * back)
    return word[place > 0], grams[place > 0]


def _lookup(keys: np.ndarray, values: np.ndarray, wanted: np.ndarray, default: np.ndarray | float) -> np.ndarray:
    if not len(keys):
        return np.full(len(wanted), default)
    at = np.minimum(np.searchsorted(keys, wanted), len(keys) - 1)
    return np.where(keys[at] == wanted, values[at], default)


def _shared_backoff(grams: np.ndarray, order: int, discount: float) -> np.ndarray:
    """Kneser-Ney probability of the last byte of ``grams`` after ``order`` - 1 bytes, by continuation counts."""
    own, place = np.unique(grams & np.uint64((1 << 8 * order) - 1), return_inverse=True)
    followed = np.bincount(place).astype(float)
    if order == 1:
        return ((followed + 0.5) / (followed.sum() + 128))[place]
    context = np.unique(own >> np.uint64(8), return_inverse=True)[1]
    total, kinds = np.bincount(context, weights=followed), np.bincount(context)
    lower = _shared_backoff(own, order - 1, discount)
    return ((np.maximum(followed - discount, 0) + discount * kinds[context] * lower) / total[context])[place]


@dataclass
class ClassModels:
    """Log-likelihood ratios by gram, and by context for grams that training didn't see."""

    order: int
    grams: np.ndarray
    ratios: np.ndarray
    contexts: np.ndarray
    context_ratios: np.ndarray

    @classmethod
    def learn(cls, grams: np.ndarray, counts: tuple[np.ndarray, np.ndarray], order: int, discount: float) -> ClassModels:
        """``counts``: how often the toxic and the ordinary texts have each of the distinct ``grams``."""
        by_key = np.argsort(grams)
        grams = grams[by_key]
        backoff = _shared_backoff(grams, order - 1, discount)
        contexts, context = np.unique(grams >> np.uint64(8), return_inverse=True)
        logs, weights = [], []
        for count in (counts[0][by_key], counts[1][by_key]):
            total = np.bincount(context, weights=count, minlength=len(contexts))
            kinds = np.bincount(context, weights=count > 0, minlength=len(contexts))
            weight = np.where(total > 0, discount * kinds / np.maximum(total, 1), 1.0)
            logs.append(np.log(np.maximum(count - discount, 0) / np.maximum(total, 1)[context] + weight[context] * backoff))
            weights.append(np.log(weight))
        return cls(order, grams, logs[0] - logs[1], contexts, weights[0] - weights[1])

    def compare(self, words: Words) -> list[np.ndarray]:
        """Per text the difference of the log-likelihoods, the bytes that it covers, and the words that are toxic by themselves."""
        word, grams = word_grams(words.vocabulary, self.order)
        unseen = _lookup(self.contexts, self.context_ratios, grams >> np.uint64(8), 0.0)
        ratio = np.bincount(word, weights=_lookup(self.grams, self.ratios, grams, unseen), minlength=len(words.vocabulary))
        length = np.bincount(word, minlength=len(words.vocabulary))
        return [np.bincount(words.row, weights=of_word[words.code], minlength=words.n_rows).astype(float)
                for of_word in (ratio, length, ratio > STRONG * length)]


def _measures() -> list[Column]:
    """A constant, ten times the difference per byte, at most 3 either way, and the logarithm of the toxic words."""
    mean = F.col("difference") / F.greatest("length", F.lit(1.0)) * 10
    return [F.lit(1.0), F.greatest(F.least(mean, F.lit(3.0)), F.lit(-3.0)), F.log1p("strong")]


def fit_logistic(x: np.ndarray, y: np.ndarray, weight: np.ndarray, ridge: float = 1.0) -> np.ndarray:
    """Weights of a ridge-penalised logistic regression, by Newton's method."""
    beta = np.zeros(x.shape[1])
    for _ in range(50):
        p = 1 / (1 + np.exp(-np.clip(x @ beta, -30, 30)))
        h = (x * (weight * p * (1 - p))[:, None]).T @ x + ridge * np.eye(len(beta))
        step = np.linalg.solve(h, x.T @ (weight * (y - p)) - ridge * beta)
        beta += np.clip(step, -5, 5)
        if np.abs(step).max() < 1e-6:
            break
    return beta


def _gram_counts(texts: DataFrame, order: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Distinct grams of ``texts`` (``text``, ``toxic``) with their counts in toxic and in ordinary ones."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_slices(batches):
            words = split_words(batch.column("text"))
            toxic = batch.column("toxic").to_numpy(zero_copy_only=False)[words.row] == 1
            word, grams = word_grams(words.vocabulary, order)
            own, place = np.unique(grams, return_inverse=True)
            counts = [np.bincount(place, weights=np.bincount(words.code[c], minlength=len(words.vocabulary))[word],
                                  minlength=len(own)).astype(np.int64) for c in (toxic, ~toxic)]
            yield pa.RecordBatch.from_arrays([pa.array(own.view(np.int64)), *map(pa.array, counts)], ["gram", "toxic", "ordinary"])

    total = texts.select("text", "toxic").mapInArrow(run, "gram long, toxic long, ordinary long") \
        .groupBy("gram").agg(F.sum("toxic").alias("toxic"), F.sum("ordinary").alias("ordinary")).toPandas()
    return total["gram"].to_numpy(np.int64).view(np.uint64), total["toxic"].to_numpy(float), total["ordinary"].to_numpy(float)


def _compared(docs: DataFrame, models: ClassModels, keep: str) -> DataFrame:
    shared = docs.sparkSession.sparkContext.broadcast(models)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_slices(batches):
            yield pa.RecordBatch.from_arrays(
                [batch.column(keep), *map(pa.array, shared.value.compare(split_words(batch.column("text"))))],
                [keep, "difference", "length", "strong"])

    kind = docs.schema[keep].dataType.simpleString()
    return docs.select(keep, "text").mapInArrow(run, f"{keep} {kind}, difference double, length double, strong double")


def score_toxicity(docs: DataFrame, labelled: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                   max_rows: int = 30_000, order: int = 5, discount: float = 0.95) -> DataFrame:
    """``doc_id``, ``score`` (0 to 1) and ``predicted`` for every whole text of ``docs``.

    ``labelled`` has ``doc_id`` and ``toxic`` (0 or 1) of the documents to learn
    from; their texts come from ``docs``.  At most about ``max_rows`` documents
    of each class are used, chosen by a hash of the id: three quarters for the
    two models and one quarter to turn differences into probabilities.  Texts
    without words, and NULL, get the score of a difference of zero.  Without
    labelled rows of both classes every score is the share of toxic labels
    (0 if there are none).  Other columns are not read.
    """
    docs = docs.select(F.col(id_col).alias("doc_id"), F.col(text_col).alias("text"))
    labelled = labelled.where("doc_id is not null and toxic in (0, 1)").select("doc_id", F.col("toxic").cast("int").alias("toxic"))
    counts = {r[0]: r[1] for r in labelled.groupBy("toxic").count().collect()}
    if len(counts) < 2:
        share = float(min(counts, default=0))
        return docs.select("doc_id", F.lit(share).alias("score"), F.lit(int(share)).alias("predicted"))
    share = {c: min(1.0, max_rows / n) for c, n in counts.items()}
    drawn = F.pmod(F.xxhash64("doc_id"), F.lit(1_000_000)) / 1e6
    limit = F.when(F.col("toxic") == 1, share[1]).otherwise(share[0])
    # At most about 2 * max_rows ids, so the texts need no shuffle.
    sample = docs.join(F.broadcast(labelled.where(drawn < limit)), "doc_id")
    part = F.pmod(F.xxhash64("doc_id", F.lit(1)), F.lit(4))
    grams, toxic, ordinary = _gram_counts(sample.where(part > 0), order)
    models = ClassModels.learn(grams, (toxic, ordinary), order, discount)
    known = _compared(sample.where(part == 0), models, "toxic")
    known = known.select("toxic", *(m.alias(f"x{i}") for i, m in enumerate(_measures()))).toPandas().to_numpy(float)
    weight = np.where(known[:, 0] == 1, 1 / share[1], 1 / share[0])
    beta = fit_logistic(known[:, 1:], known[:, 0], weight)
    logit = reduce(add, (m * float(b) for m, b in zip(_measures(), beta)))
    score = 1 / (1 + F.exp(-logit))
    return _compared(docs, models, "doc_id").select("doc_id", score.alias("score"), (score >= 0.5).cast("int").alias("predicted"))


def drop_toxic(docs: DataFrame, labelled: DataFrame, id_col: str = "doc_id", text_col: str = "text", **options) -> DataFrame:
    """``docs`` without the documents whose score is 0.5 or more.

    Ids may be NULL or shared by different texts: each text is judged by itself.
    """
    keyed = keyed_rows(docs, id_col, text_col)
    labels = labelled.select(F.col("doc_id").alias("_labelled_id"), "toxic")
    known = keyed.select(F.col(id_col).alias("_id"), ROW_KEY).join(labels, F.col("_id") == F.col("_labelled_id"))
    toxic = score_toxicity(keyed, known.select(F.col(ROW_KEY).alias("doc_id"), "toxic"), ROW_KEY, text_col, **options).where("predicted = 1")
    return keyed.join(toxic.select(F.col("doc_id").alias(ROW_KEY)), ROW_KEY, "left_anti").select(docs.columns)
