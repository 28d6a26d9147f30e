"""Document quality by attention over passages.

A document is a bag of passages with one label.  Each passage is encoded as a
vector of its form and its spelling; a gated attention layer learns from the documents' labels which
passages matter, and the document is scored by its attention-weighted mean.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reviewhouse.llm.shared import Words, mix64, split_words, text_slices

PASSAGE_WORDS = 50
# What is counted in each word of a passage, as regular expressions over characters.
IN_WORDS = ("[A-Z]", "[0-9]", "[.,;:!?]", r"[#*$%&|<>]", r"[^\x21-\x7e]")
# Groups that runs of three bytes within words are hashed to; what each group says about quality is learnt.
SPELLINGS = 64
FEATURES = 6 + len(IN_WORDS) + SPELLINGS


def _spellings(words: Words, passage: np.ndarray, n: int) -> np.ndarray:
    """Per passage the share of each group among its runs of three bytes, A to Z in lower case."""
    lengths = pc.binary_length(words.vocabulary).to_numpy(zero_copy_only=False).astype(np.int64)
    letters = np.frombuffer(b"".join(pc.ascii_lower(words.vocabulary).cast(pa.binary()).to_pylist()), np.uint8).astype(np.uint64)
    word = np.repeat(np.arange(len(lengths)), lengths)
    whole = word[:-2] == word[2:]
    runs = (letters[:-2] << np.uint64(16) | letters[1:-1] << np.uint64(8) | letters[2:])[whole]
    group = (mix64(runs) % np.uint64(SPELLINGS)).astype(np.int64)
    # The groups of each different word lie together and are looked up for every place where it stands.
    per_word = np.bincount(word[:-2][whole], minlength=len(lengths))
    here = per_word[words.code]
    first = (np.cumsum(per_word) - per_word)[words.code]
    at = np.arange(here.sum()) + np.repeat(first - (np.cumsum(here) - here), here)
    counts = np.bincount(np.repeat(passage, here) * SPELLINGS + group[at], minlength=n * SPELLINGS).reshape(n, SPELLINGS)
    return counts / np.maximum(counts.sum(1, keepdims=True), 1)


def encode_passages(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """(text, features) for every run of ``PASSAGE_WORDS`` words; a text without words has one empty passage."""
    words = split_words(texts, lower=False)
    per_row = words.per_row()
    passages = np.maximum(-(-per_row // PASSAGE_WORDS), 1)
    first = np.cumsum(passages) - passages
    place = np.arange(len(words.row)) - np.repeat(np.cumsum(per_row) - per_row, per_row)
    passage = first[words.row] + place // PASSAGE_WORDS
    n = int(passages.sum())

    def rate(of_word: np.ndarray) -> np.ndarray:
        return np.bincount(passage, weights=of_word, minlength=n) / size

    size = np.maximum(np.bincount(passage, minlength=n), 1)
    of_kind = [pc.utf8_length(words.vocabulary)] + [pc.count_substring_regex(words.vocabulary, p) for p in IN_WORDS]
    counts = [x.to_numpy(zero_copy_only=False).astype(float) for x in of_kind]
    same = np.zeros(len(passage), bool)
    same[1:] = (words.code[1:] == words.code[:-1]) & (passage[1:] == passage[:-1])
    kinds = np.unique(passage * max(1, len(words.vocabulary)) + words.code) // max(1, len(words.vocabulary))
    length = counts[0][words.code]
    return np.repeat(np.arange(len(texts)), passages), np.column_stack([
        np.bincount(passage, minlength=n) / PASSAGE_WORDS, np.minimum(rate(length), 50) / 10, np.minimum(rate(length > 12), 1),
        rate(same), np.bincount(kinds, minlength=n) / size, np.repeat(np.log1p(passages), passages) / 5,
        *(np.log1p(rate(c[words.code])) for c in counts[1:]), _spellings(words, passage, n)])


class PassageAttention:
    """A tanh encoder, gated attention and a logistic output, trained by Adam on whole bags."""

    def __init__(self, width: int = 16, gates: int = 8, seed: int = 7):
        rng = np.random.default_rng(seed)
        self.p = {"encode": rng.normal(0, 1.5 / np.sqrt(FEATURES), (FEATURES + 1, width)), "look": rng.normal(0, 0.5, (width, gates)),
                  "gate": rng.normal(0, 0.5, (width, gates)), "weigh": rng.normal(0, 0.5, gates), "out": np.zeros(width + 1)}
        self.mean, self.spread = np.zeros(FEATURES), np.ones(FEATURES)

    def _scaled(self, x: np.ndarray) -> np.ndarray:
        return np.column_stack([np.clip((x - self.mean) / self.spread, -8, 8), np.ones(len(x))])

    def _forward(self, bag: np.ndarray, x: np.ndarray, n: int) -> dict[str, np.ndarray]:
        """``bag``: sorted numbers of the documents, 0 to n - 1, each with a passage; ``x``: their scaled features."""
        p, starts = self.p, np.searchsorted(bag, np.arange(n))
        h = np.tanh(x @ p["encode"])
        look, gate = np.tanh(h @ p["look"]), 1 / (1 + np.exp(-h @ p["gate"]))
        weigh = np.clip((look * gate) @ p["weigh"], -30, 30)
        weigh = np.exp(weigh - np.maximum.reduceat(weigh, starts)[bag])
        share = weigh / np.add.reduceat(weigh, starts)[bag]
        z = np.add.reduceat(share[:, None] * h, starts)
        score = 1 / (1 + np.exp(-np.clip(z @ p["out"][:-1] + p["out"][-1], -30, 30)))
        return {"x": x, "h": h, "look": look, "gate": gate, "share": share, "z": z, "score": score, "starts": starts}

    def _gradient(self, bag: np.ndarray, f: dict[str, np.ndarray], error: np.ndarray) -> dict[str, np.ndarray]:
        p = self.p
        dz = error[:, None] * p["out"][:-1]
        inner = (dz[bag] * f["h"]).sum(1)
        dweigh = f["share"] * (inner - np.add.reduceat(f["share"] * inner, f["starts"])[bag])
        dlook = dweigh[:, None] * p["weigh"] * f["gate"] * (1 - f["look"] ** 2)
        dgate = dweigh[:, None] * p["weigh"] * f["look"] * f["gate"] * (1 - f["gate"])
        dh = f["share"][:, None] * dz[bag] + dlook @ p["look"].T + dgate @ p["gate"].T
        return {"encode": f["x"].T @ (dh * (1 - f["h"] ** 2)), "look": f["h"].T @ dlook, "gate": f["h"].T @ dgate,
                "weigh": (f["look"] * f["gate"]).T @ dweigh, "out": np.append(f["z"].T @ error, error.sum())}

    def fit(self, bag: np.ndarray, x: np.ndarray, y: np.ndarray, weight: np.ndarray, steps: int = 400,
            rate: float = 0.03, decay: float = 2e-3) -> PassageAttention:
        """``y`` and ``weight`` are those of the documents."""
        self.mean, self.spread = x.mean(0), x.std(0) + 1e-3
        first, second = ({k: np.zeros_like(v) for k, v in self.p.items()} for _ in range(2))
        weight, x = weight / weight.sum(), self._scaled(x)
        for t in range(1, steps + 1):
            f = self._forward(bag, x, len(y))
            for k, g in self._gradient(bag, f, weight * (f["score"] - y)).items():
                g = g + decay * self.p[k]
                first[k] = 0.9 * first[k] + 0.1 * g
                second[k] = 0.999 * second[k] + 0.001 * g * g
                self.p[k] = self.p[k] - rate * (first[k] / (1 - 0.9 ** t)) / (np.sqrt(second[k] / (1 - 0.999 ** t)) + 1e-8)
        return self

    def score(self, texts: pa.Array) -> np.ndarray:
        bag, x = encode_passages(texts)
        return self._forward(bag, self._scaled(x), len(texts))["score"]


def _encoded(docs: DataFrame, longest: int) -> DataFrame:
    """``doc_id``, ``quality`` and the passages' features in one list, for texts of at most ``longest`` passages."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_slices(batches):
            bag, x = encode_passages(batch.column("text"))
            ends = np.append(0, np.cumsum(np.bincount(bag, minlength=batch.num_rows))) * FEATURES
            lists = pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(x.ravel().astype(np.float32)))
            out = pa.RecordBatch.from_arrays([batch.column("doc_id"), batch.column("quality"), lists], ["doc_id", "quality", "passages"])
            yield out.filter(pa.array(np.diff(ends) <= longest * FEATURES))

    return docs.select("doc_id", "quality", "text").mapInArrow(run, "doc_id long, quality int, passages array<float>")


def score_quality(docs: DataFrame, labelled: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                  max_rows: int = 4_000, longest: int = 400) -> DataFrame:
    """``doc_id``, ``score`` (0 to 1, high is good) and ``predicted`` for every whole text of ``docs``.

    ``labelled`` has ``doc_id`` and ``quality`` (0 or 1) of documents to learn
    from; their texts come from ``docs``.  Training uses at most about
    ``max_rows`` documents of each class, chosen by a hash of the id, and of
    those only texts of up to ``longest`` passages; every passage of every
    document is scored.  A text without words, and NULL, has one empty passage.
    With labels of one class only, every score is that class (1 without
    labels).  Other columns are not read.
    """
    docs = docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).alias("text"))
    labelled = labelled.where("doc_id is not null and quality in (0, 1)").select("doc_id", F.col("quality").cast("int").alias("quality"))
    counts = {r[0]: r[1] for r in labelled.groupBy("quality").count().collect()}
    drawn = F.pmod(F.xxhash64("doc_id"), F.lit(1_000_000)) / 1e6
    share = {c: min(1.0, max_rows / n) for c, n in counts.items()}
    limit = F.when(F.col("quality") == 1, share.get(1, 1.0)).otherwise(share.get(0, 1.0))
    # At most about 2 * max_rows ids, so the texts need no shuffle.
    known = _encoded(docs.join(F.broadcast(labelled.where(drawn < limit)), "doc_id"), longest).toPandas().sort_values("doc_id") \
        if len(counts) == 2 else None
    if known is None or known["quality"].nunique() < 2:
        only = float(min(counts, default=1))
        return docs.select("doc_id", F.lit(only).alias("score"), F.lit(int(only)).alias("predicted"))
    y = known["quality"].to_numpy(float)
    bag = np.repeat(np.arange(len(known)), [len(x) // FEATURES for x in known["passages"]])
    weight = np.where(y == 1, 1 / share[1], 1 / share[0])
    model = docs.sparkSession.sparkContext.broadcast(
        PassageAttention().fit(bag, np.concatenate(known["passages"].tolist()).reshape(-1, FEATURES), y, weight))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_slices(batches):
            score = model.value.score(batch.column("text"))
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(score), pa.array((score >= 0.5).astype(np.int32))],
                                             ["doc_id", "score", "predicted"])

    return docs.mapInArrow(run, "doc_id long, score double, predicted int")
