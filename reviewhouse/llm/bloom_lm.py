"""A bigram language model whose counts lie in a log-frequency Bloom filter.

A pair of words seen c times has the level 1 + floor(log2 c), and the filter
holds it once for each level up to its own.  Scoring probes the levels of a pair
in turn until one is missing, which gives its count to within a factor of two.
Pairs are smoothed with exact counts of single tokens.

The corpus is counted in segments of the words' hash range; a pair lies in the
segment of its second word.  A segment has one filter, whatever else the model
holds.  A model that would not fit the size set for broadcasts is dealt out in
shards of whole segments, and each shard adds up its own words' part of every
text's score.  So scores don't depend on the number of shards.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reviewhouse.llm.shared import mix64, saved, split_words, text_slices

BITS_A_LEVEL = 16
PROBES = 6
# The high bits of a pair's key are those of its last word, so both lie in one segment.
SEGMENT_BITS = 20
WORD_BITS = np.uint64((1 << SEGMENT_BITS) - 1 << 64 - SEGMENT_BITS)
START, END = np.uint64(0x9E3779B97F4A7C15), np.uint64(0xC2B2AE3D27D4EB4F)
BASE_WEIGHT = 0.1


def hash_words(words: pa.Array) -> np.ndarray:
    """64-bit hashes of byte strings, eight bytes at a time."""
    if not len(words):
        return np.empty(0, np.uint64)
    words = words.cast(pa.binary())
    at = np.frombuffer(words.buffers()[1], np.int32)[words.offset:words.offset + len(words) + 1].astype(np.int64)
    data = np.append(np.frombuffer(words.buffers()[2], np.uint8)[:at[-1]], np.zeros(8, np.uint8))
    blocks = np.ndarray(len(data) - 7, "<u8", data, strides=(1,))
    start, left = at[:-1], np.diff(at)
    hashes, open_words = mix64(left.astype(np.uint64) + START), np.arange(len(words))
    while len(open_words):
        unused = np.uint64(8) * (8 - np.minimum(left, 8)).astype(np.uint64)
        hashes[open_words] = mix64(hashes[open_words] ^ (blocks[start] << unused)) * np.uint64(0x9FB21C651E98DF25)
        more = left > 8
        open_words, start, left = open_words[more], start[more] + 8, left[more] - 8
    return mix64(hashes)


def pair_keys(before: np.ndarray, word: np.ndarray) -> np.ndarray:
    return mix64(before * np.uint64(0xD6E8FEB86659FD93) + word) & ~WORD_BITS | word & WORD_BITS


def tokens(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(text, word before, word) hashes of every word and of the end that follows the last one."""
    words = split_words(texts)
    n = words.per_row()
    row = np.repeat(np.arange(words.n_rows), n + 1)
    word = np.full(len(row), END)
    word[np.arange(len(words.row)) + words.row] = hash_words(words.vocabulary)[words.code]
    before = np.roll(word, 1)
    before[np.cumsum(n + 1) - n - 1] = START
    return row, before, word


def _summed(keys: np.ndarray, counts: np.ndarray | None = None) -> tuple[np.ndarray, np.ndarray]:
    if counts is None:
        return np.unique(keys, return_counts=True)
    order = np.argsort(keys, kind="stable")
    keys, counts = keys[order], counts[order]
    first = np.flatnonzero(np.append(True, keys[1:] != keys[:-1])) if len(keys) else np.empty(0, np.int64)
    return keys[first], np.add.reduceat(counts, first) if len(first) else counts


def _packed(keys: np.ndarray, counts: np.ndarray) -> list[bytes]:
    """Keys seen once, then the others with their counts."""
    once = counts == 1
    return [keys[once].tobytes(), keys[~once].tobytes(), counts[~once].astype(np.int64).tobytes()]


def _unpacked(once: pa.ChunkedArray, more: pa.ChunkedArray, counts: pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray]:
    one, many = (np.frombuffer(b"".join(x.to_pylist()), np.uint64) for x in (once, more))
    return np.append(one, many), np.append(np.ones(len(one), np.int64), np.frombuffer(b"".join(counts.to_pylist()), np.int64))


PACKED = ("words_once", "words", "word_counts", "pairs_once", "pairs", "pair_counts")


def count_corpus(texts: DataFrame, segment_bytes: int = 16 << 20) -> tuple[DataFrame, int]:
    """Counts of all tokens and pairs and the pairs' filter, in one row for each segment of the words' range.

    There are as many segments, a power of two, as the corpus has ``segment_bytes``;
    the second result is that power.  Segments without words have no row.
    """
    size = texts.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    bits = min(SEGMENT_BITS, int(np.ceil(np.log2(max(size / segment_bytes, 2)))))
    shift = np.uint64(64 - bits)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_slices(batches, max_bytes=8 << 20):
            _, before, word = tokens(batch.column("text"))
            grams = [_summed(word), _summed(pair_keys(before, word))]
            cuts = [np.searchsorted(k >> shift, np.arange((1 << bits) + 1)) for k, _ in grams]
            rows = [[i, *(x for (k, n), c in zip(grams, cuts) for x in _packed(k[c[i]:c[i + 1]], n[c[i]:c[i + 1]]))]
                    for i in range(1 << bits) if cuts[0][i] < cuts[0][i + 1]]
            if rows:
                yield pa.RecordBatch.from_arrays([pa.array(x) for x in zip(*rows)], ["segment", *PACKED])

    def merge(table: pa.Table) -> pa.Table:
        words, pairs = (_summed(*_unpacked(*(table[c] for c in columns))) for columns in (PACKED[:3], PACKED[3:]))
        row = [table["segment"][0].as_py(), words[0].tobytes(), words[1].tobytes(), build_filter(*pairs), len(words[0]), int(words[1].sum())]
        return pa.table([[x] for x in row], ["segment", "words", "counts", "filter", "n_words", "n_tokens"])

    packed = "segment long, " + ", ".join(f"{c} binary" for c in PACKED)
    segments = texts.mapInArrow(count, packed).groupBy("segment").applyInArrow(
        merge, "segment long, words binary, counts binary, filter binary, n_words long, n_tokens long")
    return segments, bits


def _bit(keys: np.ndarray, level: int, probe: int, size: np.ndarray) -> np.ndarray:
    """Where one probe looks for keys at a level in filters of ``size`` bits."""
    first = mix64(keys + np.full(1, level, np.uint64) * START)
    return ((first + np.uint64(probe) * (mix64(first) | np.uint64(1))) % size).astype(np.int64)


def build_filter(keys: np.ndarray, counts: np.ndarray) -> bytes:
    """The log-frequency filter of one segment."""
    levels = np.floor(np.log2(counts)).astype(np.int64) + 1 if len(counts) else counts
    held = np.zeros(-(-max(int(levels.sum()), 1) * BITS_A_LEVEL // 8) * 8, bool)
    for level in range(1, int(levels.max(initial=0)) + 1):
        for probe in range(PROBES):
            held[_bit(keys[levels >= level], level, probe, np.uint64(len(held)))] = True
    return np.packbits(held, bitorder="little").tobytes()


@dataclass
class Shard:
    """The counts of the words that belong to one shard, and the filter of the pairs that end in them."""

    number: int
    shards: int
    bits: int
    words: np.ndarray
    counts: np.ndarray
    filters: np.ndarray
    starts: np.ndarray
    n_tokens: int
    n_kinds: int
    n_texts: int
    strength: float

    def _pair_counts(self, keys: np.ndarray) -> np.ndarray:
        if not len(keys):
            return np.zeros(0)
        segment = (keys >> np.uint64(64 - self.bits)).astype(np.int64)
        start = self.starts[segment]
        size = ((self.starts[segment + 1] - start) * 8).astype(np.uint64)
        count, asked, level = np.zeros(len(keys)), np.arange(len(keys)), 0
        while len(asked):
            level += 1
            for i in range(PROBES):
                # Each probe only for the pairs that all earlier ones have found.
                bit = _bit(keys[asked], level, i, size[asked])
                asked = asked[self.filters[start[asked] + (bit >> 3)] >> (bit & 7).astype(np.uint8) & 1 == 1]
            count[asked] = (2 ** (level - 1) + 2 ** level - 1) / 2
        return count

    def score(self, texts: pa.Array) -> dict[str, np.ndarray]:
        """This shard's part of each text's counts and log10 probabilities."""
        row, before, word = tokens(texts)
        own = (word >> np.uint64(64 - self.bits)) % np.uint64(self.shards) == self.number
        row, before, word = row[own], before[own], word[own]
        at = np.minimum(np.searchsorted(self.words, word), max(len(self.words) - 1, 0))
        seen = np.where(self.words[at] == word, self.counts[at], 0).astype(float) if len(self.words) else np.zeros(len(word))
        base = (seen + BASE_WEIGHT) / (self.n_tokens + BASE_WEIGHT * (self.n_kinds + 1))
        pairs = np.zeros(len(word))
        known = np.flatnonzero(seen)  # a pair with an unknown word can't have been seen
        pairs[known] = np.minimum(self._pair_counts(pair_keys(before[known], word[known])), seen[known])
        model = np.log10(pairs + self.strength * base)
        # The word's count as the context of the next token belongs to this shard too; the end has no next token.
        context = np.where(word == END, 0.0, np.log10(seen + self.strength))

        def summed(of_token: np.ndarray) -> np.ndarray:
            return np.bincount(row, weights=of_token, minlength=len(texts))

        start = np.log10(self.n_texts + self.strength) if self.number == 0 else 0.0
        return {"n_tokens": summed(np.ones(len(row))), "n_known": summed(seen > 0), "base_score": summed(np.log10(base)),
                "score": summed(model - context) - start}


def load_shard(segments: DataFrame, bits: int, number: int, shards: int, totals: tuple[int, int], n_texts: int, strength: float,
               part_bytes: int = 32 << 20) -> Shard:
    """Gather one shard of the model on the driver, in parts; its size is bounded by the number of shards."""
    own = segments.where(F.col("segment") % shards == number)
    sizes = {r[0]: r[1:] for r in own.select("segment", "n_words", F.length("filter")).orderBy("segment").collect()}
    n_words, n_bytes = (np.zeros((1 << bits) + 1, np.int64) for _ in range(2))
    for segment, (n, filter_bytes) in sizes.items():
        n_words[segment + 1], n_bytes[segment + 1] = n, filter_bytes
    first, starts = np.cumsum(n_words), np.cumsum(n_bytes)
    # Filled part by part, so that the driver holds the model only once.
    words, filters = np.empty(first[-1], np.uint64), np.empty(starts[-1], np.uint8)
    counts = np.empty(first[-1], np.uint32 if totals[0] < 1 << 32 else np.uint64)
    parts: dict[int, list[int]] = {}
    for segment in sizes:
        parts.setdefault(int(16 * first[segment] + starts[segment]) // part_bytes, []).append(segment)
    for part in parts.values():
        for batch in own.where(F.col("segment").between(part[0], part[-1])).select("segment", "words", "counts", "filter").toArrow().to_batches():
            for segment, *held in zip(*batch.columns):
                i = segment.as_py()
                w, n, f = (np.frombuffer(x.as_buffer(), kind) for x, kind in zip(held, (np.uint64, np.int64, np.uint8)))
                words[first[i]:first[i + 1]], counts[first[i]:first[i + 1]], filters[starts[i]:starts[i + 1]] = w, n, f
    return Shard(number, shards, bits, words, counts, filters, starts, *totals, n_texts, strength)


def score_texts(docs: DataFrame, corpus: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                strength: float = 2000.0, max_model_bytes: int = 256 << 20) -> DataFrame:
    """Score every whole text of ``docs`` by a model of all texts of ``corpus``.

    Returns ``doc_id``, ``n_tokens`` (words and one end), ``n_known`` (those
    that the corpus has), ``train_tokens``, ``base_score`` (log10 probability by
    smoothed counts of single tokens) and ``score`` (by the bigram model).  A to
    Z are lower-cased.  ``strength`` is the number of tokens that the single
    counts weigh against those of a context.  A NULL text is an empty one; an
    empty corpus makes every token unknown.  Other columns are not read.
    """
    docs = docs.select(F.col(id_col).alias("doc_id"), F.coalesce(text_col, F.lit("")).alias("text"))
    corpus = corpus.select(F.coalesce(text_col, F.lit("")).alias("text"))
    segments, bits = count_corpus(corpus)
    segments = saved(segments, "gram-counts")
    kinds, train_tokens, filter_bytes = (x or 0 for x in segments.agg(F.sum("n_words"), F.sum("n_tokens"), F.sum(F.length("filter"))).first())
    shards = max(1, -(-(12 * kinds + filter_bytes) // max_model_bytes))
    n_texts = corpus.count()
    id_type = docs.schema["doc_id"].dataType.simpleString()
    numbers = ("n_tokens", "n_known", "base_score", "score")
    parts = []
    for number in range(shards):
        shard = docs.sparkSession.sparkContext.broadcast(
            load_shard(segments, bits, number, shards, (train_tokens, kinds), n_texts, strength))

        def run(batches: Iterator[pa.RecordBatch], shard=shard) -> Iterator[pa.RecordBatch]:
            for batch in text_slices(batches, max_bytes=1 << 20):
                scores = shard.value.score(batch.column("text"))
                yield pa.RecordBatch.from_arrays(
                    [batch.column("doc_id"), batch.column("text_hash"), *(pa.array(scores[c], pa.float64()) for c in numbers)],
                    ["doc_id", "text_hash", *numbers])

        part = docs.withColumn("text_hash", F.xxhash64("text")).mapInArrow(
            run, f"doc_id {id_type}, text_hash long, " + ", ".join(f"{c} double" for c in numbers))
        if shards > 1:  # one shard at a time, so that no task holds several
            part = saved(part, "shard-scores")
            shard.unpersist()
        parts.append(part)
    scored = parts[0]
    if shards > 1:
        for part in parts[1:]:
            scored = scored.unionByName(part)
        # Rows repeated under one id have equal parts; they are summed once and repeated again.
        rows = F.count("*") / shards
        scored = scored.groupBy("doc_id", "text_hash").agg(*((F.sum(c) / rows).alias(c) for c in numbers), rows.cast("int").alias("rows")) \
            .withColumn("copy", F.explode(F.sequence(F.lit(1), F.col("rows"))))
    return scored.select("doc_id", F.round("n_tokens").cast("long").alias("n_tokens"), F.round("n_known").cast("long").alias("n_known"),
                         F.lit(train_tokens).cast("long").alias("train_tokens"), "base_score", "score")
