"""Byte-level BPE with a public vocabulary: texts to token ids and back.

A text is cut into pre-tokens by the vocabulary's split pattern.  Lookup has two
tiers: a minimal perfect hash finds pre-tokens that are vocabulary entries as a
whole; any other pre-token starts as single bytes in a linked list, whose
neighbours a heap merges in the order of their ranks.
"""

from __future__ import annotations

import base64
import heapq
from collections.abc import Iterable, Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reviewhouse.llm.shared import text_slices

# The split pattern published with the vocabulary, with white space as Unicode defines it.
SPLIT_PATTERN = (r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\p{White_Space}\p{L}\p{N}]+"
                 r"|\p{White_Space}+(?!\P{White_Space})|\p{White_Space}+")


def parse_ranks(lines: Iterable[str]) -> dict[bytes, int]:
    """Vocabulary from lines of a base64 token and its rank."""
    pairs = (line.split() for line in lines)
    return {base64.b64decode(p[0]): int(p[1]) for p in pairs if len(p) == 2}


class PerfectHash:
    """Minimal perfect hash of byte strings: n keys take exactly n slots.

    Keys are dealt to n buckets.  Each bucket of several keys gets the first
    seed that sends all of them to free slots; a single key is given a free slot
    directly, stored as a negative number.
    """

    def __init__(self, ranks: dict[bytes, int]):
        n = self.n = len(ranks)
        buckets: list[list[bytes]] = [[] for _ in range(n)]
        for key in ranks:
            buckets[xxhash.xxh64_intdigest(key) % n].append(key)
        self.keys: list[bytes | None] = [None] * n
        self.seeds = [0] * n
        order = sorted(range(n), key=lambda i: -len(buckets[i]))
        for i in order:
            if len(buckets[i]) < 2:
                break
            seed, slots = 0, []
            while not slots:
                seed += 1
                slots = [xxhash.xxh64_intdigest(key, seed) % n for key in buckets[i]]
                if len(set(slots)) < len(slots) or any(self.keys[s] is not None for s in slots):
                    slots = []
            self.seeds[i] = seed
            for s, key in zip(slots, buckets[i]):
                self.keys[s] = key
        free = (s for s in range(n) if self.keys[s] is None)
        for i in order:
            if len(buckets[i]) == 1:
                s = next(free)
                self.keys[s], self.seeds[i] = buckets[i][0], -s - 1
        self.ranks = [ranks[key] for key in self.keys]

    def rank(self, key: bytes) -> int | None:
        seed = self.seeds[xxhash.xxh64_intdigest(key) % self.n]
        slot = -seed - 1 if seed < 0 else xxhash.xxh64_intdigest(key, seed) % self.n
        return self.ranks[slot] if self.keys[slot] == key else None


class ByteBpe:
    """Encoder and decoder for one vocabulary; holds every single byte as a token."""

    def __init__(self, ranks: dict[bytes, int], pattern: str = SPLIT_PATTERN, remembered: int = 500_000):
        self.table = PerfectHash(ranks)
        self.ranks = ranks
        self.pattern = pattern
        self.remembered = remembered
        tokens = [b""] * (max(ranks.values()) + 1)
        for token, i in ranks.items():
            tokens[i] = token
        self.tokens = pa.array(tokens, pa.binary())
        self._start()

    def _start(self) -> None:
        self._split = regex.compile(self.pattern).findall
        self._known: dict[str, tuple[int, ...]] = {}

    def __getstate__(self) -> dict:
        return {k: v for k, v in self.__dict__.items() if k not in ("_split", "_known")}

    def __setstate__(self, state: dict) -> None:
        self.__dict__.update(state)
        self._start()

    def encode_piece(self, piece: bytes) -> tuple[int, ...]:
        whole = self.table.rank(piece)
        return (whole,) if whole is not None else self._merge(piece)

    def _merge(self, piece: bytes) -> tuple[int, ...]:
        n, rank = len(piece), self.ranks.get
        ids = [rank(piece[i:i + 1]) for i in range(n)]
        after, before = list(range(1, n + 2)), list(range(-1, n))
        heap: list[tuple[int, int, int, int]] = []

        def offer(left: int, middle: int) -> None:
            end = after[middle]
            if (r := rank(piece[left:end])) is not None:
                heapq.heappush(heap, (r, left, middle, end))

        for i in range(n - 1):
            offer(i, i + 1)
        while heap:
            merged, left, middle, end = heapq.heappop(heap)
            if after[left] != middle or after[middle] != end:
                continue  # one of the two parts has been merged meanwhile
            after[left], after[middle], ids[left] = end, -1, merged
            if end < n:
                before[end] = left
                offer(left, end)
            if left > 0:
                offer(before[left], left)
        return tuple(ids[i] for i in range(n) if after[i] > 0)

    def _ids(self, text: str) -> list[tuple[int, ...]]:
        known = self._known
        pieces = self._split(text)
        for piece in set(pieces).difference(known):
            if len(known) >= self.remembered:
                known = self._known = {p: known[p] for p in set(pieces) if p in known}
            known[piece] = self.encode_piece(piece.encode())
        return [known[p] for p in pieces]

    def encode(self, texts: pa.Array) -> pa.ListArray:
        """Token ids of each text; NULL counts as empty."""
        ids, offsets = [np.empty(0, np.int32)], [0]
        for text in texts:
            own = np.fromiter(chain.from_iterable(self._ids(text.as_py() or "")), np.int32)
            ids.append(own)
            offsets.append(offsets[-1] + len(own))
        return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), pa.array(np.concatenate(ids)))

    def decode(self, ids: pa.ListArray) -> pa.Array:
        """The bytes that each list of token ids stands for."""
        return join_each(self.tokens, ids)


def join_each(strings: pa.Array, ids: pa.ListArray) -> pa.Array:
    """For each list the concatenation of ``strings[id]``."""
    taken = strings.take(ids.flatten())
    ends = np.concatenate([[0], np.cumsum(pc.fill_null(pc.list_value_length(ids), 0).to_numpy(zero_copy_only=False))])
    _, offsets, data = taken.buffers()
    at = np.frombuffer(offsets, np.int32)[taken.offset:taken.offset + len(taken) + 1] if len(taken) else np.zeros(1, np.int32)
    return pa.Array.from_buffers(pa.binary(), len(ids), [None, pa.py_buffer(at[ends].astype(np.int32)), data])


def encode_texts(docs: DataFrame, bpe: ByteBpe, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``doc_id``, ``ids``, ``n_tokens`` and ``exact`` for every row of ``docs``.

    ``exact`` says that the ids decode to the text's bytes again.  NULL counts
    as an empty text, which has no tokens.  Other columns are not read.
    """
    shared = docs.sparkSession.sparkContext.broadcast(bpe)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_slices(batches):
            ids = shared.value.encode(batch.column("text"))
            exact = pc.equal(shared.value.decode(ids), pc.fill_null(batch.column("text"), "").cast(pa.binary()))
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), ids, ids.value_lengths().cast(pa.int64()), exact],
                                             ["doc_id", "ids", "n_tokens", "exact"])

    texts = docs.select(F.col(id_col).alias("doc_id"), F.col(text_col).alias("text"))
    return texts.mapInArrow(run, f"doc_id {texts.schema['doc_id'].dataType.simpleString()}, ids array<int>, n_tokens long, exact boolean")
