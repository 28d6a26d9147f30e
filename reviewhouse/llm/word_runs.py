"""Periodic runs: stretches of words that repeat with a fixed period at least three times.

The suffixes of each text are sorted, and the intervals of suffixes that share a
prefix are visited from the deepest up.  Two occurrences of a prefix of l words at
distance q that differ in the word before and in the word after form a maximal
pair.  If q is at most half of l, the pair is exactly a run of l + q words with the
period q, so nothing has to be extended afterwards.

An interval keeps its occurrences in text order, each with the class of its left
word.  If two occurrences lie within half of l, all between them are multiples of
the smallest period apart.  So the smallest period shows between neighbours, and
only neighbours of different classes are compared when intervals are joined.
"""

from __future__ import annotations

from bisect import bisect_left, insort
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reviewhouse.llm.shared import split_words, text_slices


def _dense(keys: np.ndarray) -> np.ndarray:
    """Ranks from 1; equal keys have equal ranks."""
    order = np.argsort(keys, kind="stable")
    new = np.ones(len(keys), np.int64)
    new[1:] = keys[order[1:]] != keys[order[:-1]]
    ranks = np.empty(len(keys), np.int64)
    ranks[order] = np.cumsum(new)
    return ranks


def _doubled(ranks: np.ndarray, width: int) -> np.ndarray:
    """Ranks of windows of twice the ``width`` that ``ranks`` stand for."""
    after = np.zeros(len(ranks), np.int64)
    after[:-width or None] = ranks[width:]
    return _dense(ranks * (len(ranks) + 1) + after)


def _repeats(ranks: np.ndarray) -> np.ndarray:
    return np.bincount(ranks)[ranks] > 1


class _RunFinder:
    """Collects runs while the intervals of one text's suffixes are joined."""

    def __init__(self, left: list[int], min_words: int, repeats: int):
        self.left, self.min_words, self.repeats = left, min_words, repeats
        self.found: dict[tuple[int, int], int] = {}

    def _pair(self, a: int, b: int, depth: int) -> None:
        period = b - a
        if (self.repeats - 1) * period <= depth >= self.min_words - period and self.left[a] != self.left[b]:
            key = (a, depth + period)
            # Multiples of the period bound the same stretch.
            self.found[key] = min(period, self.found.get(key, period))

    def _join(self, many: list[int], few: list[int], depth: int) -> list[int]:
        """One list of the occurrences below two branches of the interval at ``depth``."""
        if len(many) < len(few):
            many, few = few, many
        for x in few:
            i = bisect_left(many, x)
            if i:
                self._pair(many[i - 1], x, depth)
            if i < len(many):
                self._pair(x, many[i], depth)
        if len(few) * 16 < len(many):
            for x in few:
                insort(many, x)
        else:
            many += few
            many.sort()
        return many

    def visit(self, suffixes: list[int], shared: list[int], least: int) -> None:
        """Join the intervals of sorted suffixes bottom-up; ``shared[i]`` words are common to suffixes i and i + 1."""
        open_intervals: list[tuple[int, list[int]]] = []
        for suffix, depth in zip(suffixes, shared):
            below = [suffix]
            while open_intervals and open_intervals[-1][0] > depth:
                deeper, others = open_intervals.pop()
                below = self._join(others, below, deeper)
            if open_intervals and open_intervals[-1][0] == depth:
                open_intervals[-1] = depth, self._join(open_intervals[-1][1], below, depth)
            elif depth >= least:
                open_intervals.append((depth, below))


def find_runs(row: np.ndarray, code: np.ndarray, min_words: int = 24, repeats: int = 3) -> np.ndarray:
    """(start, length, period) of every run, by start and period; starts count from the first word of all texts.

    ``row`` is the text of each word and ascends, ``code`` stands for the word.
    """
    least = -(-min_words * (repeats - 1) // repeats)  # no shorter prefix can belong to a run
    none = np.empty((0, 3), np.int64)
    if not len(code):
        return none
    # Words of different texts have different ranks, so no window matches across texts.
    levels, width = [_dense(row * (code.max() + 1) + code)], 1
    while 2 * width <= least:
        levels.append(_doubled(levels[-1], width))
        width *= 2
    texts = np.unique(row[_repeats(levels[-1])])
    if not len(texts):
        return none
    place = np.flatnonzero(np.isin(row, texts))
    levels = [ranks[place] for ranks in levels]
    levels[-1] = _dense(levels[-1])
    while _repeats(levels[-1]).any():
        levels.append(_doubled(levels[-1], width))
        width *= 2
    order = np.argsort(levels[-1])
    a, b, shared = order[:-1], order[1:], np.zeros(len(order), np.int64)
    for level in range(len(levels) - 1, -1, -1):
        ranks = np.append(levels[level], [0, -1])
        same = ranks[np.minimum(a + shared[:-1], len(order))] == ranks[np.minimum(b + shared[:-1], len(order) + 1)]
        shared[:-1] += same << level
    finder = _RunFinder(np.append(0, levels[0][:-1]).tolist(), min_words, repeats)
    near = shared >= least
    use = near | np.append(False, near[:-1])
    finder.visit(order[use].tolist(), shared[use].tolist(), least)
    runs = np.array([(place[start], length, period) for (start, length), period in finder.found.items()], np.int64).reshape(-1, 3)
    return runs[np.lexsort((runs[:, 2], runs[:, 0]))]


def collapse_runs(docs: DataFrame, min_words: int = 24, repeats: int = 3, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Find the periodic runs of every whole text and keep one period of each.

    A run is a stretch of at least ``min_words`` words that holds its smallest
    period ``repeats`` times or more (three at least) and can't be extended.
    Words are parted by space and U+0009 to U+000D and compared exactly.  Returns
    ``doc_id``, ``n_words``, ``runs`` (start, length and period in words, by start
    and period) and ``collapsed``: the words that no run contains after its first
    period, joined by single spaces.  A NULL text has no words.  Rows that share
    an id are judged one by one; other columns are not read.
    """
    if repeats < 3:
        raise ValueError("a run must hold its period three times at least")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_slices(batches):
            words = split_words(batch.column("text"), lower=False)
            n = words.per_row()
            ends = np.cumsum(n)
            runs = find_runs(words.row, words.code, min_words, repeats)
            start, length, period = runs.T
            covered = np.zeros(len(words.code) + 1, np.int64)
            np.add.at(covered, start + period, 1)
            np.add.at(covered, start + length, -1)
            kept = np.cumsum(covered[:-1]) == 0
            cuts = np.append(0, np.cumsum(np.bincount(words.row[kept], minlength=len(n)))).astype(np.int32)
            collapsed = pc.binary_join(pa.ListArray.from_arrays(cuts, words.vocabulary.take(pa.array(words.code[kept]))), " ")
            text = words.row[start]
            fields = pa.StructArray.from_arrays([pa.array(x) for x in (start - (ends - n)[text], length, period)], ["start", "length", "period"])
            cuts = np.append(0, np.cumsum(np.bincount(text, minlength=len(n)))).astype(np.int32)
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(n), pa.ListArray.from_arrays(cuts, fields), collapsed],
                                             ["doc_id", "n_words", "runs", "collapsed"])

    docs = docs.select(F.col(id_col).alias("doc_id"), F.col(text_col).alias("text"))
    return docs.mapInArrow(run, f"doc_id {docs.schema['doc_id'].dataType.simpleString()}, n_words long, "
                                "runs array<struct<start: long, length: long, period: long>>, collapsed string")
