"""Quality rules: statistics of whole texts, and isolation forests that find unusual ones.

A forest splits random samples of documents at random values; a document that
few splits set apart is unusual.  Each rule's rate has a forest of its own, and
labelled documents decide how short a path has to be for a document to go.  So
a rate that is unusual in good documents too, like repeated lines, costs none.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reviewhouse.llm.shared import Words, saved, split_words, text_slices

WINDOW = 8
COUNTS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
MORE_COUNTS = ("n_chars", "n_upper", "n_echoes", "n_lines")
RATES = ("symbols", "capitals", "echoes", "repeated_lines", "repeated_windows", "word_length")


def _code_points(strings: pa.Array) -> np.ndarray:
    return pc.fill_null(pc.utf8_length(strings), 0).to_numpy(zero_copy_only=False)


def _repeated_window_words(words: Words) -> np.ndarray:
    """Words in windows of ``WINDOW`` words that their text has twice or more, per text.

    Numbers for runs of 1, 2, 4 and 8 words are built from those of half the
    length, so equal numbers mean equal words.
    """
    run, row, size = words.code, words.row, 1
    while size < WINDOW:
        if len(run) <= size:
            return np.zeros(words.n_rows, np.int64)
        run = pd.factorize(run[:-size] * (run.max() + 1) + run[size:])[0].astype(np.int64)
        size *= 2
    inside = row[:len(run)] == row[WINDOW - 1:]
    key = pd.factorize((run * words.n_rows + row[:len(run)])[inside])[0]
    if not len(key):
        return np.zeros(words.n_rows, np.int64)
    starts = np.flatnonzero(inside)[np.bincount(key)[key] > 1]
    covered = np.zeros(len(row) + 1, np.int64)
    np.add.at(covered, starts, 1)
    np.add.at(covered, starts + WINDOW, -1)
    return np.bincount(row[np.cumsum(covered[:-1]) > 0], minlength=words.n_rows)


def _repeated_lines(texts: pa.Array) -> np.ndarray:
    """Per text the lines with a word that equal an earlier line."""
    lists = pc.split_pattern(texts, "\n")
    lines = lists.flatten()
    row = np.repeat(np.arange(len(texts)), pc.list_value_length(lists).to_numpy(zero_copy_only=False))
    real = pc.greater(pc.binary_length(pc.ascii_trim_whitespace(lines)), 0)
    code = lines.filter(real).dictionary_encode().indices.to_numpy(zero_copy_only=False).astype(np.int64)
    row = row[real.to_numpy(zero_copy_only=False)]
    again = pd.Series(code * len(texts) + row).duplicated().to_numpy()
    return np.bincount(row[again], minlength=len(texts))


def rule_counts(texts: pa.Array) -> dict[str, np.ndarray]:
    """The counts named in ``COUNTS`` and ``MORE_COUNTS`` for each text; NULL counts as empty."""
    texts = pc.fill_null(texts, "")
    words = split_words(texts, lower=False)
    of_word = _code_points(words.vocabulary)

    def matching(pattern: str) -> np.ndarray:
        return pc.count_substring_regex(texts, pattern).to_numpy(zero_copy_only=False)

    echo = np.flatnonzero((words.code[1:] == words.code[:-1]) & (words.row[1:] == words.row[:-1])) + 1
    counts = {"n_words": words.per_row(), "word_chars": np.bincount(words.row, weights=of_word[words.code], minlength=len(texts)),
              "n_symbols": matching("[#*$%&|<>]"), "n_dup_lines": _repeated_lines(texts), "n_repeat_words": _repeated_window_words(words),
              "n_chars": _code_points(texts), "n_upper": matching("[A-Z]"),
              "n_echoes": np.bincount(words.row[echo], minlength=len(texts)), "n_lines": matching("\n") + 1}
    return {k: v.astype(np.int64) for k, v in counts.items()}


def count_rules(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``doc_id`` and ``rule_counts`` of every whole text."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_slices(batches):
            counts = rule_counts(batch.column("text"))
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), *map(pa.array, counts.values())], ["doc_id", *counts])

    return docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).alias("text")).mapInArrow(
        run, "doc_id long, " + ", ".join(f"{c} long" for c in COUNTS + MORE_COUNTS))


def statistics(counts: pd.DataFrame) -> np.ndarray:
    """The rates named in ``RATES``: of all words, for capitals of all characters, for repeated lines of all lines."""
    words = np.maximum(counts["n_words"], 1)
    return np.column_stack([counts["n_symbols"] / words, counts["n_upper"] / np.maximum(counts["n_chars"], 1), counts["n_echoes"] / words,
                            counts["n_dup_lines"] / counts["n_lines"], counts["n_repeat_words"] / words, counts["word_chars"] / words])


def _usual_path(n: np.ndarray | int) -> np.ndarray:
    """Mean path length of an unsuccessful search among ``n`` values in a random tree."""
    n = np.asarray(n, float)
    return np.where(n > 2, 2 * (np.log(np.maximum(n - 1, 1)) + 0.5772156649) - 2 * (n - 1) / np.maximum(n, 1), (n == 2) * 1.0)


class IsolationForest:
    """Random trees, each stored as arrays over the nodes of a full binary tree.

    Each tree sees few rows, so that bad documents of one kind don't hide each other.
    """

    def __init__(self, sample: np.ndarray, trees: int = 100, tree_rows: int = 32, seed: int = 7):
        rng = np.random.default_rng(seed)
        self.tree_rows = min(tree_rows, len(sample))
        self.depth = max(1, int(np.ceil(np.log2(max(self.tree_rows, 2)))))
        nodes = 2 ** (self.depth + 1)
        self.column = np.zeros((trees, nodes), np.int8)
        self.value = np.full((trees, nodes), np.nan)  # not a number: a leaf
        self.path = np.zeros((trees, nodes))
        for t in range(trees):
            self._grow(t, 1, sample[rng.choice(len(sample), self.tree_rows, replace=False)], 0, rng)

    def _grow(self, tree: int, node: int, rows: np.ndarray, depth: int, rng: np.random.Generator) -> None:
        low, high = (rows.min(0), rows.max(0)) if len(rows) else (np.zeros(1), np.zeros(1))
        varied = np.flatnonzero(high > low)
        if depth == self.depth or not len(varied):
            self.path[tree, node] = depth + _usual_path(len(rows))
            return
        column = rng.choice(varied)
        value = rng.uniform(low[column], high[column])
        self.column[tree, node], self.value[tree, node] = column, value
        right = rows[:, column] > value
        self._grow(tree, 2 * node, rows[~right], depth + 1, rng)
        self._grow(tree, 2 * node + 1, rows[right], depth + 1, rng)

    def score(self, x: np.ndarray) -> np.ndarray:
        """From 0 to 1; texts that few splits set apart score high."""
        total = np.zeros(len(x))
        for column, value, path in zip(self.column, self.value, self.path):
            node = np.ones(len(x), np.int64)
            for _ in range(self.depth):
                split = value[node]
                node = np.where(np.isnan(split), node, 2 * node + (x[np.arange(len(x)), column[node]] > split))
            total += path[node]
        return 2.0 ** -(total / len(self.path) / max(float(_usual_path(self.tree_rows)), 1e-9))


def best_threshold(marks: pd.DataFrame, keep_weight: float) -> float:
    """The score from which on documents go, by counts ``n`` of labelled ones per ``score`` and ``quality``.

    Loses the fewest labels, where a good document lost counts ``keep_weight`` times a bad one kept.
    """
    table = marks.pivot_table(index="score", columns="quality", values="n", aggfunc="sum", fill_value=0).sort_index()
    good, bad = (table[q].to_numpy(float) if q in table else np.zeros(len(table)) for q in (1, 0))
    lost = np.append(good[::-1].cumsum()[::-1], 0) * keep_weight + np.append(0, bad.cumsum())
    scores = np.append(table.index.to_numpy(float), np.inf)
    best = np.flatnonzero(lost == lost.min())
    # In the middle of a gap between good and bad scores.
    at = best[-1]
    return float((scores[at - 1] + scores[at]) / 2) if 0 < at < len(scores) - 1 else float(scores[at])


def limits_of(scored: DataFrame, keep_weight: float) -> dict[str, float]:
    """For each rate that tells bad documents from good ones, the score from which on documents go.

    ``scored`` has a score for each of ``RATES`` and ``quality``.  The rate that
    rids the most bad documents comes first, and the next ones are judged by
    what it leaves, so none costs good documents for bad ones already gone.
    """
    limits: dict[str, float] = {}
    each = F.explode(F.array(*(F.struct(F.lit(r).alias("rate"), F.col(r).alias("score")) for r in RATES))).alias("of")
    while len(limits) < len(RATES):
        # Scores have three places, so there are few groups whatever the number of documents.
        marks = scored.select("quality", each).groupBy("of.rate", "of.score", "quality").agg(F.count("*").alias("n")).toPandas()
        best = (0.0, "", 0.0)
        for rate, of_rate in marks[~marks["rate"].isin(list(limits))].sort_values(["rate", "score"]).groupby("rate"):
            limit = best_threshold(of_rate, keep_weight)
            gone = of_rate[of_rate["score"] >= limit]
            best = max(best, (float((gone["n"] * np.where(gone["quality"] == 0, 1, -keep_weight)).sum()), rate, limit))
        if not best[0]:
            break
        limits[best[1]] = best[2]
        scored = scored.where(F.col(best[1]) < best[2])
    return limits


def judge_quality(docs: DataFrame, labelled: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                  sample_rows: int = 20_000, keep_weight: float = 2.0, seed: int = 7) -> DataFrame:
    """The counts of ``COUNTS``, ``base_failed``, ``kept``, ``anomaly`` and ``unusual`` for every document.

    ``base_failed``: under 20 words, or over 30 % of them in repeated windows.
    Other documents stay if the score of each rate is below its limit, set by
    all ``labelled`` ones (``doc_id``, ``quality`` 0 or 1); without labels all of
    them stay.  ``anomaly`` is the highest score, and ``unusual`` names the rates
    that reach their limit.  The forests are fitted on about ``sample_rows`` documents chosen
    by a hash of the id, and judge every document.  NULL texts have no words
    and fail.  Other columns are not read.
    """
    counts = saved(count_rules(docs, id_col, text_col), "rule-counts")
    failed = (F.col("n_words") < 20) | (100 * F.col("n_repeat_words") > 30 * F.col("n_words"))
    judged = counts.where(~failed)
    share = min(1.0, sample_rows / max(judged.count(), 1))
    drawn = F.pmod(F.xxhash64("doc_id", F.lit(seed)), F.lit(1_000_000)) / 1e6
    # Sorted, so that a rerun grows the same trees.
    sample = statistics(judged.where(drawn < share).toPandas().sort_values(["doc_id", *COUNTS]))
    forests = counts.sparkSession.sparkContext.broadcast(
        [IsolationForest(sample[:, [i]], seed=seed + i) for i in range(len(RATES))] if len(sample) > 1 else None)

    def run(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            rates = statistics(frame)
            yield frame.assign(**{rate: forests.value[i].score(rates[:, [i]]).round(3) if forests.value else 0.0 for i, rate in enumerate(RATES)})

    columns = [f"{f.name} long" for f in counts.schema] + [f"{rate} double" for rate in RATES]
    scored = saved(counts.mapInPandas(run, ", ".join(columns)), "rule-scores")
    limits = limits_of(scored.where(~failed).join(labelled.where("quality in (0, 1)").select("doc_id", "quality"), "doc_id"), keep_weight)
    unusual = F.array_compact(F.array(*(F.when(F.col(rate) >= limit, rate) for rate, limit in limits.items()))).cast("array<string>")
    return scored.select("doc_id", *COUNTS, failed.alias("base_failed"), (~failed & (F.size(unusual) == 0)).alias("kept"),
                         F.greatest(*RATES).alias("anomaly"), unusual.alias("unusual"))
