"""Ranked lexical search over K2-treaps.

Documents are indexed in blocks.  A block is a grid of terms by documents whose
cells hold impacts: how much one occurrence pattern adds to a score, before the
term's weight.  The grid is halved both ways again and again; a non-empty quarter
is one node with a four-bit mask of its own quarters and the greatest impact in
it.  A search follows the rows of all its terms down at once.  The weighted
maxima bound what any document of a range can score, so the most promising ranges
are split first, and ranges that can't reach the best k are never opened.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from reviewhouse.llm.shared import Words, saved, split_words, text_slices

# Bytes between terms become spaces and A to Z small letters; all of a non-ASCII character belongs to a term.
TERM_BYTES = bytes(i if i > 127 or chr(i).isalnum() else 32 for i in range(256)).lower()

# By mask and quarter: how many quarters with a lower number exist, or -1 if this one doesn't.
QUARTER = np.array([[(mask & (1 << q) - 1).bit_count() if mask >> q & 1 else -1 for q in range(4)] for mask in range(16)])


def split_terms(texts: pa.Array) -> Words:
    """Maximal runs of ASCII letters, digits and non-ASCII characters, with A to Z lower-cased; NULL has none."""
    texts = pc.fill_null(texts, "")
    if not len(texts):
        return split_words(texts)
    at = np.frombuffer(texts.buffers()[1], np.int32)[texts.offset:texts.offset + len(texts) + 1]
    held = pa.py_buffer((texts.buffers()[2] or pa.py_buffer(b""))[at[0]:at[-1]].to_pybytes().translate(TERM_BYTES))
    return split_words(pa.StringArray.from_buffers(len(texts), pa.py_buffer(at - at[0]), held), lower=False)


def corpus_size(texts: DataFrame) -> tuple[int, int]:
    """(documents with a term, terms with repeats) of the one column of ``texts``."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_slices(batches):
            n = split_terms(batch.column("text")).per_row()
            yield pa.RecordBatch.from_arrays([pa.array([int(x)]) for x in ((n > 0).sum(), n.sum())], ["documents", "terms"])

    n = texts.mapInArrow(count, "documents long, terms long").agg(F.sum("documents"), F.sum("terms")).first()
    return n[0] or 0, n[1] or 0


@dataclass
class Treap:
    """One block's grid: for each depth the nodes' masks and greatest impacts, and where their quarters begin."""

    masks: list[np.ndarray]
    greatest: list[np.ndarray]

    @staticmethod
    def nodes(row: np.ndarray, column: np.ndarray, impact: np.ndarray) -> tuple[list[np.ndarray], list[np.ndarray]]:
        """Masks and greatest impacts for the cells of a non-empty grid, each given once."""
        depth = int(max(row.max(), column.max(), 1)).bit_length()
        code = np.zeros(len(row), np.int64)
        for bit in range(depth):
            code |= (row >> bit & 1) << 2 * bit + 1 | (column >> bit & 1) << 2 * bit
        order = np.argsort(code)
        code, masks, greatest = code[order], [], [impact[order].astype(np.int32)]
        for _ in range(depth):
            first = np.flatnonzero(np.append(True, code[1:] >> 2 != code[:-1] >> 2))
            masks.append(np.bitwise_or.reduceat(1 << (code & 3), first).astype(np.uint8))
            greatest.append(np.maximum.reduceat(greatest[-1], first))
            code = code[first] >> 2
        return masks[::-1], greatest[::-1]

    def __post_init__(self):
        # One more node at each depth stands for an empty quarter.
        quarters = [QUARTER.max(1)[m] + 1 for m in self.masks]
        self.first = [np.append(np.cumsum(n, dtype=np.int32) - n, 0).astype(np.int32) for n in quarters]
        self.masks = [np.append(m, np.uint8(0)) for m in self.masks]
        self.greatest = [np.append(g, np.int32(0)) for g in self.greatest]

    def search(self, rows: np.ndarray, weights: np.ndarray, k: int, least: int = 1) -> tuple[np.ndarray, np.ndarray]:
        """(columns, scores) of all documents that may be among the best ``k`` of at least ``least``, ties included."""
        height = len(self.masks)
        waiting: dict[int, tuple[np.ndarray, np.ndarray, np.ndarray]] = {
            0: (np.zeros(1, np.int64), np.zeros((1, len(rows)), np.int64), self.greatest[0][:1] * weights.sum())}
        columns, scores, width = np.empty(0, np.int64), np.empty(0, np.int64), 32
        while waiting:
            depth = max(waiting, key=lambda d: waiting[d][2].max())
            column, nodes, bound = waiting.pop(depth)
            if bound.max() < least:
                break
            open_ranges = np.flatnonzero(bound >= least)
            if len(open_ranges) > width:
                open_ranges = open_ranges[np.argsort(-bound[open_ranges])]
                later = open_ranges[width:]
                waiting[depth] = column[later], nodes[later], bound[later]
                open_ranges = open_ranges[:width]
                width *= 2
            nodes, column = nodes[open_ranges], column[open_ranges]
            masks, first = self.masks[depth][nodes], self.first[depth][nodes]
            below = self.greatest[depth + 1]
            halves = []
            for half in (0, 1):
                place = QUARTER[masks, (rows >> height - 1 - depth & 1) * 2 + half]
                child = np.where(place < 0, len(below) - 1, first + place)
                bound = below[child] @ weights
                use = bound >= least
                halves.append((2 * column[use] + half, child[use], bound[use]))
            column, nodes, bound = (np.concatenate(x) for x in zip(*halves))
            if depth + 1 < height:
                if depth + 1 in waiting:
                    column, nodes, bound = (np.concatenate(x) for x in zip((column, nodes, bound), waiting[depth + 1]))
                if len(column):
                    waiting[depth + 1] = column, nodes, bound
                continue
            columns, scores = np.append(columns, column), np.append(scores, bound)
            if len(scores) > k:
                least = max(least, int(np.partition(scores, -k)[-k]))
                columns, scores = columns[scores >= least], scores[scores >= least]
        return columns, scores


# A block takes some megabytes, and a task holds all blocks of a file in memory.
BLOCKS_PER_FILE = 4
BLOCK = "ids array<{id}>, terms array<string>, documents array<int>, masks array<binary>, greatest array<binary>"


def build_index(docs: DataFrame, n_docs: int, n_terms: int, block_bytes: int = 4 << 20) -> DataFrame:
    """One row for each block of about ``block_bytes`` of text; ``docs`` has ``doc_id`` and ``text``.

    A block lists its documents by length, so that ranges hold documents alike,
    and its terms by the number of documents that have them.
    """
    def build(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_slices(batches, max_bytes=block_bytes):
            words = split_terms(batch.column("text"))
            if not len(words.code):
                continue
            n, kinds = words.per_row(), len(words.vocabulary)
            pairs, tf = np.unique(words.row * kinds + words.code, return_counts=True)
            row, code = np.divmod(pairs, kinds)
            m = 50 + 50 * n * n_docs // n_terms
            impact = 1_000_000_000 * tf // (1000 * tf + 20 * m[row])
            by_length, df = np.argsort(n, kind="stable"), np.bincount(code, minlength=kinds)
            by_length, by_df = by_length[n[by_length] > 0], np.argsort(-df, kind="stable")
            column, grid_row = np.zeros(len(n), np.int64), np.empty(kinds, np.int64)
            column[by_length], grid_row[by_df] = np.arange(len(by_length)), np.arange(kinds)
            node_masks, node_greatest = Treap.nodes(grid_row[code], column[row], impact)
            arrays = [batch.column("doc_id").take(pa.array(by_length)), words.vocabulary.take(pa.array(by_df)), pa.array(df[by_df], pa.int32()),
                      pa.array([m.tobytes() for m in node_masks]), pa.array([g.tobytes() for g in node_greatest])]
            yield pa.RecordBatch.from_arrays([pa.ListArray.from_arrays([0, len(a)], a) for a in arrays],
                                             ["ids", "terms", "documents", "masks", "greatest"])

    return docs.mapInArrow(build, BLOCK.format(id=docs.schema["doc_id"].dataType.simpleString()))


def weighted_terms(items: DataFrame, index: DataFrame, n_docs: int) -> DataFrame:
    """(item_id, term, weight) for every distinct term of an item that some document has."""
    def split(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_slices(batches):
            words = split_terms(batch.column("text"))
            yield pa.RecordBatch.from_arrays([batch.column("item_id").take(pa.array(words.row)), words.vocabulary.take(pa.array(words.code))],
                                             ["item_id", "term"])

    terms = saved(items.mapInArrow(split, f"item_id {items.schema['item_id'].dataType.simpleString()}, term string").distinct(), "item-terms")
    found = index.select(F.explode(F.arrays_zip("terms", "documents")).alias("t")).select(F.col("t.terms").alias("term"), "t.documents")
    df = found.join(terms.select("term").distinct(), "term", "left_semi").groupBy("term").agg(F.sum("documents").alias("df"))
    weight = F.floor(1000 * F.log((2.0 * n_docs + 2) / (2 * F.col("df") + 1)))
    return terms.join(df, "term").select("item_id", "term", weight.alias("weight")).where("weight > 0")


def search_texts(docs: DataFrame, items: DataFrame, k: int = 50, terms_at_once: int = 1 << 20, id_col: str = "doc_id", text_col: str = "text",
                 item_col: str = "item_id", item_text_col: str = "text") -> DataFrame:
    """The ``k`` best documents of ``docs`` for the text of each of ``items``.

    A document scores, over the item's distinct terms, the sum of the term's
    weight (1000 times the logarithm of its rarity) times its impact (which grows
    with its occurrences and shrinks with the document's length), in whole
    numbers.  Returns ``item_id``, ``rank`` (from 1), ``doc_id`` and ``score``;
    equal scores rank by ascending ``doc_id``, NULL last, and documents without a
    score above 0 are left out.  A NULL or empty text has no terms.  Rows of
    ``docs`` that share an id are ranked one by one; rows of ``items`` that share
    an id are one item with the terms of all.  Other columns are not read.

    Items are sent to the tasks in groups of about ``terms_at_once`` terms, so
    what is broadcast doesn't grow with their number.
    """
    docs = docs.select(F.col(id_col).alias("doc_id"), F.col(text_col).alias("text"))
    items = items.select(F.col(item_col).alias("item_id"), F.col(item_text_col).alias("text"))
    n_docs, n_terms = corpus_size(docs.select("text"))
    index = saved(build_index(docs, n_docs, n_terms), "search-index", BLOCKS_PER_FILE)
    terms = saved(weighted_terms(items, index, n_docs), "search-terms")
    groups = -(-terms.count() // terms_at_once) or 1
    result = f"item_id {items.schema['item_id'].dataType.simpleString()}, doc_id {docs.schema['doc_id'].dataType.simpleString()}, score long"
    found = None
    for group in range(groups):
        asked = terms.where(F.pmod(F.xxhash64("item_id"), F.lit(groups)) == group).toArrow().sort_by("item_id")
        shared = docs.sparkSession.sparkContext.broadcast(asked)

        def run(batches: Iterator[pa.RecordBatch], shared=shared) -> Iterator[pa.RecordBatch]:
            asked = shared.value
            ids, terms, weights = (asked[c].combine_chunks() for c in ("item_id", "term", "weight"))
            weights, item_of = weights.to_numpy(), ids.dictionary_encode("encode").indices.to_numpy()
            cuts = np.flatnonzero(np.diff(item_of, prepend=-1, append=-1))
            # The k-th best score so far, over all blocks of the task.
            best: list[np.ndarray] = [np.zeros(0, np.int64)] * (len(cuts) - 1)
            for batch in batches:
                for block in range(batch.num_rows):
                    doc_ids, block_terms, _, masks, greatest = (c[block].values for c in batch.columns)
                    treap = Treap([np.frombuffer(m.as_buffer(), np.uint8) for m in masks], [np.frombuffer(g.as_buffer(), np.int32) for g in greatest])
                    rows = pc.fill_null(pc.index_in(terms, value_set=block_terms), -1).to_numpy()
                    for item, (a, b) in enumerate(zip(cuts, cuts[1:])):
                        known = np.flatnonzero(rows[a:b] >= 0) + a
                        if not len(known):
                            continue
                        least = int(best[item][0]) if len(best[item]) == k else 1
                        columns, scores = treap.search(rows[known].astype(np.int64), weights[known], k, least)
                        if not len(columns):
                            continue
                        best[item] = np.sort(np.append(best[item], scores))[-k:]
                        hits = pa.table({"doc_id": doc_ids.take(pa.array(columns)), "score": scores})
                        hits = hits.sort_by([("score", "descending"), ("doc_id", "ascending")])[:k].combine_chunks()
                        yield from hits.add_column(0, "item_id", pc.take(ids, pa.array([a] * len(hits)))).to_batches()

        part = index.mapInArrow(run, result)
        found = part if found is None else found.unionByName(part)
    place = Window.partitionBy("item_id").orderBy(F.desc("score"), F.asc_nulls_last("doc_id"))
    return found.withColumn("rank", F.row_number().over(place)).where(F.col("rank") <= k).select("item_id", "rank", "doc_id", "score")
