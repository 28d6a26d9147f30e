"""Packing by power-of-two decomposition.

A document of n tokens is cut into the pieces that the binary form of n names,
longest first, after as many pieces of the largest length as fit.  Each piece is
one training sequence: no sequence crosses documents, none is padded, and pieces
of one length lie in one bucket, so a batch drawn from a bucket has equal lengths.
"""

from __future__ import annotations

import os
from collections.abc import Iterator
from functools import lru_cache
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from reviewhouse.llm.shared import split_words, text_slices
from reviewhouse.sinks.store import new_run_dir


class WordCoder:
    """Encodes words one by one and remembers their ids, for a tokenizer that drops white space and lower-cases."""

    def __init__(self, definition: str, remembered: int = 1 << 20):
        self.tokenizer = Tokenizer.from_str(definition)
        self.tokenizer.encode_special_tokens = True  # their strings in a text are ordinary text
        self.remembered = remembered
        self.forget()

    def forget(self) -> None:
        self.words, self.ids, self.ends = pa.array([], pa.string()), np.empty(0, np.uint32), np.zeros(1, np.int64)

    def encode_words(self, words: pa.Array) -> np.ndarray:
        """The number of each word, whose ids end at ``ends[number + 1]``."""
        if len(self.words) > self.remembered:
            self.forget()
        known = pc.index_in(words, value_set=self.words)
        new = words.filter(known.is_null())
        coded = [e.ids for e in self.tokenizer.encode_batch_fast(new.to_pylist(), add_special_tokens=False)]
        numbers = known.fill_null(-1).to_numpy().astype(np.int64)
        numbers[numbers < 0] = len(self.words) + np.arange(len(new))
        self.words = pa.concat_arrays([self.words, new])
        self.ends = np.append(self.ends, self.ends[-1] + np.cumsum([len(ids) for ids in coded], dtype=np.int64))
        self.ids = np.append(self.ids, np.fromiter(chain.from_iterable(coded), np.uint32))
        return numbers

    def encode_texts(self, texts: pa.Array, end_id: int) -> tuple[np.ndarray, np.ndarray]:
        """(ids of all texts in a row, number of ids of each text), each text closed by ``end_id``."""
        words = split_words(texts)
        numbers = self.encode_words(words.vocabulary)[words.code]
        n_ids = np.diff(self.ends)[numbers]
        # The end of a text is one more id after those of its words.
        n_tokens = np.bincount(words.row, weights=n_ids, minlength=words.n_rows).astype(np.int64) + 1
        ids = np.full(int(n_tokens.sum()), end_id, np.uint32)
        first = np.cumsum(n_ids) - n_ids
        within = np.arange(int(n_ids.sum()))
        ids[within + np.repeat(words.row, n_ids)] = self.ids[within + np.repeat(self.ends[numbers] - first, n_ids)]
        return ids, n_tokens


@lru_cache(maxsize=1)
def _coder(definition: str) -> WordCoder:
    """One for each Python worker, which keeps its words from task to task."""
    os.environ["TOKENIZERS_PARALLELISM"] = "false"  # a task has one core
    return WordCoder(definition)


def cut_lengths(n_tokens: np.ndarray, longest: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(document, start, length) of every piece, in the order of documents and starts."""
    whole = n_tokens // longest
    row = np.repeat(np.arange(len(n_tokens)), whole)
    parts = [(row, (np.arange(len(row)) - np.repeat(np.cumsum(whole) - whole, whole)) * longest, np.full(len(row), longest))]
    for bit in range(longest.bit_length() - 1):
        row = np.flatnonzero(n_tokens >> bit & 1)
        parts.append((row, n_tokens[row] >> bit + 1 << bit + 1, np.full(len(row), 1 << bit)))
    row, start, length = (np.concatenate(x) for x in zip(*parts))
    order = np.lexsort((start, row))
    return row[order], start[order], length[order]


def cut_documents(docs: DataFrame, tokenizer: str, end_id: int, longest: int = 4096,
                  id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Every document's tokens as pieces of power-of-two length.

    ``tokenizer`` is the content of a tokenizer's JSON file (see :class:`WordCoder`),
    and ``longest`` a power of two.  Returns ``doc_id``, ``start`` (the document's tokens before
    the piece), ``length``, ``doc_tokens`` and ``ids`` (unsigned 32-bit integers,
    little-endian, as training loaders map them).  An empty or NULL text has the
    end token alone.  Rows that share an id are cut one by one; other columns
    are not read.
    """
    if longest < 1 or longest & longest - 1:
        raise ValueError(f"the longest piece must be a power of two, not {longest}")
    shared = docs.sparkSession.sparkContext.broadcast(tokenizer)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        coder = _coder(shared.value)
        for batch in text_slices(batches):
            ids, n_tokens = coder.encode_texts(batch.column("text"), end_id)
            row, start, length = cut_lengths(n_tokens, longest)
            # Pieces follow each other as their tokens do, so their bytes need no copy.
            at = np.append(0, np.cumsum(4 * length)).astype(np.int32)
            pieces = pa.BinaryArray.from_buffers(pa.binary(), len(row), [None, pa.py_buffer(at), pa.py_buffer(ids.astype("<u4"))])
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id").take(pa.array(row)), *map(pa.array, (start, length, n_tokens[row])), pieces],
                ["doc_id", "start", "length", "doc_tokens", "ids"])

    docs = docs.select(F.col(id_col).alias("doc_id"), F.col(text_col).alias("text"))
    return docs.mapInArrow(run, f"doc_id {docs.schema['doc_id'].dataType.simpleString()}, start long, length long, doc_tokens long, ids binary")


def pack_documents(docs: DataFrame, tokenizer: str, end_id: int, longest: int = 4096, path: str | None = None, **columns: str) -> DataFrame:
    """Write the pieces of all documents into one bucket for each length and read them back.

    ``path`` is a new folder for the buckets (``length=1`` to ``length=<longest>``),
    by default one under ``spark.checkpoint.dir``.  Adds ``sequence_id``, unique
    over all buckets, to the columns of :func:`cut_documents`.  ``columns`` may
    name ``id_col`` and ``text_col``.
    """
    pieces = cut_documents(docs, tokenizer, end_id, longest, **columns).withColumn("sequence_id", F.monotonically_increasing_id())
    path = path or new_run_dir(docs.sparkSession, "packed")
    pieces.write.partitionBy("length").parquet(path)
    return docs.sparkSession.read.schema(pieces.schema).parquet(path)
