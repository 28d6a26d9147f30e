"""Helpers shared by the corpus operators: saved intermediate tables and word splitting."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reviewhouse.sinks.store import new_run_dir


def saved(df: DataFrame, job: str, rows_per_file: int = 0) -> DataFrame:
    """Write ``df`` to a new folder under ``spark.checkpoint.dir`` and read it back.

    The copy lies on shared storage, so later steps neither recompute it nor
    depend on the executors that made it.  Spark reads thousands of rows of a file at
    once, so very large rows need a limit of ``rows_per_file``.
    """
    path = new_run_dir(df.sparkSession, job)
    df.write.option("maxRecordsPerFile", rows_per_file).parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


ROW_KEY = "row_key_of_id_and_text"


def keyed_rows(docs: DataFrame, id_col: str, text_col: str) -> DataFrame:
    """``docs`` with a number for each pair of id and text as ``ROW_KEY``.

    Ids may be NULL or shared by rows with different texts; a verdict on a text is
    taken back to its own rows by this number.
    """
    return docs.withColumn(ROW_KEY, F.xxhash64(F.col(id_col).isNull(), F.col(id_col), F.col(text_col).isNull(), F.col(text_col)))


def text_slices(batches: Iterator[pa.RecordBatch], column: str = "text",
                max_bytes: int = 4 << 20) -> Iterator[pa.RecordBatch]:
    """Cut Arrow batches so that each slice holds about ``max_bytes`` of text (one row at least)."""
    for batch in batches:
        if not batch.num_rows:
            continue
        sizes = pc.fill_null(pc.binary_length(batch.column(column)), 0).to_numpy(zero_copy_only=False)
        part = np.cumsum(sizes, dtype=np.int64) // max_bytes
        cuts = np.flatnonzero(np.diff(part)) + 1
        for a, b in zip([0, *cuts], [*cuts, batch.num_rows]):
            yield batch.slice(a, b - a)
            pa.default_memory_pool().release_unused()


@dataclass
class Words:
    """The words of some texts: for each word its text and its place in ``vocabulary``."""

    row: np.ndarray
    code: np.ndarray
    vocabulary: pa.Array
    n_rows: int

    def per_row(self) -> np.ndarray:
        return np.bincount(self.row, minlength=self.n_rows)


def split_words(texts: pa.Array, lower: bool = True) -> Words:
    """Maximal runs of characters other than space and U+0009 to U+000D; NULL has none.

    ``lower`` changes only A to Z.
    """
    texts = pc.fill_null(texts, "")
    lists = pc.ascii_split_whitespace(pc.ascii_lower(texts) if lower else texts)
    words = lists.flatten()
    row = np.repeat(np.arange(len(texts)), pc.list_value_length(lists).to_numpy(zero_copy_only=False))
    real = pc.greater(pc.binary_length(words), 0)
    encoded = words.filter(real).dictionary_encode()
    return Words(row[real.to_numpy(zero_copy_only=False)],
                 encoded.indices.to_numpy(zero_copy_only=False).astype(np.int64), encoded.dictionary, len(texts))


def mix64(x: np.ndarray) -> np.ndarray:
    """A 64-bit mixing function (the finaliser of SplitMix64) over unsigned integers."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))
