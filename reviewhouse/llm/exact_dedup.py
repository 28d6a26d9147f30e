"""Exact duplicates found through an extendible-hash index over the texts.

A 64-bit hash of the text is the key.  A directory maps the leading bits of a
key to a bucket; a bucket that holds too many bytes is split by one more bit,
and the directory doubles when it runs out of bits.  Each bucket has one owner
task, which chains texts with equal keys and tells them apart by their bytes.
A bucket that no further bit can split holds one text copied very often: its
chain is cut into segments with an owner each, whose heads are merged after.
"""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reviewhouse.llm.shared import saved

LEADING_BITS = 16


class Directory:
    """Slots for the leading ``depth`` bits of a key, each naming a bucket."""

    def __init__(self, leaf_bytes: dict[int, int], capacity: int, max_depth: int = LEADING_BITS):
        """``leaf_bytes``: bytes by the leading ``max_depth`` bits of their keys."""
        self.max_depth, self.depth = max_depth, 0
        self.slots = [0]
        self.local_depth = [0]
        self.bytes = [sum(leaf_bytes.values())]
        self._leaves = [list(leaf_bytes.items())]
        bucket = 0
        while bucket < len(self.bytes):  # a split appends the upper half and looks at the lower half again
            if self.bytes[bucket] > capacity and self.local_depth[bucket] < max_depth:
                self._split(bucket)
            else:
                bucket += 1
        self.segments = [max(1, -(-size // capacity)) for size in self.bytes]

    def _split(self, bucket: int) -> None:
        if self.local_depth[bucket] == self.depth:
            self.slots = [b for b in self.slots for _ in range(2)]
            self.depth += 1
        self.local_depth[bucket] += 1
        local = self.local_depth[bucket]
        upper = [x for x in self._leaves[bucket] if x[0] >> (self.max_depth - local) & 1]
        self._leaves[bucket] = [x for x in self._leaves[bucket] if not x[0] >> (self.max_depth - local) & 1]
        self._leaves.append(upper)
        self.local_depth.append(local)
        self.bytes.append(sum(x[1] for x in upper))
        self.bytes[bucket] -= self.bytes[-1]
        width = 1 << (self.depth - local)
        first = self.slots.index(bucket)
        self.slots[first + width:first + 2 * width] = [len(self.bytes) - 1] * width

    def rows(self) -> list[tuple[int, int, int]]:
        """(slot, first owner, owners) with the owners numbered over all buckets."""
        starts, n = [], 0
        for s in self.segments:
            starts.append(n)
            n += s
        return [(i, starts[b], self.segments[b]) for i, b in enumerate(self.slots)]


def _merge_copies(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """One row for equal texts of a batch, so that copies do not all travel to the owner."""
    for batch in batches:
        if batch.num_rows:
            merged = pa.Table.from_batches([batch]).group_by(["owner", "key", "text"]).aggregate(
                [("doc_id", "max"), ("copies", "sum")])
            yield from merged.select(["owner", "key", "text", "doc_id_max", "copies_sum"]).rename_columns(
                ["owner", "key", "text", "doc_id", "copies"]).combine_chunks().to_batches()


def find_copies(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                bucket_bytes: int = 32 << 20) -> DataFrame:
    """Group documents whose texts are identical and choose the one that stays.

    Returns one row per input row: ``doc_id``, ``keep_id`` (the largest id of
    the group), ``group_size``, ``kept`` and ``text_sha256``.  NULL texts count
    as empty; texts differ if any byte differs.  Rows repeated under one id
    count towards the group and are all kept with it; a NULL id never stays
    unless all ids of its group are NULL, and then ``keep_id`` is NULL.  Other
    columns of ``docs`` are not read.  The directory sent to the tasks has at
    most 2**16 slots, whatever the input's size.
    """
    spark = docs.sparkSession
    texts = docs.select(F.col(id_col).cast("long").alias("doc_id"), F.coalesce(F.col(text_col), F.lit("")).alias("text"))
    keyed = texts.withColumn("key", F.xxhash64("text"))
    entries = saved(keyed.select("doc_id", "key", F.sha2("text", 256).alias("text_sha256"),
                                 F.octet_length("text").alias("n_bytes")), "text-keys")
    leaf = F.shiftrightunsigned("key", 64 - LEADING_BITS)
    sizes = entries.groupBy(leaf.alias("leaf")).agg(F.sum(F.col("n_bytes") + 64)).collect()
    directory = Directory({r[0]: r[1] for r in sizes}, bucket_bytes)
    slots = spark.createDataFrame(directory.rows(), "slot int, first_owner int, owners int")

    slot = F.shiftrightunsigned("key", 64 - directory.depth).cast("int") if directory.depth else F.lit(0)
    owner = F.col("first_owner") + F.pmod(F.xxhash64("doc_id"), F.col("owners")).cast("int")
    placed = (keyed.withColumn("slot", slot).join(F.broadcast(slots), "slot")
              .select(owner.alias("owner"), "key", "text", "doc_id", F.lit(1).cast("long").alias("copies")))
    merged = placed.mapInArrow(_merge_copies, placed.schema)
    chains = (merged.repartition(sum(directory.segments), "owner").groupBy("owner", "key", "text")
              .agg(F.max("doc_id").alias("doc_id"), F.sum("copies").alias("copies")))
    index = saved(chains.select("key", F.sha2("text", 256).alias("text_sha256"), "doc_id", "copies"), "text-index")
    groups = saved(index.groupBy("key", "text_sha256")
                   .agg(F.max("doc_id").alias("keep_id"), F.sum("copies").alias("group_size")), "text-groups")
    return (entries.join(groups, ["key", "text_sha256"])
            .select("doc_id", "keep_id", "group_size",
                    F.coalesce(F.col("doc_id") == F.col("keep_id"), F.col("keep_id").isNull()).alias("kept"),
                    "text_sha256"))


def drop_copies(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``docs`` without the documents that repeat another one's text.

    Ids may be NULL or shared by different texts; each text stays once, or as
    often as its row is repeated under the id that stays.
    """
    dropped = find_copies(docs, id_col, text_col).where(~F.col("kept")).select(
        F.col("doc_id").alias("_copy_id"), F.col("text_sha256").alias("_copy_text")).distinct()
    text = F.sha2(F.coalesce(docs[text_col], F.lit("")), 256)
    return docs.join(dropped, docs[id_col].cast("long").eqNullSafe(dropped["_copy_id"]) & (text == dropped["_copy_text"]), "left_anti")
