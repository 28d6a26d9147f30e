"""Near-duplicate documents by SimHash, with candidates from pigeonring chains.

The 64 bits of a fingerprint form a ring of ``2 * max_bits + 3`` segments.  If
two fingerprints differ in at most ``max_bits`` bits, then from some segment on
every run of consecutive segments differs in no more than its share of the
bits: a run of r out of m segments in at most ``r * max_bits / m``.  For the
first segments that share is below one bit, so they are equal and can serve as
a join key; the longer runs then prune candidates before all 64 bits are
compared.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reviewhouse.llm.components import connected_components
from reviewhouse.llm.shared import ROW_KEY, keyed_rows, saved, text_slices

HASH_SEED = 42


def fingerprint(words: bytes, shingle: int) -> int:
    """SimHash of single-spaced words: a bit is set if over half of the shingles' hashes set it."""
    if not words:
        return 0
    at = np.flatnonzero(np.frombuffer(words, np.uint8) == 32)
    starts, ends = [0, *(at + 1).tolist()], [*at.tolist(), len(words)]
    ends = ends[shingle - 1:] or ends[-1:]
    digest = xxhash.xxh64_intdigest
    hashes = np.array([digest(words[a:b], HASH_SEED) for a, b in zip(starts, ends)], dtype=">u8")
    votes = np.zeros(64, np.int64)
    for i in range(0, len(hashes), 1 << 16):
        votes += np.unpackbits(hashes[i:i + (1 << 16)].view(np.uint8).reshape(-1, 8), axis=1).sum(0, dtype=np.int64)
    return int.from_bytes(np.packbits(2 * votes > len(hashes)).tobytes(), "big", signed=True)


def fingerprints(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", shingle: int = 3) -> DataFrame:
    """``doc_id`` and ``bits`` (a signed 64-bit integer) of every whole text.

    A to Z are lower-cased; words are runs of characters other than space and
    U+0009 to U+000D.  A text of fewer than ``shingle`` words is one shingle;
    a text without words, and NULL, has no bit set.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_slices(batches):
            split = pc.ascii_split_whitespace(pc.ascii_lower(pc.fill_null(batch.column("text"), "")))
            joined = pc.ascii_trim(pc.binary_join(split, " "), " ").cast(pa.binary())
            bits = [fingerprint(x.as_py(), shingle) for x in joined]
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(bits, pa.int64())], ["doc_id", "bits"])

    texts = docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).alias("text"))
    return texts.mapInArrow(run, "doc_id long, bits long")


def _segments(max_bits: int) -> list[tuple[int, int]]:
    """(first bit, width) of each segment of the ring."""
    m = 2 * max_bits + 3
    cuts = [64 * i // m for i in range(m + 1)]
    return [(a, b - a) for a, b in zip(cuts, cuts[1:])]


def _run_mask(segments: list[tuple[int, int]], start: int, length: int) -> int:
    mask = sum(((1 << w) - 1) << a for a, w in (segments[(start + j) % len(segments)] for j in range(length)))
    return mask - (1 << 64) if mask >> 63 else mask


def _ring_keys(max_bits: int) -> Column:
    """One key for each segment: the run of segments from it on that has to be equal."""
    segments = _segments(max_bits)
    equal = -(-len(segments) // max_bits) - 1 if max_bits else len(segments)
    return F.explode(F.array(*(
        F.struct(F.lit(i).alias("start"), F.col("bits").bitwiseAND(F.lit(_run_mask(segments, i, equal))).alias("run"))
        for i in range(len(segments))))).alias("key")


def _chain_holds(diff: Column, start: Column, max_bits: int) -> Column:
    """Whether each run of segments from ``start`` on keeps to its share of ``max_bits``."""
    segments = _segments(max_bits)
    m = len(segments)
    holds = F.lit(False)
    for i in range(m):
        runs = F.lit(True)
        for length in range(1, m + 1):
            share = length * max_bits // m
            if length == m or (length + 1) * max_bits // m > share:  # the longest run with this share covers the rest
                runs &= F.bit_count(diff.bitwiseAND(F.lit(_run_mask(segments, i, length)))) <= share
        holds = F.when(start == i, runs).otherwise(holds)
    return holds


def near_links(prints: DataFrame, max_bits: int = 2, bucket_limit: int = 64) -> DataFrame:
    """Links (a, b) that connect all fingerprints within ``max_bits`` of each other.

    ``prints``: distinct ``bits`` with their ``node``.  Keys shared by at most
    ``bucket_limit`` fingerprints are joined pair by pair.  In a fuller bucket
    pairs would grow with its square; there, each fingerprint is listed under
    every value within half the distance, and those listed under one value are
    linked to its smallest node.  Two fingerprints share such a value exactly
    if they are near enough, so the groups are the same and the work is linear.
    """
    keyed = saved(prints.select("node", "bits", _ring_keys(max_bits)).select("node", "bits", "key.start", "key.run"),
                  "ring-keys")
    sizes = saved(keyed.groupBy("start", "run").agg(F.count("*").alias("n")).where("n > 1"), "ring-sizes")
    shared = keyed.join(sizes, ["start", "run"])
    few = saved(shared.where(F.col("n") <= bucket_limit).drop("n"), "ring-candidates")
    a, b = few.alias("a"), few.alias("b")
    diff = F.col("a.bits").bitwiseXOR(F.col("b.bits"))
    pairs = a.join(b, (F.col("a.start") == F.col("b.start")) & (F.col("a.run") == F.col("b.run"))
                   & (F.col("a.node") > F.col("b.node")) & _chain_holds(diff, F.col("a.start"), max_bits)
                   & (F.bit_count(diff) <= max_bits)).select(F.col("a.node").alias("a"), F.col("b.node").alias("b"))
    many = shared.where(F.col("n") > bucket_limit).select("node", "bits").distinct()
    return pairs.unionByName(_ball_links(many, max_bits))


def _ball_links(prints: DataFrame, max_bits: int) -> DataFrame:
    """Links through values at most half of ``max_bits`` away; for an odd distance one side goes a bit further."""
    def around(radius: int) -> DataFrame:
        near = prints.select("node", F.col("bits").alias("value"), F.lit(-1).alias("last"))
        reached = near
        for _ in range(radius):  # flip bits in ascending order, so that each value comes once
            near = (near.where("last < 63")
                    .select("node", "value", F.explode(F.sequence(F.col("last") + 1, F.lit(63))).alias("last"))
                    .select("node", F.expr("value ^ shiftleft(1L, last)").alias("value"), "last"))
            reached = reached.unionByName(near)
        return reached.select("node", "value")

    half = saved(around(max_bits // 2), "ring-values")
    least = saved(half.groupBy("value").agg(F.min("node").alias("least"), F.count("*").alias("n")), "ring-centres")
    if max_bits % 2:
        other = around(max_bits - max_bits // 2)
        return other.join(least, "value").where("node <> least").select(F.col("node").alias("a"), F.col("least").alias("b")) \
            .unionByName(half.join(least, "value").where("node <> least")
                         .select(F.col("node").alias("a"), F.col("least").alias("b")))
    return (half.join(least.where("n > 1"), "value").where("node <> least")
            .select(F.col("node").alias("a"), F.col("least").alias("b")).distinct())


def near_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                    shingle: int = 3, max_bits: int = 2, bucket_limit: int = 64) -> DataFrame:
    """``doc_id``, ``fingerprint`` (hex) and ``component_id`` of every document.

    The component is the smallest id that can be reached over links between
    fingerprints that differ in at most ``max_bits`` bits.  Texts with equal
    fingerprints count as one node, however many they are.  Rows with a NULL id
    get the component of their fingerprint, NULL if no other row has it.  Other
    columns are not read.
    """
    prints = saved(fingerprints(docs, id_col, text_col, shingle), "fingerprints")
    nodes = saved(prints.groupBy("bits").agg(F.min("doc_id").alias("node")), "fingerprint-nodes")
    links = near_links(nodes.where("node is not null"), max_bits, bucket_limit)
    groups = connected_components(links, "near-documents")
    classes = saved(nodes.join(groups, "node", "left")
                    .select("bits", F.coalesce("component", "node").alias("component_id")), "near-classes")
    return prints.join(classes, "bits").select(
        "doc_id", F.lower(F.lpad(F.hex("bits"), 16, "0")).alias("fingerprint"), "component_id")


def keep_one_of_each(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", **options) -> DataFrame:
    """``docs`` with one document of each group of near duplicates.

    Ids may be NULL or shared by different texts.  A hash of id and text chooses
    the one that stays; rows with equal id and text stay or go together.
    """
    keyed = keyed_rows(docs, id_col, text_col)
    dropped = near_duplicates(keyed, ROW_KEY, text_col, **options).where("doc_id <> component_id")
    return keyed.join(dropped.select(F.col("doc_id").alias(ROW_KEY)), ROW_KEY, "left_anti").select(docs.columns)
