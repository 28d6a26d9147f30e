"""Reviews whose text was taken from another review."""

from __future__ import annotations

import math
from itertools import combinations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reviewhouse.functions.words import words

# The words of a text are dealt over blocks of so many parts.  Similar texts agree in some block in this many of its parts at least.
PARTS, AGREEING = 5, 3


def _most_different(words_of_both: Column, similarity: float) -> Column:
    """The most words that only one of two similar texts holds, from the number of words of both together."""
    return F.floor(words_of_both * ((1 - similarity) / (1 + similarity)) + 1e-9).cast("int")


def _size_class(size: Column, similarity: float) -> Column:
    """Similar texts are of the same class or of neighbouring ones."""
    return F.floor(F.log(size) / -math.log(similarity) + 1e-9).cast("int")


def _blocks(zone: Column, similarity: float) -> Column:
    """How many blocks the words of texts are dealt over if the larger text is of the size class ``zone``.

    With one block for every ``PARTS - AGREEING + 1`` words in which such texts may
    differ, some block has at most ``PARTS - AGREEING`` of them, and so at least
    ``AGREEING`` parts with the same words.
    """
    largest = F.floor(F.pow(F.lit(1 / similarity), zone + 1) + 1e-6)
    return F.floor(_most_different(2 * largest, similarity) / (PARTS - AGREEING + 1)).cast("int") + 1


def _keys(zone: Column, blocks: Column) -> Column:
    """Hashes of ``words``, one of which any similar text has too if ``zone`` is the larger one's size class."""
    def part(block: Column, i: int) -> Column:
        chosen = F.filter(block, lambda w: F.pmod(F.shiftright(w, 32), F.lit(PARTS)) == i)
        return F.aggregate(chosen, F.lit(0).cast("long"), lambda both, w: both.bitwiseXOR(w))

    dealt = F.transform(F.sequence(F.lit(0), blocks - 1), lambda b: F.filter("words", lambda w: F.pmod(w, blocks) == b))
    parts = F.transform(dealt, lambda block: F.array(*(part(block, i) for i in range(PARTS))))
    return F.flatten(F.transform(parts, lambda p, b: F.array(*(
        F.xxhash64(zone, b, F.lit(n), *(p[i] for i in chosen)) for n, chosen in enumerate(combinations(range(PARTS), AGREEING))))))


def _keyed(numbered: DataFrame, similarity: float) -> DataFrame:
    """A row for each ``key`` of each text, whose ``words`` are numbers."""
    # A word that only one of two texts holds changes one bit, so texts with more different bits than words allowed aren't similar.
    bits = F.aggregate("words", F.lit(0).cast("long"), lambda all_bits, w: all_bits.bitwiseXOR(
        F.call_function("shiftleft", F.lit(1).cast("long"), F.pmod(F.shiftright(w, 16), F.lit(64)).cast("int"))))
    # A text may be the larger one, or meet larger ones of the next size class.
    own = _size_class(F.size("words"), similarity)
    zones = F.explode(F.array(*(F.struct(F.lit(above).alias("above"), (own + above).alias("zone"), _blocks(own + above, similarity).alias("blocks")) for above in (0, 1))))
    return (numbered.select("text_id", "words", F.size("words").alias("size"), bits.alias("bits"), zones.alias("in"))
             .select("text_id", "size", "bits", "in.above", F.explode(_keys(F.col("in.zone"), F.col("in.blocks"))).alias("key")))


def _parts(n: str, rows_per_task: int) -> Column:
    return F.ceil(F.col(n) / rows_per_task).cast("int")


def _similar_texts(texts: DataFrame, similarity: float, rows_per_task: int) -> DataFrame:
    """Pairs ``text_a``, ``text_b`` of different texts with their ``similarity``."""
    numbered = texts.select("text_id", F.transform("words", lambda w: F.xxhash64(w)).alias("words"))
    keyed = _keyed(numbered, similarity)
    shared = keyed.groupBy("key").agg(F.count("*").alias("n")).where("n > 1").select("key", _parts("n", rows_per_task).alias("parts"))
    members = keyed.join(shared, "key")
    a = members.withColumn("part", F.pmod(F.xxhash64("text_id"), "parts").cast("int")).alias("a")
    b = members.withColumn("part", F.explode(F.sequence(F.lit(0), F.col("parts") - 1))).alias("b")
    different = F.bit_count(F.col("a.bits").bitwiseXOR(F.col("b.bits")))
    met = a.join(b, (F.col("a.key") == F.col("b.key")) & (F.col("a.part") == F.col("b.part")) & (F.col("a.text_id") < F.col("b.text_id"))
                 & (F.col("a.above") + F.col("b.above") < 2) & (different <= _most_different(F.col("a.size") + F.col("b.size"), similarity)))
    pairs = met.select(F.col("a.text_id").alias("text_a"), F.col("b.text_id").alias("text_b")).distinct()
    compared = (pairs.join(numbered.select(F.col("text_id").alias("text_a"), F.col("words").alias("words_a")), "text_a")
                .join(numbered.select(F.col("text_id").alias("text_b"), F.col("words").alias("words_b")), "text_b")
                .withColumn("both", F.size(F.array_intersect("words_a", "words_b"))))
    return (compared.select("text_a", "text_b", (F.col("both") / (F.size("words_a") + F.size("words_b") - F.col("both"))).alias("similarity"))
            .where(F.col("similarity") >= similarity))


def copied_reviews(reviews: DataFrame, similarity: float = 0.8, min_words: int = 10, rows_per_task: int = 1000) -> DataFrame:
    """Pairs of lines whose reviews hold nearly the same words: ``line_a`` < ``line_b`` and their ``similarity``.

    The similarity is the number of words both lines hold over those that either
    holds; case, order, repeats and punctuation don't matter.  All pairs from
    ``similarity`` on are found.  Lines with fewer than ``min_words`` different
    words are left out, as short texts agree by chance.  ``line_id`` tells lines apart.

    Equal word lists are compared once for all their lines, and different ones only
    if they agree in several words, so common words bring no lines together.  Keys
    or texts that very many lines share are split over a task for every
    ``rows_per_task`` of them.
    """
    lines = reviews.select("line_id", F.sort_array(F.array_distinct(words(F.col("review")))).alias("words")).where(F.size("words") >= min_words)
    lines = lines.withColumn("text_id", F.unhex(F.md5(F.array_join("words", " "))))
    texts = lines.groupBy("text_id").agg(F.first("words").alias("words"), F.count("*").alias("n"))
    full = texts.where(F.col("n") > rows_per_task).select("text_id", _parts("n", rows_per_task).alias("parts"))
    lines = lines.select("line_id", "text_id").join(full, "text_id", "left").withColumn("parts", F.coalesce("parts", F.lit(1)))

    same = texts.where("n > 1").select(F.col("text_id").alias("text_a"), F.col("text_id").alias("text_b"), F.lit(1.0).alias("similarity"))
    pairs = same.unionByName(_similar_texts(texts, similarity, rows_per_task))
    parts_b = full.select(F.col("text_id").alias("text_b"), F.col("parts").alias("parts_b"))
    a = (pairs.join(parts_b, "text_b", "left").join(lines.select(F.col("text_id").alias("text_a"), F.col("line_id").alias("a")), "text_a")
         .withColumn("part", F.explode(F.sequence(F.lit(0), F.coalesce("parts_b", F.lit(1)) - 1))))
    b = lines.select(F.col("text_id").alias("text_b"), F.col("line_id").alias("b"), F.pmod(F.xxhash64("line_id"), "parts").cast("int").alias("part"))
    return (a.join(b, ["text_b", "part"]).where((F.col("text_a") != F.col("text_b")) | (F.col("a") < F.col("b")))
            .select(F.least("a", "b").alias("line_a"), F.greatest("a", "b").alias("line_b"), "similarity"))


# Reference SQL (DuckDB).
COPIED_REVIEWS_SQL = r"""
WITH lines AS (
    SELECT line_id, list_distinct(regexp_extract_all(lower(review), '[\p{L}\p{Nd}]+')) AS words
    FROM survey_reviews WHERE review IS NOT NULL
),
pairs AS (
    SELECT a.line_id AS line_a, b.line_id AS line_b, len(a.words) + len(b.words) AS total, len(list_intersect(a.words, b.words)) AS common
    FROM lines AS a JOIN lines AS b
      ON a.line_id < b.line_id AND 5 * len(a.words) >= 4 * len(b.words) AND 5 * len(b.words) >= 4 * len(a.words)
    WHERE len(a.words) >= 10 AND len(b.words) >= 10
)
SELECT line_a, line_b, common / (total - common) AS similarity FROM pairs WHERE 5 * common >= 4 * (total - common)
"""
