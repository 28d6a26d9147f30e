"""Copied reviews, complaint terms, rating breaks and contradicting stars on small rows."""

from __future__ import annotations

import datetime as dt
import random

from pyspark.sql import functions as F

from reviewhouse.operators import complaints, copies
from reviewhouse.sources.tables import Tables
from tests.conftest import sf_dir

LINE = "line_id long, product__sku string, rating__rating long, review string"


def _brute_pairs(rows, least=0.8):
    sets = [(i, set(t.lower().split())) for i, t in rows if t and len(set(t.lower().split())) >= 10]
    return {(min(i, j), max(i, j)): len(a & b) / len(a | b) for n, (i, a) in enumerate(sets) for j, b in sets[n + 1:]
            if len(a & b) >= least * len(a | b) - 1e-12}


def test_copied_reviews_finds_every_pair_at_all_lengths(spark):
    """Made-up texts of 9 to 70 words in groups of variants, around the length from which lines meet by single words."""
    rng, rows = random.Random(3), []
    for size in (9, 10, 12, 20, 39, 41, 45, 50, 51, 56, 70):
        base = [f"w{rng.randrange(400)}" for _ in range(size)]
        for changed in (0, 0, 1, 2, size // 10, size // 8):
            text = base[changed:] + [f"new{rng.randrange(30)}" for _ in range(rng.choice((0, changed)))]
            rng.shuffle(text)
            rows.append((len(rows), " ".join(text)))
    rows += [(1000, None), (1001, ""), (1002, "short text")]
    want = _brute_pairs(rows)
    data = spark.createDataFrame(rows, "line_id long, review string")
    # With two rows a task, nearly every key and text is split.
    for rows_per_task in (1000, 2):
        got = copies.copied_reviews(data, rows_per_task=rows_per_task).collect()
        assert len(got) == len(want) > 60
        assert {(r.line_a, r.line_b): r.similarity for r in got} == want
    assert copies.copied_reviews(data.limit(0)).count() == 0


def test_copied_reviews_ignores_case_order_and_punctuation(spark):
    text = "Ich mag Öl, Éclairs und Tee sehr gern am 2. Tag"
    data = spark.createDataFrame([(5, text), (2, " - ".join(reversed(text.upper().replace(",", "").replace(".", "").split())))], "line_id long, review string")
    assert [tuple(r) for r in copies.copied_reviews(data).collect()] == [(2, 5, 1.0)]


def test_common_words_bring_no_texts_together(spark):
    """Made-up texts of few different words: unlike ones hardly ever have a key in common, though all share some words."""
    rng = random.Random(5)
    rows = [(n, [hash_of * 0x9E3779B97F4A7C15 % (1 << 63) for hash_of in rng.sample(range(1, 200), rng.randrange(10, 40))]) for n in range(1000)]
    keyed = copies._keyed(spark.createDataFrame(rows, "text_id long, words array<long>"), 0.8)
    pairs = keyed.groupBy("key").agg((F.count("*") * (F.count("*") - 1) / 2).alias("pairs")).agg(F.sum("pairs")).first()[0]
    assert pairs < 1000


def test_complaint_terms_are_phrases_of_bad_lines(spark):
    rows = [(i, "a", 1, "The zip broke, zip broke") for i in range(20)] + [(i, "a", 5, "The zip holds") for i in range(20, 50)] \
        + [(50, "a", 3, "zip broke"), (51, None, 1, "zip broke"), (52, "a", 1, "..."), (53, "only bad", 1, "zip broke"), (54, "a", 5, None)]
    survey = spark.createDataFrame(rows, LINE)
    lines = survey.limit(0).withColumn("_row_id", F.lit("x"))
    got = {r.term: (r.product__sku, r.bad_lines, r.good_lines) for r in complaints.complaint_terms(lines, survey).collect()}
    assert got == {t: ("a", 20, 0) for t in ("broke", "zip broke", "broke zip")}


def test_rating_break_takes_the_earliest_of_equal_jumps(spark):
    def rows(sku, *ratings):
        return [(f"{sku}{i}", sku, r, dt.datetime(2024, 1, 1 + i, 12)) for i, r in enumerate(ratings)]

    data = spark.createDataFrame(rows("turns", 5, 5, 1, 1) + rows("turns", 5) + rows("tie", 1, 5, 1) + rows("flat", 4, 4) + rows("once", 2) + rows("dirty", 9, 3),
                                 "_row_id string, product__sku string, rating__rating long, created_at timestamp")
    got = {r.product__sku: r for r in complaints.rating_breaks(data).collect()}
    assert set(got) == {"turns", "tie"}
    assert (got["turns"].break_day, got["turns"].lines_before, got["turns"].rating_after) == (dt.date(2024, 1, 3), 2, 1.0)
    assert got["turns"].strength == 4.0
    assert got["tie"].break_day == dt.date(2024, 1, 2)


def test_reversed_stars_are_found(spark):
    """2 % of the clear ratings are reversed on purpose."""
    reviews = Tables(spark, sf_dir("sf0.1")).survey_reviews
    turned = (F.pmod(F.xxhash64("line_id"), F.lit(50)) == 0) & F.col("rating__rating").isin(1, 2, 4, 5)
    data = reviews.withColumn("rating__rating", F.when(turned, 6 - F.col("rating__rating")).otherwise(F.col("rating__rating")))
    got = complaints.misrated_reviews(data).join(data.select("line_id", turned.alias("turned")), "line_id").toPandas()
    assert got[got.turned].misrated.mean() >= 0.7
    right = got.text_label == got.rating_label
    assert right.mean() >= 0.75
    assert right.groupby(got.rating_label).mean().mean() >= 0.65
    assert got.misrated.mean() <= 0.15


def test_own_rating_has_no_say(spark):
    """The same line under every rating gets the same label from its words."""
    rest = [(i, None, r, t) for i, (r, t) in enumerate([(5, "good fine"), (5, "good"), (1, "bad"), (1, "bad odd"), (3, "odd fine")] * 3)]
    labels = set()
    for rating in (1, 3, 5):
        data = spark.createDataFrame([*rest, (99, None, rating, "Good odd unseen")], LINE)
        labels |= {r.text_label for r in complaints.misrated_reviews(data, rows_per_task=3).where("line_id = 99").collect()}
    assert len(labels) == 1
    assert complaints.misrated_reviews(data.limit(0)).count() == 0
