"""Product summary on a hand-computed example, including repeated catalog rows."""

from __future__ import annotations

import datetime as dt

from reviewhouse.operators.reports import top_products_report
from reviewhouse.operators.summary import product_summary
from reviewhouse.schemas import BRONZE_PRODUCT_RATINGS, BRONZE_REVIEW_LINES, BRONZE_REVIEWS


def day(n):
    return dt.datetime(2024, 1, n) if n else None


def review(url, merchant, service_id, rating):
    return (url, None, merchant, None, None, None, service_id, None, rating, None, None, None, None,
            None, "load", f"row-{url}")


def line(i, parent, sku, title, rating, text, d):
    return (f"line-{i}", f"row-{parent}", i, sku, title, rating, text, day(d))


def tables(spark, catalog):
    reviews = spark.createDataFrame([
        review("r1", "m1", "s1", 5), review("r2", "m1", "s2", 2), review("r3", "m1", None, None),
        review("r4", "m2", "s4", 1), review("r5", None, "s5", 4), review("r6", "m1", "s6", 3),
    ], BRONZE_REVIEWS)
    lines = spark.createDataFrame([
        line(1, "r1", "A", "Mug", 5, "great", 1), line(2, "r1", "A", "Mug XL", 4, None, 2),
        line(3, "r1", "B", "Card", 1, "", 1), line(4, "r2", "A", "Mug", 2, "bad", 5),
        line(5, "r3", "B", "Card", 3, None, 3), line(6, "r3", "C", "Lamp", None, None, None),
        line(7, "r4", "A", "Mug", 1, "x", 9), line(8, "r5", "A", "Mug", 1, "x", 9),
    ], BRONZE_REVIEW_LINES)
    ratings = spark.createDataFrame(
        [(sku, None, r, None, None, "load", f"cat-{i}") for i, (sku, r) in enumerate(catalog)],
        BRONZE_PRODUCT_RATINGS)
    return lines, reviews, ratings


def rows_by_sku(df):
    return {r["product_sku"]: r.asDict() for r in df.collect()}


def test_hand_computed_summary(spark):
    lines, reviews, ratings = tables(spark, [("A", 4.5), ("C", 3.0), ("Z", 5.0)])
    got = rows_by_sku(product_summary(lines, reviews, ratings, "m1"))
    assert set(got) == {"A", "B", "C"}
    a, b, c = got["A"], got["B"], got["C"]
    assert (a["product_title"], a["review_count"], a["avg_product_review_rating"], a["avg_service_rating"],
            a["catalog_rating"], a["rating_delta"], a["latest_review_date"], a["first_review_date"],
            a["reviews_with_text"], a["negative_reviews"], a["positive_reviews"], a["overall_sentiment"]) == (
        "Mug XL", 2, 3.67, 4.0, 4.5, -0.83, day(5), day(1), 2, 1, 2, "positive")
    assert (b["product_title"], b["review_count"], b["avg_product_review_rating"], b["avg_service_rating"],
            b["catalog_rating"], b["rating_delta"], b["reviews_with_text"], b["negative_reviews"],
            b["positive_reviews"], b["overall_sentiment"]) == (
        "Card", 1, 2.0, 5.0, None, None, 1, 1, 0, "negative")
    assert (c["review_count"], c["avg_product_review_rating"], c["avg_service_rating"], c["catalog_rating"],
            c["rating_delta"], c["latest_review_date"], c["reviews_with_text"], c["overall_sentiment"]) == (
        0, None, None, 3.0, None, None, 0, "neutral")


def test_repeated_catalog_rows_multiply_counts_only(spark):
    lines, reviews, ratings = tables(spark, [("A", 4.5), ("A", 4.5), ("C", 3.0)])
    a = rows_by_sku(product_summary(lines, reviews, ratings, "m1"))["A"]
    assert (a["reviews_with_text"], a["negative_reviews"], a["positive_reviews"]) == (4, 2, 4)
    assert (a["review_count"], a["avg_product_review_rating"], a["rating_delta"]) == (2, 3.67, -0.83)


def test_unknown_shop_takes_null_merchants(spark):
    lines, reviews, ratings = tables(spark, [("A", 4.5)])
    got = rows_by_sku(product_summary(lines, reviews, ratings, "unknown"))
    assert set(got) == {"A"} and got["A"]["merchant_id"] == "unknown" and got["A"]["review_count"] == 1


def test_summary_order_and_report(spark):
    lines, reviews, ratings = tables(spark, [("A", 4.5), ("C", 3.0)])
    ordered = [r["product_sku"] for r in product_summary(lines, reviews, ratings, "m1").collect()]
    assert ordered == ["A", "B", "C"]
    report = top_products_report(product_summary(lines, reviews, ratings, "m1"), k=2).collect()
    assert [r["product_sku"] for r in report] == ["A", "B"]


def test_salted_join_matches_plain_join(spark):
    """A tiny task size makes every SKU hot; the salted join must equal the plain left join."""
    from reviewhouse.operators.summary import rated_product_reviews, product_reviews

    lines, reviews, ratings = tables(spark, [("A", 4.5), ("A", 4.0), ("C", 3.0), (None, 1.0)])
    salted = rated_product_reviews(lines, reviews, ratings, "m1", rows_per_task=1)
    pr = product_reviews(lines, reviews, "m1")
    cat = ratings.where("sku IS NOT NULL").select("sku", "rating")
    plain = pr.join(cat, pr["product_sku"] == cat["sku"], "left").drop("sku").withColumnRenamed(
        "rating", "catalog_rating")
    def key(row):
        return tuple((v is None, str(v)) for v in row)

    got = sorted(map(tuple, salted.collect()), key=key)
    assert got == sorted(map(tuple, plain.select(salted.columns).collect()), key=key)
