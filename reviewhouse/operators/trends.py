"""Shop-level and monthly views over the stored reviews and lines."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reviewhouse.functions.numeric import round2
from reviewhouse.functions.times import utc_date
from reviewhouse.operators.staging import stage_reviews
from reviewhouse.operators.summary import product_reviews


def shop_health(reviews: DataFrame) -> DataFrame:
    """Per shop: stored review rows, distinct reviews, rated rows, mean service rating,
    published and verified rows, and total helpful votes, from the cleaned reviews of every shop."""
    staged = stage_reviews(reviews, None)
    return staged.groupBy("merchant_id").agg(
        F.count(F.lit(1)).alias("review_rows"),
        F.count_distinct("review_id").alias("reviews"),
        F.count("service_rating").alias("rated_rows"),
        round2(F.avg("service_rating")).alias("avg_service_rating"),
        F.count_if(F.col("moderation_status") == "published").alias("published_rows"),
        F.count_if(F.col("verification_state") == "verified").alias("verified_rows"),
        F.sum("helpful_votes").alias("helpful_votes"),
    )


def rating_trend_by_month(lines: DataFrame, reviews: DataFrame) -> DataFrame:
    """Per shop, SKU and calendar month (UTC) of the line's creation: lines, rated lines and
    mean product rating, to follow customer ratings over time.  NULL SKU and NULL month are
    groups of their own."""
    pr = product_reviews(lines, reviews, None)
    month = F.trunc(utc_date(F.col("review_created_at")), "month")
    return pr.groupBy("merchant_id", "product_sku", month.alias("month")).agg(
        F.count(F.lit(1)).alias("lines"),
        F.count("product_review_rating").alias("rated_lines"),
        round2(F.avg("product_review_rating")).alias("avg_product_review_rating"),
    )


# Reference SQL (DuckDB).
SHOP_HEALTH_SQL = """
SELECT coalesce(merchant__identifier, 'unknown') AS merchant_id,
       count(*) AS review_rows,
       count(DISTINCT url) AS reviews,
       count(service__rating__rating) AS rated_rows,
       round(avg(service__rating__rating) * 100) / 100 + 0.0 AS avg_service_rating,
       count(*) FILTER (WHERE coalesce(service__moderation_status, 'unmoderated') = 'published') AS published_rows,
       count(*) FILTER (WHERE coalesce(service__feedback_verification_state, 'unverified') = 'verified')
           AS verified_rows,
       sum(coalesce(service__helpful_votes, 0)) AS helpful_votes
FROM bronze_reviews
GROUP BY 1
"""

RATING_TREND_BY_MONTH_SQL = """
SELECT coalesce(r.merchant__identifier, 'unknown') AS merchant_id,
       l.product__sku AS product_sku,
       CAST(date_trunc('month', timezone('UTC', l.created_at)) AS DATE) AS month,
       count(*) AS lines,
       count(l.rating__rating) AS rated_lines,
       round(avg(l.rating__rating) * 100) / 100 + 0.0 AS avg_product_review_rating
FROM bronze_review_lines AS l
JOIN bronze_reviews AS r ON l._parent_id = r._row_id
GROUP BY 1, 2, 3
"""
