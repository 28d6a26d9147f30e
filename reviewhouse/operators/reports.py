"""Rankings and reports over the product summary and the stored lines."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

LEADERBOARD_COLUMNS = (
    "merchant_id", "product_sku", "product_title", "review_count", "avg_product_review_rating",
    "avg_service_rating", "catalog_rating", "rating_delta", "overall_sentiment",
    "positive_reviews", "negative_reviews", "latest_review_date", "first_review_date",
)

TOP_PRODUCT_COLUMNS = (
    "merchant_id", "product_sku", "product_title", "review_count", "avg_product_review_rating",
    "catalog_rating", "overall_sentiment", "positive_reviews", "negative_reviews",
    "latest_review_date",
)


def rating_leaderboard(summary: DataFrame) -> DataFrame:
    """All products ranked by mean product rating, then review count (descending, NULLs last)."""
    return summary.select(*LEADERBOARD_COLUMNS).orderBy(
        F.col("avg_product_review_rating").desc_nulls_last(),
        F.col("review_count").desc_nulls_last(),
        F.col("product_sku").asc_nulls_last(),
    )


def top_products(summary: DataFrame, k: int = 5) -> DataFrame:
    """The ``k`` most reviewed products (a top-k: Spark plans it as TakeOrderedAndProject)."""
    return (
        summary.orderBy(F.col("review_count").desc_nulls_last(), F.col("product_sku").asc_nulls_last())
        .limit(k)
        .select(*TOP_PRODUCT_COLUMNS)
    )


def top_products_report(summary: DataFrame, k: int = 5) -> DataFrame:
    """End-of-run report: top ``k`` by review_count, then mean product rating."""
    return (
        summary.orderBy(
            F.col("review_count").desc_nulls_last(),
            F.col("avg_product_review_rating").desc_nulls_last(),
            F.col("product_sku").asc_nulls_last(),
        )
        .limit(k)
        .select("product_sku", "product_title", "review_count", "avg_product_review_rating")
    )


def top_products_per_merchant(all_summary: DataFrame, k: int = 5) -> DataFrame:
    """The ``k`` most reviewed products of every shop.

    ``row_number() <= k`` lets Spark insert a window group limit before the
    shuffle, so each shop sends at most ``k`` rows per map task.
    """
    w = Window.partitionBy("merchant_id").orderBy(
        F.col("review_count").desc_nulls_last(), F.col("product_sku").asc_nulls_last()
    )
    return (
        all_summary.withColumn("_rank", F.row_number().over(w))
        .where(F.col("_rank") <= k)
        .select("merchant_id", "product_sku", "product_title", "review_count",
                "avg_product_review_rating")
    )


def rating_delta_outliers(summary: DataFrame, threshold: float = 1.0) -> DataFrame:
    """Products whose mean customer rating is at least ``threshold`` from the catalog rating."""
    return summary.where(
        F.col("rating_delta").isNotNull() & (F.abs(F.col("rating_delta")) >= F.lit(float(threshold)))
    ).select(
        "merchant_id", "product_sku", "product_title", "review_count",
        "avg_product_review_rating", "catalog_rating", "rating_delta",
    )


def sku_title_variants(lines: DataFrame) -> DataFrame:
    """SKUs whose lines carry two or more distinct titles, with the title a summary shows.

    Titles are first reduced to distinct (SKU, title) pairs with a per-pair line
    count, so the hot SKU's lines are combined map-side before any shuffle on SKU.
    """
    pairs = (
        lines.where(F.col("product__sku").isNotNull())
        .groupBy("product__sku", "product__title")
        .agg(F.count(F.lit(1)).alias("_lines"))
    )
    per_sku = pairs.groupBy(F.col("product__sku").alias("product_sku")).agg(
        F.count("product__title").alias("titles"),
        F.max("product__title").alias("shown_title"),
        F.sum("_lines").alias("lines"),
    )
    return per_sku.where(F.col("titles") >= 2).select("product_sku", "titles", "shown_title", "lines")


def _summary_sql() -> str:
    from reviewhouse.operators.summary import PRODUCT_SUMMARY_SQL

    return PRODUCT_SUMMARY_SQL


# Reference SQL (DuckDB) for the reports whose rows are fully determined.
RATING_LEADERBOARD_SQL = f"""
WITH summary AS ({_summary_sql()})
SELECT merchant_id, product_sku, product_title, review_count, avg_product_review_rating,
       avg_service_rating, catalog_rating, rating_delta, overall_sentiment, positive_reviews,
       negative_reviews, latest_review_date, first_review_date
FROM summary
"""

RATING_DELTA_OUTLIERS_SQL = f"""
WITH summary AS ({_summary_sql()})
SELECT merchant_id, product_sku, product_title, review_count, avg_product_review_rating,
       catalog_rating, rating_delta
FROM summary
WHERE rating_delta IS NOT NULL AND abs(rating_delta) >= 1.0
"""

SKU_TITLE_VARIANTS_SQL = """
SELECT product__sku AS product_sku, count(DISTINCT product__title) AS titles,
       max(product__title) AS shown_title, count(*) AS lines
FROM bronze_review_lines
WHERE product__sku IS NOT NULL
GROUP BY product__sku
HAVING count(DISTINCT product__title) >= 2
"""
