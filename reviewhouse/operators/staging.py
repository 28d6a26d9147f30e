"""Cleaned ("silver") reviews and catalog ratings for one shop."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

UNKNOWN_MERCHANT = "unknown"

# Defaults the cleaned review layer puts in place of NULL (empty strings stay).
REVIEW_DEFAULTS = {
    "merchant_id": ("merchant__identifier", "unknown"),
    "rating_min": ("service__rating__min", 1),
    "rating_max": ("service__rating__max", 5),
    "moderation_status": ("service__moderation_status", "unmoderated"),
    "verification_state": ("service__feedback_verification_state", "unverified"),
    "helpful_votes": ("service__helpful_votes", 0),
    "review_locale": ("locale", "en_GB"),
}

STAGED_REVIEW_COLUMNS = (
    "review_id", "service_id", "service_rating", "created_at", "last_updated_date", "_load_id",
    "_row_id", "merchant_id", "rating_min", "rating_max", "moderation_status",
    "verification_state", "helpful_votes", "review_locale",
)


def merchant_of(reviews_merchant: Column) -> Column:
    """The shop a stored review belongs to: its identifier, NULL read as ``unknown``."""
    return F.coalesce(reviews_merchant, F.lit(UNKNOWN_MERCHANT))


def shop_filter(merchant_id: str) -> Column:
    """Rows of one shop.  Plain equality reaches the Parquet scan as a pushed filter;
    only the ``unknown`` shop also needs the NULL identifiers."""
    m = F.col("merchant__identifier")
    if merchant_id == UNKNOWN_MERCHANT:
        return m.isNull() | (m == F.lit(merchant_id))
    return m == F.lit(merchant_id)


def stage_reviews(reviews: DataFrame, merchant_id: str | None) -> DataFrame:
    """Rename stored reviews to the cleaned columns and fill the seven defaults.

    ``merchant_id`` None keeps every shop (used by the all-shop summary).
    """
    rows = reviews if merchant_id is None else reviews.where(shop_filter(merchant_id))
    defaulted = [
        F.coalesce(F.col(src), F.lit(default)).alias(name)
        for name, (src, default) in REVIEW_DEFAULTS.items()
    ]
    return rows.select(
        F.col("url").alias("review_id"),
        F.col("service__id").alias("service_id"),
        F.col("service__rating__rating").alias("service_rating"),
        F.col("service__created_at").alias("created_at"),
        "last_updated_date", "_load_id", "_row_id",
        *defaulted,
    )


def stage_ratings(ratings: DataFrame, merchant_id: str) -> DataFrame:
    """Rename SKU and rating, stamp the shop under study, drop other answer fields."""
    return ratings.select(
        F.col("sku").alias("product_sku"),
        F.col("rating").alias("product_rating"),
        "_load_id", "_row_id",
        F.lit(merchant_id).cast("string").alias("merchant_id"),
    )


# Reference SQL (DuckDB) for the cleaned layer, over tables registered under
# their stored names.  The shop under study is the one with the most stored
# reviews, as the ready-to-run jobs choose it.
LARGEST_SHOP_CTE = """
shop AS (
    SELECT coalesce(merchant__identifier, 'unknown') AS m
    FROM bronze_reviews
    GROUP BY 1
    ORDER BY count(*) DESC, 1 ASC
    LIMIT 1
)"""

STAGED_REVIEWS_CTE = """
staged_reviews AS (
    SELECT
        url AS review_id,
        service__id AS service_id,
        service__rating__rating AS service_rating,
        service__created_at AS created_at,
        last_updated_date,
        _load_id,
        _row_id,
        coalesce(merchant__identifier, 'unknown') AS merchant_id,
        coalesce(service__rating__min, 1) AS rating_min,
        coalesce(service__rating__max, 5) AS rating_max,
        coalesce(service__moderation_status, 'unmoderated') AS moderation_status,
        coalesce(service__feedback_verification_state, 'unverified') AS verification_state,
        coalesce(service__helpful_votes, 0) AS helpful_votes,
        coalesce(locale, 'en_GB') AS review_locale
    FROM bronze_reviews
    WHERE coalesce(merchant__identifier, 'unknown') = (SELECT m FROM shop)
)"""

STAGED_RATINGS_CTE = """
staged_ratings AS (
    SELECT sku AS product_sku, rating AS product_rating, _load_id, _row_id,
           (SELECT m FROM shop) AS merchant_id
    FROM bronze_product_ratings
)"""

STAGE_REVIEWS_SQL = f"WITH {LARGEST_SHOP_CTE}, {STAGED_REVIEWS_CTE} SELECT * FROM staged_reviews"

STAGE_RATINGS_SQL = f"WITH {LARGEST_SHOP_CTE}, {STAGED_RATINGS_CTE} SELECT * FROM staged_ratings"
