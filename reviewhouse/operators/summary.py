"""Line-level product reviews and the per-product summary ("gold" layer).

Plan shape, chosen for large inputs:

1. Review lines join the shop's staged reviews on ``_parent_id = _row_id``
   (a shuffle join on a near-unique key; the shop filter is pushed to the scan).
2. Lines are aggregated per (shop, SKU) *before* the catalog is attached.
   Partial aggregation runs map-side, so the hot SKU never lands whole in one
   task.  The exact distinct count of service ids is planned by Spark as a
   two-step aggregate keyed first on (shop, SKU, service id).
3. The catalog is reduced to one row per SKU carrying its greatest rating and
   its number of stored rows ``k``.  Joining that to the per-SKU aggregate gives
   the same result as joining every line to every catalog row: means, extrema
   and distinct counts are unchanged by repeating each line ``k`` times, and
   the plain row counts are multiplied by ``k``.  The join is between two
   per-SKU tables, so AQE can broadcast the catalog side when its measured size
   is small and falls back to a shuffle join otherwise.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reviewhouse.functions.numeric import majority_label, round2
from reviewhouse.operators.skew import hot_keys, salted_left_join
from reviewhouse.operators.staging import merchant_of, shop_filter, stage_ratings
from reviewhouse.schemas import SUMMARY_COLUMNS

PRODUCT_REVIEW_COLUMNS = (
    "product_sku", "product_title", "product_review_rating", "product_review_text",
    "review_created_at", "merchant_id", "service_rating", "service_id", "review_row_id",
)


def _review_side(reviews: DataFrame, merchant_id: str | None) -> DataFrame:
    rows = reviews if merchant_id is None else reviews.where(shop_filter(merchant_id))
    return rows.select(
        F.col("_row_id").alias("review_row_id"),
        merchant_of(F.col("merchant__identifier")).alias("merchant_id"),
        F.col("service__id").alias("service_id"),
        F.col("service__rating__rating").alias("service_rating"),
    )


def product_reviews(lines: DataFrame, reviews: DataFrame, merchant_id: str | None) -> DataFrame:
    """Every stored line paired with its staged review of the shop (inner join).

    Repeated rows on either side multiply, as a relational join does.
    ``merchant_id`` None pairs lines with reviews of every shop.
    """
    side = _review_side(reviews, merchant_id)
    ln = lines.select(
        F.col("product__sku").alias("product_sku"),
        F.col("product__title").alias("product_title"),
        F.col("rating__rating").alias("product_review_rating"),
        F.col("review").alias("product_review_text"),
        F.col("created_at").alias("review_created_at"),
        F.col("_parent_id"),
    )
    joined = ln.join(side, ln["_parent_id"] == side["review_row_id"], "inner")
    return joined.select(*PRODUCT_REVIEW_COLUMNS)


def rated_product_reviews(
    lines: DataFrame, reviews: DataFrame, ratings: DataFrame, merchant_id: str,
    rows_per_task: int = 2_000_000,
) -> DataFrame:
    """Product reviews with the catalog rating of their SKU (left join, NULL when unrated).

    This is a line-level join on SKU, so a hot SKU would land in one task: its
    lines are salted over several tasks (hot SKUs are found from a one-column
    count of the stored lines) and its few catalog rows are repeated per salt.
    """
    pr = product_reviews(lines, reviews, merchant_id)
    cat = stage_ratings(ratings, merchant_id).where(F.col("product_sku").isNotNull()).select(
        "product_sku", F.col("product_rating").alias("catalog_rating")
    )
    hot = hot_keys(lines.select(F.col("product__sku").alias("product_sku")), "product_sku", rows_per_task)
    joined = salted_left_join(pr, cat, "product_sku", ["review_row_id"], rows_per_task, hot)
    return joined.select(*PRODUCT_REVIEW_COLUMNS, "catalog_rating")


def catalog_by_sku(ratings: DataFrame) -> DataFrame:
    """One row per non-NULL catalog SKU: its greatest rating and its number of stored rows."""
    return (
        ratings.where(F.col("sku").isNotNull())
        .groupBy(F.col("sku").alias("_sku"))
        .agg(F.max("rating").alias("catalog_rating"), F.count(F.lit(1)).alias("_copies"))
    )


KEYS = ("merchant_id", "product_sku")


def greatest_titles(facts: DataFrame) -> DataFrame:
    """Greatest non-NULL title per (merchant_id, product_sku).

    ``max`` of a string has no fixed-width buffer and would turn the whole
    summary aggregate into a sort-based one.  Reducing to distinct titles first
    (a hash aggregate on keys only) leaves the sort-based ``max`` a small input.
    """
    return (
        facts.where(F.col("product_title").isNotNull())
        .select(*KEYS, "product_title").distinct()
        .groupBy(*KEYS).agg(F.max("product_title").alias("product_title"))
    )


def line_aggregates(facts: DataFrame) -> DataFrame:
    """Per (merchant_id, product_sku) measures of product-review rows, before the catalog.

    All measures but the title have fixed-width buffers, so Spark plans them as
    hash aggregates with map-side combining; the title comes from
    :func:`greatest_titles` and is joined back on the (NULL-safe) keys.
    """
    rating = F.col("product_review_rating")
    measures = [
        F.count_distinct("service_id").alias("review_count"),
        F.avg(rating).alias("_avg_product"),
        F.avg("service_rating").alias("_avg_service"),
        F.max("review_created_at").alias("latest_review_date"),
        F.min("review_created_at").alias("first_review_date"),
        F.count("product_review_text").alias("_with_text"),
        F.count_if(rating <= 2).alias("_negative"),
        F.count_if(rating >= 4).alias("_positive"),
    ]
    return with_greatest_title(facts.groupBy(*KEYS).agg(*measures), facts)


def with_greatest_title(numbers: DataFrame, facts: DataFrame) -> DataFrame:
    """Attach :func:`greatest_titles` of ``facts`` to per-key ``numbers`` (NULL SKU matches NULL)."""
    titles = greatest_titles(facts).withColumnsRenamed({k: f"_t_{k}" for k in KEYS})
    cond = (numbers["merchant_id"] == titles["_t_merchant_id"]) & numbers["product_sku"].eqNullSafe(
        titles["_t_product_sku"])
    return numbers.join(titles, cond, "left").drop("_t_merchant_id", "_t_product_sku")


def summary_facts(lines: DataFrame, reviews: DataFrame, merchant_id: str | None) -> DataFrame:
    """:func:`product_reviews` for a summary, which only asks whether a line has a text: the texts themselves stay out of the join."""
    return product_reviews(lines.withColumn("review", F.when(F.col("review").isNotNull(), F.lit(True))), reviews, merchant_id)


def finish_summary(agg: DataFrame, ratings: DataFrame, extra: tuple[str, ...] = ()) -> DataFrame:
    """Attach the per-SKU catalog to line aggregates and compute the summary columns."""
    cat = catalog_by_sku(ratings)
    j = agg.join(cat, agg["product_sku"] == cat["_sku"], "left")
    k = F.coalesce(F.col("_copies"), F.lit(1))
    negative = (F.col("_negative") * k).alias("negative_reviews")
    positive = (F.col("_positive") * k).alias("positive_reviews")
    out = j.select(
        "merchant_id", "product_sku", "product_title", "review_count",
        round2(F.col("_avg_product")).alias("avg_product_review_rating"),
        round2(F.col("_avg_service")).alias("avg_service_rating"),
        "catalog_rating",
        round2(F.col("_avg_product") - F.col("catalog_rating")).alias("rating_delta"),
        "latest_review_date", "first_review_date",
        (F.col("_with_text") * k).alias("reviews_with_text"),
        negative, positive,
        majority_label(F.col("_negative"), F.col("_positive")).alias("overall_sentiment"),
        *extra,
    )
    return out


def summary_order(df: DataFrame) -> DataFrame:
    """Stored order: review_count, then catalog_rating, both descending, NULLs last."""
    return df.orderBy(
        F.col("review_count").desc_nulls_last(),
        F.col("catalog_rating").desc_nulls_last(),
        F.col("product_sku").asc_nulls_last(),
    )


def product_summary(
    lines: DataFrame, reviews: DataFrame, ratings: DataFrame, merchant_id: str, ordered: bool = True
) -> DataFrame:
    """One summary row per (merchant_id, product_sku) of one shop; NULL SKU is one group."""
    facts = summary_facts(lines, reviews, merchant_id)
    out = finish_summary(line_aggregates(facts), ratings).select(*SUMMARY_COLUMNS)
    return summary_order(out) if ordered else out


def all_merchant_summary(lines: DataFrame, reviews: DataFrame, ratings: DataFrame) -> DataFrame:
    """The product summary of every shop in one pass (the catalog applies to all shops)."""
    facts = summary_facts(lines, reviews, None)
    return finish_summary(line_aggregates(facts), ratings).select(*SUMMARY_COLUMNS)


def approx_review_counts(
    lines: DataFrame, reviews: DataFrame, ratings: DataFrame, merchant_id: str
) -> DataFrame:
    """Per product of one shop: exact review_count and a HyperLogLog estimate (1.6% rsd).

    The sketch of a product with few reviews is small, and repeats of a review don't
    change it, so it is built from the different reviews that the exact count needs
    anyway.
    """
    different = product_reviews(lines, reviews, merchant_id).select(*KEYS, "service_id").distinct()
    return different.groupBy(*KEYS).agg(
        F.count("service_id").alias("review_count"),
        F.hll_sketch_estimate(F.hll_sketch_agg("service_id", 12)).alias("approx_review_count"))


# Reference SQL (DuckDB): the line-level join of every line to every matching
# catalog row, aggregated directly, as an independent statement of the summary.
PRODUCT_REVIEWS_CTE = """
product_reviews AS (
    SELECT
        l.product__sku AS product_sku,
        l.product__title AS product_title,
        l.rating__rating AS product_review_rating,
        l.review AS product_review_text,
        l.created_at AS review_created_at,
        r.merchant_id,
        r.service_rating,
        r.service_id,
        l._parent_id AS review_row_id
    FROM bronze_review_lines AS l
    JOIN staged_reviews AS r ON l._parent_id = r._row_id
)"""

RATED_PRODUCT_REVIEWS_CTE = """
rated_product_reviews AS (
    SELECT p.*, c.product_rating AS catalog_rating
    FROM product_reviews AS p
    LEFT JOIN staged_ratings AS c
      ON p.product_sku = c.product_sku AND p.merchant_id = c.merchant_id
)"""

SUMMARY_SELECT = """
SELECT
    merchant_id,
    product_sku,
    max(product_title) AS product_title,
    count(DISTINCT service_id) AS review_count,
    round(avg(product_review_rating) * 100) / 100 + 0.0 AS avg_product_review_rating,
    round(avg(service_rating) * 100) / 100 + 0.0 AS avg_service_rating,
    max(catalog_rating) AS catalog_rating,
    round((avg(product_review_rating) - max(catalog_rating)) * 100) / 100 + 0.0 AS rating_delta,
    max(review_created_at) AS latest_review_date,
    min(review_created_at) AS first_review_date,
    count(product_review_text) AS reviews_with_text,
    count(*) FILTER (WHERE product_review_rating <= 2) AS negative_reviews,
    count(*) FILTER (WHERE product_review_rating >= 4) AS positive_reviews,
    CASE
        WHEN count(*) FILTER (WHERE product_review_rating <= 2)
           > count(*) FILTER (WHERE product_review_rating >= 4) THEN 'negative'
        WHEN count(*) FILTER (WHERE product_review_rating <= 2)
           < count(*) FILTER (WHERE product_review_rating >= 4) THEN 'positive'
        ELSE 'neutral'
    END AS overall_sentiment
FROM rated_product_reviews
GROUP BY merchant_id, product_sku"""


def _summary_sql() -> str:
    from reviewhouse.operators.staging import LARGEST_SHOP_CTE, STAGED_RATINGS_CTE, STAGED_REVIEWS_CTE

    return (f"WITH {LARGEST_SHOP_CTE}, {STAGED_REVIEWS_CTE}, {STAGED_RATINGS_CTE}, "
            f"{PRODUCT_REVIEWS_CTE}, {RATED_PRODUCT_REVIEWS_CTE}")


PRODUCT_REVIEWS_SQL = _summary_sql() + " SELECT * FROM product_reviews"
RATED_PRODUCT_REVIEWS_SQL = _summary_sql() + " SELECT * FROM rated_product_reviews"
PRODUCT_SUMMARY_SQL = _summary_sql() + SUMMARY_SELECT

# Every shop at once: the cleaned reviews of all shops, the catalog for all.
ALL_MERCHANT_SUMMARY_SQL = """
WITH staged_reviews AS (
    SELECT _row_id, coalesce(merchant__identifier, 'unknown') AS merchant_id,
           service__id AS service_id, service__rating__rating AS service_rating
    FROM bronze_reviews
),
staged_ratings AS (
    SELECT sku AS product_sku, rating AS product_rating FROM bronze_product_ratings
),
product_reviews AS (
    SELECT l.product__sku AS product_sku, l.product__title AS product_title,
           l.rating__rating AS product_review_rating, l.review AS product_review_text,
           l.created_at AS review_created_at, r.merchant_id, r.service_rating, r.service_id
    FROM bronze_review_lines AS l JOIN staged_reviews AS r ON l._parent_id = r._row_id
),
rated_product_reviews AS (
    SELECT p.*, c.product_rating AS catalog_rating
    FROM product_reviews AS p LEFT JOIN staged_ratings AS c ON p.product_sku = c.product_sku
)""" + SUMMARY_SELECT
