"""Explicit schemas for landed JSON and for the stored tables.

Landed JSON is parsed with a fixed schema so that a field absent from a whole
load is a typed NULL instead of a missing column.  Times are kept as text here
and parsed by :func:`reviewhouse.functions.times.parse_iso_timestamp`.
"""

from __future__ import annotations

from pyspark.sql import types as T

S = T.StringType()
L = T.LongType()
D = T.DoubleType()
TS = T.TimestampType()


def _f(name: str, dtype: T.DataType) -> T.StructField:
    return T.StructField(name, dtype, True)


# One element of a review's ``products`` array.
LINE_JSON = T.StructType([
    _f("product", T.StructType([_f("sku", S), _f("title", S)])),
    _f("rating", T.StructType([_f("rating", L)])),
    _f("review", S),
    _f("created_at", S),
    _f("attributes", T.StructType([_f("colour", S), _f("size", S)])),
])

# One element of a page's ``reviews`` array.
REVIEW_JSON = T.StructType([
    _f("url", S),
    _f("id", S),
    _f("merchant", T.StructType([_f("identifier", S)])),
    _f("customer", T.StructType([_f("display_name", S), _f("location", S)])),
    _f("locale", S),
    _f("last_updated_date", S),
    _f("service", T.StructType([
        _f("id", S),
        _f("created_at", S),
        _f("rating", T.StructType([_f("rating", L), _f("min", L), _f("max", L)])),
        _f("moderation_status", S),
        _f("feedback_verification_state", S),
        _f("helpful_votes", L),
        _f("title", S),
    ])),
    _f("products", T.ArrayType(LINE_JSON)),
])

CORRUPT_COLUMN = "_corrupt"

# A landed page envelope.  The corrupt-record column receives the raw text of
# bodies that are not well-formed JSON objects of this shape.
PAGE_JSON = T.StructType([
    _f("reviews", T.ArrayType(REVIEW_JSON)),
    _f("summary", T.StructType([
        _f("meta", T.StructType([_f("count", L), _f("pages", L), _f("page", L)])),
    ])),
    _f(CORRUPT_COLUMN, S),
])

# Stored flat tables, as the loader writes them.
BRONZE_REVIEWS = T.StructType([
    _f("url", S), _f("id", S), _f("merchant__identifier", S), _f("customer__display_name", S),
    _f("locale", S), _f("last_updated_date", TS), _f("service__id", S),
    _f("service__created_at", TS), _f("service__rating__rating", L),
    _f("service__rating__min", L), _f("service__rating__max", L),
    _f("service__moderation_status", S), _f("service__feedback_verification_state", S),
    _f("service__helpful_votes", L), _f("_load_id", S), _f("_row_id", S),
])

BRONZE_REVIEW_LINES = T.StructType([
    _f("_row_id", S), _f("_parent_id", S), _f("_list_idx", L), _f("product__sku", S),
    _f("product__title", S), _f("rating__rating", L), _f("review", S), _f("created_at", TS),
])

BRONZE_PRODUCT_RATINGS = T.StructType([
    _f("sku", S), _f("title", S), _f("rating", D), _f("average_rating", D),
    _f("review_text", S), _f("_load_id", S), _f("_row_id", S),
])

STORED_SCHEMAS = {
    "bronze_reviews": BRONZE_REVIEWS,
    "bronze_review_lines": BRONZE_REVIEW_LINES,
    "bronze_product_ratings": BRONZE_PRODUCT_RATINGS,
}

# Product summary columns, in stored order.
SUMMARY_COLUMNS = [
    "merchant_id", "product_sku", "product_title", "review_count",
    "avg_product_review_rating", "avg_service_rating", "catalog_rating", "rating_delta",
    "latest_review_date", "first_review_date", "reviews_with_text", "negative_reviews",
    "positive_reviews", "overall_sentiment",
]
