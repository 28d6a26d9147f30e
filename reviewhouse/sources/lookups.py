"""Landed catalog-rating answers: parsing, failures and SKU mismatches.

Each ``rating_lookups`` row is one request for one SKU's catalog rating.  An
answer is JSON ``{"products": [{"sku", "title", "rating", "average_rating",
"review_text"}, ...]}`` where ``rating`` is either a number or an object
``{"rating": number, "count": n}``.  Answers are small, so each body is parsed
once as VARIANT, which reads both shapes of ``rating`` without a schema guess.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reviewhouse.functions.json_values import only_value
from reviewhouse.functions.sentiment import rating_first_label

TIMEOUT = "timeout"
HTTP_ERROR = "http_error"
BAD_JSON = "bad_json"
EMPTY = "empty"

LOOKUP_COLUMNS = (
    "lookup_id", "load_id", "merchant_identifier", "requested_sku", "period_days", "fetched_at",
)


def _number(value: Column, path: str) -> Column:
    """The number at ``path``; NULL for text, truth values and objects."""
    kind = F.schema_of_variant(F.try_variant_get(value, path, "variant"))
    return F.when(kind.rlike("^(BIGINT|DOUBLE|FLOAT|DECIMAL)"), F.try_variant_get(value, path, "double"))


def parse_lookups(lookups: DataFrame) -> DataFrame:
    """Every lookup with ``products`` (array of VARIANT or NULL) and ``reason`` (NULL when usable)."""
    v = only_value(F.col("body"))
    parsed = lookups.select(
        *LOOKUP_COLUMNS, "http_status", "body",
        F.try_variant_get(v, "$.products", "array<variant>").alias("products"),
        F.startswith(F.schema_of_variant(v), F.lit("OBJECT")).alias("_is_object"),
    )
    status = F.col("http_status")
    reason = (
        F.when(status.isNull(), F.lit(TIMEOUT))
        .when(status != 200, F.lit(HTTP_ERROR))
        .when(F.col("body").isNull() | ~F.coalesce(F.col("_is_object"), F.lit(False)), F.lit(BAD_JSON))
        .when(F.col("products").isNull() | (F.size("products") == 0), F.lit(EMPTY))
    )
    return parsed.withColumn("reason", reason).drop("_is_object")


def catalog_records(lookups: DataFrame) -> DataFrame:
    """One row per element of every usable answer, every answer counted.

    lookup_id, position, requested_sku, sku (as answered), title, rating,
    rating_count, average_rating, review_text, category, plus the lookup's
    load_id, merchant_identifier, period_days and fetched_at.
    """
    ok = parse_lookups(lookups).where(F.col("reason").isNull())
    el = ok.select(*LOOKUP_COLUMNS, F.posexplode("products").alias("position", "e"))
    e = F.col("e")
    rating = F.coalesce(_number(e, "$.rating"), _number(e, "$.rating.rating"))
    rec = el.select(
        *LOOKUP_COLUMNS, "position",
        F.try_variant_get(e, "$.sku", "string").alias("sku"),
        F.try_variant_get(e, "$.title", "string").alias("title"),
        rating.alias("rating"),
        F.try_variant_get(e, "$.rating.count", "bigint").alias("rating_count"),
        F.try_variant_get(e, "$.average_rating", "double").alias("average_rating"),
        F.try_variant_get(e, "$.review_text", "string").alias("review_text"),
    )
    return rec.withColumn("category", rating_first_label(F.col("average_rating"), F.col("review_text")))


RATING_LOOKUP_COLUMNS = (
    "lookup_id", "position", "requested_sku", "sku", "title", "rating", "rating_count",
    "average_rating", "review_text", "category",
)


def rating_lookup(lookups: DataFrame) -> DataFrame:
    """Catalog records keyed by the SKU the answer names, with a sentiment category."""
    return catalog_records(lookups).select(*RATING_LOOKUP_COLUMNS)


def lookup_failures(lookups: DataFrame) -> DataFrame:
    """lookup_id, requested_sku, reason for every lookup that yields no record."""
    return (
        parse_lookups(lookups)
        .where(F.col("reason").isNotNull())
        .select("lookup_id", "requested_sku", "reason")
    )


def lookup_sku_mismatch(lookups: DataFrame) -> DataFrame:
    """Answer elements whose sku is NULL or differs from the SKU asked for.

    ``answered`` is the number of elements in that lookup's answer.
    """
    ok = parse_lookups(lookups).where(F.col("reason").isNull())
    el = ok.select(
        "lookup_id", "requested_sku", F.size("products").cast("bigint").alias("answered"),
        F.posexplode("products").alias("position", "e"),
    )
    sku = F.try_variant_get(F.col("e"), "$.sku", "string")
    return (
        el.select("lookup_id", "position", "requested_sku", sku.alias("sku"), "answered")
        .where(F.col("sku").isNull() | (F.col("sku") != F.col("requested_sku")))
    )


def rating_lookup_period(lookups: DataFrame, period_days=None) -> DataFrame:
    """Current rating per SKU from the lookups that asked for one trailing window.

    ``period_days`` NULL selects all-time lookups.  The latest answer by
    ``fetched_at`` gives the rating; ``answers`` counts all of the SKU's records.
    """
    period = F.col("period_days")
    cond = period.isNull() if period_days is None else (period == F.lit(int(period_days)))
    rec = catalog_records(lookups.where(cond)).where(F.col("sku").isNotNull())
    agg = rec.groupBy("sku").agg(
        F.max(F.struct("fetched_at", "lookup_id", "position", "rating")).alias("latest"),
        F.count(F.lit(1)).alias("answers"),
    )
    return agg.select(
        "sku",
        F.lit(period_days).cast("int").alias("period_days"),
        F.col("latest.rating").alias("rating"),
        "answers",
    )


# Reference SQL (DuckDB) over ``rating_lookups``.
ANSWER_ELEMENTS_CTE = """
answers AS (
    SELECT *, CASE WHEN json_valid(body) THEN CAST(body AS JSON) END AS j FROM rating_lookups
),
usable AS (
    SELECT * FROM answers
    WHERE http_status = 200 AND j IS NOT NULL AND json_type(j) = 'OBJECT'
      AND json_type(j, '$.products') = 'ARRAY' AND json_array_length(j, '$.products') > 0
),
answer_elements AS (
    SELECT lookup_id, load_id, requested_sku, period_days, fetched_at,
           unnest(l) AS e, CAST(generate_subscripts(l, 1) - 1 AS INTEGER) AS position,
           len(l) AS answered
    FROM (SELECT *, CAST(json_extract(j, '$.products') AS JSON[]) AS l FROM usable)
),
records AS (
    SELECT lookup_id, load_id, position, requested_sku, period_days, fetched_at, answered,
           e->>'$.sku' AS sku,
           e->>'$.title' AS title,
           CASE WHEN json_type(e, '$.rating') = 'OBJECT' THEN TRY_CAST(e->>'$.rating.rating' AS DOUBLE)
                ELSE TRY_CAST(e->>'$.rating' AS DOUBLE) END AS rating,
           CASE WHEN json_type(e, '$.rating') = 'OBJECT' THEN TRY_CAST(e->>'$.rating.count' AS BIGINT) END
               AS rating_count,
           TRY_CAST(e->>'$.average_rating' AS DOUBLE) AS average_rating,
           e->>'$.review_text' AS review_text
    FROM answer_elements
)"""


def _category_sql() -> str:
    from reviewhouse.operators.labels import _first_keyword_sql, _rating_first_sql

    return (f"SELECT *, {_rating_first_sql('average_rating')} AS category "
            f"FROM (SELECT *, {_first_keyword_sql('review_text')} AS kw FROM records)")


RATING_LOOKUP_SQL = f"""
WITH {ANSWER_ELEMENTS_CTE}
SELECT lookup_id, position, requested_sku, sku, title, rating, rating_count, average_rating,
       review_text, category
FROM ({_category_sql()})
"""

LOOKUP_FAILURES_SQL = """
SELECT lookup_id, requested_sku, reason FROM (
    SELECT lookup_id, requested_sku,
        CASE
            WHEN http_status IS NULL THEN 'timeout'
            WHEN http_status <> 200 THEN 'http_error'
            WHEN body IS NULL OR NOT json_valid(body) THEN 'bad_json'
            WHEN json_type(CAST(body AS JSON)) <> 'OBJECT' THEN 'bad_json'
            WHEN coalesce(json_type(CAST(body AS JSON), '$.products'), '') <> 'ARRAY' THEN 'empty'
            WHEN json_array_length(CAST(body AS JSON), '$.products') = 0 THEN 'empty'
        END AS reason
    FROM rating_lookups
) WHERE reason IS NOT NULL
"""

LOOKUP_SKU_MISMATCH_SQL = f"""
WITH {ANSWER_ELEMENTS_CTE}
SELECT lookup_id, position, requested_sku, sku, answered
FROM records
WHERE sku IS NULL OR sku <> requested_sku
"""

RATING_LOOKUP_PERIOD_SQL = f"""
WITH {ANSWER_ELEMENTS_CTE}
SELECT sku, CAST(NULL AS INTEGER) AS period_days,
       arg_max(rating, (fetched_at, lookup_id, position)) AS rating,
       count(*) AS answers
FROM records
WHERE period_days IS NULL AND sku IS NOT NULL
GROUP BY sku
"""
