"""Data-quality checks.  Each check returns its violations; an empty result passes.

The report form (:func:`check_counts`) evaluates many checks with few scans:
all not-null checks of one table share one aggregate, and the other checks
are one aggregate each, so no violation rows travel to the driver.
"""

from __future__ import annotations

import datetime as _dt
from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reviewhouse.functions.times import today_utc, utc_date
from reviewhouse.operators.staging import REVIEW_DEFAULTS

ACCEPTED_RATINGS = (1, 2, 3, 4, 5)
ERROR = "error"
WARN = "warn"


# -- violation finders -------------------------------------------------------

def not_null_failures(df: DataFrame, table: str, columns: Iterable[str]) -> DataFrame:
    """table_name, column_name, failures (NULL rows) for every listed column, passing ones too."""
    columns = list(columns)
    counts = df.agg(*[F.count_if(F.col(c).isNull()).alias(c) for c in columns])
    stack = ", ".join(f"'{c}', `{c}`" for c in columns)
    return counts.select(
        F.lit(table).alias("table_name"),
        F.expr(f"stack({len(columns)}, {stack}) as (column_name, failures)"),
    )


def duplicate_values(df: DataFrame, table: str, column: str) -> DataFrame:
    """table_name, column_name, value, occurrences for non-NULL values in more than one row."""
    return (
        df.where(F.col(column).isNotNull())
        .groupBy(F.col(column).alias("value"))
        .agg(F.count(F.lit(1)).alias("occurrences"))
        .where(F.col("occurrences") > 1)
        .select(F.lit(table).alias("table_name"), F.lit(column).alias("column_name"),
                F.col("value").cast("string").alias("value"), "occurrences")
    )


def rejected_values(df: DataFrame, table: str, column: str, accepted=ACCEPTED_RATINGS) -> DataFrame:
    """table_name, column_name, value, occurrences for non-NULL values outside ``accepted``."""
    c = F.col(column)
    return (
        df.where(c.isNotNull() & ~c.isin(list(accepted)))
        .groupBy(c.alias("value"))
        .agg(F.count(F.lit(1)).alias("occurrences"))
        .select(F.lit(table).alias("table_name"), F.lit(column).alias("column_name"),
                "value", "occurrences")
    )


def orphans(child: DataFrame, child_col: str, parent: DataFrame, parent_col: str) -> DataFrame:
    """Non-NULL child values equal to no non-NULL parent value, with their child row counts.

    The child side is reduced to distinct values with counts before the anti
    join, so repeated keys (a hot SKU) are combined map-side.
    """
    values = (
        child.where(F.col(child_col).isNotNull())
        .groupBy(F.col(child_col).alias("value"))
        .agg(F.count(F.lit(1)).alias("rows"))
    )
    keys = parent.where(F.col(parent_col).isNotNull()).select(F.col(parent_col).alias("value")).distinct()
    return values.join(keys, "value", "left_anti")


def check_relationships(lines: DataFrame, reviews: DataFrame, ratings: DataFrame) -> DataFrame:
    """line_parent (error): lines whose parent review is not stored;
    line_sku (warn): reviewed SKUs with no catalog row."""
    parent = orphans(lines, "_parent_id", reviews, "_row_id").select(
        F.lit("line_parent").alias("relationship"), F.lit(ERROR).alias("severity"), "value", "rows")
    sku = orphans(lines, "product__sku", ratings, "sku").select(
        F.lit("line_sku").alias("relationship"), F.lit(WARN).alias("severity"), "value", "rows")
    return parent.unionByName(sku)


def critical_field_nulls(staged_reviews: DataFrame) -> DataFrame:
    """Cleaned reviews with a NULL in any of the seven defaulted columns."""
    cols = list(REVIEW_DEFAULTS)
    cond = F.lit(False)
    for c in cols:
        cond = cond | F.col(c).isNull()
    return staged_reviews.where(cond).select("review_id", *cols)


def out_of_range(staged_ratings: DataFrame, low: float = 1.0, high: float = 5.0) -> DataFrame:
    """Cleaned catalog ratings below ``low`` or above ``high`` (NaN counts as above)."""
    r = F.col("product_rating")
    bad = r.isNotNull() & (F.isnan(r) | (r < F.lit(low)) | (r > F.lit(high)))
    return staged_ratings.where(bad).select("product_sku", "product_rating")


def future_dates(staged_reviews: DataFrame, as_of: _dt.date | None = None) -> DataFrame:
    """Cleaned reviews whose last update, as a UTC date, is after ``as_of`` (default today, UTC)."""
    as_of = as_of or today_utc()
    today = F.lit(as_of).cast("date")
    return staged_reviews.where(utc_date(F.col("last_updated_date")) > today).select(
        "review_id", "last_updated_date", today.alias("today")
    )


# -- report form ---------------------------------------------------------------
#
# Each table is scanned as few times as possible: a key's not-null and unique
# checks share one ``groupBy(key)`` (the NULL group counts the NULL rows), all
# row-level checks of a table share one aggregate, and each relationship is
# one anti join of distinct child values.

def _stacked(counts: DataFrame, table: str, checks: list[tuple[str, str]]) -> DataFrame:
    """One row per (check_name, severity) from a one-row frame with a column per check."""
    pairs = ", ".join(f"'{name}', '{sev}', CAST(`{name}` AS BIGINT)" for name, sev in checks)
    return counts.select(
        F.lit(table).alias("table_name"),
        F.expr(f"stack({len(checks)}, {pairs}) AS (check_name, severity, failures)"),
    )


def _key_checks(df: DataFrame, table: str, column: str, unique: bool = True) -> DataFrame:
    per_value = df.groupBy(F.col(column).alias("v")).agg(F.count(F.lit(1)).alias("n"))
    counts = per_value.agg(
        F.coalesce(F.sum(F.when(F.col("v").isNull(), F.col("n"))), F.lit(0)).alias(f"{column}.not_null"),
        F.count_if(F.col("v").isNotNull() & (F.col("n") > 1)).alias(f"{column}.unique"),
    )
    checks = [(f"{column}.not_null", ERROR)] + ([(f"{column}.unique", ERROR)] if unique else [])
    return _stacked(counts, table, checks)


def _row_checks(df: DataFrame, table: str, conditions: dict[str, Column], distinct: dict[str, Column]) -> DataFrame:
    """Row-count checks (``conditions``) and distinct-rejected-value checks (``distinct``) in one pass."""
    measures = [F.count_if(c).alias(name) for name, c in conditions.items()]
    measures += [F.count_distinct(v).alias(name) for name, v in distinct.items()]
    counts = df.agg(*measures)
    return _stacked(counts, table, [(name, ERROR) for name in list(conditions) + list(distinct)])


def _rejected(column: str) -> Column:
    c = F.col(column)
    return F.when(c.isNotNull() & ~c.isin(list(ACCEPTED_RATINGS)), c)


def _relationship_rows(child, child_col, parent, parent_col, table, severity) -> DataFrame:
    o = orphans(child, child_col, parent, parent_col)
    counts = o.agg(F.coalesce(F.sum("rows"), F.lit(0)).alias(f"{child_col}.relationship"))
    return _stacked(counts, table, [(f"{child_col}.relationship", severity)])


def check_counts(layers: dict[str, DataFrame], as_of: _dt.date | None = None) -> DataFrame:
    """The 32 checks over the three layers: table_name, check_name, severity, failures, status.

    ``layers`` maps published names (``bronze.reviews``, ``silver.reviews``, ...) to DataFrames.
    """
    br, bl, bp = layers["bronze.reviews"], layers["bronze.reviews__products"], layers["bronze.product_ratings"]
    sr, sp = layers["silver.reviews"], layers["silver.product_ratings"]
    gs, gl, gt = (layers["gold.product_summary"], layers["gold.product_ratings_summary"],
                  layers["gold.top_products_by_reviews"])
    today = F.lit(as_of or today_utc()).cast("date")
    critical = F.lit(False)
    for c in REVIEW_DEFAULTS:
        critical = critical | F.col(c).isNull()
    rating = F.col("product_rating")
    parts = [
        _key_checks(br, "bronze.reviews", "url"),
        _row_checks(bl, "bronze.reviews__products",
                    {"product__sku.not_null": F.col("product__sku").isNull(),
                     "_parent_id.not_null": F.col("_parent_id").isNull()},
                    {"rating__rating.accepted": _rejected("rating__rating")}),
        _relationship_rows(bl, "product__sku", sp, "product_sku", "bronze.reviews__products", WARN),
        _relationship_rows(bl, "_parent_id", br, "_row_id", "bronze.reviews__products", ERROR),
        _key_checks(bp, "bronze.product_ratings", "sku"),
        _key_checks(sr, "silver.reviews", "review_id"),
        _row_checks(sr, "silver.reviews",
                    {**{f"{c}.not_null": F.col(c).isNull() for c in REVIEW_DEFAULTS},
                     "critical_fields": critical,
                     "future_dates": utc_date(F.col("last_updated_date")) > today},
                    {"service_rating.accepted": _rejected("service_rating")}),
        _key_checks(sp, "silver.product_ratings", "product_sku"),
        _row_checks(sp, "silver.product_ratings",
                    {"merchant_id.not_null": F.col("merchant_id").isNull(),
                     "rating_range": rating.isNotNull() & (F.isnan(rating) | (rating < 1.0) | (rating > 5.0))},
                    {}),
        _row_checks(gs, "gold.product_summary", {"merchant_id.not_null": F.col("merchant_id").isNull()}, {}),
        _key_checks(gs, "gold.product_summary", "product_sku"),
        _key_checks(gl, "gold.product_ratings_summary", "product_sku"),
        _row_checks(gt, "gold.top_products_by_reviews",
                    {"product_sku.not_null": F.col("product_sku").isNull(),
                     "review_count.not_null": F.col("review_count").isNull()}, {}),
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    status = (
        F.when(F.col("failures") == 0, F.lit("pass"))
        .when(F.col("severity") == WARN, F.lit("warn"))
        .otherwise(F.lit("fail"))
    )
    return out.withColumn("status", status)


def run_outcome(report_rows: list) -> str:
    """fail if any error check failed, else warn if any warning failed, else pass."""
    statuses = {r["status"] for r in report_rows}
    if "fail" in statuses:
        return "fail"
    if "warn" in statuses:
        return "warn"
    return "pass"


# Reference SQL (DuckDB) for the single-table checks, over the stored tables
# registered under their names.
CHECK_NOT_NULL_SQL = """
SELECT 'bronze_reviews' AS table_name, 'url' AS column_name,
       count(*) FILTER (WHERE url IS NULL) AS failures FROM bronze_reviews
UNION ALL
SELECT 'bronze_review_lines', 'product__sku', count(*) FILTER (WHERE product__sku IS NULL)
FROM bronze_review_lines
UNION ALL
SELECT 'bronze_review_lines', '_parent_id', count(*) FILTER (WHERE _parent_id IS NULL)
FROM bronze_review_lines
UNION ALL
SELECT 'bronze_product_ratings', 'sku', count(*) FILTER (WHERE sku IS NULL)
FROM bronze_product_ratings
"""

CHECK_UNIQUE_SQL = """
SELECT 'bronze_reviews' AS table_name, 'url' AS column_name, url AS value, count(*) AS occurrences
FROM bronze_reviews WHERE url IS NOT NULL GROUP BY url HAVING count(*) > 1
UNION ALL
SELECT 'bronze_product_ratings', 'sku', sku, count(*)
FROM bronze_product_ratings WHERE sku IS NOT NULL GROUP BY sku HAVING count(*) > 1
"""

CHECK_ACCEPTED_VALUES_SQL = """
SELECT 'bronze_reviews' AS table_name, 'service__rating__rating' AS column_name,
       service__rating__rating AS value, count(*) AS occurrences
FROM bronze_reviews
WHERE service__rating__rating IS NOT NULL AND service__rating__rating NOT IN (1, 2, 3, 4, 5)
GROUP BY 3
UNION ALL
SELECT 'bronze_review_lines', 'rating__rating', rating__rating, count(*)
FROM bronze_review_lines
WHERE rating__rating IS NOT NULL AND rating__rating NOT IN (1, 2, 3, 4, 5)
GROUP BY 3
"""

CHECK_RELATIONSHIPS_SQL = """
SELECT 'line_parent' AS relationship, 'error' AS severity, _parent_id AS value, count(*) AS rows
FROM bronze_review_lines
WHERE _parent_id IS NOT NULL
  AND _parent_id NOT IN (SELECT _row_id FROM bronze_reviews WHERE _row_id IS NOT NULL)
GROUP BY _parent_id
UNION ALL
SELECT 'line_sku', 'warn', product__sku, count(*)
FROM bronze_review_lines
WHERE product__sku IS NOT NULL
  AND product__sku NOT IN (SELECT sku FROM bronze_product_ratings WHERE sku IS NOT NULL)
GROUP BY product__sku
"""


def _staged_sql(body: str) -> str:
    from reviewhouse.operators.staging import LARGEST_SHOP_CTE, STAGED_RATINGS_CTE, STAGED_REVIEWS_CTE

    return f"WITH {LARGEST_SHOP_CTE}, {STAGED_REVIEWS_CTE}, {STAGED_RATINGS_CTE} {body}"


CHECK_CRITICAL_FIELDS_SQL = _staged_sql("""
SELECT review_id, merchant_id, rating_min, rating_max, moderation_status, verification_state,
       helpful_votes, review_locale
FROM staged_reviews
WHERE merchant_id IS NULL OR rating_min IS NULL OR rating_max IS NULL OR moderation_status IS NULL
   OR verification_state IS NULL OR helpful_votes IS NULL OR review_locale IS NULL
""")

CHECK_RANGE_SQL = _staged_sql("""
SELECT product_sku, product_rating
FROM staged_ratings
WHERE product_rating IS NOT NULL
  AND (isnan(product_rating) OR product_rating < 1.0 OR product_rating > 5.0)
""")

CHECK_FUTURE_DATES_SQL = _staged_sql("""
SELECT review_id, last_updated_date, CAST(timezone('UTC', now()) AS DATE) AS today
FROM staged_reviews
WHERE CAST(timezone('UTC', last_updated_date) AS DATE) > CAST(timezone('UTC', now()) AS DATE)
""")


def _report_sql() -> str:
    from reviewhouse.operators.staging import LARGEST_SHOP_CTE, STAGED_RATINGS_CTE, STAGED_REVIEWS_CTE
    from reviewhouse.operators.summary import PRODUCT_SUMMARY_SQL

    def nulls(table, source, column):
        return (f"SELECT '{table}', '{column}.not_null', 'error', "
                f"count(*) FILTER (WHERE {column} IS NULL) FROM {source}")

    def unique(table, source, column):
        return (f"SELECT '{table}', '{column}.unique', 'error', count(*) FROM "
                f"(SELECT {column} FROM {source} WHERE {column} IS NOT NULL GROUP BY 1 HAVING count(*) > 1)")

    def accepted(table, source, column):
        return (f"SELECT '{table}', '{column}.accepted', 'error', count(DISTINCT {column}) "
                f"FILTER (WHERE {column} NOT IN (1, 2, 3, 4, 5)) FROM {source}")

    defaulted = ["merchant_id", "rating_min", "rating_max", "moderation_status", "verification_state",
                 "helpful_votes", "review_locale"]
    lines = "bronze.reviews__products"
    parts = [
        nulls("bronze.reviews", "bronze_reviews", "url"),
        unique("bronze.reviews", "bronze_reviews", "url"),
        nulls(lines, "bronze_review_lines", "product__sku"),
        f"SELECT '{lines}', 'product__sku.relationship', 'warn', count(*) FROM bronze_review_lines "
        "WHERE product__sku IS NOT NULL AND product__sku NOT IN "
        "(SELECT product_sku FROM staged_ratings WHERE product_sku IS NOT NULL)",
        accepted(lines, "bronze_review_lines", "rating__rating"),
        nulls(lines, "bronze_review_lines", "_parent_id"),
        f"SELECT '{lines}', '_parent_id.relationship', 'error', count(*) FROM bronze_review_lines "
        "WHERE _parent_id IS NOT NULL AND _parent_id NOT IN "
        "(SELECT _row_id FROM bronze_reviews WHERE _row_id IS NOT NULL)",
        nulls("bronze.product_ratings", "bronze_product_ratings", "sku"),
        unique("bronze.product_ratings", "bronze_product_ratings", "sku"),
        nulls("silver.reviews", "staged_reviews", "review_id"),
        unique("silver.reviews", "staged_reviews", "review_id"),
        accepted("silver.reviews", "staged_reviews", "service_rating"),
        *[nulls("silver.reviews", "staged_reviews", c) for c in defaulted],
        "SELECT 'silver.reviews', 'critical_fields', 'error', count(*) FROM staged_reviews WHERE "
        + " OR ".join(f"{c} IS NULL" for c in defaulted),
        "SELECT 'silver.reviews', 'future_dates', 'error', count(*) FROM staged_reviews "
        "WHERE CAST(timezone('UTC', last_updated_date) AS DATE) > CAST(timezone('UTC', now()) AS DATE)",
        nulls("silver.product_ratings", "staged_ratings", "product_sku"),
        unique("silver.product_ratings", "staged_ratings", "product_sku"),
        nulls("silver.product_ratings", "staged_ratings", "merchant_id"),
        "SELECT 'silver.product_ratings', 'rating_range', 'error', count(*) FROM staged_ratings "
        "WHERE product_rating IS NOT NULL AND (isnan(product_rating) OR product_rating < 1.0 OR product_rating > 5.0)",
        nulls("gold.product_summary", "summary", "merchant_id"),
        nulls("gold.product_summary", "summary", "product_sku"),
        unique("gold.product_summary", "summary", "product_sku"),
        nulls("gold.product_ratings_summary", "summary", "product_sku"),
        unique("gold.product_ratings_summary", "summary", "product_sku"),
        nulls("gold.top_products_by_reviews", "top_products", "product_sku"),
        nulls("gold.top_products_by_reviews", "top_products", "review_count"),
    ]
    body = "\nUNION ALL\n".join(parts)
    return f"""
WITH {LARGEST_SHOP_CTE}, {STAGED_REVIEWS_CTE}, {STAGED_RATINGS_CTE},
summary AS ({PRODUCT_SUMMARY_SQL}),
top_products AS (
    SELECT * FROM summary ORDER BY review_count DESC NULLS LAST, product_sku ASC NULLS LAST LIMIT 5
),
checks (table_name, check_name, severity, failures) AS (
{body}
)
SELECT table_name, check_name, severity, failures,
       CASE WHEN failures = 0 THEN 'pass' WHEN severity = 'warn' THEN 'warn' ELSE 'fail' END AS status
FROM checks
"""


# Reference SQL (DuckDB) for the whole 32-check report.
CHECK_REPORT_SQL = _report_sql()
RUN_CHECKS_SQL = f"SELECT check_name, table_name, severity, failures, status FROM ({CHECK_REPORT_SQL})"
