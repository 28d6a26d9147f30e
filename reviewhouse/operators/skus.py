"""Reviewed SKUs: the enrichment work list."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reviewhouse.sources.pages import review_elements


def landed_line_skus(pages: DataFrame) -> DataFrame:
    """load_id, sku for every line of every usable landed review (NULL and empty SKUs skipped)."""
    el = review_elements(pages)
    skus = el.select("load_id", F.explode("r.products.product.sku").alias("sku"))
    return skus.where(F.col("sku").isNotNull() & (F.col("sku") != ""))


def reviewed_skus(pages: DataFrame) -> DataFrame:
    """load_id, sku, lines: distinct SKUs mentioned by each run's landed reviews."""
    return landed_line_skus(pages).groupBy("load_id", "sku").agg(F.count(F.lit(1)).alias("lines"))


def approx_distinct_skus(pages: DataFrame, rsd: float = 0.01) -> DataFrame:
    """load_id, skus (exact), approx_skus (HyperLogLog++) per run."""
    per_run = reviewed_skus(pages)
    exact = per_run.groupBy("load_id").agg(F.count(F.lit(1)).alias("skus"))
    approx = landed_line_skus(pages).groupBy("load_id").agg(
        F.approx_count_distinct("sku", rsd).alias("approx_skus"))
    return exact.join(approx, "load_id").select("load_id", "skus", "approx_skus")


def pending_lookups(lines: DataFrame, stored_catalog: DataFrame, answered: DataFrame) -> DataFrame:
    """Reviewed SKUs (not NULL, not empty) with no stored and no landed catalog record.

    ``answered`` holds landed catalog records (column ``sku``).  Lines are
    reduced to distinct SKUs with counts before the anti joins.
    """
    reviewed = (
        lines.where(F.col("product__sku").isNotNull() & (F.col("product__sku") != ""))
        .groupBy(F.col("product__sku").alias("sku"))
        .agg(F.count(F.lit(1)).alias("lines"))
    )
    known = (
        stored_catalog.select("sku").unionByName(answered.select("sku"))
        .where(F.col("sku").isNotNull()).distinct()
    )
    return reviewed.join(known, "sku", "left_anti")


def _line_elements_cte() -> str:
    from reviewhouse.sources.pages import LINE_ELEMENTS_CTE

    return LINE_ELEMENTS_CTE


# Reference SQL (DuckDB).
REVIEWED_SKUS_SQL = f"""
WITH {_line_elements_cte()}
SELECT load_id, p->>'$.product.sku' AS sku, count(*) AS lines
FROM line_elements
WHERE p->>'$.product.sku' IS NOT NULL AND p->>'$.product.sku' <> ''
GROUP BY 1, 2
"""


def _answers_cte() -> str:
    from reviewhouse.sources.lookups import ANSWER_ELEMENTS_CTE

    return ANSWER_ELEMENTS_CTE


PENDING_LOOKUPS_SQL = f"""
WITH {_answers_cte()}
SELECT product__sku AS sku, count(*) AS lines
FROM bronze_review_lines
WHERE product__sku IS NOT NULL AND product__sku <> ''
  AND product__sku NOT IN (SELECT sku FROM bronze_product_ratings WHERE sku IS NOT NULL)
  AND product__sku NOT IN (SELECT sku FROM records WHERE sku IS NOT NULL)
GROUP BY product__sku
"""
