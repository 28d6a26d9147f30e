"""Products that customers review together."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def reviewed_together(reviews: DataFrame, lines: DataFrame, items_per_task: int = 1000) -> DataFrame:
    """Pairs of SKUs that some review holds both of, and how much more often than chance.

    A review is a url with the lines of all its stored versions; a row without a
    url is a review of its own.  Returns ``sku_a``, ``sku_b`` (in binary order),
    ``reviews_together``, ``reviews_a``, ``reviews_b`` and ``lift``: the reviews
    together over those expected if the two SKUs were reviewed independently.
    Copies of rows, lines without a stored review and NULL or empty SKUs don't
    count.

    A review with many products is split over a task for every
    ``items_per_task`` of them; pairs are counted before they are shuffled.
    """
    review = F.when(F.col("url").isNotNull(), F.concat(F.lit("u"), F.col("url"))).otherwise(F.concat(F.lit("r"), F.col("_row_id")))
    of_row = reviews.select(F.col("_row_id").alias("_parent_id"), review.alias("review")).distinct()
    items = (lines.where(F.col("product__sku") != "").select("_parent_id", F.col("product__sku").alias("sku"))
             .join(of_row, "_parent_id").select("review", "sku").distinct())
    per_sku = items.groupBy("sku").agg(F.count("*").alias("reviews"))
    n = items.agg(F.count_distinct("review").alias("n"))

    full = items.groupBy("review").agg(F.count("*").alias("items")).where(F.col("items") > items_per_task)
    parts = F.coalesce(F.ceil(F.col("items") / items_per_task), F.lit(1)).cast("int")
    dealt = items.join(full, "review", "left").withColumn("parts", parts)
    a = dealt.select("review", F.col("sku").alias("sku_a"), F.pmod(F.xxhash64("sku"), "parts").cast("int").alias("part"))
    b = dealt.select("review", F.col("sku").alias("sku_b"), F.explode(F.sequence(F.lit(0), F.col("parts") - 1)).alias("part"))
    pairs = a.join(b, ["review", "part"]).where("sku_a < sku_b").groupBy("sku_a", "sku_b").agg(F.count("*").alias("reviews_together"))
    counted = (pairs.join(per_sku.select(F.col("sku").alias("sku_a"), F.col("reviews").alias("reviews_a")), "sku_a")
               .join(per_sku.select(F.col("sku").alias("sku_b"), F.col("reviews").alias("reviews_b")), "sku_b"))
    lift = F.col("reviews_together") * F.col("n") / (F.col("reviews_a").cast("double") * F.col("reviews_b"))
    # ``n`` is a single row.
    return counted.crossJoin(F.broadcast(n)).select("sku_a", "sku_b", "reviews_together", "reviews_a", "reviews_b", lift.alias("lift"))


# Reference SQL (DuckDB).
REVIEWED_TOGETHER_SQL = """
WITH items AS (
    SELECT DISTINCT CASE WHEN r.url IS NULL THEN 'r' || r._row_id ELSE 'u' || r.url END AS review, l.product__sku AS sku
    FROM bronze_reviews AS r JOIN bronze_review_lines AS l ON l._parent_id = r._row_id
    WHERE l.product__sku <> ''
),
per_sku AS (SELECT sku, count(*) AS n FROM items GROUP BY sku)
SELECT a.sku AS sku_a, b.sku AS sku_b, count(*) AS reviews_together, any_value(x.n) AS reviews_a, any_value(y.n) AS reviews_b,
       count(*) * (SELECT count(DISTINCT review) FROM items) / (any_value(x.n)::DOUBLE * any_value(y.n)) AS lift
FROM items AS a JOIN items AS b ON a.review = b.review AND a.sku < b.sku
JOIN per_sku AS x ON x.sku = a.sku JOIN per_sku AS y ON y.sku = b.sku
GROUP BY a.sku, b.sku
"""
