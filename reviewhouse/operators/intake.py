"""Pre-load screening of landed reviews."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reviewhouse.operators.quality import ACCEPTED_RATINGS
from reviewhouse.sources.pages import review_elements

NULL_URL = "null_url"
BAD_SERVICE_RATING = "bad_service_rating"
NULL_LINE_SKU = "null_line_sku"
BAD_LINE_RATING = "bad_line_rating"


def _outside(c):
    return c.isNotNull() & ~c.isin(list(ACCEPTED_RATINGS))


def quarantine_reviews(pages: DataFrame) -> DataFrame:
    """fetch_id, position, url, reason (NULL when accepted) for every landed review.

    Line conditions are evaluated on the review's own ``products`` array with
    higher-order functions, so no join or shuffle is needed.
    """
    el = review_elements(pages)
    r = F.col("r")
    products = r["products"]
    null_sku = F.coalesce(F.exists(products, lambda p: p["product"]["sku"].isNull()), F.lit(False))
    bad_line = F.coalesce(F.exists(products, lambda p: _outside(p["rating"]["rating"])), F.lit(False))
    reason = (
        F.when(r["url"].isNull(), F.lit(NULL_URL))
        .when(_outside(r["service"]["rating"]["rating"]), F.lit(BAD_SERVICE_RATING))
        .when(null_sku, F.lit(NULL_LINE_SKU))
        .when(bad_line, F.lit(BAD_LINE_RATING))
    )
    return el.select("fetch_id", "position", r["url"].alias("url"), reason.alias("reason"))


def accepted_pages_filter(quarantine: DataFrame) -> DataFrame:
    """(fetch_id, position) keys of accepted reviews."""
    return quarantine.where(F.col("reason").isNull()).select("fetch_id", "position")



def _line_elements_cte() -> str:
    from reviewhouse.sources.pages import LINE_ELEMENTS_CTE

    return LINE_ELEMENTS_CTE


# Reference SQL (DuckDB).
QUARANTINE_REVIEWS_SQL = f"""
WITH {_line_elements_cte()},
line_flags AS (
    SELECT fetch_id, position,
           bool_or(p->>'$.product.sku' IS NULL) AS null_sku,
           bool_or(TRY_CAST(p->>'$.rating.rating' AS BIGINT) NOT IN (1, 2, 3, 4, 5)) AS bad_rating
    FROM line_elements GROUP BY fetch_id, position
)
SELECT e.fetch_id, e.position, e.e->>'$.url' AS url,
    CASE
        WHEN e.e->>'$.url' IS NULL THEN 'null_url'
        WHEN TRY_CAST(e.e->>'$.service.rating.rating' AS BIGINT) NOT IN (1, 2, 3, 4, 5) THEN 'bad_service_rating'
        WHEN coalesce(f.null_sku, false) THEN 'null_line_sku'
        WHEN coalesce(f.bad_rating, false) THEN 'bad_line_rating'
    END AS reason
FROM elements AS e LEFT JOIN line_flags AS f USING (fetch_id, position)
"""
