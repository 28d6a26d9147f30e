"""Per-run accounting of landed data: counts and missing pages."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reviewhouse.sources.lookups import catalog_records
from reviewhouse.sources.pages import parse_pages, reviews_of_parsed


def load_row_counts(pages: DataFrame, lookups: DataFrame, runs: DataFrame) -> DataFrame:
    """Per load run: fetches, good_pages, reviews, lines, lookups, catalog_records.

    Each landed table is reduced to one row per run before joining the run list.
    """
    parsed = parse_pages(pages)
    ok = F.col("verdict") == "ok"
    n_reviews = F.coalesce(F.array_size("reviews"), F.lit(0))
    n_lines = F.coalesce(F.aggregate("reviews", F.lit(0), lambda n, r: n + F.coalesce(F.array_size(r["products"]), F.lit(0))), F.lit(0))
    page_counts = parsed.select("load_id", "verdict", reviews_of_parsed().alias("reviews")).groupBy("load_id").agg(
        F.count(F.lit(1)).alias("fetches"),
        F.count_if(ok).alias("good_pages"),
        F.sum(n_reviews).alias("reviews"),
        F.sum(n_lines).alias("lines"),
    )
    lookup_counts = lookups.groupBy("load_id").agg(F.count(F.lit(1)).alias("lookups"))
    record_counts = catalog_records(lookups).groupBy("load_id").agg(F.count(F.lit(1)).alias("catalog_records"))
    out = (
        runs.select("load_id")
        .join(page_counts, "load_id", "left")
        .join(lookup_counts, "load_id", "left")
        .join(record_counts, "load_id", "left")
    )
    cols = ["fetches", "good_pages", "reviews", "lines", "lookups", "catalog_records"]
    return out.select("load_id", *[F.coalesce(F.col(c), F.lit(0)).cast("bigint").alias(c) for c in cols])


def page_states(pages: DataFrame) -> DataFrame:
    """load_id, page, good (some fetch is usable) and meta_pages (the greatest page total its usable fetches report)."""
    good = F.col("verdict") == "ok"
    return parse_pages(pages).groupBy("load_id", "page").agg(
        F.max(good).alias("good"), F.max(F.when(good, F.col("env.summary.meta.pages"))).alias("meta_pages"))


def due_pages(states: DataFrame, runs: DataFrame) -> DataFrame:
    """load_id, merchant_identifier, page for expected pages that have no good one among ``states``.

    A run's expected pages are 1 to min(max_pages, total), where total is the
    largest page total its usable pages report, else its largest usable page
    number, else 1.  Runs count when they landed pages or stopped early.
    """
    per_run = states.groupBy("load_id").agg(
        F.max("meta_pages").alias("meta_total"),
        F.max(F.when(F.col("good"), F.col("page"))).alias("max_good_page"),
        F.lit(True).alias("landed"),
    )
    r = runs.join(per_run, "load_id", "left").where(
        F.col("landed").isNotNull() | (F.col("status") == 1)
    )
    total = F.coalesce(F.col("meta_total"), F.col("max_good_page"), F.lit(1))
    last = F.least(F.col("max_pages"), total)
    pages_due = F.when(last >= 1, F.sequence(F.lit(1).cast("bigint"), last.cast("bigint")))
    expected = r.select("load_id", "merchant_identifier", F.explode(pages_due).alias("page"))
    return expected.join(states.where("good"), ["load_id", "page"], "left_anti").select(
        "load_id", "merchant_identifier", "page")


def missing_pages(pages: DataFrame, runs: DataFrame) -> DataFrame:
    """load_id, merchant_identifier, page for expected pages with no usable landed copy (see :func:`due_pages`)."""
    return due_pages(page_states(pages), runs)


def _good_elements_cte() -> str:
    from reviewhouse.sources.pages import GOOD_ELEMENTS_CTE

    return GOOD_ELEMENTS_CTE


def _answers_cte() -> str:
    from reviewhouse.sources.lookups import ANSWER_ELEMENTS_CTE

    return ANSWER_ELEMENTS_CTE


# Reference SQL (DuckDB).
LOAD_ROW_COUNTS_SQL = f"""
WITH {_good_elements_cte()}, {_answers_cte()},
page_counts AS (
    SELECT load_id, count(*) AS fetches FROM review_pages GROUP BY load_id
),
good_counts AS (
    SELECT load_id, count(*) AS good_pages FROM good GROUP BY load_id
),
element_counts AS (
    SELECT load_id, count(*) AS reviews,
           sum(CASE WHEN json_type(e, '$.products') = 'ARRAY'
                    THEN json_array_length(e, '$.products') ELSE 0 END) AS lines
    FROM elements GROUP BY load_id
),
lookup_counts AS (SELECT load_id, count(*) AS lookups FROM rating_lookups GROUP BY load_id),
record_counts AS (SELECT load_id, count(*) AS catalog_records FROM records GROUP BY load_id)
SELECT r.load_id,
       coalesce(p.fetches, 0) AS fetches, coalesce(g.good_pages, 0) AS good_pages,
       coalesce(e.reviews, 0) AS reviews, CAST(coalesce(e.lines, 0) AS BIGINT) AS lines,
       coalesce(l.lookups, 0) AS lookups, coalesce(c.catalog_records, 0) AS catalog_records
FROM load_runs AS r
LEFT JOIN page_counts AS p USING (load_id)
LEFT JOIN good_counts AS g USING (load_id)
LEFT JOIN element_counts AS e USING (load_id)
LEFT JOIN lookup_counts AS l USING (load_id)
LEFT JOIN record_counts AS c USING (load_id)
"""

MISSING_PAGES_SQL = f"""
WITH {_good_elements_cte()},
good_pages AS (SELECT DISTINCT load_id, page FROM good),
landed AS (SELECT DISTINCT load_id FROM review_pages),
totals AS (
    SELECT load_id,
           max(TRY_CAST(json_extract(j, '$.summary.meta.pages') AS BIGINT)) AS meta_total,
           max(page) AS max_good_page
    FROM good GROUP BY load_id
),
due AS (
    SELECT r.load_id, r.merchant_identifier,
           least(r.max_pages, coalesce(t.meta_total, t.max_good_page, 1)) AS last_page
    FROM load_runs AS r
    LEFT JOIN totals AS t USING (load_id)
    WHERE r.load_id IN (SELECT load_id FROM landed) OR r.status = 1
),
expected AS (
    SELECT load_id, merchant_identifier, unnest(range(1, last_page + 1)) AS page
    FROM due WHERE last_page >= 1
)
SELECT load_id, merchant_identifier, page
FROM expected
WHERE (load_id, page) NOT IN (SELECT (load_id, page) FROM good_pages)
"""
