"""Review versions: newest copy per review, change sets and compaction.

"Newest" orders copies by ``last_updated_date`` with NULL oldest.  The choice
among tied copies is made deterministic by the fetch time, then fetch id and
position, so reruns pick the same copy.  All reductions are ``max`` over a
struct, a plain aggregate with map-side combining: a review seen in many
fetches never gathers in one task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def newest_key(*extra: str) -> Column:
    """Ordering struct for "newest copy": update time (NULL oldest), fetch time, fetch id, position."""
    return F.struct(
        F.col("last_updated_date").alias("k1"),
        F.col("fetched_at").alias("k2"),
        F.col("fetch_id").alias("k3"),
        (-F.col("position")).alias("k4"),
        *[F.col(c) for c in extra],
    )


def latest_review_versions(flat: DataFrame) -> DataFrame:
    """url, last_updated_date, copies, fetch_id, position of the newest copy of each url.

    ``flat`` holds flattened landed reviews with ``fetched_at``.
    """
    rows = flat.where(F.col("url").isNotNull())
    agg = rows.groupBy("url").agg(
        F.count(F.lit(1)).alias("copies"),
        F.max(newest_key()).alias("_pick"),
    )
    return agg.select(
        "url",
        F.col("_pick.k1").alias("last_updated_date"),
        "copies",
        F.col("_pick.k3").alias("fetch_id"),
        (-F.col("_pick.k4")).cast("int").alias("position"),
    )


def review_history(landed: DataFrame, stored_reviews: DataFrame) -> DataFrame:
    """Every version of each review with the period it was current and how its rating changed.

    ``landed`` holds flattened landed reviews with ``load_id``.  Copies with one
    url and update time are one version; one without a time is the oldest.
    Returns ``url``, ``version`` (from 1), ``valid_from``, ``valid_to``,
    ``service_rating`` (by the copy of the greatest load id), ``rating_change`` and
    ``copies``.  Copies are counted before versions are put in order, so the
    window only sees one row per version.
    """
    columns = ("url", "last_updated_date", F.col("service__rating__rating").alias("rating"))
    copies = landed.select(*columns, "load_id").unionByName(stored_reviews.select(*columns, F.col("_load_id").alias("load_id")))
    versions = copies.where(F.col("url").isNotNull()).groupBy("url", F.col("last_updated_date").alias("valid_from")).agg(
        F.max(F.struct("load_id", "rating"))["rating"].alias("service_rating"), F.count("*").alias("copies"))
    by_age = Window.partitionBy("url").orderBy(F.asc_nulls_first("valid_from"))
    return versions.select(
        "url", F.row_number().over(by_age).cast("bigint").alias("version"), "valid_from", F.lead("valid_from").over(by_age).alias("valid_to"),
        "service_rating", (F.col("service_rating") - F.lag("service_rating").over(by_age)).alias("rating_change"), "copies")


def incoming_change_set(latest: DataFrame, stored_reviews: DataFrame) -> DataFrame:
    """Classify each incoming url as insert, update or unchanged against the stored table.

    Only stored rows whose url is incoming are aggregated: the semi join runs
    first and the aggregate reuses its partitioning on url.
    """
    incoming_urls = latest.select("url")
    stored = (
        stored_reviews.select("url", "last_updated_date")
        .join(incoming_urls, "url", "left_semi")
        .groupBy("url")
        .agg(F.max("last_updated_date").alias("stored_updated"), F.lit(True).alias("_stored"))
    )
    j = latest.select("url", F.col("last_updated_date").alias("incoming_updated")).join(stored, "url", "left")
    change = (
        F.when(F.col("_stored").isNull(), F.lit("insert"))
        .when(F.col("stored_updated").eqNullSafe(F.col("incoming_updated")), F.lit("unchanged"))
        .otherwise(F.lit("update"))
    )
    return j.select("url", change.alias("change"), "stored_updated", "incoming_updated")


def newest_stored_rows(reviews: DataFrame) -> DataFrame:
    """url, versions, last_updated_date and _row_id of each non-NULL url's newest stored row."""
    rows = reviews.where(F.col("url").isNotNull())
    return rows.groupBy("url").agg(
        F.count(F.lit(1)).alias("versions"),
        F.max(F.struct(F.col("last_updated_date").alias("k1"), F.col("_row_id").alias("k2"))).alias("_p"),
    ).select("url", "versions", F.col("_p.k1").alias("last_updated_date"), F.col("_p.k2").alias("_row_id"))


def merge_conflicts(flat: DataFrame, stored_reviews: DataFrame) -> DataFrame:
    """Stored rows that a merge would replace by a copy with another service id.

    ``flat`` holds flattened landed reviews with ``fetched_at``.  For each
    incoming url the newest copy (as a merge picks it) is compared with every
    stored row of that url; rows whose ``service__id`` differs (NULL-safe) are
    reported: url, stored _row_id, both service ids and both update times.
    """
    newest = (
        flat.where(F.col("url").isNotNull())
        .groupBy("url")
        .agg(F.max(newest_key("service__id")).alias("_pick"))
        .select("url", F.col("_pick.service__id").alias("incoming_service_id"),
                F.col("_pick.k1").alias("incoming_updated"))
    )
    stored = stored_reviews.select(
        "url", F.col("_row_id").alias("stored_row_id"), F.col("service__id").alias("stored_service_id"),
        F.col("last_updated_date").alias("stored_updated"))
    joined = stored.join(newest, "url")
    return joined.where(~F.col("stored_service_id").eqNullSafe(F.col("incoming_service_id"))).select(
        "url", "stored_row_id", "stored_service_id", "incoming_service_id", "stored_updated", "incoming_updated")


def compact_reviews(reviews: DataFrame, lines: DataFrame, pick: DataFrame | None = None
                    ) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Keep each url's newest stored row and only that row's lines, each line once.

    Returns (kept reviews, kept lines, report) where the report has url,
    last_updated_date, versions, line_count and the kept row's _row_id.
    ``pick`` may pass :func:`newest_stored_rows` already computed (and
    stored).  Rows sharing a ``_row_id`` are exact copies, so ``distinct``
    (a hash aggregate on all columns) removes them.
    """
    pick = pick if pick is not None else newest_stored_rows(reviews)
    kept_ids = pick.select("_row_id")
    kept_reviews = reviews.where(F.col("url").isNotNull()).join(kept_ids, "_row_id", "left_semi").distinct()
    kept_lines = (
        lines.join(kept_ids.withColumnRenamed("_row_id", "_parent_id"), "_parent_id", "left_semi").distinct()
    )
    counts = kept_lines.groupBy("_parent_id").agg(F.count(F.lit(1)).alias("line_count"))
    report = pick.join(counts, pick["_row_id"] == counts["_parent_id"], "left").select(
        "url", "last_updated_date", "versions",
        F.coalesce(F.col("line_count"), F.lit(0)).cast("bigint").alias("line_count"),
        "_row_id",
    )
    return kept_reviews, kept_lines, report


def _flatten_sql() -> str:
    from reviewhouse.sources.pages import FLATTEN_REVIEWS_SQL

    return FLATTEN_REVIEWS_SQL


def _newest_incoming_cte() -> str:
    from reviewhouse.sources.pages import GOOD_ELEMENTS_CTE, _ts_sql

    return GOOD_ELEMENTS_CTE + f""",
copies AS (
    SELECT fetch_id, position, fetched_at, e->>'$.url' AS url, e->>'$.service.id' AS service__id,
           {_ts_sql("e->>'$.last_updated_date'")} AS last_updated_date
    FROM elements WHERE e->>'$.url' IS NOT NULL
),
newest AS (
    SELECT * FROM (
        SELECT *, row_number() OVER (
            PARTITION BY url
            ORDER BY last_updated_date DESC NULLS LAST, fetched_at DESC, fetch_id DESC, position ASC) AS rn
        FROM copies
    ) WHERE rn = 1
)"""


MERGE_CONFLICTS_SQL = f"""
WITH {_newest_incoming_cte()}
SELECT r.url, r._row_id AS stored_row_id, r.service__id AS stored_service_id,
       n.service__id AS incoming_service_id, r.last_updated_date AS stored_updated,
       n.last_updated_date AS incoming_updated
FROM bronze_reviews AS r JOIN newest AS n ON r.url = n.url
WHERE r.service__id IS DISTINCT FROM n.service__id
"""

# Reference SQL (DuckDB).
INCOMING_CHANGE_SET_SQL = f"""
WITH flat AS ({_flatten_sql()}),
incoming AS (
    SELECT url, max(last_updated_date) AS incoming_updated
    FROM flat WHERE url IS NOT NULL GROUP BY url
),
stored AS (
    SELECT url, max(last_updated_date) AS stored_updated
    FROM bronze_reviews WHERE url IS NOT NULL GROUP BY url
)
SELECT i.url,
       CASE WHEN s.url IS NULL THEN 'insert'
            WHEN s.stored_updated IS NOT DISTINCT FROM i.incoming_updated THEN 'unchanged'
            ELSE 'update' END AS change,
       s.stored_updated, i.incoming_updated
FROM incoming AS i LEFT JOIN stored AS s USING (url)
"""


def _good_elements_cte() -> str:
    from reviewhouse.sources.pages import GOOD_ELEMENTS_CTE, _ts_sql

    return GOOD_ELEMENTS_CTE + f""",
copies AS (
    SELECT fetch_id, position, fetched_at, e->>'$.url' AS url,
           {_ts_sql("e->>'$.last_updated_date'")} AS last_updated_date
    FROM elements WHERE e->>'$.url' IS NOT NULL
)"""


LATEST_REVIEW_VERSIONS_SQL = f"""
WITH {_good_elements_cte()}
SELECT url, last_updated_date, copies, fetch_id, position FROM (
    SELECT url, last_updated_date, fetch_id, position,
           count(*) OVER (PARTITION BY url) AS copies,
           row_number() OVER (
               PARTITION BY url
               ORDER BY last_updated_date DESC NULLS LAST, fetched_at DESC, fetch_id DESC, position ASC) AS rn
    FROM copies
) WHERE rn = 1
"""

COMPACT_REVIEWS_SQL = """
WITH picked AS (
    SELECT url, last_updated_date, _row_id, versions FROM (
        SELECT url, last_updated_date, _row_id, count(*) OVER (PARTITION BY url) AS versions,
               row_number() OVER (PARTITION BY url ORDER BY last_updated_date DESC NULLS LAST, _row_id DESC) AS rn
        FROM bronze_reviews WHERE url IS NOT NULL
    ) WHERE rn = 1
),
line_counts AS (
    SELECT _parent_id, count(DISTINCT _row_id) AS n FROM bronze_review_lines GROUP BY _parent_id
)
SELECT p.url, p.last_updated_date, p.versions, coalesce(c.n, 0) AS line_count, p._row_id
FROM picked AS p LEFT JOIN line_counts AS c ON c._parent_id = p._row_id
"""

def _history_sql() -> str:
    from reviewhouse.sources.pages import GOOD_ELEMENTS_CTE, _ts_sql

    return f"""
WITH {GOOD_ELEMENTS_CTE},
copies AS (
    SELECT url, last_updated_date AS t, service__rating__rating AS rating, _load_id AS load_id FROM bronze_reviews
    UNION ALL
    SELECT e->>'$.url', {_ts_sql("e->>'$.last_updated_date'")}, TRY_CAST(e->>'$.service.rating.rating' AS BIGINT), load_id FROM elements
),
versions AS (
    SELECT url, t, count(*) AS copies FROM copies WHERE url IS NOT NULL GROUP BY url, t
),
rated AS (
    SELECT DISTINCT ON (url, t) url, t, rating FROM copies WHERE url IS NOT NULL
    ORDER BY url, t, load_id DESC, rating DESC NULLS LAST
)
SELECT v.url, row_number() OVER w AS version, v.t AS valid_from, lead(v.t) OVER w AS valid_to, r.rating AS service_rating,
       r.rating - lag(r.rating) OVER w AS rating_change, v.copies
FROM versions AS v JOIN rated AS r ON r.url = v.url AND r.t IS NOT DISTINCT FROM v.t
WINDOW w AS (PARTITION BY v.url ORDER BY v.t NULLS FIRST)
"""


REVIEW_HISTORY_SQL = _history_sql()
