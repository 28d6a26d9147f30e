"""Ingest: landed pages and rating answers into the stored tables.

An ingest run has two durable steps, each one commit of the run's
:class:`~reviewhouse.sinks.store.TableStore`:

1. ``staged``  the landed batch parsed, flattened and stamped with ids, and
   the newest catalog answer per SKU (when ratings are on);
2. ``loaded``  the new review, line and catalog tables, written together.

A run that is stopped is resumed by calling it again with the same run
folder: committed steps are skipped, the rest is redone.  Because ids and
choices are deterministic, redoing a step gives the same rows, and because a
step becomes visible only through its commit, readers never see a half-written
state.  Starting a finished run again changes nothing.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reviewhouse.operators.intake import accepted_pages_filter, quarantine_reviews
from reviewhouse.operators.lineage import landed_batch
from reviewhouse.operators.loads import (
    apply_catalog_mode,
    apply_mode,
    check_mode,
    latest_answers,
    review_table,
)
from reviewhouse.schemas import STORED_SCHEMAS
from reviewhouse.sinks.store import TableStore, new_run_dir
from reviewhouse.sources.lookups import catalog_records, parse_lookups
from reviewhouse.sources.tables import Tables

STORED_NAMES = ("bronze_reviews", "bronze_review_lines", "bronze_product_ratings")


class IngestStopped(RuntimeError):
    """Raised when a run is asked to stop after a given step."""


@dataclass
class IngestResult:
    store: TableStore

    def reviews(self) -> DataFrame:
        return self.store.read("bronze_reviews")

    def lines(self) -> DataFrame:
        return self.store.read("bronze_review_lines")

    def catalog(self) -> DataFrame:
        return self.store.read("bronze_product_ratings")

    def review_table(self) -> DataFrame:
        return review_table(self.reviews(), self.lines())

    def counts(self) -> dict[str, int]:
        """Row counts per written table, computed in one job."""
        parts = [self.store.read(n).agg(F.count(F.lit(1)).alias("rows")).select(F.lit(n).alias("table"), "rows")
                 for n in STORED_NAMES]
        rows = parts[0].unionByName(parts[1]).unionByName(parts[2]).collect()
        return {r["table"]: r["rows"] for r in rows}


def open_store(spark: SparkSession, tables: Tables, run_dir: str | None, job: str) -> TableStore:
    """A store for one run whose starting state is the folder's stored tables."""
    initial = {}
    for name in STORED_NAMES:
        try:
            spark.read.parquet(tables.path(name))
            initial[name] = tables.path(name)
        except AnalysisException:
            pass
    store = TableStore(spark, run_dir or new_run_dir(spark, job), initial)
    missing = [n for n in STORED_NAMES if n not in initial and not store.has(n)]
    if missing:
        empty = {n: spark.createDataFrame([], STORED_SCHEMAS[n]) for n in missing}
        store.commit(empty, {"step": "empty_tables"})
    return store


def stage_landed(store: TableStore, pages: DataFrame, meta: dict, require_url: bool = True,
                 keys: DataFrame | None = None, extra: dict[str, DataFrame] | None = None) -> None:
    """Stage flat landed reviews and lines (with ids) in one commit.

    Reviews and lines each parse the pages with the fixed schema.  A second
    streaming parse costs less than writing and re-reading the parsed nested
    pages, and the staged tables cut the lineage for everything after.
    ``keys`` (fetch_id, position) restricts the batch.
    """
    reviews, lines = landed_batch(pages, require_url)
    if keys is not None:
        reviews = reviews.join(keys, ["fetch_id", "position"], "left_semi")
        lines = lines.join(keys, ["fetch_id", "position"], "left_semi")
    store.commit({"staged_reviews": reviews, "staged_lines": lines, **(extra or {})}, meta)


def _done(store: TableStore, step: str) -> bool:
    return any(m.get("step") == step for m in store.metas())


def ingest_bronze(
    spark: SparkSession,
    tables: Tables,
    mode: str = "merge",
    include_ratings: bool = True,
    run_dir: str | None = None,
    stop_after: str | None = None,
    pages: DataFrame | None = None,
) -> IngestResult:
    """Load landed pages (and rating answers when ``include_ratings``) by ``mode``.

    ``mode`` is checked before anything is read or written.  ``pages`` may
    restrict the landed pages (for example to accepted reviews' fetches).
    """
    check_mode(mode)
    store = open_store(spark, tables, run_dir, "ingest")
    if not _done(store, "staged"):
        extra = {"staged_catalog": latest_answers(catalog_records(tables.rating_lookups))} if include_ratings else {}
        stage_landed(store, tables.review_pages if pages is None else pages,
                     {"step": "staged", "mode": mode, "include_ratings": include_ratings}, extra=extra)
    if stop_after == "staged":
        raise IngestStopped("stopped after staging the batch")
    if not _done(store, "loaded"):
        reviews, lines = apply_mode(
            mode, store.read("bronze_reviews"), store.read("bronze_review_lines"),
            store.read("staged_reviews"), store.read("staged_lines"),
        )
        frames = {"bronze_reviews": reviews, "bronze_review_lines": lines}
        if include_ratings and store.has("staged_catalog"):
            frames["bronze_product_ratings"] = apply_catalog_mode(
                mode, store.read("bronze_product_ratings"), store.read("staged_catalog"))
        store.commit(frames, {"step": "loaded"})
    if stop_after == "loaded":
        raise IngestStopped("stopped after loading")
    return IngestResult(store)


def resume_after_stop(
    spark: SparkSession, tables: Tables, stops=("staged", "loaded"), mode: str = "merge"
) -> IngestResult:
    """Run an ingest that is stopped after each of ``stops`` in turn, resuming each time.

    Shows that a resumed run ends exactly as one uninterrupted run.
    """
    run_dir = new_run_dir(spark, "ingest")
    for step in stops:
        try:
            ingest_bronze(spark, tables, mode=mode, run_dir=run_dir, stop_after=step)
        except IngestStopped:
            pass
    return ingest_bronze(spark, tables, mode=mode, run_dir=run_dir)


def load_reviews(spark: SparkSession, tables: Tables, mode: str, keep_null_url: bool = False) -> DataFrame:
    """Write landed reviews into the stored review and line tables by ``mode``.

    Returns url, last_updated_date, line_count, _load_id per resulting review row.
    """
    check_mode(mode)
    store = open_store(spark, tables, None, f"load-{mode}")
    stage_landed(store, tables.review_pages, {"step": "staged"}, require_url=not keep_null_url)
    reviews, lines = apply_mode(
        mode, store.read("bronze_reviews"), store.read("bronze_review_lines"),
        store.read("staged_reviews"), store.read("staged_lines"),
    )
    store.commit({"bronze_reviews": reviews, "bronze_review_lines": lines}, {"step": "loaded"})
    return review_table(
        store.read("bronze_reviews"), store.read("bronze_review_lines"),
        columns=("url", "last_updated_date", "line_count", "_load_id"),
    )


def load_catalog_merge(spark: SparkSession, tables: Tables) -> DataFrame:
    """Upsert the newest landed answer per SKU into the stored catalog; returns the new table."""
    store = open_store(spark, tables, None, "load-catalog")
    store.commit({"staged_catalog": latest_answers(catalog_records(tables.rating_lookups))}, {"step": "staged"})
    merged = apply_catalog_mode("merge", store.read("bronze_product_ratings"), store.read("staged_catalog"))
    store.commit({"bronze_product_ratings": merged}, {"step": "loaded"})
    return store.read("bronze_product_ratings").select(
        "sku", "title", "rating", "average_rating", "review_text", "_load_id", "from_batch")


def quarantine_pages(spark: SparkSession, tables: Tables) -> tuple[TableStore, DataFrame]:
    """Classify every landed fetch in one pass and write the verdicts.

    The written ``page_verdicts`` table keeps the body of rejected fetches
    only; the quarantine is its rejected rows.  Returns the store and the
    classification (fetch_id, verdict, review_count) read back from it.
    """
    from reviewhouse.sources.pages import validate_pages

    store = open_store(spark, tables, None, "validate")
    verdicts = validate_pages(tables.review_pages, keep=("load_id", "page", "http_status", "body"))
    store.commit({"page_verdicts": verdicts}, {"step": "quarantine"})
    return store, store.read("page_verdicts").select("fetch_id", "verdict", "review_count")


def quarantined_pages(store: TableStore) -> DataFrame:
    """Rejected fetches with their verdict and body."""
    return store.read("page_verdicts").where(F.col("verdict") != "ok")


def quarantine_and_load(spark: SparkSession, tables: Tables, mode: str = "merge") -> tuple[IngestResult, DataFrame]:
    """Screen landed reviews, keep the verdicts, and load only the accepted reviews and their lines.

    The verdict table (fetch_id, position, url, reason) is written once; its
    rows with a reason are the quarantine.  Returns the ingest result and the
    verdicts read back.
    """
    check_mode(mode)
    store = open_store(spark, tables, None, "quarantine")
    store.commit({"review_verdicts": quarantine_reviews(tables.review_pages)}, {"step": "quarantine"})
    keys = accepted_pages_filter(store.read("review_verdicts"))
    stage_landed(store, tables.review_pages, {"step": "staged", "mode": mode}, keys=keys)
    reviews, lines = apply_mode(
        mode, store.read("bronze_reviews"), store.read("bronze_review_lines"),
        store.read("staged_reviews"), store.read("staged_lines"),
    )
    store.commit({"bronze_reviews": reviews, "bronze_review_lines": lines}, {"step": "loaded"})
    return IngestResult(store), store.read("review_verdicts")


def lookup_rejects(spark: SparkSession, tables: Tables) -> DataFrame:
    """Write failed rating lookups with their reason to a rejects table and return it."""
    store = TableStore(spark, new_run_dir(spark, "lookup-rejects"))
    failed = parse_lookups(tables.rating_lookups).where(F.col("reason").isNotNull()).select(
        "lookup_id", "load_id", "requested_sku", "http_status", "reason")
    store.commit({"lookup_rejects": failed}, {"step": "rejects"})
    return store.read("lookup_rejects").select("lookup_id", "requested_sku", "reason")


# Reference SQL (DuckDB) for the load results over the landed and stored
# tables.  Among copies of a url the newest is the latest update time, then
# the latest fetch time, the higher fetch id and the lower position; among
# answers for a SKU the latest fetch time, then the higher lookup id and
# position.
def _landed_batch_cte() -> str:
    from reviewhouse.sources.pages import GOOD_ELEMENTS_CTE, _ts_sql

    return f"""{GOOD_ELEMENTS_CTE},
batch AS (
    SELECT fetch_id, position, fetched_at, load_id,
           e->>'$.url' AS url,
           {_ts_sql("e->>'$.last_updated_date'")} AS last_updated_date,
           e->>'$.service.id' AS service__id,
           TRY_CAST(e->>'$.service.rating.rating' AS BIGINT) AS service__rating__rating,
           CASE WHEN json_type(e, '$.products') = 'ARRAY' THEN json_array_length(e, '$.products') ELSE 0 END
               AS n_lines
    FROM elements
),
newest AS (
    SELECT * FROM (
        SELECT *, row_number() OVER (
            PARTITION BY url
            ORDER BY last_updated_date DESC NULLS LAST, fetched_at DESC, fetch_id DESC, position ASC) AS rn
        FROM batch WHERE url IS NOT NULL
    ) WHERE rn = 1
),
stored_line_counts AS (
    SELECT _parent_id, count(*) AS n FROM bronze_review_lines GROUP BY _parent_id
),
stored AS (
    SELECT r.url, r.last_updated_date, r.service__id, r.service__rating__rating,
           coalesce(c.n, 0) AS line_count, r._load_id
    FROM bronze_reviews AS r LEFT JOIN stored_line_counts AS c ON c._parent_id = r._row_id
)"""


INGEST_BRONZE_SQL = f"""
WITH {_landed_batch_cte()}
SELECT * FROM stored WHERE url IS NULL OR url NOT IN (SELECT url FROM newest)
UNION ALL
SELECT url, last_updated_date, service__id, service__rating__rating, n_lines AS line_count,
       load_id AS _load_id
FROM newest
"""

LOAD_REPLACE_SQL = f"""
WITH {_landed_batch_cte()}
SELECT url, last_updated_date, n_lines AS line_count, load_id AS _load_id
FROM batch WHERE url IS NOT NULL
"""

LOAD_APPEND_SQL = f"""
WITH {_landed_batch_cte()}
SELECT url, last_updated_date, line_count, _load_id FROM stored
UNION ALL
SELECT url, last_updated_date, n_lines, load_id FROM batch
"""


def _answers_cte() -> str:
    from reviewhouse.sources.lookups import ANSWER_ELEMENTS_CTE

    return ANSWER_ELEMENTS_CTE


LOAD_MERGE_SQL = f"""
WITH {_answers_cte()},
latest AS (
    SELECT * FROM (
        SELECT *, row_number() OVER (
            PARTITION BY sku ORDER BY fetched_at DESC, lookup_id DESC, position DESC) AS rn
        FROM records WHERE sku IS NOT NULL
    ) WHERE rn = 1
)
SELECT sku, title, rating, average_rating, review_text, _load_id, false AS from_batch
FROM bronze_product_ratings
WHERE sku IS NULL OR sku NOT IN (SELECT sku FROM latest)
UNION ALL
SELECT sku, title, rating, average_rating, review_text, load_id, true FROM latest
"""

INGEST_REVIEWS_ONLY_SQL = "SELECT sku, rating, _row_id FROM bronze_product_ratings"
