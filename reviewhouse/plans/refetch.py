"""Asking the services again for what earlier loads didn't get, and for nothing else.

Missing pages: a good answer can report more pages than any landed one, so the job works in
rounds and ends when a round has nothing left to ask.  What the landed pages say is
reduced once to one small row per page; a round parses only its own answers.

Pending ratings: SKUs without any catalog record are asked for once per call.  Those
that stay without one are kept with the reason, and the next call asks for them again.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reviewhouse.operators.lineage import landed_batch
from reviewhouse.operators.loads import apply_catalog_mode, apply_mode, latest_answers
from reviewhouse.operators.runs import due_pages, page_states
from reviewhouse.operators.skus import pending_lookups
from reviewhouse.plans.ingest import open_store
from reviewhouse.sinks.store import TableStore
from reviewhouse.sources.feed import PAGE_SCHEMA
from reviewhouse.sources.lookups import catalog_records, parse_lookups
from reviewhouse.sources.pages import OK, parse_pages, review_elements
from reviewhouse.sources.rating_service import LOOKUP_SCHEMA
from reviewhouse.sources.tables import Tables

Ask = Callable[[DataFrame], DataFrame]


def answers_in(feed_answers: DataFrame) -> Ask:
    """Ask a table of recorded answers; the greatest ``answer_id`` counts for each run and page."""
    def ask(asked: DataFrame) -> DataFrame:
        mine = feed_answers.join(asked, ["load_id", "page"], "left_semi")
        last = mine.groupBy("load_id", "page").agg(F.max("answer_id").alias("answer_id"))
        return mine.join(last.select("answer_id"), "answer_id", "left_semi").select("load_id", "page", "http_status", "body")

    return ask


def refetch_missing_pages(spark: SparkSession, tables: Tables, ask: Ask, store_dir: str | None = None) -> tuple[TableStore, DataFrame]:
    """Ask for all missing pages, keep the good answers and merge their reviews into the stored tables.

    ``ask`` takes (load_id, merchant_identifier, page) rows and returns (load_id,
    page, http_status, body) rows, at most one for each.  Every answer is written
    before it is used, so no page is asked for twice.  Returns the store, which
    keeps the answers as ``refetched_pages`` beside the landed pages, and one row
    per page asked for: ``load_id``, ``page``, ``outcome`` (``filled`` or
    ``still_missing``), ``reviews`` and ``new_reviews``, the distinct urls that
    neither the stored tables nor the landed pages have.
    """
    store = open_store(spark, tables, store_dir, "refetch")
    if not store.has("refetched_pages"):
        store.commit({"refetched_pages": spark.createDataFrame([], PAGE_SCHEMA), "page_states": page_states(tables.review_pages)}, {"step": "landed"})
    runs = tables.load_runs
    while True:
        states, kept = store.read("page_states"), store.read("refetched_pages")
        asked = due_pages(states, runs).join(kept, ["load_id", "page"], "left_anti")
        asked = spark.read.schema(asked.schema).parquet(store.stage("asked_pages", asked))
        if asked.isEmpty():
            break
        # Fetch ids go on after the greatest one, as row ids are made from them.
        first = 1 + max(t.agg(F.max("fetch_id")).first()[0] or 0 for t in (tables.review_pages, kept))
        answers = asked.join(ask(asked), ["load_id", "page"], "left").select(
            (F.monotonically_increasing_id() + first).alias("fetch_id"), "load_id", "merchant_identifier", "page",
            F.current_timestamp().alias("fetched_at"), "http_status", "body")
        answers = spark.read.schema(answers.schema).parquet(store.stage("answers", answers))
        store.commit({"refetched_pages": kept.unionByName(answers), "page_states": states.unionByName(page_states(answers))}, {"step": "asked"})

    kept = store.read("refetched_pages")
    if not any(m.get("step") == "merged" for m in store.metas()):
        reviews, lines = apply_mode("merge", store.read("bronze_reviews"), store.read("bronze_review_lines"), *landed_batch(kept))
        known = tables.bronze_reviews.select("url").unionByName(review_elements(tables.review_pages).select("r.url"))
        found = review_elements(kept).select("load_id", "page", F.col("r.url").alias("url"))
        new = found.where(F.col("url").isNotNull()).join(known, "url", "left_anti")
        counts = found.groupBy("load_id", "page").agg(F.count("*").alias("reviews")).join(
            new.groupBy("load_id", "page").agg(F.count_distinct("url").alias("new_reviews")), ["load_id", "page"], "left")
        outcome = F.when(F.col("verdict") == OK, F.lit("filled")).otherwise(F.lit("still_missing"))
        report = parse_pages(kept).select("load_id", "page", outcome.alias("outcome")).join(counts, ["load_id", "page"], "left").select(
            "load_id", "page", "outcome", *(F.coalesce(c, F.lit(0)).cast("bigint").alias(c) for c in ("reviews", "new_reviews")))
        store.commit({"bronze_reviews": reviews, "bronze_review_lines": lines, "refetch_report": report}, {"step": "merged"})
    return store, store.read("refetch_report")


def ratings_in(rating_answers: DataFrame, load_id: str = "refetch") -> Ask:
    """Ask a table of recorded rating answers; the greatest ``answer_id`` counts for each SKU."""
    def ask(skus: DataFrame) -> DataFrame:
        mine = rating_answers.join(skus, "sku", "left_semi")
        last = mine.groupBy("sku").agg(F.max("answer_id").alias("answer_id"))
        return mine.join(last.select("answer_id"), "answer_id", "left_semi").select(
            F.col("answer_id").alias("lookup_id"), F.lit(load_id).alias("load_id"), F.col("sku").alias("requested_sku"),
            F.current_timestamp().alias("fetched_at"), "http_status", "body")

    return ask


def refetch_pending_ratings(spark: SparkSession, tables: Tables, ask: Ask, store_dir: str | None = None) -> tuple[TableStore, DataFrame]:
    """Ask once for each reviewed SKU without a catalog record and merge what is found into the stored catalog.

    ``ask`` takes ``sku`` rows and returns rating lookups, as
    :func:`reviewhouse.sources.rating_service.fetch_ratings` does.  A failed SKU
    stops nothing.  Returns the store, whose ``pending_skus`` lists the SKUs left
    for the next call, and one row per SKU asked for: ``sku``, ``outcome``
    (``found`` or why not), ``records`` and ``still_pending``, which an answer
    that only names another SKU leaves true.
    """
    store = open_store(spark, tables, store_dir, "refetch-ratings")
    pending = pending_lookups(tables.bronze_review_lines, store.read("bronze_product_ratings"), catalog_records(tables.rating_lookups)).select("sku")
    pending = spark.read.parquet(store.stage("asked_skus", pending))
    schema = spark.createDataFrame([], LOOKUP_SCHEMA)
    answers = schema.unionByName(ask(pending), allowMissingColumns=True)
    answers = spark.read.schema(answers.schema).parquet(store.stage("rating_answers", answers))
    records = catalog_records(answers)
    found = records.select("sku").where(F.col("sku").isNotNull()).distinct().withColumn("_found", F.lit(True))
    parsed = parse_lookups(answers).select(F.col("requested_sku").alias("sku"), F.coalesce("reason", F.lit("found")).alias("outcome"),
                                           F.when(F.col("reason").isNull(), F.size("products")).alias("records"))
    # A request without an answer counts like one that the service has nothing for.
    outcome = F.when(F.coalesce("outcome", F.lit("timeout")) == "timeout", F.lit("no_answer")).otherwise(F.col("outcome"))
    report = pending.join(parsed, "sku", "left").join(found, "sku", "left").select(
        "sku", outcome.alias("outcome"), F.coalesce("records", F.lit(0)).cast("bigint").alias("records"), F.col("_found").isNull().alias("still_pending"))
    written = {"refetch_report": store.stage("refetch_report", report)}
    report = spark.read.parquet(written["refetch_report"])
    catalog = apply_catalog_mode("merge", store.read("bronze_product_ratings"), latest_answers(records))
    written |= {"bronze_product_ratings": store.stage("bronze_product_ratings", catalog),
                "pending_skus": store.stage("pending_skus", report.where("still_pending").select("sku", "outcome"))}
    store.commit_paths(written, {"step": "ratings asked"})
    return store, report


def _pending_sql() -> str:
    from reviewhouse.operators.skus import PENDING_LOOKUPS_SQL

    return PENDING_LOOKUPS_SQL


# Reference SQL (DuckDB): what asking the recorded answers for all pending SKUs gives.
REFETCH_PENDING_RATINGS_SQL = f"""
WITH asked AS (SELECT sku FROM ({_pending_sql()})),
last AS (SELECT DISTINCT ON (sku) sku, http_status, body FROM rating_answers ORDER BY sku, answer_id DESC),
parsed AS (
    SELECT a.sku, l.sku IS NOT NULL AS answered, l.http_status, CASE WHEN json_valid(l.body) THEN CAST(l.body AS JSON) END AS j
    FROM asked AS a LEFT JOIN last AS l USING (sku)
),
judged AS (
    SELECT *, CASE WHEN NOT answered THEN 'no_answer' WHEN http_status <> 200 THEN 'http_error'
                   WHEN j IS NULL OR json_type(j) <> 'OBJECT' THEN 'bad_json'
                   WHEN coalesce(json_type(j, '$.products'), '') <> 'ARRAY' OR json_array_length(j, '$.products') = 0 THEN 'empty'
                   ELSE 'found' END AS outcome
    FROM parsed
),
found AS (SELECT unnest(CAST(json_extract(j, '$.products') AS JSON[]))->>'$.sku' AS sku FROM judged WHERE outcome = 'found')
SELECT sku, outcome, CASE WHEN outcome = 'found' THEN CAST(json_array_length(j, '$.products') AS BIGINT) ELSE 0 END AS records,
       sku NOT IN (SELECT sku FROM found WHERE sku IS NOT NULL) AS still_pending
FROM judged
"""
