"""Scheduled loads: every run builds on what the last one left in one lasting store.

The store begins as the stored tables of the data folder and then lives in its own
folder, so any later session goes on from it.  The reviews, lines and catalog rows of
all runs that are due become visible in one commit, and the same commit records each
run's outcome.  A run that is recorded is never applied again.

The tables are not rewritten for each run.  A row stays from the run that brings it
until a later one merges its key or replaces the table, so one pass finds how long
each row stays; that gives the tables' sizes after every run, and the rows that are
left in the end.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reviewhouse.operators.lineage import landed_batch
from reviewhouse.operators.loads import (
    ANSWER_RECORD_COLUMNS,
    MODES,
    answers_as_catalog,
    as_stored_lines,
    as_stored_reviews,
    newest_answer_records,
)
from reviewhouse.operators.versions import newest_key
from reviewhouse.plans.ingest import open_store
from reviewhouse.schemas import BRONZE_PRODUCT_RATINGS
from reviewhouse.sinks.store import TableStore
from reviewhouse.sources.lookups import catalog_records
from reviewhouse.sources.pages import OK, parse_pages, review_elements
from reviewhouse.sources.tables import Tables

SIZES = ("review_rows", "review_urls", "catalog_rows")
OUTCOME_COLUMNS = ("load_id", "outcome", *SIZES)
OUTCOME_SCHEMA = "load_id string, outcome string, review_rows bigint, review_urls bigint, catalog_rows bigint, place bigint"


def due_runs(pages: DataFrame, runs: DataFrame) -> DataFrame:
    """Runs that landed pages or didn't finish, with ``failed``.

    A run fails if it stopped early, names an unknown mode, or has a page number
    without any usable fetch.
    """
    complete = (parse_pages(pages).groupBy("load_id", "page").agg(F.max(F.col("verdict") == OK).alias("good"))
                .groupBy("load_id").agg(F.every("good").alias("complete")))
    finished = (F.col("status") == 0) & F.col("mode").isin(*MODES) & F.coalesce("complete", F.lit(False))
    return runs.join(complete, "load_id", "left").where(F.col("complete").isNotNull() | (F.col("status") != 0)).select(
        "load_id", "mode", "include_ratings", "started_at", (~finished).alias("failed"))


@dataclass
class Course:
    """The runs that change one table, in order: ``runs`` has their ``load_id``, ``mode``, number ``born`` and ``era``.

    An era begins with each replace run, which leaves nothing of the one before.
    The rows stored at first have number 0 and era 0.
    """

    runs: DataFrame
    eras: dict[int, int]

    @classmethod
    def of(cls, spark: SparkSession, numbered: list[tuple[int, str, str]]) -> Course:
        eras, era = {0: 0}, 0
        for n, _, mode in numbered:
            era += mode == "replace"
            eras[n] = era
        rows = [(load_id, mode, n, eras[n]) for n, load_id, mode in numbered]
        return cls(F.broadcast(spark.createDataFrame(rows, "load_id string, mode string, born int, era int")), eras)

    @property
    def last_era(self) -> int:
        return max(self.eras.values())

    def spans(self, rows: DataFrame, key: str) -> DataFrame:
        """``_row_id``, ``key``, ``born`` and ``era`` of ``rows``, and the later run of the era that merges the key as ``gone``."""
        merges = rows.where("mode = 'merge'").groupBy(F.col(key).alias("_key"), F.col("era").alias("_era")).agg(F.sort_array(F.collect_set("born")).alias("_merges"))
        joined = rows.select("_row_id", F.col(key).alias("key"), "born", "era").join(merges, (F.col("key") == F.col("_key")) & (F.col("era") == F.col("_era")), "left")
        return joined.select("_row_id", "key", "born", "era", F.get(F.filter("_merges", lambda n: n > F.col("born")), F.lit(0)).alias("gone"))

    def sizes(self, spans: DataFrame) -> dict[int, tuple[int, int]]:
        """Rows and different keys of the table after each run; the driver gets a few numbers for each run."""
        def per_run(run: str, rows: DataFrame) -> dict[int, int]:
            return dict(rows.groupBy(run).count().collect())

        born, gone = per_run("born", spans), per_run("gone", spans.where("gone is not null"))
        # A merge puts a new row in the place of those it removes, so within an era a key stays from its first row on.
        new = per_run("born", spans.where("key is not null").groupBy("era", "key").agg(F.min("born").alias("born")))
        after, rows, keys, era = {}, 0, 0, 0
        for n, its_era in self.eras.items():
            if its_era != era:
                rows, keys, era = 0, 0, its_era
            rows, keys = rows + born.get(n, 0) - gone.get(n, 0), keys + new.get(n, 0)
            after[n] = rows, keys
        return after

    def left(self, rows: DataFrame, spans: DataFrame) -> DataFrame:
        """Those of ``rows`` that are there after the last run."""
        stay = spans.where((F.col("era") == self.last_era) & F.col("gone").isNull()).select("_row_id", "born")
        return rows.where(F.col("era") == self.last_era).join(stay, ["_row_id", "born"], "left_semi")


def _at_first(stored: DataFrame) -> DataFrame:
    return stored.withColumns({"mode": F.lit("stored"), "born": F.lit(0), "era": F.lit(0)})


def _apply_reviews(store: TableStore, course: Course, elements: DataFrame) -> tuple[dict[str, str], dict[int, tuple[int, int]]]:
    """Write the review and line tables after all runs; returns their paths and the review table's sizes after each run."""
    landed, landed_lines = landed_batch(None, elements=elements)
    landed = landed.join(course.runs, "load_id")
    # A merge run brings the newest of its own copies of a url, the other modes bring all.
    newest = landed.where("mode = 'merge'").groupBy("born", "url").agg(F.max(newest_key("_row_id")).alias("pick")).select("pick._row_id", F.lit(True).alias("newest"))
    landed = landed.join(newest, "_row_id", "left").where("mode <> 'merge' or newest").drop("newest")
    rows = _at_first(store.read("bronze_reviews")).unionByName(
        as_stored_reviews(landed), allowMissingColumns=True)
    spans = store.spark.read.parquet(store.stage("review_spans", course.spans(rows, "url")))

    parents = spans.where("born > 0").select(F.col("_row_id").alias("_parent_id"), "born", "era").distinct()
    lines = _at_first(store.read("bronze_review_lines")).unionByName(as_stored_lines(landed_lines.join(parents, "_parent_id")), allowMissingColumns=True)
    removed = spans.where((F.col("era") == course.last_era) & F.col("gone").isNotNull()).select(F.col("_row_id").alias("_removed"), "gone").distinct()
    lines = lines.where(F.col("era") == course.last_era).join(removed, (F.col("_parent_id") == F.col("_removed")) & (F.col("gone") > F.col("born")), "left_anti")
    return {"bronze_reviews": store.stage("bronze_reviews", course.left(rows, spans).drop("mode", "born", "era")),
            "bronze_review_lines": store.stage("bronze_review_lines", lines.drop("mode", "born", "era"))}, course.sizes(spans)


def _apply_catalog(store: TableStore, course: Course, lookups: DataFrame) -> tuple[dict[str, str], dict[int, tuple[int, int]]]:
    """Write the catalog after all runs that include ratings; returns its path and its sizes after each of them."""
    columns = BRONZE_PRODUCT_RATINGS.fieldNames()
    records = catalog_records(lookups).where("sku is not null").join(course.runs.select("load_id", "mode"), "load_id")
    # Only a merge looks at keys; the other modes take every record.
    answers = newest_answer_records(records.where("mode = 'merge'"), "load_id").unionByName(
        records.where("mode <> 'merge'").select(*ANSWER_RECORD_COLUMNS))
    answers = answers_as_catalog(answers).join(course.runs.withColumnRenamed("load_id", "_load_id"), "_load_id")
    rows = _at_first(store.read("bronze_product_ratings").select(*columns)).unionByName(answers)
    spans = store.spark.read.parquet(store.stage("catalog_spans", course.spans(rows, "sku")))
    from_batch = (F.col("born") == max(course.eras)) & (F.col("born") > 0)
    left = course.left(rows, spans).select(*columns, from_batch.alias("from_batch"))
    return {"bronze_product_ratings": store.stage("bronze_product_ratings", left)}, course.sizes(spans)


def _recorded(store: TableStore) -> DataFrame:
    """The outcome of every run applied so far, with its ``place`` in their order."""
    # A store may also hold outcomes that were recorded one by one in its log.
    logged = [(*(m[c] for c in OUTCOME_COLUMNS), n) for n, m in enumerate(m for m in store.metas() if "outcome" in m and "load_id" in m)]
    parts = [store.spark.createDataFrame(logged, OUTCOME_SCHEMA)] if logged or not store.has("load_outcomes") else []
    if store.has("load_outcomes"):
        parts.append(store.read("load_outcomes"))
    return reduce(DataFrame.unionByName, parts)


def apply_scheduled_loads(spark: SparkSession, tables: Tables, store_dir: str | None = None) -> tuple[TableStore, DataFrame]:
    """Apply every landed run that the store hasn't recorded yet, in the order of their start.

    Returns the store and one row per recorded run: ``load_id``, ``outcome``
    (``loaded`` or ``failed``) and the sizes of the tables after it.  A failed run
    changes nothing; a failed rating lookup fails no run.  ``store_dir`` names a
    lasting store, new or begun by an earlier call.
    """
    store = open_store(spark, tables, store_dir, "scheduled")
    recorded = _recorded(store)
    # The run log has one small row per run.
    runs = due_runs(tables.review_pages, tables.load_runs).join(recorded, "load_id", "left_anti").orderBy("started_at", "load_id").collect()
    if runs:
        loading = [(n, r) for n, r in enumerate(runs, 1) if not r["failed"]]
        reviews = Course.of(spark, [(n, r["load_id"], r["mode"]) for n, r in loading])
        catalog = Course.of(spark, [(n, r["load_id"], r["mode"]) for n, r in loading if r["include_ratings"]])
        written, review_sizes, catalog_sizes = {}, {}, {}
        if loading:
            elements = review_elements(tables.review_pages.join(reviews.runs, "load_id", "left_semi"))
            elements = spark.read.schema(elements.schema).parquet(store.stage("incoming_reviews", elements))
            written, review_sizes = _apply_reviews(store, reviews, elements)
        else:
            review_sizes = reviews.sizes(reviews.spans(_at_first(store.read("bronze_reviews")), "url"))
        if len(catalog.eras) > 1:
            paths, catalog_sizes = _apply_catalog(store, catalog, tables.rating_lookups.join(catalog.runs, "load_id", "left_semi"))
            written |= paths
        else:
            catalog_sizes = {0: (store.read("bronze_product_ratings").count(), 0)}
        first, outcomes = recorded.count(), []
        size, n_catalog = review_sizes[0], catalog_sizes[0][0]
        for n, r in enumerate(runs, 1):
            size, n_catalog = review_sizes.get(n, size), catalog_sizes.get(n, (n_catalog,))[0]
            outcomes.append((r["load_id"], "failed" if r["failed"] else "loaded", *size, n_catalog, first + n))
        added = spark.createDataFrame(outcomes, OUTCOME_SCHEMA)
        new = recorded.where("false") if not store.has("load_outcomes") else store.read("load_outcomes")
        written["load_outcomes"] = store.stage("load_outcomes", new.unionByName(added).coalesce(1))
        store.commit_paths(written, {"runs": len(runs)})
    return store, _recorded(store).orderBy("place").select(*OUTCOME_COLUMNS)
