"""What jobs write and hold grows with their data, not with the number of its files, runs or products.  All rows are made up for the tests."""

from __future__ import annotations

import datetime as dt
import os
import re

from pyspark.sql import functions as F

from tests.test_building_on_the_last_run import LOADS, PAGES, SKUS, folder

from reviewhouse.llm.shared import saved
from reviewhouse.operators.complaints import complaint_terms
from reviewhouse.operators.summary import all_merchant_summary, approx_review_counts
from reviewhouse.plans.repair import judge_reviews
from reviewhouse.plans.schedule import apply_scheduled_loads
from reviewhouse.schemas import STORED_SCHEMAS
from reviewhouse.sinks.store import TableStore, new_run_dir
from reviewhouse.sources.tables import Tables


def test_all_due_runs_are_applied_in_one_commit(spark, tmp_path):
    store, outcomes = apply_scheduled_loads(spark, Tables(spark, folder(spark, tmp_path, LOADS, PAGES, SKUS)))
    assert outcomes.count() == len(LOADS) and store.seq == 1


def test_large_rows_are_saved_in_files_of_few(spark):
    assert len(saved(spark.range(10).coalesce(1), "few", 4).inputFiles()) == 3


def test_approximate_counts_sketch_each_review_once(spark):
    reviews = [{"_row_id": f"r{n}", "service__id": f"s{n % 40}" if n < 80 else None, "merchant__identifier": "shop"} for n in range(90)]
    lines = [{"_row_id": f"l{n}", "_parent_id": f"r{n}", "product__sku": "a" if n < 80 else None} for n in range(90)]
    tables = [spark.createDataFrame(rows, STORED_SCHEMAS[name]) for name, rows in (("bronze_review_lines", lines), ("bronze_reviews", reviews))]
    counts = approx_review_counts(*tables, None, "shop")
    assert {tuple(r) for r in counts.collect()} == {("shop", "a", 40, 40), ("shop", None, 0, 0)}
    plan = counts._jdf.queryExecution().optimizedPlan().toString()
    assert "Join Inner" in plan and plan.count("Join ") == 1  # no titles are looked up


def test_texts_of_products_with_too_few_ratings_are_not_taken_apart(spark):
    def lines(sku, n_bad, n_good):
        return [(f"{sku}{n}", sku, 1 if n < n_bad else 5, "broken lid" if n < n_bad else "fine") for n in range(n_bad + n_good)]

    schema = "_row_id string, product__sku string, rating__rating long, review string"
    stored = spark.createDataFrame(lines("many", 9, 9) + lines("few", 2, 2) + lines("bad", 20, 0), schema)
    found = complaint_terms(stored, stored.limit(0), rows_per_task=5)
    assert {tuple(r)[:4] for r in found.collect()} == {("many", t, 9, 0) for t in ("broken", "lid", "broken lid")}
    plan = found._jdf.queryExecution().optimizedPlan().toString()
    assert plan.index("Join ") > plan.index("Generate explode")  # products are chosen below, that is before, the words


def test_summaries_move_no_review_texts(spark):
    tables = (spark.createDataFrame([], STORED_SCHEMAS[n]) for n in ("bronze_review_lines", "bronze_reviews", "bronze_product_ratings"))
    plan = all_merchant_summary(*tables)._jdf.queryExecution().analyzed().toString()
    assert re.search(r"CASE WHEN isnotnull\(review#\d+\) THEN true END AS review", plan)


def test_a_repair_brings_whole_reviews_together_once(spark, tmp_path):
    spark.createDataFrame([{"_row_id": "r", "url": "u"}], STORED_SCHEMAS["bronze_reviews"]).write.parquet(f"{tmp_path}/reviews")
    judged = judge_reviews(spark.read.parquet(f"{tmp_path}/reviews"), dt.date(2026, 1, 5))
    assert judged._jdf.queryExecution().optimizedPlan().toString().count("first(") == 1
    assert [r["_reason"] for r in judged.collect()] == [None]


def test_stored_ids_take_half_their_length(spark):
    store = TableStore(spark, new_run_dir(spark, "growth"))
    path = store.stage("ids", spark.range(20_000).select(F.md5(F.col("id").cast("string")).alias("_row_id")).coalesce(1)).removeprefix("file:")
    assert sum(os.path.getsize(f"{path}/{f}") for f in os.listdir(path)) < 20_000 * 32 * 0.7
