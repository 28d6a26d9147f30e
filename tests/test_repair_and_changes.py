"""Repairs set rows aside for the first reason, and summaries are updated where a load changed them."""

from __future__ import annotations

import datetime as dt

import pytest

from reviewhouse.operators.summary import all_merchant_summary
from reviewhouse.plans.changes import load_and_list_changes
from reviewhouse.plans.repair import repair_store
from reviewhouse.schemas import STORED_SCHEMAS
from reviewhouse.sinks.store import new_run_dir
from reviewhouse.sources.tables import Tables
from tests.conftest import normalized, sf_dir

TODAY, LATER = dt.datetime(2026, 1, 5), dt.datetime(2026, 1, 6)


def test_each_row_is_set_aside_for_its_first_reason(spark, tmp_path):
    # Made up for the test: (row id, url, rating, update time) and so on, one fault each.
    reviews = [("ok", "u", 5, TODAY), ("ok", "u", 5, TODAY), ("ok", "u", 5, TODAY), ("tied", "u", 5, TODAY), ("undated", "u", 1, None), ("no url", None, 9, LATER),
               ("rated", "v", 0, LATER), ("late", "v", None, LATER), ("left", "v", None, None)]
    lines = [("l1", "ok", "s", 3), ("l1", "ok", "s", 3), ("l2", "tied", "s", 3), ("l3", "ok", None, 7), ("l4", "ok", "s", 7), ("l5", "left", "s", None), ("l6", "gone", "s", 3)]
    catalog = [("c1", "s", 4.0, "2"), ("c2", "s", 4.0, "1"), ("c3", "s", float("nan"), "3"), ("c4", None, 0.0, "1"), ("c5", "t", None, "1"), ("c6", "t", 5.5, "2")]
    frames = {
        "bronze_reviews": [dict(zip(("_row_id", "url", "service__rating__rating", "last_updated_date"), r), service__id=r[0], merchant__identifier="m") for r in reviews],
        "bronze_review_lines": [dict(zip(("_row_id", "_parent_id", "product__sku", "rating__rating"), r)) for r in lines],
        "bronze_product_ratings": [dict(zip(("_row_id", "sku", "rating", "_load_id"), r)) for r in catalog]}
    for name, rows in frames.items():
        spark.createDataFrame(rows, STORED_SCHEMAS[name]).write.parquet(f"{tmp_path}/{name}.parquet")
    # Of equal update times the greatest row id stays, so the three copies of "ok" give way.
    expected = {("ok", "superseded", 3), ("undated", "superseded", 1), ("no url", "null_url", 1), ("rated", "bad_rating", 1), ("late", "future_date", 1),
                ("l1", "lost_parent", 2), ("l3", "null_sku", 1), ("l4", "bad_rating", 1), ("l6", "lost_parent", 1),
                ("c2", "superseded", 1), ("c3", "bad_rating", 1), ("c4", "null_sku", 1), ("c6", "bad_rating", 1)}
    root = new_run_dir(spark, "repair-test")
    store, report = repair_store(spark, Tables(spark, str(tmp_path)), "m", TODAY.date(), root)
    assert {tuple(r)[1:] for r in report.collect()} == expected
    assert {r["_row_id"] for r in store.read("bronze_reviews").collect()} == {"tied", "left"}
    assert store.read("bronze_reviews").columns == STORED_SCHEMAS["bronze_reviews"].names
    assert store.read("set_aside_bronze_reviews").where("reason = 'bad_rating'").first()["service__rating__rating"] == 0
    _, again = repair_store(spark, Tables(spark, str(tmp_path)), "m", TODAY.date(), root)
    assert again.count() == 0


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_changed_summaries_turn_the_old_summary_into_the_new(spark, folder):
    tables, root = Tables(spark, sf_dir(folder)), new_run_dir(spark, "changes-test")
    before = {(r["merchant_id"], r["product_sku"]): r for r in
              all_merchant_summary(tables.bronze_review_lines, tables.bronze_reviews, tables.bronze_product_ratings).collect()}
    store, changes = load_and_list_changes(spark, tables, root)
    after = all_merchant_summary(store.read("bronze_review_lines"), store.read("bronze_reviews"), store.read("bronze_product_ratings")).collect()
    assert normalized(store.read("product_summary").collect()) == normalized(after)
    after = {(r["merchant_id"], r["product_sku"]): r for r in after}
    listed = {(r["merchant_id"], r["product_sku"]): r for r in changes.collect()}
    same = {k for k in before.keys() & after.keys() if normalized([before[k]]) == normalized([after[k]])}
    assert listed.keys() == (before.keys() | after.keys()) - same
    for key, row in listed.items():
        assert row["change"] == ("added" if key not in before else "removed" if key not in after else "changed")
        assert row["reviews_before"] == (before[key]["review_count"] if key in before else None)
        assert row["rating_after"] == (after[key]["avg_product_review_rating"] if key in after else None)
    assert store.read("changed_summaries").count() == sum(r["change"] != "removed" for r in listed.values())
    assert load_and_list_changes(spark, tables, root)[1].count() == 0
