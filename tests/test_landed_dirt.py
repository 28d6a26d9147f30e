"""Odd answers must not make good data vanish.  All bodies are made up for the tests."""

from __future__ import annotations

import datetime as dt

import pytest

from reviewhouse import jobs
from reviewhouse.operators.drift import schema_drift
from reviewhouse.operators.runs import load_row_counts, missing_pages
from reviewhouse.sources.lookups import catalog_records
from reviewhouse.sources.pages import flatten_reviews, paged_scan, review_elements, review_lines, validate_pages

NOW = dt.datetime(2026, 1, 1)


def page_rows(spark, *bodies):
    return spark.createDataFrame([(i, "run", "shop", i + 1, NOW, 200, b) for i, b in enumerate(bodies)],
                                 "fetch_id long, load_id string, merchant_identifier string, page long, fetched_at timestamp, http_status int, body string")


def test_an_element_that_is_no_object_leaves_the_others(spark):
    pages = page_rows(spark, '{"reviews":[{"url":"a"},"text",{"url":"d","products":[{"review":"t"},"x"]}]}')
    assert [r["url"] for r in flatten_reviews(pages).orderBy("position").collect()] == ["a", None, "d"]
    assert [r["review"] for r in review_lines(pages).orderBy("_list_idx").collect()] == ["t", None]
    assert review_elements(pages).count() == 3


def test_text_after_the_object_makes_a_page_bad_for_every_reader(spark):
    bodies = ['{"reviews":[{"url":"a"}]} more', '{"reviews":[{"url":"b"}]}\n', '{"reviews":[{"url":"c"}]} {"x":1}', '{"reviews":[{"url":"d"}]}, {"x":1}']
    pages = page_rows(spark, *bodies)
    assert [r["verdict"] for r in validate_pages(pages).orderBy("fetch_id").collect()] == ["bad_json", "ok", "bad_json", "bad_json"]
    assert [r["url"] for r in flatten_reviews(pages).collect()] == ["b"]
    assert [r["url"] for r in paged_scan(pages, "run", 9).collect()] == ["b"]
    assert [r["reviews"] for r in schema_drift(pages).collect()] == [1]


def test_a_bad_element_costs_no_reader_the_page(spark):
    pages = page_rows(spark, '{"reviews":[{"url":"a"},7,{"url":"c","products":[{"review":"t"},"x"]}],"summary":{"meta":{"pages":2}}}')
    assert [(r["position"], r["url"]) for r in paged_scan(pages, "run", 1).orderBy("position").collect()] == [(0, "a"), (1, None), (2, "c")]
    lookups = spark.createDataFrame([], "lookup_id long, load_id string, merchant_identifier string, requested_sku string, "
                                        "period_days int, fetched_at timestamp, http_status int, body string")
    runs = spark.createDataFrame([("run", "shop", 5, 0), ("idle", "shop", 5, 0)], "load_id string, merchant_identifier string, max_pages long, status int")
    counts = {r["load_id"]: tuple(r)[1:] for r in load_row_counts(pages, lookups, runs).collect()}
    assert counts == {"run": (1, 1, 3, 2, 0, 0), "idle": (0, 0, 0, 0, 0, 0)}
    assert [r["page"] for r in missing_pages(pages, runs).collect()] == [2]


def test_fields_below_a_type_conflict_are_found(spark):
    pages = page_rows(spark, '{"reviews":[{"x":{"a":{"b":{"c":1}}}},{"x":"text"}]}')
    assert {"x", "x__a__b__c"} <= {r["path"] for r in schema_drift(pages).collect()}


def test_only_numbers_are_ratings(spark):
    body = '{"products":[{"sku":"a","rating":"4.5"},{"sku":"b","rating":true},{"sku":"c","rating":{"rating":3}},{"sku":"d","rating":2.5}]}'
    lookups = spark.createDataFrame([(1, "run", "shop", "a", None, NOW, 200, body), (2, "run", "shop", "a", None, NOW, 200, body + " more")],
                                    "lookup_id long, load_id string, merchant_identifier string, requested_sku string, "
                                    "period_days int, fetched_at timestamp, http_status int, body string")
    assert [r["rating"] for r in catalog_records(lookups).orderBy("position").collect()] == [None, None, 3.0, 2.5]


def test_a_missing_review_table_is_an_error(spark, tmp_path):
    with pytest.raises(Exception, match="PATH_NOT_FOUND"):
        jobs.product_summary(spark, str(tmp_path)).collect()


def test_a_page_cap_of_zero_is_an_error(spark, tmp_path):
    page_rows(spark, '{"reviews":[]}').write.parquet(f"{tmp_path}/review_pages.parquet")
    spark.createDataFrame([("run", 3, NOW)], "load_id string, max_pages long, started_at timestamp").write.parquet(f"{tmp_path}/load_runs.parquet")
    with pytest.raises(ValueError):
        jobs.paged_scan(spark, str(tmp_path), max_pages=0)
