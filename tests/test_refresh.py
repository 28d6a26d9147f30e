"""The whole refresh on small folders the test builds: a clean one and one with an error."""

from __future__ import annotations

import datetime as dt
import json
import tempfile

from reviewhouse.plans.transform import full_refresh
from reviewhouse.schemas import BRONZE_PRODUCT_RATINGS, BRONZE_REVIEW_LINES, BRONZE_REVIEWS
from reviewhouse.sources.tables import Tables

PAGE_SCHEMA = ("fetch_id bigint, load_id string, merchant_identifier string, page bigint, "
               "fetched_at timestamp, http_status int, body string")
LOOKUP_SCHEMA = ("lookup_id bigint, load_id string, merchant_identifier string, requested_sku string, "
                 "period_days int, fetched_at timestamp, http_status int, error string, body string")
T0 = dt.datetime(2024, 3, 1, 12, 0, 0)


def review(url, service_id, rating):
    return (url, f"id-{url}", "shop", "Ann", "en_GB", T0, service_id, T0, rating, 1, 5, "published",
            "verified", 0, "old", f"row-{url}")


def build(spark, orphan: bool) -> str:
    folder = tempfile.mkdtemp(prefix="refresh-", dir="/tmp")
    reviews = [review(f"u{i}", f"s{i}", 1 + i % 5) for i in range(8)]
    lines = [(f"l{i}", f"row-u{i}", 0, f"SKU-{i % 3}", f"Title {i % 3}", 1 + i % 5, "great", T0)
             for i in range(8)]
    if orphan:
        lines.append(("l-orphan", "row-missing", 0, "SKU-0", "Title 0", 4, None, T0))
    catalog = [(f"SKU-{k}", f"Title {k}", 4.0, 4.0, "fine", "old", f"cat-{k}") for k in range(3)]
    spark.createDataFrame(reviews, BRONZE_REVIEWS).write.parquet(f"{folder}/bronze_reviews.parquet")
    spark.createDataFrame(lines, BRONZE_REVIEW_LINES).write.parquet(f"{folder}/bronze_review_lines.parquet")
    spark.createDataFrame(catalog, BRONZE_PRODUCT_RATINGS).write.parquet(f"{folder}/bronze_product_ratings.parquet")
    new_review = {"url": "u9", "merchant": {"identifier": "shop"}, "locale": "en_GB",
                  "last_updated_date": "2024-03-02T10:00:00Z",
                  "service": {"id": "s9", "created_at": "2024-03-01T10:00:00Z",
                              "rating": {"rating": 5, "min": 1, "max": 5}},
                  "products": [{"product": {"sku": "SKU-1", "title": "Title 1"}, "rating": {"rating": 5},
                                "review": "love it", "created_at": "2024-03-01T11:00:00Z"}]}
    body = json.dumps({"reviews": [new_review], "summary": {"meta": {"pages": 1, "page": 1, "count": 1}}})
    spark.createDataFrame([(1, "run-1", "shop", 1, T0, 200, body)], PAGE_SCHEMA).write.parquet(
        f"{folder}/review_pages.parquet")
    answer = json.dumps({"products": [{"sku": "SKU-1", "title": "Title 1", "rating": {"rating": 4.5, "count": 3}}]})
    spark.createDataFrame([(1, "run-1", "shop", "SKU-1", None, T0, 200, None, answer)], LOOKUP_SCHEMA).write.parquet(
        f"{folder}/rating_lookups.parquet")
    return folder


def test_clean_refresh_reports_top_products(spark):
    result = full_refresh(spark, Tables(spark, build(spark, orphan=False)), "shop", as_of=dt.date(2025, 1, 1))
    assert result.outcome == "pass"
    top = result.top.collect()
    assert len(top) == 3 and top[0]["product_sku"] == "SKU-1" and top[0]["review_count"] == 4
    assert result.layers["gold.product_summary"].where("product_sku = 'SKU-1'").first()["catalog_rating"] == 4.5


def test_error_check_stops_before_the_report_and_keeps_tables(spark):
    result = full_refresh(spark, Tables(spark, build(spark, orphan=True)), "shop", as_of=dt.date(2025, 1, 1))
    assert result.outcome == "fail"
    failed = {(r["table_name"], r["check_name"]) for r in result.report.where("status = 'fail'").collect()}
    assert failed == {("bronze.reviews__products", "_parent_id.relationship")}
    assert result.top.count() == 0
    assert result.layers["gold.product_summary"].count() == 3
