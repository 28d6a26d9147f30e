"""Each check on rows built to fail it, and results that do not depend on partitioning."""

from __future__ import annotations

import datetime as dt

import pytest

from reviewhouse import jobs
from reviewhouse.operators import quality
from tests.conftest import normalized, sf_dir

STAGED = ("review_id string, last_updated_date timestamp, merchant_id string, rating_min bigint, "
          "rating_max bigint, moderation_status string, verification_state string, helpful_votes bigint, "
          "review_locale string")


def test_critical_fields_and_future_dates_catch_bad_rows(spark):
    rows = [
        ("ok", dt.datetime(2024, 1, 1), "m", 1, 5, "", "", 0, ""),
        ("null-min", dt.datetime(2024, 1, 1), "m", None, 5, "p", "v", 0, "en"),
        ("null-locale", dt.datetime(2024, 1, 1), "m", 1, 5, "p", "v", 0, None),
        ("late-today", dt.datetime(2024, 6, 1, 23, 59), "m", 1, 5, "p", "v", 0, "en"),
        ("tomorrow", dt.datetime(2024, 6, 2, 0, 0, 1), "m", 1, 5, "p", "v", 0, "en"),
        ("undated", None, "m", 1, 5, "p", "v", 0, "en"),
    ]
    staged = spark.createDataFrame(rows, STAGED)
    assert sorted(r["review_id"] for r in quality.critical_field_nulls(staged).collect()) == ["null-locale", "null-min"]
    future = quality.future_dates(staged, dt.date(2024, 6, 1)).collect()
    assert [(r["review_id"], r["today"]) for r in future] == [("tomorrow", dt.date(2024, 6, 1))]


def test_range_and_key_checks_catch_bad_rows(spark):
    ratings = spark.createDataFrame(
        [("a", 1.0), ("b", 5.0), ("c", 0.99), ("d", 5.5), ("e", float("nan")), ("f", None), ("c", 0.99)],
        "product_sku string, product_rating double")
    bad = sorted((r["product_sku"], r["product_rating"]) for r in quality.out_of_range(ratings).collect()
                 if r["product_rating"] == r["product_rating"])
    assert bad == [("c", 0.99), ("c", 0.99), ("d", 5.5)]
    assert quality.out_of_range(ratings).count() == 4
    keys = spark.createDataFrame([("x",), ("x",), ("X",), ("x ",), (None,), (None,)], "url string")
    dup = quality.duplicate_values(keys, "t", "url").collect()
    assert [(r["value"], r["occurrences"]) for r in dup] == [("x", 2)]
    nulls = quality.not_null_failures(keys, "t", ["url"]).collect()
    assert nulls[0]["failures"] == 2
    values = spark.createDataFrame([(1,), (6,), (6,), (0,), (None,)], "r bigint")
    rejected = sorted((r["value"], r["occurrences"]) for r in quality.rejected_values(values, "t", "r").collect())
    assert rejected == [(0, 1), (6, 2)]


@pytest.mark.parametrize("name", ["product_summary", "all_merchant_summary", "sentiment_mix_by_product",
                                  "check_relationships", "latest_review_versions"])
def test_results_do_not_depend_on_partitioning(spark, name):
    path = sf_dir("sf0.01")
    before = spark.conf.get("spark.sql.shuffle.partitions")
    adaptive = spark.conf.get("spark.sql.adaptive.enabled")
    try:
        spark.conf.set("spark.sql.adaptive.enabled", "false")
        spark.conf.set("spark.sql.shuffle.partitions", "1")
        one = normalized(getattr(jobs, name)(spark, path).collect())
        spark.conf.set("spark.sql.shuffle.partitions", "13")
        many = normalized(getattr(jobs, name)(spark, path).collect())
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)
        spark.conf.set("spark.sql.adaptive.enabled", adaptive)
    assert one == many
