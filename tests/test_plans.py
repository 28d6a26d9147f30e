"""Plan shape: filters reach the scan, scans read only needed columns, no Python in the hot path."""

from __future__ import annotations

import pytest

from reviewhouse import jobs
from tests.conftest import sf_dir

READ_ONLY_JOBS = [
    "unwrap_pages", "flatten_reviews", "review_lines", "lineage_ids", "filtered_scan", "latest_review_versions",
    "incoming_change_set", "reviewed_skus", "approx_distinct_skus", "load_row_counts", "missing_pages",
    "rating_lookup", "rating_lookup_period", "lookup_sku_mismatch", "pending_lookups", "rating_sentiment",
    "keyword_sentiment", "catalog_categories", "sentiment_mix_by_product", "stage_reviews", "stage_ratings",
    "product_reviews", "rated_product_reviews", "product_summary", "all_merchant_summary",
    "approx_review_counts", "rating_leaderboard", "top_products", "top_products_report",
    "top_products_per_merchant", "rating_delta_outliers", "shop_health", "rating_trend_by_month",
    "sku_title_variants", "check_not_null", "check_unique", "check_accepted_values", "check_relationships",
    "check_critical_fields", "check_range", "check_future_dates", "merge_conflicts",
]
PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython", "MapInPandas", "MapInArrow", "FlatMapGroupsInPandas",
                "PythonUDF")


def plan_of(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("name", READ_ONLY_JOBS)
def test_no_python_in_the_plan(spark, name):
    plan = plan_of(getattr(jobs, name)(spark, sf_dir("sf0.001")))
    assert not [n for n in PYTHON_NODES if n in plan]


def test_shop_filter_and_pruning_reach_the_scan(spark):
    df = jobs.product_summary(spark, sf_dir("sf0.001"), "some-shop")
    plan = df._jdf.queryExecution().executedPlan().toString()
    assert "EqualTo(merchant__identifier,some-shop)" in plan
    review_scan = [line for line in plan.split("\n") if "bronze_reviews.parquet" in line][0]
    assert "customer__display_name" not in review_scan and "service__moderation_status" not in review_scan


def test_unknown_shop_reads_null_shops_too(spark):
    df = jobs.stage_reviews(spark, sf_dir("sf0.001"), "unknown")
    assert df.where("merchant_id <> 'unknown'").count() == 0
    plan = plan_of(df)
    assert "IsNull(merchant__identifier)" in plan or "isnull(merchant__identifier" in plan
