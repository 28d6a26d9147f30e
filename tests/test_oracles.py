"""Queries against independently written DuckDB SQL over the same tables."""

from __future__ import annotations

import pytest

from reviewhouse import jobs
from reviewhouse.operators import baskets, complaints, copies, labels, quality, reports, runs, skus, staging, summary, trends, versions
from reviewhouse.operators import intake
from reviewhouse.plans import ingest, refetch, repair, transform
from reviewhouse.sources import lookups, pages
from tests.conftest import assert_same_rows, duckdb_views, sf_dir

CASES = {
    "check_not_null": quality.CHECK_NOT_NULL_SQL,
    "check_unique": quality.CHECK_UNIQUE_SQL,
    "check_accepted_values": quality.CHECK_ACCEPTED_VALUES_SQL,
    "check_relationships": quality.CHECK_RELATIONSHIPS_SQL,
    "check_critical_fields": quality.CHECK_CRITICAL_FIELDS_SQL,
    "check_range": quality.CHECK_RANGE_SQL,
    "check_future_dates": quality.CHECK_FUTURE_DATES_SQL,
    "stage_reviews": staging.STAGE_REVIEWS_SQL,
    "stage_ratings": staging.STAGE_RATINGS_SQL,
    "product_reviews": summary.PRODUCT_REVIEWS_SQL,
    "rated_product_reviews": summary.RATED_PRODUCT_REVIEWS_SQL,
    "product_summary": summary.PRODUCT_SUMMARY_SQL,
    "all_merchant_summary": summary.ALL_MERCHANT_SUMMARY_SQL,
    "rating_leaderboard": reports.RATING_LEADERBOARD_SQL,
    "rating_delta_outliers": reports.RATING_DELTA_OUTLIERS_SQL,
    "sku_title_variants": reports.SKU_TITLE_VARIANTS_SQL,
    "rating_sentiment": labels.RATING_SENTIMENT_SQL,
    "keyword_sentiment": labels.KEYWORD_SENTIMENT_SQL,
    "catalog_categories": labels.CATALOG_CATEGORIES_SQL,
    "sentiment_mix_by_product": labels.SENTIMENT_MIX_BY_PRODUCT_SQL,
    "validate_pages": pages.VALIDATE_PAGES_SQL,
    "unwrap_pages": pages.UNWRAP_PAGES_SQL,
    "flatten_reviews": pages.FLATTEN_REVIEWS_SQL,
    "review_lines": pages.REVIEW_LINES_SQL,
    "filtered_scan": pages.FILTERED_SCAN_SQL,
    "rating_lookup": lookups.RATING_LOOKUP_SQL,
    "lookup_failures": lookups.LOOKUP_FAILURES_SQL,
    "lookup_sku_mismatch": lookups.LOOKUP_SKU_MISMATCH_SQL,
    "rating_lookup_period": lookups.RATING_LOOKUP_PERIOD_SQL,
    "reviewed_skus": skus.REVIEWED_SKUS_SQL,
    "pending_lookups": skus.PENDING_LOOKUPS_SQL,
    "load_row_counts": runs.LOAD_ROW_COUNTS_SQL,
    "missing_pages": runs.MISSING_PAGES_SQL,
    "incoming_change_set": versions.INCOMING_CHANGE_SET_SQL,
    "shop_health": trends.SHOP_HEALTH_SQL,
    "rating_trend_by_month": trends.RATING_TREND_BY_MONTH_SQL,
    "ingest_bronze": ingest.INGEST_BRONZE_SQL,
    "load_replace": ingest.LOAD_REPLACE_SQL,
    "load_append": ingest.LOAD_APPEND_SQL,
    "refetch_pending_ratings": refetch.REFETCH_PENDING_RATINGS_SQL,
    "review_history": versions.REVIEW_HISTORY_SQL,
    "co_reviewed_products": baskets.REVIEWED_TOGETHER_SQL,
    "copied_reviews": copies.COPIED_REVIEWS_SQL,
    "complaint_terms": complaints.COMPLAINT_TERMS_SQL,
    "rating_breaks": complaints.RATING_BREAKS_SQL,
    "repair_store": repair.REPAIR_STORE_SQL,
    "load_merge": ingest.LOAD_MERGE_SQL,
    "ingest_reviews_only": ingest.INGEST_REVIEWS_ONLY_SQL,
    "latest_review_versions": versions.LATEST_REVIEW_VERSIONS_SQL,
    "compact_reviews": versions.COMPACT_REVIEWS_SQL,
    "quarantine_reviews": intake.QUARANTINE_REVIEWS_SQL,
    "paged_scan": pages.PAGED_SCAN_SQL,
    "publish_layers": transform.PUBLISH_LAYERS_SQL,
    "transform_models": summary.PRODUCT_SUMMARY_SQL,
    "check_report": quality.CHECK_REPORT_SQL,
    "run_checks": quality.RUN_CHECKS_SQL,
    "merge_conflicts": versions.MERGE_CONFLICTS_SQL,
}

FOLDERS = ("sf0.01", "odd")


@pytest.mark.parametrize("folder", FOLDERS)
@pytest.mark.parametrize("name", sorted(CASES))
def test_query_matches_sql(spark, name, folder):
    path = sf_dir(folder)
    con = duckdb_views(path)
    rel = con.execute(CASES[name])
    cols = [d[0] for d in rel.description]
    expected = rel.fetchall()
    got = getattr(jobs, name)(spark, path)
    assert_same_rows(got, expected, cols)


def test_check_report_matches_single_checks(spark):
    """The consolidated report against the single-purpose checks on the same tables."""
    path = sf_dir("sf0.01")
    report = {(r["table_name"], r["check_name"]): r["failures"] for r in jobs.check_report(spark, path).collect()}
    assert len(report) == 32
    con = duckdb_views(path)
    nulls = dict(((t, c), n) for t, c, n in con.execute(quality.CHECK_NOT_NULL_SQL).fetchall())
    assert report[("bronze.reviews", "url.not_null")] == nulls[("bronze_reviews", "url")]
    assert report[("bronze.reviews__products", "_parent_id.not_null")] == nulls[("bronze_review_lines", "_parent_id")]
    dup = con.execute("SELECT count(*) FROM (SELECT url FROM bronze_reviews WHERE url IS NOT NULL "
                      "GROUP BY url HAVING count(*) > 1)").fetchone()[0]
    assert report[("bronze.reviews", "url.unique")] == dup
    orphan_rows = con.execute("SELECT coalesce(sum(rows), 0) FROM (" + quality.CHECK_RELATIONSHIPS_SQL +
                              ") WHERE relationship = 'line_parent'").fetchone()[0]
    assert report[("bronze.reviews__products", "_parent_id.relationship")] == orphan_rows
    accepted = con.execute("SELECT count(*) FROM (" + quality.CHECK_ACCEPTED_VALUES_SQL +
                           ") WHERE table_name = 'bronze_review_lines'").fetchone()[0]
    assert report[("bronze.reviews__products", "rating__rating.accepted")] == accepted
    future = len(con.execute(quality.CHECK_FUTURE_DATES_SQL).fetchall())
    assert report[("silver.reviews", "future_dates")] == future
    in_range = len(con.execute(quality.CHECK_RANGE_SQL).fetchall())
    assert report[("silver.product_ratings", "rating_range")] == in_range
    assert report[("silver.reviews", "critical_fields")] == 0
