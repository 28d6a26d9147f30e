"""Ready-to-run jobs over one data folder.

Every function here takes a ``SparkSession`` and the folder holding the
landed tables (``review_pages``, ``rating_lookups``, ``load_runs``) and the
stored tables (``bronze_reviews``, ``bronze_review_lines``,
``bronze_product_ratings``) as ``<name>.parquet``, and returns a DataFrame.
Options have the defaults a scheduled run would use: the shop under study is
the shop with the most stored reviews unless one is named, the check date is
today in UTC, and the write mode is merge.  Jobs that write put their tables
in a new folder under the session's ``spark.checkpoint.dir``.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reviewhouse.operators import baskets, complaints, copies, drift, labels, learned, quality, reports, runs, skus, summary, trends, versions
from reviewhouse.operators.lineage import lineage_ids as _lineage_ids
from reviewhouse.operators.loads import review_table
from reviewhouse.operators.staging import merchant_of
from reviewhouse.operators.staging import stage_ratings as _stage_ratings
from reviewhouse.operators.staging import stage_reviews as _stage_reviews
from reviewhouse.plans import changes as changes_plan
from reviewhouse.plans import ingest as ingest_plan
from reviewhouse.plans import refetch as refetch_plan
from reviewhouse.plans import repair as repair_plan
from reviewhouse.plans import replay as replay_plan
from reviewhouse.plans import schedule as schedule_plan
from reviewhouse.plans import transform as transform_plan
from reviewhouse.sinks.store import new_run_dir
from reviewhouse.sources import lookups, pages
from reviewhouse.sources.tables import Tables


def largest_shop(spark: SparkSession, data_dir: str) -> str:
    """The shop with the most stored reviews (NULL shops read as ``unknown``); ties by name."""
    reviews = Tables(spark, data_dir).bronze_reviews
    row = (
        reviews.groupBy(merchant_of(F.col("merchant__identifier")).alias("m"))
        .agg(F.count(F.lit(1)).alias("n"))
        .orderBy(F.col("n").desc(), F.col("m").asc())
        .first()
    )
    return row["m"] if row else "unknown"


def _shop(spark, data_dir, merchant_id):
    return merchant_id if merchant_id is not None else largest_shop(spark, data_dir)


# -- landed pages ------------------------------------------------------------

def validate_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every landed fetch as ok or rejected with a reason; rejects go to a quarantine table."""
    _, verdicts = ingest_plan.quarantine_pages(spark, Tables(spark, data_dir))
    return verdicts


def unwrap_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per review each usable page carries, with the page's paging metadata."""
    return pages.unwrap_pages(Tables(spark, data_dir).review_pages)


def flatten_reviews(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each landed review as one flat row, nested fields joined by double underscores."""
    return pages.flatten_reviews(Tables(spark, data_dir).review_pages)


def review_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each landed review's products as a child table, one flat row per element."""
    return pages.review_lines(Tables(spark, data_dir).review_pages)


def lineage_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load id, stable row id and parent row id for every landed review and line."""
    return _lineage_ids(Tables(spark, data_dir).review_pages)


def schema_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Field paths and value kinds in landed reviews, with first appearance, to expose schema changes."""
    return drift.schema_drift(Tables(spark, data_dir).review_pages)


def paged_scan(spark: SparkSession, data_dir: str, load_id: str | None = None, max_pages: int | None = None) -> DataFrame:
    """One run's feed up to its page cap; by default the latest run that landed pages, at its own cap."""
    t = Tables(spark, data_dir)
    if load_id is None or max_pages is None:
        landed = t.review_pages.select("load_id").distinct()
        runs = t.load_runs.join(landed, "load_id", "left_semi") if load_id is None else t.load_runs.where(F.col("load_id") == load_id)
        run = (
            runs.orderBy(F.col("started_at").desc(), F.col("load_id").desc())
            .select("load_id", "max_pages").first()
        )
        if run is None:
            raise ValueError(f"no such run: {load_id}")
        load_id = run["load_id"]
        max_pages = run["max_pages"] if max_pages is None else max_pages
    return pages.paged_scan(t.review_pages, load_id, max_pages)


def filtered_scan(spark: SparkSession, data_dir: str, since=None, until=None) -> DataFrame:
    """Landed reviews whose service creation date (UTC) lies in an inclusive since/until range."""
    return pages.filtered_scan(Tables(spark, data_dir).review_pages, since, until)


def latest_review_versions(spark: SparkSession, data_dir: str) -> DataFrame:
    """The newest landed copy of each review (the one a merge keeps) and how many copies landed."""
    flat = pages.flatten_reviews(Tables(spark, data_dir).review_pages, keep=("fetched_at",))
    return versions.latest_review_versions(flat)


def incoming_change_set(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each incoming review classified as insert, update or unchanged against the stored table."""
    t = Tables(spark, data_dir)
    latest = versions.latest_review_versions(pages.flatten_reviews(t.review_pages, keep=("fetched_at",)))
    return versions.incoming_change_set(latest, t.bronze_reviews)


def review_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every version of each review, stored or landed, with the period it was current and its rating change."""
    t = Tables(spark, data_dir)
    return versions.review_history(pages.flatten_reviews(t.review_pages, keep=("load_id",)), t.bronze_reviews)


def co_reviewed_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Products that customers review together, and how much more often than chance."""
    t = Tables(spark, data_dir)
    return baskets.reviewed_together(t.bronze_reviews, t.bronze_review_lines)


def copied_reviews(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pairs of survey reviews whose texts are copies or near copies of each other."""
    return copies.copied_reviews(Tables(spark, data_dir).survey_reviews)


def complaint_terms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Words and phrases that set each product's bad reviews apart from its good ones."""
    t = Tables(spark, data_dir)
    return complaints.complaint_terms(t.bronze_review_lines, t.survey_reviews)


def rating_breaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """The day on which each product's customer ratings shifted most, and how strongly."""
    return complaints.rating_breaks(Tables(spark, data_dir).bronze_review_lines)


def misrated_reviews(spark: SparkSession, data_dir: str) -> DataFrame:
    """Survey reviews with the label of their stars and of their words, and whether the two contradict."""
    return complaints.misrated_reviews(Tables(spark, data_dir).survey_reviews)


def merge_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stored review rows a merge would replace by a copy carrying another service id."""
    t = Tables(spark, data_dir)
    return versions.merge_conflicts(pages.flatten_reviews(t.review_pages, keep=("fetched_at",)), t.bronze_reviews)


def reviewed_skus(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct SKUs each run's landed reviews mention: one catalog lookup each per run."""
    return skus.reviewed_skus(Tables(spark, data_dir).review_pages)


def approx_distinct_skus(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per run, the exact and a HyperLogLog estimate of distinct reviewed SKUs."""
    return skus.approx_distinct_skus(Tables(spark, data_dir).review_pages)


def quarantine_reviews(spark: SparkSession, data_dir: str) -> DataFrame:
    """Accepted/rejected verdict per landed review; rejects are quarantined, accepted ones loaded."""
    _, verdicts = ingest_plan.quarantine_and_load(spark, Tables(spark, data_dir))
    return verdicts


def load_row_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per loader run: fetches, usable pages, reviews, lines, lookups and catalog records landed."""
    t = Tables(spark, data_dir)
    return runs.load_row_counts(t.review_pages, t.rating_lookups, t.load_runs)


def missing_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per run, expected feed pages with no usable landed copy, so a restart fetches only those."""
    t = Tables(spark, data_dir)
    return runs.missing_pages(t.review_pages, t.load_runs)


# -- rating answers -------------------------------------------------------------

def rating_lookup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Landed rating answers as catalog records keyed by the answered SKU, with a sentiment category."""
    return lookups.rating_lookup(Tables(spark, data_dir).rating_lookups)


def rating_lookup_period(spark: SparkSession, data_dir: str, period_days=None) -> DataFrame:
    """Current rating per SKU from lookups of one trailing window (default: all time)."""
    return lookups.rating_lookup_period(Tables(spark, data_dir).rating_lookups, period_days)


def lookup_failures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Failed lookups with their reason, written to a rejects table."""
    return ingest_plan.lookup_rejects(spark, Tables(spark, data_dir))


def lookup_sku_mismatch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rating answers naming a SKU other than the one asked for."""
    return lookups.lookup_sku_mismatch(Tables(spark, data_dir).rating_lookups)


def pending_lookups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reviewed SKUs with no stored or landed catalog record: the next enrichment work list."""
    t = Tables(spark, data_dir)
    return skus.pending_lookups(t.bronze_review_lines, t.bronze_product_ratings,
                                lookups.catalog_records(t.rating_lookups))


# -- sentiment -------------------------------------------------------------------

def rating_sentiment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every stored line labelled by its rating, or by its text's first keyword when unrated."""
    return labels.rating_sentiment(Tables(spark, data_dir).bronze_review_lines)


def keyword_sentiment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every stored line labelled by its text's first sentiment keyword alone."""
    return labels.keyword_sentiment(Tables(spark, data_dir).bronze_review_lines)


def catalog_categories(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each stored catalog record's sentiment category from its average rating and text."""
    return labels.catalog_categories(Tables(spark, data_dir).bronze_product_ratings)


def sentiment_mix_by_product(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per SKU, the number of stored lines labelled positive, neutral and negative."""
    return labels.sentiment_mix_by_product(Tables(spark, data_dir).bronze_review_lines)


def learned_line_sentiment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Labels for unrated lines from a text model trained on rated lines."""
    return learned.learned_line_sentiment(Tables(spark, data_dir).bronze_review_lines)


# -- cleaned layer and summaries ----------------------------------------------------

def stage_reviews(spark: SparkSession, data_dir: str, merchant_id: str | None = None) -> DataFrame:
    """Cleaned reviews of one shop: renamed columns and seven defaults for missing values."""
    m = _shop(spark, data_dir, merchant_id)
    return _stage_reviews(Tables(spark, data_dir).bronze_reviews, m)


def stage_ratings(spark: SparkSession, data_dir: str, merchant_id: str | None = None) -> DataFrame:
    """Cleaned catalog ratings stamped with the shop under study."""
    m = _shop(spark, data_dir, merchant_id)
    return _stage_ratings(Tables(spark, data_dir).bronze_product_ratings, m)


def product_reviews(spark: SparkSession, data_dir: str, merchant_id: str | None = None) -> DataFrame:
    """Every stored line of one shop with its review's shop, service id and service rating."""
    t = Tables(spark, data_dir)
    return summary.product_reviews(t.bronze_review_lines, t.bronze_reviews, _shop(spark, data_dir, merchant_id))


def rated_product_reviews(spark: SparkSession, data_dir: str, merchant_id: str | None = None) -> DataFrame:
    """One shop's line-level product reviews with their SKU's catalog rating."""
    t = Tables(spark, data_dir)
    return summary.rated_product_reviews(
        t.bronze_review_lines, t.bronze_reviews, t.bronze_product_ratings, _shop(spark, data_dir, merchant_id))


def product_summary(spark: SparkSession, data_dir: str, merchant_id: str | None = None) -> DataFrame:
    """One shop's per-product summary: counts, mean ratings, catalog gap, time span, sentiment."""
    t = Tables(spark, data_dir)
    return summary.product_summary(
        t.bronze_review_lines, t.bronze_reviews, t.bronze_product_ratings, _shop(spark, data_dir, merchant_id))


def all_merchant_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """The per-product summary of every shop in one pass."""
    t = Tables(spark, data_dir)
    return summary.all_merchant_summary(t.bronze_review_lines, t.bronze_reviews, t.bronze_product_ratings)


def approx_review_counts(spark: SparkSession, data_dir: str, merchant_id: str | None = None) -> DataFrame:
    """Per product of one shop, the exact and an approximate distinct review count."""
    t = Tables(spark, data_dir)
    return summary.approx_review_counts(
        t.bronze_review_lines, t.bronze_reviews, t.bronze_product_ratings, _shop(spark, data_dir, merchant_id))


def rating_leaderboard(spark: SparkSession, data_dir: str, merchant_id: str | None = None) -> DataFrame:
    """One shop's products ranked by mean product rating, then review count."""
    return reports.rating_leaderboard(product_summary(spark, data_dir, merchant_id))


def top_products(spark: SparkSession, data_dir: str, merchant_id: str | None = None) -> DataFrame:
    """One shop's five most reviewed products."""
    return reports.top_products(product_summary(spark, data_dir, merchant_id))


def top_products_report(spark: SparkSession, data_dir: str, merchant_id: str | None = None) -> DataFrame:
    """End-of-run report: the five most reviewed products with title, count and mean rating."""
    return reports.top_products_report(product_summary(spark, data_dir, merchant_id))


def top_products_per_merchant(spark: SparkSession, data_dir: str) -> DataFrame:
    """The five most reviewed products of every shop."""
    return reports.top_products_per_merchant(all_merchant_summary(spark, data_dir))


def rating_delta_outliers(spark: SparkSession, data_dir: str, merchant_id: str | None = None,
                          threshold: float = 1.0) -> DataFrame:
    """Products whose customers rate them at least ``threshold`` away from the catalog rating."""
    return reports.rating_delta_outliers(product_summary(spark, data_dir, merchant_id), threshold)


def shop_health(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per shop: stored, distinct, rated, published and verified reviews, mean rating, helpful votes."""
    return trends.shop_health(Tables(spark, data_dir).bronze_reviews)


def rating_trend_by_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per shop, SKU and month: lines, rated lines and mean product rating."""
    t = Tables(spark, data_dir)
    return trends.rating_trend_by_month(t.bronze_review_lines, t.bronze_reviews)


def sku_title_variants(spark: SparkSession, data_dir: str) -> DataFrame:
    """SKUs whose lines carry more than one title, with the title the summary shows."""
    return reports.sku_title_variants(Tables(spark, data_dir).bronze_review_lines)


# -- checks ----------------------------------------------------------------------

def check_not_null(spark: SparkSession, data_dir: str) -> DataFrame:
    """NULL counts for the columns the stored tables require."""
    t = Tables(spark, data_dir)
    return (
        quality.not_null_failures(t.bronze_reviews, "bronze_reviews", ["url"])
        .unionByName(quality.not_null_failures(t.bronze_review_lines, "bronze_review_lines",
                                               ["product__sku", "_parent_id"]))
        .unionByName(quality.not_null_failures(t.bronze_product_ratings, "bronze_product_ratings", ["sku"]))
    )


def check_unique(spark: SparkSession, data_dir: str) -> DataFrame:
    """Key values stored more than once in the review and catalog tables."""
    t = Tables(spark, data_dir)
    return quality.duplicate_values(t.bronze_reviews, "bronze_reviews", "url").unionByName(
        quality.duplicate_values(t.bronze_product_ratings, "bronze_product_ratings", "sku"))


def check_accepted_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rating values outside one to five in stored reviews and lines."""
    t = Tables(spark, data_dir)
    return quality.rejected_values(t.bronze_reviews, "bronze_reviews", "service__rating__rating").unionByName(
        quality.rejected_values(t.bronze_review_lines, "bronze_review_lines", "rating__rating"))


def check_relationships(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lines whose parent review is not stored, and reviewed SKUs with no catalog row."""
    t = Tables(spark, data_dir)
    return quality.check_relationships(t.bronze_review_lines, t.bronze_reviews, t.bronze_product_ratings)


def check_critical_fields(spark: SparkSession, data_dir: str, merchant_id: str | None = None) -> DataFrame:
    """Cleaned reviews still NULL in a defaulted field (empty when staging is right)."""
    return quality.critical_field_nulls(stage_reviews(spark, data_dir, merchant_id))


def check_range(spark: SparkSession, data_dir: str, merchant_id: str | None = None) -> DataFrame:
    """Cleaned catalog ratings outside 1.0 to 5.0."""
    return quality.out_of_range(stage_ratings(spark, data_dir, merchant_id))


def check_future_dates(spark: SparkSession, data_dir: str, merchant_id: str | None = None,
                       as_of: _dt.date | None = None) -> DataFrame:
    """Cleaned reviews last updated on a day after ``as_of`` (default today, UTC)."""
    return quality.future_dates(stage_reviews(spark, data_dir, merchant_id), as_of)


def _stored_paths(t: Tables) -> dict[str, str]:
    return {n: t.path(n) for n in ("bronze_reviews", "bronze_review_lines", "bronze_product_ratings")}


def _built_layers(spark, data_dir, merchant_id):
    paths, m = _stored_paths(Tables(spark, data_dir)), _shop(spark, data_dir, merchant_id)
    return transform_plan.build_layers(spark, paths, m, new_run_dir(spark, "layers"))


def _published_layers(spark, data_dir, merchant_id, prefix):
    return transform_plan.publish(spark, _built_layers(spark, data_dir, merchant_id), new_run_dir(spark, "warehouse"), prefix)


def check_report(spark: SparkSession, data_dir: str, merchant_id: str | None = None,
                 as_of: _dt.date | None = None) -> DataFrame:
    """All 32 checks over the three layers, with severity and status; the catalog is left alone."""
    report, _ = transform_plan.run_checks(_built_layers(spark, data_dir, merchant_id), as_of)
    return report


def run_checks(spark: SparkSession, data_dir: str, merchant_id: str | None = None,
               as_of: _dt.date | None = None) -> DataFrame:
    """The check suite after building the layers; the same rows as the check report."""
    report, _ = transform_plan.run_checks(_built_layers(spark, data_dir, merchant_id), as_of)
    return report.select("check_name", "table_name", "severity", "failures", "status")


# -- layers and loads -----------------------------------------------------------------

def transform_models(spark: SparkSession, data_dir: str, merchant_id: str | None = None, prefix: str = "") -> DataFrame:
    """Builds and publishes the cleaned and summary layers; returns the stored summary."""
    layers = _published_layers(spark, data_dir, merchant_id, prefix)
    return layers["gold.product_summary"]


def publish_layers(spark: SparkSession, data_dir: str, merchant_id: str | None = None, prefix: str = "") -> DataFrame:
    """Publishes the three layers as tables and views and reports each one's row count."""
    return transform_plan.publish_report(_published_layers(spark, data_dir, merchant_id, prefix))


def ingest_bronze(spark: SparkSession, data_dir: str, mode: str = "merge") -> DataFrame:
    """Loads landed pages and answers into the stored tables by ``mode`` (merge by default)."""
    return ingest_plan.ingest_bronze(spark, Tables(spark, data_dir), mode=mode).review_table()


def ingest_reviews_only(spark: SparkSession, data_dir: str, mode: str = "merge") -> DataFrame:
    """Ingest with ratings off; returns the catalog, which is left unchanged."""
    result = ingest_plan.ingest_bronze(spark, Tables(spark, data_dir), mode=mode, include_ratings=False)
    return result.catalog().select("sku", "rating", "_row_id")


def restart_after_stop(spark: SparkSession, data_dir: str) -> DataFrame:
    """An ingest stopped after each step and resumed; ends as one uninterrupted run."""
    return ingest_plan.resume_after_stop(spark, Tables(spark, data_dir)).review_table()


def full_refresh(spark: SparkSession, data_dir: str, merchant_id: str | None = None, mode: str = "merge",
                 as_of: _dt.date | None = None) -> DataFrame:
    """Ingest, build layers, check, then the top-5 report unless an error check failed."""
    m = _shop(spark, data_dir, merchant_id)
    return transform_plan.full_refresh(spark, Tables(spark, data_dir), m, mode, as_of).top


def load_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upserts the newest landed answer per SKU into the stored catalog."""
    return ingest_plan.load_catalog_merge(spark, Tables(spark, data_dir))


def load_replace(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replaces the stored review and line tables with the landed batch."""
    return ingest_plan.load_reviews(spark, Tables(spark, data_dir), "replace")


def load_append(spark: SparkSession, data_dir: str) -> DataFrame:
    """Appends every landed review and its lines to the stored tables."""
    return ingest_plan.load_reviews(spark, Tables(spark, data_dir), "append", keep_null_url=True)


def compact_reviews(spark: SparkSession, data_dir: str) -> DataFrame:
    """Keeps each review's newest stored version and only its lines, undoing append fan-out."""
    return replay_plan.compact_stored(spark, Tables(spark, data_dir))


def scheduled_loads(spark: SparkSession, data_dir: str, store_dir: str | None = None) -> DataFrame:
    """Applies each landed run on top of the last in one lasting store; returns every run's outcome and the table sizes after it."""
    return schedule_plan.apply_scheduled_loads(spark, Tables(spark, data_dir), store_dir)[1]


def refetch_missing_pages(spark: SparkSession, data_dir: str, store_dir: str | None = None) -> DataFrame:
    """Asks the feed's recorded answers for missing pages until none is left to ask, and merges what comes back."""
    tables = Tables(spark, data_dir)
    return refetch_plan.refetch_missing_pages(spark, tables, refetch_plan.answers_in(tables.feed_answers), store_dir)[1]


def refetch_pending_ratings(spark: SparkSession, data_dir: str, store_dir: str | None = None) -> DataFrame:
    """Asks the rating service's recorded answers for SKUs without a catalog record, and merges what is found."""
    tables = Tables(spark, data_dir)
    return refetch_plan.refetch_pending_ratings(spark, tables, refetch_plan.ratings_in(tables.rating_answers), store_dir)[1]


def summary_changes(spark: SparkSession, data_dir: str, store_dir: str | None = None) -> DataFrame:
    """Loads the landed data and lists the products of all shops whose summary changed, with counts and ratings before and after."""
    return changes_plan.load_and_list_changes(spark, Tables(spark, data_dir), store_dir)[1]


def repair_store(spark: SparkSession, data_dir: str, merchant_id: str | None = None, as_of: _dt.date | None = None,
                 store_dir: str | None = None) -> DataFrame:
    """Sets aside, with a reason, every stored row that an error check would refuse, and stores the rest."""
    return repair_plan.repair_store(spark, Tables(spark, data_dir), _shop(spark, data_dir, merchant_id), as_of, store_dir)[1]


def replay_incoming_loads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Applies every landed run to the stored tables in run order with its own mode."""
    return replay_plan.replay_incoming_loads(spark, Tables(spark, data_dir))


def review_table_of(spark: SparkSession, data_dir: str) -> DataFrame:
    """The stored review table in ingest form (url, dates, ids, line_count, load id)."""
    t = Tables(spark, data_dir)
    return review_table(t.bronze_reviews, t.bronze_review_lines)
