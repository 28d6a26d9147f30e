"""Loading landed data and updating only the product summaries that it changes.

The store keeps the summary of all shops beside the stored tables.  A load touches
the SKUs of the lines it removes or adds and of the catalog rows it brings; only
their products are summarised again, compared with the kept rows and replaced where
they differ.  Tables, summary and list of changes switch in one commit.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reviewhouse.operators.loads import apply_catalog_mode, apply_mode, latest_answers
from reviewhouse.operators.summary import KEYS, all_merchant_summary
from reviewhouse.plans.ingest import open_store, stage_landed
from reviewhouse.schemas import SUMMARY_COLUMNS
from reviewhouse.sinks.store import TableStore
from reviewhouse.sources.lookups import catalog_records
from reviewhouse.sources.tables import Tables

COMPARED = {"reviews": "review_count", "rating": "avg_product_review_rating", "catalog": "catalog_rating"}


def _matching(rows: DataFrame, others: DataFrame, keys: dict[str, str], how: str) -> DataFrame:
    """Semi or anti join on keys where NULL equals NULL; ``keys`` maps a column to its name in ``others``."""
    others = others.select(*(F.col(o).alias(f"_{i}") for i, o in enumerate(keys.values())))
    return rows.join(others, [rows[c].eqNullSafe(others[f"_{i}"]) for i, c in enumerate(keys)], how)


def changed_skus(stored_reviews: DataFrame, stored_lines: DataFrame, batch_reviews: DataFrame, batch_lines: DataFrame, answers: DataFrame) -> DataFrame:
    """Every SKU whose lines or catalog rows a merge of the batch can change."""
    replaced = stored_reviews.join(batch_reviews.select("url"), "url", "left_semi").select(F.col("_row_id").alias("_parent_id"))
    lines = stored_lines.join(replaced, "_parent_id", "left_semi").select("product__sku").unionByName(batch_lines.select("product__sku"))
    return lines.select(F.col("product__sku").alias("sku")).unionByName(answers.select("sku")).distinct()


def summary_differences(before: DataFrame, after: DataFrame) -> DataFrame:
    """Rows of (merchant_id, product_sku) that only one side has or whose columns differ, with both sides as structs."""
    b, a = (s.select(*(F.col(k).alias(f"{name}_{k}") for k in KEYS), F.struct(*SUMMARY_COLUMNS).alias(name)) for s, name in ((before, "before"), (after, "after")))
    both = b.join(a, [b[f"before_{k}"].eqNullSafe(a[f"after_{k}"]) for k in KEYS], "full")
    change = F.when(F.col("before").isNull(), F.lit("added")).when(F.col("after").isNull(), F.lit("removed")).otherwise(F.lit("changed"))
    return both.where(~F.col("before").eqNullSafe(F.col("after"))).select(
        *(F.coalesce(f"before_{k}", f"after_{k}").alias(k) for k in KEYS), change.alias("change"), "before", "after")


def load_and_list_changes(spark: SparkSession, tables: Tables, store_dir: str | None = None) -> tuple[TableStore, DataFrame]:
    """Merge all landed data into the store and list the products whose summary changed.

    Returns the store, whose ``product_summary`` is up to date and whose
    ``changed_summaries`` holds the full new rows for downstream use, and one row
    per listed product with its review count, mean rating and catalog rating
    before and after.  Loading the same data into the same store again lists
    nothing.
    """
    store = open_store(spark, tables, store_dir, "summaries")
    if not store.has("product_summary"):
        stored = (store.read(n) for n in ("bronze_review_lines", "bronze_reviews", "bronze_product_ratings"))
        store.commit({"product_summary": all_merchant_summary(*stored)}, {"step": "first summary"})
    stage_landed(store, tables.review_pages, {"step": "staged"}, extra={"staged_catalog": latest_answers(catalog_records(tables.rating_lookups))})
    stored = [store.read("bronze_reviews"), store.read("bronze_review_lines")]
    batch = [store.read("staged_reviews"), store.read("staged_lines")]
    answers, before = store.read("staged_catalog"), store.read("product_summary")

    frames = dict(zip(("bronze_reviews", "bronze_review_lines"), apply_mode("merge", *stored, *batch)))
    frames["bronze_product_ratings"] = apply_catalog_mode("merge", store.read("bronze_product_ratings"), answers)
    frames["touched_skus"] = changed_skus(*stored, *batch, answers)
    written = {name: store.stage(name, df) for name, df in frames.items()}
    reviews, lines, catalog, touched = (spark.read.parquet(written[n]) for n in frames)

    after = all_merchant_summary(_matching(lines, touched, {"product__sku": "sku"}, "left_semi"), reviews, catalog)
    differences = summary_differences(_matching(before, touched, {"product_sku": "sku"}, "left_semi"), after)
    written["summary_differences"] = store.stage("summary_differences", differences)
    differences = spark.read.parquet(written["summary_differences"])
    new_rows = differences.where("change <> 'removed'").select("after.*")
    kept = _matching(before, differences, {k: k for k in KEYS}, "left_anti")
    written["changed_summaries"] = store.stage("changed_summaries", new_rows)
    written["product_summary"] = store.stage("product_summary", kept.unionByName(new_rows))
    store.commit_paths(written, {"step": "loaded"})
    compared = [F.col(f"{side}.{c}").alias(f"{name}_{side}") for name, c in COMPARED.items() for side in ("before", "after")]
    return store, store.read("summary_differences").select(*KEYS, "change", *compared)
