"""Rebuilding and compacting the stored review tables.

Replaying every landed run in order is computed in one declarative pass
instead of one merge per run.  For a url, only what happened after the last
``replace`` run matters (the base), and after that only its last ``merge``
run (which keeps that run's newest copy and drops everything before) plus the
copies of later ``append`` runs.  So the final table is:

* base rows of urls no later merge touched,
* for each merged url, the newest copy of its last merge run,
* every append copy from a run after the url's last merge.

Run order is (started_at, load_id), compared as a struct, so no global
ranking window is needed.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from reviewhouse.operators.loads import as_stored_lines, as_stored_reviews, newest_copies, review_table
from reviewhouse.operators.versions import compact_reviews, newest_stored_rows
from reviewhouse.plans.ingest import open_store, stage_landed
from reviewhouse.sources.tables import Tables


def _after(key: Column, started_at, load_id) -> Column:
    return (key["started_at"] > F.lit(started_at)) | (
        (key["started_at"] == F.lit(started_at)) & (key["load_id"] > F.lit(load_id)))


def replay_runs(
    stored_reviews: DataFrame, stored_lines: DataFrame, runs: DataFrame,
    batch_reviews: DataFrame, batch_lines: DataFrame,
) -> tuple[DataFrame, DataFrame]:
    """Final review and line tables after applying each of ``runs`` with its own mode.

    ``runs`` are those that landed pages; a replace run without a usable one
    empties the tables.
    """
    run_info = runs.select("load_id", "mode", F.struct("started_at", "load_id").alias("run_key"))
    landed = batch_reviews.join(run_info, "load_id")
    last_replace = (
        run_info.where(F.col("mode") == "replace").agg(F.max("run_key").alias("k")).first()["k"]
    )
    if last_replace is None:
        base_reviews, base_lines, later = stored_reviews, stored_lines, landed
    else:
        in_base = F.col("run_key") == F.struct(F.lit(last_replace["started_at"]), F.lit(last_replace["load_id"]))
        base = landed.where(in_base)
        base_reviews = as_stored_reviews(base.drop("mode", "run_key"))
        base_lines = as_stored_lines(batch_lines.join(base.select(F.col("_row_id").alias("_parent_id")),
                                                      "_parent_id", "left_semi"))
        later = landed.where(_after(F.col("run_key"), last_replace["started_at"], last_replace["load_id"]))

    merges = later.where(F.col("mode") == "merge")
    last_merge = merges.groupBy("url").agg(F.max("run_key").alias("_last_merge"))
    in_last_merge = merges.join(last_merge, "url").where(F.col("run_key") == F.col("_last_merge"))
    merge_ids = newest_copies(in_last_merge).select("_row_id")
    appends = (
        later.where(F.col("mode") == "append")
        .join(last_merge, "url", "left")
        .where(F.col("_last_merge").isNull() | (F.col("run_key") > F.col("_last_merge")))
    )
    new_ids = merge_ids.unionByName(appends.select("_row_id"))
    new_rows = later.join(merge_ids, "_row_id", "left_semi").unionByName(
        appends.drop("_last_merge"))
    removed_base_ids = (
        base_reviews.join(last_merge.select("url"), "url", "left_semi").select(F.col("_row_id").alias("_parent_id"))
    )
    reviews = base_reviews.join(last_merge.select("url"), "url", "left_anti").unionByName(
        as_stored_reviews(new_rows.drop("mode", "run_key")), allowMissingColumns=True)
    lines = base_lines.join(removed_base_ids, "_parent_id", "left_anti").unionByName(
        as_stored_lines(batch_lines.join(new_ids.withColumnRenamed("_row_id", "_parent_id"),
                                         "_parent_id", "left_semi")),
        allowMissingColumns=True)
    return reviews, lines


def replay_incoming_loads(spark: SparkSession, tables: Tables) -> DataFrame:
    """Apply every landed run to the stored tables in run order; return the review table."""
    store = open_store(spark, tables, None, "replay")
    stage_landed(store, tables.review_pages, {"step": "staged"})
    runs = tables.load_runs.join(tables.review_pages.select("load_id"), "load_id", "left_semi")
    reviews, lines = replay_runs(
        store.read("bronze_reviews"), store.read("bronze_review_lines"), runs,
        store.read("staged_reviews"), store.read("staged_lines"),
    )
    store.commit({"bronze_reviews": reviews, "bronze_review_lines": lines}, {"step": "loaded"})
    return review_table(store.read("bronze_reviews"), store.read("bronze_review_lines"))


def compact_stored(spark: SparkSession, tables: Tables) -> DataFrame:
    """Rewrite the stored tables with each url's newest row and only its lines.

    The newest-row choice is written first; both compacted tables are then
    written and swapped in by one commit, with the report beside them.
    Returns url, last_updated_date, versions, line_count, _row_id per url.
    """
    store = open_store(spark, tables, None, "compact")
    store.commit({"compact_pick": newest_stored_rows(store.read("bronze_reviews"))}, {"step": "pick"})
    kept_reviews, kept_lines, _ = compact_reviews(
        store.read("bronze_reviews"), store.read("bronze_review_lines"), store.read("compact_pick"))
    staged = {"bronze_reviews": store.stage("bronze_reviews", kept_reviews),
              "bronze_review_lines": store.stage("bronze_review_lines", kept_lines)}
    counts = spark.read.parquet(staged["bronze_review_lines"]).groupBy("_parent_id").agg(
        F.count(F.lit(1)).alias("line_count"))
    pick = store.read("compact_pick")
    report = pick.join(counts, pick["_row_id"] == counts["_parent_id"], "left").select(
        "url", "last_updated_date", "versions",
        F.coalesce(F.col("line_count"), F.lit(0)).cast("bigint").alias("line_count"), "_row_id")
    staged["compact_report"] = store.stage("compact_report", report)
    store.commit_paths(staged, {"step": "compacted"})
    return store.read("compact_report")
