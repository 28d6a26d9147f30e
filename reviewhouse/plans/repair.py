"""Repairing the stored tables: rows that an error check would refuse are set aside with a reason.

Every table is first reduced to one row per row id, with its number of copies, so
many copies of a row never meet in one task.  The repaired tables replace the stored
ones together, and only if no error check fails on them.
"""

from __future__ import annotations

import datetime as _dt
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from reviewhouse.functions.times import today_utc, utc_date
from reviewhouse.plans.ingest import STORED_NAMES, open_store
from reviewhouse.plans.transform import build_layers, run_checks
from reviewhouse.sinks.store import TableStore
from reviewhouse.sources.tables import Tables


def _one_each(rows: DataFrame) -> DataFrame:
    """One row per ``_row_id``, whose rows are copies, with their number as ``_rows``."""
    others = [c for c in rows.columns if c != "_row_id"]
    picked = rows.groupBy("_row_id").agg(F.count("*").alias("_rows"), F.first(F.struct(*others)).alias("_row"))
    return picked.select("_row_id", "_row.*", "_rows").select(*rows.columns, "_rows")


def _without_superseded(rows: DataFrame, reason: Column, key: str, order: str) -> DataFrame:
    """One of each of the ``rows`` with its ``reason``; those of a key without one, but the greatest in ``order`` and row id, are ``superseded``."""
    # Copies don't change which row is the greatest, so whole rows are brought together only once.
    last = rows.where(reason.isNull()).groupBy(F.col(key).alias("_key")).agg(F.max(F.struct(order, "_row_id")).alias("_last"))
    judged = _one_each(rows).withColumn("_reason", reason)
    joined = judged.join(last, judged[key] == last["_key"], "left")
    superseded = F.when(F.col("_row_id") != F.col("_last._row_id"), F.lit("superseded"))
    return joined.withColumn("_reason", F.coalesce("_reason", superseded)).drop("_key", "_last")


def _off_scale(rating: str) -> Column:
    return F.col(rating).isNotNull() & ~F.col(rating).between(1, 5)


def judge_reviews(reviews: DataFrame, as_of: _dt.date) -> DataFrame:
    reason = (F.when(F.col("url").isNull(), F.lit("null_url"))
              .when(_off_scale("service__rating__rating"), F.lit("bad_rating"))
              .when(utc_date(F.col("last_updated_date")) > F.lit(as_of), F.lit("future_date")))
    return _without_superseded(reviews, reason, "url", "last_updated_date")


def judge_lines(lines: DataFrame, kept_reviews: DataFrame) -> DataFrame:
    parents = kept_reviews.select(F.col("_row_id").alias("_kept_parent"))
    reason = (F.when(F.col("product__sku").isNull(), F.lit("null_sku"))
              .when(_off_scale("rating__rating"), F.lit("bad_rating"))
              .when(F.col("_kept_parent").isNull(), F.lit("lost_parent")))
    joined = _one_each(lines).join(parents, F.col("_parent_id") == F.col("_kept_parent"), "left")
    return joined.withColumn("_reason", reason).drop("_kept_parent")


def judge_catalog(catalog: DataFrame) -> DataFrame:
    # NaN is greater than any number, so it is off the scale too.
    reason = F.when(F.col("sku").isNull(), F.lit("null_sku")).when(_off_scale("rating"), F.lit("bad_rating"))
    return _without_superseded(catalog, reason, "sku", "_load_id")


def _kept(judged: DataFrame) -> DataFrame:
    return judged.where(F.col("_reason").isNull()).drop("_reason", "_rows")


def _set_aside(judged: DataFrame) -> DataFrame:
    """Refused rows and surplus copies, each once with its reason and number."""
    surplus = F.when(F.col("_reason").isNull(), F.col("_rows") - 1).otherwise(F.col("_rows"))
    return (judged.withColumns({"_rows": surplus, "_reason": F.coalesce("_reason", F.lit("repeated"))})
            .where("_rows > 0").withColumnsRenamed({"_reason": "reason", "_rows": "rows"}))


def repair_store(spark: SparkSession, tables: Tables, merchant_id: str, as_of: _dt.date | None = None, store_dir: str | None = None) -> tuple[TableStore, DataFrame]:
    """Set aside every stored row that an error check would refuse, for the first reason that applies.

    Reviews: ``null_url``, ``bad_rating``, ``future_date`` (updated after
    ``as_of``), ``superseded`` (not the newest row of its url).  Lines:
    ``null_sku``, ``bad_rating``, ``lost_parent`` (its review isn't kept).  Catalog
    rows: ``null_sku``, ``bad_rating``, ``superseded``.  Of copies of a kept row one
    stays, the others are ``repeated``.

    The store then holds the repaired tables, and the rows set aside, whole, as
    ``set_aside_<table>``.  Returns it and one row per table and row id with the
    reason and the number of rows.  Raises ``RuntimeError`` and leaves the tables
    as they were if an error check of ``merchant_id`` still fails.
    """
    store = open_store(spark, tables, store_dir, "repair")
    as_of = as_of or today_utc()

    def staged(name: str, df: DataFrame) -> DataFrame:
        return spark.read.schema(df.schema).parquet(store.stage(name, df))

    reviews = staged("judged_reviews", judge_reviews(store.read("bronze_reviews"), as_of))
    judged = {"bronze_reviews": reviews,
              "bronze_review_lines": staged("judged_lines", judge_lines(store.read("bronze_review_lines"), _kept(reviews))),
              "bronze_product_ratings": staged("judged_catalog", judge_catalog(store.read("bronze_product_ratings")))}
    written = {name: store.stage(name, _kept(judged[name])) for name in STORED_NAMES}
    report, outcome = run_checks(build_layers(spark, written, merchant_id, f"{store.root}/checked"), as_of)
    if outcome == "fail":
        failed = report.where("status = 'fail'").select("table_name", "check_name").collect()
        raise RuntimeError(f"checks still fail after the repair: {', '.join(' '.join(r) for r in failed)}")
    for name in STORED_NAMES:
        written[f"set_aside_{name}"] = store.stage(f"set_aside_{name}", _set_aside(judged[name]))
    store.commit_paths(written, {"step": "repaired", "as_of": str(as_of), "outcome": outcome})
    parts = [store.read(f"set_aside_{n}").select(F.lit(n).alias("table_name"), F.col("_row_id").alias("row_id"), "reason", "rows") for n in STORED_NAMES]
    return store, reduce(DataFrame.unionByName, parts)


# Reference SQL (DuckDB): what a repair on the current day (UTC) sets aside.
REPAIR_STORE_SQL = """
WITH r AS (
    SELECT DISTINCT _row_id, url, last_updated_date,
        CASE WHEN url IS NULL THEN 'null_url'
             WHEN service__rating__rating NOT IN (1, 2, 3, 4, 5) THEN 'bad_rating'
             WHEN CAST(last_updated_date AS DATE) > CAST(now() AT TIME ZONE 'UTC' AS DATE) THEN 'future_date' END AS reason
    FROM bronze_reviews
),
r_last AS (
    SELECT _row_id FROM r WHERE reason IS NULL
    QUALIFY row_number() OVER (PARTITION BY url ORDER BY last_updated_date DESC NULLS LAST, _row_id DESC) = 1
),
c AS (
    SELECT _row_id, sku, _load_id,
        CASE WHEN sku IS NULL THEN 'null_sku' WHEN isnan(rating) OR rating < 1 OR rating > 5 THEN 'bad_rating' END AS reason
    FROM bronze_product_ratings
),
c_last AS (
    SELECT _row_id FROM c WHERE reason IS NULL
    QUALIFY row_number() OVER (PARTITION BY sku ORDER BY _load_id DESC, _row_id DESC) = 1
),
judged AS (
    SELECT 'bronze_reviews' AS table_name, b._row_id AS row_id,
           coalesce(r.reason, CASE WHEN b._row_id NOT IN (SELECT _row_id FROM r_last) THEN 'superseded' END) AS reason
    FROM bronze_reviews AS b JOIN r USING (_row_id)
    UNION ALL
    SELECT 'bronze_review_lines', _row_id,
           CASE WHEN product__sku IS NULL THEN 'null_sku'
                WHEN rating__rating NOT IN (1, 2, 3, 4, 5) THEN 'bad_rating'
                WHEN _parent_id NOT IN (SELECT _row_id FROM r_last) THEN 'lost_parent' END
    FROM bronze_review_lines
    UNION ALL
    SELECT 'bronze_product_ratings', _row_id,
           coalesce(reason, CASE WHEN _row_id NOT IN (SELECT _row_id FROM c_last) THEN 'superseded' END)
    FROM c
)
SELECT table_name, row_id, coalesce(reason, 'repeated') AS reason, count(*) - CASE WHEN reason IS NULL THEN 1 ELSE 0 END AS rows
FROM judged GROUP BY table_name, row_id, reason
HAVING reason IS NOT NULL OR count(*) > 1
"""
