"""Build the cleaned and summary layers, run the checks, publish, report.

Building writes the product summary once and touches no catalog; checks run on
what was built.  Publishing registers the layers in three catalog namespaces.
Tables are external Parquet tables (``bronze.*`` over the stored files,
``gold.product_summary`` over the written summary).  Views are session views named
``<layer>_<name>`` because a Spark view defined by a DataFrame can only be a
temporary view.

A published table carries a property that names this library.  Publishing again
replaces only tables with that property, and a ``prefix`` for the namespaces keeps
several shops side by side.
"""

from __future__ import annotations

import datetime as _dt
import uuid
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from reviewhouse.operators.quality import check_counts, run_outcome
from reviewhouse.operators.reports import rating_leaderboard, top_products, top_products_report
from reviewhouse.operators.staging import stage_ratings, stage_reviews
from reviewhouse.operators.summary import product_summary
from reviewhouse.schemas import SUMMARY_COLUMNS

LAYERS = ("bronze", "silver", "gold")
OWNER_PROPERTY = "reviewhouse.published"

# Published name -> (layer, name, kind).
PUBLISHED = (
    ("bronze", "reviews", "table"),
    ("bronze", "reviews__products", "table"),
    ("bronze", "product_ratings", "table"),
    ("silver", "reviews", "view"),
    ("silver", "product_ratings", "view"),
    ("gold", "product_summary", "table"),
    ("gold", "product_ratings_summary", "view"),
    ("gold", "top_products_by_reviews", "view"),
)

BRONZE_SOURCES = {
    "reviews": "bronze_reviews",
    "reviews__products": "bronze_review_lines",
    "product_ratings": "bronze_product_ratings",
}


@dataclass
class Layers:
    frames: dict[str, DataFrame]
    kinds: dict[str, str]
    paths: dict[str, str]

    def __getitem__(self, name: str) -> DataFrame:
        return self.frames[name]


def view_name(layer: str, name: str) -> str:
    return f"{layer}_{name}"


def build_layers(spark: SparkSession, stored_paths: dict[str, str], merchant_id: str, folder: str) -> Layers:
    """The cleaned layer and the summary layer of one shop over its stored tables.

    ``stored_paths`` maps ``bronze_reviews``, ``bronze_review_lines`` and
    ``bronze_product_ratings`` to Parquet folders; the summary is written to a
    new folder below ``folder``.
    """
    frames = {f"bronze.{name}": spark.read.parquet(stored_paths[source]) for name, source in BRONZE_SOURCES.items()}
    frames["silver.reviews"] = stage_reviews(frames["bronze.reviews"], merchant_id)
    frames["silver.product_ratings"] = stage_ratings(frames["bronze.product_ratings"], merchant_id)
    summary = product_summary(
        frames["bronze.reviews__products"], frames["bronze.reviews"], frames["bronze.product_ratings"],
        merchant_id, ordered=False,
    )
    summary_path = f"{folder}/product_summary-{uuid.uuid4().hex[:8]}"
    summary.write.mode("errorifexists").parquet(summary_path)
    stored_summary = spark.read.parquet(summary_path)
    frames["gold.product_summary"] = stored_summary.select(*SUMMARY_COLUMNS)
    frames["gold.product_ratings_summary"] = rating_leaderboard(stored_summary)
    frames["gold.top_products_by_reviews"] = top_products(stored_summary)
    paths = {f"bronze.{name}": stored_paths[source] for name, source in BRONZE_SOURCES.items()}
    return Layers(frames, {f"{layer}.{name}": kind for layer, name, kind in PUBLISHED}, paths | {"gold.product_summary": summary_path})


def _is_own(spark: SparkSession, table: str) -> bool:
    return any(r["key"] == OWNER_PROPERTY for r in spark.sql(f"SHOW TBLPROPERTIES {table}").collect())


def publish(spark: SparkSession, layers: Layers, warehouse: str, prefix: str = "") -> Layers:
    """Register built layers as tables and views and return them as published.

    Raises ``ValueError``, before anything is changed, if a table of one of the
    names exists that wasn't published by this function.  New namespaces lie
    below ``warehouse``.
    """
    foreign = [t for t in (f"{prefix}{name}" for name in layers.paths) if spark.catalog.tableExists(t) and not _is_own(spark, t)]
    if foreign:
        raise ValueError(f"won't replace tables of other origin: {', '.join(foreign)}; publish under another prefix")
    for layer in LAYERS:
        spark.sql(f"CREATE DATABASE IF NOT EXISTS {prefix}{layer} LOCATION '{warehouse}/{prefix}{layer}'")
    frames = {}
    for name, path in layers.paths.items():
        # The tables are external, so dropping one leaves its files alone.
        spark.sql(f"DROP TABLE IF EXISTS {prefix}{name}")
        spark.sql(f"CREATE TABLE {prefix}{name} USING parquet LOCATION '{path}' TBLPROPERTIES ('{OWNER_PROPERTY}' = 'true')")
        frames[name] = spark.table(f"{prefix}{name}")
    for layer, name, kind in PUBLISHED:
        if kind == "view":
            view = view_name(f"{prefix}{layer}", name)
            layers[f"{layer}.{name}"].createOrReplaceTempView(view)
            frames[f"{layer}.{name}"] = spark.table(view)
    return Layers(frames, layers.kinds, layers.paths)


def transform_models(spark: SparkSession, stored_paths: dict[str, str], merchant_id: str, warehouse: str, prefix: str = "") -> Layers:
    """Build the layers of one shop and publish them."""
    return publish(spark, build_layers(spark, stored_paths, merchant_id, f"{warehouse}/built"), warehouse, prefix)


def publish_report(layers: Layers) -> DataFrame:
    """layer, name, kind, row_count for every published name, counted in one job."""
    parts = []
    for layer, name, kind in PUBLISHED:
        df = layers[f"{layer}.{name}"]
        parts.append(df.agg(F.count(F.lit(1)).alias("row_count")).select(
            F.lit(layer).alias("layer"), F.lit(name).alias("name"), F.lit(kind).alias("kind"), "row_count"))
    return reduce(DataFrame.unionByName, parts)


REPORT_COLUMNS = ("table_name", "check_name", "severity", "failures", "status")


def run_checks(layers: Layers, as_of: _dt.date | None = None) -> tuple[DataFrame, str]:
    """Evaluate every check (never stopping at a failure) and decide pass, warn or fail.

    The 32-row report is the only thing collected to the driver.
    """
    report = check_counts(layers.frames, as_of).select(*REPORT_COLUMNS)
    rows = report.collect()
    spark = report.sparkSession
    schema = T.StructType([
        T.StructField("table_name", T.StringType()), T.StructField("check_name", T.StringType()),
        T.StructField("severity", T.StringType()), T.StructField("failures", T.LongType()),
        T.StructField("status", T.StringType()),
    ])
    materialized = spark.createDataFrame([tuple(r) for r in rows], schema)
    return materialized, run_outcome(rows)


@dataclass
class RefreshResult:
    outcome: str
    report: DataFrame
    top: DataFrame
    layers: Layers


def full_refresh(
    spark: SparkSession, tables, merchant_id: str, mode: str = "merge",
    as_of: _dt.date | None = None, include_ratings: bool = True, prefix: str = "",
) -> RefreshResult:
    """Ingest, transform, check; the top-5 report only when no error check failed.

    Tables stay written when a check fails.
    """
    from reviewhouse.plans.ingest import ingest_bronze

    ingested = ingest_bronze(spark, tables, mode=mode, include_ratings=include_ratings)
    warehouse = f"{ingested.store.root}/warehouse"
    layers = transform_models(spark, ingested.store.paths(), merchant_id, warehouse, prefix)
    report, outcome = run_checks(layers, as_of)
    top = top_products_report(layers["gold.product_summary"])
    if outcome == "fail":
        top = top.where(F.lit(False))
    return RefreshResult(outcome, report, top, layers)


def _summary_sql() -> str:
    from reviewhouse.operators.summary import PRODUCT_SUMMARY_SQL

    return PRODUCT_SUMMARY_SQL


def _staged_sql() -> str:
    from reviewhouse.operators.staging import LARGEST_SHOP_CTE, STAGED_REVIEWS_CTE

    return f"WITH {LARGEST_SHOP_CTE}, {STAGED_REVIEWS_CTE} SELECT count(*) FROM staged_reviews"


# Reference SQL (DuckDB): what each published name holds.
PUBLISH_LAYERS_SQL = f"""
SELECT 'bronze' AS layer, 'reviews' AS name, 'table' AS kind, (SELECT count(*) FROM bronze_reviews) AS row_count
UNION ALL SELECT 'bronze', 'reviews__products', 'table', (SELECT count(*) FROM bronze_review_lines)
UNION ALL SELECT 'bronze', 'product_ratings', 'table', (SELECT count(*) FROM bronze_product_ratings)
UNION ALL SELECT 'silver', 'reviews', 'view', ({_staged_sql()})
UNION ALL SELECT 'silver', 'product_ratings', 'view', (SELECT count(*) FROM bronze_product_ratings)
UNION ALL SELECT 'gold', 'product_summary', 'table', (SELECT count(*) FROM ({_summary_sql()}))
UNION ALL SELECT 'gold', 'product_ratings_summary', 'view', (SELECT count(*) FROM ({_summary_sql()}))
UNION ALL SELECT 'gold', 'top_products_by_reviews', 'view', (SELECT least(5, count(*)) FROM ({_summary_sql()}))
"""
