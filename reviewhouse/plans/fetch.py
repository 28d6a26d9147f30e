"""Fetch from the review and rating services, land the answers, then ingest.

Fetching is a side effect and Spark may recompute a plan, so the answers are
written once ("landed") and everything after reads the landed tables: the
review pages first, then one rating lookup per distinct SKU those pages
mention, then a one-row run record.  Ingestion is the same job that loads any
landed data (:func:`reviewhouse.plans.ingest.ingest_bronze`).
"""

from __future__ import annotations

import datetime as _dt
import time

from pyspark.sql import SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from reviewhouse.operators.loads import check_mode
from reviewhouse.operators.skus import landed_line_skus
from reviewhouse.plans.ingest import IngestResult, ingest_bronze
from reviewhouse.sinks.store import new_run_dir
from reviewhouse.sources.feed import read_review_feed
from reviewhouse.sources.pages import OK, validate_pages
from reviewhouse.sources.rating_service import LOOKUP_SCHEMA, fetch_ratings
from reviewhouse.sources.tables import Tables, table_path

RUN_SCHEMA = T.StructType([
    T.StructField("load_id", T.StringType()), T.StructField("merchant_identifier", T.StringType()),
    T.StructField("mode", T.StringType()), T.StructField("max_pages", T.LongType()),
    T.StructField("include_ratings", T.BooleanType()), T.StructField("period_days", T.IntegerType()),
    T.StructField("since", T.StringType()), T.StructField("until", T.StringType()),
    T.StructField("started_at", T.TimestampType()), T.StructField("finished_at", T.TimestampType()),
    T.StructField("status", T.IntegerType()),
])


def land_responses(spark: SparkSession, landed_dir: str, base_url: str, merchant_id: str, mode: str = "merge",
                   max_pages: int = 1, include_ratings: bool = True, period_days: int | None = None,
                   since: str | None = None, until: str | None = None, transport=None,
                   lookup_partitions: int | None = None) -> str:
    """Fetch pages (and rating answers) into ``landed_dir``; returns the load id.

    A page without usable reviews fails the run; a failed SKU lookup does not.
    """
    started = _dt.datetime.now(_dt.timezone.utc)
    load_id = f"{time.time():.6f}"
    pages = read_review_feed(spark, base_url, merchant_id, max_pages, since, until, load_id, transport)
    pages.write.mode("errorifexists").parquet(table_path(landed_dir, "review_pages"))
    landed = Tables(spark, landed_dir)
    run = (load_id, merchant_id, mode, int(max_pages), include_ratings, period_days, since, until, started)
    failed = validate_pages(landed.review_pages, keep=("page",)).where(F.col("verdict") != OK).agg(
        F.count("*").alias("n"), F.min("page").alias("page")).first()
    if failed["n"]:
        # The run counts as stopped, and nothing of it is loaded.
        _log_run(spark, landed_dir, (*run, None, 1))
        raise RuntimeError(f"{failed['n']} pages of run {load_id} failed, the first is page {failed['page']}")
    if include_ratings:
        skus = landed_line_skus(landed.review_pages)
        lookups = fetch_ratings(skus, base_url, merchant_id, load_id, period_days, transport, lookup_partitions)
    else:
        lookups = spark.createDataFrame([], LOOKUP_SCHEMA)
    lookups.write.mode("errorifexists").parquet(table_path(landed_dir, "rating_lookups"))
    _log_run(spark, landed_dir, (*run, _dt.datetime.now(_dt.timezone.utc), 0))
    return load_id


def _log_run(spark: SparkSession, landed_dir: str, run: tuple) -> None:
    spark.createDataFrame([run], RUN_SCHEMA).coalesce(1).write.mode("errorifexists").parquet(table_path(landed_dir, "load_runs"))


def fetch_and_ingest(spark: SparkSession, base_url: str, merchant_id: str, stored_dir: str | None = None,
                     mode: str = "merge", max_pages: int = 1, include_ratings: bool = True,
                     period_days: int | None = None, since: str | None = None, until: str | None = None,
                     transport=None, run_dir: str | None = None) -> IngestResult:
    """One loader run: validate options, fetch and land, then ingest by ``mode``.

    An invalid mode or page cap raises ``ValueError`` before any request or
    write; any other failure is raised as ``RuntimeError``.
    """
    check_mode(mode)
    if int(max_pages) < 1:
        raise ValueError(f"max_pages must be at least 1, got {max_pages}")
    run_dir = run_dir or new_run_dir(spark, "fetch")
    try:
        landed_dir = f"{run_dir}/landed"
        land_responses(spark, landed_dir, base_url, merchant_id, mode, max_pages, include_ratings,
                       period_days, since, until, transport)
        tables = Tables(spark, landed_dir, stored_folder=stored_dir or f"{run_dir}/no-stored-tables")
        return ingest_bronze(spark, tables, mode=mode, include_ratings=include_ratings,
                             run_dir=f"{run_dir}/store")
    except ValueError:
        raise
    except Exception as e:
        raise RuntimeError(f"loader run failed: {e}") from e
