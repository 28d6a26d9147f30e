"""Write modes as pure DataFrame operations: merge (upsert), replace and append.

These compute the next state of the stored tables; :mod:`reviewhouse.sinks`
writes it.  Merge never filters a table by a collected key list: the batch's
keys meet the stored rows in a semi or anti join that Spark plans by size
(broadcast when the measured key side is small, shuffle otherwise).
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reviewhouse.operators.lineage import row_id
from reviewhouse.operators.versions import newest_key
from reviewhouse.schemas import BRONZE_PRODUCT_RATINGS, BRONZE_REVIEW_LINES, BRONZE_REVIEWS

MODES = ("merge", "replace", "append")

# Landed columns that are not part of the stored tables.
BATCH_ONLY = ("fetch_id", "position", "load_id", "fetched_at")

REVIEW_TABLE_COLUMNS = (
    "url", "last_updated_date", "service__id", "service__rating__rating", "line_count", "_load_id",
)


def check_mode(mode: str) -> str:
    if mode not in MODES:
        raise ValueError(f"unknown write mode {mode!r}; expected one of {', '.join(MODES)}")
    return mode


def _stored_columns(df: DataFrame, base: list[str]) -> list[str]:
    """Stored columns first in their usual order, then any new landed fields (schema drift)."""
    extra = [c for c in df.columns if c not in base and c not in BATCH_ONLY]
    return [c for c in base if c in df.columns] + extra


def as_stored_reviews(batch_reviews: DataFrame) -> DataFrame:
    return batch_reviews.select(*_stored_columns(batch_reviews, BRONZE_REVIEWS.fieldNames()))


def as_stored_lines(batch_lines: DataFrame) -> DataFrame:
    return batch_lines.select(*_stored_columns(batch_lines, BRONZE_REVIEW_LINES.fieldNames()))


def newest_copies(batch_reviews: DataFrame) -> DataFrame:
    """_row_id of the newest batch copy of each url (NULL update dates rank oldest)."""
    return (
        batch_reviews.where(F.col("url").isNotNull())
        .groupBy("url")
        .agg(F.max(newest_key("_row_id")).alias("_pick"))
        .select("url", F.col("_pick._row_id").alias("_row_id"))
    )


def merge_reviews(
    stored_reviews: DataFrame, stored_lines: DataFrame, batch_reviews: DataFrame, batch_lines: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Upsert by url: every stored row of a batch url and its lines give way to the
    newest batch copy and its lines; all other stored rows stay as they are."""
    picks = newest_copies(batch_reviews)
    kept_ids = picks.select("_row_id")
    kept = batch_reviews.join(kept_ids, "_row_id", "left_semi")
    kept_lines = batch_lines.join(kept_ids.withColumnRenamed("_row_id", "_parent_id"), "_parent_id", "left_semi")
    batch_urls = picks.select("url")
    removed_ids = stored_reviews.join(batch_urls, "url", "left_semi").select(F.col("_row_id").alias("_parent_id"))
    reviews = stored_reviews.join(batch_urls, "url", "left_anti").unionByName(
        as_stored_reviews(kept), allowMissingColumns=True)
    lines = stored_lines.join(removed_ids, "_parent_id", "left_anti").unionByName(
        as_stored_lines(kept_lines), allowMissingColumns=True)
    return reviews, lines


def replace_reviews(batch_reviews: DataFrame, batch_lines: DataFrame) -> tuple[DataFrame, DataFrame]:
    """The tables become exactly the batch: every copy and its lines."""
    return as_stored_reviews(batch_reviews), as_stored_lines(batch_lines)


def append_reviews(
    stored_reviews: DataFrame, stored_lines: DataFrame, batch_reviews: DataFrame, batch_lines: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Stored rows plus every batch copy, with no key check."""
    reviews = stored_reviews.unionByName(as_stored_reviews(batch_reviews), allowMissingColumns=True)
    lines = stored_lines.unionByName(as_stored_lines(batch_lines), allowMissingColumns=True)
    return reviews, lines


def apply_mode(mode, stored_reviews, stored_lines, batch_reviews, batch_lines):
    check_mode(mode)
    if mode == "merge":
        return merge_reviews(stored_reviews, stored_lines, batch_reviews, batch_lines)
    if mode == "replace":
        return replace_reviews(batch_reviews, batch_lines)
    return append_reviews(stored_reviews, stored_lines, batch_reviews, batch_lines)


def review_table(reviews: DataFrame, lines: DataFrame, columns=REVIEW_TABLE_COLUMNS) -> DataFrame:
    """One row per review row with ``line_count``: line rows whose parent id is its row id."""
    counts = lines.groupBy(F.col("_parent_id").alias("_rid")).agg(F.count(F.lit(1)).alias("line_count"))
    j = reviews.join(counts, reviews["_row_id"] == counts["_rid"], "left")
    return j.withColumn("line_count", F.coalesce(F.col("line_count"), F.lit(0)).cast("bigint")).select(*columns)


# -- catalog -------------------------------------------------------------------

CATALOG_RESULT_COLUMNS = (
    "sku", "title", "rating", "average_rating", "review_text", "_load_id", "from_batch",
)


ANSWER_RECORD_COLUMNS = (
    "sku", "fetched_at", "lookup_id", "position", "title", "rating", "average_rating",
    "review_text", "load_id",
)


def newest_answer_records(records: DataFrame, *within: str) -> DataFrame:
    """The answer record with the latest ``fetched_at`` for each non-NULL SKU (and value of ``within``).

    Ties fall to the higher lookup id, then position.  Taking ``max`` of a
    struct is an ordinary aggregate with map-side combining, so a SKU asked
    for in many runs is reduced before the shuffle.  The output has the same
    columns as the input records, so it can be combined again with later
    answers (as the streaming merge does).
    """
    picked = (
        records.where(F.col("sku").isNotNull())
        .groupBy("sku", *within)
        .agg(F.max(F.struct(*ANSWER_RECORD_COLUMNS[1:])).alias("_p"))
    )
    return picked.select("sku", *[F.col("_p")[c].alias(c) for c in ANSWER_RECORD_COLUMNS[1:]])


def answers_as_catalog(newest: DataFrame) -> DataFrame:
    """Catalog rows (stored catalog columns) from newest answer records."""
    return newest.select(
        "sku", "title", "rating", "average_rating", "review_text",
        F.col("load_id").alias("_load_id"),
        row_id("catalog", F.col("load_id"), F.col("lookup_id"), F.col("position")).alias("_row_id"),
    )


def latest_answers(records: DataFrame) -> DataFrame:
    """One catalog row per answered SKU from its answer with the latest ``fetched_at``."""
    return answers_as_catalog(newest_answer_records(records))


def merge_catalog(stored: DataFrame, latest: DataFrame) -> DataFrame:
    """Stored rows whose SKU no batch row has (NULL SKUs included) plus the batch rows.

    Result has the stored catalog columns plus ``from_batch``.
    """
    cols = BRONZE_PRODUCT_RATINGS.fieldNames()
    kept = stored.join(latest.select("sku"), "sku", "left_anti").select(*cols).withColumn("from_batch", F.lit(False))
    incoming = latest.select(*cols).withColumn("from_batch", F.lit(True))
    return kept.unionByName(incoming)


def apply_catalog_mode(mode: str, stored: DataFrame, latest: DataFrame) -> DataFrame:
    check_mode(mode)
    cols = BRONZE_PRODUCT_RATINGS.fieldNames()
    if mode == "merge":
        return merge_catalog(stored, latest)
    incoming = latest.select(*cols).withColumn("from_batch", F.lit(True))
    if mode == "replace":
        return incoming
    return stored.select(*cols).withColumn("from_batch", F.lit(False)).unionByName(incoming)
