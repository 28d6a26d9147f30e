"""Load, row and parent ids for landed reviews and lines.

A row id hashes the kind of row, the load id and the row's position in the
landed data (fetch, review position, line position).  It is therefore the same
whenever the same input is recomputed, distinct across rows, and different for
the same review landed by another load.  ``concat_ws`` is safe here because
none of the hashed parts can be NULL (fetch ids, positions and load ids are
always filled in landed data).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reviewhouse.sources.pages import flatten_elements, lines_of_elements, review_elements


def row_id(kind: str, *parts: Column) -> Column:
    """128-bit hex id of a row from its kind and identifying parts."""
    text = F.concat_ws("\u001f", F.lit(kind), *[p.cast("string") for p in parts])
    return F.substring(F.sha2(text, 256), 1, 32)


def review_row_id(load_id: Column, fetch_id: Column, position: Column) -> Column:
    return row_id("review", load_id, fetch_id, position)


def line_row_id(load_id: Column, fetch_id: Column, position: Column, list_idx: Column) -> Column:
    return row_id("line", load_id, fetch_id, position, list_idx)


def landed_batch(pages: DataFrame | None, require_url: bool = True,
                 elements: DataFrame | None = None) -> tuple[DataFrame, DataFrame]:
    """Flat landed reviews and lines, stamped with ``_load_id``, ``_row_id`` and ``_parent_id``.

    Reviews keep ``fetch_id``, ``position``, ``fetched_at`` and ``load_id`` for
    version ordering; lines keep ``fetch_id`` and ``position``.  With
    ``require_url`` reviews without a url (and their lines) are left out.
    ``elements`` may pass :func:`review_elements` output already parsed (for
    example a staged table), so the pages are not parsed again.
    """
    el = elements if elements is not None else review_elements(pages)
    if require_url:
        el = el.where(F.col("r.url").isNotNull())
    load, fetch, pos = F.col("load_id"), F.col("fetch_id"), F.col("position")
    reviews = flatten_elements(el, keep=("load_id", "fetched_at")).select(
        "*",
        load.alias("_load_id"),
        review_row_id(load, fetch, pos).alias("_row_id"),
    )
    lines = lines_of_elements(el, keep=("load_id",)).select(
        "*",
        line_row_id(load, fetch, pos, F.col("_list_idx")).alias("_row_id"),
        review_row_id(load, fetch, pos).alias("_parent_id"),
    ).drop("load_id")
    return reviews, lines


def lineage_ids(pages: DataFrame) -> DataFrame:
    """fetch_id, position, _list_idx (NULL on review rows), _load_id, _row_id, _parent_id."""
    el = review_elements(pages)
    load, fetch, pos = F.col("load_id"), F.col("fetch_id"), F.col("position")
    review_rows = el.select(
        "fetch_id", "position", F.lit(None).cast("bigint").alias("_list_idx"),
        load.alias("_load_id"), review_row_id(load, fetch, pos).alias("_row_id"),
        F.lit(None).cast("string").alias("_parent_id"),
    )
    lines = el.select("fetch_id", "position", "load_id", F.posexplode("r.products").alias("_list_idx", "p"))
    idx = F.col("_list_idx").cast("bigint")
    line_rows = lines.select(
        "fetch_id", "position", idx.alias("_list_idx"), load.alias("_load_id"),
        line_row_id(load, fetch, pos, idx).alias("_row_id"),
        review_row_id(load, fetch, pos).alias("_parent_id"),
    )
    return review_rows.unionByName(line_rows)
