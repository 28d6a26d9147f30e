"""Write modes on a small hand-made state, and mode validation."""

from __future__ import annotations

import datetime as dt

import pytest

from reviewhouse.operators.loads import apply_catalog_mode, apply_mode, check_mode, review_table
from reviewhouse.schemas import BRONZE_PRODUCT_RATINGS, BRONZE_REVIEW_LINES, BRONZE_REVIEWS

T0 = dt.datetime(2024, 1, 1)
T1 = dt.datetime(2024, 2, 1)

BATCH_SCHEMA = ("url string, last_updated_date timestamp, fetch_id bigint, position int, "
                "load_id string, fetched_at timestamp, _load_id string, _row_id string")
LINE_SCHEMA = "_row_id string, _parent_id string, _list_idx bigint, product__sku string, fetch_id bigint, position int"


def stored(spark):
    def rev(url, rid):
        return (url, None, "m", None, None, T0, None, None, 4, None, None, None, None, None, "old", rid)
    reviews = spark.createDataFrame([rev("u1", "s1"), rev("u2", "s2")], BRONZE_REVIEWS)
    lines = spark.createDataFrame([
        ("sl1", "s1", 0, "A", None, None, None, None), ("sl2", "s1", 1, "B", None, None, None, None),
        ("sl3", "s2", 0, "C", None, None, None, None)], BRONZE_REVIEW_LINES)
    return reviews, lines


def batch(spark):
    reviews = spark.createDataFrame([
        ("u1", T1, 1, 0, "new", T1, "new", "b1"), ("u3", T1, 1, 1, "new", T1, "new", "b3")], BATCH_SCHEMA)
    lines = spark.createDataFrame([("bl1", "b1", 0, "A", 1, 0), ("bl2", "b3", 0, "D", 1, 1)], LINE_SCHEMA)
    return reviews, lines


def state(spark, mode):
    sr, sl = stored(spark)
    br, bl = batch(spark)
    reviews, lines = apply_mode(mode, sr, sl, br, bl)
    got_reviews = sorted((r["url"], r["_load_id"]) for r in reviews.collect())
    got_lines = sorted(r["product__sku"] for r in lines.collect())
    return got_reviews, got_lines, review_table(reviews, lines, columns=("url", "_load_id", "line_count"))


def test_merge(spark):
    reviews, lines, table = state(spark, "merge")
    assert reviews == [("u1", "new"), ("u2", "old"), ("u3", "new")]
    assert lines == ["A", "C", "D"]
    assert {r["url"]: r["line_count"] for r in table.collect()} == {"u1": 1, "u2": 1, "u3": 1}


def test_replace(spark):
    reviews, lines, _ = state(spark, "replace")
    assert reviews == [("u1", "new"), ("u3", "new")]
    assert lines == ["A", "D"]


def test_append(spark):
    reviews, lines, table = state(spark, "append")
    assert reviews == [("u1", "new"), ("u1", "old"), ("u2", "old"), ("u3", "new")]
    assert lines == ["A", "A", "B", "C", "D"]
    counts = sorted((r["url"], r["_load_id"], r["line_count"]) for r in table.collect())
    assert counts == [("u1", "new", 1), ("u1", "old", 2), ("u2", "old", 1), ("u3", "new", 1)]


def test_merge_keeps_newest_batch_copy(spark):
    sr, sl = stored(spark)
    br = spark.createDataFrame([
        ("u1", T0, 1, 0, "l1", T0, "l1", "older"), ("u1", T1, 2, 0, "l2", T1, "l2", "newer"),
        ("u1", None, 3, 0, "l3", T1, "l3", "undated")], BATCH_SCHEMA)
    bl = spark.createDataFrame([], LINE_SCHEMA)
    reviews, _ = apply_mode("merge", sr, sl, br, bl)
    assert sorted(r["_row_id"] for r in reviews.collect()) == ["newer", "s2"]


def test_merge_is_idempotent(spark):
    sr, sl = stored(spark)
    br, bl = batch(spark)
    once_r, once_l = apply_mode("merge", sr, sl, br, bl)
    twice_r, twice_l = apply_mode("merge", once_r, once_l, br, bl)
    assert sorted(map(tuple, once_r.collect())) == sorted(map(tuple, twice_r.collect()))
    assert sorted(map(tuple, once_l.collect())) == sorted(map(tuple, twice_l.collect()))


def test_unknown_mode_is_rejected():
    with pytest.raises(ValueError):
        check_mode("upsert")


def test_catalog_merge_keeps_null_and_other_skus(spark):
    stored_cat = spark.createDataFrame([
        ("A", None, 1.0, None, None, "old", "c1"), ("A", None, 2.0, None, None, "old", "c2"),
        ("B", None, 3.0, None, None, "old", "c3"), (None, None, 4.0, None, None, "old", "c4")],
        BRONZE_PRODUCT_RATINGS)
    latest = spark.createDataFrame([("A", "t", 5.0, None, None, "new", "n1")], BRONZE_PRODUCT_RATINGS)
    got = sorted((r["sku"] or "", r["rating"], r["from_batch"])
                 for r in apply_catalog_mode("merge", stored_cat, latest).collect())
    assert got == [("", 4.0, False), ("A", 5.0, True), ("B", 3.0, False)]
