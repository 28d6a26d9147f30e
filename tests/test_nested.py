"""Generic flattening and child tables on nested rows the test builds."""

from __future__ import annotations

from hypothesis import given, settings
from hypothesis import strategies as st

from reviewhouse.operators.nested import child_table, flatten

SCHEMA = ("id string, a struct<b: struct<c: bigint, d: string>, e: string>, "
          "items array<struct<p: struct<sku: string>, n: bigint>>")


def test_flatten_names_leaves_by_path(spark):
    df = spark.createDataFrame([("x", ((1, "d"), "e"), []), ("y", None, None)], SCHEMA)
    flat = flatten(df)
    assert flat.columns == ["id", "a__b__c", "a__b__d", "a__e", "items"]
    rows = {r["id"]: r for r in flat.collect()}
    assert (rows["x"]["a__b__c"], rows["x"]["a__b__d"], rows["x"]["a__e"]) == (1, "d", "e")
    assert (rows["y"]["a__b__c"], rows["y"]["a__e"]) == (None, None)


def test_child_table_rows_and_positions(spark):
    df = spark.createDataFrame([
        ("x", None, [(("s1",), 1), (None, 2), None]),
        ("y", None, []),
        ("z", None, None),
    ], SCHEMA)
    child = child_table(df, "items", ["id"])
    assert child.columns == ["id", "_list_idx", "p__sku", "n"]
    got = sorted((r["id"], r["_list_idx"], r["p__sku"], r["n"]) for r in child.collect())
    assert got == [("x", 0, "s1", 1), ("x", 1, None, 2), ("x", 2, None, None)]


@settings(max_examples=15, deadline=None)
@given(st.lists(st.one_of(st.none(), st.lists(st.integers(0, 9), max_size=4)), max_size=6))
def test_child_rows_equal_summed_lengths(spark, arrays):
    rows = [(f"k{i}", None, None if a is None else [((str(v),), v) for v in a]) for i, a in enumerate(arrays)]
    df = spark.createDataFrame(rows, SCHEMA)
    assert child_table(df, "items", ["id"]).count() == sum(len(a) for a in arrays if a)


def test_inferred_schema_finds_new_fields(spark):
    import json

    from reviewhouse.operators.drift import flatten_inferred_reviews, infer_review_schema

    page = {"reviews": [{"url": "u1", "service": {"rating": {"rating": 5}}, "products": []},
                        {"url": "u2", "customer": {"location": "Leeds"}, "extra": {"flag": True, "n": None}}],
            "summary": {"meta": {"pages": 1}}}
    pages = spark.createDataFrame([(1, "l", "m", 1, None, 200, json.dumps(page)), (2, "l", "m", 1, None, 500, None)],
                                  "fetch_id bigint, load_id string, merchant_identifier string, page bigint, "
                                  "fetched_at timestamp, http_status int, body string")
    schema = infer_review_schema(pages)
    assert {"url", "customer", "extra", "service"} <= set(schema.fieldNames())
    flat = {r["url"]: r for r in flatten_inferred_reviews(pages, schema).collect()}
    assert flat["u1"]["service__rating__rating"] == 5 and flat["u1"]["extra__flag"] is None
    assert flat["u2"]["customer__location"] == "Leeds" and flat["u2"]["extra__flag"] is True


def test_inferred_flatten_agrees_with_fixed_schema(spark):
    from pyspark.sql import functions as F

    from reviewhouse.operators.drift import flatten_inferred_reviews
    from reviewhouse.sources.pages import flatten_reviews
    from reviewhouse.sources.tables import Tables
    from tests.conftest import normalized, sf_dir

    pages = Tables(spark, sf_dir("sf0.01")).review_pages
    cols = ["fetch_id", "position", "url", "id", "merchant__identifier", "locale", "service__id",
            "service__rating__rating", "service__helpful_votes"]
    inferred = flatten_inferred_reviews(pages).select(*[F.col(c) for c in cols])
    assert normalized(inferred.collect()) == normalized(flatten_reviews(pages).select(*cols).collect())
