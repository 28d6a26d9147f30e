"""Loads that go on from the last one, and pages asked for again.  All shops, reviews and answers are made up for the tests."""

from __future__ import annotations

import datetime as dt
import json

import pytest

from reviewhouse import jobs
from reviewhouse.operators.baskets import reviewed_together
from reviewhouse.plans.refetch import refetch_missing_pages, refetch_pending_ratings
from reviewhouse.plans.replay import replay_incoming_loads
from reviewhouse.plans.schedule import apply_scheduled_loads
from reviewhouse.schemas import STORED_SCHEMAS
from reviewhouse.sinks.store import StoreMoved, TableStore, new_run_dir
from reviewhouse.sources.feed import PAGE_SCHEMA
from reviewhouse.sources.rating_service import LOOKUP_SCHEMA
from reviewhouse.sources.tables import Tables

START = dt.datetime(2026, 1, 1)
RUNS = ("load_id string, merchant_identifier string, mode string, max_pages long, include_ratings boolean, period_days int, "
        "since string, until string, started_at timestamp, finished_at timestamp, status int")


def body(*urls, pages=None):
    reviews = [{"url": u, "last_updated_date": "2025-12-01T10:00:00Z", "products": [{"product": {"sku": f"sku-{u}"}}]} for u in urls]
    return json.dumps({"reviews": reviews, "summary": {"meta": {"pages": pages}}})


def folder(spark, path, runs, pages, skus=(), stored=("old", "a")):
    """A data folder: runs are (id, mode, status, ratings), pages (run, page, body) and skus (run, answered sku)."""
    rows = [(i, "shop", mode, 9, ratings, None, None, None, START + dt.timedelta(hours=n), None, status)
            for n, (i, mode, status, ratings) in enumerate(runs)]
    spark.createDataFrame(rows, RUNS).write.parquet(f"{path}/load_runs.parquet")
    rows = [(n, run, "shop", page, START, 200 if b else 503, b) for n, (run, page, b) in enumerate(pages)]
    spark.createDataFrame(rows, PAGE_SCHEMA).write.parquet(f"{path}/review_pages.parquet")
    rows = [{"lookup_id": n, "load_id": run, "merchant_identifier": "shop", "requested_sku": "x", "fetched_at": START, "http_status": 200,
             "body": json.dumps({"products": [{"sku": sku}]})} for n, (run, sku) in enumerate(skus)]
    spark.createDataFrame(rows, LOOKUP_SCHEMA).write.parquet(f"{path}/rating_lookups.parquet")
    for name, values in (("bronze_reviews", [{"url": u, "_row_id": f"r{u}", "_load_id": "0"} for u in stored]),
                         ("bronze_review_lines", [{"_row_id": f"l{u}", "_parent_id": f"r{u}", "_list_idx": 0} for u in stored]),
                         ("bronze_product_ratings", [{"sku": "s1", "_row_id": "c1", "_load_id": "0"}])):
        spark.createDataFrame(values, STORED_SCHEMAS[name]).write.parquet(f"{path}/{name}.parquet")
    return str(path)


LOADS = [("1", "merge", 0, True), ("2", "append", 0, True), ("3", "append", 0, False), ("4", "merge", 0, True), ("5", "merge", 1, True),
         ("6", "upsert", 0, True), ("7", "merge", 0, True), ("8", "replace", 0, True), ("9", "merge", 0, True), ("10", "merge", 1, True)]
PAGES = [("1", 1, body("a", "b")), ("1", 2, None), ("1", 2, body("c")), ("2", 1, body("a", "b")), ("3", 1, body("a", "b")),
         ("4", 1, body("d")), ("4", 2, None), ("5", 1, body("e")), ("6", 1, body("e")), ("7", 1, body("a")), ("8", 1, body("f", "f")), ("9", 1, body("g"))]
SKUS = [("1", "s1"), ("1", "s2"), ("2", "s2"), ("2", "s2"), ("3", "s3"), ("4", "s4"), ("9", "s9")]
OUTCOMES = [("1", "loaded", 4, 4, 2), ("2", "loaded", 6, 4, 4), ("3", "loaded", 8, 4, 4), ("4", "failed", 8, 4, 4), ("5", "failed", 8, 4, 4),
            ("6", "failed", 8, 4, 4), ("7", "loaded", 6, 4, 4), ("8", "loaded", 2, 1, 0), ("9", "loaded", 3, 2, 1), ("10", "failed", 3, 2, 1)]


def test_each_load_finds_what_the_last_one_left(spark, tmp_path):
    data = folder(spark, tmp_path, LOADS, PAGES, SKUS)
    assert [tuple(r) for r in jobs.scheduled_loads(spark, data).collect()] == OUTCOMES


def test_a_new_session_goes_on_from_the_store(spark, tmp_path):
    root = new_run_dir(spark, "lasting")
    for first, last in ((0, 3), (3, 7), (7, 10)):  # each time the folder holds the runs so far
        (tmp_path / str(last)).mkdir()
        ids = {i for i, *_ in LOADS[:last]}
        data = folder(spark, tmp_path / str(last), LOADS[:last], [p for p in PAGES if p[0] in ids], SKUS)
        store, outcomes = apply_scheduled_loads(spark, Tables(spark, data), root)
        assert [tuple(r) for r in outcomes.collect()] == OUTCOMES[:last]
    version = store.seq
    store, outcomes = apply_scheduled_loads(spark, Tables(spark, data), root)
    assert store.seq == version and outcomes.count() == len(OUTCOMES)
    assert sorted(r["url"] for r in store.read("bronze_reviews").collect()) == ["f", "f", "g"]
    parents = {r["_row_id"] for r in store.read("bronze_reviews").collect()}
    assert {r["_parent_id"] for r in store.read("bronze_review_lines").collect()} == parents


def test_a_commit_on_an_old_state_is_refused(spark):
    root = new_run_dir(spark, "store-test")
    TableStore(spark, root).commit({"t": spark.range(1)})
    ours, theirs = TableStore(spark, root), TableStore(spark, root)
    assert ours.seq == theirs.seq == 1
    theirs.commit({"t": spark.range(2)})
    with pytest.raises(StoreMoved):
        ours.commit({"t": spark.range(3)})
    assert TableStore(spark, root).read("t").count() == 2


def test_a_replace_run_without_a_good_page_empties_the_table(spark, tmp_path):
    data = folder(spark, tmp_path, [("1", "replace", 0, False), ("2", "merge", 0, False)], [("1", 1, None), ("2", 1, body("n"))])
    assert [r["url"] for r in replay_incoming_loads(spark, Tables(spark, data)).collect()] == ["n"]


def test_missing_pages_are_asked_for_until_no_answer_shows_another(spark, tmp_path):
    runs = [("1", "merge", 0, False), ("2", "merge", 1, False), ("3", "merge", 0, False)]
    pages = [("1", 1, body("a", "b", pages=3)), ("1", 2, None), ("1", 3, "{"), ("3", 1, body("z", pages=1))]
    data = folder(spark, tmp_path, runs, pages)
    feed = {("1", 2): body("b", "c", "c", pages=4), ("1", 3): None, ("1", 4): body("d", None, pages=5), ("1", 5): body(),
            ("2", 1): body("old", "e", pages=2), ("2", 2): "[]", ("3", 1): body("never asked")}
    asked = []

    def ask(missing):
        keys = [(r["load_id"], r["page"]) for r in missing.collect()]
        asked.extend(keys)
        rows = [(*k, 200 if feed[k] else 503, feed[k]) for k in keys if k != ("1", 3)]  # one page has no answer at all
        return spark.createDataFrame(rows, "load_id string, page long, http_status int, body string")

    root = new_run_dir(spark, "refetch-test")
    store, report = refetch_missing_pages(spark, Tables(spark, data), ask, root)
    assert sorted(tuple(r) for r in report.collect()) == [
        ("1", 2, "filled", 3, 1), ("1", 3, "still_missing", 0, 0), ("1", 4, "filled", 2, 1), ("1", 5, "filled", 0, 0),
        ("2", 1, "filled", 2, 1), ("2", 2, "still_missing", 0, 0)]
    assert len(asked) == len(set(asked)) == 6
    assert sorted(r["url"] for r in store.read("bronze_reviews").collect()) == ["a", "b", "c", "d", "e", "old"]
    assert store.read("refetched_pages").count() == 6
    again, report = refetch_missing_pages(spark, Tables(spark, data), ask, root)
    assert len(asked) == 6 and again.seq == store.seq and report.count() == 6


def test_the_greatest_answer_id_counts(spark, tmp_path):
    data = folder(spark, tmp_path, [("1", "merge", 1, False)], [("0", 1, body("x"))])
    rows = [(1, "1", "shop", 1, 200, body("n")), (3, "1", "shop", 1, 503, None), (2, "1", "shop", 1, 200, body("n"))]
    spark.createDataFrame(rows, "answer_id long, load_id string, merchant_identifier string, page long, http_status int, body string").write.parquet(f"{data}/feed_answers.parquet")
    assert [tuple(r) for r in jobs.refetch_missing_pages(spark, data).collect()] == [("1", 1, "still_missing", 0, 0)]


def test_ratings_still_missing_are_asked_for_again_next_time(spark, tmp_path):
    data = folder(spark, tmp_path, [("1", "merge", 0, True)], [("1", 1, body("x"))], [("1", "landed")])
    lines = [{"_row_id": str(i), "_parent_id": "r", "product__sku": sku} for i, sku in enumerate(["s1", "landed", "new", "down", "child", "unknown", "", None])]
    tables, root, asked = Tables(spark, data), new_run_dir(spark, "ratings-test"), []
    tables.bronze_review_lines = spark.createDataFrame(lines, STORED_SCHEMAS["bronze_review_lines"])
    service = {"new": (200, ["new"]), "down": (500, []), "child": (200, ["parent", None])}

    def ask(skus):
        keys = sorted(r["sku"] for r in skus.collect())
        asked.append(keys)
        rows = [{"lookup_id": n, "load_id": "again", "requested_sku": k, "fetched_at": START, "http_status": service[k][0],
                 "body": json.dumps({"products": [{"sku": s, "rating": 4} for s in service[k][1]]})} for n, k in enumerate(keys) if k in service]
        return spark.createDataFrame(rows, LOOKUP_SCHEMA)

    store, report = refetch_pending_ratings(spark, tables, ask, root)
    assert {tuple(r) for r in report.collect()} == {("new", "found", 1, False), ("down", "http_error", 0, True), ("child", "found", 2, True), ("unknown", "no_answer", 0, True)}
    assert {r["sku"] for r in store.read("bronze_product_ratings").collect()} == {"s1", "new", "parent"}
    service["down"] = (200, ["down"])
    store, report = refetch_pending_ratings(spark, tables, ask, root)
    assert asked == [["child", "down", "new", "unknown"], ["child", "down", "unknown"]]
    assert {r["sku"] for r in store.read("pending_skus").collect()} == {"child", "unknown"}


def test_full_baskets_are_split_without_losing_a_pair(spark):
    reviews = spark.createDataFrame([("u", "a"), ("u", "b"), (None, "c"), (None, "c"), ("v", "d")], "url string, _row_id string")
    held = [("a", f"s{i}") for i in range(12)] + [("b", "s1"), ("b", "t"), ("c", "s1"), ("c", "s2"), ("d", "s1"), ("d", ""), ("d", None), ("gone", "s9")]
    lines = spark.createDataFrame(held, "_parent_id string, product__sku string")
    whole, split = ({tuple(r) for r in reviewed_together(reviews, lines, n).collect()} for n in (1000, 2))
    assert whole == split and len(whole) == 13 * 12 // 2
    assert ("s1", "s2", 2, 3, 2, 2 * 3 / 6) in whole
