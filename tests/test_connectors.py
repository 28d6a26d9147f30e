"""Feed and rating connectors driven by a transport that replays recorded answers."""

from __future__ import annotations

import json

import pytest
from pyspark.sql import functions as F

from reviewhouse.plans.fetch import fetch_and_ingest
from reviewhouse.sinks.store import new_run_dir
from reviewhouse.sources.feed import ReviewFeedReader, read_review_feed
from reviewhouse.sources.lookups import lookup_failures
from reviewhouse.sources.rating_service import fetch_ratings, rating_params
from reviewhouse.sources.tables import Tables
from tests.conftest import sf_dir

# Made up for the test: no such service exists and no request leaves the process.
BASE_URL = "https://reviews.example.test/api"


class ReplayTransport:
    """Answers GETs from recorded page and rating bodies; picklable, so it runs on executors."""

    def __init__(self, pages: dict[int, str], ratings: dict[str, str], failing: frozenset = frozenset()):
        self.pages = pages
        self.ratings = ratings
        self.failing = failing

    def get(self, url, params):
        if url.endswith("reviews/all"):
            body = self.pages.get(int(params["page"]))
            return (200, body, None) if body is not None else (404, None, "HTTP 404: no such page")
        sku = params["product_sku"]
        if sku in self.failing:
            return None, None, "TimeoutError: timed out"
        return 200, self.ratings.get(sku, json.dumps({"products": []})), None


@pytest.fixture(scope="module")
def recorded(spark):
    t = Tables(spark, sf_dir("sf0.01"))
    good = t.review_pages.where("http_status = 200 AND body LIKE '{\"reviews\"%'")
    run = good.groupBy("load_id", "merchant_identifier").count().orderBy(F.desc("count")).first()
    pages = {}
    for r in good.where(F.col("load_id") == run["load_id"]).orderBy("fetched_at").collect():
        try:
            json.loads(r["body"])
        except ValueError:
            continue
        pages[r["page"]] = r["body"]
    total = max(json.loads(b)["summary"]["meta"]["pages"] or 0 for b in pages.values())
    ratings = {r["requested_sku"]: r["body"] for r in
               t.rating_lookups.where("http_status = 200").select("requested_sku", "body").collect()}
    return run["merchant_identifier"], pages, total, ratings


def test_page_cap_limits_fetches(spark, recorded):
    merchant, pages, total, ratings = recorded
    transport = ReplayTransport(pages, ratings)
    for cap, expected in ((1, [1]), (2, [1, 2][: max(1, min(2, total))])):
        got = read_review_feed(spark, BASE_URL, merchant, cap, transport=transport).select("page").collect()
        assert sorted(r["page"] for r in got) == expected
    everything = read_review_feed(spark, BASE_URL, merchant, 100, transport=transport, pages_per_partition=2)
    assert everything.count() == min(100, total)
    assert everything.where("http_status = 200").count() == len([p for p in pages if p <= total])


def test_cap_below_one_is_rejected(spark, recorded):
    with pytest.raises(ValueError):
        read_review_feed(spark, BASE_URL, recorded[0], 0, transport=ReplayTransport({}, {}))


def test_one_lookup_per_distinct_sku_and_failures_are_kept(spark, recorded):
    merchant, pages, total, ratings = recorded
    skus = spark.createDataFrame([("A",), ("A",), ("B",), ("",), (None,), ("C",)], "sku string")
    transport = ReplayTransport(pages, {"A": ratings[next(iter(ratings))]}, failing=frozenset({"C"}))
    got = fetch_ratings(skus, BASE_URL, merchant, "load-1", 30, transport, partitions=3)
    rows = {r["requested_sku"]: r for r in got.collect()}
    assert sorted(rows) == ["A", "B", "C"]
    assert rows["C"]["http_status"] is None and rows["C"]["error"]
    assert rows["A"]["period_days"] == 30
    failures = {r["requested_sku"]: r["reason"] for r in lookup_failures(got).collect()}
    assert failures == {"B": "empty", "C": "timeout"}


def test_period_parameter_format():
    assert rating_params("m", "s", 7)["since_period"] == "7days"
    assert rating_params("m", "s", 365)["since_period"] == "365days"
    assert "since_period" not in rating_params("m", "s", None)
    assert "since_period" not in rating_params("m", "s", 0)


def test_fetch_and_ingest_end_to_end(spark, recorded):
    merchant, pages, total, ratings = recorded
    transport = ReplayTransport(pages, ratings)
    result = fetch_and_ingest(spark, BASE_URL, merchant, max_pages=2, transport=transport)
    reviews = result.reviews()
    assert reviews.count() == reviews.select("url").distinct().count() > 0
    landed_skus = result.lines().where("product__sku IS NOT NULL AND product__sku <> ''")
    assert result.catalog().count() > 0
    assert landed_skus.count() > 0
    without = fetch_and_ingest(spark, BASE_URL, merchant, max_pages=1, include_ratings=False, transport=transport)
    assert without.catalog().count() == 0


def test_bad_mode_fails_before_any_request(spark):
    class Refusing:
        def get(self, url, params):
            raise AssertionError("no request expected")

    run_dir = new_run_dir(spark, "fetch")
    with pytest.raises(ValueError):
        fetch_and_ingest(spark, BASE_URL, "m", mode="upsert", transport=Refusing(), run_dir=run_dir)


@pytest.mark.parametrize("total, cap, asked", [(None, 2, [1, 2]), (3, 9, [1, 2, 3]), (1, 5, [1]), (None, 1, [1])])
def test_no_page_is_asked_for_twice(total, cap, asked):
    calls = []

    class Counting:
        def get(self, url, params):
            calls.append(int(params["page"]))
            return 200, json.dumps({"reviews": [], "summary": {"meta": {"pages": total}}}), None

    reader = ReviewFeedReader({"base_url": BASE_URL, "merchant_id": "shop", "max_pages": str(cap), "pages_per_partition": "2"}, Counting())
    rows = [row for part in reader.partitions() for row in reader.read(part)]
    assert calls == asked and [r[3] for r in rows] == asked
