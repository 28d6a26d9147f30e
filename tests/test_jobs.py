"""Whole jobs over a data folder: equivalences, brute-force statements and bounds."""

from __future__ import annotations

import json
from collections import Counter

import pytest
from pyspark.sql import functions as F

from reviewhouse import jobs
from reviewhouse.operators.lineage import landed_batch
from reviewhouse.operators.loads import apply_mode, review_table
from reviewhouse.plans.ingest import ingest_bronze, IngestStopped
from reviewhouse.sinks.store import new_run_dir
from reviewhouse.sources.tables import Tables
from tests.conftest import normalized, sf_dir

FOLDER = "sf0.01"


def rows(df):
    return normalized(df.collect())


@pytest.fixture(scope="module")
def path():
    return sf_dir(FOLDER)


@pytest.fixture(scope="module")
def merged(spark, path):
    return rows(jobs.ingest_bronze(spark, path))


def test_ingest_merge_matches_statement(spark, path, merged):
    """Stored rows of urls not in the batch, plus the newest batch copy of each batch url."""
    t = Tables(spark, path)
    flat = jobs.flatten_reviews(spark, path).where("url IS NOT NULL")
    newest = flat.groupBy("url").agg(F.max("last_updated_date").alias("d"))
    kept = t.bronze_reviews.join(newest.select("url"), "url", "left_anti").select("url", "last_updated_date")
    expected = Counter(tuple(r) for r in kept.unionByName(
        newest.select("url", F.col("d").alias("last_updated_date"))).collect())
    assert Counter((r[0], r[1]) for r in merged) == expected


def test_restart_equals_one_run(spark, path, merged):
    assert rows(jobs.restart_after_stop(spark, path)) == merged


def test_finished_run_started_again_changes_nothing(spark, path):
    tables = Tables(spark, path)
    run_dir = new_run_dir(spark, "ingest")
    first = rows(ingest_bronze(spark, tables, run_dir=run_dir).review_table())
    with pytest.raises(IngestStopped):
        ingest_bronze(spark, tables, run_dir=run_dir, stop_after="loaded")
    assert rows(ingest_bronze(spark, tables, run_dir=run_dir).review_table()) == first


def test_replay_equals_sequential_application(spark, path):
    """The one-pass replay against applying each landed run in order with its own mode."""
    t = Tables(spark, path)
    runs = t.load_runs.join(t.review_pages.select("load_id").distinct(), "load_id", "left_semi")
    order = runs.orderBy("started_at", "load_id").select("load_id", "mode").collect()
    batch_reviews, batch_lines = landed_batch(t.review_pages)
    batch_reviews = batch_reviews.cache()
    batch_lines = batch_lines.cache()
    reviews, lines = t.bronze_reviews, t.bronze_review_lines
    for run in order:
        br = batch_reviews.where(F.col("load_id") == run["load_id"])
        run_ids = br.select(F.col("_row_id").alias("_parent_id"))
        bl = batch_lines.join(run_ids, "_parent_id", "left_semi")
        reviews, lines = apply_mode(run["mode"], reviews, lines, br, bl)
        reviews, lines = reviews.cache(), lines.cache()
    expected = rows(review_table(reviews, lines))
    assert rows(jobs.replay_incoming_loads(spark, path)) == expected


def test_load_replace_and_append(spark, path):
    flat = jobs.flatten_reviews(spark, path)
    stored = Tables(spark, path).bronze_reviews.count()
    assert jobs.load_replace(spark, path).count() == flat.where("url IS NOT NULL").count()
    assert jobs.load_append(spark, path).count() == stored + flat.count()


def test_compact_reviews(spark, path):
    report = jobs.compact_reviews(spark, path)
    t = Tables(spark, path)
    urls = t.bronze_reviews.where("url IS NOT NULL").select("url").distinct().count()
    assert report.count() == urls == report.select("url").distinct().count()
    versions = report.agg(F.sum("versions")).first()[0]
    assert versions == t.bronze_reviews.where("url IS NOT NULL").count()


def test_lineage_ids_are_distinct_and_stable(spark, path):
    a = jobs.lineage_ids(spark, path)
    assert a.where("_row_id IS NULL").count() == 0
    assert a.select("_row_id").distinct().count() == a.count()
    assert rows(a) == rows(jobs.lineage_ids(spark, path))
    lines = a.where("_list_idx IS NOT NULL").alias("l")
    parents = a.where("_list_idx IS NULL").alias("p")
    joined = lines.join(parents, F.col("l._parent_id") == F.col("p._row_id"))
    assert joined.where("l.fetch_id <> p.fetch_id OR l.position <> p.position").count() == 0
    assert joined.count() == lines.count()


def test_approx_counts_within_bounds(spark, path):
    for r in jobs.approx_review_counts(spark, path).collect():
        exact, approx = r["review_count"], r["approx_review_count"]
        assert abs(approx - exact) <= max(2, 0.1 * exact)
        assert (approx == 0) == (exact == 0)
    for r in jobs.approx_distinct_skus(spark, path).collect():
        assert abs(r["approx_skus"] - r["skus"]) <= max(2, 0.1 * r["skus"])


def test_top_products_respect_ties(spark, path):
    summary = jobs.product_summary(spark, path)
    top = jobs.top_products(spark, path).collect()
    assert len(top) == min(5, summary.count())
    cut = min(r["review_count"] for r in top)
    kept = {r["product_sku"] for r in top}
    assert summary.where(F.col("review_count") > cut).where(~F.col("product_sku").isin(list(kept))).count() == 0
    per_shop = jobs.top_products_per_merchant(spark, path)
    assert per_shop.groupBy("merchant_id").count().where("count > 5").count() == 0


def walk(value, path=""):
    """Brute-force leaf paths and kinds of one JSON value."""
    if isinstance(value, dict):
        for k, v in value.items():
            yield from walk(v, f"{path}__{k}" if path else k)
    elif isinstance(value, list):
        for v in value:
            yield from walk(v, f"{path}[]")
    elif isinstance(value, bool):
        yield path, "boolean"
    elif isinstance(value, int):
        yield path, "integer"
    elif isinstance(value, float):
        yield path, "number"
    elif isinstance(value, str):
        yield path, "string"


def test_schema_drift_matches_python_walk(spark, path):
    ok = jobs.validate_pages(spark, path).where("verdict = 'ok'").select("fetch_id")
    bodies = Tables(spark, path).review_pages.join(ok, "fetch_id", "left_semi").select("body").collect()
    counts = Counter()
    for b in bodies:
        for review in json.loads(b["body"])["reviews"]:
            counts.update(set(walk(review)))
    got = {(r["path"], r["kind"]): r["reviews"] for r in jobs.schema_drift(spark, path).collect()}
    assert got == dict(counts)


def _held_out(spark, data):
    from reviewhouse.operators.learned import sentiment_pipeline

    train, test = data.randomSplit([0.8, 0.2], seed=11)
    scored = sentiment_pipeline().fit(train).transform(test)
    accuracy = scored.where(F.col("prediction") == F.col("label")).count() / scored.count()
    majority = test.groupBy("label").count().agg(F.max("count")).first()[0] / test.count()
    return accuracy, majority


def test_learned_sentiment_learns_text_signal(spark):
    """Lines whose words carry their rating: the model must recover it on held-out lines."""
    import random

    from reviewhouse.operators.learned import learned_line_sentiment, training_rows

    rng = random.Random(5)
    good, bad, meh, noise = ["lovely", "superb", "gift"], ["flimsy", "refund", "late"], ["okay", "fine"], \
        ["the", "mug", "box", "and", "\u00e9t\u00e9", "\U0001f381"]
    rows = []
    for i in range(3000):
        rating = rng.choice([1, 2, 3, 4, 5])
        pool = good if rating >= 4 else bad if rating <= 2 else meh
        words = [rng.choice(pool) for _ in range(2)] + [rng.choice(noise) for _ in range(3)]
        rng.shuffle(words)
        rows.append((f"l{i}", f"p{i}", 0, "SKU", None, rating, "\u00a0".join(words), None))
    rows += [("odd1", "p", 0, None, None, None, None, None), ("odd2", "p", 0, None, None, None, "", None),
             ("odd3", "p", 0, None, None, None, "superb lovely", None), ("l0", "p0", 0, "SKU", None, 5, "x", None)]
    from reviewhouse.schemas import BRONZE_REVIEW_LINES

    lines = spark.createDataFrame(rows, BRONZE_REVIEW_LINES)
    accuracy, majority = _held_out(spark, training_rows(lines.where("_row_id <> 'l0'")))
    assert accuracy > 0.9 > majority
    predicted = {r["_row_id"]: r["label"] for r in learned_line_sentiment(lines).collect()}
    assert predicted.get("odd3") == "positive" and "odd1" not in predicted


def test_learned_sentiment_on_stored_lines_is_no_worse_than_majority(spark, path):
    from reviewhouse.operators.learned import distinct_lines, training_rows

    data = training_rows(distinct_lines(Tables(spark, path).bronze_review_lines))
    accuracy, majority = _held_out(spark, data)
    assert accuracy >= majority - 0.02


def _split_copy(spark, path, name, parts, key):
    import tempfile

    folder = tempfile.mkdtemp(prefix="stream-", dir="/tmp")
    t = Tables(spark, path)
    for other in ("bronze_reviews", "bronze_review_lines", "bronze_product_ratings", "rating_lookups",
                  "review_pages", "load_runs"):
        df = getattr(t, other)
        (df.repartition(parts, key) if other == name else df).write.parquet(f"{folder}/{other}.parquet")
    return folder


def test_top_report_and_per_shop_keep_the_highest(spark, path):
    summary = jobs.product_summary(spark, path).collect()

    def key(r):
        return (r["review_count"], -1e9 if r["avg_product_review_rating"] is None else r["avg_product_review_rating"])

    report = jobs.top_products_report(spark, path).collect()
    assert len(report) == min(5, len(summary))
    kept = {r["product_sku"] for r in report}
    worst_kept = min(key(r) for r in report)
    assert all(key(r) <= worst_kept for r in summary if r["product_sku"] not in kept)
    assert [key(r) for r in report] == sorted((key(r) for r in report), reverse=True)

    everything = jobs.all_merchant_summary(spark, path).collect()
    per_shop = jobs.top_products_per_merchant(spark, path).collect()
    for shop in {r["merchant_id"] for r in everything}:
        rows_of = [r for r in everything if r["merchant_id"] == shop]
        chosen = [r for r in per_shop if r["merchant_id"] == shop]
        assert len(chosen) == min(5, len(rows_of))
        cut = min(r["review_count"] for r in chosen)
        chosen_skus = {r["product_sku"] for r in chosen}
        assert all(r["review_count"] <= cut for r in rows_of if r["product_sku"] not in chosen_skus)
