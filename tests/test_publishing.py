"""Publishing leaves tables of other origin alone and keeps shops apart."""

from __future__ import annotations

import pytest

from reviewhouse import jobs
from tests.conftest import sf_dir


def test_tables_of_other_origin_survive(spark):
    data = sf_dir("sf0.001")
    spark.sql("CREATE DATABASE IF NOT EXISTS theirs_bronze")
    spark.range(3).write.mode("overwrite").saveAsTable("theirs_bronze.reviews")
    with pytest.raises(ValueError, match="theirs_bronze.reviews"):
        jobs.publish_layers(spark, data, prefix="theirs_")
    assert not spark.catalog.databaseExists("theirs_gold")
    assert spark.table("theirs_bronze.reviews").count() == 3


def test_checks_publish_nothing(spark):
    before = {d.name for d in spark.catalog.listDatabases()}
    assert jobs.run_checks(spark, sf_dir("sf0.001")).count() == 32
    assert {d.name for d in spark.catalog.listDatabases()} == before


def test_shops_lie_side_by_side_and_can_be_published_again(spark):
    data = sf_dir("sf0.001")
    shops = [r["m"] for r in spark.read.parquet(f"{data}/bronze_reviews.parquet").selectExpr("merchant__identifier AS m")
             .where("m IS NOT NULL").groupBy("m").count().orderBy("count", "m", ascending=False).limit(2).collect()]
    for prefix, shop in (("one_", shops[0]), ("two_", shops[1]), ("one_", shops[0])):
        jobs.publish_layers(spark, data, shop, prefix)
    assert {r["merchant_id"] for r in spark.table("one_gold.product_summary").collect()} == {shops[0]}
    assert {r["merchant_id"] for r in spark.table("two_silver_reviews").collect()} == {shops[1]}
