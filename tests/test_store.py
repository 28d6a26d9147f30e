"""The versioned table store: commits, recovery from the log, and staged writes."""

from __future__ import annotations

from reviewhouse.sinks.store import TableStore, new_run_dir, work_root


def test_commit_switches_tables_together_and_survives_a_new_store(spark):
    root = new_run_dir(spark, "store-test")
    store = TableStore(spark, root)
    assert store.seq == 0 and not store.has("a")
    store.commit({"a": spark.range(3), "b": spark.range(5)}, {"step": "one"})
    store.commit({"a": spark.range(7)}, {"step": "two"})
    again = TableStore(spark, root)
    assert again.seq == 2
    assert again.read("a").count() == 7 and again.read("b").count() == 5
    assert [m["step"] for m in again.metas()] == ["one", "two"]


def test_staged_versions_stay_invisible_until_committed(spark):
    root = new_run_dir(spark, "store-test")
    store = TableStore(spark, root)
    store.commit({"a": spark.range(2)})
    path = store.stage("a", spark.range(9))
    assert TableStore(spark, root).read("a").count() == 2
    store.commit_paths({"a": path}, {"step": "late"})
    assert TableStore(spark, root).read("a").count() == 9


def test_new_version_reads_the_old_one_safely(spark):
    root = new_run_dir(spark, "store-test")
    store = TableStore(spark, root)
    store.commit({"a": spark.range(4)})
    old_path = store.paths()["a"]
    doubled = store.read("a").unionByName(store.read("a"))
    store.commit({"a": doubled})
    assert store.read("a").count() == 8
    assert store.paths()["a"] != old_path and spark.read.parquet(old_path).count() == 4


def test_initial_paths_are_used_until_replaced(spark, tmp_path):
    first = str(tmp_path / "t.parquet")
    spark.range(6).write.parquet(first)
    store = TableStore(spark, new_run_dir(spark, "store-test"), {"t": first})
    assert store.read("t").count() == 6
    store.commit({"t": store.read("t").where("id < 2")})
    assert store.read("t").count() == 2
    assert spark.read.parquet(first).count() == 6


def test_work_root_comes_from_the_session(spark):
    assert work_root(spark) == (spark.conf.get("spark.checkpoint.dir") or "").rstrip("/")


def test_snapshots_keep_state_and_step_history(spark):
    root = new_run_dir(spark, "store-test")
    store = TableStore(spark, root)
    store.SNAPSHOT_EVERY = 4
    for i in range(1, 11):
        store.commit({"t": spark.range(i)}, {"batch_id": i})
    again = TableStore(spark, root)
    assert again.seq == 10
    assert again.read("t").count() == 10
    assert [m["batch_id"] for m in again.metas()] == list(range(1, 11))


def test_a_half_written_commit_is_skipped(spark, tmp_path):
    import os

    root = str(tmp_path / "store")
    store = TableStore(spark, root)
    store.commit({"t": spark.range(3)})
    os.makedirs(f"{root}/_log/commits/{2:012d}")  # a commit folder whose write never finished
    store.commit({"t": spark.range(5)}, {"step": "after"})
    again = TableStore(spark, root)
    assert again.read("t").count() == 5 and again.seq == 3
