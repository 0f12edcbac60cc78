"""Keyed refresh, dense ids, ranges and the resumable fact store."""

import datetime
from collections import Counter

import pytest
from pyspark.sql import functions as F

from marquee.operators.ids import assign_new_ids, with_dense_index
from marquee.operators.ranges import number_ranges
from marquee.operators.refresh import latest_by_key, upsert_by_key
from marquee.sources.fact_store import RatingFactStore


def rows(df):
    return Counter(tuple(r) for r in df.collect())


def test_upsert_replaces_key_groups_and_is_idempotent(spark):
    target = spark.createDataFrame([("a", 1), ("a", 2), ("b", 1), (None, 1)], "k string, v int")
    batch = spark.createDataFrame([("a", 3), ("c", 1), ("c", 2), (None, 2)], "k string, v int")
    once = upsert_by_key(target, batch, ["k"])
    assert rows(once) == Counter([("a", 3), ("b", 1), ("c", 1), ("c", 2), (None, 2)])
    assert rows(upsert_by_key(once, batch, ["k"])) == rows(once)


def test_latest_by_key_equals_replaying_batches(spark):
    data = [("a", 1, 1), ("a", 2, 2), ("b", 1, 1), ("a", 3, 2), (None, 5, 1), (None, 6, 3), ("b", 7, 1)]
    df = spark.createDataFrame(data, "k string, v int, load int")
    replay = spark.createDataFrame([], "k string, v int")
    for load in (1, 2, 3):
        replay = upsert_by_key(replay, df.where(F.col("load") == load).select("k", "v"), ["k"])
    assert rows(latest_by_key(df, ["k"], "load").select("k", "v")) == rows(replay)


def test_dense_index_is_gap_free_in_order(spark):
    df = spark.range(0, 1000).select(((F.col("id") * 7919) % 1000).alias("x")).repartition(5)
    out = with_dense_index(df, [F.col("x")], start=10, num_partitions=4).collect()
    assert sorted((r["index"], r["x"]) for r in out) == [(10 + i, i) for i in range(1000)]


def test_new_ids_follow_existing_and_never_change(spark):
    existing = spark.createDataFrame([(1, "Drama")], "category_id int, category_name string")
    names = spark.createDataFrame([("Western",), ("Action",), ("Drama",)], "category_name string")
    once = assign_new_ids(existing, names, "category_id", "category_name")
    assert sorted(tuple(r) for r in once.collect()) == [(1, "Drama"), (2, "Action"), (3, "Western")]
    again = assign_new_ids(once, names, "category_id", "category_name")
    assert rows(again) == rows(once)


def test_number_ranges(spark):
    df = spark.createDataFrame([("x", 1), ("x", 2), ("x", 3), ("x", 5), ("x", 5), ("y", 4), ("x", None)],
                               "g string, v long")
    got = sorted(tuple(r) for r in number_ranges(df, "v", ["g"]).collect())
    assert got == [("x", 1, 3, "1-3"), ("x", 5, 5, "5"), ("y", 4, 4, "4")]


def stop(*_):
    raise InterruptedError


def test_store_resumes_after_a_stop_without_loss_or_doubling(spark, tmp_path, monkeypatch):
    ts = datetime.datetime(2014, 5, 1)
    fact = spark.createDataFrame([("u", "i", 1.0, ts), ("u", "j", 2.0, ts)],
                                 "user_id string, item string, rating double, event_timestamp timestamp_ntz")
    fact = fact.withColumn("rating", F.col("rating").cast("decimal(10,4)"))
    batch = spark.createDataFrame([("u", "i", 5.0, ts)], "user_id string, item string, rating double, event_timestamp timestamp_ntz")
    batch = batch.withColumn("rating", F.col("rating").cast("decimal(10,4)"))
    store = RatingFactStore(spark, str(tmp_path / "store"))
    store.apply("initial", fact)
    with monkeypatch.context() as stopped, pytest.raises(InterruptedError):
        stopped.setattr(store, "_commit", stop)
        store.apply("june", batch, version=datetime.date(2014, 6, 1))
    assert rows(store.current()) == rows(fact)
    store.apply("june", batch, version=datetime.date(2014, 6, 1))
    store.apply("june", batch, version=datetime.date(2014, 6, 1))
    got = {(r.item, float(r.rating)) for r in store.current().collect()}
    assert got == {("i", 5.0), ("j", 2.0)} and store.current().count() == 2
    assert store.applied() == ["initial", "june", "june"]
    before = rows(store.current())
    store.compact()
    assert rows(store.current()) == before


def test_batches_are_merged_together(spark, tmp_path, monkeypatch):
    written, write = [], RatingFactStore._write
    monkeypatch.setattr(RatingFactStore, "_write", lambda self, rows: written.append(1) or write(self, rows))
    store = RatingFactStore(spark, str(tmp_path / "store"))
    for version in (2, 3, 1):
        rated = spark.sql(f"SELECT 'u' AS user_id, 'i' AS item, CAST({version} AS decimal(10,4)) AS rating, TIMESTAMP_NTZ'2014-05-01' AS event_timestamp")
        store.apply(f"batch {version}", rated, version=version)
    assert [int(r.rating) for r in store.current().collect()] == [3] and not written
    store.merge()
    store.merge()
    assert [int(r.rating) for r in store.current().collect()] == [3] and len(written) == 1


def test_a_batch_is_stored_as_it_comes_and_merged_without_repeats(spark, tmp_path):
    store = RatingFactStore(spark, str(tmp_path / "store"))
    rows = spark.sql("SELECT 'a' AS user_id, 'x' AS item, CAST(1 AS decimal(10,4)) AS rating, TIMESTAMP_NTZ '2014-01-01 00:00:00' AS event_timestamp FROM range(3)")
    store.apply("first", rows)
    assert store.batch("first").count() == 3 and store.current().count() == 1
