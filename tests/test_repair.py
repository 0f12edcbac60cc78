"""Feed files that are delivered again, against a plain-Python replay."""

import datetime
from collections import Counter
from decimal import Decimal

from pyspark.sql import functions as F

from marquee.jobs import feed
from marquee.sources.catalog import Warehouse
from marquee.sources.fact_store import RatingFactStore
from tests import brute_force as brute
from tests.compare import data_dir, spark_rows

EPOCH = datetime.datetime(1970, 1, 1)


def at(seconds):
    return None if seconds is None else EPOCH + datetime.timedelta(seconds=seconds)


def bulk(spark, source):
    rows = spark.read.parquet(f"{source}/product_ratings.parquet").select("user_id", "item", "rating", "event_timestamp").collect()
    return {(r.user_id, r.item, None if r.rating is None else Decimal(str(r.rating)).quantize(Decimal("0.0001")), at(r.event_timestamp)) for r in rows}


def batch(lines):
    parsed = filter(None, map(brute.parse_feed_line, lines))
    return {(user, item, rating, at(seconds)) for user, item, rating, seconds in parsed}


def refreshed(fact, batches):
    """The fact after each batch in turn has replaced the rows of its keys."""
    for new in batches:
        keys = {(u, i, t) for u, i, _, t in new}
        fact = {r for r in fact if (r[0], r[1], r[3]) not in keys} | new
    return Counter(fact)


def repaired(fact, deliveries):
    """``deliveries`` holds ``(file_name, arrived_at, line)``; only the latest delivery of a file counts, at the place of its first."""
    first, last = {}, {}
    for name, arrived, _ in deliveries:
        first[name], last[name] = min(arrived, first.get(name, arrived)), max(arrived, last.get(name, arrived))
    return refreshed(fact, [batch(line for n, arrived, line in deliveries if n == name and arrived == last[name])
                            for name in sorted(first, key=lambda n: (first[n], n))])


def test_repaired_files_take_back_their_old_lines(spark, tmp_path):
    source = data_dir("sf0.001")
    delivered = spark.read.parquet(f"{source}/feed_deliveries.parquet")
    rows = [tuple(r) for r in delivered.select("file_name", "arrived_at", "line").collect()]
    fact = bulk(spark, source)
    spark.read.parquet(f"{source}/product_ratings.parquet").write.parquet(f"{tmp_path}/product_ratings.parquet")
    arrivals = sorted({r[1] for r in rows})
    # What had arrived by some time, then everything, then everything again.
    for until in (arrivals[6], arrivals[-1], arrivals[-1]):
        delivered.where(F.col("arrived_at") <= until).write.mode("overwrite").parquet(f"{tmp_path}/feed_deliveries.parquet")
        got = feed.repair_rating_feed(spark, str(tmp_path))
        assert Counter(spark_rows(got)) == repaired(fact, [r for r in rows if r[1] <= until])
    assert spark.table("core_dwh.fact_rating").count() == got.count()
    rejects = Warehouse.of_source(spark, str(tmp_path)).table("raw_data", "feed_delivery_rejects")
    assert rejects.columns == delivered.columns and rejects.count() > 0


def test_a_feed_without_its_older_files_repairs_a_newer_one(spark, tmp_path, monkeypatch):
    # Made-up ratings of one product; June's file comes twice, the second time without its wrong line.
    written, write = [], RatingFactStore._write
    monkeypatch.setattr(RatingFactStore, "_write", lambda self, rows: written.append({r[0] for r in rows.select("event_month").distinct().collect()}) or write(self, rows))

    def deliver(**files):
        lines = [(name, datetime.date(2014, int(name[1:]), 1), line) for name, held in files.items() for line in held]
        rows = [(i, *line) for i, line in enumerate(lines)]
        spark.createDataFrame(rows, "line_id long, file_name string, partition_date date, line string").write.mode("overwrite").parquet(f"{tmp_path}/rating_feed_lines.parquet")
        return sorted((r["user_id"], int(r["rating"])) for r in feed.rerun_after_stop(spark, str(tmp_path)).collect())

    may, april = 1400000000, 1397000000
    spark.read.parquet(f"{data_dir('odd')}/product_ratings.parquet").limit(0).write.parquet(f"{tmp_path}/product_ratings.parquet")
    assert deliver(m05=[f"A,B1,2,{may}", f"C,B1,4,{april}"]) == [("A", 2), ("C", 4)]
    assert deliver(m06=[f"A,B1,5,{may}", f"D,B1,1,{may}"]) == [("A", 5), ("C", 4), ("D", 1)]
    del written[:]
    assert deliver(m06=[f"D,B1,1,{may}"]) == [("A", 2), ("C", 4), ("D", 1)]
    assert written == [{"2014.5"}]
    # New files that touch the same months rewrite them once, not once for each file.
    del written[:]
    assert deliver(m07=[f"A,B1,3,{may}"], m08=[f"A,B1,4,{may}"], m09=[f"D,B1,2,{may}"]) == [("A", 4), ("C", 4), ("D", 2)]
    assert written == [{"2014.5"}]


def test_feed_refresh_equals_a_plain_replay(spark):
    source = data_dir("odd")
    lines = spark.read.parquet(f"{source}/rating_feed_lines.parquet").orderBy("partition_date").collect()
    files = {}
    for r in lines:
        files.setdefault(r.partition_date, []).append(r.line)
    want = refreshed(bulk(spark, source), map(batch, files.values()))
    assert Counter(spark_rows(feed.incremental_rating_refresh(spark, source))) == want
    assert Counter(spark_rows(Warehouse.of_source(spark, source).table("core_dwh", "fact_rating"))) == want


def test_deliveries_that_wait_together_are_merged_once(spark, tmp_path, monkeypatch):
    # Made-up deliveries: three files rate the same product, and the first comes again with another rating.
    written, write = [], RatingFactStore._write
    monkeypatch.setattr(RatingFactStore, "_write", lambda self, rows: written.append(1) or write(self, rows))
    lines = [("a", 1, "A,B1,1,1400000000"), ("b", 2, "A,B1,2,1400000000"), ("c", 3, "C,B1,3,1400000000"), ("a", 4, "D,B1,5,1400000000")]
    rows = [(i, *line) for i, line in enumerate(lines)]
    spark.createDataFrame(rows, "line_id long, file_name string, arrived_at long, line string").write.parquet(f"{tmp_path}/feed_deliveries.parquet")
    spark.read.parquet(f"{data_dir('odd')}/product_ratings.parquet").limit(0).write.parquet(f"{tmp_path}/product_ratings.parquet")
    got = sorted((r.user_id, int(r.rating)) for r in feed.repair_rating_feed(spark, str(tmp_path)).collect())
    assert got == [("A", 2), ("C", 3), ("D", 5)] and len(written) == 1
