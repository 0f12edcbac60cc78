"""Faults stay where they are: foreign tables, odd times, broken suites, and landed tables of many files."""

import datetime
import uuid

import pytest
from pyspark.sql import functions as F

from marquee.functions.time import epoch_to_timestamp_ntz
from marquee.quality.suites import Suite, evaluate_suites, unexpected_values
from marquee.sources.catalog import Warehouse
from marquee.sources.ratings import load_rating_feed, rating_feed_rejects
from marquee.streaming.feed_stream import file_stream


def test_foreign_table_is_left_alone(spark, tmp_path):
    name = f"kept_{uuid.uuid4().hex[:8]}"
    spark.sql("CREATE DATABASE IF NOT EXISTS core_dwh")
    spark.range(5).write.saveAsTable(f"core_dwh.{name}", path=str(tmp_path / "foreign"))
    wh = Warehouse(spark, str(tmp_path / "wh"))
    with pytest.raises(RuntimeError, match="left as it is"):
        wh.write(spark.range(1), "core_dwh", name)
    assert spark.table(f"core_dwh.{name}").count() == 5
    own = f"own_{uuid.uuid4().hex[:8]}"
    wh.write(spark.range(1), "core_dwh", own)
    wh.write(spark.range(2), "core_dwh", own)
    assert spark.table(f"core_dwh.{own}").count() == 2


def test_times_keep_fractions_and_stay_in_range(spark):
    rows = spark.createDataFrame([("1380585600.75",), ("-1.5",), ("1380585600000000",), (None,)], "t string")
    got = [r[0] for r in rows.select(epoch_to_timestamp_ntz(F.col("t").cast("decimal(18,1)"))).collect()]
    assert got[0] == datetime.datetime(2013, 10, 1, 0, 0, 0, 800000)
    assert got[1:] == [datetime.datetime(1969, 12, 31, 23, 59, 58, 500000), None, None]


def test_feed_line_with_an_impossible_time_is_quarantined(spark):
    lines = [(1, "f", datetime.date(2014, 6, 1), "A1,B1,5,1380585600"), (2, "f", datetime.date(2014, 6, 1), "A1,B1,5,1380585600000000")]
    feed = spark.createDataFrame(lines, "line_id long, file_name string, partition_date date, line string")
    assert [r["line_id"] for r in load_rating_feed(feed).collect()] == [1]
    assert [r["line_id"] for r in rating_feed_rejects(feed).collect()] == [2]


def test_a_broken_suite_fails_alone(spark):
    rows = spark.createDataFrame([(1, "x"), (2, None)], "a int, b string")
    checks = [("expect_column_values_to_not_be_null", '{"column": "b"}')]
    suites = [Suite("good", "raw", "t", checks), Suite("bad filter", "raw", "t", checks, custom_filter="no_such > 1"),
              Suite("bad query", "raw", "t", checks, custom_query="SELEC 1"), Suite("bad data", "raw", "t", checks, custom_filter="cast(b as int) = 1"),
              Suite("no table", "raw", "missing", checks)]

    def lookup(layer, table):
        return rows if table == "t" else spark.table("no_such_layer.missing")

    got = {r["suite_name"]: r for r in evaluate_suites(spark, suites, lookup).collect()}
    assert len(got) == 5 and not got["good"]["raised_exception"] and got["good"]["unexpected_count"] == 1
    assert all(r["raised_exception"] and r["status"] == "Failed" and r["exception_message"] for n, r in got.items() if n != "good")
    assert {r["suite_name"] for r in unexpected_values(spark, suites, lookup).collect()} == {"good"}


@pytest.mark.parametrize("files", [1, 3])
def test_stream_reads_a_folder_of_part_files(spark, tmp_path, files):
    landed, out = tmp_path / "lines.parquet", str(tmp_path / "out")
    spark.range(30).repartition(files).write.parquet(str(landed))

    def run():
        query = (file_stream(spark, str(tmp_path), "lines.parquet").writeStream.format("parquet").option("path", out)
                 .option("checkpointLocation", str(tmp_path / "checkpoint")).trigger(availableNow=True).start())
        query.awaitTermination()
        return spark.read.parquet(out).count()

    assert run() == 30
    spark.range(30, 35).write.mode("append").parquet(str(landed))
    assert run() == 35
