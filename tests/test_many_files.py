"""Streams that start over many waiting files take them in a few steps."""

import datetime
import os
from collections import Counter

import pytest
from pyspark.sql import functions as F

from marquee.jobs import streams
from marquee.sources import products
from marquee.sources.catalog import Warehouse
from marquee.sources.fact_store import RatingFactStore
from marquee.sources.tables import read_source
from marquee.streaming import feed_stream
from tests.compare import spark_rows

MAY = 1400000000


@pytest.fixture(scope="module")
def many(tmp_path_factory, spark):
    """Twelve files of a feed: in each, the same rater corrects one made-up low rating and another rater adds one."""
    source = str(tmp_path_factory.mktemp("many"))
    for day in range(12):
        lines = [f"A,B1,{1 + day / 10},{MAY}", f"C{day},B1,2,{MAY + day}"]
        rows = [(day * 2 + i, f"f{day:02}", datetime.date(2014, 6, 1 + day), line) for i, line in enumerate(lines)]
        spark.createDataFrame(rows, "line_id long, file_name string, partition_date date, line string").coalesce(1).write.mode("append").parquet(f"{source}/rating_feed_lines.parquet")
    record = [(1, "{'asin': 'B1', 'title': 'One'}", datetime.date(2014, 6, 1))]
    spark.createDataFrame(record, "line_id long, json_text string, created_at date").write.parquet(f"{source}/product_records.parquet")
    return source


def steps(folder):
    return sum(name.startswith("batch=") for name in os.listdir(folder))


def state(spark, source, job, table):
    return streams._home(spark, source, job, table).root.removeprefix("file:") + "/stream"


def test_fact_stream(spark, many):
    got = {(user, float(rating)) for user, _, rating, _ in spark_rows(streams.stream_rating_feed_to_fact(spark, many))}
    assert got == {("A", 2.1), *((f"C{day}", 2.0) for day in range(12))}
    assert 1 < steps(f"{state(spark, many, 'fact', 'rating_feed_lines')}/feed_rejects") <= 4


def test_burst_stream(spark, many):
    (burst,) = streams.stream_low_rating_bursts(spark, many).collect()
    assert (burst.item, burst.low_ratings, burst.raters) == ("B1", 12, 12)
    assert 1 < steps(f"{state(spark, many, 'bursts', 'rating_feed_lines')}/low_rating_bursts") <= 4


def test_monthly_stream(spark, many):
    (month,) = streams.stream_monthly_item_rating(spark, many).collect()
    assert (month.year_month, month.rating_count, float(month.rating_sum)) == ("2014.5", 13, 26.1)
    assert 1 < steps(f"{state(spark, many, 'monthly', 'rating_feed_lines')}/feed_rejects") <= 4


def test_marts_stream(spark, many):
    assert Counter(spark_rows(streams.stream_top_bottom_five(spark, many))) == Counter([("Top 1", "One", "2014.5"), ("Bottom 1", "One", "2014.5")])
    assert 1 < steps(f"{state(spark, many, 'marts', 'rating_feed_lines')}/feed_rejects") <= 4


def test_product_stream(spark, tmp_path):
    for line in range(12):
        row = [(line, f"{{'asin': 'B{line}'}}" if line % 3 else "cut short {", datetime.date(2014, 6, 1))]
        spark.createDataFrame(row, "line_id long, json_text string, created_at date").coalesce(1).write.mode("append").parquet(f"{tmp_path}/product_records.parquet")
    got = {r.line_id: r.accepted for r in streams.stream_product_records(spark, str(tmp_path)).collect()}
    assert got == {line: line % 3 > 0 for line in range(12)}
    assert 1 < steps(f"{state(spark, str(tmp_path), 'products', 'product_records')}/raw_data/landing_status") <= 4


@pytest.fixture
def counted(spark):
    """Wraps a parser of lines so that it counts every line it parses, however often."""
    seen = spark.sparkContext.accumulator(0)

    def wrap(parser, column):
        def note(text):
            seen.add(1)
            return text

        return lambda lines: parser(lines.withColumn(column, F.udf(note, "string").asNondeterministic()(column)))

    return seen, wrap


def test_burst_step_parses_lines_once(spark, many, tmp_path, counted, monkeypatch):
    seen, wrap = counted
    monkeypatch.setattr(feed_stream, "parse_feed_lines", wrap(feed_stream.parse_feed_lines, "line"))
    feed_stream.report_bursts(spark, feed_stream.FeedStreamTables(str(tmp_path)), read_source(spark, many, "rating_feed_lines"), 0)
    assert seen.value == 24


def test_monthly_step_parses_lines_once(spark, many, tmp_path, counted, monkeypatch):
    seen, wrap = counted
    monkeypatch.setattr(feed_stream, "parse_feed_lines", wrap(feed_stream.parse_feed_lines, "line"))
    feed_stream.process_feed_batch(spark, feed_stream.FeedStreamTables(str(tmp_path)), read_source(spark, many, "rating_feed_lines"), 0, None)
    assert seen.value == 24


def test_steps_rewrite_stored_months_only_when_many_wait(spark, many, tmp_path, monkeypatch):
    rewritten, write = [], RatingFactStore._write
    monkeypatch.setattr(RatingFactStore, "_write", lambda self, rows: rewritten.append(1) or write(self, rows))
    monkeypatch.setattr(feed_stream, "MOST_WAITING", 2, raising=False)
    tables, lines = feed_stream.FeedStreamTables(str(tmp_path)), read_source(spark, many, "rating_feed_lines")
    for step in range(3):
        feed_stream.process_feed_batch(spark, tables, lines.where(F.col("file_name") == f"f{step:02}"), step, None)
        (month,) = feed_stream.streamed_monthly(spark, tables).collect()
        assert (month.rating_count, float(month.rating_sum)) == (step + 2, pytest.approx(1 + step / 10 + 2 * (step + 1)))
    assert len(rewritten) == 1


def test_marts_stream_parses_product_lines_once(spark, many, tmp_path, counted, monkeypatch):
    seen, wrap = counted
    monkeypatch.setattr(products, "parse_product_lines", wrap(products.parse_product_lines, "json_text"))
    feed_stream.run_feed_stream(spark, many, Warehouse(spark, str(tmp_path)))
    assert seen.value == 1
