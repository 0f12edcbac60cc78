"""Whole jobs on the test tables: feed refresh, streams, export and the end-to-end run."""

from collections import Counter

import pytest
from pyspark.sql import functions as F

from marquee.jobs import core, export, feed, marts, quality, streams
from marquee.operators.refresh import latest_by_key
from marquee.plans import marts as mart_plans
from marquee.sources.ratings import load_rating_feed
from tests.compare import data_dir, normalize, spark_rows


def bag(df, digits=9):
    return normalize(spark_rows(df), digits)


@pytest.fixture(scope="module")
def source():
    return data_dir("odd")


def feed_only_fact(spark, source):
    loaded = load_rating_feed(spark.read.parquet(f"{source}/rating_feed_lines.parquet"))
    batches = loaded.select("user_id", "item", "rating", "event_timestamp", "created_at").distinct()
    return latest_by_key(batches, ["item", "user_id", "event_timestamp"], "created_at").drop("created_at")


def test_feed_refresh_equals_replay(spark, source):
    expected = bag(core.incremental_rating_refresh(spark, source))
    assert bag(feed.incremental_rating_refresh(spark, source)) == expected
    assert bag(feed.rerun_after_stop(spark, source)) == expected


def test_replayed_bulk_loads_keep_latest_rating(spark, source):
    replay = core.replay_rating_batches(spark, source)
    keys = replay.groupBy("item", "user_id", "event_timestamp").agg(F.countDistinct("rating").alias("n"))
    assert replay.count() <= core.fact_rating(spark, source).count()
    assert keys.where("n > 1").count() <= core.fact_rating(spark, source).groupBy(
        "item", "user_id", "event_timestamp").agg(F.countDistinct("rating").alias("n")).where("n > 1").count()


def test_streams_end_in_the_batch_state(spark, source):
    fact = feed_only_fact(spark, source)
    assert bag(streams.stream_rating_feed_to_fact(spark, source)) == bag(fact)
    stats = mart_plans.monthly_item_stats(fact)
    assert bag(streams.stream_monthly_item_rating(spark, source)) == bag(mart_plans.monthly_item_rating(stats))
    dim = core.dim_product(spark, source)
    assert bag(streams.stream_top_bottom_five(spark, source)) == bag(mart_plans.top_bottom_five(stats, dim))


def test_product_stream_matches_batch_landing(spark, source):
    got = Counter(spark_rows(streams.stream_product_records(spark, source)))
    loaded = {(r.line_id, r.created_at, True) for r in core.load_product_records(spark, source).collect()}
    rejected = {(r.line_id, r.created_at, False) for r in core.product_record_rejects(spark, source).collect()}
    assert got == Counter(loaded | rejected)


def test_export_round_trip(spark, source):
    back = export.export_marts_csv(spark, source)
    tbf = marts.top_bottom_five(spark, source).withColumn("mart", F.lit("top_bottom_five"))
    inc = marts.top_five_increased_rating(spark, source).withColumn("mart", F.lit("top_five_increased_rating"))
    expected = tbf.unionByName(inc).select("mart", "label", "movie", "year_month")
    assert bag(back) == bag(expected)


def test_length_violations_lists_every_declared_column(spark, source):
    rows = export.length_violations(spark, source).collect()
    assert {(r.table_name, r.column_name) for r in rows} == {
        ("ratings", "user_id"), ("ratings", "item"),
        ("top_bottom_five", "label"), ("top_bottom_five", "movie"), ("top_bottom_five", "year_month"),
        ("top_five_increased_rating", "label"), ("top_five_increased_rating", "movie"),
        ("top_five_increased_rating", "year_month")}


def test_quality_run_logs_one_row_per_check(spark, source):
    suites = spark.read.parquet(f"{source}/check_suites.parquet")
    declared = sum(len(r.expectations) for r in suites.collect())
    rows = quality.run_quality_suites(spark, source).collect()
    assert len(rows) == declared
    assert {(r.suite_name, r.check_index) for r in rows} == {
        (r.suite_name, i + 1) for r in suites.collect() for i in range(len(r.expectations))}


def test_stream_empties_a_month_whose_ratings_all_become_null(spark, tmp_path):
    import datetime

    from marquee.streaming import feed_stream

    tables = feed_stream.FeedStreamTables(str(tmp_path / "stream"))
    schema = "line_id long, file_name string, partition_date date, line string"
    first = spark.createDataFrame([(1, "ratings_201406.csv", datetime.date(2014, 6, 1), "u1,B1,4.0,1230768000")], schema)
    fix = spark.createDataFrame([(2, "ratings_201407.csv", datetime.date(2014, 7, 1), "u1,B1,,1230768000")], schema)
    titles = spark.createDataFrame([("B1", "One")], "asin string, title string")
    feed_stream.process_feed_batch(spark, tables, first, 0, titles)
    assert feed_stream.streamed_monthly(spark, tables).count() == 1
    assert feed_stream.streamed_marts(spark, tables).count() == 2
    feed_stream.process_feed_batch(spark, tables, fix, 1, titles)
    assert feed_stream.streamed_monthly(spark, tables).count() == 0
    assert feed_stream.streamed_marts(spark, tables).count() == 0
    assert [r.rating for r in feed_stream.streamed_fact(spark, tables).collect()] == [None]


def test_refresh_rating_marts_stores_both_marts(spark, source):
    got = bag(marts.refresh_rating_marts(spark, source))
    tbf = marts.top_bottom_five(spark, source).withColumn("mart", F.lit("top_bottom_five"))
    inc = marts.top_five_increased_rating(spark, source).withColumn("mart", F.lit("top_five_increased_rating"))
    assert got == bag(tbf.unionByName(inc).select("mart", "label", "movie", "year_month"))


def test_feed_stream_restart_resumes_without_doubling(spark, source):
    from marquee.sources.catalog import Warehouse
    from marquee.streaming import feed_stream

    wh = Warehouse(spark)
    first = feed_stream.run_feed_stream(spark, source, wh, with_marts=False)
    before = bag(feed_stream.streamed_fact(spark, first))
    again = feed_stream.run_feed_stream(spark, source, wh, with_marts=False)
    assert bag(feed_stream.streamed_fact(spark, again)) == before
    assert before == bag(feed_only_fact(spark, source))


def test_guarded_write_fails_on_an_over_long_value(spark, tmp_path):
    from marquee.sources.catalog import Warehouse
    from marquee.sources.sinks import check_max_lengths

    # Made-up mart row whose title exceeds the declared 256 characters.
    rows = spark.createDataFrame([("Top 1", "x" * 257, "2014.1")], "label string, movie string, year_month string")
    wh = Warehouse(spark, str(tmp_path / "warehouse"))
    with pytest.raises(Exception):
        wh.write(check_max_lengths(rows, "top_bottom_five"), "dm_rating", "top_bottom_five")
    ok = spark.createDataFrame([("Top 1", "x" * 256, "2014.1")], "label string, movie string, year_month string")
    assert wh.write(check_max_lengths(ok, "top_bottom_five"), "dm_rating", "top_bottom_five").count() == 1


def test_end_to_end_logs_every_check_and_exports_both_marts(spark, source):
    import datetime

    from marquee.jobs.export import end_to_end_refresh

    stamp = datetime.datetime(2014, 11, 3, 6, 0, 0)
    log = end_to_end_refresh(spark, source, run_time=stamp)
    suites = spark.read.parquet(f"{source}/check_suites.parquet").collect()
    assert log.count() == sum(len(r.expectations) for r in suites)
    assert {r.datetime_value for r in log.select("datetime_value").distinct().collect()} == {stamp}
    failed = log.where("raised_exception").collect()
    assert failed and all(r.status == "Failed" and r.exception_message for r in failed)


def test_profile_tables_skips_tables_already_profiled(spark, source):
    import datetime

    from marquee.jobs.pipeline import refresh_warehouse
    from marquee.jobs.profiling import profile_warehouse_tables

    wh = refresh_warehouse(spark, source)
    targets = spark.read.parquet(f"{source}/profile_targets.parquet")
    out = f"{wh.root}/profiles"
    first = profile_warehouse_tables(spark, wh, targets, out, datetime.date(2014, 11, 15))
    profiled = {(r.schema_name, r.table_name) for r in first.select("schema_name", "table_name").distinct().collect()}
    assert ("core_dwh", "fact_rating") in profiled and ("raw_data", "ratings") in profiled
    assert not any(t.startswith("archive_") for _, t in profiled)
    columns = {r.kwargs for r in first.where("table_name = 'fact_rating' AND column_name IS NULL").collect()}
    assert any('"event_timestamp"' in k for k in columns)
    again = profile_warehouse_tables(spark, wh, targets, out, datetime.date(2014, 11, 15))
    assert again.count() == 0
