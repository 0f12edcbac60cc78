"""Results do not depend on the session time zone."""

import datetime

from marquee.jobs import marts
from marquee.quality import suites as S
from tests.compare import data_dir, normalize, spark_rows


def test_monthly_averages_ignore_session_time_zone(spark):
    source = data_dir("sf0.001")
    utc = normalize(spark_rows(marts.monthly_item_rating(spark, source)))
    spark.conf.set("spark.sql.session.timeZone", "America/Los_Angeles")
    try:
        other = normalize(spark_rows(marts.monthly_item_rating(spark, source)))
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
    assert utc == other


def test_log_stamp_is_the_given_wall_time(spark):
    results = spark.createDataFrame([], S.RESULT_SCHEMA)
    unexpected = spark.createDataFrame([], "suite_name string, check_index int, value string, value_count bigint")
    row = spark.createDataFrame([("s", "x", "t", 1)], "suite_name string, schema_name string, table_name string, check_index int")
    results = row.unionByName(results, allowMissingColumns=True)
    spark.conf.set("spark.sql.session.timeZone", "Asia/Tokyo")
    try:
        got = S.log_rows(results, unexpected, datetime.datetime(2014, 11, 3, 4, 5, 6)).collect()
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
    assert got[0].datetime_value == datetime.datetime(2014, 11, 3, 4, 5, 6)
