"""Delivered files, stored suites and monthly replays on small made-up inputs."""

import datetime
import gzip
import json

import pytest
from pyspark.sql import functions as F

from marquee.jobs import quality
from marquee.jobs.pipeline import land_files, landing_report
from marquee.sources.catalog import Warehouse, describe_table
from marquee.sources.products import parse_product_lines

JULY, AUGUST = datetime.date(2014, 7, 1), datetime.date(2014, 8, 1)


@pytest.fixture()
def delivery(tmp_path):
    """Made-up files of two months, July's products in two parts."""
    def put(name, month, text, part=0):
        folder = tmp_path / name / f"load_date={month}"
        folder.mkdir(parents=True, exist_ok=True)
        with (gzip.open if name.endswith(".gz") else open)(folder / f"part-{part}.{'txt.gz' if name.endswith('.gz') else 'csv'}", "wb") as out:
            out.write(text.encode())

    put("metadata.json.gz", JULY, "{'asin': 'B1'}\n\n{'asin': \n{'asin':\r'B2'}\n")
    put("metadata.json.gz", JULY, "{'asin': 'B1'}\n", part=1)
    put("metadata.json.gz", AUGUST, " \t\n")
    put("ratings.csv", JULY, 'u1,B1,5.0,1380585600\n"two\nlines, ""quoted""",B2,,\n')
    put("ratings.csv", AUGUST, " u1 ,B1,3,1380585600\n")
    return str(tmp_path / "metadata.json.gz"), str(tmp_path / "ratings.csv")


def test_every_line_of_a_delivery_is_accounted_for(spark, tmp_path, delivery):
    wh = Warehouse(spark, str(tmp_path / "warehouse"))
    for _ in range(2):  # landing the same files again changes nothing
        land_files(spark, wh, *delivery)
        assert sorted(tuple(r) for r in landing_report(wh).collect()) == [
            (JULY, "metadata", 5, 1, 3, 1), (JULY, "ratings", 2, 0, 2, 0), (AUGUST, "metadata", 1, 1, 0, 0), (AUGUST, "ratings", 1, 0, 1, 0)]
        assert {(r.user_id, r.rating is None, r.created_at) for r in wh.table("raw_data", "ratings").collect()} == {
            ("u1", False, JULY), ('two\nlines, "quoted"', True, JULY), (" u1 ", False, AUGUST)}
        assert sorted(r.json_text for r in wh.table("raw_data", "metadata").collect()) == ["{'asin':\r'B2'}", "{'asin': 'B1'}", "{'asin': 'B1'}"]


@pytest.mark.parametrize("broken", ["metadata.json.gz", "ratings.csv"])
def test_an_unreadable_file_stops_before_any_write(spark, tmp_path, delivery, broken):
    # Deliberately corrupted: not gzip, and a row whose rating is no number.
    name = {"metadata.json.gz": "part-9.txt.gz", "ratings.csv": "part-9.csv"}[broken]
    (tmp_path / broken / f"load_date={AUGUST}" / name).write_bytes(b"u2,B1,five,1380585600\n")
    wh = Warehouse(spark, str(tmp_path / "warehouse"))
    with pytest.raises(Exception):
        land_files(spark, wh, *delivery)
    assert not wh.has("raw_data", "ratings") and not wh.has("raw_data", "metadata") and not wh.has("raw_data", "metadata_rejects")


def test_over_long_ids_fail_the_write(spark, tmp_path, delivery):
    (tmp_path / "ratings.csv" / f"load_date={AUGUST}" / "part-9.csv").write_text(f"u2,{'B' * 33},1,1380585600\n")
    wh = Warehouse(spark, str(tmp_path / "warehouse"))
    with pytest.raises(Exception, match="longer than 32"):
        land_files(spark, wh, *delivery)
    assert not wh.has("raw_data", "ratings")


def test_tables_keep_their_declared_columns(spark, tmp_path):
    wh = Warehouse(spark, str(tmp_path / "warehouse"))
    right = spark.createDataFrame([(1, None), (2, "")], "category_id int, category_name string")
    wh.write(right, "core_dwh", "dim_category")
    for wrong in (right.drop("category_name"), right.withColumn("more", F.lit(1)), right.select("category_name", "category_id"),
                  right.withColumn("category_id", F.col("category_id").cast("long"))):
        with pytest.raises(ValueError, match="core_dwh.dim_category is declared as"):
            wh.write(wrong, "core_dwh", "dim_category")
    stored = wh.table("core_dwh", "dim_category")
    assert [tuple(r)[2:] for r in describe_table(stored, "core_dwh", "dim_category").orderBy("position").collect()] == [
        (1, "category_id", "int", 2, 0), (2, "category_name", "string", 2, 1)]
    assert [tuple(r)[4:] for r in describe_table(stored.limit(0), "core_dwh", "dim_category").orderBy("position").collect()] == [("string", 0, 0), ("int", 0, 0)][::-1]


def test_whole_ranks_of_any_size_load(spark):
    ranks = {"20 digits": "12345678901234567890", "fraction": "1.5", "text": "'7'", "null": "null"}
    lines = spark.createDataFrame([(name, f"{{'asin': 'A', 'salesRank': {{'Toys': {rank}, 'Books': 7}}}}") for name, rank in ranks.items()], "name string, json_text string")
    got = {r["name"]: r["record"] and r["record"]["salesRank"] for r in parse_product_lines(lines).collect()}
    assert got == {"20 digits": {"Toys": None, "Books": 7}, "fraction": None, "text": None, "null": {"Toys": None, "Books": 7}}


@pytest.fixture()
def source(spark, tmp_path):
    """A source with one product in July, which August renames, and another one in August."""
    root = tmp_path / "source"
    lines = [(1, "{'asin': 'A', 'title': 'Old'}", JULY), (2, "{'asin': 'A', 'title': 'New'}", AUGUST), (3, "{'asin': 'B'}", AUGUST)]
    spark.createDataFrame(lines, "line_id long, json_text string, created_at date").write.parquet(f"{root}/product_records.parquet")
    rated = [("u1", "A", 5.0, 1380585600, JULY)]
    spark.createDataFrame(rated, "user_id string, item string, rating double, event_timestamp long, created_at date").write.parquet(f"{root}/product_ratings.parquet")
    spark.createDataFrame([], "category_id int, category_name string").write.parquet(f"{root}/category_ids.parquet")
    return str(root)


def check(kind, **kwargs):
    return {"expectation_type": kind, "kwargs": kwargs}


def test_suite_files_report_only_failures(spark, tmp_path, source):
    columns = ["asin", "description", "title", "price", "imurl"]
    files = {
        "good": {"expectations": [check("expect_table_columns_to_match_set", column_set=columns, exact_match=None),
                                  check("expect_column_values_to_be_in_set", column="title", value_set=["New"], mostly=None)]},
        "numbers": {"expectations": [check("expect_table_row_count_to_be_between", min_value=3, max_value=None),
                                     check("expect_column_values_to_not_be_null", column="title")], "custom_filter": "asin = 'B'", "custom_query": None},
        # Text where the other file has numbers.
        "text": {"expectations": [check("expect_table_row_count_to_be_between", min_value="3")]},
        "query": {"expectations": [check("expect_table_row_count_to_be_between", max_value=1)], "custom_query": "SELECT * FROM core_dwh.dim_product", "custom_filter": "false"},
    }
    folder = tmp_path / "suites" / "core_dwh" / "dim_product"
    folder.mkdir(parents=True)
    for name, suite in files.items():
        (folder / f"{name}.json").write_text(json.dumps(suite, indent=1))
    (folder / "broken one.json").write_text('{"expectations": [')
    failed = quality.run_suite_files(spark, source, str(tmp_path / "suites"))
    assert sorted((r.suite_file.removeprefix("core_dwh/dim_product/"), r.check_index, r.unexpected_count, r.raised_exception) for r in failed.collect()) == [
        ("broken one.json", 1, None, True), ("numbers.json", 1, None, False), ("numbers.json", 2, 1, False), ("query.json", 1, None, False), ("text.json", 1, None, True)]
    assert Warehouse.of_source(spark, source).table("data_quality", "quality_log").count() == 5


def test_quality_history_shows_when_a_check_began_to_fail(spark, source):
    suites = [("products", "core_dwh", "dim_product", [("expect_table_row_count_to_be_between", '{"max_value": 1}'), ("expect_column_values_to_be_in_set", '{"column": "title", "value_set": ["New"]}')], None, None, 0)]
    spark.createDataFrame(suites, "suite_name string, schema_name string, table_name string, expectations array<struct<expectation_type: string, kwargs: string>>, "
                                  "custom_filter string, custom_query string, row_limit int").write.parquet(f"{source}/check_suites.parquet")
    got = quality.quality_history(spark, source).orderBy("check_index", "run_month").collect()
    assert [tuple(r)[:1] + tuple(r)[2:3] + tuple(r)[4:] for r in got] == [
        (JULY, 1, "Success", None, None, None), (AUGUST, 1, "Failed", "Success", None, None),
        (JULY, 2, "Failed", None, 1, 1), (AUGUST, 2, "Success", "Failed", 2, 0)]
