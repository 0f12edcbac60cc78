"""Readers and writers at the edges: landed text, rating CSV, suite files, schema conformance."""

import datetime
import gzip
import json

import pytest
from pyspark.sql import functions as F

from marquee.quality import suites as S
from marquee.schemas import DIM_CATEGORY
from marquee.sources.products import load_product_records, read_landed_lines
from marquee.sources.ratings import land_ratings_csv, read_ratings_csv
from marquee.sources.sinks import conform_to_schema, export_csv, read_exported_csv
from marquee.schemas import MART


def test_gzip_lines_keep_their_order(spark, tmp_path):
    lines = [f"{{'asin': 'A{i}'}}" if i % 5 else "{'asin': " for i in range(2000)]
    path = tmp_path / "products.json.gz"
    with gzip.open(path, "wt", encoding="utf-8") as f:
        f.write("\n".join(lines) + "\n")
    df = read_landed_lines(spark, str(path), datetime.date(2014, 7, 1))
    got = sorted((r.line_id, r.json_text) for r in df.collect())
    assert got == [(i + 1, t) for i, t in enumerate(lines)]
    assert load_product_records(df).count() == 1600


def test_ratings_csv_keeps_ids_as_text_and_fails_fast(spark, tmp_path):
    good = tmp_path / "good.csv"
    good.write_text('0012,B01,4.0,1380585600\n"a,b",B02,,1380585600\n', encoding="utf-8")
    rows = land_ratings_csv(spark, str(good), datetime.date(2014, 11, 1)).collect()
    assert [(r.user_id, r.item, r.rating) for r in rows] == [("0012", "B01", 4), ("a,b", "B02", None)]
    assert rows[0].created_at == datetime.date(2014, 11, 1)
    bad = tmp_path / "bad.csv"
    bad.write_text("u,i,five,1380585600\n", encoding="utf-8")
    with pytest.raises(Exception):
        read_ratings_csv(spark, str(bad)).collect()


def test_suites_from_json_files(spark, tmp_path):
    folder = tmp_path / "suites" / "core_dwh" / "dim_category"
    folder.mkdir(parents=True)
    (folder / "dim_category.json").write_text(json.dumps({
        "expectations": [{"expectation_type": "expect_column_values_to_not_be_null",
                          "kwargs": {"column": "category_name", "mostly": 0.5}}],
        "custom_filter": "category_id > 1"}), encoding="utf-8")
    suites = S.suites_from_json_files(spark, str(tmp_path / "suites"))
    assert len(suites) == 1
    s = suites[0]
    assert (s.suite_name, s.schema_name, s.table_name, s.custom_filter) == ("dim_category", "core_dwh", "dim_category", "category_id > 1")
    assert json.loads(s.expectations[0][1]) == {"column": "category_name", "mostly": 0.5}


def test_conform_to_schema_fails_on_long_values(spark):
    df = spark.createDataFrame([("7", "Drama")], "category_id string, category_name string")
    assert conform_to_schema(df, DIM_CATEGORY).schema == DIM_CATEGORY
    with pytest.raises(Exception):
        conform_to_schema(df, DIM_CATEGORY, {"category_name": 3}).collect()


def test_csv_export_round_trip_keeps_odd_text(spark, tmp_path):
    # Made-up titles with quotes, commas, padding, empty text and non-ASCII letters.
    rows = [("Top 1", ' "Quoted", title ', "2013.2"), ("Top 2", "", "2013.10"), ("Top 3", "Ångström\\n", "2014.1"),
            ("Top 4", "two\nlines", "2014.2")]
    df = spark.createDataFrame(rows, MART)
    export_csv(df, str(tmp_path / "mart"))
    back = read_exported_csv(spark, str(tmp_path / "mart"), MART)
    assert sorted(tuple(r) for r in back.collect()) == sorted(rows)
    header = [p for p in (tmp_path / "mart").iterdir() if p.name.endswith(".csv")][0].read_text(encoding="utf-8").splitlines()[0]
    assert header == "label,movie,year_month"


def test_land_files_fills_the_raw_layer(spark, tmp_path):
    from marquee.jobs.pipeline import land_files
    from marquee.sources.catalog import Warehouse

    products = tmp_path / "products.json.gz"
    with gzip.open(products, "wt", encoding="utf-8") as f:
        f.write("{'asin': 'B1', 'title': 'One'}\n\n{'asin': \n{'asin': 'B2'}\n")
    ratings = tmp_path / "ratings.csv"
    ratings.write_text("u1,B1,5.0,1380585600\nu2,B2,3.0,1380585600\n", encoding="utf-8")
    wh = Warehouse(spark, str(tmp_path / "warehouse"))
    land_files(spark, wh, str(products), str(ratings), datetime.date(2014, 11, 1))
    assert sorted(r.line_id for r in wh.table("raw_data", "metadata").collect()) == [1, 4]
    assert [r.line_id for r in wh.table("raw_data", "metadata_rejects").collect()] == [3]
    assert wh.table("raw_data", "ratings").count() == 2
    assert spark.table("raw_data.ratings").count() == 2
