"""Product-record loading and the product models, against a plain-Python reading of the rules."""

from collections import Counter

import pytest

from marquee.jobs import core
from marquee.plans import warehouse
from marquee.sources import products
from tests import brute_force as bf
from tests.compare import data_dir, normalize, spark_rows

GOLDEN = [
    (1, "{'asin': 'A', 'title': \"It's\"}", True),
    (2, "{'asin': 'B', 'categories': [['X', 'Y'], null, ['X']]}", True),
    (3, "{'asin': 'C', 'salesRank': {'Home, Garden (UK)': 7}}", True),
    (4, "{'asin': 'D', 'related': {'also_viewed': ['A', 'A'], 'buy_after_viewing': ['A'], 'other': ['B']}}", True),
    (5, "{'asin': 'E', 'related': {'also_viewed': null}, 'salesRank': {}}", True),
    (6, "{'asin': 'F', 'price': 'abc'}", False),
    (7, "{'asin': 'G', 'title': None}", False),
    (8, "{'asin': 'H'", False),
    (9, "{'asin': 'I', 'title': 'x\\x85y'}", False),
    (10, "{'asin': 'J'} trailing", False),
    (11, "{'asin': 'K', 'title': 12}", False),
    (12, "  {'asin': 'L', 'price': 3}\t", True),
    (13, "{'asin': 'M', 'price': NaN}", False),
    (14, "{'asin': 'N', 'salesRank': {'x': 1.5}}", False),
    (15, "[{'asin': 'O'}]", False),
    (16, "{\"asin\": \"P\", \"categories\": null, \"title\": \"It's \\\"quoted\\\"\"}", True),
]


@pytest.fixture()
def golden(spark):
    import datetime
    rows = [(i, text, datetime.date(2014, 7, 1)) for i, text, _ in GOLDEN]
    rows.append((17, "   ", datetime.date(2014, 7, 1)))
    rows.append((18, "", datetime.date(2014, 7, 1)))
    return spark.createDataFrame(rows, "line_id long, json_text string, created_at date")


def test_golden_lines_load_or_reject(golden):
    loaded = {r.line_id for r in products.load_product_records(golden).collect()}
    rejected = {r.line_id for r in products.product_record_rejects(golden).collect()}
    assert loaded == {i for i, _, ok in GOLDEN if ok}
    assert rejected == {i for i, _, ok in GOLDEN if not ok}


def test_golden_lines_agree_with_plain_python():
    for i, text, ok in GOLDEN:
        assert (bf.parse_line(text) is not None) == ok, (i, text)


def test_golden_models(spark, golden):
    records = products.product_records(golden)
    names = warehouse.product_category_names(records)
    assert sorted(r.category_name for r in names.where("asin = 'B'").collect()) == ["X", "X", "Y"]
    cats = spark.createDataFrame([], "category_id int, category_name string")
    dim = warehouse.dim_category(cats, names)
    assert warehouse.fact_product_category(names, dim).where("product_asin = 'B'").count() == 2
    ranks = warehouse.sales_rank_entries(records).collect()
    assert [(r.category_name, r.rank) for r in ranks] == [("Home, Garden (UK)", 7)]
    edges = warehouse.fact_product_related_product(records).collect()
    assert sorted((r.product_asin, r.related_asin, r.label) for r in edges) == [
        ("D", "A", "also_viewed"), ("D", "A", "buy_after_viewing")]
    title = {r.asin: r.title for r in warehouse.dim_product(records).collect()}
    assert title["A"] == "It's" and title["P"] == 'It\'s "quoted"'


def _lines(spark, source):
    return [tuple(r) for r in spark.read.parquet(f"{source}/product_records.parquet")
            .select("line_id", "json_text", "created_at").collect()]


def _categories(spark, source):
    return [tuple(r) for r in spark.read.parquet(f"{source}/category_ids.parquet").select("category_id", "category_name").collect()]


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_models_match_plain_python(spark, scale):
    source = data_dir(scale)
    lines = _lines(spark, source)
    records = bf.loaded(lines)
    existing = _categories(spark, source)

    assert {r[0] for r in spark_rows(core.load_product_records(spark, source))} == {r[0] for r in records}
    rejects = {r[0] for r in spark_rows(core.product_record_rejects(spark, source))}
    assert rejects == {i for i, t, _ in lines if not bf.is_blank(t) and bf.parse_line(t) is None}

    got = normalize(spark_rows(core.dim_product(spark, source)), 4)
    assert got == normalize(bf.dim_product(records), 4)

    names = bf.category_names(records)
    assert Counter(spark_rows(core.product_category_names(spark, source))) == Counter((a, n) for a, n, _ in names)
    dim = bf.dim_category(existing, names)
    assert Counter(spark_rows(core.dim_category(spark, source))) == Counter(dim)
    assert Counter(spark_rows(core.replay_category_ids(spark, source))) == Counter(bf.replay_category_ids(existing, names))
    assert Counter(spark_rows(core.fact_product_category(spark, source))) == Counter(bf.fact_product_category(names, dim))

    entries = bf.sales_rank_entries(records)
    assert Counter(spark_rows(core.sales_rank_entries(spark, source))) == Counter(entries)
    assert Counter(spark_rows(core.fact_sales_rank(spark, source))) == Counter(bf.fact_sales_rank(entries, dim))
    assert Counter(spark_rows(core.fact_product_related_product(spark, source))) == Counter(
        bf.fact_product_related_product(records))

    by_load = {}
    for i, t, c in lines:
        if not bf.is_blank(t) and bf.parse_line(t) is None:
            by_load.setdefault(c, []).append(i)
    assert Counter(spark_rows(core.reject_line_ranges(spark, source))) == Counter(bf.number_ranges(by_load))
