"""Reports and titled marts against DuckDB SQL over product tables built by the plain-Python rules."""

import datetime

import duckdb
import pandas as pd
import pytest

from marquee.jobs import core, marts, reports
from marquee.plans.reports import user_activity_summary
from tests import brute_force as bf
from tests.compare import TABLES, data_dir, normalize, spark_rows

FACT = """
    SELECT DISTINCT user_id, item, CAST(rating AS DECIMAL(10,4)) AS rating,
           make_timestamp(CAST(event_timestamp AS BIGINT) * 1000000) AS event_timestamp
    FROM product_ratings"""
MONTHLY = f"""
    SELECT CAST(year(event_timestamp) AS VARCHAR) || '.' || CAST(month(event_timestamp) AS VARCHAR) AS year_month,
           year(event_timestamp) * 12 + month(event_timestamp) - 1 AS month_index, item,
           COUNT(*) AS n, SUM(rating) AS s, CAST(SUM(rating) AS DOUBLE) / COUNT(*) AS avg_rating
    FROM ({FACT}) WHERE rating IS NOT NULL AND event_timestamp IS NOT NULL GROUP BY 1, 2, 3"""


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def world(request, spark):
    source = data_dir(request.param)
    con = duckdb.connect()
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{source}/{t}.parquet')")
    lines = [tuple(r) for r in spark.read.parquet(f"{source}/product_records.parquet")
             .select("line_id", "json_text", "created_at").collect()]
    records = bf.loaded(lines)
    existing = [tuple(r) for r in spark.read.parquet(f"{source}/category_ids.parquet")
                .select("category_id", "category_name").collect()]
    names = bf.category_names(records)
    dim_cat = bf.dim_category(existing, names)
    tables = {
        "dim_product": (bf.dim_product(records), ["asin", "description", "title", "price", "imurl"]),
        "dim_category": (dim_cat, ["category_id", "category_name"]),
        "bridge": (bf.fact_product_category(names, dim_cat), ["product_asin", "category_id"]),
        "ranks": (bf.fact_sales_rank(bf.sales_rank_entries(records), dim_cat), ["product_asin", "category_id", "rank"]),
        "edges": (bf.fact_product_related_product(records), ["product_asin", "related_asin", "label"]),
    }
    for name, (rows, cols) in tables.items():
        frame = pd.DataFrame(rows, columns=cols).astype(object)
        con.register(f"{name}_frame", frame)
        con.execute(f"CREATE TABLE {name} AS SELECT * FROM {name}_frame")
    con.execute(f"CREATE VIEW fact AS {FACT}")
    con.execute(f"CREATE VIEW monthly AS {MONTHLY}")
    return source, con


def same(df, con, sql):
    assert normalize(spark_rows(df)) == normalize(con.execute(sql).fetchall())


def test_top_bottom_five_titles(spark, world):
    source, con = world
    same(marts.top_bottom_five(spark, source), con, """
        WITH ranked AS (
            SELECT 'Top ' || row_number() OVER (PARTITION BY year_month ORDER BY avg_rating DESC, item) AS label, *,
                   row_number() OVER (PARTITION BY year_month ORDER BY avg_rating DESC, item) AS rn FROM monthly
            UNION ALL
            SELECT 'Bottom ' || row_number() OVER (PARTITION BY year_month ORDER BY avg_rating, item), *,
                   row_number() OVER (PARTITION BY year_month ORDER BY avg_rating, item) FROM monthly)
        SELECT label, coalesce(nullif(d.title, ''), r.item), year_month
        FROM ranked r LEFT JOIN dim_product d ON d.asin = r.item WHERE rn <= 5""")


def test_related_product_degrees(spark, world):
    source, con = world
    same(core.related_product_degrees(spark, source), con, """
        WITH ends AS (
            SELECT product_asin AS asin, label = 'also_viewed' AS ov, label = 'buy_after_viewing' AS ob,
                   false AS iv, false AS ib FROM edges
            UNION ALL
            SELECT related_asin, false, false, label = 'also_viewed', label = 'buy_after_viewing' FROM edges)
        SELECT asin, COUNT(*) FILTER (WHERE ov), COUNT(*) FILTER (WHERE ob), COUNT(*) FILTER (WHERE iv),
               COUNT(*) FILTER (WHERE ib), asin IN (SELECT asin FROM dim_product WHERE asin IS NOT NULL)
        FROM ends WHERE asin IS NOT NULL GROUP BY asin""")


def test_unknown_rated_items(spark, world):
    source, con = world
    same(reports.unknown_rated_items(spark, source), con, """
        SELECT item, COUNT(*), MIN(event_timestamp), MAX(event_timestamp) FROM fact
        WHERE item NOT IN (SELECT asin FROM dim_product WHERE asin IS NOT NULL) GROUP BY item""")


def test_category_rating_summary(spark, world):
    source, con = world
    same(reports.category_rating_summary(spark, source), con, """
        WITH per_item AS (SELECT item, COUNT(*) AS n, SUM(rating) AS s FROM fact WHERE rating IS NOT NULL GROUP BY item),
        members AS (SELECT DISTINCT category_id, product_asin FROM bridge WHERE product_asin IS NOT NULL)
        SELECT c.category_id, c.category_name, COUNT(m.product_asin), COUNT(p.item), COALESCE(SUM(p.n), 0),
               CAST(SUM(p.s) AS DOUBLE) / NULLIF(SUM(p.n), 0)
        FROM dim_category c LEFT JOIN members m ON m.category_id = c.category_id
        LEFT JOIN per_item p ON p.item = m.product_asin
        GROUP BY c.category_id, c.category_name""")


def test_monthly_category_leaders(spark, world):
    source, con = world
    same(reports.monthly_category_leaders(spark, source), con, """
        WITH m AS (
            SELECT b.category_id, x.year_month, x.item, x.avg_rating,
                   row_number() OVER (PARTITION BY b.category_id, x.year_month ORDER BY x.avg_rating DESC, x.item) AS rn
            FROM monthly x JOIN bridge b ON b.product_asin = x.item)
        SELECT m.category_id, c.category_name, year_month, CAST(rn AS INTEGER), item, avg_rating
        FROM m JOIN dim_category c ON c.category_id = m.category_id WHERE rn <= 3""")


def test_best_sales_rank_per_category(spark, world):
    source, con = world
    same(reports.best_sales_rank_per_category(spark, source), con, """
        WITH p AS (SELECT DISTINCT category_id, product_asin, rank FROM ranks),
        r AS (SELECT *, row_number() OVER (PARTITION BY category_id ORDER BY rank NULLS LAST, product_asin NULLS LAST) AS pos FROM p),
        t AS (SELECT asin, MIN(title) AS title FROM dim_product WHERE title <> '' GROUP BY asin)
        SELECT r.category_id, c.category_name, CAST(pos AS INTEGER), r.product_asin, r.rank, t.title
        FROM r JOIN dim_category c ON c.category_id = r.category_id LEFT JOIN t ON t.asin = r.product_asin
        WHERE pos <= 5""")


def test_monthly_category_rating_trend(spark, world):
    source, con = world
    same(reports.monthly_category_rating_trend(spark, source), con, """
        SELECT b.category_id, c.category_name, m.year_month, SUM(m.n), COUNT(*), CAST(SUM(m.s) AS DOUBLE) / SUM(m.n)
        FROM monthly m JOIN bridge b ON b.product_asin = m.item JOIN dim_category c ON c.category_id = b.category_id
        GROUP BY b.category_id, c.category_name, m.year_month""")


def test_related_product_rating_gap(spark, world):
    source, con = world
    same(reports.related_product_rating_gap(spark, source), con, """
        WITH means AS (SELECT item, AVG(CAST(rating AS DOUBLE)) AS mean FROM fact WHERE rating IS NOT NULL GROUP BY item)
        SELECT e.product_asin, e.related_asin, e.label, a.mean, b.mean, b.mean - a.mean
        FROM edges e LEFT JOIN means a ON a.item = e.product_asin LEFT JOIN means b ON b.item = e.related_asin""")


def test_activity_summary_counts_without_copying_ratings(spark):
    may, june = datetime.datetime(2014, 5, 3), datetime.datetime(2014, 6, 3)
    rows = [("A", "B1", 4.0, may), ("A", "B1", 2.0, june), ("A", "B2", None, june), ("A", "B3", None, None), ("C", None, None, None)]
    fact = spark.createDataFrame(rows, "user_id string, item string, rating double, event_timestamp timestamp_ntz")
    summary = user_activity_summary(fact)
    assert sorted(tuple(r) for r in summary.collect()) == [("A", 4, 3, may, june, 3.0, 2), ("C", 1, 0, None, None, None, 0)]
    assert "Expand" not in summary._jdf.queryExecution().optimizedPlan().toString()
