"""Rating marts on small hand-built ratings, including ties, late months and missing titles."""

import datetime

import pytest
from pyspark.sql import functions as F

from marquee.plans import marts, warehouse

# First of February, September and October 2013, as epoch seconds.
FEB, SEP, OCT = 1359676800, 1377993600, 1380585600

RATINGS = [
    ("u1", "0000000001", 1.0, FEB), ("u1", "0000000001", 2.0, SEP), ("u1", "0000000001", 5.0, OCT),
    ("u1", "0000000001", 5.0, OCT), ("u2", "0000000001", 4.0, OCT),
    ("u1", "B2", 2.0, FEB), ("u1", "B2", 5.0, SEP), ("u1", "B2", 1.0, OCT),
    ("u1", "B3", 2.0, FEB), ("u3", "B3", 3.0, OCT), ("u3", "B3", 5.0, OCT),
]
PRODUCTS = [("0000000001", "Alpha"), ("B2", "")]


@pytest.fixture()
def stats(spark):
    delivered = spark.createDataFrame(
        [(u, i, r, t, datetime.date(2014, 1, 1)) for u, i, r, t in RATINGS],
        "user_id string, item string, rating double, event_timestamp long, created_at date")
    fact = warehouse.fact_rating(delivered)
    assert fact.count() == 10
    return marts.monthly_item_stats(fact)


@pytest.fixture()
def products(spark):
    return spark.createDataFrame(PRODUCTS, "asin string, title string")


def ranked(df, label_col="rn"):
    out = {}
    for r in df.orderBy("year_month", label_col).collect():
        out.setdefault(r["year_month"], []).append(r["item"])
    return out


def test_monthly_averages(stats):
    got = {(r.year_month, r.item): r.avg_rating for r in stats.collect()}
    assert got == {("2013.2", "0000000001"): 1, ("2013.2", "B2"): 2, ("2013.2", "B3"): 2,
                   ("2013.9", "0000000001"): 2, ("2013.9", "B2"): 5,
                   ("2013.10", "0000000001"): 4.5, ("2013.10", "B2"): 1, ("2013.10", "B3"): 4}


def test_top_and_bottom_break_ties_by_item(stats):
    assert ranked(marts.top_per_month(stats, 5, best=True)) == {
        "2013.2": ["B2", "B3", "0000000001"], "2013.9": ["B2", "0000000001"],
        "2013.10": ["0000000001", "B3", "B2"]}
    assert ranked(marts.top_per_month(stats, 5, best=False)) == {
        "2013.2": ["0000000001", "B2", "B3"], "2013.9": ["0000000001", "B2"],
        "2013.10": ["B2", "B3", "0000000001"]}


def test_top_bottom_five_titles(stats, products):
    rows = {(r.year_month, r.label): r.movie for r in marts.top_bottom_five(stats, products).collect()}
    assert rows[("2013.10", "Top 1")] == "Alpha"
    assert rows[("2013.10", "Top 2")] == "B3"
    assert rows[("2013.10", "Top 3")] == "B2"
    assert rows[("2013.2", "Bottom 1")] == "Alpha"
    assert len(rows) == 16


@pytest.mark.parametrize("order,expected", [
    ("calendar", {"2013.9": [("B2", 3.0)], "2013.10": [("0000000001", 2.5), ("B3", 2.0)]}),
    ("text", {"2013.9": [("B2", 3.0), ("0000000001", 1.0)]}),
])
def test_most_improved_in_both_month_orders(stats, order, expected):
    inc = marts.rating_increases(marts.previous_month_stats(stats, order))
    top = marts.top_increases(marts.best_increase_per_item(inc, order), 5)
    got = {}
    for r in top.orderBy("year_month", "top_rn").collect():
        got.setdefault(r.year_month, []).append((r.item, r.increase_amount))
    assert got == expected


def test_equal_true_increases_are_equal(spark):
    # 14/3 - 11/3 and 13/3 - 10/3 are both exactly 1; subtracting doubles would split them.
    stats = spark.createDataFrame(
        [("2013.1", "a", 3, 11.0, 24156), ("2013.2", "a", 3, 14.0, 24157),
         ("2013.1", "b", 3, 10.0, 24156), ("2013.2", "b", 3, 13.0, 24157)],
        "year_month string, item string, rating_count long, rating_sum double, month_index int")
    stats = stats.withColumn("rating_sum", F.col("rating_sum").cast("decimal(20,4)")) \
        .withColumn("avg_rating", F.col("rating_sum").cast("double") / F.col("rating_count")) \
        .withColumn("avg_exact", F.col("rating_sum") / F.col("rating_count"))
    inc = marts.rating_increases(marts.previous_month_stats(stats)).collect()
    assert len({r.increase_amount for r in inc}) == 1
    top = marts.top_increases(marts.best_increase_per_item(marts.rating_increases(marts.previous_month_stats(stats))), 5)
    assert [r.item for r in top.orderBy("top_rn").collect()] == ["a", "b"]


def test_null_rating_and_time_are_ignored(spark):
    delivered = spark.createDataFrame(
        [("u", "x", None, FEB, datetime.date(2014, 1, 1)), ("u", "y", 3.0, None, datetime.date(2014, 1, 1)),
         ("u", "z", 4.0, FEB, datetime.date(2014, 1, 1))],
        "user_id string, item string, rating double, event_timestamp long, created_at date")
    stats = marts.monthly_item_stats(warehouse.fact_rating(delivered))
    assert [(r.year_month, r.item) for r in stats.collect()] == [("2013.2", "z")]


def test_topk_plans_limit_before_the_shuffle(stats):
    plan = marts.top_per_month(stats, 5)._jdf.queryExecution().executedPlan().toString()
    assert "WindowGroupLimit" in plan
    assert "PythonUDF" not in plan and "CartesianProduct" not in plan
