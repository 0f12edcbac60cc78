"""Product versions, recommendations, predicted ratings and references, against plain Python."""

import datetime
import math
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from marquee.jobs import quality
from marquee.plans import history
from marquee.plans.recommend import recommend_related
from marquee.sources.products import product_records
from tests import brute_force as brute
from tests.compare import data_dir, normalize, spark_rows


@pytest.fixture(scope="module")
def source():
    return data_dir("sf0.001")


@pytest.fixture(scope="module")
def landed(spark, source):
    return [tuple(r) for r in spark.read.parquet(f"{source}/product_records.parquet").select("line_id", "json_text", "created_at").collect()]


@pytest.fixture(scope="module")
def fact(spark, source):
    rows = spark.read.parquet(f"{source}/product_ratings.parquet").select("user_id", "item", "rating", "event_timestamp").collect()
    return {tuple(r) for r in rows}


def versions(records):
    """``asin, valid_from, valid_to, fields`` by walking through each product's loads."""
    last = {}
    for line_id, load, rec in records:
        if rec.get("asin") is not None and line_id >= last.get((rec["asin"], load), (-1,))[0]:
            last[rec["asin"], load] = line_id, tuple(rec.get(f) for f in ("description", "title", "price", "imUrl"))
    out = defaultdict(list)
    for (asin, load), (_, state) in sorted(last.items()):
        if not out[asin] or out[asin][-1][1] != state:
            out[asin].append((load, state))
    return [(asin, load, following[0] if following else None, *state)
            for asin, found in out.items() for (load, state), following in zip(found, [*found[1:], None])]


def test_loads_one_by_one_give_the_same_history(spark, source):
    states = history.product_states(product_records(spark.read.parquet(f"{source}/product_records.parquet"))).checkpoint()
    loads = sorted(r[0] for r in states.select("created_at").distinct().collect())
    cuts = [loads[len(loads) // 3], loads[len(loads) // 2]]
    grown = history.product_history(states.where(F.col("created_at") <= cuts[0]))
    grown = history.product_history(states.where(F.col("created_at").between(*cuts)), grown)  # one load comes twice
    grown = history.product_history(states.where(F.col("created_at") > cuts[1]), grown)
    assert normalize(spark_rows(grown)) == normalize(spark_rows(history.product_history(states)))


def test_history_tells_null_from_empty_and_sees_returns(spark):
    day = [datetime.date(2020, m, 1) for m in range(1, 6)]
    rows = [("a", day[0], None, "t", None, None), ("a", day[1], "", "t", None, None), ("a", day[2], "", "t", None, None), ("a", day[4], None, "t", None, None)]
    states = spark.createDataFrame(rows, "asin string, created_at date, description string, title string, price decimal(18,4), imurl string")
    assert sorted(tuple(r)[1:4] for r in history.product_history(states).collect()) == [(day[0], day[1], None), (day[1], day[4], ""), (day[4], None, None)]


def test_references(spark, source, landed, fact):
    records = brute.loaded(landed)
    names = brute.category_names(records)
    categories = brute.dim_category([tuple(r) for r in spark.read.parquet(f"{source}/category_ids.parquet").collect()], names)
    bridge, edges = brute.fact_product_category(names, categories), brute.fact_product_related_product(records)
    ranks = brute.fact_sales_rank(brute.sales_rank_entries(records), categories)
    products, ids = {r[0] for r in brute.dim_product(records)} - {None}, {i for i, _ in categories}
    columns = {("fact_rating", "item"): ([r[1] for r in fact], products), ("fact_product_category", "product_asin"): ([r[0] for r in bridge], products),
               ("fact_sales_rank", "product_asin"): ([r[0] for r in ranks], products), ("fact_product_category", "category_id"): ([r[1] for r in bridge], ids),
               ("fact_sales_rank", "category_id"): ([r[1] for r in ranks], ids), ("fact_product_related_product", "product_asin"): ([r[0] for r in edges], products),
               ("fact_product_related_product", "related_asin"): ([r[1] for r in edges], products)}
    want = []
    for name, (values, known) in columns.items():
        orphans = [v for v in values if v is not None and v not in known]
        want.append((*name, len(values), values.count(None), len(orphans), len(set(orphans)), len(known - set(values))))
    assert Counter(spark_rows(quality.check_references(spark, source))) == Counter(want)


def test_candidates_are_told_apart_after_the_last_shuffle(spark):
    fact = spark.createDataFrame([("a", "x", 5.0), ("a", "y", 4.0), ("a", "z", None), ("b", "x", 1.0)], "user_id string, item string, rating double")
    edges = spark.createDataFrame([("x", "v"), ("x", "w"), ("x", "v"), ("y", "w"), ("y", "z"), ("y", "x"), ("x", None)], "product_asin string, related_asin string")
    got = recommend_related(fact, edges)
    plan = got._jdf.queryExecution().optimizedPlan().toString()
    assert "Generate" in plan and "Repartition" not in plan[:plan.index("Generate")] and "Join" not in plan[:plan.index("Generate")]
    assert sorted(map(tuple, got.collect())) == [("a", 1, "w", 2), ("a", 2, "v", 1)]
