"""Properties over generated inputs: refresh replay, ranges, and independence from partitioning."""

from collections import Counter

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from marquee.jobs import core, marts
from marquee.operators.ranges import number_ranges
from marquee.operators.refresh import latest_by_key, upsert_by_key
from tests import brute_force as bf
from tests.compare import data_dir, normalize, spark_rows

SETTINGS = settings(max_examples=12, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])

keys = st.one_of(st.none(), st.sampled_from(["a", "b", "c"]))
rows = st.lists(st.tuples(keys, st.integers(0, 3), st.integers(1, 4)), max_size=25)


@SETTINGS
@given(data=rows)
def test_one_pass_replay_equals_sequential_refresh(spark, data):
    df = spark.createDataFrame(data, "k string, v int, load int")
    replay = spark.createDataFrame([], "k string, v int")
    for load in sorted({r[2] for r in data}):
        replay = upsert_by_key(replay, df.where(F.col("load") == load).select("k", "v"), ["k"])
    assert Counter(spark_rows(latest_by_key(df, ["k"], "load").select("k", "v"))) == Counter(spark_rows(replay))


@SETTINGS
@given(values=st.lists(st.tuples(st.sampled_from(["x", "y"]), st.integers(0, 40)), max_size=40))
def test_ranges_match_plain_python(spark, values):
    df = spark.createDataFrame(values, "g string, v long")
    by_group = {}
    for g, v in values:
        by_group.setdefault(g, []).append(v)
    assert Counter(spark_rows(number_ranges(df, "v", ["g"]))) == Counter(bf.number_ranges(by_group))


def test_results_do_not_depend_on_partition_count(spark):
    source = data_dir("sf0.001")
    jobs = (marts.top_bottom_five, core.dim_category, core.reject_line_ranges, core.fact_sales_rank)
    before = [normalize(spark_rows(job(spark, source))) for job in jobs]
    spark.conf.set("spark.sql.shuffle.partitions", "3")
    try:
        after = [normalize(spark_rows(job(spark, source))) for job in jobs]
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", "8")
    assert before == after


def test_loaded_and_rejected_lines_cover_every_non_blank_line(spark):
    source = data_dir("odd")
    landed = spark.read.parquet(f"{source}/product_records.parquet")
    loaded = {r.line_id for r in core.load_product_records(spark, source).collect()}
    rejected = {r.line_id for r in core.product_record_rejects(spark, source).collect()}
    non_blank = {r.line_id for r in landed.collect() if not bf.is_blank(r.json_text)}
    assert not (loaded & rejected) and loaded | rejected == non_blank
