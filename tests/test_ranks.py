"""Distributed medians and quantiles against sorted lists."""

import math
import random
import statistics

from pyspark.sql import functions as F

from marquee.operators.ranks import median, quantiles


def test_medians_and_quantiles_of_skewed_values(spark):
    draw = random.Random(5)
    for size in (1, 2, 7, 500, 3001):
        values = [draw.choice([4.0, 4.0, draw.random() * 100, -draw.random()]) for _ in range(size)]
        df = spark.createDataFrame([(v,) for v in [*values, None]], "x double").repartition(3)
        assert median(df, F.col("x")) == statistics.median(values)
        shares = [0.0, 0.1, 0.25, 0.5, 0.999, 1.0]
        assert quantiles(df, F.col("x"), shares) == [sorted(values)[max(1, math.ceil(s * size)) - 1] for s in shares]


def test_no_values_have_no_median(spark):
    df = spark.createDataFrame([(None,)], "x double")
    assert median(df, F.col("x")) is None and quantiles(df, F.col("x"), [0.5]) is None
