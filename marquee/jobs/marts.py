"""Jobs that build the rating marts and their intermediate rankings."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marquee.jobs.inputs import Inputs
from marquee.jobs.pipeline import MART_TABLES, build_marts, run_together
from marquee.plans import marts
from marquee.sources.catalog import Warehouse


def monthly_item_rating(spark: SparkSession, source_dir: str) -> DataFrame:
    """Average rating per product and calendar month."""
    return marts.monthly_item_rating(Inputs(spark, source_dir).monthly_stats)


def top_five_per_month(spark: SparkSession, source_dir: str) -> DataFrame:
    """The five best-rated products of each month."""
    return marts.top_per_month(Inputs(spark, source_dir).monthly_stats, 5, best=True)


def bottom_five_per_month(spark: SparkSession, source_dir: str) -> DataFrame:
    """The five worst-rated products of each month."""
    return marts.top_per_month(Inputs(spark, source_dir).monthly_stats, 5, best=False)


def top_bottom_five(spark: SparkSession, source_dir: str) -> DataFrame:
    """Flagship mart: best and worst five per month, labelled and titled."""
    inputs = Inputs(spark, source_dir)
    mart = marts.top_bottom_five(inputs.monthly_stats, inputs.dim_product)
    return Warehouse.of_source(spark, source_dir).write(mart, "dm_rating", "top_bottom_five")


def previous_month_rating(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each product-month with the product's previous rated month and its average."""
    stats = Inputs(spark, source_dir).monthly_stats
    return marts.previous_month_rating(marts.previous_month_stats(stats))


def monthly_rating_increases(spark: SparkSession, source_dir: str) -> DataFrame:
    """Months where a product's average rose above its previous rated month."""
    stats = Inputs(spark, source_dir).monthly_stats
    return marts.monthly_rating_increases(marts.rating_increases(marts.previous_month_stats(stats)))


def best_increase_per_item(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each product's largest month-on-month rise."""
    stats = Inputs(spark, source_dir).monthly_stats
    best = marts.best_increase_per_item(marts.rating_increases(marts.previous_month_stats(stats)))
    return best.select("item", "year_month", "increase_amount")


def top_five_increases(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per month, the five products whose best rise fell in it and was largest."""
    stats = Inputs(spark, source_dir).monthly_stats
    best = marts.best_increase_per_item(marts.rating_increases(marts.previous_month_stats(stats)))
    return marts.top_increases(best, 5)


def top_five_increased_rating(spark: SparkSession, source_dir: str) -> DataFrame:
    """Most-improved mart in calendar month order."""
    inputs = Inputs(spark, source_dir)
    mart = marts.top_five_increased_rating(inputs.monthly_stats, inputs.dim_product)
    return Warehouse.of_source(spark, source_dir).write(mart, "dm_rating", "top_five_increased_rating")


def top_five_increased_rating_text_order(spark: SparkSession, source_dir: str) -> DataFrame:
    """Most-improved mart with months ordered as text."""
    inputs = Inputs(spark, source_dir)
    return marts.top_five_increased_rating(inputs.monthly_stats, inputs.dim_product, month_order="text")


def refresh_rating_marts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Rebuild both marts in one run and return their rows tagged with the mart name.

    The rating fact and product dimension are stored first; the monthly
    aggregate is stored once and both marts are built from it, each replacing
    its table in full.
    """
    inputs = Inputs(spark, source_dir)
    wh = Warehouse.of_source(spark, source_dir)
    run_together(lambda: wh.write(inputs.fact_rating, "core_dwh", "fact_rating"),
                 lambda: wh.write(inputs.dim_product, "core_dwh", "dim_product"))
    build_marts(wh)
    parts = [wh.table("dm_rating", m).withColumn("mart", F.lit(m)) for m in MART_TABLES]
    return parts[0].unionByName(parts[1]).select("mart", "label", "movie", "year_month")


def trace_mart_entries(spark: SparkSession, source_dir: str) -> DataFrame:
    """The deliveries behind every entry of both marts."""
    inputs = Inputs(spark, source_dir)
    return marts.trace_entries(marts.mart_entries(inputs.monthly_stats), inputs.delivered_ratings)
