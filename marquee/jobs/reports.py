"""Jobs producing reports for dashboards, catalogue upkeep and supplier monitoring."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from marquee.jobs.inputs import Inputs
from marquee.plans import reports, warehouse


def monthly_rating_volume(spark: SparkSession, source_dir: str) -> DataFrame:
    """Monthly ratings, distinct raters and products, and mean stars."""
    return reports.monthly_rating_volume(Inputs(spark, source_dir).fact_rating)


def approx_monthly_reach(spark: SparkSession, source_dir: str) -> DataFrame:
    """Monthly ratings with approximate distinct raters and products."""
    return reports.approx_monthly_reach(Inputs(spark, source_dir).fact_rating)


def user_activity_summary(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per-rater activity, to find heavy raters and bots."""
    return reports.user_activity_summary(Inputs(spark, source_dir).fact_rating)


def unknown_rated_items(spark: SparkSession, source_dir: str) -> DataFrame:
    """Rated items without a product record."""
    inputs = Inputs(spark, source_dir)
    return reports.unknown_rated_items(inputs.fact_rating, inputs.dim_product)


def conflicting_ratings(spark: SparkSession, source_dir: str) -> DataFrame:
    """Refresh keys carrying contradictory ratings."""
    return reports.conflicting_ratings(Inputs(spark, source_dir).fact_rating)


def late_rating_report(spark: SparkSession, source_dir: str) -> DataFrame:
    """Late, early and undated deliveries per load date."""
    return reports.late_rating_report(Inputs(spark, source_dir).delivered_ratings)


def monthly_category_leaders(spark: SparkSession, source_dir: str) -> DataFrame:
    """The three best-rated products per category and month."""
    inputs = Inputs(spark, source_dir)
    names = inputs.category_names
    categories = inputs.dim_category(names)
    bridge = warehouse.fact_product_category(names, categories)
    return reports.monthly_category_leaders(inputs.monthly_stats, bridge, categories)


def category_rating_summary(spark: SparkSession, source_dir: str) -> DataFrame:
    """Products, rated products and rating volume per category."""
    inputs = Inputs(spark, source_dir)
    names = inputs.category_names
    categories = inputs.dim_category(names)
    bridge = warehouse.fact_product_category(names, categories)
    return reports.category_rating_summary(categories, bridge, inputs.fact_rating)


def best_sales_rank_per_category(spark: SparkSession, source_dir: str) -> DataFrame:
    """The five best-selling products of each category, with titles."""
    inputs = Inputs(spark, source_dir)
    records = inputs.records
    names = warehouse.product_category_names(records)
    categories = inputs.dim_category(names)
    ranks = warehouse.fact_sales_rank(warehouse.sales_rank_entries(records), categories)
    return reports.best_sales_rank_per_category(ranks, categories, warehouse.dim_product(records))


def monthly_category_rating_trend(spark: SparkSession, source_dir: str) -> DataFrame:
    """Monthly rating volume and mean per category, for category health charts."""
    inputs = Inputs(spark, source_dir)
    names = inputs.category_names
    categories = inputs.dim_category(names)
    bridge = warehouse.fact_product_category(names, categories)
    return reports.monthly_category_rating_trend(inputs.fact_rating, bridge, categories)


def related_product_rating_gap(spark: SparkSession, source_dir: str) -> DataFrame:
    """Mean ratings at both ends of every related-product edge, to check links point to similar quality."""
    inputs = Inputs(spark, source_dir)
    edges = warehouse.fact_product_related_product(inputs.records)
    return reports.related_product_rating_gap(edges, inputs.fact_rating)


def rating_star_distribution(spark: SparkSession, source_dir: str) -> DataFrame:
    """Monthly counts per star value, to spot rating inflation and feed errors."""
    return reports.rating_star_distribution(Inputs(spark, source_dir).fact_rating)


def late_rating_impact(spark: SparkSession, source_dir: str) -> DataFrame:
    """How many best/worst-five positions per month changed because of late ratings."""
    return reports.late_rating_impact(Inputs(spark, source_dir).delivered_ratings)
