"""Jobs that land the source files and build the core warehouse tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from marquee.jobs.feed import stage_feed
from marquee.jobs.inputs import Inputs
from marquee.jobs.pipeline import land_product_lines, raw_ratings
from marquee.operators.ranges import number_ranges
from marquee.plans import warehouse
from marquee.sources import products, ratings
from marquee.session import ensure_checkpoint_dir
from marquee.sources.catalog import Warehouse


def _store(spark: SparkSession, source_dir: str, rows: DataFrame, table: str, layer: str = "core_dwh") -> DataFrame:
    """Replace the table in the source folder's warehouse and return it as stored."""
    return Warehouse.of_source(spark, source_dir).write(rows, layer, table)


def load_product_records(spark: SparkSession, source_dir: str) -> DataFrame:
    """Loadable product-record lines as raw metadata: ``line_id, json_text, created_at``."""
    wh = Warehouse.of_source(spark, source_dir)
    land_product_lines(wh, Inputs(spark, source_dir).landed_products)
    return wh.table("raw_data", "metadata")


def product_record_rejects(spark: SparkSession, source_dir: str) -> DataFrame:
    """Non-blank product-record lines that do not load: ``line_id, line, created_at``."""
    return products.product_record_rejects(Inputs(spark, source_dir).landed_products)


def reject_line_ranges(spark: SparkSession, source_dir: str) -> DataFrame:
    """Rejected product lines as runs of consecutive line ids per load."""
    rejects = products.product_record_rejects(Inputs(spark, source_dir).landed_products)
    return number_ranges(rejects, "line_id", by=["created_at"])


def load_ratings(spark: SparkSession, source_dir: str) -> DataFrame:
    """The bulk ratings with declared types: the raw ratings table."""
    return _store(spark, source_dir, raw_ratings(Inputs(spark, source_dir)), "ratings", "raw_data")


def load_rating_feed(spark: SparkSession, source_dir: str) -> DataFrame:
    """Typed rating rows of the loadable monthly feed lines; the other lines go to a quarantine table."""
    wh = Warehouse.of_source(spark, source_dir)
    stage_feed(wh, Inputs(spark, source_dir).feed, "rating_feed_rejects")
    return wh.write_view(f"SELECT line_id, user_id, item, rating, event_timestamp, partition_date AS created_at "
                         f"FROM {wh.files('staging', 'parsed_rating_feed_rejects')} WHERE accepted", "raw_data", "rating_feed")


def rating_feed_rejects(spark: SparkSession, source_dir: str) -> DataFrame:
    """Feed lines that do not load, with their file, for repair and resend."""
    return ratings.rating_feed_rejects(Inputs(spark, source_dir).feed)


def dim_product(spark: SparkSession, source_dir: str) -> DataFrame:
    """The product dimension, refreshed by product id load after load."""
    return _store(spark, source_dir, Inputs(spark, source_dir).dim_product, "dim_product")


def product_category_names(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every category name on every path of every loaded record."""
    return Inputs(spark, source_dir).category_names.select("asin", "category_name")


def dim_category(spark: SparkSession, source_dir: str) -> DataFrame:
    """The category dimension with stable ids."""
    return _store(spark, source_dir, Inputs(spark, source_dir).dim_category(), "dim_category")


def replay_category_ids(spark: SparkSession, source_dir: str) -> DataFrame:
    """Category ids as load-by-load runs assign them, with the load that added each name."""
    inputs = Inputs(spark, source_dir)
    return warehouse.replay_category_ids(inputs.category_ids, inputs.category_names)


def fact_product_category(spark: SparkSession, source_dir: str) -> DataFrame:
    """Bridge from products to category ids."""
    inputs = Inputs(spark, source_dir)
    names = inputs.category_names
    return _store(spark, source_dir, warehouse.fact_product_category(names, inputs.dim_category(names)), "fact_product_category")


def sales_rank_entries(spark: SparkSession, source_dir: str) -> DataFrame:
    """One row per sales-rank entry of every loaded record."""
    return warehouse.sales_rank_entries(Inputs(spark, source_dir).records)


def fact_sales_rank(spark: SparkSession, source_dir: str) -> DataFrame:
    """Sales rank per product and known category, refreshed by that pair."""
    inputs = Inputs(spark, source_dir)
    records = inputs.records
    ranks = warehouse.fact_sales_rank(warehouse.sales_rank_entries(records),
                                      inputs.dim_category(warehouse.product_category_names(records)))
    return _store(spark, source_dir, ranks, "fact_sales_rank")


def fact_product_related_product(spark: SparkSession, source_dir: str) -> DataFrame:
    """Labelled related-product edges; a product's edges are replaced as a whole."""
    ensure_checkpoint_dir(spark)
    # Only the edges are kept of each record, which may hold long descriptions.
    edges = warehouse.related_edges(products.product_records(Inputs(spark, source_dir).landed_products)).checkpoint()
    edges = warehouse.latest_edges(edges)
    return _store(spark, source_dir, edges, "fact_product_related_product")


def related_product_degrees(spark: SparkSession, source_dir: str) -> DataFrame:
    """Edge counts in and out of every product id, by label, and whether it has a record."""
    inputs = Inputs(spark, source_dir)
    records = inputs.records
    return warehouse.related_product_degrees(warehouse.fact_product_related_product(records),
                                             warehouse.dim_product(records))


def fact_rating(spark: SparkSession, source_dir: str) -> DataFrame:
    """The rating fact: distinct typed ratings."""
    return _store(spark, source_dir, Inputs(spark, source_dir).fact_rating, "fact_rating")


def replay_rating_batches(spark: SparkSession, source_dir: str) -> DataFrame:
    """The rating fact rebuilt by replaying bulk loads as keyed refreshes."""
    return warehouse.replay_rating_batches(Inputs(spark, source_dir).delivered_ratings)


def incremental_rating_refresh(spark: SparkSession, source_dir: str) -> DataFrame:
    """The rating fact after merging every feed file by key, in file order."""
    inputs = Inputs(spark, source_dir)
    return warehouse.refresh_ratings(inputs.fact_rating, inputs.feed_loaded)
