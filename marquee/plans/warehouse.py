"""Core warehouse models: the product dimension, categories, sales ranks,
related-product edges and the rating fact.

Every model takes the parsed product records (``line_id, created_at, record``)
or the delivered ratings and returns a DataFrame. Product loads are keyed
refreshes applied in load-date order; each model states its key, and
``latest_by_key`` replays all loads in one pass.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marquee.functions.time import epoch_to_timestamp_ntz
from marquee.operators.ids import assign_new_ids
from marquee.operators.refresh import latest_by_key
from marquee.schemas import RATING

# Relations of the related-products map that become edges, with their labels.
EDGE_LABELS = ("also_viewed", "buy_after_viewing")


def dim_product(records: DataFrame) -> DataFrame:
    """Five typed fields per record, each product taken from the latest load that has it.

    Key ``asin`` (NULL equal to NULL): a load replaces all earlier rows of its
    products; repeated records within that load stay repeated.
    """
    rows = records.select(
        F.col("record.asin").alias("asin"),
        F.col("record.description").alias("description"),
        F.col("record.title").alias("title"),
        F.col("record.price").alias("price"),
        F.col("record.imUrl").alias("imurl"),
        "created_at",
    )
    return latest_by_key(rows, ["asin"], "created_at").drop("created_at")


def product_category_names(records: DataFrame) -> DataFrame:
    """Every category name on every path of every record: ``asin, category_name, created_at``.

    NULL paths and names give no rows; repeats stay.
    """
    paths = F.filter(F.col("record.categories"), lambda p: p.isNotNull())
    names = records.select(
        F.col("record.asin").alias("asin"), "created_at",
        F.explode(F.flatten(paths)).alias("category_name"))
    return names.where(F.col("category_name").isNotNull()).select("asin", "category_name", "created_at")


def dim_category(existing: DataFrame, category_names: DataFrame) -> DataFrame:
    """Stable category ids: existing rows unchanged, new names numbered after them by name."""
    names = category_names.select("category_name").distinct()
    return assign_new_ids(existing.select("category_id", "category_name"), names, "category_id", "category_name")


def replay_category_ids(existing: DataFrame, category_names: DataFrame) -> DataFrame:
    """Category ids as load-by-load runs assign them, with the load that added each name.

    A load's new names get consecutive ids after the current largest id, in
    name order; so ids follow ``(first load, name)`` over all loads at once.
    """
    first = category_names.groupBy("category_name").agg(F.min("created_at").alias("first_load"))
    base = existing.select("category_id", "category_name", F.lit(None).cast("date").alias("first_load"))
    return assign_new_ids(base, first, "category_id", "category_name",
                          order=[F.col("first_load"), F.col("category_name")])


def fact_product_category(category_names: DataFrame, categories: DataFrame) -> DataFrame:
    """Distinct ``product_asin, category_id`` pairs over all loads, matched on the exact name."""
    joined = category_names.join(categories, on="category_name", how="inner")
    return joined.select(F.col("asin").alias("product_asin"), "category_id").distinct()


def sales_rank_entries(records: DataFrame) -> DataFrame:
    """One row per sales-rank entry: ``asin, category_name, rank, created_at``; names intact."""
    entries = records.select(
        F.col("record.asin").alias("asin"), "created_at",
        F.explode(F.col("record.salesRank")).alias("category_name", "rank"))
    return entries.select("asin", "category_name", "rank", "created_at")


def fact_sales_rank(entries: DataFrame, categories: DataFrame) -> DataFrame:
    """Ranks in known categories, refreshed by ``(product_asin, category_id)`` load after load."""
    known = entries.join(categories, on="category_name", how="inner").select(
        F.col("asin").alias("product_asin"), "category_id", "rank", "created_at")
    return latest_by_key(known, ["product_asin", "category_id"], "created_at").drop("created_at")


def related_edges(records: DataFrame) -> DataFrame:
    """Distinct labelled edges per load: ``product_asin, related_asin, label, created_at``."""
    def labelled(label: str) -> Column:
        return F.transform(F.coalesce(F.col("record.related").getItem(label), F.array().cast("array<string>")), lambda id: F.struct(id.alias("related_asin"), F.lit(label).alias("label")))

    edges = records.select(F.col("record.asin").alias("product_asin"), F.inline(F.concat(*map(labelled, EDGE_LABELS))), "created_at")
    return edges.distinct()


def latest_edges(edges: DataFrame) -> DataFrame:
    """Each product's edges from the latest load in which it has any."""
    return latest_by_key(edges, ["product_asin"], "created_at").select("product_asin", "related_asin", "label")


def fact_product_related_product(records: DataFrame) -> DataFrame:
    """Each product's distinct edges from the latest load in which it has any edge."""
    return latest_edges(related_edges(records))


def related_product_degrees(edges: DataFrame, products: DataFrame) -> DataFrame:
    """Out- and in-degree by label for every id on either end of an edge, and whether it has a record.

    Degrees come from partial aggregates, so a product that every load points
    to (a hub) is counted map-side before the shuffle.
    """
    viewed, bought = EDGE_LABELS
    one = F.lit(1).cast("long")
    zero = F.lit(0).cast("long")

    def side(id_col: str, prefix: str) -> DataFrame:
        return edges.select(
            F.col(id_col).alias("asin"),
            F.when(F.col("label") == viewed, one).otherwise(zero).alias(f"{prefix}_viewed"),
            F.when(F.col("label") == bought, one).otherwise(zero).alias(f"{prefix}_bought"),
        )

    out = side("product_asin", "out").withColumn("in_viewed", zero).withColumn("in_bought", zero)
    inn = side("related_asin", "in").withColumn("out_viewed", zero).withColumn("out_bought", zero)
    both = out.unionByName(inn).where(F.col("asin").isNotNull())
    degrees = both.groupBy("asin").agg(*[F.sum(c).alias(c) for c in ("out_viewed", "out_bought", "in_viewed", "in_bought")])
    known = products.select("asin").where(F.col("asin").isNotNull()).distinct().withColumn("has_record", F.lit(True))
    return (degrees.join(known, on="asin", how="left")
            .select("asin", "out_viewed", "out_bought", "in_viewed", "in_bought",
                    F.coalesce(F.col("has_record"), F.lit(False)).alias("has_record")))


def typed_ratings(delivered: DataFrame) -> DataFrame:
    """Ratings typed as the fact declares them, with ``created_at`` kept for replays."""
    return delivered.select(
        "user_id", "item",
        F.col("rating").cast(RATING).alias("rating"),
        epoch_to_timestamp_ntz(F.col("event_timestamp")).alias("event_timestamp"),
        "created_at")


def fact_rating(delivered: DataFrame) -> DataFrame:
    """Distinct typed ratings of all deliveries; rows differing only in rating both stay."""
    return typed_ratings(delivered).drop("created_at").distinct()


RATING_KEY = ("item", "user_id", "event_timestamp")


def replay_rating_batches(delivered: DataFrame) -> DataFrame:
    """The rating fact as keyed refreshes by delivery date build it: per key, the latest delivery's rows."""
    batches = typed_ratings(delivered).distinct()
    return latest_by_key(batches, list(RATING_KEY), "created_at").drop("created_at")


def refresh_ratings(fact: DataFrame, batches: DataFrame) -> DataFrame:
    """Apply ordered rating batches (``created_at`` orders them) to a fact table by key.

    Keys in some batch take the rows of the latest batch holding them; every
    other key keeps its fact rows. Applying a batch twice changes nothing.
    """
    start = fact.select("user_id", "item", "rating", "event_timestamp", F.lit(None).cast("date").alias("created_at"))
    tiers = start.withColumn("_tier", F.lit(0)).unionByName(
        batches.select("user_id", "item", "rating", "event_timestamp", "created_at").distinct().withColumn("_tier", F.lit(1)))
    ordered = tiers.withColumn("_order", F.struct("_tier", "created_at"))
    return latest_by_key(ordered, list(RATING_KEY), "_order").select("user_id", "item", "rating", "event_timestamp")
