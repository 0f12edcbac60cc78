"""Source tables of a folder, read and parsed the way every job needs them."""

from __future__ import annotations

import datetime
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marquee.plans import marts, warehouse
from marquee.sources import products, ratings
from marquee.session import ensure_checkpoint_dir
from marquee.sources.tables import read_source


class Inputs:
    """Lazily built inputs of one source folder; each property is a DataFrame plan.

    With ``until``, only what was loaded up to that day.
    """

    def __init__(self, spark: SparkSession, source_dir: str, until: datetime.date | None = None):
        self.spark = spark
        self.source_dir = source_dir
        self.until = until

    def table(self, name: str) -> DataFrame:
        landed = read_source(self.spark, self.source_dir, name)
        return landed.where(F.col("created_at") <= F.lit(self.until)) if self.until and "created_at" in landed.columns else landed

    @property
    def landed_products(self) -> DataFrame:
        return self.table("product_records")

    @cached_property
    def records(self) -> DataFrame:
        """Accepted product records with their typed fields, parsed once per job.

        Several models read the records; checkpointing the parsed form (in the
        cluster's checkpoint folder) keeps the parse to a single pass and cuts
        the lineage of everything built on it.
        """
        ensure_checkpoint_dir(self.spark)
        parsed = products.product_records(self.landed_products)
        return parsed.checkpoint(eager=True)

    @property
    def delivered_ratings(self) -> DataFrame:
        return self.table("product_ratings")

    @property
    def feed(self) -> DataFrame:
        return self.table("rating_feed_lines")

    @property
    def category_ids(self) -> DataFrame:
        return self.table("category_ids")

    @property
    def fact_rating(self) -> DataFrame:
        return warehouse.fact_rating(self.delivered_ratings)

    @cached_property
    def dim_product(self) -> DataFrame:
        return warehouse.dim_product(self.records)

    @cached_property
    def category_names(self) -> DataFrame:
        return warehouse.product_category_names(self.records)

    def dim_category(self, names: DataFrame | None = None) -> DataFrame:
        return warehouse.dim_category(self.category_ids, names if names is not None else self.category_names)

    @property
    def monthly_stats(self) -> DataFrame:
        # Unrated and undated rows don't count; said on the delivered columns, the scan can skip them.
        rated = self.delivered_ratings.where("rating IS NOT NULL AND event_timestamp IS NOT NULL")
        return marts.monthly_item_stats(warehouse.fact_rating(rated))

    @property
    def feed_loaded(self) -> DataFrame:
        return ratings.load_rating_feed(self.feed)
