"""Versions of products over time, each with the loads between which it held."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

# Fields whose change opens a new version.
TRACKED = ("description", "title", "price", "imurl")


def product_states(records: DataFrame) -> DataFrame:
    """What each load says about each product: ``asin, created_at`` and the tracked fields.

    Of several records of a product in one load the last line counts. Records without an asin are left out.
    """
    fields = F.struct("record.description", "record.title", "record.price", F.col("record.imUrl").alias("imurl"))
    states = (records.where("record.asin IS NOT NULL").groupBy(F.col("record.asin").alias("asin"), "created_at")
              .agg(F.max_by(fields, "line_id").alias("state")))
    return states.select("asin", "created_at", "state.*")


def product_history(states: DataFrame, history: DataFrame | None = None) -> DataFrame:
    """Versions ``asin, valid_from, valid_to`` and the tracked fields; ``valid_to`` is NULL for the current one.

    With ``history``, the versions known so far, ``states`` need only hold the
    loads since; the rows are the same as from all loads at once. A load that
    repeats the values before it opens no version, one that returns to older
    values does. NULL equals NULL but not empty text.

    Each window holds one product's loads, never its repeated records.
    """
    rows = states.select("asin", F.col("created_at").alias("valid_from"), *TRACKED)
    if history is not None:
        # A version stands for the load that opened it; a load that comes again counts as it is now.
        known = history.select("asin", "valid_from", *TRACKED)
        rows = rows.unionByName(known.join(rows, ["asin", "valid_from"], "left_anti"))
    loads = Window.partitionBy("asin").orderBy("valid_from")
    state = F.struct(*TRACKED)
    opens = rows.withColumn("_before", F.lag(state).over(loads)).where(F.col("_before").isNull() | ~F.col("_before").eqNullSafe(state))
    return opens.select("asin", "valid_from", F.lead("valid_from").over(loads).alias("valid_to"), *TRACKED)
