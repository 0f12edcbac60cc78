"""Bad ratings of one product in quick succession."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

DAY = 24 * 60 * 60


def low_rating_bursts(fact: DataFrame, low: float = 2, days: int = 7, least: int = 3) -> DataFrame:
    """Bursts of ``least`` or more low ratings: ``item, first_event, last_event, low_ratings, raters``.

    Each low rating (``low`` stars or fewer) of a burst follows the one before it within
    ``days`` times 24 hours; better ratings in between don't matter. Rows
    without a rating or a time don't count.

    Ratings in one stretch of ``days`` always belong together. Each product's
    stretches are summed up first, so only one row for each is put in order,
    however many ratings a product has.
    """
    gap = days * DAY
    # Microseconds since 1970: exact, and free of the session's time zone.
    micros = F.expr("timestampdiff(MICROSECOND, TIMESTAMP_NTZ'1970-01-01 00:00:00', event_timestamp)")
    lows = fact.where((F.col("rating") <= low) & F.col("event_timestamp").isNotNull()).select(
        "item", "user_id", "event_timestamp", F.floor(micros / F.lit(gap * 1_000_000)).alias("stretch"))
    stretches = lows.groupBy("item", "stretch").agg(F.min("event_timestamp").alias("first"), F.max("event_timestamp").alias("last"), F.count("*").alias("held"))
    in_order = Window.partitionBy("item").orderBy("stretch")
    apart = F.coalesce(F.col("first") > F.lag("last").over(in_order) + F.expr(f"INTERVAL '{days}' DAY"), F.lit(True))
    chained = stretches.withColumn("apart", apart.cast("int")).withColumn("burst", F.sum("apart").over(in_order))
    bursts = chained.groupBy("item", "burst").agg(F.min("first").alias("first_event"), F.max("last").alias("last_event"), F.sum("held").alias("low_ratings"))
    bursts = bursts.where(F.col("low_ratings") >= least)
    members = lows.select("item", "stretch", "user_id").distinct().join(chained.select("item", "stretch", "burst"), ["item", "stretch"])
    raters = members.select("item", "burst", "user_id").distinct().groupBy("item", "burst").agg(F.count("*").alias("raters"))
    return bursts.join(raters, ["item", "burst"]).select("item", "first_event", "last_event", "low_ratings", "raters")
