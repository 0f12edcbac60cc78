"""Ranking products by the links that lead to them."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marquee.session import ensure_checkpoint_dir

# Strides in between would disturb what is missing before it has become even.
STRIDE_EVERY = 4


def rank_linked(edges: DataFrame, followed: float = 0.85, error: float = 4e-4) -> DataFrame:
    """How strongly links lead to each product: ``asin, score``; scores are positive and add up to 1.

    A product passes the share ``followed`` of its score on, in equal parts over
    its links; the rest, and all that products without links hold, goes to every
    product alike. Several labels between two products are one link. Edges
    with a NULL end don't count, and without links there are no rows.

    Each step sends on only what is still missing from the scores. It stops once
    no product misses more than ``error`` of what each starts with; no score is
    then off by more than twice that share of itself. What is missing shrinks slowly but soon
    evenly, so every few steps the scores take a longer stride: the one that
    leaves the least missing. What leads to a much-linked product is
    summed up before it is shuffled.
    """
    ensure_checkpoint_dir(edges.sparkSession)
    links = edges.where("product_asin IS NOT NULL AND related_asin IS NOT NULL").select(F.col("product_asin").alias("asin"), F.col("related_asin").alias("to")).distinct()
    parts = links.groupBy("asin").agg((F.lit(followed) / F.count("*")).alias("part"))
    links = links.join(parts, "asin").checkpoint()
    products = links.select("asin").union(links.select("to")).distinct()
    scores = products.select("asin", F.lit(0.0).alias("score"), F.lit(1.0).alias("missing")).checkpoint()
    step = 0
    while (scores.agg(F.max(F.abs("missing"))).first()[0] or 0) > error:
        step += 1
        sent = scores.where("missing != 0").join(links, "asin").select(
            F.col("to").alias("asin"), F.lit(0.0).alias("score"), F.lit(0.0).alias("missing"), (F.col("missing") * F.col("part")).alias("next"))
        both = scores.withColumn("next", F.lit(0.0)).union(sent)
        scores = both.groupBy("asin").agg(*(F.sum(c).alias(c) for c in ("score", "missing", "next"))).checkpoint()
        stride = 1.0
        if step % STRIDE_EVERY == 0:
            gone = F.col("missing") - F.col("next")
            sums = scores.agg(F.sum(F.col("missing") * gone).alias("both"), F.sum(gone * gone).alias("own")).first()
            stride = sums["both"] / sums["own"]
        scores = scores.select("asin", (F.col("score") + stride * F.col("missing")).alias("score"),
                               ((1 - stride) * F.col("missing") + stride * F.col("next")).alias("missing"))
    # What goes to all alike scales every score by the same factor, so it needs no step of its own.
    total = scores.agg(F.sum("score")).first()[0]
    return scores.select("asin", (F.col("score") / F.lit(total)).alias("score"))
