"""Recommendations through the graph of related products."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marquee.operators.ranking import top_k

# So many ratings a task tells candidates apart for; their links take many times the room of the ratings.
RATINGS_PER_TASK = 250_000


def recommend_related(fact: DataFrame, edges: DataFrame, k: int = 5, liked_from: float = 4) -> DataFrame:
    """The ``k`` unrated products most often linked from what each rater likes: ``user_id, rn, item, score``.

    ``score`` counts the liked products with a link to the item. Equal scores
    go to the item liked by more raters, then to the lower id.

    Candidates come only from links, so their number is that of likes times
    the links of a product, never raters times products. All links of a product
    travel together to its likes and on to the rater, and are told apart only
    there, so no single candidate is ever shuffled. Likes of a hub lie in one
    partition of the join with its links, which adaptive execution splits.
    """
    rated = fact.groupBy("user_id", "item").agg(F.coalesce(F.max("rating") >= liked_from, F.lit(False)).alias("liked"))
    fans = rated.where("liked").groupBy("item").agg(F.count("*").alias("fans"))
    links = edges.where("related_asin IS NOT NULL").select("product_asin", F.col("related_asin").alias("item")).distinct().join(fans, "item", "left")
    linked = links.groupBy(F.col("product_asin").alias("source")).agg(
        F.collect_list(F.struct("item", F.lit(1).alias("score"), F.coalesce("fans", F.lit(0)).alias("fans"))).alias("links"))
    # What a rater has rated travels along as an entry without a score.
    own = F.array(F.struct("item", F.lit(0).alias("score"), F.lit(0).cast("long").alias("fans")))
    entries = rated.join(linked, F.col("liked") & (F.col("item") == F.col("source")), "left").select(
        "user_id", F.when(F.col("links").isNull(), own).otherwise(F.concat(own, "links")).alias("entries"))
    parts = max(int(fact.sparkSession.conf.get("spark.sql.shuffle.partitions")), fact.count() // RATINGS_PER_TASK)
    found = entries.repartition(parts, "user_id").select("user_id", F.inline("entries")).groupBy("user_id", "item").agg(
        F.sum("score").alias("score"), F.min("score").alias("least"), F.max("fans").alias("fans"))
    best = top_k(found.where("least > 0"), ["user_id"], [F.col("score").desc(), F.col("fans").desc(), F.col("item")], k)
    return best.select("user_id", "rn", "item", "score")
