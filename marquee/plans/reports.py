"""Reports over the warehouse: volumes, activity, catalogue gaps and supplier behaviour."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marquee.functions.time import epoch_to_timestamp_ntz, year_month
from marquee.operators.ranking import top_k
from marquee.plans import marts, warehouse

# Relative standard deviation asked of the approximate distinct counts; the
# reports promise 5% relative error, five standard deviations away.
APPROX_RSD = 0.01


def monthly_rating_volume(fact: DataFrame) -> DataFrame:
    """Per month: ratings, distinct raters and products, rated rows and mean stars."""
    dated = fact.where(F.col("event_timestamp").isNotNull())
    return dated.groupBy(year_month(F.col("event_timestamp")).alias("year_month")).agg(
        F.count(F.lit(1)).alias("ratings"),
        F.count_distinct("user_id").alias("users"),
        F.count_distinct("item").alias("items"),
        F.count("rating").alias("rated"),
        F.avg(F.col("rating").cast("double")).alias("avg_rating"),
    )


def approx_monthly_reach(fact: DataFrame, rsd: float = APPROX_RSD) -> DataFrame:
    """Per month: exact ratings and HyperLogLog estimates of distinct raters and products."""
    dated = fact.where(F.col("event_timestamp").isNotNull())
    return dated.groupBy(year_month(F.col("event_timestamp")).alias("year_month")).agg(
        F.count(F.lit(1)).alias("ratings"),
        F.approx_count_distinct("user_id", rsd).alias("approx_users"),
        F.approx_count_distinct("item", rsd).alias("approx_items"),
    )


def user_activity_summary(fact: DataFrame) -> DataFrame:
    """Per rater: ratings, distinct items, first and last event, mean stars, active months.

    Ratings are summed up by rater and month, and items listed by rater, in tasks of
    their own. Counting both kinds of distinct values at once would hold every rating three times.
    """
    stars = F.col("rating").cast("double")
    months = fact.groupBy("user_id", year_month(F.col("event_timestamp")).alias("month")).agg(
        F.count("*").alias("ratings"), F.min("event_timestamp").alias("first_event"), F.max("event_timestamp").alias("last_event"),
        F.sum(stars).alias("stars"), F.count(stars).alias("rated"))
    items = fact.select("user_id", "item").distinct()
    both = months.unionByName(items, allowMissingColumns=True)
    return both.groupBy("user_id").agg(
        F.sum("ratings").alias("ratings"),
        F.count("item").alias("items"),
        F.min("first_event").alias("first_event"),
        F.max("last_event").alias("last_event"),
        F.try_divide(F.sum("stars"), F.sum("rated")).alias("avg_rating"),
        F.count("month").alias("active_months"),
    )


def unknown_rated_items(fact: DataFrame, products: DataFrame) -> DataFrame:
    """Rated items that match no product id exactly, with their volume and time span.

    Items are aggregated first, so the anti join sees one row per item.
    """
    per_item = fact.groupBy("item").agg(
        F.count(F.lit(1)).alias("ratings"),
        F.min("event_timestamp").alias("first_event"),
        F.max("event_timestamp").alias("last_event"))
    known = products.select(F.col("asin").alias("item")).where(F.col("item").isNotNull()).distinct()
    return per_item.join(known, on="item", how="left_anti")


def conflicting_ratings(fact: DataFrame) -> DataFrame:
    """Refresh keys (user, item, time; NULL equal to NULL) with two or more distinct ratings.

    Rows are reduced to distinct ``(key, rating)`` pairs before grouping, so
    the collected array is bounded by the number of distinct rating values.
    """
    pairs = fact.where(F.col("rating").isNotNull()).select("user_id", "item", "event_timestamp", "rating").distinct()
    grouped = pairs.groupBy("user_id", "item", "event_timestamp").agg(
        F.count(F.lit(1)).alias("_n"), F.collect_list("rating").alias("_ratings"))
    return grouped.where(F.col("_n") >= 2).select(
        "user_id", "item", "event_timestamp", F.array_sort("_ratings").alias("ratings"))


def late_rating_report(delivered: DataFrame) -> DataFrame:
    """Per load date: rows, and how many were late, early or undated.

    Late: loaded more than 31 days after the end of the event's month.
    Early: loaded before the event's UTC date.
    """
    event_date = F.to_date(epoch_to_timestamp_ntz(F.col("event_timestamp")))
    rows = delivered.select("created_at", event_date.alias("_event_date"))
    late = F.col("created_at") > F.date_add(F.last_day("_event_date"), 31)
    early = F.col("created_at") < F.col("_event_date")
    return rows.groupBy("created_at").agg(
        F.count(F.lit(1)).alias("row_count"),
        F.count_if(F.coalesce(late, F.lit(False))).alias("late_rows"),
        F.count_if(F.coalesce(early, F.lit(False))).alias("early_rows"),
        F.count_if(F.col("_event_date").isNull()).alias("undated_rows"),
    )


def monthly_category_leaders(stats: DataFrame, bridge: DataFrame, categories: DataFrame, k: int = 3) -> DataFrame:
    """Per category and month, the ``k`` best-rated member products.

    The per-group limit runs before the shuffle, so a category holding most
    products forwards only ``k`` rows per task and month.
    """
    members = stats.join(bridge.select(F.col("product_asin").alias("item"), "category_id"), on="item", how="inner")
    ranked = top_k(members, ["category_id", "year_month"], [F.col("avg_exact").desc(), F.col("item").asc()], k)
    named = ranked.join(categories.select("category_id", "category_name"), on="category_id", how="inner")
    return named.select("category_id", "category_name", "year_month", "rn", "item", "avg_rating")


def category_rating_summary(categories: DataFrame, bridge: DataFrame, fact: DataFrame) -> DataFrame:
    """Per category: products, rated products, their ratings and mean rating; zeros when empty."""
    per_item = fact.where(F.col("rating").isNotNull()).groupBy("item").agg(
        F.count(F.lit(1)).alias("_n"), F.sum("rating").alias("_s"))
    members = bridge.where(F.col("product_asin").isNotNull()).select("category_id", F.col("product_asin").alias("item")).distinct()
    joined = members.join(per_item, on="item", how="left")
    per_cat = joined.groupBy("category_id").agg(
        F.count(F.lit(1)).alias("products"),
        F.count("_n").alias("rated_products"),
        F.coalesce(F.sum("_n"), F.lit(0)).cast("long").alias("ratings"),
        F.sum("_s").alias("_sum"),
    )
    out = categories.select("category_id", "category_name").join(per_cat, on="category_id", how="left")
    return out.select(
        "category_id", "category_name",
        F.coalesce(F.col("products"), F.lit(0)).cast("long").alias("products"),
        F.coalesce(F.col("rated_products"), F.lit(0)).cast("long").alias("rated_products"),
        F.coalesce(F.col("ratings"), F.lit(0)).cast("long").alias("ratings"),
        F.try_divide(F.col("_sum").cast("double"), F.col("ratings").cast("double")).alias("avg_rating"),
    )


def best_sales_rank_per_category(ranks: DataFrame, categories: DataFrame, products: DataFrame, k: int = 5) -> DataFrame:
    """Per category, the ``k`` best sales ranks with product titles."""
    pairs = ranks.select("category_id", "product_asin", "rank").distinct()
    ranked = top_k(pairs, ["category_id"],
                   [F.col("rank").asc_nulls_last(), F.col("product_asin").asc_nulls_last()], k, rank_col="position")
    titles = (products.where(F.col("title").isNotNull() & (F.col("title") != ""))
              .groupBy(F.col("asin").alias("product_asin")).agg(F.min("title").alias("title")))
    named = ranked.join(categories.select("category_id", "category_name"), on="category_id", how="inner")
    out = named.join(titles, on="product_asin", how="left")
    return out.select("category_id", "category_name", "position", "product_asin", "rank", "title")


def monthly_category_rating_trend(fact: DataFrame, bridge: DataFrame, categories: DataFrame) -> DataFrame:
    """Per category and month: ratings of member products, rated members and their mean rating.

    Ratings are first reduced to one row per item and month (partial
    aggregation), so the join to the category bridge sees item-months, not
    ratings, and a category holding most products is summed map-side.
    """
    rated = fact.where(F.col("rating").isNotNull() & F.col("event_timestamp").isNotNull())
    per_item = rated.groupBy(year_month(F.col("event_timestamp")).alias("year_month"), "item").agg(
        F.count(F.lit(1)).alias("_n"), F.sum("rating").alias("_s"))
    members = bridge.select(F.col("product_asin").alias("item"), "category_id")
    joined = per_item.join(members, on="item", how="inner")
    trend = joined.groupBy("category_id", "year_month").agg(
        F.sum("_n").cast("long").alias("ratings"),
        F.count(F.lit(1)).alias("rated_products"),
        (F.sum("_s").cast("double") / F.sum("_n")).alias("avg_rating"))
    named = trend.join(categories.select("category_id", "category_name"), on="category_id", how="inner")
    return named.select("category_id", "category_name", "year_month", "ratings", "rated_products", "avg_rating")


def related_product_rating_gap(edges: DataFrame, fact: DataFrame) -> DataFrame:
    """Per related-product edge, the mean rating of both ends and their difference (target minus source).

    Edges whose ends have no ratings keep NULL means. Ratings are reduced to
    one row per item before joining, so a hub product costs one row per edge.
    """
    per_item = fact.where(F.col("rating").isNotNull()).groupBy("item").agg(
        F.count(F.lit(1)).alias("_n"), F.sum("rating").alias("_s"))
    means = per_item.select("item", (F.col("_s").cast("double") / F.col("_n")).alias("_mean"))
    src = means.select(F.col("item").alias("product_asin"), F.col("_mean").alias("product_avg_rating"))
    dst = means.select(F.col("item").alias("related_asin"), F.col("_mean").alias("related_avg_rating"))
    out = edges.join(src, on="product_asin", how="left").join(dst, on="related_asin", how="left")
    return out.select("product_asin", "related_asin", "label", "product_avg_rating", "related_avg_rating",
                      (F.col("related_avg_rating") - F.col("product_avg_rating")).alias("rating_gap"))


# Star values counted in their own columns; anything else counts as out of range.
STAR_VALUES = (1, 2, 3, 4, 5)


def rating_star_distribution(fact: DataFrame) -> DataFrame:
    """Per month, how many ratings gave each star value, and how many were out of range or missing.

    One partial aggregate with a conditional count per star value (no pivot
    pass to discover values, since the star scale is fixed).
    """
    dated = fact.where(F.col("event_timestamp").isNotNull())
    r = F.col("rating")
    stars = [F.count_if(r == F.lit(v)).alias(f"stars_{v}") for v in STAR_VALUES]
    in_range = r.isin([F.lit(v) for v in STAR_VALUES])
    return dated.groupBy(year_month(F.col("event_timestamp")).alias("year_month")).agg(
        F.count(F.lit(1)).alias("ratings"), *stars,
        F.count_if(r.isNotNull() & ~in_range).alias("out_of_range"),
        F.count_if(r.isNull()).alias("missing"))


def late_rating_impact(delivered: DataFrame, k: int = 5) -> DataFrame:
    """Per month and side, how many of the best/worst ``k`` positions changed once late ratings arrived.

    A rating is late when its first delivery came more than 31 days after the
    end of its event month. The month's rankings are computed twice, from the
    ratings delivered on time and from all ratings, and compared position by
    position. Returns ``year_month, side, late_ratings, positions_changed``.
    """
    typed = warehouse.typed_ratings(delivered)
    first = typed.groupBy("user_id", "item", "rating", "event_timestamp").agg(F.min("created_at").alias("first_load"))
    late = F.col("first_load") > F.date_add(F.last_day(F.to_date("event_timestamp")), 31)
    flagged = first.withColumn("late", F.coalesce(late, F.lit(False)))
    on_time = marts.monthly_item_stats(flagged.where(~F.col("late")))
    final = marts.monthly_item_stats(flagged)
    lates = flagged.where(F.col("late") & F.col("rating").isNotNull()).groupBy(
        year_month(F.col("event_timestamp")).alias("year_month")).agg(F.count(F.lit(1)).alias("late_ratings"))

    def ranked(stats: DataFrame, tag: str) -> DataFrame:
        parts = [marts.top_per_month(stats, k, best=best).withColumn("side", F.lit(side))
                 for best, side in ((True, "Top"), (False, "Bottom"))]
        return parts[0].unionByName(parts[1]).select("year_month", "side", "rn", F.col("item").alias(tag))

    both = ranked(on_time, "before").join(ranked(final, "after"), on=["year_month", "side", "rn"], how="full")
    changed = both.groupBy("year_month", "side").agg(
        F.count_if(~F.col("before").eqNullSafe(F.col("after"))).alias("positions_changed"))
    out = changed.join(lates, on="year_month", how="left")
    return out.select("year_month", "side", F.coalesce(F.col("late_ratings"), F.lit(0)).cast("long").alias("late_ratings"),
                      F.col("positions_changed").cast("long"))
