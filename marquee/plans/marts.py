"""Rating marts: monthly averages, best and worst five, and most improved five.

Monthly averages carry their exact sum and count; rankings compare exact
fractions (decimal quotients or cross products), so equal averages tie and the
item id decides, in code-point order. Months are ordered by calendar by
default; ``month_order='text'`` orders the ``YYYY.M`` strings as text instead,
which reproduces the historical ordering where '2013.10' precedes '2013.2'.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from marquee.functions.text import title_or_item
from marquee.functions.time import epoch_to_timestamp_ntz, month_index, year_month
from marquee.operators.ranking import top_k

MONTH_ORDERS = ("calendar", "text")


def _month_key(month_order: str) -> Column:
    if month_order == "calendar":
        return F.col("month_index")
    if month_order == "text":
        return F.col("year_month")
    raise ValueError(f"month_order must be one of {MONTH_ORDERS}, got {month_order!r}")


def monthly_item_stats(fact: DataFrame) -> DataFrame:
    """Per calendar month and item: count, exact sum, average, and sort keys.

    Rows with a NULL rating or time are ignored. Besides the published
    columns, keeps ``month_index`` (calendar key) and ``avg_exact`` (the
    decimal quotient used for exact comparisons).
    """
    rated = fact.where(F.col("rating").isNotNull() & F.col("event_timestamp").isNotNull())
    grouped = rated.groupBy(
        year_month(F.col("event_timestamp")).alias("year_month"),
        "item",
        month_index(F.col("event_timestamp")).alias("month_index"),
    ).agg(F.count(F.lit(1)).alias("rating_count"), F.sum("rating").alias("rating_sum"))
    return with_exact_average(grouped.select(
        "year_month", "item", "rating_count", "rating_sum",
        (F.col("rating_sum").cast("double") / F.col("rating_count")).alias("avg_rating"),
        "month_index",
    ))


def with_exact_average(monthly: DataFrame) -> DataFrame:
    """Add ``avg_exact``, by which monthly averages are ranked."""
    return monthly.withColumn("avg_exact", F.col("rating_sum") / F.col("rating_count"))


def monthly_item_rating(stats: DataFrame) -> DataFrame:
    """Published monthly averages: ``year_month, item, rating_count, rating_sum, avg_rating``."""
    return stats.select("year_month", "item", "rating_count", "rating_sum", "avg_rating")


def top_per_month(stats: DataFrame, k: int = 5, best: bool = True) -> DataFrame:
    """The ``k`` best (or worst) items of each month: ``year_month, rn, item, avg_rating``."""
    avg = F.col("avg_exact").desc() if best else F.col("avg_exact").asc()
    ranked = top_k(stats, ["year_month"], [avg, F.col("item").asc()], k)
    return ranked.select("year_month", "rn", "item", "avg_rating")


def with_title(ranked: DataFrame, products: DataFrame, item_col: str = "item") -> DataFrame:
    """Add ``movie``: the product title, or the item id when the title is NULL, empty or missing.

    A product with several dimension rows repeats the ranked row once per row.
    The ranked side is small (k rows per month), so the dimension is first cut
    down to the ranked items with a semi join; adaptive execution broadcasts
    the item list once its measured size is known, and the dimension is never
    shuffled or broadcast whole.
    """
    items = ranked.select(F.col(item_col).alias("_asin")).distinct()
    dim = products.select(F.col("asin").alias("_asin"), F.col("title").alias("_title"))
    dim = dim.join(items, on="_asin", how="left_semi")
    joined = dim.join(ranked, dim["_asin"] == ranked[item_col], "right")
    return joined.withColumn("movie", title_or_item(F.col("_title"), F.col(item_col))).drop("_asin", "_title")


def top_bottom_five(stats: DataFrame, products: DataFrame, k: int = 5) -> DataFrame:
    """Best and worst ``k`` per month, labelled ``Top n`` / ``Bottom n`` and titled."""
    top = top_per_month(stats, k, best=True).withColumn("label", F.concat(F.lit("Top "), F.col("rn").cast("string")))
    bottom = top_per_month(stats, k, best=False).withColumn("label", F.concat(F.lit("Bottom "), F.col("rn").cast("string")))
    both = top.unionByName(bottom)
    return with_title(both, products).select("label", "movie", "year_month")


def previous_month_stats(stats: DataFrame, month_order: str = "calendar") -> DataFrame:
    """Each item-month with the item's previous rated month (however far back) and its sum and count.

    The window is partitioned by item; an item has at most one row per month,
    so no partition grows with the number of ratings.
    """
    w = Window.partitionBy("item").orderBy(_month_key(month_order))
    prev = stats
    for c in ("year_month", "avg_rating", "rating_sum", "rating_count"):
        prev = prev.withColumn(f"prev_{c}", F.lag(c).over(w))
    return prev


def previous_month_rating(prev_stats: DataFrame) -> DataFrame:
    """Published form: ``year_month, item, avg_rating, prev_year_month, prev_avg_rating``."""
    return prev_stats.select("year_month", "item", "avg_rating", "prev_year_month", "prev_avg_rating")


def _exact_quotient(num: Column, den: Column, groups: int = 3) -> Column:
    """Whole part of ``num / den`` and its next ``18 * groups`` decimals, as numbers that compare in order.

    Two different quotients differ within that many decimals as long as the
    product of their denominators has fewer digits.
    """
    shift = F.lit(10 ** 18).cast("decimal(19,0)")
    digits = [F.call_function("div", num, den).alias("whole")]
    for group in range(groups):
        num = ((num % den).cast("decimal(20,0)") * shift).cast("decimal(38,0)")
        digits.append(F.call_function("div", num, den).alias(f"part{group + 1}"))
    return F.struct(*digits)


def rating_increases(prev_stats: DataFrame) -> DataFrame:
    """Months whose average rose above the previous rated month, with the exact rise.

    ``s/n > s'/n'`` is tested as ``s*n' > s'*n``. The rise
    ``(s*n' - s'*n) / (n*n')``, in ten-thousandths, is kept digit by digit for
    ranking (``increase_exact``). The published double comes from those digits,
    so equal rises are equal doubles. Exact up to four billion ratings per item and month.
    """
    s, n = F.col("rating_sum"), F.col("rating_count").cast("decimal(20,0)")
    ps, pn = F.col("prev_rating_sum"), F.col("prev_rating_count").cast("decimal(20,0)")
    rise = ((s * pn - ps * n) * 10000).cast("decimal(38,0)")
    rose = prev_stats.where(F.col("prev_year_month").isNotNull() & (s * pn > ps * n))
    exact = rose.withColumn("increase_exact", _exact_quotient(rise, (n * pn).cast("decimal(20,0)")))
    amount = F.col("increase_exact.whole") / F.lit(1e4) + F.col("increase_exact.part1") / F.lit(1e22) + F.col("increase_exact.part2") / F.lit(1e40)
    return exact.select("year_month", "item", "prev_year_month", "month_index", amount.alias("increase_amount"), "increase_exact")


def monthly_rating_increases(increases: DataFrame) -> DataFrame:
    """Published form: ``year_month, item, prev_year_month, increase_amount``."""
    return increases.select("year_month", "item", "prev_year_month", "increase_amount")


def best_increase_per_item(increases: DataFrame, month_order: str = "calendar") -> DataFrame:
    """Each item's largest rise; the earliest month wins a tie (bounded per-item window)."""
    w = Window.partitionBy("item").orderBy(F.col("increase_exact").desc(), _month_key(month_order).asc())
    return increases.withColumn("_pick", F.row_number().over(w)).where(F.col("_pick") == 1).drop("_pick")


def top_increases(best: DataFrame, k: int = 5) -> DataFrame:
    """Per month, the ``k`` items whose best rise fell in it and was largest: ``year_month, top_rn, item, increase_amount``."""
    ranked = top_k(best, ["year_month"], [F.col("increase_exact").desc(), F.col("item").asc()], k, rank_col="top_rn")
    return ranked.select("year_month", "top_rn", "item", "increase_amount")


def top_five_increased_rating(stats: DataFrame, products: DataFrame, k: int = 5,
                              month_order: str = "calendar") -> DataFrame:
    """The most-improved mart: ``label`` ('Top n'), ``movie``, ``year_month``."""
    increases = rating_increases(previous_month_stats(stats, month_order))
    ranked = top_increases(best_increase_per_item(increases, month_order), k)
    labelled = ranked.withColumn("label", F.concat(F.lit("Top "), F.col("top_rn").cast("string")))
    return with_title(labelled, products).select("label", "movie", "year_month")


def mart_entries(stats: DataFrame, k: int = 5) -> DataFrame:
    """Entries of both marts before titles are added, one row for each month whose ratings count: ``mart, label, year_month, item, rated_month``.

    A rise also rests on the product's previous rated month.
    """
    top = top_per_month(stats, k).select(F.lit("top_bottom_five").alias("mart"), F.concat(F.lit("Top "), "rn").alias("label"), "year_month", "item", F.array("year_month").alias("months"))
    bottom = top_per_month(stats, k, best=False).select(F.lit("top_bottom_five").alias("mart"), F.concat(F.lit("Bottom "), "rn").alias("label"), "year_month", "item", F.array("year_month").alias("months"))
    best = best_increase_per_item(rating_increases(previous_month_stats(stats)))
    risen = top_increases(best, k).join(best.select("item", "prev_year_month"), "item").select(
        F.lit("top_five_increased_rating").alias("mart"), F.concat(F.lit("Top "), "top_rn").alias("label"), "year_month", "item", F.array("year_month", "prev_year_month").alias("months"))
    return top.unionByName(bottom).unionByName(risen).select("mart", "label", "year_month", "item", F.explode("months").alias("rated_month"))


def trace_entries(entries: DataFrame, delivered: DataFrame) -> DataFrame:
    """For each mart entry and load, how many of the rows behind the entry the load delivered.

    Deliveries are counted per item, month and load before they meet the few entries.
    """
    month = year_month(epoch_to_timestamp_ntz(F.col("event_timestamp")))
    rated = delivered.where("rating IS NOT NULL AND event_timestamp IS NOT NULL")
    counts = rated.groupBy("item", month.alias("rated_month"), "created_at").agg(F.count("*").alias("held"))
    return entries.join(counts, ["item", "rated_month"]).groupBy("mart", "label", "year_month", "item", "created_at").agg(F.sum("held").alias("delivered_rows"))
