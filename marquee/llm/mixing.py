"""Mixing sources to target weights by Pareto order sampling.

A source's target, over its size, says how often its documents are wanted.
Whole copies are certain. The rest is a sample with unequal probabilities:
every document gets random odds divided by its inclusion odds, and the
smallest quotients win until the source's remaining words are used up. The
winners are found from totals over narrow bands of the quotient, so no source
is ever sorted in one task, and what remains is one cut point per source.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from marquee.llm.words import WORD
from marquee.session import ensure_checkpoint_dir

BANDS = 1 << 16

# Sources up to this number are broadcast; their names are taken to be short.
MOST_SENT = 1 << 16


def source_targets(sizes: DataFrame, weights: tuple[float, ...] = (1, 2, 3), most_copies: float = 3) -> DataFrame:
    """``(source, source_size, target)``: how many words to take from each source of ``sizes(source, size)``.

    Sources in code-point order, null last, take ``weights`` in turn and share
    the total of all sizes. No target exceeds ``most_copies`` times its
    source; what is cut off is shared again by weight. Sources fill up in the
    order of size over weight, so the final level follows from running totals
    over one row per source.
    """
    totals = sizes.groupBy("source").agg(F.sum("size").alias("source_size"))
    place = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1
    weight = F.element_at(F.array(*[F.lit(float(w)) for w in weights]), (place % len(weights) + 1).cast("int"))
    full = Window.orderBy(F.col("fills_at"), F.col("source").asc_nulls_last())
    before, onward = full.rowsBetween(Window.unboundedPreceding, -1), full.rowsBetween(0, Window.unboundedFollowing)
    ranked = (totals.withColumn("weight", weight).withColumn("limit", most_copies * F.col("source_size"))
              .withColumn("fills_at", F.col("limit") / F.col("weight")))
    # The level if this source and all that fill later are below their limits.
    level = (F.sum("source_size").over(Window.partitionBy()) - F.coalesce(F.sum("limit").over(before), F.lit(0.0))) / F.sum("weight").over(onward)
    whole = full.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    level = ranked.withColumn("level", level).withColumn(
        "level", F.first(F.when(F.col("level") <= F.col("fills_at"), F.col("level")), ignorenulls=True).over(whole))
    share = F.least("limit", F.coalesce(F.col("weight") * F.col("level"), F.col("limit")))
    return level.select("source", "source_size", share.cast("double").alias("target"))


def _quotient(id_col: str, seed: int) -> Column:
    """Random odds over inclusion odds, squeezed from (0, infinity) into (0, 1)."""
    u = (F.shiftrightunsigned(F.xxhash64(F.lit(seed), F.col(id_col)), 11) + 0.5) / float(1 << 53)
    p = F.greatest(F.lit(1e-9), F.least(F.lit(1 - 1e-9), F.col("rest") * F.col("preference") / F.greatest(F.lit(1e-9), F.col("preferred"))))
    odds = u / (1 - u) * (1 - p) / p
    return odds / (1 + odds)


def mix(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", source_col: str = "source",
        weights: tuple[float, ...] = (1, 2, 3), most_copies: int = 3, length_power: float = -0.5, seed: int = 0) -> DataFrame:
    """``docs`` with ``size``, ``source_size``, ``target`` and ``copies``, how often the mix takes the document.

    ``size`` counts words. Inclusion odds follow ``size ** length_power``:
    below zero, extra copies go to shorter documents more often and so cover
    more of them. A source's taken words differ from its target by half a
    document at most. The same input and ``seed`` give the same mix.

    Null and empty texts have size 0 and are taken as often as whole copies
    say. Rows that repeat an id are decided alike, and so are rows without one
    that repeat a text. Input columns with the names of the four results are replaced.
    """
    ensure_checkpoint_dir(docs.sparkSession)
    results = ("size", "source_size", "target", "copies")
    size = F.coalesce(F.regexp_count(text_col, F.lit(WORD)), F.lit(0)).cast("long")
    # Rows without an id are told apart by their texts.
    key = F.coalesce(F.col(id_col).cast("string"), F.concat(F.lit("text "), F.xxhash64(text_col)))
    sizes = docs.select(key.alias("id"), F.col(source_col).alias("source"), size.alias("size")).checkpoint()
    preference = F.pow(F.greatest("size", F.lit(1)).cast("double"), F.lit(length_power))

    targets = source_targets(sizes, weights, most_copies)
    preferred = sizes.groupBy("source").agg(F.sum(preference * F.col("size")).alias("preferred"))
    sources = (targets.join(preferred.withColumnRenamed("source", "s"), F.col("source").eqNullSafe(F.col("s"))).drop("s")
               .withColumn("whole", F.coalesce(F.floor(F.try_divide("target", "source_size")), F.lit(0)).cast("int"))
               .withColumn("rest", F.col("target") - F.col("whole") * F.col("source_size"))
               .withColumnRenamed("source", "s").checkpoint())

    ranked = (sizes.where("size > 0").join(sources, F.col("source").eqNullSafe(F.col("s"))).withColumn("preference", preference)
              .select("s", "id", "size", "rest", _quotient("id", seed).alias("q")).withColumn("band", F.floor(F.col("q") * BANDS)))
    bands = ranked.groupBy("s", "band", "rest").agg(F.sum("size").alias("words"))
    bands = bands.withColumn("before", F.sum("words").over(Window.partitionBy("s").orderBy("band")) - F.col("words"))
    edge = bands.where("before <= rest and before + words > rest").select(F.col("s").alias("s2"), F.col("band").alias("band2"), "before")
    near = ranked.join(edge, F.col("s").eqNullSafe(F.col("s2")) & (F.col("band") == F.col("band2")))
    running = F.col("before") + F.sum("size").over(Window.partitionBy("s", "band").orderBy("q", "id").rowsBetween(Window.unboundedPreceding, 0))
    cuts = (near.withColumn("middle", running - F.col("size") / 2).groupBy("s")
            .agg(F.min("band").alias("cut_band"), F.max(F.when(F.col("middle") <= F.col("rest"), F.col("q"))).alias("cut"))
            .select(F.col("s").alias("s2"), F.coalesce("cut", F.col("cut_band") / float(BANDS)).alias("cut"), F.lit(True).alias("sampled")))
    sources = sources.join(cuts, F.col("s").eqNullSafe(F.col("s2")), "left").drop("s2").checkpoint()

    keep = [c for c in docs.columns if c not in results]
    rows = F.struct(*[F.col(f"`{c}`") for c in keep]).alias("row")
    # One short row per source: sent to all tasks if there are few, so that no text is shuffled.
    if sources.count() <= MOST_SENT:
        sources = F.broadcast(sources)
    taken = (docs.select(rows, key.alias("id"), F.col(source_col).alias("source"), size.alias("size"))
             .join(sources, F.col("source").eqNullSafe(F.col("s")), "left").withColumn("preference", preference))
    extra = F.when(F.col("sampled") & (F.col("size") > 0) & (_quotient("id", seed) <= F.col("cut")), 1).otherwise(0)
    return taken.select("row.*", "size", "source_size", "target", (F.col("whole") + extra).alias("copies"))
