"""Exact medians and quantiles of any number of values, without a task that holds them all."""

from __future__ import annotations

import math
from collections.abc import Callable, Sequence
from fractions import Fraction
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from marquee.session import ensure_checkpoint_dir


def values_at(df: DataFrame, column: Column, ranks: Callable[[int], Sequence[int]]) -> list:
    """The values at the given ranks (from 1) among the ``n`` non-NULL values of ``column``; ``ranks`` gets ``n``.

    Values are counted first, so a frequent one costs as much as a rare one.
    The counts are sorted over all tasks; one total per task tells in which of
    them a rank lies, and only there are counts summed up.
    """
    ensure_checkpoint_dir(df.sparkSession)
    counts = df.select(column.alias("value")).where("value IS NOT NULL").groupBy("value").agg(F.count("*").alias("held"))
    placed = counts.repartitionByRange("value").withColumn("part", F.spark_partition_id()).checkpoint()
    totals = sorted(tuple(r) for r in placed.groupBy("part").agg(F.sum("held")).collect())
    wanted = ranks(sum(held for _, held in totals)) if totals else []
    if not wanted:
        return []
    homes = {}
    for rank in wanted:
        before = 0
        for part, held in totals:
            if rank <= before + held:
                homes[rank] = part, rank - before
                break
            before += held
    upto = F.sum("held").over(Window.partitionBy("part").orderBy("value"))
    summed = placed.where(F.col("part").isin([part for part, _ in homes.values()])).withColumn("upto", upto)
    holds = {rank: (F.col("part") == part) & (F.col("upto") >= rest) & (F.col("upto") - F.col("held") < rest) for rank, (part, rest) in homes.items()}
    found = summed.where(reduce(or_, holds.values())).select("value", *(holds[rank].alias(str(rank)) for rank in holds)).collect()
    return [next(row["value"] for row in found if row[str(rank)]) for rank in wanted]


def median(df: DataFrame, column: Column) -> float | None:
    """The middle value, or the mean of the two in the middle; None without values."""
    middle = values_at(df, column, lambda n: [(n + 1) // 2, n // 2 + 1])
    return sum(middle) / 2 if middle else None


def quantiles(df: DataFrame, column: Column, shares: Sequence[float]) -> list | None:
    """For each share, the smallest value that at least this share of the values doesn't exceed; None without values."""
    return values_at(df, column, lambda n: [max(1, math.ceil(Fraction(str(share)) * n)) for share in shares]) or None
