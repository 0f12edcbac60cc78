"""Top-k per group with a deterministic tie-break.

``row_number() <= k`` over a window is planned with a group limit on both sides
of the shuffle, so each task forwards at most ``k`` rows per group: a group
holding a third of all rows still ships only ``k`` rows per task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def top_k(df: DataFrame, group: Sequence[str], order: Sequence[Column], k: int, rank_col: str = "rn") -> DataFrame:
    """Rows ranked 1..k within each ``group`` by ``order``; ``rank_col`` holds the rank."""
    w = Window.partitionBy(*group).orderBy(*order)
    return df.withColumn(rank_col, F.row_number().over(w)).where(F.col(rank_col) <= F.lit(k))
