"""Collapsing integer values into runs of consecutive numbers ('1-3', '5')."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marquee.operators.ids import with_dense_index


def number_ranges(df: DataFrame, value_col: str, by: Sequence[str] = ()) -> DataFrame:
    """Maximal runs of consecutive distinct values within each ``by`` group.

    Returns ``*by, range_start, range_end, range``. Values are deduplicated;
    NULLs are ignored. Within a run, value minus its global position is
    constant, so runs are found by one grouping after a dense numbering of the
    sorted values: no window holds a whole group, however large.
    """
    values = df.select(*by, value_col).where(F.col(value_col).isNotNull()).distinct()
    order = [F.col(c).asc_nulls_first() for c in by] + [F.col(value_col)]
    indexed = with_dense_index(values, order, name="_seq")
    runs = (indexed.groupBy(*by, (F.col(value_col) - F.col("_seq")).alias("_island"))
            .agg(F.min(value_col).alias("range_start"), F.max(value_col).alias("range_end")))
    label = F.when(F.col("range_start") == F.col("range_end"), F.col("range_start").cast("string")).otherwise(
        F.concat_ws("-", F.col("range_start").cast("string"), F.col("range_end").cast("string")))
    return runs.select(*by, "range_start", "range_end", label.alias("range"))
