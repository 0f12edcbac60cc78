"""Keyed refresh of a table by a batch, and replay of ordered batches.

A batch replaces every target row whose key equals (NULL equal to NULL) a key
of the batch, then adds the whole batch. Keys need not be unique: a key's rows
are replaced as a group. Replaying ordered batches therefore leaves, for each
key, exactly the rows of the latest batch that contains it; ``latest_by_key``
computes that in one pass instead of one refresh per batch.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def null_safe_match(left: DataFrame, right: DataFrame, keys: Sequence[str]) -> Column:
    """Join condition equating ``keys`` with NULL equal to NULL."""
    cond = None
    for k in keys:
        c = left[k].eqNullSafe(right[k])
        cond = c if cond is None else cond & c
    return cond


def upsert_by_key(target: DataFrame, batch: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Drop target rows whose key occurs in ``batch``, then add the batch.

    The key side is deduplicated first, so a key repeated in the batch (or held
    by a third of all rows) adds no join fan-out. Applying the same batch twice
    gives the same rows as applying it once.
    """
    batch_keys = batch.select(*keys).distinct()
    kept = target.join(batch_keys, null_safe_match(target, batch_keys, keys), "left_anti")
    return kept.unionByName(batch.select(*target.columns))


def latest_by_key(rows: DataFrame, keys: Sequence[str], order_col: str) -> DataFrame:
    """Rows of the latest ``order_col`` value within each key (NULL keys group together).

    Equivalent to applying the batches ``rows.groupBy(order_col)`` one after
    another with ``upsert_by_key``. The latest value per key comes from a
    partial (map-side) aggregate, so a hot key costs no more than a cold one;
    the rows then meet it in a join, which adaptive execution splits when one
    key is skewed.
    """
    latest = rows.groupBy(*keys).agg(F.max(order_col).alias("_latest"))
    cond = null_safe_match(rows, latest, keys) & rows[order_col].eqNullSafe(latest["_latest"])
    return rows.join(latest, cond, "left_semi")
