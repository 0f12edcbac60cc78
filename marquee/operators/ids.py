"""Dense, gap-free row numbers over a total order, without a single-task window.

``row_number()`` over an unpartitioned window moves every row into one task.
Here the rows are range-partitioned on the order, each partition numbers its
rows locally, and a per-partition offset (one number per partition, so bounded
by the partition count, not the data) turns local numbers into global ones.
The numbered rows are checkpointed in the cluster's checkpoint folder so that
counting and numbering see the same partitions.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marquee.session import ensure_checkpoint_dir


def with_dense_index(df: DataFrame, order: Sequence[Column | str], name: str = "index",
                     start: int = 0, num_partitions: int | None = None) -> DataFrame:
    """Add ``name``: ``start``, ``start + 1``, ... following ``order``.

    Ties in ``order`` are numbered in an arbitrary but consistent way; give a
    total order for reproducible numbers.
    """
    spark = df.sparkSession
    ensure_checkpoint_dir(spark)
    n = num_partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    cols = [F.col(c) if isinstance(c, str) else c for c in order]
    tagged = (df.repartitionByRange(n, *cols).sortWithinPartitions(*cols)
              .withColumn("_part", F.spark_partition_id())
              .withColumn("_pos", F.monotonically_increasing_id())
              .checkpoint(eager=True))
    sizes = tagged.groupBy("_part").agg(F.count(F.lit(1)).alias("_n"), F.min("_pos").alias("_first")).collect()
    shifts, offset = [], start
    for row in sorted(sizes, key=lambda r: r["_part"]):
        shifts.append((row["_part"], offset - row["_first"]))
        offset += row["_n"]
    # One row per partition, so small enough to send to every task.
    shifts = F.broadcast(spark.createDataFrame(shifts, "_part int, _shift long"))
    numbered = tagged.join(shifts, "_part").withColumn(name, F.col("_pos") + F.col("_shift"))
    return numbered.select(*df.columns, name)


def assign_new_ids(existing: DataFrame, names: DataFrame, id_col: str, name_col: str,
                   order: Sequence[Column | str] | None = None) -> DataFrame:
    """Keep every existing ``(id, name)`` and give names not yet known consecutive ids.

    New names are numbered after the largest existing id, in ``order`` (by
    default the name, in code-point order). Existing ids never change, so
    rerunning with the same names adds nothing.
    """
    fresh = names.join(existing.select(name_col), on=name_col, how="left_anti")
    top = existing.agg(F.max(id_col)).first()[0]
    start = (top or 0) + 1
    numbered = with_dense_index(fresh, order or [F.col(name_col)], name="_new_id", start=start)
    numbered = numbered.withColumn(id_col, F.col("_new_id").cast(existing.schema[id_col].dataType)).drop("_new_id")
    return existing.unionByName(numbered, allowMissingColumns=True)
