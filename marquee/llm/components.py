"""Connected components of a graph given as an edge table, by alternating star contractions."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marquee.session import ensure_checkpoint_dir


def _star(edges: DataFrame, larger_only: bool) -> DataFrame:
    """Link each node's neighbours to the smallest node among them and itself.

    ``larger_only`` moves the larger neighbours; otherwise each node moves
    itself and its smaller neighbours. The smallest neighbour comes from a
    grouped minimum joined back, so a node with very many edges stays spread.
    """
    if larger_only:
        edges = edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
    least = edges.groupBy("a").agg(F.min("b").alias("m")).select("a", F.least("a", "m").alias("m"))
    near = edges.join(least, "a")
    if larger_only:
        moved = near.where(F.col("b") > F.col("a")).select(F.col("b").alias("a"), F.col("m").alias("b"))
    else:
        moved = near.select(F.col("b").alias("a"), F.col("m").alias("b")).unionByName(least.select("a", F.col("m").alias("b")))
    return moved.where(F.col("a") > F.col("b")).distinct()


def components(edges: DataFrame) -> DataFrame:
    """``(node, root)`` for every node of ``edges(a, b)`` that isn't the smallest of its component.

    Nodes are non-null and ordered; ``root`` is the smallest node that can be
    reached. Each round is checkpointed, so a lost executor costs one round.
    The number of rounds grows with the logarithm of the component size.
    """
    ensure_checkpoint_dir(edges.sparkSession)
    edges = edges.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct().checkpoint()
    before = None
    while True:
        state = edges.agg(F.count("*"), F.bit_xor(F.xxhash64("a", "b"))).first()
        if state == before or not state[0]:
            return edges.select(F.col("a").alias("node"), F.col("b").alias("root"))
        before = state
        edges = _star(_star(edges, True), False).checkpoint()
