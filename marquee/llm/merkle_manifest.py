"""A Merkle manifest of a dataset: one digest for all documents, and a proof for each that it belongs.

The documents of a source are the leaves of one tree, in document order; the
sources' roots are the leaves of another, in source order. Every ``FANOUT``
consecutive nodes become the digest of their digests, until one is left.

A tree is cut into superblocks of ``FANOUT ** levels`` neighbouring nodes. A first
pass reduces every superblock to one digest, and those are reduced the same way.
Then each superblock is cogrouped with the outer nodes that its proofs need;
its tasks finish the proofs and fold each received leaf back to the root. So
no task ever holds more than one superblock, however large a source is.
"""

from __future__ import annotations

import hashlib
from collections.abc import Sequence

import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from marquee.session import ensure_checkpoint_dir

FANOUT = 3
LEVELS = 8

# Stands for a node's own digest among its siblings.
OWN = "*"


def leaf_digest(*fields: Column) -> Column:
    """SHA-256, in hex, of a row's fields: each its length in bytes, a colon and its text, or ``-`` if null."""
    texts = [f.cast("string") for f in fields]
    return F.sha2(F.concat(*(F.coalesce(F.concat(F.octet_length(t).cast("string"), F.lit(":"), t), F.lit("-")) for t in texts)), 256)


def fold(digest: str, proof: Sequence[str]) -> str:
    """The root that follows from a leaf's digest and its proof.

    Each level of a proof is the text that is hashed there, with ``*`` in place of the digest from the level below.
    """
    for level in proof:
        digest = _hash(level.replace(OWN, digest))
    return digest


def _hash(text: str) -> str:
    return hashlib.sha256(text.encode()).hexdigest()


def _climb(nodes: list[str], levels: int | None) -> list[list[str]]:
    """The nodes and the rows of digests above them: ``levels`` rows, or all until one node is left."""
    rows = [nodes]
    while len(rows[-1]) > 1 if levels is None else len(rows) <= levels:
        below = rows[-1]
        rows.append([_hash("".join(below[at:at + FANOUT])) for at in range(0, len(below), FANOUT)])
    return rows


def _proofs(rows: list[list[str]], outer: list[str]) -> list[list[str]]:
    """The proof of every node of ``rows[0]``, given the proof of the digest on top."""
    proofs = [outer]
    for nodes in reversed(rows[:-1]):
        inner = []
        for at in range(len(nodes)):
            first = at - at % FANOUT
            siblings = [OWN if i == at else nodes[i] for i in range(first, min(first + FANOUT, len(nodes)))]
            inner.append(["".join(siblings), *proofs[at // FANOUT]])
        proofs = inner
    return proofs


def _placed(nodes: DataFrame, order: Sequence[str], levels: int) -> DataFrame:
    """Add each node's ``index`` in its ``tree``, its superblock ``block`` and the tree's ``total``.

    Rows are sorted over all tasks; what one task holds of a tree is counted
    there, and only these counts are summed up per tree.
    """
    ensure_checkpoint_dir(nodes.sparkSession)
    rows = nodes.repartitionByRange("tree", *order).sortWithinPartitions("tree", *order)
    rows = rows.withColumn("part", F.spark_partition_id()).withColumn("at", F.monotonically_increasing_id()).checkpoint()
    spans = rows.groupBy("tree", "part").agg(F.min("at").alias("first"), F.count("*").alias("held"))
    tree = Window.partitionBy("tree")
    earlier = F.sum("held").over(tree.orderBy("part")) - F.col("held")
    spans = spans.select("tree", "part", (earlier - F.col("first")).alias("shift"), F.sum("held").over(tree).alias("total"))
    placed = rows.join(spans, ["tree", "part"]).withColumn("index", F.col("at") + F.col("shift")).drop("part", "at", "shift")
    return _blocks(placed, levels)


def _blocks(nodes: DataFrame, levels: int) -> DataFrame:
    return nodes.withColumn("block", F.call_function("div", F.col("index"), F.lit(FANOUT ** levels)))


def _layers(nodes: DataFrame, levels: int) -> list[DataFrame]:
    """The placed nodes and the layers of superblock digests above them; in the last, each tree has one node."""
    most = FANOUT ** levels

    def top(block: pd.DataFrame) -> pd.DataFrame:
        block = block.sort_values("index")
        total = int(block["total"].iloc[0])
        digest = _climb(block["digest"].tolist(), None if total <= most else levels)[-1][0]
        return pd.DataFrame({"tree": block["tree"].iloc[:1], "index": block["block"].iloc[:1], "total": [-(-total // most)], "digest": [digest]})

    layers = [nodes]
    while (layers[-1].agg(F.max("total")).first()[0] or 0) > 1 or len(layers) == 1:
        tops = layers[-1].select("tree", "block", "index", "total", "digest").groupBy("tree", "block").applyInPandas(
            top, "tree string, index long, total long, digest string")
        layers.append(_blocks(tops, levels).checkpoint())
    return layers


def _exchange(nodes: DataFrame, outer: DataFrame, levels: int, keep: Sequence[str] = ("tree", "index")) -> DataFrame:
    """Cogroup every superblock with the row of ``outer`` for its digest, and finish the proofs of its nodes.

    Returns the columns ``keep``, ``proof``, ``subroot`` and ``root``; and,
    where a node's ``received`` digest is known, the ``folded_root`` that follows from it.
    """
    most, keep, folds = FANOUT ** levels, list(keep), "received" in nodes.columns

    def finish(block: pd.DataFrame, above: pd.DataFrame) -> pd.DataFrame:
        block = block.sort_values("index")
        rows = _climb(block["digest"].tolist(), None if block["total"].iloc[0] <= most else levels)
        proofs = _proofs(rows, list(above["proof"].iloc[0]))
        done = block[keep].assign(proof=proofs, subroot=above["subroot"].iloc[0], root=above["root"].iloc[0])
        return done.assign(folded_root=list(map(fold, block["received"], proofs))) if folds else done

    made = [T.StructField("proof", T.ArrayType(T.StringType())), *(T.StructField(c, T.StringType()) for c in ("subroot", "root", *["folded_root"] * folds))]
    return nodes.groupBy("tree", "block").cogroup(outer.groupBy("tree", "index")).applyInPandas(finish, T.StructType([*(nodes.schema[c] for c in keep), *made]))


def _prove(layers: list[DataFrame], outer: DataFrame, levels: int, keep: Sequence[str]) -> DataFrame:
    """Carry the proofs of the trees' last nodes, in ``outer``, down to the nodes of the lowest layer."""
    for nodes in reversed(layers[1:-1]):
        outer = _exchange(nodes, outer, levels)
    return _exchange(layers[0], outer, levels, keep)


def prove(docs: DataFrame, id_col: str = "doc_id", source_col: str = "source", leaf_col: str = "leaf",
          received_col: str | None = None, levels: int = LEVELS) -> DataFrame:
    """Each document's place under the dataset's root.

    ``leaf_col`` holds the digests to publish (see ``leaf_digest``);
    ``received_col`` those of the documents as they arrived, by default the
    same. Returns ``id_col``, ``leaf``, ``subroot`` (the root of its source),
    ``root``, ``proof`` (see ``fold``) and ``folded_root``, which equals
    ``root`` only if the received document is the published one.

    A null source comes before all others, and null ids come first in their
    source; rows that share an id are ordered by their digests. No documents
    give no rows. Other columns are left out, whatever their names.
    """
    ensure_checkpoint_dir(docs.sparkSession)
    tree = F.coalesce(F.concat(F.lit("="), F.col(f"`{source_col}`").cast("string")), F.lit(""))
    # Only digests are sorted and exchanged; the texts are read once.
    leaves = docs.select(tree.alias("tree"), F.col(f"`{id_col}`").alias("id"), F.col(f"`{leaf_col}`").alias("digest"),
                         F.col(f"`{received_col or leaf_col}`").alias("received")).checkpoint()
    placed = _placed(leaves, ["id", "digest"], levels).withColumn("id", F.col("id").cast("string"))
    documents = _layers(placed, levels)
    subroots = documents[-1].select(F.lit("").alias("tree"), F.col("tree").alias("source"), "digest")
    sources = _layers(_placed(subroots, ["source"], levels), levels)

    whole = sources[-1].select("tree", "index", F.array().cast("array<string>").alias("proof"), F.lit("").alias("subroot"), F.col("digest").alias("root"))
    outer = _prove(sources, whole, levels, ["source", "digest"])
    outer = outer.select(F.col("source").alias("tree"), F.lit(0).cast("long").alias("index"), "proof", F.col("digest").alias("subroot"), "root").checkpoint()
    proven = _prove(documents, outer, levels, ["id", "digest"])
    return proven.select(F.col("id").cast(docs.schema[id_col].dataType).alias(id_col), F.col("digest").alias("leaf"), "subroot", "root", "proof", "folded_root")
