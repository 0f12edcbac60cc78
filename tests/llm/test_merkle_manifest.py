"""Merkle proofs against a plain-Python tree that is built in one piece."""

import hashlib
from collections import Counter

import pytest
from pyspark.sql import functions as F

from marquee.llm import merkle_manifest


def digest(*parts):
    return hashlib.sha256("".join(parts).encode()).hexdigest()


def leaf(*fields):
    return digest(*("-" if f is None else f"{len(str(f).encode())}:{f}" for f in fields))


def tree(nodes):
    """The root of a list of digests, and for each its siblings level by level."""
    siblings, place = [[] for _ in nodes], list(range(len(nodes)))
    while len(nodes) > 1:
        for i, at in enumerate(place):
            first = at - at % 3
            siblings[i] += [nodes[j] for j in range(first, min(first + 3, len(nodes))) if j != at]
        nodes, place = [digest(*nodes[i:i + 3]) for i in range(0, len(nodes), 3)], [at // 3 for at in place]
    return nodes[0], siblings


def proofs(docs):
    """``(id, leaf, source's root, root, siblings)`` of each ``(id, source, text)``."""
    by_source = {}
    for doc_id, source, text in docs:
        by_source.setdefault(source, []).append((doc_id is not None, doc_id or 0, leaf(doc_id, source, text), doc_id))
    sources = sorted(by_source, key=lambda s: (s is not None, (s or "").encode()))
    trees = {s: tree([row[2] for row in sorted(by_source[s], key=lambda r: r[:3])]) for s in sources}
    root, outer = tree([trees[s][0] for s in sources])
    return Counter((row[3], row[2], trees[s][0], root, digest(*inner, *above))
                   for s, above in zip(sources, outer) for row, inner in zip(sorted(by_source[s], key=lambda r: r[:3]), trees[s][1]))


def proven(spark, docs, levels):
    df = spark.createDataFrame(docs, "doc_id long, source string, text string")
    # Columns called like those of the result or of the work in between are ignored.
    for name in ("root", "tree", "index", "proof", "digest", "total"):
        df = df.withColumn(name, F.lit(1))
    df = df.withColumn("leaf", merkle_manifest.leaf_digest(F.col("doc_id"), F.col("source"), F.col("text")))
    out = merkle_manifest.prove(df.repartition(4), levels=levels)
    assert out.where("folded_root <> root OR folded_root IS NULL").count() == 0
    siblings = F.replace(F.array_join("proof", ""), F.lit("*"), F.lit(""))
    return Counter(tuple(r) for r in out.select("doc_id", "leaf", "subroot", "root", F.sha2(siblings, 256)).collect())


@pytest.mark.parametrize("levels", [1, 2, 8])
def test_proofs_equal_those_of_a_tree_built_in_one_piece(spark, levels):
    docs = [(i * 7 % 41, "hot", f"text {i}") for i in range(41)] + [(100 + i, f"s{i}", "x") for i in range(4)] + [(200 + i, "é", None) for i in range(3)]
    docs += [(300, None, "no source"), (301, "", "empty source"), (None, "odd", "no id"), (5, "odd", "a"), (5, "odd", "b"), (5, "odd", "b"), ((1 << 62) + 1, "odd", "")]
    assert proven(spark, docs, levels) == proofs(docs)


def test_one_document_is_its_own_root(spark):
    docs = [(1, "a", "only")]
    assert proven(spark, docs, 8) == proofs(docs) == Counter([(1, leaf(1, "a", "only"), *[leaf(1, "a", "only")] * 2, digest())])


def test_no_documents_give_no_rows(spark):
    assert not proven(spark, [], 2)


def test_changed_documents_do_not_fold_to_the_root(spark):
    df = spark.range(20).select(F.col("id").alias("doc_id"), (F.col("id") % 2).cast("string").alias("source"), F.sha2(F.col("id").cast("string"), 256).alias("leaf"))
    df = df.withColumn("received", F.when(F.col("doc_id") == 7, F.sha2(F.lit("changed"), 256)).otherwise(F.col("leaf")))
    out = merkle_manifest.prove(df, received_col="received", levels=1)
    assert [r.doc_id for r in out.where("folded_root <> root").collect()] == [7]
