"""Near duplicates by SimHash, found by meeting in the middle of a Hamming ball.

Two fingerprints within ``max_distance`` bits have a value halfway between
them. Every distinct fingerprint therefore emits all values within half that
distance; fingerprints that meet on a value are linked. One value can be
reached by a bounded number of distinct fingerprints (65 for two bits), so no
group grows with the data, and copies share one fingerprint from the start.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from marquee.llm.components import components
from marquee.llm.words import slices, words_of
from marquee.session import ensure_checkpoint_dir

SEED = 42

_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32


def fingerprints_of(texts: pa.Array | pa.ChunkedArray, shingle: int) -> np.ndarray:
    """A 64-bit SimHash per row: a bit is set if it is set in over half of the shingle hashes."""
    words = words_of(texts)
    counts = words.counts()
    # Single spaces between words, so that every shingle is one slice of the buffer.
    solid = np.zeros(len(words.data) + 1, np.int8)
    solid[words.starts] = 1
    np.add.at(solid, words.ends, -1)
    solid = np.cumsum(solid[:-1], dtype=np.int8).astype(bool)
    keep = solid.copy()
    keep[words.ends[words.ends < len(keep)]] = True
    place = np.concatenate([[0], np.cumsum(keep)])
    text = np.where(solid, _LOWER[words.data], np.uint8(32))[keep].tobytes()

    first = np.concatenate([[0], np.cumsum(counts)])[:-1]
    number = np.where(counts > 0, np.maximum(counts - shingle + 1, 1), 0)
    row = np.repeat(np.arange(len(counts)), number)
    begin = np.arange(len(row)) - np.repeat(np.cumsum(number) - number, number) + first[row]
    end = np.minimum(begin + shingle, first[row] + counts[row]) - 1
    digest = xxhash.xxh64_intdigest
    hashes = np.fromiter((digest(text[a:b], SEED) for a, b in zip(place[words.starts[begin]].tolist(), place[words.ends[end]].tolist())),
                         np.uint64, len(row))

    out = np.zeros(len(counts), np.uint64)
    some = number > 0
    if some.any():
        bits = np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1)
        ones = np.add.reduceat(bits, (np.cumsum(number) - number)[some], axis=0, dtype=np.int32)
        out[some] = np.packbits(2 * ones > number[some, None], axis=1).view(np.uint64).ravel()
    return out


def fingerprints(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", shingle: int = 3) -> DataFrame:
    """``(id, fingerprint)`` of every row over its whole text; no words give fingerprint zero."""
    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows in slices(batch, text_col):
                prints = fingerprints_of(rows.column(text_col), shingle).view(np.int64)
                yield pa.RecordBatch.from_arrays([rows.column(id_col), pa.array(prints)], ["id", "fingerprint"])

    kind = docs.schema[id_col].dataType.simpleString()
    return docs.select(id_col, text_col).mapInArrow(scan, f"id {kind}, fingerprint long")


def near_pairs(prints: DataFrame, max_distance: int = 2) -> DataFrame:
    """Links ``(a, b)`` that join all distinct fingerprints within ``max_distance`` bits (an even number).

    All fingerprints that meet on one value lie within the distance of each
    other, so linking each to the smallest loses no connection.
    """
    if max_distance % 2 or max_distance < 0:
        raise ValueError("max_distance must be even")
    flips = [sum(1 << b for b in bits) for n in range(max_distance // 2 + 1) for bits in combinations(range(64), n)]
    flips = F.array(*[F.lit(x - (1 << 64) if x >= 1 << 63 else x).cast("long") for x in flips])
    # Each row turns into many, so small partitions are not merged here.
    parts = int(prints.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    balls = (prints.select("fingerprint").distinct().repartition(parts).select("fingerprint", F.explode(flips).alias("flip"))
             .select("fingerprint", F.col("fingerprint").bitwiseXOR(F.col("flip")).alias("middle")))
    met = balls.withColumn("least", F.min("fingerprint").over(Window.partitionBy("middle")))
    pairs = met.where("least <> fingerprint").select(F.col("fingerprint").alias("a"), F.col("least").alias("b")).distinct()
    return pairs.where(F.bit_count(F.col("a").bitwiseXOR(F.col("b"))) <= max_distance)


def near_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", shingle: int = 3,
                    max_distance: int = 2) -> DataFrame:
    """``(id_col, fingerprint, component_id)`` of every row of ``docs``.

    ``component_id`` is the smallest id that can be reached over links of at
    most ``max_distance`` differing bits, the row's own included. Words are
    lower-cased in A-Z only; a text with fewer words than a shingle is one
    shingle; null and empty texts have fingerprint zero and link like others.
    A row without an id gets the smallest id of its group, or null.
    """
    ensure_checkpoint_dir(docs.sparkSession)
    prints = fingerprints(docs, id_col, text_col, shingle).checkpoint()
    roots = components(near_pairs(prints, max_distance))
    first = prints.groupBy("fingerprint").agg(F.min("id").alias("first"))
    rooted = (first.join(roots, F.col("fingerprint") == F.col("node"), "left")
              .select("fingerprint", "first", F.coalesce("root", "fingerprint").alias("root")))
    smallest = rooted.groupBy("root").agg(F.min("first").alias("component_id"))
    groups = rooted.join(smallest, "root").select("fingerprint", "component_id")
    return prints.join(groups, "fingerprint").select(F.col("id").alias(id_col), "fingerprint", "component_id")
