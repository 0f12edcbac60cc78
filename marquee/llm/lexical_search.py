"""Ranked lexical search: the best documents for each of many queries, by the terms they share.

A document's impact for a term grows with how often the term occurs there,
more slowly each time, and falls with the document's length. Its score for a
query is the sum of its impacts for the query's terms, weighted by rarity.

Queries are searched in batches. Every document folds its impacts for the
batch's terms into a short sketch: each term has a coordinate by hash, which
keeps the largest impact that falls on it. One matrix product looks all
queries up in all sketches; a sum of maxima is never below the true score.
Documents are then scored exactly, highest bound first, until a bound falls
below a score that enough documents have reached.
"""

from __future__ import annotations

import math
from bisect import insort
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from marquee.llm.words import slices, text_bytes, words_of
from marquee.operators.ranking import top_k

# Coordinates of a sketch.
WIDTH = 512

# Text of the queries that are searched in one pass over the documents.
BATCH_BYTES = 1 << 24

_SLICE_BYTES = 1 << 21

# A-Z in lower case; ASCII characters other than letters and digits become spaces.
_TERM_BYTE = np.arange(256, dtype=np.uint8)
_TERM_BYTE[[b for b in range(128) if not chr(b).isalnum()]] = 32
_TERM_BYTE[65:91] += 32


def terms_of(texts: pa.Array | pa.ChunkedArray) -> tuple[pa.Array, np.ndarray]:
    """All terms of a text column in order, and the number of the row that each stands in.

    A term is a longest run of ASCII letters, digits and non-ASCII characters; only A-Z are lower-cased.
    """
    data, offsets = text_bytes(texts)
    data = _TERM_BYTE[data]
    spaced = pa.Array.from_buffers(pa.large_string(), len(offsets) - 1, [None, pa.py_buffer(np.ascontiguousarray(offsets)), pa.py_buffer(data)])
    words = words_of(spaced)
    ends = np.concatenate([[0], np.cumsum(words.ends - words.starts)]).astype(np.int64)
    solid = words.data[words.data != 32]
    return pa.Array.from_buffers(pa.large_string(), len(words), [None, pa.py_buffer(ends), pa.py_buffer(solid)]), words.row


@dataclass
class Batch:
    """Queries by number: how often each of the batch's terms occurs in them."""

    vocabulary: list[str]
    queries: list[dict[int, int]]

    @classmethod
    def of(cls, texts: list[str | None]) -> Batch:
        numbers: dict[str, int] = {}
        terms, rows = terms_of(pa.array(texts, pa.large_string()))
        found: list[Counter] = [Counter() for _ in texts]
        for term, row in zip(terms.to_pylist(), rows.tolist()):
            found[row][numbers.setdefault(term, len(numbers))] += 1
        return cls(list(numbers), [dict(f) for f in found])

    def places(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
        """Terms in each row; and for each row and term of the batch in it: row, term, how often."""
        terms, rows = terms_of(texts)
        known = pc.fill_null(pc.index_in(terms, value_set=pa.array(self.vocabulary, pa.large_string())), -1).to_numpy(zero_copy_only=False)
        size = max(1, len(self.vocabulary))
        places, times = np.unique(rows[known >= 0] * size + known[known >= 0], return_counts=True)
        return np.bincount(rows, minlength=len(texts)), places // size, places % size, times.astype(np.int64)


@dataclass
class Corpus:
    """Documents with a term, all their terms, and how many documents hold each term of a batch."""

    documents: int
    terms: int
    holding: dict[int, int]

    def weight(self, term: int) -> int:
        return math.floor(1000 * math.log((2 * self.documents + 2) / (2 * self.holding.get(term, 0) + 1)))

    def lengths(self, counts: np.ndarray) -> np.ndarray:
        """Length of each document in hundredths of the average, a quarter of it fixed."""
        return np.array([25 + 75 * n * self.documents // self.terms for n in counts.tolist()], np.int64)


def _count(docs: DataFrame, batch: Batch, text_col: str) -> Corpus:
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        documents = terms = 0
        holding = np.zeros(len(batch.vocabulary), np.int64)
        for part in (part for b in batches for part in slices(b, text_col, _SLICE_BYTES)):
            counts, _, found, _ = batch.places(part.column(text_col))
            documents, terms = documents + int((counts > 0).sum()), terms + int(counts.sum())
            holding += np.bincount(found, minlength=len(holding))
        kept = np.flatnonzero(holding)
        yield pa.RecordBatch.from_pydict({"term": [-2, -1, *kept.tolist()], "n": [documents, terms, *holding[kept].tolist()]})

    found = docs.select(text_col).mapInArrow(count, "term long, n long").groupBy("term").agg(F.sum("n").alias("n"))
    sums = {r["term"]: r["n"] for r in found.collect()}  # one row per term of the batch
    return Corpus(sums.pop(-2, 0), sums.pop(-1, 0), sums)


class _Best:
    """The ``k`` best documents so far for one query: highest score first, then smallest id."""

    def __init__(self, k: int):
        self.k, self.rows = k, []

    @property
    def least(self) -> int:
        """A document below this score can't be among the best."""
        return -self.rows[-1][0] if len(self.rows) == self.k else 1

    def add(self, score: int, doc_id) -> None:
        insort(self.rows, (-score, False, 0) if doc_id is None else (-score, True, doc_id))
        del self.rows[self.k:]


def _search(docs: DataFrame, batch: Batch, corpus: Corpus, k: int, width: int, id_col: str, text_col: str) -> DataFrame:
    """The ``k`` best documents of each task for each query: ``query`` (its number), ``id_col``, ``score``."""
    size, n = len(batch.vocabulary), len(batch.queries)
    weights = np.array([corpus.weight(t) for t in range(size)], np.int64)
    coordinate = np.array([xxhash.xxh3_64_intdigest(t) % width for t in batch.vocabulary], np.int64)
    id_type = docs.schema[id_col].dataType

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        asked = np.zeros((n, size), np.int64)
        lookup = np.zeros((width, n))
        for q, terms in enumerate(batch.queries):
            for term, times in terms.items():
                asked[q, term] = times
                lookup[coordinate[term], q] += times
        best, kind = [_Best(k) for _ in range(n)], pa.null()
        for part in (part for b in batches for part in slices(b, text_col, _SLICE_BYTES)):
            counts, row, term, times = batch.places(part.column(text_col))
            impact = weights[term] * (1_000_000_000 * times // (1000 * times + 8 * corpus.lengths(counts)[row]))
            sketch = np.zeros((len(part), width))
            np.maximum.at(sketch, (row, coordinate[term]), impact)
            bounds = (sketch @ lookup).T
            cuts = np.searchsorted(row, np.arange(len(part) + 1))
            ids, kind = part.column(id_col).to_pylist(), part.column(id_col).type
            for q in np.flatnonzero(bounds.max(axis=1) >= [b.least for b in best]).tolist():
                for r in np.argsort(-bounds[q], kind="stable").tolist():
                    if bounds[q, r] < best[q].least:
                        break
                    held = slice(cuts[r], cuts[r + 1])
                    score = int(impact[held] @ asked[q, term[held]])
                    if score >= best[q].least:
                        best[q].add(score, ids[r])
        found = [(q, doc_id if present else None, -score) for q, b in enumerate(best) for score, present, doc_id in b.rows]
        if found:
            query, doc_ids, scores = zip(*found)
            yield pa.RecordBatch.from_arrays([pa.array(query, pa.int64()), pa.array(doc_ids, kind), pa.array(scores, pa.int64())], ["query", id_col, "score"])

    schema = T.StructType([T.StructField("query", T.LongType()), T.StructField(id_col, id_type), T.StructField("score", T.LongType())])
    return docs.select(id_col, text_col).mapInArrow(scan, schema)


def search(docs: DataFrame, queries: DataFrame, k: int = 10, width: int = WIDTH, id_col: str = "doc_id", text_col: str = "text",
           query_id: str = "item_id", query_text: str = "text", batch_bytes: int = BATCH_BYTES) -> DataFrame:
    """The ``k`` documents with the highest scores above 0 for each query: ``query_id``, ``rank``, ``id_col``, ``score``.

    Equal scores are ranked by id, null ids first. Null and empty texts share
    nothing with anything. Repeated queries count once; different texts under
    one query id are searched and ranked separately. Repeated documents each
    take a rank. Other columns are left out, whatever their names.

    Only the queries are sent to all tasks, at most about ``batch_bytes`` of
    their text at a time; each such batch reads the documents twice.
    """
    asked = queries.select(F.col(f"`{query_id}`").alias("id"), F.col(f"`{query_text}`").alias("text")).distinct()
    total = asked.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    batches = -(-total // batch_bytes)
    parts = []
    for number in range(batches):
        rows = asked.where(F.pmod(F.xxhash64("id", "text"), F.lit(batches)) == number).orderBy("id", "text").collect()
        batch = Batch.of([r["text"] for r in rows])
        if not batch.vocabulary:
            continue
        found = _search(docs, batch, _count(docs, batch, text_col), k, width, id_col, text_col)
        names = docs.sparkSession.createDataFrame([(q, r["id"]) for q, r in enumerate(rows)],
                                                  T.StructType([T.StructField("query", T.LongType()), T.StructField(query_id, queries.schema[query_id].dataType)]))
        best = top_k(found, ["query"], [F.col("score").desc(), F.col(id_col).asc_nulls_first()], k, rank_col="rank")
        parts.append(best.join(names, "query").select(query_id, F.col("rank").cast("int").alias("rank"), id_col, "score"))
    if not parts:
        schema = T.StructType([queries.schema[query_id], T.StructField("rank", T.IntegerType()), docs.schema[id_col], T.StructField("score", T.LongType())])
        return docs.sparkSession.createDataFrame([], schema)
    return reduce(DataFrame.unionByName, parts)
