"""Cutting passages that earlier documents already hold, found by recompression.

Rounds of recompression name pairs of neighbouring symbols: each round puts
every symbol on a left or right side by its name alone and merges a left
symbol with the right symbol after it. Names are hashes of content, so the
rounds agree across the whole corpus, and equal passages are cut into equal
symbols except near their edges. A run of one repeated symbol never merges;
each of its positions stays a cut.

1. *Reveal*: the words around every cut between top-level symbols get one
   name. Radius and longest symbol are chosen so that every window of
   ``window`` words holds at least one such place whole. Names found in two or
   more documents mark the places where a repeat can be.
2. *Verify*: all windows over those places are compared by longer names, of
   96 bits, so the result is decided window by window, not by symbols.
3. *Cut*: words covered by a window that a smaller document id also has go.

Names travel packed, as the steps between sorted names, grouped into buckets by name. Each
task first settles repeats among its own documents and sends every name once,
so a passage that a third of all documents share doesn't pile up in one
bucket. Buckets follow ``spark.sql.shuffle.partitions``, which should grow with
the data as for any shuffle.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from marquee.llm.words import Words, mix, pair, slices, span_names, words_of
from marquee.operators.ids import with_dense_index

HOME = "__home"
NUMBER = "__number"
ENTRIES = 1 << 21

_PACKED = "bucket long, known boolean, size long, docs binary, names binary, checks binary"
_PACKED_ARROW = pa.schema([("bucket", pa.int64()), ("known", pa.bool_()), ("size", pa.int64()), ("docs", pa.binary()), ("names", pa.binary()), ("checks", pa.binary())])


def symbol_cuts(names: np.ndarray, row: np.ndarray, rounds: int, longest: int) -> np.ndarray:
    """First word of every top-level symbol after ``rounds`` rounds of pair naming within each row.

    Whether a word begins a symbol depends on the ``2 ** (rounds - 1)`` words
    before and after that point only. No symbol exceeds ``longest`` words.
    """
    at, size = np.arange(len(names)), np.ones(len(names), np.int64)
    for turn in range(rounds):
        left = (mix(names + np.uint64(turn + 1)) & np.uint64(1)).astype(bool)
        merge = np.flatnonzero(left[:-1] & ~left[1:] & (size[:-1] + size[1:] <= longest) & (row[at[:-1]] == row[at[1:]]))
        names = names.copy()
        names[merge] = pair(names[merge], names[merge + 1])
        size[merge] += size[merge + 1]
        keep = np.ones(len(at), bool)
        keep[merge + 1] = False
        at, names, size = at[keep], names[keep], size[keep]
    return at


def _shape(window: int) -> tuple[int, int, int]:
    """Rounds, radius of the words around a cut, and longest symbol for windows of ``window`` words."""
    rounds = (window // 3).bit_length()
    radius = 1 << (rounds - 1)
    return rounds, radius, window - 2 * radius + 1


def _places(words: Words, names: np.ndarray, window: int) -> tuple[np.ndarray, np.ndarray]:
    """Where the words around each cut begin, and their names."""
    rounds, radius, longest = _shape(window)
    around = span_names(names, 2 * radius)
    at = symbol_cuts(names, words.row, rounds, longest) - radius
    at = at[(at >= 0) & (at < len(around))]
    at = at[words.row[at] == words.row[at + 2 * radius - 1]]
    return at, around[at]


def _covered(starts: np.ndarray, length: int, n: int) -> np.ndarray:
    """Which of ``n`` items lie in a run of ``length`` from one of ``starts``."""
    steps = np.zeros(n + 1, np.int64)
    np.add.at(steps, starts, 1)
    np.add.at(steps, np.minimum(starts + length, n), -1)
    return np.cumsum(steps[:n]) > 0


def _repeats(docs: np.ndarray, names: np.ndarray, checks: np.ndarray, both: bool) -> tuple[np.ndarray, ...]:
    """Each name once with its smallest document and its check, then the entries that repeat another document's name.

    Names are equal only if their checks are too. ``both``: the smallest document counts as repeating too.
    """
    order = np.argsort(names)
    if ((names[order][1:] == names[order][:-1]) & (checks[order][1:] != checks[order][:-1])).any():
        order = np.lexsort((checks, names))
    docs, names, checks = docs[order], names[order], checks[order]
    new = np.ones(len(names), bool)
    new[1:] = (names[1:] != names[:-1]) | (checks[1:] != checks[:-1])
    start, group = np.flatnonzero(new), np.cumsum(new) - 1
    if not len(start):
        return docs, names, checks, docs, names
    low = np.minimum.reduceat(docs, start)
    again = (np.maximum.reduceat(docs, start) > low)[group] if both else docs > low[group]
    return low, names[start], checks[start], docs[again], names[again]


def _press(values: np.ndarray) -> bytes:
    """Compress numbers as the steps between them, byte by byte; steps between sorted names begin with zeros."""
    steps = np.diff(values, prepend=values.dtype.type(0))
    return pa.compress(steps.view(np.uint8).reshape(len(values), -1).T.tobytes(), codec="zstd", asbytes=True)


def _unpress(packed: bytes, size: int, kind: type) -> np.ndarray:
    width = np.dtype(kind).itemsize
    parts = np.frombuffer(pa.decompress(packed, size * width, codec="zstd", asbytes=True), np.uint8).reshape(width, size)
    return np.cumsum(np.ascontiguousarray(parts.T).view(kind).ravel(), dtype=kind)


def _pack(docs: np.ndarray, names: np.ndarray, bucket: np.ndarray, checks: np.ndarray | None = None) -> Iterator[dict]:
    """One row for each bucket; entries without checks are known to repeat."""
    known = checks is None
    checks = np.zeros(len(names), np.uint32) if known else checks
    if (np.diff(bucket) < 0).any():
        order = np.argsort(bucket, kind="stable")
        docs, names, bucket, checks = docs[order], names[order], bucket[order], checks[order]
    cuts = [0, *(np.flatnonzero(np.diff(bucket)) + 1), len(bucket)]
    for a, b in zip(cuts, cuts[1:]):
        if b > a:
            yield {"bucket": int(bucket[a]), "known": known, "size": b - a, "names": _press(names[a:b]), "checks": _press(checks[a:b]),
                   "docs": pa.compress(docs[a:b].tobytes(), codec="zstd", asbytes=True)}


def _unpack(rows: pa.Table) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    docs, names, checks = [np.zeros(0, np.int64)], [np.zeros(0, np.uint64)], [np.zeros(0, np.uint32)]
    for row in rows.to_pylist():
        names.append(_unpress(row["names"], row["size"], np.uint64))
        checks.append(_unpress(row["checks"], row["size"], np.uint32))
        docs.append(np.frombuffer(pa.decompress(row["docs"], 8 * row["size"], codec="zstd"), np.int64))
    return np.concatenate(docs), np.concatenate(names), np.concatenate(checks)


def _send(found: Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]], both: bool, buckets: int, homes: int) -> Iterator[pa.RecordBatch]:
    """Settle repeats among the entries of one task; send each name once, and what is known to repeat to its home."""
    def packed(entries):
        docs, names, checks, repeated, again = _repeats(*map(np.concatenate, zip(*entries)), both)
        # Names are sorted, so buckets of equal ranges of names need no further sort.
        rows = [*_pack(docs, names, (names // np.uint64((1 << 64) // buckets + 1)).astype(np.int64), checks),
                *_pack(repeated, again, repeated % homes)]
        return pa.RecordBatch.from_pylist(rows, _PACKED_ARROW)

    entries, held = [], 0
    for entry in found:
        entries.append(entry)
        held += len(entry[0])
        if held >= ENTRIES:
            yield packed(entries)
            entries, held = [], 0
    if held:
        yield packed(entries)


def _meet(packed: DataFrame, both: bool, homes: int) -> DataFrame:
    """Compare names over the whole corpus; return those that repeat, packed by home of the document."""
    def settle(rows: pa.Table) -> pa.Table:
        known = rows.column("known")
        *_, docs, names = _repeats(*_unpack(rows.filter(pc.invert(known))), both)
        settled = _unpack(rows.filter(known))
        docs, names = np.concatenate([docs, settled[0]]), np.concatenate([names, settled[1]])
        return pa.Table.from_pylist(list(_pack(docs, names, docs % homes)), _PACKED_ARROW)

    met = packed.groupBy("bucket").applyInArrow(settle, _PACKED)
    return met.withColumnRenamed("bucket", HOME)


def _keys(docs: np.ndarray, names: np.ndarray) -> np.ndarray:
    return pair(docs.view(np.uint64), names)


def _marked(keys: np.ndarray, repeats: np.ndarray) -> np.ndarray:
    """Which (document, name) keys are among the sorted keys ``repeats``."""
    if not len(repeats):
        return np.zeros(len(keys), bool)
    return repeats[np.minimum(np.searchsorted(repeats, keys), len(repeats) - 1)] == keys


def _ids(rows: pa.Table | pa.RecordBatch, id_col: str, words: Words) -> tuple[np.ndarray, np.ndarray]:
    """Document id of each word, and whether it has one."""
    ids = rows.column(id_col)
    known = pc.is_valid(ids).to_numpy(zero_copy_only=False) if isinstance(ids, pa.Array) else pc.is_valid(ids).to_numpy()
    ids = pc.fill_null(ids.cast(pa.int64()), 0)
    ids = ids.to_numpy(zero_copy_only=False) if isinstance(ids, pa.Array) else ids.to_numpy()
    return ids[words.row], known[words.row]


def _reveal(id_col: str, text_col: str, window: int, buckets: int, homes: int) -> Callable:
    def places(batches):
        for batch in batches:
            for rows in slices(batch, text_col):
                words = words_of(rows.column(text_col))
                at, names = _places(words, words.names(), window)
                ids, known = _ids(rows, id_col, words)
                at, names = at[known[at]], names[known[at]]
                # A first sieve: chance meetings are told apart later.
                yield ids[at], names, np.zeros(len(at), np.uint32)

    return lambda batches: _send(places(batches), True, buckets, homes)


def _verify(id_col: str, text_col: str, window: int, buckets: int, homes: int) -> Callable:
    radius = _shape(window)[1]

    def windows(docs, repeats):
        theirs, repeated, _ = _unpack(repeats)
        repeats = np.unique(_keys(theirs, repeated))
        docs = docs.filter(pc.is_in(docs.column(id_col).cast(pa.int64()), pa.array(np.unique(theirs))))
        for rows in slices(docs, text_col) if len(docs) else ():
            words = words_of(rows.column(text_col))
            names = words.names()
            at, around = _places(words, names, window)
            ids, known = _ids(rows, id_col, words)
            at = at[_marked(_keys(ids[at], around), repeats) & known[at]]
            whole = span_names(names, window)
            near = _covered(np.maximum(at - (window - 2 * radius), 0), window - 2 * radius + 1, len(names))[:len(whole)]
            start = np.flatnonzero(near)
            start = start[words.row[start] == words.row[start + window - 1]]
            checks = span_names(mix(names), window)[start] if len(start) else whole[start]
            yield ids[start], whole[start], (checks >> np.uint64(32)).astype(np.uint32)

    def send(docs: pa.Table, repeats: pa.Table) -> pa.Table:
        found = windows(docs, repeats) if len(repeats) else iter(())
        return pa.Table.from_batches(_send(found, False, buckets, homes), _PACKED_ARROW)

    return send


def _cut(id_col: str, text_col: str, window: int) -> Callable:
    def rows_without(rows: pa.Table, repeats: np.ndarray) -> pa.Table:
        words = words_of(rows.column(text_col))
        gone = np.zeros(len(words), bool)
        if len(repeats):
            whole = span_names(words.names(), window)
            ids, known = _ids(rows, id_col, words)
            start = np.arange(len(whole))
            start = start[(words.row[start] == words.row[start + window - 1]) & known[start]] if len(whole) else start
            gone = _covered(start[_marked(_keys(ids[start], whole[start]), repeats)], window, len(words))
        n_rows = len(words.offsets) - 1
        text = rows.column(text_col)
        if gone.any():
            # A removed word goes with the white space after it.
            stop = np.minimum(np.append(words.starts[1:], len(words.data)), words.offsets[words.row + 1])
            steps = np.zeros(len(words.data) + 1, np.int8)
            steps[words.starts[gone]] += 1
            np.add.at(steps, stop[gone], -1)
            keep = np.cumsum(steps[:-1], dtype=np.int8) == 0
            offsets = np.concatenate([[0], np.cumsum(keep)])[words.offsets]
            cut = pa.LargeStringArray.from_buffers(n_rows, pa.py_buffer(offsets.astype(np.int64)), pa.py_buffer(words.data[keep].tobytes()))
            text = pc.if_else(pc.is_valid(text), cut, pa.scalar(None, pa.large_string()))
        if isinstance(text, pa.Array):
            text = pa.chunked_array([text])
        rows = rows.set_column(rows.column_names.index(text_col), text_col, text.cast(rows.schema.field(text_col).type))
        rows = rows.append_column("n_words", pa.array(words.counts(), pa.int64()))
        return rows.append_column("n_removed", pa.array(np.bincount(words.row[gone], minlength=n_rows), pa.int64()))

    def cut(docs: pa.Table, repeats: pa.Table) -> pa.Table:
        docs = docs.drop_columns([HOME])
        repeats = np.unique(_keys(*_unpack(repeats)[:2]))
        return pa.concat_tables(rows_without(rows, repeats) for rows in (slices(docs, text_col) if len(docs) else [docs]))

    return cut


def remove_repeated_passages(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", window: int = 13) -> DataFrame:
    """Cut every word covered by a run of ``window`` words that also starts in a document with a smaller id.

    Windows are judged on the input, not on what is left. Returns the rows of
    ``docs`` with the text cut, plus ``n_words`` (before) and ``n_removed``;
    input columns of these two names are replaced. The white space between
    kept words stays as it was.

    Ids may be of any type that can be sorted; those that aren't whole numbers
    are numbered in their order first. A null text stays null and counts no words. Rows without an id are kept
    whole and take nothing from others. Rows that repeat an id count as one
    document. Texts shorter than a window are never cut.
    """
    if window < 3:
        raise ValueError("window must be at least 3 words")
    spark = docs.sparkSession
    parts = int(spark.conf.get("spark.sql.shuffle.partitions"))
    # Packed rows number up to buckets times homes; an odd number of homes spreads evenly stepped ids.
    buckets, homes = parts, 2 * parts + 1
    docs = docs.drop("n_words", "n_removed")
    if not isinstance(docs.schema[id_col].dataType, T.IntegralType):
        numbers = with_dense_index(docs.select(id_col).where(F.col(id_col).isNotNull()).distinct(), [id_col], NUMBER)
        return remove_repeated_passages(docs.join(numbers, id_col, "left"), NUMBER, text_col, window).select(*docs.columns, "n_words", "n_removed")
    fields = T.StructType([T.StructField(f.name, f.dataType, True) for f in docs.schema]
                          + [T.StructField("n_words", T.LongType()), T.StructField("n_removed", T.LongType())])
    settings = (id_col, text_col, window)

    at_home = docs.withColumn(HOME, F.coalesce(F.pmod(F.col(id_col).cast("long"), F.lit(homes)),
                                               F.pmod(F.xxhash64(text_col), F.lit(homes)))).groupBy(HOME)
    places = docs.select(id_col, text_col).mapInArrow(_reveal(*settings, buckets, homes), _PACKED)
    near = at_home.cogroup(_meet(places, True, homes).groupBy(HOME))
    windows = near.applyInArrow(_verify(*settings, buckets, homes), _PACKED)
    repeats = at_home.cogroup(_meet(windows, False, homes).groupBy(HOME))
    return repeats.applyInArrow(_cut(*settings), fields)
