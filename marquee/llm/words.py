"""Words of whole Arrow text columns as NumPy arrays, and 64-bit names for runs of words.

A word is a longest run of bytes other than space, tab, line feed, vertical
tab, form feed and carriage return. Names are hashes of content alone, so
equal runs get equal names in every task without any exchange.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

WORD = r"[^\x20\x09-\x0D]+"

SLICE_BYTES = 1 << 19

# Words of more bytes are named by a digest: sums of powers repeat for some long words that are made of two letters.
LONG_WORD = 256

_SPACE = np.zeros(256, bool)
_SPACE[[0x20, 0x09, 0x0A, 0x0B, 0x0C, 0x0D]] = True

_ODD = np.uint64(0x9E3779B97F4A7C15)
_INVERSE = np.uint64(pow(int(_ODD), -1, 1 << 64))


def mix(x: np.ndarray) -> np.ndarray:
    """Spread every input bit over all 64 output bits (the splitmix64 finaliser)."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


@lru_cache(maxsize=4)
def _powers(base: int, most: int) -> np.ndarray:
    return np.multiply.accumulate(np.full(most, base, np.uint64))


_BYTE = mix(np.arange(1, 257, dtype=np.uint64) * _ODD)


def pair(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Name of the ordered pair of two names."""
    return mix(a * _ODD + b)


@dataclass
class Words:
    """Word ``i`` is ``data[starts[i]:ends[i]]`` of row ``row[i]``; row ``r`` is ``data[offsets[r]:offsets[r + 1]]``."""

    data: np.ndarray
    offsets: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    row: np.ndarray

    def __len__(self) -> int:
        return len(self.starts)

    def counts(self) -> np.ndarray:
        """Words of each row."""
        return np.bincount(self.row, minlength=len(self.offsets) - 1)

    def names(self) -> np.ndarray:
        """A 64-bit name for each word, equal for equal words."""
        n = len(self.data)
        if not len(self):
            return np.zeros(0, np.uint64)
        most = max(SLICE_BYTES, 1 << n.bit_length())
        sums = np.zeros(n + 1, np.uint64)
        np.cumsum(_BYTE[self.data] * _powers(int(_ODD), most)[:n], out=sums[1:])
        names = mix((sums[self.ends] - sums[self.starts]) * _powers(int(_INVERSE), most)[self.starts])
        for i in np.flatnonzero(self.ends - self.starts > LONG_WORD):
            names[i] = int.from_bytes(hashlib.blake2b(self.data[self.starts[i]:self.ends[i]].tobytes(), digest_size=8).digest(), "little")
        return names


def text_bytes(texts: pa.Array | pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray]:
    """UTF-8 bytes of a text column and where each row begins; nulls are empty."""
    if isinstance(texts, pa.ChunkedArray):
        texts = pa.concat_arrays(texts.chunks) if texts.num_chunks else pa.array([], pa.string())
    texts = pc.fill_null(texts.cast(pa.large_string()), "")
    _, offsets, data = texts.buffers()
    if not len(texts):
        return np.zeros(0, np.uint8), np.zeros(1, np.int64)
    offsets = np.frombuffer(offsets, np.int64)[texts.offset:texts.offset + len(texts) + 1]
    data = np.frombuffer(data, np.uint8) if data is not None and data.size else np.zeros(0, np.uint8)
    return data[offsets[0]:offsets[-1]], offsets - offsets[0]


def words_of(texts: pa.Array | pa.ChunkedArray) -> Words:
    """Split every row of a text column into words; no word crosses a row."""
    data, offsets = text_bytes(texts)
    solid = ~_SPACE[data]
    first, last = solid.copy(), solid.copy()
    first[1:] &= ~solid[:-1]
    last[:-1] &= ~solid[1:]
    inner = offsets[(offsets > 0) & (offsets < len(data))]
    first[inner] = solid[inner]
    last[inner - 1] = solid[inner - 1]
    starts = np.flatnonzero(first)
    return Words(data, offsets, starts, np.flatnonzero(last) + 1,
                 np.searchsorted(offsets, starts, side="right") - 1)


def span_names(names: np.ndarray, length: int) -> np.ndarray:
    """Names of all runs of ``length`` consecutive names, put together from pairs of shorter runs."""
    count = len(names) - length + 1
    if count <= 0:
        return np.zeros(0, np.uint64)
    whole, covered, size = None, 0, 1
    while size <= length:
        if length & size:
            part = names[covered:covered + count]
            whole = part if whole is None else pair(whole, part)
            covered += size
        names = pair(names[:-size], names[size:])
        size *= 2
    return whole


def slices(batch: pa.RecordBatch | pa.Table, text: str, most: int = SLICE_BYTES) -> Iterator[pa.RecordBatch | pa.Table]:
    """Cut a batch into runs of rows with about ``most`` bytes of text each, to bound memory."""
    lengths = pc.fill_null(pc.binary_length(batch.column(text)), 0).to_numpy(zero_copy_only=False) \
        if isinstance(batch, pa.RecordBatch) else pc.fill_null(pc.binary_length(batch.column(text)), 0).to_numpy()
    group = np.cumsum(lengths) // most
    cuts = [0, *(np.flatnonzero(np.diff(group)) + 1), len(lengths)]
    for a, b in zip(cuts, cuts[1:]):
        if b > a:
            yield batch.slice(a, b - a)
