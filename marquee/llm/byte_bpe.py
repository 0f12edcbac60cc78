"""Byte-level BPE: whole texts to token ids and back, with the vocabulary of a rank file.

A text is split into pre-tokens. One that is itself in the vocabulary is found
at once through a minimal perfect hash: as many slots as tokens, no two tokens
in one slot. The others start as linked bytes; a heap gives the pair of
neighbours with the lowest rank to join next, so even a pre-token of a million
bytes takes little more than linear time.

Tokens travel as packed little-endian unsigned 32-bit ids, the form in which
training jobs read them.
"""

from __future__ import annotations

import base64
import heapq
from collections.abc import Iterable, Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import regex
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import types as T

from marquee.llm.words import slices

# How the rank files split text: contractions, words, numbers and signs, each with the space before it, then white space.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""

# Longer pre-tokens and the pieces of longer texts are not kept in memory.
_SHORT_PIECE = 128
_LONG_TEXT = 1 << 20
_REMEMBERED = 1 << 18

_MOST_TRIES = 1 << 16


class PerfectHash:
    """Gives each of ``n`` distinct keys its own number below ``n``.

    Keys fall into small groups by hash. Largest groups first, each takes the
    first displacement that sends all its keys to free slots; a key alone in
    its group is sent to any slot still free.
    """

    def __init__(self, keys: list[bytes]):
        self.size = len(keys)
        self.groups = max(1, self.size // 2)
        for self.seed in range(100):
            self.shift = self._place(keys)
            if self.shift is not None:
                return
        raise ValueError("the keys of a perfect hash must be distinct")

    def _place(self, keys: list[bytes]) -> list[int] | None:
        hashes = np.array([xxhash.xxh3_64_intdigest(k, self.seed) for k in keys], np.uint64)
        low, high = hashes & np.uint64(0xFFFFFFFF), hashes >> np.uint64(32)
        group = ((low ^ high) % np.uint64(self.groups)).astype(np.int64)
        order = np.argsort(group, kind="stable")
        sizes = np.bincount(group, minlength=self.groups)
        ends = np.cumsum(sizes)
        shift, taken = [0] * self.groups, [False] * self.size
        lows, highs = low.tolist(), high.tolist()
        for g in np.argsort(-sizes, kind="stable").tolist():
            if sizes[g] < 2:
                break
            members = order[ends[g] - sizes[g]:ends[g]].tolist()
            for by in range(_MOST_TRIES):
                slots = {(lows[m] + highs[m] * by) % self.size for m in members}
                if len(slots) == len(members) and not any(map(taken.__getitem__, slots)):
                    break
            else:
                return None
            shift[g] = by
            for slot in slots:
                taken[slot] = True
        free = iter(slot for slot, used in enumerate(taken) if not used)
        for g in np.flatnonzero(sizes == 1).tolist():
            shift[g] = -1 - next(free)
        return shift

    def slot(self, key: bytes) -> int:
        """The key's number; a key that wasn't given gets any number."""
        hashed = xxhash.xxh3_64_intdigest(key, self.seed)
        low, high = hashed & 0xFFFFFFFF, hashed >> 32
        shift = self.shift[(low ^ high) % self.groups]
        return -1 - shift if shift < 0 else (low + high * shift) % self.size


class Tokenizer:
    """A vocabulary of byte strings with their ranks, which are also their ids."""

    def __init__(self, ranks: dict[bytes, int], split: str = SPLIT):
        missing = [b for b in range(256) if bytes([b]) not in ranks]
        if missing:
            raise ValueError(f"the vocabulary lacks the single bytes {missing[:5]}")
        self.ranks, self.split = ranks, regex.compile(split)
        self.packed = {token: rank.to_bytes(4, "little") for token, rank in ranks.items()}
        self.pairs = [ranks.get(pair.to_bytes(2, "big"), -1) for pair in range(1 << 16)]
        self.whole = PerfectHash(list(ranks))
        self.slots: list[tuple[bytes, bytes]] = [(b"", b"")] * len(ranks)
        for token, packed in self.packed.items():
            self.slots[self.whole.slot(token)] = (token, packed)
        self.tokens = {rank: token for token, rank in ranks.items()}

    @classmethod
    def from_file(cls, path: str, split: str = SPLIT) -> Tokenizer:
        """Read a rank file: one token per line, in base64, and its rank."""
        with open(path, "rb") as lines:
            return cls({base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}, split)

    def _piece(self, text: str) -> bytes:
        """Packed ids of one pre-token."""
        piece = text.encode()
        token, packed = self.slots[self.whole.slot(piece)]
        return packed if token == piece else self._joined(piece)

    def _joined(self, piece: bytes) -> bytes:
        """Packed ids after joining neighbours, lowest rank first and leftmost among equals.

        A part is known by where it starts: ``stop`` is where it ends, and thus
        where the next one starts; ``before`` is where the previous one starts;
        ``joint`` is the rank of the part together with the next one, or -1.
        """
        size, rank_of = len(piece), self.ranks.get
        stop, before = list(range(1, size + 1)), list(range(-1, size))
        joint = [self.pairs[one << 8 | two] for one, two in zip(piece, piece[1:])]
        joint.append(-1)
        heap = [rank * size + at for at, rank in enumerate(joint) if rank >= 0]
        heapq.heapify(heap)
        while heap:
            rank, left = divmod(heapq.heappop(heap), size)
            if joint[left] != rank:
                continue  # one of the two has been joined to another part
            middle = stop[left]
            end = stop[left] = stop[middle]
            joint[middle] = joint[left] = -1
            if end < size:
                before[end] = left
                joint[left] = rank = rank_of(piece[left:stop[end]], -1)
                if rank >= 0:
                    heapq.heappush(heap, rank * size + left)
            start = before[left]
            if start >= 0:
                joint[start] = rank = rank_of(piece[start:end], -1)
                if rank >= 0:
                    heapq.heappush(heap, rank * size + start)
        parts, at = [], 0
        while at < size:
            parts.append(self.packed[piece[at:stop[at]]])
            at = stop[at]
        return b"".join(parts)

    def encode(self, texts: Iterable[str | None]) -> Iterator[bytes]:
        """Packed ids of each text; a null text has none."""
        known = lru_cache(_REMEMBERED)(self._piece)
        for text in texts:
            pieces = self.split.findall(text or "") if len(text or "") < _LONG_TEXT else (m.group() for m in self.split.finditer(text))
            yield b"".join([known(p) if len(p) < _SHORT_PIECE else self._piece(p) for p in pieces])

    def decode(self, packed: Iterable[bytes | None]) -> Iterator[bytes]:
        """The bytes that each run of packed ids stands for."""
        for ids in packed:
            yield b"".join(map(self.tokens.__getitem__, np.frombuffer(ids or b"", "<u4").tolist()))


def _with_binary(df: DataFrame, name: str, change, source: str) -> DataFrame:
    """``df`` with the binary column ``name``, made from column ``source`` a few rows at a time."""
    kept = [c for c in df.columns if c.lower() != name.lower()]
    read = kept if source in kept else [*kept, source]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = (part for batch in batches for part in slices(batch, source))
        for part, made in change(rows):
            yield pa.RecordBatch.from_arrays([*(part.column(c) for c in kept), pa.array(made, pa.binary())], [*kept, name])

    return df.select(*(f"`{c}`" for c in read)).mapInArrow(run, T.StructType([*(df.schema[c] for c in kept), T.StructField(name, T.BinaryType())]))


def encode(docs: DataFrame, tokenizer: Tokenizer, text_col: str = "text", name: str = "tokens") -> DataFrame:
    """Add ``name``, the packed token ids of every whole text.

    Null and empty texts have no tokens (an empty value). Repeated rows stay.
    An earlier column called ``name`` is replaced. Special tokens in a text are
    ordinary text. Letters and digits are those of the installed ``regex``
    package, which may know characters of newer Unicode versions than others do.
    """
    def change(parts):
        # One memory of pre-tokens for the whole task, so texts go through a single call.
        waiting: list[pa.RecordBatch] = []

        def texts():
            for part in parts:
                waiting.append(part)
                yield from part.column(text_col).to_pylist()

        made: list[bytes] = []
        for packed in tokenizer.encode(texts()):
            made.append(packed)
            if len(made) == waiting[0].num_rows:
                yield waiting.pop(0), made
                made = []

    return _with_binary(docs, name, change, text_col)


def decode(docs: DataFrame, tokenizer: Tokenizer, tokens_col: str = "tokens", name: str = "decoded") -> DataFrame:
    """Add ``name``, the bytes that the packed ids in ``tokens_col`` stand for; null and empty ids give no bytes.

    The bytes of whole texts are UTF-8. An earlier column called ``name`` is
    replaced. An id outside the vocabulary fails the job.
    """
    def change(parts):
        for part in parts:
            yield part, list(tokenizer.decode(part.column(tokens_col).to_pylist()))

    return _with_binary(docs, name, change, tokens_col)
