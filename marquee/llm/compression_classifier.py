"""Text quality from compression: which of two dictionaries makes a text smaller?

One Zstandard dictionary is built from good labelled texts and one from bad
ones. A text is compressed block by block with both; the difference of the two
sizes over their sum says which it resembles. Text that repeats itself shrinks
to nearly nothing with either, so the share of its length that remains counts
too. A logistic curve fitted on labelled texts that neither dictionary saw
turns both into a probability.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marquee.llm.words import slices, text_bytes

BLOCK = 2048


@dataclass(frozen=True)
class CompressionModel:
    """Dictionaries for good and bad text, and the calibration of the sizes they give."""

    good: bytes
    bad: bytes
    weights: tuple[float, ...]

    def scores(self, texts: list[bytes]) -> np.ndarray:
        """Probability that each text is good; an empty text gets the score of no difference."""
        return 1 / (1 + np.exp(-np.clip(sizes(texts, self.good, self.bad) @ np.array(self.weights), -30, 30)))


def _compressor(content: bytes) -> zstandard.ZstdCompressor:
    data = zstandard.ZstdCompressionDict(content)
    data.precompute_compress(level=1)
    return zstandard.ZstdCompressor(dict_data=data, write_checksum=False, write_content_size=False, write_dict_id=False)


def sizes(texts: list[bytes], good: bytes, bad: bytes) -> np.ndarray:
    """Per whole text: the normalised size difference, how far it shrinks below a fifth of its length, and one.

    The difference is (size with the bad dictionary - size with the good one)
    over their sum, damped for very short texts; the shrinkage is a logarithm,
    zero for ordinary text.
    """
    by_good, by_bad = _compressor(good), _compressor(bad)
    out = np.zeros((len(texts), 3))
    for i, text in enumerate(texts):
        blocks = [text[k:k + BLOCK] for k in range(0, len(text), BLOCK)]
        a, b = (sum(len(c.compress(x)) for x in blocks) for c in (by_good, by_bad))
        out[i] = 10 * (b - a) / (a + b + 64), max(0.0, np.log(0.2 * (len(text) + 1) / (min(a, b) + 1))), 1
    return out


def _dictionary(texts: list[bytes], size: int) -> bytes:
    """A trained dictionary, or the raw texts where there are too few to train one."""
    blocks = [text[k:k + BLOCK] for text in texts for k in range(0, len(text), BLOCK)]
    try:
        return zstandard.train_dictionary(size, blocks, level=1).as_bytes()
    except zstandard.ZstdError:
        return b"\n".join(blocks)[-size:] or b"empty-dictionary"


def _calibrate(x: np.ndarray, y: np.ndarray) -> tuple[float, ...]:
    """Weights of a lightly regularised logistic curve, by Newton steps; both classes weigh the same."""
    weight = np.where(y == 1, 0.5 / max(1, (y == 1).sum()), 0.5 / max(1, (y == 0).sum())) * len(y)
    beta = np.zeros(x.shape[1])
    for _ in range(50):
        p = 1 / (1 + np.exp(-np.clip(x @ beta, -30, 30)))
        step = np.linalg.solve((x.T * (weight * p * (1 - p))) @ x + 0.05 * np.eye(len(beta)), x.T @ (weight * (y - p)) - 0.05 * beta)
        beta += step
        if np.abs(step).max() < 1e-8:
            break
    return tuple(float(b) for b in beta)


def train(labelled: DataFrame, text_col: str = "text", label_col: str = "label", most_per_class: int = 1000,
          dictionary_bytes: int = 64 << 10) -> CompressionModel:
    """Fit on at most ``most_per_class`` texts with label 1 and as many with label 0, picked by hash of the text.

    Every second text feeds the dictionaries; the others calibrate. Rows with
    a null text or label are skipped. With no rows, every score is one half.
    """
    def sample(label: int) -> list[bytes]:
        rows = (labelled.where((F.col(label_col) == label) & F.col(text_col).isNotNull()).select(F.col(text_col).alias("text"))
                .orderBy(F.xxhash64("text"), "text").limit(most_per_class).collect())
        return [r["text"].encode() for r in rows]

    good, bad = sample(1), sample(0)
    dictionaries = [_dictionary(x[::2], dictionary_bytes) for x in (good, bad)]
    rest = good[1::2] + bad[1::2]
    y = np.array([1.0] * len(good[1::2]) + [0.0] * len(bad[1::2]))
    return CompressionModel(*dictionaries, _calibrate(sizes(rest, *dictionaries), y))


def score(docs: DataFrame, model: CompressionModel, text_col: str = "text", name: str = "score") -> DataFrame:
    """``docs`` with the probability that its whole text is good as column ``name`` (replaced if it exists)."""
    docs = docs.drop(name)

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows in slices(batch, text_col):
                data, offsets = text_bytes(rows.column(text_col))
                data = data.tobytes()
                texts = [data[a:b] for a, b in zip(offsets.tolist(), offsets[1:].tolist())]
                yield pa.RecordBatch.from_arrays([*rows.columns, pa.array(model.scores(texts))], [*rows.schema.names, name])

    fields = ", ".join(f"`{f.name.replace('`', '``')}` {f.dataType.simpleString()}" for f in docs.schema)
    return docs.mapInArrow(scan, f"{fields}, `{name}` double")
