"""Whole-batch text scanning with numpy: words and their hashes.

Operators receive Arrow batches.  The text column of a batch is one run of
UTF-8 bytes plus offsets, so words are found and hashed for all documents of a
slice at once.  Slices hold about :data:`SLICE_BYTES` of text, which bounds a
task's memory; only a single longer document makes a slice larger.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from hashlib import blake2b

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

SLICE_BYTES = 1 << 20
#: Spans above this many bytes are hashed one by one, because the fast hash has known collisions among long texts.
LONG_SPAN = 64
#: Stands for a null id where ids are compared, so that null counts as the smallest.
NO_ID = -(1 << 63)

_MULTIPLIER = 0x9E3779B97F4A7C15 | 1
_INVERSE = pow(_MULTIPLIER, -1, 1 << 64)

#: Space, tab, line feed, vertical tab, form feed and carriage return.
WHITE = np.zeros(256, bool)
WHITE[[9, 10, 11, 12, 13, 32]] = True


def mix(x: np.ndarray) -> np.ndarray:
    """Scramble 64-bit values so that every output bit depends on every input bit."""
    x = x ^ (x >> np.uint64(30))
    x *= np.uint64(0xBF58476D1CE4E5B9)
    x ^= x >> np.uint64(27)
    x *= np.uint64(0x94D049BB133111EB)
    x ^= x >> np.uint64(31)
    return x


#: One random-looking 64-bit value per byte, and the same with A-Z read as a-z.
BYTE_VALUES = mix(np.arange(1, 257, dtype=np.uint64) * np.uint64(_MULTIPLIER))
LOWER_VALUES = BYTE_VALUES.copy()
LOWER_VALUES[65:91] = BYTE_VALUES[97:123]

_powers: dict[int, np.ndarray] = {}


def powers(base: int, n: int) -> np.ndarray:
    """``base ** 0 .. base ** (n - 1)`` modulo 2 ** 64."""
    have = _powers.get(base)
    if have is None or len(have) < n:
        steps = np.full(max(n, SLICE_BYTES + 1), base, np.uint64)
        steps[0] = 1
        have = np.cumprod(steps)
        if n <= 2 * SLICE_BYTES:
            _powers[base] = have
    return have[:n]


@dataclass
class Slice:
    """Some documents of a batch: their bytes, and where each begins (one more entry than documents)."""

    data: np.ndarray
    offsets: np.ndarray

    def __len__(self) -> int:
        return len(self.offsets) - 1

    def text(self, i: int) -> bytes:
        return self.data[self.offsets[i] : self.offsets[i + 1]].tobytes()


def with_ids(batches: Iterable[pa.RecordBatch]) -> Iterator[tuple[Slice, pa.Array]]:
    """Cut Arrow batches of (id, text) into slices, each with its part of the id column."""
    for batch in batches:
        if not batch.num_rows:
            continue
        column = batch.column(1).cast(pa.large_binary())
        _, ends, raw = column.buffers()
        offsets = np.frombuffer(ends, np.int64)[column.offset : column.offset + len(column) + 1]
        data = np.frombuffer(raw, np.uint8) if raw is not None else np.zeros(0, np.uint8)
        at = 0
        while at < len(column):
            to = int(np.searchsorted(offsets, offsets[at] + SLICE_BYTES, "right")) - 1
            to = min(max(to, at + 1), len(column))
            yield Slice(data[offsets[at] : offsets[to]], offsets[at : to + 1] - offsets[at]), batch.column(0)[at:to]
            at = to


def words(part: Slice, separators: np.ndarray = WHITE) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Start and end of every word, and each document's first word (one more entry than documents)."""
    inside = ~separators[part.data]
    edge = np.zeros(len(part.data) + 1, bool)
    edge[part.offsets] = True
    starts = inside.copy()
    starts[1:] &= ~inside[:-1] | edge[1:-1]
    ends = inside
    ends[:-1] &= separators[part.data[1:]] | edge[1:-1]
    starts, ends = np.flatnonzero(starts), np.flatnonzero(ends) + 1
    return starts, ends, np.searchsorted(starts, part.offsets)


def span_hashes(data: np.ndarray, starts: np.ndarray, ends: np.ndarray, values: np.ndarray = BYTE_VALUES) -> np.ndarray:
    """A 64-bit hash of the bytes of each span, the same wherever the span stands."""
    sums = np.zeros(len(data) + 1, np.uint64)
    np.cumsum(values[data] * powers(_MULTIPLIER, len(data)), out=sums[1:])
    found = mix((sums[ends] - sums[starts]) * powers(_INVERSE, len(data) + 1)[starts] + (ends - starts).astype(np.uint64))
    for k in np.flatnonzero(ends - starts > LONG_SPAN).tolist():
        span = data[starts[k] : ends[k]].tobytes()
        digest = blake2b(span.lower() if values is LOWER_VALUES else span, digest_size=8).digest()
        found[k] = int.from_bytes(digest, "little")
    return found


def gram_hashes(data: np.ndarray, size: int) -> np.ndarray:
    """The hash of the ``size`` bytes from each position on."""
    sums = np.zeros(len(data) + 1, np.uint64)
    np.cumsum(BYTE_VALUES[data] * powers(_MULTIPLIER, len(data)), out=sums[1:])
    count = len(data) - size + 1
    return mix((sums[size:] - sums[:-size]) * powers(_INVERSE, count))


def id_and_text(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Only the two columns an operator reads; a null text becomes empty."""
    return docs.select(
        docs[id_col].cast("long").alias("doc_id"),
        F.coalesce(docs[text_col], F.lit("")).alias("text"),
    )
