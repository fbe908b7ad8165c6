"""Encoding whole batches of text through a memory of distinct chunks.

Byte-level tokenizers first split a text into words, and encode each by itself.
Such a split never joins the two sides of a white-space character that stands
before a visible one.  Texts are therefore cut there into chunks, each distinct
chunk is encoded once, and numpy lays out the ids of all documents.  Hashes only
propose equal chunks; their bytes decide.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator, Sequence
from itertools import islice

import numpy as np
import pyarrow as pa

from buzzcube.llm.texts import WHITE, Slice, span_hashes, with_ids

#: Distinct chunks a worker remembers before it starts anew.
MEMORY_CHUNKS = 300_000
#: Slices whose new chunks are encoded together.
GROUP_SLICES = 4

#: Bytes that surely begin a visible character.  Four lead bytes (C2, E1, E2, E3)
#: also begin Unicode's other spaces, so no cut is made before them.
_VISIBLE = ~WHITE
_VISIBLE[[0x1C, 0x1D, 0x1E, 0x1F, 0xC2, 0xE1, 0xE2, 0xE3]] = False


class ChunkEncoder:
    """Encodes slices of documents.

    ``encode_new`` gets the texts not seen before, and returns all their ids and
    how many belong to each.
    """

    def __init__(self, encode_new: Callable[[list[str]], tuple[np.ndarray, np.ndarray]], memory_chunks: int = MEMORY_CHUNKS):
        self.encode_new, self.memory_chunks = encode_new, memory_chunks
        self._forget()

    def _forget(self) -> None:
        self.known: dict[bytes, int] = {}
        self.ids = np.zeros(0, np.uint32)
        self.ends = np.zeros(1, np.int64)

    def _learn(self, new: list[bytes]) -> None:
        ids, sizes = self.encode_new([chunk.decode() for chunk in new])
        self.ids = np.concatenate([self.ids, ids.astype(np.uint32)])
        self.ends = np.concatenate([self.ends, self.ends[-1] + np.cumsum(sizes)])

    def encode(self, parts: Sequence[Slice]) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """For each slice, all its ids and where each document's begin (one more entry than documents).

        The new chunks of all slices are encoded together.
        """
        if len(self.known) > self.memory_chunks:
            self._forget()
        scans, known = [], len(self.known)
        for part in parts:
            starts, ends = _chunks(part)
            distinct, which = _distinct(part.data, starts, ends)
            chunks = (part.data[a:b].tobytes() for a, b in zip(starts[distinct].tolist(), ends[distinct].tolist()))
            places = np.fromiter((self.known.setdefault(chunk, len(self.known)) for chunk in chunks), np.int64, len(distinct))
            scans.append((places, which, np.searchsorted(starts, part.offsets)))
        if len(self.known) > known:
            self._learn(list(islice(self.known, known, None)))
        for places, which, firsts in scans:
            begin, size = self.ends[places][which], (self.ends[places + 1] - self.ends[places])[which]
            total = np.concatenate([[0], np.cumsum(size)])
            yield self.ids[np.repeat(begin - total[:-1], size) + np.arange(total[-1])], total[firsts]

    def encode_batches(self, batches: Iterable[pa.RecordBatch]) -> Iterator[tuple[np.ndarray, np.ndarray, pa.Array]]:
        """:meth:`encode` for Arrow batches of (id, text), with each slice's part of the id column."""
        for batch in batches:
            slices = with_ids([batch])
            while parts := list(islice(slices, GROUP_SLICES)):
                for (ids, bounds), (_, doc_ids) in zip(self.encode([part for part, _ in parts]), parts):
                    yield ids, bounds, doc_ids


def _distinct(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """One example of each distinct chunk, and which of them every chunk equals.

    The chunks cover ``data`` without gaps.
    """
    _, example, which = np.unique(span_hashes(data, starts, ends), return_index=True, return_inverse=True)
    sizes, model = ends - starts, example[which]
    shift = np.where(sizes == sizes[model], starts[model] - starts, 0)
    at = np.repeat(shift, sizes)
    at += np.arange(len(data))
    other = data != data[at]
    odd = sizes != sizes[model]
    if other.any():
        odd |= np.logical_or.reduceat(other, starts)
    # Different chunks with one hash: each stands for itself.
    odd = np.flatnonzero(odd)
    which[odd] = len(example) + np.arange(len(odd))
    return np.append(example, odd), which


def _chunks(part: Slice) -> tuple[np.ndarray, np.ndarray]:
    """Start and end of every chunk; together they cover the slice."""
    data, n = part.data, len(part.data)
    first = np.zeros(n + 1, bool)
    first[1:-2] = WHITE[data[1:-1]] & _VISIBLE[data[2:]]
    first[part.offsets[1:] - 1] = False  # what follows a document's last byte is another document
    first[part.offsets] = True
    starts = np.flatnonzero(first[:n])
    return starts, np.append(starts[1:], n)[: len(starts)]
