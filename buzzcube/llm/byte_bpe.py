"""Byte-level BPE by replaying merges over a corpus of distinct words.

The distinct stretches of text of a whole batch are split into words and laid out
in one row of symbols.  An inverted index leads from the rank of a pair to the
places where that pair stands.  Ranks are taken in ascending order; each merge
touches its two neighbours only, and the pairs they newly form enter the index.
A stretch is replayed once, however often it occurs.

Defined cases: a null text counts as empty and gives no ids; special tokens are
ordinary text; every input row gives one output row, repeated rows and null ids
included; an empty table gives an empty result; other columns are never read.
"""

from __future__ import annotations

import base64
import heapq
from collections.abc import Iterable, Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame

from buzzcube.llm.encoding import ChunkEncoder
from buzzcube.llm.texts import id_and_text

#: How the vocabularies with a .tiktoken file split a text into words.
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""


class Vocabulary:
    """Token bytes by id, and the id that each mergeable pair of ids becomes."""

    def __init__(self, ranks: dict[bytes, int]):
        self.tokens = {rank: token for token, rank in ranks.items()}
        self.sizes = np.zeros(max(self.tokens) + 1, np.int32)
        self.sizes[list(self.tokens)] = list(map(len, self.tokens.values()))
        self.bytes = np.array([ranks[bytes([b])] for b in range(256)])
        pairs = np.array([
            (ranks[token[:cut]] << 32 | ranks[token[cut:]], rank)
            for token, rank in ranks.items()
            for cut in range(1, len(token))
            if token[:cut] in ranks and token[cut:] in ranks
        ])
        self.pairs, self.merged = pairs[np.argsort(pairs[:, 0])].T.copy()

    @classmethod
    def load(cls, path: str) -> Vocabulary:
        """Read lines of base64-coded token and rank."""
        with open(path, "rb") as lines:
            return cls({base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)})

    def merge(self, pairs: np.ndarray) -> np.ndarray:
        """The id that each pair (``left << 32 | right``) becomes, or -1."""
        at = np.minimum(self.pairs.searchsorted(pairs), len(self.pairs) - 1)
        return np.where(self.pairs[at] == pairs, self.merged[at], -1)

    def decode(self, ids: Iterable[int]) -> bytes:
        return b"".join(map(self.tokens.__getitem__, ids))


def replay_merges(words: list[bytes], vocabulary: Vocabulary) -> tuple[np.ndarray, np.ndarray]:
    """All ids, and where each word's end; no word may be empty."""
    row = np.frombuffer(b"".join(words), np.uint8)
    n = len(row)
    ends = np.cumsum(np.fromiter(map(len, words), np.int64, len(words)))
    first = np.zeros(n + 1, bool)  # neighbours never reach into another word
    first[0] = first[ends] = True
    symbols = np.append(vocabulary.bytes[row], 0)
    size = np.ones(n + 1, np.int32)  # bytes of the symbol that begins here, 0 inside a symbol
    before = np.arange(-1, n)  # where the symbol to the left begins

    places: dict[int, list[np.ndarray]] = {}
    waiting: list[int] = []

    def index(pairs: np.ndarray, at: np.ndarray) -> None:
        ranks = vocabulary.merge(pairs)
        at, ranks = at[ranks >= 0], ranks[ranks >= 0]
        if not len(at):
            return
        order = np.argsort(ranks, kind="stable")
        at, ranks = at[order], ranks[order]
        cuts = np.flatnonzero(ranks[1:] != ranks[:-1]) + 1
        bounds = [0, *cuts.tolist(), len(at)]
        for rank, a, b in zip(ranks[bounds[:-1]].tolist(), bounds, bounds[1:]):
            if rank not in places:
                places[rank] = []
                heapq.heappush(waiting, rank)
            places[rank].append(at[a:b])

    inner = np.flatnonzero(~first[1:])
    index(symbols[inner] << 32 | symbols[inner + 1], inner)
    while waiting:
        rank = heapq.heappop(waiting)
        at, whole = np.sort(np.concatenate(places.pop(rank))), vocabulary.sizes[rank]
        # The bytes here spell the new token.  They still form a pair if the two symbols' sizes add up.
        right = at + size[at]
        fits = size[at] + size[right] == whole
        at, right = at[fits], right[fits]
        if len(at) > 1 and (at[1:] < right[:-1] + 1).any():
            at, right = _leftmost(at, right)
        size[at], size[right], symbols[at] = whole, 0, rank
        following = at + whole
        before[following] = at
        with_right, with_left = ~first[following], ~first[at]
        lefts = before[at[with_left]]
        index(
            np.concatenate([rank << 32 | symbols[following[with_right]], symbols[lefts] << 32 | rank]),
            np.concatenate([at[with_right], lefts]),
        )
    alive = np.flatnonzero(size[:n])
    return symbols[alive], np.searchsorted(alive, ends)


def _leftmost(at: np.ndarray, right: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Of pairs that share a symbol, as in a run of one letter, the ones met first from the left."""
    keep, taken = [], -1
    for k, (a, b) in enumerate(zip(at.tolist(), right.tolist())):
        if a > taken:
            keep.append(k)
            taken = b
    return at[keep], right[keep]


@lru_cache(maxsize=2)
def _tools(path: str, pattern: str) -> tuple[Vocabulary, ChunkEncoder]:
    """One vocabulary and memory for each worker process, kept between its tasks."""
    vocabulary = Vocabulary.load(path)
    split = regex.compile(pattern.replace(r"\S", r"\P{White_Space}").replace(r"\s", r"\p{White_Space}")).findall

    def encode_new(chunks: list[str]) -> tuple[np.ndarray, np.ndarray]:
        words, upto = [], []
        for chunk in chunks:
            words += split(chunk)
            upto.append(len(words))
        ids, ends = replay_merges([word.encode() for word in words], vocabulary)
        return ids, np.diff(ends[np.array(upto) - 1], prepend=0)

    return vocabulary, ChunkEncoder(encode_new)


def encode(docs: DataFrame, vocabulary_path: str, pattern: str = SPLIT_PATTERN, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``doc_id, ids``: each document's ids as little-endian unsigned 32-bit integers."""

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        _, encoder = _tools(vocabulary_path, pattern)
        for ids, bounds, doc_ids in encoder.encode_batches(batches):
            packed = ids.astype("<u4").tobytes()
            cells = [packed[4 * a : 4 * b] for a, b in zip(bounds[:-1].tolist(), bounds[1:].tolist())]
            yield pa.RecordBatch.from_arrays([doc_ids, pa.array(cells, pa.binary())], names=["doc_id", "ids"])

    return id_and_text(docs, id_col, text_col).mapInArrow(run, "doc_id long, ids binary")


def decode(encoded: DataFrame, vocabulary_path: str, pattern: str = SPLIT_PATTERN) -> DataFrame:
    """``doc_id, ids, decoded`` for the result of :func:`encode`; ``decoded`` is binary."""

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        vocabulary, _ = _tools(vocabulary_path, pattern)
        for batch in batches:
            for at in range(0, batch.num_rows, 1000):
                rows = batch.slice(at, 1000)
                cells = [vocabulary.decode(np.frombuffer(c.as_buffer(), "<u4").tolist()) for c in rows.column(1)]
                yield pa.RecordBatch.from_arrays([*rows.columns, pa.array(cells, pa.binary())], names=["doc_id", "ids", "decoded"])

    return encoded.select("doc_id", "ids").mapInArrow(run, "doc_id long, ids binary, decoded binary")
