"""Which keys occur in more than one document.

Near-duplicate search and repeated-passage search both begin with this question
for many 64-bit keys a document.  Tasks sort their keys, pack them by key range
and send each range to one task.  A key that several documents of one task hold
is known to be shared there and then, so only one entry goes out for it, however
many documents hold it.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from buzzcube.llm.texts import Slice, with_ids

#: Entries that a task gathers before it packs and sends them.
PACK_ENTRIES = 1_000_000

#: For each entry of a slice: its document's position in the slice, its key and a number of its own.
Extract = Callable[[Slice], tuple[np.ndarray, np.ndarray, np.ndarray]]

_PACKED = "bucket long, keys binary, docs binary, notes binary"


def group_bounds(ordered: np.ndarray) -> np.ndarray:
    """Where each run of equal values begins, and the end."""
    if not len(ordered):
        return np.zeros(1, np.int64)
    return np.concatenate([[0], np.flatnonzero(ordered[1:] != ordered[:-1]) + 1, [len(ordered)]])


def in_several_documents(keys: np.ndarray, docs: np.ndarray) -> np.ndarray:
    """For sorted keys: whether the key's entries come from at least two documents."""
    bounds = group_bounds(keys)
    if len(bounds) < 2:
        return np.zeros(0, bool)
    spread = np.maximum.reduceat(docs, bounds[:-1]) != np.minimum.reduceat(docs, bounds[:-1])
    return np.repeat(spread, np.diff(bounds))


def shared_entries(texts: DataFrame, extract: Extract, crowded: int) -> DataFrame:
    """``doc_id, key, note`` of every entry whose key at least two documents hold.

    ``texts`` has the columns ``doc_id`` (not null) and ``text``; notes are never
    negative.  A key with more than ``crowded`` entries in all also gives one row
    with a null ``doc_id``.
    """
    buckets = int(texts.sparkSession.conf.get("spark.sql.shuffle.partitions")) * 3

    def pack(gathered: list[tuple[np.ndarray, np.ndarray, np.ndarray]]) -> Iterator[pa.RecordBatch]:
        docs, keys, notes = map(np.concatenate, zip(*gathered))
        order = np.argsort(keys, kind="stable")
        docs, keys, notes = docs[order], keys[order], notes[order]
        known = in_several_documents(keys, docs)
        first = known.copy()
        first[1:] &= keys[1:] != keys[:-1]
        # Known entries are answered here; their rows go on as they are, in buckets of their own.
        yield _rows(np.flatnonzero(known) * buckets // max(1, len(known)) if known.any() else np.zeros(0, int), keys[known], docs[known], notes[known], -1 - np.arange(buckets))
        sent = ~known | first
        # A key known here goes out once, with its number of entries below zero in place of the note.
        bounds = group_bounds(keys)
        times = np.repeat(np.diff(bounds), np.diff(bounds))
        marks = np.where(known[sent], -times[sent], notes[sent])
        bucket = ((keys[sent] >> np.uint64(32)) * np.uint64(buckets) >> np.uint64(32)).astype(np.int64)
        yield _rows(bucket, keys[sent], docs[sent], marks, np.arange(buckets))

    def send(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        gathered, size = [], 0
        for part, doc_ids in with_ids(batches):
            owner, keys, notes = extract(part)
            gathered.append((doc_ids.to_numpy(zero_copy_only=False)[owner], keys, notes.astype(np.int32)))
            size += len(keys)
            if size >= PACK_ENTRIES:
                yield from pack(gathered)
                gathered, size = [], 0
        if size:
            yield from pack(gathered)

    def answer(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        gathered = []
        for batch in batches:
            for bucket, *cells in zip(*(column.to_pylist() for column in batch.columns)):
                entries = [np.frombuffer(cell, kind) for cell, kind in zip(cells, (np.uint64, np.int64, np.int32))]
                if bucket < 0:
                    yield _entries(*entries)
                else:
                    gathered.append(entries)
        if gathered:
            keys, docs, notes = map(np.concatenate, zip(*gathered))
            del gathered
            order = np.argsort(keys, kind="stable")
            keys, docs, notes = keys[order], docs[order], notes[order]
            bounds = group_bounds(keys)
            marked = np.repeat(np.logical_or.reduceat(notes < 0, bounds[:-1]), np.diff(bounds))
            wanted = (marked | in_several_documents(keys, docs)) & (notes >= 0)
            yield _entries(keys[wanted], docs[wanted], notes[wanted])
            many = keys[bounds[:-1]][np.add.reduceat(np.where(notes < 0, -notes.astype(np.int64), 1), bounds[:-1]) > crowded]
            yield _entries(many, pa.nulls(len(many), pa.int64()), np.zeros(len(many), np.int32))

    packed = texts.mapInArrow(send, _PACKED).repartition(buckets, "bucket")
    return packed.mapInArrow(answer, "doc_id long, key long, note int")


def _rows(bucket: np.ndarray, keys: np.ndarray, docs: np.ndarray, notes: np.ndarray, names: np.ndarray) -> pa.RecordBatch:
    """One packed row for each bucket that has entries; ``bucket`` ascends."""
    bounds = np.searchsorted(bucket, np.arange(len(names) + 1)).tolist()
    filled = [k for k in range(len(names)) if bounds[k] < bounds[k + 1]]
    cells = [[values[bounds[k] : bounds[k + 1]].tobytes() for k in filled] for values in (keys, docs, notes.astype(np.int32))]
    return pa.RecordBatch.from_arrays(
        [pa.array(names[filled], pa.int64()), *(pa.array(c, pa.binary()) for c in cells)], names=["bucket", "keys", "docs", "notes"])


def _entries(keys: np.ndarray, docs: np.ndarray | pa.Array, notes: np.ndarray) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([pa.array(docs), pa.array(keys.view(np.int64)), pa.array(notes)], names=["doc_id", "key", "note"])
