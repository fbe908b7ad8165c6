"""Removing passages that an earlier document already has, by sorting suffixes.

A byte goes if a string of :data:`WIDTH` bytes covers it that also starts in a
document with a smaller id.

1. Every such string has an anchor: the smallest hash among its 16-byte pieces.
   Neighbouring strings mostly share one, so a text has few runs of anchors.
   Only runs whose anchor occurs in several documents go on.
2. Their bytes are sent by anchor, which brings equal strings together.  An
   anchor with very many runs is sent string by string instead, which spreads it.
3. There all suffixes are sorted deep-shallow: a multikey quicksort orders them by
   their first 16 bytes, and blind tries tell apart the groups that are still equal.
   A trie looks only at the bytes where its members branch.  Suffixes that end
   in the same leaf are equal, and the smallest id in the leaf keeps the string.

Whole runs are sorted first, and their strings only where runs differ.  Runs that
repeat inside one task are settled there and sent once.

Defined cases: a null text counts as empty; strings never cross documents; a
null id counts as the smallest; a repeated row (same id, same text) never
removes its own text and each copy gets the same result; an empty table gives an
empty result; other columns are never read.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from buzzcube.config import new_run_dir
from buzzcube.llm.shared_keys import group_bounds, shared_entries
from buzzcube.llm.texts import NO_ID, Slice, gram_hashes, id_and_text, mix, span_hashes, with_ids

WIDTH = 50
PIECE = 16
#: Strings in a run, at most: as many as can share one anchor in ordinary text.
RUN = WIDTH - PIECE + 1
#: Bytes that cover a full run and, in the last one, its number of strings; in whole 64-bit words.
CONTEXT = -(-(RUN + WIDTH) // 8) * 8
#: Runs of one anchor above which its strings are sent one by one.
CROWDED = 20_000
#: Suffixes sorted at once.
SORT_ROWS = 80_000
#: Crowded anchors are sent to every task up to this many; more are joined by shuffle.
MAX_BROADCAST_ANCHORS = 500_000


def anchor_runs(part: Slice) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Runs of strings with the same anchor: document position, anchor, first string (in the slice), number of strings."""
    n = len(part.data) - WIDTH + 1
    if n <= 0:
        return (np.zeros(0, np.int64),) * 4
    least = gram_hashes(part.data, PIECE)
    span = 1
    while 2 * span <= RUN:
        least = np.minimum(least[:-span], least[span:])
        span *= 2
    least = np.minimum(least[:n], least[RUN - span :])
    inside = np.zeros(len(part.data) + 1, np.int32)
    long = np.diff(part.offsets) >= WIDTH
    inside[part.offsets[:-1][long]] += 1
    inside[part.offsets[1:][long] - WIDTH + 1] -= 1
    inside = np.cumsum(inside[:n]) > 0
    begins = inside.copy()
    begins[1:] &= (least[1:] != least[:-1]) | ~inside[:-1]
    begins[part.offsets[:-1][long]] = True
    begins = np.flatnonzero(begins)
    owner = np.searchsorted(part.offsets, begins, "right") - 1
    sizes = np.minimum(np.append(begins[1:], n), part.offsets[owner + 1] - WIDTH + 1) - begins
    pieces = -(-sizes // RUN)  # periodic text makes longer runs
    if (pieces > 1).any():
        step = np.arange(pieces.sum()) - np.repeat(np.cumsum(pieces) - pieces, pieces)
        owner, begins, sizes = (np.repeat(x, pieces) for x in (owner, begins, sizes))
        begins, sizes = begins + RUN * step, np.minimum(sizes - RUN * step, RUN)
    # Smallest hashes crowd the low end of their range; mixed again, they spread evenly over tasks.
    return owner, mix(least[begins]), begins, sizes


def _anchors(part: Slice) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    owner, anchors, begins, _ = anchor_runs(part)
    return owner, anchors, begins - part.offsets[owner]


def multikey_quicksort(suffixes: np.ndarray, depth: int) -> tuple[np.ndarray, np.ndarray]:
    """The order of rows by their first ``depth`` words, and which places in it begin a group of equal ones.

    Each segment is split around the word of its middle row into smaller, equal and
    greater.  The equal part goes on with the next word.  One pass splits all segments.
    """
    order = np.arange(len(suffixes))
    begins = np.zeros(len(suffixes), bool)
    begins[:1] = True
    places, sizes, level = order.copy(), np.array([len(suffixes)]), np.zeros(1, np.int64)
    while len(places):
        segment = np.repeat(np.arange(len(sizes)), sizes)
        rows = order[places]
        words = suffixes[rows, level[segment]].astype(np.uint64)
        pivot = words[np.cumsum(sizes) - sizes + sizes // 2][segment]
        side = (words >= pivot).astype(np.int8) + (words > pivot)
        parts = np.bincount(3 * segment + side, minlength=3 * len(sizes))
        starts = np.cumsum(parts) - parts
        for k in range(3):
            # Rows of one side keep their order, so those of a segment fill its part in turn.
            own = parts[k::3]
            order[places[np.arange(own.sum()) + np.repeat(starts[k::3] - np.cumsum(own) + own, own)]] = rows[side == k]
        begins[places[starts[parts > 0]]] = True
        level = np.repeat(level, 3)
        level[1::3] += 1
        open_parts = (parts > 1) & (level < depth)
        places, sizes, level = places[np.repeat(open_parts, parts)], parts[open_parts], level[open_parts]
    return order, begins


def equal_suffixes(suffixes: np.ndarray, shallow: int = 2) -> np.ndarray:
    """A label for each row of big-endian words, the same for equal rows."""
    order, begins = multikey_quicksort(suffixes, shallow)
    label = np.arange(len(suffixes))  # its own, until a trie finds an equal one
    crowd = ~begins
    crowd[:-1] |= ~begins[1:]
    rest, group = order[crowd], np.cumsum(begins)[crowd]
    while len(rest):
        # One trie node for each group: its first member is the path, the others branch off or end with it.
        bounds = group_bounds(group)
        leader = np.repeat(rest[bounds[:-1]], np.diff(bounds))
        word, first = _first_difference(suffixes, rest, leader, shallow)
        label[rest[first == 0]] = leader[first == 0]
        branch = first != 0
        rest, group, word, first = rest[branch], group[branch], word[branch], first[branch]
        byte = np.full(len(rest), 7, np.int64)
        for k in range(1, 8):
            byte -= first >= np.uint64(1 << (8 * k))
        value = suffixes[rest, word].astype(np.uint64) >> ((7 - byte) * 8).astype(np.uint64) & np.uint64(255)
        node = (group << 16) | (word * 8 + byte) << 8 | value.astype(np.int64)
        order = np.argsort(node, kind="stable")
        rest, node = rest[order], node[order]
        group = np.cumsum(np.append(0, node[1:] != node[:-1])) if len(node) else node
    return label


def _first_difference(suffixes: np.ndarray, rows: np.ndarray, others: np.ndarray, word: int) -> tuple[np.ndarray, np.ndarray]:
    """For each pair of rows, the first word from ``word`` on that differs, and its differing bits (0 if none does)."""
    where, bits = np.zeros(len(rows), np.int64), np.zeros(len(rows), np.uint64)
    equal = np.flatnonzero(rows != others)
    while len(equal) and word < suffixes.shape[1]:
        differs = (suffixes[rows[equal], word] ^ suffixes[others[equal], word]).astype(np.uint64)
        found = differs != 0
        where[equal[found]], bits[equal[found]] = word, differs[found]
        equal, word = equal[~found], word + 1
    return where, bits


def first_holders(contexts: np.ndarray, sizes: np.ndarray, docs: np.ndarray) -> np.ndarray:
    """For each context (a run's bytes) and each of its strings: the smallest document that has the string."""
    owner = np.repeat(np.arange(len(sizes)), sizes)
    start = np.arange(len(owner)) - np.repeat(np.cumsum(sizes) - sizes, sizes)
    padded = np.pad(contexts, ((0, 0), (0, 8)))  # a suffix is read as seven words
    suffixes = np.lib.stride_tricks.sliding_window_view(padded, 56, axis=1)[owner, start]
    suffixes[:, WIDTH:] = 0
    label = equal_suffixes(suffixes.view(">u8"))
    order = np.argsort(label, kind="stable")
    bounds = group_bounds(label[order])
    holder = np.empty(len(owner), np.int64)
    holder[order] = np.repeat(np.minimum.reduceat(docs[owner][order], bounds[:-1]), np.diff(bounds))
    return holder


def _settle(contexts: np.ndarray, sizes: np.ndarray, docs: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Merge equal runs: for each distinct one an index of its smallest document, and each run's distinct one."""
    label = equal_suffixes(contexts.view(">u8"))
    order = np.lexsort((docs, label))
    new = np.append(True, label[order[1:]] != label[order[:-1]])
    which = np.empty(len(order), np.int64)
    which[order] = np.cumsum(new) - 1
    return order[new], which


_RUNS = "bucket long, anchors binary, docs binary, begins binary, sizes binary, contexts binary"
_FOUND = "doc_id long, begin int, strings long"


def _found(docs: np.ndarray, begins: np.ndarray, masks: np.ndarray) -> pa.RecordBatch:
    some = masks != 0
    return pa.RecordBatch.from_arrays([pa.array(docs[some]), pa.array(begins[some].astype(np.int32)), pa.array(masks[some])], names=["doc_id", "begin", "strings"])


def _compare(anchors: np.ndarray, docs: np.ndarray, begins: np.ndarray, sizes: np.ndarray, contexts: np.ndarray) -> Iterator[pa.RecordBatch]:
    """Bit ``k`` of ``strings`` is set when string ``k`` of the run also starts in a smaller document."""
    distinct, which = _settle(contexts, sizes, docs)
    distinct_docs = docs[distinct]
    masks = np.where(docs > distinct_docs[which], (np.int64(1) << sizes.astype(np.int64)) - 1, 0)
    # Runs that were alone with their anchor are settled; the others are compared string by string.
    order = np.argsort(anchors[distinct], kind="stable")
    bounds = group_bounds(anchors[distinct][order])
    order = order[np.repeat(np.diff(bounds) > 1, np.diff(bounds))]
    cut = 0
    partial = np.zeros(len(distinct), np.int64)
    ends = np.cumsum(sizes[distinct][order].astype(np.int64))
    last = np.append(anchors[distinct][order][1:] != anchors[distinct][order][:-1], True) if len(order) else np.zeros(0, bool)
    stops = np.flatnonzero(last) + 1
    while cut < len(order):
        limit = (ends[cut - 1] if cut else 0) + SORT_ROWS
        fit = stops[(stops > cut)]
        upto = int(fit[max(0, np.searchsorted(ends[fit - 1], limit, "right") - 1)])
        some = distinct[order[cut:upto]]
        own_sizes = sizes[some].astype(np.int64)
        holder = first_holders(contexts[some], own_sizes, docs[some])
        owner = np.repeat(np.arange(len(some)), own_sizes)
        start = np.arange(len(owner)) - np.repeat(np.cumsum(own_sizes) - own_sizes, own_sizes)
        bits = np.where(holder < docs[some][owner], np.int64(1) << start, 0)
        partial[order[cut:upto]] = np.add.reduceat(bits, np.cumsum(own_sizes) - own_sizes)
        cut = upto
    yield _found(docs, begins, masks | partial[which])


def find_repeats(docs: DataFrame, crowded: int = CROWDED) -> tuple[DataFrame, DataFrame]:
    """The texts, and ``doc_id, begin, strings``: which strings of each run an earlier document has."""
    spark = docs.sparkSession
    folder = new_run_dir(spark, "repeated_passages")
    texts = id_and_text(docs).withColumn("doc_id", F.coalesce("doc_id", F.lit(NO_ID)))
    shared_entries(texts, _anchors, crowded).write.parquet(f"{folder}/shared")
    shared = spark.read.parquet(f"{folder}/shared")
    crowds = shared.where("doc_id is null").select("key", F.lit(True).alias("crowded"))
    if crowds.count() <= MAX_BROADCAST_ANCHORS:
        crowds = F.broadcast(crowds)
    runs = shared.where("doc_id is not null").join(crowds, "key", "left").groupBy("doc_id").agg(F.collect_set(
        # The sign carries whether the run's anchor is crowded.
        F.when(F.col("crowded"), -1 - F.col("note")).otherwise(F.col("note"))).alias("runs"))
    buckets = int(spark.conf.get("spark.sql.shuffle.partitions")) * 3

    def send(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            at = 0
            for part, doc_ids in with_ids([batch]):
                wanted = batch.column(2)[at : at + len(part)]
                at += len(part)
                yield from _send_runs(part, doc_ids.to_numpy(), wanted, buckets)

    def compare(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        gathered = []
        for batch in batches:
            for bucket, anchors, ids, begins, sizes, contexts in zip(*(c.to_pylist() for c in batch.columns)):
                if bucket < 0:
                    masks = (np.int64(1) << np.frombuffer(sizes, np.uint8).astype(np.int64)) - 1
                    yield _found(np.frombuffer(ids, np.int64), np.frombuffer(begins, np.int32), masks)
                else:
                    count = len(sizes)
                    raw = pa.decompress(contexts, count * CONTEXT, "zstd", asbytes=True)
                    gathered.append((np.frombuffer(anchors, np.uint64), np.frombuffer(ids, np.int64), np.frombuffer(begins, np.int32),
                                     np.frombuffer(sizes, np.uint8), np.frombuffer(raw, np.uint8).reshape(count, CONTEXT)))
        if gathered:
            columns = [np.concatenate(column) for column in zip(*gathered)]
            gathered.clear()
            yield from _compare(*columns)

    marked = texts.join(runs, "doc_id").select("doc_id", "text", "runs")
    return texts, marked.mapInArrow(send, _RUNS).repartition(buckets, "bucket").mapInArrow(compare, _FOUND)


def _send_runs(part: Slice, ids: np.ndarray, wanted: pa.Array, buckets: int) -> Iterator[pa.RecordBatch]:
    owner, anchors, begins, sizes = anchor_runs(part)
    if not len(owner):
        return
    place = (owner << 32) + begins - part.offsets[owner]
    marks = wanted.flatten().to_numpy().astype(np.int64)
    marks_owner = np.repeat(np.arange(len(part)), np.diff(wanted.offsets.to_numpy()))
    chosen = np.isin(place, (marks_owner << 32) + np.where(marks < 0, -1 - marks, marks))
    single = np.isin(place, ((marks_owner << 32) + -1 - marks)[marks < 0]) & chosen
    # The strings of crowded anchors become runs of one, found again by their own hash.
    spread = np.repeat(np.flatnonzero(single), sizes[single])
    step = np.arange(len(spread)) - np.repeat(np.cumsum(sizes[single]) - sizes[single], sizes[single])
    kept = np.flatnonzero(chosen & ~single)
    own = begins[spread] + step
    anchors = np.concatenate([anchors[kept], span_hashes(part.data, own, own + WIDTH)])
    owner, begins = np.concatenate([owner[kept], owner[spread]]), np.concatenate([begins[kept], own])
    sizes = np.concatenate([sizes[kept], np.ones(len(spread), np.int64)])
    if not len(owner):
        return
    reach = np.arange(CONTEXT)
    contexts = np.pad(part.data, (0, CONTEXT))[begins[:, None] + reach]
    contexts[reach >= (sizes + WIDTH - 1)[:, None]] = 0
    contexts[:, -1] = sizes
    docs, begins, sizes = ids[owner], (begins - part.offsets[owner]).astype(np.int32), sizes.astype(np.uint8)

    distinct, which = _settle(contexts, sizes, docs)
    again = np.flatnonzero(docs > docs[distinct][which])  # settled: a smaller document of this task has the whole run
    if len(again):
        yield pa.RecordBatch.from_pydict({"bucket": [-1 - int(ids[0]) % buckets], "anchors": [b""], "docs": [docs[again].tobytes()],
                                          "begins": [begins[again].tobytes()], "sizes": [sizes[again].tobytes()], "contexts": [b""]})
    go = np.flatnonzero(docs == docs[distinct][which])
    go = go[np.argsort(anchors[go], kind="stable")]
    bucket = ((anchors[go] >> np.uint64(32)) * np.uint64(buckets) >> np.uint64(32)).astype(np.int64)
    bounds = group_bounds(bucket)
    rows = [(int(bucket[a]), *(x[go[a:b]].tobytes() for x in (anchors, docs, begins, sizes)),
             pa.compress(contexts[go[a:b]].tobytes(), "zstd", asbytes=True)) for a, b in zip(bounds[:-1], bounds[1:])]
    kinds = [pa.int64(), *[pa.binary()] * 5]
    yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(zip(*rows), kinds)], names=["bucket", "anchors", "docs", "begins", "sizes", "contexts"])


def remove_repeats(docs: DataFrame, crowded: int = CROWDED, text_col: str = "text", whole_characters: bool = False) -> DataFrame:
    """``doc_id, kept, n_bytes, n_removed, n_spans, others`` for every row.

    ``kept`` holds the bytes that stay, ``others`` the row's other columns.  With
    ``whole_characters``, a character that a removed span cuts in two goes whole.
    """
    texts, found = find_repeats(docs, crowded)
    repeats = found.groupBy(F.col("doc_id").alias("id")).agg(F.collect_list(F.struct("begin", "strings")).alias("found"))
    rest = [docs[c] for c in docs.columns if c not in ("doc_id", text_col)]
    rest = rest or [F.lit(True).alias("none")]
    others = docs.select(F.coalesce(docs["doc_id"].cast("long"), F.lit(NO_ID)).alias("own_id"), F.struct(*rest).alias("others"))
    # The small columns meet first, so that texts are shuffled as they were before.
    side = others.dropDuplicates(["own_id"]).join(repeats, F.col("own_id") == F.col("id"), "left").select("own_id", "found", "others")

    def cut(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            at = 0
            for part, doc_ids in with_ids([batch]):
                rows = batch.slice(at, len(part))
                at += len(part)
                columns = [*_cut(part, doc_ids, rows.column(2), whole_characters), rows.column(3)]
                yield pa.RecordBatch.from_arrays(columns, names=["doc_id", "kept", "n_bytes", "n_removed", "n_spans", "others"])

    joined = texts.join(side, texts.doc_id == side.own_id).select("doc_id", "text", "found", "others")
    kinds = T.StructType().add("doc_id", "long").add("kept", "binary")
    for count in ("n_bytes", "n_removed", "n_spans"):
        kinds = kinds.add(count, "long")
    kinds = kinds.add("others", side.schema["others"].dataType)
    return joined.mapInArrow(cut, kinds).withColumn("doc_id", F.nullif("doc_id", F.lit(NO_ID)))


def _cut(part: Slice, doc_ids: pa.Array, found: pa.Array, whole_characters: bool) -> list[pa.Array]:
    counts = found.value_lengths().fill_null(0).to_numpy(zero_copy_only=False)
    runs = found.flatten()
    origin = np.repeat(part.offsets[:-1], counts) + runs.field(0).to_numpy().astype(np.int64)
    strings = runs.field(1).to_numpy()
    change = np.zeros(len(part.data) + 1, np.int32)
    upto = np.repeat(part.offsets[1:], counts) - WIDTH
    for k in range(RUN):
        # A string can only lie outside when texts of different lengths share an id.
        starts = origin[(strings >> k & 1 == 1) & (origin + k <= upto)] + k
        np.add.at(change, starts, 1)
        np.add.at(change, starts + WIDTH, -1)
    gone = np.cumsum(change[:-1]) > 0
    if whole_characters and gone.any():
        leads = np.flatnonzero(part.data & 0xC0 != 0x80)
        gone = np.repeat(np.logical_or.reduceat(gone, leads), np.diff(np.append(leads, len(gone))))
    begins = gone.copy()
    begins[1:] &= ~gone[:-1]
    begins[part.offsets[:-1][part.offsets[:-1] < len(gone)]] |= gone[part.offsets[:-1][part.offsets[:-1] < len(gone)]]
    removed, spans = (np.diff(np.concatenate([[0], np.cumsum(x)])[part.offsets]) for x in (gone, begins))
    kept = part.data[~gone].tobytes()
    ends = np.concatenate([[0], np.cumsum(np.diff(part.offsets) - removed)]).tolist()
    cells = pa.array([kept[a:b] for a, b in zip(ends, ends[1:])], pa.binary())
    return [doc_ids, cells, pa.array(np.diff(part.offsets)), pa.array(removed), pa.array(spans)]
