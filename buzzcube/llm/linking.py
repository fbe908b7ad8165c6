"""Classes of similar sets, without turning the pairs of a large family into rows.

Candidate search gives every group of units some keys.  Units that link, or their
groups, share at least one key.  Classes are everything reachable by links:

1. Each key names one leader, and every other holder of the key is compared with it.
   A family of copies is joined by as many comparisons as it has members.
2. Keys whose holders are still in different classes connect these classes to a
   family.  Only units outside the family's largest class are compared with the
   rest, in blocks: a task gets two blocks of sets, compares them in memory and
   returns no more links than it joins classes.

No limit drops a pair, so classes are exact if the keys are.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from buzzcube.config import new_run_dir
from buzzcube.llm.components import connected_components

#: Tables of ids are sent to every task up to this many rows; larger ones are joined by shuffle.
MAX_BROADCAST_ROWS = 1_000_000
#: Entries of all sets in one block of a family.
BLOCK_ENTRIES = 2_000_000

#: Which of many sketches may be similar to one: ``(one, many, places) -> the places left``.
Screen = Callable[[np.ndarray, np.ndarray, np.ndarray], np.ndarray]


def small(rows: DataFrame) -> DataFrame:
    """Marks a table of ids for broadcast when its measured size allows."""
    return F.broadcast(rows) if rows.count() <= MAX_BROADCAST_ROWS else rows


class Store:
    """Tables of one run in the shared folder; writing cuts the lineage."""

    def __init__(self, spark: SparkSession, job: str):
        self.spark, self.folder = spark, new_run_dir(spark, job)

    def keep(self, rows: DataFrame, name: str) -> DataFrame:
        rows.write.parquet(f"{self.folder}/{name}")
        return self.spark.read.schema(rows.schema).parquet(f"{self.folder}/{name}")


def enough_shared(shared: np.ndarray, x_size: np.ndarray, y_size: np.ndarray, percent: int) -> np.ndarray:
    """Whether sets of these sizes with ``shared`` common entries have the similarity, in percent."""
    return 100 * shared >= percent * (x_size + y_size - shared)


def _numbers(column: pa.Array | pa.ChunkedArray, kind: type) -> list[np.ndarray]:
    return [np.frombuffer(cell.as_buffer(), kind) for cell in column]


def join_classes(
    store: Store, sets: DataFrame, keys: DataFrame, members: DataFrame, percent: int, screen: Screen | None = None,
) -> DataFrame:
    """``node, component`` for every unit that links with another; a class is named by its smallest unit.

    ``sets``: ``unit, entries`` (distinct unsigned 64-bit numbers) and, for ``screen``,
    ``sketch`` (unsigned 32-bit numbers).  ``keys``: ``leader, key, size, most, rank``
    for each group of units of one size: the largest size at which another set can
    still link with a member, and how well its leader stands for others.
    ``members``: ``leader, unit``.
    """
    feasible = "size <= head.most and head.size <= most and leader != head.leader"
    best = F.struct("rank", (-F.col("leader")).alias("first"), "leader", "size", "most")
    heads = keys.groupBy("key").agg(F.max(best).alias("head"), F.count("*").alias("holders")).where("holders > 1")
    met = keys.join(heads, "key").where(feasible).select(F.col("leader").alias("a"), F.col("head.leader").alias("b"))
    own = members.where("unit != leader").select(F.col("unit").alias("a"), F.col("leader").alias("b"))
    links = _verify(store, sets, store.keep(met.union(own).distinct(), "leader-pairs"), percent, screen)
    classes = connected_components(links, f"{store.folder}/classes")

    seats = _seats(store, keys, members, classes)
    if seats is None:
        return classes
    found = sets.join(small(seats.select("unit").distinct()), "unit", "left_semi").join(seats, "unit")
    found = found.groupBy("family", "i", "j").applyInArrow(_block_comparer(percent, screen), "a long, b long")
    return connected_components(links.union(store.keep(found, "block-links")), f"{store.folder}/all-classes")


def _verify(store: Store, sets: DataFrame, pairs: DataFrame, percent: int, screen: Screen | None) -> DataFrame:
    """The pairs whose sets are similar, first by their sketches and then by all entries."""

    def both(pairs: DataFrame, column: str) -> DataFrame:
        # Pairs go to the sets of their first unit; of second units only the leaders' sets travel.
        first = sets.select(F.col("unit").alias("a"), F.col(column).alias("x")).join(small(pairs), "a")
        leaders = small(pairs.select("b").distinct())
        second = sets.select(F.col("unit").alias("b"), F.col(column).alias("y")).join(leaders, "b", "left_semi")
        return first.join(second, "b").select("a", "b", "x", "y")

    def tested(test: Callable[[np.ndarray, np.ndarray], bool], kind: type) -> Callable[[Iterable[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
        def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                kept = [bool(test(x, y)) for x, y in zip(_numbers(batch.column(2), kind), _numbers(batch.column(3), kind))]
                yield pa.RecordBatch.from_arrays(batch.columns[:2], names=["a", "b"]).filter(pa.array(kept, pa.bool_()))
        return run

    def similar(x: np.ndarray, y: np.ndarray) -> bool:
        merged = np.sort(np.concatenate([x, y]))
        return enough_shared((merged[1:] == merged[:-1]).sum(), len(x), len(y), percent)

    if screen:
        one_by_one = tested(lambda x, y: len(screen(x, y[None], np.zeros(1, int))), np.uint32)
        pairs = store.keep(both(pairs, "sketch").mapInArrow(one_by_one, "a long, b long"), "screened-pairs")
    return store.keep(both(pairs, "entries").mapInArrow(tested(similar, np.uint64), "a long, b long"), "leader-links")


def _seats(store: Store, keys: DataFrame, members: DataFrame, classes: DataFrame) -> DataFrame | None:
    """Where the units of families with several classes are compared: ``unit, family, i, j, outside, class``."""
    placed = members.join(classes, members.unit == classes.node, "left").select("leader", "unit", F.coalesce("component", "unit").alias("class"))
    placed = store.keep(placed, "placed")
    of_group = placed.groupBy("leader").agg(F.min("class").alias("low"), F.max("class").alias("high"))
    held = keys.join(of_group, "leader").select("leader", "key", "size", "most", "low", "high")
    # A set whose possible partners are all smaller than any holder of the key has none there.
    smallest = held.groupBy("key").agg(F.min("size").alias("least"))
    held = store.keep(held.join(smallest, "key").where("most >= least").drop("least", "most"), "held-keys")
    spread = held.groupBy("key").agg(F.min("low").alias("first"), F.max("high").alias("last")).where("first != last")
    open_groups = held.join(spread.select("key", "first"), "key").select("leader", "size", "first").distinct()
    met = store.keep(placed.join(open_groups, "leader").select("unit", "class", "size", "first"), "open-units")
    if met.isEmpty():
        return None

    families = connected_components(met.select(F.col("class").alias("a"), F.col("first").alias("b")).distinct(), f"{store.folder}/families")
    units = met.select("unit", "class", "size").distinct().join(families, F.col("class") == F.col("node"))
    units = store.keep(units.select("unit", "class", "size", F.col("component").alias("family")), "family-units")
    sizes = units.groupBy("family", "class").agg(F.sum("size").alias("entries"))
    total = sizes.groupBy("family").agg(F.sum("entries").alias("entries"), F.max(F.struct("entries", "class")).alias("largest"))
    blocks = lambda entries: F.greatest(F.lit(1), F.ceil(entries / BLOCK_ENTRIES))
    total = total.select(
        "family", F.col("largest.class").alias("largest"), blocks(F.col("entries")).alias("all_blocks"),
        blocks(F.col("entries") - F.col("largest.entries")).alias("outside_blocks"))
    dealt = units.join(total, "family")

    def seat(rows: DataFrame, own: str, other: str, outside: bool) -> DataFrame:
        place = {own: F.pmod(F.xxhash64("unit"), F.col(f"{'outside' if outside else 'all'}_blocks")), other: F.explode(F.sequence(F.lit(0).cast("long"), F.col(f"{'all' if outside else 'outside'}_blocks") - 1))}
        return rows.select("unit", "family", *(place[c].alias(c) for c in ("i", "j")), F.lit(outside).alias("outside"), "class")

    return store.keep(seat(dealt.where("class != largest"), "i", "j", True).union(seat(dealt, "j", "i", False)), "seats")


def _block_comparer(percent: int, screen: Screen | None) -> Callable[[pa.Table], pa.Table]:
    """Compares the sets outside a family's largest class with all sets of another block."""

    def compare(table: pa.Table) -> pa.Table:
        outside = table["outside"].to_numpy(zero_copy_only=False).astype(bool)
        units, classes = table["unit"].to_numpy(), table["class"].to_numpy().copy()
        entries = _numbers(table["entries"], np.uint64)
        xs, ys = np.flatnonzero(outside), np.flatnonzero(~outside)
        if not len(ys):
            return pa.table({"a": pa.array([], pa.int64()), "b": pa.array([], pa.int64())})
        if screen:
            sketches = np.stack(_numbers(table["sketch"], np.uint32))
            others = sketches[ys]
        sizes = np.array([len(e) for e in entries])
        posted = np.concatenate([entries[y] for y in ys])
        order = np.argsort(posted, kind="stable")
        posted, owners = posted[order], np.repeat(np.arange(len(ys)), sizes[ys])[order]
        links = []
        for x in xs.tolist():
            may = np.flatnonzero(classes[ys] != classes[x])
            if screen:
                may = screen(sketches[x], others, may)
            if not len(may):
                continue
            begin, end = np.searchsorted(posted, entries[x], "left"), np.searchsorted(posted, entries[x], "right")
            count = end - begin
            before = np.cumsum(count) - count
            holders = owners[np.repeat(begin - before, count) + np.arange(count.sum())]
            shared = np.bincount(holders, minlength=len(ys))
            similar = ys[may[enough_shared(shared[may], sizes[x], sizes[ys[may]], percent)]]
            joined, first = np.unique(classes[similar], return_index=True)
            links += [(units[x], units[similar[k]]) for k in first]
            classes[np.isin(classes, joined)] = classes[x]
        a, b = zip(*links) if links else ((), ())
        return pa.table({"a": pa.array(a, pa.int64()), "b": pa.array(b, pa.int64())})

    return compare
