"""Near-duplicate documents by a grouped prefix join on word shingles.

Two documents link when their shingle sets have a Jaccard similarity of at least
:data:`SIMILARITY` percent.  A document's class is everything reachable by links.

1. Documents with equal sets become one unit, so copies cost nothing further.
2. A first pass looks at each set's smallest hashes only.  Units that share too few
   of them with anyone cannot link and go no further.
3. Of the others, the whole sets count: a unit links only if enough of its shingles
   occur elsewhere, and only with sets that are small enough for what it shares.
4. Each unit's rarest shared shingles form its prefix; similar units have one in
   common.  Units with the same prefix and size form one group.  Pairs of groups are
   filtered by size, then expanded and verified (see :mod:`buzzcube.llm.linking`).

Words are compared by 64-bit hashes.  No similar pair is left out, so the classes
are exact.

Defined cases: A-Z count as a-z; a text of fewer words than a shingle is one
shingle; a null text, or one without words, has no shingles and links with
nothing; a null id counts as the smallest id and stays null in the result; rows
that repeat an id must repeat its text; an empty table gives an empty result;
other columns are never read.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from buzzcube.llm.linking import Store, join_classes, small
from buzzcube.llm.shared_keys import shared_entries
from buzzcube.llm.texts import LOWER_VALUES, NO_ID, Slice, id_and_text, mix, span_hashes, with_ids, words

SHINGLE_WORDS = 5
#: In percent.
SIMILARITY = 75
#: Share of a set by which the first pass exceeds the plain prefix bound: one in this many.
EXTRA = 20
EQUAL_SETS = ["n_shingles", "set_a", "set_b"]
#: All entries of a shared key are wanted one by one, however many there are.
NEVER_CROWDED = 1 << 62


def shingles(part: Slice) -> tuple[np.ndarray, np.ndarray]:
    """Each document's distinct shingle hashes in ascending order, and where each document's begin."""
    starts, ends, firsts = words(part)
    hashes = span_hashes(part.data, starts, ends, LOWER_VALUES)
    step = np.uint64(0x9E3779B97F4A7C15)
    rolled = np.zeros(max(0, len(hashes) - SHINGLE_WORDS + 1), np.uint64)
    for k in range(SHINGLE_WORDS):
        rolled = rolled * step + hashes[k : len(hashes) - SHINGLE_WORDS + 1 + k]
    rolled = mix(rolled)
    found = []
    for a, b in zip(firsts[:-1].tolist(), firsts[1:].tolist()):
        if b - a >= SHINGLE_WORDS:
            own = np.sort(rolled[a : b - SHINGLE_WORDS + 1])
            found.append(own[np.append(True, own[1:] != own[:-1])])
        else:
            whole = np.full(min(1, b - a), b - a, np.uint64)
            for h in hashes[a:b]:
                whole = mix(whole * step + h)
            found.append(whole)
    return np.concatenate(found), np.concatenate([[0], np.cumsum([len(f) for f in found])])


def _prefixes(part: Slice) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    found, bounds = shingles(part)
    size = np.diff(bounds)
    length = np.minimum(size, size - -(-SIMILARITY * size // 100) + size // EXTRA + 1)
    owner = np.repeat(np.arange(len(part)), length)
    place = np.arange(len(owner)) - np.repeat(np.cumsum(length) - length, length)
    # Mixed again, because the smallest hashes would crowd into few tasks.
    return owner, mix(found[bounds[:-1][owner] + place]), size[owner]


def _must_share(size: Column) -> Column:
    """First-pass hashes that a unit shares at least with any similar unit, which may be smaller."""
    return F.floor(F.ceil(size * SIMILARITY / 100) / EXTRA) + 1


def profile(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Each text's number of shingles and two sums that identify its set."""
    for part, doc_ids in with_ids(batches):
        found, bounds = shingles(part)
        yield pa.RecordBatch.from_arrays([doc_ids, pa.array(np.diff(bounds)), *set_sums(found, bounds)], names=["doc_id", "n_shingles", "set_a", "set_b"])


def set_sums(found: np.ndarray, bounds: np.ndarray) -> list[pa.Array]:
    sums = [np.concatenate([[np.uint64(0)], np.cumsum(mix(found + np.uint64(k)))]) for k in (0, 1)]
    return [pa.array((s[bounds[1:]] - s[bounds[:-1]]).view(np.int64)) for s in sums]


def shingle_sets(texts: DataFrame) -> DataFrame:
    """``unit, entries``: every text's shingle hashes as packed numbers."""

    def pack(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part, doc_ids in with_ids(batches):
            found, bounds = shingles(part)
            cells = [found[a:b].tobytes() for a, b in zip(bounds[:-1], bounds[1:])]
            yield pa.RecordBatch.from_arrays([doc_ids, pa.array(cells, pa.binary())], names=["unit", "entries"])

    return texts.select("doc_id", "text").mapInArrow(pack, "unit long, entries binary")


def _all_entries(part: Slice) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    sizes = np.diff(part.offsets) // 8
    return np.repeat(np.arange(len(part)), sizes), part.data.view(np.uint64), np.repeat(sizes, sizes)


def units_of(profiles: DataFrame) -> DataFrame:
    """One ``unit``, the smallest id, for each distinct set that has shingles."""
    return profiles.where("n_shingles > 0").groupBy(*EQUAL_SETS).agg(F.min("doc_id").alias("unit"))


def with_single_ids(texts: DataFrame, profiles: DataFrame) -> DataFrame:
    """``texts`` with one row for each id; nothing is shuffled when no id repeats."""
    repeated = profiles.groupBy("doc_id").count().where("count > 1")
    return texts if repeated.isEmpty() else texts.dropDuplicates(["doc_id"])


def name_components(profiles: DataFrame, units: DataFrame, classes: DataFrame) -> DataFrame:
    """``doc_id, n_shingles, component_id`` for every profiled row."""
    named = units.join(classes, units.unit == classes.node, "left").select(*EQUAL_SETS, F.coalesce("component", "unit").alias("component_id"))
    return profiles.join(named, EQUAL_SETS, "left").select(
        F.nullif("doc_id", F.lit(NO_ID)).alias("doc_id"), "n_shingles",
        F.nullif(F.coalesce("component_id", "doc_id"), F.lit(NO_ID)).alias("component_id"),
    )


def near_duplicates(docs: DataFrame) -> DataFrame:
    """``doc_id, n_shingles, component_id`` for every row."""
    store = Store(docs.sparkSession, "near_duplicates")
    texts = id_and_text(docs).withColumn("doc_id", F.coalesce("doc_id", F.lit(NO_ID)))
    profiles = store.keep(texts.mapInArrow(profile, "doc_id long, n_shingles long, set_a long, set_b long"), "profiles")
    units = store.keep(units_of(profiles), "units")

    sets, held = _possible_units(store, with_single_ids(texts, profiles), units)
    keys, members = _group_by_prefix(store, held)
    classes = join_classes(store, sets, keys, members, SIMILARITY)
    return name_components(profiles, units, classes)


def _possible_units(store: Store, texts: DataFrame, units: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Sets of the units that may link, and their entries that others have too: ``unit, size, key``."""
    shared = shared_entries(texts, _prefixes, NEVER_CROWDED)
    known = shared.groupBy(F.col("doc_id").alias("unit")).agg(F.count("*").alias("shared"), F.max("note").alias("size"))
    possible = store.keep(known.where(F.col("shared") >= _must_share(F.col("size"))).join(units, "unit", "left_semi").select("unit"), "possible")
    sets = store.keep(shingle_sets(texts.join(small(possible), texts.doc_id == possible.unit, "left_semi")), "sets")
    entries = shared_entries(sets.toDF("doc_id", "text"), _all_entries, NEVER_CROWDED)
    entries = store.keep(entries.select(F.col("doc_id").alias("unit"), F.col("note").alias("size"), "key"), "entries")
    linkable = entries.groupBy("unit", "size").agg(F.count("*").alias("held")).where(F.col("held") * 100 >= F.col("size") * SIMILARITY)
    return sets, entries.join(small(linkable.select("unit")), "unit", "left_semi")


def _group_by_prefix(store: Store, held: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Groups of units with one prefix and size, by key, and the members of each group."""
    frequency = held.groupBy("key").agg(F.count("*").alias("holders")).where("holders > 1")
    shared = held.join(frequency, "key").groupBy("unit", "size").agg(F.array_sort(F.collect_list(F.struct("holders", "key"))).alias("by_rarity"))
    # Entries that nobody else has are rarer still.  They fill the prefix first, and match nothing.
    length = F.size("by_rarity") - F.ceil(F.col("size") * SIMILARITY / 100) + 1
    most = F.floor(F.size("by_rarity") * (100 + SIMILARITY) / SIMILARITY) - F.col("size")
    prefixes = shared.where(length > 0).select(
        "unit", "size", most.alias("most"), (F.size("by_rarity") / F.col("size")).alias("rank"),
        F.transform(F.slice("by_rarity", 1, length.cast("int")), lambda entry: entry["key"]).alias("prefix"))
    same = ["size", "prefix_a", "prefix_b"]
    prefixes = store.keep(prefixes.withColumns({"prefix_a": F.xxhash64("prefix"), "prefix_b": F.xxhash64(F.lit(1), "prefix")}), "prefixes")
    groups = prefixes.groupBy(*same).agg(F.min("unit").alias("leader"), F.max("most").alias("most"))
    members = store.keep(prefixes.select(*same, "unit").join(groups, same).select("leader", "unit", F.col("most").alias("group_most")), "members")
    leaders = prefixes.join(small(members.where("unit = leader").select("unit", "group_most")), "unit")
    keys = leaders.select(F.col("unit").alias("leader"), F.explode("prefix").alias("key"), "size", F.col("group_most").alias("most"), "rank")
    return store.keep(keys, "keys"), members.select("leader", "unit")
