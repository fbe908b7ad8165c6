"""Near-duplicate documents by MinHash bands and sequential Bayesian verification.

Two documents link when their sets of five-word shingles have a Jaccard similarity
of at least :data:`SIMILARITY` percent.  A document's class is everything reachable
by links; the document with the smallest id stays.

1. Documents with equal sets become one unit.
2. A unit's sketch holds, for each of :data:`HASHES` hash functions, its smallest
   value.  Units with the same values throughout a band are candidates.
3. A candidate pair's sketches are compared in batches.  After each batch, the number
   of equal values gives a posterior distribution of the similarity (with a uniform
   prior).  A pair goes as soon as the similarity reaches the bound with a probability
   below :data:`MISS`.
4. Surviving pairs are verified on their full sets, so every link is exact.

A pair exactly at the bound shares no band with a probability of 8 in a million,
and is pruned wrongly about as seldom.  Pairs above it are missed more seldom still.

Defined cases: as for :mod:`buzzcube.llm.near_duplicates`.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from math import comb

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from buzzcube.llm.linking import Store, join_classes, small
from buzzcube.llm.near_duplicates import name_components, set_sums, shingles, units_of, with_single_ids
from buzzcube.llm.texts import NO_ID, id_and_text, mix, with_ids

#: In percent.
SIMILARITY = 85
HASHES = 100
BAND_ROWS = 5
#: Values compared before each decision.
BATCH = 10
#: Probability at which a pair that is similar enough may be pruned.
MISS = 1e-5

_FACTORS = mix(np.arange(1, HASHES + 1, dtype=np.uint64)) | np.uint64(1)


def sketches(found: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """One row of smallest hash values for each set; an empty set has zeros."""
    rows = np.zeros((len(bounds) - 1, HASHES), np.uint32)
    filled = bounds[1:] > bounds[:-1]
    if filled.any():
        for k, factor in enumerate(_FACTORS):
            rows[filled, k] = np.minimum.reduceat(found * factor, bounds[:-1][filled]) >> np.uint64(32)
    return rows


def band_keys(rows: np.ndarray) -> np.ndarray:
    """One number for each band of each sketch."""
    banded = rows.reshape(len(rows), -1, BAND_ROWS).astype(np.uint64)
    keys = np.broadcast_to(np.arange(banded.shape[1], dtype=np.uint64), banded.shape[:2])
    for k in range(BAND_ROWS):
        keys = mix(keys * np.uint64(0x9E3779B97F4A7C15) + banded[:, :, k])
    return keys


def needed_matches(seen: int, similarity: float = SIMILARITY / 100, miss: float = MISS) -> int:
    """Fewest equal values of ``seen`` at which the similarity may still reach the bound.

    With a uniform prior, the posterior probability of at least ``similarity`` is that
    of at most ``matches`` successes in ``seen + 1`` trials.
    """
    reached, matches = 0.0, -1
    while reached < miss:
        matches += 1
        reached += comb(seen + 1, matches) * similarity**matches * (1 - similarity) ** (seen + 1 - matches)
    return matches


_STEPS = [(upto - BATCH, upto, needed_matches(upto)) for upto in range(BATCH, HASHES + 1, BATCH)]


def may_be_similar(one: np.ndarray, many: np.ndarray, places: np.ndarray) -> np.ndarray:
    """Those of the ``places`` in ``many`` whose sketches survive the batchwise comparison with ``one``."""
    matches = np.zeros(len(places), np.int64)
    for begin, end, needed in _STEPS:
        matches = matches + (many[places, begin:end] == one[begin:end]).sum(1)
        places, matches = places[matches >= needed], matches[matches >= needed]
    return places


def _profile(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for part, doc_ids in with_ids(batches):
        found, bounds = shingles(part)
        keys = band_keys(sketches(found, bounds)).view(np.int64)
        bands = pa.ListArray.from_arrays(np.arange(len(keys) + 1, dtype=np.int32) * keys.shape[1], keys.ravel())
        columns = [doc_ids, pa.array(np.diff(bounds)), *set_sums(found, bounds), bands]
        yield pa.RecordBatch.from_arrays(columns, names=["doc_id", "n_shingles", "set_a", "set_b", "bands"])


def _sets(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for part, doc_ids in with_ids(batches):
        found, bounds = shingles(part)
        entries = [found[a:b].tobytes() for a, b in zip(bounds[:-1], bounds[1:])]
        rows = [row.tobytes() for row in sketches(found, bounds)]
        yield pa.RecordBatch.from_arrays([doc_ids, pa.array(entries, pa.binary()), pa.array(rows, pa.binary())], names=["unit", "entries", "sketch"])


def near_duplicates(docs: DataFrame) -> DataFrame:
    """``doc_id, n_shingles, component_id, kept`` for every row."""
    store = Store(docs.sparkSession, "minhash_duplicates")
    texts = id_and_text(docs).withColumn("doc_id", F.coalesce("doc_id", F.lit(NO_ID)))
    profiles = store.keep(texts.mapInArrow(_profile, "doc_id long, n_shingles long, set_a long, set_b long, bands array<long>"), "profiles")
    units = store.keep(units_of(profiles), "units")

    banded = profiles.join(small(units.select("unit")), F.col("doc_id") == F.col("unit"), "left_semi")
    banded = banded.select("doc_id", F.col("n_shingles").alias("size"), F.explode("bands").alias("key"))
    shared = banded.groupBy("key").agg(F.count_distinct("doc_id").alias("holders")).where("holders > 1")
    candidates = store.keep(banded.join(shared, "key").distinct(), "candidates")
    # A text that others were copied from shares its bands with most of them.
    ranks = candidates.groupBy(F.col("doc_id").alias("leader")).agg(F.sum("holders").cast("double").alias("rank"))
    most = F.floor(F.col("size") * 100 / SIMILARITY).alias("most")
    keys = store.keep(candidates.withColumnRenamed("doc_id", "leader").join(ranks, "leader").select("leader", "key", "size", most, "rank"), "keys")
    members = ranks.select("leader", F.col("leader").alias("unit"))

    wanted = small(members.select("unit"))
    single = with_single_ids(texts, profiles)
    sets = store.keep(single.join(wanted, single.doc_id == wanted.unit, "left_semi").mapInArrow(_sets, "unit long, entries binary, sketch binary"), "sets")
    found = name_components(profiles, units, join_classes(store, sets, keys, members, SIMILARITY, may_be_similar))
    return found.withColumn("kept", F.col("doc_id").eqNullSafe(F.col("component_id")))
