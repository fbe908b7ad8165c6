"""Ranked lexical search of many queries over all documents, with hashed max-sketches.

A document's impact for a term is what the term adds to its score.  Documents are
scored for a block of queries at once:

1. One pass over the texts keeps each document's length and its counts of the
   block's terms.  Term weights follow from the counts of all documents.
2. Every document's impacts are folded into a sketch of :data:`WIDTH` places, which
   holds the largest impact that falls into each.  Looking up a query's terms there
   gives an upper bound of its score, for many documents and queries by one matrix
   product.
3. For each query, a task rescores its documents exactly, highest bound first, until
   no bound reaches the score of the last document in its list.  The lists of all
   tasks are then merged.

Integers below 2 ** 53 are exact in doubles, so bounds never fall below a score.

Defined cases: a null text has no terms; a document or query without terms is in no
result; a null id ranks as the smallest and stays null; a repeated row is ranked like
any other; queries that repeat an id are one query with the terms of all; an empty
table of either kind gives an empty result; other columns are never read.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import reduce
from math import floor, log

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from buzzcube.llm.linking import Store
from buzzcube.llm.texts import LOWER_VALUES, NO_ID, id_and_text, span_hashes, with_ids, words

#: Places of a sketch.
WIDTH = 512
#: Terms of all queries that are searched for in one pass.
BLOCK_TERMS = 20_000
#: Documents that a task sketches together.
BLOCK_DOCUMENTS = 2_000
#: Groups of tasks whose lists are merged first.
MERGE_GROUPS = 64

#: All ASCII characters but digits and letters.
SEPARATORS = np.array([b < 128 and not chr(b).isalnum() for b in range(256)])

Entries = tuple[np.ndarray, np.ndarray]


@dataclass
class Queries:
    """A block of queries: their ids, all their terms in ascending order, and which query has which."""

    ids: list[int | None]
    terms: np.ndarray
    has: np.ndarray


def _terms(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for part, ids in with_ids(batches):
        starts, ends, firsts = words(part, SEPARATORS)
        hashes = span_hashes(part.data, starts, ends, LOWER_VALUES)
        cells = [np.unique(hashes[a:b]).tobytes() for a, b in zip(firsts[:-1], firsts[1:])]
        yield pa.RecordBatch.from_arrays([ids, pa.array(cells, pa.binary())], names=["item_id", "terms"])


def _query_blocks(queries: DataFrame) -> Iterator[Queries]:
    rows = queries.mapInArrow(_terms, "item_id long, terms binary").groupBy("item_id").agg(F.collect_set("terms").alias("terms"))
    ids, own, size = [], [], 0
    for row in rows.orderBy("item_id").toLocalIterator():
        ids.append(row.item_id)
        own.append(np.unique(np.concatenate([np.frombuffer(cell, np.uint64) for cell in row.terms])))
        size += len(own[-1])
        if size >= BLOCK_TERMS:
            yield _block(ids, own)
            ids, own, size = [], [], 0
    if size:
        yield _block(ids, own)


def _block(ids: list[int | None], own: list[np.ndarray]) -> Queries:
    terms = np.unique(np.concatenate(own))
    has = np.zeros((len(ids), len(terms)), bool)
    for query, mine in enumerate(own):
        has[query, np.searchsorted(terms, mine)] = True
    return Queries(ids, terms, has)


def search(docs: DataFrame, queries: DataFrame, k: int = 50) -> DataFrame:
    """``item_id, rank, doc_id, score``: each query's ``k`` best documents.

    ``queries`` has the columns ``item_id`` and ``text``.
    """
    spark = docs.sparkSession
    store = Store(spark, "lexical_search")
    texts = id_and_text(docs).withColumn("doc_id", F.coalesce("doc_id", F.lit(NO_ID)))
    found = [
        _search_block(store, texts, block, k, str(number))
        for number, block in enumerate(_query_blocks(id_and_text(queries, "item_id")))
    ]
    empty = spark.createDataFrame([], "item_id long, rank int, doc_id long, score long")
    return reduce(DataFrame.union, found) if found else empty


def _search_block(store: Store, texts: DataFrame, queries: Queries, k: int, name: str) -> DataFrame:
    terms = queries.terms

    def count(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part, doc_ids in with_ids(batches):
            starts, ends, firsts = words(part, SEPARATORS)
            hashes = span_hashes(part.data, starts, ends, LOWER_VALUES)
            places = np.minimum(np.searchsorted(terms, hashes), len(terms) - 1)
            wanted = terms[places] == hashes
            owner = np.repeat(np.arange(len(part)), np.diff(firsts))
            cells, counts = np.unique(owner[wanted] * len(terms) + places[wanted], return_counts=True)
            bounds = np.searchsorted(cells, np.arange(len(part) + 1) * len(terms))
            columns = [(cells % len(terms)).astype(np.int32), counts.astype(np.int32)]
            packed = [pa.array([c[a:b].tobytes() for a, b in zip(bounds[:-1], bounds[1:])], pa.binary()) for c in columns]
            yield pa.RecordBatch.from_arrays([doc_ids, pa.array(np.diff(firsts)), *packed], names=["doc_id", "n", "terms", "counts"])

    counted = store.keep(texts.mapInArrow(count, "doc_id long, n long, terms binary, counts binary"), f"counted-{name}")
    totals = counted.agg(F.count_if(F.col("n") > 0).alias("documents"), F.coalesce(F.sum("n"), F.lit(0)).alias("terms")).first()
    if not totals.terms:
        return store.spark.createDataFrame([], "item_id long, rank int, doc_id long, score long")

    def count_holders(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        holders = np.zeros(len(terms), np.int64)
        for batch in batches:
            held = np.frombuffer(b"".join(batch.column(0).to_pylist()), np.int32)
            holders += np.bincount(held, minlength=len(terms))
        some = np.flatnonzero(holders)
        yield pa.RecordBatch.from_arrays([pa.array(some), pa.array(holders[some])], names=["term", "holders"])

    holders = counted.select("terms").mapInArrow(count_holders, "term long, holders long").groupBy("term").agg(F.sum("holders").alias("holders"))
    weights = np.zeros(len(terms), np.int64)
    for row in holders.collect():  # one row for each term of the block
        weights[row.term] = floor(1000 * log((2 * totals.documents + 2) / (2 * row.holders + 1)))

    lists = counted.mapInArrow(_list_maker(queries, weights, totals.documents, totals.terms, k), "query long, doc_id long, score long")
    best = lambda *keys: F.row_number().over(Window.partitionBy(*keys).orderBy(F.desc("score"), "doc_id"))
    # Many tasks make a list each, so groups of them are merged before the whole.
    merged = lists.withColumn("part", F.spark_partition_id() % MERGE_GROUPS).withColumn("rank", best("query", "part")).where(F.col("rank") <= k)
    ranked = merged.withColumn("rank", best("query")).where(F.col("rank") <= k)
    items = store.spark.createDataFrame(list(enumerate(queries.ids)), "query long, item_id long")
    ranked = ranked.join(F.broadcast(items), "query")
    return ranked.select("item_id", "rank", F.nullif("doc_id", F.lit(NO_ID)).alias("doc_id"), "score")


def _list_maker(queries: Queries, weights: np.ndarray, n_documents: int, n_terms: int, k: int):
    """Makes each task's list of the ``k`` best documents for every query."""
    has, n_queries = queries.has, len(queries.ids)
    lookups = np.zeros((WIDTH, n_queries))
    query, term = np.nonzero(has)
    np.add.at(lookups, (term % WIDTH, query), 1)

    def rescored(wanted: np.ndarray, documents: np.ndarray, entries: Entries, first: np.ndarray) -> np.ndarray:
        """The exact scores of some documents for the query with the terms ``wanted``."""
        terms, impacts = entries
        count = first[documents + 1] - first[documents]
        before = np.cumsum(count) - count
        at = np.repeat(first[documents] - before, count) + np.arange(count.sum())
        return np.bincount(np.repeat(np.arange(len(documents)), count), np.where(wanted[terms[at]], impacts[at], 0), len(documents)).astype(np.int64)

    def make(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        scores, ids = np.zeros((n_queries, k), np.int64), np.zeros((n_queries, k), np.int64)
        for batch in batches:
            for at in range(0, batch.num_rows, BLOCK_DOCUMENTS):
                some = batch.slice(at, BLOCK_DOCUMENTS)
                doc_ids, n = some.column(0).to_numpy(), some.column(1).to_numpy()
                cells = some.column(2).to_pylist()
                first = np.concatenate([[0], np.cumsum([len(c) // 4 for c in cells])])
                terms = np.frombuffer(b"".join(cells), np.int32)
                counts = np.frombuffer(b"".join(some.column(3).to_pylist()), np.int32).astype(np.int64)
                owner = np.repeat(np.arange(len(cells)), np.diff(first))
                length = 100 - 50 + (50 * n * n_documents) // n_terms
                impacts = weights[terms] * ((1_000_000_000 * counts) // (1000 * counts + 20 * length[owner]))
                sketches = np.zeros((len(cells), WIDTH))
                np.maximum.at(sketches, (owner, terms % WIDTH), impacts)
                bounds = sketches @ lookups
                for q in range(n_queries):
                    may = np.flatnonzero(bounds[:, q] >= max(1, scores[q, -1]))
                    may = may[np.argsort(-bounds[may, q])]
                    for begin in range(0, len(may), 2 * k):
                        if bounds[may[begin], q] < scores[q, -1]:
                            break
                        chosen = may[begin : begin + 2 * k]
                        exact = np.append(scores[q], rescored(has[q], chosen, (terms, impacts), first))
                        named = np.append(ids[q], doc_ids[chosen])
                        order = np.lexsort((named, -exact))[:k]
                        scores[q], ids[q] = exact[order], named[order]
        query, place = np.nonzero(scores)
        yield pa.RecordBatch.from_arrays([pa.array(query), pa.array(ids[query, place]), pa.array(scores[query, place])], names=["query", "doc_id", "score"])

    return make
