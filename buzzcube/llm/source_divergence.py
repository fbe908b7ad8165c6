"""How far the word use of each source differs from the other sources of its language.

A group is a (language, source) pair.  A language's kept terms are those that at
least :data:`MIN_DOCUMENTS` of its documents hold.  Every group, and the language as
a whole, gives each kept term a smoothed share ``p`` in billionths.  Two shares differ
by ``(p - q) ** 2 / q``; all divisions round down.

Shares depend only on a term's count in the group, its level.  For each block of terms,
indicator columns say which terms have which level in which group.  The product of
these columns with their transpose counts, for every two groups and every two levels,
the terms that have both.  Each such joint table is then priced cell by cell, so a
difference is computed once for all terms that share it.  Blocks hold terms of similar
frequency, hence few levels.

Defined cases: null texts, languages and sources count as empty; a group without terms
takes part with counts of zero; a repeated row counts again; an empty table gives an
empty result; other columns are never read.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from buzzcube.llm.linking import Store, small
from buzzcube.llm.texts import LOWER_VALUES, span_hashes, with_ids, words

MIN_DOCUMENTS = 3
BILLION = 1_000_000_000
#: Indicator columns, and terms, of one matrix product.
BLOCK_COLUMNS = 1_000
BLOCK_TERMS = 20_000

#: All ASCII characters but letters.
SEPARATORS = np.array([b < 128 and not chr(b).isalpha() for b in range(256)])


def _count_terms(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Occurrences and documents of each term in each group, merged for every batch."""
    for batch in batches:
        found = []
        for part, groups in with_ids([batch]):
            starts, ends, firsts = words(part, SEPARATORS)
            documents = np.repeat(np.arange(len(part)), np.diff(firsts))
            group = groups.to_numpy()[documents]
            hashes = span_hashes(part.data, starts, ends, LOWER_VALUES)
            order = np.lexsort((hashes, group)) if (group[1:] != group[:-1]).any() else np.argsort(hashes, kind="stable")
            group, hashes, documents = group[order], hashes[order], documents[order]
            new = np.append(True, (hashes[1:] != hashes[:-1]) | (group[1:] != group[:-1]))[: len(hashes)]
            at = np.flatnonzero(new)
            if not len(at):
                continue
            own = np.add.reduceat((new | np.append(True, documents[1:] != documents[:-1])).astype(np.int64), at)
            example = order[at]
            found.append((group[at], hashes[at], np.diff(np.append(at, len(new))), own, _spans(part.data, starts[example], ends[example])))
        if not found:
            continue
        group, hashes, count, own = (np.concatenate(x) for x in list(zip(*found))[:4])
        terms = pa.concat_arrays([x[4] for x in found])
        order = np.lexsort((hashes, group))
        at = np.flatnonzero(np.append(True, (hashes[order][1:] != hashes[order][:-1]) | (group[order][1:] != group[order][:-1])))
        sums = [pa.array(np.add.reduceat(x[order], at)) for x in (count, own)]
        yield pa.RecordBatch.from_arrays([pa.array(group[order[at]]), terms.take(pa.array(order[at])), *sums], names=["group", "term", "count", "documents"])


def _spans(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> pa.Array:
    """The given spans as lower-case strings."""
    sizes = ends - starts
    offsets = np.concatenate([[0], np.cumsum(sizes)])
    chosen = data[np.repeat(starts - offsets[:-1], sizes) + np.arange(offsets[-1])]
    chosen = np.where((chosen >= 65) & (chosen <= 90), chosen + 32, chosen).astype(np.uint8)
    return pa.StringArray.from_buffers(len(starts), pa.py_buffer(offsets.astype(np.int32)), pa.py_buffer(chosen))


def _share(count: str, total: str, terms: str) -> Column:
    """A term's smoothed share in billionths, at least 1."""
    return F.expr(f"1 + ({BILLION}L * ({count} + 1)) div ({total} + {terms})")


def audit(docs: DataFrame, top: int = 200) -> DataFrame:
    """``lang, source, part, item, value, rank`` for every group.

    Part ``pair`` has each other source of the language and the summed difference
    from it.  Part ``term`` has the ``top`` terms that the source uses more than its
    language does.
    """
    store = Store(docs.sparkSession, "source_divergence")
    empty = F.lit("")
    rows = docs.select(*(F.coalesce(docs[c], empty).alias(c) for c in ("lang", "source", "text")))
    numbered = F.row_number().over(Window.orderBy("lang", "source")).cast("long")
    groups = store.keep(rows.select("lang", "source").distinct().withColumn("group", numbered), "groups")
    texts = rows.join(small(groups), ["lang", "source"]).select("group", "text")
    counted = texts.mapInArrow(_count_terms, "group long, term string, count long, documents long")
    counted = counted.groupBy("group", "term").agg(F.sum("count").alias("count"), F.sum("documents").alias("documents"))
    levels = F.collect_list(F.struct("group", "count")).alias("levels")
    kept = counted.join(small(groups.select("group", "lang")), "group").groupBy("lang", "term").agg(
        levels, F.sum("count").alias("count"), F.sum("documents").alias("documents"))
    kept = store.keep(kept.where(F.col("documents") >= MIN_DOCUMENTS).drop("documents"), "kept")

    of_lang = kept.groupBy("lang").agg(F.count("*").alias("n_terms"), F.sum("count").alias("lang_total"))
    uses = kept.select("lang", "term", F.col("count").alias("lang_count"), F.inline("levels"))
    totals = groups.join(uses.groupBy("group").agg(F.sum("count").alias("total")), "group", "left").join(of_lang, "lang", "left")
    totals = store.keep(totals.fillna(0), "totals")

    shares = uses.drop("lang").join(small(totals), "group").withColumns({"p": _share("count", "total", "n_terms"), "q": _share("lang_count", "lang_total", "n_terms")})
    terms = shares.where("p > q").select("lang", "source", F.lit("term").alias("part"), F.col("term").alias("item"), F.expr("((p - q) * (p - q)) div q").alias("value"))

    priced = kept.select("lang", "count", "levels").repartitionByRange("lang", "count").sortWithinPartitions("lang", "count")
    priced = priced.select("lang", "levels.group", "levels.count").mapInArrow(_pricer(totals), "x long, y long, value long")
    sums = priced.groupBy("x", "y").agg(F.sum("value").alias("value"))
    one, other = groups.toDF("lang", "source", "x"), groups.toDF("lang", "item", "y")
    pairs = one.join(other, "lang").where("x != y").join(sums, ["x", "y"], "left")
    pairs = pairs.select("lang", "source", F.lit("pair").alias("part"), "item", F.coalesce("value", F.lit(0)).alias("value"))

    rank = F.row_number().over(Window.partitionBy("lang", "source").orderBy(F.desc("value"), "item"))
    return pairs.withColumn("rank", rank).union(terms.withColumn("rank", rank).where(F.col("rank") <= top))


def _pricer(totals: DataFrame):
    """Sums the differences of every two groups of a language over the terms of a task.

    The totals have one row for each group.  They fit into the result's own size,
    which has a row for every two groups.
    """
    of_lang: dict[str, tuple[np.ndarray, np.ndarray, int]] = {}
    rows = totals.orderBy("group").toPandas()
    for lang, own in rows.groupby("lang"):
        of_lang[lang] = own["group"].to_numpy(), own["total"].to_numpy(), int(own["n_terms"].iloc[0])

    def price(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            langs = batch.column(0).dictionary_encode()
            for number, lang in enumerate(langs.dictionary.to_pylist()):
                own = batch.filter(pa.array(langs.indices.to_numpy() == number))
                groups, totals, n_terms = of_lang[lang]
                sizes = np.diff(own.column(1).offsets.to_numpy())
                held, counts = own.column(1).flatten().to_numpy(), own.column(2).flatten().to_numpy()
                matrix = np.zeros((len(sizes), len(groups)), np.int64)
                matrix[np.repeat(np.arange(len(sizes)), sizes), np.searchsorted(groups, held)] = counts
                values = np.zeros((len(groups), len(groups)), np.int64)
                for begin, end in _blocks(matrix):
                    values += priced_block(matrix[begin:end], totals + n_terms)
                x, y = np.nonzero(values)
                yield pa.RecordBatch.from_arrays([pa.array(groups[x]), pa.array(groups[y]), pa.array(values[x, y])], names=["x", "y", "value"])

    return price


def _blocks(matrix: np.ndarray) -> Iterator[tuple[int, int]]:
    """Cuts terms into runs that have few distinct counts in all groups together."""
    begin, size = 0, BLOCK_TERMS
    while begin < len(matrix):
        end = min(len(matrix), begin + size)
        ordered = np.sort(matrix[begin:end], axis=0)
        levels = ordered.shape[1] + (ordered[1:] != ordered[:-1]).sum()
        if levels > max(BLOCK_COLUMNS, 2 * matrix.shape[1]) and end - begin > 1:
            size = (end - begin) // 2
            continue
        yield begin, end
        begin, size = end, min(BLOCK_TERMS, 2 * size)


def priced_block(matrix: np.ndarray, denominators: np.ndarray) -> np.ndarray:
    """For every two groups (columns), the summed difference of their shares over all terms (rows)."""
    columns, shares, first = [], [], [0]
    for counts, denominator in zip(matrix.T, denominators):
        levels, level = np.unique(counts, return_inverse=True)
        columns.append((level[:, None] == np.arange(len(levels))).astype(np.float32))
        shares.append(1 + BILLION * (levels + 1) // denominator)
        first.append(first[-1] + len(levels))
    indicators, share = np.concatenate(columns, axis=1), np.concatenate(shares)
    joint = (indicators.T @ indicators).astype(np.int64)  # exact: no count reaches 2 ** 24
    difference = share[:, None] - share
    priced = joint * (difference * difference // share)
    return np.add.reduceat(np.add.reduceat(priced, first[:-1], axis=0), first[:-1], axis=1)
