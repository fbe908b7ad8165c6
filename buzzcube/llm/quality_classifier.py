"""A quality classifier from two views of a page, trained together on few labels.

One classifier reads the text's words, the other only the page's metadata: its
source, its language and the shape of its layout.  In each round both are fitted
and then score all unlabelled pages; what one is confident about becomes training
data for the other.  Only the pages that enter a fit are bounded in number, and
each round draws them anew.  Both views are calibrated on labelled pages held back
from training, which also sets how much each counts in the joint score.

Defined cases: a null or empty text has no words, and its metadata decide; null
metadata are a value of their own; rows without a label count as unlabelled;
without labels every page scores 0.5; every input row gives one output row,
repeated rows and null ids included; an empty table gives an empty result.
"""

from __future__ import annotations

import pickle
import zlib
from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from buzzcube.llm.learning import FEATURE_BITS, FEATURES, adam, bounded_sample, fit_in_one_task, sigmoid, word_features
from buzzcube.llm.texts import WHITE, Slice, id_and_text, span_hashes, with_ids, words

#: Labelled pages, and confidently scored unlabelled ones, that enter one fit, at most.
LABELLED_ROWS = 6_000
UNLABELLED_ROWS = 6_000
ROUNDS = 4
#: A view passes on a pseudo-label when it is at least this sure.
CONFIDENCE = 0.97
MIN_DOCUMENTS = 4
METADATA_SLOTS = 64

_KINDS = np.zeros((5, 256), bool)
_KINDS[0, 65:91] = _KINDS[1, 48:58] = True
_KINDS[2] = WHITE
_KINDS[3, 10] = True
_KINDS[4, [b for b in range(33, 127) if not chr(b).isalnum()]] = True


def content(part: Slice) -> tuple[np.ndarray, np.ndarray]:
    """Three features a word, and each document's first.

    They are the word as written, its last three bytes, and whether it repeats
    the word before it.
    """
    starts, ends, firsts = words(part)
    hashes = span_hashes(part.data, starts, ends)
    found = np.zeros((len(starts), 3), np.int32)
    found[:, 0] = word_features(hashes)
    found[:, 1] = word_features(~span_hashes(part.data, np.maximum(starts, ends - 3), ends))
    found[1:, 2] = hashes[1:] == hashes[:-1]
    return found.ravel(), 3 * firsts


def metadata(part: Slice, columns: Sequence[list]) -> np.ndarray:
    """One row a document: layout measures, then one slot for each hashed metadata value."""
    size = np.diff(part.offsets)
    totals = [np.concatenate([[0], np.cumsum(kind[part.data])]) for kind in _KINDS]
    upper, digits, white, lines, marks = ((t[part.offsets[1:]] - t[part.offsets[:-1]]) / np.maximum(size, 1) for t in totals)
    layout = [np.log1p(size) / 10, 3 * upper, 3 * digits, 3 * white, 30 * lines, 3 * marks]
    found = np.zeros((len(part), len(layout) + METADATA_SLOTS))
    found[:, : len(layout)] = np.transpose(layout)
    for k, column in enumerate(columns):
        slots = [zlib.crc32(f"{k}:{value}".encode()) % METADATA_SLOTS for value in column]
        found[np.arange(len(part)), len(layout) + np.array(slots, int)] = 1
    return found


@dataclass
class TwoViews:
    words: np.ndarray
    word_bias: float
    page: np.ndarray
    joint: np.ndarray  # weight of each view's log-odds, and a constant

    def log_odds(self, features: np.ndarray, firsts: np.ndarray, pages: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        total = np.concatenate([[0], np.cumsum(self.words[features])])
        mean = (total[firsts[1:]] - total[firsts[:-1]]) / np.maximum(np.diff(firsts), 1)
        return self.word_bias + mean, self.page[-1] + pages @ self.page[:-1]

    def score(self, text: np.ndarray, page: np.ndarray) -> np.ndarray:
        return sigmoid(np.clip(text, -30, 30) * self.joint[0] + np.clip(page, -30, 30) * self.joint[1] + self.joint[2])


def fit(documents: list[tuple[int | None, tuple[np.ndarray, np.ndarray]]], earlier: TwoViews | None = None) -> TwoViews:
    """One round on (label or None, (content features, metadata row)); each view of ``earlier`` labels pages for the other."""
    size = 1 << FEATURE_BITS
    model = TwoViews(np.zeros(size), 0.0, np.zeros(1), np.zeros(3))
    label = np.array([-1 if y is None else y for y, _ in documents])
    if not (label >= 0).any():
        model.page = np.zeros(7 + METADATA_SLOTS)
        return model
    pages = np.array([page for _, (_, page) in documents])
    seen = np.zeros(size, np.int32)
    for _, (f, _) in documents:
        seen[np.unique(f)] += 1
    features = np.concatenate([f for _, (f, _) in documents])
    counts = np.array([len(f) for _, (f, _) in documents])
    firsts = np.concatenate([[0], np.cumsum(counts)])
    owner = np.repeat(np.arange(len(documents)), counts)
    known = seen[features] >= MIN_DOCUMENTS
    if earlier:
        model.words = earlier.words.copy()
        known |= model.words[features] != 0
    pairs, times = np.unique(owner[known].astype(np.int64) << FEATURE_BITS | features[known], return_counts=True)
    owner, (used, column) = pairs >> FEATURE_BITS, np.unique(pairs & (size - 1), return_inverse=True)
    share = times / np.maximum(counts, 1)[owner]

    # Counted among labelled pages only, so that every round holds back the same ones.
    held_back = (label >= 0) & (np.cumsum(label >= 0) % 5 == 0)
    targets = [np.where(held_back, -1, label) for _ in range(2)]
    x = np.append(model.words[used], earlier.word_bias if earlier else 0)
    model.page = earlier.page if earlier else np.zeros(pages.shape[1] + 1)
    if earlier:
        for odds, other in zip(earlier.log_odds(features, firsts, pages), (1, 0)):
            chance = sigmoid(odds)
            sure = (label < 0) & (np.maximum(chance, 1 - chance) >= CONFIDENCE)
            targets[other] = np.where(sure, chance > 0.5, targets[other])

    def pull(odds: np.ndarray, target: np.ndarray) -> np.ndarray:
        return np.where(target >= 0, sigmoid(odds) - target, 0) / max(1, (target >= 0).sum())

    def text_odds(x: np.ndarray) -> np.ndarray:
        return x[-1] + np.bincount(owner, x[column] * share, minlength=len(label))

    def text_gradient(x: np.ndarray) -> np.ndarray:
        g = pull(text_odds(x), targets[0])
        return np.append(np.bincount(column, g[owner] * share, minlength=len(used)) + 1e-7 * x[:-1], g.sum())

    def page_gradient(x: np.ndarray) -> np.ndarray:
        g = pull(x[-1] + pages @ x[:-1], targets[1])
        return np.append(g @ pages + 1e-5 * x[:-1], g.sum())

    x = adam(text_gradient, x, steps=20 if earlier else 60, rate=0.5)
    model.page = adam(page_gradient, model.page, steps=200, rate=0.1)
    model.words[used], model.word_bias = x[:-1], float(x[-1])

    judge = held_back if len(set(label[held_back])) == 2 else label >= 0
    views = np.clip(np.transpose([text_odds(x), model.page[-1] + pages @ model.page[:-1]]), -30, 30)[judge]
    views = np.column_stack([views, np.ones(len(views))])
    model.joint = adam(lambda w: views.T @ (sigmoid(views @ w) - label[judge]) / len(views) + 1e-3 * w, np.array([0.5, 0.5, 0.0]), 300, 0.02)
    return model


def _inputs(docs: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Id, text and the metadata as text, under names of their own."""
    return id_and_text(docs.select("doc_id", "text")) if not columns else docs.select(
        docs["doc_id"].cast("long").alias("doc_id"), F.coalesce(docs["text"], F.lit("")).alias("text"),
        *(docs[c].cast("string").alias(f"metadata_{k}") for k, c in enumerate(columns)),
    )


def _views(batches: Iterable[pa.RecordBatch], first: int) -> Iterator[tuple[pa.RecordBatch, np.ndarray, np.ndarray, np.ndarray]]:
    """For each slice: its rows, content features, each document's first, metadata rows (columns from ``first`` on)."""
    for batch in batches:
        at = 0
        for part, _ in with_ids([batch]):
            rows = batch.slice(at, len(part))
            at += len(part)
            yield rows, *content(part), metadata(part, [c.to_pylist() for c in rows.columns[first:]])


def train(docs: DataFrame, labels: DataFrame, columns: Sequence[str] = ("source", "lang"), labelled: int = LABELLED_ROWS, unlabelled: int = UNLABELLED_ROWS) -> TwoViews:
    """Co-train on ``labels`` (``doc_id, label``: 1 good, 0 bad) and all other pages.

    A fit takes at most ``labelled`` labelled pages and ``unlabelled`` others.
    """
    known = labels.where("doc_id is not null and label is not null").select(F.col("doc_id").alias("id"), "label")
    inputs = _inputs(docs, columns)

    def features(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows, f, firsts, pages in _views(batches, 2):
            cells = [pickle.dumps((f[a:b], page)) for a, b, page in zip(firsts[:-1], firsts[1:], pages)]
            yield pa.RecordBatch.from_arrays([rows.column(0).cast(pa.int32()), pa.array(cells, pa.binary())], names=["label", "features"])

    def fit_on(chosen: DataFrame, earlier: TwoViews | None) -> TwoViews:
        sample = inputs.join(F.broadcast(chosen), inputs.doc_id == chosen.id).select("label", "text", *inputs.columns[2:])
        return fit_in_one_task(sample.mapInArrow(features, FEATURES), partial(fit, earlier=earlier))

    given = bounded_sample(known, labelled, "id")
    model = fit_on(given, None)
    for turn in range(1, ROUNDS if model.page.any() else 1):
        others = _confident(docs, model, columns).join(known.select("id"), "id", "left_anti")
        drawn = bounded_sample(others.withColumn("draw", F.xxhash64("id", F.lit(turn))), unlabelled, "draw")
        model = fit_on(given.union(drawn.select("id", F.lit(None).cast("int")).distinct()), model)
    return model


def _confident(docs: DataFrame, model: TwoViews, columns: Sequence[str]) -> DataFrame:
    """The ``id`` of every page that at least one view is sure about."""
    sure = [F.greatest(F.col(view), 1 - F.col(view)) >= CONFIDENCE for view in ("text_score", "page_score")]
    return score(docs, model, columns).where(F.col("doc_id").isNotNull() & (sure[0] | sure[1])).select(F.col("doc_id").alias("id"))


def score(docs: DataFrame, model: TwoViews, columns: Sequence[str] = ("source", "lang")) -> DataFrame:
    """``doc_id, text_score, page_score, score``: each view's own probability of good quality, and the joint one."""
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows, f, firsts, pages in _views(batches, 2):
            text, page = shared.value.log_odds(f, firsts, pages)
            scores = [sigmoid(text), sigmoid(page), shared.value.score(text, page)]
            yield pa.RecordBatch.from_arrays([rows.column(0), *map(pa.array, scores)], names=["doc_id", "text_score", "page_score", "score"])

    return _inputs(docs, columns).mapInArrow(run, "doc_id long, text_score double, page_score double, score double")
