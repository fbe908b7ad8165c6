"""Toxic documents and the sentences that make them so, learnt from document labels alone.

Multiple-instance learning: a document is toxic if at least one of its sentences
is.  Each sentence gets a probability from its words, and noisy-or combines them
(one minus the product of the complements).  The labels of whole documents train
the sentence scorer through that formula, so it can afterwards point at the
sentences.

Defined cases: a null or empty text has no sentence and scores 0; rows without a
label are not used for training; without any training row, or with one class
only, the scorer still runs and gives what the labels say; every input row gives
one output row, repeated rows and null ids included; an empty table gives an
empty result; only the text is ever an input of the score.
"""

from __future__ import annotations

import pickle
from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from buzzcube.llm.learning import FEATURE_BITS, FEATURES, adam, bounded_sample, fit_in_one_task, sigmoid, word_features
from buzzcube.llm.texts import LOWER_VALUES, WHITE, Slice, id_and_text, span_hashes, with_ids, words

#: Labelled documents used for training, at most.
TRAINING_ROWS = 12_000
#: Words seen in fewer training documents carry no weight.
MIN_DOCUMENTS = 4
#: Pull of word weights towards zero.
PENALTY = 1.0

#: Bytes at a word's beginning that count as its stems.
STEM_BYTES = (6, 7)

SEPARATORS = WHITE.copy()
SEPARATORS[[b for b in range(33, 127) if not chr(b).isalnum()]] = True
SENTENCE_ENDS = np.zeros(256, bool)
SENTENCE_ENDS[list(b".!?\n")] = True


def sentences(part: Slice) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Of a slice: features, each sentence's first feature, each document's first sentence, each sentence's start.

    A word gives one feature for itself and one for each of its stems, so that
    inflected and compound forms of an insult are known by their beginning.
    """
    starts, ends, firsts = words(part, SEPARATORS)
    ended = np.concatenate([[0], np.cumsum(SENTENCE_ENDS[part.data])])[starts] if len(starts) else starts
    new = np.ones(len(starts), bool)
    new[1:] = ended[1:] != ended[:-1]
    new[firsts[firsts < len(starts)]] = True
    begins = np.flatnonzero(new)
    forms = [ends, *(np.minimum(ends, starts + size) for size in STEM_BYTES)]
    features = np.empty((len(starts), len(forms)), np.int32)
    for k, upto in enumerate(forms):
        features[:, k] = word_features(span_hashes(part.data, starts, upto, LOWER_VALUES) + np.uint64(k << 62))
    return features.ravel(), begins * len(forms), np.searchsorted(begins, firsts), starts[begins]


@dataclass
class SentenceScorer:
    weights: np.ndarray
    bias: float

    def hazard(self, features: np.ndarray, begins: np.ndarray) -> np.ndarray:
        """Minus the log of each sentence's chance to be harmless."""
        if not len(begins):
            return np.zeros(0)
        return np.logaddexp(0, self.bias + np.add.reduceat(self.weights[features], begins))


def fit(documents: list[tuple[int | None, tuple[np.ndarray, np.ndarray]]]) -> SentenceScorer:
    """Train on (label, (features, sentence starts)) of whole documents."""
    documents = [d for d in documents if len(d[1][1])]
    size = 1 << FEATURE_BITS
    if not documents:
        return SentenceScorer(np.zeros(size), -20.0)
    seen = np.zeros(size, np.int32)
    for _, (features, _) in documents:
        seen[np.unique(features)] += 1
    toxic = np.array([label for label, _ in documents], float)
    features = np.concatenate([f for _, (f, _) in documents])
    sentence = np.concatenate([np.repeat(np.arange(len(b)), np.diff(np.append(b, len(f)))) for _, (f, b) in documents])
    counts = np.array([len(b) for _, (_, b) in documents])
    before = np.cumsum(counts) - counts
    sentence += np.repeat(before, [len(f) for _, (f, _) in documents])
    known = seen[features] >= MIN_DOCUMENTS
    used, features = np.unique(features[known], return_inverse=True)
    sentence = sentence[known]

    def gradient(x: np.ndarray) -> np.ndarray:
        z = x[-1] + np.bincount(sentence, x[features], minlength=int(counts.sum()))
        hazard = np.add.reduceat(np.logaddexp(0, z), before)
        pull = np.where(toxic > 0, -1 / np.expm1(np.clip(hazard, 1e-6, 50)), 1.0)
        g = np.repeat(pull, counts) * sigmoid(z)
        return np.append(np.bincount(features, g[sentence], minlength=len(used)) + PENALTY * x[:-1], g.sum())

    x = adam(gradient, np.append(np.zeros(len(used)), -6.0), steps=120, rate=0.1)
    weights = np.zeros(size)
    weights[used] = x[:-1]
    return SentenceScorer(weights, float(x[-1]))


def train(docs: DataFrame, labels: DataFrame, rows: int = TRAINING_ROWS) -> SentenceScorer:
    """Fit on at most ``rows`` of ``labels`` (``doc_id, label``: 1 toxic, 0 not) and their documents' whole texts."""
    chosen = bounded_sample(labels.where("doc_id is not null and label is not null").select(F.col("doc_id").alias("id"), "label"), rows, "id")
    texts = id_and_text(docs)
    labelled = texts.join(chosen, texts.doc_id == chosen.id).select("label", "text")

    def features(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part, label in with_ids(batches):
            f, begins, firsts, _ = sentences(part)
            bounds = np.append(begins, len(f))
            cells = [pickle.dumps((f[bounds[a] : bounds[b]], begins[a:b] - bounds[a])) for a, b in zip(firsts[:-1], firsts[1:])]
            yield pa.RecordBatch.from_arrays([label.cast(pa.int32()), pa.array(cells, pa.binary())], names=["label", "features"])

    return fit_in_one_task(labelled.mapInArrow(features, FEATURES), fit)


def score(docs: DataFrame, model: SentenceScorer, at_least: float = 0.5) -> DataFrame:
    """``doc_id, score, offending``: the document's probability, and the sentences of at least ``at_least``.

    Each offending sentence has its ``start`` (bytes before its first word) and ``score``.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part, doc_ids in with_ids(batches):
            features, begins, firsts, starts = sentences(part)
            hazard = shared.value.hazard(features, begins)
            total = np.concatenate([[0], np.cumsum(hazard)])
            bad = np.flatnonzero(-np.expm1(-hazard) >= at_least)
            owner = np.searchsorted(firsts, bad, "right") - 1
            spans = pa.StructArray.from_arrays([pa.array(starts[bad] - part.offsets[owner]), pa.array(-np.expm1(-hazard[bad]))], ["start", "score"])
            bounds = pa.array(np.searchsorted(bad, firsts).astype(np.int32))
            yield pa.RecordBatch.from_arrays(
                [doc_ids, pa.array(-np.expm1(total[firsts[:-1]] - total[firsts[1:]])), pa.ListArray.from_arrays(bounds, spans)],
                names=["doc_id", "score", "offending"],
            )

    return id_and_text(docs).mapInArrow(run, "doc_id long, score double, offending array<struct<start: long, score: double>>")
