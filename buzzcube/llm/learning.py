"""Shared parts of the text classifiers: bounded training samples, hashed word features, fitting.

Models are fitted in one task on a sample with a documented bound; everything
else, scoring above all, covers whole tables in parallel.
"""

from __future__ import annotations

import pickle
from collections.abc import Callable, Iterable, Iterator
from typing import Any

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

FEATURE_BITS = 18

#: A sampled document: its label (null: unlabelled) and whatever its features need.
FEATURES = "label int, features binary"


def bounded_sample(rows: DataFrame, limit: int, id_col: str = "doc_id") -> DataFrame:
    """At most ``limit`` rows, chosen by the hash of their id, small enough to send to every task."""
    return F.broadcast(rows.orderBy(F.xxhash64(id_col), id_col).limit(limit))


def word_features(hashes: np.ndarray) -> np.ndarray:
    """A feature number for each word hash."""
    return (hashes >> np.uint64(64 - FEATURE_BITS)).astype(np.int32)


def fit_in_one_task(sample: DataFrame, fit: Callable[[list[tuple[int | None, Any]]], Any]) -> Any:
    """``fit`` on all sampled documents, as (label, features) pairs, in one task; the model comes back."""

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        # Sorted, so that the order of tasks does not change the model.
        rows = [pair for b in batches for pair in zip(b.column(1).to_pylist(), b.column(0).to_pylist())]
        rows.sort(key=lambda pair: (pair[0], str(pair[1])))
        yield pa.RecordBatch.from_pydict({"model": pa.array([pickle.dumps(fit([(y, pickle.loads(x)) for x, y in rows]))], pa.binary())})

    return pickle.loads(sample.select("label", "features").coalesce(1).mapInArrow(run, "model binary").first()[0])


def adam(gradient: Callable[[np.ndarray], np.ndarray], start: np.ndarray, steps: int, rate: float) -> np.ndarray:
    """Minimise by full-batch gradient steps of adaptive size."""
    x, mean, square = start.copy(), np.zeros_like(start), np.zeros_like(start)
    for t in range(1, steps + 1):
        g = gradient(x)
        mean += 0.1 * (g - mean)
        square += 0.01 * (g * g - square)
        x -= rate * (mean / (1 - 0.9**t)) / (np.sqrt(square / (1 - 0.99**t)) + 1e-8)
    return x


def sigmoid(z: np.ndarray) -> np.ndarray:
    return 0.5 * (1 + np.tanh(0.5 * z))
