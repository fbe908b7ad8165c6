"""Packing documents into training sequences: concatenate and cut.

Documents are tokenized once and stored in the order of the table's partitions.
Each partition's tokens are numbered from zero as they are written.  Prefix sums
over the partitions' totals then give every document its place in the whole
stream, and the stream is cut into windows of equal length.  A document that
crosses a window's end gives one piece to each window.  No text or token is
shuffled, and only the last window can be short.

Defined cases: a null text counts as empty and gives the closing id alone;
special tokens are ordinary text; repeated rows and null ids are packed like any
other row; an empty table gives an empty result; other columns are never read.
"""

from __future__ import annotations

import json
from array import array
from collections.abc import Iterable, Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from buzzcube.config import new_run_dir
from buzzcube.llm.byte_bpe import SPLIT_PATTERN
from buzzcube.llm.encoding import ChunkEncoder
from buzzcube.llm.texts import id_and_text


def byte_alphabet() -> dict[str, int]:
    """The printable characters by which byte-level vocabularies write their bytes."""
    plain = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    others = [b for b in range(256) if b not in plain]
    return {chr(b): b for b in plain} | {chr(256 + k): b for k, b in enumerate(others)}


@lru_cache(maxsize=2)
def _encoder(tokenizer_path: str) -> ChunkEncoder:
    """One encoder for each worker process, kept between its tasks."""
    with open(tokenizer_path, encoding="utf-8") as file:
        stored = json.load(file)
    alphabet, special = byte_alphabet(), {token["content"] for token in stored["added_tokens"]}
    ranks = {bytes(map(alphabet.__getitem__, token)): i for token, i in stored["model"]["vocab"].items() if token not in special}
    encoding = tiktoken.Encoding("stored", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={})

    def encode_new(chunks: list[str]) -> tuple[np.ndarray, np.ndarray]:
        ids, upto = array("I"), array("q")
        for chunk in chunks:
            ids.extend(encoding.encode_ordinary(chunk))
            upto.append(len(ids))
        return np.array(ids), np.diff(np.array(upto), prepend=0)

    return ChunkEncoder(encode_new)


def pack(
    docs: DataFrame, tokenizer_path: str, length: int = 2048, closing_id: int = 1, id_col: str = "doc_id", text_col: str = "text",
) -> DataFrame:
    """One row per piece: ``doc_id, start, length, ids, doc_tokens, sequence_id, offset``.

    ``start`` counts the document's ids before the piece, ``offset`` the ids before
    it in its sequence.  ``ids`` holds little-endian unsigned 32-bit integers.
    """
    spark = docs.sparkSession
    folder = new_run_dir(spark, "packing")

    def tokenize(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, partition, before = _encoder(tokenizer_path), TaskContext.get().partitionId(), 0
        for ids, bounds, doc_ids in encoder.encode_batches(batches):
            closed = np.insert(ids, bounds[1:], closing_id).astype("<u4").tobytes()
            bounds = bounds + np.arange(len(bounds))
            cells = [closed[4 * a : 4 * b] for a, b in zip(bounds[:-1].tolist(), bounds[1:].tolist())]
            yield pa.RecordBatch.from_arrays(
                [doc_ids, pa.array(np.full(len(doc_ids), partition)), pa.array(before + bounds[:-1]), pa.array(np.diff(bounds)), pa.array(cells, pa.binary())],
                names=["doc_id", "partition", "before", "doc_tokens", "ids"],
            )
            before += int(bounds[-1])

    tokens = id_and_text(docs, id_col, text_col).mapInArrow(tokenize, "doc_id long, partition long, before long, doc_tokens long, ids binary")
    tokens.write.option("compression", "zstd").parquet(f"{folder}/tokens")
    tokens = spark.read.parquet(f"{folder}/tokens")

    # One row per partition of the table, so this window and broadcast stay small at any size.
    totals = tokens.groupBy("partition").agg(F.sum("doc_tokens").alias("total"))
    earlier = Window.orderBy("partition").rowsBetween(Window.unboundedPreceding, -1)
    shifts = totals.select("partition", F.coalesce(F.sum("total").over(earlier), F.lit(0)).alias("shift"))
    placed = tokens.join(F.broadcast(shifts), "partition").select("doc_id", F.expr("shift + before").alias("at"), "doc_tokens", "ids")

    def cut(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names = ["doc_id", "start", "length", "ids", "doc_tokens", "sequence_id", "offset"]
        for batch in batches:
            for low in range(0, batch.num_rows, 1000):
                rows = batch.slice(low, 1000)
                pieces = []
                for row, (at, size, ids) in enumerate(zip(*(rows.column(k).to_pylist() for k in (1, 2, 3)))):
                    start = 0
                    while start < size:
                        sequence, offset = divmod(at + start, length)
                        taken = min(length - offset, size - start)
                        pieces.append((row, start, taken, ids[4 * start : 4 * (start + taken)], size, sequence, offset))
                        start += taken
                row, *columns = zip(*pieces)
                types = [pa.int64(), pa.int64(), pa.binary(), pa.int64(), pa.int64(), pa.int64()]
                yield pa.RecordBatch.from_arrays([rows.column(0).take(pa.array(row)), *map(pa.array, columns, types)], names=names)

    return placed.mapInArrow(cut, "doc_id long, start long, length long, ids binary, doc_tokens long, sequence_id long, offset long")


def sequences(pieces: DataFrame) -> DataFrame:
    """``sequence_id, ids, doc_ids``: each sequence's pieces joined in order."""
    piece = F.struct("offset", "ids", "doc_id")
    ordered = pieces.groupBy("sequence_id").agg(F.array_sort(F.collect_list(piece)).alias("pieces"))
    joined = F.aggregate("pieces", F.lit(b""), lambda done, p: F.concat(done, p["ids"]))
    return ordered.select("sequence_id", joined.alias("ids"), F.col("pieces.doc_id").alias("doc_ids"))
