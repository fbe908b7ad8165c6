"""From raw documents to packed training sequences.

Each stage takes ``(spark, docs, data_dir)`` and returns what it keeps; its result
is written and read again before the next stage.  All but the last return the
columns of ``documents``.

Defined cases: a null text counts as empty, which the quality rules reject; a null id
counts as the smallest; fully equal rows leave one document; extra columns, whatever
their names, are carried along; an empty table gives an empty result.
"""

from __future__ import annotations

import os
import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from buzzcube.config import new_run_dir
from buzzcube.llm import exact_dedup, near_duplicates, packing, quality_rules, repeated_passages
from buzzcube.llm.linking import small


def drop_low_quality(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents that pass every quality rule."""
    return quality_rules.keep_good(docs)


def drop_copies(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Of documents with equal text, the one with the smallest id; of equal rows, one."""
    folder = new_run_dir(spark, "groups")
    exact_dedup.find_copies(docs).where("group_size > 1").select("doc_id", "kept", "text_sha256").write.parquet(folder)
    grouped = spark.read.parquet(folder)
    digest = F.sha2(exact_dedup.squeezed(F.coalesce("text", F.lit(""))), 256)
    left = _without(docs, grouped.where("not kept").select(F.col("doc_id").alias("copy"), "text_sha256"), digest)
    if grouped.where("kept").groupBy("doc_id", "text_sha256").count().where("count > 1").isEmpty():
        return left
    # Only tables that repeat an id shuffle their texts here.
    mark = f"digest-{uuid.uuid4().hex}"
    return left.withColumn(mark, digest).dropDuplicates(["doc_id", mark]).drop(mark)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Of each near-duplicate class, the document with the smallest id."""
    classes = near_duplicates.near_duplicates(docs)
    return _without(docs, classes.where("not (doc_id <=> component_id)").select(F.col("doc_id").alias("copy")))


def _without(docs: DataFrame, copies: DataFrame, digest: Column | None = None) -> DataFrame:
    """``docs`` without the rows listed in ``copies``, by id and, if given, by ``digest``.

    A list of a million or fewer goes to every task.
    """
    folder = new_run_dir(docs.sparkSession, "copies")
    copies.write.parquet(folder)
    listed = docs.sparkSession.read.parquet(folder)
    # The digest joins as a column of its own name, so that columns of the documents cannot clash with it.
    mark = f"digest-{uuid.uuid4().hex}"
    rows = docs if digest is None else docs.withColumn(mark, digest)
    same = rows["doc_id"].eqNullSafe(listed["copy"])
    if digest is not None:
        same &= rows[mark] == listed["text_sha256"]
    return rows.join(small(listed), same, "left_anti").drop(mark)


def cut_repeated_passages(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Every document without the passages that an earlier one has; a character cut in two goes whole."""
    valid = docs.withColumn("text", F.make_valid_utf8("text"))
    cut = repeated_passages.remove_repeats(valid, whole_characters=True)
    text = F.col("kept").cast("string")
    columns = {"doc_id": F.col("doc_id"), "text": text, "n_chars": F.length(text).cast("long")}
    return cut.select(*(columns.get(c, F.col("others").getField(c)).alias(c) for c in docs.columns))


def pack_sequences(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """The documents' token ids as pieces of sequences of 2,048."""
    return packing.pack(docs, os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))


STAGES = [
    ("quality rules", drop_low_quality),
    ("exact dedup", drop_copies),
    ("near duplicates", drop_near_duplicates),
    ("repeated passages", cut_repeated_passages),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """All stages over the ``documents`` table."""
    docs = spark.read.parquet(f"{data_dir.rstrip('/')}/documents.parquet")
    folder = new_run_dir(spark, "corpus")
    for number, (_, stage) in enumerate(STAGES):
        stage(spark, docs, data_dir).write.parquet(f"{folder}/{number}")
        docs = spark.read.parquet(f"{folder}/{number}")
    return docs
