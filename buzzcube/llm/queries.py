"""The text operators over the standard tables, with production settings.

Each query takes ``(spark, data_dir)``, reads ``documents`` (or ``pages``,
``labels``) there and returns one row per document, page or piece.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from buzzcube.llm import (
    byte_bpe, exact_dedup, lexical_search, line_dedup, minhash_duplicates, near_duplicates, packing,
    quality_classifier, quality_rules, repeated_passages, source_divergence, toxicity, url_filter,
)

#: The address rules of the crawl, each with its verdict.
URL_RULES = [
    ("com/", "allow"),
    ("example.com/en/", "block"),
    ("www.example.com/en/", "allow"),
    ("net/es/", "block"),
    ("net/fr/", "block"),
]


def _table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir.rstrip('/')}/{name}.parquet")


def document_quality_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Word, symbol and repetition counts of every document, and whether the rule cascade keeps it."""
    judged = quality_rules.judge(_table(spark, data_dir, "documents"))
    base_failed = (F.col("n_words") < 50) | (100 * F.col("n_repeat_words") > 50 * F.col("n_words"))
    return judged.select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
        base_failed.alias("base_failed"), "kept",
    )


def page_url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Allow or block every page by its address."""
    rules = spark.createDataFrame(URL_RULES, "rule string, verdict string")
    return url_filter.judge_urls(_table(spark, data_dir, "pages"), rules)


def shared_line_removal(spark: SparkSession, data_dir: str) -> DataFrame:
    """What is left of every document without the lines that at least five documents share."""
    left = line_dedup.drop_shared_lines(_table(spark, data_dir, "documents"))
    return left.select("doc_id", "n_lines", "n_dropped", F.sha2("text", 256).alias("kept_sha256"))


def exact_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """For every document, which equal document stays, and how many are equal."""
    return exact_dedup.find_copies(_table(spark, data_dir, "documents"))


def _tokenizer(name: str) -> str:
    """A vocabulary file in the folder that TOKENIZER_DIR names on every machine."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def packed_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's place in training sequences of 2,048 tokens."""
    pieces = packing.pack(_table(spark, data_dir, "documents"), _tokenizer("byte_bpe_50k.json"))
    return pieces.select("doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset")


def encoded_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Digests of every document's token ids and of the text they decode to."""
    path = _tokenizer("byte_bpe_multi_50k.tiktoken")
    decoded = byte_bpe.decode(byte_bpe.encode(_table(spark, data_dir, "documents"), path), path)
    return decoded.select(
        "doc_id", (F.octet_length("ids") / 4).cast("long").alias("n_tokens"),
        F.sha2("ids", 256).alias("ids_sha256"), F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def _held_out(doc_id: str) -> Column:
    """One document in five never trains a classifier."""
    return F.crc32(F.col(doc_id).cast("string")) % 5 == 0


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's probability of being toxic, learnt from four fifths of the labels, and its worst sentences."""
    docs, labels = _table(spark, data_dir, "documents"), _table(spark, data_dir, "labels")
    model = toxicity.train(docs, labels.where(~_held_out("doc_id")).select("doc_id", F.col("toxic").alias("label")))
    return toxicity.score(docs, model).select(
        "doc_id", _held_out("doc_id").alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"), "offending",
    )


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's probability of good quality, learnt from four fifths of the labels, and whether it is kept."""
    docs, labels = _table(spark, data_dir, "documents"), _table(spark, data_dir, "labels")
    model = quality_classifier.train(docs, labels.where(~_held_out("doc_id")).select("doc_id", F.col("quality").alias("label")))
    return quality_classifier.score(docs, model).select(
        "doc_id", _held_out("doc_id").alias("held_out"), "text_score", "page_score", "score", (F.col("score") >= 0.5).alias("kept"),
    )


def repeated_passage_removal(spark: SparkSession, data_dir: str) -> DataFrame:
    """What is left of every document without the 50-byte strings that an earlier document has."""
    cut = repeated_passages.remove_repeats(_table(spark, data_dir, "documents"))
    return cut.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))


def near_duplicate_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """The near-duplicate class of every document, named by its smallest id."""
    return near_duplicates.near_duplicates(_table(spark, data_dir, "documents"))


def minhash_duplicate_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """The near-duplicate class of every document at the stricter bound, and which document stays."""
    return minhash_duplicates.near_duplicates(_table(spark, data_dir, "documents"))


def benchmark_search(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 50 documents that match each benchmark item best, to find leaked test passages."""
    return lexical_search.search(_table(spark, data_dir, "documents"), _table(spark, data_dir, "benchmark"))


def source_divergence_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """How far each source's word use lies from every other source, and its most typical terms."""
    return source_divergence.audit(_table(spark, data_dir, "documents"))
