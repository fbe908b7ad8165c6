"""Exact duplicates through an extendible-hash index.

The key of a text is a 64-bit hash of its normalised form.  A directory maps the
leading bits of keys to buckets.  It doubles while some bucket holds more keys
than its capacity; only overfull buckets split, so several directory entries can
share one bucket.  The index files lie in the shared folder, sorted by bucket and
key, and tell how many rows hold each key.

A text whose key no other row holds is unique, and is never sent anywhere.  The
others go to the owners of their buckets, where the bytes of texts with equal keys
are compared.  Different texts that share a key are chained behind it, so a hash
collision never merges them.  Copies are merged inside each task before they are
sent, so a text that makes up a third of the table is one row per task.

Defined cases: a null text counts as empty; texts are equal when they are the
same after each run of ASCII white space becomes one space; of equal texts the
smallest id stays (null only if all ids are null); rows that repeat an id with
the same text are all counted, and all kept if that id stays; an empty table
gives an empty result; other columns are never read.
"""

from __future__ import annotations

import math
from collections import Counter

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from buzzcube.config import new_run_dir
from buzzcube.llm.linking import small
from buzzcube.llm.texts import id_and_text

#: Keys that a bucket may hold before it splits.
BUCKET_KEYS = 20_000
#: The directory ends at 2 ** 16 entries, small enough for every task; after that buckets grow.
MAX_DEPTH = 16


def squeezed(text: Column) -> Column:
    """Each run of ASCII white space as one space."""
    # Single spaces, by far the most common run, need no replacement.
    return F.regexp_replace(text, r"[\x09-\x0D][\x20\x09-\x0D]*|\x20[\x20\x09-\x0D]+", " ")


def _leading(bits: int) -> Column:
    return F.shiftrightunsigned("key", 64 - bits) if bits else F.lit(0).cast("long")


def text_key(text: Column) -> Column:
    return F.xxhash64(text)


def build_directory(keys: DataFrame, capacity: int = BUCKET_KEYS) -> tuple[int, list[tuple[int, int]]]:
    """The directory's depth and its entries ``(leading bits, bucket)`` for a column ``key``."""
    # Hashed keys spread evenly, so a few bits beyond the average settle every bucket.
    deepest = min(MAX_DEPTH, max(0, math.ceil(math.log2(max(1, keys.count()) / capacity)) + 4))
    sizes = [Counter(dict(keys.groupBy(_leading(deepest).alias("bits")).count().collect()))]
    for _ in range(deepest):
        halved = Counter()
        for bits, held in sizes[0].items():
            halved[bits >> 1] += held
        sizes.insert(0, halved)
    buckets: list[tuple[int, int]] = []  # (leading bits, own depth)
    depth, splitting = 0, {0}
    while splitting:
        full = {bits for bits in splitting if depth < deepest and sizes[depth][bits] > capacity}
        buckets += [(bits, depth) for bits in sorted(splitting - full)]
        if full:
            depth += 1
        splitting = {2 * bits + half for bits in full for half in (0, 1)}
    entries = []
    for number, (bits, own) in enumerate(buckets):
        first = bits << (depth - own)
        entries += [(entry, number) for entry in range(first, first + (1 << (depth - own)))]
    return depth, entries


def find_copies(docs: DataFrame, capacity: int = BUCKET_KEYS, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``doc_id, keep_id, group_size, kept, text_sha256`` for every row."""
    spark = docs.sparkSession
    folder = new_run_dir(spark, "exact_dedup")
    texts = id_and_text(docs, id_col, text_col).withColumn("text", squeezed(F.col("text"))).withColumn("key", text_key(F.col("text")))
    texts.select("doc_id", "key", F.sha2("text", 256).alias("text_sha256")).write.parquet(f"{folder}/rows")
    rows = spark.read.parquet(f"{folder}/rows")

    rows.groupBy("key").agg(F.count("*").alias("rows")).write.parquet(f"{folder}/keys")
    keys = spark.read.parquet(f"{folder}/keys")
    depth, entries = build_directory(keys, capacity)
    directory = F.broadcast(spark.createDataFrame(entries, "entry long, bucket int"))
    owned = keys.join(directory, _leading(depth) == F.col("entry")).select("bucket", "key", "rows")
    owned.repartition("bucket").sortWithinPartitions("bucket", "key").write.parquet(f"{folder}/index")
    index = spark.read.parquet(f"{folder}/index")

    # The bytes are compared here: each group is one text, whatever its key.
    suspects = texts.join(small(index.where("rows > 1").select("bucket", "key")), "key")
    groups = suspects.groupBy("bucket", "key", "text").agg(F.min("doc_id").alias("keep_id"), F.count("*").alias("group_size"))
    links = groups.select("bucket", "key", F.struct(F.sha2("text", 256).alias("digest"), "keep_id", "group_size").alias("link"))
    links.repartition("bucket").groupBy("bucket", "key").agg(F.collect_list("link").alias("chain")).write.parquet(f"{folder}/chains")

    chains = spark.read.parquet(f"{folder}/chains").drop("bucket")
    own = F.filter("chain", lambda link: link["digest"] == F.col("text_sha256"))[0]
    found = rows.join(chains, "key", "left").withColumn("own", own)
    keep_id = F.when(F.col("own").isNull(), F.col("doc_id")).otherwise(F.col("own.keep_id"))
    return found.select(
        "doc_id", keep_id.alias("keep_id"), F.coalesce("own.group_size", F.lit(1)).cast("long").alias("group_size"),
        F.col("doc_id").eqNullSafe(keep_id).alias("kept"), "text_sha256",
    )
