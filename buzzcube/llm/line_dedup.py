"""Removing lines that many documents share, with levelled runs of line hashes.

Documents are taken in batches from the largest id to the smallest.  A run holds
the line hashes of one batch, sorted, with the number of documents that hold each.
A new batch is merged with all runs by an anti-join that marks known lines instead of
losing them: a line that no run has gets its keeper, the largest id of the batch that
holds it; of a known line only the count is added.  When a level has :data:`FAN_OUT` runs, they are compacted into one run of the
next level, so the number of runs to join grows with the logarithm of the number of
batches.  In the end the runs tell which lines are shared, and which document keeps them.

Defined cases: a null or empty text is one empty line; a line's key is the line
without ASCII white space at both ends and with A-Z lower-cased; a document that
holds a line several times counts once; a null id counts as the smallest; rows
that repeat an id are treated as one document but each gives its own result row;
an empty table gives an empty result; other columns are never read.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from buzzcube.config import new_run_dir
from buzzcube.llm.texts import id_and_text
from buzzcube.llm.url_filter import CAPITALS, SMALL

FAN_OUT = 3
WHITE_SPACE = " \t\n\v\f\r"


def line_key(line: Column) -> Column:
    return F.translate(F.btrim(line, F.lit(WHITE_SPACE)), CAPITALS, SMALL)


def line_hash(key: Column) -> Column:
    """128 bits, so that different lines do not meet even among trillions."""
    return F.struct(F.xxhash64(key).alias("a"), F.xxhash64(F.lit(1), key).alias("b"))


class LineRuns:
    """Sorted runs of ``line, first, keeper, docs`` in the shared folder, grouped in levels.

    ``first`` marks the one entry of a line that names its keeper.
    """

    def __init__(self, spark: SparkSession, folder: str, fan_out: int = FAN_OUT):
        self.spark, self.folder, self.fan_out = spark, folder, fan_out
        self.levels: list[list[str]] = [[]]
        self.written = 0

    def _write(self, rows: DataFrame, level: int) -> None:
        path = f"{self.folder}/run-{self.written:05d}"
        self.written += 1
        rows.sortWithinPartitions("line").write.parquet(path)
        if level == len(self.levels):
            self.levels.append([])
        self.levels[level].append(path)

    def _merged(self, paths: list[str]) -> DataFrame:
        """One entry for each line of some runs."""
        return self.spark.read.parquet(*paths).groupBy("line").agg(
            F.max("first").alias("first"), F.max("keeper").alias("keeper"), F.sum("docs").alias("docs"))

    def _paths(self) -> list[str]:
        return [path for level in self.levels for path in level]

    def rows(self) -> DataFrame:
        """Every known line with the document that keeps it and the number of documents that hold it."""
        return self._merged(self._paths()).select("line", "keeper", "docs")

    def add(self, batch: DataFrame) -> None:
        """Add the lines of ``batch``: ``line, keeper, docs``, of documents before all that the runs have seen."""
        known = F.lit(False)
        if self._paths():
            firsts = self.spark.read.parquet(*self._paths()).where("first").select("line", F.lit(True).alias("known"))
            batch, known = batch.join(firsts, "line", "left"), F.col("known").isNotNull()
        self._write(batch.select("line", (~known).alias("first"), F.when(~known, F.col("keeper")).alias("keeper"), "docs"), 0)
        level = 0
        while len(self.levels[level]) >= self.fan_out:
            runs, self.levels[level] = self.levels[level], []
            self._write(self._merged(runs), level + 1)
            level += 1


def drop_shared_lines(
    docs: DataFrame, min_docs: int = 5, min_chars: int = 40, batches: int = 4, id_col: str = "doc_id", text_col: str = "text",
) -> DataFrame:
    """``doc_id, text, n_lines, n_dropped`` for every row.

    Lines whose key has at least ``min_chars`` code points and occurs in at least
    ``min_docs`` documents stay only in the largest id that holds them.
    """
    spark = docs.sparkSession
    folder = new_run_dir(spark, "line_dedup")
    texts = id_and_text(docs, id_col, text_col).withColumn("text_hash", F.xxhash64("text"))
    lines = texts.select("doc_id", "text_hash", F.posexplode(F.split("text", "\n")).alias("at", "line"))
    keys = lines.withColumn("line", line_key(F.col("line"))).where(F.length("line") >= min_chars)
    keys.withColumn("line", line_hash(F.col("line"))).write.parquet(f"{folder}/lines")
    held = spark.read.parquet(f"{folder}/lines")

    runs = LineRuns(spark, folder)
    for low, high in _descending_ranges(held, batches):
        inside = reduce(Column.__and__, [F.col("doc_id") >= low] * (low is not None) + [F.col("doc_id") < high] * (high is not None), F.lit(True))
        if low is None:
            inside = F.coalesce(inside, F.lit(True))
        # A document counts once for a line: repeats go inside each task, then over all.
        holders = held.where(inside).select("line", "doc_id").distinct()
        runs.add(holders.groupBy("line").agg(F.max("doc_id").alias("keeper"), F.count("*").alias("docs")))
    runs.rows().where(F.col("docs") >= min_docs).select("line", "keeper").write.parquet(f"{folder}/shared")
    shared = spark.read.parquet(f"{folder}/shared")

    dropped = (
        held.join(shared, "line").where(~F.col("doc_id").eqNullSafe(F.col("keeper")))
        .groupBy(F.col("doc_id").alias("id"), F.col("text_hash").alias("hash"))
        .agg(F.array_sort(F.collect_set("at")).alias("dropped"))
    )
    found = texts.join(dropped, F.col("doc_id").eqNullSafe(F.col("id")) & (F.col("text_hash") == F.col("hash")), "left")
    parts, gone = F.split("text", "\n"), F.coalesce("dropped", F.expr("cast(array() as array<int>)"))
    return found.select(
        "doc_id",
        F.when(F.col("dropped").isNull(), F.col("text")).otherwise(F.array_join(_without(parts, gone), "\n")).alias("text"),
        F.size(parts).cast("long").alias("n_lines"),
        F.size(gone).cast("long").alias("n_dropped"),
    )


def _descending_ranges(held: DataFrame, batches: int) -> list[tuple[int | None, int | None]]:
    """``batches`` id ranges of about equal size, the largest ids first; open at both ends."""
    shares = [k / batches for k in range(1, batches)]
    cuts = held.agg(F.percentile_approx("doc_id", shares, 1000)).first()[0] if shares else None
    bounds = [None, *sorted(set(cuts or [])), None]
    return list(zip(bounds, bounds[1:]))[::-1]


def _without(parts: Column, gone: Column) -> Column:
    """``parts`` without the ascending positions ``gone``: the stretches between them, joined."""
    # One slice per stretch takes time in proportion to the document, not to lines times drops.
    befores = F.concat(F.array(F.lit(-1)), gone)
    afters = F.concat(gone, F.array(F.size(parts)))
    stretch = F.transform(F.arrays_zip(befores.alias("before"), afters.alias("after")),
                          lambda g: F.slice(parts, g["before"] + 2, g["after"] - g["before"] - 1))
    return F.flatten(stretch)
