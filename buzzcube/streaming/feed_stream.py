"""Parsing the raw feed continuously: land each status once, quarantine the rest.

Two streaming queries share one source of feed lines:

* **quarantine** is stateless: every non-status line, with its reason, is
  written to ``quarantine/batch_id=N``;
* **landing** keeps keyed state per ``status_id`` (first line by
  ``received_ts`` then ``line_id``) and writes the statuses first seen in a
  batch to ``landed/batch_id=N``.

Both overwrite their batch's folder, so a replayed batch rewrites the same
rows, and both keep their progress in their own checkpoint folder, so a
stopped job resumes without loss or duplicates.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from buzzcube.sources.feed import POST_COLUMNS, classify_lines, quarantine, status_rows
from buzzcube.streaming.cube_stream import new_statuses, use_rocksdb_state


def _start(df: DataFrame, mode: str, checkpoint: str, sink, available_now: bool, processing_time: str | None):
    w = df.writeStream.outputMode(mode).option("checkpointLocation", checkpoint).foreachBatch(sink)
    if available_now:
        w = w.trigger(availableNow=True)
    elif processing_time:
        w = w.trigger(processingTime=processing_time)
    return w.start()


def start_line_ingest_stream(
    spark: SparkSession,
    lines_stream: DataFrame,
    out_dir: str,
    checkpoint_dir: str,
    available_now: bool = True,
    processing_time: str | None = None,
) -> list[StreamingQuery]:
    """Start the quarantine and landing queries; returns both handles."""
    use_rocksdb_state(spark)
    classified = classify_lines(lines_stream)

    def write_quarantine(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(f"{out_dir}/quarantine/batch_id={batch_id}")

    rows = status_rows(classified).withColumn("_batch_ts", F.current_timestamp())
    payload = F.struct(*POST_COLUMNS[1:])
    firsts = rows.groupBy("status_id").agg(
        F.min_by(payload, F.struct("received_ts", "line_id")).alias("p"),
        F.min("_batch_ts").alias("first_batch"),
        F.max("_batch_ts").alias("last_batch"),
    )

    def write_landed(batch: DataFrame, batch_id: int) -> None:
        new_statuses(batch, batch_id, out_dir).write.mode("overwrite").parquet(f"{out_dir}/landed/batch_id={batch_id}")

    return [
        _start(quarantine(classified), "append", f"{checkpoint_dir}/quarantine", write_quarantine, available_now, processing_time),
        _start(firsts, "update", f"{checkpoint_dir}/landed", write_landed, available_now, processing_time),
    ]


def read_landed(spark: SparkSession, out_dir: str) -> DataFrame:
    """The landed statuses so far, one row per status id."""
    return spark.read.parquet(f"{out_dir}/landed").select(*POST_COLUMNS)


def read_quarantine(spark: SparkSession, out_dir: str) -> DataFrame:
    """The quarantined lines so far."""
    return spark.read.parquet(f"{out_dir}/quarantine").select("line_id", "file_name", "received_ts", "reason")
