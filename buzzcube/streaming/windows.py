"""Streaming mention counts per category in hourly event-time windows.

Event time is the posting time (``timestamp_ms``).  A watermark trails the
latest posting time seen by the lateness allowance; an hourly window is
emitted once the watermark passes its end, and rows whose posting time is
already behind the watermark are dropped.  Rows without a plausible posting time
cannot be placed in a window and are left out.

Two chained window aggregations do the work.  The first groups deliveries by
(window, status_id) and keeps the earliest delivery's mentions: all copies of
a status share its posting time, hence its window, so this drops repeated
deliveries, and being an aggregation it merges copies inside each task
before the shuffle (a status delivered very often never lands whole on one
task).  The second counts the mentions per (window, category).  Both keep
only open windows in state, so state stays small however long the stream runs.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from buzzcube.functions.text import tokens
from buzzcube.operators.matching import Lexicon, map_hits
from buzzcube.streaming.cube_stream import use_rocksdb_state

DEFAULT_LATENESS = "2 hours"
WINDOW = "1 hour"
#: How far a posting time may lie after the arrival, for clocks that differ.
MAX_AHEAD_MS = 3_600_000


def hourly_mentions(statuses_stream: DataFrame, lexicon: Lexicon, lateness: str = DEFAULT_LATENESS) -> DataFrame:
    """Streaming DataFrame of (window_start, window_end, category, mentions), append mode."""
    # A posting time from the future would push the watermark ahead and drop all later
    # rows; one from before the epoch, or too large for a timestamp, is no time either.
    latest = F.unix_millis("ingest_ts") + F.lit(MAX_AHEAD_MS)
    plausible = F.when(F.col("timestamp_ms").between(F.lit(0), latest), F.col("timestamp_ms"))
    posted = statuses_stream.select(
        "status_id", "ingest_ts", "lang", "text", F.timestamp_millis(plausible).alias("event_time")
    ).where(F.col("event_time").isNotNull())
    matched = posted.withWatermark("event_time", lateness).join(lexicon.language_maps(), "lang").select(
        "status_id", "ingest_ts", "event_time", map_hits(tokens("text"), F.col("term_map"), otherwise=F.lit(None)).alias("hits")
    )
    once = matched.groupBy(F.window("event_time", WINDOW), "status_id").agg(
        F.min_by("hits", "ingest_ts").alias("hits")
    )
    mentions = once.select(F.window_time("window").alias("event_time"), F.explode("hits").alias("category"))
    counts = mentions.groupBy(F.window("event_time", WINDOW), "category").agg(F.count(F.lit(1)).alias("mentions"))
    return counts.select(
        F.col("window.start").alias("window_start"),
        F.col("window.end").alias("window_end"),
        "category",
        "mentions",
    )


def start_hourly_mentions_stream(
    spark: SparkSession,
    statuses_stream: DataFrame,
    terms: DataFrame,
    out_dir: str,
    checkpoint_dir: str,
    lateness: str = DEFAULT_LATENESS,
    available_now: bool = True,
    processing_time: str | None = None,
) -> StreamingQuery:
    """Start the windowed count stream; closed windows are appended as Parquet under ``out_dir``.

    The file sink records committed files in its own log, so replays after a
    failure never duplicate a window.
    """
    use_rocksdb_state(spark)
    counts = hourly_mentions(statuses_stream, Lexicon.of(terms), lateness)
    w = counts.writeStream.outputMode("append").format("parquet").option("checkpointLocation", checkpoint_dir)
    if available_now:
        w = w.trigger(availableNow=True)
    elif processing_time:
        w = w.trigger(processingTime=processing_time)
    return w.start(out_dir)


def read_hourly_mentions(spark: SparkSession, out_dir: str) -> DataFrame:
    return spark.read.parquet(out_dir).select("window_start", "window_end", "category", "mentions")
