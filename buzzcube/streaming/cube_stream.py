"""The monthly mention cube maintained continuously as landed posts arrive.

Design:

* Matching is stateless: each arriving delivery is matched against the
  static, size-checked term maps by a stream-static broadcast join.
* De-duplication is keyed state: a streaming aggregation by ``status_id``
  keeps the earliest arrival of every status (``min_by`` on ``ingest_ts``)
  together with the timestamp of the micro-batch that first saw it.  In
  update mode a batch emits exactly the statuses it touched; a status whose
  first batch is the current batch is new, so each post is counted once no
  matter how often or how late it is delivered again.  State lives in the
  RocksDB state store, partitioned by ``status_id``.
* Each batch's new posts become a cube *delta*, written to a folder of its
  own with overwrite, so a batch replayed after a failure rewrites the same
  files and never double counts.
* After every hundred batches the cube so far is stored as one *snapshot*.
  Later deltas go to a new folder, so readers list and read only the newest
  snapshot and the deltas after it, however long the stream has run
  (``read_stream_cube``).

Progress (source offsets, state, batch timestamps) is kept in the
checkpoint folder, so a stopped query resumes where it left off.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from buzzcube.functions.text import tokens, utc_hour
from buzzcube.operators.cube import merge_cubes, mention_cube
from buzzcube.operators.matching import Lexicon, map_hits
from buzzcube.schemas import CUBE

#: Batches after which the cube so far is stored as a snapshot.
SNAPSHOT_BATCHES = 100

ROCKSDB_PROVIDER = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"


def use_rocksdb_state(spark: SparkSession) -> None:
    """Keep keyed state in RocksDB (off-heap, spills to disk) for new streaming queries.

    A batch stores the changes of its state, not whole files of it, and keys are
    not counted, which would cost one more look-up for every key written.
    """
    spark.conf.set("spark.sql.streaming.stateStore.providerClass", ROCKSDB_PROVIDER)
    spark.conf.set("spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled", "true")
    spark.conf.set("spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows", "false")


def first_arrivals(
    deliveries: DataFrame,
    lexicon: Lexicon,
    arrival: str = "ingest_ts",
    tiebreak: str | None = None,
    utc_offset: str = "user.utc_offset",
    extra: list[str] | None = None,
) -> DataFrame:
    """Streaming: per status id, its first arrival (matched) and first/last batch seen.

    Must run in update output mode.  ``first_batch == last_batch`` marks the
    statuses first seen in the batch being emitted.
    """
    extra = extra or []
    base = deliveries.select(
        "status_id",
        arrival,
        *([tiebreak] if tiebreak else []),
        "lang",
        "text",
        F.col(utc_offset).alias("utc_offset"),
        utc_hour("created_at").alias("hour"),
        *extra,
        F.current_timestamp().alias("_batch_ts"),
    )
    # Kept in state for every status, so kept small: a language without terms
    # is stored as null and a delivery without a mention stores null hits.
    hits = map_hits(tokens("text"), F.col("term_map"), otherwise=F.lit(None))
    tagged = base.join(lexicon.language_maps(), "lang", "left").select(
        "status_id",
        arrival,
        *([tiebreak] if tiebreak else []),
        F.when(F.col("term_map").isNotNull(), F.col("lang")).alias("lang"),
        "utc_offset",
        "hour",
        hits.alias("hits"),
        *extra,
        "_batch_ts",
    )
    order = F.struct(arrival, tiebreak) if tiebreak else F.col(arrival)
    payload = F.struct(arrival, "lang", "utc_offset", "hour", "hits", *extra)
    return tagged.groupBy("status_id").agg(
        F.min_by(payload, order).alias("p"),
        F.min("_batch_ts").alias("first_batch"),
        F.max("_batch_ts").alias("last_batch"),
    )


def new_statuses(batch: DataFrame, batch_id: int, out_dir: str) -> DataFrame:
    """From an update-mode batch: the statuses first seen in it, with their payload.

    A new status has the batch's own time as its first and last batch time.  Times
    may run backwards after a clock change; only a batch that repeats an earlier
    one's exact time could take that one's statuses for new.  So each batch stores
    the ids of its new statuses under its time, and leaves out those an earlier batch
    stored there.  The batch itself is read once, so it updates the state once.
    """
    spark, folder = batch.sparkSession, f"{out_dir}/first_seen"
    new = batch.where(F.col("first_batch") == F.col("last_batch"))
    new = new.select("status_id", "p.*", F.unix_micros("first_batch").alias("at"))
    new.write.mode("overwrite").parquet(f"{folder}/batch_id={batch_id}")
    stored = spark.read.schema(new.schema).parquet(f"{folder}/batch_id={batch_id}")
    time = stored.select("at").first()
    if time is None:
        return stored.drop("at")
    # Only the batches of this very time are listed and read, and only their ids.
    same_time = f"{out_dir}/batch_times/at={time[0]}"
    stored.select("status_id").write.mode("overwrite").parquet(f"{same_time}/batch_id={batch_id}")
    earlier = spark.read.schema("status_id bigint, batch_id bigint").parquet(same_time).where(F.col("batch_id") < batch_id)
    return stored.drop("at").join(earlier, "status_id", "left_anti")


def eligible(new: DataFrame) -> DataFrame:
    """New statuses in a language of the term table, as matched posts."""
    return new.where(F.col("lang").isNotNull()).withColumn("hits", F.coalesce("hits", F.array().cast("array<string>")))


def _read_or_empty(spark: SparkSession, schema: T.StructType | str, path: str) -> DataFrame:
    """The table at ``path``, without rows where nothing was written yet."""
    try:
        return spark.read.schema(schema).parquet(path)
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return spark.createDataFrame([], schema)


def _snapshots(spark: SparkSession, out_dir: str) -> list[int]:
    """The last batch of every finished snapshot."""
    return [mark.upto for mark in _read_or_empty(spark, "upto bigint", f"{out_dir}/snapshot_marks").collect()]


def _cube_since(spark: SparkSession, out_dir: str, snapshot: int) -> DataFrame:
    """The snapshot that ends with batch ``snapshot`` (-1: none), and all deltas written after it."""
    parts = [f"deltas/after={snapshot}", *([f"snapshots/upto={snapshot}"] if snapshot >= 0 else [])]
    return merge_cubes(*(_read_or_empty(spark, CUBE, f"{out_dir}/{part}").select(*CUBE.names) for part in parts))


def _write_snapshot(spark: SparkSession, out_dir: str, earlier: int, batch_id: int) -> None:
    """Store the cube up to ``batch_id``.  Its mark comes last, so readers never meet half a snapshot."""
    _cube_since(spark, out_dir, earlier).write.mode("overwrite").parquet(f"{out_dir}/snapshots/upto={batch_id}")
    spark.createDataFrame([(batch_id,)], "upto bigint").coalesce(1).write.mode("append").parquet(f"{out_dir}/snapshot_marks")


def start_mention_cube_stream(
    spark: SparkSession,
    statuses_stream: DataFrame,
    terms: DataFrame,
    out_dir: str,
    checkpoint_dir: str,
    available_now: bool = True,
    processing_time: str | None = None,
    snapshot_batches: int = SNAPSHOT_BATCHES,
) -> StreamingQuery:
    """Start the stream that keeps the cube under ``out_dir`` up to date.

    ``statuses_stream`` is a streaming DataFrame of landed posts in arrival
    order; ``terms`` is the static term table.  With ``available_now`` the
    query processes everything available and stops (a scheduled run);
    otherwise it triggers every ``processing_time``.
    """
    use_rocksdb_state(spark)
    lexicon = Lexicon.of(terms)
    arrivals = first_arrivals(statuses_stream, lexicon)
    snapshots = _snapshots(spark, out_dir)

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        # A replayed batch returns to the folder that it wrote to at first.
        snapshot = max((upto for upto in snapshots if upto < batch_id), default=-1)
        delta = mention_cube(eligible(new_statuses(batch, batch_id, out_dir)))
        delta.write.mode("overwrite").parquet(f"{out_dir}/deltas/after={snapshot}/batch_id={batch_id}")
        if batch_id - snapshot >= snapshot_batches and batch_id not in snapshots:
            _write_snapshot(batch.sparkSession, out_dir, snapshot, batch_id)
            snapshots.append(batch_id)

    writer = arrivals.writeStream.outputMode("update").option("checkpointLocation", checkpoint_dir).foreachBatch(write_batch)
    if available_now:
        writer = writer.trigger(availableNow=True)
    elif processing_time:
        writer = writer.trigger(processingTime=processing_time)
    return writer.start()


def read_stream_cube(spark: SparkSession, out_dir: str) -> DataFrame:
    """The cube so far: the newest snapshot and the deltas after it, summed per cell (empty before any batch)."""
    return _cube_since(spark, out_dir, max(_snapshots(spark, out_dir), default=-1))
