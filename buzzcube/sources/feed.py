"""Raw feed lines: parse statuses, set aside everything else with a reason.

A *status line* is exactly one complete JSON object that has a JSON-integer
field ``id`` and no top-level ``delete`` or ``limit`` key.  Every other line
gets a quarantine reason, checked in this order:

``empty``      the line is empty or only spaces, tabs, CR and LF;
``malformed``  it is not exactly one complete JSON object;
``delete`` / ``limit``  the object has that top-level key (a notice);
``no_id``      it has no integer ``id``.

Parsing uses a declared schema (no inference) and built-in JSON functions, so
it runs in the JVM inside the scan stage.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from buzzcube.functions.text import integer_text, is_blank
from buzzcube.operators.posts import first_rows
from buzzcube.schemas import STATUS_LINE_JSON
from buzzcube.sources.sinks import write_table

REASONS = ("empty", "malformed", "delete", "limit", "no_id")

POST_COLUMNS = [
    "status_id", "created_at", "text", "lang", "user_id", "utc_offset", "timestamp_ms", "file_name", "received_ts",
]


def _is_one_object(line: Column) -> Column:
    """The line is one JSON object and nothing else (no trailing or second value).

    The key functions accept loose JSON and stop at the first value, so the line
    must also be a valid value inside a larger object (strict parsing, which
    rejects an object that repeats a key) and the only value of an array.
    """
    keys = F.json_object_keys(line)
    strict = F.try_parse_json(F.concat(F.lit('{"line":'), line, F.lit("}")))
    wrapped = F.json_array_length(F.concat(F.lit("["), line, F.lit("]")))
    return keys.isNotNull() & strict.isNotNull() & F.coalesce(wrapped == 1, F.lit(False))


def read_feed_files(spark: SparkSession, paths: str | list[str]) -> DataFrame:
    """Raw feed files (JSON lines, gzipped or not) as feed-line rows.

    ``paths`` may be globs, e.g. ``root/stream/2015-04-*/*.jsonl.gz`` for one
    month; only matching files are listed and read, and the compression codec
    follows the file extension.  ``file_name`` is the file's path and
    ``received_ts`` its modification time.  ``line_id`` numbers the lines
    uniquely within one read (stable for an unchanged set of files), so ties
    in arrival time resolve the same way on every run.
    """
    raw = spark.read.text(paths).select(
        F.col("_metadata.file_path").alias("file_name"),
        F.col("_metadata.file_modification_time").alias("received_ts"),
        F.col("value").alias("line"),
    )
    return raw.select(F.monotonically_increasing_id().alias("line_id"), "file_name", "received_ts", "line")


def classify_lines(lines: DataFrame) -> DataFrame:
    """Add ``reason`` (null for status lines) and ``parsed`` (the declared fields)."""
    line = F.col("line")
    keys = F.json_object_keys(line)
    parsed = F.from_json(line, STATUS_LINE_JSON)
    reason = (
        F.when(line.isNull() | is_blank(line), F.lit("empty"))
        .when(~_is_one_object(line), F.lit("malformed"))
        .when(F.array_contains(keys, "delete"), F.lit("delete"))
        .when(F.array_contains(keys, "limit"), F.lit("limit"))
        .when(parsed["id"].isNull(), F.lit("no_id"))
    )
    return lines.withColumn("parsed", parsed).withColumn("reason", reason)


def store_classified(lines: DataFrame, path: str) -> DataFrame:
    """Classify lines once, and store them by outcome for all steps that follow; the raw text is left behind."""
    classified = classify_lines(lines).select("line_id", "file_name", "received_ts", "parsed", "reason")
    write_table(classified, path, ["reason"])
    return lines.sparkSession.read.schema(classified.schema).parquet(path)


def quarantine(classified: DataFrame) -> DataFrame:
    """Every line that is not a status line, with its reason."""
    return classified.where(F.col("reason").isNotNull()).select("line_id", "file_name", "received_ts", "reason")


def deletion_notices(classified: DataFrame) -> DataFrame:
    """One row per status that deletion notices name: ``status_id, notices, first_notice_ts``.

    A notice without an integer ``delete.status.id`` names no status.
    """
    named = F.col("parsed.delete.status.id")
    notices = classified.where(F.col("reason") == "delete").select(named.alias("status_id"), "received_ts")
    return notices.where(F.col("status_id").isNotNull()).groupBy("status_id").agg(
        F.count(F.lit(1)).alias("notices"), F.min("received_ts").alias("first_notice_ts")
    )


def status_rows(classified: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """The status lines as typed rows with the columns ``keep``, one per line (repeats not yet removed).

    A quoted integer offset such as ``"3600"`` counts as that integer; any
    other non-integer value is null.  ``timestamp_ms`` is the integer in its text.
    """
    p = F.col("parsed")
    return classified.where(F.col("reason").isNull()).select(
        "line_id",
        p["id"].alias("status_id"),
        p["created_at"].alias("created_at"),
        p["text"].alias("text"),
        p["lang"].alias("lang"),
        p["user"]["id"].alias("user_id"),
        integer_text(p["user"]["utc_offset"], "int").alias("utc_offset"),
        integer_text(p["timestamp_ms"], "bigint").alias("timestamp_ms"),
        "file_name",
        "received_ts",
        *keep,
    )


def first_status_lines(rows: DataFrame, columns: list[str] | None = None) -> DataFrame:
    """One row per status id, from its first line by ``received_ts`` then ``line_id``."""
    cols = columns if columns is not None else POST_COLUMNS[1:]
    return first_rows(rows, "status_id", F.struct("received_ts", "line_id"), cols)


def ingest_status_lines(lines: DataFrame) -> DataFrame:
    """Landed posts parsed from raw lines: one row per status id."""
    return first_status_lines(status_rows(classify_lines(lines))).select(*POST_COLUMNS)
