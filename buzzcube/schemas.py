"""Declared schemas of every table this library reads or writes.

Inputs are always read with these schemas, never inferred: inference costs a
full pass over the data and silently changes types when a file is odd.
"""

from __future__ import annotations

from pyspark.sql import types as T

USER = T.StructType([
    T.StructField("id", T.LongType()),
    T.StructField("screen_name", T.StringType()),
    T.StructField("utc_offset", T.IntegerType()),
    T.StructField("time_zone", T.StringType()),
    T.StructField("lang", T.StringType()),
    T.StructField("followers_count", T.IntegerType()),
])

# Landed posts, one row per delivery.
STATUSES = T.StructType([
    T.StructField("status_id", T.LongType()),
    T.StructField("created_at", T.StringType()),
    T.StructField("timestamp_ms", T.LongType()),
    T.StructField("text", T.StringType()),
    T.StructField("lang", T.StringType()),
    T.StructField("source", T.StringType()),
    T.StructField("user", USER),
    T.StructField("hashtags", T.ArrayType(T.StringType())),
    T.StructField("retweet_count", T.IntegerType()),
    T.StructField("ingest_ts", T.TimestampType()),
])

# Raw feed lines as received.
STATUS_LINES = T.StructType([
    T.StructField("line_id", T.LongType()),
    T.StructField("file_name", T.StringType()),
    T.StructField("received_ts", T.TimestampType()),
    T.StructField("line", T.StringType()),
])

# The fields of one feed line that counting uses.  Numbers that feeds send
# either bare or quoted (utc_offset, timestamp_ms) are read as text and
# validated afterwards; ``id`` must be a bare JSON integer.
STATUS_LINE_JSON = T.StructType([
    T.StructField("id", T.LongType()),
    T.StructField("created_at", T.StringType()),
    T.StructField("text", T.StringType()),
    T.StructField("lang", T.StringType()),
    T.StructField("timestamp_ms", T.StringType()),
    T.StructField("user", T.StructType([
        T.StructField("id", T.LongType()),
        T.StructField("utc_offset", T.StringType()),
    ])),
    T.StructField("delete", T.StructType([T.StructField("status", T.StructType([T.StructField("id", T.LongType())]))])),
])

# Earlier monthly count rows, every field as text.
ARCHIVED_COUNTS = T.StructType([
    T.StructField("month", T.StringType()),
    T.StructField("file_name", T.StringType()),
    T.StructField("col", T.StringType()),
    T.StructField("lang", T.StringType()),
    T.StructField("utc_offset", T.StringType()),
    T.StructField("hour", T.StringType()),
    T.StructField("count", T.StringType()),
])

# A monthly count file in the interchange CSV layout, read as text.
CUBE_CSV = T.StructType([
    T.StructField("col", T.StringType()),
    T.StructField("lang", T.StringType()),
    T.StructField("utc_offset", T.StringType()),
    T.StructField("hour", T.StringType()),
    T.StructField("count", T.StringType()),
])

TOPIC_TERMS = T.StructType([
    T.StructField("lang", T.StringType()),
    T.StructField("category", T.StringType()),
    T.StructField("term", T.StringType()),
])

LANGUAGE_NAMES = T.StructType([
    T.StructField("lang", T.StringType()),
    T.StructField("display_name", T.StringType()),
])

# The additive mention cube.
CUBE = T.StructType([
    T.StructField("month", T.StringType()),
    T.StructField("category", T.StringType()),
    T.StructField("lang", T.StringType()),
    T.StructField("utc_offset", T.IntegerType()),
    T.StructField("hour", T.IntegerType()),
    T.StructField("count", T.LongType()),
])

CUBE_KEYS = ["month", "category", "lang", "utc_offset", "hour"]

TABLES = {
    "statuses": STATUSES,
    "status_lines": STATUS_LINES,
    "archived_counts": ARCHIVED_COUNTS,
    "topic_terms": TOPIC_TERMS,
    "language_names": LANGUAGE_NAMES,
}
