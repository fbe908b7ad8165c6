"""From raw feed files to monthly count files, and from those to the two reports.

Each month is one run over its own files.  Its counts are stored as a folder of
headed CSV files, ``month=yyyy-MM``, which later reports read instead of posts.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from buzzcube import config
from buzzcube.operators import reports
from buzzcube.operators.cube import mention_rows, normalize_archived_counts
from buzzcube.operators.matching import Lexicon, matched_posts
from buzzcube.schemas import CUBE_CSV
from buzzcube.sources import feed, sinks


def count_feed_month(spark: SparkSession, files: str, lexicon: Lexicon, counts_dir: str, month: str) -> None:
    """Count the mentions in ``files`` (a path or glob) into ``counts_dir/month=<month>``.

    A status that the files repeat counts once, from its first line by file name,
    then by the line itself, so neither the order of lines nor of files matters.
    """
    raw = feed.read_feed_files(spark, files).withColumn("digest", F.xxhash64("line"))
    parsed = feed.status_rows(feed.classify_lines(raw), ["digest"]).select(
        "status_id", "created_at", "text", "lang", "utc_offset", "file_name", "digest")
    folder = config.new_run_dir(spark, "feed_month")
    sinks.write_table(parsed, f"{folder}/rows")
    rows = _with_contested_lines(spark.read.schema(parsed.schema).parquet(f"{folder}/rows"), raw, f"{folder}/contested")
    posts = matched_posts(rows, lexicon, arrival="file_name", tiebreak="line", utc_offset="utc_offset")
    counts = mention_rows(posts, keep_id=False).groupBy("category", "lang", "utc_offset", "hour").count()
    sinks.write_cube_csv(counts, f"{counts_dir}/month={month}")


def _with_contested_lines(rows: DataFrame, raw: DataFrame, path: str) -> DataFrame:
    """``rows`` with ``line``: the raw line where a file has different lines for one status, else null.

    Only there does the line decide which one counts, so no other line leaves its scan.
    """
    per_file = rows.groupBy("status_id", "file_name").agg(F.min("digest").alias("least"), F.max("digest").alias("most"))
    differing = per_file.where("least != most").select("status_id", "file_name")
    sinks.write_table(rows.join(differing, ["status_id", "file_name"], "left_semi").select("file_name", "digest").distinct(), path)
    contested = rows.sparkSession.read.parquet(path)
    if contested.isEmpty():
        return rows.withColumn("line", F.lit(None).cast("string"))
    lines = raw.join(contested, ["file_name", "digest"], "left_semi").select("file_name", "digest", "line").distinct()
    return rows.join(lines, ["file_name", "digest"], "left")


def read_counts(spark: SparkSession, counts_dir: str) -> DataFrame:
    """The stored counts of all months as a cube."""
    layout = T.StructType([*CUBE_CSV.fields, T.StructField("month", T.StringType())])
    return normalize_archived_counts(spark.read.schema(layout).option("header", True).csv(counts_dir))


def report_counts(spark: SparkSession, counts_dir: str, reports_dir: str) -> DataFrame:
    """Both published reports from stored counts, each also written as one CSV file.

    Returns them as one table: ``report`` is ``language`` (without a local hour) or
    ``hour`` (without a language).
    """
    cube = read_counts(spark, counts_dir)
    made = {"language": reports.language_category_report(cube), "hour": reports.hourly_category_report(cube)}
    stored = {}
    for name, report in made.items():
        sinks.write_table(report, f"{reports_dir}/{name}")
        stored[name] = spark.read.parquet(f"{reports_dir}/{name}")
    sinks.write_report_csv(
        stored["language"], f"{reports_dir}/language-csv", ["lang", "category", "count", "num", "percentage"], sinks.LANGUAGE_REPORT_HEADER)
    sinks.write_report_csv(
        stored["hour"], f"{reports_dir}/hour-csv", ["category", "local_hour", "percentage"], sinks.HOUR_REPORT_HEADER)
    both = [rows.withColumn("report", F.lit(name)) for name, rows in stored.items()]
    return both[0].unionByName(both[1], allowMissingColumns=True).select(
        "report", "lang", "local_hour", "category", "count", "num", "percentage")
