"""End-to-end jobs that write tables: the monthly cube, month refreshes, exports.

Each job writes its result to a folder and reads it back, so later steps
start from stored files (a cut in lineage that survives lost executors)
rather than from a long chain of transformations.
"""

from __future__ import annotations

from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from buzzcube.operators.cube import mention_cube
from buzzcube.operators.matching import Lexicon, matched_posts
from buzzcube.operators.posts import first_deliveries
from buzzcube.sources import sinks


def month_bounds(month: str) -> tuple[datetime, datetime]:
    """The UTC instants where ``yyyy-MM`` starts and the next month starts."""
    year, mon = (int(x) for x in month.split("-"))
    start = datetime(year, mon, 1, tzinfo=UTC)
    end = datetime(year + (mon == 12), mon % 12 + 1, 1, tzinfo=UTC)
    return start, end


def _month_rows(statuses: DataFrame, month: str) -> tuple[DataFrame, DataFrame]:
    """Deliveries arriving in ``month``, and the distinct ids that arrived before it.

    The arrival-time range is pushed into the Parquet scan (landed files are
    in arrival order, so other months' row groups are skipped); earlier
    months contribute only their ``status_id`` column, de-duplicated with
    map-side merging so a status delivered very often costs one row per task.
    """
    start, end = month_bounds(month)
    ts = F.col("ingest_ts")
    in_month = statuses.where((ts >= F.lit(start)) & (ts < F.lit(end)))
    earlier = statuses.where(ts < F.lit(start)).select("status_id").distinct()
    return in_month, earlier


def month_cube(statuses: DataFrame, lexicon: Lexicon, month: str) -> DataFrame:
    """The cube rows of one month, from all deliveries present now.

    The month's deliveries are de-duplicated first and only then checked
    against earlier ids, so both sides of that anti join hold each id once:
    no task ever receives all copies of a hot status.
    """
    in_month, earlier = _month_rows(statuses, month)
    posts = matched_posts(in_month, lexicon).join(earlier, "status_id", "left_anti")
    return mention_cube(posts)


def build_cube(spark: SparkSession, statuses: DataFrame, lexicon: Lexicon, path: str) -> DataFrame:
    """Count all landed posts into the monthly cube, publish it, read it back."""
    sinks.publish_cube(mention_cube(matched_posts(statuses, lexicon)), path)
    return sinks.read_published_cube(spark, path)


def refresh_month(spark: SparkSession, statuses: DataFrame, lexicon: Lexicon, cube_path: str, month: str) -> DataFrame:
    """Recompute one month of a published cube and replace only that month.

    Safe to rerun: the month is recomputed from the landed rows and published
    whole, so running twice or after a stop never duplicates counts.
    """
    sinks.publish_cube(month_cube(statuses, lexicon, month), cube_path, month)
    return sinks.read_published_cube(spark, cube_path).where(F.col("month") == F.lit(month))


def export_month_csv(spark: SparkSession, cube_month: DataFrame, path: str) -> DataFrame:
    """Write one month's cube rows as a headed CSV folder and read them back typed."""
    sinks.write_cube_csv(cube_month, path)
    return sinks.read_cube_csv(spark, path)


def posts_of_month(statuses: DataFrame, month: str) -> DataFrame:
    """The posts that first arrived in ``month``, one per status.

    Text is read for that month alone; earlier months only show which ids are repeats.
    """
    in_month, earlier = _month_rows(statuses, month)
    posts = first_deliveries(in_month, ["text", "lang", "created_at", F.col("user.utc_offset").alias("utc_offset")])
    return posts.join(earlier, "status_id", "left_anti").select(
        "status_id", "text", "lang", "created_at", "utc_offset", "ingest_ts"
    )
