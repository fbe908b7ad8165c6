"""Landed posts and their monthly counts, with deleted posts withdrawn.

Three tables are published together under one folder: the landed ``posts`` and the
cube, both by the month of a post's first arrival, and the ``withdrawals``, which
only grow.  A withdrawal takes a post out of its month and subtracts its cells from
that month's counts; only months that lose a post are written again.  All three
become visible at once, so a stopped run changes nothing, and a second run finds
nothing left to withdraw.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from buzzcube import config
from buzzcube.functions.text import utc_month
from buzzcube.operators.cube import mention_cube
from buzzcube.operators.matching import Lexicon, matched_posts
from buzzcube.schemas import CUBE, CUBE_KEYS
from buzzcube.sources import feed, sinks

POSTS = T.StructType([
    T.StructField("status_id", T.LongType()),
    T.StructField("created_at", T.StringType()),
    T.StructField("text", T.StringType()),
    T.StructField("lang", T.StringType()),
    T.StructField("user_id", T.LongType()),
    T.StructField("utc_offset", T.IntegerType()),
    T.StructField("timestamp_ms", T.LongType()),
    T.StructField("file_name", T.StringType()),
    T.StructField("received_ts", T.TimestampType()),
    T.StructField("month", T.StringType()),
])
WITHDRAWALS = T.StructType([
    T.StructField("status_id", T.LongType()), T.StructField("mentions", T.LongType()), T.StructField("month", T.StringType()),
])


def _counted(posts: DataFrame, lexicon: Lexicon) -> DataFrame:
    """Landed posts with their mentions, as the counting sees them."""
    return matched_posts(posts, lexicon, arrival="received_ts", utc_offset="utc_offset")


def land(spark: SparkSession, classified: DataFrame, lexicon: Lexicon, path: str) -> None:
    """Publish the posts of classified feed lines and their cube under ``path``, which must be new."""
    landed = feed.first_status_lines(feed.status_rows(classified)).withColumn("month", utc_month("received_ts"))
    folder = config.new_run_dir(spark, "landing")
    sinks.write_table(landed.select(*POSTS.names), folder, ["month"])
    posts = spark.read.schema(POSTS).parquet(folder)
    cube = mention_cube(_counted(posts, lexicon), month_of="received_ts")
    none = spark.createDataFrame([], WITHDRAWALS)
    sinks.publish({"posts": posts, sinks.CUBE_ROWS: cube.select(*CUBE.names), "withdrawals": none}, path)


def landed_posts(spark: SparkSession, path: str) -> DataFrame:
    return sinks.read_published(spark, path, "posts", POSTS)


def withdraw(spark: SparkSession, notices: DataFrame, lexicon: Lexicon, path: str) -> None:
    """Take the posts with a ``status_id`` in ``notices`` out of the published posts and counts."""
    posts, cube = landed_posts(spark, path), sinks.read_published_cube(spark, path)
    folder = config.new_run_dir(spark, "withdrawn")
    sinks.write_table(posts.join(notices.select("status_id"), "status_id", "left_semi"), folder, ["month"])
    gone = spark.read.schema(POSTS).parquet(folder)
    months = sorted(r.month for r in gone.select("month").distinct().collect())
    if not months:
        return
    counted = _counted(gone, lexicon)
    minus = mention_cube(counted, month_of="received_ts").withColumn("count", -F.col("count"))
    touched = F.col("month").isin(months)
    left = cube.where(touched).unionByName(minus).groupBy(*CUBE_KEYS).agg(F.sum("count").alias("count")).where("count != 0")
    mentions = gone.select("status_id", "month").join(counted.select("status_id", F.size("hits").alias("n")), "status_id", "left")
    withdrawals = mentions.select("status_id", F.coalesce("n", F.lit(0)).cast("long").alias("mentions"), "month")
    stay = posts.where(touched).join(gone.select("status_id"), "status_id", "left_anti")
    sinks.publish({"posts": stay.select(*POSTS.names), sinks.CUBE_ROWS: left.select(*CUBE.names), "withdrawals": withdrawals}, path, months)


def account(spark: SparkSession, notices: DataFrame, path: str) -> DataFrame:
    """Every deleted status with its notices, whether it had landed, and the mentions withdrawn with it."""
    withdrawn = sinks.read_all_published(spark, path, "withdrawals", WITHDRAWALS)
    found = notices.join(withdrawn.select("status_id", "mentions"), "status_id", "left")
    return found.select(
        "status_id", "notices", "first_notice_ts", F.col("mentions").isNotNull().alias("landed"), F.coalesce("mentions", F.lit(0)).alias("mentions_withdrawn")
    )
