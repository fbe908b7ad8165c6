"""Days on which a category is talked about unusually much."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

BASELINE_DAYS = 28
#: Standard deviations above the baseline that make a spike.
SPIKE_SCORE = 3.0
# Epoch milliseconds of the years 1 to 9999.
FIRST_MS, LAST_MS = -62_135_596_800_000, 253_402_300_799_999


def posting_day(millis: str) -> Column:
    """The UTC date of epoch milliseconds; null outside the years 1 to 9999."""
    day = F.floor(F.col(millis) / F.lit(86_400_000)).cast("int")
    return F.when(F.col(millis).between(FIRST_MS, LAST_MS), F.date_from_unix_date(day))


def category_spike_days(posts: DataFrame, categories: Sequence[str]) -> DataFrame:
    """Per day and category: its mention rate against the 28 latest earlier days with posts.

    ``posts`` carries ``day`` and ``hits``.  They are first reduced to one row a day,
    so the trailing window runs over days, never over posts.
    """
    cells = posts.where(F.col("day").isNotNull()).select("day", F.explode_outer("hits").alias("category"))
    cells = cells.groupBy("day", "category").agg(F.count(F.lit(1)).alias("mentions"))
    days = cells.groupBy("day").agg(
        F.sum("mentions").alias("volume"),
        F.map_from_entries(F.collect_list(F.when(F.col("category").isNotNull(), F.struct("category", "mentions")))).alias("by_category"))
    listed = F.explode(F.array(*map(F.lit, categories)).cast("array<string>")).alias("category")
    grid = days.select("day", "volume", "by_category", listed).select(
        "day", "category", F.coalesce(F.col("by_category")[F.col("category")], F.lit(0)).alias("mentions"), "volume")
    before = Window.partitionBy("category").orderBy("day").rowsBetween(-BASELINE_DAYS, -1)
    rated = grid.withColumn("rate", F.col("mentions") / F.col("volume"))
    measured = rated.select(
        "*", F.avg("rate").over(before).alias("baseline_rate"), F.stddev_samp("rate").over(before).alias("spread"),
        (F.min("rate").over(before) < F.max("rate").over(before)).alias("varies"), F.count("rate").over(before).alias("known"))
    score = F.when(F.col("varies"), (F.col("rate") - F.col("baseline_rate")) / F.col("spread"))
    return measured.where(F.col("known") == BASELINE_DAYS).withColumn("score", score).select(
        "day", "category", "mentions", "volume", "rate", "baseline_rate", "score", F.coalesce(F.col("score") >= SPIKE_SCORE, F.lit(False)).alias("spike"))
