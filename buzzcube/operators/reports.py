"""Totals and rate reports over a cube with all months pooled.

*Mentions* is the sum of ``count`` over rows with a category; *volume* is the
sum over all rows, so it counts mentions plus unmatched posts.  Language
figures keep null offsets and hours; local-hour figures keep only rows whose
offset and hour are both known, on both sides of the ratio.

Every report is a small aggregate of the cube (a few rows per language,
category or hour), so its final ordering and ``position`` column are cheap.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from buzzcube.functions.text import local_hour, ratio


def _matched():
    return F.col("category").isNotNull()


def _sum_count(name: str = "count"):
    return F.sum("count").cast("bigint").alias(name)


def _mentions_sum(name: str = "mentions"):
    return F.coalesce(F.sum(F.when(_matched(), F.col("count"))), F.lit(0)).cast("bigint").alias(name)


def _positioned(df: DataFrame, *order) -> DataFrame:
    """Add a 1-based ``position`` after the given global order (small inputs only)."""
    return df.withColumn("position", F.row_number().over(Window.orderBy(*order)).cast("int"))


def with_local_hour(cube: DataFrame) -> DataFrame:
    """Rows with a known offset and hour, with their author-local hour."""
    return cube.where(F.col("utc_offset").isNotNull() & F.col("hour").isNotNull()).withColumn(
        "local_hour", local_hour("hour", "utc_offset")
    )


def overall_rate(cube: DataFrame) -> DataFrame:
    """One row: whole volume, all mentions, and their ratio."""
    totals = cube.agg(
        F.coalesce(F.sum("count"), F.lit(0)).cast("bigint").alias("volume"), _mentions_sum()
    )
    return totals.select("volume", "mentions", ratio("mentions", "volume").alias("rate"))


def mentions_by_category(cube: DataFrame) -> DataFrame:
    return cube.where(_matched()).groupBy("category").agg(_sum_count("mentions")).where("mentions > 0")


def volume_by_language(cube: DataFrame) -> DataFrame:
    return cube.groupBy("lang").agg(_sum_count("volume"))


def mentions_by_local_hour(cube: DataFrame) -> DataFrame:
    return (
        with_local_hour(cube.where(_matched()))
        .groupBy("category", "local_hour")
        .agg(_sum_count("mentions"))
        .where("mentions > 0")
    )


def volume_by_local_hour(cube: DataFrame) -> DataFrame:
    return with_local_hour(cube).groupBy("local_hour").agg(_sum_count("volume")).where("volume > 0")


def known_offset_totals(cube: DataFrame) -> DataFrame:
    """One row: mentions and volume among rows whose offset is known (hour may be null)."""
    kept = cube.where(F.col("utc_offset").isNotNull())
    return kept.agg(_mentions_sum(), F.coalesce(F.sum("count"), F.lit(0)).cast("bigint").alias("volume"))


def _share_of_group(cube: DataFrame, group: list[str], keys: list[str]) -> DataFrame:
    """Mentions per ``keys`` with the volume of their ``group`` (group is a prefix of keys).

    The cube is first reduced to one row per key (null category included), so
    the window that sums each group's volume runs over a tiny table.
    """
    per_key = cube.groupBy(*keys).agg(_sum_count("count"))
    w = Window.partitionBy(*group)
    with_num = per_key.withColumn("num", F.sum("count").over(w).cast("bigint"))
    return with_num.where(_matched() & (F.col("count") > 0)).withColumn("percentage", ratio("count", "num"))


def language_category_report(cube: DataFrame) -> DataFrame:
    """Per language and category: mentions ÷ the language's whole volume.

    Ordered by category descending, then rate descending, then language.
    """
    r = _share_of_group(cube, ["lang"], ["lang", "category"])
    r = r.select("lang", "category", "count", "num", "percentage")
    return _positioned(r, F.col("category").desc(), F.col("percentage").desc(), F.col("lang").asc())


def hourly_category_report(cube: DataFrame) -> DataFrame:
    """Per category and author-local hour: mentions ÷ all volume at that hour."""
    r = _share_of_group(with_local_hour(cube), ["local_hour"], ["local_hour", "category"])
    r = r.select("category", "local_hour", "count", "num", "percentage")
    return _positioned(r, F.col("category").desc(), F.col("local_hour").asc())


def language_rate_report(cube: DataFrame) -> DataFrame:
    """Per language: all its mentions ÷ its volume; languages without mentions omitted."""
    r = cube.groupBy("lang").agg(_mentions_sum("lang_num"), _sum_count("num")).where("lang_num > 0")
    r = r.withColumn("percentage", ratio("lang_num", "num"))
    return _positioned(r, F.col("percentage").desc(), F.col("lang").asc())


def language_hourly_category_rate(cube: DataFrame) -> DataFrame:
    """The hourly report split by language: volume is the language's at that hour."""
    r = _share_of_group(with_local_hour(cube), ["lang", "local_hour"], ["lang", "local_hour", "category"])
    return r.select("lang", "category", "local_hour", "count", "num", "percentage")


def offset_category_rate(cube: DataFrame) -> DataFrame:
    """Per author offset and category: mentions ÷ volume at that offset (hour may be null)."""
    r = _share_of_group(cube.where(F.col("utc_offset").isNotNull()), ["utc_offset"], ["utc_offset", "category"])
    return r.select("utc_offset", "category", "count", "num", "percentage")


def monthly_category_trend(cube: DataFrame) -> DataFrame:
    """Per month and category: mentions ÷ that month's volume over all languages."""
    r = _share_of_group(cube, ["month"], ["month", "category"])
    return r.select(
        "month", "category", F.col("count").alias("mentions"), F.col("num").alias("volume"),
        F.col("percentage").alias("rate"),
    )


def monthly_language_category_rate(cube: DataFrame) -> DataFrame:
    """Per month, language and category: mentions ÷ the language's volume that month."""
    r = _share_of_group(cube, ["month", "lang"], ["month", "lang", "category"])
    return r.select("month", "lang", "category", "count", "num", "percentage")


def weekday_category_rate(posts: DataFrame) -> DataFrame:
    """Per category and author-local weekday: mentions ÷ all volume on that weekday.

    ``posts`` carries ``hits`` and ``weekday`` (null when the offset or the
    posting time is unknown; such posts are left out on both sides of the
    ratio, as in the hourly report).
    """
    rows = posts.where(F.col("weekday").isNotNull()).select("weekday", F.explode_outer("hits").alias("category"))
    per_key = rows.groupBy("weekday", "category").agg(F.count(F.lit(1)).alias("count"))
    with_num = per_key.withColumn("num", F.sum("count").over(Window.partitionBy("weekday")).cast("bigint"))
    r = with_num.where(_matched()).withColumn("percentage", ratio("count", "num"))
    return r.select("category", "weekday", "count", "num", "percentage")
