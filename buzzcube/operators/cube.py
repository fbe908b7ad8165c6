"""The additive mention cube and the operators that combine cubes.

A cube row is a count for one (month, category, lang, utc_offset, hour) cell.
For a category it counts mentions; for the null category it counts eligible
posts without any mention, so the sum over a language is its *volume*
(mentions plus unmatched posts), the denominator of every rate.  Null
offsets and hours form their own groups.  Cubes of separate months simply add
up, which is what lets months be computed, stored and refreshed one by one.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from buzzcube.functions.text import integer_text, utc_month
from buzzcube.schemas import CUBE_KEYS


def mention_rows(posts: DataFrame, keep_id: bool = True) -> DataFrame:
    """One row per mention, plus one null-category row per unmatched post."""
    cols = ["status_id"] if keep_id else []
    return posts.select(
        *cols,
        F.explode_outer("hits").alias("category"),
        "lang",
        "utc_offset",
        "hour",
    )


def mention_cube(posts: DataFrame, month_of: str = "ingest_ts") -> DataFrame:
    """Count matched posts into the monthly cube.

    ``posts`` holds one row per eligible post with ``hits``, ``lang``,
    ``utc_offset``, ``hour`` and the timestamp ``month_of`` whose UTC month
    names the cube month.  The aggregation is partial then final, so only
    one row per cell and task crosses the shuffle.
    """
    rows = posts.select(
        utc_month(month_of).alias("month"),
        F.explode_outer("hits").alias("category"),
        "lang",
        "utc_offset",
        "hour",
    )
    return rows.groupBy(*CUBE_KEYS).agg(F.count(F.lit(1)).alias("count"))


def matched_cube(posts: DataFrame) -> DataFrame:
    """Mentions only, without month: (category, lang, utc_offset, hour, count)."""
    rows = posts.select(F.explode("hits").alias("category"), "lang", "utc_offset", "hour")
    return rows.groupBy("category", "lang", "utc_offset", "hour").agg(F.count(F.lit(1)).alias("count"))


def merge_cubes(*cubes: DataFrame) -> DataFrame:
    """Union cubes by name and re-sum their cells; null keys stay groups."""
    u = cubes[0]
    for c in cubes[1:]:
        u = u.unionByName(c)
    return u.groupBy(*CUBE_KEYS).agg(F.sum("count").cast("bigint").alias("count"))


def normalize_archived_counts(raw: DataFrame) -> DataFrame:
    """Type text-only count rows: empty fields to null, numbers to integers.

    ``col`` becomes ``category``; ``utc_offset``, ``hour`` and ``count`` are
    the integers written (a sign or a leading zero allowed).
    """
    return raw.select(
        "month",
        F.when(F.col("col") != F.lit(""), F.col("col")).alias("category"),
        "lang",
        integer_text("utc_offset", "int").alias("utc_offset"),
        integer_text("hour", "int").alias("hour"),
        integer_text("count", "bigint").alias("count"),
    )


def archived_cube(raw: DataFrame) -> DataFrame:
    """Merge archived count rows into one typed cube.

    Rows equal in every column (a file read twice) count once; the remaining
    partial counts of a cell are summed.
    """
    return merge_cubes(normalize_archived_counts(raw.distinct()))


def column_counts(cube: DataFrame) -> DataFrame:
    """One row: the number of rows and of non-null values in each cube column."""
    return cube.agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.count("category").alias("n_category"),
        F.count("lang").alias("n_lang"),
        F.count("utc_offset").alias("n_utc_offset"),
        F.count("hour").alias("n_hour"),
        F.count("count").alias("n_count"),
    )
