"""Findings built on the reports: shares, rankings, comparisons, daily profiles."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from buzzcube.functions.text import ratio


def category_share(cube: DataFrame, categories: DataFrame) -> DataFrame:
    """Each category's share of all mentions and its rank; unmentioned ones get 0.

    ``categories`` lists the categories to report (e.g. the term table's).
    Rank is 1 plus the number of categories with strictly more mentions.
    """
    per_cat = cube.where(F.col("category").isNotNull()).groupBy("category").agg(
        F.sum("count").cast("bigint").alias("mentions")
    )
    listed = categories.select("category").where(F.col("category").isNotNull()).distinct()
    joined = listed.join(per_cat, "category", "left").withColumn(
        "mentions", F.coalesce("mentions", F.lit(0)).cast("bigint")
    )
    whole = Window.partitionBy()
    total = F.sum("mentions").over(whole)
    return joined.select(
        "category",
        "mentions",
        F.when(total > 0, ratio("mentions", total)).alias("share"),
        F.rank().over(Window.orderBy(F.col("mentions").desc())).cast("int").alias("rank"),
    )


def rank_languages(report: DataFrame, k: int = 3) -> DataFrame:
    """Per category, the k languages with the highest and the k with the lowest rate.

    ``report`` is the language-by-category report (lang, category, percentage).
    """
    parts = []
    for direction, order in (("top", F.col("percentage").desc()), ("bottom", F.col("percentage").asc())):
        w = Window.partitionBy("category").orderBy(order, F.col("lang").asc())
        parts.append(
            report.select(
                "category",
                F.lit(direction).alias("direction"),
                F.row_number().over(w).cast("int").alias("rank"),
                "lang",
                "percentage",
            ).where(F.col("rank") <= k)
        )
    return parts[0].unionByName(parts[1])


def compare_categories(cube: DataFrame, a: str = "coffee", b: str = "tea") -> DataFrame:
    """Two categories side by side per language, with their ratio and leader."""
    per_lang = cube.groupBy("lang").agg(
        F.sum("count").cast("bigint").alias("volume"),
        F.coalesce(F.sum(F.when(F.col("category") == F.lit(a), F.col("count"))), F.lit(0)).alias("ma"),
        F.coalesce(F.sum(F.when(F.col("category") == F.lit(b), F.col("count"))), F.lit(0)).alias("mb"),
    )
    rate_a = F.coalesce(ratio("ma", "volume"), F.lit(0.0))
    rate_b = F.coalesce(ratio("mb", "volume"), F.lit(0.0))
    r = per_lang.select("lang", rate_a.alias("rate_a"), rate_b.alias("rate_b"))
    return r.select(
        "lang",
        "rate_a",
        "rate_b",
        F.when(F.col("rate_b") != 0, F.col("rate_a") / F.col("rate_b")).alias("ratio"),
        F.when(F.col("rate_a") > F.col("rate_b"), F.lit(a))
        .when(F.col("rate_a") < F.col("rate_b"), F.lit(b))
        .otherwise(F.lit("tie"))
        .alias("leader"),
    )


def daily_profile(hourly: DataFrame) -> DataFrame:
    """Per category, the local hours with the highest and lowest rate.

    ``hourly`` is the category-by-local-hour report.  Ties go to the earliest
    hour: the extremes are taken with a struct key (rate, -hour) so one
    aggregation finds both, with partial aggregation.
    """
    agg = hourly.groupBy("category").agg(
        F.max(F.struct(F.col("percentage"), (-F.col("local_hour")).alias("neg_hour"))).alias("hi"),
        F.min(F.struct(F.col("percentage"), F.col("local_hour"))).alias("lo"),
    )
    return agg.select(
        "category",
        (-F.col("hi.neg_hour")).cast("int").alias("peak_hour"),
        F.col("hi.percentage").alias("peak_rate"),
        F.col("lo.local_hour").cast("int").alias("trough_hour"),
        F.col("lo.percentage").alias("trough_rate"),
        (F.col("hi.percentage") / F.col("lo.percentage")).alias("peak_to_trough"),
    )


def name_languages(report: DataFrame, names: DataFrame) -> DataFrame:
    """Add ``display_name`` from a (lang, display_name) table; the code when unnamed."""
    named = report.join(names.select("lang", "display_name"), "lang", "left")
    return named.withColumn("display_name", F.coalesce("display_name", "lang"))
