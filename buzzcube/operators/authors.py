"""Who produces the mentions: concentration, top authors, distinct-author estimates.

One automated author can write a large share of all posts.  Every operator
here aggregates per (author, ...) with partial aggregation first, so that
author's rows are combined inside each task before any shuffle, and no
per-category or per-author group is ever gathered whole into one task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from buzzcube.functions.text import ratio


def _author_mentions(posts: DataFrame) -> DataFrame:
    """(category, user_id, mentions) from posts with ``hits`` and ``user_id``."""
    rows = posts.select(F.explode("hits").alias("category"), "user_id")
    return rows.groupBy("category", "user_id").agg(F.count(F.lit(1)).alias("mentions"))


def author_concentration(posts: DataFrame) -> DataFrame:
    """Per category: mentions, distinct authors and the busiest author's share.

    The busiest author is found with one aggregation over (mentions, -user_id)
    so ties go to the smallest id.  Posts with no author count in mentions only.
    """
    per_author = _author_mentions(posts)
    agg = per_author.groupBy("category").agg(
        F.sum("mentions").cast("bigint").alias("mentions"),
        F.count("user_id").alias("authors"),
        F.max(F.when(F.col("user_id").isNotNull(), F.struct(F.col("mentions").alias("m"), (-F.col("user_id")).alias("neg_id")))).alias("top"),
    )
    top_mentions = F.coalesce(F.col("top.m"), F.lit(0)).cast("bigint")
    return agg.select(
        "category",
        "mentions",
        "authors",
        (-F.col("top.neg_id")).cast("bigint").alias("top_author_id"),
        top_mentions.alias("top_author_mentions"),
        ratio(top_mentions, "mentions").alias("top_author_share"),
    )


def top_authors_by_mentions(posts: DataFrame, k: int = 10) -> DataFrame:
    """The k authors with the most mentions (ties to the smaller id), with their eligible posts.

    The cut to k is a per-task top-k followed by a merge of those k-row lists,
    never a sort of all authors.
    """
    per_author = posts.where(F.col("user_id").isNotNull()).groupBy("user_id").agg(
        F.sum(F.size("hits")).cast("bigint").alias("mentions"),
        F.count(F.lit(1)).alias("posts"),
    )
    top = per_author.where("mentions > 0").orderBy(F.col("mentions").desc(), F.col("user_id").asc()).limit(k)
    return top.select(
        F.row_number().over(Window.orderBy(F.col("mentions").desc(), F.col("user_id").asc())).cast("int").alias("rank"),
        "user_id",
        "mentions",
        "posts",
    )


def approx_distinct_authors(posts: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Estimated distinct authors per (lang, category) by HyperLogLog++ sketches.

    Sketches are built per task and merged, so memory and shuffle stay a few
    kilobytes per group at any data size.  ``rsd`` 0.01 keeps the estimates
    well inside 5 % of the truth.
    """
    rows = posts.select("lang", F.explode(F.array_distinct("hits")).alias("category"), "user_id")
    return rows.groupBy("lang", "category").agg(
        F.approx_count_distinct("user_id", rsd).cast("double").alias("authors_estimate")
    )


def offset_coverage_by_language(posts: DataFrame) -> DataFrame:
    """Per language: eligible posts, those with a known author offset, and the share."""
    agg = posts.groupBy("lang").agg(
        F.count(F.lit(1)).alias("posts"),
        F.count("utc_offset").alias("known_offset_posts"),
    )
    return agg.withColumn("coverage", ratio("known_offset_posts", "posts"))


def true_post_rate_by_language(posts: DataFrame) -> DataFrame:
    """Per language: eligible posts, posts with any mention, and their share."""
    agg = posts.groupBy("lang").agg(
        F.count(F.lit(1)).alias("posts"),
        F.sum(F.when(F.size("hits") > 0, 1).otherwise(0)).cast("bigint").alias("matched_posts"),
    )
    return agg.withColumn("rate", ratio("matched_posts", "posts"))


def client_name(source: str) -> Column:
    """The text of a client's link, such as ``<a href="...">name</a>``; any other source as it is."""
    link = r"(?s)\A<a[^>]*>(.*)</a>\z"
    return F.when(F.col(source).rlike(link), F.regexp_extract(source, link, 1)).otherwise(F.col(source))


def client_category_rate(posts: DataFrame) -> DataFrame:
    """Per ``client`` and category: mentions, and their share of the client's mentions and unmatched posts."""
    cells = posts.select("client", F.explode_outer("hits").alias("category")).groupBy("client", "category").agg(
        F.count(F.lit(1)).alias("mentions")
    )
    volume = F.sum("mentions").over(Window.partitionBy("client"))
    rated = cells.withColumn("volume", volume).where(F.col("category").isNotNull())
    return rated.withColumn("rate", F.col("mentions") / F.col("volume"))
