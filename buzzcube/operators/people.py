"""What people do, one vote each, however much they write.

Every operator first reduces posts to one row per author and cell, merged inside
each task, so a busy or automated account costs no more than any other.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

#: A pause longer than this many milliseconds ends a burst of posts.
BURST_GAP_MS = 1_800_000
DAY_MS = 86_400_000


def favourite_category_by_language(posts: DataFrame) -> DataFrame:
    """Per language and category: the authors who mention it most, and their share of all who mention any.

    ``posts`` carries ``lang``, ``hits`` and ``user_id``.  An author whose most
    mentioned categories tie counts in each of them.
    """
    mentions = posts.where(F.col("user_id").isNotNull()).select("lang", "user_id", F.explode("hits").alias("category"))
    counted = mentions.groupBy("lang", "user_id", "category").agg(F.count(F.lit(1)).alias("n"))
    per_author = counted.groupBy("lang", "user_id").agg(F.max("n").alias("most"), F.collect_list(F.struct("n", "category")).alias("all"))
    favourites = F.transform(F.filter("all", lambda x: x["n"] == F.col("most")), lambda x: x["category"])
    # The extra null category counts every author of the language once.
    votes = per_author.select("lang", F.explode(F.concat(favourites, F.array(F.lit(None).cast("string")))).alias("category"))
    totals = votes.groupBy("lang", "category").agg(F.count(F.lit(1)).alias("authors"))
    of_lang = F.max(F.when(F.col("category").isNull(), F.col("authors"))).over(Window.partitionBy("lang"))
    named = totals.withColumn("lang_authors", of_lang).where(F.col("category").isNotNull())
    rank = F.rank().over(Window.partitionBy("lang").orderBy(F.desc("authors"))).cast("int")
    return named.select("lang", "category", "authors", "lang_authors", (F.col("authors") / F.col("lang_authors")).alias("share"), rank.alias("rank"))


def author_return_rate(posts: DataFrame) -> DataFrame:
    """Per category and first month: how many of its new authors mention it again in later months.

    ``posts`` carries ``month`` (``yyyy-MM``), ``hits`` and ``user_id``.  An author's
    months are gathered as one short set, so no author meets another or themselves.
    """
    number = F.substring("month", 1, 4).cast("int") * 12 + F.substring("month", 6, 2).cast("int") - 1
    mentions = posts.where(F.col("user_id").isNotNull()).select("user_id", number.alias("month"), F.explode(F.array_distinct("hits")).alias("category"))
    active = mentions.groupBy("category", "user_id").agg(F.collect_set("month").alias("months"), F.min("month").alias("first"))
    returns = active.select("category", "first", F.explode("months").alias("month"))
    counted = returns.groupBy("category", "first", (F.col("month") - F.col("first")).alias("months_later")).agg(F.count(F.lit(1)).alias("returned"))
    # Every author is there in the first month.
    everyone = F.max(F.when(F.col("months_later") == 0, F.col("returned"))).over(Window.partitionBy("category", "first"))
    name = F.format_string("%04d-%02d", F.expr("first div 12").cast("int"), (F.col("first") % 12 + 1).cast("int"))
    return counted.withColumn("first_authors", everyone).select(
        "category", name.alias("first_month"), "months_later", "first_authors", "returned", (F.col("returned") / F.col("first_authors")).alias("rate")
    )


def term_affinity(posts: DataFrame) -> DataFrame:
    """Per language and pair of terms: the authors who use either, both, and how much more often than by chance.

    ``posts`` carries ``lang``, ``terms`` and ``user_id``.  An author's terms are one
    short set, so the pairs of an author are at most those of the term table.
    """
    used = posts.where(F.col("user_id").isNotNull()).select("lang", "user_id", F.explode(F.array_distinct("terms")).alias("term"))
    per_author = used.groupBy("lang", "user_id").agg(F.array_sort(F.collect_set("term")).alias("terms"))
    # A term next to nothing counts its authors, nothing next to nothing those of the language.
    nothing = F.lit(None).cast("string")
    with_later = lambda a, k: F.transform(F.slice("terms", k + 2, F.size("terms")), lambda b: F.struct(a.alias("term_a"), b.alias("term_b")))
    single = F.transform(F.concat("terms", F.array(nothing)), lambda a: F.struct(a.alias("term_a"), nothing.alias("term_b")))
    rows = per_author.select("lang", F.inline(F.concat(F.flatten(F.transform("terms", with_later)), single)))
    counted = rows.groupBy("lang", "term_a", "term_b").agg(F.count(F.lit(1)).alias("n"))
    alone = counted.where("term_b IS NULL AND term_a IS NOT NULL").select("lang", "term_a", "n")
    total = counted.where("term_a IS NULL").select("lang", F.col("n").alias("lang_authors"))
    pairs = counted.where("term_b IS NOT NULL").withColumnRenamed("n", "authors_both")
    met = pairs.join(alone.toDF("lang", "term_a", "authors_a"), ["lang", "term_a"]).join(alone.toDF("lang", "term_b", "authors_b"), ["lang", "term_b"]).join(total, "lang")
    lift = F.col("authors_both").cast("double") * F.col("lang_authors") / (F.col("authors_a").cast("double") * F.col("authors_b"))
    return met.select("lang", "term_a", "term_b", "authors_a", "authors_b", "authors_both", "lang_authors", lift.alias("lift"))


def language_category_confidence(posts: DataFrame) -> DataFrame:
    """Per language and category: its share of the volume, with the margin of error that its authors give it.

    ``posts`` carries ``lang``, ``hits``, ``user_id`` and ``status_id``.  Authors are the
    units, because their posts depend on each other; a post without one is its own.
    The squared deviations of all units follow from sums of squares and products.
    """
    # Ids of posts and of authors may be equal numbers, so the kind is part of the unit.
    rows = posts.select("lang", F.coalesce("user_id", "status_id").alias("unit"), F.col("user_id").isNull().alias("single"), F.explode_outer("hits").alias("category"))
    cells = rows.groupBy("lang", "unit", "single", "category").agg(F.count(F.lit(1)).alias("y"))
    units = cells.groupBy("lang", "unit", "single").agg(F.sum("y").alias("x"), F.collect_list(F.struct("category", "y")).alias("found"))
    none = F.struct(F.lit(None).cast("string").alias("category"), F.lit(0).cast("long").alias("y"))
    # One more row without a category stands for the unit itself.
    found = F.concat(F.filter("found", lambda f: f["category"].isNotNull()), F.array(none))
    x, y = F.col("x").cast("double"), F.col("y").cast("double")
    sums = units.select("lang", "x", F.inline(found)).groupBy("lang", "category").agg(
        F.count(F.lit(1)).alias("n"), F.sum("x").alias("sx"), F.sum("y").alias("sy"), F.sum(x * x).alias("sxx"), F.sum(x * y).alias("sxy"), F.sum(y * y).alias("syy"))
    whole = sums.where("category IS NULL").select("lang", F.col("n").alias("authors"), F.col("sx").alias("volume"), F.col("sxx").alias("all_sxx"))
    p, n = F.col("sy") / F.col("volume"), F.col("authors")
    squares = F.greatest(F.lit(0.0), F.col("syy") - 2 * p * F.col("sxy") + p * p * F.col("all_sxx"))
    error = F.when(n > 1, F.sqrt(n / F.nullif(n - 1, F.lit(0)) * squares) / F.col("volume"))
    rated = sums.where("category IS NOT NULL").join(whole, "lang").withColumns({"percentage": p, "standard_error": error})
    return rated.select("lang", "category", "percentage", "authors", "standard_error", (1.96 * F.col("standard_error")).alias("margin"))


def reshares_by_category(posts: DataFrame, reshares: DataFrame) -> DataFrame:
    """Per language and category: how far its posts are reshared; the null category has those without a mention.

    ``posts`` carries ``status_id``, ``lang`` and ``hits``; ``reshares`` has one
    ``retweet_count`` a status.  Medians come from counts of equal numbers, not from
    sorted posts.
    """
    counted = posts.select("status_id", "lang", F.array_distinct("hits").alias("hits")).join(reshares.select("status_id", "retweet_count"), "status_id")
    cells = counted.select("lang", F.explode_outer("hits").alias("category"), "retweet_count").groupBy("lang", "category", "retweet_count").agg(F.count(F.lit(1)).alias("n"))
    group = Window.partitionBy("lang", "category")
    upto = F.sum("n").over(group.orderBy("retweet_count"))
    ranked = cells.withColumns({"upto": upto, "all": F.sum("n").over(group)})
    least = lambda percent: F.min(F.when(F.col("upto") * 100 >= F.col("all") * percent, F.col("retweet_count")))
    total = F.sum(F.col("retweet_count").cast("long") * F.col("n"))
    return ranked.groupBy("lang", "category").agg(
        F.sum("n").alias("posts"), (total / F.sum("n")).alias("mean_reshares"), least(50).alias("median_reshares"), least(90).alias("p90_reshares"))


def author_posting_bursts(posts: DataFrame, gap: int = BURST_GAP_MS) -> DataFrame:
    """Per author: posts, bursts, the most posts of a burst and the longest time a burst lasts.

    ``posts`` has one row per post with ``user_id`` and ``timestamp_ms``.  Posts of one
    stretch of time no longer than ``gap`` always share a burst, so each task first
    merges them into one span.  Only an author's spans meet, however many posts they hold.
    """
    posted = posts.where("user_id IS NOT NULL AND timestamp_ms IS NOT NULL")
    # Division rounds towards 0, so the times before and after 0 are kept apart.
    stretch = [F.expr(f"timestamp_ms div {gap + 1}").alias("stretch"), (F.col("timestamp_ms") < 0).alias("before")]
    spans = posted.groupBy("user_id", *stretch).agg(
        F.min("timestamp_ms").alias("start"), F.max("timestamp_ms").alias("end"), F.count(F.lit(1)).alias("posts"))
    return _joined(spans, "user_id", gap).groupBy("user_id").agg(
        F.sum("posts").alias("posts"), F.count(F.lit(1)).alias("bursts"), F.max("posts").alias("largest_burst_posts"),
        F.max(F.col("end") - F.col("start")).alias("longest_burst_ms"))


def _joined(spans: DataFrame, key: str, gap: int) -> DataFrame:
    """Spans of time (``start, end, posts``) of one key, joined while no pause exceeds ``gap``; numbered from 1."""
    ordered = Window.partitionBy(key).orderBy("start")
    # The first span has no pause before it, and a pause may be too long for a bigint.
    pause = F.try_subtract("start", F.lag("end").over(ordered))
    begins = F.when(pause <= gap, 0).otherwise(1)
    numbered = spans.withColumn("begins", begins).withColumn("burst", F.sum("begins").over(ordered.rowsBetween(Window.unboundedPreceding, 0)))
    return numbered.groupBy(key, "burst").agg(F.min("start").alias("start"), F.max("end").alias("end"), F.sum("posts").alias("posts"))
