"""Extending the term table: words that go with a category, and terms of several words."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from buzzcube.functions.text import tokens
from buzzcube.operators.matching import look_up, shelf, shelved


def other_words(toks: Column, term_map: Column) -> Column:
    """A post's distinct words that are no terms, and one empty word that stands for the post itself."""
    none = F.array().cast("array<string>")
    words = F.filter(F.array_distinct(toks), lambda t: (t != "") & ~F.map_contains_key(shelf(term_map, t), t))
    return F.concat(F.array(F.lit("")), F.coalesce(words, none))


def _observed(count: Column, row: Column, column: Column, total: Column) -> Column:
    return F.when(count > 0, count * F.log(count * total / (row * column))).otherwise(0.0)


def suggest_terms(posts: DataFrame, k: int = 20, min_score: float = 3.84) -> DataFrame:
    """Per language and category: the ``k`` words most associated with posts that mention it.

    ``posts`` carries ``lang``, ``hits`` and ``words`` (see ``other_words``).  All four
    counts of each two-by-two table come from one aggregation, merged inside each task,
    so a very common word is one row per task.  The score is the log-likelihood ratio.
    """
    whole = F.array(F.lit(None).cast("string"))
    rows = posts.select("lang", F.explode("words").alias("word"), F.concat(whole, F.array_distinct("hits")).alias("categories"))
    counted = rows.select("lang", "word", F.explode("categories").alias("category")).groupBy("lang", "word", "category").agg(F.count(F.lit(1)).alias("n"))
    cells = counted.groupBy("lang", "word").agg(
        F.max(F.when(F.col("category").isNull(), F.col("n"))).alias("word_posts"),
        F.collect_list(F.when(F.col("category").isNotNull(), F.struct("category", F.col("n").alias("both_posts")))).alias("found"))
    cells = cells.select("lang", "word", "word_posts", F.inline("found"))
    posts_of = cells.where("word = ''").select("lang", "category", F.col("word_posts").alias("all"), F.col("both_posts").alias("matched"))
    met = cells.where("word != ''").join(posts_of, ["lang", "category"])

    n, a, b, ab = (F.col(c).cast("double") for c in ("all", "matched", "word_posts", "both_posts"))
    score = 2 * (_observed(ab, b, a, n) + _observed(b - ab, b, n - a, n) + _observed(a - ab, n - b, a, n) + _observed(n - a - b + ab, n - b, n - a, n))
    # Whole numbers decide which side of the average a word lies on.
    above = F.col("both_posts").cast("decimal(38,0)") * F.col("all") > F.col("matched").cast("decimal(38,0)") * F.col("word_posts")
    candidates = met.where(above).withColumn("score", score).where(F.col("score") >= min_score)
    rank = F.row_number().over(Window.partitionBy("lang", "category").orderBy(F.desc("score"), "word"))
    ranked = candidates.withColumn("rank", rank).where(F.col("rank") <= k)
    return ranked.select("lang", "category", "rank", "word", "word_posts", "both_posts", "score")


def phrases(terms: DataFrame) -> DataFrame:
    """The distinct terms of several words: ``lang, phrase``."""
    return terms.where(F.contains("term", F.lit(" "))).select("lang", F.col("term").alias("phrase")).distinct()


def phrase_index(listed: DataFrame) -> DataFrame:
    """Per language, its phrases as token lists under their first tokens: ``lang, phrase_map``."""
    parts = listed.withColumn("parts", F.split("phrase", " ", -1))
    firsts = parts.groupBy("lang", F.col("parts")[0].alias("first")).agg(F.collect_list("parts").alias("phrases"))
    return shelved(firsts, "first", "phrases").withColumnRenamed("term_map", "phrase_map")


def found_phrases(text: str, phrase_map: str) -> Column:
    """Every phrase of the index at every place in the text where its tokens follow each other."""
    toks, index = tokens(text), F.col(phrase_map)
    fits = lambda at: lambda parts: F.slice(toks, at + 1, F.size(parts)) == parts
    here = lambda t, at: F.transform(F.filter(shelf(index, t)[t], fits(at)), lambda parts: F.array_join(parts, " "))
    some = F.filter(F.transform(toks, here), lambda found: F.size(found) > 0)
    return look_up(toks, index, F.flatten(some))


def phrase_mentions(posts: DataFrame, listed: DataFrame) -> DataFrame:
    """Per phrase: its places in posts, the posts that have it, and those of them without any mention.

    ``posts`` carries ``lang``, ``hits`` and ``found`` (see ``found_phrases``).
    """
    once = F.transform(F.array_distinct("found"), lambda p: F.struct(
        p.alias("phrase"), F.size(F.filter("found", lambda x: x == p)).alias("places"), (F.size("hits") == 0).alias("unmatched")))
    counted = posts.where(F.size("found") > 0).select("lang", F.inline(once)).groupBy("lang", "phrase").agg(
        F.sum("places").alias("occurrences"), F.count(F.lit(1)).alias("posts"), F.count_if("unmatched").alias("unmatched_posts"))
    return listed.join(counted, ["lang", "phrase"], "left").fillna(0, ["occurrences", "posts", "unmatched_posts"])
