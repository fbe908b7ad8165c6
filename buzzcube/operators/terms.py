"""Which words drive the counts, and which near-misses the term table loses."""

from __future__ import annotations

import re
import unicodedata

import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from buzzcube.functions.text import tokens
from buzzcube.operators.matching import Lexicon, shelf

# Characters stripped from the end of a token when looking for near misses.
TRAILING_PUNCTUATION = ",.!?:;"


def post_tokens(posts: DataFrame) -> DataFrame:
    """One row per token of each post: status_id, position (1-based), token."""
    exploded = posts.select("status_id", F.posexplode(tokens("text")).alias("pos", "token"))
    return exploded.select("status_id", (F.col("pos") + 1).cast("int").alias("position"), "token")


def _lang_terms(lexicon: Lexicon) -> DataFrame:
    terms = lexicon.terms.select("lang", "term").distinct()
    return F.broadcast(terms) if lexicon.broadcastable else terms


def top_terms(posts: DataFrame, k: int = 10) -> DataFrame:
    """The k most-mentioned terms per language (ties by term), each matching token counted once.

    ``posts`` carries ``terms``, the matching tokens of each post (see
    ``matched_posts(..., keep_terms=True)``), which were found in the scan
    stage, so no post text is shuffled.  Counting uses partial aggregation;
    only the per-language term counts reach the ranking window.
    """
    counted = posts.select("lang", F.explode("terms").alias("term")).groupBy("lang", "term").agg(
        F.count(F.lit(1)).alias("mentions")
    )
    w = Window.partitionBy("lang").orderBy(F.col("mentions").desc(), F.col("term").asc())
    ranked = counted.withColumn("rank", F.row_number().over(w).cast("int"))
    return ranked.where(F.col("rank") <= k).select("lang", "rank", "term", "mentions")


@F.pandas_udf(T.StringType())
def nfc(s: pd.Series) -> pd.Series:
    """Unicode NFC composition (Spark has no built-in for it)."""
    return s.map(lambda x: None if x is None else unicodedata.normalize("NFC", x))


def _clean(token_col):
    no_breaks = F.translate(token_col, "\t\r\n", "")
    no_hash = F.regexp_replace(no_breaks, "^#", "")
    return F.regexp_replace(no_hash, "[" + re.escape(TRAILING_PUNCTUATION) + "]+$", "")


def near_miss_candidates(toks, term_map):
    """Tokens that match no term of the map but might once cleaned.

    Cleaning (NFC, dropping tabs/CR/LF, one leading '#', trailing
    ``, . ! ? : ;``) leaves a token unchanged unless it is non-ASCII, holds a
    tab, CR or LF, starts with '#' or ends with one of those marks; any other
    unmatched token can never become a term, so it is left out here.
    """
    marks = re.escape(TRAILING_PUNCTUATION)
    suspicious = r"[^\x00-\x7F]|[\t\r\n]|^#|[" + marks + "]$"
    # A compiled test on the whole (lower-cased) text first: rows without any
    # such character skip the interpreted per-token lambda.
    any_suspicious = F.array_join(toks, " ").rlike(r"[^\x00-\x7F]|[\t\r\n#" + marks + "]")
    found = F.filter(toks, lambda t: ~F.map_contains_key(shelf(term_map, t), t) & t.rlike(suspicious))
    return F.when(any_suspicious, found).otherwise(F.array().cast("array<string>"))


def _near_misses(unmatched: DataFrame, lexicon: Lexicon) -> DataFrame:
    """Count near misses from (status_id, lang, token) rows of tokens matching no term."""
    terms = _lang_terms(lexicon)
    cleaned = unmatched.select("status_id", "lang", _clean(nfc(F.col("token"))).alias("term"))
    hits = cleaned.join(terms, ["lang", "term"])
    return hits.groupBy("lang", "term").agg(
        F.count(F.lit(1)).alias("near_misses"),
        F.count_distinct("status_id").alias("posts"),
    )


def near_miss_tokens(posts: DataFrame, lexicon: Lexicon) -> DataFrame:
    """Terms that unmatched tokens equal once cleaned, per (lang, term).

    A token that equals no term of its post's language is a near miss of term
    t when, after NFC, dropping tabs/CR/LF, one leading '#' and any trailing
    ``, . ! ? : ;``, it equals t.  NFC runs in a vectorized pandas UDF on the
    few candidate tokens; everything else stays in the JVM.

    ``posts`` carries either ``candidates`` (from ``near_miss_candidates``,
    computed before de-duplication so no text is shuffled) or ``text``.
    """
    if "candidates" in posts.columns:
        unmatched = posts.select("status_id", "lang", F.explode("candidates").alias("token"))
    else:
        terms = _lang_terms(lexicon)
        toks = posts.select("status_id", "lang", F.explode(tokens("text")).alias("token"))
        unmatched = toks.join(terms.withColumnRenamed("term", "token"), ["lang", "token"], "left_anti")
    return _near_misses(unmatched, lexicon)


def post_tags(text: str, hashtags: str) -> Column:
    """A post's distinct hashtags, lower-cased: the listed ones and the tokens that start with ``#``."""
    listed = F.transform(F.filter(hashtags, lambda h: h.isNotNull()), F.lower)
    marked = F.filter(tokens(text), lambda t: t.startswith("#"))
    none = F.array().cast("array<string>")
    written = F.transform(marked, lambda t: F.substr(t, F.lit(2)))
    return F.array_distinct(F.concat(F.coalesce(listed, none), F.coalesce(written, none)))


def hashtag_only_mentions(posts: DataFrame, lexicon: Lexicon) -> DataFrame:
    """Per term: posts that hold it only as a hashtag, and posts that hold it as a token.

    ``posts`` carries ``terms`` and ``tags`` (see ``post_tags``).  Tags are counted
    before they meet the terms, so a popular tag is one row per task.
    """
    as_token = F.transform(F.array_distinct("terms"), lambda t: F.struct(t.alias("term"), F.lit(False).alias("tag")))
    as_tag = F.transform(F.array_except("tags", "terms"), lambda t: F.struct(t.alias("term"), F.lit(True).alias("tag")))
    counted = posts.select("lang", F.inline(F.concat(as_token, as_tag))).groupBy("lang", "term").agg(
        F.count_if("tag").alias("hashtag_only_posts"), F.count_if(~F.col("tag")).alias("token_posts")
    )
    return counted.where("hashtag_only_posts > 0").join(_lang_terms(lexicon), ["lang", "term"], "left_semi")
