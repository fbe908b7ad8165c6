"""The per-language term table that topic counting matches against.

Any table with ``lang``, ``category`` and ``term`` columns works: categories
and languages are data.  Three matching profiles are derived from it:

* ``full`` - every term row;
* ``published`` - every row except the ``alcohol`` category, as the
  four-category published analysis counted;
* ``bilingual`` - the English and Spanish rows, all categories.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


PROFILES = ("full", "published", "bilingual")

# The category the published four-category analysis left out.
PUBLISHED_EXCLUDED_CATEGORY = "alcohol"

# The two languages of the matched-only bilingual count table.
BILINGUAL_LANGUAGES = ("en", "es")


def distinct_terms(terms: DataFrame) -> DataFrame:
    """The term rows with exact repeats removed, values unchanged."""
    return terms.select("lang", "category", "term").distinct()


def profile_terms(terms: DataFrame, profile: str = "full") -> DataFrame:
    """The distinct term rows of one matching profile."""
    t = distinct_terms(terms)
    if profile == "full":
        return t
    if profile == "published":
        return t.where(F.col("category") != F.lit(PUBLISHED_EXCLUDED_CATEGORY))
    if profile == "bilingual":
        return t.where(F.col("lang").isin(*BILINGUAL_LANGUAGES))
    raise ValueError(f"unknown profile {profile!r}; expected one of {PROFILES}")


def lexicon_profiles(terms: DataFrame) -> DataFrame:
    """All three profiles stacked: one row per (profile, lang, category, term)."""
    out = None
    for name in PROFILES:
        part = profile_terms(terms, name).select(F.lit(name).alias("profile"), "lang", "category", "term")
        out = part if out is None else out.unionByName(part)
    return out


def lexicon_audit(terms: DataFrame) -> DataFrame:
    """Flag term entries that repeat, sit under two categories, or can never match.

    One row per distinct (lang, term).  A term with a space can never equal a
    token (tokens are split at spaces); a term that is not already lower-case
    can never equal a lower-cased token.
    """
    grouped = terms.groupBy("lang", "term").agg(
        F.array_sort(F.collect_set("category")).alias("categories"),
        F.count(F.lit(1)).alias("entries"),
    )
    term = F.col("term")
    return grouped.select(
        "lang",
        "term",
        "categories",
        "entries",
        (F.col("entries") > F.size("categories")).alias("repeated"),
        (F.size("categories") > 1).alias("multi_category"),
        term.contains(" ").alias("has_space"),
        (term != F.lower(term)).alias("not_lowercase"),
        term.rlike(r"[^\p{L}]").alias("has_non_letter"),
    )
