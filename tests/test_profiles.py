"""Twelve hand-made posts counted under the three matching profiles.

The posts probe case, repeats, punctuation, spelling, null offsets, accents,
doubled spaces, a term under two categories, Cyrillic, half-hour offsets and
filtered languages.  All posts and terms are made up for the test.
"""

from collections import Counter
from datetime import datetime

import pytest
from pyspark.sql import functions as F

from buzzcube.operators.cube import matched_cube, mention_cube
from buzzcube.operators.matching import Lexicon, matched_posts
from buzzcube.schemas import STATUSES
from buzzcube.sources.terms import profile_terms

# Terms per language and category, as the analysis listed them; `base` spells
# the English chocolate "chocalate", the corrected table spells it right.
BASE_TERMS = [
    ("en", "coffee", "coffee"), ("en", "coffee", "latte"), ("en", "tea", "tea"), ("en", "healthy drink", "milk"),
    ("en", "healthy drink", "chocalate"), ("en", "soft drink", "soda"), ("en", "alcohol", "beer"),
    ("es", "coffee", "café"), ("es", "coffee", "latte"), ("es", "tea", "té"), ("es", "healthy drink", "leche"),
    ("it", "coffee", "caffè"), ("it", "coffee", "latte"), ("it", "tea", "tè"), ("it", "healthy drink", "latte"),
    ("ru", "coffee", "кофе"), ("ru", "tea", "чай"),
]
CORRECTED_TERMS = [(lang, cat, "chocolate" if term == "chocalate" else term) for lang, cat, term in BASE_TERMS]

# id, text, lang, UTC time, utc_offset
POSTS = [
    (1, "Coffee coffee TEA", "en", "08:15", 0),
    (2, "nothing here", "en", "08:20", 0),
    (3, "coffee, #tea", "en", "08:30", 0),
    (4, "beer", "en", "02:00", -18000),
    (5, "chocolate", "en", "08:45", 0),
    (6, "milk", "en", "09:00", None),
    (7, "CAFÉ  té ", "es", "23:10", 3600),
    (8, "latte", "it", "06:00", 7200),
    (9, "ЧАЙ", "ru", "03:45", 19800),
    (10, "soda", "en", "01:45", -12600),
    (11, "coffee", "ja", "08:00", 32400),
    (12, None, None, None, None),
]

# Expected cube cells (category, lang, utc_offset, hour) -> count per profile.
EXPECTED = {
    "full": {
        ("coffee", "en", 0, 8): 2, ("coffee", "es", 3600, 23): 1, ("coffee", "it", 7200, 6): 1,
        ("tea", "en", 0, 8): 1, ("tea", "es", 3600, 23): 1, ("tea", "ru", 19800, 3): 1,
        ("healthy drink", "en", 0, 8): 1, ("healthy drink", "en", None, 9): 1, ("healthy drink", "it", 7200, 6): 1,
        ("soft drink", "en", -12600, 1): 1, ("alcohol", "en", -18000, 2): 1, (None, "en", 0, 8): 2,
    },
    "published": {
        ("coffee", "en", 0, 8): 2, ("coffee", "es", 3600, 23): 1, ("coffee", "it", 7200, 6): 1,
        ("tea", "en", 0, 8): 1, ("tea", "es", 3600, 23): 1, ("tea", "ru", 19800, 3): 1,
        ("healthy drink", "en", None, 9): 1, ("healthy drink", "it", 7200, 6): 1,
        ("soft drink", "en", -12600, 1): 1, (None, "en", 0, 8): 3, (None, "en", -18000, 2): 1,
    },
    "bilingual": {
        ("coffee", "en", 0, 8): 2, ("coffee", "es", 3600, 23): 1, ("tea", "en", 0, 8): 1, ("tea", "es", 3600, 23): 1,
        ("healthy drink", "en", 0, 8): 1, ("soft drink", "en", -12600, 1): 1, ("alcohol", "en", -18000, 2): 1,
    },
}


@pytest.fixture(scope="module")
def posts(spark):
    rows = []
    for sid, text, lang, hhmm, offset in POSTS:
        created = None if hhmm is None else f"Wed Oct 01 {hhmm}:00 +0000 2014"
        user = None if offset is None and lang is None else (sid, "u", offset, None, None, 1)
        rows.append((sid, created, None, text, lang, "web", user, [], 0, datetime.fromisoformat("2014-10-01T12:00:00+00:00")))
    return spark.createDataFrame(rows, STATUSES)


@pytest.mark.parametrize("profile", ["full", "published"])
def test_cube_cells(spark, posts, profile):
    table = CORRECTED_TERMS if profile == "full" else BASE_TERMS
    terms = profile_terms(spark.createDataFrame(table, "lang string, category string, term string"), profile)
    cube = mention_cube(matched_posts(posts, Lexicon.of(terms)))
    got = {(r.category, r.lang, r.utc_offset, r.hour): r["count"] for r in cube.collect()}
    assert got == EXPECTED[profile]
    assert {r.month for r in cube.collect()} == {"2014-10"}


def test_bilingual_cells(spark, posts):
    terms = profile_terms(spark.createDataFrame(CORRECTED_TERMS, "lang string, category string, term string"), "bilingual")
    matched = matched_posts(posts, Lexicon.of(terms)).where(F.col("utc_offset").isNotNull())
    got = Counter({(r.category, r.lang, r.utc_offset, r.hour): r["count"] for r in matched_cube(matched).collect()})
    assert dict(got) == EXPECTED["bilingual"]


def test_empty_input_gives_empty_reports_and_zero_totals(spark):
    from buzzcube.operators import insights, reports

    empty = spark.createDataFrame([], STATUSES)
    terms = spark.createDataFrame(CORRECTED_TERMS, "lang string, category string, term string")
    cube = mention_cube(matched_posts(empty, Lexicon.of(terms)))
    assert cube.count() == 0
    assert reports.overall_rate(cube).first() == (0, 0, None)
    assert reports.known_offset_totals(cube).first() == (0, 0)
    for report in (
        reports.language_category_report(cube), reports.hourly_category_report(cube),
        reports.language_rate_report(cube), reports.monthly_category_trend(cube),
        insights.compare_categories(cube), insights.daily_profile(reports.hourly_category_report(cube)),
    ):
        assert report.count() == 0
    shares = insights.category_share(cube, terms).collect()
    assert {r.category for r in shares} == {"coffee", "tea", "healthy drink", "soft drink", "alcohol"}
    assert all(r.mentions == 0 and r.share is None and r.rank == 1 for r in shares)
