from collections import Counter
from datetime import datetime

import pytest
from pyspark.sql import functions as F

from buzzcube import config
from buzzcube.operators.cube import matched_cube, mention_cube
from buzzcube.operators.matching import Lexicon, labels, matched_posts, mention_counts
from buzzcube.schemas import STATUSES


def _status(sid, text, lang, hour, offset, ingest="2015-03-10 10:00:00", user=True):
    created = None if hour is None else f"Tue Mar 10 {hour:02d}:15:00 +0000 2015"
    u = (sid * 10, "u", offset, None, None, 1) if user else None
    return (sid, created, None, text, lang, "web", u, [], 0, ingest)


# Made-up posts covering case, repeats, punctuation, two categories, null
# text, unlisted or odd language codes, Cyrillic and a repeated delivery.
POSTS = [
    _status(1, "Coffee coffee TEA", "en", 8, 0),
    _status(2, "nothing here", "en", 8, 0),
    _status(3, "coffee, #tea", "en", 8, 0),
    _status(4, "beer", "en", 2, -18000),
    _status(5, "latte", "en", 6, 7200),
    _status(6, "milk", "en", 9, None),
    _status(7, "CAFÉ  té ", "es", 23, 3600),
    _status(8, "ЧАЙ", "ru", 3, 19800),
    _status(9, "coffee", "ja", 8, 0),
    _status(10, None, "en", 8, 0),
    _status(11, "tea", "EN", 8, 0),
    _status(12, "tea", None, 8, 0),
    _status(13, "ginger ale", "en", None, 0),
    _status(14, "tea\ncoffee", "en", 8, 0),
    _status(15, "tea", "en", 8, 0, user=False),
    _status(1, "Coffee coffee TEA", "en", 8, 0, ingest="2015-04-02 10:00:00"),
]


@pytest.fixture
def statuses(spark):
    rows = [r[:-1] + (datetime.fromisoformat(r[-1] + "+00:00"),) for r in POSTS]
    return spark.createDataFrame(rows, STATUSES)


def _cube_rows(df):
    return Counter(tuple(r) for r in df.collect())


@pytest.mark.parametrize("map_lookup", [True, False])
def test_cube_cells(spark, statuses, terms, map_lookup, monkeypatch):
    if not map_lookup:
        monkeypatch.setattr(config, "MAX_BROADCAST_TERMS", 0)
    lex = Lexicon.of(terms)
    assert lex.uses_map_lookup == map_lookup
    cube = mention_cube(matched_posts(statuses, lex))
    got = _cube_rows(cube)
    expected = {
        ("2015-03", "coffee", "en", 0, 8): 2,
        ("2015-03", "tea", "en", 0, 8): 1,
        ("2015-03", None, "en", 0, 8): 4,  # posts 2, 3, 10, 14
        ("2015-03", "alcohol", "en", -18000, 2): 1,
        ("2015-03", "coffee", "en", 7200, 6): 1,
        ("2015-03", "healthy drink", "en", 7200, 6): 1,
        ("2015-03", "healthy drink", "en", None, 9): 1,
        ("2015-03", "coffee", "es", 3600, 23): 1,
        ("2015-03", "tea", "es", 3600, 23): 1,
        ("2015-03", "tea", "ru", 19800, 3): 1,
        ("2015-03", None, "en", 0, None): 1,  # two-word term never matches
        ("2015-03", "tea", "en", None, 8): 1,  # post without an author
    }
    assert {k[:5]: k[5] for k in got} == expected


def test_matched_cube_drops_unmatched_and_null_offsets(spark, statuses, terms):
    lex = Lexicon.of(terms.where(F.col("lang").isin("en", "es")))
    posts = matched_posts(statuses, lex).where(F.col("utc_offset").isNotNull())
    got = {tuple(r[:4]): r[4] for r in matched_cube(posts).collect()}
    assert got == {
        ("coffee", "en", 0, 8): 2, ("tea", "en", 0, 8): 1, ("alcohol", "en", -18000, 2): 1,
        ("coffee", "en", 7200, 6): 1, ("healthy drink", "en", 7200, 6): 1,
        ("coffee", "es", 3600, 23): 1, ("tea", "es", 3600, 23): 1,
    }


def test_counts_and_labels(spark, statuses, terms):
    posts = matched_posts(statuses, Lexicon.of(terms))
    got = {
        r.status_id: (r.counts, r.labels)
        for r in posts.select("status_id", mention_counts(F.col("hits")).alias("counts"), labels(F.col("hits")).alias("labels")).collect()
    }
    assert got[1] == ({"coffee": 2, "tea": 1}, "coffee,coffee,tea")
    assert got[5] == ({"coffee": 1, "healthy drink": 1}, "coffee,healthy drink")
    assert got[2] == ({}, "")
    assert got[10] == ({}, "")
    assert 9 not in got and 11 not in got and 12 not in got


def test_first_delivery_decides_month(spark, statuses, terms):
    posts = matched_posts(statuses, Lexicon.of(terms))
    row = posts.where("status_id = 1").collect()
    assert len(row) == 1 and str(row[0].ingest_ts).startswith("2015-03-10")


@pytest.mark.parametrize("map_lookup", [True, False])
def test_matching_tokens_kept_in_text_order(spark, statuses, terms, map_lookup, monkeypatch):
    if not map_lookup:
        monkeypatch.setattr(config, "MAX_BROADCAST_TERMS", 0)
    posts = matched_posts(statuses, Lexicon.of(terms), keep_terms=True)
    got = {r.status_id: r.terms for r in posts.select("status_id", "terms").collect()}
    assert got[1] == ["coffee", "coffee", "tea"]
    assert got[5] == ["latte"]
    assert got[2] == [] and got[10] == []


def test_language_numbers_and_codes_give_the_same_posts(spark, statuses, terms):
    lex = Lexicon.of(terms)
    assert lex.language_numbers_unique
    numbered = _cube_rows(mention_cube(matched_posts(statuses, lex)))
    lex.language_numbers_unique = False  # as if two codes shared a number
    by_code = _cube_rows(mention_cube(matched_posts(statuses, lex)))
    assert numbered == by_code and len(numbered) > 0
