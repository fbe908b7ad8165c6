"""Queries without reference SQL, checked against brute force in Python."""

import unicodedata
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from buzzcube import config

from buzzcube.plans import queries
from buzzcube.sources import tables


def _first_posts(spark, folder):
    rows = tables.statuses(spark, folder).select("status_id", "ingest_ts", "lang", "text", "user").collect()
    first = {}
    for r in sorted(rows, key=lambda r: (r.status_id, r.ingest_ts)):
        first.setdefault(r.status_id, r)
    terms = defaultdict(set)
    for t in tables.topic_terms(spark, folder).collect():
        terms[t.lang].add(t.term)
    return [p for p in first.values() if p.lang in terms], terms


def _tokens(text):
    return [] if text is None else text.lower().split(" ")


@pytest.mark.parametrize("map_lookup", [True, False])
def test_near_miss_tokens_brute_force(spark, sf001, map_lookup, monkeypatch):
    if not map_lookup:
        monkeypatch.setattr(config, "MAX_BROADCAST_TERMS", 0)
    posts, terms = _first_posts(spark, sf001)
    misses, post_sets = Counter(), defaultdict(set)
    for p in posts:
        for tok in _tokens(p.text):
            if tok in terms[p.lang]:
                continue
            c = unicodedata.normalize("NFC", tok)
            c = c.replace("\t", "").replace("\r", "").replace("\n", "")
            if c.startswith("#"):
                c = c[1:]
            c = c.rstrip(",.!?:;")
            if c in terms[p.lang]:
                misses[(p.lang, c)] += 1
                post_sets[(p.lang, c)].add(p.status_id)
    want = {k: (v, len(post_sets[k])) for k, v in misses.items()}
    got = {(r.lang, r.term): (r.near_misses, r.posts) for r in queries.near_miss_tokens(spark, sf001).collect()}
    assert got == want and len(got) > 0


def test_approx_distinct_authors_within_bound(spark, sf001):
    posts, terms = _first_posts(spark, sf001)
    cats = defaultdict(set)
    for t in tables.topic_terms(spark, sf001).collect():
        cats[(t.lang, t.term)].add(t.category)
    authors = defaultdict(set)
    seen = set()
    for p in posts:
        for tok in _tokens(p.text):
            for c in cats.get((p.lang, tok), ()):
                seen.add((p.lang, c))
                if p.user is not None and p.user.id is not None:
                    authors[(p.lang, c)].add(p.user.id)
    got = {(r.lang, r.category): r.authors_estimate for r in queries.approx_distinct_authors(spark, sf001).collect()}
    assert set(got) == seen
    for k, est in got.items():
        exact = len(authors[k])
        assert abs(est - exact) <= max(0.05 * exact, 1), (k, est, exact)


def test_sql_function_equals_count_mentions(spark, sf001):
    m = queries.sql_mention_function(spark, sf001)
    via_sql = m.select("status_id", F.explode("mentions").alias("category", "mentions"))
    direct = queries.count_mentions(spark, sf001)
    assert sorted(map(tuple, via_sql.collect())) == sorted(map(tuple, direct.collect()))
    eligible = queries.filter_languages(spark, sf001).count()
    assert m.count() == eligible
    assert spark.sql("SELECT mention_counts(NULL, 'en') AS m, mention_counts('tea', 'xx') AS n").first() == (
        {}, {}
    )


def test_lexicon_audit_flags(spark, terms):
    from buzzcube.sources.terms import lexicon_audit

    got = {(r.lang, r.term): r for r in lexicon_audit(terms).collect()}
    assert got[("en", "tea")].repeated and got[("en", "tea")].entries == 2
    assert got[("en", "latte")].multi_category and got[("en", "latte")].categories == ["coffee", "healthy drink"]
    assert got[("en", "ginger ale")].has_space and got[("en", "ginger ale")].has_non_letter
    assert not got[("ru", "чай")].has_non_letter and not got[("ru", "чай")].not_lowercase


def test_large_term_tables_give_the_same_counts_everywhere(spark, sf001, monkeypatch):
    """600 and 20,000 made-up terms more in one language change no count, in posts, in SQL or by token join."""
    from buzzcube.operators.cube import mention_cube
    from buzzcube.operators.matching import Lexicon, matched_posts
    from buzzcube.plans.sql_function import LEXICON_VIEW, MENTION_COUNTS_PER_POST, register_mention_counts
    from tests.helpers import bag, plan_text

    statuses, terms = tables.statuses(spark, sf001), tables.topic_terms(spark, sf001)
    statuses.createOrReplaceTempView("posts_to_count")
    plain = bag(mention_cube(matched_posts(statuses, Lexicon.of(terms))).collect())
    for n in (600, 20_000):
        more = spark.range(n).selectExpr("'en' AS lang", "'tea' AS category", "concat('zz-', id) AS term")
        lexicon = Lexicon.of(terms.union(more))
        cube = mention_cube(matched_posts(statuses, lexicon))
        assert bag(cube.collect()) == plain
        plan = plan_text(cube)
        assert plan.count("ReadSchema: struct<status_id") == 1  # the posts are scanned once
        assert not any("text#" in line for line in plan.splitlines() if line.startswith("Arguments: hashpartitioning"))
        register_mention_counts(spark, lexicon)
        counted = spark.sql(MENTION_COUNTS_PER_POST.format(statuses="posts_to_count", lexicon=LEXICON_VIEW))
        total = counted.selectExpr("aggregate(map_values(mentions), 0, (a, b) -> a + b) AS n").groupBy().sum("n").first()[0]
        assert total == sum(r[-1] * times for r, times in plain.items() if r[1] is not None)
