"""Estimated author offsets, and cubes brought up to date with corrected terms."""

import uuid
from datetime import datetime

from pyspark.sql import functions as F

from buzzcube.operators import offsets
from buzzcube.operators.cube import mention_cube
from buzzcube.operators.matching import Lexicon, matched_posts
from buzzcube.plans import jobs, queries, term_changes
from buzzcube.sources import sinks, tables
from tests.helpers import bag

POSTS = "status_id long, user_id long, utc_offset int, timestamp_ms long"
HOUR = offsets.HOUR_MS


def clock_distance(a, b):
    apart = abs(a - b) / 3600 % 24
    return min(apart, 24 - apart)


def test_offsets_of_authors_follow_their_waking_hours(spark):
    # Made-up authors who post from 9 to 20 o'clock, wherever they live.
    rows = []
    for user in range(60):
        offset = 3600 * (user % 12 - 5)
        for n in range(24):
            local = 24 * n + 9 + n % 12
            rows.append((len(rows), user, offset if user % 3 else None, local * HOUR - offset * 1000))
    found = offsets.estimate_offsets(offsets.author_hours(spark.createDataFrame(rows, POSTS))).collect()
    assert len(found) == 60 and all(r.posts == 24 for r in found)
    assert all(clock_distance(r.estimated_offset, 3600 * (r.user_id % 12 - 5)) <= 1 for r in found)


def test_own_offset_has_no_part_in_the_estimate(spark, sf001):
    posts = tables.statuses(spark, sf001).select("status_id", "user.id", "user.utc_offset", "timestamp_ms").toDF("status_id", "user_id", "utc_offset", "timestamp_ms")
    authors = offsets.author_hours(posts.dropDuplicates(["status_id"])).cache()
    group = F.col("group") == 3
    hidden = authors.withColumn("known_offset", F.when(~group, F.col("known_offset")))
    chosen = authors.where(group).select("user_id")
    results = [bag(offsets.estimate_offsets(a).join(chosen, "user_id").select("user_id", "estimated_offset").collect()) for a in (authors, hidden)]
    assert results[0] == results[1] and results[0]


def test_offsets_of_odd_rows(spark):
    rows = [(1, 7, None, 9 * 10**18), (2, 7, 10**9, -(2**63)), (3, None, 0, 5), (4, 8, 0, None), (5, 9, 1800, 10), (6, 9, 3600, 10), (7, 9, None, 20)]
    found = offsets.estimate_offsets(offsets.author_hours(spark.createDataFrame(rows, POSTS))).collect()
    assert {(r.user_id, r.posts, r.known_offset) for r in found} == {(7, 2, 10**9), (9, 3, 3600)}
    assert all(-43200 <= r.estimated_offset <= 50400 and r.estimated_offset % 3600 == 0 for r in found)
    assert offsets.estimate_offsets(offsets.author_hours(spark.createDataFrame([], POSTS))).count() == 0


def test_estimates_halve_the_error_of_a_single_offset(spark, sf001):
    found = [r for r in queries.infer_author_offsets(spark, sf001).collect() if r.known_offset is not None and r.posts >= 10]
    mean = lambda errors: sum(errors) / len(found)
    single = min(mean([clock_distance(3600 * hour, r.known_offset) for r in found]) for hour in range(-12, 15))
    assert mean([clock_distance(r.estimated_offset, r.known_offset) for r in found]) <= single / 2


def test_report_rows_take_estimates_only_without_an_offset(spark):
    posts = spark.createDataFrame(
        [(1, None, 5, ["tea", "tea"]), (1, 3600, 5, []), (2, None, 5, []), (None, None, 5, ["tea"])],
        "user_id long, utc_offset int, hour int, hits array<string>")
    estimates = spark.createDataFrame([(1, 7200)], "user_id long, estimated_offset int")
    assert bag(offsets.fill_offsets(posts, estimates).collect()) == bag(
        [("tea", 7200, 5, 2), (None, 3600, 5, 1), (None, None, 5, 1), ("tea", None, 5, 1)])


def test_corrected_terms_bring_the_cube_up_to_date(spark, terms):
    user = (1, "a", 0, None, "en", 1)
    post = lambda i, lang, text, month: (i, "Wed Apr 01 07:00:00 +0000 2015", None, text, lang, "x", user, None, 0, datetime(2015, month, 3))
    rows = [post(1, "en", "latte please", 4), post(2, "en", "plain words", 4), post(3, "es", "café", 4),
            post(4, "tr", "kahve", 5), post(5, "fr", "un thé", 6), post(2, "en", "plain words", 6), post(6, "en", "soda", 7)]
    statuses = spark.createDataFrame(
        rows, "status_id long, created_at string, timestamp_ms long, text string, lang string, source string, user struct<id:long,screen_name:string,"
        "utc_offset:int,time_zone:string,lang:string,followers_count:int>, hashtags array<string>, retweet_count int, ingest_ts timestamp")
    # Latte leaves one category, plain is new, Turkish loses all its terms, French gains its first.
    corrected = terms.where("not (category = 'healthy drink' and term = 'latte') and lang != 'tr'").unionByName(
        spark.createDataFrame([("en", "tea", "plain"), ("fr", "tea", "thé")], terms.schema))
    path = f"{spark.sparkContext.getCheckpointDir()}/{uuid.uuid4().hex}"
    jobs.build_cube(spark, statuses, Lexicon.of(terms), path)
    changes = term_changes.apply_term_changes(spark, statuses, terms, corrected, path)
    assert bag(changes.collect()) == bag([
        ("2015-04", "healthy drink", "en", 0, 7, 1, 0), ("2015-04", None, "en", 0, 7, 1, 0), ("2015-04", "tea", "en", 0, 7, 0, 1),
        ("2015-05", "coffee", "tr", 0, 7, 1, 0), ("2015-06", "tea", "fr", 0, 7, 0, 1)])
    fresh = bag(mention_cube(matched_posts(statuses, Lexicon.of(corrected))).collect())
    cube = sinks.read_published_cube(spark, path)
    assert bag(cube.select("month", "category", "lang", "utc_offset", "hour", "count").collect()) == fresh
    assert term_changes.apply_term_changes(spark, statuses, terms, corrected, path).count() == 0
    assert term_changes.apply_term_changes(spark, statuses, corrected, corrected, path).count() == 0
