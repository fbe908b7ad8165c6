"""Streams replayed from made-up arrival files, stopped and restarted."""

from datetime import datetime, timedelta
from pathlib import Path

import pytest

from buzzcube import config
from buzzcube.operators.cube import mention_cube
from buzzcube.operators.matching import Lexicon, matched_posts
from buzzcube.plans.sql_function import register_mention_counts
from buzzcube.schemas import STATUSES
from buzzcube.streaming import cube_stream, windows
from tests.helpers import bag, plan_text

T0 = datetime(2015, 3, 31, 22, 0)


def _row(sid, text, lang, minutes, posted_minutes=None):
    ts = T0 + timedelta(minutes=minutes)
    posted = T0 + timedelta(minutes=minutes if posted_minutes is None else posted_minutes)
    created = posted.strftime("%a %b %d %H:%M:%S +0000 %Y")
    millis = int((posted - datetime(1970, 1, 1)).total_seconds() * 1000)
    return (sid, created, millis, text, lang, "web", (sid, "u", 0, None, None, 1), [], 0, ts)


# Made-up deliveries: status 2 arrives twice across the month boundary, status 4
# is delivered again much later, status 5 posted long before it arrives.
BATCHES = [
    [_row(1, "tea coffee", "en", 0), _row(2, "tea", "en", 100)],
    [_row(2, "tea", "en", 130), _row(3, "nothing", "en", 140), _row(4, "café", "es", 150)],
    [_row(4, "café", "es", 600), _row(5, "tea tea", "en", 610, posted_minutes=10), _row(6, "tea", "ja", 620)],
]


def _stage(spark, folder, rows):
    spark.createDataFrame(rows, STATUSES).coalesce(1).write.mode("append").parquet(folder)


def test_stream_cube_equals_batch_cube_across_restarts(spark, terms):
    root = config.new_run_dir(spark, "test_stream_cube")
    src = f"{root}/source"
    for i, rows in enumerate(BATCHES):
        _stage(spark, src, rows)
        stream = spark.readStream.schema(STATUSES).option("maxFilesPerTrigger", 1).parquet(src)
        q = cube_stream.start_mention_cube_stream(spark, stream, terms, f"{root}/cube", f"{root}/ckpt")
        q.awaitTermination()
    got = cube_stream.read_stream_cube(spark, f"{root}/cube")
    allrows = spark.createDataFrame([r for b in BATCHES for r in b], STATUSES)
    want = mention_cube(matched_posts(allrows, Lexicon.of(terms)))
    assert bag(got.collect()) == bag(want.collect())
    assert got.where("month = '2015-04'").count() > 0


def test_snapshots_replace_the_deltas_before_them(spark, terms):
    root = config.new_run_dir(spark, "test_snapshots")
    for rows in [*BATCHES, [_row(7, "coffee", "en", 700)], [_row(1, "tea coffee", "en", 800), _row(8, "tea", "es", 810)]]:
        _stage(spark, f"{root}/source", rows)
    posts = spark.read.schema(STATUSES).parquet(f"{root}/source")
    want = bag(mention_cube(matched_posts(posts, Lexicon.of(terms))).collect())
    # The second pass replays every batch from the first one on.
    for checkpoint in ("first", "replay"):
        stream = spark.readStream.schema(STATUSES).option("maxFilesPerTrigger", 1).parquet(f"{root}/source")
        cube_stream.start_mention_cube_stream(
            spark, stream, terms, f"{root}/cube", f"{root}/{checkpoint}", snapshot_batches=2).awaitTermination()
        cube = cube_stream.read_stream_cube(spark, f"{root}/cube")
        assert bag(cube.collect()) == want
        folders = {file.split("/cube/")[1].split("/part-")[0] for file in cube.inputFiles()}
        assert folders == {"snapshots/upto=3", "deltas/after=3/batch_id=4"}


def test_windowed_counts_drop_rows_behind_the_watermark(spark, terms):
    root = config.new_run_dir(spark, "test_windows")
    src = f"{root}/source"
    for rows in BATCHES:
        _stage(spark, src, rows)
        stream = spark.readStream.schema(STATUSES).option("maxFilesPerTrigger", 1).parquet(src)
        q = windows.start_hourly_mentions_stream(spark, stream, terms, f"{root}/out", f"{root}/ckpt", lateness="1 hour")
        q.awaitTermination()
    got = {(str(r.window_start), r.category): r.mentions for r in windows.read_hourly_mentions(spark, f"{root}/out").collect()}
    # Status 5 was posted ten hours before it arrived: too late, so it is dropped.
    assert ("2015-03-31 22:00:00", "tea") in got and got[("2015-03-31 22:00:00", "tea")] == 1
    assert ("2015-03-31 22:00:00", "coffee") in got
    # The repeated delivery of status 2 counts once.
    assert got.get(("2015-03-31 23:00:00", "tea")) == 1
    assert all(v > 0 for v in got.values())


def test_batch_times_may_run_backwards_or_repeat(spark):
    out = config.new_run_dir(spark, "test_batch_times")
    schema = "status_id bigint, p struct<lang: string>, first_batch timestamp, last_batch timestamp"
    late, early = datetime(2015, 4, 1, 10), datetime(2015, 4, 1, 9)

    def ids(batch_id, *rows):
        batch = spark.createDataFrame([(i, ("en",), first, last) for i, first, last in rows], schema)
        return sorted(r.status_id for r in cube_stream.new_statuses(batch, batch_id, out).collect())

    assert ids(0, (1, late, late), (2, late, late)) == [1, 2]
    # The clock went back: status 1 is delivered again, status 3 is new.
    assert ids(1, (1, early, late), (3, early, early)) == [3]
    # The exact time of the first batch comes again.
    assert ids(2, (2, late, late), (4, late, late)) == [4]
    # A replayed batch gives the same answer.
    assert ids(2, (2, late, late), (4, late, late)) == [4]
    assert ids(3) == []


@pytest.mark.parametrize("broadcast_limit", [200_000, 100])
def test_stream_and_sql_take_long_term_tables(spark, terms, monkeypatch, broadcast_limit):
    monkeypatch.setattr(config, "MAX_BROADCAST_TERMS", broadcast_limit)
    # Made-up words that fill one language's list.
    filler = spark.range(600).selectExpr("'en' AS lang", "'tea' AS category", "concat('word', id) AS term")
    long = terms.union(filler)
    root = config.new_run_dir(spark, "test_long_terms")
    for rows in BATCHES:
        _stage(spark, f"{root}/source", rows)
    stream = spark.readStream.schema(STATUSES).parquet(f"{root}/source")
    cube_stream.start_mention_cube_stream(spark, stream, long, f"{root}/cube", f"{root}/ckpt").awaitTermination()
    posts = spark.createDataFrame([r for b in BATCHES for r in b], STATUSES)
    want = mention_cube(matched_posts(posts, Lexicon.of(long)))
    assert bag(cube_stream.read_stream_cube(spark, f"{root}/cube").collect()) == bag(want.collect())
    register_mention_counts(spark, Lexicon.of(long))
    posts.createOrReplaceTempView("long_term_posts")
    counted = spark.sql("SELECT text, mention_counts(text, lang) AS m FROM long_term_posts")
    assert {r.text: r.m for r in counted.collect()}["tea coffee"] == {"tea": 1, "coffee": 1}


def test_each_delivery_is_matched_and_timed_once(spark, terms):
    plan = plan_text(cube_stream.first_arrivals(spark.createDataFrame(BATCHES[0], STATUSES), Lexicon.of(terms)))
    assert plan.count("arrays_overlap(") == 1
    assert plan.count("regexp_extract(created_at") == 1 and "split_part(" not in plan


def test_a_batch_stores_only_the_changes_of_its_windows(spark, terms):
    root = config.new_run_dir(spark, "test_window_state")
    _stage(spark, f"{root}/source", BATCHES[0])
    stream = spark.readStream.schema(STATUSES).parquet(f"{root}/source")
    windows.start_hourly_mentions_stream(spark, stream, terms, f"{root}/out", f"{root}/ckpt").awaitTermination()
    stored = {file.suffix for file in Path(root.removeprefix("file:"), "ckpt", "state").rglob("[0-9]*.*")}
    assert ".changelog" in stored
