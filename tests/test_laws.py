"""Invariants, round trips and idempotence of the stored-table jobs."""

import uuid

import pytest
from pyspark.sql import functions as F

from buzzcube import config
from buzzcube.operators.cube import merge_cubes, mention_cube
from buzzcube.operators.matching import Lexicon, matched_posts
from buzzcube.plans import jobs, queries
from buzzcube.schemas import CUBE
from buzzcube.sources import sinks, tables
from buzzcube.sources.terms import profile_terms
from tests.helpers import bag, plan_text


@pytest.fixture(scope="module")
def full(spark, sf001):
    statuses = tables.statuses(spark, sf001)
    lex = Lexicon.of(tables.topic_terms(spark, sf001))
    return statuses, lex


def test_months_sum_to_one_pass(spark, full):
    statuses, lex = full
    one_pass = mention_cube(matched_posts(statuses, lex))
    months = [r[0] for r in one_pass.select("month").distinct().collect()]
    parts = [jobs.month_cube(statuses, lex, m) for m in months]
    assert bag(merge_cubes(*parts).collect()) == bag(one_pass.collect())


def test_volume_is_mentions_plus_unmatched_posts(spark, full):
    statuses, lex = full
    posts = matched_posts(statuses, lex)
    cube = mention_cube(posts)
    volume = cube.agg(F.sum("count")).first()[0]
    mentions = posts.agg(F.sum(F.size("hits"))).first()[0]
    unmatched = posts.where(F.size("hits") == 0).count()
    assert volume == mentions + unmatched


def test_published_law(spark, full, sf001):
    statuses, lex = full
    full_posts = matched_posts(statuses, lex)
    published = mention_cube(matched_posts(statuses, Lexicon.of(profile_terms(tables.topic_terms(spark, sf001), "published"))))
    total_full = mention_cube(full_posts).agg(F.sum("count")).first()[0]
    alcohol = full_posts.select(F.explode("hits").alias("c")).where("c = 'alcohol'").count()
    only_alcohol = full_posts.where(
        (F.size("hits") > 0) & (F.size(F.filter("hits", lambda c: c != F.lit("alcohol"))) == 0)
    ).count()
    assert published.where("category = 'alcohol'").count() == 0
    assert published.agg(F.sum("count")).first()[0] == total_full - alcohol + only_alcohol


def test_refresh_is_idempotent_and_leaves_other_months(spark, full):
    statuses, lex = full
    path = config.new_run_dir(spark, "test_refresh")
    stored = jobs.build_cube(spark, statuses, lex, path)
    before = bag(stored.where("month <> '2015-05'").collect())
    first = bag(jobs.refresh_month(spark, statuses, lex, path, "2015-05").collect())
    second = bag(jobs.refresh_month(spark, statuses, lex, path, "2015-05").collect())
    assert first == second == bag(mention_cube(matched_posts(statuses, lex)).where("month = '2015-05'").collect())
    assert bag(sinks.read_published_cube(spark, path).where("month <> '2015-05'").collect()) == before


def test_cube_csv_round_trip_keeps_nulls_and_refuses_overwrite(spark):
    cube = spark.createDataFrame(
        [("2015-04", None, "en", None, 7, 3), ("2015-04", "tea", "en", -12600, None, 1), ("2015-04", "soft drink", "es", 0, 23, 2)],
        "month string, category string, lang string, utc_offset int, hour int, count bigint",
    )
    path = config.new_run_dir(spark, "test_csv")
    back = jobs.export_month_csv(spark, cube.drop("month"), path)
    assert bag(back.collect()) == bag(cube.drop("month").collect())
    text = "\n".join(r[0] for r in spark.read.text(path).collect())
    assert "col,lang,utc_offset,hour,count" in text and ",en,,07,3" in text
    with pytest.raises(Exception):
        sinks.write_cube_csv(cube.drop("month"), path)


def test_report_csv_is_one_ordered_file(spark, sf001):
    report = queries.language_category_report(spark, sf001)
    assert [r.position for r in report.orderBy("position").collect()] == list(range(1, report.count() + 1))
    path = config.new_run_dir(spark, "test_report")
    sinks.write_report_csv(report, path, ["lang", "category", "count", "num", "percentage"], sinks.LANGUAGE_REPORT_HEADER)
    files = spark.read.text(path).select(F.input_file_name()).distinct().count()
    lines = [r[0] for r in spark.read.text(path).collect()]
    assert files == 1 and lines[0] == "lang,drink_type,count,num,percentage"
    cats = [line.split(",")[1] for line in lines[1:]]
    assert cats == sorted(cats, reverse=True)


def test_months_of_posts_are_disjoint_and_complete(spark, sf001):
    statuses = tables.statuses(spark, sf001)
    months = [r[0] for r in statuses.select(F.date_format("ingest_ts", "yyyy-MM")).distinct().collect()]
    ids = []
    for m in months:
        ids += [r[0] for r in jobs.posts_of_month(statuses, m).select("status_id").collect()]
    assert len(ids) == len(set(ids)) == statuses.select("status_id").distinct().count()
    plan = plan_text(jobs.posts_of_month(spark.read.parquet(f"{sf001}/statuses.parquet"), "2015-06"))
    assert "GreaterThanOrEqual(ingest_ts,2015-06-01" in plan and "LessThan(ingest_ts,2015-07-01" in plan


def test_a_month_is_replaced_whole_or_not_at_all(spark):
    # Made-up cells.
    path = config.new_run_dir(spark, "test_publish")
    cells = [("2015-04", "tea", "en", None, 1, 5), ("2015-05", "tea", "en", 3600, 2, 7), ("2015-05", None, "en", None, None, 9)]
    cube = spark.createDataFrame(cells, CUBE)
    sinks.publish_cube(cube, path)
    april = bag(cells[:1])
    # A run that stopped before its mark leaves rows that nobody reads.
    sinks.write_cube(cube.where("month = '2015-05'"), f"{path}/rows/publication=stopped")
    assert bag(sinks.read_published_cube(spark, path).collect()) == bag(cells)
    sinks.publish_cube(cube.where("false"), path, "2015-05")
    assert bag(sinks.read_published_cube(spark, path).collect()) == april
    for _ in range(2):
        sinks.publish_cube(cube.where("month = '2015-05' and category is null"), path, "2015-05")
        assert bag(sinks.read_published_cube(spark, path).collect()) == april + bag(cells[2:])


def test_results_ignore_partitioning(spark, sf001):
    a = bag(queries.language_category_report(spark, sf001).collect())
    spark.conf.set("spark.sql.shuffle.partitions", "3")
    try:
        b = bag(queries.language_category_report(spark, sf001).collect())
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", "8")
    assert a == b


def test_results_ignore_session_time_zone(spark, sf001):
    utc = bag(queries.monthly_mention_cube(spark, sf001).collect())
    late_utc = bag(queries.late_arrival_report(spark, sf001).collect())
    spark.conf.set("spark.sql.session.timeZone", "America/Los_Angeles")
    try:
        assert bag(queries.monthly_mention_cube(spark, sf001).collect()) == utc
        assert bag(queries.late_arrival_report(spark, sf001).collect()) == late_utc
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")


def test_matched_cube_is_the_mention_cube_without_unmatched_rows(spark, full, sf001):
    statuses, _ = full
    lex = Lexicon.of(profile_terms(tables.topic_terms(spark, sf001), "bilingual"))
    posts = matched_posts(statuses, lex).where(F.col("utc_offset").isNotNull())
    from buzzcube.operators.cube import matched_cube

    pooled = (
        mention_cube(posts).where(F.col("category").isNotNull())
        .groupBy("category", "lang", "utc_offset", "hour").agg(F.sum("count").cast("bigint").alias("count"))
    )
    assert bag(matched_cube(posts).collect()) == bag(pooled.collect())


def test_mention_rows_count_to_the_cube(spark, full):
    from buzzcube.operators.cube import mention_rows

    statuses, lex = full
    posts = matched_posts(statuses, lex)
    counted = mention_rows(posts).groupBy("category", "lang", "utc_offset", "hour").count()
    pooled = mention_cube(posts).groupBy("category", "lang", "utc_offset", "hour").agg(F.sum("count").alias("count"))
    assert bag(counted.collect()) == bag(pooled.collect())


def test_a_hot_status_delivered_many_times_counts_once(spark, sf001):
    # Made-up redeliveries: one status copied 5,000 times across two months.
    statuses = tables.statuses(spark, sf001)
    one = statuses.where(F.col("lang") == "en").orderBy("status_id").limit(1)
    copies = one.withColumn("k", F.explode(F.sequence(F.lit(0), F.lit(4999)))).withColumn(
        "ingest_ts", F.col("ingest_ts") + F.expr("make_interval(0, 0, 0, 0, 0, 0, k * 600)")
    ).drop("k")
    lex = Lexicon.of(tables.topic_terms(spark, sf001))
    base = mention_cube(matched_posts(statuses, lex))
    hot = mention_cube(matched_posts(statuses.unionByName(copies), lex))
    assert bag(hot.collect()) == bag(base.collect())
    months = [r[0] for r in base.select("month").distinct().collect()]
    assert bag(merge_cubes(*[jobs.month_cube(statuses.unionByName(copies), lex, m) for m in months]).collect()) == bag(base.collect())
