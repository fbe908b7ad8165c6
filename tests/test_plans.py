"""Physical plans: no Python in the hot path, broadcast only checked sides, pushed filters."""

from buzzcube import config
from buzzcube.operators.cube import mention_cube
from buzzcube.operators.matching import Lexicon, matched_posts
from buzzcube.plans import jobs
from buzzcube.sources import tables
from tests.helpers import plan_text


def test_cube_plan_stays_in_the_jvm_and_broadcasts_the_terms(spark, sf001):
    statuses = tables.statuses(spark, sf001)
    plan = plan_text(mention_cube(matched_posts(statuses, Lexicon.of(tables.topic_terms(spark, sf001)))))
    assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan
    assert "BroadcastHashJoin" in plan
    # Only the columns counting needs are read from the posts.
    assert "ReadSchema: struct<status_id:bigint,created_at:string,text:string,lang:string,user:struct<utc_offset:int>,ingest_ts:timestamp>" in plan
    # De-duplication and cube counting both aggregate partially before their shuffle.
    assert plan.count("partial_") >= 2


def test_large_term_tables_are_not_broadcast(spark, sf001, monkeypatch):
    monkeypatch.setattr(config, "MAX_BROADCAST_TERMS", 10)
    lex = Lexicon.of(tables.topic_terms(spark, sf001))
    assert not lex.uses_map_lookup and not lex.broadcastable
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        plan = plan_text(mention_cube(matched_posts(tables.statuses(spark, sf001), lex)))
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
    # The token join to the terms shuffles instead of broadcasting them.
    assert "SortMergeJoin" in plan or "ShuffledHashJoin" in plan


def test_month_scan_pushes_the_arrival_range(spark, sf001):
    lex = Lexicon.of(tables.topic_terms(spark, sf001))
    plan = plan_text(jobs.month_cube(tables.statuses(spark, sf001), lex, "2015-05"))
    assert "PushedFilters: [IsNotNull(ingest_ts), GreaterThanOrEqual(ingest_ts,2015-05-01" in plan


def _hash_exchange_inputs(plan: str) -> list[str]:
    """Input column lists of the hash-partitioned exchanges in a formatted plan."""
    inputs = []
    for section in plan.split("\n\n"):
        lines = section.strip().splitlines()
        if lines and lines[0].endswith(" Exchange") and any("hashpartitioning" in x for x in lines):
            inputs += [x for x in lines if x.startswith("Input")]
    return inputs


def test_post_text_never_crosses_the_deduplication_shuffle(spark, sf001):
    from buzzcube.plans import queries

    lex = Lexicon.of(tables.topic_terms(spark, sf001))
    plans = {
        "cube": mention_cube(matched_posts(tables.statuses(spark, sf001), lex)),
        "top_terms": queries.top_terms(spark, sf001),
        "near_miss_tokens": queries.near_miss_tokens(spark, sf001),
        "sql_mention_function": queries.sql_mention_function(spark, sf001),
        "author_concentration": queries.author_concentration(spark, sf001),
    }
    for name, df in plans.items():
        inputs = _hash_exchange_inputs(plan_text(df))
        assert inputs, name
        assert not any("text#" in x for x in inputs), (name, inputs)


def test_sql_function_looks_up_terms_by_broadcast(spark, sf001):
    from buzzcube.plans import queries

    plan = plan_text(queries.sql_mention_function(spark, sf001))
    assert "LeftSingle" in plan and "BroadcastHashJoin" in plan
    assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan


def test_scans_with_enough_splits_are_not_spread(spark, sf001):
    from buzzcube import config
    from buzzcube.sources.tables import spread

    path = config.new_run_dir(spark, "test_spread")
    tables.statuses(spark, sf001).repartition(16).write.parquet(path)
    many = spark.read.parquet(path)
    cores = spark.sparkContext.defaultParallelism
    spread_many = "RoundRobinPartitioning" in plan_text(spread(spark, many))
    assert spread_many == (many.rdd.getNumPartitions() < cores)
    one = spark.read.parquet(path).coalesce(1)
    assert ("RoundRobinPartitioning" in plan_text(spread(spark, one))) == (cores > 1)
