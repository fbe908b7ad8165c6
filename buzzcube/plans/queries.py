"""Named queries: each takes a session and the folder holding the input tables.

Every function reads the tables it needs with their declared schemas, runs
the whole job on Spark and returns a DataFrame.  Jobs whose purpose is to
store something (cubes, landed posts, quarantine tables, CSV reports) write
into a fresh folder under the session's shared work folder and return what
they stored, read back.

Reports of counts take a stored ``cube`` as well; without one they count all posts.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from buzzcube import config
from buzzcube.functions.text import local_hour, local_weekday, posted_at, tokens, utc_hour, utc_month
from buzzcube.operators import authors, cube as cubes, insights, offsets, people, quality, reports, trends, vocabulary
from buzzcube.operators import terms as term_ops
from buzzcube.operators.matching import Lexicon, eligible_posts, labels, matched_posts, mention_counts
from buzzcube.operators.posts import first_deliveries, known_offset
from buzzcube.operators.posts import project_posts as project_delivery_fields
from buzzcube.plans import deletions, jobs
from buzzcube.plans.sql_function import LEXICON_VIEW, MENTION_COUNTS_PER_POST, register_mention_counts
from buzzcube.sources import feed, sinks, tables
from buzzcube.sources.terms import lexicon_audit as audit_terms
from buzzcube.sources.terms import lexicon_profiles as stack_profiles
from buzzcube.sources.terms import profile_terms

# Months and sizes the named queries use.
REFRESH_MONTH = "2015-05"
EXPORT_MONTH = "2015-04"
SCAN_MONTH = "2015-06"
TOP_K = 10
RANK_K = 3


def _lexicon(spark: SparkSession, data_dir: str, profile: str = "full") -> Lexicon:
    return Lexicon.of(profile_terms(tables.topic_terms(spark, data_dir), profile))


def _posts(spark: SparkSession, data_dir: str, profile: str = "full", extra=(), keep_text=False) -> DataFrame:
    return matched_posts(tables.statuses(spark, data_dir), _lexicon(spark, data_dir, profile), extra, keep_text)


def _cube(spark: SparkSession, data_dir: str, profile: str = "full", cube: DataFrame | None = None) -> DataFrame:
    """The given stored cube, or one counted from all landed posts."""
    if cube is not None:
        return cube
    return cubes.mention_cube(_posts(spark, data_dir, profile))


def _archived(spark: SparkSession, data_dir: str) -> DataFrame:
    return cubes.archived_cube(tables.archived_counts(spark, data_dir))


# ---------------------------------------------------------------- term table

def lexicon_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """The full, published (no alcohol) and bilingual (en, es) matching profiles."""
    return stack_profiles(tables.topic_terms(spark, data_dir))


def lexicon_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Term entries that repeat, sit under two categories, or can never match."""
    return audit_terms(tables.topic_terms(spark, data_dir))


# ---------------------------------------------------------------- landing and feed

def project_posts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every delivery reduced to the four counted fields."""
    return project_delivery_fields(tables.statuses(spark, data_dir))


def deduplicate_statuses(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per status with delivery counts; stored as a table."""
    out = config.new_run_dir(spark, "deduplicated_statuses")
    sinks.write_table(quality.deduplicate_statuses(tables.statuses(spark, data_dir)), out)
    return spark.read.parquet(out)


def scan_month(spark: SparkSession, data_dir: str, month: str = SCAN_MONTH) -> DataFrame:
    """The posts that first arrived in ``month``."""
    return jobs.posts_of_month(tables.statuses(spark, data_dir), month)


def validate_statuses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deliveries with faults, written to a quarantine table."""
    lex = _lexicon(spark, data_dir)
    out = config.new_run_dir(spark, "status_faults")
    sinks.write_table(quality.validate_statuses(tables.statuses(spark, data_dir), lex.languages()), out)
    return spark.read.parquet(out)


def status_quality_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    lex = _lexicon(spark, data_dir)
    return quality.status_quality_audit(tables.statuses(spark, data_dir), lex.languages())


def late_arrival_report(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.late_arrival_report(tables.statuses(spark, data_dir))


def ingest_status_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse raw lines: quarantine non-status lines, land one row per status id."""
    root = config.new_run_dir(spark, "line_ingest")
    classified = feed.store_classified(tables.status_lines(spark, data_dir), f"{root}/classified")
    sinks.write_table(feed.quarantine(classified), f"{root}/quarantine")
    landed = feed.first_status_lines(feed.status_rows(classified)).select(*feed.POST_COLUMNS)
    sinks.write_table(landed, f"{root}/landed")
    return spark.read.parquet(f"{root}/landed")


def quarantine_status_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return feed.quarantine(feed.classify_lines(tables.status_lines(spark, data_dir)))


def line_mention_cube(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw feed lines to the monthly cube (month of the first line's arrival)."""
    root = config.new_run_dir(spark, "line_cube")
    classified = feed.store_classified(tables.status_lines(spark, data_dir), f"{root}/classified")
    sinks.write_table(feed.quarantine(classified), f"{root}/quarantine")
    posts = matched_posts(
        feed.status_rows(classified), _lexicon(spark, data_dir),
        arrival="received_ts", tiebreak="line_id", utc_offset="utc_offset",
    )
    sinks.write_cube(cubes.mention_cube(posts, month_of="received_ts"), f"{root}/cube")
    return sinks.read_cube(spark, f"{root}/cube")


def apply_deletion_notices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Land the feed's posts and counts, then withdraw every post that a deletion notice names."""
    root = config.new_run_dir(spark, "deletions")
    lex = _lexicon(spark, data_dir)
    classified = feed.store_classified(tables.status_lines(spark, data_dir), f"{root}/classified")
    deletions.land(spark, classified, lex, f"{root}/store")
    sinks.write_table(feed.deletion_notices(classified), f"{root}/notices")
    notices = spark.read.parquet(f"{root}/notices")
    deletions.withdraw(spark, notices, lex, f"{root}/store")
    return deletions.account(spark, notices, f"{root}/store")


# ---------------------------------------------------------------- per-post operators

def filter_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    posts = eligible_posts(tables.statuses(spark, data_dir), _lexicon(spark, data_dir), ["text"])
    return posts.select("status_id", "lang", "text")


def filter_known_offset(spark: SparkSession, data_dir: str) -> DataFrame:
    posts = eligible_posts(
        tables.statuses(spark, data_dir), _lexicon(spark, data_dir), [F.col("user.utc_offset").alias("utc_offset")]
    )
    return known_offset(posts).select("status_id", "lang", "utc_offset")


def filter_matched(spark: SparkSession, data_dir: str) -> DataFrame:
    posts = _posts(spark, data_dir)
    return posts.where(F.size("hits") > 0).select("status_id", "lang", F.size("hits").cast("int").alias("mentions"))


def tokenize_posts(spark: SparkSession, data_dir: str) -> DataFrame:
    posts = eligible_posts(tables.statuses(spark, data_dir), _lexicon(spark, data_dir), ["text"])
    return term_ops.post_tokens(posts)


def utc_hour_of_posts(spark: SparkSession, data_dir: str) -> DataFrame:
    posts = first_deliveries(tables.statuses(spark, data_dir), ["created_at"])
    return posts.select("status_id", "created_at", utc_hour("created_at").alias("hour"))


def local_hour_of_posts(spark: SparkSession, data_dir: str) -> DataFrame:
    posts = first_deliveries(
        tables.statuses(spark, data_dir),
        [utc_hour("created_at").alias("hour"), F.col("user.utc_offset").alias("utc_offset")],
    )
    return posts.select("status_id", "hour", "utc_offset", local_hour("hour", "utc_offset").alias("local_hour"))


def count_mentions(spark: SparkSession, data_dir: str) -> DataFrame:
    posts = _posts(spark, data_dir)
    counted = posts.select("status_id", F.explode(mention_counts(F.col("hits"))).alias("category", "mentions"))
    return counted.select("status_id", "category", F.col("mentions").cast("int").alias("mentions"))


def label_mentions(spark: SparkSession, data_dir: str) -> DataFrame:
    posts = _posts(spark, data_dir)
    return posts.select(
        "status_id", labels(F.col("hits")).alias("labels"), F.size("hits").cast("int").alias("n_labels")
    )


def sql_mention_function(spark: SparkSession, data_dir: str) -> DataFrame:
    """Register ``mention_counts(text, lang)`` for SQL and apply it to every eligible post.

    The function runs on each delivery inside the scan stage; only its small
    map result crosses the shuffle that keeps each status's first delivery.
    """
    lex = _lexicon(spark, data_dir)
    register_mention_counts(spark, lex)
    view = f"statuses_{uuid.uuid4().hex[:12]}"
    tables.statuses(spark, data_dir).createOrReplaceTempView(view)
    return spark.sql(MENTION_COUNTS_PER_POST.format(statuses=view, lexicon=LEXICON_VIEW))


def mention_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    return cubes.mention_rows(_posts(spark, data_dir))


def near_miss_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Terms lost to punctuation, hashtags, white space or Unicode form."""
    lex = _lexicon(spark, data_dir)
    statuses = tables.statuses(spark, data_dir)
    if lex.uses_map_lookup:
        posts = matched_posts(statuses, lex, token_columns={"candidates": term_ops.near_miss_candidates})
    else:
        posts = eligible_posts(statuses, lex, ["text"])
    return term_ops.near_miss_tokens(posts, lex)


def hashtag_only_mentions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Posts that name a term only as a hashtag, which whole-token matching leaves out."""
    lex = _lexicon(spark, data_dir)
    tags = term_ops.post_tags("text", "hashtags").alias("tags")
    return term_ops.hashtag_only_mentions(matched_posts(tables.statuses(spark, data_dir), lex, [tags], keep_terms=True), lex)


def top_terms(spark: SparkSession, data_dir: str, k: int = TOP_K) -> DataFrame:
    posts = matched_posts(tables.statuses(spark, data_dir), _lexicon(spark, data_dir), keep_terms=True)
    return term_ops.top_terms(posts, k)


def suggest_terms(spark: SparkSession, data_dir: str, k: int = 20, min_score: float = 3.84) -> DataFrame:
    """Words outside the term table that turn up far more often in posts mentioning a category than elsewhere."""
    lex, statuses = _lexicon(spark, data_dir), tables.statuses(spark, data_dir)
    if lex.uses_map_lookup:
        posts = matched_posts(statuses, lex, token_columns={"words": vocabulary.other_words})
    else:
        posts = matched_posts(statuses, lex, keep_text=True, keep_terms=True)
        words = F.array_except(F.coalesce(tokens("text"), F.array().cast("array<string>")), F.concat("terms", F.array(F.lit(""))))
        posts = posts.withColumn("words", F.concat(F.array(F.lit("")), words))
    return vocabulary.suggest_terms(posts, k, min_score)


def phrase_mentions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mentions of terms of several words, which single-token matching never finds."""
    lex = _lexicon(spark, data_dir)
    listed = vocabulary.phrases(lex.terms)
    index = vocabulary.phrase_index(listed)
    statuses = tables.statuses(spark, data_dir).join(F.broadcast(index) if lex.broadcastable else index, "lang", "left")
    found = vocabulary.found_phrases("text", "phrase_map").alias("found")
    return vocabulary.phrase_mentions(matched_posts(statuses, lex, [found]), listed)


# ---------------------------------------------------------------- cubes

def monthly_mention_cube(spark: SparkSession, data_dir: str) -> DataFrame:
    """All landed posts counted into the monthly cube, stored partitioned by month."""
    out = config.new_run_dir(spark, "mention_cube")
    return jobs.build_cube(spark, tables.statuses(spark, data_dir), _lexicon(spark, data_dir), out)


def published_mention_cube(spark: SparkSession, data_dir: str) -> DataFrame:
    """The four-category cube (alcohol ignored), stored and exported as monthly CSV."""
    root = config.new_run_dir(spark, "published_cube")
    cube = jobs.build_cube(spark, tables.statuses(spark, data_dir), _lexicon(spark, data_dir, "published"), f"{root}/cube")
    sinks.write_cube_csv(cube, f"{root}/csv", partition_by=["month"])
    return cube


def bilingual_matched_cube(spark: SparkSession, data_dir: str) -> DataFrame:
    """English and Spanish mentions by author with a known offset, without month."""
    posts = _posts(spark, data_dir, "bilingual")
    return cubes.matched_cube(posts.where(F.col("utc_offset").isNotNull()))


def refresh_month_cube(
    spark: SparkSession, data_dir: str, month: str = REFRESH_MONTH, cube_path: str | None = None
) -> DataFrame:
    """Recompute and replace ``month`` alone in the cube at ``cube_path``; returns that month.

    Without a path, the cube is first built in a new folder.
    """
    statuses = tables.statuses(spark, data_dir)
    lex = _lexicon(spark, data_dir)
    if cube_path is None:
        cube_path = config.new_run_dir(spark, "refreshed_cube")
        jobs.build_cube(spark, statuses, lex, cube_path)
    return jobs.refresh_month(spark, statuses, lex, cube_path, month)


def export_month_cube_csv(spark: SparkSession, data_dir: str, month: str = EXPORT_MONTH) -> DataFrame:
    out = config.new_run_dir(spark, "month_csv")
    cube_month = jobs.month_cube(tables.statuses(spark, data_dir), _lexicon(spark, data_dir), month)
    return jobs.export_month_csv(spark, cube_month, out)


def cube_column_counts(spark: SparkSession, data_dir: str, month: str = EXPORT_MONTH) -> DataFrame:
    cube_month = jobs.month_cube(tables.statuses(spark, data_dir), _lexicon(spark, data_dir), month)
    return cubes.column_counts(cube_month)


def normalize_archived_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return cubes.normalize_archived_counts(tables.archived_counts(spark, data_dir))


def archived_cube_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Archived count rows merged into one typed cube, stored partitioned by month."""
    out = config.new_run_dir(spark, "archived_cube")
    sinks.write_cube(_archived(spark, data_dir), out)
    return sinks.read_cube(spark, out)


# ---------------------------------------------------------------- reports

def _report_csv(spark: SparkSession, report: DataFrame, job: str, columns: list[str], header: list[str]) -> DataFrame:
    """Store a report, write its CSV file from the stored copy, return the stored copy."""
    root = config.new_run_dir(spark, job)
    sinks.write_table(report, f"{root}/table")
    stored = spark.read.parquet(f"{root}/table")
    sinks.write_report_csv(stored, f"{root}/csv", columns, header)
    return stored


_LANG_COLUMNS = ["lang", "category", "count", "num", "percentage"]
_HOUR_COLUMNS = ["category", "local_hour", "percentage"]


def language_category_report(spark: SparkSession, data_dir: str, cube: DataFrame | None = None) -> DataFrame:
    """Flagship: per language and category, mentions ÷ the language's volume."""
    report = reports.language_category_report(_cube(spark, data_dir, cube=cube))
    return _report_csv(spark, report, "language_report", _LANG_COLUMNS, sinks.LANGUAGE_REPORT_HEADER)


def published_language_category_report(spark: SparkSession, data_dir: str, cube: DataFrame | None = None) -> DataFrame:
    report = reports.language_category_report(_cube(spark, data_dir, "published", cube))
    stored = _report_csv(spark, report, "published_language_report", _LANG_COLUMNS, sinks.LANGUAGE_REPORT_HEADER)
    return stored.withColumnRenamed("category", "drink_type")


def hourly_category_report(spark: SparkSession, data_dir: str, cube: DataFrame | None = None) -> DataFrame:
    report = reports.hourly_category_report(_cube(spark, data_dir, cube=cube))
    return _report_csv(spark, report, "hour_report", _HOUR_COLUMNS, sinks.HOUR_REPORT_HEADER)


def language_rate_report(spark: SparkSession, data_dir: str, cube: DataFrame | None = None) -> DataFrame:
    return reports.language_rate_report(_cube(spark, data_dir, cube=cube))


def archive_language_category_report(spark: SparkSession, data_dir: str) -> DataFrame:
    report = reports.language_category_report(_archived(spark, data_dir))
    return _report_csv(spark, report, "archive_language_report", _LANG_COLUMNS, sinks.LANGUAGE_REPORT_HEADER)


def archive_hourly_category_report(spark: SparkSession, data_dir: str) -> DataFrame:
    report = reports.hourly_category_report(_archived(spark, data_dir))
    return _report_csv(spark, report, "archive_hour_report", _HOUR_COLUMNS, sinks.HOUR_REPORT_HEADER)


def combined_language_category_report(spark: SparkSession, data_dir: str, cube: DataFrame | None = None) -> DataFrame:
    """The language report over archived months plus freshly counted months."""
    merged = cubes.merge_cubes(_archived(spark, data_dir), _cube(spark, data_dir, cube=cube))
    return reports.language_category_report(merged)


def named_language_report(spark: SparkSession, data_dir: str, cube: DataFrame | None = None) -> DataFrame:
    report = reports.language_category_report(_cube(spark, data_dir, cube=cube))
    named = insights.name_languages(report, tables.language_names(spark, data_dir))
    return named.select("lang", "display_name", "category", "count", "num", "percentage", "position")


def overall_mention_rate(spark: SparkSession, data_dir: str, cube: DataFrame | None = None) -> DataFrame:
    return reports.overall_rate(_cube(spark, data_dir, cube=cube))


def mentions_by_category(spark: SparkSession, data_dir: str, cube: DataFrame | None = None) -> DataFrame:
    return reports.mentions_by_category(_cube(spark, data_dir, cube=cube))


def volume_by_language(spark: SparkSession, data_dir: str, cube: DataFrame | None = None) -> DataFrame:
    return reports.volume_by_language(_cube(spark, data_dir, cube=cube))


def mentions_by_local_hour(spark: SparkSession, data_dir: str, cube: DataFrame | None = None) -> DataFrame:
    return reports.mentions_by_local_hour(_cube(spark, data_dir, cube=cube))


def volume_by_local_hour(spark: SparkSession, data_dir: str, cube: DataFrame | None = None) -> DataFrame:
    return reports.volume_by_local_hour(_cube(spark, data_dir, cube=cube))


def known_offset_totals(spark: SparkSession, data_dir: str, cube: DataFrame | None = None) -> DataFrame:
    return reports.known_offset_totals(_cube(spark, data_dir, cube=cube))


def monthly_category_trend(spark: SparkSession, data_dir: str, cube: DataFrame | None = None) -> DataFrame:
    return reports.monthly_category_trend(_cube(spark, data_dir, cube=cube))


def monthly_language_category_rate(spark: SparkSession, data_dir: str, cube: DataFrame | None = None) -> DataFrame:
    """Each language's category mix month by month."""
    return reports.monthly_language_category_rate(_cube(spark, data_dir, cube=cube))


def weekday_category_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mention rate per category and author-local weekday (posts with known offset and time)."""
    weekday = local_weekday(posted_at("created_at"), F.col("user.utc_offset")).alias("weekday")
    return reports.weekday_category_rate(_posts(spark, data_dir, extra=[weekday]))


def language_hourly_category_rate(spark: SparkSession, data_dir: str, cube: DataFrame | None = None) -> DataFrame:
    return reports.language_hourly_category_rate(_cube(spark, data_dir, cube=cube))


def offset_category_rate(spark: SparkSession, data_dir: str, cube: DataFrame | None = None) -> DataFrame:
    return reports.offset_category_rate(_cube(spark, data_dir, cube=cube))


def category_share(spark: SparkSession, data_dir: str, cube: DataFrame | None = None) -> DataFrame:
    return insights.category_share(_cube(spark, data_dir, cube=cube), tables.topic_terms(spark, data_dir))


def rank_languages(spark: SparkSession, data_dir: str, k: int = RANK_K, cube: DataFrame | None = None) -> DataFrame:
    return insights.rank_languages(reports.language_category_report(_cube(spark, data_dir, cube=cube)), k)


def compare_categories(spark: SparkSession, data_dir: str, a: str = "coffee", b: str = "tea", cube: DataFrame | None = None) -> DataFrame:
    return insights.compare_categories(_cube(spark, data_dir, cube=cube), a, b)


def daily_profile(spark: SparkSession, data_dir: str, cube: DataFrame | None = None) -> DataFrame:
    return insights.daily_profile(reports.hourly_category_report(_cube(spark, data_dir, cube=cube)))


# ---------------------------------------------------------------- authors and posts

def true_post_rate_by_language(spark: SparkSession, data_dir: str) -> DataFrame:
    return authors.true_post_rate_by_language(_posts(spark, data_dir))


def offset_coverage_by_language(spark: SparkSession, data_dir: str) -> DataFrame:
    posts = eligible_posts(
        tables.statuses(spark, data_dir), _lexicon(spark, data_dir), [F.col("user.utc_offset").alias("utc_offset")]
    )
    return authors.offset_coverage_by_language(posts)


def client_category_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mention rate of each category per posting client, to tell automated feeds from people."""
    return authors.client_category_rate(_posts(spark, data_dir, extra=[authors.client_name("source").alias("client")]))


def author_concentration(spark: SparkSession, data_dir: str) -> DataFrame:
    return authors.author_concentration(_posts(spark, data_dir, extra=[F.col("user.id").alias("user_id")]))


def top_authors_by_mentions(spark: SparkSession, data_dir: str, k: int = TOP_K) -> DataFrame:
    return authors.top_authors_by_mentions(_posts(spark, data_dir, extra=[F.col("user.id").alias("user_id")]), k)


def approx_distinct_authors(spark: SparkSession, data_dir: str) -> DataFrame:
    return authors.approx_distinct_authors(_posts(spark, data_dir, extra=[F.col("user.id").alias("user_id")]))


# ---------------------------------------------------------------- people and trends

def _posts_with_authors(spark: SparkSession, data_dir: str) -> DataFrame:
    return _posts(spark, data_dir, extra=[F.col("user.id").alias("user_id")])


def favourite_category_by_language(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each language's favourite categories, counting people instead of mentions."""
    return people.favourite_category_by_language(_posts_with_authors(spark, data_dir))


def author_return_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many of the people who start talking about a category come back to it in later months."""
    return people.author_return_rate(_posts_with_authors(spark, data_dir).withColumn("month", utc_month("ingest_ts")))


def infer_author_offsets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimated UTC offsets of all authors; also writes the hourly report with them where none is stated."""
    root = config.new_run_dir(spark, "author_offsets")
    author = F.col("user.id").alias("user_id")
    posts = first_deliveries(tables.statuses(spark, data_dir), [author, F.col("user.utc_offset").alias("utc_offset"), "timestamp_ms"])
    sinks.write_table(offsets.author_hours(posts), f"{root}/hours")
    sinks.write_table(offsets.estimate_offsets(spark.read.parquet(f"{root}/hours")), f"{root}/estimates")
    estimates = spark.read.parquet(f"{root}/estimates")
    report = reports.hourly_category_report(offsets.fill_offsets(_posts_with_authors(spark, data_dir), estimates))
    sinks.write_report_csv(report, f"{root}/hour_report", _HOUR_COLUMNS, sinks.HOUR_REPORT_HEADER)
    return estimates


def author_posting_bursts(spark: SparkSession, data_dir: str) -> DataFrame:
    """How each author's posts bunch together in time, to tell automated accounts from people."""
    return people.author_posting_bursts(first_deliveries(tables.statuses(spark, data_dir), [F.col("user.id").alias("user_id"), "timestamp_ms"]))


def category_spike_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Days on which a category is talked about far more than in the four weeks before."""
    lex = _lexicon(spark, data_dir)
    categories = sorted(r.category for r in lex.terms.select("category").distinct().collect())
    posts = matched_posts(tables.statuses(spark, data_dir), lex, [trends.posting_day("timestamp_ms").alias("day")])
    return trends.category_spike_days(posts, categories)


def term_affinity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which terms the same people talk about, more than chance would have it."""
    author = F.col("user.id").alias("user_id")
    return people.term_affinity(matched_posts(tables.statuses(spark, data_dir), _lexicon(spark, data_dir), [author], keep_terms=True))


def language_category_confidence(spark: SparkSession, data_dir: str) -> DataFrame:
    """The margin of error of each rate of the language report, with authors as the units."""
    return people.language_category_confidence(_posts_with_authors(spark, data_dir))


def reshares_by_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """How far posts about each category are reshared, next to posts that mention none."""
    return people.reshares_by_category(_posts(spark, data_dir), quality.deduplicate_statuses(tables.statuses(spark, data_dir)))
