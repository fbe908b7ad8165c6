"""Every query with reference SQL returns exactly what DuckDB computes from it."""

import duckdb
import pytest

from buzzcube.plans import queries, reference_sql
from tests.helpers import bag

NAMES = [
    "monthly_mention_cube", "published_mention_cube", "bilingual_matched_cube", "language_category_report",
    "published_language_category_report", "hourly_category_report", "language_rate_report",
    "named_language_report", "overall_mention_rate", "mentions_by_category", "volume_by_language",
    "mentions_by_local_hour", "volume_by_local_hour", "known_offset_totals", "monthly_category_trend",
    "language_hourly_category_rate", "monthly_language_category_rate", "offset_category_rate", "category_share", "rank_languages",
    "compare_categories", "daily_profile", "cube_column_counts", "export_month_cube_csv", "refresh_month_cube",
    "true_post_rate_by_language", "offset_coverage_by_language", "filter_languages", "filter_known_offset",
    "filter_matched", "count_mentions", "mention_rows", "tokenize_posts", "utc_hour_of_posts",
    "local_hour_of_posts", "project_posts", "scan_month", "deduplicate_statuses", "late_arrival_report",
    "lexicon_profiles", "normalize_archived_counts", "archived_cube_merge", "archive_language_category_report",
    "archive_hourly_category_report", "combined_language_category_report", "status_quality_audit", "top_terms",
    "author_concentration", "top_authors_by_mentions", "label_mentions", "validate_statuses",
    "near_miss_tokens", "lexicon_audit", "weekday_category_rate", "client_category_rate", "hashtag_only_mentions",
]

TABLES = ["statuses", "status_lines", "archived_counts", "topic_terms", "language_names"]


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def duck(request, data_root):
    folder = f"{data_root}/{request.param}"
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{folder}/{t}.parquet')")
    yield folder, con
    con.close()


@pytest.mark.parametrize("name", NAMES)
def test_matches_reference_sql(spark, duck, name):
    folder, con = duck
    cur = con.execute(getattr(reference_sql, name.upper()))
    want_cols = [d[0] for d in cur.description]
    want = bag(cur.fetchall())
    df = getattr(queries, name)(spark, folder)
    assert df.columns == want_cols
    got = bag(df.collect())
    assert got == want, (list((want - got).items())[:3], list((got - want).items())[:3])
