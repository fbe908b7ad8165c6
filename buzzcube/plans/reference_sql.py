"""Reference SQL (DuckDB dialect) stating what the named queries return.

Each constant is a stand-alone query over views named like the input tables
(``statuses``, ``topic_terms``, ``archived_counts``, ``language_names``,
``status_lines``).  The test suite runs them in DuckDB and compares the Spark
results row for row.  They are written for clarity, not speed, and share the
building blocks below.

DuckDB's ``lower`` maps ``İ`` to a plain ``i``; Unicode's locale-free mapping
(what Spark and the library use) gives ``i`` plus U+0307, so the SQL spells
that case out before lower-casing.
"""

from __future__ import annotations

# The UTC hour in created_at: fourth single-space field up to its first colon, 0-23.
_HOUR = """CASE WHEN regexp_full_match(split_part(split_part(created_at, ' ', 4), ':', 1), '[0-9]{1,2}')
          AND CAST(split_part(split_part(created_at, ' ', 4), ':', 1) AS INTEGER) <= 23
     THEN CAST(split_part(split_part(created_at, ' ', 4), ':', 1) AS INTEGER) END"""

_LOWER_TEXT = "lower(replace(text, 'İ', 'i' || chr(775)))"

# First delivery of every status, all languages.
FIRST_DELIVERIES_CTE = f"""
first_rows AS (
  SELECT status_id, min(ingest_ts) AS ingest_ts,
         arg_min({{'text': text, 'lang': lang, 'created_at': created_at, 'timestamp_ms': timestamp_ms,
                  'utc_offset': "user".utc_offset, 'user_id': "user".id}}, ingest_ts) AS p
  FROM statuses GROUP BY status_id
),
posts AS (
  SELECT status_id, ingest_ts, p.text AS text, p.lang AS lang, p.created_at AS created_at,
         p.timestamp_ms AS timestamp_ms, p.utc_offset AS utc_offset, p.user_id AS user_id,
         {_HOUR.replace('created_at', 'p.created_at')} AS hour,
         strftime(timezone('UTC', ingest_ts), '%Y-%m') AS month
  FROM first_rows
)"""


def _matching_ctes(terms_filter: str = "TRUE") -> str:
    return f"""{FIRST_DELIVERIES_CTE},
terms AS (SELECT DISTINCT lang, category, term FROM topic_terms WHERE {terms_filter}),
eligible AS (SELECT * FROM posts WHERE lang IN (SELECT lang FROM terms)),
tokens AS (
  SELECT status_id, lang, unnest(string_split({_LOWER_TEXT}, ' ')) AS token
  FROM eligible WHERE text IS NOT NULL
),
mentions AS (
  SELECT t.status_id, m.category
  FROM tokens t JOIN terms m ON m.lang = t.lang AND m.term = t.token
),
mention_rows AS (
  SELECT e.status_id, m.category, e.lang, e.utc_offset, e.hour, e.month
  FROM eligible e JOIN mentions m USING (status_id)
  UNION ALL
  SELECT e.status_id, NULL AS category, e.lang, e.utc_offset, e.hour, e.month
  FROM eligible e WHERE e.status_id NOT IN (SELECT status_id FROM mentions)
),
cube AS (
  SELECT month, category, lang, utc_offset, hour, CAST(count(*) AS BIGINT) AS count
  FROM mention_rows GROUP BY ALL
)"""


CUBE_CTES = _matching_ctes()
PUBLISHED_CUBE_CTES = _matching_ctes("category <> 'alcohol'")

_LOCAL_HOUR = "CAST(((hour + CAST(floor(utc_offset / 3600) AS INTEGER)) % 24 + 24) % 24 AS INTEGER)"

MONTHLY_MENTION_CUBE = f"WITH {CUBE_CTES} SELECT * FROM cube"

PUBLISHED_MENTION_CUBE = f"WITH {PUBLISHED_CUBE_CTES} SELECT * FROM cube"

BILINGUAL_MATCHED_CUBE = f"""WITH {_matching_ctes("lang IN ('en', 'es')")}
SELECT category, lang, utc_offset, hour, CAST(count(*) AS BIGINT) AS count
FROM mention_rows WHERE category IS NOT NULL AND utc_offset IS NOT NULL GROUP BY ALL"""


def _language_report(cube_ctes: str, category_name: str = "category") -> str:
    return f"""WITH {cube_ctes},
per_key AS (SELECT lang, category, CAST(sum(count) AS BIGINT) AS count FROM cube GROUP BY ALL),
vol AS (SELECT lang, CAST(sum(count) AS BIGINT) AS num FROM cube GROUP BY lang),
r AS (
  SELECT k.lang, k.category, k.count, v.num, k.count / v.num AS percentage
  FROM per_key k JOIN vol v USING (lang) WHERE k.category IS NOT NULL AND k.count > 0
)
SELECT lang, category AS {category_name}, count, num, percentage,
       CAST(row_number() OVER (ORDER BY category DESC, percentage DESC, lang ASC) AS INTEGER) AS position
FROM r"""


def _hour_report(cube_ctes: str) -> str:
    return f"""WITH {cube_ctes},
kept AS (SELECT category, {_LOCAL_HOUR} AS local_hour, count FROM cube
         WHERE utc_offset IS NOT NULL AND hour IS NOT NULL),
per_key AS (SELECT category, local_hour, CAST(sum(count) AS BIGINT) AS count FROM kept GROUP BY ALL),
vol AS (SELECT local_hour, CAST(sum(count) AS BIGINT) AS num FROM kept GROUP BY local_hour),
r AS (
  SELECT k.category, k.local_hour, k.count, v.num, k.count / v.num AS percentage
  FROM per_key k JOIN vol v USING (local_hour) WHERE k.category IS NOT NULL AND k.count > 0
)
SELECT *, CAST(row_number() OVER (ORDER BY category DESC, local_hour ASC) AS INTEGER) AS position FROM r"""


LANGUAGE_CATEGORY_REPORT = _language_report(CUBE_CTES)
PUBLISHED_LANGUAGE_CATEGORY_REPORT = _language_report(PUBLISHED_CUBE_CTES, "drink_type")
HOURLY_CATEGORY_REPORT = _hour_report(CUBE_CTES)

LANGUAGE_RATE_REPORT = f"""WITH {CUBE_CTES},
r AS (
  SELECT lang, CAST(coalesce(sum(count) FILTER (WHERE category IS NOT NULL), 0) AS BIGINT) AS lang_num,
         CAST(sum(count) AS BIGINT) AS num
  FROM cube GROUP BY lang
)
SELECT lang, lang_num, num, lang_num / num AS percentage,
       CAST(row_number() OVER (ORDER BY lang_num / num DESC, lang ASC) AS INTEGER) AS position
FROM r WHERE lang_num > 0"""

NAMED_LANGUAGE_REPORT = f"""WITH r AS ({LANGUAGE_CATEGORY_REPORT})
SELECT r.lang, coalesce(n.display_name, r.lang) AS display_name, r.category, r.count, r.num, r.percentage, r.position
FROM r LEFT JOIN language_names n ON n.lang = r.lang"""

OVERALL_MENTION_RATE = f"""WITH {CUBE_CTES},
t AS (SELECT CAST(coalesce(sum(count), 0) AS BIGINT) AS volume,
             CAST(coalesce(sum(count) FILTER (WHERE category IS NOT NULL), 0) AS BIGINT) AS mentions FROM cube)
SELECT volume, mentions, CASE WHEN volume > 0 THEN mentions / volume END AS rate FROM t"""

MENTIONS_BY_CATEGORY = f"""WITH {CUBE_CTES}
SELECT category, CAST(sum(count) AS BIGINT) AS mentions FROM cube WHERE category IS NOT NULL GROUP BY category"""

VOLUME_BY_LANGUAGE = f"""WITH {CUBE_CTES}
SELECT lang, CAST(sum(count) AS BIGINT) AS volume FROM cube GROUP BY lang"""

MENTIONS_BY_LOCAL_HOUR = f"""WITH {CUBE_CTES}
SELECT category, {_LOCAL_HOUR} AS local_hour, CAST(sum(count) AS BIGINT) AS mentions
FROM cube WHERE category IS NOT NULL AND utc_offset IS NOT NULL AND hour IS NOT NULL GROUP BY ALL"""

VOLUME_BY_LOCAL_HOUR = f"""WITH {CUBE_CTES}
SELECT {_LOCAL_HOUR} AS local_hour, CAST(sum(count) AS BIGINT) AS volume
FROM cube WHERE utc_offset IS NOT NULL AND hour IS NOT NULL GROUP BY ALL"""

KNOWN_OFFSET_TOTALS = f"""WITH {CUBE_CTES}
SELECT CAST(coalesce(sum(count) FILTER (WHERE category IS NOT NULL), 0) AS BIGINT) AS mentions,
       CAST(coalesce(sum(count), 0) AS BIGINT) AS volume
FROM cube WHERE utc_offset IS NOT NULL"""

MONTHLY_CATEGORY_TREND = f"""WITH {CUBE_CTES},
vol AS (SELECT month, CAST(sum(count) AS BIGINT) AS volume FROM cube GROUP BY month),
m AS (SELECT month, category, CAST(sum(count) AS BIGINT) AS mentions FROM cube WHERE category IS NOT NULL GROUP BY ALL)
SELECT m.month, m.category, m.mentions, v.volume, m.mentions / v.volume AS rate FROM m JOIN vol v USING (month)"""

MONTHLY_LANGUAGE_CATEGORY_RATE = f"""WITH {CUBE_CTES},
vol AS (SELECT month, lang, CAST(sum(count) AS BIGINT) AS num FROM cube GROUP BY ALL),
k AS (SELECT month, lang, category, CAST(sum(count) AS BIGINT) AS count FROM cube WHERE category IS NOT NULL GROUP BY ALL)
SELECT k.month, k.lang, k.category, k.count, v.num, k.count / v.num AS percentage FROM k JOIN vol v USING (month, lang)"""

LANGUAGE_HOURLY_CATEGORY_RATE = f"""WITH {CUBE_CTES},
kept AS (SELECT lang, category, {_LOCAL_HOUR} AS local_hour, count FROM cube
         WHERE utc_offset IS NOT NULL AND hour IS NOT NULL),
vol AS (SELECT lang, local_hour, CAST(sum(count) AS BIGINT) AS num FROM kept GROUP BY ALL),
k AS (SELECT lang, category, local_hour, CAST(sum(count) AS BIGINT) AS count FROM kept WHERE category IS NOT NULL GROUP BY ALL)
SELECT k.lang, k.category, k.local_hour, k.count, v.num, k.count / v.num AS percentage
FROM k JOIN vol v USING (lang, local_hour)"""

OFFSET_CATEGORY_RATE = f"""WITH {CUBE_CTES},
kept AS (SELECT * FROM cube WHERE utc_offset IS NOT NULL),
vol AS (SELECT utc_offset, CAST(sum(count) AS BIGINT) AS num FROM kept GROUP BY ALL),
k AS (SELECT utc_offset, category, CAST(sum(count) AS BIGINT) AS count FROM kept WHERE category IS NOT NULL GROUP BY ALL)
SELECT k.utc_offset, k.category, k.count, v.num, k.count / v.num AS percentage FROM k JOIN vol v USING (utc_offset)"""

CATEGORY_SHARE = f"""WITH {CUBE_CTES},
cats AS (SELECT DISTINCT category FROM topic_terms),
m AS (SELECT c.category, CAST(coalesce(sum(x.count), 0) AS BIGINT) AS mentions
      FROM cats c LEFT JOIN cube x ON x.category = c.category GROUP BY c.category)
SELECT category, mentions,
       CASE WHEN sum(mentions) OVER () > 0 THEN mentions / sum(mentions) OVER () END AS share,
       CAST(rank() OVER (ORDER BY mentions DESC) AS INTEGER) AS rank
FROM m"""

RANK_LANGUAGES = f"""WITH r AS ({LANGUAGE_CATEGORY_REPORT}),
ranked AS (
  SELECT category, 'top' AS direction,
         CAST(row_number() OVER (PARTITION BY category ORDER BY percentage DESC, lang ASC) AS INTEGER) AS rank, lang, percentage
  FROM r
  UNION ALL
  SELECT category, 'bottom' AS direction,
         CAST(row_number() OVER (PARTITION BY category ORDER BY percentage ASC, lang ASC) AS INTEGER) AS rank, lang, percentage
  FROM r
)
SELECT * FROM ranked WHERE rank <= 3"""

COMPARE_CATEGORIES = f"""WITH {CUBE_CTES},
l AS (SELECT lang, sum(count) AS volume,
             coalesce(sum(count) FILTER (WHERE category = 'coffee'), 0) AS ma,
             coalesce(sum(count) FILTER (WHERE category = 'tea'), 0) AS mb
      FROM cube GROUP BY lang),
r AS (SELECT lang, CAST(ma / volume AS DOUBLE) AS rate_a, CAST(mb / volume AS DOUBLE) AS rate_b FROM l)
SELECT lang, rate_a, rate_b, CASE WHEN rate_b <> 0 THEN rate_a / rate_b END AS ratio,
       CASE WHEN rate_a > rate_b THEN 'coffee' WHEN rate_a < rate_b THEN 'tea' ELSE 'tie' END AS leader
FROM r"""

DAILY_PROFILE = f"""WITH h AS ({HOURLY_CATEGORY_REPORT}),
peak AS (SELECT category, local_hour AS peak_hour, percentage AS peak_rate,
                row_number() OVER (PARTITION BY category ORDER BY percentage DESC, local_hour ASC) AS rn FROM h),
trough AS (SELECT category, local_hour AS trough_hour, percentage AS trough_rate,
                  row_number() OVER (PARTITION BY category ORDER BY percentage ASC, local_hour ASC) AS rn FROM h)
SELECT p.category, p.peak_hour, p.peak_rate, t.trough_hour, t.trough_rate, p.peak_rate / t.trough_rate AS peak_to_trough
FROM peak p JOIN trough t ON t.category = p.category AND t.rn = 1 WHERE p.rn = 1"""

CUBE_COLUMN_COUNTS = f"""WITH {CUBE_CTES}
SELECT count(*) AS n_rows, count(category) AS n_category, count(lang) AS n_lang,
       count(utc_offset) AS n_utc_offset, count(hour) AS n_hour, count(count) AS n_count
FROM cube WHERE month = '2015-04'"""

EXPORT_MONTH_CUBE_CSV = f"""WITH {CUBE_CTES}
SELECT category AS col, lang, utc_offset, hour, count FROM cube WHERE month = '2015-04'"""

REFRESH_MONTH_CUBE = f"WITH {CUBE_CTES} SELECT * FROM cube WHERE month = '2015-05'"

TRUE_POST_RATE_BY_LANGUAGE = f"""WITH {CUBE_CTES},
p AS (SELECT lang, count(*) AS posts,
             count(*) FILTER (WHERE status_id IN (SELECT status_id FROM mentions)) AS matched_posts
      FROM eligible GROUP BY lang)
SELECT lang, posts, matched_posts, matched_posts / posts AS rate FROM p"""

OFFSET_COVERAGE_BY_LANGUAGE = f"""WITH {CUBE_CTES}
SELECT lang, count(*) AS posts, count(utc_offset) AS known_offset_posts, count(utc_offset) / count(*) AS coverage
FROM eligible GROUP BY lang"""

FILTER_LANGUAGES = f"WITH {CUBE_CTES} SELECT status_id, lang, text FROM eligible"

FILTER_KNOWN_OFFSET = f"WITH {CUBE_CTES} SELECT status_id, lang, utc_offset FROM eligible WHERE utc_offset IS NOT NULL"

FILTER_MATCHED = f"""WITH {CUBE_CTES}
SELECT e.status_id, e.lang, CAST(count(*) AS INTEGER) AS mentions
FROM eligible e JOIN mentions m USING (status_id) GROUP BY e.status_id, e.lang"""

COUNT_MENTIONS = f"""WITH {CUBE_CTES}
SELECT status_id, category, CAST(count(*) AS INTEGER) AS mentions FROM mentions GROUP BY ALL"""

MENTION_ROWS = f"WITH {CUBE_CTES} SELECT status_id, category, lang, utc_offset, hour FROM mention_rows"

TOKENIZE_POSTS = f"""WITH {CUBE_CTES}
SELECT status_id, CAST(generate_subscripts(string_split({_LOWER_TEXT}, ' '), 1) AS INTEGER) AS position,
       unnest(string_split({_LOWER_TEXT}, ' ')) AS token
FROM eligible WHERE text IS NOT NULL"""

UTC_HOUR_OF_POSTS = f"WITH {FIRST_DELIVERIES_CTE} SELECT status_id, created_at, hour FROM posts"

LOCAL_HOUR_OF_POSTS = f"""WITH {FIRST_DELIVERIES_CTE}
SELECT status_id, hour, utc_offset, {_LOCAL_HOUR} AS local_hour FROM posts"""

PROJECT_POSTS = """SELECT status_id, text, lang, created_at, "user".utc_offset AS utc_offset FROM statuses"""

SCAN_MONTH = f"""WITH {FIRST_DELIVERIES_CTE}
SELECT status_id, text, lang, created_at, utc_offset, ingest_ts FROM posts WHERE month = '2015-06'"""

DEDUPLICATE_STATUSES = """SELECT status_id, count(*) AS deliveries, min(ingest_ts) AS first_ingest_ts,
       max(ingest_ts) AS last_ingest_ts, arg_max(retweet_count, ingest_ts) AS retweet_count
FROM statuses GROUP BY status_id"""

LATE_ARRIVAL_REPORT = f"""WITH {FIRST_DELIVERIES_CTE},
d AS (SELECT month, timestamp_ms, epoch_us(ingest_ts) - timestamp_ms * 1000 AS delay_us FROM posts)
SELECT month, count(*) AS posts,
       CAST(count(*) FILTER (WHERE delay_us > 3600000000) AS BIGINT) AS late_posts,
       CAST(count(*) FILTER (WHERE timestamp_ms IS NOT NULL
            AND strftime(make_timestamp(timestamp_ms * 1000), '%Y-%m') <> month) AS BIGINT) AS cross_month_posts,
       max(delay_us) / 1000000.0 AS max_delay_seconds
FROM d GROUP BY month"""

LEXICON_PROFILES = """WITH t AS (SELECT DISTINCT lang, category, term FROM topic_terms)
SELECT 'full' AS profile, * FROM t
UNION ALL SELECT 'published', * FROM t WHERE category <> 'alcohol'
UNION ALL SELECT 'bilingual', * FROM t WHERE lang IN ('en', 'es')"""

NORMALIZE_ARCHIVED_COUNTS = """SELECT month, nullif(col, '') AS category, lang,
       CAST(nullif(trim(utc_offset), '') AS INTEGER) AS utc_offset,
       CAST(nullif(trim(hour), '') AS INTEGER) AS hour,
       CAST(count AS BIGINT) AS count
FROM archived_counts"""

_ARCHIVED_CUBE_CTE = f"""cube AS (
  SELECT month, category, lang, utc_offset, hour, CAST(sum(count) AS BIGINT) AS count
  FROM ({NORMALIZE_ARCHIVED_COUNTS.replace('FROM archived_counts', 'FROM (SELECT DISTINCT * FROM archived_counts)')})
  GROUP BY ALL
)"""

ARCHIVED_CUBE_MERGE = f"WITH {_ARCHIVED_CUBE_CTE} SELECT * FROM cube"
ARCHIVE_LANGUAGE_CATEGORY_REPORT = _language_report(_ARCHIVED_CUBE_CTE)
ARCHIVE_HOURLY_CATEGORY_REPORT = _hour_report(_ARCHIVED_CUBE_CTE)

COMBINED_LANGUAGE_CATEGORY_REPORT = _language_report(
    f"""{CUBE_CTES},
fresh AS (SELECT * FROM cube),
{_ARCHIVED_CUBE_CTE.replace('cube AS (', 'archived AS (', 1)},
both_cubes AS (SELECT * FROM fresh UNION ALL SELECT * FROM archived)"""
).replace("FROM cube GROUP BY", "FROM both_cubes GROUP BY")

STATUS_QUALITY_AUDIT = f"""WITH langs AS (SELECT DISTINCT lang FROM topic_terms),
s AS (SELECT *, lang IN (SELECT lang FROM langs) AS listed,
             {_HOUR} AS hour,
             epoch_us(ingest_ts) - timestamp_ms * 1000 AS delay_us
      FROM statuses),
t AS (SELECT count(*) - count(DISTINCT status_id) AS repeated_delivery,
             count(*) FILTER (WHERE text IS NULL) AS null_text,
             count(*) FILTER (WHERE regexp_full_match(text, '[ \\t\\r\\n]*')) AS empty_text,
             count(*) FILTER (WHERE lang IS NULL) AS null_lang,
             count(*) FILTER (WHERE lang IS NOT NULL AND NOT listed) AS lang_not_listed,
             count(*) FILTER (WHERE hour IS NULL) AS unreadable_hour,
             count(*) FILTER (WHERE "user" IS NULL) AS null_user,
             count(*) FILTER (WHERE "user".utc_offset IS NULL) AS null_offset,
             count(*) FILTER (WHERE delay_us > 3600000000) AS late_arrival
      FROM s)
SELECT c AS "check", CAST(v AS BIGINT) AS rows FROM t
UNPIVOT (v FOR c IN (repeated_delivery, null_text, empty_text, null_lang, lang_not_listed,
                      unreadable_hour, null_user, null_offset, late_arrival))"""

TOP_TERMS = f"""WITH {CUBE_CTES},
lt AS (SELECT DISTINCT lang, term FROM terms),
c AS (SELECT t.lang, t.token AS term, count(*) AS mentions FROM tokens t JOIN lt ON lt.lang = t.lang AND lt.term = t.token GROUP BY ALL),
r AS (SELECT lang, CAST(row_number() OVER (PARTITION BY lang ORDER BY mentions DESC, term ASC) AS INTEGER) AS rank, term, mentions FROM c)
SELECT * FROM r WHERE rank <= 10"""

AUTHOR_CONCENTRATION = f"""WITH {CUBE_CTES},
am AS (SELECT m.category, e.user_id, count(*) AS mentions FROM mentions m JOIN eligible e USING (status_id) GROUP BY ALL),
top AS (SELECT category, user_id, mentions,
               row_number() OVER (PARTITION BY category ORDER BY mentions DESC, user_id ASC) AS rn
        FROM am WHERE user_id IS NOT NULL),
agg AS (SELECT category, CAST(sum(mentions) AS BIGINT) AS mentions, count(user_id) AS authors FROM am GROUP BY category)
SELECT a.category, a.mentions, a.authors, t.user_id AS top_author_id,
       CAST(coalesce(t.mentions, 0) AS BIGINT) AS top_author_mentions,
       coalesce(t.mentions, 0) / a.mentions AS top_author_share
FROM agg a LEFT JOIN top t ON t.category = a.category AND t.rn = 1"""

TOP_AUTHORS_BY_MENTIONS = f"""WITH {CUBE_CTES},
m AS (SELECT e.user_id, count(*) AS mentions FROM mentions x JOIN eligible e USING (status_id)
      WHERE e.user_id IS NOT NULL GROUP BY e.user_id),
p AS (SELECT user_id, count(*) AS posts FROM eligible WHERE user_id IS NOT NULL GROUP BY user_id),
r AS (SELECT CAST(row_number() OVER (ORDER BY m.mentions DESC, m.user_id ASC) AS INTEGER) AS rank,
             m.user_id, CAST(m.mentions AS BIGINT) AS mentions, CAST(p.posts AS BIGINT) AS posts
      FROM m JOIN p USING (user_id))
SELECT * FROM r WHERE rank <= 10"""

LABEL_MENTIONS = f"""WITH {CUBE_CTES}
SELECT e.status_id,
       coalesce(string_agg(m.category, ',' ORDER BY CASE m.category WHEN 'coffee' THEN 1 WHEN 'tea' THEN 2
                WHEN 'healthy drink' THEN 3 WHEN 'soft drink' THEN 4 WHEN 'alcohol' THEN 5 ELSE 6 END, m.category), '') AS labels,
       CAST(count(m.category) AS INTEGER) AS n_labels
FROM eligible e LEFT JOIN mentions m USING (status_id) GROUP BY e.status_id"""

VALIDATE_STATUSES = f"""WITH langs AS (SELECT DISTINCT lang FROM topic_terms),
s AS (
  SELECT status_id, ingest_ts,
         list_filter([
           CASE WHEN regexp_full_match(text, '[ \\t\\r\\n]*') THEN 'empty_text' END,
           CASE WHEN lang IS NOT NULL AND lang NOT IN (SELECT lang FROM langs) THEN 'lang_not_listed' END,
           CASE WHEN lang IS NULL THEN 'null_lang' END,
           CASE WHEN text IS NULL THEN 'null_text' END,
           CASE WHEN "user" IS NULL THEN 'null_user' END,
           CASE WHEN ({_HOUR}) IS NULL THEN 'unreadable_hour' END
         ], lambda x: x IS NOT NULL) AS reasons
  FROM statuses
)
SELECT * FROM s WHERE len(reasons) > 0"""

NEAR_MISS_TOKENS = f"""WITH {CUBE_CTES},
lt AS (SELECT DISTINCT lang, term FROM terms),
unmatched AS (
  SELECT t.status_id, t.lang, t.token FROM tokens t
  WHERE NOT EXISTS (SELECT 1 FROM lt WHERE lt.lang = t.lang AND lt.term = t.token)
),
cleaned AS (
  SELECT status_id, lang,
         regexp_replace(regexp_replace(
           replace(replace(replace(nfc_normalize(token), chr(9), ''), chr(13), ''), chr(10), ''),
           '^#', ''), '[,.!?:;]+$', '') AS term
  FROM unmatched
)
SELECT c.lang, c.term, count(*) AS near_misses, count(DISTINCT c.status_id) AS posts
FROM cleaned c JOIN lt ON lt.lang = c.lang AND lt.term = c.term GROUP BY c.lang, c.term"""

LEXICON_AUDIT = """SELECT lang, term, list_sort(list_distinct(list(category))) AS categories, count(*) AS entries,
       count(*) > len(list_distinct(list(category))) AS repeated,
       len(list_distinct(list(category))) > 1 AS multi_category,
       contains(term, ' ') AS has_space,
       term <> lower(term) AS not_lowercase,
       regexp_matches(term, '[^\\p{L}]') AS has_non_letter
FROM topic_terms GROUP BY lang, term"""

WEEKDAY_CATEGORY_RATE = f"""WITH {CUBE_CTES},
wd AS (
  SELECT status_id,
         CAST((floor((epoch(strptime(substr(created_at, 5), '%b %d %H:%M:%S %z %Y')) + utc_offset) / 86400) + 3) % 7 + 1
              AS INTEGER) AS weekday
  FROM eligible
  WHERE utc_offset IS NOT NULL
    AND regexp_full_match(created_at, '[A-Z][a-z]{{2}} [A-Z][a-z]{{2}} [0-9]{{2}} [0-9]{{2}}:[0-9]{{2}}:[0-9]{{2}} [+-][0-9]{{4}} [0-9]{{4}}')
),
k AS (SELECT w.weekday, r.category, count(*) AS count FROM mention_rows r JOIN wd w USING (status_id) GROUP BY ALL),
v AS (SELECT weekday, CAST(sum(count) AS BIGINT) AS num FROM k GROUP BY weekday)
SELECT k.category, k.weekday, CAST(k.count AS BIGINT) AS count, v.num, k.count / v.num AS percentage
FROM k JOIN v USING (weekday) WHERE k.category IS NOT NULL"""

_CLIENT_LINK = "'(?s)<a[^>]*>(.*)</a>'"

CLIENT_CATEGORY_RATE = f"""WITH {CUBE_CTES},
clients AS (
  SELECT status_id, CASE WHEN regexp_full_match(source, {_CLIENT_LINK})
                         THEN regexp_extract(source, {_CLIENT_LINK}, 1) ELSE source END AS client
  FROM (SELECT status_id, arg_min(source, ingest_ts) AS source FROM statuses GROUP BY status_id)
),
cells AS (
  SELECT client, category, count(*) AS mentions FROM mention_rows JOIN clients USING (status_id) GROUP BY ALL
),
volumes AS (SELECT client, CAST(sum(mentions) AS BIGINT) AS volume FROM cells GROUP BY client)
SELECT client, category, mentions, volume, mentions / volume AS rate
FROM cells JOIN volumes USING (client) WHERE category IS NOT NULL"""

HASHTAG_ONLY_MENTIONS = f"""WITH {CUBE_CTES},
listed AS (
  SELECT status_id, unnest(hashtags) AS text
  FROM (SELECT status_id, arg_min({{'h': hashtags}}, ingest_ts).h AS hashtags FROM statuses GROUP BY status_id)
),
tags AS (
  SELECT status_id, {_LOWER_TEXT} AS tag FROM listed WHERE text IS NOT NULL
  UNION SELECT status_id, substr(token, 2) FROM tokens WHERE token LIKE '#%'
),
lang_terms AS (SELECT DISTINCT lang, term FROM terms),
used AS (SELECT DISTINCT t.status_id, l.lang, l.term FROM tokens t JOIN lang_terms l ON l.lang = t.lang AND l.term = t.token),
tagged AS (
  SELECT e.status_id, l.lang, l.term
  FROM eligible e JOIN tags USING (status_id) JOIN lang_terms l ON l.lang = e.lang AND l.term = tags.tag
),
only_tagged AS (SELECT * FROM tagged EXCEPT SELECT * FROM used)
SELECT o.lang, o.term, count(*) AS hashtag_only_posts,
       (SELECT count(*) FROM used u WHERE u.lang = o.lang AND u.term = o.term) AS token_posts
FROM only_tagged o GROUP BY o.lang, o.term"""
