"""``mention_counts(text, lang)``: the per-post matcher as a SQL function.

Plain SQL can then count mentions, e.g.
``SELECT status_id, mention_counts(text, lang) FROM posts``.
The function looks the post's language up in a view of per-language term
indexes; Spark turns that lookup into a broadcast hash join (the view is
size-checked and broadcast-hinted), so calling it over a large table never
shuffles the posts.
"""

from __future__ import annotations

from pyspark.sql import SparkSession

from buzzcube.operators.matching import Lexicon

LEXICON_VIEW = "buzzcube_lexicon_maps"

_FUNCTIONS = [
    f"""CREATE OR REPLACE TEMPORARY FUNCTION buzzcube_term_map(lng STRING)
        RETURNS ARRAY<MAP<STRING, ARRAY<STRING>>>
        RETURN (SELECT m.term_map FROM {LEXICON_VIEW} m WHERE m.lang = lng)""",
    """CREATE OR REPLACE TEMPORARY FUNCTION buzzcube_hits(toks ARRAY<STRING>, tm ARRAY<MAP<STRING, ARRAY<STRING>>>)
        RETURNS ARRAY<STRING>
        RETURN CASE WHEN size(tm) > 1 OR arrays_overlap(toks, map_keys(get(tm, 0)))
                    THEN flatten(transform(
                        filter(toks, t -> map_contains_key(get(tm, CAST(pmod(xxhash64(t), size(tm)) AS INT)), t)),
                        t -> get(tm, CAST(pmod(xxhash64(t), size(tm)) AS INT))[t]))
                    ELSE array() END""",
    """CREATE OR REPLACE TEMPORARY FUNCTION buzzcube_counts(h ARRAY<STRING>)
        RETURNS MAP<STRING, INT>
        RETURN map_from_entries(transform(array_distinct(h), c -> struct(c, size(filter(h, x -> x = c)))))""",
    """CREATE OR REPLACE TEMPORARY FUNCTION mention_counts(txt STRING, lng STRING)
        RETURNS MAP<STRING, INT>
        RETURN buzzcube_counts(buzzcube_hits(split(lower(txt), ' ', -1), buzzcube_term_map(lng)))""",
]


# Mention counts of every eligible post, in plain SQL over a statuses view:
# each delivery is counted where it is read, then the first delivery of each
# status is kept and posts in languages without terms are dropped.
MENTION_COUNTS_PER_POST = """
WITH deliveries AS (
  SELECT status_id, ingest_ts, lang, mention_counts(text, lang) AS mentions FROM {statuses}
),
firsts AS (
  SELECT status_id, min_by(named_struct('lang', lang, 'mentions', mentions), ingest_ts) AS p
  FROM deliveries GROUP BY status_id
)
SELECT status_id, p.mentions AS mentions FROM firsts
WHERE p.lang IN (SELECT lang FROM {lexicon})
"""


def register_mention_counts(spark: SparkSession, lexicon: Lexicon) -> None:
    """Register ``mention_counts(text, lang)`` (and its helpers) in this session.

    Null text, or a language without terms, gives an empty map; categories
    without a mention are absent.  Any term table works.
    """
    lexicon.language_maps().createOrReplaceTempView(LEXICON_VIEW)
    for statement in _FUNCTIONS:
        spark.sql(statement)
