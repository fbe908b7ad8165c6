"""Matching posts against the per-language term table.

A *mention* is a token equal to a term of the post's language, counted once
for every category that term is listed under; repeated tokens count again.
Each post carries ``hits``: one category name per mention, in text order.

Two physical strategies give identical results:

* **index lookup** (up to the broadcast bound): each language's terms are dealt
  by their hash onto shelves, small ``term -> categories`` maps.  This index is
  broadcast and attached to each delivery by a broadcast hash join on ``lang``; a
  token is looked up on its own shelf only, however many terms there are.  Hits
  are computed inside the scan stage, before the de-duplication shuffle, so post
  text never crosses that shuffle.
* **token join** (larger term tables): posts are de-duplicated first, their
  tokens exploded and hash-joined to the terms on ``(lang, term)``, and the
  hits gathered back per post.  The term side is broadcast only while it is
  under the broadcast bound; above it the join shuffles.

The choice is made from the measured size of the term table, never from
estimates.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from buzzcube import config
from buzzcube.functions.text import tokens, utc_hour
from buzzcube.operators.posts import first_deliveries, first_rows
from buzzcube.sources.terms import distinct_terms

# Label order of the published per-post labels; other categories follow in
# code-point order.
CATEGORY_ORDER = ("coffee", "tea", "healthy drink", "soft drink", "alcohol")


def _no_strings() -> Column:
    return F.array().cast("array<string>")


def language_number(lang: Column | str) -> Column:
    """A 64-bit number for a language code, so posts can cross a shuffle without the string.

    ``Lexicon.of`` checks that the numbers of its languages are distinct; when
    they are not, matching keeps the code itself.
    """
    return F.xxhash64(F.col(lang) if isinstance(lang, str) else lang)


def category_rank(c: Column) -> Column:
    """Position of a category in ``CATEGORY_ORDER``; unknown ones after all of them."""
    pos = F.array_position(F.array(*[F.lit(x) for x in CATEGORY_ORDER]), c)
    return F.when(pos > 0, pos).otherwise(F.lit(len(CATEGORY_ORDER) + 1))


def _compare_categories(a: Column, b: Column) -> Column:
    ra, rb = category_rank(a), category_rank(b)
    return (
        F.when(ra < rb, -1)
        .when(ra > rb, 1)
        .when(a < b, -1)
        .when(a > b, 1)
        .otherwise(0)
    )


def sort_categories(arr: Column) -> Column:
    """Sort category names in label order (fixed order first, then code points)."""
    return F.array_sort(arr, _compare_categories)


@dataclass
class Lexicon:
    """A term table with its measured size and the strategy that size allows."""

    terms: DataFrame
    n_terms: int
    n_languages: int
    max_terms_per_language: int
    language_numbers_unique: bool = False

    @classmethod
    def of(cls, terms: DataFrame) -> Lexicon:
        """Measure a term table (one small aggregation job) and wrap it."""
        t = distinct_terms(terms)
        per_lang = t.groupBy("lang").agg(F.countDistinct("term").alias("n_terms"), F.count(F.lit(1)).alias("n"))
        row = per_lang.agg(
            F.coalesce(F.sum("n"), F.lit(0)).alias("rows"),
            F.count(F.lit(1)).alias("langs"),
            F.coalesce(F.max("n_terms"), F.lit(0)).alias("max_terms"),
            F.count_distinct(language_number("lang")).alias("numbers"),
        ).first()
        langs = int(row["langs"])
        return cls(t, int(row["rows"]), langs, int(row["max_terms"]), int(row["numbers"]) == langs)

    @property
    def broadcastable(self) -> bool:
        return self.n_terms <= config.MAX_BROADCAST_TERMS

    @property
    def uses_map_lookup(self) -> bool:
        return self.broadcastable

    def languages(self) -> DataFrame:
        """The distinct languages of the table, broadcast when their count allows."""
        langs = self.terms.select("lang").distinct()
        return F.broadcast(langs) if self.n_languages <= config.MAX_BROADCAST_ROWS else langs

    def term_categories(self) -> DataFrame:
        """One row per (lang, term) with its categories in label order."""
        t = self.terms.groupBy("lang", "term").agg(F.collect_set("category").alias("categories"))
        t = t.withColumn("categories", sort_categories(F.col("categories")))
        return F.broadcast(t) if self.broadcastable else t

    def language_maps(self) -> DataFrame:
        """One row per language: ``term_map``, the index of its terms with their categories
        in label order, and ``lang_id``, its number (see ``language_number``)."""
        t = self.terms.groupBy("lang", "term").agg(F.collect_set("category").alias("categories"))
        maps = shelved(t.withColumn("categories", sort_categories(F.col("categories"))), "term", "categories")
        maps = maps.withColumn("lang_id", language_number("lang"))
        return F.broadcast(maps) if self.broadcastable else maps

    def language_ids(self) -> DataFrame:
        """(lang_id, lang) with the numbers ``language_maps`` uses."""
        return self.languages().withColumn("lang_id", language_number("lang"))


def shelved(rows: DataFrame, key: str, value: str) -> DataFrame:
    """An index per language, ``lang, term_map``, of rows with unique (lang, key).

    The index is an array of small maps.  A key lies in the one that its hash
    names (see ``shelf``); a language with few keys has a single map.
    """
    counted = rows.groupBy("lang").agg(F.count(F.lit(1)).alias("n"))
    shelves = F.when(F.col("n") > config.MAX_SINGLE_MAP_TERMS, F.ceil(F.col("n") / config.TERMS_PER_SHELF)).otherwise(1)
    sized = counted.select("lang", shelves.cast("int").alias("shelves"))
    entry = F.struct(F.col(key).alias("key"), F.col(value).alias("value"))
    dealt = rows.join(sized, "lang").groupBy("lang", F.pmod(F.xxhash64(key), F.col("shelves")).cast("int").alias("shelf")).agg(
        F.collect_list(entry).alias("entries")
    )
    places = sized.select("lang", F.explode(F.sequence(F.lit(0), F.col("shelves") - 1)).alias("shelf"))
    filled = places.join(dealt, ["lang", "shelf"], "left").groupBy("lang").agg(F.array_sort(F.collect_list(F.struct("shelf", "entries"))).alias("filled"))
    nothing = F.array().cast(dealt.schema["entries"].dataType)
    return filled.select("lang", F.transform("filled", lambda s: F.map_from_entries(F.coalesce(s["entries"], nothing))).alias("term_map"))


def shelf(term_map: Column, key: Column) -> Column:
    """The small map of an index that holds ``key``, if any does."""
    return F.get(term_map, F.pmod(F.xxhash64(key), F.size(term_map)).cast("int"))


def look_up(toks: Column, term_map: Column, found: Column, otherwise: Column | None = None) -> Column:
    """``found``, evaluated only for posts that may hold a key of the index; else ``otherwise``, an empty array by default.

    Most posts mention nothing.  For a single small map, a compiled hash-set test
    of all tokens runs before the per-token lambdas, which Spark interprets.
    """
    shares = F.arrays_overlap(toks, F.map_keys(F.get(term_map, F.lit(0))))
    return F.when(F.size(term_map) > 1, found).when(shares, found).otherwise(_no_strings() if otherwise is None else otherwise)


def map_hits(toks: Column, term_map: Column, otherwise: Column | None = None) -> Column:
    """One category per mention, in token order, from a language's index of terms.

    Most posts without a mention get ``otherwise`` (see ``look_up``).  A null there keeps
    rows small, where testing the size of the result would match every post twice.
    """
    found = F.filter(toks, lambda t: F.map_contains_key(shelf(term_map, t), t))
    return look_up(toks, term_map, F.flatten(F.transform(found, lambda t: shelf(term_map, t)[t])), otherwise)


def matched_terms(toks: Column, term_map: Column) -> Column:
    """The tokens that equal a term of the index, in text order, repeats kept."""
    return look_up(toks, term_map, F.filter(toks, lambda t: F.map_contains_key(shelf(term_map, t), t)))


def matched_posts(
    rows: DataFrame,
    lexicon: Lexicon,
    extra: Sequence[Column | str] = (),
    keep_text: bool = False,
    arrival: str = "ingest_ts",
    tiebreak: str | None = None,
    utc_offset: Column | str = "user.utc_offset",
    keep_terms: bool = False,
    token_columns: Mapping[str, Callable[[Column, Column], Column]] | None = None,
) -> DataFrame:
    """Eligible posts, one per ``status_id`` (first arrival), with their mentions.

    ``rows`` holds deliveries (landed statuses by default, or parsed feed
    lines with ``arrival="received_ts", tiebreak="line_id", utc_offset="utc_offset"``).
    A post is eligible when the ``lang`` of its first arrival equals, exactly
    and case-sensitively, a language of the term table.  Output columns:
    ``status_id``, ``arrival``, ``lang``, ``utc_offset``, ``hour``, ``hits``,
    the ``extra`` columns, ``text`` when ``keep_text``, ``terms`` (the
    matching tokens) when ``keep_terms``, and one column per entry of
    ``token_columns``: ``f(tokens, term_map)`` evaluated on each delivery in
    the scan stage (index lookup only), so small per-post token lists cross
    the de-duplication shuffle instead of the text.
    """
    token_columns = dict(token_columns or {})
    if token_columns and not lexicon.uses_map_lookup:
        raise ValueError("token_columns need the index lookup; use the post text for large term tables")
    extra_cols = [F.col(c) if isinstance(c, str) else c for c in extra]
    offset_col = F.col(utc_offset) if isinstance(utc_offset, str) else utc_offset
    order_cols = [arrival] + ([tiebreak] if tiebreak else [])
    base = rows.select(
        "status_id",
        *order_cols,
        "lang",
        "text",
        offset_col.alias("utc_offset"),
        utc_hour("created_at").alias("hour"),
        *extra_cols,
    )
    fixed = {"status_id", "lang", "text", "utc_offset", "hour", *order_cols}
    extra_names = [c for c in base.columns if c not in fixed]
    text_cols = ["text"] if keep_text else []
    order = F.struct(*order_cols) if tiebreak else F.col(arrival)
    if lexicon.uses_map_lookup:
        # Shuffle-lean payload: the language travels as its small number (null
        # when it has no terms) and a delivery without a mention carries null
        # hits; both are restored after the shuffle.
        hits = map_hits(tokens("text"), F.col("term_map"), otherwise=F.lit(None))
        numbered = lexicon.language_numbers_unique
        lang_key = "lang_id" if numbered else "lang"
        tagged = base.join(lexicon.language_maps(), "lang", "left").select(
            "status_id",
            *order_cols,
            F.when(F.col("term_map").isNotNull(), F.col(lang_key)).alias(lang_key),
            "utc_offset",
            "hour",
            hits.alias("hits"),
            *text_cols,
            *([matched_terms(tokens("text"), F.col("term_map")).alias("terms")] if keep_terms else []),
            *[fn(tokens("text"), F.col("term_map")).alias(name) for name, fn in token_columns.items()],
            *extra_names,
        )
        term_cols = (["terms"] if keep_terms else []) + list(token_columns)
        cols = [arrival, lang_key, "utc_offset", "hour", "hits", *text_cols, *term_cols, *extra_names]
        posts = first_rows(tagged, "status_id", order, cols).where(F.col(lang_key).isNotNull())
        if numbered:
            posts = posts.join(lexicon.language_ids(), "lang_id")
        posts = posts.withColumn("hits", F.coalesce("hits", _no_strings()))
        return posts.select("status_id", arrival, "lang", "utc_offset", "hour", "hits", *text_cols, *term_cols, *extra_names)

    posts = first_rows(base, "status_id", order, [arrival, "lang", "text", "utc_offset", "hour", *extra_names])
    posts = posts.join(lexicon.languages(), "lang", "left_semi")
    hits = join_hits(posts.select("status_id", "lang", "text"), lexicon)
    out = posts.join(hits, "status_id", "left").withColumn("hits", F.coalesce("hits", _no_strings()))
    term_cols = []
    if keep_terms:
        found = join_terms(posts.select("status_id", "lang", "text"), lexicon)
        out = out.join(found, "status_id", "left").withColumn("terms", F.coalesce("terms", _no_strings()))
        term_cols = ["terms"]
    return out.select("status_id", arrival, "lang", "utc_offset", "hour", "hits", *text_cols, *term_cols, *extra_names)


def eligible_posts(statuses: DataFrame, lexicon: Lexicon, columns: Sequence[Column | str] = ()) -> DataFrame:
    """First deliveries whose ``lang`` is exactly a language of the term table.

    Output: ``status_id``, ``ingest_ts``, ``lang`` and ``columns``.
    """
    posts = first_deliveries(statuses, ["lang", *columns])
    return posts.join(lexicon.languages(), "lang", "left_semi")


def join_hits(posts: DataFrame, lexicon: Lexicon) -> DataFrame:
    """Hits of posts with unique ``status_id`` by exploding tokens and joining terms.

    Returns ``status_id``, ``hits`` for posts with at least one mention.
    """
    toks = posts.select("status_id", "lang", F.posexplode(tokens("text")).alias("pos", "term"))
    found = toks.join(lexicon.term_categories(), ["lang", "term"])
    gathered = found.groupBy("status_id").agg(F.array_sort(F.collect_list(F.struct("pos", "categories"))).alias("m"))
    return gathered.select("status_id", F.flatten(F.transform("m", lambda x: x["categories"])).alias("hits"))


def join_terms(posts: DataFrame, lexicon: Lexicon) -> DataFrame:
    """Matching tokens of posts with unique ``status_id`` via the token join (large term tables)."""
    toks = posts.select("status_id", "lang", F.posexplode(tokens("text")).alias("pos", "term"))
    found = toks.join(lexicon.term_categories().select("lang", "term"), ["lang", "term"])
    gathered = found.groupBy("status_id").agg(F.array_sort(F.collect_list(F.struct("pos", "term"))).alias("m"))
    return gathered.select("status_id", F.transform("m", lambda x: x["term"]).alias("terms"))


def mention_counts(hits: Column) -> Column:
    """``map<category, int>`` of mention counts from a hits array; empty when none."""
    distinct = F.array_distinct(hits)
    entries = F.transform(distinct, lambda c: F.struct(c.alias("key"), F.size(F.filter(hits, lambda h: h == c)).alias("value")))
    return F.map_from_entries(entries)


def labels(hits: Column) -> Column:
    """The comma-joined labels, one per mention, in label order; '' when none."""
    return F.array_join(sort_categories(hits), ",")
