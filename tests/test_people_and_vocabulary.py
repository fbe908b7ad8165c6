"""Analyses of people, days and words against plain computations over all posts."""

import math
from collections import Counter, defaultdict
from datetime import UTC, datetime, timedelta
from statistics import mean, stdev

import pytest
from pyspark.sql import functions as F

from buzzcube import config
from buzzcube.operators import people, trends, vocabulary
from buzzcube.plans import deletions, queries
from buzzcube.sources import feed, sinks, tables
from tests.helpers import bag


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def folder(request, data_root):
    return f"{data_root}/{request.param}"


@pytest.fixture(scope="module")
def posts(spark, folder):
    """First deliveries in an eligible language, each with its tokens and mentions; and the term table."""
    terms = defaultdict(lambda: defaultdict(set))
    for r in tables.topic_terms(spark, folder).collect():
        terms[r.lang][r.term].add(r.category)
    first = {}
    for r in tables.statuses(spark, folder).select("status_id", "ingest_ts", "timestamp_ms", "lang", "text", "user.id").collect():
        if r.status_id not in first or r.ingest_ts < first[r.status_id].ingest_ts:
            first[r.status_id] = r
    found = []
    for r in first.values():
        if r.lang in terms:
            words = [] if r.text is None else r.text.lower().split(" ")
            found.append((r, words, [c for w in words for c in terms[r.lang].get(w, ())]))
    return found, terms, first.values()


def _approx(rows, digits=9):
    return {tuple(round(v, digits) if isinstance(v, float) else v for v in r) for r in rows}


def test_favourite_category(spark, folder, posts):
    mentions = defaultdict(Counter)
    for r, _, hits in posts[0]:
        if r.id is not None:
            mentions[r.lang, r.id].update(hits)
    votes, voters = defaultdict(Counter), Counter()
    for (lang, _), own in mentions.items():
        if own:
            voters[lang] += 1
            votes[lang].update(c for c, n in own.items() if n == max(own.values()))
    expected = {(lang, c, n, voters[lang], n / voters[lang], 1 + sum(m > n for m in own.values())) for lang, own in votes.items() for c, n in own.items()}
    assert _approx(queries.favourite_category_by_language(spark, folder).collect()) == _approx(expected)


def test_return_rate(spark, folder, posts):
    months = defaultdict(set)
    for r, _, hits in posts[0]:
        for c in set(hits) if r.id is not None else ():
            months[c, r.id].add(r.ingest_ts.year * 12 + r.ingest_ts.month - 1)
    later = Counter((c, min(m), x - min(m)) for (c, _), m in months.items() for x in m)
    expected = {(c, f"{f // 12:04d}-{f % 12 + 1:02d}", d, later[c, f, 0], n, n / later[c, f, 0]) for (c, f, d), n in later.items()}
    assert _approx(queries.author_return_rate(spark, folder).collect()) == _approx(expected)


def test_term_affinity(spark, folder, posts):
    used = defaultdict(set)
    for r, words, _ in posts[0]:
        if r.id is not None:
            used[r.lang, r.id].update(w for w in words if w in posts[1][r.lang])
    single, both, everyone = Counter(), Counter(), Counter()
    for (lang, _), own in used.items():
        everyone[lang] += bool(own)
        single.update((lang, a) for a in own)
        both.update((lang, a, b) for a in own for b in own if a < b)
    expected = {(lang, a, b, single[lang, a], single[lang, b], n, everyone[lang], n * everyone[lang] / (single[lang, a] * single[lang, b])) for (lang, a, b), n in both.items()}
    assert _approx(queries.term_affinity(spark, folder).collect()) == _approx(expected)


def test_confidence(spark, folder, posts):
    units = defaultdict(lambda: defaultdict(Counter))
    for r, _, hits in posts[0]:
        units[r.lang][r.id if r.id is not None else ("post", r.status_id)].update(hits or [None])
    expected = {}
    for lang, own in units.items():
        volume, n = sum(c.total() for c in own.values()), len(own)
        for category in {c for y in own.values() for c in y if c is not None}:
            p = sum(y[category] for y in own.values()) / volume
            squares = sum((y[category] - p * y.total()) ** 2 for y in own.values())
            error = math.sqrt(n / (n - 1) * squares) / volume if n > 1 else None
            expected[lang, category] = (p, n, error, error and 1.96 * error)
    found = {(r.lang, r.category): tuple(r)[2:] for r in queries.language_category_confidence(spark, folder).collect()}
    assert found.keys() == expected.keys()
    assert all(a == b if b is None else math.isclose(a, b, rel_tol=1e-6, abs_tol=1e-9) for k in found for a, b in zip(found[k], expected[k]))


def test_reshares(spark, folder, posts):
    latest = {}
    for r in tables.statuses(spark, folder).select("status_id", "ingest_ts", "retweet_count").collect():
        latest[r.status_id] = max(latest.get(r.status_id, (r.ingest_ts, 0)), (r.ingest_ts, r.retweet_count))
    groups = defaultdict(list)
    for r, _, hits in posts[0]:
        for c in set(hits) or [None]:
            groups[r.lang, c].append(latest[r.status_id][1])
    least = lambda own, percent: sorted(own)[-(-len(own) * percent // 100) - 1]
    expected = {(*k, len(v), sum(v) / len(v), least(v, 50), least(v, 90)) for k, v in groups.items()}
    assert _approx(queries.reshares_by_category(spark, folder).collect()) == _approx(expected)


def test_reports_from_a_stored_cube(spark, folder):
    """A report gives the same rows from stored counts, and then reads no posts."""
    stored = queries.monthly_mention_cube(spark, folder)
    for report in (queries.language_rate_report, queries.monthly_category_trend, queries.daily_profile):
        assert bag(report(spark, folder).collect()) == bag(report(spark, "nowhere", cube=stored).collect())


def _bursts(times, gap):
    times, found = sorted(times), []
    for k, t in enumerate(times):
        if k and t - times[k - 1] <= gap:
            found[-1].append(t)
        else:
            found.append([t])
    return len(times), len(found), max(map(len, found)), max(b[-1] - b[0] for b in found)


def test_posting_bursts(spark, folder, posts):
    times = defaultdict(list)
    for r in posts[2]:
        if r.id is not None and r.timestamp_ms is not None:
            times[r.id].append(r.timestamp_ms)
    expected = {(i, *_bursts(t, 1_800_000)) for i, t in times.items()}
    assert {tuple(r) for r in queries.author_posting_bursts(spark, folder).collect()} == expected


def test_bursts_over_midnight_and_at_the_ends_of_time(spark):
    """Made-up posting times: bursts that last for days, exact gaps, and the smallest and largest numbers."""
    day, low, high = people.DAY_MS, -(1 << 63), (1 << 63) - 1
    times = {1: [k * 600_000 for k in range(-300, 400)], 2: [day - 5, day + 5, 2 * day, 2 * day + 1_800_000, 2 * day + 3_600_001],
             3: [low, low + 1, high - 1, high, 0], 4: [7], 5: [7, 7, None], 6: [100 * k for k in range(50)] + [day * 3 + 100 * k for k in range(9)]}
    table = spark.createDataFrame([(i, t) for i, own in times.items() for t in own] + [(None, 5)], "user_id long, timestamp_ms long")
    expected = {(i, *_bursts([t for t in own if t is not None], 1_800_000)) for i, own in times.items()}
    assert {tuple(r) for r in people.author_posting_bursts(table).collect()} == expected


def test_posts_of_a_busy_author_merge_before_they_meet(spark):
    """Made-up posts, ten a second for a day: what is sorted and held per author is spans, not posts."""
    busy = spark.range(0, people.DAY_MS, 100, 4).selectExpr("1L AS user_id", "id AS timestamp_ms")
    bursts = people.author_posting_bursts(busy)
    assert [tuple(r) for r in bursts.collect()] == [(1, people.DAY_MS // 100, 1, people.DAY_MS // 100, people.DAY_MS - 100)]
    plan = bursts._jdf.queryExecution().sparkPlan().toString()
    # Plans are printed from the last step to the first.
    assert 0 < plan.rfind("Window [") < plan.find("partial_min(timestamp_ms")


def _spikes(days, categories):
    """``days``: mentions by category and posts without any, for each day with posts."""
    found, ordered = {}, sorted(days)
    for c in categories:
        volume = {d: sum(days[d].values()) for d in ordered}
        rate = [days[d][c] / volume[d] for d in ordered]
        for k in range(28, len(ordered)):
            base = rate[k - 28 : k]
            score = (rate[k] - mean(base)) / stdev(base) if min(base) < max(base) else None
            found[ordered[k], c] = (days[ordered[k]][c], volume[ordered[k]], rate[k], mean(base), score, score is not None and score >= 3)
    return found


def _same_spikes(rows, expected):
    got = {(r.day, r.category): tuple(r)[2:] for r in rows}
    assert got.keys() == expected.keys()
    for key, values in expected.items():
        assert all(a == b if b is None or isinstance(b, (int, bool)) else math.isclose(a, b, rel_tol=1e-6, abs_tol=1e-9) for a, b in zip(got[key], values)), key


def test_spike_days(spark, folder, posts):
    days = defaultdict(Counter)
    for r, _, hits in posts[0]:
        if r.timestamp_ms is not None and trends.FIRST_MS <= r.timestamp_ms <= trends.LAST_MS:
            days[(datetime(1970, 1, 1, tzinfo=UTC) + timedelta(milliseconds=r.timestamp_ms)).date()].update(hits or [None])
    categories = {c for own in posts[1].values() for found in own.values() for c in found}
    _same_spikes(queries.category_spike_days(spark, folder).collect(), _spikes(days, categories))


def test_spikes_skip_days_without_posts(spark):
    """Made-up days: equal baselines, a day without mentions, skipped days and one clear spike."""
    start, rows, days = datetime(2015, 1, 1).date(), [], {}
    for k in range(40):
        day = start + timedelta(days=k + 10 * (k > 20))
        n = {33: 9, 35: 0}.get(k, 2 + (k > 28 and k % 2))
        days[day] = Counter({"tea": n, None: 10})
        rows += [(day, ["tea"])] * n + [(day, [])] * 10
    table = spark.createDataFrame([*rows, (None, ["tea"])], "day date, hits array<string>")
    found = trends.category_spike_days(table, ["tea", "coffee"]).collect()
    _same_spikes(found, _spikes(days, ["tea", "coffee"]))
    assert any(r.spike for r in found) and any(r.score is None for r in found)
    assert trends.category_spike_days(table.limit(0), ["tea"]).count() == 0


@pytest.mark.parametrize("large", [False, True])
def test_suggested_terms(spark, folder, posts, monkeypatch, large):
    if large:
        monkeypatch.setattr(config, "MAX_BROADCAST_TERMS", 0)
    n, a, b, ab = Counter(), Counter(), Counter(), Counter()
    for r, words, hits in posts[0]:
        words, hits = {w for w in words if w and w not in posts[1][r.lang]}, set(hits)
        n[r.lang] += 1
        a.update((r.lang, c) for c in hits)
        b.update((r.lang, w) for w in words)
        ab.update((r.lang, c, w) for c in hits for w in words)
    ranked = defaultdict(list)
    for (lang, c, w), both in ab.items():
        whole, matched, word = n[lang], a[lang, c], b[lang, w]
        cells = [(both, word, matched), (word - both, word, whole - matched), (matched - both, whole - word, matched), (whole - word - matched + both, whole - word, whole - matched)]
        score = 2 * sum(o * math.log(o * whole / (row * column)) for o, row, column in cells if o)
        if both * whole > matched * word and score >= 3.84:
            ranked[lang, c].append((-round(score, 7), w, word, both))
    expected = {(*key, k, w, word, both, -score) for key, own in ranked.items() for k, (score, w, word, both) in enumerate(sorted(own)[:20], 1)}
    assert _approx(queries.suggest_terms(spark, folder).collect(), 7) == expected


def test_phrases(spark, folder, posts):
    expected = {(lang, t): [0, 0, 0] for lang, own in posts[1].items() for t in own if " " in t}
    for r, words, hits in posts[0]:
        for (lang, phrase), row in expected.items():
            parts = phrase.split(" ")
            n = sum(words[k : k + len(parts)] == parts for k in range(len(words))) if lang == r.lang else 0
            row[0], row[1], row[2] = row[0] + n, row[1] + (n > 0), row[2] + (n > 0 and not hits)
    assert {tuple(r) for r in queries.phrase_mentions(spark, folder).collect()} == {(*k, *v) for k, v in expected.items()}


def test_overlapping_phrases(spark):
    """Made-up phrases that overlap, repeat and contain each other; many more fill the index."""
    listed = ["a a", "a a b", "b a", "a  b", *(f"a{k} x" for k in range(900))]
    terms = spark.createDataFrame([("en", p) for p in listed], "lang string, phrase string")
    texts = ["a a a b a", "a  b", "a\ta b", "A A, a a", None, "a", "a7 x a899 x"]
    table = spark.createDataFrame([("en", t) for t in texts] + [("fr", "a a")], "lang string, text string")
    found = table.join(vocabulary.phrase_index(terms), "lang", "left").select("lang", vocabulary.found_phrases("text", "phrase_map").alias("found"), F.expr("cast(array() as array<string>)").alias("hits"))
    got = {r.phrase: tuple(r)[2:] for r in vocabulary.phrase_mentions(found, terms).where("posts > 0").collect()}
    assert got == {"a a": (3, 2, 2), "a a b": (1, 1, 1), "b a": (1, 1, 1), "a  b": (1, 1, 1), "a7 x": (1, 1, 1), "a899 x": (1, 1, 1)}


def test_deletion_notices(spark, folder):
    """Withdrawn posts leave store and counts as if they had never come; a second run changes nothing."""
    lines = tables.status_lines(spark, folder)
    lex = queries._lexicon(spark, folder)
    known = [r.status_id for r in feed.ingest_status_lines(lines).orderBy("status_id").limit(40).collect()]
    # Notices made up for this test: they name landed posts, before and after their arrival, or no post at all.
    notices = [(-k, "f", datetime(2015, 1 + k % 9, 2), '{"delete": {"status": {"id": %d, "user_id": 1}}}' % i) for k, i in enumerate([*known, *known[:5], 1, 2], 1)]
    notices += [(-99 - k, "f", datetime(2015, 5, 1), line) for k, line in enumerate(['{"delete": {}}', '{"delete": {"status": {"id": "7"}}}', '{"delete": 1'])]
    classified = feed.classify_lines(lines.union(spark.createDataFrame(notices, lines.schema)))
    path = config.new_run_dir(spark, "test_deletions")
    deletions.land(spark, classified, lex, path)
    named = feed.deletion_notices(classified).cache()
    deletions.withdraw(spark, named, lex, path)
    stored = [bag(deletions.landed_posts(spark, path).collect()), bag(sinks.read_published_cube(spark, path).collect())]
    report = bag(deletions.account(spark, named, path).collect())
    deletions.withdraw(spark, named, lex, path)
    assert [bag(deletions.landed_posts(spark, path).collect()), bag(sinks.read_published_cube(spark, path).collect())] == stored
    assert bag(deletions.account(spark, named, path).collect()) == report

    without = config.new_run_dir(spark, "test_deletions")
    kept = classified.join(named.select(F.col("status_id").alias("gone")), F.col("parsed.id") == F.col("gone"), "left_anti")
    deletions.land(spark, kept, lex, without)
    assert [bag(deletions.landed_posts(spark, without).collect()), bag(sinks.read_published_cube(spark, without).collect())] == stored
    rows = {r[0]: r for r in report}
    assert all(rows[i][3] for i in known) and not rows[1][3] and not rows[2][3] and 7 not in rows
    assert rows[known[0]][1] == 2 and sum(r[4] for r in report) > 0
    assert queries.apply_deletion_notices(spark, folder).columns == ["status_id", "notices", "first_notice_ts", "landed", "mentions_withdrawn"]


def test_absurd_posting_times(spark, data_root):
    """Posting times made up for this test: far future, beyond any calendar, and the smallest number."""
    statuses = tables.statuses(spark, f"{data_root}/sf0.001").limit(8)
    odd = [10**17, 9 * 10**18, -(1 << 63), -(10**14)]
    at = F.element_at(F.array(*map(F.lit, odd)), (F.pmod(F.monotonically_increasing_id(), F.lit(4)) + 1).cast("int"))
    broken = statuses.withColumn("timestamp_ms", at)
    from buzzcube.operators import quality

    assert sum(r.posts for r in quality.late_arrival_report(broken).collect()) == broken.select("status_id").distinct().count()
    posted = broken.select(trends.posting_day("timestamp_ms").alias("day"))
    assert posted.where("day is not null").count() == 0
