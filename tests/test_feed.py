"""Feed-line parsing against a brute-force reading with Python's json module."""

import json
import re

from buzzcube.sources import feed, tables
from buzzcube.schemas import STATUS_LINES


def _reason(line):
    if line is None or re.fullmatch(r"[ \t\r\n]*", line):
        return "empty"
    try:
        obj = json.loads(line)
    except ValueError:
        return "malformed"
    if not isinstance(obj, dict):
        return "malformed"
    if "delete" in obj:
        return "delete"
    if "limit" in obj:
        return "limit"
    i = obj.get("id")
    if not isinstance(i, int) or isinstance(i, bool) or not (-(2**63) <= i < 2**63):
        return "no_id"
    return None


def _as_int(v, bits):
    if isinstance(v, bool):
        return None
    if isinstance(v, int):
        return v
    if isinstance(v, str) and re.fullmatch(r"\s*[+-]?[0-9]+\s*", v):
        n = int(v)
        return n if -(2 ** (bits - 1)) <= n < 2 ** (bits - 1) else None
    return None


def test_reasons_on_made_up_lines(spark):
    # Made-up feed lines, one per kind of fault.
    lines = [
        (1, "f", None, '{"id": 5, "text": "a", "user": {"id": 1, "utc_offset": "3600"}}'),
        (2, "f", None, ""),
        (3, "f", None, " \t "),
        (4, "f", None, '{"id": 6'),
        (5, "f", None, '{"id": 7} trailing'),
        (6, "f", None, '{"a": 1}{"b": 2}'),
        (7, "f", None, '{"delete": {"status": {"id": 1}}}'),
        (8, "f", None, '{"limit": {"track": 3}, "id": 9}'),
        (9, "f", None, '{"id": "10"}'),
        (10, "f", None, '{"id": 1.5}'),
        (11, "f", None, "[1, 2]"),
        (12, "f", None, '{"id": 12, "user": {"id": 2, "utc_offset": "abc"}}'),
    ]
    df = spark.createDataFrame(lines, STATUS_LINES)
    got = {r.line_id: r.reason for r in feed.classify_lines(df).collect()}
    assert got == {1: None, 2: "empty", 3: "empty", 4: "malformed", 5: "malformed", 6: "malformed",
                   7: "delete", 8: "limit", 9: "no_id", 10: "no_id", 11: "malformed", 12: None}
    rows = {r.status_id: r for r in feed.status_rows(feed.classify_lines(df)).collect()}
    assert rows[5].utc_offset == 3600 and rows[12].utc_offset is None


def test_feed_matches_brute_force(spark, odd_dir, sf001):
    for folder in (sf001, odd_dir):
        lines = tables.status_lines(spark, folder)
        local = lines.collect()
        want_q = {r.line_id: _reason(r.line) for r in local}
        got_q = {r.line_id: r.reason for r in feed.quarantine(feed.classify_lines(lines)).collect()}
        assert got_q == {k: v for k, v in want_q.items() if v is not None}

        firsts = {}
        for r in sorted(local, key=lambda r: (r.received_ts, r.line_id)):
            if want_q[r.line_id] is None:
                obj = json.loads(r.line)
                firsts.setdefault(obj["id"], (r, obj))
        got = {r.status_id: r for r in feed.ingest_status_lines(lines).collect()}
        assert set(got) == set(firsts)
        for sid, (r, obj) in firsts.items():
            g = got[sid]
            user = obj.get("user") or {}
            assert (g.text, g.lang, g.created_at, g.file_name) == (obj.get("text"), obj.get("lang"), obj.get("created_at"), r.file_name)
            assert g.user_id == (user.get("id") if isinstance(user, dict) else None)
            assert g.utc_offset == (_as_int(user.get("utc_offset"), 32) if isinstance(user, dict) else None)
            assert g.timestamp_ms == _as_int(obj.get("timestamp_ms"), 64)


def test_gzipped_feed_files_round_trip(spark):
    import gzip
    import os

    from buzzcube import config

    root = config.new_run_dir(spark, "test_feed_files")
    local = root.removeprefix("file:")
    # Made-up feed lines in two daily files of April and one of May.
    days = {
        "2015-04-01": ['{"id": 1, "text": "tea", "lang": "en", "user": {"id": 5, "utc_offset": "3600"}}', '{"delete": {}}'],
        "2015-04-02": ['{"id": 1, "text": "tea", "lang": "en", "user": {"id": 5, "utc_offset": "3600"}}', ""],
        "2015-05-01": ['{"id": 2, "text": "café", "lang": "es"}'],
    }
    for day, lines in days.items():
        os.makedirs(f"{local}/stream/{day}", exist_ok=True)
        with gzip.open(f"{local}/stream/{day}/feed-000.jsonl.gz", "wt", encoding="utf-8") as f:
            f.write("\n".join(lines) + "\n")
    april = feed.read_feed_files(spark, f"{root}/stream/2015-04-*/*.jsonl.gz")
    assert {r.file_name.split("/")[-2] for r in april.collect()} == {"2015-04-01", "2015-04-02"}
    landed = feed.ingest_status_lines(april).collect()
    assert [(r.status_id, r.text, r.utc_offset) for r in landed] == [(1, "tea", 3600)]
    reasons = sorted(r.reason for r in feed.quarantine(feed.classify_lines(april)).collect())
    assert reasons == ["delete", "empty"]


def _hour(created_at):
    if created_at is None:
        return None
    parts = created_at.split(" ")
    field = parts[3].split(":")[0] if len(parts) > 3 else ""
    return int(field) if re.fullmatch(r"[0-9]{1,2}", field) and int(field) <= 23 else None


def test_line_mention_cube_matches_brute_force(spark, sf001, odd_dir):
    from collections import Counter, defaultdict

    from buzzcube.plans import queries

    for folder in (sf001, odd_dir):
        cats = defaultdict(set)
        for t in tables.topic_terms(spark, folder).collect():
            cats[(t.lang, t.term)].add(t.category)
        langs = {lang for lang, _ in cats}
        firsts = {}
        for r in sorted(tables.status_lines(spark, folder).collect(), key=lambda r: (r.received_ts, r.line_id)):
            if _reason(r.line) is None:
                obj = json.loads(r.line)
                firsts.setdefault(obj["id"], (r, obj))
        want = Counter()
        for r, obj in firsts.values():
            lang = obj.get("lang")
            if lang not in langs:
                continue
            user = obj.get("user") if isinstance(obj.get("user"), dict) else {}
            key = (r.received_ts.strftime("%Y-%m"), lang, _as_int(user.get("utc_offset"), 32), _hour(obj.get("created_at")))
            text = obj.get("text")
            hits = [c for tok in ([] if text is None else text.lower().split(" ")) for c in sorted(cats.get((lang, tok), ()))]
            for c in hits:
                want[(key[0], c, *key[1:])] += 1
            if not hits:
                want[(key[0], None, *key[1:])] += 1
        got = {(r.month, r.category, r.lang, r.utc_offset, r.hour): r["count"] for r in queries.line_mention_cube(spark, folder).collect()}
        assert got == dict(want)
