"""Ranked search and the source audit against plain computations, on whole tables and on odd rows."""

import math
import re
from collections import Counter, defaultdict

import pytest

from buzzcube.llm import lexical_search, source_divergence

SCHEMA = "doc_id long, text string, lang string, source string, rank int, count long, term string, `a-b` int"


def lower(text):
    return re.sub("[A-Z]+", lambda m: m[0].lower(), text or "")


def best_documents(docs, queries, k=50):
    """Every document scored for every query."""
    terms = {i: Counter(re.findall(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+", lower(t))) for i, t in docs}
    n_docs, length = sum(bool(c) for c in terms.values()), sum(c.total() for c in terms.values())
    df = Counter(t for c in terms.values() for t in c)
    weight = {t: math.floor(1000 * math.log((2 * n_docs + 2) / (2 * n + 1))) for t, n in df.items()}
    found = set()
    for item, text in queries:
        wanted = set(re.findall(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+", lower(text)))
        scored = []
        for i, counts in terms.items():
            m = 50 + (50 * counts.total() * n_docs) // length if length else 0
            score = sum(weight[t] * ((10**9 * counts[t]) // (1000 * counts[t] + 20 * m)) for t in wanted & counts.keys())
            if score:
                scored.append((-score, i))
        found |= {(item, rank, i, -score) for rank, (score, i) in enumerate(sorted(scored)[:k], 1)}
    return found


def divergences(docs, top=200):
    """Every term's share in every group, compared one by one."""
    counts, holders, groups = defaultdict(Counter), defaultdict(Counter), defaultdict(set)
    for text, lang, source in docs:
        lang, source = lang or "", source or ""
        terms = Counter(re.findall(r"[^\x00-\x40\x5B-\x60\x7B-\x7F]+", lower(text)))
        groups[lang].add(source)
        for key in ((lang, source), (lang,)):
            counts[key].update(terms)
        holders[lang].update(terms.keys())
    found = set()
    for lang, sources in groups.items():
        kept = [t for t, n in holders[lang].items() if n >= 3]
        share = {}
        for key in [(lang,), *((lang, s) for s in sources)]:
            total = sum(counts[key][t] for t in kept)
            share[key] = {t: 1 + 10**9 * (counts[key][t] + 1) // (total + len(kept)) for t in kept}
        differ = lambda p, q: (p - q) * (p - q) // q
        for s in sources:
            own, whole = share[lang, s], share[(lang,)]
            pairs = [(-sum(differ(own[t], share[lang, o][t]) for t in kept), o.encode()) for o in sources - {s}]
            typical = [(-differ(own[t], whole[t]), t.encode()) for t in kept if counts[lang, s][t] and own[t] > whole[t]]
            for part, rows in (("pair", sorted(pairs)), ("term", sorted(typical)[:top])):
                found |= {(lang, s, part, item.decode(), -value, rank) for rank, (value, item) in enumerate(rows, 1)}
    return found


@pytest.fixture(scope="module")
def odd_rows():
    """Made-up rows: null and empty fields, repeated texts, ties, long texts, accents and one very long word."""
    texts = ["The cat sat. the CAT!", "the cat sat", "the cat sat", None, "", "?? 12 -- ", "Été ÉTÉ été", "x " * 5000, "w" * 9000, "a1b2 a b", "cat-dog_cat"]
    rows = [(i, t, [None, "en", "fr"][i % 3], ["web", None, "press"][i % 5 % 3], 1, 2, "t", 3) for i, t in enumerate(texts * 4)]
    return rows + [(99, "cat", "only", "one", None, None, None, None)]


def test_search(spark, sf001, odd_rows, monkeypatch):
    queries = [(1, "Cat! the the"), (2, None), (3, "nowhere"), (4, "ÉTÉ été w 12 x"), (4, "dog"), (None, "a b cat")]
    merged = [(1, "cat the"), (4, "ÉTÉ été w 12 x dog"), (None, "a b cat")]
    table = spark.createDataFrame(odd_rows, SCHEMA).repartition(4)
    items = spark.createDataFrame([(i, t, 1) for i, t in queries], "item_id long, text string, score int")
    expected = best_documents([r[:2] for r in odd_rows], merged, 7)
    assert {tuple(r) for r in lexical_search.search(table, items, 7).collect()} == expected
    monkeypatch.setattr(lexical_search, "BLOCK_TERMS", 3)
    assert {tuple(r) for r in lexical_search.search(table, items, 7).collect()} == expected
    assert lexical_search.search(table.limit(0), items).count() == lexical_search.search(table, items.limit(0)).count() == 0

    docs, benchmark = (spark.read.parquet(f"{sf001}/{name}.parquet") for name in ("documents", "benchmark"))
    found = lexical_search.search(docs, benchmark).collect()
    assert {tuple(r) for r in found} == best_documents(docs.select("doc_id", "text").collect(), benchmark.select("item_id", "text").collect())


def test_source_audit(spark, sf001, odd_rows, monkeypatch):
    table = spark.createDataFrame(odd_rows, SCHEMA).repartition(4)
    expected = divergences([r[1:4] for r in odd_rows], 2)
    assert {tuple(r) for r in source_divergence.audit(table, 2).collect()} == expected
    assert source_divergence.audit(table.limit(0)).count() == 0
    monkeypatch.setattr(source_divergence, "BLOCK_COLUMNS", 100)
    docs = spark.read.parquet(f"{sf001}/documents.parquet")
    found = source_divergence.audit(docs).collect()
    assert {tuple(r) for r in found} == divergences(docs.select("text", "lang", "source").collect())
