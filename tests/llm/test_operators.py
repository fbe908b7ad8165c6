"""Every text operator against a plain computation over small rows, odd ones included."""

import os
import random
import re
from collections import defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from buzzcube.llm import (
    byte_bpe, exact_dedup, line_dedup, linking, minhash_duplicates, near_duplicates, packing, quality_classifier,
    quality_rules, repeated_passages, toxicity, url_filter,
)
from buzzcube.llm.texts import BYTE_VALUES, LOWER_VALUES, span_hashes

SCHEMA = "doc_id long, text string, source string, lang string, count long, key string, unit string"
WHITE = " \t\n\v\f\r"


def lower(text):
    return re.sub("[A-Z]+", lambda m: m[0].lower(), text)


@pytest.fixture(scope="module")
def texts():
    """Made-up word salad: copies, near copies, shared passages and lines, very long and empty texts."""
    rng = random.Random(3)
    word = lambda: "".join(rng.choices("abcdeé", k=rng.randint(2, 7)))
    passage = " ".join(word() for _ in range(40))
    line = "This line stands in many of the documents here."
    found = {0: "", 1: " \n\t", 2: "one", 3: "one", 4: "A b c", 5: "x " * 3000, 6: "=" * 400, 7: "=" * 90}
    base = [word() for _ in range(300)]
    for i in range(10, 40):
        copy = list(base)
        for _ in range(i % 7):
            copy[rng.randrange(300)] = word()
        found[i] = " ".join(copy)
    for i in range(40, 70):
        own = [word() for _ in range(rng.randint(5, 200))]
        found[i] = " ".join(own[:50]) + f"\n  {line.upper() if i % 2 else line}\t\n" + passage + " " + " ".join(own[50:])
    found |= {80: found[45], 81: found[46].replace(" ", " \n"), 82: None}
    return found


@pytest.fixture(scope="module")
def docs(spark, texts):
    rows = [(i, t, None if i % 3 else "s", "en", 1, None, "u") for i, t in texts.items()]
    return spark.createDataFrame(rows, SCHEMA).repartition(5).cache()


@pytest.fixture(scope="module")
def empty(spark):
    return spark.createDataFrame([], SCHEMA)


@pytest.fixture(scope="module")
def odd(spark):
    """A repeated row and a null id."""
    row = (7, "a text that comes twice " * 5, None, None, None, None, None)
    return spark.createDataFrame([row, row, (None, "no id " * 20, None, None, None, None, None)], SCHEMA)


def test_quality_rules(docs, empty, odd):
    rows = {r.doc_id: r for r in quality_rules.judge(docs).collect()}
    assert (rows[5].n_words, rows[5].n_repeat_words, rows[5].kept) == (3000, 3000, False)
    assert (rows[82].n_words, rows[4].word_chars, rows[1].n_dup_lines) == (0, 3, 0)
    assert rows[10].kept and rows[10].rejected_by is None
    assert {r.doc_id for r in quality_rules.keep_good(docs).collect()} == {i for i, r in rows.items() if r.kept}
    assert quality_rules.judge(empty).count() == 0 and quality_rules.judge(odd).count() == 3


@pytest.mark.parametrize("broadcast", [True, False])
def test_url_rules(spark, monkeypatch, broadcast):
    monkeypatch.setattr(url_filter, "MAX_BROADCAST_RULES", 100 if broadcast else 0)
    rules = spark.createDataFrame([("com/", "allow"), ("a.com/x/", "block"), ("b.a.com/x/y", "allow")], "rule string, verdict string")
    urls = {
        1: ("http://A.com/x/1?q", "a.com/x/"), 2: ("http://c.a.com/x/", "a.com/x/"), 3: ("s://b.a.com/x/yes#f", "b.a.com/x/y"),
        4: ("http://aa.com/x/", "com/"), 5: ("http://a.com", None), 6: (None, None), 7: ("a.com/x/", None), 8: ("http://org/", None),
    }
    pages = spark.createDataFrame([(i, u, "r") for i, (u, _) in urls.items()] + [(1, urls[1][0], "r")], "page_id long, url string, rule string")
    rows = url_filter.judge_urls(pages, rules).collect()
    assert len(rows) == 9 and all(r.rule == urls[r.page_id][1] for r in rows)
    assert {r.page_id for r in rows if r.verdict == "block"} == {1, 2}
    assert url_filter.judge_urls(pages, rules.limit(0)).where("verdict = 'allow'").count() == 9


@pytest.mark.parametrize("operator, percent", [(near_duplicates, 75), (minhash_duplicates, 85)])
@pytest.mark.parametrize("block", [linking.BLOCK_ENTRIES, 500])
def test_near_duplicates(docs, texts, empty, odd, monkeypatch, operator, percent, block):
    monkeypatch.setattr(linking, "BLOCK_ENTRIES", block)
    sets = {}
    for i, text in texts.items():
        w = re.findall(r"[^\x20\x09-\x0D]+", lower(text or ""))
        sets[i] = {tuple(w[k : k + 5]) for k in range(max(1, len(w) - 4))} if w else set()
    group = {i: i for i in sets}
    for _ in sets:  # as many passes as the longest possible chain
        for i in sets:
            for j in sets:
                if sets[i] and 100 * len(sets[i] & sets[j]) >= percent * len(sets[i] | sets[j]):
                    group[i] = group[j] = min(group[i], group[j])
    found = {r.doc_id: (r.n_shingles, r.component_id) for r in operator.near_duplicates(docs).collect()}
    assert found == {i: (len(sets[i]), group[i]) for i in sets}
    assert operator.near_duplicates(empty).count() == 0
    assert operator.near_duplicates(odd).count() == 3


def family(rng, base, changes, n):
    """``n`` made-up texts that differ from ``base`` in up to ``changes`` words."""
    for _ in range(n):
        text = list(base)
        for at in rng.sample(range(len(base)), rng.randint(0, changes)):
            text[at] = "".join(rng.choices("uvwxyz", k=6))
        yield " ".join(text)


@pytest.mark.parametrize("operator, percent", [(near_duplicates, 75), (minhash_duplicates, 85)])
def test_families_close_to_the_bound(spark, operator, percent):
    """Many texts of one family, some linked only through others, most pairs a little below or above the bound."""
    rng = random.Random(9)
    base = [[f"w{rng.randrange(10**6)}" for _ in range(n)] for n in (60, 90, 200)]
    texts = [t for b in base for t in family(rng, b, len(b) // 12, 60)]
    texts += [" ".join(base[0][k:] + base[1][:k]) for k in range(0, 60, 3)]
    sets = [{tuple(w[k : k + 5]) for k in range(len(w) - 4)} for w in map(str.split, texts)]
    group = list(range(len(sets)))
    for i in range(len(sets)):
        for j in range(i):
            if 100 * len(sets[i] & sets[j]) >= percent * len(sets[i] | sets[j]):
                low, high = sorted((group[i], group[j]))
                group = [low if g == high else g for g in group]
    table = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").repartition(5)
    assert {r.doc_id: r.component_id for r in operator.near_duplicates(table).collect()} == dict(enumerate(group))


def test_long_words_that_a_polynomial_hash_confuses():
    """A word of 1,024 letters in the Thue-Morse pattern, and its complement."""
    word = "".join("ab"[bin(k).count("1") % 2] for k in range(1024)).encode()
    pair = word + word.translate(bytes.maketrans(b"ab", b"ba"))
    ends = np.array([1024, 2048])
    for values in (BYTE_VALUES, LOWER_VALUES):
        one, other = span_hashes(np.frombuffer(pair, np.uint8), ends - 1024, ends, values)
        assert one != other


@pytest.mark.parametrize("crowded", [20_000, 2])
def test_repeated_passages(docs, texts, empty, crowded):
    first, expected = {}, {}
    for i, text in sorted(texts.items()):
        raw = (text or "").encode()
        for p in range(len(raw) - 49):
            first.setdefault(raw[p : p + 50], i)
        gone = bytearray(len(raw))
        for p in range(len(raw) - 49):
            if first[raw[p : p + 50]] < i:
                gone[p : p + 50] = b"\1" * 50
        expected[i] = (bytes(c for c, g in zip(raw, gone) if not g), len(raw), sum(gone), len(re.findall(b"\1+", bytes(gone))))
    rows = repeated_passages.remove_repeats(docs, crowded).collect()
    assert {r.doc_id: (bytes(r.kept), r.n_bytes, r.n_removed, r.n_spans) for r in rows} == expected
    assert repeated_passages.remove_repeats(empty).count() == 0


def test_cutting_passages_keeps_replacement_characters_of_the_source(spark):
    """The damaged text is made up for this test."""
    passage = "a passage that both of the documents have, word for word, from here to there"
    # The last bytes of the two accented letters are equal, so the repeat begins inside the second one.
    rows = [(1, f"\u00e9{passage}", "s"), (2, f"damaged \ufffd text \u0169{passage} \ufffd end", "s"), (3, "only \ufffd", "s")]
    table = spark.createDataFrame(rows, "doc_id long, text string, source string")
    found = {r.doc_id: r.text for r in corpus_pipeline.cut_repeated_passages(spark, table, "").collect()}
    assert found == {1: rows[0][1], 2: "damaged \ufffd text  \ufffd end", 3: "only \ufffd"}


@pytest.mark.parametrize("rows, values", [(0, 2), (1, 2), (500, 1), (3000, 2), (3000, 40)])
def test_multikey_quicksort_orders_by_the_first_words(rows, values):
    words = np.random.default_rng(2).integers(0, values, (rows, 4)).astype(">u8") << np.uint64(50)
    order, begins = repeated_passages.multikey_quicksort(words, 2)
    heads = [tuple(row) for row in words[order, :2].tolist()]
    assert sorted(order.tolist()) == list(range(rows)) and heads == sorted(heads)
    assert begins.tolist() == [k == 0 or heads[k] != heads[k - 1] for k in range(rows)]


def test_equal_suffixes_have_equal_labels():
    rng = np.random.default_rng(1)
    rows = rng.integers(0, 2, (3000, 7)).astype(np.uint64) << np.uint64(17)
    label = repeated_passages.equal_suffixes(rows)
    first = {}
    for row, mark in zip(map(bytes, rows), label.tolist()):
        assert first.setdefault(row, mark) == mark
    assert len(first) == len(set(label.tolist()))


def test_toxicity_learns_from_document_labels(spark, empty, odd):
    rng = random.Random(5)
    rows = []
    for i in range(400):
        sentences = [" ".join(rng.choices("the cat dog sat on mat red blue old new".split(), k=8)) for _ in range(6)]
        if i % 4 == 0:
            sentences[3] += " vileword"
        rows.append((i, ". ".join(sentences), i % 4 == 0))
    table = spark.createDataFrame(rows, "doc_id long, text string, bad boolean")
    model = toxicity.train(table, table.where("doc_id < 300").selectExpr("doc_id", "cast(bad as int) as label"))
    scored = {r.doc_id: r for r in toxicity.score(table, model).collect()}
    assert all((scored[i].score >= 0.5) == bad for i, _, bad in rows[300:])
    spot = scored[300].offending
    assert len(spot) == 1 and "vileword" in rows[300][1][spot[0].start :].split(".")[0]
    assert toxicity.score(empty, model).count() == 0 and toxicity.score(odd, model).count() == 3
    untrained = toxicity.train(table, table.limit(0).selectExpr("doc_id", "1 as label"))
    assert toxicity.score(table, untrained).where("score > 0.01").count() == 0


def test_packing_round_trip(docs, texts, empty, odd):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_file(path)
    rows = packing.pack(docs, path, length=256).collect()
    pieces = defaultdict(list)
    for r in rows:
        pieces[r.doc_id].append((r.start, bytes(r.ids)))
    for i, text in texts.items():
        ids = np.frombuffer(b"".join(x for _, x in sorted(pieces[i])), "<u4").tolist()
        assert ids == tokenizer.encode(text or "", add_special_tokens=False).ids + [1]
    filled = defaultdict(int)
    for r in sorted(rows, key=lambda r: (r.sequence_id, r.offset)):
        assert r.offset == filled[r.sequence_id]
        filled[r.sequence_id] += r.length
    assert all(n == 256 for s, n in filled.items() if s != max(filled))
    assert packing.sequences(packing.pack(odd, path)).count() == 1 and packing.pack(empty, path).count() == 0


def test_final_white_space_is_encoded_whole_before_another_document(spark):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_file(path)
    texts = ["one\n\n", "two\n\n\n\n", "", "three   ", "x", "\n", "four \n\n", "five"]
    table = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").coalesce(1)
    found = {r.doc_id: np.frombuffer(r.ids, "<u4").tolist() for r in packing.pack(table, path).collect()}
    assert found == {i: tokenizer.encode(t, add_special_tokens=False).ids + [1] for i, t in enumerate(texts)}
    assert found[0][-2:] == [628, 1]


def test_shared_lines(docs, texts, empty, odd):
    key = lambda line: lower(line.strip(WHITE))
    holders = defaultdict(set)
    for i, text in texts.items():
        for line in (text or "").split("\n"):
            holders[key(line)].add(i)
    expected = {}
    for i, text in texts.items():
        lines = (text or "").split("\n")
        kept = [x for x in lines if len(key(x)) < 40 or len(holders[key(x)]) < 5 or max(holders[key(x)]) == i]
        expected[i] = ("\n".join(kept), len(lines), len(lines) - len(kept))
    rows = line_dedup.drop_shared_lines(docs, batches=6).collect()
    assert {r.doc_id: (r.text, r.n_lines, r.n_dropped) for r in rows} == expected
    assert line_dedup.drop_shared_lines(empty).count() == 0 and line_dedup.drop_shared_lines(odd).count() == 3


@pytest.mark.parametrize("collide", [False, True])
def test_exact_copies(docs, texts, empty, odd, collide, monkeypatch):
    if collide:
        # Keys that many different texts share.
        monkeypatch.setattr(exact_dedup, "text_key", lambda text: F.xxhash64(F.length(text) % 7))
    same = defaultdict(list)
    for i, text in texts.items():
        same[re.sub(r"[\x20\x09-\x0D]+", " ", text or "")].append(i)
    rows = exact_dedup.find_copies(docs, capacity=4).collect()
    assert {r.doc_id: (r.keep_id, r.group_size) for r in rows} == {i: (min(g), len(g)) for g in same.values() for i in g}
    assert exact_dedup.find_copies(empty).count() == 0 and exact_dedup.find_copies(odd).count() == 3


def test_byte_bpe_equals_tiktoken(docs, texts, empty, odd):
    import tiktoken

    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken")
    ranks = {token: rank for rank, token in byte_bpe.Vocabulary.load(path).tokens.items()}
    encoding = tiktoken.Encoding("test", pat_str=byte_bpe.SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={})
    for r in byte_bpe.decode(byte_bpe.encode(docs, path), path).collect():
        text = texts[r.doc_id] or ""
        assert np.frombuffer(r.ids, "<u4").tolist() == encoding.encode_ordinary(text)
        assert bytes(r.decoded).decode() == text
    assert byte_bpe.encode(empty, path).count() == 0 and byte_bpe.encode(odd, path).count() == 3


def test_quality_classifier(spark, empty, odd):
    rng = random.Random(6)
    rows = []
    for i in range(500):
        words = rng.choices("the cat dog sat on mat red blue old new".split(), k=60)
        rows.append((i, " ".join(w + "%%" if i % 3 == 0 else w for w in words), "spam" if i % 3 == 0 else "press", None))
    table = spark.createDataFrame(rows, "doc_id long, text string, source string, lang string")
    labels = table.where("doc_id < 200").selectExpr("doc_id", "cast(source = 'press' as int) as label")
    model = quality_classifier.train(table, labels)
    scored = {r.doc_id: r.score for r in quality_classifier.score(table, model).collect()}
    assert all((scored[i] >= 0.5) == (i % 3 != 0) for i in range(200, 500))
    assert quality_classifier.score(empty, model).count() == 0 and quality_classifier.score(odd, model).count() == 3


def test_quality_classifier_learns_from_the_whole_table(spark):
    """Words that only a few unlabelled pages have get their weight through the pages' sources."""
    rng = random.Random(8)
    salad = lambda *more: " ".join(rng.choices("the cat dog sat on mat red blue old new".split(), k=40) + list(more))
    rows = [(i, salad(*["bad" if i % 2 else "good"] * 8), "spam" if i % 2 else "press", None) for i in range(100)]
    rows += [(i, salad(*["bad", "good"] * 4), None, None) for i in range(100, 1500)]
    rows += [(i, salad(*["gloop" if i % 2 else "fizz"] * 8), "spam" if i % 2 else "press", None) for i in range(1500, 1540)]
    table = spark.createDataFrame(rows, "doc_id long, text string, source string, lang string")
    labels = table.where("doc_id < 100").selectExpr("doc_id", "cast(source = 'press' as int) as label")
    model = quality_classifier.train(table, labels, unlabelled=40)
    pages = spark.createDataFrame([(i, "the cat " * 20 + f"{word} " * 8, None, None) for i, word in enumerate(["gloop", "fizz"])], table.schema)
    scored = {r.doc_id: r.text_score for r in quality_classifier.score(pages, model).collect()}
    assert scored[0] < 0.5 < scored[1]


def test_chunks_with_one_hash_keep_their_own_ids(docs, texts, monkeypatch):
    """Even a hash that confuses every second chunk gives each chunk its own ids."""
    from buzzcube.llm import encoding
    from buzzcube.llm.texts import Slice

    monkeypatch.setattr(encoding, "span_hashes", lambda data, starts, ends: data[starts].astype(np.uint64) % np.uint64(5))
    spelt = encoding.ChunkEncoder(lambda new: (np.array([ord(c) for t in new for c in t], np.uint32), np.array([len(t) for t in new])))
    parts = []
    for group in (["one two three", "", "two one"], ["three  one", "seven two eleven one"]):
        cells = [t.encode() for t in group]
        parts.append(Slice(np.frombuffer(b"".join(cells), np.uint8), np.concatenate([[0], np.cumsum([len(c) for c in cells])])))
    found = ["".join(map(chr, ids[a:b])) for ids, bounds in spelt.encode(parts) for a, b in zip(bounds, bounds[1:])]
    assert found == ["one two three", "", "two one", "three  one", "seven two eleven one"]


def test_words_of_a_pattern_that_hashes_confuse(spark):
    """A word of 1,024 letters in the Thue-Morse pattern and its complement, made up for this test."""
    import tiktoken

    word = "".join("ab"[bin(k).count("1") % 2] for k in range(1024))
    pair = [f"x {word} y", f"x {word.translate(str.maketrans('ab', 'ba'))} y"]
    table = spark.createDataFrame(list(enumerate(pair)), "doc_id long, text string").coalesce(1)
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken")
    assert [bytes(r.decoded).decode() for r in byte_bpe.decode(byte_bpe.encode(table, path), path).orderBy("doc_id").collect()] == pair
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    packed = [bytes(r.ids) for r in packing.pack(table, path).orderBy("doc_id").collect()]
    from tokenizers import Tokenizer
    assert [np.frombuffer(p, "<u4").tolist()[:-1] for p in packed] == [Tokenizer.from_file(path).encode(t).ids for t in pair]
    assert near_duplicates.near_duplicates(table).select("component_id").distinct().count() == 2


def test_pipeline_from_start_to_end(spark, tmp_path):
    """Made-up documents: copies, near copies, a shared passage, junk, equal rows and columns with awkward names."""
    rng = random.Random(4)
    salad = lambda n: [f"{rng.choice('bcdfglmnprst')}{rng.choice('aeiou')}{rng.choice('bdlmnrst')}{rng.choice('aeiou')}" for _ in range(n)]
    base, passage = salad(200), " ".join(salad(60))
    near = list(base)
    near[100] = "other"
    texts = {1: " ".join(base), 2: "  ".join(base), 3: " ".join(near), 4: " ".join(salad(90)) + " " + passage, 5: " ".join(salad(90)) + " " + passage + " end",
             6: "too short", 7: None, 8: " ".join(salad(150))}
    rows = [(i, t, "en", 1, 2, "x", True, "y") for i, t in texts.items()]
    rows += [rows[-1], (None, " ".join(salad(120)), None, None, None, None, None, None)]
    schema = "doc_id long, text string, lang string, `my col` int, `a-b` int, text_sha256 string, present boolean, copy string"
    spark.createDataFrame(rows, schema).write.parquet(f"{tmp_path}/documents.parquet")
    docs, kept = spark.read.parquet(f"{tmp_path}/documents.parquet"), []
    for number, (_, stage) in enumerate(corpus_pipeline.STAGES[:-1]):
        stage(spark, docs, "").write.parquet(f"{tmp_path}/{number}")
        docs = spark.read.parquet(f"{tmp_path}/{number}")
        assert docs.columns == [f.name for f in spark.createDataFrame([], schema).schema]
        kept.append(sorted((r.doc_id or 0) for r in docs.collect()))
    assert kept == [[0, 1, 2, 3, 4, 5, 8, 8], [0, 1, 3, 4, 5, 8], [0, 1, 4, 5, 8], [0, 1, 4, 5, 8]]
    cut = {r.doc_id: r.text for r in docs.collect()}
    assert passage in cut[4] and passage not in cut[5] and cut[8] == texts[8]
    packed = corpus_pipeline.run(spark, str(tmp_path))
    assert {r.doc_id for r in packed.collect()} == {None, 1, 4, 5, 8}


def test_passages_when_texts_share_an_id(spark):
    """Texts of different lengths under one id, made up for this test, end without a crash."""
    passage = "a passage that several of the documents have, word for word, from here to there"
    rows = [(1, passage), (2, "x" * 500 + passage), (2, "short"), (2, passage)]
    found = repeated_passages.remove_repeats(spark.createDataFrame(rows, "doc_id long, text string"))
    assert sorted(r.n_bytes for r in found.collect()) == sorted(len(t) for _, t in rows)
