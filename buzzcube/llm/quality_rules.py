"""Quality rules as a short-circuit cascade.

A document passes when no rule rejects it.  Rules are tried one after another
and the first rejection ends the work, so their order decides the cost but
never the verdict.  :func:`plan_cascade` times every rule on a sample, counts
how many documents it rejects, and puts the rule with the most rejections per
second first.

Defined cases: a null text counts as empty and has no words; every input row
gives one output row, repeated rows and null ids included; an empty table gives
an empty result; other columns are never read.
"""

from __future__ import annotations

import time
from collections import Counter
from collections.abc import Callable, Iterable, Iterator, Sequence
from dataclasses import dataclass
from functools import cached_property

import pyarrow as pa
from pyspark.sql import DataFrame

from buzzcube.llm.texts import id_and_text

SYMBOLS = "#*$%&|<>"
WHITE_SPACE = " \t\n\v\f\r"


class Document:
    """A text with the measures that rules share; each is computed when first asked for."""

    def __init__(self, text: str):
        self.text = text

    @cached_property
    def words(self) -> list[bytes]:
        # bytes.split() cuts at exactly the six ASCII white-space characters
        return self.text.encode().split()

    @cached_property
    def word_chars(self) -> int:
        return len(self.text) - sum(map(self.text.count, WHITE_SPACE))

    @cached_property
    def n_symbols(self) -> int:
        return sum(map(self.text.count, SYMBOLS))

    @cached_property
    def filled_lines(self) -> list[str]:
        return [line for line in self.text.split("\n") if line.strip(WHITE_SPACE)]

    @cached_property
    def n_dup_lines(self) -> int:
        return len(self.filled_lines) - len(set(self.filled_lines))

    @cached_property
    def n_repeat_words(self) -> int:
        """Words inside a three-word window that occurs at least twice."""
        w = self.words
        windows = list(zip(w, w[1:], w[2:]))
        if len(set(windows)) == len(windows):
            return 0
        times = Counter(windows)
        total = end = 0
        for i, window in enumerate(windows):
            if times[window] > 1:
                total += i + 3 - max(i, end)
                end = i + 3
        return total


@dataclass(frozen=True)
class Rule:
    """``rejects(document)`` is true for a document that has to go."""

    name: str
    rejects: Callable[[Document], bool]


def too_short(min_words: int = 50) -> Rule:
    return Rule("too_short", lambda d: len(d.words) < min_words)


def too_repetitive(max_percent: int = 50) -> Rule:
    return Rule("too_repetitive", lambda d: 100 * d.n_repeat_words > max_percent * len(d.words))


def too_many_symbols(max_per_word: float = 0.1) -> Rule:
    return Rule("too_many_symbols", lambda d: d.n_symbols > max_per_word * len(d.words))


def odd_word_length(low: float = 3, high: float = 10) -> Rule:
    return Rule("odd_word_length", lambda d: not low * len(d.words) <= d.word_chars <= high * len(d.words))


def repeated_lines(max_share: float = 0.5) -> Rule:
    return Rule("repeated_lines", lambda d: d.n_dup_lines > max_share * len(d.filled_lines))


def shouting(max_share: float = 0.5) -> Rule:
    """Mostly capitals: changing them to lower case alters over ``max_share`` of the words."""
    return Rule("shouting", lambda d: sum(w != w.lower() and w.isupper() for w in d.words) > max_share * len(d.words))


BASE_RULES = (too_short(), too_repetitive())
RULES = (*BASE_RULES, too_many_symbols(), odd_word_length(), repeated_lines(), shouting())


def plan_cascade(docs: DataFrame, rules: Sequence[Rule], sample_rows: int = 2000, seed: int = 7) -> list[Rule]:
    """Order rules by rejections per second, measured on about ``sample_rows`` documents.

    The sample only sets the order.  Each rule is timed on documents whose
    measures are not computed yet, which is its cost when it comes first.
    """
    texts = id_and_text(docs)
    total = docs.count()

    def measure(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        spent, hits = [0.0] * len(rules), [0] * len(rules)
        for batch in batches:
            for text in batch.column(1).to_pylist():
                for k, rule in enumerate(rules):
                    fresh, begun = Document(text), time.perf_counter()
                    hits[k] += rule.rejects(fresh)
                    spent[k] += time.perf_counter() - begun
        yield pa.RecordBatch.from_pydict({"rule": list(range(len(rules))), "hits": hits, "spent": spent})

    sample = texts.sample(min(1.0, sample_rows / max(total, 1)), seed)
    found = sample.mapInArrow(measure, "rule long, hits long, spent double").groupBy("rule").sum("hits", "spent")
    gain = {row[0]: row[1] / max(row[2], 1e-9) for row in found.collect()}  # one row per rule
    return [rules[k] for k in sorted(range(len(rules)), key=lambda k: -gain.get(k, 0.0))]


def judge(docs: DataFrame, rules: Sequence[Rule] = RULES, measures: bool = True) -> DataFrame:
    """One row per document: ``doc_id``, its measures if asked for, ``rejected_by`` and ``kept``.

    ``rejected_by`` names the first rule of the cascade that rejected the
    document.  Without ``measures`` nothing beyond the cascade is computed.
    """
    names = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"] if measures else []
    ordered = plan_cascade(docs, rules)

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for text in batch.column(1).to_pylist():
                document = Document(text)
                rejected_by = next((rule.name for rule in ordered if rule.rejects(document)), None)
                values = [len(document.words), *(getattr(document, n) for n in names[1:])] if measures else []
                rows.append((*values, rejected_by, rejected_by is None))
            columns = list(zip(*rows)) or [[]] * (len(names) + 2)
            types = [pa.int64()] * len(names) + [pa.string(), pa.bool_()]
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), *(pa.array(c, t) for c, t in zip(columns, types))],
                names=["doc_id", *names, "rejected_by", "kept"],
            )

    schema = "doc_id long, " + "".join(f"{n} long, " for n in names) + "rejected_by string, kept boolean"
    return id_and_text(docs).mapInArrow(run, schema)


def keep_good(docs: DataFrame, rules: Sequence[Rule] = RULES, text_col: str = "text") -> DataFrame:
    """The input rows whose text passes, with all their columns, whatever these are called."""
    ordered = plan_cascade(docs, rules)
    at = docs.columns.index(text_col)

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            documents = (Document(text or "") for text in batch.column(at).to_pylist())
            yield batch.filter(pa.array([not any(r.rejects(d) for r in ordered) for d in documents], pa.bool_()))

    return docs.mapInArrow(run, docs.schema)
