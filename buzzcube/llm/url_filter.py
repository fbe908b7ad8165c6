"""Allow and block lists for web addresses.

A rule is a host followed by the start of a path, as in ``example.com/en/``.  It
fits that host and its subdomains when the address's path starts with the rule's
path; the longest rule that fits decides.  Each address is expanded into the
rules that could fit it (every host suffix with every path prefix of a length in
use).  Those expressions meet the rules in an equi-join on the first 32 bits of
their digest, and the full digests then confirm each match.

Defined cases: an address that is null or has no ``://`` has an empty host and
path, fits no rule and gets the default verdict; every input row gives one
output row, repeated rows and null ids included; an empty table gives an empty
result; empty rules leave everything at the default; a rule listed both ways
blocks; other columns are never read.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Rules are sent to every task up to this many; a larger list is joined by shuffle.
MAX_BROADCAST_RULES = 200_000

CAPITALS, SMALL = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def host_and_path(url: Column) -> tuple[Column, Column]:
    """The host (A-Z lower-cased) and the path of an address; both empty without ``://``."""
    rest = F.when(F.instr(url, "://") > 0, F.split(url, "://", 2)[1]).otherwise("")
    host = F.translate(F.regexp_extract(rest, r"\A[^/?#]*", 0), CAPITALS, SMALL)
    path = F.regexp_extract(rest, r"\A[^/?#]*([^?#]*)", 1)
    return F.coalesce(host, F.lit("")), F.coalesce(path, F.lit(""))


def _digest(text: Column) -> Column:
    return F.sha2(text, 256)


def _short(digest: Column) -> Column:
    return F.substring(digest, 1, 8)


def judge_urls(pages: DataFrame, rules: DataFrame, id_col: str = "page_id", url_col: str = "url", default: str = "allow") -> DataFrame:
    """``page_id, host, path, rule, verdict`` for every page.

    ``rules`` has the columns ``rule`` and ``verdict`` ('allow' or 'block').
    """
    rules = rules.where(F.instr("rule", "/") > 0).groupBy("rule").agg(F.max("verdict").alias("rule_verdict"))
    rules = rules.withColumns({
        "rule_path": F.expr("substring(rule, instr(rule, '/'))"),
        "rule_digest": _digest(F.col("rule")),
    })
    # Two short lists: as many entries as rules have different lengths.
    shape = rules.agg(
        F.count("*"),
        F.collect_set(F.length("rule_path")),
        F.collect_set(F.size(F.split(F.substring_index("rule", "/", 1), r"\."))),
    ).first()
    n_rules, path_lengths, label_counts = shape[0], sorted(shape[1]), sorted(shape[2])

    host, path = host_and_path(pages[url_col])
    parsed = pages.select(pages[id_col].alias("page_id"), host.alias("host"), path.alias("path"))
    if not n_rules:
        return parsed.withColumns({"rule": F.lit(None).cast("string"), "verdict": F.lit(default)})

    labels = F.size(F.split("host", r"\."))
    hosts = F.array(*(F.when(labels >= n, F.substring_index("host", ".", -n)) for n in label_counts))
    paths = F.array(*(F.when(F.length("path") >= n, F.substring("path", 1, n)) for n in path_lengths))
    could_fit = F.flatten(F.transform(F.array_compact(hosts), lambda h: F.transform(F.array_compact(paths), lambda p: F.concat(h, p))))
    expanded = (
        parsed.withColumn("row", F.monotonically_increasing_id())
        .select("*", F.explode_outer(F.transform(could_fit, _digest)).alias("digest"))
        .withColumn("short", _short(F.col("digest")))
    )
    keyed = rules.select(_short(F.col("rule_digest")).alias("short"), "rule_digest", "rule", "rule_verdict")
    if n_rules <= MAX_BROADCAST_RULES:
        keyed = F.broadcast(keyed)
    # Few rules share a key; a frequent expression is on the pages' side, which a join can split.
    matched = expanded.join(keyed, "short", "left")
    confirmed = F.col("digest") == F.col("rule_digest")
    longest = F.max_by(F.when(confirmed, F.struct("rule", "rule_verdict")), F.when(confirmed, F.struct(F.length("rule"), "rule")))
    return (
        matched.groupBy("row", "page_id", "host", "path").agg(longest.alias("hit"))
        .select("page_id", "host", "path", "hit.rule", F.coalesce("hit.rule_verdict", F.lit(default)).alias("verdict"))
    )
