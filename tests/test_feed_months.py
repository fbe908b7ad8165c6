"""Raw feed files to monthly count folders and on to the reports."""

import gzip
import json

from buzzcube.operators.matching import Lexicon
from buzzcube.plans import feed_months
from tests.helpers import bag


def _line(i, text, lang="en", offset=3600):
    created = "Wed Apr 01 23:10:00 +0000 2015"
    return json.dumps({"id": i, "text": text, "lang": lang, "created_at": created, "user": {"id": i, "utc_offset": offset}})


def test_files_become_month_folders_and_reports(spark, terms, tmp_path):
    # Made-up feed files; status 2 is repeated with another text in a later file.
    files = {
        "2015-04-01-a": [_line(1, "tea coffee"), _line(2, "nothing"), "{broken"],
        "2015-04-02-b": [_line(2, "tea"), _line(3, "té", "es", None), _line(4, "tea", "ja")],
        "2015-05-01-a": [_line(2, "tea")],
    }
    for name, lines in files.items():
        with gzip.open(tmp_path / f"{name}.gz", "wt", encoding="utf-8") as out:
            out.write("\n".join(lines))
    counts = str(tmp_path / "counts")
    for month in ("2015-04", "2015-05"):
        feed_months.count_feed_month(spark, f"{tmp_path}/{month}-*.gz", Lexicon.of(terms), counts, month)
    assert bag(feed_months.read_counts(spark, counts).collect()) == bag([
        ("2015-04", "tea", "en", 3600, 23, 1), ("2015-04", "coffee", "en", 3600, 23, 1), ("2015-04", None, "en", 3600, 23, 1),
        ("2015-04", "tea", "es", None, 23, 1), ("2015-05", "tea", "en", 3600, 23, 1),
    ])
    assert bag(feed_months.report_counts(spark, counts, str(tmp_path / "reports")).collect()) == bag([
        ("language", "en", None, "tea", 2, 4, 0.5), ("language", "en", None, "coffee", 1, 4, 0.25), ("language", "es", None, "tea", 1, 1, 1.0),
        ("hour", None, 0, "tea", 2, 4, 0.5), ("hour", None, 0, "coffee", 1, 4, 0.25),
    ])


def test_different_lines_for_a_status_in_one_file(spark, terms, tmp_path):
    """Made-up lines: the smallest line by code points counts, whatever the order; equal lines count once."""
    lines = [_line(1, "tea tea"), _line(1, "coffee"), _line(1, "tea"), _line(2, "tea"), _line(2, "tea"), _line(3, "soda")]
    (tmp_path / "2015-04-a").write_text("\n".join(lines), encoding="utf-8")
    (tmp_path / "2015-04-b").write_text("\n".join([_line(1, "beer"), _line(3, "beer"), _line(4, "beer")]), encoding="utf-8")
    counts = str(tmp_path / "counts")
    feed_months.count_feed_month(spark, f"{tmp_path}/2015-04-*", Lexicon.of(terms), counts, "2015-04")
    found = {(r.category, r["count"]) for r in feed_months.read_counts(spark, counts).collect()}
    assert found == {("coffee", 1), ("tea", 1), ("soft drink", 1), ("alcohol", 1)}
