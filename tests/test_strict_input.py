"""Malformed lines, odd line breaks and absurd times, all made up for these tests."""

import pytest
from pyspark.sql import functions as F

from buzzcube.functions.text import is_blank, utc_hour
from buzzcube.operators.quality import is_late
from buzzcube.sources.feed import classify_lines


@pytest.mark.parametrize("line, reason", [
    ('{"id": 5}', None), ('  {"id": 5} ', None), ('{"id": 5}]', "malformed"), ('{"id": 5}] trailing', "malformed"),
    ("{'id': 5}", "malformed"), ('{"id": 5}, {"id": 6}', "malformed"), ('{"id": 5}, "b": {"c": 1}', "malformed"),
    ('{"id": 5, "text": "a\tb"}', "malformed"), ('{"id": 5', "malformed"), ("[1]", "malformed"), (" \t\r\n", "empty"),
])
def test_only_one_whole_object_is_a_status(spark, line, reason):
    assert classify_lines(spark.createDataFrame([(line,)], "line string")).first().reason == reason


def test_patterns_match_to_the_very_end(spark):
    row = spark.range(1).select(
        is_blank(F.lit(" ")).alias("separator"), is_blank(F.lit(" \n")).alias("blank"),
        utc_hour(F.lit("Mon Jan 01 08\n:00:00 +0000 2015")).alias("broken"), utc_hour(F.lit("Mon Jan 01 08:00:00 +0000 2015")).alias("hour"),
    ).first()
    assert (row.separator, row.blank, row.broken, row.hour) == (False, True, None, 8)


def test_absurd_posting_times_do_not_stop_the_audit(spark):
    times = [10**17, -(2**63), 1_420_070_400_000, None]
    rows = spark.createDataFrame([(t,) for t in times], "timestamp_ms long").withColumn("ingest_ts", F.timestamp_millis(F.lit(1_420_070_400_000 + 3_600_001)))
    assert [r.late for r in rows.select(is_late().alias("late")).collect()] == [False, True, True, False]
