from pyspark.sql import functions as F

from buzzcube.functions.text import integer_text, local_hour, tokens, utc_hour, utc_month


def test_tokens_keep_empty_and_attached_characters(spark):
    df = spark.createDataFrame([(" Tea  tea ",), ("coffee,\t#TEA",), ("",), (None,), ("İYİ",)], "t string")
    got = [r[0] for r in df.select(tokens("t")).collect()]
    assert got[0] == ["", "tea", "", "tea", ""]
    assert got[1] == ["coffee,\t#tea"]
    assert got[2] == [""]
    assert got[3] is None
    assert got[4] == ["i̇yi̇"]


def test_utc_hour_reads_the_fourth_field_only(spark):
    rows = [
        ("Wed Oct 01 08:15:00 +0000 2014", 8),
        ("Wed Oct 01 23:59:59 +0000 2014", 23),
        ("Wed Oct 01 7:00:00 +0000 2014", 7),
        ("Wed Oct 01 24:00:00 +0000 2014", None),
        ("Wed Oct 01  08:15:00 +0000 2014", None),
        ("Wed Oct  01 08:15:00 +0000 2014", 1),
        ("2014-10-01T08:15:00Z", None),
        ("", None),
        (None, None),
        ("Wed Oct 01 08", 8),
        ("Wed Oct 01 ٠٨:15:00 +0000 2014", None),
    ]
    df = spark.createDataFrame(rows, "c string, want int")
    for c, want, got in df.select("c", "want", utc_hour("c").alias("got")).collect():
        assert got == want, c


def test_local_hour_floors_offsets_and_wraps(spark):
    rows = [(2, -18000, 21), (23, 3600, 0), (3, 19800, 8), (1, -12600, 21), (8, 0, 8), (None, 0, None), (8, None, None)]
    df = spark.createDataFrame(rows, "h int, o int, want int")
    for h, o, want, got in df.select("h", "o", "want", local_hour("h", "o").alias("got")).collect():
        assert got == want, (h, o)


def test_utc_month_ignores_session_time_zone(spark):
    df = spark.sql("SELECT TIMESTAMP'2015-03-31 23:30:00' AS ts")
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        df2 = spark.createDataFrame([(1,)], "x int").select(F.lit("2015-04-01 00:30:00+00:00").cast("timestamp").alias("ts"))
        assert df2.select(utc_month("ts")).first()[0] == "2015-04"
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
    assert df.select(utc_month("ts")).first()[0] == "2015-03"


def test_integer_text(spark):
    df = spark.createDataFrame([("08",), ("+3600",), ("-12600",), ("",), (None,), ("3.5",), (" 7 ",)], "v string")
    assert [r[0] for r in df.select(integer_text("v")).collect()] == [8, 3600, -12600, None, None, None, 7]


def test_posted_at_and_local_weekday(spark):
    from buzzcube.functions.text import local_weekday, posted_at

    rows = [
        ("Sun Mar 01 00:37:13 +0000 2015", 0, 7),
        ("Sun Mar 01 00:37:13 +0000 2015", -3600, 6),
        ("Sat Feb 28 23:30:00 +0000 2015", 1800, 7),
        ("Mon Mar 02 12:00:00 +0000 2015", 19800, 1),
        ("Sun Mar  01 00:37:13 +0000 2015", 0, None),
        ("2015-03-01T00:37:13Z", 0, None),
        (None, 0, None),
        ("Sun Mar 01 00:37:13 +0000 2015", None, None),
    ]
    df = spark.createDataFrame(rows, "c string, o int, want int")
    spark.conf.set("spark.sql.session.timeZone", "Asia/Tokyo")
    try:
        got = df.select("c", "o", "want", local_weekday(posted_at("c"), "o").alias("got")).collect()
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
    for c, o, want, g in got:
        assert g == want, (c, o)
