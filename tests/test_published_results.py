"""The reports reproduce the published six-month drinks results.

The published language table gives, per language, the mentions of four
categories and the language's volume.  A cube holding one row per language
and category plus one unmatched row per language (volume minus mentions) is
enough to recompute every language-level figure from it.
"""

import pytest
from pyspark.sql import functions as F

from buzzcube.operators import insights, reports

# Published counts per language: coffee, tea, healthy drink, soft drink, volume.
PUBLISHED = {
    "en": (247050, 135503, 157773, 59169, 261392982),
    "es": (54237, 15360, 58400, 53194, 78971982),
    "pt": (35968, 7051, 23312, 19698, 38116502),
    "fr": (11272, 3025, 7062, 2933, 15408458),
    "in": (39008, 5655, 39511, 6965, 35972398),
    "tr": (21674, 30420, 11807, 8352, 20214545),
    "ru": (18860, 12322, 5587, 1150, 20699490),
    "it": (9283, 462, 2185, 1846, 5106127),
    "nl": (2315, 625, 583, 395, 2665966),
    "de": (2742, 801, 764, 540, 2967592),
}
CATEGORIES = ("coffee", "tea", "healthy drink", "soft drink")


@pytest.fixture(scope="module")
def cube(spark):
    rows = []
    for lang, (*counts, volume) in PUBLISHED.items():
        for cat, n in zip(CATEGORIES, counts):
            rows.append(("2014-10", cat, lang, None, None, n))
        rows.append(("2014-10", None, lang, None, None, volume - sum(counts)))
    return spark.createDataFrame(rows, "month string, category string, lang string, utc_offset int, hour int, count bigint")


def test_overall_rate(cube):
    r = reports.overall_rate(cube).first()
    assert (r.volume, r.mentions) == (481516042, 1114859)
    assert round(r.rate * 100, 3) == 0.232


def test_language_category_report_has_forty_ordered_rows(cube):
    rows = reports.language_category_report(cube).orderBy("position").collect()
    assert len(rows) == 40
    keys = [(r.category, r.percentage) for r in rows]
    assert keys == sorted(keys, key=lambda k: (tuple(-ord(c) for c in k[0]), -k[1]))
    for r in rows:
        counts = PUBLISHED[r.lang]
        assert r.num == counts[4]
        assert r.percentage == pytest.approx(counts[CATEGORIES.index(r.category)] / counts[4], abs=5e-8)


def test_language_rate_extremes(cube):
    rows = reports.language_rate_report(cube).orderBy("position").collect()
    assert (rows[0].lang, round(rows[0].percentage, 6)) == ("tr", 0.003574)
    assert (rows[-1].lang, round(rows[-1].percentage, 6)) == ("nl", 0.00147)


def test_category_shares(spark, cube):
    cats = spark.createDataFrame([(c,) for c in (*CATEGORIES, "alcohol")], "category string")
    got = {r.category: (r.share, r.rank) for r in insights.category_share(cube, cats).collect()}
    assert {c: round(s * 100, 1) for c, (s, _) in got.items()} == {
        "coffee": 39.7, "healthy drink": 27.5, "tea": 18.9, "soft drink": 13.8, "alcohol": 0.0,
    }
    assert [c for c, _ in sorted(got.items(), key=lambda kv: kv[1][1])] == [
        "coffee", "healthy drink", "tea", "soft drink", "alcohol",
    ]


def test_language_rankings(cube):
    ranked = insights.rank_languages(reports.language_category_report(cube), k=4).collect()

    def pick(cat, direction):
        return [r.lang for r in sorted((r for r in ranked if r.category == cat and r.direction == direction), key=lambda r: r.rank)]

    assert pick("soft drink", "top") == ["es", "pt", "tr", "it"]
    assert pick("soft drink", "bottom")[0] == "ru"
    assert pick("healthy drink", "top")[0] == "in"
    assert set(pick("healthy drink", "bottom")[:3]) == {"ru", "de", "nl"}


def test_coffee_against_tea(cube):
    rows = {r.lang: r for r in insights.compare_categories(cube, "coffee", "tea").collect()}
    assert [lang for lang, r in rows.items() if r.leader == "tea"] == ["tr"]
    assert max(rows.values(), key=lambda r: r.rate_a).lang == "it"
    assert all(r.ratio == pytest.approx(r.rate_a / r.rate_b) for r in rows.values())


def test_named_report_uses_display_names(spark, cube):
    names = spark.createDataFrame([("en", "English"), ("fr", "French")], "lang string, display_name string")
    named = insights.name_languages(reports.language_category_report(cube), names)
    got = {r.lang: r.display_name for r in named.select("lang", "display_name").distinct().collect()}
    assert got["en"] == "English" and got["fr"] == "French" and got["tr"] == "tr"
    assert named.where(F.col("display_name").isNull()).count() == 0


# Published hourly extremes per category: peak hour, peak rate, trough hour, trough rate.
HOURLY_EXTREMES = {
    "coffee": (8, 0.00193714, 22, 0.00065351),
    "healthy drink": (9, 0.00072469, 15, 0.00061603),
    "soft drink": (13, 0.00036842, 8, 0.00028916),
    "tea": (9, 0.00050784, 4, 0.00038537),
}


def test_daily_profile_finds_the_published_extremes(spark):
    rows = []
    for cat, (peak_h, peak, trough_h, trough) in HOURLY_EXTREMES.items():
        for hour in range(24):
            if hour == peak_h:
                rate = peak
            elif hour == trough_h:
                rate = trough
            else:
                # Made-up filler rates strictly between the two extremes.
                rate = trough + (peak - trough) * (0.1 + 0.8 * ((hour * 7) % 24) / 23)
            rows.append((cat, hour, rate))
    hourly = spark.createDataFrame(rows, "category string, local_hour int, percentage double")
    got = {r.category: r for r in insights.daily_profile(hourly).collect()}
    for cat, (peak_h, peak, trough_h, trough) in HOURLY_EXTREMES.items():
        r = got[cat]
        assert (r.peak_hour, r.peak_rate, r.trough_hour, r.trough_rate) == (peak_h, peak, trough_h, trough)
        assert r.peak_to_trough == pytest.approx(peak / trough)


def test_daily_profile_ties_go_to_the_earliest_hour(spark):
    hourly = spark.createDataFrame(
        [("tea", 5, 0.2), ("tea", 3, 0.2), ("tea", 7, 0.1), ("tea", 9, 0.1)],
        "category string, local_hour int, percentage double",
    )
    r = insights.daily_profile(hourly).first()
    assert (r.peak_hour, r.trough_hour) == (3, 7)
