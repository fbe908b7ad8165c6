"""Bring a published monthly cube up to date with a corrected term table.

Only the languages whose terms changed are counted again, and only the months in
which a count differs are published again.  All of them become visible at once, so
a stopped run changes nothing.  Applying the same table again finds no difference.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from buzzcube import config
from buzzcube.operators.cube import mention_cube
from buzzcube.operators.matching import Lexicon, matched_posts
from buzzcube.schemas import CUBE, CUBE_KEYS
from buzzcube.sources import sinks
from buzzcube.sources.terms import distinct_terms


def changed_languages(counted: DataFrame, corrected: DataFrame) -> DataFrame:
    """``lang`` of every language whose distinct term rows differ between two term tables."""
    rows = distinct_terms(counted).unionByName(distinct_terms(corrected))
    return rows.groupBy(*rows.columns).agg(F.count(F.lit(1)).alias("tables")).where("tables = 1").select("lang").distinct()


def cube_changes(old: DataFrame, new: DataFrame) -> DataFrame:
    """The cells whose counts differ, with both counts; a missing cell counts 0."""
    none = F.lit(0).cast("long")
    both = old.select(*CUBE_KEYS, F.col("count").alias("old_count"), none.alias("new_count")).unionByName(
        new.select(*CUBE_KEYS, none.alias("old_count"), F.col("count").alias("new_count"))
    )
    # Grouping, unlike a join, also brings cells with null keys together.
    cells = both.groupBy(*CUBE_KEYS).agg(F.sum("old_count").alias("old_count"), F.sum("new_count").alias("new_count"))
    return cells.where("old_count != new_count")


def apply_term_changes(
    spark: SparkSession, statuses: DataFrame, counted: DataFrame, corrected: DataFrame, cube_path: str
) -> DataFrame:
    """Recount what ``corrected`` changes in the cube at ``cube_path``; returns the changed cells.

    ``counted`` is the term table that the cube was counted with.
    """
    folder = config.new_run_dir(spark, "term_changes")
    sinks.write_table(changed_languages(counted, corrected), f"{folder}/languages")
    languages = spark.read.parquet(f"{folder}/languages")
    lexicon = Lexicon.of(corrected.join(languages, "lang", "left_semi"))
    sinks.write_cube(mention_cube(matched_posts(statuses, lexicon)), f"{folder}/recount")
    recount = sinks.read_cube(spark, f"{folder}/recount")

    stored = sinks.read_published_cube(spark, cube_path)
    sinks.write_table(cube_changes(stored.join(languages, "lang", "left_semi"), recount), f"{folder}/changes")
    changes = spark.read.parquet(f"{folder}/changes")
    months = sorted(r.month for r in changes.select("month").distinct().collect())
    if months:
        touched = F.col("month").isin(months)
        same = stored.where(touched).join(languages, "lang", "left_anti").select(*CUBE.names)
        sinks.publish({sinks.CUBE_ROWS: same.unionByName(recount.where(touched))}, cube_path, months)
    return changes
