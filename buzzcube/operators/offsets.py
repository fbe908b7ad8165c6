"""Estimating where on the clock an author lives, from the hours they post at.

People everywhere are awake by day, so their local posting hours have one common
profile and an author's UTC hours show by how much it is shifted.  Profile and
offset shares are learned from authors who state an offset, one vote each, so an
automated account counts no more than anyone else.  Authors are dealt into groups,
and a group is judged only by what the other groups teach: no author's own stated
offset has a part in their estimate, which lets known offsets measure the error.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F

HOUR_MS = 3_600_000
#: Groups of authors that are judged by each other.
GROUPS = 10
#: Whole-hour offsets in use, the nearest to UTC first, which decides ties.
OFFSETS = sorted(range(-12, 15), key=abs)
#: One author's posts add up to this, spread over the hours.
VOTE = 1_000_000

_HOURS = [f"h{hour}" for hour in range(24)]


def author_hours(posts: DataFrame) -> DataFrame:
    """Per author: ``posts``, the latest stated ``known_offset``, and posts at each UTC hour.

    ``posts`` has one row per status with ``status_id``, ``user_id``, ``utc_offset``
    and ``timestamp_ms``; rows without author or time are left out.
    """
    hour = F.pmod(F.floor(F.col("timestamp_ms") / HOUR_MS), F.lit(24))
    stated = F.when(F.col("utc_offset").isNotNull(), F.struct("timestamp_ms", "status_id", "utc_offset"))
    timed = posts.where(F.col("user_id").isNotNull() & F.col("timestamp_ms").isNotNull()).withColumn("hour", hour)
    return timed.groupBy("user_id").agg(
        F.count(F.lit(1)).alias("posts"),
        F.max(stated)["utc_offset"].alias("known_offset"),
        *[F.count_if(F.col("hour") == n).alias(name) for n, name in enumerate(_HOURS)],
    ).withColumn("group", F.pmod(F.xxhash64("user_id"), F.lit(GROUPS)).cast("int"))


def _weights(tallies: list[Row]) -> tuple[np.ndarray, np.ndarray]:
    """Log shares of the offsets, and for each offset those of the UTC hours."""
    local, authors = np.ones(24), np.ones(len(OFFSETS))
    for tally in tallies:
        local += np.roll([tally[name] / VOTE for name in _HOURS], tally.offset)
        authors[OFFSETS.index(tally.offset)] += tally.authors
    profile = np.log(local / local.sum())
    return np.log(authors / authors.sum()), np.stack([np.roll(profile, -offset) for offset in OFFSETS])


def estimate_offsets(authors: DataFrame) -> DataFrame:
    """``user_id, posts, known_offset, estimated_offset`` for the rows of ``author_hours``.

    The estimate is the offset with the least expected distance around the clock.
    """
    stated = authors.withColumn("offset", F.floor(F.col("known_offset") / 3600 + 0.5).cast("int")).where(F.col("offset").isin(OFFSETS))
    votes = [F.sum(F.floor(F.col(name) * VOTE / F.col("posts"))).alias(name) for name in _HOURS]
    # At most one row per group and offset comes back, however many authors there are.
    tallies = stated.groupBy("group", "offset").agg(F.count(F.lit(1)).alias("authors"), *votes).collect()
    learned = [_weights([tally for tally in tallies if tally.group != group]) for group in range(GROUPS)]
    apart = np.abs(np.subtract.outer(OFFSETS, OFFSETS)) % 24
    apart = np.minimum(apart, 24 - apart)

    @F.pandas_udf("int")
    def estimate(group: pd.Series, hours: pd.Series) -> pd.Series:
        counts, out = np.stack(hours.to_numpy()).astype(float), np.zeros(len(group), int)
        for number in group.unique():
            shares, profiles = learned[number]
            rows = (group == number).to_numpy()
            likely = counts[rows] @ profiles.T + shares
            likely = np.exp(likely - likely.max(axis=1, keepdims=True))
            out[rows] = 3600 * np.array(OFFSETS)[np.argmin((likely @ apart / likely.sum(axis=1, keepdims=True)).round(9), axis=1)]
        return pd.Series(out)

    return authors.select("user_id", "posts", "known_offset", estimate("group", F.array(*_HOURS)).alias("estimated_offset"))


def fill_offsets(posts: DataFrame, estimates: DataFrame) -> DataFrame:
    """Counts by ``category, utc_offset, hour`` of matched posts, with estimates where no offset is stated.

    Posts are counted per author before estimates are joined, so a busy author is a few rows.
    """
    unknown = F.when(F.col("utc_offset").isNull(), F.col("user_id")).alias("user_id")
    rows = posts.select(unknown, F.explode_outer("hits").alias("category"), "utc_offset", "hour")
    counted = rows.groupBy(*rows.columns).agg(F.count(F.lit(1)).alias("count"))
    filled = counted.join(estimates.select("user_id", "estimated_offset"), "user_id", "left")
    return filled.select("category", F.coalesce("utc_offset", "estimated_offset").alias("utc_offset"), "hour", "count")
