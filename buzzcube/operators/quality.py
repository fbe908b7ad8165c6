"""Data-quality checks over landed posts, before their counts are trusted."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from buzzcube.functions.text import is_blank, utc_hour, utc_month, utc_month_of_millis
from buzzcube.operators.posts import first_deliveries

# Seconds after posting beyond which an arrival counts as late.
LATE_AFTER_SECONDS = 3600

# Fault codes, in the (code-point) order they are listed.
FAULTS = ("empty_text", "lang_not_listed", "null_lang", "null_text", "null_user", "unreadable_hour")

# The nine feed-health checks, in report order.
CHECKS = (
    "repeated_delivery",
    "null_text",
    "empty_text",
    "null_lang",
    "lang_not_listed",
    "unreadable_hour",
    "null_user",
    "null_offset",
    "late_arrival",
)


def _with_listed(statuses: DataFrame, languages: DataFrame) -> DataFrame:
    """Add ``_listed``: the row's lang is exactly a language of the term table."""
    langs = languages.select(F.col("lang").alias("_lang"), F.lit(True).alias("_listed"))
    return statuses.join(langs, statuses["lang"] == langs["_lang"], "left").drop("_lang")


def _fault_flags(listed_col: Column) -> dict[str, Column]:
    return {
        "empty_text": F.coalesce(is_blank("text"), F.lit(False)),
        "lang_not_listed": F.col("lang").isNotNull() & listed_col.isNull(),
        "null_lang": F.col("lang").isNull(),
        "null_text": F.col("text").isNull(),
        "null_user": F.col("user").isNull(),
        "unreadable_hour": utc_hour("created_at").isNull(),
    }


def _delay_seconds() -> Column:
    # Floating point, so that an absurd posting time cannot overflow.
    return (F.unix_micros("ingest_ts").cast("double") - F.col("timestamp_ms").cast("double") * 1000) / 1_000_000


def is_late() -> Column:
    """Arrived more than an hour after posting; rows without a posting time are not late."""
    return F.coalesce(_delay_seconds() > F.lit(LATE_AFTER_SECONDS), F.lit(False))


def validate_statuses(statuses: DataFrame, languages: DataFrame) -> DataFrame:
    """Each delivery with at least one fault that affects counting, and its fault codes.

    A null or unknown author offset alone is not a fault.
    """
    flagged = _with_listed(statuses, languages)
    flags = _fault_flags(F.col("_listed"))
    reasons = F.filter(
        F.array(*[F.when(flags[code], F.lit(code)) for code in FAULTS]), lambda x: x.isNotNull()
    )
    return flagged.select("status_id", "ingest_ts", reasons.alias("reasons")).where(F.size("reasons") > 0)


def status_quality_audit(statuses: DataFrame, languages: DataFrame) -> DataFrame:
    """One row per feed-health check with the number of failing rows (repeats included).

    All nine counts come from one aggregation keyed by ``status_id`` (rows and
    fault counts per status, merged map-side), followed by a global sum; the
    repeated deliveries are the rows beyond the first of each status.  This
    avoids the row duplication an exact distinct count next to plain sums
    would cause.
    """
    flagged = _with_listed(statuses, languages)
    flags = _fault_flags(F.col("_listed"))
    flags["null_offset"] = F.col("user.utc_offset").isNull()
    flags["late_arrival"] = is_late()
    counted = [c for c in CHECKS if c in flags]
    per_status = flagged.groupBy("status_id").agg(
        F.count(F.lit(1)).alias("_rows"),
        *[F.sum(F.when(flags[c], 1).otherwise(0)).alias(c) for c in counted],
    )
    totals = per_status.agg(
        (F.sum("_rows") - F.count(F.lit(1))).alias("repeated_delivery"),
        *[F.sum(c).alias(c) for c in counted],
    )
    stacked = F.explode(
        F.array(*[F.struct(F.lit(c).alias("check"), F.coalesce(F.col(c), F.lit(0)).cast("bigint").alias("rows")) for c in CHECKS])
    )
    return totals.select(stacked.alias("r")).select("r.check", "r.rows")


def deduplicate_statuses(statuses: DataFrame) -> DataFrame:
    """One row per status id: deliveries, first and last arrival, freshest reshare count.

    A hash aggregation with fixed-width buffers, merged map-side, so a status
    delivered many times never concentrates in one task.
    """
    return statuses.groupBy("status_id").agg(
        F.count(F.lit(1)).alias("deliveries"),
        F.min("ingest_ts").alias("first_ingest_ts"),
        F.max("ingest_ts").alias("last_ingest_ts"),
        F.max_by("retweet_count", "ingest_ts").alias("retweet_count"),
    )


def late_arrival_report(statuses: DataFrame) -> DataFrame:
    """Per arrival month: posts, late posts, posts of an earlier posting month, worst delay."""
    posts = first_deliveries(statuses, ["timestamp_ms"]).withColumn("month", utc_month("ingest_ts"))
    delay = _delay_seconds()
    return posts.groupBy("month").agg(
        F.count(F.lit(1)).alias("posts"),
        F.sum(F.when(is_late(), 1).otherwise(0)).cast("bigint").alias("late_posts"),
        F.sum(
            F.when(F.col("timestamp_ms").isNotNull() & (utc_month_of_millis("timestamp_ms") != F.col("month")), 1).otherwise(0)
        ).cast("bigint").alias("cross_month_posts"),
        F.max(delay).alias("max_delay_seconds"),
    )
