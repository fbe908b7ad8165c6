"""Posts: one row per status, taken from its first delivery.

A post can be delivered more than once.  Counting always uses the delivery
with the earliest ``ingest_ts``.  The de-duplication is an aggregation keyed by
``status_id`` (``min_by``), so repeated deliveries are merged map-side before
the shuffle: a status delivered millions of times costs one row per task, not
one task holding all its copies.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

ColumnLike = Column | str


# Types held in fixed-width aggregation buffers, which Spark hash-aggregates.
_FIXED_WIDTH = (T.ByteType, T.ShortType, T.IntegerType, T.LongType, T.FloatType, T.DoubleType,
                T.BooleanType, T.DateType, T.TimestampType, T.TimestampNTZType)


def first_rows(df: DataFrame, key: str, order: ColumnLike, columns: Sequence[ColumnLike]) -> DataFrame:
    """One row per ``key``: the given columns taken from its first row by ``order``.

    Rows that tie on ``order`` must be equal in ``columns`` (they are copies);
    any of them is then taken.  When every column is fixed-width, each is
    taken by its own ``min_by``, which Spark hash-aggregates; otherwise one
    ``min_by`` over a struct of the columns (a sort-based aggregate).  Both
    merge partial results map-side before the shuffle.
    """
    cols = [F.col(c) if isinstance(c, str) else c for c in columns]
    order_col = F.col(order) if isinstance(order, str) else order
    rows = df.select(key, order_col.alias("_order"), *cols)
    names = rows.columns[2:]
    if all(isinstance(rows.schema[n].dataType, _FIXED_WIDTH) for n in ["_order", *names]):
        return rows.groupBy(key).agg(*[F.min_by(n, "_order").alias(n) for n in names])
    return rows.groupBy(key).agg(F.min_by(F.struct(*names), "_order").alias("_first")).select(key, "_first.*")


def first_deliveries(statuses: DataFrame, columns: Sequence[ColumnLike] = ()) -> DataFrame:
    """One row per ``status_id`` from its earliest-``ingest_ts`` delivery.

    Output: ``status_id``, ``ingest_ts`` (the earliest) and ``columns``.
    """
    return first_rows(statuses, "status_id", "ingest_ts", ["ingest_ts", *columns])


def project_posts(statuses: DataFrame) -> DataFrame:
    """The four fields counting reads, with the author's offset flattened out.

    One row per delivery; nothing is filtered.
    """
    return statuses.select(
        "status_id", "text", "lang", "created_at", F.col("user.utc_offset").alias("utc_offset")
    )


def known_offset(posts: DataFrame) -> DataFrame:
    """Posts whose author offset is known; zero is a known offset."""
    return posts.where(F.col("utc_offset").isNotNull())
