"""Reading the input tables with their declared schemas."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from buzzcube import schemas


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read ``<data_dir>/<name>.parquet`` with the table's declared schema.

    The schema is given, not inferred, so a scan reads only the columns a
    query uses and no extra pass over the files is made.
    """
    return spark.read.schema(schemas.TABLES[name]).parquet(f"{data_dir.rstrip('/')}/{name}.parquet")


def spread(spark: SparkSession, df: DataFrame) -> DataFrame:
    """Spread a coarse scan over all cores before heavy per-row work.

    A table stored as a few large row groups gives fewer scan tasks than the
    session has cores, leaving the per-post matching on one or two cores.
    Then, and only then, the rows are spread round-robin.  A large table has
    far more splits than cores, so at scale this adds no shuffle.
    """
    try:
        cores = spark.sparkContext.defaultParallelism
        splits = df.rdd.getNumPartitions()
    except Exception:
        # Sessions without RDD access (Spark Connect) keep the scan as planned.
        return df
    return df.repartition(cores) if splits < cores else df


def statuses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Landed posts, one row per delivery."""
    return spread(spark, read_table(spark, data_dir, "statuses"))


def status_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw feed lines."""
    return spread(spark, read_table(spark, data_dir, "status_lines"))


def archived_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "archived_counts")


def topic_terms(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "topic_terms")


def language_names(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "language_names")
