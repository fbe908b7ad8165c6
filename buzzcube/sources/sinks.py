"""Writing cubes, landed tables and reports, and reading them back.

Cubes are stored as Parquet partitioned by ``month`` so a month can be read,
replaced or exported on its own.  CSV is the interchange layout of monthly
count files and of the two published reports.
"""

from __future__ import annotations

import uuid
from collections.abc import Sequence

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from buzzcube.functions.text import integer_text
from buzzcube.schemas import CUBE, CUBE_CSV

# Folder of a published cube's rows.
CUBE_ROWS = "rows"
# Header of a monthly count file.
CUBE_CSV_HEADER = ["col", "lang", "utc_offset", "hour", "count"]

# Headers of the two published report files.
LANGUAGE_REPORT_HEADER = ["lang", "drink_type", "count", "num", "percentage"]
HOUR_REPORT_HEADER = ["drink_type", "true_hour", "percentage"]

# A publication of monthly tables; without a month it holds all months.
_MARK = "number long, publication string, month string"


def write_table(df: DataFrame, path: str, partition_by: list[str] | None = None, mode: str = "errorifexists") -> None:
    """Write Parquet; by default refuse to overwrite an existing folder."""
    w = df.write.mode(mode)
    if partition_by:
        w = w.partitionBy(*partition_by)
    w.parquet(path)


def write_cube(cube: DataFrame, path: str) -> None:
    """Store a cube partitioned by month."""
    write_table(cube.select(*[f.name for f in CUBE.fields]), path, ["month"])


def read_cube(spark: SparkSession, path: str) -> DataFrame:
    """Read a stored cube with its declared schema."""
    return spark.read.schema(CUBE).parquet(path).select(*[f.name for f in CUBE.fields])


def publish_cube(cube: DataFrame, path: str, month: str | None = None) -> None:
    """Store a cube, or its rows of one ``month``, as the newest publication under ``path``."""
    publish({CUBE_ROWS: cube.select(*[f.name for f in CUBE.fields])}, path, [month])


def publish(tables: dict[str, DataFrame], path: str, months: Sequence[str | None] = (None,)) -> None:
    """Store tables with a column ``month`` together as the newest publication of ``months``.

    The rows go to new folders and one small file of marks is written last.  Readers
    only use marked folders, so a stopped run changes nothing and a rerun replaces
    the months whole, also when no rows are left for them.
    """
    spark = next(iter(tables.values())).sparkSession
    name = uuid.uuid4().hex
    for folder, rows in tables.items():
        write_table(rows, f"{path}/{folder}/publication={name}", ["month"])
    number = 1 + max((mark.number for mark in _marks(spark, path)), default=0)
    marks = [(number, name, month) for month in months]
    spark.createDataFrame(marks, _MARK).coalesce(1).write.mode("append").parquet(f"{path}/marks")


def _marks(spark: SparkSession, path: str) -> list[Row]:
    """One row per publication, oldest first."""
    try:
        marks = spark.read.schema(_MARK).parquet(f"{path}/marks")
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return []
    return sorted(marks.collect(), key=lambda mark: (mark.number, mark.publication))


def read_published_cube(spark: SparkSession, path: str) -> DataFrame:
    """The newest publication of every month of a cube."""
    return read_published(spark, path, CUBE_ROWS, CUBE)


def read_published(spark: SparkSession, path: str, table: str, schema: T.StructType) -> DataFrame:
    """The newest publication of every month of a table; only its folders are read."""
    whole, months = None, {}
    for mark in _marks(spark, path):
        if mark.month is None:
            whole, months = mark.publication, {}
        else:
            months[mark.month] = mark.publication
    rows = spark.read.schema(T.StructType([*schema.fields, T.StructField("publication", T.StringType())])).parquet(f"{path}/{table}")
    month, publication = F.col("month"), F.col("publication")
    current = (publication == F.lit(whole)) & ~F.coalesce(month.isin(list(months)), F.lit(False))
    for name, newest in months.items():
        current = current | ((publication == F.lit(newest)) & (month == F.lit(name)))
    return rows.where(current).select(*[f.name for f in schema.fields])


def read_all_published(spark: SparkSession, path: str, table: str, schema: T.StructType) -> DataFrame:
    """The rows of every publication of a table that grows and is never replaced."""
    names = {mark.publication for mark in _marks(spark, path)}
    rows = spark.read.schema(T.StructType([*schema.fields, T.StructField("publication", T.StringType())])).parquet(f"{path}/{table}")
    return rows.where(F.col("publication").isin(list(names))).select(*[f.name for f in schema.fields])


def cube_csv_rows(cube: DataFrame, keep: list[str] | None = None) -> DataFrame:
    """A cube in the count-file layout: ``col`` is the category, ``hour`` two digits."""
    return cube.select(
        F.col("category").alias("col"),
        "lang",
        "utc_offset",
        F.lpad(F.col("hour").cast("string"), 2, "0").alias("hour"),
        "count",
        *(keep or []),
    )


def write_cube_csv(cube: DataFrame, path: str, partition_by: list[str] | None = None) -> None:
    """Write a cube as headed CSV; nulls become empty fields; an existing folder is an error."""
    rows = cube_csv_rows(cube, partition_by)
    w = rows.write.mode("errorifexists").option("header", True)
    if partition_by:
        w = w.partitionBy(*partition_by)
    w.csv(path)


def read_cube_csv(spark: SparkSession, paths: str | list[str]) -> DataFrame:
    """Read count files with a declared all-text schema and header, then type them.

    Empty fields come back as null; ``hour`` ``'07'`` is 7.
    """
    raw = spark.read.schema(CUBE_CSV).option("header", True).csv(paths)
    return raw.select(
        F.when(F.col("col") != F.lit(""), F.col("col")).alias("col"),
        "lang",
        integer_text("utc_offset", "int").alias("utc_offset"),
        integer_text("hour", "int").alias("hour"),
        integer_text("count", "bigint").alias("count"),
    )


def write_report_csv(report: DataFrame, path: str, columns: list[str], header: list[str]) -> None:
    """Write a small report as exactly one headed CSV file, rows in ``position`` order."""
    ordered = report.repartition(1).sortWithinPartitions("position")
    ordered.select(*[F.col(c).alias(h) for c, h in zip(columns, header)]).write.mode("errorifexists").option(
        "header", True
    ).csv(path)
