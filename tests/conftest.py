import os
import tempfile

import pytest
from pyspark.sql import SparkSession


@pytest.fixture(scope="session")
def spark():
    s = (
        SparkSession.builder.master("local[4]")
        .appName("buzzcube-tests")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .getOrCreate()
    )
    s.sparkContext.setLogLevel("ERROR")
    if not (s.conf.get("spark.checkpoint.dir", None) or s.sparkContext.getCheckpointDir()):
        s.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="buzzcube-tests-"))
    yield s


@pytest.fixture(scope="session")
def data_root():
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def sf001(data_root):
    return f"{data_root}/sf0.01"


@pytest.fixture(scope="session")
def odd_dir(data_root):
    return f"{data_root}/odd"


@pytest.fixture(scope="session")
def terms(spark):
    """A small made-up term table with a repeated row, a term under two
    categories, a two-word term and a Cyrillic term."""
    rows = [
        ("en", "coffee", "coffee"), ("en", "coffee", "latte"), ("en", "tea", "tea"),
        ("en", "healthy drink", "latte"), ("en", "healthy drink", "milk"), ("en", "soft drink", "soda"),
        ("en", "alcohol", "beer"), ("en", "soft drink", "ginger ale"), ("en", "tea", "tea"),
        ("es", "coffee", "café"), ("es", "tea", "té"),
        ("ru", "tea", "чай"),
        ("tr", "tea", "çay"), ("tr", "coffee", "kahve"),
    ]
    return spark.createDataFrame(rows, "lang string, category string, term string")
