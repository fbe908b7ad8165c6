"""Where jobs write, and the size bounds behind every broadcast.

Output folders live under the session's shared checkpoint folder
(``spark.checkpoint.dir``) unless ``spark.buzzcube.workDir`` names another
shared folder.  Every run takes a fresh sub-folder, so concurrent or repeated
runs never clobber each other and nothing outside the run is ever removed.
"""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession

WORK_DIR_CONF = "spark.buzzcube.workDir"

# A term table is broadcast to every task only when it has at most this many
# distinct (lang, category, term) rows; beyond it matching uses a shuffle join.
MAX_BROADCAST_TERMS = 200_000

# A language's terms form one map up to this many.  More are dealt by hash onto
# maps of about TERMS_PER_SHELF terms, because a map is searched key by key.
MAX_SINGLE_MAP_TERMS = 512
TERMS_PER_SHELF = 4

# Small dimension tables (language names, language lists) are broadcast only
# below this many rows.
MAX_BROADCAST_ROWS = 100_000


def work_dir(spark: SparkSession) -> str:
    """The shared folder under which this library writes its tables."""
    explicit = spark.conf.get(WORK_DIR_CONF, None)
    if explicit:
        return explicit.rstrip("/")
    base = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if not base:
        raise RuntimeError(
            "No shared output folder: set spark.checkpoint.dir (or spark.buzzcube.workDir) "
            "to a folder every executor can reach."
        )
    return base.rstrip("/") + "/buzzcube"


def new_run_dir(spark: SparkSession, job: str) -> str:
    """A fresh, unique folder for one run of ``job``."""
    return f"{work_dir(spark)}/{job}/{uuid.uuid4().hex}"
