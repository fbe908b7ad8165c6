"""Run one named query from the command line.

    spark-submit --py-files buzzcube.zip -m buzzcube <query> <data_dir> [<output_dir>]
    python -m buzzcube language_category_report /data/tables /data/out/report

With an output folder the result is written there as Parquet; without one
the first rows are shown.  ``python -m buzzcube --list`` prints the names.
"""

from __future__ import annotations

import inspect
import sys

from pyspark.sql import SparkSession

from buzzcube.plans import queries


def _named_queries() -> dict:
    return {
        name: fn
        for name, fn in inspect.getmembers(queries, inspect.isfunction)
        if not name.startswith("_") and fn.__module__ == queries.__name__
    }


def main(argv: list[str]) -> int:
    named = _named_queries()
    if not argv or argv[0] in ("-h", "--help"):
        print(__doc__)
        return 0
    if argv[0] == "--list":
        print("\n".join(sorted(named)))
        return 0
    if len(argv) < 2 or argv[0] not in named:
        print(f"usage: python -m buzzcube <query> <data_dir> [<output_dir>]; queries: {', '.join(sorted(named))}")
        return 2
    spark = SparkSession.builder.appName(f"buzzcube-{argv[0]}").getOrCreate()
    result = named[argv[0]](spark, argv[1])
    if len(argv) > 2:
        result.write.mode("errorifexists").parquet(argv[2])
    else:
        result.show(50, truncate=False)
    return 0


if __name__ == "__main__":
    sys.exit(main(sys.argv[1:]))
