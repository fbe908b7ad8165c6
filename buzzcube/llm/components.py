"""Connected components of a link table, as Spark joins."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def connected_components(links: DataFrame, folder: str) -> DataFrame:
    """``node, component`` for every node of ``links`` (``a, b``); a component is named by its smallest node.

    Labels spread to neighbours and then jump to their label's label, so the
    number of rounds grows with the logarithm of the longest chain.  Each round
    is written to ``folder``, which must be new.
    """
    spark = links.sparkSession
    links.union(links.select("b", "a")).distinct().write.parquet(f"{folder}/links")
    both = spark.read.parquet(f"{folder}/links")
    labels = both.groupBy(F.col("a").alias("node")).agg(F.least(F.col("node"), F.min("b")).alias("component"))
    turn, moved = 0, True
    while moved:
        near = both.join(labels, both.b == labels.node).groupBy("a").agg(F.min("component").alias("near"))
        spread = labels.join(near, labels.node == near.a).select("node", F.least("component", "near").alias("next"), "component")
        targets = labels.select(F.col("node").alias("at"), F.col("component").alias("further"))
        jumped = spread.join(targets, spread.next == targets["at"]).select(
            "node", F.least("next", "further").alias("component"), (F.least("next", "further") < F.col("component")).alias("moved"))
        jumped.write.parquet(f"{folder}/labels-{turn}")
        labels = spark.read.parquet(f"{folder}/labels-{turn}")
        moved = bool(labels.where("moved").limit(1).count())
        labels = labels.select("node", "component")
        turn += 1
    return labels
