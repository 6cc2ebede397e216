"""Connected components of a table of links, by spreading the smallest label."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def smallest_reachable(links: DataFrame, folder: str) -> DataFrame:
    """For links (``a``, ``b``): every linked ``node`` with the smallest node it reaches, as ``component``.

    In each pass a node takes the smallest label among its neighbours' and its
    own, then the label of that label, so chains shorten by half or more. Each
    pass is written to ``folder`` (shared storage), which keeps plans short and
    lets a lost executor's work be read again instead of redone.
    """
    spark = links.sparkSession
    both = links.select("a", "b").union(links.select(F.col("b").alias("a"), F.col("a").alias("b"))).distinct()
    both.write.parquet(f"{folder}/links")
    both = spark.read.parquet(f"{folder}/links")
    labels = both.groupBy("a").agg(F.min("b").alias("b")).select(F.col("a").alias("node"), F.least("a", "b").alias("component"))
    step = 0
    while True:
        labels.write.parquet(f"{folder}/labels-{step}")
        labels = spark.read.parquet(f"{folder}/labels-{step}")
        if step and not labels.where("changed").limit(1).count():
            return labels.select("node", "component")
        current = labels.select("node", "component")
        near = both.join(current, both["b"] == current["node"]).groupBy("a").agg(F.min("component").alias("near"))
        nearer = current.join(near, current["node"] == near["a"]).select(
            "node", F.col("component").alias("old"), F.least("component", "near").alias("next")
        )
        jump = current.select(F.col("node").alias("next"), F.col("component").alias("further"))
        labels = nearer.join(jump, "next").select(
            "node", F.col("further").alias("component"), (F.col("further") != F.col("old")).alias("changed")
        )
        step += 1
