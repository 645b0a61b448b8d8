"""Connected components of a large graph of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stampbook.sources.workspace import checkpointed


def connected_components(links: DataFrame) -> DataFrame:
    """The smallest node reachable from each linked node: (node, component).

    ``links`` has two columns of comparable ids, one row per link in either
    direction. Each round every node takes the smallest label among its own
    and its neighbours', then the label of that label, so distances shrink by
    more than half; it stops when no label changes. Rounds are stored in the
    checkpoint folder.
    """
    a, b = links.columns
    pairs = links.select(F.col(a).alias("node"), F.col(b).alias("near")).where("node <> near")
    links = checkpointed(pairs.union(pairs.select("near", "node")).distinct())
    labels = checkpointed(links.groupBy("node").agg(F.min("near").alias("near")).select(
        "node", F.least("node", "near").alias("component")))
    while True:
        seen = links.join(labels.withColumnRenamed("node", "near"), "near").select("node", "component", F.lit(None).alias("old"))
        lowest = seen.union(labels.select("node", "component", F.col("component").alias("old"))).groupBy("node").agg(
            F.min("component").alias("low"), F.min("old").alias("old"))
        jump = labels.select(F.col("node").alias("low"), F.col("component").alias("lower"))
        moved = lowest.join(jump, "low", "left").select("node", F.least("low", "lower").alias("component"), "old")
        step = checkpointed(moved.select("node", "component", (F.col("component") < F.col("old")).alias("moved")))
        labels = step.select("node", "component")
        if step.where("moved").isEmpty():
            return labels
