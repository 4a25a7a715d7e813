"""Connected components of a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from siteflow.sources.workspace import stage


def connected_components(spark: SparkSession, links: DataFrame) -> DataFrame:
    """`node` and `component`, the smallest node that links lead to, for every node in `links` (`a`, `b`).

    Each round gives a node the smallest label around it and then that label's own label, so the number of
    rounds grows with the logarithm of the longest chain. Labels are written out after every round.
    """
    both = stage(spark, links.select("a", "b").union(links.select("b", "a")).distinct(), "links")
    labels = stage(spark, both.groupBy(F.col("a").alias("node")).agg(F.least("node", F.min("b")).alias("component")), "labels")
    while True:
        near = both.join(labels, both["b"] == labels["node"]).groupBy("a").agg(F.min("component").alias("near"))
        lowered = labels.join(near, labels["node"] == near["a"]).select(
            "node", F.col("component").alias("was"), F.least("component", "near").alias("component")
        )
        roots = labels.select(F.col("node").alias("root"), F.col("component").alias("root_component"))
        jumped = lowered.join(roots, lowered["component"] == roots["root"])
        found = stage(spark, jumped.select("node", "was", F.least("component", "root_component").alias("component")), "labels")
        labels = found.select("node", "component")
        if found.where("was <> component").isEmpty():
            return labels
