"""Connected components of a table of links, without gathering links anywhere."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from featureline.workspace import materialize


def connected_components(links: DataFrame) -> DataFrame:
    """(node, component) for every node of ``links`` (a, b): the smallest node reachable.

    Every node takes the smallest label among its neighbours and then the label of its
    label, which halves the way to go; the rounds needed grow with the logarithm of the
    longest chain. Each round is written to the shared folder, so a lost executor costs
    one round at most. Links of a node with itself and rows with a null end are ignored.

    ``links`` is worked out once, so it may name other links of the same components each time.
    """
    ends = F.array(F.struct("a", "b"), F.struct(F.col("b").alias("a"), F.col("a").alias("b")))
    both = materialize(links.where("a <> b").select(F.inline(ends)).distinct(), "links")
    labels = materialize(
        both.groupBy(F.col("a").alias("node")).agg(F.min("b").alias("other")).select("node", F.least("node", "other").alias("component")),
        "labels",
    )
    while True:
        near = both.join(labels, both["b"] == labels["node"]).groupBy("a").agg(F.min("component").alias("near"))
        lower = labels.join(near, labels["node"] == near["a"]).select("node", "component", F.least("component", "near").alias("lower"))
        far = labels.select(F.col("node").alias("at"), F.col("component").alias("lowest"))
        moved = materialize(
            lower.join(far, F.col("lower") == F.col("at")).select(
                "node", F.least("lower", "lowest").alias("component"), (F.least("lower", "lowest") < F.col("component")).alias("changed")
            ),
            "labels",
        )
        labels = moved.select("node", "component")
        if moved.where("changed").isEmpty():
            return labels
