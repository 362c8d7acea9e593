"""Connected components of a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shoptrail.llm.tables import store


def connect(links: DataFrame) -> DataFrame:
    """``node, label`` for every node of ``links`` (columns ``a`` and ``b``); a label is the component's smallest node.

    Each round takes the smallest label among a node's neighbours and then that label's own
    label, so that long chains shorten quickly. Every round is written to shared storage.
    """
    # Turned round row by row: a union of the links with themselves would compute them twice.
    ways = F.array(F.struct("a", "b"), F.struct(F.col("b").alias("a"), F.col("a").alias("b")))
    both = store(links.select(F.inline(ways)), "links")
    labels = store(both.groupBy(F.col("a").alias("node")).agg(F.least(F.first("a"), F.min("b")).alias("label")), "labels")
    while True:
        near = (
            both.join(labels.select(F.col("node").alias("b"), "label"), "b")
            .groupBy(F.col("a").alias("node")).agg(F.min("label").alias("near"))
        )
        lower = labels.join(near, "node").select("node", "label", F.least("label", "near").alias("low"))
        jumped = lower.join(labels.select(F.col("node").alias("low"), F.col("label").alias("next")), "low", "left")
        following = store(jumped.select("node", F.least("low", "next").alias("label"), (F.least("low", "next") < F.col("label")).alias("changed")), "labels")
        labels = following.select("node", "label")
        if following.where("changed").isEmpty():
            return labels
