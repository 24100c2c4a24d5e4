"""Connected components by alternating large-star and small-star steps."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickwarden.llm.tasks import saved


def connected_components(edges: DataFrame) -> DataFrame:
    """The smallest node that each linked node can reach.

    `edges` has long columns `a` and `b`; direction, repeats, loops and nulls don't matter.
    Returns `node` and `component`, for nodes with at least one link to another node.

    Each step hands the neighbours of a node to the smallest of them: the large-star step those
    larger than the node, the small-star step the others. Links only ever shrink towards a star
    around the smallest node of each component, and their number doesn't grow. Every step is one
    aggregation with partial sums and one join, so a node with very many links stays spread over
    tasks. The steps end when a whole round changes nothing.
    """
    links = saved(
        edges.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct(), "links"
    )
    before = None
    while True:
        both = links.union(links.select("b", "a"))
        least = both.groupBy("a").agg(F.min("b").alias("least")).withColumn("least", F.least("a", "least"))
        large = both.join(least, "a").where("b > a").select(F.col("b").alias("a"), F.col("least").alias("b")).distinct()
        least = large.groupBy("a").agg(F.min("b").alias("least"))
        small = (
            large.join(least, "a")
            .select(F.explode(F.array("a", "b")).alias("a"), F.col("least").alias("b"))
            .where("a <> b")
            .distinct()
        )
        links = saved(small, "links")
        now = links.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if now == before:
            return links.select(F.col("a").alias("node"), F.col("b").alias("component"))
        before = now
