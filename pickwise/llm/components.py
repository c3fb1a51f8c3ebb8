"""Connected components of a large graph, by large-star and small-star steps."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pickwise.llm.stored import remove_stored, stored


def _star(edges: DataFrame) -> DataFrame:
    """Link every node and its neighbours to the smallest of them; ``edges`` has columns a and b."""
    smallest = edges.groupBy("a").agg(F.least("a", F.min("b")).alias("root"))
    return edges.join(smallest, "a").select("a", "b", "root")


def connected_components(links: DataFrame) -> DataFrame:
    """Smallest reachable node for every linked node.

    ``links`` has two columns of one orderable type, a link per row; direction, repeats, loops and
    nulls don't matter.  Returns (node, root) for every node with a link to another node.  Each round
    shuffles the links a few times and never gathers a node's neighbours, so a node may have any number.
    """
    a, b = links.columns
    edges = stored(links.select(F.greatest(a, b).alias("a"), F.least(a, b).alias("b"))
                   .where("a > b").distinct(), "components")
    before = None
    while True:
        both = edges.select("a", "b").union(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        large = _star(both).where("b > a").select(F.col("b").alias("a"), F.col("root").alias("b"))
        # Now every link leads from a node to a smaller one; draw the smaller ones together.
        drawn = _star(large.distinct())
        small = (drawn.select("a", F.col("root").alias("b"))
                 .union(drawn.select(F.col("b").alias("a"), F.col("root").alias("b")))
                 .where("a > b").distinct())
        after = stored(small, "components")
        state = after.agg(F.count("*"), F.expr("bit_xor(xxhash64(a, b))"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        remove_stored(edges)
        edges = after
        if state == before:
            return edges.select(F.col("a").alias("node"), F.col("b").alias("root"))
        before = state
