"""Connected components of a graph given as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfwise.llm.common import stored


def connected_components(links: DataFrame) -> DataFrame:
    """``node`` and ``component``, the smallest node reachable, for every node in a link to a smaller one.

    ``links`` has two integer columns, ``a`` and ``b``; order, repeats and
    links of a node to itself do not matter. Large-star and small-star steps
    take turns until only stars are left: the first hangs a node's larger
    neighbours below its smallest one, the second its smaller neighbours. Each
    step is a grouped minimum and a join back that turns every link into one
    other link, so links never grow in number, and a node with many links is
    split like any skewed key. Nodes that are their own component's smallest do
    not appear.
    """
    larger, smaller = F.greatest("a", "b"), F.least("a", "b")
    edges = stored(links.where("a <> b").select(larger.alias("node"), smaller.alias("component")).distinct(), "links")
    while _tangled(edges):
        count = edges.count()
        both = edges.unionByName(edges.select(F.col("component").alias("node"), F.col("node").alias("component")))
        least = both.groupBy("node").agg(F.min("component").alias("least")).select("node", F.least("node", "least").alias("least"))
        hung = both.where("component > node").join(least, "node").select(F.col("component").alias("node"), F.col("least").alias("component"))
        hung = stored(hung, "links", max_rows=count)
        least = hung.groupBy("node").agg(F.min("component").alias("least"))
        # A link to the smallest neighbour stays; the others hang from it.
        moved = F.when(F.col("component") > F.col("least"), F.col("component")).otherwise(F.col("node"))
        edges = stored(hung.join(least, "node").select(moved.alias("node"), F.col("least").alias("component")).distinct(), "links", max_rows=count)
    return edges


def _tangled(edges: DataFrame) -> bool:
    """Whether some node hangs from two others, or hangs from one and has others below it."""
    ends = edges.select("node", F.lit(1).alias("above"), F.lit(0).alias("below")).unionByName(
        edges.select(F.col("component").alias("node"), F.lit(0).alias("above"), F.lit(1).alias("below")))
    counts = ends.groupBy("node").agg(F.sum("above").alias("above"), F.max("below").alias("below"))
    return counts.agg(F.max((F.col("above") + F.col("below") > 1) & (F.col("above") > 0))).first()[0] or False
