"""Connected components of a graph given as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ontime.llm.shared import join_hub, stored


def components(links: DataFrame) -> DataFrame:
    """``node`` and ``root`` (the smallest node of its component) for every linked node that isn't a root itself.

    ``links`` has two bigint columns.  Each round replaces the links by stars:
    first every node's larger neighbours, then its smaller ones, are linked to
    the smallest node around it.  The number of rounds grows with the logarithm
    of the longest path.  Minima are taken within tasks before the shuffle, and
    adaptive execution can split a hub's rows in the joins.
    """
    a, b = (F.col(f"`{c}`") for c in links.columns)
    edges = stored(links.select(F.greatest(a, b).alias("node"), F.least(a, b).alias("root"))
                   .where("node != root").distinct(), "links")
    before = None
    while (now := edges.agg(F.count("*"), F.sum(F.xxhash64("node", "root").cast("decimal(38,0)"))).first()) != before:
        before = now
        both = edges.union(edges.select("root", "node"))
        low = both.groupBy("node").agg(F.min("root").alias("low")).select("node", F.least("node", "low").alias("low"))
        large = join_hub(both, low, "node").where("root > node").select(F.col("root").alias("node"), F.col("low").alias("root"))
        low = large.groupBy("node").agg(F.min("root").alias("low"))
        small = join_hub(large, low, "node").where("root != low").select(F.col("root").alias("node"), F.col("low").alias("root"))
        edges = stored(small.union(low).distinct(), "links")
    return edges
