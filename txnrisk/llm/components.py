"""Connected components of a graph given as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from txnrisk.llm.common import keeper


def connected_components(links: DataFrame) -> DataFrame:
    """``node, component`` for every node of ``links`` (two integer columns); a component is its smallest node.

    Alternates two steps until nothing changes: link every node's larger
    neighbours to its smallest neighbour, then its smaller ones.  Both keep the
    graph connected and make it a set of stars, in about the logarithm of the
    longest path.  Each state is stored; only a count and a checksum reach the
    driver.  Links to oneself and repeated links count once; rows with a null
    are ignored.
    """
    keep = keeper(links.sparkSession, "connected_components")
    a, b = links.columns[:2]
    ends = links.select(F.col(a).cast("long").alias("u"), F.col(b).cast("long").alias("v")).where("u IS NOT NULL AND v IS NOT NULL")
    nodes = ends.select(F.explode(F.array("u", "v")).alias("node")).distinct()
    state = keep(ends.where("u <> v").select(F.greatest("u", "v").alias("u"), F.least("u", "v").alias("v")).distinct(), "links-0")
    seen, step = None, 0
    while True:
        mark = state.agg(F.count("*"), F.sum(F.xxhash64("u", "v").cast("decimal(38,0)"))).first()
        if mark == seen or not mark[0]:
            break
        seen, step = mark, step + 1
        both = state.unionByName(state.select(F.col("v").alias("u"), F.col("u").alias("v")))
        # Stored before it is joined, so that a node with very many links can be split over tasks.
        least = keep(both.groupBy("u").agg(F.least(F.min("v"), F.col("u")).alias("m")), f"least-{step}")
        large = both.where("v > u").join(least, "u").select(F.col("v").alias("u"), F.col("m").alias("v")).where("u <> v").distinct()
        large = keep(large, f"large-{step}")
        least = keep(large.groupBy("u").agg(F.min("v").alias("m")), f"hubs-{step}")
        small = large.join(least, "u").select(F.explode(F.array("u", "v")).alias("u"), F.col("m").alias("v"))
        state = keep(small.where("u <> v").distinct(), f"links-{step}")
    roots = state.groupBy("u").agg(F.min("v").alias("component"))
    return nodes.join(roots, nodes.node == roots.u, "left").select("node", F.coalesce("component", "node").alias("component"))
