"""Connected components of an undirected graph held as an edge DataFrame.

Alternates the large-star and small-star steps of Kiveris et al.,
"Connected Components in MapReduce and Beyond" (SoCC 2014), each a
group-by and a join, until the edge set stops changing; every node then
points at the smallest node of its component. Each round's edges are
checkpointed so lineage stays short. Rounds grow with the logarithm of the
component size, not its diameter.

The smallest neighbours are saved before they are joined back. Spark can then
split the edges of a node with very many neighbours over tasks, which it can't
where one side of a join is still being grouped by the join's key.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from arrears.operators.runtime import materialize


def _both_ways(edges: DataFrame) -> DataFrame:
    return edges.select("u", "v").unionByName(edges.select(F.col("v").alias("u"), F.col("u").alias("v")))


def _large_star(edges: DataFrame) -> DataFrame:
    sym = _both_ways(edges)
    low = materialize(sym.groupBy("u").agg(F.min("v").alias("m")).select("u", F.least("u", "m").alias("m")))
    return sym.where(F.col("v") > F.col("u")).join(low, "u").select(F.col("v").alias("u"), F.col("m").alias("v")).distinct()


def _small_star(edges: DataFrame) -> DataFrame:
    down = edges.select(F.greatest("u", "v").alias("u"), F.least("u", "v").alias("v"))
    low = materialize(down.groupBy("u").agg(F.min("v").alias("m")))
    linked = down.join(low, "u")
    spokes = linked.where(F.col("v") != F.col("m")).select(F.col("v").alias("u"), F.col("m").alias("v"))
    hub = low.select("u", F.col("m").alias("v"))
    return spokes.unionByName(hub).distinct()


def component_labels(edges: DataFrame, max_rounds: int = 100) -> DataFrame:
    """(node, component) for every node touching an edge; component is the smallest node id."""
    current = materialize(edges.select("u", "v").where(F.col("u") != F.col("v")).distinct())
    for _ in range(max_rounds):
        nxt = materialize(_small_star(_large_star(current)))
        changed = nxt.join(current, ["u", "v"], "left_anti").limit(1).count() + current.join(
            nxt, ["u", "v"], "left_anti"
        ).limit(1).count()
        current = nxt
        if changed == 0:
            break
    else:
        raise RuntimeError(f"connected components did not converge in {max_rounds} rounds")
    # At convergence every edge points from a node to its component's smallest node.
    roots = current.select("v").distinct().select(F.col("v").alias("node"), F.col("v").alias("component"))
    return current.select(F.col("u").alias("node"), F.col("v").alias("component")).unionByName(roots).distinct()
