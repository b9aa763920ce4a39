"""Connected components of a graph held in a table.

Alternates two joins until nothing changes: every node's larger neighbours are
linked to its smallest one, then its smaller neighbours are. The number of steps
grows with the logarithm of the longest chain. No node's neighbours are ever
gathered: a step is a minimum per node and a join with it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F

from mercato.llm.staging import written


def connected_components(links: DataFrame, a: str, b: str) -> DataFrame:
    """Rows (node, root) for every node with a link; root is the smallest node reachable.

    Links have no direction; repeated links and links of a node to itself add nothing.
    """
    edges = (
        links.select(F.greatest(a, b).alias("node"), F.least(a, b).alias("root"))
        .where("node <> root")
        .distinct()
    )
    edges, state = _observed(edges)
    while True:
        both = edges.unionByName(edges.select(F.col("root").alias("node"), F.col("node").alias("root")))
        # Larger neighbours of a node move to the smallest of the node and its neighbours.
        moved = both.join(_smallest(both), "node").where("root > node")
        moved = moved.select(F.col("root").alias("node"), F.least("node", "smallest").alias("root")).distinct()
        moved = written(moved, "moved")
        # Its smaller neighbours, and the node, move to the smallest neighbour.
        low = _smallest(moved)
        near = moved.join(low, "node").select(F.col("root").alias("node"), F.col("smallest").alias("root"))
        edges, now = _observed(near.where("node <> root").union(low).distinct())
        if now == state:
            return edges
        state = now


def _smallest(edges: DataFrame) -> DataFrame:
    return written(edges.groupBy("node").agg(F.min("root").alias("smallest")), "smallest")


def _observed(edges: DataFrame) -> tuple[DataFrame, tuple]:
    """The written links and a summary that any change of them alters."""
    seen = Observation()
    edges = edges.observe(seen, F.count("*").alias("n"), F.bit_xor(F.xxhash64("node", "root")).alias("mix"))
    table = written(edges, "edges")
    return table, (seen.get["n"], seen.get["mix"])
