"""Connected components of an edge list, by alternating star operations.

Large-star links every larger neighbour of a node to the node's smallest
neighbour; small-star does so for the smaller neighbours.  Both keep components
whole, and together they turn each into a star around its smallest node after a
number of rounds that grows with the logarithm of its size.  The work per round
is one aggregation and one join on the nodes, so no component is ever gathered
in one place, and a round ends in a checkpoint that survives lost executors.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fieldcheck.session import shared_dir


def connected_components(edges: DataFrame) -> DataFrame:
    """Rows ``node``, ``component`` for each node of ``edges``' two columns.

    A component is named by its smallest node.  Loops and repeated edges are
    harmless, edges with a null end are ignored, and no edges give no rows.
    """
    shared_dir(edges.sparkSession)
    a, b = edges.columns
    pairs = (
        edges.where(F.col(a) != F.col(b))
        .select(F.greatest(a, b).alias("node"), F.least(a, b).alias("other"))
        .distinct()
        .checkpoint()
    )
    seen = None
    while (state := _state(pairs)) != seen:
        seen = state
        both = pairs.unionByName(pairs.select(F.col("other").alias("node"), F.col("node").alias("other")))
        large = _to_smallest(both, F.col("other") > F.col("node"))
        pairs = _to_smallest(large, F.lit(True)).checkpoint()
    roots = pairs.select(F.col("other").alias("node"), F.col("other").alias("component")).distinct()
    return pairs.select("node", F.col("other").alias("component")).unionByName(roots)


def _to_smallest(pairs: DataFrame, moved) -> DataFrame:
    """Link each node's chosen neighbours, and the node itself, to the smallest among them all."""
    smallest = pairs.groupBy("node").agg(F.min("other").alias("low")).select("node", F.least("node", "low").alias("low"))
    linked = pairs.join(smallest, "node").where(moved).select(F.col("other").alias("node"), F.col("low").alias("other"))
    return (
        linked.unionByName(smallest.select("node", F.col("low").alias("other")))
        .where("node != other")
        .select(F.greatest("node", "other").alias("node"), F.least("node", "other").alias("other"))
        .distinct()
    )


def _state(pairs: DataFrame) -> tuple:
    return tuple(pairs.agg(F.count(F.lit(1)), F.bit_xor(F.xxhash64("node", "other"))).first())
