"""Connected components and tree roots, computed in a logarithmic number of iterations.

Each iteration is checkpointed to shared storage, which truncates the lineage and limits
recomputation after an executor loss to one iteration.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    greatest,
    isnotnull,
    least,
    lit,
    stack,
    zeroifnull,
)

from firmledger.operators.combine import aggregate_for_skewed_join
from firmledger.runtime import Scratch

# The second hop reuses the first hop's lookup table and often saves a full iteration.
_HOPS_PER_PASS = 2


def connected_components(edges: DataFrame) -> DataFrame:
    """Map each ``node`` of a two-column edge list to ``root``, the smallest node in its component.

    Roots and isolated nodes are omitted.

    This alternates the large-star and small-star steps of Kiveris et al., "Connected Components
    in MapReduce and Beyond" (2014). Both need only each node's smallest neighbour, an aggregate,
    so the adjacency list of a high-degree node is never collected.
    """
    src, dst = edges.columns
    pairs = edges.select(
        greatest(src, dst).alias("node"), least(src, dst).alias("root")
    )
    scratch = Scratch(edges.sparkSession)
    while True:
        pairs = scratch.advance(pairs.filter(col("node") != col("root")).distinct())
        if _is_star_forest(pairs):
            return pairs
        pairs = _small_star(scratch.advance(_large_star(pairs)))


def _find_min_neighbours(pairs: DataFrame) -> DataFrame:
    """Return the minimum neighbour (``lowest``) of each ``node`` that has a smaller neighbour."""
    return aggregate_for_skewed_join(pairs, ["node"], F.min("root").alias("lowest"))


def _large_star(pairs: DataFrame) -> DataFrame:
    """Relink each node's larger neighbours by following its chain of minimum neighbours."""
    min_neighbours = _find_min_neighbours(pairs).withColumnRenamed("node", "root")
    for _ in range(_HOPS_PER_PASS):
        joined = pairs.join(min_neighbours, "root", "left")
        pairs = joined.select("node", coalesce("lowest", "root").alias("root"))
    return pairs


def _small_star(pairs: DataFrame) -> DataFrame:
    """Link each node and its smaller neighbours to its minimum neighbour."""
    min_neighbours = _find_min_neighbours(pairs)
    neighbour_edges = pairs.join(min_neighbours, "node").select("root", "lowest")
    return min_neighbours.union(neighbour_edges).toDF("node", "root")


def _is_star_forest(pairs: DataFrame) -> bool:
    """Return whether every child node has exactly one root and is not itself a root."""
    endpoints = stack(lit(2), col("node"), lit(True), col("root"), lit(False))
    by_vertex = pairs.select(endpoints.alias("vertex", "has_root")).groupBy("vertex")
    not_converged = (F.max("has_root") & (count("*") > 1)).alias("unsettled")
    return by_vertex.agg(not_converged).filter("unsettled").isEmpty()


def find_roots(edges: DataFrame) -> DataFrame:
    """Return the ``root`` and depth (``steps``) of each child ``node`` in a (child, parent) forest.

    Uses pointer jumping: each iteration replaces every unresolved pointer with its target's
    pointer, doubling the distance covered.
    """
    scratch = Scratch(edges.sparkSession)
    pointers = scratch.advance(edges.toDF("node", "root").withColumn("steps", lit(1)))
    while True:
        targets = pointers.toDF("root", "onward_root", "onward_steps")
        joined = scratch.advance(pointers.join(targets, "root", "left"))
        pointers = joined.select(
            "node",
            coalesce("onward_root", "root").alias("root"),
            (col("steps") + zeroifnull("onward_steps")).alias("steps"),
        )
        if joined.filter(isnotnull("onward_root")).isEmpty():
            return pointers
