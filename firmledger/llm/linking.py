"""Shared helpers for the near-duplicate operators: bounded-size tiling and component labelling."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, greatest, least, xxhash64

from firmledger.operators.combine import aggregate_for_skewed_join


def tile_columns(own_block: Column, other_block: Column) -> dict[str, Column]:
    """Build the ``tile`` key for a pair of blocks and the row's ``side`` within that tile.

    Two rows in a tile are compared if their sides sum to 0. A block paired with itself has side 0.
    """
    return {
        "tile": xxhash64(
            least(own_block, other_block), greatest(own_block, other_block)
        ),
        "side": (own_block > other_block).cast("int")
        - (own_block < other_block).cast("int"),
    }


def with_component_min(nodes: DataFrame, roots: DataFrame) -> DataFrame:
    """Replace each ``node``'s ``first`` value with the minimum over its connected component.

    ``roots`` is the result of ``connected_components``.
    """
    with_roots = nodes.join(roots, "node", "left").withColumn(
        "root", coalesce("root", "node")
    )
    component_mins = aggregate_for_skewed_join(
        with_roots, ["root"], F.min("first").alias("first")
    )
    return with_roots.drop("first").join(component_mins, "root").drop("root")
