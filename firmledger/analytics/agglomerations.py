"""Grid-based density clustering of organizations, independent of administrative borders."""

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array, coalesce, col, count, explode, floor, min_by

from firmledger.operators.graphs import connected_components
from firmledger.operators.timelines import covers
from firmledger.plans.periods import read_periods
from firmledger.runtime import materialize

CELLS_PER_DEGREE = 16
# Cell ids are row-major. The stride exceeds 360 degrees, so neighbours never wrap across rows.
_GRID_ROW_STRIDE = 1000 * CELLS_PER_DEGREE
_FORWARD_NEIGHBOUR_OFFSETS = [
    1,
    _GRID_ROW_STRIDE - 1,
    _GRID_ROW_STRIDE,
    _GRID_ROW_STRIDE + 1,
]


def business_agglomerations(
    spark: SparkSession,
    data_dir: str,
    as_of: str = "2024-12-31",
    min_organizations: int = 3,
) -> DataFrame:
    """Cluster adjacent grid cells with a high density of organizations as of a given date.

    Cells are adjacent if they share an edge or corner. Each cluster is identified by the
    coordinates of the cell with the lowest id.
    """
    cell_y = floor(col("lat") * CELLS_PER_DEGREE).cast("int")
    cell_x = floor(col("lon") * CELLS_PER_DEGREE).cast("int")
    dense_cells = materialize(
        read_periods(spark, data_dir, ["lat", "lon"])
        .filter(covers(dt.date.fromisoformat(as_of)))
        .filter(col("lat").between(-90, 90) & col("lon").between(-180, 180))
        .groupBy(cell_y.alias("cell_y"), cell_x.alias("cell_x"))
        .agg(count("*").alias("organizations"))
        .filter(col("organizations") >= min_organizations)
        .withColumn("node", col("cell_y") * _GRID_ROW_STRIDE + col("cell_x"))
    )
    neighbour_id = explode(
        array(*(col("node") + offset for offset in _FORWARD_NEIGHBOUR_OFFSETS))
    )
    edges = dense_cells.select(
        neighbour_id.alias("node"), col("node").alias("neighbour")
    ).join(dense_cells, "node", "left_semi")
    clustered_cells = dense_cells.join(
        connected_components(edges), "node", "left"
    ).withColumn("root", coalesce("root", "node"))
    cluster_stats = materialize(
        clustered_cells.groupBy("root").agg(
            min_by("cell_y", "node").alias("cluster_y"),
            min_by("cell_x", "node").alias("cluster_x"),
            count("*").alias("cluster_cells"),
            F.sum("organizations").alias("cluster_organizations"),
        )
    )
    return clustered_cells.join(cluster_stats, "root").drop("root", "node")
