"""Deterministic record linkage of taxpayer numbers (TINs) on exact match keys."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    explode,
    isnotnull,
    lit,
    struct,
    when,
    zeroifnull,
)

from firmledger.functions.hashing import fingerprint
from firmledger.operators.graphs import connected_components, find_roots
from firmledger.operators.timelines import END, START
from firmledger.plans.periods import read_periods
from firmledger.runtime import Scratch
from firmledger.sources.extracts import read_valid
from firmledger.sources.schemas import REGISTER


def org_identity_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster taxpayer numbers that share a registration number, or a name and an address.

    Matches are transitive. Each TIN is linked to the smallest TIN with the same match key, which
    gives the same connected components as linking all pairs, with one edge per TIN and key.
    """
    match_keys = array(
        when(isnotnull("reg_number"), fingerprint(["reg_number"])),
        fingerprint(["org_name", "address_raw"]),
    )
    scratch = Scratch(spark)
    tin_keys = scratch.keep(
        read_valid(spark, data_dir, REGISTER)
        .select("tin", explode(match_keys).alias("trait"))
        .filter(isnotnull("trait"))
        .distinct()
    )
    shared_keys = scratch.keep(
        tin_keys.groupBy("trait")
        .agg(F.min("tin").alias("first_tin"), count("*").alias("holders"))
        .filter(col("holders") > 1)
    )
    components = connected_components(
        tin_keys.join(shared_keys, "trait").select("tin", "first_tin")
    )
    cluster_sizes = scratch.keep(
        components.groupBy("root").agg((count("*") + 1).alias("cluster_size"))
    )
    clusters = components.join(cluster_sizes, "root").unionByName(
        cluster_sizes.withColumn("node", col("root"))
    )
    return scratch.advance(
        tin_keys.select("tin")
        .distinct()
        .join(clusters, col("tin") == col("node"), "left")
        .select(
            "tin",
            coalesce("root", "tin").alias("cluster_tin"),
            coalesce("cluster_size", lit(1)).alias("cluster_size"),
        )
    )


def successor_chains(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trace businesses that re-register under a new taxpayer number to their first registration.

    A TIN succeeds another if its first period starts when the other's last period ends, with the
    same name and region. If several predecessors match, the smallest TIN is used.
    """
    scratch = Scratch(spark)
    lifespans = scratch.keep(
        read_periods(spark, data_dir, ["org_name", "region"])
        .groupBy("tin")
        .agg(
            F.min(struct(col(START).alias("month"), "org_name", "region")).alias(
                "opening"
            ),
            F.max(struct(col(END).alias("month"), "org_name", "region")).alias(
                "closing"
            ),
        )
    )
    predecessors = scratch.keep(
        lifespans.groupBy(col("closing").alias("opening")).agg(
            F.min("tin").alias("predecessor_tin")
        )
    )
    organizations = scratch.advance(
        lifespans.join(predecessors, "opening", "left").select(
            "tin", "predecessor_tin", col("opening.month").alias("opened_dt")
        )
    )
    edges = organizations.filter(isnotnull("predecessor_tin")).select(
        "tin", "predecessor_tin"
    )
    root_dates = organizations.select(
        col("tin").alias("root"), col("opened_dt").alias("root_dt")
    )
    roots = find_roots(edges).join(root_dates, "root").withColumnRenamed("node", "tin")
    return organizations.join(roots, "tin", "left").select(
        "tin",
        "predecessor_tin",
        coalesce("root", "tin").alias("root_tin"),
        zeroifnull("steps").alias("generation"),
        coalesce("root_dt", "opened_dt").alias("founded_dt"),
    )
