"""Revenue distribution across organizations: ranks, quantiles, concentration and samples.

The profile is skewed: one group, such as a year's micro businesses, holds a large share of the
rows, so no job here sorts a whole group in a single task.
"""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrays_zip,
    avg,
    ceil,
    col,
    desc,
    floor,
    greatest,
    inline,
    isnotnull,
    lit,
    percentile_approx,
    row_number,
    when,
)

from firmledger.operators.ranking import with_lower_count, with_position
from firmledger.plans.dimensions import ORGANIZATIONS
from firmledger.plans.profile import read_profile
from firmledger.plans.warehouse import Warehouse
from firmledger.runtime import Scratch, materialize

PERCENTILES = (10, 25, 50, 75, 90, 99)
# The relative rank error of an approximate quantile is at most 1 / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 2_000


def _read_profiles_with_revenue(
    spark: SparkSession, data_dir: str, stored_in: str | None
) -> DataFrame:
    """Read the profile rows with non-null revenue."""
    return read_profile(spark, data_dir, stored_in).filter(isnotnull("revenue"))


def top_organizations(
    spark: SparkSession, data_dir: str, count: int = 10, stored_in: str | None = None
) -> DataFrame:
    """List the organizations with the highest revenue in each region and year.

    Spark also applies the ``row_number`` limit before the shuffle, so each task shuffles only its
    local top rows per region and year.
    """
    rank_window = Window.partitionBy("year", "region").orderBy(
        desc("revenue"), "org_sk"
    )
    top_orgs = (
        _read_profiles_with_revenue(spark, data_dir, stored_in)
        .withColumn("revenue_rank", row_number().over(rank_window))
        .filter(col("revenue_rank") <= count)
    )
    if stored_in:
        org_dim = Warehouse(spark, stored_in).table_of(ORGANIZATIONS).read()
        top_orgs = top_orgs.join(org_dim, "org_sk", "left")
    else:
        top_orgs = top_orgs.withColumnRenamed("organization", "tin")
    output_cols = [
        "org_sk",
        "tin",
        "category",
        "main_okved_class",
        "revenue",
        "employees_count",
    ]
    return top_orgs.select("year", "region", "revenue_rank", *output_cols)


def revenue_concentration(
    spark: SparkSession, data_dir: str, stored_in: str | None = None
) -> DataFrame:
    """Measure the concentration of positive revenue within each activity class and year.

    Returns the Herfindahl index, the four-firm concentration ratio and the Gini coefficient. Gini
    is defined over all pairs but is computed here from ranks: each revenue is added once per row
    ranked below it and subtracted once per row ranked above it.
    """
    group_cols = ["year", "main_okved_class"]
    revenue = col("revenue")
    order_cols = ["revenue", "organization"]
    positive_revenues = (
        read_profile(spark, data_dir, stored_in)
        .filter(revenue > 0)
        .select(*group_cols, *order_cols)
    )
    share = revenue / col("total")
    count_below = col("position")
    count_above = col("group_size") - 1 - count_below
    measures = [
        F.count("*").alias("organizations"),
        F.max("total").alias("revenue_sum"),
        F.sum(share * share).alias("hhi"),
        F.sum(when(count_above < 4, share)).alias("top4_share"),
        greatest(avg((count_below - count_above) * share), lit(0.0)).alias("gini"),
    ]
    with Scratch(spark) as scratch:
        ranked = with_position(positive_revenues, group_cols, order_cols, scratch.keep)
        totals = scratch.keep(
            ranked.groupBy(*group_cols).agg(F.sum(revenue).alias("total"))
        )
        return materialize(
            ranked.join(totals, group_cols).groupBy(*group_cols).agg(*measures)
        )


def peer_revenue_percentiles(
    spark: SparkSession, data_dir: str, stored_in: str | None = None
) -> DataFrame:
    """Compute exact revenue percentile ranks within each size category and year.

    ``lower_peers`` counts peers with strictly lower revenue, so ties share a percentile and decile.
    """
    revenues = _read_profiles_with_revenue(spark, data_dir, stored_in).select(
        "org_sk", "year", "category", "revenue"
    )
    peer_count = col("group_size")
    lower_count = col("lower_count")
    return with_lower_count(revenues, ["year", "category"], "revenue", "org_sk").select(
        "org_sk",
        "year",
        "category",
        "revenue",
        peer_count.alias("peers"),
        lower_count.alias("lower_peers"),
        (lower_count / greatest(peer_count - 1, lit(1))).alias("percentile"),
        (floor(10 * lower_count / peer_count) + 1).cast("int").alias("decile"),
    )


def approx_revenue_quantiles(
    spark: SparkSession, data_dir: str, stored_in: str | None = None
) -> DataFrame:
    """Estimate revenue quantiles per year and size category using mergeable sketches."""
    probabilities = [percentile / 100 for percentile in PERCENTILES]
    group_stats = (
        _read_profiles_with_revenue(spark, data_dir, stored_in)
        .groupBy("year", "category")
        .agg(
            F.count("*").alias("organizations"),
            percentile_approx("revenue", probabilities, QUANTILE_ACCURACY).alias(
                "quantiles"
            ),
        )
    )
    quantile_cols = inline(arrays_zip(lit(list(PERCENTILES)), "quantiles")).alias(
        "pct", "revenue"
    )
    quantiles = group_stats.select("*", quantile_cols)
    return quantiles.select("year", "category", "pct", "organizations", "revenue")


def audit_sample(
    spark: SparkSession, data_dir: str, one_in: int = 50, stored_in: str | None = None
) -> DataFrame:
    """Draw a deterministic sample of organization-years, stratified by year, category and region.

    Selects the lowest keys in each stratum. Keys are hashes, so the sample is independent of the
    measures and tends to include the same organizations each year. The weights in a stratum sum to
    its size.
    """
    stratum_cols = ["year", "category", "region"]
    profile = read_profile(spark, data_dir, stored_in)
    population = profile.select("org_sk", *stratum_cols, "revenue", "employees_count")
    stratum_size = col("group_size")
    sample_size = ceil(stratum_size / one_in)
    with Scratch(spark) as scratch:
        return materialize(
            with_position(population, stratum_cols, ["org_sk"], scratch.keep)
            .filter(col("position") < sample_size)
            .select(
                *population.columns,
                stratum_size.alias("stratum_size"),
                (stratum_size / sample_size).alias("weight"),
            )
        )
