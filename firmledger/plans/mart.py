"""Yearly mart: the profile aggregated by category, region and activity class."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count

from firmledger.plans.facts import METRIC_COLUMNS
from firmledger.plans.profile import YEAR_ATTRIBUTES
from firmledger.plans.warehouse import TableSpec

MART = TableSpec("dm", "yearly_smb_metrics", ("year", *YEAR_ATTRIBUTES))
MEASURES = ("organizations_count", *(f"{metric}_sum" for metric in METRIC_COLUMNS))


def build_mart(profile: DataFrame, scope: Sequence[str] = ()) -> DataFrame:
    """Count organizations and sum their metrics per group. A sum is null if all inputs are null."""
    sums = [F.sum(metric).alias(f"{metric}_sum") for metric in METRIC_COLUMNS]
    return profile.groupBy(*scope, *MART.key).agg(
        count("*").alias("organizations_count"), *sums
    )
