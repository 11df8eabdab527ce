"""Segmentation of organizations by size and margin."""

from pyspark.ml.clustering import KMeans
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, lit, stddev_pop, struct

from firmledger.models.fitting import as_vector, log_size, margin
from firmledger.plans.facts import METRIC_COLUMNS, ORG_YEAR_KEY, read_metrics
from firmledger.runtime import materialize


def _standardize_features(
    df: DataFrame, features: dict[str, Column]
) -> dict[str, Column]:
    """Scale features to zero mean and unit variance, dropping those that are constant in ``df``."""
    stats = df.agg(*(struct(avg(expr), stddev_pop(expr)) for expr in features.values()))
    return {
        name: (feature - mean) / stddev
        for (name, feature), (mean, stddev) in zip(features.items(), stats.first())
        if stddev
    }


def org_segments(
    spark: SparkSession, data_dir: str, segments: int = 8, seed: int = 1
) -> DataFrame:
    """Cluster organizations by revenue, headcount and margin using k-means.

    Uses the latest year in which any organization has both positive revenue and a headcount.
    """
    metrics = read_metrics(spark, data_dir).select(*ORG_YEAR_KEY, *METRIC_COLUMNS)
    eligible = materialize(metrics.filter("revenue > 0 AND employees_count >= 0"))
    latest = eligible.filter(col("year") == lit(eligible.agg(F.max("year")).first()[0]))
    features = {
        "revenue": log_size("revenue"),
        "employees": log_size("employees_count"),
        "margin": margin(),
    }
    scaled_features = _standardize_features(latest, features)
    if not scaled_features:
        return latest.withColumn("segment", lit(0))
    points = latest.select("*", as_vector(scaled_features))
    kmeans = KMeans(
        k=segments, seed=seed, maxIter=50, tol=0.01, predictionCol="segment"
    )
    return kmeans.fit(points).transform(points).drop("features")
