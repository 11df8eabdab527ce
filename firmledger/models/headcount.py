"""Imputation of missing yearly headcounts."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expm1, isnotnull, log1p, when, zeroifnull

from firmledger.models.fitting import clamp, fit_least_squares, is_held_out, log_size
from firmledger.plans.profile import PROFILE_COLUMNS, read_profile
from firmledger.runtime import materialize

# A group's mean residual is shrunk as if it had this many extra rows with a zero residual.
_CLASS_SHRINKAGE = 20
_OWN_SHRINKAGE = 0.5
# Approximately the log of the largest headcount that the source can store.
_MAX_LOG_SIZE = 21.0


def _build_features() -> dict[str, Column]:
    return {
        "revenue": log_size("revenue"),
        "expenditure": log_size("expenditure"),
        "expenditure_squared": log_size("expenditure") ** 2,
        **{f"category_{size}": col("category") == size for size in (1, 2, 3)},
    }


def headcount_imputation(
    spark: SparkSession, data_dir: str, stored_in: str | None = None
) -> DataFrame:
    """Estimate the headcount for every profile year with positive revenue.

    A regression on financials and size category is adjusted by the residuals of the activity class,
    then by the residuals of the organization's other years. Headcounts of ``held_out``
    organizations are excluded from all three steps so that they can be used for evaluation.
    """
    employees = col("employees_count")
    samples = materialize(
        read_profile(spark, data_dir, stored_in)
        .filter(col("revenue") > 0)
        .select(*PROFILE_COLUMNS, is_held_out())
        .withColumn(
            "target", when(~col("held_out") & (employees >= 0), log1p(employees))
        )
    )
    fitted = fit_least_squares(
        samples.filter(isnotnull("target")), _build_features(), col("target")
    )
    estimate = col("estimate")
    residual = col("target") - estimate
    estimated = samples.withColumn("estimate", fitted)

    class_effect = (F.sum(residual) / (count(residual) + _CLASS_SHRINKAGE)).alias(
        "class_effect"
    )
    class_effects = materialize(estimated.groupBy("main_okved_class").agg(class_effect))
    estimated = estimated.join(class_effects, "main_okved_class")
    estimated = estimated.withColumn("estimate", estimate + zeroifnull("class_effect"))

    org_window = Window.partitionBy("org_sk")
    other_residual_sum = zeroifnull(F.sum(residual).over(org_window)) - zeroifnull(
        residual
    )
    other_year_count = count(residual).over(org_window) - residual.isNotNull().cast(
        "int"
    )
    corrected = estimate + other_residual_sum / (other_year_count + _OWN_SHRINKAGE)
    predicted = expm1(clamp(corrected, 0.0, _MAX_LOG_SIZE)).alias("predicted_employees")
    return estimated.select("org_sk", "year", "held_out", employees, predicted)
