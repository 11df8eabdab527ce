"""Model of the risk that an organization leaves the register."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, date_sub, isnull, lit

from firmledger.models.fitting import fit_probability, log_size, margin
from firmledger.operators.timelines import END, START, covers_december
from firmledger.plans.facts import read_metrics
from firmledger.plans.periods import read_periods
from firmledger.runtime import materialize


def _build_features() -> dict[str, Column]:
    """Return the feature expressions, using only data available at year end."""
    return {
        "revenue": log_size("revenue"),
        "no_revenue": col("revenue") <= 0,
        "margin": margin(),
        "made_a_loss": margin() < 0,
        "margin_so_far": col("margin_so_far"),
        "employees": log_size("employees_count"),
        "no_headcount": isnull("employees_count"),
        "is_micro": col("category") == 1,
        "age": log_size(col("year") - F.year("first_start")),
    }


def exit_risk_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate how likely each organization is to leave the register by the end of next year.

    A logistic regression trained on earlier years scores the organizations that report for the
    latest finance year and are registered in December of that year. ``exited`` is the observed
    label. To avoid leakage, no feature uses the label, later years or period end dates.
    """
    year = col("year")
    org_window = Window.partitionBy("tin")
    metrics = materialize(read_metrics(spark, data_dir).filter("has_finance"))
    periods = read_periods(spark, data_dir, ["category"]).withColumns(
        {
            "first_start": F.min(START).over(org_window),
            "last_end": F.max(END).over(org_window),
        }
    )
    samples = materialize(
        metrics.withColumn(
            "margin_so_far", avg(margin()).over(org_window.orderBy("year"))
        )
        .join(periods, "tin")
        .filter(covers_december(year))
        .withColumn("exited", F.year(date_sub("last_end", 1)) <= year + 1)
    )
    is_latest = year == lit(metrics.agg(F.max(year)).first()[0])
    risk = fit_probability(samples.filter(~is_latest), _build_features(), col("exited"))
    return samples.filter(is_latest).select("tin", year, "exited", risk.alias("risk"))
