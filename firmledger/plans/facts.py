"""Yearly fact tables. Organization-years with conflicting versions in a source are dropped."""

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, when

from firmledger.functions.keys import fact_key, org_key
from firmledger.operators.combine import union_by_name
from firmledger.operators.versions import (
    to_version_summaries,
    merge_version_summaries,
    has_single_version,
    deduplicate_and_drop_conflicts,
)
from firmledger.plans.warehouse import TableSpec, Warehouse
from firmledger.sources.extracts import read_valid
from firmledger.sources.schemas import FINANCE, HEADCOUNT, Source

ORG_YEAR_KEY = ("tin", "year")
METRIC_COLUMNS = (*FINANCE.values, *HEADCOUNT.values)


class FactTable(NamedTuple):
    """A fact table built from one source, with one row per organization and year."""

    name: str
    key: str
    source: Source

    @property
    def spec(self) -> TableSpec:
        return TableSpec("dds", self.name, (self.key,))

    def columns(self) -> list[Column | str]:
        """Return the expressions that project a source row onto the fact table's schema."""
        return [fact_key(self.key), org_key(), "year", *self.source.values]


FINANCE_FACT = FactTable("fct_org_finance", "org_fin_sk", FINANCE)
HEADCOUNT_FACT = FactTable("fct_org_employees", "org_empl_sk", HEADCOUNT)
FACTS = (FINANCE_FACT, HEADCOUNT_FACT)


def deduplicate_org_years(typed_df: DataFrame, source: Source) -> DataFrame:
    """Deduplicate a source by taxpayer number and year, dropping keys with conflicting values."""
    return deduplicate_and_drop_conflicts(typed_df, ORG_YEAR_KEY, source.values)


def read_finance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the current finance extract, dropping duplicates and conflicting organization-years."""
    return deduplicate_org_years(read_valid(spark, data_dir, FINANCE), FINANCE)


def build_fact(typed_df: DataFrame, fact: FactTable) -> DataFrame:
    """Build a fact table from the typed rows of its source."""
    return deduplicate_org_years(typed_df, fact.source).select(*fact.columns())


def union_metric_sources(finance: DataFrame, headcount: DataFrame) -> DataFrame:
    """Union both typed sources as version summaries, with the other source's columns left null."""
    return union_by_name(
        [
            to_version_summaries(finance, FINANCE.values),
            to_version_summaries(headcount, HEADCOUNT.values),
        ]
    )


def summarize_metrics(
    finance: DataFrame, headcount: DataFrame, key: Sequence[str] = ORG_YEAR_KEY
) -> DataFrame:
    """Aggregate both typed sources to one summary per key in one shuffle; a join needs two."""
    return merge_version_summaries(
        union_metric_sources(finance, headcount), key, METRIC_COLUMNS
    )


def mask_conflicting_metrics(
    summaries: DataFrame, key: Sequence[str] = ORG_YEAR_KEY
) -> DataFrame:
    """Null out a source's metrics for keys where its versions conflict.

    ``has_finance`` and ``has_headcount`` flag the sources with exactly one version.
    """
    has_finance = has_single_version(FINANCE.values)
    has_headcount = has_single_version(HEADCOUNT.values)
    return summaries.select(
        *key,
        has_finance.alias("has_finance"),
        has_headcount.alias("has_headcount"),
        *(when(has_finance, col(metric)).alias(metric) for metric in FINANCE.values),
        *(
            when(has_headcount, col(metric)).alias(metric)
            for metric in HEADCOUNT.values
        ),
    )


def get_consistent_metrics(
    summaries: DataFrame, key: Sequence[str] = ORG_YEAR_KEY
) -> DataFrame:
    """Return finance and headcount metrics for keys with a single version in either source."""
    return mask_conflicting_metrics(summaries, key).filter(
        col("has_finance") | col("has_headcount")
    )


def read_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the consistent finance and headcount metrics from the current extracts."""
    finance, headcount = (read_valid(spark, data_dir, fact.source) for fact in FACTS)
    return get_consistent_metrics(summarize_metrics(finance, headcount))


def _publish_fact(
    fact: FactTable, warehouse: Warehouse, data_dir: str, strict: bool
) -> DataFrame:
    fact_df = build_fact(read_valid(warehouse.spark, data_dir, fact.source), fact)
    return warehouse.publish(fact.spec, fact_df, strict).rows


def fct_org_finance(
    spark: SparkSession,
    data_dir: str,
    warehouse_dir: str | None = None,
    strict: bool = False,
) -> DataFrame:
    """Build the yearly revenue and expenditure fact table, excluding years with conflicts.

    Duplicates count once. Conflicting versions are all dropped, so the mart never depends on an
    arbitrary choice between them.
    """
    return _publish_fact(
        FINANCE_FACT, Warehouse(spark, warehouse_dir), data_dir, strict
    )


def fct_org_employees(
    spark: SparkSession,
    data_dir: str,
    warehouse_dir: str | None = None,
    strict: bool = False,
) -> DataFrame:
    """Build the yearly headcount fact table. A null count is valid but conflicts with a number."""
    return _publish_fact(
        HEADCOUNT_FACT, Warehouse(spark, warehouse_dir), data_dir, strict
    )
