"""Statistics on the population of organizations."""

from firmledger.analytics.agglomerations import business_agglomerations
from firmledger.analytics.demography import (
    cohort_survival,
    monthly_stock_and_flow,
    region_relocations,
)
from firmledger.analytics.distribution import (
    approx_revenue_quantiles,
    audit_sample,
    peer_revenue_percentiles,
    revenue_concentration,
    top_organizations,
)
from firmledger.analytics.totals import (
    activity_hierarchy_rollup,
    approx_active_organizations,
    yearly_metrics_cube,
)
from firmledger.analytics.year_on_year import (
    category_transitions,
    job_flows,
    same_organization_growth,
)

__all__ = [
    "activity_hierarchy_rollup",
    "approx_active_organizations",
    "approx_revenue_quantiles",
    "audit_sample",
    "business_agglomerations",
    "category_transitions",
    "cohort_survival",
    "job_flows",
    "monthly_stock_and_flow",
    "peer_revenue_percentiles",
    "region_relocations",
    "revenue_concentration",
    "same_organization_growth",
    "top_organizations",
    "yearly_metrics_cube",
]
