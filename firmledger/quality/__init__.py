"""Data quality reports on source issues and the records the warehouse drops because of them."""

from firmledger.quality.conflicts import (
    fact_conflicts,
    geo_key_collisions,
    overlap_conflict_groups,
    overlapping_periods,
)
from firmledger.quality.gates import (
    delivery_drift,
    delivery_verdicts,
    load_gate_report,
    primary_key_violations,
    rejected_values,
)
from firmledger.quality.integrity import warehouse_integrity
from firmledger.quality.reconciliation import (
    orphan_facts,
    reporting_coverage,
    revenue_outliers,
    revenue_reconciliation,
    unknown_year_causes,
)

__all__ = [
    "delivery_drift",
    "delivery_verdicts",
    "fact_conflicts",
    "geo_key_collisions",
    "load_gate_report",
    "orphan_facts",
    "overlap_conflict_groups",
    "overlapping_periods",
    "primary_key_violations",
    "rejected_values",
    "reporting_coverage",
    "revenue_outliers",
    "revenue_reconciliation",
    "unknown_year_causes",
    "warehouse_integrity",
]
