"""Organization history queries over valid time and transaction time."""

from firmledger.history.revisions import (
    finance_restatements,
    late_register_entries,
    registry_bitemporal_history,
    snapshot_diff,
)
from firmledger.history.timelines import (
    attribute_change_log,
    coarse_histories,
    org_history_bridge,
    prevailing_year_attributes,
    registry_as_of,
    registry_gaps,
    repaired_periods,
)

__all__ = [
    "attribute_change_log",
    "coarse_histories",
    "finance_restatements",
    "late_register_entries",
    "org_history_bridge",
    "prevailing_year_attributes",
    "registry_as_of",
    "registry_bitemporal_history",
    "registry_gaps",
    "repaired_periods",
    "snapshot_diff",
]
