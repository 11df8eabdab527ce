"""Jobs that build and maintain the warehouse, from staging to the yearly mart."""

from firmledger.plans.backfill import metrics_by_snapshot
from firmledger.plans.dimensions import (
    dim_org_activity,
    dim_org_base,
    dim_org_cat,
    dim_org_geo,
    dim_organizations,
    dim_regions,
)
from firmledger.plans.facts import fct_org_employees, fct_org_finance
from firmledger.plans.incremental import (
    dim_org_cat_merge,
    fct_finance_upsert,
    mart_incremental_refresh,
)
from firmledger.plans.ods import ods_empl, ods_revexp, ods_smb
from firmledger.plans.periods import clean_periods, registry_dedup
from firmledger.plans.profile import org_year_profile
from firmledger.plans.refresh import (
    warehouse_from_files,
    warehouse_full_refresh,
    yearly_smb_metrics,
)
from firmledger.plans.snapshots import (
    snapshot_history_empl,
    snapshot_history_revexp,
    snapshot_history_smb,
)
from firmledger.plans.staging import (
    rejected_file_lines,
    stage_smb,
    stage_yearly_figures,
)

__all__ = [
    "clean_periods",
    "dim_org_activity",
    "dim_org_base",
    "dim_org_cat",
    "dim_org_cat_merge",
    "dim_org_geo",
    "dim_organizations",
    "dim_regions",
    "fct_finance_upsert",
    "fct_org_employees",
    "fct_org_finance",
    "mart_incremental_refresh",
    "metrics_by_snapshot",
    "ods_empl",
    "ods_revexp",
    "ods_smb",
    "org_year_profile",
    "registry_dedup",
    "rejected_file_lines",
    "snapshot_history_empl",
    "snapshot_history_revexp",
    "snapshot_history_smb",
    "stage_smb",
    "stage_yearly_figures",
    "warehouse_from_files",
    "warehouse_full_refresh",
    "yearly_smb_metrics",
]
