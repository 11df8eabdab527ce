"""Models trained on the register and the yearly metrics."""

from firmledger.models.activity_names import activity_class_from_name
from firmledger.models.exit_risk import exit_risk_model
from firmledger.models.headcount import headcount_imputation
from firmledger.models.segments import org_segments

__all__ = [
    "activity_class_from_name",
    "exit_risk_model",
    "headcount_imputation",
    "org_segments",
]
