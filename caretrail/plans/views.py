"""Register the warehouse views as temporary views for spark.sql.

Each view is the DataFrame of its job, so SQL users and DataFrame users read
the same plans.
"""

from __future__ import annotations

from pyspark.sql import SparkSession

from caretrail.operators import views
from caretrail.plans.inputs import Inputs

VIEW_NAMES = [
    "vw_monthly_operations", "vw_funding_utilization", "vw_at_risk_funding",
    "vw_claims_rejection_by_funder", "vw_aging_exceptions", "vw_worker_capacity_violations",
    "vw_doc_delay_analysis", "vw_duplicate_claim_risk", "vw_client_service_summary",
]


def register_views(spark: SparkSession, data_dir: str, as_of: str = "2025-01-31",
                   year: int = 2024) -> list[str]:
    """Create or replace the nine warehouse views over the extracts in data_dir."""
    t = Inputs(spark, data_dir)
    utilization = views.funding_utilization(t.allocations, t.claims, t.visits, t.funders, as_of)
    frames = {
        "vw_monthly_operations": views.monthly_operations(t.visits, t.claims, t.exceptions, year),
        "vw_funding_utilization": utilization,
        "vw_at_risk_funding": views.at_risk_utilization(utilization),
        "vw_claims_rejection_by_funder": views.claims_rejection_by_funder(t.claims, t.funders),
        "vw_aging_exceptions": views.aging_exceptions(t.exceptions, as_of),
        "vw_worker_capacity_violations": views.worker_capacity_violations(t.visits, t.workers),
        "vw_doc_delay_analysis": views.doc_delay_analysis(t.visits, t.claims),
        "vw_duplicate_claim_risk": views.duplicate_claim_risk(t.claims),
        "vw_client_service_summary": views.client_service_summary(t.clients, t.visits, t.claims),
    }
    for name, df in frames.items():
        df.createOrReplaceTempView(name)
    return list(frames)
