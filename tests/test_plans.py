"""Plan shape: no Python UDFs, no Cartesian products between facts, pruned scans."""

import pytest

from caretrail.plans import catalog
from tests.conftest import data_dir

PLANNED = ["funding_with_claims", "claims_with_details", "executive_kpis", "monthly_trends",
           "client_service_summary", "worker_capacity", "doc_delay_analysis", "funder_scorecard",
           "overall_kpis", "monthly_operations", "quality_report", "constraint_violations",
           "risk_features", "claim_amount_quantiles_by_service", "funding_utilization"]


def _plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("name", PLANNED)
def test_no_python_udf_and_no_cartesian_product(spark, name):
    plan = _plan(getattr(catalog, name)(spark, data_dir("sf0.001")))
    assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan
    assert "CartesianProduct" not in plan


def test_report_scan_reads_one_table_and_only_the_needed_column(spark):
    df = catalog.visit_status_breakdown(spark, data_dir("sf0.001"))
    plan = df._jdf.queryExecution().sparkPlan().toString()
    assert plan.count("ReadSchema") == 1
    assert "ReadSchema: struct<visit_status:string>" in plan


def test_filters_reach_the_parquet_scan(spark):
    df = catalog.funding_with_claims(spark, data_dir("sf0.001"))
    plan = df._jdf.queryExecution().sparkPlan().toString()
    assert "PushedFilters: [IsNotNull(claim_status), EqualTo(claim_status,Approved)" in plan
