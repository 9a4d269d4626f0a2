from decimal import Decimal

from caretrail.operators import compliance, star
from tests.helpers import claim, raw_frame, visit


def _funders(spark):
    return spark.createDataFrame(
        [("FN001", "Fund A", Decimal("150.00"), 3), ("FN002", "Fund B", Decimal("1000.00"), 10)],
        "funder_id string, funder_name string, claim_limit decimal(12,2), documentation_sla_days int")


def test_claim_limit_breaches_by_funder_and_month(spark):
    claims = star.claim_batch(raw_frame(spark, "claims", [
        claim(1, claim_amount=150.00), claim(2, claim_amount=150.01), claim(3, claim_amount=400.0),
        claim(4, claim_amount=400.0, claim_date="2024-02-01"), claim(5, funder_id="FN002", claim_amount=999.0),
        claim(6, funder_id="FN999", claim_amount=5000.0)]))
    got = {(r["funder_id"], r["month"]): (r["breach_count"], float(r["breached_amount"]), float(r["excess_amount"]))
           for r in compliance.claim_limit_breaches(claims, _funders(spark)).collect()}
    assert got == {("FN001", "2024-01"): (2, 550.01, 250.01), ("FN001", "2024-02"): (1, 400.0, 250.0)}


def test_documentation_sla_breaches_count_each_billed_visit_once(spark):
    visits = star.visit_batch(raw_frame(spark, "service_visits", [
        visit(1, documentation_delay_days=3), visit(2, documentation_delay_days=4),
        visit(3, documentation_delay_days=None), visit(4, documentation_delay_days=9, visit_status="Missed")]))
    claims = star.claim_batch(raw_frame(spark, "claims", [
        claim(1), claim(2), claim(12, visit_id="VS0000002"), claim(3), claim(4),
        claim(5, visit_id="VS0000002", funder_id="FN002")]))
    got = {r["funder_id"]: (r["billed_visits"], r["late_visits"], r["breach_rate_pct"])
           for r in compliance.documentation_sla_breaches(visits, claims, _funders(spark)).collect()}
    assert got == {"FN001": (3, 1, 33.3), "FN002": (1, 0, 0.0)}
