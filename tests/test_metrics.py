from pyspark.sql import Window
from decimal import Decimal

from pyspark.sql import functions as F

from caretrail.operators.ordering import with_position
from caretrail.operators import enrich, metrics, reports, views
from caretrail.operators.risk import risk_band
from tests.helpers import allocation, claim, client, exception, raw_frame, visit
from caretrail.operators import star


def current(spark, table, rows):
    builders = {"claims": star.claim_batch, "service_visits": star.visit_batch,
                "reconciliation_exceptions": star.exception_batch,
                "funding_allocations": star.allocation_batch, "care_clients": star.client_batch}
    return builders[table](raw_frame(spark, table, rows))


def test_executive_kpis_worked_example(spark):
    claims = current(spark, "claims", [claim(1, claim_amount=100.0), claim(2, claim_amount=200.0, claim_status="Rejected"),
                                        claim(3, claim_amount=300.0)])
    visits = current(spark, "service_visits", [visit(1), visit(2, visit_status="Cancelled", completed_hours=0.0)])
    exceptions = current(spark, "reconciliation_exceptions", [exception(1, exception_amount=500.0)])
    allocs = current(spark, "funding_allocations", [allocation(1, allocated_amount=200.0),
                                                   allocation(2, funder_id="FN002", allocated_amount=100000.0)])
    funding = enrich.funding_with_claims(allocs, claims)
    row = metrics.executive_kpis(visits, claims, exceptions, funding).first()
    assert (row["total_visits"], row["completed_visits"], float(row["completed_hours"])) == (2, 1, 2.0)
    assert float(row["total_claim_dollars"]) == 600.0 and row["approval_rate"] == 66.7
    assert (row["open_exceptions"], row["funding_at_risk_count"]) == (1, 1)


def test_executive_kpis_on_empty_inputs_gives_zeros(spark):
    claims = current(spark, "claims", [claim(1)]).limit(0)
    visits = current(spark, "service_visits", [visit(1)]).limit(0)
    exceptions = current(spark, "reconciliation_exceptions", [exception(1)]).limit(0)
    funding = enrich.funding_with_claims(current(spark, "funding_allocations", [allocation(1)]).limit(0), claims)
    row = metrics.executive_kpis(visits, claims, exceptions, funding).first()
    assert row["total_visits"] == 0 and row["approval_rate"] == 0.0 and row["funding_at_risk_count"] == 0


def test_monthly_trends_worked_example(spark):
    visits = current(spark, "service_visits", [
        visit(1, service_date="2024-01-15", completed_hours=2.0),
        visit(2, service_date="2024-01-20", completed_hours=3.0),
        visit(3, service_date="2024-02-10", completed_hours=0.0, documentation_delay_days=None)])
    claims = current(spark, "claims", [claim(1, claim_date="2024-01-16", claim_amount=100.0),
                                       claim(2, claim_date="2024-02-11", claim_amount=200.0, claim_status="Rejected")])
    exceptions = current(spark, "reconciliation_exceptions", [exception(1, detected_date="2024-01-20",
                                                                        exception_amount=500.0)])
    got = {r["month_label"]: r for r in metrics.monthly_trends(visits, claims, exceptions).collect()}
    jan, feb = got["2024-01"], got["2024-02"]
    assert (jan["total_visits"], float(jan["completed_hours"]), float(jan["claim_dollars"]),
            jan["approval_rate"], jan["exception_count"], float(jan["exception_amount"])) == (2, 5.0, 100.0, 100.0, 1, 500.0)
    assert (feb["total_visits"], float(feb["claim_dollars"]), feb["approval_rate"], feb["exception_count"]) == (1, 200.0, 0.0, 0)
    assert jan["doc_delay_rate"] == 100.0 and feb["doc_delay_rate"] == 0.0


def test_at_risk_uses_unrounded_utilization(spark):
    claims = current(spark, "claims", [claim(1, claim_amount=950.0), claim(2, client_id="CL00002", claim_amount=899.60)])
    allocs = current(spark, "funding_allocations", [allocation(1), allocation(2, client_id="CL00002"),
                                                    allocation(3, client_id="CL00003", allocated_amount=0.0)])
    funding = enrich.funding_with_claims(allocs, claims)
    assert [r["allocation_id"] for r in metrics.at_risk_funding(funding).collect()] == ["AL00001"]
    zero = funding.filter(F.col("allocation_id") == "AL00003").first()
    assert zero["utilization_pct"] == 0.0 and zero["at_risk"] is False


def test_rounded_view_admits_899_60_of_1000(spark):
    claims = current(spark, "claims", [claim(1, claim_amount=899.60)])
    allocs = current(spark, "funding_allocations", [allocation(1)])
    visits = current(spark, "service_visits", [visit(1)])
    funders = spark.createDataFrame([("FN001", "Fund", "Provincial")], "funder_id string, funder_name string, funding_type string")
    util = views.funding_utilization(allocs, claims, visits, funders, "2025-01-31")
    assert util.first()["utilization_pct"] == 90.0
    assert views.at_risk_utilization(util).count() == 1
    assert views.top_at_risk_funding(allocs, claims, funders).count() == 0


def test_spend_and_hours_are_not_multiplied_by_fan_out(spark):
    claims = current(spark, "claims", [claim(1, claim_amount=100.0), claim(2, claim_amount=200.0),
                                       claim(3, claim_amount=50.0, claim_status="Rejected")])
    visits = current(spark, "service_visits", [visit(1, completed_hours=1.0), visit(2, completed_hours=2.0),
                                               visit(3, completed_hours=3.0)])
    allocs = current(spark, "funding_allocations", [allocation(1)])
    row = views.allocation_spend(allocs, claims, visits).first()
    assert (float(row["approved_spend"]), row["utilization_pct"], float(row["actual_hours_billed"])) == (300.0, 30.0, 6.0)


def test_identical_allocations_each_carry_the_pair_spend(spark):
    claims = current(spark, "claims", [claim(1, claim_amount=100.0)])
    allocs = current(spark, "funding_allocations", [allocation(1), allocation(2)])
    rows = enrich.funding_with_claims(allocs, claims).collect()
    assert sorted(float(r["total_approved_spend"]) for r in rows) == [100.0, 100.0]


def test_aging_categories_and_elapsed_days(spark):
    rows = [exception(1, detected_date="2024-01-01", exception_status="Open"),
            exception(2, detected_date="2024-03-16"), exception(3, detected_date="2024-03-15"),
            exception(4, detected_date="2024-02-15"), exception(5, detected_date="2024-02-14"),
            exception(6, exception_status="Resolved"), exception(7, exception_status=None)]
    aged = {r["exception_id"]: (r["days_open"], r["aging_category"])
            for r in views.aging_exceptions(current(spark, "reconciliation_exceptions", rows), "2024-04-15").collect()}
    assert aged == {"EX00001": (105, "Critical"), "EX00002": (30, "Recent"), "EX00003": (31, "Aging"),
                    "EX00004": (60, "Aging"), "EX00005": (61, "Critical")}


def test_exception_aging_worked_ages(spark):
    rows = [exception(1, detected_date="2024-01-01"),
            exception(2, detected_date="2024-06-01", resolved_date="2024-07-01", exception_status="Resolved")]
    got = {r["exception_id"]: r["days_open"]
           for r in metrics.exception_aging(current(spark, "reconciliation_exceptions", rows), "2025-01-31").collect()}
    assert got == {"EX00001": 396, "EX00002": 30}


def test_rejection_rate_divides_by_all_funder_claims(spark):
    rows = [claim(i, claim_status="Rejected" if i <= 2 else "Approved", rejection_reason="Late" if i <= 2 else None)
            for i in range(1, 11)]
    funders = spark.createDataFrame([("FN001", "Fund")], "funder_id string, funder_name string")
    row = views.rejection_rate_by_funder(current(spark, "claims", rows), funders).first()
    assert (row["rejected_claims"], row["rejection_rate_pct"]) == (2, 20.0)


def test_dollar_and_count_approval_rates_differ(spark):
    claims = current(spark, "claims", [claim(1, claim_amount=100.0), claim(2, claim_amount=300.0, claim_status="Rejected")])
    assert metrics.claim_dollar_totals(claims).first()["approval_rate"] == 25.0
    empty = current(spark, "reconciliation_exceptions", [exception(1)]).limit(0)
    visits = current(spark, "service_visits", [visit(1), visit(2)])
    row = views.overall_kpis(visits, claims, empty).first()
    assert row["overall_approval_rate_pct"] == 50.0


def test_capacity_equal_is_not_flagged(spark):
    workers = spark.createDataFrame([("WK0001", "W", "RN", Decimal("4.0"))],
                                    "worker_id string, worker_name string, worker_type string, weekly_capacity_hours decimal(5,1)")
    visits = current(spark, "service_visits", [visit(1, service_date="2024-01-07"), visit(2, service_date="2024-01-05"),
                                               visit(3, service_date="2024-01-08", completed_hours=4.5)])
    got = [(str(r["week_start"]), r["capacity_utilization_pct"]) for r in metrics.worker_capacity(visits, workers).collect()]
    assert got == [("2024-01-08", 112.5)]


def test_risk_band_boundaries(spark):
    df = spark.createDataFrame([(0.35,), (0.3501,), (0.65,), (0.6501,)], "s double")
    assert [r[0] for r in df.select(risk_band(F.col("s"))).collect()] == ["Low", "Medium", "Medium", "High"]


def test_observations_sentences(spark):
    kpis = spark.createDataFrame([(50.0, 2, 5, Decimal("1000.00"))],
                                 "approval_rate double, funding_at_risk_count bigint, open_exceptions bigint, "
                                 "open_exception_exposure decimal(20,2)")
    exceptions = current(spark, "reconciliation_exceptions", [exception(1, priority="High")])
    got = [r["sentence"] for r in metrics.observations(kpis, exceptions).orderBy("position").collect()]
    assert got == [
        "Claim approval rate is 50.0%, below 60%. This suggests significant revenue cycle friction requiring attention.",
        "2 client-funder allocations are at or above 90% utilization, posing budget overrun risk.",
        "5 reconciliation exceptions remain open with C$1,000.00 in exposure.",
        "1 high-priority exceptions remain unresolved, requiring immediate analyst attention."]


def test_top_cities_attribute_late_visits_to_client_city(spark):
    clients = current(spark, "care_clients", [client(1, city="Ottawa"), client(2, city=None), client(3, city="ottawa")])
    visits = current(spark, "service_visits", [visit(1, client_id="CL00001", documentation_delay_days=3),
                                               visit(2, client_id="CL00001", documentation_delay_days=0),
                                               visit(3, client_id="CL00002", documentation_delay_days=5),
                                               visit(4, client_id="CL00003", documentation_delay_days=5)])
    got = [(r["city"], r["delayed_visits"]) for r in reports.doc_delay_top_cities(visits, clients).collect()]
    assert got == [("Ottawa", 1), ("ottawa", 1)]


def test_positions_are_complete_and_in_order_over_many_partitions(spark):
    rows = spark.range(0, 1_000_000, 1, 16).select(
        (F.xxhash64("id") % 1000).alias("value"), "id", F.repeat(F.lit("x"), 50).alias("wide"))
    placed = with_position(rows, [F.desc("value"), F.asc("id")])
    neighbours = Window.partitionBy(F.floor(F.col("position") / 10_000)).orderBy("position")
    found = placed.select("position", "value", F.lag("value").over(neighbours).alias("before")).agg(
        F.countDistinct("position"), F.min("position"), F.max("position"), F.count_if(F.col("before") < F.col("value")))
    assert tuple(found.first()) == (1_000_000, 1, 1_000_000, 0)
