import datetime as dt

from pyspark.sql import functions as F

from caretrail.operators import star
from tests.helpers import T0, claim, exception, raw_frame, visit


def test_latest_version_wins_with_ties_broken_by_other_columns(spark):
    later = T0 + dt.timedelta(days=1)
    rows = [claim(1, claim_status="Pending Review"), claim(1, claim_status="Approved", extracted_at=later),
            claim(2, claim_status="Approved"), claim(2, claim_status="Rejected"),
            claim(3, rejection_reason=None), claim(3, rejection_reason="Late"),
            claim(4, claim_amount=-5.0, extracted_at=later), claim(4)]
    got = {r["claim_id"]: r for r in star.claim_batch(raw_frame(spark, "claims", rows)).collect()}
    assert got["CM0000001"]["claim_status"] == "Approved"
    assert got["CM0000002"]["claim_status"] == "Rejected"
    assert got["CM0000003"]["rejection_reason"] == "Late"
    assert float(got["CM0000004"]["claim_amount"]) == 100.0
    assert got["CM0000001"]["date_key"] == 20240102


def test_claim_flags_default_false(spark):
    row = star.claim_batch(raw_frame(spark, "claims", [claim(1, submitted_late_flag=None,
                                                            duplicate_candidate_flag=None)])).first()
    assert row["submitted_late_flag"] is False and row["duplicate_candidate_flag"] is False


def test_upsert_overwrites_with_nulls_and_is_idempotent(spark):
    first = star.exception_batch(raw_frame(spark, "reconciliation_exceptions",
                                           [exception(1, resolved_date="2024-02-01"), exception(2)]))
    update = star.exception_batch(raw_frame(spark, "reconciliation_exceptions",
                                            [exception(1, resolved_date=None,
                                                       extracted_at=T0 + dt.timedelta(days=2))]))
    once = star.upsert(first, update, "exception_id")
    twice = star.upsert(once, update, "exception_id")
    rows = {r["exception_id"]: r["resolved_date"] for r in twice.collect()}
    assert rows == {"EX00001": None, "EX00002": None}
    assert sorted(map(tuple, once.collect())) == sorted(map(tuple, twice.collect()))
    assert twice.count() == 2


def test_insert_if_absent_keeps_existing_rows(spark):
    existing = spark.createDataFrame([("Personal Care", "Personal Care")], star.DIM_SERVICE_SPEC)
    visits = raw_frame(spark, "service_visits", [visit(1), visit(2, service_type="Nursing"),
                                                 visit(3, service_type="nursing"), visit(4, service_type=None)])
    merged = star.dim_service(visits, existing)
    again = star.dim_service(visits, merged)
    assert sorted(r[0] for r in again.collect()) == ["Nursing", "Personal Care", "nursing"]


def test_dim_date_has_monday_zero_and_quarters(spark):
    cal = star.calendar(spark, "2024-01-01", "2024-12-31")
    assert cal.count() == 366
    first = cal.filter(F.col("date_key") == 20240101).first()
    assert (first["day_of_week"], first["quarter"], first["year"]) == (0, 1, 2024)
    assert cal.filter(F.col("date_key") == 20241001).first()["quarter"] == 4


def test_visit_batch_parses_dates_and_keeps_orphans(spark):
    rows = [visit(1, client_id="CL99999", documentation_submitted_date="2024-01-05"),
            visit(2, documentation_submitted_date="bad")]
    got = {r["visit_id"]: r for r in star.visit_batch(raw_frame(spark, "service_visits", rows)).collect()}
    assert got["VS0000001"]["client_id"] == "CL99999"
    assert got["VS0000001"]["documentation_submitted_date"] == dt.date(2024, 1, 5)
    assert got["VS0000002"]["documentation_submitted_date"] is None
    assert got["VS0000001"]["date_key"] == 20240101
