from caretrail.operators import cleaning
from tests.helpers import allocation, claim, client, exception, raw_frame, visit


def counts(table, df):
    valid, rejected = cleaning.split(table, df)
    return valid.count(), rejected.count()


def test_clients_with_null_id_or_name_are_rejected(spark):
    rows = [client(i) for i in range(1, 6)]
    rows[2]["client_id"] = None
    assert counts("care_clients", raw_frame(spark, "care_clients", rows)) == (4, 1)
    rows = [client(i) for i in range(1, 6)]
    rows[0]["client_name"] = None
    assert counts("care_clients", raw_frame(spark, "care_clients", rows)) == (4, 1)


def test_null_city_is_still_valid(spark):
    rows = [client(1, client_id=None, client_name=None), client(2, city=None), client(3)]
    assert counts("care_clients", raw_frame(spark, "care_clients", rows)) == (2, 1)


def test_visit_rules_and_reasons_in_rule_order(spark):
    rows = [visit(1), visit(2, client_id=None, scheduled_hours=-1.0),
            visit(3, visit_id=None, service_date=None), visit(4, service_date="2024-02-30"),
            visit(5, scheduled_hours=None)]
    df = raw_frame(spark, "service_visits", rows)
    reasons = {r["visit_id"]: r["reject_reasons"] for r in cleaning.rejected_rows("service_visits", df).collect()}
    assert reasons == {
        "VS0000002": ["null:client_id", "negative:scheduled_hours"],
        None: ["null:visit_id", "null:service_date"],
        "VS0000004": ["null:service_date"],
        "VS0000005": ["null:scheduled_hours"],
    }
    assert counts("service_visits", df) == (1, 4)


def test_claim_rules(spark):
    rows = [claim(1), claim(2, claim_id=None), claim(3)]
    assert counts("claims", raw_frame(spark, "claims", rows)) == (2, 1)
    assert counts("claims", raw_frame(spark, "claims", [claim(1, claim_amount=-50.0)])) == (0, 1)


def test_allocation_and_exception_rules(spark):
    assert counts("funding_allocations", raw_frame(
        spark, "funding_allocations", [allocation(1), allocation(2, allocation_id=None)])) == (1, 1)
    assert counts("reconciliation_exceptions", raw_frame(
        spark, "reconciliation_exceptions", [exception(1), exception(2, exception_id=None)])) == (1, 1)


def test_every_row_lands_in_exactly_one_half_with_repeats_kept(spark):
    rows = [visit(1), visit(1), visit(2, worker_id=None), visit(2, worker_id=None), visit(3)]
    df = raw_frame(spark, "service_visits", rows)
    valid, rejected = counts("service_visits", df)
    assert (valid, rejected) == (3, 2)


def test_loading_summary_adds_rejected_rows_only_when_present(spark):
    tables = {
        "care_clients": raw_frame(spark, "care_clients", [client(1), client(2, client_name=None)]),
        "funders": raw_frame(spark, "funders", [{"funder_id": "FN001", "funder_name": "A"}]),
    }
    got = {r["table_name"]: (r["valid_rows"], r["rejected_rows"])
           for r in cleaning.loading_summary(tables).collect()}
    assert got == {"care_clients": (1, None), "care_clients_rejected": (None, 1), "funders": (1, None)}


def test_rejected_listing_uses_first_column_as_key(spark):
    tables = {"claims": raw_frame(spark, "claims", [claim(1, claim_amount=-1.0), claim(2, claim_date="N/A")])}
    got = sorted((r["row_key"], tuple(r["reject_reasons"])) for r in cleaning.rejected_listing(tables).collect())
    assert got == [("CM0000001", ("negative:claim_amount",)), ("CM0000002", ("null:claim_date",))]
