from caretrail.operators import quality
from tests.helpers import claim, client, raw_frame, visit


def test_required_columns_missing_fail(spark):
    df = spark.createDataFrame([("CL00001",)], "client_id string")
    row = quality.check_required_columns(df, "care_clients").first()
    assert row["status"] == "FAIL" and "Missing columns" in row["detail"] and row["violations"] == 5


def test_nulls_warn_per_column_and_pass_per_clean_table(spark):
    tables = {
        "care_clients": raw_frame(spark, "care_clients", [client(1, city=None), client(2, city=None, intake_date=None)]),
        "claims": raw_frame(spark, "claims", [claim(1)]),
    }
    got = {(r["table_name"], r["column_name"]): (r["status"], r["violations"])
           for r in quality.check_nulls(tables).collect()}
    assert got == {("care_clients", "city"): ("WARN", 2), ("care_clients", "intake_date"): ("WARN", 1),
                   ("claims", None): ("PASS", 0)}


def test_non_negative_flags_negative_values(spark):
    tables = {
        "service_visits": raw_frame(spark, "service_visits", [visit(1, completed_hours=-1.0), visit(2)]),
        "claims": raw_frame(spark, "claims", [claim(1, claim_amount=-100.0)]),
        "care_clients": raw_frame(spark, "care_clients", [client(1)]),
    }
    got = {(r["table_name"], r["column_name"]): (r["status"], r["violations"])
           for r in quality.check_non_negative(tables).collect()}
    assert got == {("service_visits", "completed_hours"): ("WARN", 1),
                   ("claims", "claim_amount"): ("WARN", 1),
                   ("care_clients", None): ("PASS", 0)}


def test_hours_tolerance_is_strict_and_exact(spark):
    rows = [visit(1, scheduled_hours=5.0, completed_hours=6.0), visit(2, scheduled_hours=5.0, completed_hours=6.1),
            visit(3, scheduled_hours=5.0, completed_hours=9.0, visit_status="completed")]
    row = quality.check_hours_tolerance(raw_frame(spark, "service_visits", rows)).first()
    assert (row["status"], row["violations"]) == ("WARN", 1)


def test_foreign_keys_count_distinct_orphans_with_smallest_examples(spark):
    clients = raw_frame(spark, "care_clients", [client(i) for i in range(1, 6)])
    visits = raw_frame(spark, "service_visits",
                       [visit(i, client_id=f"CL{i:05d}") for i in range(1, 11)] + [visit(11, client_id="CL99999")])
    tables = {"care_clients": clients, "service_visits": visits}
    row = [r for r in quality.check_foreign_keys(tables).collect() if r["column_name"] == "client_id"][0]
    assert row["status"] == "FAIL" and row["violations"] == 6
    assert row["examples"] == ["CL00006", "CL00007", "CL00008", "CL00009", "CL00010"]


def test_duplicates_and_unique_ids_count_repeats_with_nulls_as_one(spark):
    rows = [client(i) for i in range(1, 11)] + [client(1), client(1, client_id=None), client(2, client_id=None)]
    tables = {"care_clients": raw_frame(spark, "care_clients", rows)}
    dup = quality.check_duplicates(tables).first()
    uniq = quality.check_unique_ids(tables).first()
    assert (dup["status"], dup["violations"], dup["column_name"]) == ("FAIL", 2, "client_id")
    assert (uniq["status"], uniq["violations"]) == ("FAIL", 2)


def test_date_parsable_counts_bad_strings_not_nulls(spark):
    rows = [claim(1, claim_date="2024-02-30"), claim(2, claim_date=""), claim(3, claim_date=None), claim(4)]
    row = quality.check_date_parsable({"claims": raw_frame(spark, "claims", rows)}).first()
    assert (row["column_name"], row["status"], row["violations"]) == ("claim_date", "WARN", 2)


def test_report_and_tally_cover_every_check(spark):
    tables = {"care_clients": raw_frame(spark, "care_clients", [client(1), client(1)]),
              "service_visits": raw_frame(spark, "service_visits", [visit(1)])}
    report = quality.quality_report(tables)
    checks = {r["check_name"] for r in report.collect()}
    assert {"check_required_columns", "check_nulls", "check_unique_ids", "check_date_parsable",
            "check_non_negative", "check_hours_tolerance", "check_foreign_keys", "check_duplicates"} <= checks
    tally = {r["status"]: r["findings"] for r in quality.status_tally(report).collect()}
    assert sum(tally.values()) == report.count()
