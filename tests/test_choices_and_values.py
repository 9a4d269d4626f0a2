"""Filters, features and other choices of the jobs, and values of small reports. All rows are made up for the tests."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from caretrail.operators import audit, enrich, reports, risk
from caretrail.plans import catalog
from caretrail.plans import model as model_plan
from caretrail.sources.raw import source_status
from caretrail.sources.store import TableStore
from tests.conftest import data_dir
from tests.helpers import allocation, claim, client, exception, raw_frame, visit


def write_extracts(spark, folder, **tables):
    for table in ("care_clients", "workers", "funders", "funding_allocations", "service_visits", "claims", "reconciliation_exceptions"):
        raw_frame(spark, table, tables.get(table, [])).coalesce(1).write.parquet(f"{folder}/{table}.parquet")


def test_hours_tolerance_has_no_row_without_an_hours_column(spark, scratch):
    raw_frame(spark, "workers", []).write.parquet(f"{scratch}/workers.parquet")
    for table in ("care_clients", "funders", "funding_allocations", "claims", "reconciliation_exceptions"):
        raw_frame(spark, table, []).write.parquet(f"{scratch}/{table}.parquet")
    raw_frame(spark, "service_visits", [visit(1)]).drop("scheduled_hours").write.parquet(f"{scratch}/service_visits.parquet")
    found = catalog.check_hours_tolerance(spark, scratch)
    assert found.columns == ["table_name", "column_name", "status", "violations"] and found.count() == 0


@pytest.mark.parametrize("filters, kept", [
    ({}, {1, 2, 3, 4}), ({"cities": ["Toronto"]}, {1, 2}), ({"cities": ["toronto"]}, set()),
    ({"cities": ["Toronto", "Ottawa"], "programs": ["Respite"]}, {3}), ({"funder_names": ["North Fund"]}, {1, 3}),
    ({"date_from": "2024-01-02"}, {2, 3}), ({"date_to": "2024-01-02"}, {1, 2}),
    ({"date_from": "2024-01-02", "date_to": "2024-01-02", "funder_names": ["North Fund"]}, set())])
def test_every_filter_of_claims_and_its_nulls(spark, filters, kept):
    # The fourth claim has no date, city, program or funder.
    rows = [(1, "2024-01-01", "Toronto", "Home Care", "North Fund"), (2, "2024-01-02", "Toronto", None, "South Fund"),
            (3, "2024-01-03", "Ottawa", "Respite", "North Fund"), (4, None, None, None, None)]
    details = spark.createDataFrame(rows, "id int, service_date string, city string, service_program string, funder_name string")
    details = details.withColumn("service_date", F.col("service_date").cast("date"))
    assert {r["id"] for r in enrich.filter_claims(details, **filters).collect()} == kept


def test_the_filter_job_passes_its_filters_on(spark):
    whole = catalog.filter_claims(spark, data_dir("sf0.001"))
    chosen = {"cities": [whole.where("city is not null").first()["city"]], "date_from": "2024-03-01", "date_to": "2024-09-30"}
    expected = whole.where(F.col("city").isin(chosen["cities"]) & F.col("service_date").between("2024-03-01", "2024-09-30"))
    assert catalog.filter_claims(spark, data_dir("sf0.001"), **chosen).count() == expected.count() > 0


def test_a_year_is_read_as_a_range_of_dates(spark):
    shown = spark.conf.get("spark.sql.maxMetadataStringLength")
    spark.conf.set("spark.sql.maxMetadataStringLength", "10000")
    plan = catalog.monthly_operations(spark, data_dir("sf0.001"))._jdf.queryExecution().sparkPlan().toString()
    spark.conf.set("spark.sql.maxMetadataStringLength", shown)
    for column in ("service_date", "claim_date", "detected_date"):
        assert f"GreaterThanOrEqual({column},2024-01-01)" in plan and f"LessThanOrEqual({column},2024-12-31)" in plan


def test_missing_extracts_are_reported(spark, scratch):
    raw_frame(spark, "claims", [claim(1), claim(2)]).write.parquet(f"{scratch}/claims.parquet")
    found = {r["table_name"]: (r["status"], r["row_count"], r["all_loaded"]) for r in source_status(spark, scratch, ["claims", "workers"]).collect()}
    assert found == {"claims": ("loaded", 2, False), "workers": ("missing", 0, False)}


def test_constraint_violations_are_counted(spark):
    tables = {
        "care_clients": [client(1), client(1)], "workers": [{"worker_id": "WK0001", "worker_name": "A"}],
        "funders": [{"funder_id": "FN001", "funder_name": "North Fund"}], "funding_allocations": [allocation(1, allocated_amount=-5)],
        "service_visits": [visit(1), visit(2, client_id="CL99999"), visit(3, client_id="CL99999")],
        "claims": [claim(1), claim(1), claim(1), claim(2, funder_id="FN999")], "reconciliation_exceptions": [exception(1)]}
    found = audit.constraint_violations({table: raw_frame(spark, table, rows) for table, rows in tables.items()})
    counts = {(r["table_name"], r["constraint_type"], r["column_name"]): r["violations"] for r in found.collect()}
    assert counts["dim_client", "primary_key", "client_id"] == 1 and counts["fact_claim", "primary_key", "claim_id"] == 2
    assert counts["fact_service_visit", "foreign_key", "client_id"] == 2 and counts["fact_claim", "foreign_key", "funder_id"] == 1
    assert counts["fact_service_visit", "primary_key", "visit_id"] == counts["fact_claim", "foreign_key", "client_id"] == 0


def test_review_queue_and_bands(spark):
    scores = spark.createDataFrame(
        [(f"CM{i:03d}", "CL1", "FN1", None, "Approved", score, band, "On-time") for i, (score, band) in enumerate(
            [(0.2, "Low"), (0.9, "High"), (0.5, "Medium"), (0.9, "High"), (None, "High")])],
        "claim_id string, client_id string, funder_id string, claim_amount decimal(10,2), claim_status string, "
        "risk_score double, risk_band string, reason_summary string")
    assert [r["claim_id"] for r in reports.review_queue(scores, 3).collect()] == ["CM001", "CM003", "CM002"]
    assert {tuple(r) for r in reports.risk_band_distribution(scores).collect()} == {("Low", 1), ("High", 3), ("Medium", 1)}


def test_printed_reports_keep_order_and_format_values(spark):
    rows = [("b", 1234567, 66.65, -5.0, 7500.5, dt.date(2024, 3, 1), True), ("a", None, None, None, None, None, None),
            ("c", 7, 100.0, 1234.5, 0.0, dt.date(2024, 3, 2), False)]
    report = spark.createDataFrame(rows, "name string, total_visits long, approval_rate double, spend double, used_hours double, day date, at_risk boolean")
    report = report.withColumns({"spend": F.col("spend").cast("decimal(20,2)"), "used_hours": F.col("used_hours").cast("decimal(10,1)")})
    printed = reports.printed_report(report, ["name"])
    assert printed.columns == ["line", "Name", "Total Visits", "Approval Rate", "Spend", "Used Hours", "Day", "At Risk"]
    assert [tuple(r) for r in printed.orderBy("line").collect()] == [
        (1, "a", None, None, None, None, None, None),
        (2, "b", "1,234,567", "66.7%", "C$-5.00", "7,500.5", "2024-03-01", "Yes"),
        (3, "c", "7", "100.0%", "C$1,234.50", "0.0", "2024-03-02", "No")]
    cells = {(r["report"], r["line"], r["position"]): (r["heading"], r["value"]) for r in reports.printed_cells({"own": printed}).collect()}
    assert len(cells) == 21 and cells["own", 2, 2] == ("Total Visits", "1,234,567") and cells["own", 1, 7] == ("At Risk", None)


def test_one_hot_refuses_free_text(spark):
    features = spark.createDataFrame([(f"type {i}", "x") for i in range(9)], "funding_type string, service_type string")
    assert len(risk.one_hot_features(features, max_levels=9).columns) == 10
    with pytest.raises(ValueError, match="funding_type"):
        risk.one_hot_features(features, max_levels=8)


def test_left_out_features_play_no_part(spark, scratch):
    # Made-up claims whose label is the duplicate flag; the amount says nothing.
    rows = [(f"CM{i:04d}", float(i % 7), float(i % 3 == 0), int(i % 3 == 0), dt.date(2024, 1, 1) + dt.timedelta(days=i)) for i in range(240)]
    matrix = spark.createDataFrame(rows, "claim_id string, log_claim_amount double, has_duplicate_flag double, label int, claim_date date")
    features = ["log_claim_amount", "has_duplicate_flag"]
    found = {r["left_out"]: r for r in model_plan.feature_ablation(
        matrix, "2024-05-31", TableStore(spark, scratch + "/store"), scratch + "/models", features).collect()}
    assert {name: (r["feature_count"], r["training_claims"], r["scored_claims"]) for name, r in found.items()} == {
        "none": (2, 152, 88), "log_claim_amount": (1, 152, 88), "has_duplicate_flag": (1, 152, 88)}
    assert found["none"]["roc_auc"] == 1 and found["none"]["auc_loss"] == 0 and found["log_claim_amount"]["auc_loss"] == 0
    assert found["has_duplicate_flag"]["auc_loss"] > 0.3
    early = model_plan.feature_ablation(matrix, "2024-01-05", TableStore(spark, scratch + "/none"), scratch + "/no", features)
    assert early.count() == 0
    with pytest.raises(ValueError, match="no_such_feature"):
        risk.check_features(["no_such_feature"])


def test_chosen_features_reach_training_and_scoring(spark, scratch):
    few = ["has_late_submission", "service_type"]
    metrics = catalog.train_risk_model(spark, data_dir("sf0.001"), few).first()
    assert metrics["feature_count"] == 2
    assert catalog.model_matrix(spark, data_dir("sf0.001"), few).columns == ["claim_id", *few, "label"]
    # Without other inputs, claims that agree in both features get one score.
    scores = catalog.risk_scores(spark, data_dir("sf0.001"), few).select("claim_id", "risk_score")
    alike = scores.join(catalog.model_matrix(spark, data_dir("sf0.001"), few), "claim_id").groupBy(*few).agg(
        F.count_distinct("risk_score").alias("scores"))
    assert alike.where("scores > 1").count() == 0 and alike.count() > 2
