from caretrail.operators import metrics, views
from caretrail.plans import catalog
from caretrail.plans.inputs import Inputs, snapshot_key
from caretrail.schemas import RAW_TABLES
from caretrail.sources.raw import read_raw_table
from tests.conftest import data_dir
from tests.helpers import claim, raw_frame, visit


def _rows(df):
    return sorted(map(tuple, df.collect()), key=repr)


def test_materialized_and_in_plan_current_rows_give_the_same_reports(spark):
    folder = data_dir("odd")
    stored, direct = Inputs(spark, folder), Inputs(spark, folder, materialize=False)
    for t in (stored, direct):
        assert t.claims.count() > 0
    assert _rows(metrics.executive_kpis(stored.visits, stored.claims, stored.exceptions, stored.funding)) == \
        _rows(metrics.executive_kpis(direct.visits, direct.claims, direct.exceptions, direct.funding))
    assert _rows(views.client_service_summary(stored.clients, stored.visits, stored.claims)) == \
        _rows(views.client_service_summary(direct.clients, direct.visits, direct.claims))


def test_snapshot_key_changes_with_the_input_and_is_none_when_an_extract_is_missing(spark, scratch):
    a = snapshot_key(spark, data_dir("sf0.001"))
    b = snapshot_key(spark, data_dir("sf0.01"))
    assert a and b and a != b and snapshot_key(spark, data_dir("sf0.001")) == a
    assert snapshot_key(spark, scratch) is None


def test_a_report_prepares_only_the_tables_it_reads(spark, scratch):
    # Only the exceptions extract exists, so touching any other would fail.
    exceptions = read_raw_table(spark, data_dir("sf0.001"), "reconciliation_exceptions")
    exceptions.write.parquet(scratch + "/reconciliation_exceptions.parquet")
    assert _rows(catalog.exception_kpis(spark, scratch)) == _rows(catalog.exception_kpis(spark, data_dir("sf0.001")))


def test_missing_column_fails_the_report_and_is_skipped_by_null_counts(spark, scratch):
    for table in RAW_TABLES:
        df = read_raw_table(spark, data_dir("sf0.001"), table)
        (df.drop("city") if table == "care_clients" else df).write.parquet(f"{scratch}/{table}.parquet")
    found = catalog.quality_report(spark, scratch).where(
        "table_name = 'care_clients' and check_name = 'check_required_columns'").first()
    assert (found["status"], found["violations"]) == ("FAIL", 1)
    nulls = catalog.check_nulls(spark, scratch).where("table_name = 'care_clients'")
    assert "city" not in {r["column_name"] for r in nulls.collect()}


def test_scores_reuse_the_saved_model(spark, monkeypatch):
    folder = data_dir("sf0.01")
    first = _rows(catalog.risk_scores(spark, folder))
    monkeypatch.setattr(catalog.model_plan, "train_risk_model", None)
    assert _rows(catalog.risk_scores(spark, folder)) == first


def test_claims_are_encoded_when_labels_of_an_extract_differ_in_case(spark, scratch):
    folder = f"{scratch}/extracts"
    rows = {"claims": [claim(i, visit_id=f"V{i}", funder_id="FN001") for i in (1, 2, 3)],
            "service_visits": [visit(i, visit_id=f"V{i}", service_type=name)
                               for i, name in enumerate(("Nursing", "Respite Care", "respite care"), 1)],
            "funders": [{"funder_id": "FN001", "funding_type": "Federal"}]}
    for table, listed in rows.items():
        raw_frame(spark, table, listed).write.parquet(f"{folder}/{table}.parquet")
    catalog.one_hot_features(spark, folder).write.parquet(f"{scratch}/encoded")
    out = spark.read.parquet(f"{scratch}/encoded")
    assert out.columns[-2:] == ["service_Respite_Care", "service_respite_care_2"]
    assert {r["service_type"]: tuple(r)[-2:] for r in out.collect()} == {
        "Nursing": (0, 0), "Respite Care": (1, 0), "respite care": (0, 1)}
