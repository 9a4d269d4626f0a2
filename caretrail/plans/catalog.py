"""Every query as a job of (spark, data_dir) returning a DataFrame.

data_dir is a folder holding the seven raw extracts as
<table>.parquet. Parameters keep their documented defaults; call the
operators directly to choose others. Jobs that publish tables, save models
or keep state write beneath the session's checkpoint root; landing, cleaning,
quality and incremental jobs find the folder of their last run on the same
input and replace or resume it.
"""

from __future__ import annotations

import datetime as dt
import secrets
import uuid
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from caretrail.operators import (audit, billing, cleaning, compliance, enrich, funding, history, metrics, quality,
                                 labels, release, reports, restatements, risk, sampling, star, views)
from caretrail.plans.inputs import Inputs, fresh_job_dir, snapshot_key
from caretrail.plans import model as model_plan
from caretrail.plans import loads
from caretrail.schemas import raw_schema
from caretrail.session import checkpoint_root, job_dir
from caretrail.sources import raw as raw_sources
from caretrail.sources.resume import job_state
from caretrail.sources.store import TableStore

AS_OF = "2025-01-31"
YEAR = 2024


# --- sources and landing -------------------------------------------------

def source_status(spark: SparkSession, data_dir: str) -> DataFrame:
    return raw_sources.source_status(spark, data_dir)


def raw_landing(spark: SparkSession, data_dir: str) -> DataFrame:
    return raw_sources.land_raw(spark, data_dir, job_dir(spark, "raw_landing", data_dir))


# --- quality and cleaning ------------------------------------------------

def check_nulls(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.check_nulls(Inputs(spark, data_dir).stored_tables())


def check_unique_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.check_unique_ids(Inputs(spark, data_dir).stored_tables())


def check_date_parsable(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.check_date_parsable(Inputs(spark, data_dir).stored_tables())


def check_non_negative(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.check_non_negative(Inputs(spark, data_dir).stored_tables())


def check_hours_tolerance(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.check_hours_tolerance(
        Inputs(spark, data_dir).stored_tables()["service_visits"])


def check_foreign_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.check_foreign_keys(Inputs(spark, data_dir).stored_tables())


def check_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.check_duplicates(Inputs(spark, data_dir).stored_tables())


def quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    return loads.write_quality_report(Inputs(spark, data_dir).stored_tables(),
                                      TableStore(spark, job_dir(spark, "quality_report", data_dir)))


def quality_status_tally(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.status_tally(quality.quality_report(Inputs(spark, data_dir).stored_tables()))


def clean_dataset(spark: SparkSession, data_dir: str) -> DataFrame:
    return loads.write_clean_split(Inputs(spark, data_dir).raw_tables(),
                                   TableStore(spark, job_dir(spark, "clean_dataset", data_dir)))


def loading_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    return cleaning.loading_summary(Inputs(spark, data_dir).raw_tables())


def constraint_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    return audit.constraint_violations(Inputs(spark, data_dir).raw_tables())


def conform_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the extracts with repaired labels, and list the labels that were repaired or have no standard."""
    tables = Inputs(spark, data_dir).raw_tables()
    store = TableStore(spark, fresh_job_dir(spark, "conform_labels"))
    store.publish({"label_repairs": labels.label_repairs(tables)})
    repairs = store.read("label_repairs")
    store.publish({name: labels.with_repairs(name, rows, repairs) for name, rows in tables.items()})
    return repairs


def dedupe_service_visits(spark: SparkSession, data_dir: str) -> DataFrame:
    return star.latest_by_key(Inputs(spark, data_dir).raw("service_visits"), "visit_id")


# --- star schema -----------------------------------------------------------

def _merge_job(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Merge one table into a new star; a fact only after the dimensions."""
    store, inputs = TableStore(spark, fresh_job_dir(spark, name)), Inputs(spark, data_dir)
    if name in loads.FACTS:
        loads.publish_dimensions(store, inputs.raw)
    return loads.merge_and_publish(store, name, inputs.raw(star.STAR_SOURCES[name]))


def upsert_dim_client(spark: SparkSession, data_dir: str) -> DataFrame:
    return _merge_job(spark, data_dir, "dim_client")


def upsert_dim_worker(spark: SparkSession, data_dir: str) -> DataFrame:
    return _merge_job(spark, data_dir, "dim_worker")


def upsert_dim_funder(spark: SparkSession, data_dir: str) -> DataFrame:
    return _merge_job(spark, data_dir, "dim_funder")


def upsert_fact_service_visit(spark: SparkSession, data_dir: str) -> DataFrame:
    return _merge_job(spark, data_dir, "fact_service_visit")


def upsert_fact_claim(spark: SparkSession, data_dir: str) -> DataFrame:
    return _merge_job(spark, data_dir, "fact_claim")


def upsert_fact_exception(spark: SparkSession, data_dir: str) -> DataFrame:
    return _merge_job(spark, data_dir, "fact_reconciliation_exception")


def upsert_fact_allocation(spark: SparkSession, data_dir: str) -> DataFrame:
    return _merge_job(spark, data_dir, "fact_funding_allocation")


def dim_service(spark: SparkSession, data_dir: str) -> DataFrame:
    store = TableStore(spark, fresh_job_dir(spark, "dim_service"))
    merged = star.dim_service(Inputs(spark, data_dir).raw("service_visits"), store.read("dim_service"))
    store.publish({"dim_service": merged})
    return store.read("dim_service")


def warehouse_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    return loads.refresh_warehouse(spark, data_dir, fresh_job_dir(spark, "warehouse_refresh"))


def incremental_fact_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Facts brought up to date with the extracts; begun anew if a file read before was rewritten."""
    inputs = Inputs(spark, data_dir)
    tables = {name: star.STAR_SOURCES[name] for name in loads.INCREMENTAL_FACTS}
    sources = {name: inputs.raw(table) for name, table in tables.items()}
    paths = {name: raw_sources.table_path(data_dir, table) for name, table in tables.items()}
    state = job_state(spark, job_dir(spark, "incremental_fact_refresh", data_dir), paths.values())
    added = {name: [file for file in state.added if f"/{path.rsplit('/', 1)[1]}" in file] for name, path in paths.items()}
    late = {name: spark.read.schema(raw_schema(tables[name])).parquet(*files) for name, files in added.items() if files}
    result = loads.incremental_refresh(spark, sources, loads.default_cuts(sources), state.path, late)
    if state.added:
        state.record()
    return result


def claim_decision_merge(spark: SparkSession, data_dir: str, cut: str = "2024-09-30",
                         update_columns: Sequence[str] = ("claim_status", "rejection_reason")) -> DataFrame:
    """The claim fact as of the end of ``cut`` (UTC), with the chosen columns updated from later extracts."""
    end = loads.to_micros(dt.datetime.fromisoformat(cut) + dt.timedelta(days=1))
    later = F.col("extracted_at") >= F.timestamp_micros(F.lit(end))
    claims = Inputs(spark, data_dir).raw("claims")
    merged = star.upsert(star.claim_batch(claims.where(~later)), star.claim_batch(claims.where(later)), "claim_id", update_columns)
    store = TableStore(spark, fresh_job_dir(spark, "claim_decision_merge"))
    store.publish({"fact_claim": merged})
    return store.read("fact_claim")


# --- enrichment --------------------------------------------------------------

def claims_with_details(spark: SparkSession, data_dir: str) -> DataFrame:
    return Inputs(spark, data_dir).details


def claims_hours_variance(spark: SparkSession, data_dir: str) -> DataFrame:
    return enrich.claims_hours_variance(Inputs(spark, data_dir).details)


def funding_with_claims(spark: SparkSession, data_dir: str) -> DataFrame:
    return Inputs(spark, data_dir).funding


def exceptions_with_claims(spark: SparkSession, data_dir: str) -> DataFrame:
    t = Inputs(spark, data_dir)
    return enrich.exceptions_with_claims(t.exceptions, t.claims)


def claims_with_exceptions(spark: SparkSession, data_dir: str) -> DataFrame:
    return enrich.claims_with_exceptions(Inputs(spark, data_dir).exceptions)


def filter_claims(spark: SparkSession, data_dir: str, date_from: str | None = None, date_to: str | None = None,
                  cities: Sequence[str] = (), programs: Sequence[str] = (), funder_names: Sequence[str] = ()) -> DataFrame:
    """Detailed claims with a service date in the range and a value of each list that is not empty."""
    return enrich.filter_claims(Inputs(spark, data_dir).details, date_from, date_to, cities, programs, funder_names)


def filter_options(spark: SparkSession, data_dir: str) -> DataFrame:
    return enrich.filter_options(Inputs(spark, data_dir).details)


def claims_with_visits(spark: SparkSession, data_dir: str) -> DataFrame:
    t = Inputs(spark, data_dir)
    return enrich.claims_with_visits(t.claims, t.visits)


def filtered_executive_overview(spark: SparkSession, data_dir: str, **filters) -> DataFrame:
    t = Inputs(spark, data_dir)
    kept = enrich.filter_claims(t.details, **filters)
    base = metrics.executive_kpis(t.visits, t.claims, t.exceptions, t.funding)
    dollars = metrics.claim_dollar_totals(kept)
    return base.drop("total_claim_dollars", "approved_claim_dollars", "approval_rate").crossJoin(
        dollars).select(*base.columns)


# --- metrics -----------------------------------------------------------------

def executive_kpis(spark: SparkSession, data_dir: str) -> DataFrame:
    t = Inputs(spark, data_dir)
    return metrics.executive_kpis(t.visits, t.claims, t.exceptions, t.funding)


def monthly_trends(spark: SparkSession, data_dir: str) -> DataFrame:
    t = Inputs(spark, data_dir)
    return metrics.monthly_trends(t.visits, t.claims, t.exceptions)


def funding_ranked(spark: SparkSession, data_dir: str) -> DataFrame:
    return metrics.funding_ranked(Inputs(spark, data_dir).funding)


def at_risk_funding(spark: SparkSession, data_dir: str) -> DataFrame:
    return metrics.at_risk_funding(Inputs(spark, data_dir).funding)


def worker_capacity(spark: SparkSession, data_dir: str) -> DataFrame:
    t = Inputs(spark, data_dir)
    return metrics.worker_capacity(t.visits, t.workers)


def doc_delay_monthly(spark: SparkSession, data_dir: str) -> DataFrame:
    return metrics.doc_delay_monthly(Inputs(spark, data_dir).visits)


def exception_aging(spark: SparkSession, data_dir: str) -> DataFrame:
    return Inputs(spark, data_dir).aging(AS_OF)


def rejection_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return metrics.rejection_counts(Inputs(spark, data_dir).claims)


def duplicate_exposure(spark: SparkSession, data_dir: str) -> DataFrame:
    return metrics.duplicate_exposure(Inputs(spark, data_dir).claims)


def observations(spark: SparkSession, data_dir: str) -> DataFrame:
    t = Inputs(spark, data_dir)
    kpis = metrics.executive_kpis(t.visits, t.claims, t.exceptions, t.funding)
    return metrics.observations(kpis, t.exceptions)


# --- dashboard tables --------------------------------------------------------

def funder_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    t = Inputs(spark, data_dir)
    return reports.funder_summary(t.funding, t.funders)


def allocation_table(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.allocation_table(Inputs(spark, data_dir).funding)


def capacity_table(spark: SparkSession, data_dir: str) -> DataFrame:
    t = Inputs(spark, data_dir)
    return reports.capacity_table(metrics.worker_capacity(t.visits, t.workers))


def average_doc_delay(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.average_doc_delay(metrics.doc_delay_monthly(Inputs(spark, data_dir).visits))


def doc_delay_by_service(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.doc_delay_by_service(Inputs(spark, data_dir).visits)


def doc_delay_top_cities(spark: SparkSession, data_dir: str) -> DataFrame:
    t = Inputs(spark, data_dir)
    return reports.doc_delay_top_cities(t.visits, t.clients)


def visit_status_breakdown(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.visit_status_breakdown(Inputs(spark, data_dir).visits)


def exception_kpis(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.exception_kpis(Inputs(spark, data_dir).aging(AS_OF))


def exception_queue(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.exception_queue(Inputs(spark, data_dir).aging(AS_OF))


def exception_exposure_by_type(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.exception_exposure_by_type(Inputs(spark, data_dir).aging(AS_OF))


def duplicate_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.duplicate_totals(metrics.duplicate_exposure(Inputs(spark, data_dir).claims))


def service_delivery_by_type(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.service_delivery_by_type(Inputs(spark, data_dir).visits)


def report_pack(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the main reports as text tables for readers, and list their cells."""
    t = Inputs(spark, data_dir)
    pack = {
        "executive_kpis": (metrics.executive_kpis(t.visits, t.claims, t.exceptions, t.funding), ["total_visits"]),
        "monthly_trends": (metrics.monthly_trends(t.visits, t.claims, t.exceptions), ["month_label"]),
        "funder_summary": (reports.funder_summary(t.funding, t.funders), ["funder_id"]),
        "at_risk_funding": (metrics.at_risk_funding(t.funding), [F.desc("utilization_pct"), "allocation_id"]),
    }
    store = TableStore(spark, job_dir(spark, "report_pack", data_dir))
    store.publish({name: reports.printed_report(report, order) for name, (report, order) in pack.items()})
    return reports.printed_cells({name: store.read(name) for name in pack})


# --- warehouse views and analysis ----------------------------------------------

def monthly_operations(spark: SparkSession, data_dir: str) -> DataFrame:
    t = Inputs(spark, data_dir)
    return views.monthly_operations(t.visits, t.claims, t.exceptions, YEAR)


def monthly_performance(spark: SparkSession, data_dir: str) -> DataFrame:
    t = Inputs(spark, data_dir)
    return views.monthly_performance(t.visits, t.claims, t.exceptions, YEAR)


def funding_utilization(spark: SparkSession, data_dir: str) -> DataFrame:
    t = Inputs(spark, data_dir)
    return views.funding_utilization(t.allocations, t.claims, t.visits, t.funders, AS_OF)


def at_risk_utilization(spark: SparkSession, data_dir: str) -> DataFrame:
    t = Inputs(spark, data_dir)
    return views.at_risk_utilization(
        views.funding_utilization(t.allocations, t.claims, t.visits, t.funders, AS_OF))


def allocation_spend(spark: SparkSession, data_dir: str) -> DataFrame:
    t = Inputs(spark, data_dir)
    return views.allocation_spend(t.allocations, t.claims, t.visits)


def top_at_risk_funding(spark: SparkSession, data_dir: str) -> DataFrame:
    t = Inputs(spark, data_dir)
    return views.top_at_risk_funding(t.allocations, t.claims, t.funders)


def claims_rejection_by_funder(spark: SparkSession, data_dir: str) -> DataFrame:
    t = Inputs(spark, data_dir)
    return views.claims_rejection_by_funder(t.claims, t.funders)


def rejection_rate_by_funder(spark: SparkSession, data_dir: str) -> DataFrame:
    t = Inputs(spark, data_dir)
    return views.rejection_rate_by_funder(t.claims, t.funders)


def aging_exceptions(spark: SparkSession, data_dir: str) -> DataFrame:
    return views.aging_exceptions(Inputs(spark, data_dir).exceptions, AS_OF)


def exception_aging_by_priority(spark: SparkSession, data_dir: str) -> DataFrame:
    return views.exception_aging_by_priority(Inputs(spark, data_dir).exceptions, AS_OF)


def worker_capacity_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    t = Inputs(spark, data_dir)
    return views.worker_capacity_violations(t.visits, t.workers)


def worker_overtime(spark: SparkSession, data_dir: str) -> DataFrame:
    t = Inputs(spark, data_dir)
    return views.worker_overtime(t.visits, t.workers)


def doc_delay_analysis(spark: SparkSession, data_dir: str) -> DataFrame:
    t = Inputs(spark, data_dir)
    return views.doc_delay_analysis(t.visits, t.claims)


def doc_delay_vs_rejection(spark: SparkSession, data_dir: str) -> DataFrame:
    t = Inputs(spark, data_dir)
    return views.doc_delay_vs_rejection(t.visits, t.claims)


def duplicate_claim_risk(spark: SparkSession, data_dir: str) -> DataFrame:
    return views.duplicate_claim_risk(Inputs(spark, data_dir).claims)


def duplicate_claims(spark: SparkSession, data_dir: str) -> DataFrame:
    return views.duplicate_claims(Inputs(spark, data_dir).claims)


def client_service_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    t = Inputs(spark, data_dir)
    return views.client_service_summary(t.clients, t.visits, t.claims)


def overall_kpis(spark: SparkSession, data_dir: str) -> DataFrame:
    t = Inputs(spark, data_dir)
    return views.overall_kpis(t.visits, t.claims, t.exceptions)


def funder_scorecard(spark: SparkSession, data_dir: str) -> DataFrame:
    t = Inputs(spark, data_dir)
    return views.funder_scorecard(t.funders, t.allocations, t.claims, t.exceptions)


# --- billing, sampling and estimates -------------------------------------------

def billable_claims(spark: SparkSession, data_dir: str) -> DataFrame:
    return sampling.billable_claims(Inputs(spark, data_dir).visits)


def audit_claim_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    return sampling.audit_claim_sample(Inputs(spark, data_dir).claims)


def weighted_claim_assignment(spark: SparkSession, data_dir: str) -> DataFrame:
    return sampling.weighted_claim_assignment(Inputs(spark, data_dir).claims)


def approx_distinct_clients_by_funder_month(spark: SparkSession, data_dir: str) -> DataFrame:
    return sampling.approx_distinct_clients_by_funder_month(Inputs(spark, data_dir).claims)


def claim_amount_quantiles_by_service(spark: SparkSession, data_dir: str) -> DataFrame:
    t = Inputs(spark, data_dir)
    return sampling.claim_amount_quantiles_by_service(t.claims, t.visits)


# --- claim-review model ----------------------------------------------------------

def _risk_parts(t: Inputs):
    enriched = risk.risk_input(t.claims, t.visits, t.funders)
    features = risk.risk_features(enriched)
    return enriched, features


def risk_features(spark: SparkSession, data_dir: str) -> DataFrame:
    return _risk_parts(Inputs(spark, data_dir))[1]


def one_hot_features(spark: SparkSession, data_dir: str) -> DataFrame:
    return risk.one_hot_features(_risk_parts(Inputs(spark, data_dir))[1])


def model_matrix(spark: SparkSession, data_dir: str, features: Sequence[str] = risk.MODEL_FEATURES) -> DataFrame:
    return _matrix(Inputs(spark, data_dir, write=False), features)


def _matrix(t: Inputs, features: Sequence[str] = risk.MODEL_FEATURES, kept: str = "") -> DataFrame:
    """The model inputs of every claim, with the ``kept`` columns of the claim, its funder's type and its reasons."""
    enriched = risk.risk_input(t.claims, t.visits, t.funders)
    enriched = enriched.withColumn("reason_summary", risk.reason_summary(enriched))
    return risk.model_matrix(risk.risk_features(enriched, kept), inputs=features, claims=t.claims, kept=kept)


def stratified_split(spark: SparkSession, data_dir: str) -> DataFrame:
    return risk.stratified_split(_matrix(Inputs(spark, data_dir)))


def claim_reason_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    return risk.claim_reason_summary(_risk_parts(Inputs(spark, data_dir))[0])


def _model_store(spark: SparkSession, data_dir: str, features: Sequence[str] = risk.MODEL_FEATURES) -> TableStore:
    """Where the model of this input and these features is saved, with its matrix and metrics."""
    key = snapshot_key(spark, data_dir, ["claims", "service_visits", "funders"])
    left_out = "".join(f"-no-{name}" for name in risk.MODEL_FEATURES if name not in features)
    return TableStore(spark, f"{checkpoint_root(spark)}/caretrail/risk_model/{key}{left_out}")


def train_risk_model(spark: SparkSession, data_dir: str, features: Sequence[str] = risk.MODEL_FEATURES) -> DataFrame:
    store = _model_store(spark, data_dir, features)
    # With the details that the scores show, so that scoring joins nothing.
    store.publish({"model_matrix": _matrix(Inputs(spark, data_dir, write=False), features, model_plan.SCORED_DETAILS)})
    metrics_df = model_plan.train_risk_model(store.read("model_matrix"), None, store, f"{store.root}/models/{uuid.uuid4().hex}")
    return spark.createDataFrame([], model_plan.METRICS_SPEC) if metrics_df is None else metrics_df


def risk_scores(spark: SparkSession, data_dir: str, features: Sequence[str] = risk.MODEL_FEATURES) -> DataFrame:
    """Scores from the model saved for this input and these features; one is trained only if there is none."""
    store = _model_store(spark, data_dir, features)
    if "model_path" not in store.meta():
        train_risk_model(spark, data_dir, features)
    model_path = store.meta().get("model_path")
    if model_path is None:
        return spark.createDataFrame([], model_plan.RISK_SCORES_SPEC)
    rows = store.read("model_matrix").withColumn("is_high_risk_target", F.col("label"))
    store.publish({"risk_scores": model_plan.score_rows(model_path, rows)})
    return store.read("risk_scores")


def risk_score_explanations(spark: SparkSession, data_dir: str) -> DataFrame:
    """What each feature adds to every claim's score, by the saved model; one is trained only if there is none."""
    store = _model_store(spark, data_dir)
    if "model_path" not in store.meta():
        train_risk_model(spark, data_dir)
    model_path = store.meta().get("model_path")
    if model_path is None:
        return spark.createDataFrame([], model_plan.EXPLANATION_SPEC)
    matrix = store.read("model_matrix")
    return model_plan.explain_scores(model_path, matrix, risk.stratified_split(matrix))


def review_queue(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.review_queue(risk_scores(spark, data_dir))


def risk_band_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.risk_band_distribution(risk_scores(spark, data_dir))


def risk_model_backtest(spark: SparkSession, data_dir: str, cut: str = "2024-09-30") -> DataFrame:
    """Monthly accuracy on claims after ``cut`` of a model trained on those up to it."""
    store = _model_store(spark, data_dir)
    return model_plan.backtest(_dated_matrix(spark, data_dir, store), cut, store, f"{store.root}/models/{uuid.uuid4().hex}")


def risk_feature_ablation(spark: SparkSession, data_dir: str, cut: str = "2024-09-30",
                          features: Sequence[str] = risk.MODEL_FEATURES) -> DataFrame:
    """Accuracy after ``cut`` of models that lack one of the features each."""
    risk.check_features(features)
    store = _model_store(spark, data_dir)
    return model_plan.feature_ablation(
        _dated_matrix(spark, data_dir, store), cut, store, f"{store.root}/models/{uuid.uuid4().hex}", features)


def _dated_matrix(spark: SparkSession, data_dir: str, store: TableStore) -> DataFrame:
    """The model inputs of every claim with its date, written once for the fits that follow."""
    store.publish({"dated_matrix": _matrix(Inputs(spark, data_dir, write=False), kept="claim_date date")})
    return store.read("dated_matrix")


# --- funder rule compliance --------------------------------------------------------

def claim_limit_breaches(spark: SparkSession, data_dir: str) -> DataFrame:
    t = Inputs(spark, data_dir)
    return compliance.claim_limit_breaches(t.claims, t.funders)


def documentation_sla_breaches(spark: SparkSession, data_dir: str) -> DataFrame:
    t = Inputs(spark, data_dir)
    return compliance.documentation_sla_breaches(t.visits, t.claims, t.funders)


# --- funding and billing control -----------------------------------------------------

def visit_claim_reconciliation(spark: SparkSession, data_dir: str, tolerance: str = "0.10") -> DataFrame:
    t = Inputs(spark, data_dir)
    return billing.visit_claim_reconciliation(t.visits, t.claims, t.exceptions, tolerance)


def allocation_ledger(spark: SparkSession, data_dir: str) -> DataFrame:
    t = Inputs(spark, data_dir)
    return funding.allocation_ledger(t.allocations, t.claims)


def funding_burn_rate(spark: SparkSession, data_dir: str, as_of: str = AS_OF) -> DataFrame:
    t = Inputs(spark, data_dir)
    return funding.funding_burn_rate(t.allocations, t.claims, as_of)


def client_funder_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    t = Inputs(spark, data_dir)
    return funding.client_funder_coverage(t.allocations, t.visits, t.claims)


def period_restatements(spark: SparkSession, data_dir: str) -> DataFrame:
    return restatements.period_restatements(Inputs(spark, data_dir).raw("claims"))


def deidentified_release(spark: SparkSession, data_dir: str, secret: str | None = None, k: int = 5) -> DataFrame:
    """Visits for outside study. Without a secret a random one is used once, so no other release has the same keys."""
    t = Inputs(spark, data_dir)
    return release.deidentified_release(t.visits, t.clients, secret or secrets.token_hex(32), k)


def dimension_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write one history table per dimension, with all attributes, and list their versions."""
    inputs = Inputs(spark, data_dir)
    store = TableStore(spark, job_dir(spark, "dimension_history", data_dir))
    store.publish({f"{name}_history": history.member_versions(name, inputs.raw(star.STAR_SOURCES[name]))
                   for name in history.DIMENSIONS})
    return history.version_listing({name: store.read(f"{name}_history") for name in history.DIMENSIONS})


__all__ = [name for name, value in list(globals().items())
           if callable(value) and not name.startswith("_") and getattr(value, "__module__", "") == __name__]
