import math
import random

import numpy as np
from pyspark.ml import PipelineModel
from pyspark.sql import functions as F

from caretrail.operators import risk, star
from caretrail.plans import model as model_plan
from caretrail.sources.store import TableStore
from tests.helpers import claim, raw_frame, visit


def test_features_and_labels_worked_example(spark):
    claims = star.claim_batch(raw_frame(spark, "claims", [
        claim(1, claim_amount=100.0, submitted_late_flag=True),
        claim(2, claim_amount=500.0, claim_status="Rejected", duplicate_candidate_flag=True)]))
    visits = star.visit_batch(raw_frame(spark, "service_visits", [
        visit(1, completed_hours=2.0, scheduled_hours=1.5, documentation_delay_days=5),
        visit(2, completed_hours=3.0, scheduled_hours=2.5, documentation_delay_days=0)]))
    funders = spark.createDataFrame([("FN001", None)], "funder_id string, funding_type string")
    rows = {r["claim_id"]: r for r in risk.risk_features(risk.risk_input(claims, visits, funders)).collect()}
    a, b = rows["CM0000001"], rows["CM0000002"]
    assert round(a["hours_variance_pct"], 2) == 33.33 and round(b["hours_variance_pct"], 2) == 20.0
    assert a["claim_amount_per_hour"] == 50.0 and round(b["claim_amount_per_hour"], 2) == 166.67
    assert (a["is_high_risk_target"], b["is_high_risk_target"]) == (0, 1)
    assert (a["has_late_submission"], a["doc_delay_days"], a["funding_type"]) == (1, 5, "Unknown")
    assert math.isclose(a["log_claim_amount"], math.log1p(100.0))


def test_reason_summary_parts_and_omissions(spark):
    df = spark.createDataFrame(
        [("A", -1, True, False, 10000.01, "Federal"), ("B", 3, False, True, 0.0, None),
         ("C", 200, False, False, 150.0, "Other")],
        "claim_id string, documentation_delay_days int, submitted_late_flag boolean, "
        "duplicate_candidate_flag boolean, claim_amount double, funding_type string")
    got = {r[0]: r[1] for r in risk.claim_reason_summary(df).collect()}
    assert got == {"A": "Late submission; No duplicate flag; Federal funder",
                   "B": "Minor delay (1-5d); On-time; Duplicate candidate; Low value; Unknown funder",
                   "C": "On-time; No duplicate flag; Medium value"}


def _matrix(spark, n=240, seed=3):
    # Made-up model rows for the fitting tests.
    rnd = random.Random(seed)
    rows = []
    for i in range(n):
        x = [rnd.gauss(0, 1) for _ in range(6)]
        ft = rnd.choice(["Federal", "Municipal", "Provincial"])
        st = rnd.choice(["Nursing", "Personal Care"])
        z = 0.8 * x[0] - 1.1 * x[3] + (0.7 if ft == "Federal" else 0.0) + rnd.gauss(0, 1)
        rows.append((f"C{i:04d}", *x, ft, st, int(z > 0.6)))
    return spark.createDataFrame(rows, risk.MODEL_MATRIX_SPEC)


def _newton(X, y, s, lam_total):
    w = np.zeros(X.shape[1] + 1)
    Xb = np.hstack([X, np.ones((X.shape[0], 1))])
    pen = np.ones(len(w)) * lam_total
    pen[-1] = 0.0
    for _ in range(100):
        p = 1 / (1 + np.exp(-Xb @ w))
        g = Xb.T @ (s * (p - y)) + pen * w
        H = (Xb * (s * p * (1 - p))[:, None]).T @ Xb + np.diag(pen)
        step = np.linalg.solve(H, g)
        w -= step
        if np.abs(step).max() < 1e-12:
            break
    return w


def test_fit_matches_weighted_l2_logistic_regression(spark):
    matrix = _matrix(spark)
    pdf = matrix.toPandas()
    weighted, n = model_plan._with_class_weights(matrix)
    model = model_plan.build_pipeline(weighted, n).fit(weighted)
    lr = model.stages[-1]
    num = pdf[risk.NUMERIC_FEATURES].to_numpy(float)
    mean, std = num.mean(0), num.std(0)
    std[std == 0] = 1.0
    cats = []
    for c in risk.CATEGORICAL_FEATURES:
        levels = sorted(pdf[c].unique())
        cats.append(np.stack([(pdf[c] == lv).to_numpy(float) for lv in levels], axis=1))
    X = np.hstack([(num - mean) / std] + cats)
    y = pdf["label"].to_numpy(float)
    counts = {k: (y == k).sum() for k in (0, 1)}
    s = np.array([n / (2.0 * counts[int(v)]) for v in y])
    w = _newton(X, y, s, lam_total=1.0)
    got = np.append(lr.coefficients.toArray(), lr.intercept)
    assert np.allclose(got, w, atol=2e-4), (got, w)


def test_unseen_level_scores_with_all_zero_indicators(spark):
    matrix = _matrix(spark, n=60)
    weighted, n = model_plan._with_class_weights(matrix)
    model = model_plan.build_pipeline(weighted, n).fit(weighted)
    new = matrix.limit(1).withColumn("funding_type", F.lit("Never Seen"))
    out = model.transform(new).select("funding_type_vec").first()[0]
    assert out.numNonzeros() == 0


def test_stratified_split_sizes_and_repeatability(spark):
    matrix = _matrix(spark, n=203)
    split = risk.stratified_split(matrix, 0.25, 42)
    rows = split.collect()
    test = [r for r in rows if r["split"] == "test"]
    assert len(rows) == 203 and len(test) == math.ceil(0.25 * 203)
    for label in (0, 1):
        n_label = sum(1 for r in rows if r["label"] == label)
        t_label = sum(1 for r in test if r["label"] == label)
        assert abs(t_label - 0.25 * n_label) < 2
    again = risk.stratified_split(matrix.repartition(7), 0.25, 42)
    assert sorted(map(tuple, again.collect())) == sorted(map(tuple, rows))


def test_split_takes_the_first_rows_by_hash_without_a_shuffle(spark):
    matrix = _matrix(spark, n=203)
    out = risk.with_split(matrix, 0.25, 42)
    assert "Exchange" not in out._jdf.queryExecution().executedPlan().toString()
    rows = out.withColumn("h", F.xxhash64(F.lit(42), "claim_id")).collect()
    for label in (0, 1):
        ordered = [r["split"] for r in sorted((r for r in rows if r["label"] == label), key=lambda r: (r["h"], r["claim_id"]))]
        assert ordered == sorted(ordered) and set(ordered) == {"test", "train"}


def test_model_matrix_joins_visits_once_and_keeps_chosen_columns(spark):
    # Made-up claims, one of them without a visit.
    claims = spark.createDataFrame(
        [(f"C{i}", f"V{i}", "F1", 10.0, "Rejected" if i % 3 == 0 else "Approved", False, False, "CL1") for i in range(12)],
        "claim_id string, visit_id string, funder_id string, claim_amount double, claim_status string, "
        "submitted_late_flag boolean, duplicate_candidate_flag boolean, client_id string")
    visits = spark.createDataFrame(
        [(f"V{i}", "Nursing", 2.0, 2.0, 30.0, 1) for i in range(11)],
        "visit_id string, service_type string, scheduled_hours double, completed_hours double, hourly_rate double, "
        "documentation_delay_days int")
    funders = spark.createDataFrame([("F1", "Federal")], "funder_id string, funding_type string")
    enriched = risk.risk_input(claims, visits, funders)
    kept = "client_id string"
    matrix = risk.model_matrix(risk.risk_features(enriched, kept), claims=claims, kept=kept)
    assert matrix._jdf.queryExecution().optimizedPlan().toString().count("Join LeftOuter") == 2
    plain = risk.model_matrix(risk.risk_features(enriched))
    assert matrix.columns == [*plain.columns, "client_id"]
    assert sorted(map(tuple, matrix.drop("client_id").collect())) == sorted(map(tuple, plain.collect()))
    assert risk.model_matrix(risk.risk_features(enriched), claims=claims.limit(9)).count() == 0


def test_model_matrix_is_empty_for_one_class_or_few_rows(spark):
    feats = spark.createDataFrame(
        [(f"C{i}", None, 0.0, 0, 0, 0, 1.0, 0.0, "A", "B", 1) for i in range(20)], risk.RISK_FEATURES_SPEC)
    assert risk.model_matrix(feats).count() == 0
    few = spark.createDataFrame(
        [(f"C{i}", None, 0.0, 0, 0, 0, 1.0, 0.0, "A", "B", i % 2) for i in range(9)], risk.RISK_FEATURES_SPEC)
    assert risk.model_matrix(few).count() == 0


def test_train_saves_model_and_metrics_then_scores_from_saved_model(spark, scratch):
    matrix = _matrix(spark, n=120)
    split = risk.stratified_split(matrix)
    store = TableStore(spark, scratch + "/risk")
    metrics = model_plan.train_risk_model(matrix, split, store, scratch + "/model").first()
    assert metrics["train_samples"] + metrics["test_samples"] == 120 and metrics["feature_count"] == 8
    assert metrics["tn"] + metrics["fp"] + metrics["fn"] + metrics["tp"] == metrics["test_samples"]
    assert 0.0 <= metrics["roc_auc"] <= 1.0
    PipelineModel.load(scratch + "/model")
    claims = matrix.select("claim_id", F.lit("CL1").alias("client_id"), F.lit("FN1").alias("funder_id"),
                           F.lit(10).cast("decimal(10,2)").alias("claim_amount"),
                           F.lit("Approved").alias("claim_status"))
    reasons = matrix.select("claim_id", F.lit("Standard review").alias("reason_summary"))
    feats = matrix.select("claim_id", F.col("label").alias("is_high_risk_target"))
    scores = model_plan.score_claims(scratch + "/model", matrix, claims, reasons, feats).collect()
    assert len(scores) == 120
    assert all(0.0 <= r["risk_score"] <= 1.0 and r["risk_band"] in {"Low", "Medium", "High"} for r in scores)


def test_one_hot_drops_first_level_and_keeps_variants_apart(spark):
    feats = spark.createDataFrame(
        [("A", "Federal", "Personal Care"), ("B", "Provincial", "Personal  Care"), ("C", "Federal", "Nursing")],
        "claim_id string, funding_type string, service_type string")
    out = risk.one_hot_features(feats)
    assert out.columns == ["claim_id", "funding_type", "service_type", "funding_Provincial",
                           "service_Personal_Care", "service_Personal_Care_2"]
    rows = {r["claim_id"]: r for r in out.collect()}
    assert rows["B"]["funding_Provincial"] == 1 and rows["A"]["funding_Provincial"] == 0
    assert rows["B"]["service_Personal_Care"] == 1 and rows["A"]["service_Personal_Care_2"] == 1


def test_one_hot_levels_that_differ_in_case_can_be_written(spark, scratch):
    feats = spark.createDataFrame(
        [("A", "Federal", "Personal Support"), ("B", "FEDERAL", "personal support"), ("C", "Federal", "Nursing")],
        "claim_id string, funding_type string, service_type string")
    risk.one_hot_features(feats).write.parquet(scratch + "/encoded")
    out = spark.read.parquet(scratch + "/encoded")
    assert out.columns[3:] == ["funding_Federal", "service_Personal_Support", "service_personal_support_2"]
    assert {r["claim_id"]: tuple(r)[3:] for r in out.collect()} == {"A": (1, 1, 0), "B": (0, 0, 1), "C": (1, 0, 0)}
