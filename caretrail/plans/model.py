"""Claim-review model: fit once with MLlib, save, evaluate, and score from the saved model.

The fitted pipeline standardises the numeric features with the training
mean and population standard deviation (a constant feature is scaled by 1),
one-hot encodes the categorical features with every training level kept and
unseen levels as all zeros, and fits an L2 logistic regression equivalent
to C = 1 with balanced class weights: rows are weighted n / (2 x class
count) and regParam = 1 / (C x n) over the n training rows. Each L-BFGS step
aggregates gradients across executors.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from concurrent.futures import ThreadPoolExecutor
from functools import reduce

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.feature import OneHotEncoder, SQLTransformer, StringIndexer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from caretrail.functions.dates import month_label
from caretrail.functions.shaping import conform
from caretrail.operators.risk import CATEGORICAL_FEATURES, MODEL_FEATURES, NUMERIC_FEATURES, risk_band, with_split
from caretrail.sources.store import TableStore

METRICS_SPEC = (
    "precision double, recall double, f1 double, roc_auc double, tn bigint, fp bigint, fn bigint, "
    "tp bigint, train_samples bigint, test_samples bigint, positive_count bigint, "
    "negative_count bigint, feature_count int")

RISK_SCORES_SPEC = (
    "claim_id string, client_id string, funder_id string, claim_amount decimal(10,2), "
    "claim_status string, risk_score double, risk_band string, reason_summary string, "
    "is_high_risk_target int")

BACKTEST_SPEC = (
    "month string, scored_claims bigint, positive_claims bigint, mean_score double, tp bigint, fp bigint, "
    "fn bigint, tn bigint, precision double, recall double, roc_auc double")


def _standardizer(train: DataFrame, columns: Sequence[str]) -> SQLTransformer:
    stats = train.agg(*[x for c in columns for x in (
        F.avg(c).alias(f"m_{c}"), F.stddev_pop(c).alias(f"s_{c}"))]).first()
    terms = []
    for c in columns:
        mean = float(stats[f"m_{c}"] or 0.0)
        std = float(stats[f"s_{c}"] or 0.0)
        scale = std if std > 0 else 1.0
        terms.append(f"(`{c}` - ({mean!r})) / ({scale!r}) AS `{c}_z`")
    return SQLTransformer(statement="SELECT *, " + ", ".join(terms) + " FROM __THIS__")


def build_pipeline(train: DataFrame, n_train: int, c: float = 1.0, max_iter: int = 2000,
                   features: Sequence[str] = MODEL_FEATURES) -> Pipeline:
    """The stages that fit the chosen features; other columns play no part."""
    numeric = [name for name in NUMERIC_FEATURES if name in features]
    categorical = [name for name in CATEGORICAL_FEATURES if name in features]
    indexed = [f"{name}_idx" for name in categorical]
    encoded = [f"{name}_vec" for name in categorical]
    scaling = [_standardizer(train, numeric)] if numeric else []
    encoding = [
        StringIndexer(inputCols=categorical, outputCols=indexed, handleInvalid="keep", stringOrderType="alphabetAsc"),
        OneHotEncoder(inputCols=indexed, outputCols=encoded, dropLast=True)] if categorical else []
    return Pipeline(stages=[
        *scaling, *encoding,
        VectorAssembler(inputCols=[f"{name}_z" for name in numeric] + encoded, outputCol="features"),
        LogisticRegression(featuresCol="features", labelCol="label", weightCol="class_weight",
                           regParam=1.0 / (c * max(n_train, 1)), elasticNetParam=0.0,
                           standardization=False, maxIter=max_iter, tol=1e-8, fitIntercept=True),
    ])


def _with_class_weights(train: DataFrame) -> tuple[DataFrame, int]:
    counts = {int(r["label"]): int(r["n"]) for r in
              train.groupBy("label").agg(F.count("*").alias("n")).collect()}
    n = sum(counts.values())
    weight = F.lit(None).cast("double")
    for label, count in counts.items():
        weight = F.when(F.col("label") == label, F.lit(n / (2.0 * count))).otherwise(weight)
    return train.withColumn("class_weight", weight), n


def positive_probability(scored: DataFrame) -> DataFrame:
    return scored.withColumn("p1", vector_to_array("probability")[1])


def evaluate(model: PipelineModel, test: DataFrame, matrix: DataFrame, n_train: int, feature_count: int = 8) -> DataFrame:
    """One metrics row on the test rows (positive at probability >= 0.5)."""
    spark = test.sparkSession
    scored = positive_probability(model.transform(test)).withColumn(
        "pred", (F.col("p1") >= 0.5).cast("int"))
    cm = scored.agg(
        F.count_if((F.col("label") == 0) & (F.col("pred") == 0)).alias("tn"),
        F.count_if((F.col("label") == 0) & (F.col("pred") == 1)).alias("fp"),
        F.count_if((F.col("label") == 1) & (F.col("pred") == 0)).alias("fn"),
        F.count_if((F.col("label") == 1) & (F.col("pred") == 1)).alias("tp"),
        F.count("*").alias("test_samples")).first()
    labels = matrix.agg(F.count_if(F.col("label") == 1).alias("pos"),
                        F.count_if(F.col("label") == 0).alias("neg")).first()
    tp, fp, fn, tn = (int(cm[k]) for k in ("tp", "fp", "fn", "tn"))
    precision = tp / (tp + fp) if tp + fp else 0.0
    recall = tp / (tp + fn) if tp + fn else 0.0
    f1 = 2 * precision * recall / (precision + recall) if precision + recall else 0.0
    auc = None
    if (tp + fn) > 0 and (tn + fp) > 0:
        auc = BinaryClassificationEvaluator(
            rawPredictionCol="p1", labelCol="label", metricName="areaUnderROC", numBins=0
        ).evaluate(scored.withColumn("label", F.col("label").cast("double")))
    row = [(precision, recall, f1, auc, tn, fp, fn, tp, n_train, int(cm["test_samples"]),
            int(labels["pos"]), int(labels["neg"]), feature_count)]
    out = spark.createDataFrame(row, METRICS_SPEC)
    return out.select(*[F.round(c, 4).alias(c) if c in ("precision", "recall", "f1", "roc_auc")
                        else F.col(c) for c in out.columns])


def fit_and_save(train: DataFrame, model_path: str, features: Sequence[str] = MODEL_FEATURES) -> int:
    """Fit the pipeline on matrix rows and save it; returns their number (0: nothing was fitted)."""
    return fit_and_save_all(train, {model_path: features})


def fit_and_save_all(train: DataFrame, models: Mapping[str, Sequence[str]], parallel_fits: int = 3) -> int:
    """Fit one pipeline per path on its features, all on the same rows, and save them; returns the rows' number.

    The rows are read once, with only the columns that some model uses.
    """
    used = [name for name in MODEL_FEATURES if any(name in features for features in models.values())]
    weighted, n_train = _with_class_weights(train.select(*used, "label"))
    if n_train == 0:
        return 0
    weighted = weighted.persist()

    def fit(path: str) -> None:
        build_pipeline(weighted, n_train, features=models[path]).fit(weighted).write().save(path)

    try:
        with ThreadPoolExecutor(max_workers=parallel_fits) as pool:
            list(pool.map(fit, models))
    finally:
        weighted.unpersist()
    return n_train


def train_risk_model(matrix: DataFrame, split: DataFrame | None, store: TableStore,
                     model_path: str) -> DataFrame | None:
    """Fit on the training rows, save the model and the metrics; None when there is nothing to fit.

    The features are those that the matrix has. Without a ``split``, its rows
    are split as ``stratified_split`` does.
    """
    features = [name for name in MODEL_FEATURES if name in matrix.columns]
    rows = with_split(matrix) if split is None else matrix.join(split.select("claim_id", "split"), "claim_id")
    train = rows.filter(F.col("split") == "train").drop("split")
    test = rows.filter(F.col("split") == "test").drop("split")
    n_train = fit_and_save(train, model_path, features)
    if n_train == 0:
        return None
    metrics = evaluate(PipelineModel.load(model_path), test, matrix, n_train, len(features))
    store.publish({"model_metrics": conform(metrics, METRICS_SPEC)}, {"model_path": model_path})
    return store.read("model_metrics")


def score_claims(model_path: str, matrix: DataFrame, claims: DataFrame, reasons: DataFrame,
                 features: DataFrame) -> DataFrame:
    """Score every model row with the saved model; band, and details from other tables, attached."""
    return score_rows(model_path, (
        matrix.join(claims.select("claim_id", "client_id", "funder_id", "claim_amount", "claim_status"), "claim_id", "left")
        .join(reasons, "claim_id", "left")
        .join(features.select("claim_id", "is_high_risk_target"), "claim_id", "left")))


SCORED_DETAILS = "client_id string, funder_id string, claim_amount decimal(10,2), claim_status string, reason_summary string"


def score_rows(model_path: str, rows: DataFrame) -> DataFrame:
    """Score model rows that have ``SCORED_DETAILS`` and the label beside the features."""
    scored = positive_probability(PipelineModel.load(model_path).transform(rows)).withColumn("risk_score", F.round("p1", 4))
    return conform(scored.withColumn("risk_band", risk_band(F.col("risk_score"))), RISK_SCORES_SPEC)


EXPLANATION_SPEC = ("claim_id string, feature string, log_odds double, baseline double, contribution double, position int")


def explain_scores(model_path: str, matrix: DataFrame, split: DataFrame) -> DataFrame:
    """How far each feature moves a claim's log-odds from the mean of the training claims.

    The model is linear, so a claim's log-odds are the intercept plus one term
    per feature: a multiple of a number, or the weight of a category. A
    feature's contribution is its term less the term's mean over the training
    claims, and the contributions and the baseline add up to the log-odds.
    """
    model = PipelineModel.load(model_path)
    weights = model.stages[-1].coefficients.toArray().tolist()
    numeric = [name for name in NUMERIC_FEATURES if name in matrix.columns]
    categorical = [name for name in CATEGORICAL_FEATURES if name in matrix.columns]
    terms = {name: F.lit(weights.pop(0)) * F.col(f"{name}_z") for name in numeric}
    for name, size in zip(categorical, [len(levels) for stage in model.stages if hasattr(stage, "labelsArray")
                                        for levels in stage.labelsArray]):
        # A level that the training claims lack has no weight.
        terms[name] = F.coalesce(F.get(F.lit(weights[:size]).cast("array<double>"), F.col(f"{name}_idx").cast("int")), F.lit(0.0))
        weights = weights[size:]
    scored = model.transform(matrix).select(
        "claim_id", vector_to_array("rawPrediction")[1].alias("log_odds"), *(term.alias(name) for name, term in terms.items()))
    means = scored.join(split.where("split = 'train'").select("claim_id"), "claim_id", "left_semi").agg(
        F.avg("log_odds").alias("log_odds"), *(F.avg(name).alias(name) for name in terms)).first()
    parts = F.array_sort(F.array(*(
        F.struct((F.lit(means[name]) - F.col(name)).alias("lowered"), F.lit(name).alias("feature")) for name in terms)))
    return conform(scored.select("claim_id", "log_odds", F.lit(means["log_odds"]).alias("baseline"), F.posexplode(parts)).select(
        "claim_id", "col.feature", "log_odds", "baseline", (-F.col("col.lowered")).alias("contribution"),
        (F.col("pos") + 1).alias("position")), EXPLANATION_SPEC)


SCORE_BINS = 4096


def auc_by_month(scored: DataFrame) -> DataFrame:
    """(month, roc_auc) of rows with ``month``, ``label`` and ``p1``; null for a month with one label only.

    The exact share of (positive, negative) pairs in the right order, ties
    counting half. Rows are first counted by score; scores are ordered within
    bins, and the bins' totals give what lies below each bin, so no task orders
    a whole month.
    """
    by_score = (scored.groupBy("month", F.floor(F.col("p1") * SCORE_BINS).alias("bin"), "p1")
                .agg(F.count_if(F.expr("label = 1")).alias("pos"), F.count_if(F.expr("label = 0")).alias("neg")))
    lower = Window.partitionBy("month").orderBy("bin").rowsBetween(Window.unboundedPreceding, -1)
    bins = (by_score.groupBy("month", "bin").agg(F.sum("neg").alias("neg"))
            .select("month", "bin", F.coalesce(F.sum("neg").over(lower), F.lit(0)).alias("neg_in_lower_bins")))
    within = Window.partitionBy("month", "bin").orderBy("p1").rowsBetween(Window.unboundedPreceding, -1)
    below = F.col("neg_in_lower_bins") + F.coalesce("neg_in_bin", F.lit(0)) + F.col("neg") / 2
    return (by_score.withColumn("neg_in_bin", F.sum("neg").over(within)).join(bins, ["month", "bin"])
            .groupBy("month").agg(F.sum(F.col("pos") * below).alias("ordered"),
                                  (F.sum("pos").cast("double") * F.sum("neg")).alias("pairs"))
            .select("month", F.when(F.col("pairs") > 0, F.col("ordered") / F.col("pairs")).alias("roc_auc")))


def backtest(matrix: DataFrame, cut: str, store: TableStore, model_path: str) -> DataFrame:
    """Train on matrix rows up to the day ``cut``, then score all later ones with the saved model.

    ``matrix`` has the model inputs plus ``claim_date``. Returns one row per
    later month with counts and accuracy; none when the rows up to ``cut`` are
    fewer than ten or have one label only.
    """
    train = matrix.where(F.col("claim_date") <= cut)
    size = train.agg(F.count("*").alias("rows"), F.count_distinct("label").alias("labels")).first()
    if size["rows"] < 10 or size["labels"] < 2:
        return matrix.sparkSession.createDataFrame([], BACKTEST_SPEC)
    fit_and_save(train, model_path)
    later = matrix.where(F.col("claim_date") > cut).withColumn("month", month_label("claim_date"))
    scored = positive_probability(PipelineModel.load(model_path).transform(later)).select("month", "label", "p1")
    store.publish({"backtest_scores": scored}, {"backtest_model_path": model_path})
    scored = store.read("backtest_scores")
    counts = scored.groupBy("month").agg(
        F.count("*").alias("scored_claims"), F.count_if(F.expr("label = 1")).alias("positive_claims"),
        F.avg("p1").alias("mean_score"), F.count_if(F.expr("label = 1 and p1 >= 0.5")).alias("tp"),
        F.count_if(F.expr("label = 0 and p1 >= 0.5")).alias("fp"), F.count_if(F.expr("label = 1 and p1 < 0.5")).alias("fn"),
        F.count_if(F.expr("label = 0 and p1 < 0.5")).alias("tn"))
    out = (counts.withColumn("precision", F.coalesce(F.try_divide("tp", F.col("tp") + F.col("fp")), F.lit(0.0)))
           .withColumn("recall", F.coalesce(F.try_divide("tp", F.col("tp") + F.col("fn")), F.lit(0.0)))
           .join(auc_by_month(scored), "month"))
    return conform(out, BACKTEST_SPEC)


ABLATION_SPEC = ("left_out string, feature_count int, training_claims bigint, scored_claims bigint, "
                 "roc_auc double, auc_loss double")


def feature_ablation(matrix: DataFrame, cut: str, store: TableStore, models: str,
                     features: Sequence[str] = MODEL_FEATURES) -> DataFrame:
    """What the model loses without each feature, on claims after the day ``cut``.

    ``matrix`` has the model inputs plus ``claim_date``. One row for the model
    with all features (``left_out`` "none") and one for each left out; a single
    feature is never left out. None when the rows up to ``cut`` cannot train a model.
    """
    train, later = matrix.where(F.col("claim_date") <= cut), matrix.where(F.col("claim_date") > cut)
    size = train.agg(F.count("*").alias("rows"), F.count_distinct("label").alias("labels")).first()
    if size["rows"] < 10 or size["labels"] < 2:
        return matrix.sparkSession.createDataFrame([], ABLATION_SPEC)
    sets = {"none": list(features)} | {name: [f for f in features if f != name] for name in features if len(features) > 1}
    fit_and_save_all(train, {f"{models}/{name}": used for name, used in sets.items()})
    scored = []
    for name, used in sets.items():
        scores = positive_probability(PipelineModel.load(f"{models}/{name}").transform(later))
        scored.append(scores.select(F.lit(name).alias("month"), F.lit(len(used)).alias("feature_count"), "label", "p1"))
    store.publish({"ablation_scores": reduce(DataFrame.unionByName, scored)})
    scores = store.read("ablation_scores")
    spark = matrix.sparkSession
    listed = spark.createDataFrame([(name, len(used)) for name, used in sets.items()], "month string, feature_count int")
    found = (listed.join(auc_by_month(scores), "month", "left")
             .join(scores.groupBy("month").agg(F.count("*").alias("scored")), "month", "left"))
    full = F.broadcast(found.where("month = 'none'").select(F.col("roc_auc").alias("full_auc")))
    return conform(found.crossJoin(full).select(
        F.col("month").alias("left_out"), "feature_count", F.lit(size["rows"]).alias("training_claims"),
        F.coalesce("scored", F.lit(0)).alias("scored_claims"), "roc_auc",
        (F.col("full_auc") - F.col("roc_auc")).alias("auc_loss")), ABLATION_SPEC)
