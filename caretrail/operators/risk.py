"""Claim-review features, model matrix, stratified split and reason labels.

The label (Rejected or flagged as a possible duplicate) repeats the
duplicate flag, which is also a feature: the model's skill is partly
leakage by design of the review rule, and is documented as such.
"""

from __future__ import annotations

import math
import re
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from caretrail.functions.hashing import seeded_hash
from caretrail.functions.shaping import conform, parse_spec

NUMERIC_FEATURES = ["log_claim_amount", "claim_amount_per_hour", "hours_variance_pct",
                    "has_late_submission", "has_duplicate_flag", "doc_delay_days"]
CATEGORICAL_FEATURES = ["funding_type", "service_type"]
MODEL_FEATURES = (*NUMERIC_FEATURES, *CATEGORICAL_FEATURES)

RISK_FEATURES_SPEC = (
    "claim_id string, hours_variance decimal(6,1), hours_variance_pct double, "
    "has_late_submission int, has_duplicate_flag int, doc_delay_days int, log_claim_amount double, "
    "claim_amount_per_hour double, funding_type string, service_type string, "
    "is_high_risk_target int")

MODEL_MATRIX_SPEC = (
    "claim_id string, log_claim_amount double, claim_amount_per_hour double, "
    "hours_variance_pct double, has_late_submission double, has_duplicate_flag double, "
    "doc_delay_days double, funding_type string, service_type string, label int")


def risk_input(claims: DataFrame, visits: DataFrame, funders: DataFrame) -> DataFrame:
    """Claims with their visit's type, hours, rate and delay and their funder's type."""
    v = visits.select("visit_id", "service_type", "scheduled_hours", "completed_hours",
                      "hourly_rate", "documentation_delay_days")
    f = funders.select("funder_id", "funding_type")
    return claims.join(v, "visit_id", "left").join(f, "funder_id", "left")


def _clip(c: Column, lo: float, hi: float) -> Column:
    return F.least(F.greatest(c, F.lit(lo)), F.lit(hi))


def _high_risk() -> Column:
    """The label, which depends on the claim alone: rejected or flagged as a possible duplicate."""
    return (F.coalesce(F.col("claim_status") == "Rejected", F.lit(False))
            | F.coalesce(F.col("duplicate_candidate_flag"), F.lit(False))).cast("int").alias("is_high_risk_target")


def risk_features(enriched: DataFrame, kept: str = "") -> DataFrame:
    """Per claim: the review features, the high-risk label and the ``kept`` columns (names with types)."""
    variance = F.col("completed_hours") - F.col("scheduled_hours")
    pct = F.when(F.col("scheduled_hours") != 0,
                 variance.cast("double") / F.col("scheduled_hours").cast("double") * 100)
    per_hour = F.when(F.col("completed_hours") > 0,
                      F.col("claim_amount").cast("double") / F.col("completed_hours").cast("double"))
    out = enriched.select(
        "claim_id",
        variance.alias("hours_variance"),
        _clip(F.coalesce(pct, F.lit(0.0)), -200.0, 200.0).alias("hours_variance_pct"),
        F.coalesce(F.col("submitted_late_flag"), F.lit(False)).cast("int").alias("has_late_submission"),
        F.coalesce(F.col("duplicate_candidate_flag"), F.lit(False)).cast("int").alias("has_duplicate_flag"),
        F.coalesce(F.col("documentation_delay_days"), F.lit(0)).alias("doc_delay_days"),
        F.log1p(F.greatest(F.coalesce(F.col("claim_amount").cast("double"), F.lit(0.0)), F.lit(0.0)))
        .alias("log_claim_amount"),
        _clip(F.coalesce(per_hour, F.lit(0.0)), 0.0, 1000.0).alias("claim_amount_per_hour"),
        F.coalesce(F.col("funding_type"), F.lit("Unknown")).alias("funding_type"),
        F.coalesce(F.col("service_type"), F.lit("Unknown")).alias("service_type"),
        _high_risk(), *(name for name, _ in parse_spec(kept)))
    return conform(out, ", ".join(filter(None, [RISK_FEATURES_SPEC, kept])))


def _finite_or_zero(c: Column) -> Column:
    d = c.cast("double")
    return F.when(d.isNull() | F.isnan(d) | (F.abs(d) == float("inf")), F.lit(0.0)).otherwise(d)


def check_features(features: Sequence[str]) -> None:
    """Refuse an empty list of model features and names that are none."""
    if not features or (unknown := [name for name in features if name not in MODEL_FEATURES]):
        raise ValueError(f"not model features: {', '.join(unknown)}" if features else "a model needs a feature")


def model_matrix(features: DataFrame, min_rows: int = 10, inputs: Sequence[str] = MODEL_FEATURES,
                 claims: DataFrame | None = None, kept: str = "") -> DataFrame:
    """The chosen model inputs (all eight by default) and the label, or no rows when
    the data cannot train a model (fewer than min_rows claims, or a single class).

    The guard is a one-row aggregate joined back, so the plan stays lazy. It is
    taken from ``claims``, if given: the claims that the features were built
    from, which need no join with visits. ``kept`` names further columns of the
    features, with their types, that follow the label.
    """
    guard = (features if claims is None else claims.select(_high_risk())).agg(F.count("*").alias("_n"),
                         F.count_distinct("is_high_risk_target").alias("_classes"))
    guard = guard.filter((F.col("_n") >= min_rows) & (F.col("_classes") >= 2)).select(F.lit(1).alias("_ok"))
    numeric = [_clip(_finite_or_zero(F.col(c)), -100.0, 100.0).alias(c) for c in NUMERIC_FEATURES]
    rows = features.select("claim_id", *numeric, *CATEGORICAL_FEATURES,
                           F.col("is_high_risk_target").alias("label"), *(name for name, _ in parse_spec(kept)))
    check_features(inputs)
    matrix = conform(rows.crossJoin(F.broadcast(guard)), ", ".join(filter(None, [MODEL_MATRIX_SPEC, kept])))
    return matrix.select("claim_id", *(name for name in MODEL_FEATURES if name in inputs), "label",
                         *(name for name, _ in parse_spec(kept)))


def test_sizes(label_counts: dict[int, int], test_share: float) -> dict[int, int]:
    """Per-label test sizes summing to ceil(share x n), each within one row of
    share x its count (largest remainders get the extra rows)."""
    n = sum(label_counts.values())
    total = math.ceil(test_share * n - 1e-9)
    base = {k: math.floor(test_share * v) for k, v in label_counts.items()}
    extra = total - sum(base.values())
    order = sorted(label_counts, key=lambda k: (-(test_share * label_counts[k] - base[k]), k))
    for k in order[:max(extra, 0)]:
        base[k] += 1
    return base


SPLIT_BUCKET_BITS = 12


def with_split(matrix: DataFrame, test_share: float = 0.25, seed: int = 42) -> DataFrame:
    """The matrix with a column split ('train'/'test'), stratified by label.

    Within each label, rows are ordered by a seeded 64-bit hash of claim_id
    (ties by claim_id) and the first rows go to test. The hash's top bits put
    the rows into buckets, whose counts tell in which bucket the last test row
    of a label lies; only that bucket, about 1/4096 of the label, is sorted to
    find it. All rows are then compared with it where they are, without a
    shuffle. Membership depends only on seed and ids, never on partitioning.
    """
    order = seeded_hash(seed, "claim_id")
    bucket = F.shiftright(order, 64 - SPLIT_BUCKET_BITS)
    found: dict[int, list[tuple[int, int]]] = {}
    for row in matrix.groupBy("label", bucket.alias("bucket")).count().collect():
        found.setdefault(int(row["label"]), []).append((row["bucket"], row["count"]))
    sizes = test_sizes({label: sum(n for _, n in buckets) for label, buckets in found.items()}, test_share)
    wanted = F.lit(None).cast("long")
    for label, buckets in found.items():
        left = sizes[label]
        for number, n in sorted(buckets):
            if 0 < left <= n:
                wanted = F.when((F.col("label") == label) & (bucket == number), F.lit(left)).otherwise(wanted)
            left -= n
    last = (matrix.select("label", "claim_id", order.alias("h"), wanted.alias("wanted")).where("wanted IS NOT NULL")
            .withColumn("position", F.row_number().over(Window.partitionBy("label").orderBy("h", "claim_id")))
            .where("position = wanted").collect())
    tested = F.lit(False)
    for row in last:
        tested = tested | ((F.col("label") == row["label"]) & (
            (order < row["h"]) | ((order == row["h"]) & (F.col("claim_id") <= row["claim_id"]))))
    return matrix.withColumn("split", F.when(tested, "test").otherwise("train"))


def stratified_split(matrix: DataFrame, test_share: float = 0.25, seed: int = 42) -> DataFrame:
    """claim_id, label and split of every row, as ``with_split`` sets it."""
    return conform(with_split(matrix, test_share, seed), "claim_id string, label int, split string")


def _delay_part(d: Column) -> Column:
    return (F.when((d > -1) & (d <= 0), "No delay").when((d > 0) & (d <= 5), "Minor delay (1-5d)")
            .when((d > 5) & (d <= 15), "Moderate delay (6-15d)")
            .when((d > 15) & (d <= 100), "Severe delay (>15d)"))


def _amount_part(a: Column) -> Column:
    return (F.when((a > -1) & (a <= 0), "Low value").when((a > 0) & (a <= 200), "Medium value")
            .when((a > 200) & (a <= 500), "High value")
            .when((a > 500) & (a <= 10000), "Very high value"))


# Reviewer labels for the funding types the business recognises.
FUNDER_LABELS = {
    "Provincial": "Provincial funder",
    "Federal": "Federal funder",
    "Municipal": "Municipal funder",
    "Private Insurance": "Private insurance",
}


def reason_summary(enriched: DataFrame) -> Column:
    """Rule-based reasons joined by '; ', or 'Standard review' when none apply."""
    cols = set(enriched.columns)
    parts: list[Column] = []
    if "documentation_delay_days" in cols:
        parts.append(_delay_part(F.coalesce(F.col("documentation_delay_days"), F.lit(0))))
    if "submitted_late_flag" in cols:
        parts.append(F.when(F.coalesce(F.col("submitted_late_flag"), F.lit(False)), "Late submission")
                     .otherwise("On-time"))
    if "duplicate_candidate_flag" in cols:
        parts.append(F.when(F.coalesce(F.col("duplicate_candidate_flag"), F.lit(False)),
                            "Duplicate candidate").otherwise("No duplicate flag"))
    if "claim_amount" in cols:
        parts.append(_amount_part(F.coalesce(F.col("claim_amount"), F.lit(0))))
    if "funding_type" in cols:
        ft = F.col("funding_type")
        label = F.when(ft.isNull(), "Unknown funder")
        for value, text in FUNDER_LABELS.items():
            label = label.when(ft == value, text)
        parts.append(label)
    if not parts:
        return F.lit("Standard review")
    joined = F.concat_ws("; ", *parts)
    return F.when(joined == "", "Standard review").otherwise(joined)


def claim_reason_summary(enriched: DataFrame) -> DataFrame:
    """Every claim with its reviewer-facing reason summary."""
    return conform(enriched.withColumn("reason_summary", reason_summary(enriched)),
                   "claim_id string, reason_summary string")


def risk_band(score: Column) -> Column:
    """Low up to 0.35, Medium up to 0.65, High above (closed on the right)."""
    return F.when(score <= 0.35, "Low").when(score <= 0.65, "Medium").otherwise("High")


def one_hot_features(features: DataFrame, columns: Sequence[str] = CATEGORICAL_FEATURES, max_levels: int = 1000) -> DataFrame:
    """Append one 0/1 column per level of each categorical, dropping the first sorted level.

    Levels that differ only in case or punctuation get numbered names, since
    column names are compared without case. A table cannot hold a column for
    each of many levels, so more than ``max_levels`` of them are refused.
    """
    taken, added = {name.lower() for name in features.columns}, []
    for c in columns:
        found = features.select(c).where(F.col(c).isNotNull()).distinct().limit(max_levels + 1).collect()
        if len(found) > max_levels:
            raise ValueError(f"{c} has more than {max_levels} levels")
        prefix = {"funding_type": "funding", "service_type": "service"}.get(c, c)
        for level in sorted(row[0] for row in found)[1:]:
            safe = f"{prefix}_" + (re.sub(r"[^0-9A-Za-z]+", "_", level).strip("_") or "blank")
            name, n = safe, 2
            while name.lower() in taken:
                name, n = f"{safe}_{n}", n + 1
            taken.add(name.lower())
            added.append((F.col(c) == level).cast("int").alias(name))
    return features.select("*", *added)
