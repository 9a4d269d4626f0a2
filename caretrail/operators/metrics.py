"""Headline metrics and time series over current star rows.

These follow the dashboard's conventions: empty sums and zero denominators
give 0, NULL group keys are dropped, and rates are rounded half away from
zero on the exact ratio.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from caretrail.functions.dates import month_label, week_start
from caretrail.functions.numeric import round_ratio
from caretrail.functions.shaping import conform
from caretrail.operators.ordering import with_position

EXECUTIVE_KPIS_SPEC = (
    "total_visits bigint, completed_visits bigint, completed_hours decimal(16,1), "
    "total_claim_dollars decimal(20,2), approved_claim_dollars decimal(20,2), approval_rate double, "
    "open_exceptions bigint, open_exception_exposure decimal(20,2), funding_at_risk_count bigint")

WORKER_CAPACITY_SPEC = (
    "worker_id string, week_start date, weekly_completed_hours decimal(15,1), worker_name string, "
    "worker_type string, weekly_capacity_hours decimal(5,1), capacity_utilization_pct double, "
    "exceeding_capacity boolean")

EXCEPTION_AGING_SPEC = (
    "exception_id string, claim_id string, exception_type string, detected_date date, "
    "resolved_date date, exception_status string, exception_amount decimal(10,2), "
    "priority string, days_open int")


def zero_money():
    """A decimal(20,2) zero."""
    return F.lit(0).cast("decimal(20,2)")


def is_open(status_col: str = "exception_status"):
    """Open means not exactly 'Resolved'; a NULL status counts as open."""
    return F.coalesce(F.col(status_col) != "Resolved", F.lit(True))


def claim_dollar_totals(claims: DataFrame) -> DataFrame:
    """One row: total and approved claim dollars and the dollar approval rate."""
    total = F.coalesce(F.sum("claim_amount"), zero_money())
    approved = F.coalesce(F.sum(F.when(F.col("claim_status") == "Approved", F.col("claim_amount"))),
                          zero_money())
    agg = claims.agg(total.alias("total_claim_dollars"), approved.alias("approved_claim_dollars"))
    rate = F.when(F.col("total_claim_dollars") > 0, round_ratio(
        F.col("approved_claim_dollars"), F.col("total_claim_dollars"), 1, 100)).otherwise(F.lit(0.0))
    return agg.withColumn("approval_rate", rate)


def executive_kpis(visits: DataFrame, claims: DataFrame, exceptions: DataFrame,
                   funding: DataFrame) -> DataFrame:
    """One row of headline figures; empty inputs give zeros, never a missing row."""
    v = visits.agg(
        F.count("*").alias("total_visits"),
        F.count_if(F.col("visit_status") == "Completed").alias("completed_visits"),
        F.coalesce(F.sum("completed_hours"), F.lit(0).cast("decimal(16,1)")).alias("completed_hours"))
    c = claim_dollar_totals(claims)
    e = exceptions.agg(
        F.count_if(is_open()).alias("open_exceptions"),
        F.coalesce(F.sum(F.when(is_open(), F.col("exception_amount"))), zero_money())
        .alias("open_exception_exposure"))
    f = funding.agg(F.count_if(F.col("at_risk")).alias("funding_at_risk_count"))
    return conform(v.crossJoin(c).crossJoin(e).crossJoin(f), EXECUTIVE_KPIS_SPEC)


def monthly_trends(visits: DataFrame, claims: DataFrame, exceptions: DataFrame) -> DataFrame:
    """Per yyyy-MM present in any fact: visits, hours, claim dollars and dollar
    approval rate, exceptions and the documentation-delay rate.

    Each fact is aggregated to months on its own, then the three monthly
    series are stacked and summed, so a month missing from one source shows 0.
    """
    zero_h = F.lit(0).cast("decimal(16,1)")
    v = (visits.filter(F.col("service_date").isNotNull())
         .groupBy(month_label("service_date").alias("month_label"))
         .agg(F.count("*").alias("total_visits"),
              F.coalesce(F.sum("completed_hours"), zero_h).alias("completed_hours"),
              F.count_if(F.col("documentation_delay_days") > 0).alias("delayed_visits")))
    c = (claims.filter(F.col("claim_date").isNotNull())
         .groupBy(month_label("claim_date").alias("month_label"))
         .agg(F.coalesce(F.sum("claim_amount"), zero_money()).alias("claim_dollars"),
              F.coalesce(F.sum(F.when(F.col("claim_status") == "Approved", F.col("claim_amount"))),
                         zero_money()).alias("approved_dollars")))
    e = (exceptions.filter(F.col("detected_date").isNotNull())
         .groupBy(month_label("detected_date").alias("month_label"))
         .agg(F.count("*").alias("exception_count"),
              F.coalesce(F.sum("exception_amount"), zero_money()).alias("exception_amount")))
    stacked = (v.unionByName(c, allowMissingColumns=True)
               .unionByName(e, allowMissingColumns=True))
    zeros = {"total_visits": 0, "delayed_visits": 0, "exception_count": 0}
    m = stacked.groupBy("month_label").agg(
        *[F.coalesce(F.sum(k), F.lit(z)).alias(k) for k, z in zeros.items()],
        F.coalesce(F.sum("completed_hours"), zero_h).alias("completed_hours"),
        F.coalesce(F.sum("claim_dollars"), zero_money()).alias("claim_dollars"),
        F.coalesce(F.sum("approved_dollars"), zero_money()).alias("approved_dollars"),
        F.coalesce(F.sum("exception_amount"), zero_money()).alias("exception_amount"))
    m = m.withColumns({
        "approval_rate": F.coalesce(F.when(F.col("claim_dollars") > 0, round_ratio(
            F.col("approved_dollars"), F.col("claim_dollars"), 1, 100)), F.lit(0.0)),
        "doc_delay_rate": F.coalesce(round_ratio(
            F.col("delayed_visits"), F.col("total_visits"), 1, 100), F.lit(0.0)),
    })
    return conform(m, (
        "month_label string, total_visits bigint, completed_hours decimal(16,1), "
        "claim_dollars decimal(20,2), approval_rate double, exception_count bigint, "
        "exception_amount decimal(20,2), doc_delay_rate double"))


def funding_ranked(funding: DataFrame) -> DataFrame:
    """Allocations ranked by utilization (descending, ties by allocation_id)."""
    ranked = with_position(funding, [F.col("utilization_pct").desc_nulls_last(),
                                     F.col("allocation_id").asc()], "rank")
    return conform(ranked, (
        "allocation_id string, client_id string, funder_id string, allocated_amount decimal(12,2), "
        "total_approved_spend decimal(20,2), remaining_funding decimal(21,2), "
        "utilization_pct double, at_risk boolean, rank int"))


def at_risk_funding(funding: DataFrame, threshold: float = 90.0) -> DataFrame:
    """Allocations whose unrounded utilization has reached the threshold."""
    return funding.filter(F.col("utilization_pct") >= threshold)


def worker_weeks(visits: DataFrame) -> DataFrame:
    """Completed hours per worker and Monday-start week (Completed, dated visits)."""
    return (visits.filter((F.col("visit_status") == "Completed") & F.col("service_date").isNotNull()
                          & F.col("worker_id").isNotNull())
            .groupBy("worker_id", week_start("service_date").alias("week_start"))
            .agg(F.sum("completed_hours").alias("weekly_completed_hours")))


def over_capacity(visits: DataFrame, workers: DataFrame) -> DataFrame:
    """Worker-weeks whose completed hours are strictly above the worker's capacity."""
    w = workers.select("worker_id", "worker_name", "worker_type", "weekly_capacity_hours")
    return (worker_weeks(visits).join(w, "worker_id", "inner")
            .filter(F.col("weekly_completed_hours") > F.col("weekly_capacity_hours")))


def worker_capacity(visits: DataFrame, workers: DataFrame) -> DataFrame:
    """Over-capacity worker-weeks with utilization (1 dp, 0 when capacity is 0)."""
    pct = F.when(F.col("weekly_capacity_hours") == 0, F.lit(0.0)).otherwise(round_ratio(
        F.col("weekly_completed_hours"), F.col("weekly_capacity_hours"), 1, 100))
    out = over_capacity(visits, workers).withColumns({
        "capacity_utilization_pct": pct, "exceeding_capacity": F.lit(True)})
    return conform(out, WORKER_CAPACITY_SPEC)


def doc_delay_monthly(visits: DataFrame) -> DataFrame:
    """Visits with documentation delay > 0, per month: count and mean delay."""
    late = visits.filter(F.col("service_date").isNotNull() & (F.col("documentation_delay_days") > 0))
    return conform(late.groupBy(month_label("service_date").alias("month")).agg(
        F.count("*").alias("delay_count"), F.avg("documentation_delay_days").alias("avg_delay_days")),
        "month string, delay_count bigint, avg_delay_days double")


def days_open(as_of: dt.date | str, ignore_resolution: bool = False):
    """Days from detection to resolution (or to as_of when unresolved)."""
    end = F.lit(str(as_of)).cast("date")
    if not ignore_resolution:
        end = F.coalesce(F.col("resolved_date"), end)
    return F.datediff(end, F.col("detected_date"))


def exception_aging(exceptions: DataFrame, as_of: dt.date | str = "2025-01-31") -> DataFrame:
    """Every dated exception with its age in days; ages may be negative."""
    out = exceptions.filter(F.col("detected_date").isNotNull()).withColumn(
        "days_open", days_open(as_of))
    return conform(out, EXCEPTION_AGING_SPEC)


def rejection_counts(claims: DataFrame) -> DataFrame:
    """Rejected claims per non-NULL funder and reason: count and amount."""
    rejected = claims.filter((F.col("claim_status") == "Rejected") & F.col("funder_id").isNotNull()
                             & F.col("rejection_reason").isNotNull())
    return conform(rejected.groupBy("funder_id", "rejection_reason").agg(
        F.count("*").alias("rejection_count"), F.sum("claim_amount").alias("rejected_amount")),
        "funder_id string, rejection_reason string, rejection_count bigint, "
        "rejected_amount decimal(20,2)")


def duplicate_exposure(claims: DataFrame) -> DataFrame:
    """Claims flagged as possible duplicates, per funder: count and exposure."""
    flagged = claims.filter(F.col("duplicate_candidate_flag") & F.col("funder_id").isNotNull())
    return conform(flagged.groupBy("funder_id").agg(
        F.count("*").alias("duplicate_count"), F.sum("claim_amount").alias("duplicate_exposure")),
        "funder_id string, duplicate_count bigint, duplicate_exposure decimal(20,2)")


def observations(kpis: DataFrame, exceptions: DataFrame) -> DataFrame:
    """Up to four ordered sentences for leadership built from the headline figures."""
    high = exceptions.agg(F.count_if(
        (F.col("priority") == "High") & F.coalesce(F.col("exception_status") != "Resolved", F.lit(True))
    ).alias("h"))
    row = kpis.crossJoin(high)
    r = F.format_string("%.1f", F.col("approval_rate"))
    first = (F.when(F.col("approval_rate") < 60, F.format_string(
        "Claim approval rate is %s%%, below 60%%. This suggests significant revenue cycle "
        "friction requiring attention.", r))
        .when(F.col("approval_rate") >= 80, F.format_string(
            "Claim approval rate is %s%%, indicating healthy revenue cycle performance.", r))
        .otherwise(F.format_string(
            "Claim approval rate is %s%%, within moderate range but with room for improvement.", r)))
    second = F.when(F.col("funding_at_risk_count") > 0, F.format_string(
        "%d client-funder allocations are at or above 90%% utilization, posing budget overrun risk.",
        F.col("funding_at_risk_count"))).otherwise(
        F.lit("No allocations currently exceed 90% utilization threshold."))
    third = F.when(F.col("open_exceptions") > 0, F.format_string(
        "%d reconciliation exceptions remain open with C$%s in exposure.",
        F.col("open_exceptions"), F.format_number(F.col("open_exception_exposure"), 2)))
    fourth = F.when(F.col("h") > 0, F.format_string(
        "%d high-priority exceptions remain unresolved, requiring immediate analyst attention.",
        F.col("h")))
    sentences = F.array_compact(F.array(first, second, third, fourth))
    out = row.select(F.posexplode(sentences).alias("pos", "sentence"))
    return conform(out.withColumn("position", F.col("pos") + 1), "position int, sentence string")
