"""Warehouse views and analysis queries over the star facts.

These follow SQL conventions: NULL group keys form their own group,
percentages are rounded to one decimal and are NULL on a zero denominator.
Every fact is aggregated to the join key before it meets another fact, so
no figure is multiplied by another fact's rows.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from caretrail.functions.numeric import round_ratio, to_double_ratio
from caretrail.functions.shaping import conform
from caretrail.operators.enrich import approved_spend_by_pair, completed_hours_by_client
from caretrail.operators.metrics import days_open, over_capacity


def zero_money():
    """A decimal(20,2) zero."""
    return F.lit(0).cast("decimal(20,2)")


def zero_hours():
    """A decimal(15,1) zero."""
    return F.lit(0).cast("decimal(15,1)")


def completed():
    """Visit status exactly 'Completed'."""
    return F.col("visit_status") == "Completed"


def billed():
    """Completed hours times the hourly rate."""
    return F.col("completed_hours") * F.col("hourly_rate")


def _in_year(col: str, year: int):
    """A range of dates, which Parquet can skip row groups by."""
    return F.col(col).between(F.lit(dt.date(year, 1, 1)), F.lit(dt.date(year, 12, 31)))


def monthly_operations(visits: DataFrame, claims: DataFrame, exceptions: DataFrame,
                       year: int = 2024) -> DataFrame:
    """Every month of a year: completed visits, hours and billing, claims with
    the count-based approval rate, and exceptions."""
    spark = visits.sparkSession
    months = spark.range(1, 13).select(F.col("id").cast("int").alias("month"))
    v = (visits.filter(completed() & _in_year("service_date", year))
         .groupBy(F.month("service_date").alias("month"))
         .agg(F.count("*").alias("total_visits"),
              F.sum("completed_hours").alias("total_completed_hours"),
              F.sum(billed()).alias("total_billed_amount")))
    c = (claims.filter(_in_year("claim_date", year)).groupBy(F.month("claim_date").alias("month"))
         .agg(F.count("*").alias("total_claims"),
              F.count_if(F.col("claim_status") == "Approved").alias("approved_claims")))
    e = (exceptions.filter(_in_year("detected_date", year))
         .groupBy(F.month("detected_date").alias("month"))
         .agg(F.count("*").alias("exception_count")))
    out = (months.join(v, "month", "left").join(c, "month", "left").join(e, "month", "left")
           .fillna(0, ["total_visits", "total_claims", "approved_claims", "exception_count"]))
    out = out.withColumns({
        "year": F.lit(year),
        "approval_rate_pct": round_ratio(F.col("approved_claims"), F.col("total_claims"), 1, 100),
    })
    return conform(out.orderBy("month"), (
        "year int, month int, total_visits bigint, total_completed_hours decimal(15,1), "
        "total_billed_amount decimal(22,3), total_claims bigint, approved_claims bigint, "
        "approval_rate_pct double, exception_count bigint"))


def monthly_performance(visits: DataFrame, claims: DataFrame, exceptions: DataFrame,
                        year: int = 2024) -> DataFrame:
    """Monthly figures counted only on days that had a Completed visit."""
    days = (visits.filter(completed() & _in_year("service_date", year))
            .groupBy(F.col("service_date").alias("day"))
            .agg(F.count("*").alias("total_visits"),
                 F.sum("completed_hours").alias("completed_hours"),
                 F.sum(billed()).alias("billed_amount")))
    c = (claims.filter(_in_year("claim_date", year)).groupBy(F.col("claim_date").alias("day"))
         .agg(F.count("*").alias("total_claims"),
              F.sum("claim_amount").alias("total_claim_dollars"),
              F.count_if(F.col("claim_status") == "Approved").alias("approved_claims")))
    e = (exceptions.filter(_in_year("detected_date", year))
         .groupBy(F.col("detected_date").alias("day")).agg(F.count("*").alias("exception_count")))
    daily = days.join(c, "day", "left").join(e, "day", "left")
    m = daily.groupBy(F.month("day").alias("month")).agg(
        F.sum("total_visits").alias("total_visits"),
        F.sum("completed_hours").alias("completed_hours"),
        F.coalesce(F.sum("billed_amount"), F.lit(0).cast("decimal(22,3)")).alias("billed_amount"),
        F.coalesce(F.sum("total_claims"), F.lit(0)).alias("total_claims"),
        F.coalesce(F.sum("total_claim_dollars"), zero_money()).alias("total_claim_dollars"),
        F.coalesce(F.sum("approved_claims"), F.lit(0)).alias("approved_claims"),
        F.coalesce(F.sum("exception_count"), F.lit(0)).alias("exception_count"))
    m = m.withColumns({
        "year": F.lit(year),
        "month_label": F.format_string("%d/%d", F.col("month"), F.lit(year)),
        "approval_rate_pct": round_ratio(F.col("approved_claims"), F.col("total_claims"), 1, 100),
    })
    return conform(m.orderBy("month"), (
        "year int, month int, month_label string, total_visits bigint, completed_hours decimal(15,1), "
        "billed_amount decimal(22,3), total_claims bigint, total_claim_dollars decimal(20,2), "
        "approval_rate_pct double, exception_count bigint"))


def _allocation_spend_core(allocations: DataFrame, claims: DataFrame) -> DataFrame:
    spend = approved_spend_by_pair(claims)
    total = F.coalesce(F.col("approved_spend"), zero_money())
    return (allocations.join(spend, ["client_id", "funder_id"], "left")
            .withColumn("spend", total)
            .withColumn("remaining_funding", F.col("allocated_amount") - F.col("spend"))
            .withColumn("utilization_pct",
                        round_ratio(F.col("spend"), F.col("allocated_amount"), 1, 100)))


def _with_client_hours(df: DataFrame, visits: DataFrame, name: str) -> DataFrame:
    hours = completed_hours_by_client(visits)
    return (df.join(hours, "client_id", "left")
            .withColumn(name, F.coalesce(F.col("completed_hours_total"), zero_hours())))


def allocation_spend(allocations: DataFrame, claims: DataFrame, visits: DataFrame) -> DataFrame:
    """Every allocation with approved spend, utilization, remaining funds and the
    client's completed hours."""
    core = _with_client_hours(_allocation_spend_core(allocations, claims), visits, "actual_hours_billed")
    return conform(core.withColumn("approved_spend", F.col("spend")), (
        "allocation_id string, client_id string, funder_id string, allocated_amount decimal(12,2), "
        "approved_spend decimal(20,2), utilization_pct double, remaining_funding decimal(21,2), "
        "approved_hours decimal(10,1), actual_hours_billed decimal(15,1)"))


FUNDING_UTILIZATION_SPEC = (
    "allocation_id string, client_id string, funder_id string, funder_name string, "
    "funding_type string, allocated_amount decimal(12,2), total_claim_spend decimal(20,2), "
    "utilization_pct double, remaining_funding decimal(21,2), approved_hours decimal(10,1), "
    "actual_hours decimal(15,1)")


def funding_utilization(allocations: DataFrame, claims: DataFrame, visits: DataFrame,
                        funders: DataFrame, as_of: dt.date | str = "2025-01-31") -> DataFrame:
    """Unexpired allocations of known funders with spend, utilization and hours."""
    live = allocations.filter(F.col("allocation_end_date") >= F.lit(str(as_of)).cast("date"))
    core = _allocation_spend_core(live, claims).join(
        funders.select("funder_id", "funder_name", "funding_type"), "funder_id", "inner")
    core = _with_client_hours(core, visits, "actual_hours")
    return conform(core.withColumn("total_claim_spend", F.col("spend")), FUNDING_UTILIZATION_SPEC)


def at_risk_utilization(utilization: DataFrame, threshold: float = 90.0) -> DataFrame:
    """Unexpired allocations whose rounded utilization reaches the threshold."""
    return conform(utilization.filter(F.col("utilization_pct") >= threshold), (
        "allocation_id string, client_id string, funder_id string, funder_name string, "
        "allocated_amount decimal(12,2), total_claim_spend decimal(20,2), utilization_pct double, "
        "remaining_funding decimal(21,2)"))


def top_at_risk_funding(allocations: DataFrame, claims: DataFrame, funders: DataFrame,
                        limit: int = 20) -> DataFrame:
    """Allocations of known funders whose unrounded spend ratio is >= 0.90, highest first."""
    core = _allocation_spend_core(allocations, claims).join(
        funders.select("funder_id", "funder_name"), "funder_id", "inner")
    qualified = core.filter((F.col("allocated_amount") > 0)
                            & (F.col("spend") * 10 >= F.col("allocated_amount") * 9))
    qualified = qualified.withColumn("_ratio", to_double_ratio(F.col("spend"), F.col("allocated_amount")))
    top = qualified.orderBy(F.col("_ratio").desc(), "allocation_id").limit(limit)
    return conform(top.withColumn("total_claim_spend", F.col("spend")), (
        "allocation_id string, client_id string, funder_id string, funder_name string, "
        "allocated_amount decimal(12,2), total_claim_spend decimal(20,2), utilization_pct double, "
        "remaining_funding decimal(21,2)"))


def claims_rejection_by_funder(claims: DataFrame, funders: DataFrame) -> DataFrame:
    """Claims Rejected or carrying a reason, per known funder, status and reason."""
    picked = claims.filter((F.col("claim_status") == "Rejected") | F.col("rejection_reason").isNotNull())
    grouped = (picked.groupBy("funder_id", "claim_status", "rejection_reason")
               .agg(F.count("*").alias("claim_count"),
                    F.sum("claim_amount").alias("total_claim_amount")))
    out = grouped.join(funders.select("funder_id", "funder_name"), "funder_id", "inner")
    return conform(out, (
        "funder_id string, funder_name string, claim_status string, rejection_reason string, "
        "claim_count bigint, total_claim_amount decimal(20,2)"))


def rejection_rate_by_funder(claims: DataFrame, funders: DataFrame) -> DataFrame:
    """Rejected claims per known funder and reason, as a share of all that funder's claims."""
    f = funders.select("funder_id", "funder_name")
    totals = claims.groupBy("funder_id").agg(F.count("*").alias("_all"))
    rejected = (claims.filter(F.col("claim_status") == "Rejected")
                .groupBy("funder_id", "rejection_reason")
                .agg(F.count("*").alias("rejected_claims"),
                     F.sum("claim_amount").alias("rejected_amount")))
    out = (rejected.join(totals, "funder_id", "inner").join(f, "funder_id", "inner")
           .withColumn("rejection_rate_pct",
                       round_ratio(F.col("rejected_claims"), F.col("_all"), 1, 100)))
    return conform(out, (
        "funder_id string, funder_name string, rejection_reason string, rejected_claims bigint, "
        "rejected_amount decimal(20,2), rejection_rate_pct double"))


def _unresolved(exceptions: DataFrame) -> DataFrame:
    return exceptions.filter(F.col("exception_status").isNotNull()
                             & (F.col("exception_status") != "Resolved"))


def aging_exceptions(exceptions: DataFrame, as_of: dt.date | str = "2025-01-31") -> DataFrame:
    """Unresolved exceptions with days open and an aging category."""
    out = _unresolved(exceptions).withColumn("days_open", days_open(as_of))
    category = (F.when(F.col("resolved_date").isNotNull(), "Resolved")
                .when(F.col("days_open") > 60, "Critical")
                .when(F.col("days_open") > 30, "Aging").otherwise("Recent"))
    return conform(out.withColumn("aging_category", category), (
        "exception_id string, claim_id string, exception_type string, priority string, "
        "exception_amount decimal(10,2), detected_date date, resolved_date date, "
        "exception_status string, days_open int, aging_category string"))


def priority_rank():
    """High first, then Medium, then every other priority."""
    return F.when(F.col("priority") == "High", 1).when(F.col("priority") == "Medium", 2).otherwise(3)


def exception_aging_by_priority(exceptions: DataFrame, as_of: dt.date | str = "2025-01-31") -> DataFrame:
    """Open exceptions per priority: count, exposure, mean and maximum age to as_of."""
    aged = _unresolved(exceptions).withColumn("age", days_open(as_of, ignore_resolution=True))
    out = aged.groupBy("priority").agg(
        F.count("*").alias("open_exceptions"), F.sum("exception_amount").alias("total_exposure"),
        F.sum("age").alias("_age_sum"), F.count("age").alias("_age_n"),
        F.max("age").alias("max_days_open"))
    out = out.withColumn("avg_days_open", round_ratio(F.col("_age_sum"), F.col("_age_n"), 1))
    return conform(out.orderBy(priority_rank(), "priority"), (
        "priority string, open_exceptions bigint, total_exposure decimal(20,2), "
        "avg_days_open double, max_days_open int"))


def worker_capacity_violations(visits: DataFrame, workers: DataFrame) -> DataFrame:
    """Over-capacity worker-weeks with the (negative) hours remaining."""
    out = over_capacity(visits, workers).withColumns({
        "hours_remaining": F.col("weekly_capacity_hours") - F.col("weekly_completed_hours"),
        "capacity_status": F.lit("OVER CAPACITY"),
    })
    return conform(out, (
        "worker_id string, worker_name string, worker_type string, weekly_capacity_hours decimal(5,1), "
        "week_start date, weekly_completed_hours decimal(15,1), hours_remaining decimal(16,1), "
        "capacity_status string"))


def worker_overtime(visits: DataFrame, workers: DataFrame) -> DataFrame:
    """Over-capacity worker-weeks with overtime hours."""
    out = over_capacity(visits, workers).withColumn(
        "overtime_hours", F.col("weekly_completed_hours") - F.col("weekly_capacity_hours"))
    return conform(out, (
        "worker_id string, worker_name string, worker_type string, weekly_capacity_hours decimal(5,1), "
        "week_start date, weekly_completed_hours decimal(15,1), overtime_hours decimal(16,1)"))


def _late_completed_with_claims(visits: DataFrame, claims: DataFrame) -> DataFrame:
    """Completed visits with delay > 0, each with its claim and rejected-claim counts."""
    late = visits.filter(completed() & (F.col("documentation_delay_days") > 0))
    per_visit = (claims.filter(F.col("visit_id").isNotNull()).groupBy("visit_id")
                 .agg(F.count("*").alias("_claims"),
                      F.count_if(F.col("claim_status") == "Rejected").alias("_rejected")))
    return late.join(per_visit, "visit_id", "left").fillna(0, ["_claims", "_rejected"])


def doc_delay_analysis(visits: DataFrame, claims: DataFrame) -> DataFrame:
    """Late-documented Completed visits per day, service type and delay, with claim
    counts and the rejection rate."""
    out = (_late_completed_with_claims(visits, claims)
           .groupBy("service_date", "service_type", "documentation_delay_days")
           .agg(F.count("*").alias("visit_count"), F.sum("_claims").alias("claim_count"),
                F.sum("_rejected").alias("_rejected")))
    out = out.withColumn("rejection_rate_pct",
                         round_ratio(F.col("_rejected"), F.col("claim_count"), 1, 100))
    return conform(out, (
        "service_date date, service_type string, documentation_delay_days int, visit_count bigint, "
        "claim_count bigint, rejection_rate_pct double"))


def doc_delay_vs_rejection(visits: DataFrame, claims: DataFrame) -> DataFrame:
    """Per documentation delay: Completed visits, their claims and the rejection rate."""
    out = (_late_completed_with_claims(visits, claims).groupBy("documentation_delay_days")
           .agg(F.count("*").alias("total_visits"), F.sum("_claims").alias("total_claims"),
                F.sum("_rejected").alias("rejected_claims")))
    out = out.withColumn("rejection_rate_pct",
                         round_ratio(F.col("rejected_claims"), F.col("total_claims"), 1, 100))
    return conform(out, (
        "documentation_delay_days int, total_visits bigint, total_claims bigint, "
        "rejected_claims bigint, rejection_rate_pct double"))


DUPLICATE_RISK_COLUMNS = (
    "claim_id string, visit_id string, client_id string, funder_id string, "
    "claim_amount decimal(10,2), claim_status string, submitted_late_flag boolean, "
    "duplicate_candidate_flag boolean, rejection_reason string")


def duplicate_claim_risk(claims: DataFrame) -> DataFrame:
    """Claims flagged as possible duplicates, largest amounts first."""
    flagged = claims.filter(F.col("duplicate_candidate_flag"))
    return conform(flagged.orderBy(F.col("claim_amount").desc(), "claim_id"), DUPLICATE_RISK_COLUMNS)


def duplicate_claims(claims: DataFrame) -> DataFrame:
    """Flagged claims with their claim date."""
    flagged = claims.filter(F.col("duplicate_candidate_flag"))
    return conform(flagged.orderBy(F.col("claim_amount").desc(), "claim_id"),
                   DUPLICATE_RISK_COLUMNS + ", claim_date date")


def client_service_summary(clients: DataFrame, visits: DataFrame, claims: DataFrame) -> DataFrame:
    """Per active client, visits, hours, billing, claims and mean documentation delay."""
    v = (visits.filter(F.col("client_id").isNotNull()).groupBy("client_id")
         .agg(F.count("*").alias("total_visits"), F.sum("completed_hours").alias("total_hours"),
              F.sum(billed()).alias("total_billed"),
              F.sum("documentation_delay_days").alias("_delay_sum"),
              F.count("documentation_delay_days").alias("_delay_n")))
    c = (claims.filter(F.col("client_id").isNotNull()).groupBy("client_id")
         .agg(F.count("*").alias("total_claims")))
    out = (clients.filter(F.col("active_flag")).select("client_id", "client_name", "city", "service_program")
           .join(v, "client_id", "left").join(c, "client_id", "left")
           .fillna(0, ["total_visits", "total_claims"]))
    out = out.withColumn("avg_doc_delay_days", round_ratio(F.col("_delay_sum"), F.col("_delay_n"), 1))
    return conform(out, (
        "client_id string, client_name string, city string, service_program string, "
        "total_visits bigint, total_hours decimal(15,1), total_billed decimal(22,3), "
        "total_claims bigint, avg_doc_delay_days double"))


def overall_kpis(visits: DataFrame, claims: DataFrame, exceptions: DataFrame) -> DataFrame:
    """One row along visit -> claim -> exception, each row counted once."""
    v = visits.agg(
        F.count("*").alias("total_visits"), F.count_if(completed()).alias("completed_visits"),
        F.sum("completed_hours").alias("total_hours"), F.sum(billed()).alias("total_billed"))
    linked_claims = claims.join(visits.select("visit_id"), "visit_id", "left_semi")
    c = linked_claims.agg(
        F.count("*").alias("total_claims"),
        F.count_if(F.col("claim_status") == "Approved").alias("_approved"))
    linked_exc = exceptions.join(linked_claims.select("claim_id"), "claim_id", "left_semi")
    e = linked_exc.agg(F.count("*").alias("total_exceptions"),
                       F.sum("exception_amount").alias("total_exception_value"))
    out = v.crossJoin(c).crossJoin(e).withColumns({
        "completion_rate_pct": round_ratio(F.col("completed_visits"), F.col("total_visits"), 1, 100),
        "overall_approval_rate_pct": round_ratio(F.col("_approved"), F.col("total_claims"), 1, 100),
    })
    return conform(out, (
        "total_visits bigint, completed_visits bigint, completion_rate_pct double, "
        "total_hours decimal(15,1), total_billed decimal(22,3), total_claims bigint, "
        "overall_approval_rate_pct double, total_exceptions bigint, "
        "total_exception_value decimal(20,2)"))


def funder_scorecard(funders: DataFrame, allocations: DataFrame, claims: DataFrame,
                     exceptions: DataFrame) -> DataFrame:
    """One row per funder: allocations, claim outcomes, duplicate exposure, open exceptions."""
    a = (allocations.groupBy("funder_id")
         .agg(F.count("*").alias("allocations"), F.sum("allocated_amount").alias("allocated")))
    c = (claims.groupBy("funder_id").agg(
        F.count("*").alias("claim_count"),
        F.sum(F.when(F.col("claim_status") == "Approved", F.col("claim_amount"))).alias("approved_dollars"),
        F.count_if(F.col("claim_status") == "Rejected").alias("rejected_count"),
        F.sum(F.when(F.col("duplicate_candidate_flag"), F.col("claim_amount"))).alias("duplicate_exposure")))
    open_by_claim = (_unresolved(exceptions).filter(F.col("claim_id").isNotNull())
                     .groupBy("claim_id").agg(F.count("*").alias("_n")))
    e = (open_by_claim.join(claims.select("claim_id", "funder_id"), "claim_id", "inner")
         .groupBy("funder_id").agg(F.sum("_n").alias("open_exceptions")))
    out = (funders.select("funder_id", "funder_name")
           .join(a, "funder_id", "left").join(c, "funder_id", "left").join(e, "funder_id", "left"))
    out = out.fillna(0, ["allocations", "claim_count", "rejected_count", "open_exceptions"])
    out = out.withColumns({
        "allocated": F.coalesce(F.col("allocated"), F.lit(0).cast("decimal(22,2)")),
        "approved_dollars": F.coalesce(F.col("approved_dollars"), zero_money()),
        "duplicate_exposure": F.coalesce(F.col("duplicate_exposure"), zero_money()),
        "rejection_rate_pct": round_ratio(F.col("rejected_count"), F.col("claim_count"), 1, 100),
    })
    return conform(out, (
        "funder_id string, funder_name string, allocations bigint, allocated decimal(22,2), "
        "claim_count bigint, approved_dollars decimal(20,2), rejected_count bigint, "
        "rejection_rate_pct double, duplicate_exposure decimal(20,2), open_exceptions bigint"))
