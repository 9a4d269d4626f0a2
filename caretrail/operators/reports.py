"""Dashboard tables: funding health, operations, exceptions and review queues.

Top-k tables keep a unique tie-breaker so that their rows never depend on
partitioning; Spark plans each as a bounded top-k per task.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from caretrail.functions.formatting import display_text, title_case
from caretrail.functions.numeric import round_ratio
from caretrail.functions.shaping import conform
from caretrail.operators.metrics import is_open, zero_money
from caretrail.operators.ordering import with_position


def funder_summary(funding: DataFrame, funders: DataFrame) -> DataFrame:
    """Per funder over charged allocations: allocated, spend, remaining, utilization.

    A pair's spend is counted once per allocation of that pair, so it can be
    counted twice when a client holds several allocations from one funder.
    """
    per = (funding.filter(F.col("funder_id").isNotNull()).groupBy("funder_id")
           .agg(F.sum("allocated_amount").alias("allocated"),
                F.sum("total_approved_spend").alias("approved_spend")))
    out = per.join(funders.select("funder_id", "funder_name"), "funder_id", "left").withColumns({
        "remaining": F.col("allocated") - F.col("approved_spend"),
        "utilization_pct": F.when(F.col("allocated") == 0, F.lit(0.0)).otherwise(
            round_ratio(F.col("approved_spend"), F.col("allocated"), 1, 100)),
    })
    return conform(out, (
        "funder_id string, funder_name string, allocated decimal(22,2), approved_spend decimal(22,2), "
        "remaining decimal(23,2), utilization_pct double"))


def allocation_table(funding: DataFrame, at_risk_only: bool = False, limit: int = 100) -> DataFrame:
    """The most used allocations with the overall at-risk count on every row."""
    count = funding.agg(F.count_if(F.col("at_risk")).alias("at_risk_count"))
    rows = funding.filter(F.col("at_risk")) if at_risk_only else funding
    top = rows.orderBy(F.col("utilization_pct").desc_nulls_last(), "allocation_id").limit(limit)
    pct = F.when(F.col("allocated_amount") == 0, F.lit(0.0)).otherwise(
        round_ratio(F.col("total_approved_spend"), F.col("allocated_amount"), 1, 100))
    out = top.withColumn("utilization_pct", pct).crossJoin(count)
    return conform(out, (
        "allocation_id string, client_id string, funder_id string, allocated_amount decimal(12,2), "
        "total_approved_spend decimal(20,2), remaining_funding decimal(21,2), utilization_pct double, "
        "at_risk boolean, at_risk_count bigint"))


def capacity_table(capacity: DataFrame, limit: int = 100) -> DataFrame:
    """The worker-weeks furthest over capacity, with the total count of such weeks."""
    count = capacity.agg(F.count("*").alias("worker_weeks"))
    top = capacity.orderBy(F.col("capacity_utilization_pct").desc_nulls_last(),
                           "worker_id", "week_start").limit(limit)
    return conform(top.crossJoin(count), (
        "worker_id string, worker_name string, week_start date, weekly_completed_hours decimal(15,1), "
        "weekly_capacity_hours decimal(5,1), capacity_utilization_pct double, worker_weeks bigint"))


def average_doc_delay(monthly: DataFrame) -> DataFrame:
    """Unweighted mean of the monthly mean delays (NULL when there are none)."""
    return conform(monthly.agg(F.avg("avg_delay_days").alias("avg_doc_delay_days")),
                   "avg_doc_delay_days double")


def late_documentation(visits: DataFrame) -> DataFrame:
    return visits.filter(F.col("documentation_delay_days") > 0)


def doc_delay_by_service(visits: DataFrame) -> DataFrame:
    """Visits with late documentation per service type: count and mean delay."""
    late = late_documentation(visits).filter(F.col("service_type").isNotNull())
    return conform(late.groupBy("service_type").agg(
        F.count("*").alias("delay_count"), F.avg("documentation_delay_days").alias("avg_delay")),
        "service_type string, delay_count bigint, avg_delay double")


def doc_delay_top_cities(visits: DataFrame, clients: DataFrame, limit: int = 10) -> DataFrame:
    """Client cities with the most late-documented visits.

    Late visits are counted per client first (absorbing hot clients map-side),
    then attributed to the client's city.
    """
    per_client = (late_documentation(visits).filter(F.col("client_id").isNotNull())
                  .groupBy("client_id").agg(F.count("*").alias("n")))
    per_city = (per_client.join(clients.select("client_id", "city"), "client_id", "inner")
                .filter(F.col("city").isNotNull())
                .groupBy("city").agg(F.sum("n").alias("delayed_visits")))
    top = per_city.orderBy(F.col("delayed_visits").desc(), "city").limit(limit)
    return conform(top, "city string, delayed_visits bigint")


def visit_status_breakdown(visits: DataFrame) -> DataFrame:
    """Visits per non-NULL status, compared exactly."""
    return conform(visits.filter(F.col("visit_status").isNotNull()).groupBy("visit_status")
                   .agg(F.count("*").alias("visit_count")), "visit_status string, visit_count bigint")


def exception_kpis(aging: DataFrame) -> DataFrame:
    """Open count, open exposure and open High-priority count."""
    out = aging.agg(
        F.count_if(is_open()).alias("open_count"),
        F.coalesce(F.sum(F.when(is_open(), F.col("exception_amount"))), zero_money()).alias("open_exposure"),
        F.count_if(is_open() & (F.col("priority") == "High")).alias("high_open_count"))
    return conform(out, "open_count bigint, open_exposure decimal(20,2), high_open_count bigint")


def exception_queue(aging: DataFrame, limit: int = 100) -> DataFrame:
    """The oldest exceptions, any status, for analysts to work."""
    top = aging.orderBy(F.col("days_open").desc_nulls_last(), "exception_id").limit(limit)
    return conform(top, (
        "exception_id string, claim_id string, exception_type string, priority string, "
        "exception_amount decimal(10,2), exception_status string, days_open int"))


def exception_exposure_by_type(aging: DataFrame) -> DataFrame:
    """Count and amount per exception type, Resolved ones included."""
    return conform(aging.filter(F.col("exception_type").isNotNull()).groupBy("exception_type").agg(
        F.count("*").alias("exception_count"), F.sum("exception_amount").alias("exposure")),
        "exception_type string, exception_count bigint, exposure decimal(20,2)")


def duplicate_totals(exposure: DataFrame) -> DataFrame:
    """Grand totals of the per-funder duplicate exposure, summed as numbers."""
    out = exposure.agg(
        F.coalesce(F.sum("duplicate_count"), F.lit(0)).alias("total_duplicates"),
        F.coalesce(F.sum("duplicate_exposure"), zero_money()).alias("total_exposure"))
    return conform(out, "total_duplicates bigint, total_exposure decimal(20,2)")


def review_queue(scores: DataFrame, limit: int = 50) -> DataFrame:
    """The highest-scored claims for manual review."""
    top = scores.orderBy(F.col("risk_score").desc_nulls_last(), "claim_id").limit(limit)
    return conform(top, (
        "claim_id string, client_id string, funder_id string, claim_amount decimal(10,2), "
        "claim_status string, risk_score double, risk_band string, reason_summary string"))


def risk_band_distribution(scores: DataFrame) -> DataFrame:
    """Scored claims per band."""
    return conform(scores.groupBy("risk_band").agg(F.count("*").alias("claim_count")),
                   "risk_band string, claim_count bigint")


def service_delivery_by_type(visits: DataFrame, service_types: Sequence[str] = ()) -> DataFrame:
    """Visits and scheduled versus completed hours per service type (optionally chosen types)."""
    rows = visits.filter(F.col("service_type").isNotNull())
    if service_types:
        rows = rows.filter(F.col("service_type").isin(list(service_types)))
    return conform(rows.groupBy("service_type").agg(
        F.count("*").alias("visits"), F.sum("scheduled_hours").alias("scheduled_hours"),
        F.sum("completed_hours").alias("completed_hours")),
        "service_type string, visits bigint, scheduled_hours decimal(15,1), completed_hours decimal(15,1)")


def printed_report(report: DataFrame, order: Sequence[Column]) -> DataFrame:
    """All of a report as text under readable headings, with its ``line`` in the given order."""
    numbered = with_position(report, list(order), "line")
    return numbered.select(F.col("line").cast("long").alias("line"), *(
        display_text(field.name, field.dataType).alias(title_case(field.name)) for field in report.schema))


def printed_cells(reports: Mapping[str, DataFrame]) -> DataFrame:
    """One row per report, line and column of printed reports."""
    cells = [printed.select(F.lit(name).alias("report"), "line", F.inline(F.array(*(
        F.struct(F.lit(i).alias("position"), F.lit(heading).alias("heading"), F.col(f"`{heading}`").alias("value"))
        for i, heading in enumerate(printed.columns[1:], 1))))) for name, printed in reports.items()]
    return conform(reduce(DataFrame.unionByName, cells), "report string, line bigint, position int, heading string, value string")
