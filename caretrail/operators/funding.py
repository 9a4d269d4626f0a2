"""Following an allocation's money and hours over time.

Claims are summed by client, funder and day before they meet allocations, so a
client with very many claims brings at most one row per day into those joins.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from caretrail.functions.dates import month_label
from caretrail.functions.numeric import to_double_ratio
from caretrail.functions.shaping import conform

PAIR = ["client_id", "funder_id"]


def _approved(claims: DataFrame) -> DataFrame:
    return claims.where(F.col("claim_status") == "Approved")


def _dated(allocations: DataFrame) -> DataFrame:
    """Allocations with a period: both dates are given and the end is not before the start."""
    return allocations.where("allocation_end_date >= allocation_start_date")


def allocation_ledger(allocations: DataFrame, claims: DataFrame) -> DataFrame:
    """Every approved claim with the one allocation that pays it and that allocation's running balance.

    Of several allocations of the client and funder whose period holds the
    claim date, the one that ends first pays (then the earliest start, then the
    smallest id). Balances run in order of claim date and claim id and may be
    negative. They are built from daily totals plus a running sum within the
    day, so no task sorts all claims of a large allocation.
    """
    approved = _approved(claims).select("claim_id", *PAIR, "claim_date", "claim_amount")
    payers = (approved.select(*PAIR, "claim_date").distinct()
              .join(_dated(allocations), PAIR)
              .where(F.col("claim_date").between(F.col("allocation_start_date"), F.col("allocation_end_date")))
              .groupBy(*PAIR, "claim_date")
              .agg(F.min(F.struct("allocation_end_date", "allocation_start_date", "allocation_id",
                                  "allocated_amount")).alias("payer"))
              .select(*PAIR, "claim_date", "payer.allocation_id", "payer.allocated_amount"))
    charged = approved.join(payers, [*PAIR, "claim_date"], "left")

    earlier = Window.partitionBy("allocation_id").orderBy("claim_date").rowsBetween(Window.unboundedPreceding, -1)
    days = (charged.where("allocation_id is not null").groupBy("allocation_id", "claim_date")
            .agg(F.sum("claim_amount").alias("spent"))
            .select("allocation_id", "claim_date", F.coalesce(F.sum("spent").over(earlier), F.lit(0)).alias("spent_before")))
    # Claims without an allocation have no balance; their id keeps them from gathering in one window.
    alone = F.when(F.col("allocation_id").isNull(), F.col("claim_id"))
    so_far = Window.partitionBy("allocation_id", "claim_date", alone).orderBy("claim_id").rowsBetween(
        Window.unboundedPreceding, Window.currentRow)
    out = (charged.withColumn("spent_today", F.sum("claim_amount").over(so_far))
           .join(days, ["allocation_id", "claim_date"], "left")
           .withColumn("balance_after", F.col("allocated_amount") - F.col("spent_before") - F.col("spent_today"))
           .withColumn("overdrawn", F.col("balance_after") < 0))
    return conform(out, (
        "claim_id string, client_id string, funder_id string, claim_date date, claim_amount decimal(10,2), "
        "allocation_id string, balance_after decimal(21,2), overdrawn boolean"))


def _days(first: Column, last: Column) -> Column:
    return F.datediff(last, first) + 1


def funding_burn_rate(allocations: DataFrame, claims: DataFrame, as_of: str = "2025-01-31") -> DataFrame:
    """Per allocation and month up to ``as_of``: approved spend so far against the elapsed share of the period.

    Every allocation of a client and funder is compared with all their
    approved claims within its period. ``early_overspend`` marks months whose
    spend runs ahead of time. Allocations without a valid period are left out.
    """
    today = F.lit(as_of).cast("date")
    started = _dated(allocations).where(F.col("allocation_start_date") <= today).select(
        "allocation_id", *PAIR, "allocated_amount", F.col("allocation_start_date").alias("first_day"),
        F.col("allocation_end_date").alias("last_day"), F.least("allocation_end_date", today).alias("seen_day"))
    daily = _approved(claims).groupBy(*PAIR, "claim_date").agg(F.sum("claim_amount").alias("spent"))
    spend = (started.join(daily, PAIR).where(F.col("claim_date").between(F.col("first_day"), F.col("seen_day")))
             .groupBy("allocation_id", F.trunc("claim_date", "month").alias("month_start"))
             .agg(F.sum("spent").alias("approved_spend")))
    months = started.withColumn("month_start", F.explode(F.sequence(
        F.trunc("first_day", "month"), F.trunc("seen_day", "month"), F.expr("interval 1 month"))))
    so_far = Window.partitionBy("allocation_id").orderBy("month_start").rowsBetween(
        Window.unboundedPreceding, Window.currentRow)
    elapsed = _days(F.col("first_day"), F.least(F.last_day("month_start"), "seen_day"))
    out = (months.join(spend, ["allocation_id", "month_start"], "left")
           .withColumn("approved_spend", F.coalesce("approved_spend", F.lit(0)).cast("decimal(20,2)"))
           .withColumn("cumulative_spend", F.sum("approved_spend").over(so_far).cast("decimal(20,2)"))
           .withColumn("elapsed", elapsed).withColumn("period", _days(F.col("first_day"), F.col("last_day")))
           .withColumn("month", month_label("month_start"))
           .withColumn("spent_pct", to_double_ratio(F.col("cumulative_spend"), F.col("allocated_amount"), 100))
           .withColumn("elapsed_pct", to_double_ratio(F.col("elapsed"), F.col("period"), 100))
           .withColumn("early_overspend",
                       F.col("cumulative_spend") * F.col("period") > F.col("allocated_amount") * F.col("elapsed")))
    return conform(out, (
        "allocation_id string, month string, client_id string, funder_id string, allocated_amount decimal(12,2), "
        "approved_spend decimal(20,2), cumulative_spend decimal(20,2), spent_pct double, elapsed_pct double, "
        "early_overspend boolean"))


def client_funder_coverage(allocations: DataFrame, visits: DataFrame, claims: DataFrame) -> DataFrame:
    """Per client and funder: hours approved by the funder against completed hours billed to it.

    A completed visit counts once for each funder that any claim for it names.
    Pairs with only allocations or only visits are listed, too.
    """
    billed = claims.where("funder_id is not null").select("visit_id", "funder_id").distinct()
    done = (visits.where(F.col("visit_status") == "Completed").select("visit_id", "client_id", "completed_hours")
            .join(billed, "visit_id").groupBy(*PAIR)
            .agg(F.count("*").alias("completed_visits"), F.sum("completed_hours").alias("completed_hours")))
    approved = allocations.groupBy(*PAIR).agg(
        F.count("*").alias("allocations"), F.sum("approved_hours").alias("approved_hours"))
    out = approved.join(done, PAIR, "full").na.fill(0, ["allocations", "completed_visits"]).withColumns({
        "approved_hours": F.coalesce("approved_hours", F.lit(0)).cast("decimal(20,1)"),
        "completed_hours": F.coalesce("completed_hours", F.lit(0)).cast("decimal(15,1)")})
    out = (out.withColumn("remaining_hours", F.col("approved_hours") - F.col("completed_hours"))
           .withColumn("used_pct", to_double_ratio(F.col("completed_hours"), F.col("approved_hours"), 100)))
    return conform(out, (
        "client_id string, funder_id string, allocations bigint, approved_hours decimal(20,1), "
        "completed_visits bigint, completed_hours decimal(15,1), remaining_hours decimal(21,1), used_pct double"))
