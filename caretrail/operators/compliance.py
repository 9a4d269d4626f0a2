"""Funder rule compliance: claim limits and documentation deadlines.

Funders set a per-claim limit and a documentation deadline in days; these
reports count the claims and billed visits that break them, per funder.
Facts are reduced to the join key before meeting the (small) funder table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from caretrail.functions.dates import month_label
from caretrail.functions.numeric import round_ratio
from caretrail.functions.shaping import conform


def claim_limit_breaches(claims: DataFrame, funders: DataFrame) -> DataFrame:
    """Per funder and claim month: claims above the funder's claim_limit, their
    amount and the total excess over the limit."""
    limits = funders.select("funder_id", "funder_name", "claim_limit")
    over = (claims.select("funder_id", "claim_date", "claim_amount")
            .join(limits, "funder_id", "inner")
            .filter(F.col("claim_amount") > F.col("claim_limit")))
    out = over.groupBy("funder_id", "funder_name", month_label("claim_date").alias("month")).agg(
        F.count("*").alias("breach_count"), F.sum("claim_amount").alias("breached_amount"),
        F.sum(F.col("claim_amount") - F.col("claim_limit")).alias("excess_amount"))
    return conform(out, (
        "funder_id string, funder_name string, month string, breach_count bigint, "
        "breached_amount decimal(20,2), excess_amount decimal(23,2)"))


def documentation_sla_breaches(visits: DataFrame, claims: DataFrame, funders: DataFrame) -> DataFrame:
    """Per funder: Completed visits it was billed for, those documented later
    than its documentation_sla_days, and that share in percent (1 dp).

    A visit billed twice by one funder counts once for it.
    """
    billed = (claims.filter(F.col("visit_id").isNotNull() & F.col("funder_id").isNotNull())
              .select("visit_id", "funder_id").distinct())
    done = visits.filter(F.col("visit_status") == "Completed").select("visit_id", "documentation_delay_days")
    sla = funders.select("funder_id", "funder_name", "documentation_sla_days")
    joined = billed.join(done, "visit_id", "inner").join(sla, "funder_id", "inner")
    late = F.coalesce(F.col("documentation_delay_days") > F.col("documentation_sla_days"), F.lit(False))
    out = joined.groupBy("funder_id", "funder_name", "documentation_sla_days").agg(
        F.count("*").alias("billed_visits"), F.count_if(late).alias("late_visits"))
    out = out.withColumn("breach_rate_pct", round_ratio(F.col("late_visits"), F.col("billed_visits"), 1, 100))
    return conform(out, (
        "funder_id string, funder_name string, documentation_sla_days int, billed_visits bigint, "
        "late_visits bigint, breach_rate_pct double"))
