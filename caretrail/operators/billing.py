"""Reconciling visits with the claims made for them."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from caretrail.functions.shaping import conform
from caretrail.operators.sampling import billable_claims


def visit_claim_reconciliation(visits: DataFrame, claims: DataFrame, exceptions: DataFrame,
                               tolerance: str = "0.10") -> DataFrame:
    """One row per visit that is billable or has a claim, with what was expected, what was claimed and a finding.

    Claims and exceptions are counted per visit before the join, so neither
    multiplies the other. ``tolerance`` is the difference in dollars that still
    counts as a match, because claims may rest on unrounded rates.
    """
    disputes = exceptions.groupBy("claim_id").agg(F.count("*").alias("exceptions"))
    billed = (claims.select("claim_id", "visit_id", "claim_amount").join(disputes, "claim_id", "left")
              .groupBy("visit_id").agg(F.count("*").alias("claim_count"), F.sum("claim_amount").alias("claimed_amount"),
                                       F.sum("exceptions").alias("exception_count")))
    bills = billable_claims(visits).select("visit_id", "billable_amount", F.lit(True).alias("is_billable"))
    known = visits.select("visit_id", "visit_status", F.lit(True).alias("is_known")).join(bills, "visit_id", "left")
    out = (known.join(billed, "visit_id", "full").where("is_billable or claim_count > 0")
           .na.fill(0, ["claim_count", "exception_count"]).na.fill(False, ["is_known", "is_billable"])
           .withColumn("claimed_amount", F.coalesce("claimed_amount", F.lit(0)).cast("decimal(20,2)"))
           .withColumn("expected_amount", F.when(F.col("is_billable"), F.col("billable_amount"))
                       .when(F.col("is_known"), F.lit(0)).cast("decimal(12,2)"))
           .withColumn("difference", F.col("claimed_amount") - F.col("expected_amount")))
    finding = (F.when(~F.col("is_known"), "unknown visit").when(~F.col("is_billable"), "not billable")
               .when(F.col("claim_count") == 0, "unbilled").when(F.col("claim_count") > 1, "billed repeatedly")
               .when(F.col("expected_amount").isNull(), "no rate")
               .when(F.abs("difference") > F.lit(tolerance).cast("decimal(12,2)"), "amount differs")
               .otherwise("matched"))
    return conform(out.withColumn("finding", finding), (
        "visit_id string, visit_status string, expected_amount decimal(12,2), claim_count bigint, "
        "claimed_amount decimal(20,2), difference decimal(21,2), exception_count bigint, finding string"))
