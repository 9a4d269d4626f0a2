"""How monthly claim figures changed after they were first reported."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from caretrail.functions.dates import month_label, strict_date
from caretrail.functions.shaping import conform
from caretrail.operators.cleaning import valid_rows
from caretrail.operators.star import version_order


def _month_known(extracted_at: Column) -> Column:
    """First day of the month in which a row arrived, in UTC whatever the session's time zone."""
    day = F.floor(F.unix_micros(extracted_at) / 86_400_000_000).cast("int")
    return F.trunc(F.date_from_unix_date(day), "month")


def period_restatements(raw_claims: DataFrame) -> DataFrame:
    """Claims and dollars of every claim month as known at the end of each later month.

    A month's figures are those of the latest valid version of each claim that
    had arrived by its end. Each version adds its claim when it arrives and
    takes the version before it out, so the snapshots are running totals of
    these changes and no claim is repeated per snapshot.
    """
    span = raw_claims.agg(_month_known(F.max("extracted_at")).alias("last_known"))
    versions = (valid_rows("claims", raw_claims).where("claim_id is not null")
                .groupBy("claim_id", _month_known(F.col("extracted_at")).alias("known"))
                .agg(F.max(version_order(raw_claims)).alias("row"))
                .select("claim_id", "known", F.struct(
                    month_label(strict_date("row.claim_date")).alias("claim_month"),
                    F.coalesce("row.claim_amount", F.lit(0)).cast("decimal(20,2)").alias("dollars"),
                    F.coalesce(F.col("row.claim_status") == "Approved", F.lit(False)).alias("approved")).alias("now")))
    before = F.lag("now").over(Window.partitionBy("claim_id").orderBy("known"))
    changes = versions.withColumn("before", before).select("known", F.inline(F.array(
        F.struct(F.lit(1).alias("sign"), F.col("now").alias("claim")),
        F.struct(F.lit(-1).alias("sign"), F.col("before").alias("claim"))))).where("claim is not null")
    dollars = F.col("sign") * F.col("claim.dollars")
    monthly = changes.groupBy(F.col("claim.claim_month").alias("claim_month"), "known").agg(
        F.sum("sign").alias("claims"), F.sum(dollars).alias("dollars"),
        F.sum(F.when(F.col("claim.approved"), dollars).otherwise(0)).alias("approved"))
    # Months without a change repeat the figures before them.
    every = (monthly.groupBy("claim_month").agg(F.min("known").alias("first_known")).crossJoin(F.broadcast(span))
             .select("claim_month", F.explode(F.expr("sequence(first_known, last_known, interval 1 month)")).alias("known")))
    in_order = Window.partitionBy("claim_month").orderBy("known")
    filled = every.join(monthly, ["claim_month", "known"], "left").na.fill(0, ["claims", "dollars", "approved"])
    return conform(filled.select(
        "claim_month", month_label("known").alias("known_month"), F.sum("claims").over(in_order).alias("claim_count"),
        F.sum("dollars").over(in_order).alias("claim_dollars"), F.sum("approved").over(in_order).alias("approved_dollars"),
        F.col("approved").alias("approved_change")), (
        "claim_month string, known_month string, claim_count bigint, claim_dollars decimal(20,2), "
        "approved_dollars decimal(20,2), approved_change decimal(21,2)"))
