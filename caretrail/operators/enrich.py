"""Claim, funding and exception enrichment over current star rows.

Joins attach attributes by exact id; a row with no match keeps NULLs, NULL
ids match nothing, and no row is dropped or repeated because every right
side is unique on its key. Aggregates are computed before joining so a hot
client or funder never fans out rows.
"""

from __future__ import annotations

from collections.abc import Sequence
import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from caretrail.functions.numeric import to_double_ratio
from caretrail.functions.shaping import conform
from caretrail.operators.ordering import with_position

CLAIM_COLUMNS = ["claim_id", "visit_id", "client_id", "funder_id", "claim_date", "claim_amount",
                 "claim_status", "rejection_reason", "submitted_late_flag",
                 "duplicate_candidate_flag"]

CLAIMS_WITH_DETAILS_SPEC = (
    "claim_id string, visit_id string, client_id string, funder_id string, claim_date date, "
    "claim_amount decimal(10,2), claim_status string, rejection_reason string, "
    "submitted_late_flag boolean, duplicate_candidate_flag boolean, service_date date, "
    "service_type string, scheduled_hours decimal(5,1), completed_hours decimal(5,1), "
    "hourly_rate decimal(6,2), city string, service_program string, funder_name string, "
    "funding_type string")

FUNDING_WITH_CLAIMS_SPEC = (
    "allocation_id string, client_id string, funder_id string, allocation_start_date date, "
    "allocation_end_date date, allocated_amount decimal(12,2), approved_hours decimal(10,1), "
    "total_approved_spend decimal(20,2), remaining_funding decimal(21,2), utilization_pct double, "
    "at_risk boolean")

EXCEPTION_COLUMNS = ["exception_id", "claim_id", "exception_type", "detected_date",
                     "resolved_date", "exception_status", "exception_amount", "priority"]


def claims_with_details(claims: DataFrame, visits: DataFrame, clients: DataFrame,
                        funders: DataFrame) -> DataFrame:
    """Each claim with its visit's date, type, hours and rate, client city and
    program, and funder name and type."""
    v = visits.select("visit_id", "service_date", "service_type", "scheduled_hours",
                      "completed_hours", "hourly_rate")
    c = clients.select("client_id", "city", "service_program")
    f = funders.select("funder_id", "funder_name", "funding_type")
    out = (claims.select(*CLAIM_COLUMNS)
           .join(v, "visit_id", "left")
           .join(c, "client_id", "left")
           .join(f, "funder_id", "left"))
    return conform(out, CLAIMS_WITH_DETAILS_SPEC)


def claims_hours_variance(details: DataFrame) -> DataFrame:
    """completed - scheduled hours per claim, and that gap as a plain ratio of scheduled."""
    variance = F.col("completed_hours") - F.col("scheduled_hours")
    ratio = to_double_ratio(variance, F.col("scheduled_hours"))
    return conform(details.select(
        "claim_id", variance.alias("hours_variance"),
        F.coalesce(ratio, F.lit(0.0)).alias("hours_variance_ratio")),
        "claim_id string, hours_variance decimal(6,1), hours_variance_ratio double")


def approved_spend_by_pair(claims: DataFrame) -> DataFrame:
    """Summed amount of Approved claims per (client_id, funder_id)."""
    return (claims.filter((F.col("claim_status") == "Approved")
                          & F.col("client_id").isNotNull() & F.col("funder_id").isNotNull())
            .groupBy("client_id", "funder_id")
            .agg(F.sum("claim_amount").alias("approved_spend")))


def completed_hours_by_client(visits: DataFrame) -> DataFrame:
    """Summed completed hours of each client's Completed visits."""
    return (visits.filter((F.col("visit_status") == "Completed") & F.col("client_id").isNotNull())
            .groupBy("client_id").agg(F.sum("completed_hours").alias("completed_hours_total")))


def funding_with_claims(allocations: DataFrame, claims: DataFrame) -> DataFrame:
    """Each allocation charged with its client-funder pair's whole approved spend.

    utilization_pct is unrounded and 0 when nothing is allocated; at_risk
    flags 90 percent or more.
    """
    spend = approved_spend_by_pair(claims)
    joined = allocations.join(spend, ["client_id", "funder_id"], "left")
    total = F.coalesce(F.col("approved_spend"), F.lit(0).cast("decimal(20,2)"))
    pct = F.coalesce(to_double_ratio(total, F.col("allocated_amount"), 100), F.lit(0.0))
    out = joined.select(
        "allocation_id", "client_id", "funder_id", "allocation_start_date",
        "allocation_end_date", "allocated_amount", "approved_hours",
        total.alias("total_approved_spend"),
        (F.col("allocated_amount") - total).alias("remaining_funding"),
        pct.alias("utilization_pct")).withColumn("at_risk", F.col("utilization_pct") >= 90)
    return conform(out, FUNDING_WITH_CLAIMS_SPEC)


def exceptions_with_claims(exceptions: DataFrame, claims: DataFrame) -> DataFrame:
    """Each exception with its claim's amount, status, client and funder."""
    c = claims.select("claim_id", "claim_amount", "claim_status", "client_id", "funder_id")
    out = exceptions.select(*EXCEPTION_COLUMNS).join(c, "claim_id", "left")
    return conform(out, (
        "exception_id string, claim_id string, exception_type string, detected_date date, "
        "resolved_date date, exception_status string, exception_amount decimal(10,2), "
        "priority string, claim_amount decimal(10,2), claim_status string, client_id string, "
        "funder_id string"))


def claims_with_exceptions(exceptions: DataFrame) -> DataFrame:
    """Distinct non-NULL claim ids among exceptions, whether or not the claim exists."""
    return (exceptions.select("claim_id").filter(F.col("claim_id").isNotNull()).distinct())


def filter_claims(details: DataFrame, date_from: dt.date | str | None = None,
                  date_to: dt.date | str | None = None, cities: Sequence[str] = (),
                  programs: Sequence[str] = (), funder_names: Sequence[str] = ()) -> DataFrame:
    """Detailed claims passing every given filter; empty lists filter nothing.

    The service_date range is inclusive and a NULL date fails it; list
    matches are exact and a NULL value fails a non-empty list.
    """
    cond = F.lit(True)
    if date_from is not None:
        cond = cond & F.coalesce(F.col("service_date") >= F.lit(str(date_from)).cast("date"), F.lit(False))
    if date_to is not None:
        cond = cond & F.coalesce(F.col("service_date") <= F.lit(str(date_to)).cast("date"), F.lit(False))
    for column, values in (("city", cities), ("service_program", programs),
                           ("funder_name", funder_names)):
        if values:
            cond = cond & F.coalesce(F.col(column).isin(list(values)), F.lit(False))
    return details.filter(cond)


# Number of values selected by default for each filter.
FILTER_DEFAULTS = {"city": 5, "service_program": 3, "funder_name": 3}


def filter_options(details: DataFrame) -> DataFrame:
    """Selectable filter values with 1-based code-point rank and default flags."""
    values = details.select(F.inline(F.array(*[
        F.struct(F.lit(o).alias("option"), F.col(o).alias("value")) for o in FILTER_DEFAULTS])))
    values = values.filter(F.col("value").isNotNull()).distinct()
    limits = F.create_map(*[x for o, n in FILTER_DEFAULTS.items() for x in (F.lit(o), F.lit(n))])
    # Positions count over all options; each option's begin after those before it.
    ordered = with_position(values, [F.col("option"), F.col("value")])
    firsts = F.broadcast(ordered.groupBy("option").agg(F.min("position").alias("first")))
    ranked = ordered.join(firsts, "option").select(
        "option", "value", (F.col("position") - F.col("first") + 1).alias("position"))
    ranked = ranked.withColumn("is_default", F.col("position") <= limits[F.col("option")])
    bounds = details.agg(F.min("service_date").alias("lo"), F.max("service_date").alias("hi"))
    dates = bounds.select(F.inline(F.array(
        F.struct(F.lit("service_date_min").alias("option"), F.col("lo").alias("d")),
        F.struct(F.lit("service_date_max").alias("option"), F.col("hi").alias("d")))))
    dates = dates.filter(F.col("d").isNotNull()).select(
        "option", F.date_format("d", "yyyy-MM-dd").alias("value"),
        F.lit(1).alias("position"), F.lit(True).alias("is_default"))
    return conform(ranked.unionByName(dates),
                   "option string, value string, position int, is_default boolean")


def claims_with_visits(claims: DataFrame, visits: DataFrame) -> DataFrame:
    """Each claim with every visit column it lacks (client_id comes from the claim)."""
    v = visits.select("visit_id", "worker_id", "service_date", "service_type", "scheduled_hours",
                      "completed_hours", "hourly_rate", "visit_status",
                      "documentation_submitted_date", "documentation_delay_days")
    out = claims.select(*CLAIM_COLUMNS).join(v, "visit_id", "left")
    return conform(out, (
        "claim_id string, visit_id string, client_id string, funder_id string, claim_date date, "
        "claim_amount decimal(10,2), claim_status string, rejection_reason string, "
        "submitted_late_flag boolean, duplicate_candidate_flag boolean, worker_id string, "
        "service_date date, service_type string, scheduled_hours decimal(5,1), "
        "completed_hours decimal(5,1), hourly_rate decimal(6,2), visit_status string, "
        "documentation_submitted_date date, documentation_delay_days int"))
