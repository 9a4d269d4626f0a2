"""Constraint audit: the star schema's rules checked against the raw extracts.

Each rule of the target schema (NOT NULL, primary key, foreign key, text
length, value range, allowed values and column defaults) gets one row with
the number of raw rows that break it. Row-level rules of one table are fused
into a single aggregation; keys and references group and anti-join by key.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from caretrail.operators.star import dim_service
from caretrail.functions.dates import strict_date
from caretrail.functions.shaping import conform, literal_rows

AUDIT_SPEC = ("table_name string, constraint_name string, constraint_type string, "
              "column_name string, violations bigint")

# Star table -> its raw source, key, NOT NULL columns, date columns, text
# lengths, non-negative columns, allowed values and defaulted columns, as
# declared by the target schema.
STAR_RULES: dict[str, dict] = {
    "dim_client": {
        "source": "care_clients", "key": "client_id",
        "not_null": ["client_name"],
        "length": {"client_id": 10, "client_name": 255, "city": 100, "service_program": 100},
        "default": ["active_flag"],
    },
    "dim_worker": {
        "source": "workers", "key": "worker_id",
        "not_null": ["worker_name", "worker_type", "weekly_capacity_hours"],
        "length": {"worker_id": 10, "worker_name": 255, "worker_type": 50, "home_city": 100},
        "default": ["active_flag"],
    },
    "dim_funder": {
        "source": "funders", "key": "funder_id",
        "not_null": ["funder_name", "funding_type", "claim_limit", "documentation_sla_days"],
        "length": {"funder_id": 10, "funder_name": 255, "funding_type": 50},
    },
    "fact_service_visit": {
        "source": "service_visits", "key": "visit_id",
        "not_null": ["client_id", "worker_id", "service_date", "service_type", "scheduled_hours",
                     "completed_hours", "hourly_rate", "visit_status"],
        "dates": ["service_date", "documentation_submitted_date"],
        "length": {"visit_id": 12, "client_id": 10, "worker_id": 10, "service_type": 100,
                   "visit_status": 20},
        "non_negative": ["scheduled_hours", "completed_hours", "hourly_rate"],
        "allowed": {"visit_status": ["Completed", "Cancelled", "Missed"]},
        "references": [("client_id", "care_clients", "client_id"),
                       ("worker_id", "workers", "worker_id"),
                       ("service_type", "dim_service", "service_code")],
        "calendar_date": "service_date",
    },
    "fact_claim": {
        "source": "claims", "key": "claim_id",
        "not_null": ["visit_id", "client_id", "funder_id", "claim_date", "claim_amount",
                     "claim_status"],
        "dates": ["claim_date"],
        "length": {"claim_id": 12, "visit_id": 12, "client_id": 10, "funder_id": 10,
                   "claim_status": 20, "rejection_reason": 100},
        "non_negative": ["claim_amount"],
        "allowed": {"claim_status": ["Approved", "Rejected", "Pending Review"]},
        "default": ["submitted_late_flag", "duplicate_candidate_flag"],
        "references": [("visit_id", "service_visits", "visit_id"),
                       ("client_id", "care_clients", "client_id"),
                       ("funder_id", "funders", "funder_id")],
        "calendar_date": "claim_date",
    },
    "fact_reconciliation_exception": {
        "source": "reconciliation_exceptions", "key": "exception_id",
        "not_null": ["claim_id", "exception_type", "detected_date", "exception_status",
                     "exception_amount", "priority"],
        "dates": ["detected_date", "resolved_date"],
        "length": {"exception_id": 10, "claim_id": 12, "exception_type": 50,
                   "exception_status": 20, "priority": 10},
        "non_negative": ["exception_amount"],
        "allowed": {"exception_status": ["Open", "In Progress", "Resolved"],
                    "priority": ["High", "Medium", "Low"]},
        "references": [("claim_id", "claims", "claim_id")],
        "calendar_date": "detected_date",
    },
    "fact_funding_allocation": {
        "source": "funding_allocations", "key": "allocation_id",
        "not_null": ["client_id", "funder_id", "allocation_start_date", "allocation_end_date",
                     "allocated_amount", "approved_hours"],
        "dates": ["allocation_start_date", "allocation_end_date"],
        "length": {"allocation_id": 12, "client_id": 10, "funder_id": 10},
        "non_negative": ["allocated_amount", "approved_hours"],
        "references": [("client_id", "care_clients", "client_id"),
                       ("funder_id", "funders", "funder_id")],
        "calendar_date": "allocation_start_date",
    },
}


def _row_rules(rules: dict, columns: list[str], calendar: tuple[str, str]) -> list[tuple[str, str, str, Column]]:
    """(constraint_name, type, column, breaking-row predicate) for row-level rules."""
    dates = set(rules.get("dates", []))

    def value(c: str) -> Column:
        return strict_date(c) if c in dates else F.col(c)

    out = []
    for c in [rules["key"]] + rules.get("not_null", []):
        if c in columns:
            out.append((f"{c}_not_null", "not_null", c, value(c).isNull()))
    for c, n in rules.get("length", {}).items():
        if c in columns:
            out.append((f"{c}_max_length_{n}", "length", c, F.length(c) > n))
    for c in rules.get("non_negative", []):
        if c in columns:
            out.append((f"{c}_non_negative", "check", c, F.col(c) < 0))
    for c, allowed in rules.get("allowed", {}).items():
        if c in columns:
            out.append((f"{c}_allowed_values", "check", c, ~F.col(c).isin(allowed)))
    for c in rules.get("default", []):
        if c in columns:
            out.append((f"{c}_default_applied", "default", c, F.col(c).isNull()))
    c = rules.get("calendar_date")
    if c and c in columns:
        d = strict_date(c)
        lo, hi = (F.lit(x).cast("date") for x in calendar)
        out.append(("date_key_in_dim_date", "foreign_key", c, d.isNotNull() & ((d < lo) | (d > hi))))
    return out


def constraint_violations(tables: Mapping[str, DataFrame],
                          calendar: tuple[str, str] = ("2024-01-01", "2024-12-31")) -> DataFrame:
    """Per star-schema constraint: rows of its raw source that would break it.

    Row-level rules use one aggregation per table; primary keys of all tables
    share one grouped shuffle, and all references one anti-join.
    """
    spark = next(iter(tables.values())).sparkSession
    if "service_type" in getattr(tables.get("service_visits"), "columns", ()):
        tables = {**tables, "dim_service": dim_service(tables["service_visits"])}
    parts: list[DataFrame] = []
    keys = None
    key_names = []
    children = None
    parents = None
    ref_names = []
    for star_table, rules in STAR_RULES.items():
        src = rules["source"]
        if src not in tables:
            continue
        df = tables[src]
        checks = _row_rules(rules, df.columns, calendar)
        if checks:
            counts = df.agg(*[F.count_if(F.coalesce(p, F.lit(False))).alias(f"_{i}")
                              for i, (_, _, _, p) in enumerate(checks)])
            items = F.array(*[F.struct(
                F.lit(star_table).alias("table_name"), F.lit(name).alias("constraint_name"),
                F.lit(kind).alias("constraint_type"), F.lit(col).alias("column_name"),
                F.col(f"_{i}").alias("violations")) for i, (name, kind, col, _) in enumerate(checks)])
            parts.append(counts.select(F.inline(items)))
        key = rules["key"]
        if key in df.columns:
            rows = df.filter(F.col(key).isNotNull()).select(F.lit(len(key_names)).alias("ref"),
                                                            F.col(key).alias("value"))
            keys = rows if keys is None else keys.unionByName(rows)
            key_names.append((len(key_names), star_table, f"{key}_primary_key", "primary_key", key))
        for col, parent_t, parent_c in rules.get("references", []):
            if parent_t not in tables or col not in df.columns:
                continue
            i = len(ref_names)
            c = df.filter(F.col(col).isNotNull()).select(F.lit(i).alias("ref"), F.col(col).alias("value"))
            p = tables[parent_t].select(F.lit(i).alias("ref"), F.col(parent_c).alias("value"))
            children = c if children is None else children.unionByName(c)
            parents = p if parents is None else parents.unionByName(p)
            ref_names.append((i, star_table, f"{col}_references_{parent_t}", "foreign_key", col))
    listing = "ref int, table_name string, constraint_name string, constraint_type string, column_name string"
    if keys is not None:
        repeats = (keys.groupBy("ref", "value").count()
                   .groupBy("ref").agg(F.sum(F.col("count") - 1).alias("violations")))
        parts.append(literal_rows(spark, key_names, listing).join(repeats, "ref", "left").drop("ref"))
    if children is not None:
        per_value = children.groupBy("ref", "value").count()
        known = parents.filter(F.col("value").isNotNull()).distinct()
        orphans = (per_value.join(known, ["ref", "value"], "left_anti")
                   .groupBy("ref").agg(F.sum("count").alias("violations")))
        parts.append(literal_rows(spark, ref_names, listing).join(orphans, "ref", "left").drop("ref"))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    out = out.withColumn("violations", F.coalesce(F.col("violations"), F.lit(0)))
    return conform(out, AUDIT_SPEC)
