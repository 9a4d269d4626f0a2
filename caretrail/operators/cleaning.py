"""Row validation: split every raw table into valid and rejected halves.

Each row is tagged once with an array of reasons ('null:COLUMN' or
'negative:COLUMN', in rule order); a row is valid when the array is empty.
Every input row lands in exactly one half, unchanged, and rejections never
cascade to child tables. Text is not trimmed or case-folded.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from caretrail.functions.dates import strict_date, strict_date_sql
from caretrail.functions.shaping import conform

# Per table, the validation rules in order: (column, kind), where kind is
# "present" (not NULL), "date" (an exact yyyy-MM-dd calendar date) or
# "non_negative" (not NULL and >= 0).
CLEANING_RULES: dict[str, list[tuple[str, str]]] = {
    "care_clients": [("client_id", "present"), ("client_name", "present")],
    "workers": [("worker_id", "present"), ("worker_name", "present")],
    "funders": [("funder_id", "present"), ("funder_name", "present")],
    "funding_allocations": [
        ("allocation_id", "present"), ("client_id", "present"), ("funder_id", "present"),
        ("allocated_amount", "non_negative"),
    ],
    "service_visits": [
        ("visit_id", "present"), ("client_id", "present"), ("worker_id", "present"),
        ("service_date", "date"), ("scheduled_hours", "non_negative"),
    ],
    "claims": [
        ("claim_id", "present"), ("visit_id", "present"), ("claim_date", "date"),
        ("claim_amount", "non_negative"),
    ],
    "reconciliation_exceptions": [
        ("exception_id", "present"), ("claim_id", "present"), ("exception_type", "present"),
        ("detected_date", "date"), ("exception_amount", "non_negative"),
    ],
}

REASONS_COLUMN = "reject_reasons"


def _reason_terms(rule: tuple[str, str]) -> list[Column]:
    column, kind = rule
    c = F.col(column)
    if kind == "present":
        return [F.when(c.isNull(), F.lit(f"null:{column}"))]
    if kind == "date":
        return [F.when(strict_date(c).isNull(), F.lit(f"null:{column}"))]
    if kind == "non_negative":
        return [F.when(c.isNull(), F.lit(f"null:{column}"))
                .when(c < 0, F.lit(f"negative:{column}"))]
    raise ValueError(f"unknown rule kind {kind}")


def reject_reasons(table: str, columns: list[str]) -> Column:
    """Array of the reasons a row of `table` fails its rules (empty if valid).

    Rules on columns the frame lacks are skipped.
    """
    terms: list[Column] = []
    for rule in CLEANING_RULES[table]:
        if rule[0] in columns:
            terms.extend(_reason_terms(rule))
    if not terms:
        return F.array().cast("array<string>")
    return F.array_compact(F.array(*terms))


def valid_predicate_sql(table: str, columns: list[str]) -> str:
    """SQL text that is true exactly when a row of `table` passes every rule."""
    terms = []
    for column, kind in CLEANING_RULES[table]:
        if column not in columns:
            continue
        c = f"`{column}`"
        if kind == "present":
            terms.append(f"{c} IS NOT NULL")
        elif kind == "date":
            terms.append(f"({strict_date_sql(c)}) IS NOT NULL")
        else:
            terms.append(f"coalesce({c} >= 0, false)")
    return " AND ".join(terms) if terms else "true"


def valid_predicate(table: str, columns: list[str]) -> Column:
    """True exactly when a row of `table` passes every rule (never NULL)."""
    return F.expr(valid_predicate_sql(table, columns))


def tag(table: str, df: DataFrame) -> DataFrame:
    """The input with a reject_reasons column appended."""
    return df.withColumn(REASONS_COLUMN, reject_reasons(table, df.columns))


def valid_rows(table: str, df: DataFrame) -> DataFrame:
    """Rows passing every rule, with their columns unchanged."""
    return df.filter(valid_predicate(table, df.columns))


def rejected_rows(table: str, df: DataFrame) -> DataFrame:
    """Rows failing at least one rule, with their reasons appended."""
    return tag(table, df).filter(F.size(REASONS_COLUMN) > 0)


def split(table: str, df: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(valid, rejected) halves of one table."""
    return valid_rows(table, df), rejected_rows(table, df)


def clean_dataset(tables: Mapping[str, DataFrame]) -> tuple[dict[str, DataFrame], dict[str, DataFrame]]:
    """Split every known table; unknown table names are ignored."""
    valid: dict[str, DataFrame] = {}
    rejected: dict[str, DataFrame] = {}
    for name, df in tables.items():
        if name in CLEANING_RULES:
            valid[name], rejected[name] = split(name, df)
    return valid, rejected


def rejected_listing(tables: Mapping[str, DataFrame]) -> DataFrame:
    """One row per rejected input row: table_name, row_key, reject_reasons.

    row_key is the row's first column as text (may be NULL); repeats are kept.
    """
    parts = []
    for name, df in tables.items():
        if name not in CLEANING_RULES:
            continue
        first = df.columns[0]
        parts.append(rejected_rows(name, df).select(
            F.lit(name).alias("table_name"),
            F.col(first).cast("string").alias("row_key"),
            F.col(REASONS_COLUMN).alias("reject_reasons")))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return conform(out, "table_name string, row_key string, reject_reasons array<string>")


def loading_summary(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Valid and rejected row counts per table, in one pass over each table.

    Each table gets (table, valid_rows, NULL); a table with rejects also gets
    (table + '_rejected', NULL, rejected_rows).
    """
    parts = []
    for name, df in tables.items():
        if name not in CLEANING_RULES:
            continue
        ok = F.size(reject_reasons(name, df.columns)) == 0
        counts = df.agg(F.count_if(ok).alias("v"), F.count_if(~ok).alias("r"))
        rows = F.array(
            F.struct(F.lit(name).alias("table_name"), F.col("v").alias("valid_rows"),
                     F.lit(None).cast("bigint").alias("rejected_rows")),
            F.when(F.col("r") > 0, F.struct(
                F.lit(f"{name}_rejected").alias("table_name"),
                F.lit(None).cast("bigint").alias("valid_rows"),
                F.col("r").alias("rejected_rows"))))
        parts.append(counts.select(F.inline(F.array_compact(rows))))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return conform(out, "table_name string, valid_rows bigint, rejected_rows bigint")
