"""Data-quality checks over the raw extracts.

Each check returns findings (table_name, column_name, status, violations)
and never alters data or stops a run. Column-level counts of one table
(NULLs, unparseable dates, negatives, hours tolerance) are fused into a
single aggregation per table; key checks group by the key so that partial
aggregation absorbs hot values.
"""

from __future__ import annotations

import logging
from collections.abc import Mapping

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from caretrail.functions.dates import strict_date_sql
from caretrail.functions.shaping import conform, literal_rows
from caretrail.schemas import PRIMARY_KEY, RAW_TABLES, raw_columns, required_columns

log = logging.getLogger(__name__)

FINDING_SPEC = "table_name string, column_name string, status string, violations bigint"
REPORT_SPEC = ("check_name string, table_name string, column_name string, status string, "
               "violations bigint, detail string")

# Columns checked for stored NULLs, per table.
NULL_CHECKED = {
    "care_clients": ["client_id", "client_name", "city", "service_program", "intake_date",
                     "active_flag"],
    "workers": ["worker_id", "worker_name", "worker_type", "home_city", "weekly_capacity_hours",
                "hire_date", "active_flag"],
    "funders": ["funder_id", "funder_name", "funding_type", "claim_limit",
                "documentation_sla_days"],
    "funding_allocations": ["allocation_id", "client_id", "funder_id", "allocation_start_date",
                            "allocation_end_date", "allocated_amount", "approved_hours"],
    "service_visits": ["visit_id", "client_id", "worker_id", "service_date", "scheduled_hours"],
    "claims": ["claim_id", "visit_id", "client_id", "funder_id", "claim_date"],
    "reconciliation_exceptions": ["exception_id", "claim_id", "exception_type", "detected_date"],
}

# Date strings checked for parseability, per table.
DATE_CHECKED = {
    "care_clients": ["intake_date"],
    "workers": ["hire_date"],
    "funding_allocations": ["allocation_start_date", "allocation_end_date"],
    "service_visits": ["service_date"],
    "claims": ["claim_date"],
    "reconciliation_exceptions": ["detected_date"],
}

# Numeric columns that must not be negative, per table.
NON_NEGATIVE_CHECKED = {
    "care_clients": ["active_flag"],
    "workers": ["weekly_capacity_hours"],
    "funding_allocations": ["allocated_amount", "approved_hours"],
    "service_visits": ["scheduled_hours", "completed_hours", "hourly_rate"],
    "claims": ["claim_amount"],
    "reconciliation_exceptions": ["exception_amount"],
}

# References from child columns to parent key columns.
FOREIGN_KEYS = [
    ("funding_allocations", "client_id", "care_clients", "client_id"),
    ("funding_allocations", "funder_id", "funders", "funder_id"),
    ("service_visits", "client_id", "care_clients", "client_id"),
    ("service_visits", "worker_id", "workers", "worker_id"),
    ("claims", "visit_id", "service_visits", "visit_id"),
    ("claims", "client_id", "care_clients", "client_id"),
    ("claims", "funder_id", "funders", "funder_id"),
    ("reconciliation_exceptions", "claim_id", "claims", "claim_id"),
]

# Candidate record keys for the duplicate check, in order of preference.
DUPLICATE_KEY_ORDER = ["visit_id", "claim_id", "client_id", "worker_id", "exception_id",
                       "allocation_id", "funder_id"]

HOURS_TOLERANCE = "1.2"


def _union(parts: list[DataFrame]) -> DataFrame:
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def _sql_str(text: str | None) -> str:
    return "CAST(NULL AS STRING)" if text is None else "'" + text.replace("'", "\\'") + "'"


def _finding_sql(check: str, table: str, column: str | None, status: str, violations: str,
                 detail: str) -> str:
    return (f"named_struct('check_name', {_sql_str(check)}, 'table_name', {_sql_str(table)}, "
            f"'column_name', {_sql_str(column)}, 'status', {status}, "
            f"'violations', CAST({violations} AS BIGINT), 'detail', {detail})")


def _per_column(check: str, table: str, counters: list[tuple[str, str]], bad_status: str,
                noun: str) -> str:
    """Array of findings: one per column with a non-zero counter, else one PASS row."""
    flagged = ", ".join(
        f"IF({name} > 0, array({_finding_sql(check, table, col, repr(bad_status), name, f'format_string({chr(39)}%d {noun}{chr(39)}, {name})')}), array())"
        for col, name in counters)
    total = " + ".join(name for _, name in counters)
    passed = _finding_sql(check, table, None, "'PASS'", "0", _sql_str(f"No {noun}"))
    return f"IF({total} > 0, concat({flagged}), array({passed}))"


def _per_column_always(check: str, table: str, counters: list[tuple[str, str]], noun: str) -> str:
    """Array of findings: one per column, WARN when its counter is non-zero, else PASS."""
    items = ", ".join(
        _finding_sql(check, table, col, f"IF({name} > 0, 'WARN', 'PASS')", name,
                     f"format_string('%d {noun}', {name})")
        for col, name in counters)
    return f"array({items})"


FUSED_CHECKS = ("check_nulls", "check_date_parsable", "check_non_negative", "check_hours_tolerance")


def column_findings(table: str, df: DataFrame, checks=FUSED_CHECKS) -> DataFrame | None:
    """Findings of the column-level checks for one table from a single aggregation.

    Every counter is a count_if over the same scan, so NULLs, unparseable
    dates, negatives and the hours tolerance cost one pass over the table.
    """
    cols = set(df.columns)
    aggs: list[str] = []
    arrays: list[str] = []
    if "check_nulls" in checks and table in NULL_CHECKED:
        counters = [(c, f"n{i}") for i, c in enumerate(NULL_CHECKED[table]) if c in cols]
        aggs += [f"count_if(`{c}` IS NULL) AS {n}" for c, n in counters]
        if counters:
            arrays.append(_per_column("check_nulls", table, counters, "WARN", "NULL values"))
    if "check_date_parsable" in checks and table in DATE_CHECKED:
        counters = [(c, f"d{i}") for i, c in enumerate(DATE_CHECKED[table]) if c in cols]
        aggs += [f"count_if(`{c}` IS NOT NULL AND ({strict_date_sql(f'`{c}`')}) IS NULL) AS {n}"
                 for c, n in counters]
        if counters:
            arrays.append(_per_column_always("check_date_parsable", table, counters, "unparseable dates"))
    if "check_non_negative" in checks and table in NON_NEGATIVE_CHECKED:
        present = [c for c in NON_NEGATIVE_CHECKED[table] if c in cols]
        numeric = [c for c in present if dict(df.dtypes)[c] != "boolean"]
        counters = [(c, f"g{i}") for i, c in enumerate(numeric)]
        aggs += [f"count_if(coalesce(try_cast(`{c}` AS DOUBLE) < 0, false)) AS {n}" for c, n in counters]
        if counters:
            arrays.append(_per_column("check_non_negative", table, counters, "WARN", "negative values"))
        elif present:
            arrays.append("array(" + _finding_sql("check_non_negative", table, None, "'PASS'", "0",
                                                  "'No negative values'") + ")")
    if ("check_hours_tolerance" in checks and table == "service_visits"
            and {"completed_hours", "scheduled_hours", "visit_status"} <= cols):
        aggs.append("count_if(coalesce(visit_status = 'Completed' AND "
                    f"completed_hours > scheduled_hours * CAST({HOURS_TOLERANCE} AS DECIMAL(2,1)), false)) AS t0")
        arrays.append("array(" + _finding_sql(
            "check_hours_tolerance", table, "completed_hours", "IF(t0 > 0, 'WARN', 'PASS')", "t0",
            "format_string('%d completed visits over scheduled hours x 1.2', t0)") + ")")
    if not arrays:
        return None
    if not aggs:
        aggs = ["count(1) AS _rows"]
    profile = df.agg(*[F.expr(a) for a in aggs])
    return profile.select(F.inline(F.expr("concat(" + ", ".join(arrays) + ")")))


def _check(tables: Mapping[str, DataFrame], check: str) -> DataFrame:
    parts = [column_findings(t, df, (check,)) for t, df in tables.items()]
    parts = [p for p in parts if p is not None]
    return conform(_union(parts), FINDING_SPEC)


def check_required_columns(df: DataFrame, table: str) -> DataFrame:
    """FAIL with the number of missing required columns, else PASS."""
    spark = df.sparkSession
    expected = required_columns(table) if table in PRIMARY_KEY else []
    missing = [c for c in expected if c not in df.columns]
    detail = ("Missing columns: " + ", ".join(missing)) if missing else "All required columns present"
    return spark.range(1).select(
        F.lit(table).alias("table_name"), F.lit(None).cast("string").alias("column_name"),
        F.lit("FAIL" if missing else "PASS").alias("status"),
        F.lit(len(missing)).cast("bigint").alias("violations"), F.lit(detail).alias("detail"))


def check_nulls(tables: Mapping[str, DataFrame]) -> DataFrame:
    """WARN per checked column holding NULLs (with its count); PASS per clean table."""
    return _check(tables, "check_nulls")


def check_date_parsable(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Per checked date column: WARN with the count of unparseable strings, else PASS."""
    return _check(tables, "check_date_parsable")


def check_non_negative(tables: Mapping[str, DataFrame]) -> DataFrame:
    """WARN per column with values below zero; PASS per table with none.

    Values are compared as numbers; booleans and non-numeric text never count.
    """
    return _check(tables, "check_non_negative")


def check_hours_tolerance(visits: DataFrame, table: str = "service_visits") -> DataFrame:
    """WARN with the count of Completed visits whose hours exceed scheduled x 1.2.

    Computed exactly in decimals. No row when either hours column is absent.
    """
    found = column_findings(table, visits, ("check_hours_tolerance",))
    return visits.sparkSession.createDataFrame([], FINDING_SPEC) if found is None else conform(found, FINDING_SPEC)


def _repeat_count(df: DataFrame, key: str | None) -> DataFrame:
    """Rows minus distinct key values (NULLs count as one value)."""
    keys = [key] if key else df.columns
    return (df.groupBy(*keys).count()
            .agg(F.coalesce(F.sum(F.col("count") - 1), F.lit(0)).cast("bigint").alias("violations")))


def _stacked_repeats(tables: Mapping[str, DataFrame], keys: Mapping[str, str | None],
                     status: str) -> DataFrame:
    """Repeats per table on its key, all keyed tables in one grouped shuffle.

    Each table contributes (table, key value) rows; grouping by both counts
    every value once per table, NULLs forming one value. Tables without a key
    are checked on whole rows.
    """
    parts: list[DataFrame] = []
    stacked = None
    names = []
    for t, df in tables.items():
        key = keys.get(t)
        if key is None:
            parts.append(_repeat_count(df, None).select(
                F.lit(t).alias("table_name"), F.lit(None).cast("string").alias("column_name"),
                F.col("violations")))
            continue
        names.append((t, key))
        rows = df.select(F.lit(t).alias("table_name"), F.col(key).cast("string").alias("value"))
        stacked = rows if stacked is None else stacked.unionByName(rows)
    if stacked is not None:
        spark = next(iter(tables.values())).sparkSession
        listed = literal_rows(spark, names, "table_name string, column_name string")
        repeats = (stacked.groupBy("table_name", "value").count()
                   .groupBy("table_name").agg(F.sum(F.col("count") - 1).alias("violations")))
        parts.append(listed.join(repeats, "table_name", "left")
                     .withColumn("violations", F.coalesce(F.col("violations"), F.lit(0))))
    out = _union(parts).withColumn("status", F.when(F.col("violations") > 0, status).otherwise("PASS"))
    return conform(out, FINDING_SPEC)


def check_unique_ids(tables: Mapping[str, DataFrame], keys: Mapping[str, str] = PRIMARY_KEY) -> DataFrame:
    """FAIL with the number of repeated primary-key values, else PASS."""
    keyed = {t: df for t, df in tables.items() if keys.get(t) in df.columns}
    return _stacked_repeats(keyed, {t: keys[t] for t in keyed}, "FAIL")


def guessed_record_key(columns: list[str]) -> str | None:
    for k in DUPLICATE_KEY_ORDER:
        if k in columns:
            return k
    return None


def check_duplicates(tables: Mapping[str, DataFrame], keys: Mapping[str, str] | None = None) -> DataFrame:
    """FAIL with repeats on each table's record key (guessed unless given), else PASS.

    The guess takes the first present of visit_id, claim_id, client_id,
    worker_id, exception_id, allocation_id, funder_id; a table with none of
    them is checked on whole rows.
    """
    chosen = {t: (keys or {}).get(t) or guessed_record_key(df.columns) for t, df in tables.items()}
    return _stacked_repeats(tables, chosen, "FAIL")


def orphan_values(tables: Mapping[str, DataFrame], references=FOREIGN_KEYS) -> tuple[DataFrame, list]:
    """Distinct non-NULL child values absent from their parent, for all references at once.

    Every reference's child values and parent keys are stacked with the
    reference's number, so one distinct per side and one anti-join serve all
    references. Returns (ref, value) rows and the references checked.
    """
    used = [r for r in references
            if r[0] in tables and r[2] in tables
            and r[1] in tables[r[0]].columns and r[3] in tables[r[2]].columns]
    children = None
    parents = None
    for i, (child_t, child_c, parent_t, parent_c) in enumerate(used):
        c = tables[child_t].select(F.lit(i).alias("ref"), F.col(child_c).alias("value"))
        p = tables[parent_t].select(F.lit(i).alias("ref"), F.col(parent_c).alias("value"))
        children = c if children is None else children.unionByName(c)
        parents = p if parents is None else parents.unionByName(p)
    if children is None:
        return None, used
    children = children.filter(F.col("value").isNotNull()).distinct()
    parents = parents.filter(F.col("value").isNotNull()).distinct()
    return children.join(parents, ["ref", "value"], "left_anti"), used


def smallest_per_group(df: DataFrame, group: str, value: str, k: int, buckets: int = 256) -> DataFrame:
    """(group, sorted array of its k smallest values), bounded per task.

    Values are first ranked within (group, hash bucket), keeping k per bucket,
    so no task ranks a whole group; the survivors (at most buckets x k per
    group) are ranked again per group.
    """
    bucket = F.pmod(F.xxhash64(F.col(value)), F.lit(buckets))
    first = (df.withColumn("_b", bucket)
             .withColumn("_r", F.row_number().over(Window.partitionBy(group, "_b").orderBy(value)))
             .filter(F.col("_r") <= k))
    second = (first.withColumn("_r", F.row_number().over(Window.partitionBy(group).orderBy(value)))
              .filter(F.col("_r") <= k))
    return second.groupBy(group).agg(F.array_sort(F.collect_list(value)).alias("examples"))


def check_foreign_keys(tables: Mapping[str, DataFrame], references=FOREIGN_KEYS, examples: int = 5) -> DataFrame:
    """Per reference: distinct non-NULL child values absent from the parent.

    violations counts them; examples holds the smallest few by code point.
    """
    orphans, used = orphan_values(tables, references)
    spark = next(iter(tables.values())).sparkSession
    refs = literal_rows(spark, [(i, r[0], r[1]) for i, r in enumerate(used)],
                        "ref int, table_name string, column_name string")
    counts = orphans.groupBy("ref").agg(F.count("*").alias("violations"))
    samples = smallest_per_group(orphans, "ref", "value", examples)
    out = (refs.join(counts, "ref", "left").join(samples, "ref", "left")
           .withColumns({
               "violations": F.coalesce(F.col("violations"), F.lit(0)),
               "examples": F.coalesce(F.col("examples"), F.array().cast("array<string>"))})
           .withColumn("status", F.when(F.col("violations") > 0, "FAIL").otherwise("PASS")))
    return conform(out, FINDING_SPEC + ", examples array<string>")


def quality_report(tables: Mapping[str, DataFrame]) -> DataFrame:
    """The fixed suite over the raw tables, one finding per row.

    Column-level checks share one aggregation per table; key checks group
    by key; references anti-join distinct keys.
    """
    known = {t: tables[t] for t in RAW_TABLES if t in tables}
    parts: list[DataFrame] = []
    for t, df in known.items():
        parts.append(check_required_columns(df, t).withColumn("check_name", F.lit("check_required_columns")))
        fused = column_findings(t, df)
        if fused is not None:
            parts.append(fused)
    parts.append(check_unique_ids(known).withColumns({
        "check_name": F.lit("check_unique_ids"),
        "detail": F.format_string("%d repeated key values", F.col("violations"))}))
    parts.append(check_foreign_keys(known).select(
        F.lit("check_foreign_keys").alias("check_name"), "table_name", "column_name", "status",
        "violations", F.format_string("%d orphan values, e.g. %s", F.col("violations"),
                                      F.array_join("examples", ", ")).alias("detail")))
    parts.append(check_duplicates(known).withColumns({
        "check_name": F.lit("check_duplicates"),
        "detail": F.format_string("%d repeated records", F.col("violations"))}))
    return conform(_union([conform(p, REPORT_SPEC) for p in parts]), REPORT_SPEC)


def status_tally(report: DataFrame) -> DataFrame:
    """Findings per status present."""
    return conform(report.groupBy("status").agg(F.count("*").alias("findings")),
                   "status string, findings bigint")


def log_tally(report: DataFrame) -> dict[str, int]:
    """Log the PASS/WARN/FAIL counts of a report (three rows at most)."""
    counts = {r["status"]: int(r["findings"]) for r in status_tally(report).collect()}
    log.info("quality report: %d PASS, %d WARN, %d FAIL",
             counts.get("PASS", 0), counts.get("WARN", 0), counts.get("FAIL", 0))
    return counts


__all__ = [
    "check_date_parsable", "check_duplicates", "check_foreign_keys", "check_hours_tolerance",
    "check_non_negative", "check_nulls", "check_required_columns", "check_unique_ids",
    "quality_report", "raw_columns", "status_tally",
]
