"""Star schema: current versions, merges, dimensions and facts.

A key sent again later is a newer version of that row. The current row of a
key is the one with the greatest extracted_at; ties go to the row greatest by
its other columns compared left to right (NULL lowest), so exact repeats
collapse and the choice never depends on partitioning. This is computed as a
grouped max over a struct, which aggregates partially on the map side: a hot
key is reduced inside each task before anything is shuffled.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from caretrail.functions.dates import date_key, date_key_sql, strict_date, strict_date_sql
from caretrail.functions.shaping import conform, parse_spec
from caretrail.operators.cleaning import valid_predicate_sql, valid_rows

DIM_CLIENT_SPEC = ("client_id string, client_name string, city string, service_program string, "
                   "intake_date date, active_flag boolean, extracted_at timestamp")
DIM_WORKER_SPEC = ("worker_id string, worker_name string, worker_type string, home_city string, "
                   "weekly_capacity_hours decimal(5,1), hire_date date, active_flag boolean, "
                   "extracted_at timestamp")
DIM_FUNDER_SPEC = ("funder_id string, funder_name string, funding_type string, "
                   "claim_limit decimal(12,2), documentation_sla_days int, extracted_at timestamp")
DIM_SERVICE_SPEC = "service_code string, service_name string"
DIM_DATE_SPEC = ("date_key int, year int, month int, day int, day_of_week int, "
                 "date_string date, quarter int")
FACT_VISIT_SPEC = ("visit_id string, client_id string, worker_id string, service_date date, "
                   "service_type string, scheduled_hours decimal(5,1), completed_hours decimal(5,1), "
                   "hourly_rate decimal(6,2), visit_status string, documentation_submitted_date date, "
                   "documentation_delay_days int, extracted_at timestamp, date_key int")
FACT_CLAIM_SPEC = ("claim_id string, visit_id string, client_id string, funder_id string, "
                   "claim_date date, claim_amount decimal(10,2), claim_status string, "
                   "rejection_reason string, submitted_late_flag boolean, "
                   "duplicate_candidate_flag boolean, extracted_at timestamp, date_key int")
FACT_EXCEPTION_SPEC = ("exception_id string, claim_id string, exception_type string, "
                       "detected_date date, resolved_date date, exception_status string, "
                       "exception_amount decimal(10,2), priority string, extracted_at timestamp, "
                       "date_key int")
FACT_ALLOCATION_SPEC = ("allocation_id string, client_id string, funder_id string, "
                        "allocation_start_date date, allocation_end_date date, "
                        "allocated_amount decimal(12,2), approved_hours decimal(10,1), "
                        "extracted_at timestamp, date_key int")

STAR_SPECS = {
    "dim_client": DIM_CLIENT_SPEC,
    "dim_worker": DIM_WORKER_SPEC,
    "dim_funder": DIM_FUNDER_SPEC,
    "dim_service": DIM_SERVICE_SPEC,
    "dim_date": DIM_DATE_SPEC,
    "fact_service_visit": FACT_VISIT_SPEC,
    "fact_claim": FACT_CLAIM_SPEC,
    "fact_reconciliation_exception": FACT_EXCEPTION_SPEC,
    "fact_funding_allocation": FACT_ALLOCATION_SPEC,
}

STAR_KEYS = {
    "dim_client": "client_id",
    "dim_worker": "worker_id",
    "dim_funder": "funder_id",
    "dim_service": "service_code",
    "dim_date": "date_key",
    "fact_service_visit": "visit_id",
    "fact_claim": "claim_id",
    "fact_reconciliation_exception": "exception_id",
    "fact_funding_allocation": "allocation_id",
}

# Which raw extract feeds each merged star table.
STAR_SOURCES = {
    "dim_client": "care_clients",
    "dim_worker": "workers",
    "dim_funder": "funders",
    "fact_service_visit": "service_visits",
    "fact_claim": "claims",
    "fact_reconciliation_exception": "reconciliation_exceptions",
    "fact_funding_allocation": "funding_allocations",
}


def version_order(df: DataFrame, order_first: str = "extracted_at"):
    """Struct ordering rows by extracted_at, then every other column in table order."""
    cols = [order_first] + [c for c in df.columns if c != order_first]
    return F.expr("struct(" + ", ".join(f"`{c}`" for c in cols) + ")")


def _latest_struct(df: DataFrame, key: str, condition_sql: str | None = None) -> DataFrame:
    """(key, _v) with _v the greatest version struct of each non-NULL key.

    The struct leaves the key out: rows are smaller, and a join on the key finds
    them where the grouping has put them.
    """
    order = "extracted_at" if "extracted_at" in df.columns else df.columns[0]
    keep = f"`{key}` IS NOT NULL" + (f" AND {condition_sql}" if condition_sql else "")
    cols = [c for c in [order] + [c for c in df.columns if c != order] if c != key]
    struct = "struct(" + ", ".join(f"`{c}`" for c in cols) + ")"
    return df.filter(F.expr(keep)).groupBy(key).agg(F.expr(f"max({struct})").alias("_v"))


def latest_by_key(df: DataFrame, key: str) -> DataFrame:
    """One row per non-NULL key: its latest version, columns unchanged."""
    return _latest_struct(df, key).selectExpr(*[f"`{c}`" if c == key else f"_v.`{c}` AS `{c}`" for c in df.columns])


def upsert(existing: DataFrame | None, batch: DataFrame, key: str, update_columns: Sequence[str] | None = None) -> DataFrame:
    """Type-1 merge: one row per key in either input.

    A row in both is replaced by the batch's row, or, with ``update_columns``,
    takes only those columns from it; NULLs in the batch overwrite. Rows of keys
    absent from the batch stay as they are. Merging the same batch twice equals
    merging it once. A column list that names the key or an unknown column is
    refused.
    """
    if update_columns is not None:
        if wrong := [c for c in update_columns if c == key or c not in batch.columns]:
            raise ValueError(f"cannot update {', '.join(wrong)}")
        if existing is not None:
            return _merge_columns(existing, batch, key, set(update_columns))
    if existing is None:
        return batch
    kept = existing.join(batch.select(key), key, "left_anti")
    return kept.unionByName(batch.select(*existing.columns))


def _merge_columns(existing: DataFrame, batch: DataFrame, key: str, updated: set[str]) -> DataFrame:
    old = existing.select(key, F.struct(*existing.columns).alias("_old"))
    new = batch.select(key, F.struct(*existing.columns).alias("_new"))
    return old.join(new, key, "full_outer").select(*(
        F.when(F.col("_new").isNull() if c in updated else F.col("_old").isNotNull(), F.col("_old")[c])
        .otherwise(F.col("_new")[c]).alias(c) for c in existing.columns))


def insert_if_absent(existing: DataFrame | None, batch: DataFrame, key: str) -> DataFrame:
    """Add only batch rows whose key is not yet present; existing rows never change."""
    if existing is None:
        return batch
    new = batch.join(existing.select(key), key, "left_anti")
    return existing.unionByName(new.select(*existing.columns))


def _current(table: str, raw: DataFrame, key: str, spec: str, derived: dict[str, str]) -> DataFrame:
    """Latest valid version per key, shaped to `spec` in a single projection.

    `derived` maps an output column to SQL text over the chosen version's
    fields, written as {name}; other columns are taken as they are.
    """
    latest = _latest_struct(raw, key, valid_predicate_sql(table, raw.columns))
    fields = {c: f"`{c}`" if c == key else f"_v.`{c}`" for c in raw.columns}
    cols = []
    for name, dtype in parse_spec(spec):
        value = fields.get(name)
        if name in derived:
            value = derived[name]
            for field, ref in fields.items():
                value = value.replace("{" + field + "}", ref)
        cols.append(f"CAST({value} AS {dtype}) AS `{name}`")
    return latest.selectExpr(*cols)


def _parsed(c: str) -> str:
    return strict_date_sql("{" + c + "}")


def _key_of(c: str) -> str:
    return date_key_sql("(" + strict_date_sql("{" + c + "}") + ")")


def client_batch(raw_clients: DataFrame) -> DataFrame:
    """Current client rows of an extract, shaped for dim_client."""
    return _current("care_clients", raw_clients, "client_id", DIM_CLIENT_SPEC, {
        "intake_date": _parsed("intake_date"),
        "active_flag": "coalesce({active_flag}, true)",
    })


def worker_batch(raw_workers: DataFrame) -> DataFrame:
    """Current worker rows of an extract, shaped for dim_worker (capacity as given)."""
    return _current("workers", raw_workers, "worker_id", DIM_WORKER_SPEC, {
        "hire_date": _parsed("hire_date"),
        "active_flag": "coalesce({active_flag}, true)",
    })


def funder_batch(raw_funders: DataFrame) -> DataFrame:
    """Current funder rows of an extract, values as given."""
    return _current("funders", raw_funders, "funder_id", DIM_FUNDER_SPEC, {})


def visit_batch(raw_visits: DataFrame) -> DataFrame:
    """Current visits: latest valid version per visit_id, dates parsed, date_key added."""
    return _current("service_visits", raw_visits, "visit_id", FACT_VISIT_SPEC, {
        "service_date": _parsed("service_date"),
        "documentation_submitted_date": _parsed("documentation_submitted_date"),
        "date_key": _key_of("service_date"),
    })


def claim_batch(raw_claims: DataFrame) -> DataFrame:
    """Current claims: latest valid version per claim_id, NULL flags false, date_key added."""
    return _current("claims", raw_claims, "claim_id", FACT_CLAIM_SPEC, {
        "claim_date": _parsed("claim_date"),
        "submitted_late_flag": "coalesce({submitted_late_flag}, false)",
        "duplicate_candidate_flag": "coalesce({duplicate_candidate_flag}, false)",
        "date_key": _key_of("claim_date"),
    })


def exception_batch(raw_exceptions: DataFrame) -> DataFrame:
    """Current exceptions: latest valid version, both dates parsed, keyed by detected_date."""
    return _current("reconciliation_exceptions", raw_exceptions, "exception_id", FACT_EXCEPTION_SPEC, {
        "detected_date": _parsed("detected_date"),
        "resolved_date": _parsed("resolved_date"),
        "date_key": _key_of("detected_date"),
    })


def allocation_batch(raw_allocations: DataFrame) -> DataFrame:
    """Current allocations: latest valid version, dates parsed, keyed by start date."""
    return _current("funding_allocations", raw_allocations, "allocation_id", FACT_ALLOCATION_SPEC, {
        "allocation_start_date": _parsed("allocation_start_date"),
        "allocation_end_date": _parsed("allocation_end_date"),
        "date_key": _key_of("allocation_start_date"),
    })


BATCH_BUILDERS = {
    "dim_client": client_batch,
    "dim_worker": worker_batch,
    "dim_funder": funder_batch,
    "fact_service_visit": visit_batch,
    "fact_claim": claim_batch,
    "fact_reconciliation_exception": exception_batch,
    "fact_funding_allocation": allocation_batch,
}


def merge_star_table(name: str, raw: DataFrame, existing: DataFrame | None = None) -> DataFrame:
    """Merge one raw extract into its star table (empty target when existing is None)."""
    return upsert(existing, BATCH_BUILDERS[name](raw), STAR_KEYS[name])


def service_values(raw_visits: DataFrame) -> DataFrame:
    """Distinct non-NULL service types of valid visits (all versions), as dim rows."""
    values = (valid_rows("service_visits", raw_visits)
              .select(F.col("service_type").alias("service_code"))
              .filter(F.col("service_code").isNotNull()).distinct())
    return conform(values.withColumn("service_name", F.col("service_code")), DIM_SERVICE_SPEC)


def dim_service(raw_visits: DataFrame, existing: DataFrame | None = None) -> DataFrame:
    """Existing service rows plus one row per unseen service type; existing rows never change."""
    return insert_if_absent(existing, service_values(raw_visits), "service_code")


def calendar(spark: SparkSession, start: dt.date | str = "2024-01-01",
             end: dt.date | str = "2024-12-31") -> DataFrame:
    """One row per day from start to end inclusive; day_of_week has Monday = 0."""
    days = spark.range(1).select(F.explode(F.sequence(
        F.lit(str(start)).cast("date"), F.lit(str(end)).cast("date"))).alias("d"))
    return conform(days.select(
        date_key("d").alias("date_key"), F.year("d").alias("year"), F.month("d").alias("month"),
        F.dayofmonth("d").alias("day"), F.weekday("d").alias("day_of_week"),
        F.col("d").alias("date_string"), F.quarter("d").alias("quarter")), DIM_DATE_SPEC)


def dim_date(spark: SparkSession, start="2024-01-01", end="2024-12-31",
             existing: DataFrame | None = None) -> DataFrame:
    """Calendar rows not yet present are added; existing days never change."""
    return insert_if_absent(existing, calendar(spark, start, end), "date_key")
