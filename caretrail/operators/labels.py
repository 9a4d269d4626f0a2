"""Repairing labels that differ from the standard only in case or white space.

Reports compare labels exactly, so "approved" and " Toronto" fall out of their
groups. A repair never guesses: spellings belong together only if they are
equal without regard to case and white space. Accents count.
"""

from __future__ import annotations

from collections.abc import Mapping
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from caretrail.functions.shaping import conform, literal_rows

# Columns whose labels the business fixes, with those labels.
FIXED_LABELS = {
    ("service_visits", "visit_status"): ("Completed", "Cancelled", "Missed"),
    ("claims", "claim_status"): ("Approved", "Rejected", "Pending Review"),
    ("reconciliation_exceptions", "exception_status"): ("Open", "In Progress", "Resolved"),
    ("reconciliation_exceptions", "priority"): ("High", "Medium", "Low"),
}
# Columns whose standard is the spelling used most.
OPEN_LABELS = (
    ("care_clients", "city"), ("care_clients", "service_program"), ("workers", "worker_type"), ("workers", "home_city"),
    ("funders", "funding_type"), ("service_visits", "service_type"), ("reconciliation_exceptions", "exception_type"))

REPAIRS_SPEC = "table_name string, column_name string, raw_value string, standard_value string, row_count bigint"


def tidied(value: Column) -> Column:
    """Text without white space at its ends and with single spaces inside."""
    return F.trim(F.regexp_replace(value, r"(?U)\s+", " "))


def label_repairs(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Every label that is not spelled like its standard, or has none, with the standard and its number of rows.

    Rows are counted by spelling before anything else, so a label that most
    rows share costs no more than a rare one.
    """
    columns = [(table, column) for table, column in [*FIXED_LABELS, *OPEN_LABELS] if table in tables]
    counted = reduce(DataFrame.unionByName, [
        tables[table].where(F.col(column).isNotNull()).groupBy(F.col(column).alias("raw_value"))
        .agg(F.count("*").alias("row_count")).withColumns({"table_name": F.lit(table), "column_name": F.lit(column)})
        for table, column in columns])
    spelled = counted.withColumn("spelling", tidied(F.col("raw_value"))).withColumn("folded", F.lower("spelling"))
    label = ["table_name", "column_name", "folded"]
    fixed = literal_rows(tables[columns[0][0]].sparkSession, [
        (table, column, value.lower(), value) for (table, column), values in FIXED_LABELS.items() for value in values],
        "table_name string, column_name string, folded string, standard_value string")
    is_fixed = F.col("column_name").isin([column for _, column in FIXED_LABELS])
    # Of equally frequent spellings the smallest.
    used = (spelled.where(~is_fixed).groupBy(*label, "spelling").agg(F.sum("row_count").alias("rows"))
            .groupBy(*label).agg(F.min(F.struct(-F.col("rows"), "spelling"))["spelling"].alias("standard_value")))
    found = spelled.join(fixed.unionByName(used), label, "left")
    return conform(found.where(~F.col("raw_value").eqNullSafe(F.col("standard_value"))), REPAIRS_SPEC)


def with_repairs(table: str, rows: DataFrame, repairs: DataFrame) -> DataFrame:
    """``rows`` of a table with standard labels; labels without a standard, other columns and all rows stay."""
    columns = rows.columns
    for name, column in [*FIXED_LABELS, *OPEN_LABELS]:
        if name == table:
            own = repairs.where((F.col("table_name") == table) & (F.col("column_name") == column) & F.col("standard_value").isNotNull())
            rows = (rows.join(own.select(F.col("raw_value").alias(column), F.col("standard_value").alias("_standard")), column, "left")
                    .withColumn(column, F.coalesce("_standard", column)).drop("_standard"))
    return rows.select(*columns)
