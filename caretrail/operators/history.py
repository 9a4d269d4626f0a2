"""Dated versions of dimension members: what was known about them, and when."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from caretrail.functions.dates import strict_date
from caretrail.functions.shaping import conform
from caretrail.operators.cleaning import valid_rows
from caretrail.operators.star import STAR_KEYS, STAR_SOURCES

DIMENSIONS = ("dim_client", "dim_worker", "dim_funder")


def member_versions(dimension: str, raw: DataFrame) -> DataFrame:
    """All versions of a dimension's members, with their attributes.

    Valid rows are read in order of ``extracted_at``; one that differs from the
    row before in any attribute opens a version, so a return to old values is a
    new version and repeated rows add nothing. Of different rows with equal
    ``extracted_at`` the one that the dimension's merge would take counts.
    """
    key = STAR_KEYS[dimension]
    attributes = [c for c in raw.columns if c not in (key, "extracted_at")]
    shaped = {c: strict_date(f"row.{c}") if c.endswith("_date") else
              F.coalesce(f"row.{c}", F.lit(True)) if c == "active_flag" else F.col(f"row.{c}") for c in attributes}
    rows = (valid_rows(STAR_SOURCES[dimension], raw).groupBy(key, "extracted_at")
            .agg(F.max(F.struct(*attributes)).alias("row"))
            .select(key, "extracted_at", F.struct(*(value.alias(c) for c, value in shaped.items())).alias("now")))
    in_time = Window.partitionBy(key).orderBy("extracted_at")
    changed = F.array_compact(F.array(*(
        F.when(~F.col(f"now.{c}").eqNullSafe(F.col(f"before.{c}")), F.lit(c)) for c in attributes)))
    opened = (rows.withColumn("before", F.lag("now").over(in_time))
              .withColumn("changed_columns", F.when(F.col("before").isNull(), F.expr("cast(array() as array<string>)"))
                          .otherwise(changed))
              .where(F.col("before").isNull() | (F.size("changed_columns") > 0)))
    return (opened.withColumn("version", F.row_number().over(in_time))
            .withColumn("valid_to", F.lead("extracted_at").over(in_time))
            .select(key, "version", F.col("extracted_at").alias("valid_from"), "valid_to",
                    F.col("valid_to").isNull().alias("is_current"), "changed_columns", "now.*"))


def version_listing(histories: dict[str, DataFrame]) -> DataFrame:
    """The versions of all given dimensions in one table, without their attributes."""
    return reduce(DataFrame.unionByName, [conform(
        versions.withColumns({"dimension": F.lit(name), "member_id": F.col(STAR_KEYS[name])}), (
            "dimension string, member_id string, version int, valid_from timestamp, valid_to timestamp, "
            "is_current boolean, changed_columns array<string>")) for name, versions in histories.items()])
