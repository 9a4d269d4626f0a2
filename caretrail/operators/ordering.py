"""Distributed ordering helpers.

A window ordered over the whole table runs in a single task. Instead, rows
are range-partitioned by the sort order, numbered inside each partition, and
shifted by the row counts of the preceding partitions (a table with one row
per partition, small by construction).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def with_position(df: DataFrame, order: list[Column], name: str = "position") -> DataFrame:
    """Append the 1-based position of each row in the given total order."""
    pid = "_pid"
    # Counts and rows must see the same partitions, so the sort runs once and is written.
    sorted_df = df.orderBy(*order).withColumn(pid, F.spark_partition_id()).checkpoint()
    local = sorted_df.withColumn(
        "_local", F.row_number().over(Window.partitionBy(pid).orderBy(*order)))
    counts = local.groupBy(pid).agg(F.count("*").alias("_n"))
    offsets = counts.select(
        pid, (F.sum("_n").over(Window.orderBy(pid).rowsBetween(Window.unboundedPreceding, -1)))
        .alias("_offset"))
    offsets = offsets.fillna(0, ["_offset"])
    return (local.join(F.broadcast(offsets), pid)
            .withColumn(name, (F.col("_local") + F.col("_offset")).cast("int"))
            .drop(pid, "_local", "_offset"))
